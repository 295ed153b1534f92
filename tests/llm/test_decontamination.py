import random
import re

import numpy as np
import pytest

from timelines.llm import decontamination


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [(m.start(), m.end(), m[0]) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def brute(documents, items, window):
    windows = {}
    for name, text in items:
        words = [w for _, _, w in words_of(text)]
        for i in range(max(1, len(words) - window + 1)) if words else ():
            windows.setdefault(tuple(words[i:i + window]), set()).add(name)
    lengths = {len(w) for w in windows}
    for _, text in documents:
        found = words_of(text)
        words, hit, names = [w for _, _, w in found], set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in windows:
                    hit |= set(range(i, i + n))
                    names |= windows[w]
        kept, at, runs = "", 0, []
        for i in sorted(hit):
            runs = [*runs[:-1], (runs[-1][0], i)] if runs and runs[-1][1] == i - 1 else [*runs, (i, i)]
        for a, b in runs:
            kept, at = kept + text[at:found[a][0]], found[b][1]
        yield len(words), len(hit), sorted(str(n) for n in names if n is not None), None if text is None else kept + text[at:]


def made_up_rows(draw):
    """Made-up prose with passages of made-up benchmark items, whole, cut or changed by a word."""
    prose = lambda n: [draw.choice("abcdefg") + draw.choice("xyé") for _ in range(n)]
    items = [(i, " ".join(prose(draw.choice([3, 9, 10, 11, 30, 80])))) for i in range(30)]
    items += [(3, "another text under a used id " * 3), (None, "an item that has no id of its own at all here"), (40, ""), (41, None)]
    items += [(50, items[0][1]), (51, "Odd, CASE; and 1 more ünd so on to the end of it")]
    documents = []
    for i in range(200):
        words = prose(draw.randint(0, 150))
        for _, text in draw.sample(items, draw.randint(0, 2)):
            passage = (text or "").split()[draw.randint(0, 3):]
            if passage and draw.random() < 0.3:
                passage[draw.randrange(len(passage))] = "edit"
            at = draw.randint(0, len(words))
            words[at:at] = passage
        documents.append((i, draw.choice([" ", "\n", " - "]).join(words)))
    documents += documents[:20] + [(None, None), (7, ""), (8, items[20][1].upper()), (9, (items[5][1] + " ") * 40)]
    return documents, items


@pytest.mark.parametrize("block, shard", [(500_000, 1_000_000), (300, 500)])
def test_finds_and_removes_exactly_the_benchmark_windows(spark, monkeypatch, block, shard):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard * 200)
    documents, items = made_up_rows(random.Random(4))
    docs = spark.createDataFrame([(i, *d) for i, d in enumerate(documents)], "row long, doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = list(brute(documents, items, 10))
    got = {r.row: r for r in decontamination.find_leaks(docs, bench, "row").collect()}
    assert len(got) == len(documents)
    for i, (n, hit, names, _) in enumerate(want):
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (n, hit, names)
    assert sum(w[1] > 0 for w in want) > 100
    cut = {r.row: r.text for r in decontamination.remove_leaks(docs, bench).collect()}
    assert cut == {i: w[3] for i, w in enumerate(want)}


def test_index_locates_every_occurrence():
    draw = np.random.default_rng(1)
    text = draw.integers(0, 4, 3000)
    text[-1] = 0
    text[1000:1400] = text[200:600]
    index = decontamination.PhraseIndex(text, 3)
    phrases = np.array([[0, 0, 1], [0, 2, 3], [1, 2, 1], [3, 3, 3]])
    phrase, place = index.find(phrases, np.array([1, 2, 3, 3]))
    got = sorted(zip(phrase.tolist(), place.tolist()))
    want = [(i, at) for i, n in enumerate([1, 2, 3, 3]) for at in range(len(text) - n + 1)
            if (text[at:at + n] == phrases[i][3 - n:]).all()]
    assert got == want


def test_odd_rows_and_empty_tables(spark, odd_documents):
    bench = spark.createDataFrame([(1, "a b c a b c a b c a b c"), (2, "漢字")], "item_id long, text string")
    rows = decontamination.find_leaks(odd_documents, bench).collect()
    assert len(rows) == odd_documents.count()
    assert sorted(r.n_hit for r in rows if r.n_hit) == [1, 120_000]
    assert all(r.n_hit == 0 for r in decontamination.find_leaks(odd_documents, bench.limit(0)).collect())
    assert decontamination.find_leaks(odd_documents.limit(0), bench).count() == 0
    assert decontamination.remove_leaks(odd_documents, bench).columns == odd_documents.columns


def test_checksum_query(spark, sf0001):
    rows = decontamination.benchmark_leaks(spark, sf0001).collect()
    assert any(r.contaminated for r in rows) and not all(r.contaminated for r in rows)
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert all((r.items_sha256 == empty) == (r.n_items == 0) for r in rows)
