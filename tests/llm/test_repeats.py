import random
import re
from collections import Counter

import numpy as np
import pytest

from timelines.llm import repeats


def brute(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        yield len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)


def made_up_texts(draw):
    def prose(n):
        return [draw.choice("abcdefghij") + draw.choice("xyzé") for _ in range(n)]

    shared = [prose(n) for n in (34, 35, 36, 60, 200)]
    texts = []
    for _ in range(150):
        words = prose(draw.randint(0, 120))
        for passage in draw.sample(shared, draw.randint(0, 2)):
            at = draw.randint(0, len(words))
            passage = list(passage)
            if draw.random() < 0.4:
                passage[draw.randrange(len(passage))] = "edit"
            words[at:at] = passage
        texts.append(draw.choice([" ", "\n", "  \t"]).join(words))
    return texts + texts[:5] + ["one two " * 60, "same " * 90, "", None, " x y z " * 40]


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_removes_exactly_the_repeated_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "SHARD_WORDS", 3000)
    texts = made_up_texts(random.Random(crowd))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(brute(texts, 35))


def test_index_counts_like_a_plain_search():
    draw = np.random.default_rng(6)
    segments = [draw.integers(0, 3, draw.integers(5, 40)).astype(np.uint64) for _ in range(60)]
    index = repeats.FMIndex(segments)
    ends, wanted = [], []
    seen = Counter(tuple(s[i:i + 5]) for s in segments for i in range(len(s) - 4))
    for start, s in zip(index.starts, segments):
        for i in range(len(s) - 4):
            ends.append(start + i + 5)
            wanted.append(seen[tuple(s[i:i + 5])] > 1)
    assert index.repeated(np.array(ends), 5).tolist() == wanted


def test_odd_rows(spark, odd_documents):
    assert repeats.remove_repeats(odd_documents).count() == 11
    assert repeats.remove_repeats(odd_documents.limit(0)).count() == 0
