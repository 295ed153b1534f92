import random
from collections import Counter

import numpy as np

from timelines.llm import near_duplicates as nd
from timelines.llm.words import shingles


def brute_classes(texts):
    """Smallest index joined to each text by similarities of 0.8 or more."""
    grams = [frozenset(shingles((t or "").encode()).tolist()) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(grams):
        for j in range(i):
            b = grams[j]
            if (texts[i] or "") == (texts[j] or "") or a and b and len(a & b) >= 0.8 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_classes_equal_brute_force(spark):
    draw = random.Random(11)
    texts = []
    for size in (1, 1, 1, 2, 3, 40, 300):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.randint(60, 200))]
        texts.append(" ".join(base))
        for _ in range(size):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(5000)}"
            texts.append(draw.choice([" ", ", "]).join(copy).upper())
    texts += [f"only {i} words here now friend" for i in range(20)] + ["", None, "", "tiny", "Tiny!", "a b c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in nd.similar_documents(docs).collect()}
    assert [found[i].class_id for i in range(len(texts))] == brute_classes(texts)
    kept = [r.doc_id for r in nd.one_of_each(docs).collect()]
    assert sorted(kept) == sorted(set(brute_classes(texts)))
    assert found[texts.index("tiny")].n_links == 1 and found[texts.index("")].n_copies == 3


def test_pairs_are_dropped_only_when_they_hardly_reach_the_threshold():
    needed = nd.matches_needed(0.8)
    assert len(needed) == 5 and needed == sorted(needed)
    draw = np.random.default_rng(3)
    for step, least in enumerate(needed, 1):
        compared = step * nd.STEP
        # Similarities drawn evenly, and how many of the compared values are then equal.
        similarity = draw.random(400_000)
        equal = draw.binomial(compared, similarity)
        assert not (similarity[equal < least] >= 0.8).any()
        assert (equal[similarity < 0.25] < least).mean() > 0.9
    assert nd.matches_needed(0.8, 0.5)[-1] in (95, 96, 97)


def test_every_link_counts_in_families_of_differing_variants(spark, monkeypatch):
    monkeypatch.setattr(nd, "PART_GRAMS", 1500)
    draw = random.Random(5)
    texts = []
    for size in (3, 8, 70):
        base = [f"w{draw.randrange(5000)}" for _ in range(150)]
        for _ in range(size):
            copy = list(base)
            for _ in range(draw.randint(1, 3)):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(5000)}"
            texts.append(" ".join(copy))
    grams = [frozenset(shingles(t.encode()).tolist()) for t in texts]
    wanted = [sum(len(a & b) >= 0.8 * len(a | b) for b in grams) - 1 for a in grams]
    # The first row stands twice; that adds no link.
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    found = {r.doc_id: r.n_links for r in nd.similar_documents(docs).collect()}
    assert [found[i] for i in range(len(texts))] == wanted


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = nd.connected(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert len(found) == 61 + 40 and sorted(Counter(roots.values()).values()) == [40, 61]
    assert len({roots[i] for i in range(61)}) == 1


def test_odd_rows(spark, odd_documents):
    found = nd.similar_documents(odd_documents).collect()
    assert len(found) == 11
    assert len({r.class_id for r in found if r.text_key == found[0].text_key}) == 1
    assert nd.similar_documents(odd_documents.limit(0)).count() == 0
    assert nd.one_of_each(odd_documents).columns == odd_documents.columns


def test_different_texts_with_null_or_repeated_ids_all_stay(spark):
    texts = [f"{word} stands alone in this text of nine words" for word in ("one", "two", "three", "four", "five")]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[4].upper()), (7, texts[2])]
    kept = nd.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
