import random
from collections import defaultdict

from timelines.llm.mixing import mix_sources, mixed_documents


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, and reshare what exceeds the cap, until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    capped, total = set(), sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(most * sizes[s] for s in capped)
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] >= most * sizes[s]}
        if not over:
            return {s: share.get(s, most * sizes[s]) for s in names}
        capped |= over


def test_taken_words_come_near_targets(spark):
    draw = random.Random(4)
    rows = [(i, " w" * draw.randint(0, 300), draw.choice(["big"] * 6 + ["a", "é", "Z", None])) for i in range(3000)]
    rows += [(9000 + i, "one two three", f"tiny{i}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r.doc_id: r for r in mix_sources(docs, shard_words=20_000).collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, text, source in rows:
        assert out[i].size == len(text.split()) and out[i].taken <= 3 * out[i].size
        sizes[source] += out[i].size
        taken[source] += out[i].taken
    targets = expected_targets(sizes)
    for i, _, source in rows:
        assert abs(out[i].target - targets[source]) < 1e-6 and out[i].source_size == sizes[source]
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= 33
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(7), shard_words=20_000).collect()}
    assert again == {i: r.taken for i, r in out.items()}


def test_mixed_documents_hold_the_taken_words(spark):
    docs = spark.createDataFrame([(i, f" a{i}\tb  c\n" * 50, f"s{i % 4}", 7, "x") for i in range(40)],
                                 "doc_id long, text string, source string, n_chars int, taken string")
    taken = {r.doc_id: r.taken for r in mix_sources(docs).collect()}
    got, text = defaultdict(int), {r.doc_id: r.text for r in docs.collect()}
    for r in mixed_documents(docs).collect():
        got[r.doc_id] += len(r.text.split())
        assert text[r.doc_id].startswith(r.text) and r.n_chars == len(r.text) and r.taken == "x"
    assert got == {i: n for i, n in taken.items() if n}


def test_odd_rows(spark, odd_documents):
    assert mix_sources(odd_documents).count() == 11
    assert mix_sources(odd_documents.limit(0)).count() == 0
    assert mixed_documents(odd_documents).columns == odd_documents.columns
    assert mixed_documents(odd_documents).count() > 0
