import numpy as np
from pyspark.sql import functions as F

from timelines.llm import vectors


def test_index_finds_every_code_within_the_radius():
    draw = np.random.default_rng(1)
    codes = draw.integers(0, 2 ** 16, (500, 16), np.uint16)
    queries = codes[:20] ^ np.where(draw.random((20, 16)) < 0.5, draw.integers(0, 2 ** 16, (20, 16), np.uint16), 0).astype(np.uint16)
    distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2, dtype=int)
    for radius in (0, 5, 40, 110, 256):
        found = set(zip(*(x.tolist() for x in vectors.CodeIndex(codes).within(queries, radius))))
        assert found == set(zip(*(x.tolist() for x in np.nonzero(distances <= radius))))


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CHUNK", 700)
    monkeypatch.setattr(vectors, "BLOCK", 7)
    rows = np.random.default_rng(2).normal(size=(3000, 24)).astype(np.float32)
    rows[5] = rows[3]
    rows[4] = rows[3] * 2
    odd = [(4000, None), (4001, [0.0] * 24), (4050, [float("nan")] + [1.0] * 23), (4100, [None] + [1.0] * 23), (4150, [1.0])]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<float>")
    lazy = vectors.nearest_vectors(table, F.col("vec_id") % 50 == 0)
    found = lazy.toPandas()
    # The size of Arrow batches must not matter, not even if it changes before the plan runs.
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    again = vectors.nearest_vectors(table, F.col("vec_id") % 50 == 0)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, lazy.collect()))
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    hits = 0
    for q, own in found.groupby("query_id"):
        scores = unit @ unit[q]
        scores[q] = -2
        assert own["rank"].sort_values().tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own["score"], scores[own["vec_id"]])
        hits += len(set(np.argsort(-scores)[:5]) & set(own["vec_id"]))
    assert set(found["query_id"]) == set(range(0, 3000, 50)) and hits >= 0.9 * 300


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, -1.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<float>")
    found = vectors.nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 1.0), (3, 1.0), (2, 0.0)]
    assert vectors.nearest_vectors(table.limit(0), F.lit(True)).count() == 0
