"""Learned scores, on made-up prose with made-up insults and junk."""

import random

import pytest
from pyspark.sql import functions as F

from timelines.llm import quality, toxicity

WORDS = [a + b for a in ("th", "er", "in", "lo", "ma", "ki") for b in ("an", "ou", "est", "ing", "al")]


def prose(draw, n):
    return [draw.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def labelled(spark):
    draw, rows = random.Random(12), []
    for i in range(1500):
        words, toxic, good = prose(draw, draw.randint(5, 80)), int(i % 5 == 0), int(i % 4 != 0)
        if toxic:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(["blorgface", "snurkhead", "snurkling"]))
        if not good:
            words = [w.upper() + "!!" for w in words * 3]
        rows.append((i, " ".join(words), f"s{i % 3}", good, toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, quality int, toxic int").persist()
    return table.select("doc_id", "text", "source"), table.select("doc_id", "quality", "toxic")


def test_toxicity_of_held_out_documents(labelled):
    docs, labels = labelled
    scores = toxicity.score_toxicity(docs, labels.where("doc_id % 3 > 0")).join(labels, "doc_id").where("doc_id % 3 = 0").collect()
    assert len(scores) == 500 and all(0 <= r.score <= 1 for r in scores)
    assert sum(r.predicted == r.toxic for r in scores) >= 0.97 * 500


def test_quality_of_held_out_documents(labelled):
    docs, labels = labelled
    rated = quality.rate_documents(docs, labels.where("doc_id % 3 > 0"), F.col("source"), F.lit(None)).join(labels, "doc_id")
    held = rated.where("doc_id % 3 = 0").collect()
    assert len(held) == 500 and sum(r.kept == (r.quality == 1) for r in held) >= 0.97 * 500


def test_sites_shift_uncertain_documents_and_sparse_ones_hardly(spark):
    rows = [("good", "a", 0.95)] * 200 + [("bad", "a", 0.1)] * 200 + [("good", "a", 0.5), ("bad", "a", 0.5), ("new", "x", 0.5)]
    out = quality.site_posteriors(spark.createDataFrame(rows, "host string, path string, own double")).where("own = 0.5").collect()
    score = {r.host: r.score for r in out}
    assert score["good"] > 0.7 and score["bad"] < 0.3 and abs(score["new"] - 0.5) < 0.05


def test_sparse_paths_follow_their_host_if_its_paths_are_alike(spark):
    draw = random.Random(3)
    rows = [(h, f"p{i % 8}", min(max(draw.gauss(m, 0.1), 0.01), 0.99)) for h, m in (("good", 0.8), ("bad", 0.2)) for i in range(4000)]
    # Two documents on a path of their own, which say the opposite of their host; too few to show that paths differ.
    rows += [("good", "sparse", 0.3)] * 2
    out = quality.site_posteriors(spark.createDataFrame(rows, "host string, path string, own double"))
    score = out.where("path = 'sparse'").first().score
    assert 0.58 < score < 0.68  # 0.3 shifted by the host's mean of 0.8 against the corpus's 0.5


def test_odd_rows_and_missing_labels(labelled, odd_documents):
    labels = labelled[1]
    assert toxicity.score_toxicity(odd_documents, labels).count() == 11
    assert toxicity.score_toxicity(odd_documents.limit(0), labels).count() == 0
    assert toxicity.score_toxicity(odd_documents, labels.limit(0)).select("score").distinct().count() == 1
    kept = quality.keep_good(odd_documents, labels.limit(0), F.col("source"), F.col("lang"), threshold=0.0)
    assert kept.count() == 11 and kept.columns == odd_documents.columns
    assert quality.rate_documents(odd_documents.limit(0), labels, F.col("source"), F.col("lang")).count() == 0


def test_a_long_text_without_spaces_is_read_once(spark):
    # Made-up text in the manner of encoded data.
    draw = random.Random(4)
    text = "".join(draw.choices("ABCDEFGHIJabcdefghij0123456789+/", k=1_000_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert toxicity.toxicity_features(docs, ["doc_id"], {"abc": 1.0}).count() == 1
    assert toxicity.around("one two three four", 4, 7) == " two" and toxicity.around("x" * 200, 100, 101) == "x" * 81
