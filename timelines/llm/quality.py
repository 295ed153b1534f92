"""Document quality from the text and from the site that it stands on.

A classifier rates each text. The ratings are then summed up per host, and per path within each
host; empirical Bayes draws the means of sparse paths toward their host and of sparse hosts toward
the whole corpus, as far as sites have been seen to differ at all. A document's final score is its
own evidence, shifted by how much better or worse the rest of its path is than the corpus.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timelines.llm.boosting import fit_scorer, labelled_sample
from timelines.llm.tables import per_text, read_documents, written

FEATURES = ["length", "word_length", "distinct_words", "commonest_word", "repeated_next", "distinct_lines", "letters",
            "capitals", "symbols", "digits", "stops"]


def quality_features(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The dense :data:`FEATURES` of each document, from its whole text; all 0 for an empty one."""

    def features(value: bytes) -> list[tuple]:
        words = value.lower().split()
        if not words:
            return [(0.0,) * len(FEATURES)]
        n, size = len(words), len(value)
        lines = value.split(b"\n")

        def share(chars: bytes) -> float:
            return (size - len(value.translate(None, chars))) / size

        counts = Counter(words)
        return [(math.log1p(n), size / n, len(counts) / n ** 0.8, max(counts.values()) / n,
                 sum(a == b for a, b in zip(words, words[1:])) / n, len(set(lines)) / len(lines),
                 share(b"abcdefghijklmnopqrstuvwxyz"), share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                 share(b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"), share(b"0123456789"), share(b".,"))]

    return per_text(documents, keep, T.StructType([T.StructField(f, T.DoubleType()) for f in FEATURES]), lambda: features, text)


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.ln(p / (1 - p))


def _strength(groups: DataFrame, centre: Column, around: Column) -> float:
    """How many documents a group's prior counts for: few if groups differ, many if they don't.

    By moments: the variance of the groups' means around their ``centre``, the mean of the ``around``
    documents that they are part of, beyond what their documents' own spread explains.
    """
    n, mean = F.col("n"), F.col("total") / F.col("n")
    own = F.greatest(F.col("squares") / n - F.pow(mean, 2), F.lit(0.0))
    free = 1 - n / around
    row = groups.where("n > 1").agg(
        F.sum("n").alias("n"), F.sum(n * free).alias("free"), F.sum(n * F.pow(mean - centre, 2)).alias("between"),
        F.sum(own * n / (n - 1) * free).alias("within"), F.sum(own * n).alias("spread")).first()
    if not row.free:
        return 1e6
    variance = (row.between - row.within) / row.free
    return min(max(row.spread / row.n / variance if variance > 1e-9 else 1e6, 1.0), 1e6)


def site_posteriors(rated: DataFrame, weight: float = 1.0) -> DataFrame:
    """Replace ``own`` (0 to 1) by ``score``, which also weighs the rest of the ``host`` and ``path``.

    Sums are formed per group before anything is shuffled, and the document itself is left out of
    its groups' means. Null hosts or paths form groups of their own.
    """
    sums = [F.count("*").alias("n"), F.sum("own").alias("total"), F.sum(F.col("own") * F.col("own")).alias("squares")]
    paths = written(rated.groupBy("host", "path").agg(*sums))
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    whole = hosts.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    mean = whole.total / whole.n if whole.n else 0.0
    sites = (paths.join(hosts.select(F.col("host").alias("h"), F.col("n").alias("host_n"), F.col("total").alias("host_total")),
                        F.col("host").eqNullSafe(F.col("h")))
             .select("h", F.col("path").alias("p"), "n", "total", "squares", "host_n", "host_total"))
    of_host = _strength(hosts, F.lit(mean), F.lit(whole.n))
    of_path = _strength(sites, F.col("host_total") / F.col("host_n"), F.col("host_n"))
    sites = sites.drop("squares")
    host = (F.col("host_total") - F.col("own") + of_host * mean) / (F.col("host_n") - 1 + of_host)
    path = (F.col("total") - F.col("own") + of_path * host) / (F.col("n") - 1 + of_path)
    shifted = _logit(F.col("own")) + weight * (_logit(path) - _logit(F.lit(mean)))
    return (rated.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
            .withColumn("score", 1 / (1 + F.exp(-shifted)))
            .drop("h", "p", "n", "total", "host_n", "host_total"))


def rate_documents(documents: DataFrame, labels: DataFrame, host: Column, path: Column, id: str = "doc_id",
                   text: str = "text", label: str = "quality", threshold: float = 0.5) -> DataFrame:
    """Quality of each document, learned from ``labels`` (``id`` and a 0/1 ``label``).

    Returns one row per input row: ``id``, ``text_key`` (a hash of the text), ``host``, ``path``,
    ``own`` (the text's evidence alone), ``score`` (with its site's) and ``kept`` (``score`` reaches
    ``threshold``). At most :data:`boosting.SAMPLE_ROWS` labelled documents are learned from. A null
    text counts as empty. Without labels of both kinds all texts are rated alike.
    """
    sample = labelled_sample(documents.select(id, text), labels, label, id)
    score = fit_scorer(written(quality_features(sample, ["__label"], text)), FEATURES)
    sites = documents.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_key"), host.cast("string").alias("host"),
                             path.cast("string").alias("path"), F.col(text).alias("__whole"))
    rated = score(quality_features(sites, ["id", "text_key", "host", "path"], "__whole")).withColumnRenamed("score", "own")
    rated = written(rated.select("id", "text_key", "host", "path", "own"))
    return (site_posteriors(rated).withColumn("kept", F.col("score") >= threshold).withColumnRenamed("id", id))


def keep_good(documents: DataFrame, labels: DataFrame, host: Column, path: Column, **settings) -> DataFrame:
    """The rows of ``documents`` that :func:`rate_documents` keeps, unchanged."""
    text = settings.get("text", "text")
    bad = (rate_documents(documents, labels, host, path, **settings).where(~F.col("kept"))
           .select("text_key", "host", "path").distinct())
    same = ((F.xxhash64(documents[text]) == bad["text_key"]) & host.cast("string").eqNullSafe(bad["host"])
            & path.cast("string").eqNullSafe(bad["path"]))
    return documents.join(bad, same, "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document in ``folder``; sources are its hosts, their languages the paths."""
    rated = rate_documents(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"),
                           F.col("source"), F.col("lang"))
    return rated.select("doc_id", "host", "path", "own", "score", "kept")
