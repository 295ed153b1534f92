"""Entity splits and model evaluation over scored tables.

Metrics take a table of (label, prediction[, score]) rows, so they work with
any model.  ROC AUC is exact: scores are aggregated to distinct values and a
distributed running count of negatives gives, for each score, the negatives
ranked below it (ties count one half).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timelines.functions.scalars import col_of
from timelines.operators.ordering import global_row_number, running_total


def entities(df: DataFrame, key: str, order_by: str, first: str = "first_seen") -> DataFrame:
    """Distinct entities with their first ``order_by`` value and 1-based position."""
    firsts = df.groupBy(key).agg(F.min(order_by).alias(first))
    return global_row_number(firsts, [first, key], "position")


def split_by_entity(ids: DataFrame, key: str, test_share: float,
                    order_by: Sequence[str] | None = None) -> DataFrame:
    """Whole-entity split: the first floor(share * n) entities in order are 'test'."""
    distinct = ids.select(key).distinct()
    ranked = global_row_number(distinct, list(order_by or [key]), "_pos")
    n = distinct.count()
    n_test = math.floor(test_share * n + 1e-9)
    return ranked.select(key, F.when(F.col("_pos") <= n_test, F.lit("test"))
                         .otherwise(F.lit("train")).alias("side"))


def split_overlap(rows: DataFrame, split: DataFrame, key: str) -> DataFrame:
    """Per side: rows, entities, and rows whose entity also has rows on the other side."""
    sides = rows.join(split, key, "inner")
    per_entity_sides = sides.select(key, "side").distinct()
    n_sides = per_entity_sides.groupBy(key).agg(F.count(F.lit(1)).alias("_ns"))
    j = sides.join(n_sides, key)
    return j.groupBy("side").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(col_of(key)).alias("n_entities"),
        F.sum((F.col("_ns") > 1).cast("long")).alias("n_rows_shared"))


def pool(*parts: DataFrame) -> DataFrame:
    """Rows of several sides (train, test) together, matched by column name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_weight_row(labels: DataFrame, label: str, scope: str) -> DataFrame:
    """Negatives, positives and the positive weight sqrt(neg / pos), NULL without positives."""
    g = labels.agg(F.sum((col_of(label) == 0).cast("long")).alias("n_neg"),
                   F.sum((col_of(label) == 1).cast("long")).alias("n_pos"))
    return g.select(F.lit(scope).alias("scope"), F.coalesce("n_neg", F.lit(0)).alias("n_neg"),
                    F.coalesce("n_pos", F.lit(0)).alias("n_pos"),
                    F.when(F.col("n_pos") > 0, F.sqrt(F.col("n_neg") / F.col("n_pos")))
                    .alias("pos_weight"))


def accuracy(scored: DataFrame, label: str = "label", pred: str = "cls",
             by: Sequence[str] = ()) -> DataFrame:
    """Share of rows whose predicted class equals the label."""
    return scored.groupBy(*by).agg(
        F.avg((col_of(label) == col_of(pred)).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n"))


def classification_report(scored: DataFrame, label: str = "label", pred: str = "cls",
                          classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means, accuracy.

    From one aggregate of confusion counts; an undefined ratio is 0.
    """
    aggs = [F.count(F.lit(1)).alias("total"),
            F.sum((col_of(label) == col_of(pred)).cast("long")).alias("correct")]
    for c in classes:
        aggs += [F.sum(((col_of(label) == c) & (col_of(pred) == c)).cast("long")).alias(f"tp{c}"),
                 F.sum((col_of(pred) == c).cast("long")).alias(f"pp{c}"),
                 F.sum((col_of(label) == c).cast("long")).alias(f"sup{c}")]
    g = scored.agg(*aggs)

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), F.when(b > 0, b).cast("double")), F.lit(0.0))

    rows = []
    precs, recs, f1s, sups = [], [], [], []
    for c in classes:
        tp, pp, sup = (F.coalesce(F.col(f"{n}{c}"), F.lit(0)) for n in ("tp", "pp", "sup"))
        p, r = ratio(tp, pp), ratio(tp, sup)
        f1 = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
        precs.append(p), recs.append(r), f1s.append(f1), sups.append(sup)
        rows.append(F.struct(F.lit(str(c)).alias("class"), p.alias("precision"), r.alias("recall"),
                             f1.alias("f1"), sup.cast("long").alias("support")))
    total = F.coalesce(F.col("total"), F.lit(0))
    k = float(len(classes))
    rows.append(F.struct(F.lit("macro avg").alias("class"),
                         (sum(precs[1:], precs[0]) / k).alias("precision"),
                         (sum(recs[1:], recs[0]) / k).alias("recall"),
                         (sum(f1s[1:], f1s[0]) / k).alias("f1"),
                         total.cast("long").alias("support")))

    def weighted(vals):
        s = vals[0] * sups[0]
        for v, w in zip(vals[1:], sups[1:]):
            s = s + v * w
        return ratio(s, total)

    rows.append(F.struct(F.lit("weighted avg").alias("class"), weighted(precs).alias("precision"),
                         weighted(recs).alias("recall"), weighted(f1s).alias("f1"),
                         total.cast("long").alias("support")))
    acc = ratio(F.coalesce(F.col("correct"), F.lit(0)), total)
    rows.append(F.struct(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), acc.alias("f1"),
                         total.cast("long").alias("support")))
    return g.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score",
            by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group: share of (positive, negative) pairs ranked right, ties half.

    NULL when a group lacks either class.  Scores are first reduced to
    distinct values per group; the running count of negatives below each
    value is a distributed prefix sum, never a single-task window.
    """
    by = list(by)
    per_value = (scored.filter(col_of(score).isNotNull() & col_of(label).isNotNull())
                 .groupBy(*by, col_of(score).alias("_s"))
                 .agg(F.sum((col_of(label) == 1).cast("long")).alias("_pos"),
                      F.sum((col_of(label) != 1).cast("long")).alias("_neg")))
    cum = running_total(per_value, ["_s"], {"_neg_below": F.col("_neg")}, partition_by=by,
                        exclusive=True)
    return cum.groupBy(*by).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_num")
    ).select(*by, F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                         F.col("_num") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
             "n_pos", "n_neg")


def mean_squared_error(scored: DataFrame, label: str = "label", pred: str = "risk",
                       by: Sequence[str] = ()) -> DataFrame:
    """Mean of (prediction - label)^2 and the row count."""
    d = col_of(pred).cast("double") - col_of(label).cast("double")
    return scored.groupBy(*by).agg(F.avg(d * d).alias("mse"), F.count(F.lit(1)).alias("n"))


def run_stability(runs: DataFrame, gap: float = 0.02, run: str = "run",
                  train: str = "train_accuracy", test: str = "test_accuracy") -> DataFrame:
    """Mean, deviation and quartiles of test accuracy over runs, all and without overfit runs.

    A run is overfit when its train accuracy exceeds its test accuracy by more
    than ``gap``.
    """
    def summary(df, scope):
        x = col_of(test)
        return df.agg(F.lit(scope).alias("scope"), F.count(F.lit(1)).alias("n_runs"),
                       F.avg(x).alias("mean_accuracy"), F.stddev_samp(x).alias("sd_accuracy"),
                       F.min(x).alias("min_accuracy"),
                       F.percentile(x, F.lit(0.5)).alias("median_accuracy"),
                       F.max(x).alias("max_accuracy"))
    kept = runs.filter(col_of(train) - col_of(test) <= F.lit(gap))
    return summary(runs, "all").unionByName(summary(kept, "not_overfit"))


def bounded_window_rank(df: DataFrame, order_by: Sequence, name: str = "rank") -> DataFrame:
    """Rank along an order over a result known to be small (a few thousand rows)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
