"""Positions, windows and ordered sequences per entity.

Positions count rows, not calendar days: gaps are not filled.  Positions are
per-entity windows; the rows of one entity are its daily steps, so a window
partition is bounded by the length of a stay in days, not by the size of
the log.  Sequences as arrays are built only at model boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timelines.functions.scalars import col_of


def index_steps(df: DataFrame, key: str, order_by: Sequence[str], step: str = "step",
                length: str = "length") -> DataFrame:
    """Add the row's position (from 1) within its entity and the entity's length."""
    w = Window.partitionBy(key).orderBy(*[col_of(c) for c in order_by])
    return (df.withColumn(step, F.row_number().over(w))
            .withColumn(length, F.count(F.lit(1)).over(Window.partitionBy(key)).cast("int")))


def fixed_window(indexed: DataFrame, n: int, side: str = "last", step: str = "step",
                 length: str = "length") -> DataFrame:
    """First or last n steps of entities with at least n steps; ``pos`` is 1..n in time order."""
    keep = indexed.filter(F.col(length) >= n)
    if side == "first":
        return keep.filter(F.col(step) <= n).withColumn("pos", F.col(step))
    if side == "last":
        return keep.filter(F.col(step) > F.col(length) - n).withColumn(
            "pos", F.col(step) - (F.col(length) - n))
    raise ValueError("side is 'first' or 'last'")


def flatten_window(window: DataFrame, key: str, cols: Sequence[str], n: int,
                   carry: Sequence[str] = (), pos: str = "pos") -> DataFrame:
    """One row per entity, day-major: ``<col>_day<i>``, or plain names when n is 1."""
    aggs = [F.first(c).alias(c) for c in carry]
    for i in range(1, n + 1):
        for c in cols:
            name = c if n == 1 else f"{c}_day{i}"
            aggs.append(F.max(F.when(F.col(pos) == i, col_of(c).cast("double"))).alias(name))
    return window.groupBy(key).agg(*aggs)


def truncate(indexed: DataFrame, k: int, mode: str = "last", step: str = "step",
             length: str = "length") -> DataFrame:
    """Keep the first k steps, keep the last k, or drop the last k.

    Keep modes retain shorter entities whole.  The kept steps are renumbered
    from 1 in ``step``; ``length`` keeps the original length.
    """
    if mode == "first":
        return indexed.filter(F.col(step) <= k)
    if mode == "last":
        start = F.greatest(F.col(length) - k, F.lit(0))
        return indexed.filter(F.col(step) > start).withColumn(step, F.col(step) - start)
    if mode == "drop_last":
        return indexed.filter(F.col(step) <= F.col(length) - k)
    raise ValueError("mode is 'first', 'last' or 'drop_last'")


def to_sequences(indexed: DataFrame, key: str, cols: Sequence[str], label: str,
                 step: str = "step") -> DataFrame:
    """One ordered matrix per entity (steps x features) and the label of its first step."""
    row = F.struct(F.col(step).alias("s"),
                   F.array(*[col_of(c).cast("double") for c in cols]).alias("v"))
    agg = indexed.groupBy(key).agg(
        F.sort_array(F.collect_list(row)).alias("_rows"),
        F.min_by(col_of(label), F.col(step)).alias("label"))
    return agg.select(key, F.size("_rows").cast("int").alias("length"), "label",
                      F.transform("_rows", lambda r: r["v"]).alias("x"))


def pad_sequences(seqs: DataFrame, n_features: int, length: int | None = None,
                  x: str = "x") -> DataFrame:
    """Right-pad each matrix with zero rows up to ``length`` (default: the longest)."""
    if length is None:
        length = seqs.agg(F.max(F.size(x))).first()[0] or 0
    zero = F.array_repeat(F.lit(0.0), n_features)
    pad = F.array_repeat(zero, F.greatest(F.lit(length) - F.size(x), F.lit(0)))
    return seqs.withColumn(x, F.concat(F.col(x), pad))


def from_sequences(seqs: DataFrame, key: str, cols: Sequence[str], x: str = "x",
                   length: str = "length") -> DataFrame:
    """Back to one row per real step (padding dropped), step numbered from 1."""
    e = seqs.select(key, length, F.posexplode(x).alias("_p", "_v")).filter(
        F.col("_p") < F.col(length))
    return e.select(key, (F.col("_p") + 1).cast("int").alias("step"),
                    *[F.col("_v")[i].alias(c) for i, c in enumerate(cols)])


def ends_on_outcome(df: DataFrame, key: str, date: str, end_dates: Sequence[str]) -> DataFrame:
    """Per entity: its last date and 1 when that date equals any end date."""
    g = df.groupBy(key).agg(F.max(date).alias("last_date"),
                            *[F.first(c, ignorenulls=True).alias(c) for c in end_dates])
    hit = F.lit(False)
    for c in end_dates:
        hit = hit | F.coalesce(F.col("last_date") == F.col(c), F.lit(False))
    return g.select(key, "last_date", hit.cast("int").alias("ends_on_outcome"))
