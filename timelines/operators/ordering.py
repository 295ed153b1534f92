"""Global order without a single-partition window.

Positional operators (entity splits, ranks, ROC curves) need a running count
or sum along one global order.  ``Window.orderBy`` without a partition moves
every row into one task.  Here Spark deals the rows into range partitions of the
whole order key, so a hot value is split as well, and writes them once.  Each
partition is summed on its own, and the partitions' totals, one row for each,
give the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timelines.functions.scalars import col_of
from timelines.sources.stages import scratch_table

_RANGE = "__range"


def running_total(df: DataFrame, order_by: Sequence[str], values: dict[str, str | Column],
                  partition_by: Sequence[str] = (), exclusive: bool = False,
                  ranges: int | None = None) -> DataFrame:
    """Add running sums of ``values`` along ``order_by`` within ``partition_by``.

    ``values`` maps output names to the summed column.  The order must be unique
    within a partition (aggregate ties first); nulls come first.  With ``exclusive`` the
    current row is left out of its own sum.  Spark chooses the number of range
    partitions unless ``ranges`` does.
    """
    part, order = [col_of(c) for c in partition_by], [col_of(c) for c in order_by]
    summed = {f"__v{i}": col_of(c) for i, c in enumerate(values.values())}
    keys = [*part, *order]
    dealt = df.withColumns(summed)
    dealt = dealt.repartitionByRange(ranges, *keys) if ranges else dealt.repartitionByRange(*keys)
    rows = scratch_table(dealt.withColumn(_RANGE, F.spark_partition_id()))
    local = (Window.partitionBy(_RANGE, *part).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow))
    names = [f"__p{i}" for i in range(len(part))]
    offsets = (rows.groupBy(F.col(_RANGE).alias("__r"), *[p.alias(n) for p, n in zip(part, names)])
               .agg(*[F.sum(v).alias(v) for v in summed]))
    before = Window.partitionBy(*names).orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select("__r", *names, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"__o{i}")
                                              for i, v in enumerate(summed)])
    same = F.col(_RANGE) == F.col("__r")
    for p, n in zip(part, names):
        same &= p.eqNullSafe(F.col(n))
    return (rows.withColumns({f"__l{i}": F.coalesce(F.sum(v).over(local), F.lit(0)) for i, v in enumerate(summed)})
            .join(offsets, same)
            .select(*[col_of(c) for c in df.columns],
                    *[(F.col(f"__l{i}") + F.col(f"__o{i}")).alias(n) for i, n in enumerate(values)]))


def global_row_number(df: DataFrame, order_by: Sequence[str], name: str = "position",
                      partition_by: Sequence[str] = ()) -> DataFrame:
    """Position 1, 2, ... along a unique order, computed without one big task."""
    return running_total(df, order_by, {name: F.lit(1)}, partition_by).withColumn(
        name, F.col(name).cast("int"))


def small_row_number(df: DataFrame, order_by: Sequence[str | Column], name: str = "rank",
                     partition_by: Sequence[str] = ()) -> DataFrame:
    """Row numbers for a result already bounded in size (top-k lists, features)."""
    w = Window.partitionBy(*partition_by).orderBy(*[col_of(c) for c in order_by])
    return df.withColumn(name, F.row_number().over(w))
