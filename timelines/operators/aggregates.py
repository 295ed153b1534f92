"""Grouped aggregates and pivots over timelines.

Pivots are conditional aggregates over a fixed list of values. Where their
buffers allow a hash aggregate, a hot entity or a hot item is pre-reduced in every
map task before the shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timelines.functions.scalars import col_of, first_valid, safe_name

log = logging.getLogger("timelines.counts")


def daily_panel(df: DataFrame, key: str, date: str, feature: str, value: str,
                features: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """First non-missing value per (entity, date) and feature, one column each.

    Rows with a NULL value are dropped first, so a (key, date) appears only
    when at least one value exists; every listed feature is always a column
    (spaces in names become underscores).  ``order_by`` decides "first" and
    must be unique per row; repeated copies of a row do not change the result.

    Two aggregates over one shuffle by (entity, date), so the rows are sorted once: the
    first value per (entity, date, feature) as the minimum of a (order..., value) struct,
    then a pivot over the fixed feature list.
    """
    kept = df.filter(col_of(value).isNotNull() & col_of(feature).isin(list(features)))
    key_struct = F.struct(*[col_of(o).alias(f"_o{i}") for i, o in enumerate(order_by)],
                          col_of(value).alias("_v"))
    firsts = kept.repartition(key, date).groupBy(key, date, feature).agg(F.min(key_struct)["_v"].alias("_v"))
    wide = firsts.groupBy(key, date).pivot(feature, list(features)).agg(F.first("_v"))
    return wide.withColumnsRenamed({f: safe_name(f) for f in features if safe_name(f) != f})


def first_occurrence(df: DataFrame, key: str, kind: str, time: str, value: str,
                     kinds: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Per entity and kind: earliest time and first non-missing value.

    Emits ``<kind>_STARTTIME`` and ``<kind>_VALUE`` for every listed kind.
    """
    kept = df.filter(col_of(kind).isin(list(kinds)))
    aggs = []
    for k in kinds:
        hit = col_of(kind) == F.lit(k)
        aggs.append(F.min(F.when(hit, col_of(time))).alias(f"{k}_STARTTIME"))
        aggs.append(first_valid(F.when(hit, col_of(value)), order_by).alias(f"{k}_VALUE"))
    return kept.groupBy(key).agg(*aggs)


def code_flags(df: DataFrame, key: str, code: str, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """One 0/1 column per code group (exact text matches), per entity with codes.

    Only rows with a listed code are shuffled; the result has a row for every
    entity holding at least one listed code.
    """
    all_codes = sorted({c for codes in groups.values() for c in codes})
    kept = df.filter(col_of(code).isin(all_codes))
    aggs = [F.max(col_of(code).isin(list(codes)).cast("int")).alias(safe_name(g))
            for g, codes in groups.items()]
    return kept.groupBy(key).agg(*aggs)


def entity_snapshot(df: DataFrame, key: str, cols: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """First non-missing value of each column per entity, column by column."""
    return df.groupBy(key).agg(*[first_valid(c, order_by).alias(c) for c in cols])


def cohort_size(df: DataFrame, key: str) -> DataFrame:
    """Row count and distinct-entity count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(col_of(key)).alias("n_entities"))


def log_stage_counts(job: str, stages: Sequence[tuple[str, DataFrame]], key: str) -> None:
    """Log what :func:`stage_counts` gives."""
    for r in stage_counts(stages, key).orderBy("stage_order").collect():
        log.info("%s, %s: %d rows, %d distinct %s", job, r["stage"], r["n_rows"], r["n_entities"], key)


def stage_counts(stages: Sequence[tuple[str, DataFrame]], key: str,
                 rows_name: str = "n_rows", entities_name: str = "n_entities") -> DataFrame:
    """Rows and distinct entities after each named stage, in order."""
    parts = []
    for i, (name, df) in enumerate(stages, start=1):
        parts.append(df.agg(F.lit(i).alias("stage_order"), F.lit(name).alias("stage"),
                            F.count(F.lit(1)).alias(rows_name),
                            F.count_distinct(col_of(key)).alias(entities_name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_balance(df: DataFrame, label: str, key: str | None = None,
                  level: str = "row") -> DataFrame:
    """Count and share per label value, over rows or over distinct entities."""
    base = df.select(key, label).distinct() if key else df.select(label)
    counts = base.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # One row per label value: a bounded table, so a global window is cheap.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(F.lit(level).alias("level"), col_of(label), "n",
                         (F.col("n") / total).alias("share"))


def flag_prevalence(df: DataFrame, cols: Mapping[str, str], name: str = "group_name",
                    count_name: str = "n_stays") -> DataFrame:
    """Number of rows with each flag set; ``cols`` maps output names to flag columns."""
    sums = df.agg(*[F.coalesce(F.sum(col_of(c)), F.lit(0)).cast("long").alias(f"f{i}")
                    for i, c in enumerate(cols.values())])
    stack = ", ".join(f"'{n}', f{i}" for i, n in enumerate(cols))
    return sums.selectExpr(f"stack({len(cols)}, {stack}) as ({name}, {count_name})")


def length_distribution(seqs: DataFrame, length: str = "length", label: str | None = None,
                        key: str = "n_entities") -> DataFrame:
    """Entities per sequence length (and label), beside the mean length per label."""
    by = [length] + ([label] if label else [])
    counts = seqs.groupBy(*by).agg(F.count(F.lit(1)).alias(key))
    if not label:
        return counts
    means = seqs.groupBy(label).agg(F.avg(length).alias("mean_length"))
    return counts.join(means, label, "left")
