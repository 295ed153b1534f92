"""Coverage and distribution profiles: counts, quantiles, histograms, correlations.

Each profile is one or two aggregates.  Where a later step needs a few
numbers from an earlier one (means and deviations for a trim, the range for
bins) those numbers are fetched as one small row and inlined as literals.
Wide-to-long reshaping uses ``stack`` inside the scan, never a union of scans.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timelines.functions.scalars import col_of
from timelines.operators.ordering import running_total, small_row_number
from timelines.session import ship_package


def unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str], names: Sequence[str] | None = None,
            var: str = "feature", value: str = "value") -> DataFrame:
    """Wide columns to long (ids..., feature, value) rows, cast to double."""
    names = list(names or cols)
    return df.unpivot(list(ids), [col_of(c).cast("double").alias(n) for c, n in zip(cols, names)],
                      var, value)


def top_items(counts: DataFrame, item: str, n: str, k: int) -> DataFrame:
    """The k largest counts, ties by item ascending, ranked from 1 (bounded result)."""
    top = counts.orderBy(F.col(n).desc(), F.col(item).asc()).limit(k)
    return small_row_number(top, [F.col(n).desc(), F.col(item).asc()], "rank")


def item_frequency(df: DataFrame, item: str = "item_id") -> DataFrame:
    """Rows per item."""
    return df.groupBy(item).agg(F.count(F.lit(1)).alias("n_rows"))


def item_day_coverage(df: DataFrame, key: str, date: str, item: str = "item_id") -> DataFrame:
    """Distinct entity-days on which each item occurs."""
    return df.select(key, date, item).distinct().groupBy(item).agg(
        F.count(F.lit(1)).alias("n_days"))


def completeness_curve(df: DataFrame, key: str, date: str, item: str = "item_id",
                       max_k: int = 99) -> DataFrame:
    """Entity-days holding all of the k best-covered items, k = 0 .. max_k.

    Items are ranked by coverage (ties by id); only the top ``max_k`` matter,
    so each entity-day carries at most ``max_k`` ranks.  The number of leading
    ranks 1, 2, ... present on a day is its completeness; the curve counts the
    days reaching each k.  It stays long: no item pivot.
    """
    days = df.select(key, date, item).distinct()
    coverage = days.groupBy(item).agg(F.count(F.lit(1)).alias("n_days"))
    ranks = top_items(coverage, item, "n_days", max_k).select(item, "rank")
    ranked = days.join(F.broadcast(ranks), item, "left")
    per_day = ranked.groupBy(key, date).agg(
        F.sort_array(F.collect_set(F.col("rank"))).alias("ranks"))
    depth = F.size(F.filter("ranks", lambda r, i: r == i + 1))
    hist = per_day.groupBy(depth.alias("depth")).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    ks = spark.range(0, max_k + 1).select(F.col("id").cast("int").alias("k"))
    at = ks.join(hist, ks.k == hist.depth, "left").select(
        "k", F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    # max_k + 1 rows: a bounded table, windowed whole.
    w = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at.select("k", F.sum("n").over(w).cast("long").alias("n_days"))


def non_null_counts(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Present values per column, most present first, ties by name."""
    cols = [c for c in df.columns if c not in set(exclude)]
    sums = df.agg(*[F.count(col_of(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    longf = sums.unpivot([], [F.col(f"c{i}").alias(c) for i, c in enumerate(cols)],
                         "column_name", "n_present")
    return small_row_number(longf, [F.col("n_present").desc(), F.col("column_name").asc()],
                            "rank").select("rank", "column_name", "n_present")


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    The quartiles are exact: values are counted, and their places in the sorted order come
    from running totals over range partitions, so no task holds all distinct values.
    """
    values = unpivot(df.select(*[col_of(c).cast("double").alias(c) for c in cols]), [], cols).where("value IS NOT NULL")
    figures = values.groupBy("feature").agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    placed = running_total(values.groupBy("feature", "value").agg(F.count("*").alias("_times")), ["value"],
                           {"_before": F.col("_times")}, ["feature"], exclusive=True)
    placed = placed.join(figures.select("feature", "n"), "feature")

    def quantile(share: float) -> F.Column:
        place = F.lit(share) * (F.col("n") - 1)

        def at(i):
            return F.max(F.when((F.col("_before") <= i) & (i < F.col("_before") + F.col("_times")), F.col("value")))

        low = at(F.floor(place))
        return low + (at(F.ceil(place)) - low) * F.max(place - F.floor(place))

    quartiles = placed.groupBy("feature").agg(quantile(0.25).alias("q25"), quantile(0.5).alias("median"), quantile(0.75).alias("q75"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return (names.join(figures, "feature", "left").join(quartiles, "feature", "left").fillna({"n": 0})
            .select("feature", "n", "mean", "sd", "min", "q25", "median", "q75", "max"))


def equal_width_bin(x, lo: float, hi: float, bins: int):
    """Bin 1..bins of x on [lo, hi]; the maximum goes to the last bin, a zero range to bin 1."""
    if hi == lo:
        return F.lit(1)
    b = F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)).cast("int") + 1
    return F.least(F.greatest(b, F.lit(1)), F.lit(bins))


def histogram_by_label(long_df: DataFrame, label: str, bins: int, trim_sigma: float | None = None,
                       skip_unit_range: bool = True, feature: str = "feature",
                       value: str = "value") -> DataFrame:
    """Shared equal-width bins per feature, counted per label value.

    ``long_df`` holds (feature, value, label).  With ``trim_sigma`` values more
    than that many sample deviations from the feature mean are dropped first
    (a zero deviation keeps all).  Features whose kept values span exactly 0
    to 1 are skipped when ``skip_unit_range``.
    """
    x = long_df.filter(F.col(value).isNotNull())
    if trim_sigma is not None:
        stats = x.groupBy(feature).agg(F.avg(value).alias("m"), F.stddev_samp(value).alias("s"))
        x = x.join(F.broadcast(stats), feature).filter(
            F.col("s").isNull() | (F.col("s") == 0)
            | (F.abs(F.col(value) - F.col("m")) <= F.lit(trim_sigma) * F.col("s"))
        ).drop("m", "s")
    rng = x.groupBy(feature).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    if skip_unit_range:
        rng = rng.filter(~((F.col("lo") == 0) & (F.col("hi") == 1)))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    j = x.join(F.broadcast(rng), feature)
    raw_bin = F.floor((F.col(value) - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(bins))
    near = F.least(F.greatest(raw_bin.cast("int") + 1, F.lit(1)), F.lit(bins))
    # Rounding can put a value on an edge one bin off; the returned edges decide.
    b = (F.when(F.col("hi") == F.col("lo"), F.lit(1))
         .when((near > 1) & (F.col(value) < F.col("lo") + (near - 1) * width), near - 1)
         .when((near < bins) & (F.col(value) >= F.col("lo") + near * width), near + 1)
         .otherwise(near))
    binned = j.select(feature, b.alias("bin"), label,
                      (F.col("lo") + (b - 1) * width).alias("bin_lo"),
                      F.when(F.col("hi") == F.col("lo"), F.col("hi"))
                      .otherwise(F.col("lo") + b * width).alias("bin_hi"))
    return (binned.groupBy(feature, "bin", label)
            .agg(F.first("bin_lo").alias("bin_lo"), F.first("bin_hi").alias("bin_hi"),
                 F.count(F.lit(1)).alias("n"))
            .select(feature, "bin", "bin_lo", "bin_hi", label, "n"))


def correlation_matrix(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    NULL when fewer than two such rows or either deviation is zero.  Each
    task reduces its rows to pairwise sums with NumPy (counts, sums, squares
    and cross products over rows where both values are present); the
    per-task sums, one small row per task, are added up by Spark and the
    correlations are formed from them, so the data is read once and nothing
    but feature-by-feature tables is shuffled.
    """
    names = list(names or cols)
    m = len(cols)
    src = df.select(*[col_of(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    stats = ("n", "sa", "sb", "saa", "sbb", "sab")
    schema = T.StructType([T.StructField(s, T.ArrayType(T.DoubleType())) for s in stats])

    def partial(batches):
        acc = {s: np.zeros((m, m)) for s in stats}
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            ok = ~np.isnan(x)
            v = np.where(ok, x, 0.0)
            okf = ok.astype(float)
            acc["n"] += okf.T @ okf
            acc["sa"] += v.T @ okf
            acc["sb"] += okf.T @ v
            acc["saa"] += (v * v).T @ okf
            acc["sbb"] += okf.T @ (v * v)
            acc["sab"] += v.T @ v
        yield pd.DataFrame({s: [acc[s].reshape(-1).tolist()] for s in stats})

    ship_package(df.sparkSession)
    parts = src.mapInPandas(partial, schema)
    exploded = parts.select(F.posexplode(F.arrays_zip(*stats)).alias("pos", "z"))
    tot = exploded.groupBy("pos").agg(*[F.sum(f"z.{s}").alias(s) for s in stats])
    n = F.col("n")
    cov = (F.col("sab") - F.col("sa") * F.col("sb") / n)
    va = (F.col("saa") - F.col("sa") * F.col("sa") / n)
    vb = (F.col("sbb") - F.col("sb") * F.col("sb") / n)
    corr = F.when((n >= 2) & (va > 1e-12 * F.greatest(F.col("saa"), F.lit(1e-300)))
                  & (vb > 1e-12 * F.greatest(F.col("sbb"), F.lit(1e-300))),
                  F.least(F.greatest(cov / F.sqrt(va * vb), F.lit(-1.0)), F.lit(1.0)))
    a_idx = (F.col("pos") / m).cast("int")
    b_idx = (F.col("pos") % m).cast("int")
    name_arr = F.array(*[F.lit(x) for x in names])
    diag = a_idx == b_idx
    return tot.select(F.element_at(name_arr, a_idx + 1).alias("feature_a"),
                      F.element_at(name_arr, b_idx + 1).alias("feature_b"),
                      F.when(diag, F.when(corr.isNotNull(), F.lit(1.0))).otherwise(corr).alias("corr"))
