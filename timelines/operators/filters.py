"""Projections, row filters and entity joins.

Everything here is a narrow transformation or an equality join, expressed with
built-in expressions so Catalyst can push filters and column pruning down to
the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timelines.functions.scalars import col_of, null_non_finite

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, _NUMERIC) and f.name not in skip]


def select_features(df: DataFrame, keep: Sequence[str] | None = None,
                    drop: Sequence[str] = ()) -> DataFrame:
    """Keep the listed columns (in that order) or drop some."""
    out = df.select(*[col_of(c) for c in keep]) if keep is not None else df
    return out.drop(*drop) if drop else out


def harmonize(df: DataFrame, mapping: Mapping[str, str], keep_unmapped: bool = True) -> DataFrame:
    """Rename columns to a shared schema; optionally keep only the mapped ones."""
    renamed = df.withColumnsRenamed(dict(mapping))
    if keep_unmapped:
        return renamed
    return renamed.select(*[col_of(v) for v in mapping.values()])


def keep_items(df: DataFrame, col: str, ids: Iterable) -> DataFrame:
    """Rows whose ``col`` is one of ``ids``."""
    return df.filter(col_of(col).isin(list(ids)))


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no NULL among ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def exclude_flagged(df: DataFrame, flag: str) -> DataFrame:
    """Drop rows whose flag is 1; a NULL flag is kept."""
    return df.filter(~col_of(flag).eqNullSafe(F.lit(1)))


def restrict_days(df: DataFrame, day: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows with lo < day < hi (either bound optional)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col_of(day) > F.lit(lo))
    if hi is not None:
        cond = cond & (col_of(day) < F.lit(hi))
    return df.filter(cond)


def null_non_finite_cols(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN and infinities into NULL in floating columns."""
    names = cols or [f.name for f in df.schema.fields
                     if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: null_non_finite(c) for c in names})


def drop_negative_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any numeric column is negative; NULL passes."""
    names = list(cols) if cols is not None else numeric_columns(df)
    cond = F.lit(True)
    for c in names:
        cond = cond & F.coalesce(col_of(c) >= 0, F.lit(True))
    return df.filter(cond)


def fill_flags(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing 0/1 flags become 0."""
    return df.fillna(0, subset=list(cols))


def column_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample deviation of each column, from one aggregate (bounded result)."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(col_of(c)).alias(f"m{i}"), F.stddev_samp(col_of(c)).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def zscore_filter(df: DataFrame, cols: Sequence[str], limit: float = 4.0,
                  inclusive: bool = False,
                  moments: Mapping[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Keep rows within ``limit`` sample deviations of the mean on every column.

    The means and deviations come from one aggregate over ``df``; they are a
    handful of numbers, inlined as literals into the filter.  A column with a
    zero or undefined deviation passes every row; a NULL value passes.
    """
    stats = moments if moments is not None else column_moments(df, cols)
    cond = F.lit(True)
    for c in cols:
        mean, sd = stats[c]
        if mean is None or sd is None or sd == 0 or sd != sd:
            continue
        z = F.abs(col_of(c) - F.lit(mean)) / F.lit(sd)
        ok = (z <= F.lit(limit)) if inclusive else (z < F.lit(limit))
        cond = cond & F.coalesce(ok, F.lit(True))
    return df.filter(cond)


def keep_entities(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose entity appears in ``ids`` (semi join)."""
    return df.join(ids.select(key), key, "left_semi")


def drop_entities(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose entity does not appear in ``ids`` (anti join)."""
    return df.join(ids.select(key), key, "left_anti")


def attach(df: DataFrame, dim: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner join to a table with one row per key."""
    return df.join(dim, key, "inner")


def attach_optional(df: DataFrame, dim: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left join to a table with one row per key; unmatched rows keep NULLs."""
    return df.join(dim, key, "left")


def derive(df: DataFrame, formulas: Mapping[str, tuple]) -> DataFrame:
    """Add each derived column whose required input columns all exist.

    ``formulas`` maps a name to (function, input names); the function takes
    the input columns and returns a Column.
    """
    have = set(df.columns)
    add = {name: fn(*[col_of(i) for i in inputs]) for name, (fn, inputs) in formulas.items()
           if all(i in have for i in inputs)}
    return df.withColumns(add) if add else df
