"""Estimates of missing measurements by chained regression equations.

In every round each column is regressed on the others, and its gaps take the predictions. A row's
estimates stay linear in the values that it has, with the same weights for all rows that lack the same
columns. So the rounds need only sums of products per pattern of missing columns: Spark forms them in
one pass, the equations are solved on these small tables, and a second pass fills the gaps.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timelines.sources.stages import scratch_table

#: Columns that can be filled together; each doubles the number of possible patterns.
MOST_COLUMNS = 12


def chained_weights(patterns: np.ndarray, sums: np.ndarray, largest: np.ndarray, tolerance: float = 1e-9,
                    most_rounds: int = 10_000) -> np.ndarray:
    """Weights (pattern, column, constant and columns) that turn standardised rows with gaps at 0 into full ones.

    ``patterns`` tells which columns are present, ``sums`` holds each pattern's sums of products of the
    constant 1 and the columns, and ``largest`` the columns' largest absolute values. Finished when a round
    can change no row's estimate by more than ``tolerance`` standard deviations; raises an error if that
    doesn't happen in ``most_rounds``.
    """
    count, size = patterns.shape
    weights = np.zeros((count, size + 1, size + 1))
    weights[:, 0, 0] = 1
    weights[:, range(1, size + 1), range(1, size + 1)] = patterns
    reach = np.hstack([np.ones((count, 1)), largest])
    for _ in range(most_rounds):
        before = weights.copy()
        for column in range(size):
            has, others = patterns[:, column], np.delete(np.arange(size + 1), column + 1)
            if has.all():
                continue
            full = (weights[has] @ sums[has] @ weights[has].transpose(0, 2, 1)).sum(axis=0)
            slopes = np.linalg.lstsq(full[np.ix_(others, others)], full[others, column + 1], rcond=1e-12)[0]
            weights[~has, column + 1] = np.einsum("o,pow->pw", slopes, weights[~has][:, others])
        if (np.einsum("pcw,pw->pc", np.abs(weights - before), reach) <= tolerance).all():
            return weights[:, 1:]
    raise ArithmeticError(f"the estimates still change after {most_rounds} rounds")


def _present(column: str) -> Column:
    value = F.col(column).cast("double")
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def fill_gaps(df: DataFrame, columns: Sequence[str], filled: str = "n_filled") -> DataFrame:
    """``df`` with the missing values of ``columns`` estimated from each other, and their number per row in ``filled``.

    Gaps start at their column's mean; linear regressions with an intercept, each fitted on the rows where
    its column is present, replace them round after round until they settle. Present values are kept as
    doubles; estimates are neither rounded nor clipped. Values that aren't finite count as missing. A column
    without any value stays null and explains nothing. Rows without any value get what the equations settle
    on for such rows.
    """
    if len(columns) > MOST_COLUMNS:
        raise ValueError(f"at most {MOST_COLUMNS} columns can be filled together")
    df = scratch_table(df)
    values = {c: F.when(_present(c), F.col(c).cast("double")) for c in columns}
    row = df.agg(*[f(v).alias(f"{name}_{i}") for i, v in enumerate(values.values())
                   for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    used = [i for i in range(len(columns)) if row[f"mean_{i}"] is not None]
    means = {i: row[f"mean_{i}"] for i in used}
    spreads = {i: row[f"spread_{i}"] or 1.0 for i in used}
    names = list(columns)
    scaled = {i: F.coalesce((values[names[i]] - means[i]) / spreads[i], F.lit(0.0)) for i in used}
    pattern = reduce(add, (F.when(_present(c), 1 << i).otherwise(0) for i, c in enumerate(names)), F.lit(0))
    n_filled = F.lit(len(names)) - F.bit_count(pattern)
    if not used:
        return df.select(*[F.lit(None).cast("double").alias(c) if c in names else F.col(c) for c in df.columns], n_filled.alias(filled))

    terms = [F.lit(1.0), *(F.col(f"z{i}") for i in used)]
    pairs = [(a, b) for a in range(len(terms)) for b in range(a, len(terms))]
    found = (df.select(pattern.alias("pattern"), *[scaled[i].alias(f"z{i}") for i in used]).groupBy("pattern")
             .agg(F.array(*[F.sum(terms[a] * terms[b]) for a, b in pairs]).alias("sums"),
                  F.array(*[F.max(F.abs(t)) for t in terms[1:]]).alias("largest")).collect())
    sums = np.zeros((len(found), len(terms), len(terms)))
    for (a, b), total in zip(pairs, np.array([r.sums for r in found]).T):
        sums[:, a, b] = sums[:, b, a] = total
    codes = np.array([r.pattern for r in found])
    has = (codes[:, None] >> np.array(used) & 1).astype(bool)
    weights = chained_weights(has, sums, np.array([r.largest for r in found]))

    # One row per pattern, so at most 2 ** MOST_COLUMNS.
    table = df.sparkSession.createDataFrame([(int(c), w.ravel().tolist()) for c, w in zip(codes, weights)], "__pattern int, __weights array<double>")

    def estimate(place: int) -> Column:
        start = place * len(terms)
        z = reduce(add, (F.col("__weights")[start + 1 + k] * scaled[i] for k, i in enumerate(used)), F.col("__weights")[start])
        return z * spreads[used[place]] + means[used[place]]

    full = {c: F.coalesce(values[c], estimate(used.index(i))) if i in used else F.lit(None).cast("double") for i, c in enumerate(names)}
    return (df.join(F.broadcast(table), pattern == F.col("__pattern"))
            .select(*[full[c].alias(c) if c in full else df[c] for c in df.columns], n_filled.alias(filled)))
