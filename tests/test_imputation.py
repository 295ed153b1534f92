"""Chained equations against a plain row-by-row version."""

import math

import numpy as np
import pytest

from timelines.operators.imputation import chained_weights, fill_gaps
from timelines.plans import clinical
from timelines.plans import presets as P


def plain_fill(table, rounds=400):
    """Column by column, least squares over all rows; ``table`` has NaN for gaps."""
    gaps, out = np.isnan(table), np.where(np.isnan(table), np.nanmean(table, axis=0), table)
    for _ in range(rounds):
        for j in range(table.shape[1]):
            x = np.column_stack([np.ones(len(out)), np.delete(out, j, axis=1)])
            slopes = np.linalg.lstsq(x[~gaps[:, j]], out[~gaps[:, j], j], rcond=None)[0]
            out[gaps[:, j], j] = x[gaps[:, j]] @ slopes
    return out


def test_estimates_equal_a_plain_version(spark):
    draw = np.random.default_rng(7)
    base = draw.normal(size=(600, 2))
    table = np.column_stack([base @ draw.normal(size=2) + 0.4 * draw.normal(size=600) for _ in range(4)]) * [1, 10, 0.1, 500] + [0, 80, 7, 9000]
    table[draw.random(table.shape) < 0.2] = np.nan
    rows = [(i, *(None if math.isnan(v) else float(v) for v in r)) for i, r in enumerate(table)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double")
    found = fill_gaps(df, ["a", "b", "c", "d"]).orderBy("id").collect()
    got, want = np.array([r[1:5] for r in found]), plain_fill(table)
    assert np.allclose((got - want) / np.nanstd(table, axis=0), 0, atol=1e-6)
    assert (got[~np.isnan(table)] == table[~np.isnan(table)]).all()
    assert [r.n_filled for r in found] == np.isnan(table).sum(axis=1).tolist()


def test_odd_columns_and_rows(spark):
    rows = [(1, 2.0, None, 5.0), (2, None, None, 5.0), (3, float("nan"), None, None), (4, 4.0, None, 5.0), (4, 4.0, None, 5.0)]
    df = spark.createDataFrame(rows, "n_filled_before int, a double, nothing double, constant double")
    found = fill_gaps(df, ["a", "nothing", "constant"]).orderBy("n_filled_before").collect()
    assert all(r.nothing is None for r in found) and [r.n_filled for r in found] == [1, 2, 3, 1, 1]
    assert found[1].a == pytest.approx(10 / 3) and found[2].constant == pytest.approx(5)
    assert fill_gaps(df.limit(0), ["a"]).count() == 0
    with pytest.raises(ValueError):
        fill_gaps(df, ["a"] * 13)


def test_unsettled_estimates_raise_an_error():
    has, sums = np.array([[True, True], [True, False], [False, True]]), np.array([np.diag([9.0, 9, 9]) + 1] * 3)
    with pytest.raises(ArithmeticError):
        chained_weights(has, sums, np.ones((3, 2)), most_rounds=1)


def test_stay_days_keep_their_rows_and_values(spark, sf0001):
    days = dict(clinical.ClinicalJobs.of(spark, sf0001).cohort_steps)["non_negative"].toPandas().set_index(["stay_id", "chart_date"]).sort_index()
    found = clinical.imputed_stay_days(spark, sf0001).toPandas().set_index(["stay_id", "chart_date"]).sort_index()
    assert found.index.equals(days.index)
    before, after = days[P.COHORT_MEASUREMENTS].to_numpy(float), found[P.COHORT_MEASUREMENTS].to_numpy(float)
    given = ~np.isnan(before)
    assert (before[given] == after[given]).all() and (found["n_filled"] == (~given).sum(axis=1)).all()
    assert np.isnan(after).any(axis=0).tolist() == (~given.any(axis=0)).tolist()
    rates = {r.complete: r for r in clinical.death_rate_by_completeness(spark, sf0001).collect()}
    complete = found[found["n_filled"] == 0]
    assert rates[True].n_rows == len(complete) and rates[True].death_rate == pytest.approx(complete["DEATH"].mean())
    assert sum(r.n_rows for r in rates.values()) == len(days)
