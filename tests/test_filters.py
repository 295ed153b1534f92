"""Row filters on small rows built here."""

from __future__ import annotations

from timelines.operators import filters as PF


def test_zscore_filter_bounds(spark):
    keep = spark.createDataFrame([(0.0,)] * 16 + [(100.0,)], "x double")
    assert PF.zscore_filter(keep, ["x"], 4.0).count() == 17
    drop = spark.createDataFrame([(0.0,)] * 17 + [(100.0,)], "x double")
    assert PF.zscore_filter(drop, ["x"], 4.0).count() == 17


def test_zscore_filter_constant_and_null_pass(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, 2.0), (1.0, 3.0)], "a double, b double")
    assert PF.zscore_filter(df, ["a", "b"], 4.0).count() == 3


def test_drop_negative_rows_lets_null_pass(spark):
    df = spark.createDataFrame([(1, -1.0, "x"), (2, None, "y"), (3, 0.0, None)], "id int, v double, s string")
    assert sorted(r["id"] for r in PF.drop_negative_rows(df).collect()) == [2, 3]


def test_exclude_flagged_keeps_null(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "id int, f int")
    assert sorted(r["id"] for r in PF.exclude_flagged(df, "f").collect()) == [2, 3]


def test_semi_and_anti_joins(spark):
    rows = spark.createDataFrame([(1,), (2,), (2,), (3,)], "k int")
    ids = spark.createDataFrame([(2,), (2,)], "k int")
    assert PF.keep_entities(rows, ids, "k").count() == 2
    assert PF.drop_entities(rows, ids, "k").count() == 2
