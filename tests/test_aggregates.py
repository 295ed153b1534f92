"""Pivots, profiles and sequences on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from timelines.operators import aggregates as AG
from timelines.operators import profile as PR
from timelines.operators import sequences as WN


def _ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def test_daily_panel_first_value_by_time_then_row(spark):
    # Made-up chart rows: a heart rate charted twice on one day out of time order,
    # an unparseable value, a later valid one and a repeated copy.
    rows = [(1, 10, "HR", _ts("2100-01-01 23:00:00"), 90.0),
            (2, 10, "HR", _ts("2100-01-01 21:00:00"), 80.0),
            (3, 10, "HR", _ts("2100-01-02 06:00:00"), None),
            (4, 10, "HR", _ts("2100-01-02 07:00:00"), 85.0),
            (4, 10, "HR", _ts("2100-01-02 07:00:00"), 85.0),
            (5, 10, "Weight kg", _ts("2100-01-01 21:00:00"), 80.0)]
    df = spark.createDataFrame(rows, "row_id long, stay_id long, feature string, t timestamp_ntz, v double")
    df = df.withColumn("d", F.to_date("t"))
    by_time = AG.daily_panel(df, "stay_id", "d", "feature", "v", ["HR", "Weight kg", "RR"], ["t", "row_id"])
    got = {(r["d"].day): (r["HR"], r["Weight_kg"], r["RR"]) for r in by_time.collect()}
    assert got == {1: (80.0, 80.0, None), 2: (85.0, None, None)}
    by_row = AG.daily_panel(df, "stay_id", "d", "feature", "v", ["HR"], ["row_id"])
    assert {r["d"].day: r["HR"] for r in by_row.collect()} == {1: 90.0, 2: 85.0}


def test_daily_panel_deals_rows_out_once(spark):
    df = spark.range(100).selectExpr("id row_id", "id % 7 stay_id", "id % 3 d", "'HR' feature", "id * 1.0D v", "id % 5 t")
    panel = AG.daily_panel(df, "stay_id", "d", "feature", "v", ["HR", "RR"], ["t", "row_id"])
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_completeness_curve_example(spark):
    days = [("a", 1), ("b", 1), ("d", 1), ("b", 2), ("c", 2), ("a", 3), ("b", 3), ("c", 3), ("a", 4)]
    df = spark.createDataFrame([(d, it) for it, d in days], "day int, item string").withColumn("k", F.lit(1))
    curve = PR.completeness_curve(df, "k", "day", "item", max_k=5).orderBy("k").collect()
    assert [r["n_days"] for r in curve] == [4, 3, 2, 1, 0, 0]


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    r = PR.describe(df, ["x"]).first()
    assert (r["q25"], r["median"], r["q75"]) == (1.75, 2.5, 3.25)
    assert r["sd"] == pytest.approx(1.2909944, rel=1e-6)


def test_histogram_bins_close_the_last(spark):
    df = spark.createDataFrame([("x", 0.0, 0), ("x", 1.0, 0), ("x", 2.0, 0)], "feature string, value double, y int")
    got = {r["bin"]: r["n"] for r in PR.histogram_by_label(df, "y", 2, skip_unit_range=False).collect()}
    assert got == {1: 1, 2: 2}


def test_correlation_guards_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    got = {(r["feature_a"], r["feature_b"]): r["corr"]
           for r in PR.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None
    assert got[("a", "b")] == pytest.approx(0.9933992677987828)
    assert got[("a", "b")] == got[("b", "a")]


def test_sequences_round_trip(spark):
    rows = [("p1", 3, 1.0, 2.0, 1), ("p1", 1, 3.0, 4.0, 1), ("p2", 5, 5.0, 6.0, 0)]
    df = spark.createDataFrame(rows, "k string, d int, a double, b double, y int")
    idx = WN.index_steps(df, "k", ["d"])
    seqs = WN.to_sequences(idx, "k", ["a", "b"], "y")
    padded = WN.pad_sequences(seqs, 2)
    got = {r["k"]: (r["length"], r["x"]) for r in padded.collect()}
    assert got["p1"] == (2, [[3.0, 4.0], [1.0, 2.0]])
    assert got["p2"] == (1, [[5.0, 6.0], [0.0, 0.0]])
    back = {(r["k"], r["step"]): (r["a"], r["b"]) for r in WN.from_sequences(padded, "k", ["a", "b"]).collect()}
    assert back == {("p1", 1): (3.0, 4.0), ("p1", 2): (1.0, 2.0), ("p2", 1): (5.0, 6.0)}


def test_truncate_keeps_short_entities_whole(spark):
    df = spark.createDataFrame([("a", d) for d in range(1, 8)] + [("b", 1), ("b", 2)], "k string, d int")
    idx = WN.index_steps(df, "k", ["d"])
    got = sorted((r["k"], r["d"], r["step"]) for r in WN.truncate(idx, 5, "last").collect())
    assert got == [("a", d, d - 2) for d in range(3, 8)] + [("b", 1, 1), ("b", 2, 2)]


def test_code_flags_exact_text(spark):
    df = spark.createDataFrame([(1, "5851"), (1, " 5851"), (2, None), (3, "27800"), (3, "27800")],
                               "s int, c string")
    got = {r["s"]: (r["A"], r["B"]) for r in AG.code_flags(df, "s", "c", {"A": ["5851"], "B": ["27800"]}).collect()}
    assert got == {1: (1, 0), 3: (0, 1)}


def test_histogram_bins_hold_values_from_their_lower_edge_on(spark):
    rows = [("x", float(v), 0) for v in range(60, 127)]
    out = PR.histogram_by_label(spark.createDataFrame(rows, "feature string, value double, label int"), "label", 22).collect()
    assert sum(r.n for r in out) == 67
    for r in out:
        inside = [v for _, v, _ in rows if r.bin_lo <= v and (v < r.bin_hi or r.bin == 22)]
        assert r.n == len(inside)
