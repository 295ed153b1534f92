"""Column functions on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from timelines.functions import scalars as S


def test_to_number_accepts_only_trimmed_plain_decimals(spark):
    # Made-up raw texts covering the junk seen in measurement logs.
    cases = [("85", 85.0), (" 87 ", 87.0), ("7.38", 7.38), ("-4", -4.0), ("+7", 7.0), (".5", 0.5),
             ("12.", 12.0), ("1e2", 100.0), ("\t3\n", 3.0), ("error", None), ("", None), (" ", None),
             ("NaN", None), ("nan", None), ("Infinity", None), ("-inf", None), ("1d", None),
             ("5f", None), ("0x1p3", None), ("1,200", None), ("98 bpm", None), ("<0.1", None),
             ("９８", None), ("\u00a085", 85.0), ("7\u2007", 7.0), ("\u3000\u20281.5\u0085", 1.5), ("8\u00a05", None),
             ("\u200b85", None), ("---", None), (None, None),
             ("1e999", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    out = S.parse_values(df, "v", "n").collect()
    got = {r["v"]: r["n"] for r in out}
    for text, want in cases:
        assert got[text] == want, text


def test_elapsed_and_calendar_days_of_a_negative_span(spark):
    df = spark.createDataFrame([(dt.datetime(2100, 1, 2, 0, 30), dt.datetime(2100, 1, 1, 23, 30))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(S.elapsed_days("a", "b").alias("e"), S.calendar_days("a", "b").alias("c")).first()
    assert (r["e"], r["c"]) == (-1, -1)


def test_capped_age_keeps_null_and_caps(spark):
    df = spark.createDataFrame([(dt.datetime(1800, 2, 1), dt.datetime(2100, 2, 1)),
                                (dt.datetime(2040, 12, 31), dt.datetime(2100, 1, 1)),
                                (None, dt.datetime(2100, 1, 1))], "b timestamp_ntz, a timestamp_ntz")
    assert [r[0] for r in df.select(S.capped_age("b", "a")).collect()] == [89, 60, None]


def test_flags_ratios_and_classes(spark):
    df = spark.createDataFrame([("M", 80.0, 70.0, 0.5), ("m", 80.0, 0.0, 0.50000001), (None, None, 70.0, 0.4)],
                               "g string, kg double, inch double, p double")
    rows = df.select(S.binary_flag("g", "M").alias("f"), S.bmi("kg", "inch").alias("b"),
                     S.predicted_class("p").alias("c")).collect()
    assert [r["f"] for r in rows] == [1, 0, 0]
    assert rows[0]["b"] == pytest.approx(25.30617, abs=1e-5)
    assert rows[1]["b"] is None and rows[2]["b"] is None
    assert [r["c"] for r in rows] == [0, 1, 0]


def test_first_valid_skips_missing_values(spark):
    df = spark.createDataFrame([(1, 3, None), (1, 1, None), (1, 2, 5.0), (1, 4, 6.0)],
                               "k int, t int, v double")
    r = df.groupBy("k").agg(S.first_valid("v", ["t"]).alias("v")).first()
    assert r["v"] == 5.0


def test_smoking_recode_is_exact(spark):
    df = spark.createDataFrame([("0",), ("Never used",), ("never used",), ("Former",), (None,)], "v string")
    assert [r[0] for r in df.select(S.smoking_recode("v")).collect()] == [0, 0, 1, 1, None]
