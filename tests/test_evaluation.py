"""Metrics on a small scored table built here."""

from __future__ import annotations

import pytest

from timelines.operators import evaluation as EV


@pytest.fixture
def scored(spark):
    rows = [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.8), (1, 0.3)]
    df = spark.createDataFrame(rows, "label int, score double")
    from pyspark.sql import functions as F
    return df.withColumn("cls", (F.col("score") > 0.5).cast("int"))


def test_accuracy_and_report(scored):
    assert EV.accuracy(scored).first()["accuracy"] == pytest.approx(0.6)
    rep = {r["class"]: r for r in EV.classification_report(scored).collect()}
    assert rep["1"]["f1"] == pytest.approx(0.5)
    assert rep["1"]["precision"] == pytest.approx(1.0) and rep["1"]["recall"] == pytest.approx(1 / 3)
    assert rep["accuracy"]["f1"] == pytest.approx(0.6) and rep["accuracy"]["recall"] is None
    assert rep["macro avg"]["support"] == 5
    assert rep["weighted avg"]["f1"] == pytest.approx((2 * 0.666666666 + 3 * 0.5) / 5, rel=1e-6)


def test_undefined_ratios_are_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, cls int")
    rep = {r["class"]: r for r in EV.classification_report(df).collect()}
    assert (rep["1"]["precision"], rep["1"]["recall"], rep["1"]["f1"]) == (0.0, 0.0, 0.0)


def test_auc_needs_both_classes(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "label int, score double")
    assert EV.roc_auc(df).first()["auc"] is None


def test_class_weight_and_mse(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (0,), (1,)], "y int")
    r = EV.class_weight_row(df, "y", "train").first()
    assert (r["n_neg"], r["n_pos"], r["pos_weight"]) == (4, 1, 2.0)
    s = spark.createDataFrame([(1, 0.5), (0, 0.5)], "label int, risk double")
    assert EV.mean_squared_error(s).first()["mse"] == pytest.approx(0.25)


def test_run_stability_drops_overfit_runs(spark):
    runs = spark.createDataFrame([(1, 0.9, 0.8), (2, 0.81, 0.8), (3, 0.7, 0.75)],
                                 "run int, train_accuracy double, test_accuracy double")
    got = {r["scope"]: r for r in EV.run_stability(runs, 0.02).collect()}
    assert got["all"]["n_runs"] == 3 and got["not_overfit"]["n_runs"] == 2
