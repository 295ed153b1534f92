"""Whole jobs on the small tables and on the odd-rows copy: laws that must hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from timelines.plans import clinical, explain, registry, risk, splits


@pytest.fixture(params=["sf", "odd"])
def source(request, sf001, odd_dir):
    return sf001 if request.param == "sf" else odd_dir


def test_stage_counts_never_rise(spark, source):
    rows = clinical.cohort_stage_counts(spark, source).orderBy("stage_order").collect()
    assert [r["stage"] for r in rows] == ["panel", "non_negative", "complete", "final_day",
                                          "no_outliers"]
    for a, b in zip(rows, rows[1:]):
        assert b["n_rows"] <= a["n_rows"] and b["n_stays"] <= a["n_stays"]
    reg = registry.registry_stage_counts(spark, source).orderBy("stage_order").collect()
    assert reg[1]["n_rows"] <= reg[0]["n_rows"]
    assert reg[3]["n_rows"] <= reg[2]["n_rows"] and reg[4]["n_rows"] <= reg[3]["n_rows"]


def test_log_is_not_sorted_before_its_rows_are_dealt_out(spark, sf0001):
    log = clinical.ClinicalJobs(spark, sf0001, store_root=None).ingested
    plan = log._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange hashpartitioning(row_id"):]
    assert "Sort" not in below[:below.index("FileScan")]


def test_copies_are_dropped_without_aggregating_the_log(spark, sf0001):
    log = clinical.ClinicalJobs(spark, sf0001, store_root=None).ingested
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Exchange hashpartitioning(row_id")]
    assert log.count() == log.select("row_id").distinct().count()


def test_panel_keys_unique_and_cohort_clean(spark, source):
    panel = clinical.build_daily_panel(spark, source)
    assert panel.count() == panel.select("stay_id", "chart_date").distinct().count()
    assert len(panel.columns) == 57
    cohort = clinical.build_cohort(spark, source)
    assert cohort.dropna().count() == cohort.count()


def test_split_is_disjoint(spark, source):
    ov = splits.split_overlap_report(spark, source).collect()
    assert all(r["n_rows_shared"] == 0 for r in ov)


def test_stepwise_last_equals_sequence_score(spark, source):
    steps = risk.stepwise_risk_scores(spark, source)
    last = steps.filter(F.col("step") == F.col("length")).select("HADM_ID", F.col("risk").alias("a"))
    seq = risk.sequence_risk_scores(spark, source).select("HADM_ID", F.col("risk").alias("b"))
    j = last.join(seq, "HADM_ID")
    assert j.filter(F.col("a") != F.col("b")).count() == 0
    assert j.count() == seq.count()


def test_local_accuracy_of_stateful_explainer(spark, source):
    rows = explain.local_accuracy_check(spark, source).filter("explainer = 'stateful'").collect()
    assert all(r["passes"] for r in rows)
    lin = explain.linear_attributions(spark, source)
    assert lin.select("HADM_ID", "step").distinct().count() * 16 == lin.count()


def test_sampled_interaction_within_bound(spark, sf001):
    attr = explain.sampled_interaction_attributions(spark, sf001).toPandas()
    ex = explain.Explained.of(spark, sf001)
    b = ex.background
    vals = ex.test_steps.select("HADM_ID", "step", "Creatinine", "blood_urea_nitrogen").toPandas()
    merged = attr.merge(vals, on=["HADM_ID", "step"])
    bc, bu = b["Creatinine"], b["blood_urea_nitrogen"]
    xc, xu = merged["Creatinine"], merged["blood_urea_nitrogen"]
    g = xc / 100 * xu / 10
    base = bc / 100 * bu / 10
    exact = merged["feature"].map(lambda f: 0.0).astype(float)
    exact[merged.feature == "Creatinine"] = ((xc - bc) * (xu + bu) / 2000)[merged.feature == "Creatinine"]
    exact[merged.feature == "blood_urea_nitrogen"] = ((xu - bu) * (xc + bc) / 2000)[
        merged.feature == "blood_urea_nitrogen"]
    assert ((merged["phi"] - exact).abs() <= 0.02 * ((g - base).abs() + 1e-9)).all()
    assert (merged["base"] - base).abs().max() < 1e-12
