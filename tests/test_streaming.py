"""Streams end where the batch jobs end, and restarts do not count twice."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from timelines.plans.clinical import ClinicalJobs
from timelines.plans.risk import stepwise_risk_scores
from timelines.streaming.daily_panel import streaming_daily_panel
from timelines.streaming.stepwise import streaming_stepwise_scores


def test_streaming_daily_panel_equals_batch(spark, sf0001):
    s = streaming_daily_panel(spark, sf0001)
    jobs = ClinicalJobs.of(spark, sf0001)
    late = F.timestamp_diff("MICROSECOND", F.col("chart_time"), F.col("store_time")) > 86_400_000_000
    rows = jobs.cleaned.join(jobs.ingested.select("row_id", "store_time"), "row_id").filter(
        ~late & F.col("value_num").isNotNull())
    batch = rows.groupBy("stay_id", "chart_date", "feature").agg(
        F.min(F.struct("chart_time", "row_id", "value_num"))["value_num"].alias("value"))
    assert s.exceptAll(batch).count() == 0 and batch.exceptAll(s).count() == 0
    again = streaming_daily_panel(spark, sf0001)
    assert again.count() == s.count()


def test_order_and_number_of_files_do_not_matter(spark, sf0001, tmp_path):
    whole = streaming_daily_panel(spark, sf0001)
    shutil.copy(os.path.join(sf0001, "item_dictionary.parquet"), tmp_path)
    log = spark.read.parquet(os.path.join(sf0001, "chart_events.parquet"))
    path = str(tmp_path / "chart_events.parquet")
    log.orderBy(F.col("store_time").desc()).coalesce(1).limit(10_000).write.parquet(path)
    first = streaming_daily_panel(spark, str(tmp_path))
    assert first.count() > 0
    left = log.exceptAll(spark.read.parquet(path))
    left.repartition(6).write.mode("append").parquet(path)
    parts = streaming_daily_panel(spark, str(tmp_path))
    assert parts.exceptAll(whole).count() == 0 and whole.exceptAll(parts).count() == 0


def test_streaming_stepwise_equals_batch(spark, sf0001):
    s = streaming_stepwise_scores(spark, sf0001)
    b = stepwise_risk_scores(spark, sf0001).select("HADM_ID", "step", "risk", "cls")
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0
