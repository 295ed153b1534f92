"""Step-by-step registry risk as daily rows arrive, with state per patient.

Daily rows are streamed and joined to the static patient table; the cohort
rules of the registry build apply row by row (complete patients with a known
outcome, complete measurements, days after admission and before the cap).
Per patient the state keeps its distinct steps so far, sorted by date.  A row
arriving out of order is inserted in place, and every step from there on is
rescored and emitted again, so the latest emitted version of each
(patient, step) always equals the batch score over the rows seen.  A
patient's steps are bounded by the day cap, so the state stays small.  It is kept for
good: a row may come late by any time and still finds the steps before it.

Each micro-batch's output goes to ``updates/batch=<id>`` (rewritten on
replay after a restart); the result keeps the latest version of each step.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from timelines.operators import filters as PF
from timelines.plans import presets as P
from timelines.plans.registry import _REQUIRED_PATIENT_COLUMNS
from timelines.session import apply_required_conf, ship_package
from timelines.sources.stages import _Fs
from timelines.sources.tables import read_stream, read_table, table_path
from timelines.streaming.daily_panel import stream_root

LOW_SAO2 = 92.0

_OUT_SCHEMA = "HADM_ID string, step int, risk double, cls int, version long"
_STATE_SCHEMA = "steps string, version long"


def _sort_key(step: list) -> tuple:
    return tuple(step)


def score_patient(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
                  ) -> Iterator[pd.DataFrame]:
    """Merge a patient's new rows into its sorted steps and rescore from the first change."""
    (pin,) = key
    if state.exists:
        steps_json, version = state.get
        steps = [tuple(s) for s in json.loads(steps_json)]
    else:
        steps, version = [], 0
    known = set(steps)
    old = list(steps)
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            step = tuple([int(row.date_daily), int(row.Day)] + [float(v) for v in row[3:]])
            if step not in known:
                known.add(step)
                steps.append(step)
    steps.sort(key=_sort_key)
    first_change = next((i for i, (a, b) in enumerate(zip(old, steps)) if a != b),
                        min(len(old), len(steps)))
    version += 1
    state.update((json.dumps(steps), version))
    sao2_at = 2 + P.REGISTRY_FEATURES.index("SaO2")
    low = 0
    rows = []
    for i, s in enumerate(steps):
        low += 1 if s[sao2_at] < LOW_SAO2 else 0
        if i >= first_change:
            risk = low / (i + 1)
            rows.append((pin, i + 1, risk, int(risk > 0.5), version))
    if rows:
        yield pd.DataFrame(rows, columns=["HADM_ID", "step", "risk", "cls", "version"])


def run_stepwise_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int = 1000) -> str:
    """Consume the daily registry rows as a stream; returns the folder of updates."""
    apply_required_conf(spark)
    ship_package(spark)
    fs, path = _Fs(spark), table_path(data_dir, "registry_daily")
    # A folder grows by new files. When a table of one file or the patient table changes, all is read anew.
    replaced = [fs.signature(p) for p in (path, table_path(data_dir, "registry_patients")) if p != path or not fs.is_dir(p)]
    root = root or stream_root(spark, "stepwise_scores", data_dir, P.settings(), replaced)
    pats = read_table(spark, data_dir, "registry_patients")
    pats = PF.complete_cases(PF.exclude_flagged(pats, "final_outcome_unknown"),
                             _REQUIRED_PATIENT_COLUMNS)
    pats = pats.select("pin", F.col("weight").alias("Weight_kg"),
                       F.col("age_five_year_intervals").alias("AGE"),
                       F.col("sex").eqNullSafe("Male").cast("int").alias("GENDER"),
                       F.col("comorbidity_obesity").alias("Obesity"),
                       F.col("comorbidity_asthma").alias("Asthma"),
                       F.col("comorbidity_chronic_cardiac_disease").alias("Heart_disease"),
                       F.col("comorbidity_chronic_kidney_disease").alias("Chronic_Kidney_Disease"))
    daily = read_stream(spark, data_dir, "registry_daily", max_files_per_trigger)
    daily = PF.complete_cases(daily, P.REGISTRY_DAILY_MEASUREMENTS)
    daily = daily.filter((F.col("day") > 0) & (F.col("day") < P.REGISTRY_MAX_DAY))
    rows = daily.join(pats, "pin").select(
        F.col("pin").alias("HADM_ID"), F.unix_date("date_daily").alias("date_daily"),
        F.col("day").alias("Day"),
        *[F.col(src).cast("double").alias(dst) for src, dst in (
            ("serum_creatinine", "Creatinine"), ("haemoglobin", "Haemoglobin"),
            ("platelet_count", "Platelet_count"), ("glucose", "glucose"), ("sao2", "SaO2"),
            ("systolic_pressure", "systolic_pressure"),
            ("diastolic_pressure", "diastolic_pressure"),
            ("blood_urea_nitrogen", "blood_urea_nitrogen"), ("ph", "pH"))],
        *[F.col(c).cast("double") for c in ("Weight_kg", "AGE", "GENDER", "Obesity", "Asthma",
                                             "Heart_disease", "Chronic_Kidney_Disease")])
    scored = rows.groupBy("HADM_ID").applyInPandasWithState(
        score_patient, _OUT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    updates = f"{root}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    q = (scored.writeStream.outputMode("append").foreachBatch(write_batch)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return updates


def streaming_stepwise_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carried risk per registry step once the streamed daily rows are consumed."""
    updates = run_stepwise_stream(spark, data_dir)
    if not _Fs(spark).exists(updates):
        return spark.createDataFrame([], "HADM_ID string, step int, risk double, cls int")
    latest = spark.read.parquet(updates).groupBy("HADM_ID", "step").agg(
        F.max_by(F.struct("risk", "cls"), F.struct("version", "batch")).alias("r"))
    return latest.select("HADM_ID", "step", "r.risk", "r.cls")
