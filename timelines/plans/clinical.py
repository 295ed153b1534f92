"""Intensive-care jobs: raw measurement log to daily panel to model cohort.

``ClinicalJobs`` holds one source folder and builds each stage once per
instance.  When the session names a shared folder (``spark.checkpoint.dir``)
each stage is written there as a table and reused on restart while its inputs
and parameters are unchanged; otherwise the stages stay lazy plans.

Shuffles, in order: one on ``row_id`` to drop repeated copies of log rows,
one on ``(stay_id, chart_date)`` for the daily pivot, small aggregates per stay for the side
tables, and equality joins of the per-stay tables onto the panel, which
adaptive execution turns into broadcasts when they are small.
"""

from __future__ import annotations

import logging
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timelines.functions import scalars as S
from timelines.operators import aggregates as AG
from timelines.operators import filters as PF
from timelines.operators.dictionary import (
    canonicalize, checked_broadcast, feature_names, resolve_dictionary)
from timelines.operators.imputation import fill_gaps
from timelines.plans import presets as P
from timelines.session import apply_required_conf, stage_root
from timelines.sources.stages import StageStore, _Fs
from timelines.sources.tables import import_exports, read_table, table_path

log = logging.getLogger("timelines.clinical")

_AUTO = object()


_JOBS: dict = {}
# Re-entrant: the model jobs look up the clinical and registry jobs while they are being made.
_JOBS_LOCK = threading.RLock()


def jobs_for(cls, spark: SparkSession, data_dir: str):
    """One jobs object per application, source folder and stage namespace.

    Queries of one application share the stages (and the small driver-side
    facts such as the feature list) instead of rebuilding them. Changed files
    in the folder give a new object.
    """
    key = (cls.__name__, spark.sparkContext.applicationId, data_dir,
           spark.conf.get("spark.timelines.stageNamespace", "default"),
           str(_Fs(spark).folder_signature(data_dir)), str(P.settings()))
    with _JOBS_LOCK:
        if key not in _JOBS:
            _JOBS[key] = cls(spark, data_dir)
        return _JOBS[key]


class ClinicalJobs:
    """The stages of the intensive-care build over one folder of tables."""

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "ClinicalJobs":
        return jobs_for(cls, spark, data_dir)

    def __init__(self, spark: SparkSession, data_dir: str, store_root=_AUTO):
        apply_required_conf(spark)
        self.spark = spark
        self.data_dir = data_dir
        root = stage_root(spark) if store_root is _AUTO else store_root
        self.store = StageStore(spark, root)

    # -- sources ---------------------------------------------------------
    def table(self, name: str, cols: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, cols)

    def _inputs(self, *names: str) -> list[str]:
        return [table_path(self.data_dir, n) for n in names]

    @property
    def all_inputs(self) -> list[str]:
        """Every source table the cohort is built from."""
        return self._inputs("chart_events", "item_dictionary", "admissions", "patients",
                            "diagnoses", "procedure_events")

    @cached_property
    def chart_items(self) -> DataFrame:
        """Item id to feature name for chart rows (the later line wins)."""
        return resolve_dictionary(self.table("item_dictionary"), P.CHART_SOURCE)

    @cached_property
    def chart_features(self) -> list[str]:
        """Every chart feature name of the dictionary, sorted: the pivot columns."""
        return feature_names(self.table("item_dictionary"), P.CHART_SOURCE)

    # -- ingest ----------------------------------------------------------
    def _build_ingest(self) -> DataFrame:
        raw = self.table("chart_events")
        listed = checked_broadcast(self.chart_items.select("item_id", F.lit(True).alias("listed")))
        # Rows are dealt out before copies are looked for: they are few, and each task would sort its part of the log twice.
        # Numbering sorted rows passes them on as they are; dropDuplicates would aggregate each of them twice.
        copy = F.row_number().over(Window.partitionBy("row_id").orderBy("row_id"))
        rows = raw.repartition("row_id").withColumn("copy", copy).filter("copy = 1").join(listed, "item_id", "left")
        rows = S.parse_values(rows, "value", "value_num")
        status = (F.when(F.col("listed").isNull(), F.lit("unlisted_item"))
                  .when(F.col("value_num").isNull(), F.lit("unparseable_value"))
                  .otherwise(F.lit("valid")))
        return rows.select("row_id", "stay_id", "item_id", "chart_time", "store_time", "value",
                           "value_num", S.day_of("chart_time").alias("chart_date"),
                           status.alias("status"))

    @cached_property
    def ingested(self) -> DataFrame:
        """The typed log with repeated copies dropped, every row with a status.

        ``status`` is 'valid', 'unlisted_item' or 'unparseable_value'; the
        last two form the quarantine.
        """
        return self.store.materialize("ingest", self._build_ingest, P.settings(),
                                      self._inputs("chart_events", "item_dictionary"), entity="stay_id")

    @cached_property
    def valid_events(self) -> DataFrame:
        return self.ingested.filter(F.col("status") == "valid").drop("status")

    @cached_property
    def quarantine(self) -> DataFrame:
        return self.ingested.filter(F.col("status") != "valid").withColumnRenamed("status", "reason")

    # -- cleaned measurements ---------------------------------------------
    def _build_clean(self) -> DataFrame:
        rows = self.ingested.filter(F.col("value").isNotNull()
                                    & (F.col("status") != "unlisted_item"))
        named = canonicalize(rows, self.chart_items)
        return named.select("row_id", "stay_id", "feature", "chart_time", "chart_date", "value",
                            "value_num")

    @cached_property
    def cleaned(self) -> DataFrame:
        """Named, numeric, dated measurements; unparseable values kept as NULL."""
        return self.store.materialize("clean", self._build_clean, P.settings(),
                                      self._inputs("chart_events", "item_dictionary"), entity="stay_id")

    # -- side tables -----------------------------------------------------
    def _build_stay_details(self) -> DataFrame:
        adm = self.table("admissions", ["stay_id", "person_id", "admit_time", "disch_time",
                                        "death_time"])
        pat = self.table("patients", ["person_id", "gender", "birth_time"])
        j = PF.attach(adm, pat, "person_id")
        return j.select(
            "stay_id", "person_id", "admit_time",
            S.elapsed_days("admit_time", "disch_time").alias("DAYS_TO_DISCH"),
            S.elapsed_days("admit_time", "death_time").alias("DAYS_TO_DEATH"),
            S.event_flag("death_time").alias("DEATH"),
            S.capped_age("birth_time", "admit_time").alias("AGE"),
            F.col("gender").alias("GENDER"))

    @cached_property
    def stay_details(self) -> DataFrame:
        return self.store.materialize("stay_details", self._build_stay_details, P.settings(),
                                      self._inputs("admissions", "patients"), entity="stay_id")

    def _build_first_procedures(self) -> DataFrame:
        kinds = resolve_dictionary(self.table("item_dictionary"), P.PROCEDURE_SOURCE)
        kinds = kinds.filter(F.col("name").isin(P.PROCEDURE_KINDS))
        proc = canonicalize(self.table("procedure_events", ["row_id", "stay_id", "item_id",
                                                            "start_time", "value"]),
                            kinds, feature="kind")
        first = AG.first_occurrence(proc, "stay_id", "kind", "start_time", "value",
                                    P.PROCEDURE_KINDS, ["start_time", "row_id"])
        adm = self.table("admissions", ["stay_id", "admit_time"])
        j = PF.attach_optional(first, adm, "stay_id")
        cols = ["stay_id"]
        for k in P.PROCEDURE_KINDS:
            cols.append(S.calendar_days("admit_time", f"{k}_STARTTIME").alias(f"{k}_DAYSTO"))
            cols.append(F.col(f"{k}_VALUE"))
        return j.select(*cols)

    @cached_property
    def first_procedures(self) -> DataFrame:
        return self.store.materialize("first_procedures", self._build_first_procedures, P.settings(),
                                        self._inputs("procedure_events", "item_dictionary",
                                                   "admissions"), entity="stay_id")

    def _build_diagnosis_flags(self) -> DataFrame:
        diag = self.table("diagnoses", ["stay_id", "icd9_code"])
        flags = AG.code_flags(diag, "stay_id", "icd9_code", P.DIAGNOSIS_GROUPS)
        stays = self.table("admissions", ["stay_id"])
        names = [S.safe_name(g) for g in P.DIAGNOSIS_GROUPS]
        return PF.fill_flags(PF.attach_optional(stays, flags, "stay_id"), names).select(
            "stay_id", *[F.col(n).cast("int").alias(n) for n in names])

    @cached_property
    def diagnosis_flags(self) -> DataFrame:
        return self.store.materialize("diagnosis_flags", self._build_diagnosis_flags, P.settings(),
                                      self._inputs("diagnoses", "admissions"), entity="stay_id")

    # -- daily panel -----------------------------------------------------
    def _build_daily_pivot(self) -> DataFrame:
        return AG.daily_panel(self.cleaned, "stay_id", "chart_date", "feature", "value_num",
                              self.chart_features, ["chart_time", "row_id"])

    @cached_property
    def daily_pivot(self) -> DataFrame:
        return self.store.materialize("daily_pivot", self._build_daily_pivot,
                                      P.settings(), self._inputs("chart_events", "item_dictionary"), entity="stay_id")

    def derive(self, df: DataFrame) -> DataFrame:
        """Add each derived measure whose inputs are all columns of ``df``."""
        fns = {"bmi": S.bmi, "oxygenation_ratio": S.oxygenation_ratio, "compliance": S.compliance}
        return PF.derive(df, {name: (fns[fn], inputs)
                              for name, (fn, inputs) in P.DERIVED_MEASURES.items()})

    def _build_panel(self) -> DataFrame:
        pivot = self.derive(self.daily_pivot)
        details = self.stay_details.drop("person_id")
        j = PF.attach(pivot, details, "stay_id")
        j = PF.attach_optional(j, self.diagnosis_flags, "stay_id")
        flag_names = [S.safe_name(g) for g in P.DIAGNOSIS_GROUPS]
        j = PF.fill_flags(j, flag_names)
        j = PF.attach_optional(j, self.first_procedures, "stay_id")
        features = [S.safe_name(f) for f in self.chart_features]
        derived = [d for d in P.DERIVED_MEASURES if d in pivot.columns]
        proc_cols = [c for k in P.PROCEDURE_KINDS for c in (f"{k}_DAYSTO", f"{k}_VALUE")]
        return j.select(
            "stay_id", "chart_date",
            S.calendar_days("admit_time", "chart_date").alias("Day"),
            *features, *derived,
            "DAYS_TO_DISCH", "DAYS_TO_DEATH", "DEATH", "AGE", "GENDER",
            *flag_names, *proc_cols)

    @cached_property
    def panel(self) -> DataFrame:
        """One wide row per stay and calendar date, with stay-level columns."""
        return self.store.materialize(
            "panel", self._build_panel, P.settings(),
            self._inputs("chart_events", "item_dictionary", "admissions", "patients",
                         "diagnoses", "procedure_events"), entity="stay_id")

    # -- cohort ----------------------------------------------------------
    @cached_property
    def cohort_steps(self) -> list[tuple[str, DataFrame]]:
        """The panel after each cohort rule, in order."""
        panel = self.panel
        static = AG.entity_snapshot(panel, "stay_id", P.STATIC_COLUMNS, ["chart_date"])
        s1 = PF.attach(panel.drop(*P.STATIC_COLUMNS), static, "stay_id")
        s2 = s1.withColumn("GENDER", S.binary_flag("GENDER", "M"))
        s3 = PF.drop_negative_rows(s2)
        s4 = PF.complete_cases(s3.select(*P.COHORT_COLUMNS), P.COHORT_COLUMNS)
        s5 = require_final_step(s4, "stay_id", "Day", "DAYS_TO_DISCH")
        s6 = PF.zscore_filter(s5, P.COHORT_MEASUREMENTS, limit=P.OUTLIER_LIMIT)
        return [("panel", panel), ("non_negative", s3), ("complete", s4), ("final_day", s5),
                ("no_outliers", s6)]

    def _build_cohort(self) -> DataFrame:
        AG.log_stage_counts("cohort", self.cohort_steps, "stay_id")
        return self.cohort_steps[-1][1]

    @cached_property
    def cohort(self) -> DataFrame:
        return self.store.materialize(
            "cohort", self._build_cohort, P.settings(),
            self.all_inputs, entity="stay_id")


def require_final_step(df: DataFrame, key: str, day: str, end_day: str) -> DataFrame:
    """Keep entities whose largest remaining day equals their final day.

    A window over each entity's daily rows: one shuffle by entity, and the
    rows above it are computed once (an aggregate joined back would read
    them twice).  An entity's rows are its days, so a window partition is
    bounded by the length of a stay, not by the size of the log.
    """
    w = Window.partitionBy(key)
    return (df.withColumn("_last", F.max(day).over(w)).withColumn("_end", F.max(end_day).over(w))
            .filter(F.col("_last") == F.col("_end")).drop("_last", "_end"))


# -- jobs over one folder of tables ----------------------------------------

def ingest_chart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, deduplicated measurement log: rows later stages can use.

    Rows with an unlisted item or a value that is not a plain decimal are kept
    in the quarantine (``ClinicalJobs.quarantine``) with their reason.
    """
    return ClinicalJobs.of(spark, data_dir).valid_events


def chart_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows set aside at ingest, with the reason."""
    return ClinicalJobs.of(spark, data_dir).quarantine


def resolve_item_dictionary(spark: SparkSession, data_dir: str,
                            source_table: str = P.CHART_SOURCE) -> DataFrame:
    """One feature name per source item id for one source table."""
    return resolve_dictionary(read_table(spark, data_dir, "item_dictionary"), source_table)


def clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named, numeric, dated measurements ready for the daily pivot."""
    return ClinicalJobs.of(spark, data_dir).cleaned.select(
        "row_id", "stay_id", "feature", "chart_time", "chart_date", "value_num")


def stay_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay: durations, outcome, capped age and gender."""
    return ClinicalJobs.of(spark, data_dir).stay_details


def first_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay: first start (as days after admission) and first value of each procedure."""
    return ClinicalJobs.of(spark, data_dir).first_procedures


def diagnosis_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admitted stay: 0/1 flags of the chronic-condition code groups."""
    return ClinicalJobs.of(spark, data_dir).diagnosis_flags


def build_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged daily table of first readings and stay-level columns."""
    return ClinicalJobs.of(spark, data_dir).panel


def build_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready cohort of stays observed through discharge."""
    return ClinicalJobs.of(spark, data_dir).cohort


def cohort_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct stays after each cohort rule."""
    steps = ClinicalJobs.of(spark, data_dir).cohort_steps
    return AG.stage_counts(steps, "stay_id", entities_name="n_stays")


def next_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table for next-day prediction, written as a stage.

    Every complete stay-day before the date of death or discharge, with 0/1 labels for what
    falls on the next calendar day: death, discharge alive, the stay's first intubation or ECMO.
    """
    jobs = ClinicalJobs.of(spark, data_dir)

    def build() -> DataFrame:
        days = dict(jobs.cohort_steps)["complete"]
        ends = jobs.table("admissions", ["stay_id", "death_time", "disch_time"])
        starts = jobs.first_procedures.select("stay_id", "intubation_DAYSTO", "ecmo_DAYSTO")
        rows = PF.attach_optional(PF.attach(days, ends, "stay_id"), starts, "stay_id")
        rows = rows.filter(F.col("chart_date") < F.to_date(F.coalesce("death_time", "disch_time")))
        tomorrow = F.date_add("chart_date", 1)

        def flag(happens):
            return F.coalesce(happens, F.lit(False)).cast("int")

        return rows.select(
            "stay_id", "chart_date", *P.COHORT_MODEL_FEATURES,
            flag(F.to_date("death_time") == tomorrow).alias("died_next_day"),
            flag(F.col("death_time").isNull() & (F.to_date("disch_time") == tomorrow)).alias("discharged_next_day"),
            flag(F.col("intubation_DAYSTO") == F.col("Day") + 1).alias("intubation_next_day"),
            flag(F.col("ecmo_DAYSTO") == F.col("Day") + 1).alias("ecmo_next_day"))

    return jobs.store.materialize("next_day_events", build, P.settings(), jobs.all_inputs)


def imputed_stay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid stay-day with its missing measurements estimated from the others, written as a stage.

    ``n_filled`` counts the estimates of a row. The outcome takes no part in them.
    """
    jobs = ClinicalJobs.of(spark, data_dir)

    def build() -> DataFrame:
        days = dict(jobs.cohort_steps)["non_negative"]
        return fill_gaps(days.select("stay_id", "chart_date", *P.COHORT_MEASUREMENTS, "DEATH"), P.COHORT_MEASUREMENTS)

    return jobs.store.materialize("imputed_stay_days", build, P.settings(), jobs.all_inputs, entity="stay_id")


def death_rate_by_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, stays and death rate of stay-days with all measurements and of those with gaps.

    If the rates differ, a cohort of complete rows alone is biased.
    """
    return (imputed_stay_days(spark, data_dir).groupBy((F.col("n_filled") == 0).alias("complete"))
            .agg(F.count("*").alias("n_rows"), F.count_distinct("stay_id").alias("n_stays"), F.avg("DEATH").alias("death_rate")))


def derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """BMI, oxygenation ratio and respiratory compliance per stay-day.

    Compliance is computed from tidal volume, plateau pressure and total PEEP
    as charted (``Tidal_ml``, ``Plateau_Pressure``, ``Total_PEEP_cmH2O``).
    """
    panel = ClinicalJobs.of(spark, data_dir).panel
    return panel.select(
        "stay_id", "chart_date",
        S.bmi("Weight_kg", "Height_inches").alias("BMI"),
        S.oxygenation_ratio("PaO2", "FiO2").alias("PaO2_FiO2"),
        S.compliance("Tidal_ml", "Plateau_Pressure", "Total_PEEP_cmH2O").alias("RSC"))


def stay_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay, the first recorded value of each panel measurement."""
    jobs = ClinicalJobs.of(spark, data_dir)
    panel = jobs.panel
    cols = [S.safe_name(f) for f in jobs.chart_features] + [
        d for d in P.DERIVED_MEASURES if d in panel.columns]
    snap = AG.entity_snapshot(panel, "stay_id", cols, ["chart_date"])
    first = panel.groupBy("stay_id").agg(F.min("chart_date").alias("first_chart_date"))
    return first.join(snap, "stay_id").select("stay_id", "first_chart_date", *cols)


def diagnosis_flag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of admitted stays in each chronic-condition group."""
    flags = ClinicalJobs.of(spark, data_dir).diagnosis_flags
    return AG.flag_prevalence(flags, {g: S.safe_name(g) for g in P.DIAGNOSIS_GROUPS})


def observed_through_discharge_panel(spark: SparkSession, data_dir: str,
                                     features: tuple[str, ...] = ("HR", "RR")) -> DataFrame:
    """First daily readings of a few features for stays observed to their final day.

    Keeps days where every feature is present, keeps stays whose last kept day
    is their discharge day, then drops rows more than four sample deviations
    from the mean on any feature.
    """
    jobs = ClinicalJobs.of(spark, data_dir)
    daily = AG.daily_panel(jobs.cleaned, "stay_id", "chart_date", "feature", "value_num",
                           list(features), ["chart_time", "row_id"])
    adm = jobs.table("admissions", ["stay_id", "admit_time", "disch_time"])
    j = PF.attach(daily, adm, "stay_id").select(
        "stay_id", "chart_date", S.calendar_days("admit_time", "chart_date").alias("Day"),
        *features, S.elapsed_days("admit_time", "disch_time").alias("DAYS_TO_DISCH"))
    complete = PF.complete_cases(j, list(features))
    final = require_final_step(complete, "stay_id", "Day", "DAYS_TO_DISCH")
    return PF.zscore_filter(final, list(features), limit=P.OUTLIER_LIMIT)


# The cohort's CSV header names where they differ from the column names.
CSV_HEADER_NAMES = {"Chronic_Kidney_Disease": "Chronic Kidney Disease",
                    "Heart_disease": "Heart disease"}


def export_cohort(spark: SparkSession, data_dir: str, path: str) -> str:
    """Write the cohort as one folder of headed CSV parts, floats at five places."""
    from timelines.sources.stages import export_csv
    cohort = ClinicalJobs.of(spark, data_dir).cohort.select(*P.COHORT_COLUMNS)
    return export_csv(cohort, path, decimals=5, header_names=CSV_HEADER_NAMES)


def export_cohort_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort as headed CSV (floats at five places) and read the text back.

    The export lies under the shared stage folder, named by a fingerprint of the
    inputs; a rerun replaces it in one step.  The returned rows are the file's text
    fields.
    """
    jobs = ClinicalJobs.of(spark, data_dir)
    if jobs.store.root is None:
        raise ValueError("the export is written under spark.checkpoint.dir; set it")
    path = jobs.store.stage_path("cohort_csv", P.settings(), jobs.all_inputs)
    folder = export_cohort(spark, data_dir, path)
    text = spark.read.option("header", True).option("inferSchema", False).csv(folder)
    back = {v: k for k, v in CSV_HEADER_NAMES.items()}
    return text.withColumnsRenamed(back).select(*P.COHORT_COLUMNS)


def panel_from_exports(spark: SparkSession, export_dir: str,
                       headers: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """The daily panel straight from CSV exports of the source tables.

    ``export_dir`` holds a file or a folder of files per table (see
    :func:`import_exports`, which turns them into typed tables once).  ``headers``
    gives, per table, the header names of columns that the exports call differently.
    """
    names = ["chart_events", "item_dictionary", "admissions", "patients", "diagnoses", "procedure_events"]
    return build_daily_panel(spark, import_exports(spark, export_dir, names, headers))
