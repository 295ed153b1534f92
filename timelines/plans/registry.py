"""The already-daily registry: cohort, profiles and ordered sequences.

The registry arrives one row per patient and day under its own names.  The
cohort build renames it to the intensive-care cohort's names, and sequences
of at most ``REGISTRY_MAX_DAY`` daily steps per patient feed the sequence
scorers and explainers.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timelines.functions import scalars as S
from timelines.operators import aggregates as AG
from timelines.operators import filters as PF
from timelines.operators import profile as PR
from timelines.operators import sequences as WN
from timelines.plans import presets as P
from timelines.plans.clinical import jobs_for
from timelines.session import apply_required_conf, stage_root
from timelines.sources.stages import StageStore
from timelines.sources.tables import read_table, table_path

log = logging.getLogger("timelines.registry")

_AUTO = object()

# Patient columns that must be present for a patient to enter the cohort.
_REQUIRED_PATIENT_COLUMNS = ["pin", "weight", "comorbidity_obesity", "comorbidity_asthma",
                             "comorbidity_chronic_cardiac_disease",
                             "comorbidity_chronic_kidney_disease", "age_five_year_intervals",
                             "final_outcome_death", "sex", "date_discharge", "date_outcome"]

REGISTRY_COLUMNS = ["HADM_ID", "date_daily", "Day", "Creatinine", "Haemoglobin", "Platelet_count",
                    "glucose", "SaO2", "systolic_pressure", "diastolic_pressure",
                    "blood_urea_nitrogen", "pH", "Weight_kg", "AGE", "GENDER", "DEATH", "Obesity",
                    "Asthma", "Heart_disease", "Chronic_Kidney_Disease", "date_discharge",
                    "date_outcome"]


class RegistryJobs:
    """Stages of the registry build over one folder of tables."""

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "RegistryJobs":
        return jobs_for(cls, spark, data_dir)

    def __init__(self, spark: SparkSession, data_dir: str, store_root=_AUTO):
        apply_required_conf(spark)
        self.spark = spark
        self.data_dir = data_dir
        root = stage_root(spark) if store_root is _AUTO else store_root
        self.store = StageStore(spark, root)

    def table(self, name: str, cols: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, cols)

    @property
    def all_inputs(self) -> list[str]:
        return [table_path(self.data_dir, n) for n in ("registry_patients", "registry_daily")]

    @cached_property
    def steps(self) -> list[tuple[str, DataFrame]]:
        """Patients and daily rows after each filter, in order."""
        pats = self.table("registry_patients")
        known = PF.exclude_flagged(pats, "final_outcome_unknown")
        complete = PF.complete_cases(known, _REQUIRED_PATIENT_COLUMNS)
        daily = self.table("registry_daily")
        kept = PF.keep_entities(daily, complete, "pin")
        full = PF.complete_cases(kept, P.REGISTRY_DAILY_MEASUREMENTS)
        after0 = PF.restrict_days(full, "day", lo=0)
        joined = PF.attach(after0, complete.drop("date_admission"), "pin")
        return [("patients_known", known), ("patients_complete", complete),
                ("daily_kept_patients", kept), ("daily_complete", full),
                ("after_day_zero", after0), ("joined", joined)]

    def _build_cohort(self) -> DataFrame:
        AG.log_stage_counts("registry", self.steps, "pin")
        joined = self.steps[-1][1]
        named = PF.harmonize(joined, P.REGISTRY_RENAMES)
        named = named.withColumn("GENDER", S.binary_flag("sex", "Male"))
        return named.select(*REGISTRY_COLUMNS)

    @cached_property
    def cohort(self) -> DataFrame:
        """Complete rows of patients with a known outcome, after admission day."""
        return self.store.materialize(
            "registry_cohort", self._build_cohort, P.settings(),
            self.all_inputs, entity="HADM_ID")

    @cached_property
    def followed(self) -> DataFrame:
        """Cohort rows before the day cap, as they stand (repeats kept)."""
        return self.cohort.filter(F.col("Day") < P.REGISTRY_MAX_DAY)

    @cached_property
    def sequence_steps(self) -> DataFrame:
        """Distinct followed rows, numbered 1.. per patient by date (step) with length."""
        rows = self.followed.distinct()
        order = ["date_daily", "Day"] + P.REGISTRY_FEATURES
        return WN.index_steps(rows, "HADM_ID", order)

    @cached_property
    def sequences(self) -> DataFrame:
        """One ordered feature matrix per patient: (HADM_ID, length, label, x)."""
        return WN.to_sequences(self.sequence_steps, "HADM_ID", P.REGISTRY_FEATURES, "DEATH")


def build_registry_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry brought to the cohort's names: complete rows, known outcomes, day > 0."""
    return RegistryJobs.of(spark, data_dir).cohort


def registry_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct patients after each registry filter."""
    return AG.stage_counts(RegistryJobs.of(spark, data_dir).steps, "pin",
                           entities_name="n_patients")


def registry_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts and shares of followed registry rows, by row and by patient."""
    rows = RegistryJobs.of(spark, data_dir).followed
    return AG.class_balance(rows, "DEATH", level="row").unionByName(
        AG.class_balance(rows, "DEATH", key="HADM_ID", level="patient"))


def registry_final_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: last daily date and whether it is the outcome or discharge date."""
    cohort = RegistryJobs.of(spark, data_dir).cohort
    return WN.ends_on_outcome(cohort, "HADM_ID", "date_daily", ["date_outcome", "date_discharge"])


def day_index_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows per day index below the cap."""
    rows = RegistryJobs.of(spark, data_dir).followed
    return rows.groupBy("Day").agg(F.count(F.lit(1)).alias("n_rows"))


def stay_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per sequence length and outcome."""
    seqs = RegistryJobs.of(spark, data_dir).sequences
    return seqs.groupBy("length", F.col("label").alias("DEATH")).agg(
        F.count(F.lit(1)).alias("n_patients"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the sixteen registry model features."""
    rows = RegistryJobs.of(spark, data_dir).followed
    names = [P.DISPLAY_NAMES.get(f, f) for f in P.REGISTRY_FEATURES]
    return PR.correlation_matrix(rows, P.REGISTRY_FEATURES, names)


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One zero-padded feature matrix per registry patient."""
    seqs = RegistryJobs.of(spark, data_dir).sequences
    return WN.pad_sequences(seqs, len(P.REGISTRY_FEATURES)).select(
        "HADM_ID", "length", F.col("label").cast("int"), "x")


def truncated_sequences(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Registry sequences cut to their last k steps; shorter ones kept whole."""
    steps = RegistryJobs.of(spark, data_dir).sequence_steps
    return WN.truncate(steps, k, "last").select("HADM_ID", "date_daily", F.col("step").cast("int"),
                                                "length")


def sequence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded registry sequences turned back into one row per real step."""
    padded = padded_sequences(spark, data_dir)
    return WN.from_sequences(padded, "HADM_ID", P.REGISTRY_FEATURES)


def longest_stays(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k longest registry sequences, ties by id."""
    seqs = RegistryJobs.of(spark, data_dir).sequences
    top = PR.top_items(seqs.select("HADM_ID", "length", F.col("label").alias("DEATH")),
                       "HADM_ID", "length", k)
    return top.select(F.col("rank").cast("int"), "HADM_ID", "length", F.col("DEATH").cast("int"))
