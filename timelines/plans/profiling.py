"""Profiles of the measurement log, the daily panel and the cohort.

These choose features and check the cohort: item coverage and completeness
on the deduplicated log, column presence on the panel, distributions and
simple outcome associations on the cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timelines.operators import aggregates as AG
from timelines.operators import profile as PR
from timelines.operators.dictionary import checked_broadcast, label_items
from timelines.operators.evaluation import roc_auc
from timelines.operators.sequences import fixed_window, flatten_window, index_steps
from timelines.operators.evaluation import entities
from timelines.plans import presets as P
from timelines.plans.clinical import ClinicalJobs

_DAY_US = 86_400_000_000


def item_frequency(spark: SparkSession, data_dir: str, k: int = 300) -> DataFrame:
    """The k most charted items (copies once, any value) with catalogue labels."""
    jobs = ClinicalJobs.of(spark, data_dir)
    counts = PR.item_frequency(jobs.ingested)
    top = PR.top_items(counts, "item_id", "n_rows", k)
    return label_items(top, jobs.table("item_catalog")).select(
        F.col("rank").cast("int"), "item_id", "label", "n_rows")


def item_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: distinct stay-days on which it was charted."""
    jobs = ClinicalJobs.of(spark, data_dir)
    cov = PR.item_day_coverage(jobs.ingested, "stay_id", "chart_date")
    return label_items(cov, jobs.table("item_catalog")).select("item_id", "label", "n_days")


def completeness_curve(spark: SparkSession, data_dir: str, max_k: int = 99) -> DataFrame:
    """Stay-days holding all of the k best-covered items, k = 0 .. max_k."""
    jobs = ClinicalJobs.of(spark, data_dir)
    return PR.completeness_curve(jobs.ingested, "stay_id", "chart_date", max_k=max_k)


def value_parsing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct raw text of a named item converts, with the smoking recode."""
    from timelines.functions.scalars import smoking_recode
    clean = ClinicalJobs.of(spark, data_dir).cleaned
    g = clean.groupBy("feature", "value").agg(F.first("value_num").alias("value_num"),
                                               F.count(F.lit(1)).alias("n_rows"))
    return g.select("feature", "value", "value_num",
                    F.when(F.col("feature") == "Smoking", smoking_recode("value"))
                    .cast("int").alias("smoking_recode"), "n_rows")


# Data-quality problems of the measurement log, in report order.
QUALITY_PROBLEMS = ["repeated_copy", "unlisted_item", "unparseable_value", "unknown_stay",
                    "outside_stay", "late_record"]


def chart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the log per data-quality problem (a row can count under several)."""
    jobs = ClinicalJobs.of(spark, data_dir)
    raw = jobs.table("chart_events", ["row_id"])
    copies = raw.agg((F.count(F.lit(1)) - F.count_distinct("row_id")).alias("n_rows")).select(
        F.lit("repeated_copy").alias("problem"), F.col("n_rows").cast("long"))
    adm = jobs.table("admissions", ["stay_id", "admit_time", "disch_time"]).withColumn(
        "_known", F.lit(True))
    rows = jobs.ingested.join(adm, "stay_id", "left")
    late_us = F.timestamp_diff("MICROSECOND", F.col("chart_time"), F.col("store_time"))
    counts = rows.agg(
        F.sum((F.col("status") == "unlisted_item").cast("long")).alias("unlisted_item"),
        F.sum((F.col("status") == "unparseable_value").cast("long")).alias("unparseable_value"),
        F.sum(F.col("_known").isNull().cast("long")).alias("unknown_stay"),
        F.sum((F.col("_known") & ((F.col("chart_time") < F.col("admit_time"))
                                  | (F.col("chart_time") > F.col("disch_time"))))
              .cast("long")).alias("outside_stay"),
        F.sum((late_us > F.lit(_DAY_US)).cast("long")).alias("late_record"))
    others = counts.select(*[F.coalesce(F.col(p), F.lit(0)).cast("long").alias(p)
                             for p in QUALITY_PROBLEMS[1:]])
    return copies.unionByName(others.unpivot([], QUALITY_PROBLEMS[1:], "problem", "n_rows"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts and shares in the cohort, by row and by stay."""
    cohort = ClinicalJobs.of(spark, data_dir).cohort
    return AG.class_balance(cohort, "DEATH", level="row").unionByName(
        AG.class_balance(cohort, "DEATH", key="stay_id", level="stay"))


def column_presence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing values per panel column, most present first."""
    panel = ClinicalJobs.of(spark, data_dir).panel
    return PR.non_null_counts(panel, exclude=("stay_id", "chart_date")).select(
        F.col("rank").cast("int"), "column_name", "n_present")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of the cohort measurements."""
    cohort = ClinicalJobs.of(spark, data_dir).cohort
    return PR.describe(cohort, P.COHORT_MEASUREMENTS + ["AGE", "Day"])


def _cohort_long(cohort: DataFrame, extra: list[str]) -> DataFrame:
    return PR.unpivot(cohort, extra, P.COHORT_MEASUREMENTS)


def feature_histograms_by_outcome(spark: SparkSession, data_dir: str, bins: int = 22) -> DataFrame:
    """Equal-width histograms of the cohort measurements per outcome, after a 3-sigma trim."""
    cohort = ClinicalJobs.of(spark, data_dir).cohort
    long_df = _cohort_long(cohort, ["DEATH"])
    return PR.histogram_by_label(long_df, "DEATH", bins, trim_sigma=3.0)


def _last_two(cohort: DataFrame) -> DataFrame:
    """Per stay and measurement: the values on its second-to-last and last row."""
    idx = index_steps(cohort, "stay_id", ["chart_date"])
    last2 = fixed_window(idx, 2, "last")
    wide = flatten_window(last2, "stay_id", P.COHORT_MEASUREMENTS, 2, carry=["DEATH"])
    cols = []
    for m in P.COHORT_MEASUREMENTS:
        cols.append(F.struct(F.lit(m).alias("feature"), F.col(f"{m}_day1").alias("before"),
                             F.col(f"{m}_day2").alias("after")))
    return wide.select("stay_id", "DEATH", F.explode(F.array(*cols)).alias("r")).select(
        "stay_id", "DEATH", "r.*")


def outcome_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death rate of stays whose measurement fell or rose over their last two cohort days."""
    pairs = _last_two(ClinicalJobs.of(spark, data_dir).cohort)
    d = F.when(F.col("after") < F.col("before"), F.lit("fell")).when(
        F.col("after") > F.col("before"), F.lit("rose"))
    return (pairs.withColumn("direction", d).filter(F.col("direction").isNotNull())
            .groupBy("feature", "direction")
            .agg(F.count(F.lit(1)).alias("n_stays"), F.avg("DEATH").alias("death_rate")))


def day_pair_profile(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """A measurement on the last two days, binned on both, against the outcome."""
    pairs = _last_two(ClinicalJobs.of(spark, data_dir).cohort).filter(
        F.col("before").isNotNull() & F.col("after").isNotNull())
    rng = pairs.groupBy("feature").agg(F.least(F.min("before"), F.min("after")).alias("lo"),
                                       F.greatest(F.max("before"), F.max("after")).alias("hi"))
    j = pairs.join(F.broadcast(rng), "feature")

    def bin_of(c):
        raw = F.floor((F.col(c) - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(bins))
        return F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.greatest(raw.cast("int") + 1, F.lit(1)), F.lit(bins)))

    return (j.groupBy("feature", bin_of("before").alias("bin_before"),
                      bin_of("after").alias("bin_after"))
            .agg(F.count(F.lit(1)).alias("n_stays"), F.avg("DEATH").alias("death_rate")))


def step_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position (from 1, rows not days) and length of every cohort row within its stay."""
    cohort = ClinicalJobs.of(spark, data_dir).cohort
    return index_steps(cohort, "stay_id", ["chart_date"]).select(
        "stay_id", "chart_date", F.col("step").cast("int"), "length")


def window_features(cohort: DataFrame, n: int, side: str = "last") -> DataFrame:
    """One row per stay from its first or last n cohort rows, model features as doubles."""
    idx = index_steps(cohort, "stay_id", ["chart_date"])
    win = fixed_window(idx, n, side)
    wide = flatten_window(win, "stay_id", P.COHORT_MODEL_FEATURES, n, carry=["DEATH"])
    names = (P.COHORT_MODEL_FEATURES if n == 1 else
             [f"{c}_day{i}" for i in range(1, n + 1) for c in P.COHORT_MODEL_FEATURES])
    return wide.select("stay_id", F.col("DEATH").cast("int"), *names)


def fixed_window_features(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """One wide row per stay from its last n cohort days, for tree models."""
    return window_features(ClinicalJobs.of(spark, data_dir).cohort, n, "last")


def entity_first_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cohort stays ranked by first chart date, then id."""
    cohort = ClinicalJobs.of(spark, data_dir).cohort
    return entities(cohort, "stay_id", "chart_date", "first_chart_date").select(
        "stay_id", "first_chart_date", F.col("position").cast("int"))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each measurement on the stay's last cohort day against death."""
    cohort = ClinicalJobs.of(spark, data_dir).cohort
    idx = index_steps(cohort, "stay_id", ["chart_date"])
    last = idx.filter(F.col("step") == F.col("length"))
    long_df = PR.unpivot(last, ["stay_id", "DEATH"], P.COHORT_MEASUREMENTS)
    auc = roc_auc(long_df, label="DEATH", score="value", by=["feature"])
    feats = spark.createDataFrame([(m,) for m in P.COHORT_MEASUREMENTS], "feature string")
    return feats.join(auc, "feature", "left").select(
        "feature", "auc", F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"))


def stay_length_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean length of stay per outcome, in days and in recorded steps; every stay counts once."""
    stays = ClinicalJobs.of(spark, data_dir).cohort.groupBy("stay_id", "DEATH").agg(
        F.max("DAYS_TO_DISCH").alias("days"), F.count(F.lit(1)).alias("steps"))
    return stays.groupBy("DEATH").agg(F.count(F.lit(1)).alias("n_stays"), F.avg("days").alias("mean_days"),
                                      F.avg("steps").alias("mean_steps"))


def pooled_item_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source item's median beside that of the other items pooled under its feature name.

    A ratio far from 1 hints at differing units. Rows are first counted per distinct value, so the
    medians are taken over counts, and only those counts meet the feature's other items.
    """
    jobs = ClinicalJobs.of(spark, data_dir)
    named = jobs.valid_events.join(checked_broadcast(jobs.chart_items), "item_id")
    counts = named.groupBy(F.col("name").alias("feature"), "item_id", "value_num").agg(F.count(F.lit(1)).alias("n"))
    middle = F.expr("percentile(value_num, 0.5D, n)")
    own = counts.groupBy("feature", "item_id").agg(F.sum("n").alias("n_values"), middle.alias("median"))
    others = (own.select("feature", F.col("item_id").alias("item")).join(counts, "feature")
              .filter(F.col("item") != F.col("item_id")).groupBy("feature", F.col("item").alias("item_id"))
              .agg(middle.alias("others_median")))
    return (own.join(others, ["feature", "item_id"], "left")
            .withColumn("ratio", F.try_divide("median", "others_median")))
