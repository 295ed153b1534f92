"""Whole-entity train/test splits of both cohorts, leakage checks and baselines.

The split is positional: entities are ordered by id and the first
floor(share * n) are held out.  Rows are never split, only entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timelines.operators.evaluation import (
    class_weight_row, classification_report, split_by_entity, split_overlap)
from timelines.plans import presets as P
from timelines.plans.clinical import ClinicalJobs
from timelines.plans.registry import RegistryJobs


def cohort_split(jobs: ClinicalJobs) -> DataFrame:
    """(stay_id, side) for the intensive-care cohort, written once as a stage."""
    if getattr(jobs, "_split", None) is None:
        jobs._split = jobs.store.materialize(
            "cohort_split", lambda: split_by_entity(jobs.cohort, "stay_id", P.COHORT_TEST_SHARE),
            P.settings(), jobs.all_inputs)
    return jobs._split


def registry_split(jobs: RegistryJobs) -> DataFrame:
    """(HADM_ID, side) for the followed registry patients, written once as a stage."""
    if getattr(jobs, "_split", None) is None:
        jobs._split = jobs.store.materialize(
            "registry_split",
            lambda: split_by_entity(jobs.followed, "HADM_ID", P.REGISTRY_TEST_SHARE),
            P.settings(),
            jobs.all_inputs)
    return jobs._split


def entity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test side of every entity of both cohorts."""
    c = cohort_split(ClinicalJobs.of(spark, data_dir)).select(
        F.lit("cohort").alias("source"), F.col("stay_id").cast("string").alias("entity"), "side")
    r = registry_split(RegistryJobs.of(spark, data_dir)).select(
        F.lit("registry").alias("source"), F.col("HADM_ID").alias("entity"), "side")
    return c.unionByName(r)


def split_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and side: rows, entities and rows whose entity is on both sides."""
    cj, rj = ClinicalJobs.of(spark, data_dir), RegistryJobs.of(spark, data_dir)
    c = split_overlap(cj.cohort, cohort_split(cj), "stay_id")
    r = split_overlap(rj.followed, registry_split(rj), "HADM_ID")
    return (c.select(F.lit("cohort").alias("source"), "*")
            .unionByName(r.select(F.lit("registry").alias("source"), "*")))


def cohort_labels(jobs: ClinicalJobs) -> DataFrame:
    """One label per cohort stay with its side."""
    labels = jobs.cohort.groupBy("stay_id").agg(F.max("DEATH").alias("DEATH"))
    return labels.join(cohort_split(jobs), "stay_id")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class weight from training stays, beside the pooled figure."""
    labels = cohort_labels(ClinicalJobs.of(spark, data_dir))
    return class_weight_row(labels.filter(F.col("side") == "train"), "DEATH", "train").unionByName(
        class_weight_row(labels, "DEATH", "pooled"))


def majority_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of always predicting the training majority (0 on a tie)."""
    labels = cohort_labels(ClinicalJobs.of(spark, data_dir))
    train = labels.filter(F.col("side") == "train").agg(
        F.sum((F.col("DEATH") == 1).cast("long")).alias("p"),
        F.sum((F.col("DEATH") != 1).cast("long")).alias("q")).first()
    majority = 1 if (train["p"] or 0) > (train["q"] or 0) else 0
    test = labels.filter(F.col("side") == "test").select(
        F.col("DEATH").alias("label"), F.lit(majority).alias("cls"))
    return classification_report(test, "label", "cls")
