"""Explanations of registry risk scorers on held-out patients.

The explained rows are every step of the registry's test sequences; the
background is the per-feature mean over training steps (one small aggregate,
fetched as sixteen numbers).  Two explainers are compared: each step scored
alone (stateless) and each step scored from its sequence's carried state
(stateful).  The scorers here are fixed linear and interaction models, so
every attribution has a closed form to check against.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timelines.operators import attribution as XP
from timelines.plans import presets as P
from timelines.plans.clinical import jobs_for
from timelines.plans.registry import RegistryJobs
from timelines.plans.splits import registry_split

# Weights of the fixed linear risk scorer; the other features weigh 0.
LINEAR_WEIGHTS = {"Creatinine": 0.01, "blood_urea_nitrogen": 0.05, "SaO2": -0.1, "AGE": 0.02,
                  "Chronic_Kidney_Disease": 0.5}

KEYS = ["HADM_ID", "step"]


def interaction_score(X: np.ndarray) -> np.ndarray:
    """(Creatinine / 100) * (blood urea nitrogen / 10), on the registry feature order."""
    c = P.REGISTRY_FEATURES.index("Creatinine")
    u = P.REGISTRY_FEATURES.index("blood_urea_nitrogen")
    return (X[:, c] / 100.0) * (X[:, u] / 10.0)


class Explained:
    """Test steps, training background and both explainers' tables."""

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Explained":
        return jobs_for(cls, spark, data_dir)

    def __init__(self, spark: SparkSession, data_dir: str):
        self.jobs = RegistryJobs.of(spark, data_dir)
        self.split = registry_split(self.jobs)

    @cached_property
    def steps(self) -> DataFrame:
        return self.jobs.sequence_steps.join(self.split, "HADM_ID")

    @cached_property
    def test_steps(self) -> DataFrame:
        return self.steps.filter(F.col("side") == "test")

    @cached_property
    def background(self) -> dict[str, float]:
        """Per-feature mean over training steps."""
        train = self.steps.filter(F.col("side") == "train")
        row = train.agg(*[F.avg(F.col(f).cast("double")).alias(f)
                          for f in P.REGISTRY_FEATURES]).first()
        return {f: (row[f] if row[f] is not None else 0.0) for f in P.REGISTRY_FEATURES}

    @cached_property
    def stateless(self) -> DataFrame:
        names = [P.DISPLAY_NAMES.get(f, f) for f in P.REGISTRY_FEATURES]
        return XP.linear_attributions(self.test_steps, KEYS, P.REGISTRY_FEATURES, LINEAR_WEIGHTS,
                                      self.background, names)

    @cached_property
    def stateful(self) -> DataFrame:
        names = [P.DISPLAY_NAMES.get(f, f) for f in P.REGISTRY_FEATURES]
        return XP.stateful_linear_attributions(self.test_steps, "HADM_ID", "step",
                                               P.REGISTRY_FEATURES, LINEAR_WEIGHTS,
                                               self.background, names)

    @cached_property
    def whole_sequence_score(self) -> DataFrame:
        """S_L: the running-sum model after every step of each test sequence."""
        fx = XP.linear_score(LINEAR_WEIGHTS)
        return self.test_steps.groupBy("HADM_ID").agg(
            F.sum(fx).alias("predicted"), F.max("length").alias("length"))


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley values of each test step scored alone, per feature, with the base value."""
    return Explained.of(spark, data_dir).stateless


def stateful_linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley values of each test step scored from its carried state, zero-state base."""
    return Explained.of(spark, data_dir).stateful


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute stateless attribution."""
    return XP.global_importance(Explained.of(spark, data_dir).stateless).select(
        F.col("rank").cast("int"), "feature", "mean_abs_phi")


def dependence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """SaO2 value and attribution beside blood urea nitrogen, per explained step."""
    return XP.dependence(Explained.of(spark, data_dir).stateless, KEYS, "SaO2",
                         "blood_urea_nitrogen")


def strongest_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feature, the feature whose value most shapes its stateful attribution."""
    names = [P.DISPLAY_NAMES.get(f, f) for f in P.REGISTRY_FEATURES]
    return XP.strongest_partner(Explained.of(spark, data_dir).stateful, KEYS, names)


def explanation_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step: rebuilt stateful prediction and its largest contribution."""
    return XP.explanation_trace(Explained.of(spark, data_dir).stateful, KEYS)


def local_accuracy_check(spark: SparkSession, data_dir: str, tol: float = 1e-6) -> DataFrame:
    """Whether each explainer's rebuilt value at the last step equals the sequence score."""
    ex = Explained.of(spark, data_dir)
    pred = ex.whole_sequence_score
    parts = []
    for name, attr in (("stateless", ex.stateless), ("stateful", ex.stateful)):
        rb = XP.rebuilt(attr, KEYS)
        last = rb.join(pred, "HADM_ID").filter(F.col("step") == F.col("length"))
        parts.append(last.select(
            "HADM_ID", F.lit(name).alias("explainer"), "rebuilt", "predicted",
            (F.abs(F.col("rebuilt") - F.col("predicted"))
             <= F.lit(tol) * F.greatest(F.lit(1.0), F.abs("predicted"))).alias("passes")))
    return parts[0].unionByName(parts[1])


def delta_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-step change of each stateful attribution plus the carried previous total."""
    return XP.delta_attributions(Explained.of(spark, data_dir).stateful, "HADM_ID", "step")


def offset_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stateless attributions plus a history feature that makes up the stateful total."""
    ex = Explained.of(spark, data_dir)
    return XP.offset_attributions(ex.stateless, ex.stateful, KEYS)


def explainer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rebuilt prediction of each explainer and how often the stateful one is larger."""
    ex = Explained.of(spark, data_dir)
    return XP.compare_explainers(ex.stateless, ex.stateful, KEYS)


def sampled_interaction_attributions(spark: SparkSession, data_dir: str,
                                     n_pairs: int = 1024) -> DataFrame:
    """Kernel Shapley values of a black-box interaction scorer from sampled coalitions."""
    ex = Explained.of(spark, data_dir)
    bg = np.array([[ex.background[f] for f in P.REGISTRY_FEATURES]])
    names = [P.DISPLAY_NAMES.get(f, f) for f in P.REGISTRY_FEATURES]
    attr = XP.kernel_attributions(ex.test_steps, KEYS, P.REGISTRY_FEATURES, interaction_score,
                                  bg, n_pairs=n_pairs, names=names)
    return attr.select(*KEYS, "feature", "phi", "base")
