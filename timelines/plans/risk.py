"""Step-by-step risk along registry sequences, with a fixed interpretable scorer.

The scorer carries a state along a patient's steps: after steps 1..t the risk
is the share of those steps whose SaO2 is below 92, and the class is 1 when
the risk is above one half.  Scored from an empty state, a single step has
risk 1 or 0.  Because the state is a running count, every evaluation here
(prefix, suffix and lead-time accuracy) is a single pass over the step rows
with per-patient windows; curves aggregate by k into tables of at most the
longest sequence length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timelines.functions.scalars import predicted_class
from timelines.operators.evaluation import mean_squared_error
from timelines.operators.ordering import global_row_number
from timelines.plans.registry import RegistryJobs

LOW_SAO2 = 92.0


def low_flag(df: DataFrame, sao2: str = "SaO2") -> DataFrame:
    return df.withColumn("_low", (F.col(sao2) < F.lit(LOW_SAO2)).cast("double"))


def stepwise_scores(steps: DataFrame, key: str = "HADM_ID", label: str = "DEATH") -> DataFrame:
    """Per step: the step alone, the carried risk, its class and the label."""
    x = low_flag(steps)
    w = Window.partitionBy(key).orderBy("step").rowsBetween(Window.unboundedPreceding,
                                                            Window.currentRow)
    risk = F.sum("_low").over(w) / F.col("step")
    first_label = F.min_by(F.col(label), F.col("step")).over(Window.partitionBy(key))
    return x.select(key, F.col("step").cast("int"), "length", F.col("_low").alias("risk_alone"),
                    risk.alias("risk"), first_label.cast("int").alias("label"),
                    F.sum("_low").over(Window.partitionBy(key)).alias("_total_low"),
                    F.sum("_low").over(w).alias("_cum_low")).withColumn(
        "cls", predicted_class("risk"))


def sequence_scores(stepwise: DataFrame, key: str = "HADM_ID") -> DataFrame:
    """The carried risk after the last step of each sequence."""
    return stepwise.filter(F.col("step") == F.col("length")).select(
        key, "length", "risk", "cls", "label")


def _finished_table(seq: DataFrame, max_len: int) -> DataFrame:
    """Per k: sequences of length <= k, how many are right, and their death count."""
    spark = seq.sparkSession
    by_len = seq.groupBy("length").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("cls") == F.col("label")).cast("long")).alias("ok"),
        F.sum("label").alias("deaths"))
    ks = spark.range(0, max_len + 1).select(F.col("id").cast("int").alias("k"))
    j = ks.join(by_len, ks.k == by_len.length, "left").select(
        "k", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n", "ok", "deaths")])
    # At most the longest length + 1 rows: a bounded table, windowed whole.
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select("k", *[F.sum(c).over(w).alias(f"fin_{c}") for c in ("n", "ok", "deaths")])


def prefix_curve(stepwise: DataFrame) -> DataFrame:
    """Accuracy on the first k steps, k = 1 .. L - 1, without refitting."""
    seq = sequence_scores(stepwise)
    max_len = seq.agg(F.max("length")).first()[0] or 0
    if max_len < 2:
        return stepwise.sparkSession.createDataFrame(
            [], "k int, accuracy double, n_finished bigint, finished_death_share double")
    n_seq = F.lit(seq.count())
    running = stepwise.filter(F.col("step") < F.col("length")).groupBy(F.col("step").alias("k")).agg(
        F.sum((F.col("cls") == F.col("label")).cast("long")).alias("ok_open"))
    fin = _finished_table(seq, max_len).filter((F.col("k") >= 1) & (F.col("k") < max_len))
    j = fin.join(running, "k", "left")
    return j.select(
        "k", ((F.coalesce("ok_open", F.lit(0)) + F.col("fin_ok")) / n_seq).alias("accuracy"),
        F.col("fin_n").cast("long").alias("n_finished"),
        F.when(F.col("fin_n") > 0, F.col("fin_deaths") / F.col("fin_n")).alias("finished_death_share"))


def suffix_curve(stepwise: DataFrame) -> DataFrame:
    """Accuracy on the last k steps scored from an empty state, k = 1 .. L - 1."""
    seq = sequence_scores(stepwise)
    max_len = seq.agg(F.max("length")).first()[0] or 0
    if max_len < 2:
        return stepwise.sparkSession.createDataFrame([], "k int, accuracy double, n_sequences bigint")
    n = seq.count()
    # A step t < length starts the suffix of k = length - t steps.
    k = F.col("length") - F.col("step")
    risk = (F.col("_total_low") - F.col("_cum_low")) / k
    cls = predicted_class(risk)
    open_ = stepwise.filter(F.col("step") < F.col("length")).groupBy(k.cast("int").alias("k")).agg(
        F.sum((cls == F.col("label")).cast("long")).alias("ok_open"))
    fin = _finished_table(seq, max_len).filter((F.col("k") >= 1) & (F.col("k") < max_len))
    return fin.join(open_, "k", "left").select(
        "k", ((F.coalesce("ok_open", F.lit(0)) + F.col("fin_ok")) / F.lit(n)).alias("accuracy"),
        F.lit(n).cast("long").alias("n_sequences"))


def lead_time_curve_of(stepwise: DataFrame) -> DataFrame:
    """Accuracy k steps before the end, beside the always-survive baseline."""
    k = (F.col("length") - F.col("step")).cast("int")
    return stepwise.groupBy(k.alias("k")).agg(
        F.count(F.lit(1)).alias("n_sequences"),
        F.avg((F.col("cls") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == 0).cast("double")).alias("baseline_accuracy"))


def _stepwise(spark: SparkSession, data_dir: str) -> DataFrame:
    return stepwise_scores(RegistryJobs.of(spark, data_dir).sequence_steps)


def stepwise_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A prediction per registry step, alone and from all steps so far."""
    return _stepwise(spark, data_dir).select("HADM_ID", "step", "length", "risk_alone", "risk",
                                             "cls", "label")


def sequence_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prediction per registry sequence from its whole history."""
    return sequence_scores(_stepwise(spark, data_dir))


def ranked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences by risk (then label) descending, ties by id, ranked from 1."""
    seq = sequence_risk_scores(spark, data_dir).withColumns(
        {"_nr": -F.col("risk"), "_nl": -F.col("label")})
    ranked = global_row_number(seq, ["_nr", "_nl", "HADM_ID"], "rank")
    return ranked.select("rank", "HADM_ID", "risk", "label")


def prefix_accuracy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy when each sequence is scored on its first k steps."""
    return prefix_curve(_stepwise(spark, data_dir))


def suffix_accuracy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy when each sequence is scored on its last k steps only."""
    return suffix_curve(_stepwise(spark, data_dir))


def lead_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each sequence scored without its last k steps."""
    return lead_time_curve_of(_stepwise(spark, data_dir))


def errors_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right and wrong whole-sequence predictions by length and outcome."""
    seq = sequence_risk_scores(spark, data_dir)
    return seq.groupBy("length", "label", (F.col("cls") == F.col("label")).cast("int").alias(
        "correct")).agg(F.count(F.lit(1)).alias("n_sequences"))


def risk_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the carried risk, per step and per sequence."""
    sw = _stepwise(spark, data_dir)
    steps = mean_squared_error(sw, "label", "risk").select(F.lit("step").alias("level"), "*")
    seqs = mean_squared_error(sequence_scores(sw), "label", "risk").select(
        F.lit("sequence").alias("level"), "*")
    return steps.unionByName(seqs)
