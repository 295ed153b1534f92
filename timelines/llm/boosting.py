"""Boosted-tree scorers of documents, fitted on a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a model is fitted on.
SAMPLE_ROWS = 20_000


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, id: str = "doc_id",
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """Up to ``rows`` documents with their 0/1 ``label``, drawn by a hash of the id.

    Only the drawn ids are sent to the tasks that read the documents, never the whole label table.
    An id that is labelled more than once counts once, by its largest label.
    """
    drawn = (labels.where(F.col(id).isNotNull() & F.col(label).isin(0, 1)).groupBy(id).agg(F.max(label).alias("__label"))
             .orderBy(F.xxhash64(id), id).limit(rows))
    return documents.join(F.broadcast(drawn), id).select(*(documents[c] for c in documents.columns if c != id), id,
                                                         F.col("__label").cast("double"))


def fit_scorer(sample: DataFrame, features: list[str], trees: int = 30, depth: int = 4) -> Callable[[DataFrame], DataFrame]:
    """Fit trees and their calibration on ``sample`` (``features`` and ``__label``).

    Every fifth row is held back from the trees; on those the scores are calibrated to shares of
    label 1 by isotonic regression. Returns a function that adds ``score`` (0 to 1) to a table with
    the features. If a class is missing, every score is the share of label 1, or 0 without labels.
    """
    sample = sample.withColumn("__fold", F.pmod(F.xxhash64(*features), F.lit(5)))
    counts = {(r["fit"], r["__label"]): r["count"] for r in sample.groupBy((F.col("__fold") > 0).alias("fit"), "__label").count().collect()}
    if len(counts) < 4:
        total = sum(counts.values())
        share = sum(n for (_, label), n in counts.items() if label == 1) / total if total else 0.0
        return lambda rows: rows.withColumn("score", F.lit(share))
    assembler = VectorAssembler(inputCols=features, outputCol="__features")
    train = assembler.transform(sample)
    model = GBTClassifier(featuresCol="__features", labelCol="__label", maxIter=trees, maxDepth=depth, stepSize=0.2,
                          minInstancesPerNode=5, seed=7).fit(train.where("__fold > 0"))

    def margins(rows: DataFrame) -> DataFrame:
        return model.transform(rows).withColumn("__margin", vector_to_array("probability")[1])

    calibration = IsotonicRegression(featuresCol="__margin", labelCol="__label", predictionCol="__share").fit(
        margins(train.where("__fold = 0")))

    def score(rows: DataFrame) -> DataFrame:
        share: Column = F.least(F.greatest(F.col("__share"), F.lit(0.0)), F.lit(1.0))
        # The margin breaks ties between documents on one step of the calibration.
        return (calibration.transform(margins(assembler.transform(rows)))
                .withColumn("score", share * 0.98 + F.col("__margin") * 0.02)
                .drop("__features", "rawPrediction", "probability", "prediction", "__margin", "__share"))

    return score
