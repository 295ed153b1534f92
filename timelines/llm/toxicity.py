"""Toxicity scores from a learned lexicon and the way it is used.

The lexicon holds words and word beginnings that mark toxic documents in the labelled sample.
Boosted trees then weigh dense features: how densely and variedly such words occur, how near to a
second person, in plain or obfuscated spelling, and the shares of capitals and punctuation.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timelines.llm.boosting import fit_scorer, labelled_sample
from timelines.llm.tables import per_text, read_documents, written
from timelines.llm.words import NORMAL
from timelines.session import ship_package

LEXICON_SIZE = 400
STEMS = (4, 5, 6)

#: Pronouns of the second person in English, German, French and Spanish.
YOU = frozenset(("you your yours yourself ur u du dich dir dein deine ihr euch tu toi te ton ta vous votre "
                 "tú tu ti usted ustedes vosotros").split())
#: Characters that stand in for letters, and those letters.
_LOOKALIKES = str.maketrans("013457@$!|", "oieastasii")
_HIDDEN = re.compile(r"[^\W\d_](?:[0-9@$!|*]+|[.*_-](?=[^\W\d_](?:[.*_-]|\b)))[^\W\d_]")

FEATURES = ["length", "density", "variety", "strongest", "weight", "near_you", "hidden", "hidden_density",
            "capitals", "punctuation", "exclamation", "digits"]


def _normal(text: bytes) -> str:
    return f" {' '.join(text.decode('utf-8', 'replace').lower().encode().translate(NORMAL).decode('utf-8', 'replace').split())} "


def learn_lexicon(sample: DataFrame, text: str = "text", size: int = LEXICON_SIZE) -> dict[str, float]:
    """Words (ended by a space) and word beginnings that mark label 1, with their weights.

    ``sample`` is the bounded labelled sample; its tasks count in how many documents of either label
    each term occurs, and only the ``size`` most telling terms come back.
    """
    ship_package(sample.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0.0: Counter(), 1.0: Counter()}
        for batch in batches:
            for value, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(_normal(value).split())
                terms = {w + " " for w in words}
                for n in STEMS:
                    terms.update(w[:n] for w in words if len(w) >= n)
                seen[label].update(terms)
        terms = list(seen[0.0].keys() | seen[1.0].keys())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(
            pa.array([seen[label][t] for t in terms], pa.int64()) for label in (0.0, 1.0))], names=["term", "clean", "toxic"])

    totals = {r["__label"]: r["count"] for r in sample.groupBy("__label").count().collect()}
    if len(totals) < 2:
        return {}
    weight = F.ln((F.col("toxic") + 0.5) / totals[1.0]) - F.ln((F.col("clean") + 0.5) / totals[0.0])
    terms = (sample.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"), "__label")
             .mapInArrow(count, "term string, clean long, toxic long")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .withColumn("weight", weight).where("toxic >= 4 and weight >= 2")
             .orderBy((F.col("weight") * F.sqrt("toxic")).desc(), "term").limit(size))
    return {r.term: r.weight for r in terms.collect()}


def around(text: str, start: int, end: int, most: int = 40) -> str:
    """The words that the range touches, cut ``most`` characters from it."""
    low, high = text.rfind(" ", max(0, start - most), start), text.find(" ", end, end + most)
    return text[low if low >= 0 else max(0, start - most):high if high >= 0 else end + most]


def toxicity_features(documents: DataFrame, keep: list[str], lexicon: dict[str, float], text: str = "text") -> DataFrame:
    """The dense :data:`FEATURES` of each document, from its whole text; all 0 for an empty one."""

    def start():
        automaton = ahocorasick.Automaton()
        for term, weight in lexicon.items():
            automaton.add_word(" " + term, (len(term) + 1, weight))
        if lexicon:
            automaton.make_automaton()

        def hits(line: str) -> dict[int, float]:
            """Strongest weight by start of each word that the lexicon marks."""
            found: dict[int, float] = {}
            for end, (length, weight) in automaton.iter(line) if lexicon else ():
                at = end - length + 1
                found[at] = max(found.get(at, 0.0), weight)
            return found

        def features(value: bytes) -> list[tuple]:
            line = _normal(value)
            n, size = max(line.count(" ") - 1, 1), max(len(value), 1)
            marked = hits(line)
            terms = {line[a + 1:line.index(" ", a + 1)] for a in marked}
            near = sum(not YOU.isdisjoint(line[max(0, a - 40):a + 60].split()) for a in marked)
            raw = value.decode("utf-8", "replace")
            masked = [re.sub(r"[.*_-]", "", around(raw, m.start(), m.end()).lower().translate(_LOOKALIKES)) for m in _HIDDEN.finditer(raw)]
            hidden = sum(bool(hits(f" {m.strip()} ")) for m in masked)
            capitals = len(value) - len(value.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            marks = len(value) - len(value.translate(None, b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
            digits = len(value) - len(value.translate(None, b"0123456789"))
            return [(math.log1p(n), 100 * len(marked) / n, float(len(terms)), max(marked.values(), default=0.0),
                     sum(marked.values()), near / max(len(marked), 1), float(hidden), 100 * len(masked) / n,
                     capitals / size, marks / size, 100 * value.count(b"!") / size, digits / size)]

        return features

    return per_text(documents, keep, T.StructType([T.StructField(f, T.DoubleType()) for f in FEATURES]), start, text)


def score_toxicity(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                   label: str = "toxic", threshold: float = 0.7) -> DataFrame:
    """How likely each document is toxic, learned from ``labels`` (``id`` and a 0/1 ``label``).

    Returns one row per input row: ``id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``
    on). At most :data:`boosting.SAMPLE_ROWS` labelled documents are learned from; a null text counts
    as empty; only texts enter the score. Without labels of both kinds all scores are equal.
    """
    sample = written(labelled_sample(documents.select(id, text), labels, label, id))
    lexicon = learn_lexicon(sample, text)
    score = fit_scorer(written(toxicity_features(sample, ["__label"], lexicon, text)), FEATURES)
    return score(toxicity_features(documents, [id], lexicon, text)).select(
        id, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def held_out(id: str = "doc_id") -> Column:
    """Whether a document belongs to the third that is kept from training."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document in ``folder``, learned from the labels of two thirds of them."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scores = score_toxicity(read_documents(spark, folder), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
