"""Similarity join of documents on word n-grams, and the classes of near copies that follow.

Each distinct text gets a MinHash signature, and texts that share a band of it are compared. As near
copies share many bands, the buckets of all bands are gathered under their most central member, the
text whose bands are shared most; so a family of copies meets in a few groups instead of one per band.
Groups are cut into parts of bounded size, and every two parts meet in a task, each pair of texts in
the first group that it shares. There a pair's MinHash values are compared step by step, and the pair is
dropped once it is improbable, after the values seen, that it reaches the threshold. The rest are
verified on their whole sets of n-grams. Tasks return how many links each text has and those links that
join classes, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timelines.llm.tables import ROWS_PER_BATCH, per_text, read_documents, written
from timelines.llm.words import mixed, shingles

BANDS, BAND_ROWS = 24, 5
HASHES = BANDS * BAND_ROWS
#: MinHash values compared before a pair is judged again, and the probability of reaching the threshold below which it goes.
STEP, TOLERANCE = 24, 1e-6
#: Distinct n-grams in one part of a group, about.
PART_GRAMS = 50_000

_SEEDS = mixed(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
_FACTORS, _OFFSETS = _SEEDS[:HASHES] | np.uint64(1), _SEEDS[HASHES:]


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """For each hash function, the smallest value over the n-grams."""
    out = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 2048):
        part = grams[at:at + 2048, None]
        np.minimum(out, (part * _FACTORS + _OFFSETS).min(axis=0), out=out)
    return mixed(out)


def matches_needed(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """After each :data:`STEP` of compared values, the fewest equal ones with which a pair stays.

    With all similarities equally likely beforehand and ``m`` of ``h`` values equal, the similarity
    follows a Beta(m + 1, h - m + 1) distribution. It reaches the threshold ``t`` with the probability
    that at most ``m`` of ``h + 1`` draws succeed which each do so with probability ``t``.
    """
    needed = []
    for h in range(STEP, HASHES + 1, STEP):
        m, reached = -1, 0.0
        while m < h and reached < tolerance:
            m += 1
            reached += math.comb(h + 1, m) * threshold ** m * (1 - threshold) ** (h + 1 - m)
        needed.append(m)
    return needed


def _sketches(documents: DataFrame, id: str, text: str, n: int) -> DataFrame:
    """One row per distinct text with n-grams: its key, an owner row's id, number of n-grams, bands and signature.

    The signature holds 16 bits of each MinHash value.
    """
    fields = T.StructType([T.StructField("grams", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType())),
                           T.StructField("signature", T.BinaryType())])

    def sketch(value: bytes) -> list[tuple]:
        grams = shingles(value, n)
        if not len(grams):
            return []
        hashes = min_hashes(grams)
        bands = np.arange(BANDS, dtype=np.uint64)
        for row in hashes.reshape(BANDS, BAND_ROWS).T:
            bands = mixed(bands * _FACTORS[0] + row)
        return [(len(grams), bands.view(np.int64).tolist(), hashes.astype(np.uint16).tobytes())]

    rows = documents.select(F.xxhash64(text).alias("key"), F.col(id).alias("owner"), F.col(text).alias("__whole"))
    one = rows.groupBy("key").agg(F.min("owner").alias("one"))
    made = per_text(rows, ["key", "owner"], fields, lambda: sketch, "__whole")
    return written(made.join(one.withColumnRenamed("key", "k"), (F.col("key") == F.col("k")) & F.col("owner").eqNullSafe(F.col("one")))
                   .select("key", "owner", "grams", "bands", "signature").dropDuplicates(["key"]))


def _groups(sketches: DataFrame) -> DataFrame:
    """Texts (``key``) to compare with each other, by the most central text (``centre``) of their buckets."""
    bands = sketches.select("key", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(bands.join(sizes, "band"))
    central = shared.groupBy("key").agg(F.sum("size").alias("weight"))
    centres = (shared.join(central, "key").groupBy("band")
               .agg(F.max(F.struct("weight", "key")).alias("top")).select("band", F.col("top.key").alias("centre")))
    return shared.join(centres, "band").select("centre", "key").distinct()


def links_between(keys: list[int], grams: list[np.ndarray], signatures: np.ndarray, earlier: list[list[int]], left: np.ndarray,
                  right: np.ndarray, threshold: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Number of links of each text, and enough of the links to join all texts that links join.

    Texts of ``left`` are compared with those of ``right``; if both are the same, each pair once. Pairs
    that have a group in common in ``earlier`` don't count.
    """
    counts, joins, root = np.zeros(len(keys), np.int64), [], np.arange(len(keys))
    needed, sizes = matches_needed(threshold), np.array([len(g) for g in grams])
    # N-grams are numbered, so that marks tell which of them a text holds.
    held = np.unique(np.concatenate(grams), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    marks = np.zeros(len(held), bool)
    met: dict[int, list[int]] = {}
    for i in right.tolist():
        for group in earlier[i]:
            met.setdefault(group, []).append(i)
    once = left is right
    for i in left.tolist():
        skipped = np.zeros(len(keys), bool)
        for group in earlier[i]:
            skipped[met.get(group, [])] = True
        others = right[right > i] if once else right
        others = others[~skipped[others]]
        equal = np.zeros(len(others), np.int64)
        for step, least in enumerate(needed):
            values = slice(step * STEP, (step + 1) * STEP)
            equal += (signatures[others, values] == signatures[i, values]).sum(axis=1)
            others, equal = others[equal >= least], equal[equal >= least]
        if not len(others):
            continue
        own = held[starts[i]:starts[i] + sizes[i]]
        marks[own] = True
        first = np.cumsum(sizes[others]) - sizes[others]
        places = np.arange(sizes[others].sum()) + np.repeat(starts[others] - first, sizes[others])
        both = np.add.reduceat(marks[held[places]], first, dtype=np.int64)
        marks[own] = False
        others = others[both / (sizes[others] + sizes[i] - both) >= threshold]
        counts[i] += len(others)
        counts[others] += 1
        roots, at = np.unique(root[others], return_index=True)
        new = roots != root[i]
        if new.any():
            joins += [(keys[i], keys[j]) for j in others[at[new]]]
            root[np.isin(root, roots[new])] = root[i]
    return counts, joins


def _links(groups: DataFrame, sketches: DataFrame, texts: DataFrame, n: int, threshold: float) -> DataFrame:
    """Links by a Jaccard similarity of n-gram sets of at least ``threshold``, within each group.

    Rows with ``b`` are links that join texts ``a`` and ``b``; the others add ``n_links`` to text ``a``.
    """
    sized = groups.join(sketches.select("key", "grams"), "key")
    parts = sized.groupBy("centre").agg(F.ceil(F.sum("grams") / PART_GRAMS).alias("parts"))
    own = groups.groupBy("key").agg(F.collect_set("centre").alias("centres"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    rows = (groups.join(parts, "centre").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts"))).withColumn("other", other)
            .join(own, "key").join(texts, "key")
            .select("centre", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "key",
                    F.filter("centres", lambda c: c < F.col("centre")).alias("earlier"), "signature", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(7)), batch.column(7)))
        for (_, low, high), members in groupby(rows, lambda row: row[:3]):
            part, keys, earlier, signatures, grams = zip(*((p, key, met, signature, shingles(value.as_py(), n))
                                                           for _, _, _, p, key, met, signature, value in members))
            left = np.flatnonzero(np.array(part) == low)
            right = left if low == high else np.flatnonzero(np.array(part) == high)
            if not len(left) or not len(right):
                continue
            values = np.frombuffer(b"".join(signatures), np.uint16).reshape(len(keys), HASHES)
            counts, joins = links_between(keys, grams, values, earlier, left, right, threshold)
            linked = np.flatnonzero(counts)
            a, b = zip(*joins) if joins else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([*(keys[i] for i in linked), *a], pa.int64()), pa.array([*[None] * len(linked), *b], pa.int64()),
                 pa.array([*counts[linked].tolist(), *[0] * len(a)], pa.int64())], names=["a", "b", "n_links"])

    groups.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return (rows.repartition("centre", "low", "high").sortWithinPartitions("centre", "low", "high")
            .mapInArrow(compare, "a long, b long, n_links long"))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the same for all nodes that links join) of each end of ``links`` (``a``, ``b``).

    Every node moves to the first of itself and its neighbours in an order drawn anew each round, and
    links move along, until none joins two nodes. Each round removes a share of the nodes, also of
    long chains, and two settle a star; all tables stay distributed.
    """
    links, roots, order = written(links.where("a <> b").select("a", "b").distinct()), None, 0
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order += 1
        first, own = (F.struct(F.xxhash64(F.lit(order), c).alias("place"), F.col(c).alias("node")) for c in "ba")
        moved = written(both.groupBy("a").agg(F.min(first).alias("first"))
                        .select(F.col("a").alias("from"), F.least("first", own)["node"].alias("to")))
        if roots is None:
            roots = moved.select(F.col("from").alias("node"), F.col("to").alias("root"))
        else:
            roots = written(roots.join(moved, F.col("root") == F.col("from"), "left")
                            .select("node", F.coalesce("to", "root").alias("root")))
        ends = [moved.select(F.col("from").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab"]
        links = written(links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
                        .where("a <> b").distinct())
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def similar_documents(documents: DataFrame, id: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Classes of documents joined by a Jaccard similarity of at least ``threshold`` on runs of ``n`` words.

    Returns one row per input row: ``id``, ``text_key`` (a 64-bit hash of the text), ``class_key`` (a
    text key that stands for its class), ``class_id`` (the smallest id in the class), ``n_links`` (verified links of its text to other texts) and ``n_copies``
    (rows with its text). Case and punctuation don't count. Equal texts are always in one class, also
    empty ones, which link to nothing else; null counts as empty.
    """
    documents = documents.select(id, F.coalesce(F.col(text), F.lit("")).alias(text))
    sketches = _sketches(documents, id, text, n)
    groups = written(_groups(sketches))
    needed = groups.select("key").distinct().join(sketches.select("key", "owner", "signature"), "key")
    texts = (documents.select(F.xxhash64(text).alias("key"), F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
             .join(needed.withColumnRenamed("key", "k"), (F.col("key") == F.col("k")) & F.col("id").eqNullSafe(F.col("owner")))
             .select("key", "signature", "text").dropDuplicates(["key"]))
    links = written(_links(groups, sketches, texts, n, threshold))
    counts = links.where("b is null").groupBy(F.col("a").alias("end")).agg(F.sum("n_links").alias("n_links"))
    roots = connected(links.where("b is not null"))

    keys = (documents.groupBy(F.xxhash64(text).alias("text_key")).agg(F.min(id).alias("first"), F.count("*").alias("n_copies"))
            .join(roots, F.col("text_key") == F.col("node"), "left").join(counts, F.col("text_key") == F.col("end"), "left")
            .select("text_key", "first", "n_copies", F.coalesce("root", "text_key").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    keys = written(keys)
    classes = keys.groupBy("root").agg(F.min("first").alias("class_id"))
    return (documents.select(id, F.xxhash64(text).alias("text_key"))
            .join(keys.join(classes, "root").drop("first").withColumnRenamed("root", "class_key"), "text_key")
            .select(id, "text_key", "class_key", "class_id", "n_links", "n_copies"))


def one_of_each(documents: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The rows of ``documents`` without near copies: of each class the one row with the smallest id stays.

    Ids may be null or repeat: a row without an id stays only if its class has no other, and of rows
    equal in id and text one stays.
    """
    classes = similar_documents(documents, id, text, **settings)
    first = F.min(F.struct(F.col(id).isNull().alias("without"), F.col(id).alias("id"), F.col("text_key").alias("key"))).alias("first")
    kept = classes.groupBy("class_key").agg(first).select(F.col("first.id").alias("__id"), F.col("first.key").alias("__first"))
    key = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    return (documents.withColumn("__key", key)
            .join(kept, (F.col("__key") == F.col("__first")) & F.col(id).eqNullSafe(F.col("__id")), "left_semi")
            .dropDuplicates(["__key", id]).select(*documents.columns))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies and number of links of every document in ``folder``."""
    return similar_documents(read_documents(spark, folder)).select("doc_id", "class_id", "n_links", "n_copies")
