"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Rotations fitted on a sample turn vectors into bits with little loss (iterative quantisation). Codes
are cut into substrings, each with an index of its own. Two codes within a Hamming radius must
agree up to a few bits in at least one substring, so probing every substring index that far finds
all codes within the radius; those are then ranked by the original vectors. The radius is the one
within which nearly all true neighbours in the sample lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timelines.llm.tables import written
from timelines.session import ship_package

#: Vectors that the rotations and the radius are fitted on, at most.
SAMPLE_ROWS = 10_000
BITS, SUBSTRING = 256, 16
#: Vectors per indexed chunk, of which a task holds one at a time, and queries searched at once.
CHUNK, BLOCK = 8192, 64


def usable(vector: str) -> Column:
    """Whether a vector takes part: not null, all components finite, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def learn_rotations(sample: np.ndarray, bits: int = BITS, rounds: int = 15) -> np.ndarray:
    """A matrix whose product's signs are the code: rotations that bring the sample near to its signs."""
    draw, size = np.random.default_rng(5), sample.shape[1]
    out = []
    for _ in range(-(-bits // size)):
        rotation = np.linalg.qr(draw.normal(size=(size, size)))[0]
        for _ in range(rounds if len(sample) else 0):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
            rotation = left @ right
        out.append(rotation)
    return np.hstack(out)[:, :bits]


def encode(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Codes as rows of 16-bit substrings."""
    return np.packbits(vectors @ rotations > 0, axis=1).view(np.uint16)


def learn_radius(sample: np.ndarray, rotations: np.ndarray, k: int, share: float = 0.99, queries: int = 300) -> int:
    """Hamming radius that holds ``share`` of the sample's true ``k`` nearest neighbours."""
    if len(sample) <= k:
        return rotations.shape[1]
    some = sample[:queries]
    scores = some @ sample.T
    scores[np.arange(len(some)), np.arange(len(some))] = -np.inf
    nearest = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    codes = encode(sample, rotations)
    distances = np.bitwise_count(codes[:len(some), None] ^ codes[nearest]).sum(axis=2, dtype=int)
    return int(np.quantile(distances, share, method="higher"))


class CodeIndex:
    """For each substring, the codes by its value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders = [np.argsort(column, kind="stable") for column in codes.T]
        self.values = [np.unique(column, return_counts=True) for column in codes.T]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Query and code numbers of all pairs within ``radius``."""
        parts = self.codes.shape[1]
        found = np.zeros((len(queries), len(self.codes)), bool)
        for j, (order, (values, counts)) in enumerate(zip(self.orders, self.values)):
            # Were every substring over its limit, the sum would be over the radius.
            limit = (radius + 1) // parts - 1 + (j < (radius + 1) % parts)
            if limit >= 0:
                near = np.bitwise_count(queries[:, j, None] ^ values) <= limit
                found[:, order] |= np.repeat(near, counts, axis=1)
        rows, columns = np.nonzero(found)
        near = np.bitwise_count(queries.view(np.uint64)[rows] ^ self.codes.view(np.uint64)[columns]).sum(axis=1, dtype=int) <= radius
        return rows[near], columns[near]


def _matrix(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of rows."""
    vectors = [b.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1) for b in batches]
    return np.concatenate([b.column("id").to_numpy(zero_copy_only=False) for b in batches]), np.concatenate(vectors)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Each batch cut where the chunk changes, or where its queries begin."""
    for batch in batches:
        chunk, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("chunk", "asks"))
        cuts = np.flatnonzero(np.diff(chunk * 2 + asks)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if end > start:
                yield (int(chunk[start]), bool(asks[start])), batch.slice(start, end - start)


def _search(vectors: DataFrame, queries: DataFrame, rotations: np.ndarray, radius: int, k: int) -> DataFrame:
    """Nearest vectors within the radius of each query: every chunk of vectors is indexed and meets all queries.

    A chunk's vectors come first in its task, and its queries stream past them.
    """
    ship_package(vectors.sparkSession)
    chunks = max(1, -(-vectors.count() // CHUNK))
    own = F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int")
    rows = (vectors.select(own.alias("chunk"), F.lit(False).alias("asks"), "id", "vector")
            .unionByName(queries.select(F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), F.lit(True).alias("asks"), "id", "vector"))
            .repartitionById(chunks, "chunk").sortWithinPartitions("chunk", "asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chunk, index = [], None, None
        for (number, asks), run in _runs(batches):
            if number != chunk:
                held, chunk, index = [], number, None
            if not asks:
                held.append(run)
                continue
            if not held:
                continue
            if index is None:
                ids, rows = _matrix(held)
                index, norms = CodeIndex(encode(rows, rotations)), np.linalg.norm(rows, axis=1)
            query_ids, wanted = _matrix([run])
            for at in range(0, len(wanted), BLOCK):
                some, own = wanted[at:at + BLOCK], query_ids[at:at + BLOCK]
                q, r = index.within(encode(some, rotations), radius)
                other = own[q] != ids[r]
                q, r = q[other], r[other]
                scores = np.concatenate([np.einsum("ij,ij->i", some[q[i:i + 65536]], rows[r[i:i + 65536]])
                                         for i in range(0, len(q) or 1, 65536)])
                scores = scores / (np.linalg.norm(some, axis=1)[q] * norms[r])
                order = np.lexsort((ids[r], -scores, q))
                q, r, scores = q[order], r[order], scores[order]
                best = np.arange(len(q)) - np.searchsorted(q, q) < k
                yield pa.RecordBatch.from_arrays([pa.array(own[q[best]]), pa.array(ids[r[best]]), pa.array(scores[best])],
                                                 names=["query_id", "id", "score"])

    found = rows.mapInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, is_query: Column, id: str = "vec_id", vector: str = "embedding", k: int = 5) -> DataFrame:
    """The ``k`` vectors nearest by cosine to each row that ``is_query`` marks, the row itself aside.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the cosine in double precision; ties
    go to the smaller id. Vectors that are not :func:`usable`, or not as long as most, take no part.
    All vectors are indexed. Queries with fewer than ``k`` vectors in the learned radius are searched
    again without one, so each gets ``k`` results if there are as many vectors.
    """
    lengths = vectors.where(usable(vector)).groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = lengths["n"] if lengths else 1
    rows = written(vectors.where(usable(vector) & (F.size(vector) == size))
                   .select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("is_query")))
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    sample = np.stack(drawn) if len(drawn) else np.zeros((0, size))
    # Scaling by the largest component first keeps huge and tiny vectors finite.
    sample = sample / np.abs(sample).max(axis=1, keepdims=True, initial=1e-300)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    rotations = learn_rotations(sample)
    queries = rows.where("is_query")
    found = written(_search(rows, queries, rotations, learn_radius(sample, rotations, k), k))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = written(queries.join(full, "id", "left_anti"))
    if not short.isEmpty():
        found = (found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti")
                 .unionByName(_search(rows, short, rotations, BITS, k)))
    return found.select("query_id", "rank", F.col("id").alias(id), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one in ``folder``."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
