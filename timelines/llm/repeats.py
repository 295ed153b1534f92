"""Removal of passages that occur more than once in a corpus.

A passage is a window of so many consecutive words. Windows are routed by content: each has an anchor,
its run of a few words with the smallest hash, and equal windows have equal anchors. Neighbouring
windows on one anchor form a segment. Anchors that occur once in the corpus rule their segments out,
and segments whose anchor only ever stands in the same words repeat as a whole. The others, where the
surroundings differ, are gathered by anchor into shards. Each shard is held as an FM-index: the
Burrows-Wheeler transform of its segments in a wavelet matrix. Backward search through it gives, for
the windows streamed past it, how many occurrences they have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timelines.llm.tables import per_text, read_documents, written
from timelines.llm.words import SPACED, mixed, sequence_hashes, word_hashes

ANCHOR_WORDS = 8
#: Words that one shard's index holds, about.
SHARD_WORDS = 400_000
#: Surroundings of one anchor that still share a shard.
CROWD = 20_000

_SPACES = bytes(b if SPACED[b] else 32 for b in range(256))


class FMIndex:
    """Occurrences of word sequences in a set of segments."""

    def __init__(self, segments: list[np.ndarray]):
        lengths = np.array([len(s) for s in segments])
        self.symbols, ids = np.unique(np.concatenate(segments), return_inverse=True)
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(lengths.sum() + len(segments), np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = ids + 1
        self.text, self.starts = text, ends - lengths
        # Each segment's end sorts as a symbol of its own, so ranks settle within the longest segment.
        ranks = text + len(segments) - 1
        ranks[ends] = np.arange(len(segments))
        step = 1
        while True:
            keys = ranks * (len(text) + 1)
            keys[:-step] += ranks[step:] + 1
            order = np.argsort(keys)
            new = np.zeros(len(text), bool)
            new[1:] = np.diff(keys[order]) != 0
            ranks = np.empty_like(ranks)
            ranks[order] = np.cumsum(new)
            step *= 2
            if ranks[order[-1]] == len(text) - 1 or step >= len(text):
                break
        transform = text[order - 1]
        self.firsts = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self._build(transform)

    def _build(self, column: np.ndarray) -> None:
        """Bit planes, highest first; each stably moves its zeros before its ones."""
        self.levels = max(1, int(len(self.symbols)).bit_length())
        self.planes, size = [], len(column)
        for level in range(self.levels - 1, -1, -1):
            bits = (column >> level & 1).astype(bool)
            padded = np.zeros((size // 64 + 1) * 64, bool)
            padded[:size] = bits
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int32)))[:-1].astype(np.int32)
            self.planes.append((words, before, size - int(bits.sum())))
            column = np.concatenate((column[~bits], column[bits]))
        symbols = np.arange(len(self.symbols) + 1)
        self.shifts = self.firsts[:-1] - self._descend(symbols, np.zeros(len(symbols), np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, (words, before, zeros) in zip(range(self.levels - 1, -1, -1), self.planes):
            block = at >> 6
            ones = before[block] + np.bitwise_count(words[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at

    def step(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the sequences that the symbols make with those of the ranges given."""
        both = self._descend(np.concatenate((symbols, symbols)), np.concatenate((low, high)))
        return self.shifts[symbols] + both[:len(low)], self.shifts[symbols] + both[len(low):]

    def repeated(self, ends: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` words of the text before each of ``ends`` occur more than once.

        All searches go backward in step; one stops when its words so far occur only once.
        """
        last = self.text[ends - 1]
        alive, low, high = np.arange(len(ends)), self.firsts[last], self.firsts[last + 1]
        for back in range(2, length + 1):
            keep = high - low > 1
            alive, low, high = alive[keep], low[keep], high[keep]
            if not len(alive):
                break
            low, high = self.step(self.text[ends[alive] - back], low, high)
        out = np.zeros(len(ends), bool)
        out[alive[high - low > 1]] = True
        return out


def segments_of(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start and length (in words) of each segment of a text."""
    grams = sequence_hashes(words, ANCHOR_WORDS)
    span = window - ANCHOR_WORDS + 1
    anchors = np.concatenate([
        np.lib.stride_tricks.sliding_window_view(grams[at:at + 50_000 + span - 1], span).argmin(axis=1) + at
        + np.arange(min(50_000, len(grams) - span + 1 - at)) for at in range(0, len(grams) - span + 1, 50_000)])
    firsts = np.flatnonzero(np.concatenate(([True], np.diff(anchors) != 0)))
    lengths = np.diff(np.append(firsts, len(anchors))) + window - 1
    # A segment is told by its length and the hashes of its first and last window.
    whole = sequence_hashes(words, window)
    content = mixed(whole[firsts] * np.uint64(3) + mixed(whole[firsts + lengths - window] + lengths.astype(np.uint64)))
    return grams[anchors[firsts]].view(np.int64), content.view(np.int64), firsts, lengths


def _cut(documents: DataFrame, text: str, window: int) -> DataFrame:
    fields = T.StructType([T.StructField(c, T.ArrayType(t)) for c, t in (
        ("anchor", T.LongType()), ("segment", T.LongType()), ("start", T.IntegerType()), ("length", T.IntegerType()))])

    def cut(value: bytes) -> list[tuple]:
        words = word_hashes(value, SPACED)[2]
        return [tuple(x.tolist() for x in segments_of(words, window))] if len(words) >= window else []

    return written(per_text(documents.select(F.xxhash64(text).alias("key"), text), ["key"], fields, lambda: cut, text))


def _contents(texts: DataFrame, wanted: DataFrame, text: str) -> DataFrame:
    """Word hashes of one occurrence of each wanted segment."""
    places = (wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "segment", "start", "length", "search")).alias("places"))
              .withColumnRenamed("key", "k"))
    fields = T.StructType([T.StructField("anchor", T.LongType()), T.StructField("segment", T.LongType()),
                           T.StructField("search", T.BooleanType()), T.StructField("words", T.BinaryType())])

    def cut(value: bytes, places: list) -> list[tuple]:
        words = word_hashes(value, SPACED)[2]
        return [(p["anchor"], p["segment"], p["search"], words[p["start"]:p["start"] + p["length"]].tobytes()) for p in places]

    owners = texts.select(F.xxhash64(text).alias("key"), text).join(places, F.col("key") == F.col("k"))
    return per_text(owners, [], fields, lambda: cut, text, ("places",)).dropDuplicates(["anchor", "segment"])


def _searched(contents: DataFrame, shards: int, window: int) -> DataFrame:
    """Segment and covered word ranges within it, from each shard's FM-index."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list[tuple]) -> pa.RecordBatch:
            segments = [np.frombuffer(words, np.uint64) for _, _, words in rows]
            index, wanted = FMIndex(segments), [i for i, row in enumerate(rows) if row[1]]
            counts = np.array([len(segments[i]) - window + 1 for i in wanted], np.int64)
            owner = np.repeat(np.arange(len(wanted)), counts)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            hit = index.repeated(index.starts[np.array(wanted, np.int64)[owner]] + offset + window, window) if wanted else np.zeros(0, bool)
            owner, offset = owner[hit], offset[hit]
            # Runs of neighbouring windows cover one range.
            first = np.flatnonzero(np.concatenate(([True], (np.diff(owner) != 0) | (np.diff(offset) != 1)))[:len(owner)])
            last = np.append(first[1:], len(owner))[:len(first)] - 1
            return pa.RecordBatch.from_arrays([
                pa.array([rows[wanted[i]][0] for i in owner[first]], pa.int64()),
                pa.array(offset[first], pa.int32()), pa.array(offset[last] + window, pa.int32())], names=["segment", "from", "to"])

        shard, rows = None, []
        for batch in batches:
            for number, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if number != shard and rows:
                    yield found(rows)
                    rows = []
                shard = number
                rows.append(tuple(row))
        if rows:
            yield found(rows)

    return (contents.select(F.pmod("anchor", F.lit(shards)).alias("shard"), "segment", "search", "words")
            .repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(search, "segment long, from int, to int"))


def _counted(contents: DataFrame, window: int) -> DataFrame:
    """The same as :func:`_searched`, window by window; for anchors too common for one shard."""
    fields = T.StructType([T.StructField("from", T.IntegerType()), T.StructField("hash", T.LongType())])
    rows = written(per_text(contents, ["segment", "search"], fields, lambda: lambda words: enumerate(
        sequence_hashes(np.frombuffer(words, np.uint64), window).view(np.int64).tolist()), "words"))
    repeated = rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return rows.where("search").join(repeated, "hash").select("segment", "from", (F.col("from") + window).alias("to"))


def repeated_ranges(documents: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Word ranges that repeated windows cover: ``key`` (hash of the text) and ``ranges`` (from, to)."""
    cut = (_cut(documents, text, window).select("key", F.explode(F.arrays_zip("anchor", "segment", "start", "length")).alias("s"))
           .select("key", "s.*"))
    anchors = (cut.groupBy("anchor").agg(F.count("*").alias("n"), F.min("segment").alias("low"), F.max("segment").alias("high"))
               .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")))
    places = written(cut.join(anchors, "anchor"))
    segments = written(places.where("mixed").groupBy("anchor", "segment")
                       .agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "length")).alias("at"))
                       .select("anchor", "segment", "at.*", (F.col("n") == 1).alias("search")))
    crowds = segments.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select("anchor")
    contents = written(_contents(documents, segments, text))
    shards = max(1, (segments.agg(F.sum("length")).first()[0] or 0) // SHARD_WORDS)
    covers = (_searched(contents.join(crowds, "anchor", "left_anti"), shards, window)
              .unionByName(_counted(contents.join(crowds, "anchor", "left_semi"), window))
              .unionByName(segments.where("not search").select("segment", F.lit(0).alias("from"), F.col("length").alias("to"))))
    found = (places.where("mixed").join(written(covers), "segment")
             .unionByName(places.where("not mixed").withColumn("from", F.lit(0)).withColumn("to", F.col("length")).select(
                 "segment", "key", "anchor", "start", "length", "mixed", "from", "to")))
    return found.groupBy("key").agg(F.collect_set(
        F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("ranges"))


def remove_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """Each document without the words that repeated windows cover.

    A window is ``window`` consecutive words (runs of anything but white space) of one document; it is
    repeated if the same words also start anywhere else in ``documents``, in the same document too.
    Returns one row per input row: ``id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined
    by single spaces. A null text has no words.
    """
    documents = documents.select(id, F.coalesce(F.col(text), F.lit("")).alias(text))
    ranges = repeated_ranges(documents, text, window).withColumnRenamed("key", "k")
    fields = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("kept", T.StringType())])

    def remove(value: bytes, ranges: list | None) -> list[tuple]:
        words = value.translate(_SPACES).split(b" ")
        words = [w for w in words if w] if b"" in words else words
        if not ranges:
            return [(len(words), 0, b" ".join(words).decode())]
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, [r["from"] for r in ranges], 1)
        np.add.at(edges, [r["to"] for r in ranges], -1)
        kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()
        return [(len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode())]

    return per_text(documents.join(ranges, F.xxhash64(text) == F.col("k"), "left"), [id], fields, lambda: remove, text, ("ranges",))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document in ``folder`` without repeated passages, as counts and a checksum."""
    return remove_repeats(read_documents(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
