"""Finds benchmark passages in training documents, and cuts them out.

Documents are dealt into shards as they are read. A shard is held as an FM-index: the Burrows-Wheeler
transform of its words in a wavelet matrix, with every sixteenth place of a text kept. All test phrases
search it together, backward and word by word; what they find is located by walking back to the nearest
kept place. Words that no phrase holds can't be part of a find, so they are left out of the index and
only end the stretches of words between them.

Benchmarks of any size are searched in blocks of bounded size, one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from timelines.llm.repeats import FMIndex
from timelines.llm.tables import per_text, read_documents, written
from timelines.llm.words import LETTERS, NORMAL, sequence_hashes, word_hashes
from timelines.session import ship_package

#: Words of the benchmark that are searched in one pass.
BLOCK_WORDS = 500_000
#: Words that one shard's index holds, about.
SHARD_WORDS = 1_000_000
#: Words of one benchmark item that stay together.
ITEM_WORDS = 10_000
#: Bytes of text that wait for one shard's index at most, but for the last batch.
SHARD_BYTES = 1 << 27
#: Every so many places of a text are kept for locating.
KEPT = 16

_SPAN = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("words", _SPAN), T.StructField("spans", _SPAN),
                       T.StructField("items", T.ArrayType(T.StringType()))])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of ``text`` in the order of what follows them, up to the next 0.

    Each 0 ends a segment; segments that end alike are ordered by place. The first sort takes as many
    symbols as fit into 63 bits, each later one doubles them for the places that are still tied.
    """
    size, bits = len(text), int(text.max()).bit_length() or 1
    taken = min(size, max(1, 63 // bits))
    keys, open_ = np.zeros(size, np.int64), np.ones(size, bool)
    for i in range(taken):
        keys <<= bits
        symbols = text[i:]
        keys[:size - i] += np.where(open_[:size - i], symbols, 0)
        open_[:size - i] &= symbols != 0
        open_[size - i:] = False
    order = np.argsort(keys)
    heads = np.concatenate(([True], np.diff(keys[order]) != 0))
    ranks = np.empty(size, np.int64)
    ranks[order] = np.maximum.accumulate(np.where(heads, np.arange(size), 0))
    while True:
        alone = heads & np.append(heads[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            return order
        places = order[tied]
        # A segment that has ended is told from its equals by its place.
        after = np.where(open_[places], ranks[np.minimum(places + taken, size - 1)], places)
        again = np.lexsort((after, ranks[places]))
        places, after = places[again], after[again]
        old = ranks[places]
        heads[tied] = np.concatenate(([True], (np.diff(old) != 0) | (np.diff(after) != 0)))
        order[tied] = places
        ranks[places] = np.maximum.accumulate(np.where(heads[tied], tied, 0))
        still = open_[places]
        ahead = np.minimum(places + taken, size - 1)
        open_[places] = still & open_[ahead]
        taken *= 2


class PhraseIndex(FMIndex):
    """Finds and locates phrases in a text of word ids from 1 to ``n_symbols``; a 0 ends each segment."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        self.symbols = np.arange(n_symbols)
        self.firsts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))))
        order = suffix_order(text)
        self._build(text[order - 1])
        starts = np.concatenate(([0], np.flatnonzero(text == 0)[:-1] + 1))
        lengths = np.diff(np.append(starts, len(text)))
        # The first place of a segment is always kept, so no walk leaves its segment.
        kept = ((np.arange(len(text)) - np.repeat(starts, lengths)) % KEPT == 0)[order]
        self.kept, self.places, self.before = kept, order[kept], np.cumsum(kept) - 1

    def back(self, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that are one word longer."""
        symbols = np.zeros(len(rows), np.int64)
        for level, (words, before, zeros) in zip(range(self.levels - 1, -1, -1), self.planes):
            word, at = words[rows >> 6], (rows & 63).astype(np.uint64)
            ones = before[rows >> 6] + np.bitwise_count(word & ((np.uint64(1) << at) - np.uint64(1)))
            bit = (word >> at & np.uint64(1)).astype(bool)
            rows = np.where(bit, zeros + ones, rows - ones)
            symbols |= bit.astype(np.int64) << level
        return self.shifts[symbols] + rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the text at which the suffixes of ``rows`` begin."""
        out, left, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            there = self.kept[rows]
            out[left[there]] = self.places[self.before[rows[there]]] + steps
            left, rows = left[~there], self.back(rows[~there])
            steps += 1
        return out

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and place of every occurrence; ``phrases`` hold their ids flush right."""
        width = phrases.shape[1]
        last = phrases[:, -1]
        low, high = self.firsts[last].copy(), self.firsts[last + 1].copy()
        alive = np.flatnonzero((high > low) & (lengths > 1))
        for back in range(2, width + 1):
            low[alive], high[alive] = self.step(phrases[alive, width - back], low[alive], high[alive])
            alive = alive[(high[alive] > low[alive]) & (lengths[alive] > back)]
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), counts)
        rows = np.repeat(low, counts) + np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
        return phrase, self.locate(rows)


class Phrases:
    """The windows of a block of benchmark texts, given as word hashes, and the items that hold each."""

    def __init__(self, texts: list[tuple[str | None, bytes]], window: int):
        self.names = sorted({name for name, _ in texts if name is not None})
        number = {name: i for i, name in enumerate(self.names)}
        words = [np.frombuffer(w, np.uint64) for _, w in texts]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        rows, lengths = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)]
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for (name, _), item in zip(texts, words):
            length = min(window, len(item))
            part = np.zeros((len(item) - length + 1, window), np.int64)
            part[:, window - length:] = np.lib.stride_tricks.sliding_window_view(np.searchsorted(self.vocabulary, item) + 1, length)
            rows.append(part)
            lengths.append(np.full(len(part), length))
            hashes.append(sequence_hashes(item, length) + np.uint64(length))
            owners.append(np.full(len(part), number.get(name, -1)))
        _, first, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        self.ids, self.lengths = np.concatenate(rows)[first], np.concatenate(lengths)[first]
        self.shortest = int(self.lengths.min(initial=window))
        owners = np.concatenate(owners)
        pairs = np.unique(np.stack((which, owners), axis=1)[owners >= 0], axis=0)
        self.owners, self.bounds = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(first) + 1))

    def items(self, windows: np.ndarray) -> set[str]:
        """Items that hold any of the windows."""
        return {self.names[i] for w in windows for i in self.owners[self.bounds[w]:self.bounds[w + 1]].tolist()}

    def stretches(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """First word and ids of every stretch of known words that is long enough for a window."""
        if not len(words) or not len(self.vocabulary):
            return
        ids = np.searchsorted(self.vocabulary, words)
        ids[ids == len(self.vocabulary)] = 0
        edges = np.flatnonzero(np.diff(np.pad(self.vocabulary[ids] == words, 1).view(np.int8))).reshape(-1, 2)
        for start, end in edges[edges[:, 1] - edges[:, 0] >= self.shortest].tolist():
            yield start, ids[start:end] + 1


class _Shard:
    """Documents that wait for their common index."""

    def __init__(self, phrases: Phrases):
        self.phrases, self.rows, self.owners, self.starts, self.parts, self.size = phrases, [], [], [], [], 0

    def add(self, text: bytes, before: dict | None) -> None:
        """``before`` is what earlier blocks of phrases found in the text."""
        starts, ends, words = word_hashes(text.translate(NORMAL), LETTERS)
        held = False
        for start, ids in self.phrases.stretches(words):
            self.owners.append(len(self.rows))
            self.starts.append(start)
            self.parts.append(ids)
            self.size += len(ids) + 1
            held = True
        self.rows.append((before or {"n_words": len(words), "n_hit": 0, "words": [], "spans": [], "items": []},
                          (text, starts, ends) if held else None))

    def search(self) -> list[dict]:
        """``_FOUND`` of each document."""
        found = [row for row, _ in self.rows]
        if not self.parts:
            return found
        text = np.zeros(self.size, np.int64)
        firsts = np.cumsum([0, *(len(p) + 1 for p in self.parts)])[:-1]
        for at, part in zip(firsts, self.parts):
            text[at:at + len(part)] = part
        phrase, place = PhraseIndex(text, len(self.phrases.vocabulary)).find(self.phrases.ids, self.phrases.lengths)
        part = np.searchsorted(firsts, place, "right") - 1
        document = np.array(self.owners)[part]
        word = place - firsts[part] + np.array(self.starts)[part]
        order = np.argsort(document, kind="stable")
        edges = np.flatnonzero(np.diff(document[order], prepend=-1, append=-1))
        for low, high in zip(edges[:-1], edges[1:]):
            own = order[low:high]
            before, (raw, starts, ends) = self.rows[document[own[0]]]
            old = np.array([(s["start"], s["end"]) for s in before["words"]], np.int64).reshape(-1, 2)
            words = merged(np.concatenate((old[:, 0], word[own])),
                           np.concatenate((old[:, 1], word[own] + self.phrases.lengths[phrase[own]])))
            # Code points before a byte: all bytes but those that continue one.
            letters = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
            found[document[own[0]]] = {
                "n_words": before["n_words"], "n_hit": sum(b - a for a, b in words),
                "words": [{"start": a, "end": b} for a, b in words],
                "spans": [{"start": int(letters[starts[a]]), "end": int(letters[ends[b - 1]])} for a, b in words],
                "items": sorted({*before["items"], *self.phrases.items(np.unique(phrase[own]))})}
        return found


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint ranges that the given ones cover together; touching ones become one."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1])))
    return list(zip(starts[first].tolist(), reach[np.append(first[1:], len(starts)) - 1].tolist()))


def _item_parts(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """The words of all items; a long item is cut, so that each window lies in one part."""

    def cut(value: bytes) -> list[tuple]:
        words = word_hashes(value.translate(NORMAL), LETTERS)[2]
        return [(part.tobytes(), len(part)) for at in range(0, max(1, len(words) - window + 1), ITEM_WORDS)
                if len(part := words[at:at + ITEM_WORDS + window - 1])]

    fields = T.StructType([T.StructField("words", T.BinaryType()), T.StructField("n", T.IntegerType())])
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    return written(per_text(items, ["item"], fields, lambda: cut).distinct())


def _searched(rows: DataFrame, phrases: Phrases, last: bool) -> DataFrame:
    """``rows`` (``__id``, ``__text``, ``__found``) with what this block adds; after the last, without the text."""
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(phrases)
    keep = ["__id"] if last else ["__id", "__text"]
    schema = T.StructType([*(rows.schema[c] for c in keep), T.StructField("__found", _FOUND)])
    kind = to_arrow_schema(schema).field("__found").type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish() -> Iterator[pa.RecordBatch]:
            found, at = shard.search(), 0
            for batch in waiting:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[at:at + batch.num_rows], kind)], names=schema.names)
                at += batch.num_rows

        shard, waiting, taken = _Shard(shared.value), [], 0
        for batch in batches:
            for text, before in zip(batch.column("__text"), batch.column("__found")):
                shard.add(text.as_py(), before.as_py())
            waiting.append(batch.select(keep))
            taken += batch.nbytes
            if shard.size >= SHARD_WORDS or taken >= SHARD_BYTES:
                yield from finish()
                shard, waiting, taken = _Shard(shared.value), [], 0
        yield from finish()

    return rows.mapInArrow(run, schema)


def find_leaks(documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Where benchmark texts occur in documents.

    A window is ``window`` consecutive words of an item, or all words of a shorter one. Words are runs of
    letters, digits and non-ASCII characters, with A-Z lower-cased. Returns one row per input row: ``id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``words`` and ``spans`` (the ranges to
    remove, in words and in code points) and ``items``, the distinct ids of the items found, as sorted
    strings. Null and empty texts hold no words. An item without an id is searched, but not named.
    """
    rows = documents.select(F.col(id).alias("__id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("__text"),
                            F.lit(None).cast(_FOUND).alias("__found"))
    parts = _item_parts(benchmark, item, item_text, window)
    blocks = max(1, -(-(parts.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS))
    for block in range(blocks):
        texts = parts.where(F.pmod(F.xxhash64("words", "item"), F.lit(blocks)) == block).select("item", "words").collect()
        rows = _searched(rows, Phrases([(r.item, bytes(r.words)) for r in texts], window), block == blocks - 1)
        rows = rows if block == blocks - 1 else written(rows)
    return rows.select(F.col("__id").alias(id), "__found.*")


def remove_leaks(documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``documents`` without the passages that :func:`find_leaks` finds; other texts stay as they are.

    Rows are matched by ``id`` and text, so ids may repeat or be null.
    """
    key = F.xxhash64(F.col(id), F.col(text))
    keyed = documents.withColumn("__key", key)
    spans = (find_leaks(keyed, benchmark, "__key", text, **settings).where("n_hit > 0")
             .select(F.col("__key").alias("__k"), F.col("spans").alias("__spans")).dropDuplicates(["__k"]))
    # What is kept lies between the end of one span and the start of the next.
    kept = F.expr(f"""array_join(transform(sequence(0, size(__spans)), i -> substring(`{text}`,
        cast(if(i = 0, 0, __spans[greatest(i - 1, 0)].end) + 1 as int),
        cast(if(i = size(__spans), length(`{text}`), __spans[least(i, size(__spans) - 1)].start)
             - if(i = 0, 0, __spans[greatest(i - 1, 0)].end) as int))), '')""")
    return (keyed.join(spans, F.col("__key") == F.col("__k"), "left")
            .withColumn(text, F.when(F.col("__spans").isNull(), F.col(text)).otherwise(kept)).select(*documents.columns))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document in ``folder`` that occur in its benchmark, with the items as a checksum."""
    found = find_leaks(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
