"""Packing of tokenised documents into fixed-length training sequences by bounded-space best fit."""

from __future__ import annotations

import array
import base64
import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from timelines.llm.tables import ROWS_PER_BATCH, read_documents
from timelines.session import ship_package

#: How texts are split before their parts are encoded.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE = T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
])


def load_encoding(path: str):
    """The byte-level encoding whose token ranks stand in the file at ``path``.

    Tokens that are matched whole in a text, such as an end mark, are read from the tokenizer file of the
    same name with the ending ``.json``, if there is one.
    """
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    described, whole = f"{os.path.splitext(path)[0]}.json", {}
    if os.path.exists(described):
        with open(described, encoding="utf-8") as file:
            whole = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=whole)


_ENCODINGS: dict = {}

#: White space that is too long for the rank file's reader; the tokenizer file's takes any text, but more time.
_LONG_SPACE = re.compile(r"\s{50000}")


def encoder(path: str) -> Callable[[str], list[int]]:
    """Function from a text to its ids, by :func:`load_encoding`; loaded once per worker."""
    if path not in _ENCODINGS:
        _ENCODINGS[path] = load_encoding(path), functools.cache(lambda: Tokenizer.from_file(f"{os.path.splitext(path)[0]}.json"))
    ranked, described = _ENCODINGS[path]

    def encode(text: str) -> list[int]:
        if len(text) >= 50_000 and _LONG_SPACE.search(text):
            return described().encode(text, add_special_tokens=False).ids
        return ranked.encode(text, allowed_special="all")

    return encode


class OpenSequences:
    """At most ``most`` sequences with room left; a bit set says which amounts of room there are."""

    def __init__(self, capacity: int, most: int, first_id: int):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.rooms, self.open = 0, 0
        self.by_room: dict[int, list[int]] = {}

    def _take(self, room: int) -> int:
        ids = self.by_room[room]
        taken = ids.pop()
        self.open -= 1
        if not ids:
            self.rooms ^= 1 << room
        return taken

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: the fullest sequence that has room, else a new one."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = room - length
        if left:
            if self.open == self.most:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            self.by_room.setdefault(left, []).append(sequence)
            self.rooms |= 1 << left
            self.open += 1
        return sequence, self.capacity - room


def pack_documents(documents: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = 2048,
                   end_id: int = 0, open_sequences: int = 1024) -> DataFrame:
    """Pack every document's token ids, ended by ``end_id``, into sequences of ``capacity`` tokens.

    Only documents longer than that are cut; their first piece takes the remainder, all later ones
    fill a sequence. Each task packs the documents that it reads, keeping ``open_sequences``
    sequences open, so nothing is shuffled. Returns one row per piece: ``id``, ``piece`` (from 0),
    ``start`` (the document's tokens before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset``. A null or empty text is a document of ``end_id`` alone.
    ``tokenizer`` is the path of a file of token ranks that every worker can read, as ``load_encoding`` takes it.
    """
    spark = documents.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    source = documents.select(id, F.coalesce(F.col(text), F.lit("")).alias("__text"))
    schema = T.StructType([source.schema[id], *PIECE.fields])
    arrow = to_arrow_schema(PIECE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 33)
        for batch in batches:
            taken, rows = [], []
            for i, value in enumerate(batch.column(1)):
                ids = array.array("I", encode(value.as_py()))
                ids.append(end_id)
                total = len(ids)
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    taken.append(i)
                    rows.append((piece, a, b - a, ids[a:b].tobytes(), *sequences.place(b - a)))
            made = list(zip(*rows)) if rows else [[] for _ in arrow]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(taken, pa.int32())), *(pa.array(list(v), f.type) for v, f in zip(made, arrow))],
                names=schema.names)

    return source.mapInArrow(run, schema)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document in ``folder`` lies, with a checksum of its ids."""
    packed = pack_documents(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
