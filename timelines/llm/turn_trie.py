"""The prefix tree of conversations: what they share, turn by turn from the start.

Turns become numbers of a dictionary, conversations sequences of such numbers. The sequences are sorted
and cut into range shards of bounded size. Each shard puts its own into a ternary search tree, the median
first, so that the branches at each turn stay balanced, and adds up members, leaves and savings from the
last node back to the root. Nodes on the border of two shards come in parts; how far a shard's ends agree
with its neighbours tells each part what it may count, so that the parts only need to be summed.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timelines.llm.tables import written
from timelines.session import ship_package

#: Turns and conversations that one shard holds, about.
SHARD_TURNS = 200_000

_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, "
         "key binary, parent_key binary, ends array<long>")
_ARROW = pa.schema([*((c.split()[0], pa.int64()) for c in _NODE.split(", ")[:7]), ("key", pa.binary()), ("parent_key", pa.binary()),
                    ("ends", pa.list_(pa.int64()))])


class TernaryTree:
    """Sequences of numbers as a tree; node 0 is the root, and a node comes after its parent.

    ``first`` leads to the children of a node. They form a binary tree over ``low`` and ``high``.
    """

    def __init__(self):
        self.number, self.parent, self.depth = [None], [-1], [0]
        self.first, self.low, self.high = [0], [0], [0]

    def insert(self, sequence: list[int]) -> int:
        """The node at which the sequence ends."""
        node = 0
        for number in sequence:
            links, at = self.first, node
            while child := links[at]:
                if number == self.number[child]:
                    break
                links, at = (self.low if number < self.number[child] else self.high), child
            else:
                child = links[at] = len(self.number)
                self.number.append(number)
                self.parent.append(node)
                self.depth.append(self.depth[node] + 1)
                for column in (self.first, self.low, self.high):
                    column.append(0)
            node = child
        return node

    def insert_sorted(self, sequences: list[list[int]]) -> list[int]:
        """End nodes of sequences in ascending order, each half's median going in before its rest."""
        ends, open_ = [0] * len(sequences), [(0, len(sequences))]
        while open_:
            low, high = open_.pop()
            if low < high:
                middle = (low + high) // 2
                ends[middle] = self.insert(sequences[middle])
                open_ += [(middle + 1, high), (low, middle)]
        return ends

    def path(self, node: int, sequence: list[int]) -> list[tuple[int, bytes]]:
        """Nodes from the root to ``node``, the end of ``sequence``, each with a hash of what leads to it."""
        nodes = [node]
        while node:
            nodes.append(node := self.parent[node])
        keys = [hashlib.blake2b(digest_size=16)]
        for number in sequence:
            keys.append(keys[-1].copy())
            keys[-1].update(number.to_bytes(8))
        return [(n, k.digest()) for n, k in zip(nodes[::-1], keys)]


def shard_nodes(rows: list[tuple[int, list[int], list[int]]], before: int, after: int) -> list[tuple]:
    """The ``_NODE`` rows of a shard from its sorted conversations: id, numbers and sizes of the turns.

    Down to depth ``before`` its first conversation shares nodes with the shard before, down to ``after``
    its last with the next one (-1: none). Shared nodes have a ``key``, and their children a
    ``parent_key``. A shard counts a node as a child and as the one copy that isn't saved only where the
    node begins, and as a leaf only where it ends.
    """
    edges = [0, *(i for i in range(1, len(rows)) if rows[i][1] != rows[i - 1][1]), len(rows)]
    tree = TernaryTree()
    found = tree.insert_sorted([rows[i][1] for i in edges[:-1]])
    n = len(tree.number)
    bytes_of = {number: size for i in edges[:-1] for number, size in zip(rows[i][1], rows[i][2])}
    begun = dict(tree.path(found[0], rows[0][1])[:before + 1])
    open_ = dict(tree.path(found[-1], rows[-1][1])[:after + 1])
    keys = begun | open_
    ends: list[list[int]] = [[] for _ in range(n)]
    for node, (low, high) in zip(found, pairwise(edges)):
        ends[node] = [row[0] for row in rows[low:high]]
    members, smallest = [len(e) for e in ends], [min(e, default=None) for e in ends]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, -1, -1):
        new = node not in begun
        leaves[node] += not tree.first[node] and node not in open_
        if node:
            saved[node] += bytes_of[tree.number[node]] * (members[node] - new)
            up = tree.parent[node]
            members[up] += members[node]
            children[up] += new
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            smallest[up] = smallest[node] if smallest[up] is None else min(smallest[up], smallest[node])
    return [(smallest[i], tree.depth[i], None if up < 0 or up in keys else smallest[up], members[i], children[i], leaves[i],
             saved[i], keys.get(i), keys.get(up), ends[i] or None) for i, up in enumerate(tree.parent)]


def sequences(turns: DataFrame, ids: DataFrame | None, id: str, turn: str, role: str, text: str) -> DataFrame:
    """Per conversation its turns' ``numbers`` in a dictionary and ``sizes`` in bytes, in order."""
    text_, role_ = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    rows = written(turns.where(F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.octet_length(text_).alias("size"),
        F.unhex(F.sha2(F.concat(F.octet_length(role_).cast("string"), F.lit(":"), role_, text_), 256)).alias("digest")))
    dictionary = written(rows.select("digest").distinct().withColumn("number", F.monotonically_increasing_id()))
    out = (rows.join(dictionary, "digest").groupBy("conv_id")
           .agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "number", "size"))).alias("turns"))
           .select("conv_id", F.col("turns.number").alias("numbers"), F.col("turns.size").alias("sizes")))
    if ids is None:
        return out
    none = F.array().cast("array<long>"), F.array().cast("array<int>")
    return (ids.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("conv_id")).distinct().join(out, "conv_id", "left")
            .select("conv_id", F.coalesce("numbers", none[0]).alias("numbers"), F.coalesce("sizes", none[1]).alias("sizes")))


def _bordered(shards: DataFrame) -> DataFrame:
    """Per shard, how many turns its ends share with its neighbours' (-1 without a neighbour)."""
    def shared(one: str, other: str) -> F.Column:
        at = F.array_position(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), False)
        return F.coalesce(F.when(at == 0, F.size(one)).otherwise(at - 1), F.lit(-1)).cast("int")

    # One row per shard.
    order = Window.partitionBy().orderBy("shard")
    return (shards.groupBy("shard").agg(F.min("numbers").alias("low"), F.max("numbers").alias("high"))
            .withColumn("previous", F.lag("high").over(order)).withColumn("next", F.lead("low").over(order))
            .select("shard", shared("low", "previous").alias("before"), shared("high", "next").alias("after")))


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, id: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The tree of what conversations share from their start, and where each conversation ends in it.

    ``turns`` has a row per turn; a conversation's are ordered by ``turn``, null first, and equal ones by a
    hash of their content. A null role or text counts as empty. Turns without a conversation are left
    out. Conversations without turns are only known from ``ids``. A conversation's turn numbers, 8 bytes
    each, have to fit into a task.

    A node stands for the conversations that begin with the same turns, ``depth`` of them. The first table
    has a row per node: ``conv_id`` (its smallest member, which names it together with ``depth``),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes``: the text that is not stored
    again if each node below and including this one keeps its last turn once. The second has the
    conversations that end at a node, in ascending order, as ``ends``; many are cut into several rows.
    """
    spark = turns.sparkSession
    ship_package(spark)
    rows = written(sequences(turns, ids, id, turn, role, text))
    size = rows.agg(F.sum(F.size("numbers") + 1)).first()[0] or 0
    shards = written(rows.repartitionByRange(max(1, -(-size // SHARD_TURNS)), "numbers", "conv_id")
                     .withColumn("shard", F.spark_partition_id()))

    def build(table: pa.Table) -> pa.Table:
        ends = table.column("before")[0].as_py(), table.column("after")[0].as_py()
        found = shard_nodes(sorted(zip(*(table.column(c).to_pylist() for c in ("conv_id", "numbers", "sizes"))),
                                   key=lambda row: (row[1], row[0])), *ends)
        return pa.Table.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*found), _ARROW)], schema=_ARROW)

    parts = written(shards.join(_bordered(shards), "shard").groupBy("shard").applyInArrow(build, _NODE))
    counts = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
    shared = written(parts.where("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in counts]))
    names = shared.select(F.col("key").alias("__key"), F.col("conv_id").alias("__name"))
    columns = ["conv_id", "depth", "parent_conv_id", *counts]
    whole = parts.where("key is null")
    below = (whole.where("parent_key is not null").select("conv_id", "depth", "parent_key", *counts)
             .unionByName(shared.drop("key")).join(names, F.col("parent_key") == F.col("__key"), "left")
             .withColumn("parent_conv_id", F.col("__name")))
    nodes = whole.where("parent_key is null").select(columns).unionByName(below.select(columns))
    ends = (whole.where("ends is not null").select("conv_id", "depth", "ends")
            .unionByName(parts.where("ends is not null").join(names, F.col("key") == F.col("__key"))
                         .select(F.col("__name").alias("conv_id"), "depth", "ends")))
    return nodes, ends
