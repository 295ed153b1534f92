"""A hash tree over a dataset, and proofs that single rows belong to it.

Rows are leaves. Within a group (such as a source) every three consecutive nodes become the hash of their
hashes, level by level, until one is left; the groups' last nodes then make one more such tree, whose top
stands for the whole dataset. The levels are stored as rows that name their place, so that the parent of a
node is found by dividing its place.

Proofs come from a recursive query. It starts with one row per leaf and climbs a level at a time: it adds
the siblings that the parent's row holds and folds them with the hash so far, which begins with the row as
somebody received it. Near the top all leaves of a group share their parents, so these rows are stored
once for every ``729`` leaves below them and no join key ever gets more rows than that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timelines.llm.tables import written
from timelines.operators.ordering import running_total

#: Nodes under one parent.
FAN = 3
#: Up to this level a parent's row is stored once, above it once per ``FAN ** SHARED_LEVELS`` leaves.
SHARED_LEVELS = 6

_CLIMB = """
WITH RECURSIVE climb(tree, leaf, place, at, level, folded, siblings, top) AS (
  SELECT tree, leaf, leaf, leaf, 0, received, CAST(X'' AS BINARY), levels = 0 FROM {leaves}
  UNION ALL
  SELECT tree, leaf, up, at DIV {fan}, level + 1,
         unhex(sha2(array_join(transform(children, (c, i) -> lower(hex(if(i = own, folded, c)))), ''), 256)),
         unhex(array_join(transform(filter(children, (c, i) -> i != own), c -> hex(c)), '')), top
  FROM (SELECT c.tree, c.leaf, c.at, c.level, c.folded, c.up, n.children, n.top, coalesce(n.slot, c.at % {fan}) AS own
        FROM (SELECT *, if(level < {shared}, place DIV {fan}, place) AS up FROM climb) c
        JOIN {nodes} n ON n.tree = c.tree AND n.level = c.level + 1 AND n.place = c.up)
)
SELECT tree, leaf, level, siblings, if(top, folded, NULL) AS folded FROM climb"""


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, ``:`` and itself, a null as ``-``."""
    parts = []
    for c in columns:
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def joined_digest(digests: Column) -> Column:
    """SHA-256 of digests written out in hexadecimal, one after the other."""
    return F.unhex(F.sha2(F.array_join(F.transform(digests, lambda d: F.lower(F.hex(d))), ""), 256))


def grown(leaves: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Parents of all levels, and the last node of every tree.

    ``leaves`` has ``tree``, ``at`` (places from 0), ``digest`` and ``size``, the leaves of the tree.
    """
    nodes, parents, level = leaves.select("tree", "at", "digest", F.col("size").alias("left")), [], 0
    tops = [nodes.where("left = 1").select("tree", "digest", F.lit(0).alias("levels"))]
    left = nodes.agg(F.max("left")).first()[0] or 0
    while left > 1:
        level, left = level + 1, -(-left // FAN)
        up = written(nodes.where("left > 1").groupBy("tree", F.expr(f"at DIV {FAN}").alias("at"))
                     .agg(F.sort_array(F.collect_list(F.struct("at", "digest")))["digest"].alias("children"),
                          F.ceil(F.first("left") / FAN).alias("left")))
        parents.append(up.withColumn("level", F.lit(level)))
        nodes = up.select("tree", "at", joined_digest(F.col("children")).alias("digest"), "left")
        tops.append(nodes.where("left = 1").select("tree", "digest", F.lit(level).alias("levels")))
    return (reduce(DataFrame.unionByName, parents) if parents else None), reduce(DataFrame.unionByName, tops)


def _paths(parents: DataFrame | None, above: DataFrame | None, groups: DataFrame) -> DataFrame:
    """Every parent's row by the place from which leaves reach it; ``top`` marks the dataset's last node.

    ``groups`` has ``tree``, ``size``, ``levels``, and ``all_levels`` with those of the tree above the groups.
    """
    span = FAN ** SHARED_LEVELS
    blocks = F.expr(f"(size + {span - 1}) DIV {span}")
    wide = F.expr(f"cast(power({FAN}, level - {SHARED_LEVELS}) AS bigint)")
    rows = []
    if parents is not None:
        rows.append(parents.join(groups, "tree")
                    .withColumn("place", F.explode(F.when(F.col("level") <= SHARED_LEVELS, F.array("at")).otherwise(
                        F.sequence(F.col("at") * wide, F.least((F.col("at") + 1) * wide, blocks) - 1))))
                    .withColumn("slot", F.lit(None).cast("long")))
    if above is not None:
        own = groups.withColumn("rank", F.col("tree") - 1)
        steps = own.withColumn("step", F.explode(F.sequence(F.lit(1), F.col("all_levels") - F.col("levels"))))
        power = f"cast(power({FAN}, step - 1) AS bigint)"
        low = F.expr(f"if(levels + step <= {SHARED_LEVELS}, 1, greatest(1, (size + {span - 1}) DIV {span}))")
        rows.append(steps.withColumn("slot", F.expr(f"rank DIV {power} % {FAN}")).withColumn("above", F.expr(f"rank DIV {power} DIV {FAN}"))
                    .join(above.select(F.col("at").alias("__at"), F.col("level").alias("__level"), "children"),
                          (F.col("above") == F.col("__at")) & (F.col("step") == F.col("__level")))
                    .withColumn("level", F.col("levels") + F.col("step"))
                    .withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), low - 1))))
    columns = ["tree", "level", "place", "slot", "children", (F.col("level") == F.col("all_levels")).alias("top")]
    if not rows:
        return groups.limit(0).select("tree", F.lit(0).alias("level"), F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("slot"),
                                      F.array(F.lit(b"")).alias("children"), F.lit(True).alias("top"))
    return reduce(DataFrame.unionByName, [r.select(columns) for r in rows])


def check_rows(documents: DataFrame, columns: list[str], received: dict[str, str] | None = None, id: str = "doc_id",
               group: str = "source") -> DataFrame:
    """Prove for every row, as it was received, whether it belongs to the dataset as it was published.

    ``columns`` are what a row's hash covers, in this order. ``received`` names, for columns that may have
    changed on the way, the column that holds what arrived. The leaves of a ``group`` are ordered by ``id`` and
    hash, null first, the groups by name, null first. Returns one row per input row: ``id``, ``leaf``,
    ``subroot`` (of its group), ``root``, ``proof`` (the siblings from the leaf to the root, joined), ``folded_root``
    (what the received row and the proof give) and ``verified``. All hashes are hexadecimal text.
    """
    arrived = [F.col((received or {}).get(c, c)) for c in columns]
    rows = documents.select(F.col(id).alias("id"), F.col(group).alias("group"), row_digest([F.col(c) for c in columns]).alias("digest"),
                            row_digest(arrived).alias("received"))
    rows = written(running_total(rows, ["id", "digest"], {"leaf": F.lit(1).cast("long")}, ["group"], exclusive=True))
    groups = running_total(rows.groupBy("group").agg(F.count("*").alias("size")), ["group"], {"tree": F.lit(1).cast("long")})
    groups = written(groups.withColumnRenamed("group", "name"))
    leaves = written(rows.join(groups, F.col("group").eqNullSafe(F.col("name"))).select("id", "tree", "leaf", "size", "digest", "received"))

    parents, tops = grown(leaves.withColumnRenamed("leaf", "at"))
    tops = written(tops.join(groups, "tree"))
    above, last = grown(tops.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), "digest",
                                    F.lit(tops.count()).cast("long").alias("size")))
    last = last.first()
    root, more = (last.digest, last.levels) if last else (None, 0)
    tops = tops.withColumn("all_levels", F.col("levels") + more)
    nodes = written(_paths(parents, above, tops.select("tree", "size", "levels", "all_levels")))
    climbed = _climb(leaves.join(tops.select("tree", F.col("all_levels").alias("levels")), "tree"), nodes)
    proofs = climbed.groupBy("tree", "leaf").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("level", "siblings"))), lambda s: F.lower(F.hex(s["siblings"]))), "").alias("proof"),
        F.max("folded").alias("folded"))
    text = lambda c: F.lower(F.hex(c))
    return (leaves.join(tops.select("tree", F.col("digest").alias("subroot")), "tree").join(proofs, ["tree", "leaf"])
            .select(F.col("id").alias(id), text("digest").alias("leaf"), text("subroot").alias("subroot"), text(F.lit(root)).alias("root"),
                    "proof", text("folded").alias("folded_root"), (F.col("folded") == F.lit(root)).alias("verified")))


def _climb(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """A row per leaf and level with that level's siblings; the last one has the folded hash.

    The recursion runs here, since the limit on its rows has to be lifted for as long as it does.
    """
    spark, limit = leaves.sparkSession, "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return written(spark.sql(_CLIMB, leaves=leaves, nodes=nodes, fan=FAN, shared=SHARED_LEVELS))
    finally:
        spark.conf.set(limit, before)
