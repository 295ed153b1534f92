"""Mixing document sources to target weights, by words.

Target weights become whole blocks of equal word counts by the Sainte-Laguë method: a source wins a
block for each of its quotients target / 1, target / 3, target / 5 ... that reaches half a block.
The same method deals a source's blocks out to its shards, as whole quotas. A shard lays its
documents end to end in a seeded order and takes its quota of blocks from the start, going round
again where the quota exceeds what it holds. Most documents are so taken whole, once or several
times; at most one per shard is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timelines.llm.tables import read_documents, written

WORD = r"[^ \t-\r]+"
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)


def source_targets(sources: DataFrame, weight: Column, total: Column | None = None, most: int = 3) -> DataFrame:
    """Add ``target``, each source's share of all words by weight, at most ``most`` times its size.

    What the cap frees is reshared among the other sources by weight until none exceeds it.
    ``sources`` has one row per source with ``source_size``.

    With the sources in order of cap per weight, those before some place are capped and the rest
    share what is left; that place is found from running sums.
    """
    everything = Window.partitionBy()
    ordered = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onward = ordered.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(upto), F.lit(0))) / F.sum("weight").over(onward)
    return (sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
            .withColumn("level", level)
            .withColumn("capped", F.col("level") * F.col("weight") >= F.col("cap"))
            .withColumn("level", F.max(F.when(~F.col("capped"), F.col("level"))).over(everything))
            .withColumn("target", F.when(F.col("capped"), F.col("cap").cast("double"))
                        .otherwise(F.col("level") * F.col("weight")))
            .drop("weight", "cap", "level", "capped"))


def mix_sources(documents: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most: int = 3, block_words: int = 32,
                shard_words: int = 4_000_000) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: ``id``, ``size`` (its words; a null text has none),
    ``source_size``, ``target`` (both of its source; a null source is one more source, the last) and
    ``taken``, at most ``most`` times ``size``; ``draw`` is its place
    in the random order. The order comes from hashes of id and text, so
    the same rows give the same result.
    Shards grow in number, not in size, with their source; sources themselves are taken to be few
    enough to sort in one task.
    """
    sizes = written(documents.select(
        F.col(id).alias("id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id, text).alias("draw")))
    order = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((order - 1) % len(weights) + 1).cast("int"))
    sources = (source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weight, most=most)
               .withColumn("blocks", F.floor(F.col("target") / block_words + 0.5))
               .withColumn("shards", F.ceil((F.col("source_size") + 1) / shard_words)))

    placed = (sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
              .withColumn("shard", F.pmod("draw", F.col("shards"))))
    shards = (placed.groupBy("source", "shard")
              .agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"),
                   F.first("blocks").alias("blocks")))
    quotas = (shard_quotas(shards)
              .withColumn("wanted", F.least(F.col("quota") * block_words, F.col("shard_size") * most))
              .select(F.col("source").alias("name"), F.col("shard").alias("part"), "shard_size", "wanted"))
    before = (Window.partitionBy("source", "shard").orderBy(F.xxhash64("draw"), "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("wanted") % F.greatest("shard_size", F.lit(1)) - F.coalesce(F.col("start"), F.lit(0))
    rounds = F.floor(F.col("wanted") / F.greatest("shard_size", F.lit(1)))
    return (placed.drop("name").withColumn("start", F.sum("size").over(before))
            .join(quotas, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("part")))
            .select(F.col("id").alias(id), "size", "source_size", "target",
                    (F.col("size") * rounds + F.greatest(F.lit(0), F.least("size", left))).cast("long").alias("taken"), "draw"))


def shard_quotas(shards: DataFrame) -> DataFrame:
    """Add ``quota``: each source's ``blocks`` dealt out to its shards by ``shard_size``.

    Every shard first gets a block per quotient that reaches the source's words per block; what is
    then missing or over goes by the highest next or lowest last quotients, so quotas add up.
    """
    source = Window.partitionBy("source")
    size, quota = F.col("shard_size"), F.col("quota")
    missing = F.col("blocks") - F.sum("quota").over(source)
    return (shards
            .withColumn("quota", F.floor(size * F.col("blocks") / F.greatest("source_size", F.lit(1)) + 0.5))
            .withColumn("missing", missing)
            .withColumn("next", F.row_number().over(source.orderBy((size / (2 * quota + 1)).desc(), "shard")))
            .withColumn("last", F.row_number().over(source.orderBy(
                F.when(quota > 0, size / (2 * quota - 1)).asc_nulls_last(), "shard")))
            .withColumn("quota", quota + (F.col("next") <= F.col("missing")).cast("long")
                        - (F.col("last") <= -F.col("missing")).cast("long"))
            .drop("missing", "next", "last"))


def mixed_documents(documents: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The mix itself: the columns of ``documents``, a row for each time that a document is taken.

    A document taken in part keeps its first words, as they stand; ``n_chars``, if there, follows.
    """
    # Repeated rows are numbered, so that each meets its own share.
    taken = (mix_sources(documents, id, text, **settings)
             .select(F.col(id).alias("__id"), F.col("draw").alias("__draw"), F.col("size").alias("__size"),
                     F.col("taken").alias("__taken"))
             .withColumn("__number", F.row_number().over(Window.partitionBy("__draw", "__id").orderBy("__taken")))
             .where("__taken > 0"))
    words = F.slice(F.regexp_extract_all(F.col(text), F.lit(r"[ \t-\r]*[^ \t-\r]+"), F.lit(0)), 1, F.col("__part").cast("int"))
    out = (documents.withColumn("__key", F.xxhash64(id, text))
           .withColumn("__copy", F.row_number().over(Window.partitionBy("__key", id).orderBy(F.lit(0))))
           .join(taken, (F.col("__key") == F.col("__draw")) & F.col(id).eqNullSafe(F.col("__id"))
                 & (F.col("__copy") == F.col("__number")))
           .withColumn("__parts", F.expr("transform(sequence(1, cast(ceil(__taken / greatest(__size, 1)) as int)), "
                                         "i -> least(__size, __taken - (i - 1) * __size))"))
           .withColumn("__part", F.explode("__parts"))
           .withColumn(text, F.when(F.col("__part") < F.col("__size"), F.array_join(words, "")).otherwise(F.col(text))))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length(text).cast(documents.schema["n_chars"].dataType))
    return out.select(*documents.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document in ``folder`` that the mix by source takes."""
    return mix_sources(read_documents(spark, folder)).drop("draw")
