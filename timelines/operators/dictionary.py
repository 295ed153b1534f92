"""Item dictionaries: many source item ids to one feature name.

A dictionary is a curated dimension of at most a few thousand lines.  It is
broadcast into the measurement scan only after its size has been checked;
above the bound the join is left to Spark's shuffle planning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timelines.functions.scalars import col_of

# Largest dimension broadcast by name; above it Spark plans the join itself.
BROADCAST_MAX_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast for ``df`` only when it holds at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def resolve_dictionary(dictionary: DataFrame, source_table: str, item: str = "item_id",
                       name: str = "name", links_to: str = "links_to",
                       line: str = "line_no") -> DataFrame:
    """One feature name per item id for one source table.

    Keeps lines whose ``links_to`` equals ``source_table`` exactly; when an id is
    listed under several names the one on the highest line wins (the later
    line), so repeated identical lines change nothing.  ``n_lines`` counts the
    kept lines that list the id.
    """
    kept = dictionary.filter(col_of(links_to) == F.lit(source_table))
    return (kept.groupBy(col_of(item).alias("item_id"))
            .agg(F.max_by(col_of(name), col_of(line)).alias("name"),
                 F.count(F.lit(1)).cast("int").alias("n_lines")))


def feature_names(dictionary: DataFrame, source_table: str, name: str = "name",
                  links_to: str = "links_to", max_names: int = 10_000) -> list[str]:
    """Sorted distinct names of one source table: the fixed pivot schema.

    The list is a bounded property of the curated dictionary and is fetched
    once, so the pivot never needs a job to discover its columns.
    """
    rows = (dictionary.filter(col_of(links_to) == F.lit(source_table))
            .select(col_of(name).alias("n")).distinct().limit(max_names + 1).collect())
    if len(rows) > max_names:
        raise ValueError(f"more than {max_names} feature names for {source_table}")
    return sorted(r["n"] for r in rows)


def canonicalize(df: DataFrame, names: DataFrame, item: str = "item_id",
                 feature: str = "feature") -> DataFrame:
    """Replace item ids by feature names; rows of unlisted items are dropped."""
    dim = checked_broadcast(names.select(F.col("item_id").alias(item),
                                         F.col("name").alias(feature)))
    return df.join(dim, item, "inner")


def label_items(counts: DataFrame, catalogue: DataFrame, item: str = "item_id",
                label: str = "label") -> DataFrame:
    """Attach catalogue labels; an id missing from the catalogue gets NULL."""
    dim = checked_broadcast(catalogue.select(col_of(item).alias(item), col_of(label).alias(label)))
    return counts.join(dim, item, "left")
