"""Shards that each hold the mixture of the whole collection.

Rows of every source are shuffled by a seeded hash and spread evenly over the
interval from 0 to 1: of n rows, the k-th stands at about k / n. Reading all
sources along that interval interleaves them in proportion, so cutting the
sequence into equal runs gives shards of equal row counts, each with the
sources in the same proportions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are ranked in buckets of about this many rows, cut by the hash, so a
# source with most of the rows is ranked by many tasks.
BUCKET_ROWS = 5_000


def _unit(*parts: Column) -> Column:
    """A number from 0 to below 1, fixed by ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _with_rank(df: DataFrame, group: list[str], place: str, buckets: int) -> DataFrame:
    """Add ``_rank``, from 0, of each row in its group by ``place``, and the group's ``_size``.

    ``place`` is spread evenly over 0 to 1. A count per bucket gives the rank
    at which the bucket starts, and a window ranks rows inside one bucket.
    """
    cut = df.withColumn("_bucket", F.floor(F.col(place) * buckets))
    keys = [*group, "_bucket"]
    ahead = Window.partitionBy(*group).orderBy("_bucket")
    counts = cut.groupBy(*keys).agg(F.count("*").alias("_count"))
    starts = counts.select(
        *(F.col(k).alias(f"_of{i}") for i, k in enumerate(keys)),
        (F.sum("_count").over(ahead) - F.col("_count")).alias("_start"),
        F.sum("_count").over(Window.partitionBy(*group)).alias("_size"))
    same = [F.col(k).eqNullSafe(F.col(f"_of{i}")) for i, k in enumerate(keys)]
    inside = Window.partitionBy(*keys).orderBy(place, "_tie")
    return cut.withColumn("_in", F.row_number().over(inside)).join(starts, same).withColumn(
        "_rank", F.col("_start") + F.col("_in") - 1).drop(
        "_bucket", "_start", "_in", *(f"_of{i}" for i in range(len(keys))))


def assign_shards(df: DataFrame, shards: int, source_col: str = "source", id_col: str = "doc_id",
                  seed: int = 0) -> DataFrame:
    """``row``, ``shard`` and ``slot`` of every row of ``df``.

    ``row`` is a struct of all its columns, so their names cannot clash with
    the two new ones. Shards are numbered from 0 and their row counts differ by one at
    most; slots number a shard's rows from 0 without gaps. In each shard a
    source's share differs from its share of ``df`` by about a row, besides
    what chance does where many sources have fewer rows than there are shards. Every row
    is placed, repeated rows and those with a null id or source included;
    nulls form a source of their own. The same rows give the same result.

    Ranking carries a hash for each row. Its columns move once, to meet the places
    found for that hash; rows that share it, being equal, take those in any order.
    """
    total = df.count()
    buckets = max(1, total // BUCKET_ROWS)
    key = F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))
    rows = df.select(key.alias("_key"), F.col(source_col).alias("_source"),
                     F.xxhash64(F.col(id_col), F.lit(seed + 1)).alias("_tie"),
                     _unit(F.lit(seed), F.col(id_col)).alias("_place"))
    # Repeats of one id would fall into one bucket; all else about them is equal.
    ranked = _with_rank(rows, ["_source"], "_place", buckets)
    # The offset keeps small sources from all standing at the same point.
    spread = ranked.withColumn("_place", (F.col("_rank") + _unit(F.lit(seed), F.col("_source"), F.lit("offset")))
                               / F.col("_size")).drop("_rank", "_size").withColumn("_all", F.lit(0))
    placed = _with_rank(spread, ["_all"], "_place", buckets)
    shard = F.floor(F.col("_rank") * shards / F.col("_size"))
    start = F.ceil(shard * F.col("_size") / shards)
    places = placed.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct(
        shard.cast("int").alias("shard"), (F.col("_rank") - start).alias("slot")))).alias("_places"))
    copies = df.select(F.struct("*").alias("row"), key.alias("_key")).withColumn(
        "_copy", F.row_number().over(Window.partitionBy("_key").orderBy("_key")))
    found = copies.join(places, "_key").withColumn("_at", F.get("_places", F.col("_copy") - 1))
    return found.select("row", "_at.shard", "_at.slot")
