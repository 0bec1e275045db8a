"""Pairs within groups, computed without sending a hot group to one task.

``consecutive_pairs`` cuts each group into hours, so a group
holding a large share of rows is split over many tasks; each chunk pairs its
own rows, and the pair across each chunk boundary is stitched from a small
table of chunk ends.

``set_pairs_with_support`` counts, for every pair of items, the groups that
hold both, keeping pairs held by at least ``min_support`` groups. Items held
by fewer groups are dropped first. The few largest groups never expand into
pairs: a pair can only reach the support if some other group holds it too, so
candidate pairs come from the other groups and the large groups only add
their membership counts through equi-joins. The other groups are cut into
hash blocks of items and paired block against block, so a long group's pairs
are spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.timecols import hour_start
from larder.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small, row_count_at_most
from larder.session import materialize

# Items per block when a group's items are paired block against block.
PAIR_BLOCK_ITEMS = 512


def consecutive_pairs(df: DataFrame, group: str, order: Sequence[str], value: str) -> DataFrame:
    """``group, prev_value, value`` for every row that has a predecessor in its
    group under ``order``, which starts with a timestamp or a number of
    seconds and must make rows unique within a group. Rows are paired within each hour, then across hours."""
    keyed = df.select(group, *order, *([] if value in order else [value]))
    timed = dict(df.dtypes)[order[0]].startswith("timestamp")
    ranged = keyed.withColumn("_chunk", hour_start(order[0]) if timed else F.floor(F.col(order[0]) / 3600))
    sort_keys = [F.col(c).asc() for c in order]
    w = Window.partitionBy(group, "_chunk").orderBy(*sort_keys)
    inside = (ranged.withColumn("prev_value", F.lag(value).over(w))
                    .withColumn("_pos", F.row_number().over(w)))
    within = inside.where(F.col("_pos") > 1).select(group, "prev_value", F.col(value).alias("value"))

    ordering = F.struct(*[F.col(c) for c in order])
    ends = ranged.groupBy(group, "_chunk").agg(
        F.min(F.struct(ordering.alias("k"), F.col(value).alias("v"))).alias("_first"),
        F.max(F.struct(ordering.alias("k"), F.col(value).alias("v"))).alias("_last"))
    prev_last = F.lag(F.col("_last.v")).over(Window.partitionBy(group).orderBy("_chunk"))
    has_prev = F.lag(F.col("_chunk")).over(Window.partitionBy(group).orderBy("_chunk")).isNotNull()
    boundary = (ends.select(group, prev_last.alias("prev_value"), F.col("_first.v").alias("value"),
                            has_prev.alias("_has_prev"))
                    .where("_has_prev").drop("_has_prev"))
    return within.unionByName(boundary)


def set_pairs_with_support(df: DataFrame, group: str, item: str, min_support: int,
                           block_items: int = PAIR_BLOCK_ITEMS) -> DataFrame:
    """``item_a, item_b, n_sessions`` for unordered pairs (a < b) of items held
    together by at least ``min_support`` groups; rows with a NULL group or item
    are ignored."""
    return pairs_from_members(distinct_members(df, group, item), group, item, min_support, block_items)


def distinct_members(df: DataFrame, group: str, item: str) -> DataFrame:
    """The distinct non-NULL ``(group, item)`` rows, written once.

    Every branch of the pair count reads them, so they are written instead of
    being recomputed from the input by each branch.
    """
    return materialize(
        df.select(group, item).where(F.col(group).isNotNull() & F.col(item).isNotNull()).distinct(),
        "pair-members")


def pairs_from_members(members: DataFrame, group: str, item: str, min_support: int,
                       block_items: int = PAIR_BLOCK_ITEMS) -> DataFrame:
    """:func:`set_pairs_with_support` over memberships that are already
    distinct and free of NULLs (see :func:`distinct_members`)."""
    # An item held by fewer than min_support groups is in no qualifying pair.
    frequent = (members.groupBy(item).agg(F.count("*").alias("_support"))
                .where(F.col("_support") >= min_support).select(item))
    members = members.join(broadcast_if_small(frequent), item, "left_semi")

    sizes = members.groupBy(group).agg(F.count("*").alias("_n"))
    n_heavy = max(min_support - 1, 0)
    # At most n_heavy rows, so it is broadcast without a size check.
    heavy = F.broadcast(sizes.orderBy(F.col("_n").desc(), F.col(group).asc()).limit(n_heavy).select(group))
    light = members.join(heavy, group, "left_anti")
    light_counts = _block_pair_counts(light, sizes, group, item, block_items)

    # Each item's list of large groups holding it has at most n_heavy entries.
    held_by = members.join(heavy, group, "left_semi").groupBy(item).agg(F.collect_set(group).alias("_h"))
    mark = F.broadcast if row_count_at_most(held_by, BROADCAST_MAX_ROWS) else (lambda d: d)
    ha = mark(held_by.select(F.col(item).alias("item_a"), F.col("_h").alias("_ha")))
    hb = mark(held_by.select(F.col(item).alias("item_b"), F.col("_h").alias("_hb")))
    both = F.size(F.array_intersect(F.coalesce("_ha", F.array()), F.coalesce("_hb", F.array())))
    total = (light_counts.join(ha, "item_a", "left").join(hb, "item_b", "left")
             .select("item_a", "item_b", (F.col("_light") + both).alias("n_sessions")))
    return total.where(F.col("n_sessions") >= min_support)


def _block_pair_counts(members: DataFrame, sizes: DataFrame, group: str, item: str,
                       block_items: int) -> DataFrame:
    """``item_a, item_b, _light``: groups holding each pair, over distinct
    ``(group, item)`` members.

    Each group's items are hashed into blocks of about ``block_items``; a group
    of one block pairs its items in place, and a larger group joins its blocks
    pairwise on ``(group, block)`` so its pairs are formed in many tasks.
    """
    n_blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_items))).cast("int")
    tagged = members.join(sizes, group).select(
        group, item, n_blocks.alias("_nb"), F.pmod(F.xxhash64(item), n_blocks).cast("int").alias("_blk"))
    blocks = tagged.groupBy(group, "_blk", "_nb").agg(F.collect_list(item).alias("_items"))

    single = blocks.where(F.col("_nb") == 1).select(
        F.col("_items").alias("_ia"), F.col("_items").alias("_ib"), F.lit(True).alias("_same"))
    many = blocks.where(F.col("_nb") > 1)
    left = many.select(group, F.col("_blk").alias("_ba"), F.col("_items").alias("_ia"),
                       F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_bb"))
    right = many.select(group, F.col("_blk").alias("_bb"), F.col("_items").alias("_ib"))
    crossed = left.join(right, [group, "_bb"]).select("_ia", "_ib", (F.col("_ba") == F.col("_bb")).alias("_same"))

    a = single.unionByName(crossed).select("_ib", "_same", F.explode("_ia").alias("_a"))
    # Items of different blocks always differ; within a block keep each pair once.
    b = a.select("_a", F.explode(F.filter("_ib", lambda x: ~F.col("_same") | (x > F.col("_a")))).alias("_b"))
    pairs = b.select(F.least("_a", "_b").alias("item_a"), F.greatest("_a", "_b").alias("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("_light"))
