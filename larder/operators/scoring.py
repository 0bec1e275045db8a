"""The best items for many sets, without scoring every item for every set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.sizing import broadcast_if_small, deal_out
from larder.session import materialize

FIRST_DEPTH = 32
DEPTH_GROWTH = 8
# Members scored by one task, each of which names up to some dozens of items.
SCORED_ROWS = 25_000
# More than the last digits in which two sums of the same scores may differ, and than level() rounds away.
ROUNDING = 1e-8


def level(score: str) -> Column:
    """Sums of doubles may differ in their last digits from run to run."""
    return F.round(score, 9)


def distinct_sets(members: DataFrame, group: str, item: str) -> DataFrame:
    """``group, set_id`` over distinct ``(group, item)`` rows: groups with the same
    items get the same ``set_id``, the smallest of these groups.

    Sets are compared by their size and a 128-bit hash, so no group's items are gathered.
    """
    prints = members.groupBy(group).agg(
        F.count("*").alias("_n"), F.bit_xor(F.xxhash64(item)).alias("_a"),
        F.bit_xor(F.xxhash64(F.lit("second"), F.col(item))).alias("_b"))
    first = prints.groupBy("_n", "_a", "_b").agg(F.min(group).alias("set_id"))
    return prints.join(first, ["_n", "_a", "_b"]).select(group, "set_id")


def best_sums(sets: DataFrame, links: DataFrame, n: int, depth: int = FIRST_DEPTH) -> DataFrame:
    """``set_id, item, score``: for each set the ``n`` linked items with the highest
    sums of scores, and all that tie with the last of them.

    ``sets`` has distinct ``set_id, member`` rows, and ``links`` distinct
    ``member, item, score`` rows with positive scores. A set's own members are left out.

    Only the ``depth`` best links of each member name candidates. An item that none
    of them names scores at most the sum of the first links left out. Sets whose n-th
    candidate does not exceed that are tried again with longer lists; the others are final.
    """
    by_score = Window.partitionBy("member").orderBy(level("score").desc())
    links = materialize(links.withColumn("_place", F.rank().over(by_score)), "ranked-links")
    final = None
    while True:
        # The best link that each member's list leaves out; none where the list is whole.
        cuts = broadcast_if_small(links.where(F.col("_place") > depth).groupBy("member").agg(F.max("score").alias("_cut")))
        sums = candidate_sums(sets, links, cuts, n, depth)
        place = F.rank().over(Window.partitionBy("set_id").orderBy(level("score").desc()))
        best = materialize(sums.withColumn("_place", place).where(F.col("_place") <= n).drop("_place"), "best-sums")

        rest = sets.join(cuts, "member").groupBy("set_id").agg(F.sum("_cut").alias("_rest"))
        last = best.groupBy("set_id").agg(F.count("*").alias("_n"), F.min("score").alias("_last"))
        settled = (F.col("_n") >= n) & (level("_last") > level("_rest"))
        unsettled = materialize(rest.join(last, "set_id", "left").where(
            ~F.coalesce(settled, F.lit(False))).select("set_id"), "unsettled")
        open_sets = broadcast_if_small(unsettled)
        done = best.join(open_sets, "set_id", "left_anti")
        final = done if final is None else final.unionByName(done)
        if unsettled.isEmpty():
            return final
        sets = materialize(sets.join(open_sets, "set_id", "left_semi"), "open-sets")
        depth *= DEPTH_GROWTH


def candidate_sums(sets: DataFrame, links: DataFrame, cuts: DataFrame, n: int, depth: int) -> DataFrame:
    """``set_id, item, score``: complete sums of the items that the ``depth`` best links
    of a set's members name, without those that cannot be among its ``n`` best.
    ``links`` have their ``_place`` by score, and ``cuts`` the best link beyond ``depth`` of each member.

    Each set is scored within one task from these links alone. A member that does not
    name an item adds at most the best link it leaves out, which rules out most
    items. Only for the others are the missing scores looked up.
    """
    named = links.where(F.col("_place") <= depth).join(cuts, "member", "left").select("member", "item", "score", "_cut")
    # Each item names itself without a score, which marks a set's own members.
    own = links.select("item").distinct().select(
        F.col("item").alias("member"), "item", F.lit(None).cast("double").alias("score"), F.lit(None).cast("double").alias("_cut"))
    whole_set = Window.partitionBy("set_id")
    members = deal_out(sets, "set_id", SCORED_ROWS).join(cuts, "member", "left").select(
        "set_id", "member", F.coalesce(F.sum("_cut").over(whole_set), F.lit(0.0)).alias("_rest"),
        F.count("_cut").over(whole_set).alias("_n_cut"))
    found = members.join(broadcast_if_small(named.unionByName(own)), "member").groupBy("set_id", "item").agg(
        F.sum("score").alias("score"), (F.count("*") > F.count("score")).alias("_own"),
        (F.max("_rest") - F.coalesce(F.sum("_cut"), F.lit(0.0))).alias("_more"),
        (F.max("_n_cut") > F.count("_cut")).alias("_partial")).where("NOT _own")
    by_sum = whole_set.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nth = F.coalesce(F.nth_value("score", n).over(by_sum), F.lit(0.0))
    likely = materialize(found.withColumn("_nth", nth).where(
        F.col("score") + F.when(F.col("_partial"), F.col("_more")).otherwise(0.0) + ROUNDING >= F.col("_nth")).select(
        "set_id", "item", "score", "_partial"), "likely-items")

    scores = broadcast_if_small(links.select("member", "item", "score"))
    looked_up = likely.where("_partial").select("set_id", "item").join(sets, "set_id").join(
        scores, ["member", "item"]).groupBy("set_id", "item").agg(F.sum("score").alias("score"))
    return likely.where("NOT _partial").select("set_id", "item", "score").unionByName(looked_up)
