"""As-of joins: each event with what was true at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.timecols import hour_start


def join_as_of(events: DataFrame, marks: DataFrame, key: str, event_time: str, mark_time: str, mark_id: str,
               value: str) -> DataFrame:
    """``events`` with the ``value`` of the latest mark of the same ``key`` not after the event.

    Without one, the earliest mark after it counts. Of marks at the same
    time the one with the lower ``mark_id`` wins. Events whose key has no mark, or
    is NULL, are left out, and so are marks without a value.

    Each key is cut into hours that are matched separately, and the latest mark
    before an hour comes from a table with one row per hour. So the events of one key spread over many tasks.
    """
    marks = marks.where(F.col(value).isNotNull() & F.col(key).isNotNull()).select(
        key, F.col(mark_time).alias("_time"), F.col(mark_id).alias("_id"), F.col(value).alias("_value")).distinct()
    first = marks.groupBy(key).agg(F.min(F.struct("_time", "_id", "_value")).alias("_first"))
    told = marks.select(key, hour_start("_time").alias("_hour"), "_time", F.lit(0).alias("_kind"),
                        (-F.col("_id")).alias("_order"), "_value")
    asked = events.select(F.struct("*").alias("_row"), key, F.col(event_time).alias("_time")).join(
        first.select(key), key).select("_row", key, hour_start("_time").alias("_hour"), "_time", F.lit(1).alias("_kind"))
    both = asked.unionByName(told, allowMissingColumns=True)
    within = Window.partitionBy(key, "_hour").orderBy("_time", "_kind", "_order")
    matched = both.withColumn("_now", F.last("_value", ignorenulls=True).over(within)).where(F.col("_kind") == 1)

    hours = told.groupBy(key, "_hour").agg(F.max(F.struct("_time", "_order", "_value")).alias("_last")).unionByName(
        asked.select(key, "_hour").distinct(), allowMissingColumns=True).groupBy(key, "_hour").agg(F.max("_last").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(key, "_hour", F.last("_last", ignorenulls=True).over(earlier)["_value"].alias("_before"))
    return matched.join(carried, [key, "_hour"]).join(first, key).select(
        "_row.*", F.coalesce("_now", "_before", F.col("_first._value")).alias(value))
