"""Clickstream operators: parsed events, sessions and daily metrics.

The clickstream holds exact repeats and resends of one event that differ only
in unused JSON keys or in ``received_at``. Events are the distinct rows of
``(event_id, session_id, event_timestamp, event_type, recipe_id)``; that
distinct is a shuffle on all five columns, so a hot session spreads over
many tasks. Per-session aggregates are algebraic (min, max, counts) and are
combined map-side before the shuffle by session, so a bot session holding a
large share of rows does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.clickstream import SEARCH, VIEW_RECIPE, json_text, parse_framed, unframed
from larder.functions.timecols import whole_seconds_between

EVENT_KEY = ["event_id", "session_id", "event_timestamp", "event_type", "recipe_id"]


def with_details(activity: DataFrame, name: str = "_d") -> DataFrame:
    """Add the parsed ``event_details`` as ``name``.

    The text is parsed in a generator, into which the planner moves neither
    filters nor projections: each use of a parsed field would otherwise parse every row once more.
    """
    return activity.withColumn("_framed", F.explode(F.array(parse_framed("event_details")))).withColumn(
        name, unframed("_framed", "event_details")).drop("_framed")


def with_parsed_details(activity: DataFrame) -> DataFrame:
    """Add ``event_type`` and ``recipe_id`` read from ``event_details``."""
    return with_details(activity).withColumn("event_type", json_text("_d", "event")).withColumn(
        "recipe_id", json_text("_d", "recipe_id")).drop("_d")


def distinct_events(activity: DataFrame) -> DataFrame:
    """Distinct typed events: exact repeats and resends collapse to one row."""
    return with_parsed_details(activity).select(*EVENT_KEY).distinct()


def session_stats(events: DataFrame) -> DataFrame:
    """Per ``session_id`` (NULL is one session): first and last event, length in
    whole seconds, event counts and the rounded searches-per-view ratio."""
    agg = events.groupBy("session_id").agg(
        F.min("event_timestamp").alias("start_ts"),
        F.max("event_timestamp").alias("end_ts"),
        F.count("*").alias("n_events"),
        F.count_if(F.col("event_type") == SEARCH).alias("n_searches"),
        F.count_if(F.col("event_type") == VIEW_RECIPE).alias("n_views"))
    return agg.select(
        "session_id", "start_ts", "end_ts",
        whole_seconds_between("start_ts", "end_ts").alias("length_sec"),
        "n_events", "n_searches", "n_views",
        F.when(F.col("n_views") > 0,
               F.round(F.col("n_searches") / F.col("n_views"))).cast("bigint").alias("searches_per_view"))


def daily_favorite(events: DataFrame, item: str = "recipe_id") -> DataFrame:
    """Per calendar day, the non-NULL ``item`` with most events (ties to the
    smaller value) and its count: ``event_day, <item>, total_views``."""
    counts = (events.where(F.col(item).isNotNull())
                    .groupBy(F.to_date("event_timestamp").alias("event_day"), item)
                    .agg(F.count("*").alias("total_views")))
    best = counts.groupBy("event_day").agg(
        F.min(F.struct((-F.col("total_views")).alias("neg"), F.col(item).alias("item"))).alias("_b"))
    return best.select("event_day", F.col("_b.item").alias(item),
                       (-F.col("_b.neg")).alias("total_views"))


def daily_session_metrics(sessions: DataFrame, ratio_agg: str = "max") -> DataFrame:
    """Per day of session start: sessions counted by non-NULL id, the rounded
    mean length over all sessions (NULL id included) and the highest (or mean)
    searches-per-view ratio."""
    ratio = (F.max("searches_per_view") if ratio_agg == "max"
             else F.avg("searches_per_view"))
    return sessions.groupBy(F.to_date("start_ts").alias("event_day")).agg(
        F.count("session_id").alias("total_sessions"),
        F.round(F.avg("length_sec")).cast("bigint").alias("avg_session_length_sec"),
        ratio.alias("ratio"))
