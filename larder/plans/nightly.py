"""Nightly build of the clickstream tables from one pass over the raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.clickstream import json_text, malformed_reason
from larder.operators.clickstream import EVENT_KEY, session_stats, with_details
from larder.plans.clickstream import daily_session_report_of_events
from larder.session import materialize, report_dir
from larder.sources import read_table, write_table

# The tables that the build writes, by the name of the report that each holds.
EVENTS, MALFORMED, SESSIONS, REPORT = (
    "ingest_website_activity", "quarantine_malformed_events", "session_summary", "daily_session_report")


def build_clickstream_tables(activity: DataFrame, recipe: DataFrame, folder: str) -> DataFrame:
    """Write the clean events, malformed rows, sessions and daily report into ``folder``.

    The JSON details are parsed once, into a table that all four are made
    from; only malformed rows keep their text in it. Returns one row per date of the raw rows:
    how many there are, how many are malformed, became events or repeat those,
    how many sessions began that day, and whether the report covers it.
    """
    details = with_details(activity)
    reason = malformed_reason("event_details", "_d")
    parsed = materialize(details.select(
        "event_id", "session_id", "event_timestamp", "received_at", json_text("_d", "event").alias("event_type"),
        json_text("_d", "recipe_id").alias("recipe_id"), reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("event_details")).alias("event_details")), "parsed")
    bad = F.col("reason").isNotNull()
    write_table(parsed.where(bad).select("event_id", "session_id", "event_timestamp", "event_details", "received_at", "reason"),
                f"{folder}/{MALFORMED}")

    # One row per distinct event, malformed ones included: sessions count those too.
    events = materialize(parsed.groupBy(*EVENT_KEY).agg(
        F.min(F.when(~bad, F.col("received_at"))).alias("first_received_at"), F.count_if(~bad).alias("n_good"),
        F.count_if(bad).alias("n_malformed")).withColumn("event_day", F.to_date("event_timestamp")), "events")
    write_table(events.where("n_good > 0").select("event_id", "session_id", "event_timestamp", "event_day", "event_type",
                                                  "recipe_id", "first_received_at"), f"{folder}/{EVENTS}", ("event_day",))
    sessions = materialize(session_stats(events), "sessions")
    write_table(sessions, f"{folder}/{SESSIONS}")
    report = materialize(daily_session_report_of_events(events, recipe, sessions), "report")
    write_table(report, f"{folder}/{REPORT}")

    begun = sessions.where("session_id is not null").groupBy(F.to_date("start_ts").alias("event_day")).agg(
        F.count("*").alias("n_sessions"))
    days = events.groupBy("event_day").agg(
        F.sum(F.col("n_good") + F.col("n_malformed")).alias("n_rows"), F.sum("n_malformed").alias("n_malformed"),
        F.count_if(F.col("n_good") > 0).alias("n_events"))
    covered = report.select("event_day", F.lit(True).alias("in_report"))
    return days.join(begun, "event_day", "left").join(covered, "event_day", "left").select(
        "event_day", "n_rows", "n_malformed", "n_events",
        (F.col("n_rows") - F.col("n_malformed") - F.col("n_events")).alias("n_repeats"),
        F.coalesce("n_sessions", F.lit(0)).alias("n_sessions"), F.coalesce("in_report", F.lit(False)).alias("in_report"))


def clickstream_nightly_build(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replace the clickstream tables in ``output_dir`` and reconcile them with the raw rows per day."""
    return build_clickstream_tables(read_table(spark, base_dir, "website_activity"), read_table(spark, base_dir, "recipe"),
                                    output_dir or report_dir(spark))
