"""The streaming pipeline: restarts, re-run batches and late copies give the
same tables as one batch computation over all rows."""

import os
import tempfile

from pyspark.sql import functions as F

from larder.operators.clickstream import distinct_events, session_stats
from larder.plans.clickstream import (clean_events_frame, daily_event_type_counts_frame, daily_session_report_frame,
                                     quarantine_frame)
from larder.sources import read_table
from larder.streaming import clickstream as streaming
from larder.streaming.clickstream import ClickstreamPipeline, split_by_arrival
from tests.conftest import data_root


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_with_restart_matches_batch(spark):
    base = os.path.join(data_root(), "odd")
    raw = read_table(spark, base, "website_activity")
    recipe = read_table(spark, base, "recipe")
    work = tempfile.mkdtemp(prefix="stream-")
    source, checkpoint = f"{work}/source", f"{work}/checkpoint"
    parts = split_by_arrival(raw, "received_at", 4)
    pipeline = ClickstreamPipeline(spark, f"{work}/tables", recipe=recipe)
    # First run sees two arrival files, then stops.
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(source)
    pipeline.start(source, checkpoint, max_files_per_trigger=1).awaitTermination()
    # More files arrive; a restart from the same checkpoint picks up only those.
    for part in parts[2:]:
        part.coalesce(1).write.mode("append").parquet(source)
    pipeline.start(source, checkpoint, max_files_per_trigger=1).awaitTermination()

    assert same(pipeline.clean_events(), clean_events_frame(raw))
    assert same(pipeline.daily_event_counts(), daily_event_type_counts_frame(raw).drop("n_sessions"))
    want_sessions = session_stats(distinct_events(raw)).where(F.col("session_id").isNotNull()) \
        .select("session_id", "start_ts", "end_ts", "n_events", "n_searches", "n_views")
    got_sessions = pipeline.session_summary()
    assert same(got_sessions.drop("last_received_at"), want_sessions)
    last = raw.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.max("received_at").alias("last_received_at"))
    assert same(got_sessions.select("session_id", "last_received_at"), last)
    assert same(pipeline.daily_session_report(), daily_session_report_frame(raw, recipe))
    assert same(pipeline.quarantine().drop("ingest_batch"), quarantine_frame(raw))


def test_rerun_of_a_batch_changes_nothing(spark):
    base = os.path.join(data_root(), "odd")
    raw = read_table(spark, base, "website_activity")
    recipe = read_table(spark, base, "recipe")
    work = tempfile.mkdtemp(prefix="rerun-")
    pipeline = ClickstreamPipeline(spark, f"{work}/tables", recipe=recipe)
    parts = split_by_arrival(raw, "received_at", 3)
    for i, part in enumerate(parts):
        pipeline.process_batch(part, i)
        if i == 1:
            pipeline.process_batch(part, i)  # the same batch delivered again after a failure
    assert same(pipeline.clean_events(), clean_events_frame(raw))
    assert same(pipeline.daily_session_report(), daily_session_report_frame(raw, recipe))
    got = pipeline.session_summary().drop("last_received_at")
    want = session_stats(distinct_events(raw)).where(F.col("session_id").isNotNull()) \
        .select("session_id", "start_ts", "end_ts", "n_events", "n_searches", "n_views")
    assert same(got, want)


def test_any_arrival_order_gives_the_batch_table(spark):
    raw = read_table(spark, os.path.join(data_root(), "odd"), "website_activity")
    pipeline = ClickstreamPipeline(spark, f"{tempfile.mkdtemp(prefix='reversed-')}/tables", outputs=("counts", "sessions"))
    for i, part in enumerate(reversed(split_by_arrival(raw, "received_at", 3))):
        pipeline.process_batch(part, i)
    assert same(pipeline.clean_events(), clean_events_frame(raw))
    assert same(pipeline.daily_event_counts(), daily_event_type_counts_frame(raw).drop("n_sessions"))
    want = session_stats(distinct_events(raw)).where(F.col("session_id").isNotNull()) \
        .select("session_id", "start_ts", "end_ts", "n_events", "n_searches", "n_views")
    assert same(pipeline.session_summary().drop("last_received_at"), want)


def test_good_copy_after_a_truncated_one_is_kept(spark):
    # Made-up events: the first copy is cut short on purpose, the others are whole.
    pipeline = ClickstreamPipeline(spark, f"{tempfile.mkdtemp(prefix='late-good-')}/tables", outputs=("counts",))
    copies = [('{"page":', 1), ('{"page":"home"}', 5), ('{"page":"home"}', 2)]
    for i, (details, hour) in enumerate(copies):
        batch = spark.createDataFrame([(1, "s", details)], "event_id long, session_id string, event_details string")
        pipeline.process_batch(batch.select(
            "event_id", "session_id", F.lit("2026-03-01 00:30:00").cast("timestamp_ntz").alias("event_timestamp"),
            "event_details", F.lit(f"2026-03-01 0{hour}:00:00").cast("timestamp_ntz").alias("received_at")), i)
    assert [r.first_received_at.hour for r in pipeline.clean_events().collect()] == [2]
    assert [r.n_events for r in pipeline.daily_event_counts().collect()] == [1]


def test_a_day_of_a_batch_is_one_file(spark):
    # Made-up events: two days of rows spread over many tasks.
    root = f"{tempfile.mkdtemp(prefix='files-')}/tables"
    pipeline = ClickstreamPipeline(spark, root, outputs=("counts",))
    hour = F.timestamp_add("HOUR", F.col("id") % 48, F.lit("2026-03-01 00:00:00").cast("timestamp_ntz"))
    pipeline.process_batch(spark.range(0, 4800, 1, 8).select(
        F.col("id").alias("event_id"), F.lit("s").alias("session_id"), hour.alias("event_timestamp"),
        F.lit('{"event":"search"}').alias("event_details"), hour.alias("received_at")), 0)
    files = [f for _, _, names in os.walk(f"{root}/events") for f in names if f.endswith(".parquet")]
    assert len(files) == 2
    assert sorted(r.n_events for r in pipeline.daily_event_counts().collect()) == [2400, 2400]


def test_a_batch_is_computed_once(spark):
    # Made-up events. A stream hands over its batches in a session of its own.
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def details(i):
        computed.add(1)
        return '{"event":"search"}'

    root = f"{tempfile.mkdtemp(prefix='once-')}/tables"
    pipeline = ClickstreamPipeline(spark, root, outputs=("sessions",))
    stream = spark.newSession()
    for batch_id in range(2):
        time = F.timestamp_add("HOUR", F.col("id") + batch_id, F.lit("2026-03-01 00:00:00").cast("timestamp_ntz"))
        pipeline.process_batch(stream.range(6).select(
            F.col("id").alias("event_id"), F.when(F.col("id") > 0, F.lit("s")).alias("session_id"),
            time.alias("event_timestamp"), details("id").alias("event_details"), time.alias("received_at")), batch_id)
    assert computed.value == 12
    assert [(r.start_ts.hour, r.end_ts.hour, r.n_events) for r in pipeline.session_summary().collect()] == [(1, 6, 10)]
    # The session without an id is kept too, for the daily report.
    assert spark.read.parquet(f"{root}/sessions").where("session_id IS NULL").first().n_events == 2


def test_a_merged_batch_is_not_counted_again(spark):
    # Made-up events; the staged copy of the merged sessions is lost before the batch is repeated.
    root = f"{tempfile.mkdtemp(prefix='again-')}/tables"
    pipeline = ClickstreamPipeline(spark, root, outputs=("sessions",))
    hour = F.timestamp_add("HOUR", F.col("id"), F.lit("2026-03-01 00:00:00").cast("timestamp_ntz"))
    batch = spark.range(4).select(
        F.col("id").alias("event_id"), F.lit("s").alias("session_id"), hour.alias("event_timestamp"),
        F.lit('{"event":"view_recipe"}').alias("event_details"), hour.alias("received_at"))
    pipeline.process_batch(batch, 0)
    os.rename(f"{root}/_staging", f"{root}/_lost")
    pipeline.process_batch(batch, 0)
    assert [(r.n_events, r.n_views) for r in pipeline.session_summary().collect()] == [(4, 4)]


def test_the_report_of_a_batch_reads_each_table_once(spark, monkeypatch):
    # Made-up events: a day whose favourite recipe is known, and a day that loses its only session to it.
    plans = {}
    write = streaming._replace_partitions

    def planned(df, path, by):
        plans[os.path.basename(path)] = df._jdf.queryExecution().optimizedPlan().toString()
        write(df, path, by)

    monkeypatch.setattr(streaming, "_replace_partitions", planned)
    recipe = spark.createDataFrame([("r1", "soup"), ("r2", "stew")], "recipe_id string, recipe_name string")
    pipeline = ClickstreamPipeline(spark, f"{tempfile.mkdtemp(prefix='report-')}/tables", recipe, ("sessions", "report"))
    batches = [[(1, "2026-03-02 10:00:00", "r2"), (2, "2026-03-02 10:00:05", "r1")],
               [(3, "2026-03-01 23:00:00", "r2")]]
    reports = []
    for i, rows in enumerate(batches):
        pipeline.process_batch(spark.createDataFrame(rows, "event_id long, t string, r string").select(
            "event_id", F.lit("s").alias("session_id"), F.col("t").cast("timestamp_ntz").alias("event_timestamp"),
            F.format_string('{"event":"view_recipe","recipe_id":"%s"}', "r").alias("event_details"),
            F.col("t").cast("timestamp_ntz").alias("received_at")), i)
        reports.append([(str(r.event_day), r.total_sessions, r.avg_session_length_sec, r.favorite_recipe)
                        for r in pipeline.daily_session_report().collect()])
    assert reports == [[("2026-03-02", 1, 5, "soup")], [("2026-03-01", 1, 39605, "stew")]]
    assert plans["report"].count("parquet") == 2  # the sessions and the events
