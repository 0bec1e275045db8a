"""Keeping the clean event table and its reports current as rows arrive.

A Structured Streaming query reads new raw files (declared schema; the
source's offsets live in the query checkpoint) and hands each micro-batch to
:meth:`ClickstreamPipeline.process_batch`. Every write in a batch is
idempotent, so a batch that is re-run after a failure or a restart leaves the
tables exactly as one clean run would:

* quarantined rows go to the partition ``ingest_batch=<id>``, replaced on a re-run;
* new distinct events (malformed rows count, with a NULL type, as the
  reports expect; the clean table view leaves out events seen only in
  malformed rows) are those of the batch not already written by an
  earlier batch for the same days (merged with the touched day partitions
  only); they land in ``event_day=<d>/ingest_batch=<id>``, replaced on a
  re-run. Copies of an event may arrive batches or days apart and in any
  order. A later copy is written only if it lowers the event's earliest
  ``received_at`` or is its first well-formed one, and readers merge the two;
* per-day outputs (event counts, hourly recipe views, the daily session
  report) are recomputed for the days a batch touched and replace those day
  partitions. A day that no longer qualifies keeps a tombstone row that
  readers skip;
* per-session state is merged into hash buckets of ``session_id``. A staged
  copy of the merged buckets is written before they replace the live ones, so
  a failure during the swap is finished from the staged copy, and every
  session records the last batch applied to it, so a batch is never counted
  twice.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.clickstream import SEARCH, VIEW_RECIPE
from larder.functions.timecols import hour_start, whole_seconds_between
from larder.operators.clickstream import EVENT_KEY, daily_favorite
from larder.plans.clickstream import checked_rows
from larder.sources import read_stream

log = logging.getLogger(__name__)

SESSION_BUCKETS = 16
OUTPUTS = ("counts", "recipe_views", "sessions", "report")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _replace_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace the partitions that ``df`` holds. Rows of one partition go to as many
    tasks as their size asks for, not each task's few to a file of their own."""
    (df.hint("rebalance", *(F.col(c) for c in by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).parquet(path))


@dataclass
class ClickstreamPipeline:
    """The clean event table and the reports kept current from it.

    ``root`` is a folder in shared storage; ``recipe`` is the catalogue used
    to name the daily favourite (only needed for the report).
    """

    spark: SparkSession
    root: str
    recipe: DataFrame | None = None
    outputs: tuple[str, ...] = OUTPUTS
    buckets: int = SESSION_BUCKETS
    _recipe_checked: DataFrame | None = field(default=None, init=False, repr=False)

    # ---- table locations -----------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _read(self, name: str) -> DataFrame | None:
        p = self.path(name)
        return self.spark.read.parquet(p) if _exists(self.spark, p) else None

    # ---- readers ---------------------------------------------------------------
    def all_events(self) -> DataFrame:
        """Every distinct event, malformed rows included with NULL type."""
        df = self._read("events")
        cols = ["event_id", "session_id", "event_timestamp", "event_day", "event_type", "recipe_id",
                "first_received_at"]
        if df is None:
            return self.spark.createDataFrame([], "event_id long, session_id string, "
                                                  "event_timestamp timestamp_ntz, event_day date, "
                                                  "event_type string, recipe_id string, "
                                                  "first_received_at timestamp_ntz")
        return df.groupBy(*cols[:-1]).agg(F.min("first_received_at").alias("first_received_at"))

    def clean_events(self) -> DataFrame:
        """Distinct typed events of well-formed rows: the ingest output."""
        return self.all_events().where(F.col("first_received_at").isNotNull())

    def quarantine(self) -> DataFrame | None:
        return self._read("quarantine")

    def daily_event_counts(self) -> DataFrame | None:
        df = self._read("daily_event_counts")
        return None if df is None else df.select("event_day", "event_type", "n_events")

    def recipe_views(self) -> DataFrame | None:
        df = self._read("recipe_views")
        return None if df is None else df.select("event_hour", "recipe_id", "n_views")

    def session_summary(self) -> DataFrame | None:
        df = self._read("sessions")
        if df is None:
            return None
        return df.where(F.col("session_id").isNotNull()).select(
            "session_id", "start_ts", "end_ts", "n_events", "n_searches", "n_views", "last_received_at")

    def daily_session_report(self) -> DataFrame | None:
        df = self._read("report")
        if df is None:
            return None
        return df.where("_present").select("event_day", "total_sessions", "avg_session_length_sec",
                                           "avg_searches_per_recipe_view", "favorite_recipe", "recipe_id")

    # ---- running ---------------------------------------------------------------
    def start(self, source_path: str, checkpoint: str, *, available_now: bool = True,
              max_files_per_trigger: int | None = None,
              processing_time: str | None = None) -> StreamingQuery:
        """Start the streaming query over raw files arriving in ``source_path``."""
        stream = read_stream(self.spark, source_path, "website_activity", max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Parsed once; all steps read these rows, which are shorter than the raw ones.
        raw = checked_rows(batch).persist()
        try:
            self._quarantine(raw, batch_id)
            fresh = self._ingest(raw, batch_id)
            days = self._event_days(fresh) if {"counts", "recipe_views", "report"} & set(self.outputs) else []
            if "counts" in self.outputs and days:
                self._daily_counts(days)
            if "recipe_views" in self.outputs and days:
                self._recipe_views(days)
            if "sessions" in self.outputs or "report" in self.outputs:
                merged = self._sessions(raw, fresh, batch_id)
                if "report" in self.outputs and (changed := set(days) | self._start_days(merged, batch_id)):
                    self._report(changed, batch_id)
        finally:
            raw.unpersist()

    # ---- steps -------------------------------------------------------------------
    def _quarantine(self, raw: DataFrame, batch_id: int) -> None:
        bad = raw.where(F.col("reason").isNotNull()).select(
            "event_id", "session_id", "event_timestamp", "event_details", "received_at", "reason",
            F.lit(batch_id).alias("ingest_batch"))
        _replace_partitions(bad, self.path("quarantine"), ["ingest_batch"])

    def _ingest(self, raw: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's new events and improved copies; returns the new events."""
        days = [r[0] for r in raw.select("event_day").distinct().collect()]
        key = [*EVENT_KEY, "event_day"]
        rows = raw.select(*key, F.when(F.col("reason").isNull(), F.col("received_at")).alias("_received"),
                          F.lit(None).cast("timestamp_ntz").alias("_known"), F.lit(False).alias("_seen"))
        prior = self._read("events")
        if prior is not None and days:
            rows = rows.unionByName(prior.where(F.col("event_day").isin(days) & (F.col("ingest_batch") < batch_id)).select(
                *key, F.lit(None).cast("timestamp_ntz").alias("_received"), F.col("first_received_at").alias("_known"),
                F.lit(True).alias("_seen")))
        # Earlier and new copies of an event meet in one aggregate, in which NULL keys are equal.
        received, known = F.col("first_received_at"), F.col("_known")
        new = rows.groupBy(*key).agg(
            F.min("_received").alias("first_received_at"), F.min("_known").alias("_known"),
            F.max("_seen").alias("_seen"), F.min("_seen").alias("_only_seen")).where(
            ~F.col("_only_seen") & (~F.col("_seen") | (received < known) | (known.isNull() & received.isNotNull())))
        _replace_partitions(new.select(*key, "first_received_at", (~F.col("_seen")).alias("is_new"),
                                       F.lit(batch_id).alias("ingest_batch")),
                            self.path("events"), ["event_day", "ingest_batch"])
        return self._read("events").where((F.col("ingest_batch") == batch_id) & F.col("is_new"))

    def _event_days(self, fresh: DataFrame) -> list:
        return [r[0] for r in fresh.select("event_day").distinct().collect()]

    def _events_of_days(self, days) -> DataFrame:
        """The distinct events of ``days``: each has one row that was new on arrival."""
        return self._read("events").where(F.col("event_day").isin(list(days)) & F.col("is_new"))

    def _daily_counts(self, days) -> None:
        counts = (self._events_of_days(days).groupBy("event_day", "event_type")
                  .agg(F.count("*").alias("n_events")))
        _replace_partitions(counts, self.path("daily_event_counts"), ["event_day"])

    def _recipe_views(self, days) -> None:
        views = self._events_of_days(days).where((F.col("event_type") == VIEW_RECIPE) &
                                                 F.col("recipe_id").isNotNull())
        per = views.groupBy("event_day", hour_start("event_timestamp").alias("event_hour"), "recipe_id") \
                   .agg(F.count("*").alias("n_views"))
        _replace_partitions(per, self.path("recipe_views"), ["event_day"])

    def _bucket(self, c: str = "session_id"):
        return F.pmod(F.xxhash64(F.col(c)), F.lit(self.buckets)).cast("int")

    def _sessions(self, raw: DataFrame, fresh: DataFrame, batch_id: int) -> DataFrame:
        """Merge the batch into per-session state; returns the merged buckets."""
        staged = self.path(f"_staging/sessions/batch={batch_id}")
        marker = f"{staged}/_SUCCESS"
        if not _exists(self.spark, marker):
            self._merged_sessions(raw, fresh, batch_id).write.mode("overwrite").parquet(staged)
        merged = self.spark.read.parquet(staged)
        if not merged.isEmpty():
            _replace_partitions(merged.drop("_old_start"), self.path("sessions"), ["_bucket"])
        return merged

    def _start_days(self, merged: DataFrame, batch_id: int) -> set:
        """The start days (before and after) of every session the batch touched."""
        days = merged.where(F.col("last_batch") == batch_id).select(
            F.explode(F.array(F.to_date("start_ts"), F.to_date("_old_start"))).alias("d")) \
            .where(F.col("d").isNotNull()).distinct()
        return {r[0] for r in days.collect()}

    def _merged_sessions(self, raw: DataFrame, fresh: DataFrame, batch_id: int) -> DataFrame:
        """The buckets that the batch changes, with its rows and new events merged in."""
        # A batch has a row for each of its new events, so its rows name every bucket that changes.
        touched = [r[0] for r in raw.select(self._bucket()).distinct().collect()]
        existing = self._read("sessions")
        if existing is not None and touched:
            old = existing.where(F.col("_bucket").isin(touched)).drop("_bucket")
        else:
            old = self.spark.createDataFrame([], "session_id string, start_ts timestamp_ntz, "
                                                 "end_ts timestamp_ntz, n_events long, n_searches long, "
                                                 "n_views long, last_received_at timestamp_ntz, last_batch long")
        # A session's arrivals, new events and state meet in one aggregate, in which NULL ids are equal.
        # The union begins with the batch: a stream has a session of its own, and only plans of that one use its cached rows.
        arrived = F.col("session_id").isNotNull() | F.col("received_at").isNotNull()
        rows = raw.select("session_id", "received_at", arrived.alias("arrived")).unionByName(
            fresh.select("session_id", "event_timestamp", "event_type", "is_new"), allowMissingColumns=True).unionByName(
            old, allowMissingColumns=True)
        both = rows.groupBy("session_id").agg(
            *[F.max(c).alias(c) for c in old.columns if c != "session_id"],
            F.max("arrived").alias("arrived"), F.max("received_at").alias("b_received"),
            F.min("event_timestamp").alias("b_start"), F.max("event_timestamp").alias("b_end"),
            F.count("is_new").alias("b_events"), F.count_if(F.col("event_type") == SEARCH).alias("b_searches"),
            F.count_if(F.col("event_type") == VIEW_RECIPE).alias("b_views"))
        apply = F.col("arrived") & (F.coalesce("last_batch", F.lit(-1)) < batch_id)

        def pick(column, new):
            return F.when(apply, new).otherwise(F.col(column)).alias(column)

        def plus(column, new):
            return pick(column, F.coalesce(column, F.lit(0)) + F.col(new))

        merged = both.select(
            "session_id", pick("start_ts", F.least("start_ts", "b_start")), pick("end_ts", F.greatest("end_ts", "b_end")),
            plus("n_events", "b_events"), plus("n_searches", "b_searches"), plus("n_views", "b_views"),
            pick("last_received_at", F.greatest("last_received_at", "b_received")),
            pick("last_batch", F.lit(batch_id).cast("long")), F.col("start_ts").alias("_old_start"))
        return merged.where(F.col("start_ts").isNotNull()).withColumn("_bucket", self._bucket())

    def _catalogue(self) -> DataFrame:
        if self._recipe_checked is None:
            from larder.operators.sizing import broadcast_if_small
            self._recipe_checked = broadcast_if_small(self.recipe.select("recipe_id", "recipe_name"))
        return self._recipe_checked

    def _report(self, days: set, batch_id: int) -> None:
        day_list = sorted(days)
        sessions = self._read("sessions")
        starts = (sessions.where(F.to_date("start_ts").isin(day_list))
                  .select("session_id", F.to_date("start_ts").alias("event_day"),
                          whole_seconds_between("start_ts", "end_ts").alias("length_sec"),
                          F.when(F.col("n_views") > 0, F.round(F.col("n_searches") / F.col("n_views")))
                          .cast("bigint").alias("ratio")))
        metrics = starts.groupBy("event_day").agg(
            F.count("session_id").alias("total_sessions"),
            F.round(F.avg("length_sec")).cast("bigint").alias("avg_session_length_sec"),
            F.max("ratio").alias("avg_searches_per_recipe_view"))
        fav = daily_favorite(self._events_of_days(day_list)).select("event_day", "recipe_id")
        reported = (metrics.join(fav, "event_day").join(self._catalogue(), "recipe_id")
                    .select("event_day", "total_sessions", "avg_session_length_sec",
                            "avg_searches_per_recipe_view", F.col("recipe_name").alias("favorite_recipe"),
                            "recipe_id", F.lit(True).alias("_present")))
        # Days without a report keep an empty row, which replaces an earlier one.
        rows = self.spark.createDataFrame([(d,) for d in day_list], "event_day date").join(
            reported, "event_day", "left").withColumn("_present", F.coalesce("_present", F.lit(False)))
        _replace_partitions(rows, self.path("report"), ["event_day"])
        log.info("batch %d: report revised for %d days", batch_id, len(day_list))


def split_by_arrival(df: DataFrame, column: str, pieces: int) -> list[DataFrame]:
    """Cut a table into ``pieces`` consecutive slices of ``column`` (approximate
    quantiles), in arrival order: a way to replay a stored table as batches."""
    qs = [i / pieces for i in range(1, pieces)]
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(column))
    cuts = df.select(F.percentile_approx(micros, qs, 10_000)).first()[0] if qs else []
    out, lo = [], None
    for hi in list(cuts) + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > lo)
        if hi is not None:
            cond = cond & (micros <= hi)
        out.append(df.where(cond))
        lo = hi
    return out
