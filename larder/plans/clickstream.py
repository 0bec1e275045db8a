"""Clickstream reports: sessions, daily metrics, recipe popularity and audits.

All reports start from the distinct typed events (see
:mod:`larder.operators.clickstream`) unless they audit the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.clickstream import (ADD_TO_CART, SAVE_RECIPE, SEARCH, VIEW_RECIPE, is_json_object,
                                          json_is_string, json_text, malformed_reason)
from larder.functions.text import search_term
from larder.functions.timecols import epoch_micros, hour_start, week_start, whole_seconds_between
from larder.operators.clickstream import (daily_favorite, daily_session_metrics, distinct_events,
                                          session_stats, with_details)
from larder.operators.ranking import top_n_per_group
from larder.operators.sequences import consecutive_pairs, set_pairs_with_support
from larder.operators.sizing import broadcast_if_small
from larder.session import materialize
from larder.sources import read_table

BOT_MIN_EVENTS = 1000
TOP_TERMS = 5
TOP_WEEKLY = 3
TOP_OVERALL = 10
MIN_PAIR_SESSIONS = 5
# Session length bands in seconds: (label, lower inclusive, upper exclusive).
LENGTH_BANDS = [("0", 0, 1), ("1-59", 1, 60), ("60-599", 60, 600), ("600-3599", 600, 3600),
                ("3600+", 3600, None)]


def _day(c: str = "event_timestamp") -> F.Column:
    return F.to_date(c).alias("event_day")


def _views(events: DataFrame) -> DataFrame:
    return events.where((F.col("event_type") == VIEW_RECIPE) & F.col("recipe_id").isNotNull())


def _catalogue(recipe: DataFrame) -> DataFrame:
    return broadcast_if_small(recipe.select("recipe_id", "recipe_name"))


# ---- DataFrame-level reports ----------------------------------------------------

def daily_session_report_of_events(events: DataFrame, recipe: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per day of session start with a known favourite recipe: sessions, rounded
    mean length, the highest rounded searches-per-view ratio, and the day's
    most viewed recipe with its name."""
    out = daily_session_metrics(sessions, "max").join(daily_favorite(events), "event_day").join(
        _catalogue(recipe), "recipe_id")
    return (out.select("event_day", "total_sessions", "avg_session_length_sec",
                       F.col("ratio").alias("avg_searches_per_recipe_view"),
                       F.col("recipe_name").alias("favorite_recipe"), "recipe_id")
               .orderBy("total_sessions", "event_day"))


def daily_session_report_frame(activity: DataFrame, recipe: DataFrame) -> DataFrame:
    """The daily report of raw rows, which are read and parsed once for both of its sides."""
    events = materialize(distinct_events(activity), "events")
    return daily_session_report_of_events(events, recipe, session_stats(events))


def daily_session_report_all_days_frame(activity: DataFrame, recipe: DataFrame) -> DataFrame:
    events = materialize(distinct_events(activity), "events")
    sessions = session_stats(events).where(F.col("session_id").isNotNull())
    metrics = daily_session_metrics(sessions, "avg")
    fav = daily_favorite(events)
    out = metrics.join(fav, "event_day", "left").join(_catalogue(recipe), "recipe_id", "left")
    return out.select("event_day", "total_sessions", "avg_session_length_sec",
                      F.col("ratio").alias("avg_searches_per_recipe_view"),
                      F.col("recipe_name").alias("favorite_recipe"), "recipe_id")


def daily_searches_before_view_frame(activity: DataFrame) -> DataFrame:
    """Per day of a session's first recipe view: sessions, and the mean and
    largest number of searches before that view.

    One session may hold a tenth of all rows, so searches are counted within
    each hour of a session first. Only these counts meet by session.
    """
    kind, time = F.col("event_type"), F.col("event_timestamp")
    events = distinct_events(activity).where(F.col("session_id").isNotNull() & kind.isin(SEARCH, VIEW_RECIPE))
    hour = ["session_id", "_hour"]
    first_in_hour = F.min(F.when(kind == VIEW_RECIPE, time)).over(Window.partitionBy(*hour))
    hours = events.withColumn("_hour", hour_start("event_timestamp")).withColumn("_view", first_in_hour).groupBy(*hour).agg(
        F.min("_view").alias("_view"), F.max(kind == VIEW_RECIPE).alias("_viewed"),
        F.count_if((kind == SEARCH) & (F.col("_view").isNull() | (time < F.col("_view")))).alias("_searches"))
    first_view = F.min("_view").over(Window.partitionBy("session_id"))
    until_view = F.when(F.col("_hour") <= hour_start("first_view"), F.col("_searches"))
    per_session = hours.withColumn("first_view", first_view).groupBy("session_id").agg(
        F.min("first_view").alias("first_view"), F.max("_viewed").alias("_viewed"),
        F.coalesce(F.sum(until_view), F.lit(0)).alias("n_before")).where("_viewed")
    return per_session.groupBy(_day("first_view")).agg(
        F.count("*").alias("n_sessions"),
        F.avg("n_before").alias("avg_searches_before_view"),
        F.max("n_before").alias("max_searches_before_view"))


def session_funnel_daily_frame(activity: DataFrame) -> DataFrame:
    events = distinct_events(activity).where(F.col("session_id").isNotNull())
    t = F.col("event_type")
    per = events.groupBy("session_id").agg(
        F.min("event_timestamp").alias("start_ts"),
        F.max(t == SEARCH).alias("s"), F.max(t == VIEW_RECIPE).alias("v"),
        F.max(t == SAVE_RECIPE).alias("sv"), F.max(t == ADD_TO_CART).alias("c"))
    return per.groupBy(_day("start_ts")).agg(
        F.count("*").alias("n_sessions"), F.count_if("s").alias("n_search"),
        F.count_if("v").alias("n_view"), F.count_if("sv").alias("n_save"),
        F.count_if("c").alias("n_cart"), F.count_if(F.col("v") & F.col("c")).alias("n_view_and_cart"))


def _length_band(length: F.Column) -> F.Column:
    expr = None
    for name, lo, hi in LENGTH_BANDS:
        cond = length >= lo if hi is None else (length >= lo) & (length < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def session_length_histogram_frame(activity: DataFrame) -> DataFrame:
    per = (activity.where(F.col("session_id").isNotNull()).groupBy("session_id")
                   .agg(F.min("event_timestamp").alias("s"), F.max("event_timestamp").alias("e")))
    band = _length_band(whole_seconds_between("s", "e"))
    return per.groupBy(_day("s"), band.alias("band")).agg(F.count("*").alias("n_sessions"))


def sessions_crossing_midnight_frame(activity: DataFrame) -> DataFrame:
    per = (activity.where(F.col("session_id").isNotNull()).groupBy("session_id")
                   .agg(F.min("event_timestamp").alias("s"), F.max("event_timestamp").alias("e")))
    span = F.datediff(F.to_date("e"), F.to_date("s"))
    return per.groupBy(_day("s")).agg(F.count("*").alias("n_sessions"),
                                      F.count_if(span > 0).alias("n_crossing"),
                                      F.max(span).cast("int").alias("max_days_spanned"))


def bot_sessions_frame(activity: DataFrame, min_events: int = BOT_MIN_EVENTS) -> DataFrame:
    events = distinct_events(activity).where(F.col("session_id").isNotNull())
    per = events.groupBy("session_id").agg(
        F.count("*").alias("n_events"),
        F.countDistinct(F.to_date("event_timestamp")).alias("n_days"),
        F.min("event_timestamp").alias("start_ts"), F.max("event_timestamp").alias("end_ts"),
        (F.count_if(F.col("event_type") == SEARCH) / F.count("*")).alias("search_share"))
    return per.where(F.col("n_events") >= min_events)


def daily_event_type_counts_frame(activity: DataFrame) -> DataFrame:
    return distinct_events(activity).groupBy(_day(), "event_type").agg(
        F.count("*").alias("n_events"), F.countDistinct("session_id").alias("n_sessions"))


def hourly_event_volume_frame(activity: DataFrame) -> DataFrame:
    return activity.groupBy(hour_start("event_timestamp").alias("event_hour")).agg(
        F.count("*").alias("n_rows"), F.countDistinct("event_id").alias("n_event_ids"),
        F.countDistinct("session_id").alias("n_sessions"))


def recipe_daily_views_frame(activity: DataFrame, recipe: DataFrame) -> DataFrame:
    per = _views(distinct_events(activity)).groupBy(_day(), "recipe_id").agg(
        F.count("*").alias("n_views"), F.countDistinct("session_id").alias("n_sessions"))
    return per.join(_catalogue(recipe), "recipe_id", "left") \
              .select("event_day", "recipe_id", "recipe_name", "n_views", "n_sessions")


def top_recipes_overall_frame(activity: DataFrame, recipe: DataFrame, n: int = TOP_OVERALL) -> DataFrame:
    cat = _catalogue(recipe)
    counts = (_views(distinct_events(activity)).join(cat.select("recipe_id"), "recipe_id", "left_semi")
              .groupBy("recipe_id").agg(F.count("*").alias("n_views")))
    top = counts.orderBy(F.col("n_views").desc(), F.col("recipe_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(1)).orderBy(F.col("n_views").desc(), F.col("recipe_id").asc())))
    return ranked.join(cat, "recipe_id").select(F.col("rank").cast("int"), "recipe_id", "recipe_name",
                                                "n_views")


def weekly_top_recipes_frame(activity: DataFrame, n: int = TOP_WEEKLY) -> DataFrame:
    counts = (_views(distinct_events(activity))
              .groupBy(week_start(F.to_date("event_timestamp")).alias("week_start"), "recipe_id")
              .agg(F.count("*").alias("n_views")))
    top = top_n_per_group(counts, ["week_start"], [F.col("n_views").desc(), F.col("recipe_id").asc()],
                          n, "rank")
    return top.select("week_start", F.col("rank").cast("int"), "recipe_id", "n_views")


def unknown_recipe_references_frame(activity: DataFrame, recipe: DataFrame) -> DataFrame:
    events = distinct_events(activity).where(F.col("recipe_id").isNotNull())
    unknown = events.join(_catalogue(recipe).select("recipe_id"), "recipe_id", "left_anti")
    return unknown.groupBy("recipe_id").agg(
        F.count("*").alias("n_events"), F.countDistinct("session_id").alias("n_sessions"),
        F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen"))


def recipe_conversion_frame(activity: DataFrame, recipe: DataFrame) -> DataFrame:
    events = (distinct_events(activity).where(F.col("recipe_id").isNotNull())
              .join(_catalogue(recipe).select("recipe_id"), "recipe_id", "left_semi"))
    t = F.col("event_type")
    per_session = events.groupBy("recipe_id", "session_id").agg(
        F.count_if(t == VIEW_RECIPE).alias("v"), F.count_if(t == SAVE_RECIPE).alias("sv"),
        F.count_if(t == ADD_TO_CART).alias("c"))
    known = F.col("session_id").isNotNull()
    per = per_session.groupBy("recipe_id").agg(
        F.sum("v").alias("n_views"), F.sum("sv").alias("n_saves"), F.sum("c").alias("n_carts"),
        F.count_if(known & (F.col("v") > 0)).alias("_viewers"),
        F.count_if(known & (F.col("v") > 0) & (F.col("c") > 0)).alias("_buyers"))
    return per.select("recipe_id", "n_views", "n_saves", "n_carts",
                      F.when(F.col("_viewers") > 0, F.col("_buyers") / F.col("_viewers")).alias("cart_rate"))


def session_exit_recipes_frame(activity: DataFrame, recipe: DataFrame) -> DataFrame:
    """Per viewed recipe: sessions that viewed it, sessions whose last event
    was a view of it, and that share.

    A session's last event is its latest by time, then event id (then type and
    recipe, non-NULL first), found with a max over a struct, which combines
    map-side, so a large session is never gathered into one task.
    """
    events = distinct_events(activity).where(F.col("session_id").isNotNull())
    last = events.groupBy("session_id").agg(
        F.max(F.struct("event_timestamp", "event_id", "event_type", "recipe_id")).alias("_l"))
    exits = (last.where((F.col("_l.event_type") == VIEW_RECIPE) & F.col("_l.recipe_id").isNotNull())
                 .groupBy(F.col("_l.recipe_id").alias("recipe_id")).agg(F.count("*").alias("exit_sessions")))
    viewers = (_views(events).select("recipe_id", "session_id").distinct()
               .groupBy("recipe_id").agg(F.count("*").alias("viewing_sessions")))
    exit_n = F.coalesce("exit_sessions", F.lit(0))
    return (viewers.join(exits, "recipe_id", "left").join(_catalogue(recipe), "recipe_id", "left")
                   .select("recipe_id", "recipe_name", "viewing_sessions", exit_n.alias("exit_sessions"),
                           (exit_n / F.col("viewing_sessions")).alias("exit_share")))


def recipe_terms(recipe: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct ``lower(trim())`` entries of an array column per recipe."""
    terms = recipe.select("recipe_id", F.explode(F.array_distinct(
        F.transform(column, lambda x: F.lower(F.trim(x))))).alias(name))
    return terms.where(F.col(name).isNotNull() & (F.col(name) != "")).distinct()


def recipe_views_by_tag_frame(activity: DataFrame, recipe: DataFrame) -> DataFrame:
    """Views pre-aggregated per day and recipe before meeting the tag list, so a
    hot recipe adds one row per day, not one per view."""
    per = _views(distinct_events(activity)).groupBy(_day(), "recipe_id").agg(F.count("*").alias("n"))
    tags = broadcast_if_small(recipe_terms(recipe, "tags", "tag"))
    return per.join(tags, "recipe_id").groupBy("event_day", "tag").agg(
        F.sum("n").alias("n_views"), F.countDistinct("recipe_id").alias("n_recipes"))


def ingredient_demand_frame(activity: DataFrame, recipe: DataFrame) -> DataFrame:
    carts = distinct_events(activity).where((F.col("event_type") == ADD_TO_CART) & F.col("recipe_id").isNotNull())
    per = carts.groupBy(week_start(F.to_date("event_timestamp")).alias("week_start"), "recipe_id") \
               .agg(F.count("*").alias("n"))
    ingredients = broadcast_if_small(recipe_terms(recipe, "ingredients", "ingredient"))
    return per.join(ingredients, "recipe_id").groupBy("week_start", "ingredient").agg(
        F.sum("n").alias("n_carts"), F.countDistinct("recipe_id").alias("n_recipes"))


def recipe_view_transitions_frame(activity: DataFrame) -> DataFrame:
    views = _views(distinct_events(activity)).where(F.col("session_id").isNotNull())
    pairs = consecutive_pairs(views, "session_id", ["event_timestamp", "event_id", "recipe_id"], "recipe_id")
    return pairs.groupBy(F.col("prev_value").alias("from_recipe"), F.col("value").alias("to_recipe")).agg(
        F.count("*").alias("n_transitions"), F.countDistinct("session_id").alias("n_sessions"))


def recipe_cooccurrence_frame(activity: DataFrame, min_sessions: int = MIN_PAIR_SESSIONS) -> DataFrame:
    views = _views(distinct_events(activity)).where(F.col("session_id").isNotNull())
    pairs = set_pairs_with_support(views.select("session_id", "recipe_id"), "session_id", "recipe_id",
                                   min_sessions)
    return pairs.select(F.col("item_a").alias("recipe_a"), F.col("item_b").alias("recipe_b"), "n_sessions")


def top_search_terms_daily_frame(activity: DataFrame, n: int = TOP_TERMS) -> DataFrame:
    a = with_details(activity)
    searches = a.where(is_json_object("event_details", "_d") &
                       (json_text("_d", "event") == SEARCH) & json_is_string("_d", "query"))
    distinct = searches.select("event_id", "session_id", "event_timestamp",
                               json_text("_d", "query").alias("query")).distinct()
    counts = (distinct.select(_day(), search_term("query").alias("term")).where(F.col("term").isNotNull())
              .groupBy("event_day", "term").agg(F.count("*").alias("n_searches")))
    top = top_n_per_group(counts, ["event_day"], [F.col("n_searches").desc(), F.col("term").asc()], n, "rank")
    return top.select("event_day", F.col("rank").cast("int"), "term", "n_searches")


def search_result_clicks_frame(activity: DataFrame) -> DataFrame:
    """Per search term, how often each recipe was opened next, and how often none was (NULL).

    A search leads to a recipe if the next search or view of its session is a
    view. Searches that end a session have no next one; they are what is left of all searches.
    """
    details = with_details(activity.where(F.col("session_id").isNotNull())).where(
        is_json_object("event_details", "_d"))
    event, query = json_text("_d", "event"), json_text("_d", "query")
    is_search = (event == SEARCH) & json_is_string("_d", "query")
    steps = materialize(details.select("session_id", "event_timestamp", "event_id", F.when(
        is_search, F.struct(F.lit(0).alias("kind"), search_term(query).alias("text"))).when(
        event == VIEW_RECIPE, F.struct(F.lit(1).alias("kind"), json_text("_d", "recipe_id").alias("text"))).alias("step")).where(
        "step.text is not null").distinct(), "steps")
    searches = steps.where("step.kind = 0").groupBy(F.col("step.text").alias("term")).agg(F.count("*").alias("n_all"))
    pairs = consecutive_pairs(steps, "session_id", ["event_timestamp", "event_id", "step"], "step").where(
        "prev_value.kind = 0 and value.kind = 1")
    opened = pairs.groupBy(F.col("prev_value.text").alias("term"), F.col("value.text").alias("recipe_id")).agg(
        F.count("*").alias("n_searches"))
    led = opened.groupBy("term").agg(F.sum("n_searches").alias("n_led"))
    nowhere = searches.join(led, "term", "left").select(
        "term", F.lit(None).cast("string").alias("recipe_id"),
        (F.col("n_all") - F.coalesce("n_led", F.lit(0))).alias("n_searches")).where("n_searches > 0")
    return opened.unionByName(nowhere)


def device_mix_daily_frame(activity: DataFrame) -> DataFrame:
    a = with_details(activity).withColumn("device", json_text("_d", "device"))
    per = (a.select("event_id", "session_id", "event_timestamp", "device").distinct()
            .groupBy(_day(), "device").agg(F.count("*").alias("n_events")))
    total = F.sum("n_events").over(Window.partitionBy("event_day"))
    return per.select("event_day", "device", "n_events", (F.col("n_events") / total).alias("share"))


def quarantine_frame(activity: DataFrame) -> DataFrame:
    """Raw rows whose details are not a usable JSON object, with the reason."""
    return with_details(activity).withColumn("reason", malformed_reason("event_details", "_d")).where(F.col("reason").isNotNull()) \
                   .select("event_id", "session_id", "event_timestamp", "event_details", "received_at", "reason")


def checked_rows(activity: DataFrame) -> DataFrame:
    """Raw rows with their event type and recipe, and the ``reason`` why their details
    are unusable (NULL if they are usable). Only unusable details are kept as text."""
    reason = malformed_reason("event_details", "_d")
    return with_details(activity).select(
        "event_id", "session_id", "event_timestamp", _day(), json_text("_d", "event").alias("event_type"),
        json_text("_d", "recipe_id").alias("recipe_id"), "received_at", reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("event_details")).alias("event_details"))


def events_with_arrival(activity: DataFrame) -> DataFrame:
    """Every distinct event, malformed rows included (their type and recipe are
    NULL), with ``event_day`` and the earliest ``received_at`` among its
    well-formed copies (NULL when every copy is malformed)."""
    parsed = with_details(activity)
    typed = parsed.select("event_id", "session_id", "event_timestamp",
                          json_text("_d", "event").alias("event_type"),
                          json_text("_d", "recipe_id").alias("recipe_id"),
                          F.when(is_json_object("event_details", "_d"), F.col("received_at")).alias("_ok"))
    per = typed.groupBy("event_id", "session_id", "event_timestamp", "event_type", "recipe_id") \
               .agg(F.min("_ok").alias("first_received_at"))
    return per.select("event_id", "session_id", "event_timestamp", _day(), "event_type", "recipe_id",
                      "first_received_at")


def clean_events_frame(activity: DataFrame) -> DataFrame:
    """The clean event table: well-formed rows only, one row per distinct event,
    with the earliest ``received_at`` among its copies."""
    return events_with_arrival(activity).where(F.col("first_received_at").isNotNull())


def duplicate_event_audit_frame(activity: DataFrame) -> DataFrame:
    rows = activity.groupBy("event_id", "session_id", "event_timestamp", "event_details", "received_at") \
                   .agg(F.count("*").alias("copies"))
    per = rows.groupBy("event_id").agg(
        F.sum("copies").alias("n_rows"), F.count("*").alias("_distinct_rows"),
        F.countDistinct("event_timestamp").alias("n_timestamps"),
        F.countDistinct("event_details").alias("n_details"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
    return per.where(F.col("n_rows") >= 2).select(
        "event_id", "n_rows", (F.col("n_rows") - F.col("_distinct_rows")).alias("n_exact_copies"),
        "n_timestamps", "n_details", "first_received_at", "last_received_at")


def late_event_audit_frame(activity: DataFrame) -> DataFrame:
    lag = epoch_micros("received_at") - epoch_micros("event_timestamp")
    a = activity.select(_day(), lag.alias("lag"))
    hour, day = 3_600_000_000, 86_400_000_000
    return a.groupBy("event_day").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("lag") > hour).alias("n_late"),
        F.count_if(F.col("lag") > day).alias("n_over_day"),
        (F.max("lag") / F.lit(1_000_000.0)).alias("max_lag_sec"),
        F.count_if(F.col("lag") < 0).alias("n_negative"))


def recipe_catalog_audit_frame(recipe: DataFrame) -> DataFrame:
    name, minutes, ingr = F.col("recipe_name"), F.col("minutes"), F.col("ingredients")
    checks = [
        ("name_missing", name.isNull() | (F.trim(name) == "")),
        ("name_untidy", name != F.trim(name)),
        ("name_long", F.length(name) > 200),
        ("minutes_missing", minutes.isNull()),
        ("minutes_implausible", (minutes == 0) | (minutes > 1440)),
        ("no_ingredients", ingr.isNull() | (F.size(ingr) == 0)),
        ("repeated_ingredient", F.size(F.array_distinct(ingr)) < F.size(ingr)),
    ]
    issues = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]))
    return recipe.select("recipe_id", issues.alias("issues")).where(F.size("issues") > 0)


# ---- path-level entry points -------------------------------------------------

def _a(spark, base_dir):
    return read_table(spark, base_dir, "website_activity")


def _r(spark, base_dir):
    return read_table(spark, base_dir, "recipe")


def daily_session_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: sessions, mean session length, highest searches-per-view ratio
    and the most viewed recipe with its name."""
    return daily_session_report_frame(_a(spark, base_dir), _r(spark, base_dir))


def daily_session_report_all_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily report keeping days without a known favourite, averaging the ratio."""
    return daily_session_report_all_days_frame(_a(spark, base_dir), _r(spark, base_dir))


def parse_website_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct typed events with type and recipe id read from the JSON details."""
    return distinct_events(_a(spark, base_dir))


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: first and last event, length, event counts and ratio."""
    return session_stats(distinct_events(_a(spark, base_dir)))


def daily_top_recipe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's most viewed recipe and its view count."""
    return daily_favorite(distinct_events(_a(spark, base_dir)))


def daily_session_metrics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session start day: sessions, rounded mean length and highest ratio."""
    m = daily_session_metrics(session_stats(distinct_events(_a(spark, base_dir))), "max")
    return m.withColumnRenamed("ratio", "max_searches_per_view")


def daily_searches_before_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, the mean number of searches before a session's first recipe view."""
    return daily_searches_before_view_frame(_a(spark, base_dir))


def daily_event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events and sessions per day and event type."""
    return daily_event_type_counts_frame(_a(spark, base_dir))


def hourly_event_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows, distinct event ids and sessions per hour of event time."""
    return hourly_event_volume_frame(_a(spark, base_dir))


def recipe_daily_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and viewing sessions per recipe and day, with the catalogue name."""
    return recipe_daily_views_frame(_a(spark, base_dir), _r(spark, base_dir))


def top_recipes_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most viewed catalogue recipes."""
    return top_recipes_overall_frame(_a(spark, base_dir), _r(spark, base_dir))


def weekly_top_recipes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most viewed recipes of each week."""
    return weekly_top_recipes_frame(_a(spark, base_dir))


def session_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, sessions that searched, viewed, saved and added to the cart."""
    return session_funnel_daily_frame(_a(spark, base_dir))


def session_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per day and length band."""
    return session_length_histogram_frame(_a(spark, base_dir))


def sessions_crossing_midnight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per start day, sessions that end on a later day."""
    return sessions_crossing_midnight_frame(_a(spark, base_dir))


def bot_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions with at least 1,000 distinct events."""
    return bot_sessions_frame(_a(spark, base_dir))


def unknown_recipe_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipe ids in the clickstream that the catalogue lacks."""
    return unknown_recipe_references_frame(_a(spark, base_dir), _r(spark, base_dir))


def recipe_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalogue recipe: views, saves, cart additions and cart rate."""
    return recipe_conversion_frame(_a(spark, base_dir), _r(spark, base_dir))


def session_exit_recipes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewed recipe, how many viewing sessions ended on it, to find
    recipes that lose visitors."""
    return session_exit_recipes_frame(_a(spark, base_dir), _r(spark, base_dir))


def recipe_views_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily recipe views rolled up to catalogue tags."""
    return recipe_views_by_tag_frame(_a(spark, base_dir), _r(spark, base_dir))


def ingredient_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly cart additions per ingredient."""
    return ingredient_demand_frame(_a(spark, base_dir), _r(spark, base_dir))


def recipe_view_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a view of one recipe is directly followed by a view of another."""
    return recipe_view_transitions_frame(_a(spark, base_dir))


def recipe_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipe pairs viewed together by at least five sessions."""
    return recipe_cooccurrence_frame(_a(spark, base_dir))


def top_search_terms_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's five most frequent normalised search terms."""
    return top_search_terms_daily_frame(_a(spark, base_dir))


def search_result_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipes that visitors open after each search term."""
    return search_result_clicks_frame(_a(spark, base_dir))


def device_mix_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each day's distinct events by device."""
    return device_mix_daily_frame(_a(spark, base_dir))


def quarantine_malformed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose details are not a JSON object, with the reason."""
    return quarantine_frame(_a(spark, base_dir))


def ingest_website_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean event table: typed, deduplicated, malformed rows left out."""
    return clean_events_frame(_a(spark, base_dir))


def duplicate_event_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids in more than one row: exact copies, timestamps and details."""
    return duplicate_event_audit_frame(_a(spark, base_dir))


def late_event_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, rows that arrived late and how late."""
    return late_event_audit_frame(_a(spark, base_dir))


def recipe_catalog_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue recipes with problems that break reports."""
    return recipe_catalog_audit_frame(_r(spark, base_dir))
