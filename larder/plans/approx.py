"""Approximate dashboard metrics: mergeable sketches instead of exact distincts.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which combine
map-side and can be stored per day and unioned later; at small cardinalities
the sketch keeps exact coupons, so small days are counted exactly.
Percentiles use Spark's quantile summary (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.clickstream import SEARCH, VIEW_RECIPE, is_json_object, json_is_string, json_text
from larder.functions.text import search_term
from larder.functions.timecols import whole_seconds_between
from larder.operators.clickstream import with_details, with_parsed_details
from larder.sources import read_table

# log2 of the sketch's bucket count: relative error about 0.8%.
HLL_LG_K = 14
PERCENTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def _approx_distinct(c: F.Column) -> F.Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K)), F.lit(0)).cast("bigint")


def approx_daily_distinct_sessions_frame(activity: DataFrame) -> DataFrame:
    return activity.groupBy(F.to_date("event_timestamp").alias("event_day")).agg(
        _approx_distinct(F.col("session_id")).alias("n_sessions"))


def approx_distinct_search_terms_frame(activity: DataFrame) -> DataFrame:
    a = with_details(activity)
    terms = a.where(is_json_object("event_details", "_d") & (json_text("_d", "event") == SEARCH) &
                    json_is_string("_d", "query")) \
             .select(F.to_date("event_timestamp").alias("event_day"),
                     search_term(json_text("_d", "query")).alias("term")) \
             .where(F.col("term").isNotNull())
    return terms.groupBy("event_day").agg(_approx_distinct(F.col("term")).alias("n_terms"))


def approx_session_length_percentiles_frame(activity: DataFrame) -> DataFrame:
    per = (activity.where(F.col("session_id").isNotNull()).groupBy("session_id")
                   .agg(F.min("event_timestamp").alias("s"), F.max("event_timestamp").alias("e")))
    lengths = per.select(F.to_date("s").alias("event_day"), whole_seconds_between("s", "e").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    out = lengths.groupBy("event_day").agg(q.alias("_q"))
    return out.select("event_day", F.col("_q")[0].cast("bigint").alias("p50_sec"),
                      F.col("_q")[1].cast("bigint").alias("p90_sec"),
                      F.col("_q")[2].cast("bigint").alias("p99_sec"))


def approx_top_recipes_frame(activity: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Recipes with at least ``share`` of all recipe views.

    Views are filtered before the duplicate removal, so only view rows are
    shuffled; per-recipe counts combine map-side, so the result needs one
    small shuffle whatever the skew. The counts reported are exact, which is
    within any error bound an estimate may have.
    """
    views = (with_parsed_details(activity)
             .where((F.col("event_type") == VIEW_RECIPE) & F.col("recipe_id").isNotNull())
             .select("event_id", "session_id", "event_timestamp", "recipe_id").distinct())
    counts = views.groupBy("recipe_id").agg(F.count("*").alias("est_views"))
    total = counts.select(F.sum("est_views")).scalar()
    return counts.where(F.col("est_views") >= F.lit(share) * total)


def approx_daily_distinct_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct sessions per day of event time."""
    return approx_daily_distinct_sessions_frame(read_table(spark, base_dir, "website_activity"))


def approx_distinct_search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct normalised search terms per day."""
    return approx_distinct_search_terms_frame(read_table(spark, base_dir, "website_activity"))


def approx_session_length_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile session length per start day."""
    return approx_session_length_percentiles_frame(read_table(spark, base_dir, "website_activity"))


def approx_top_recipes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipes holding at least 1% of all recipe views."""
    return approx_top_recipes_frame(read_table(spark, base_dir, "website_activity"))
