"""Models learned from the clickstream: recipe recommendations and view forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.clickstream import VIEW_RECIPE
from larder.operators.clickstream import distinct_events
from larder.operators.ranking import top_n_per_group
from larder.operators.scoring import best_sums, distinct_sets, level
from larder.operators.sequences import distinct_members, pairs_from_members
from larder.operators.sizing import broadcast_if_small
from larder.session import materialize
from larder.sources import read_table

RECOMMENDATIONS = 10
FORECAST_DAYS = 7
# After so many days, a day counts half as much for the level and for the weekday pattern.
LEVEL_HALF_LIFE = 14.0
SEASON_HALF_LIFE = 56.0
# Pseudo-observations pulling each weekday factor toward 1.
WEEKDAY_SHRINK = 4.0
POPULAR_SHARE = 0.01
# Sessions' worth of chance mixed into the similarity of two recipes.
CHANCE_SESSIONS = 5


def numbered(ordered: DataFrame, name: str) -> DataFrame:
    """Number the rows of a sorted DataFrame from 1, without bringing them into
    one task: each row adds the sizes of the partitions before its own to its
    position within the partition."""
    with_pos = materialize(ordered.select("*", F.spark_partition_id().alias("_p"),
                                          F.monotonically_increasing_id().alias("_m")), "numbered")
    sizes = with_pos.groupBy("_p").agg(F.count("*").alias("_n"), F.min("_m").alias("_m0"))
    offsets = sizes.select("_p", "_m0", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_off"))
    return (with_pos.join(F.broadcast(offsets), "_p")
                    .withColumn(name, F.col("_off") + F.col("_m") - F.col("_m0") + 1)
                    .drop("_p", "_m", "_m0", "_off"))


def session_recipe_views(activity: DataFrame, recipe: DataFrame) -> DataFrame:
    """Views per (session, catalogue recipe): the implicit feedback."""
    views = distinct_events(activity).where(
        (F.col("event_type") == VIEW_RECIPE) & F.col("recipe_id").isNotNull() & F.col("session_id").isNotNull())
    cat = broadcast_if_small(recipe.select("recipe_id"))
    return views.join(cat, "recipe_id", "left_semi").groupBy("session_id", "recipe_id") \
                .agg(F.count("*").alias("views"))


def recommend_for_sessions(feedback: DataFrame, n: int = RECOMMENDATIONS) -> DataFrame:
    """``session_id, rank, recipe_id, score``: the ``n`` best recipes per session
    among those that it has not viewed.

    A recipe's score is the sum of its similarities to the session's recipes,
    over all recipes that any session viewed together with them; see
    :func:`recipe_pairs` for the similarity.
    Recipes viewed by the most sessions, with score 0, fill up the list; a
    session gets fewer than ``n`` only if fewer recipes are left to it.
    Sessions that viewed the same recipes share one list.
    """
    viewed = distinct_members(feedback, "session_id", "recipe_id")
    similar = recipe_pairs(viewed).select(
        F.col("recipe_id").alias("member"), F.col("similar_recipe_id").alias("item"), "score")

    same = materialize(distinct_sets(viewed, "session_id", "recipe_id"), "same-views")
    sets = materialize(viewed.join(same.where("session_id = set_id"), "session_id").select(
        "set_id", F.col("recipe_id").alias("member")), "view-sets")
    best = best_sums(sets, similar, n).withColumnRenamed("item", "recipe_id")

    sessions = viewed.groupBy("recipe_id").agg(F.count("*").alias("_sessions"))
    places = broadcast_if_small(
        numbered(sessions.orderBy(F.col("_sessions").desc(), "recipe_id"), "place").select("recipe_id", "place"))
    # Of the first n + v popular recipes, a session that viewed v has not viewed n at least.
    sizes = sets.groupBy("set_id").agg((F.count("*") + n).alias("_popular"))
    from_similar = best.join(sizes, "set_id").join(places, "recipe_id").select(
        "set_id", "recipe_id", "score", F.when(F.col("place") <= F.col("_popular"), F.col("place")).alias("place"))

    # Only sets with fewer than n similar recipes need popular ones.
    full = best.where(level("score") > 0).groupBy("set_id").agg(F.count("*").alias("_n")).where(F.col("_n") >= n)
    short = materialize(sizes.join(full, "set_id", "left_anti").select("set_id", "_popular"), "short-lists")
    short_sets = broadcast_if_small(short.select("set_id"))
    taken = sets.select("set_id", F.col("member").alias("recipe_id")).unionByName(
        best.select("set_id", "recipe_id")).join(short_sets, "set_id", "left_semi")
    popular = short.select("set_id", F.explode(F.sequence(F.lit(1).cast("long"), "_popular")).alias("place")).join(
        places, "place").join(taken, ["set_id", "recipe_id"], "left_anti").select(
        "set_id", "recipe_id", F.lit(0.0).alias("score"), "place")

    order = [level("score").desc(), F.col("place").asc_nulls_last(), F.col("recipe_id").asc()]
    return top_n_per_group(from_similar.unionByName(popular), ["set_id"], order, n, "rank").join(same, "set_id").select(
        "session_id", F.col("rank").cast("int"), "recipe_id", "score")


def recipe_pairs(members: DataFrame) -> DataFrame:
    """``recipe_id, similar_recipe_id, n_shared_sessions, cosine, score`` of all
    recipes that share a session, each pair in both directions, over distinct
    ``(session_id, recipe_id)`` members.

    The cosine is that of the two recipes' session sets. The score draws it
    toward the cosine that chance would give them, the more so the fewer
    sessions they share, so one shared session doesn't make two rare recipes alike.
    """
    pairs = pairs_from_members(members, "session_id", "recipe_id", 1)
    n_sessions = members.select("session_id").distinct().count()
    # Each pair once in both directions, from a single pass over the pair count.
    directions = F.explode(F.array(F.struct(F.col("item_a").alias("r"), F.col("item_b").alias("s")),
                                   F.struct(F.col("item_b").alias("r"), F.col("item_a").alias("s"))))
    both = pairs.select(directions.alias("_d"), "n_sessions").select(
        F.col("_d.r").alias("recipe_id"), F.col("_d.s").alias("similar_recipe_id"), "n_sessions")
    support = broadcast_if_small(members.groupBy("recipe_id").agg(F.count("*").alias("n_a")))
    other = support.select(F.col("recipe_id").alias("similar_recipe_id"), F.col("n_a").alias("n_b"))
    shared = F.col("n_sessions")
    root = F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))
    chance = root / max(1, n_sessions)
    return both.join(support, "recipe_id").join(other, "similar_recipe_id").select(
        "recipe_id", "similar_recipe_id", shared.alias("n_shared_sessions"), (shared / root).alias("cosine"),
        ((shared * (shared / root) + CHANCE_SESSIONS * chance) / (shared + CHANCE_SESSIONS)).alias("score"))


def similar_recipes(activity: DataFrame, recipe: DataFrame, n: int = RECOMMENDATIONS) -> DataFrame:
    """``recipe_id, rank, similar_recipe_id, similar_recipe_name,
    n_shared_sessions, cosine, score``: for each catalogue recipe, the ``n``
    catalogue recipes most alike by the sessions that viewed them.

    The order is that of the score of :func:`recipe_pairs`; ties go to more
    shared sessions, then the smaller recipe id. Every recipe that was viewed
    beside another has a row.
    """
    views = distinct_events(activity).where(
        (F.col("event_type") == VIEW_RECIPE) & F.col("recipe_id").isNotNull() & F.col("session_id").isNotNull())
    catalogue = broadcast_if_small(recipe.select("recipe_id"))
    members = distinct_members(views.join(catalogue, "recipe_id", "left_semi"), "session_id", "recipe_id")
    order = [level("score").desc(), F.col("n_shared_sessions").desc(), F.col("similar_recipe_id").asc()]
    top = top_n_per_group(recipe_pairs(members), ["recipe_id"], order, n, "rank")
    names = broadcast_if_small(recipe.select(F.col("recipe_id").alias("similar_recipe_id"),
                                             F.col("recipe_name").alias("similar_recipe_name")))
    return top.join(names, "similar_recipe_id", "left").select(
        "recipe_id", F.col("rank").cast("int"), "similar_recipe_id", "similar_recipe_name",
        "n_shared_sessions", "cosine", "score")


def daily_view_counts(activity: DataFrame) -> DataFrame:
    """``recipe_id, event_day, n_views`` for the days a recipe was viewed.

    Written once, since the forecast reads it in several branches that would
    otherwise each rescan the clickstream.
    """
    views = distinct_events(activity).where((F.col("event_type") == VIEW_RECIPE) & F.col("recipe_id").isNotNull())
    return materialize(
        views.groupBy("recipe_id", F.to_date("event_timestamp").alias("event_day")).agg(F.count("*").alias("n_views")),
        "daily-views")


def fill_days(counts: DataFrame, last: Column) -> DataFrame:
    """``counts`` with zero days filled in between each recipe's first day and ``last``."""
    span = counts.groupBy("recipe_id").agg(F.min("event_day").alias("first"))
    grid = span.select("recipe_id", F.explode(F.sequence("first", last)).alias("event_day"))
    return grid.join(counts, ["recipe_id", "event_day"], "left") \
               .select("recipe_id", "event_day", F.coalesce("n_views", F.lit(0)).alias("n_views"))


def daily_views(activity: DataFrame) -> DataFrame:
    """``recipe_id, event_day, n_views`` with zero days filled in between each
    recipe's first and the clickstream's last day."""
    counts = daily_view_counts(activity)
    return fill_days(counts, counts.select(F.max("event_day")).scalar())


def popular_recipes(series: DataFrame, share: float = POPULAR_SHARE) -> DataFrame:
    totals = series.groupBy("recipe_id").agg(F.sum("n_views").alias("t"))
    all_views = totals.select(F.sum("t")).scalar()
    return totals.where(F.col("t") >= F.lit(share) * all_views).select("recipe_id")


def forecast_views(series: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Forecast ``recipe_id, forecast_day, predicted_views`` for the ``horizon``
    days after the series ends.

    The level is the mean of all daily views, in which recent days weigh most.
    It is scaled by a weekday factor (that weekday's weighted mean relative to
    that of all days) shrunk toward 1 by a few pseudo-weeks, so a weekday
    pattern counts only as far as the history supports it.
    """
    last = series.select(F.max("event_day")).scalar()
    age = F.datediff(last, "event_day")
    aged = series.select("recipe_id", "event_day", "n_views", F.pow(F.lit(0.5), age / LEVEL_HALF_LIFE).alias("_l"),
                         F.pow(F.lit(0.5), age / SEASON_HALF_LIFE).alias("_s"))
    by_level = F.try_divide(F.sum(F.col("_l") * F.col("n_views")), F.sum("_l"))
    by_season = F.try_divide(F.sum(F.col("_s") * F.col("n_views")), F.sum("_s"))
    overall = aged.groupBy("recipe_id").agg(by_level.alias("level"), by_season.alias("overall"))
    dow = aged.groupBy("recipe_id", F.dayofweek("event_day").alias("dow")).agg(
        by_season.alias("dow_mean"), F.sum("_s").alias("dow_n"))
    days = series.select("recipe_id").distinct().select(
        "recipe_id", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("forecast_day"))
    raw_factor = F.col("dow_mean") / F.col("overall")
    factor = F.when(F.col("overall") > 0,
                    (F.col("dow_n") * raw_factor + F.lit(WEEKDAY_SHRINK)) / (F.col("dow_n") + F.lit(WEEKDAY_SHRINK)))
    return (days.withColumn("dow", F.dayofweek("forecast_day"))
                .join(dow, ["recipe_id", "dow"], "left").join(overall, "recipe_id", "left")
                .select("recipe_id", "forecast_day",
                        (F.coalesce("level", F.lit(0.0)) * F.coalesce(factor, F.lit(1.0))).alias("predicted_views")))


def recipe_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten catalogue recipes per session that it has not viewed, learned from
    which sessions viewed which recipes."""
    feedback = session_recipe_views(read_table(spark, base_dir, "website_activity"),
                                    read_table(spark, base_dir, "recipe"))
    return recommend_for_sessions(feedback)


def daily_views_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily views of each popular recipe (at least 1% of all views) forecast
    for the week after the data ends."""
    counts = daily_view_counts(read_table(spark, base_dir, "website_activity"))
    # Each popular recipe holds at least POPULAR_SHARE of all views, so there
    # are at most 1 / POPULAR_SHARE of them.
    popular = F.broadcast(popular_recipes(counts))
    # The popular recipes' filled history is small; written once, the forecast
    # branches read it instead of each repeating the fill.
    history = materialize(fill_days(counts.join(popular, "recipe_id", "left_semi"),
                                    counts.select(F.max("event_day")).scalar()), "popular-daily-views")
    return forecast_views(history)


def recipe_similar_recipes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalogue recipe, the ten recipes most often viewed alongside it:
    the per-recipe side of the recommendations, for 'similar dishes' lists."""
    return similar_recipes(read_table(spark, base_dir, "website_activity"), read_table(spark, base_dir, "recipe"))
