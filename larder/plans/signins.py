"""Reports on customers who sign in: who belongs together, who returns, and what they may like.

Sign-ins tie clickstream sessions to customers, and through them to the food
preferences that customers hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.clickstream import VIEW_RECIPE
from larder.functions.text import blank_to_null, lower_trim
from larder.functions.timecols import week_start
from larder.operators.clickstream import distinct_events
from larder.operators.components import connected_components
from larder.operators.ranking import with_row_number
from larder.operators.sizing import broadcast_if_small, deal_out
from larder.plans.customers import active_answers
from larder.plans.locations import geocode_customers_report
from larder.session import materialize, report_dir
from larder.sources import read_table, write_table

MAILED_RECIPES = 3
# Ranked lists of candidate recipes that one task makes.
LISTS_PER_TASK = 500


def signed_in_sessions(logins: DataFrame) -> DataFrame:
    """Distinct ``session_id, customer_id`` of successful sign-ins."""
    return logins.where("customer_id is not null and session_id is not null").select("session_id", "customer_id").distinct()


def held_preferences(survey: DataFrame) -> DataFrame:
    """Distinct ``customer_id, preference`` of active answers, in lower case without padding."""
    return active_answers(survey).select("customer_id", blank_to_null(lower_trim("preference")).alias("preference")).where(
        "preference is not null").distinct()


def recipe_views(activity: DataFrame) -> DataFrame:
    """``session_id, recipe_id, n_views`` over all views of a recipe; NULL is a session of its own."""
    return distinct_events(activity).where((F.col("event_type") == VIEW_RECIPE) & F.col("recipe_id").isNotNull()).groupBy(
        "session_id", "recipe_id").agg(F.count("*").alias("n_views"))


def linked_accounts_report(customer_data: DataFrame, logins: DataFrame) -> DataFrame:
    """Every customer with the group of accounts that share an email or a session, directly or through others.

    Each account is linked to the smallest one with the same email and in the
    same session, so an email shared by n accounts gives n links and not a link for every pair.
    """
    known = customer_data.select("customer_id").distinct()
    by_email = customer_data.select("customer_id", blank_to_null(lower_trim("email")).alias("shared"))
    by_session = signed_in_sessions(logins).join(known, "customer_id", "left_semi").select(
        "customer_id", F.col("session_id").alias("shared"))
    links = [members.join(members.groupBy("shared").agg(F.min("customer_id").alias("first")), "shared").select(
        F.col("customer_id").alias("a"), F.col("first").alias("b"))
        for members in (by_email.where("shared is not null"), by_session)]
    groups = connected_components(links[0].unionByName(links[1]))
    named = known.join(groups, known["customer_id"] == groups["node"], "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return named.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def customer_retention_report(logins: DataFrame) -> DataFrame:
    """Per week of first sign-in and number of weeks later, how many of the cohort signed in again."""
    weeks = logins.where("customer_id is not null").select(
        "customer_id", week_start(F.to_date("login_at")).alias("week")).distinct()
    first = weeks.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = weeks.join(first, "customer_id").groupBy("cohort_week", later.alias("weeks_later")).agg(
        F.count("*").alias("n_customers"))
    sizes = first.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_later", "cohort_size", "n_customers",
        (F.col("n_customers") / F.col("cohort_size")).alias("retention"))


def preference_recipe_affinity_report(activity: DataFrame, logins: DataFrame, survey: DataFrame,
                                      recipe: DataFrame) -> DataFrame:
    """Per preference, the recipes viewed in sessions of customers who hold it, most viewed first.

    A session counts once for a preference however many of its customers hold
    it, so views are counted per session before they meet the preferences.
    """
    tied = signed_in_sessions(logins).join(held_preferences(survey), "customer_id").select(
        "session_id", "preference").distinct()
    counts = recipe_views(activity).join(tied, "session_id").groupBy("preference", "recipe_id").agg(
        F.sum("n_views").alias("n_views"), F.count("*").alias("n_sessions"))
    ranked = with_row_number(counts, ["preference"], [F.desc("n_views"), F.asc("recipe_id")], "view_rank")
    return ranked.join(recipe.select("recipe_id", "recipe_name"), "recipe_id", "left").select(
        "preference", F.col("view_rank").cast("long").alias("view_rank"), "recipe_id", "recipe_name", "n_views", "n_sessions")


def ranked_candidates(lists: DataFrame, tags: DataFrame, per_task: int = LISTS_PER_TASK) -> DataFrame:
    """``list_id, place, recipe_id, n_matches``: the first ``length`` recipes that fit the
    preferences ``held`` of each list, from ``tags`` with ``recipe_id, tag, n_views``.

    A list meets a good part of the catalogue, so a task gets a bounded number of lists.
    """
    matches = deal_out(lists, "list_id", per_task).select("list_id", "length", F.explode("held").alias("tag")).join(
        broadcast_if_small(tags), "tag").groupBy("list_id", "recipe_id").agg(
        F.count("*").alias("n_matches"), F.max("n_views").alias("n_views"), F.max("length").alias("length"))
    order = [F.desc("n_matches"), F.coalesce("n_views", F.lit(0)).desc(), F.asc("recipe_id")]
    return with_row_number(matches, ["list_id"], order, "place").where(F.col("place") <= F.col("length")).select(
        "list_id", "place", "recipe_id", "n_matches")


def menu_mailing_report(customer_data: DataFrame, addresses: DataFrame, cities: DataFrame, survey: DataFrame,
                        recipe: DataFrame, activity: DataFrame, logins: DataFrame, n: int = MAILED_RECIPES) -> DataFrame:
    """The ``n`` best recipes for each customer who can order, by matching preferences and popularity.

    Customers with the same preferences share one ranked list of candidates.
    Of it, a customer who has viewed v recipes needs the first n + v at most,
    so no list goes further than one of its customers needs.
    """
    preferences = held_preferences(survey).groupBy("customer_id").agg(F.array_sort(F.collect_set("preference")).alias("held"))
    email = customer_data.select("customer_id", blank_to_null(lower_trim("email")).alias("email")).where(
        "email is not null").dropDuplicates(["customer_id"])
    located = geocode_customers_report(addresses, cities).select("customer_id")
    people = materialize(email.join(located, "customer_id", "left_semi").join(preferences, "customer_id"), "recipients")

    views = materialize(recipe_views(activity), "views")
    seen = materialize(signed_in_sessions(logins).join(people, "customer_id", "left_semi").join(
        views, "session_id").select("customer_id", "recipe_id").distinct(), "seen")
    needs = people.join(seen.groupBy("customer_id").agg(F.count("*").alias("_seen")), "customer_id", "left").withColumn(
        "_needed", F.coalesce("_seen", F.lit(0)) + n)
    lists = materialize(needs.groupBy("held").agg(F.min("customer_id").alias("list_id"), F.max("_needed").alias("_longest")), "lists")

    popular = views.groupBy("recipe_id").agg(F.sum("n_views").alias("n_views"))
    tags = recipe.select("recipe_id", F.explode("tags").alias("tag")).select(
        "recipe_id", lower_trim("tag").alias("tag")).distinct().join(popular, "recipe_id", "left")
    candidates = ranked_candidates(lists.withColumnRenamed("_longest", "length"), tags)
    needed = needs.join(lists.select("held", "list_id"), "held").select(
        "customer_id", "email", "list_id", F.explode(F.sequence(F.lit(1), F.col("_needed").cast("int"))).alias("place"))
    new = needed.join(candidates, ["list_id", "place"]).join(seen, ["customer_id", "recipe_id"], "left_anti")
    ranked = with_row_number(new, ["customer_id"], [F.asc("place")], "rank").where(F.col("rank") <= n)
    return ranked.join(recipe.select("recipe_id", "recipe_name"), "recipe_id").select(
        "customer_id", "email", "rank", "recipe_id", "recipe_name", "n_matches")


# ---- entry points: (spark, folder of raw tables) --------------------------------

def linked_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts of one household, found through shared emails and sessions."""
    return linked_accounts_report(read_table(spark, base_dir, "customer_data"), read_table(spark, base_dir, "session_login"))


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly cohorts of customers and the share of each that signs in again."""
    return customer_retention_report(read_table(spark, base_dir, "session_login"))


def preference_recipe_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipes most viewed by holders of each food preference."""
    return preference_recipe_affinity_report(
        *(read_table(spark, base_dir, t) for t in ("website_activity", "session_login", "customer_survey", "recipe")))


def menu_mailing(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Three new recipes for every customer who can order; also replaces the mailing table in ``output_dir``."""
    mailing = materialize(menu_mailing_report(*(read_table(spark, base_dir, t) for t in (
        "customer_data", "customer_address", "us_cities", "customer_survey", "recipe", "website_activity",
        "session_login"))), "mailing")
    write_table(mailing, f"{output_dir or report_dir(spark)}/menu_mailing")
    return mailing
