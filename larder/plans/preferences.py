"""Food preferences that customers who never answered the survey are likely to hold.

A naive Bayes model per preference, learned from the tags of the recipes that
customers with known preferences viewed while signed in. All preferences are
learned and scored together by a few grouped sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import blank_to_null, lower_trim
from larder.operators.sizing import broadcast_if_small, deal_out
from larder.plans.signins import held_preferences, recipe_views, signed_in_sessions
from larder.session import materialize, report_dir
from larder.sources import read_table, write_table

# Views by a preference's holders that weigh as much as the habits of all viewers.
PRIOR_VIEWS = 400
# One customer in so many is withheld to measure quality.
WITHHELD_PART = 5
# Log odds beyond this are cut, which keeps scores apart from 0 and 1.
MAX_LOG_ODDS = 20
# Stands for a viewer's tags taken together; real tags are never blank.
ANY_TAG = ""


def viewer_tastes(activity: DataFrame, logins: DataFrame, recipe: DataFrame) -> DataFrame:
    """``customer_id, tag, n, n_recipes``: how many of the catalogue recipes that
    a customer viewed carry each tag.

    Each viewer also has one row with the tag ``ANY_TAG``, where ``n`` is the
    sum over all tags and ``n_recipes`` the number of recipes; it is NULL elsewhere.
    """
    tags = F.array_distinct(F.transform(F.coalesce("tags", F.array()), lambda t: blank_to_null(lower_trim(t))))
    tagged = recipe.groupBy("recipe_id").agg(F.first(F.array_compact(tags)).alias("tags"))
    viewed = recipe_views(activity).join(signed_in_sessions(logins), "session_id").select(
        "customer_id", "recipe_id").distinct().join(broadcast_if_small(tagged), "recipe_id")
    viewed = materialize(viewed, "viewed-tags")
    each = viewed.select("customer_id", F.explode("tags").alias("tag")).groupBy("customer_id", "tag").agg(
        F.count("*").alias("n"), F.lit(None).cast("long").alias("n_recipes"))
    together = viewed.groupBy("customer_id").agg(F.sum(F.size("tags")).alias("n"), F.count("*").alias("n_recipes"))
    return materialize(each.unionByName(together.withColumn("tag", F.lit(ANY_TAG))), "tastes")


def learn_preferences(tastes: DataFrame, held: DataFrame) -> DataFrame:
    """``preference, tag, weight, prior`` of every preference in ``held``.

    A tag's evidence is how much oftener holders view it than all customers
    with known preferences do: ``log((n / share + k) / (views + k))``, with
    ``k = PRIOR_VIEWS``. The part that a tag has even if no holder viewed it
    is the weight of ``ANY_TAG``, so only tags that holders viewed need a row.
    """
    known = tastes.join(held.select("customer_id").distinct(), "customer_id", "left_semi")
    everyone = known.groupBy("tag").agg(F.sum("n").alias("n_all"))
    views, customers = known.where(F.col("tag") == ANY_TAG).agg(
        F.coalesce(F.sum("n_recipes"), F.lit(0)), F.count("*")).first()
    holders = materialize(known.join(held, "customer_id").groupBy("preference", "tag").agg(
        F.sum("n").alias("n"), F.sum("n_recipes").alias("views"), F.count("*").alias("holders")), "holders")

    by_tag = holders.where(F.col("tag") != ANY_TAG).join(everyone, "tag").select(
        "preference", "tag", F.log1p(F.col("n") * views / (F.col("n_all") * PRIOR_VIEWS)).alias("weight"),
        F.lit(None).cast("double").alias("prior"))
    by_preference = held.select("preference").distinct().join(
        holders.where(F.col("tag") == ANY_TAG), "preference", "left").fillna(0, ["views", "holders"]).select(
        "preference", F.lit(ANY_TAG).alias("tag"), (-F.log1p(F.col("views") / PRIOR_VIEWS)).alias("weight"),
        F.log((F.col("holders") + 1) / (F.lit(customers) - F.col("holders") + 1)).alias("prior"))
    return by_tag.unionByName(by_preference)


def score_preferences(tastes: DataFrame, weights: DataFrame) -> DataFrame:
    """``customer_id, preference, log_odds`` of every viewer and every learned preference.

    Recipes viewed by one customer resemble each other, so their evidence
    grows with the root of their number.
    """
    # Each tag of a viewer meets every preference, so a task gets a bounded number of them.
    tastes = deal_out(materialize(tastes, "scored-tastes"), "customer_id")
    evidence = F.sum(F.col("n") * F.col("weight")) / F.sqrt(F.max("n_recipes"))
    log_odds = F.greatest(F.lit(-MAX_LOG_ODDS), F.least(F.lit(MAX_LOG_ODDS), F.max("prior") + evidence))
    return tastes.join(broadcast_if_small(weights), "tag").groupBy("customer_id", "preference").agg(
        log_odds.alias("log_odds"))


def ranking_quality(scores: DataFrame, held: DataFrame) -> DataFrame:
    """``preference, n_holders, n_others, pairs_in_order``: the share of pairs of
    a holder and another customer in which the holder scores higher.

    Ties count half, and so do log odds equal to two decimals: each preference
    then has a few thousand levels, however many customers there are. The
    share is NULL without holders or without others.
    """
    # Written answers take few bytes, which would pass for a table small enough to send to every task.
    marked = scores.join(held.withColumn("_holds", F.lit(1)).hint("merge"), ["customer_id", "preference"], "left")
    levels = marked.groupBy("preference", F.round("log_odds", 2).alias("_level")).agg(
        F.count("_holds").alias("_holders"), (F.count("*") - F.count("_holds")).alias("_others"))
    lower = F.sum("_others").over(
        Window.partitionBy("preference").orderBy("_level").rowsBetween(Window.unboundedPreceding, -1))
    won = F.col("_holders") * (F.coalesce(lower, F.lit(0)) + F.col("_others") / 2)
    return levels.withColumn("_won", won).groupBy("preference").agg(
        F.sum("_holders").alias("n_holders"), F.sum("_others").alias("n_others"), F.sum("_won").alias("_won")).select(
        "preference", "n_holders", "n_others",
        F.try_divide("_won", F.col("n_holders") * F.col("n_others")).alias("pairs_in_order"))


def is_withheld(customer: str = "customer_id") -> Column:
    return F.pmod(F.xxhash64(F.col(customer), F.lit("withheld")), F.lit(WITHHELD_PART)) == 0


def withheld_quality(tastes: DataFrame, held: DataFrame) -> DataFrame:
    """:func:`ranking_quality` on customers whose answers the model has not seen."""
    known = tastes.join(held.select("customer_id").distinct(), "customer_id", "left_semi")
    weights = learn_preferences(tastes, held.where(~is_withheld()))
    return ranking_quality(score_preferences(known.where(is_withheld()), weights), held)


def preference_predictions_report(tastes: DataFrame, held: DataFrame) -> DataFrame:
    """``customer_id, preference, score`` for each viewer without a preference and
    each preference that any customer holds; the likelier, the higher the score."""
    unknown = tastes.join(held.select("customer_id").distinct(), "customer_id", "left_anti")
    return score_preferences(unknown, learn_preferences(tastes, held)).select(
        "customer_id", "preference", (1 / (1 + F.exp(-F.col("log_odds")))).alias("score"))


# ---- entry point: (spark, folder of raw tables) ---------------------------------

def preference_predictions(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Likely food preferences of signed-in customers who stated none.

    Also replaces two tables in ``output_dir``: the predictions, and their
    quality per preference on withheld customers.
    """
    held = materialize(held_preferences(read_table(spark, base_dir, "customer_survey")), "held")
    tastes = viewer_tastes(*(read_table(spark, base_dir, t) for t in ("website_activity", "session_login", "recipe")))
    predictions = materialize(preference_predictions_report(tastes, held), "predictions")
    folder = output_dir or report_dir(spark)
    write_table(predictions, f"{folder}/preference_predictions")
    write_table(withheld_quality(tastes, held), f"{folder}/preference_prediction_quality")
    return predictions
