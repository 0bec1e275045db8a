"""Predicted food preferences: who gets them, how good they are, and odd inputs."""

import functools
import itertools

import pytest
from pyspark.sql import functions as F

from larder.operators.sizing import deal_out
from larder.plans import preferences
from larder.plans.preferences import (learn_preferences, preference_predictions, preference_predictions_report,
                                      ranking_quality, viewer_tastes)
from larder.plans.signins import held_preferences
from larder.sources import read_table
from tests.conftest import data_root

EVENT = "event_id long, session_id string, event_timestamp timestamp_ntz, event_details string, received_at timestamp_ntz"
LOGIN = "login_id long, session_id string, customer_id long, login_at timestamp_ntz, method string"
RECIPE = "recipe_id string, tags array<string>"


def tastes_of(spark, views, logins, recipes):
    events = [(i, s, None, f'{{"event":"view_recipe","recipe_id":"{r}"}}', None) for i, (s, r) in enumerate(views)]
    return viewer_tastes(spark.createDataFrame(events, EVENT),
                         spark.createDataFrame([(i, s, c, None, None) for i, (s, c) in enumerate(logins)], LOGIN),
                         spark.createDataFrame(recipes, RECIPE))


def held_of(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, preference string")


def test_viewers_without_a_preference_get_every_preference(spark):
    # Customers made up for the test: 1 to 40 like soup, 41 to 80 like salad, 100 to 103 never answered.
    recipes = [("1", ["Soup ", "soup", None, " "]), ("2", ["salad"]), ("3", None)]
    logins = [(f"s{c}", c) for c in [*range(1, 81), 100, 101, 102, 103]] + [(None, 7), ("s1", None), ("s100", 100)]
    views = [(f"s{c}", "1" if c <= 40 else "2") for c in range(1, 81)]
    views += [("s100", "1"), ("s100", "1"), ("s101", "2"), ("s102", "3"), ("s103", "unlisted"), (None, "1")]
    held = held_of(spark, [(c, "soup" if c <= 40 else "salad") for c in range(1, 81)] + [(9999, "unseen")])
    rows = preference_predictions_report(tastes_of(spark, views, logins, recipes), held).collect()
    score = {(r["customer_id"], r["preference"]): r["score"] for r in rows}
    assert len(rows) == len(score) and set(score) == set(itertools.product((100, 101, 102), ("soup", "salad", "unseen")))
    assert all(0 <= s <= 1 for s in score.values())
    assert score[100, "soup"] > score[102, "soup"] > score[101, "soup"]
    assert score[101, "salad"] > score[102, "salad"] > score[100, "salad"]


def test_nobody_viewed_or_answered(spark):
    nobody = tastes_of(spark, [("s", "1")], [("t", 1)], [("1", ["soup"])])
    assert preference_predictions_report(nobody, held_of(spark, [(1, "soup")])).count() == 0
    one = tastes_of(spark, [("s", "1")], [("s", 1)], [("1", ["soup"])])
    assert preference_predictions_report(one, held_of(spark, [])).count() == 0
    assert [r["score"] for r in preference_predictions_report(one, held_of(spark, [(2, "soup")])).collect()] == [0.5]
    assert learn_preferences(nobody, held_of(spark, [])).count() == 0


def test_quality_equals_counting_pairs(spark):
    scores = [(c, p, float((c * 7 + len(p)) % 5)) for c in range(40) for p in ("a", "bb", "none", "every")]
    held = [(c, p) for c in range(40) for p in ("a", "bb") if (5 * c * len(p) + 1) % 3 == 0] + [(c, "every") for c in range(40)]
    got = {r["preference"]: r["pairs_in_order"] for r in ranking_quality(
        spark.createDataFrame(scores, "customer_id long, preference string, log_odds double"), held_of(spark, held)).collect()}
    for p in ("a", "bb"):
        yes = [s for c, q, s in scores if q == p and (c, p) in held]
        no = [s for c, q, s in scores if q == p and (c, p) not in held]
        assert got[p] == pytest.approx(sum((y > n) + (y == n) / 2 for y in yes for n in no) / len(yes) / len(no))
    assert got["none"] is None and got["every"] is None


def test_predictions_beat_chance_on_withheld_customers(spark, tmp_path):
    base = f"{data_root()}/sf0.1"
    predictions = preference_predictions(spark, base, str(tmp_path))
    held = held_preferences(read_table(spark, base, "customer_survey"))
    assert predictions.join(held, "customer_id").count() == 0
    quality = spark.read.parquet(f"{tmp_path}/preference_prediction_quality")
    assert quality.count() == held.select("preference").distinct().count()
    assert quality.agg(F.avg("pairs_in_order")).first()[0] > 0.6


def test_a_task_scores_a_bounded_number_of_viewers(spark, monkeypatch):
    monkeypatch.setattr(preferences, "deal_out", functools.partial(deal_out, rows=50))
    tastes = spark.range(1000).select(F.col("id").alias("customer_id"), F.lit("soup").alias("tag"), F.lit(1).alias("n"),
                                      F.lit(1).alias("n_recipes"))
    weights = spark.range(5).select(F.col("id").alias("preference"), F.lit("soup").alias("tag"), F.lit(0.5).alias("weight"),
                                    F.lit(0.0).alias("prior"))
    scores = preferences.score_preferences(tastes, weights)
    per_task = scores.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert per_task[0] == 5000 and per_task[1] <= 5 * 100
