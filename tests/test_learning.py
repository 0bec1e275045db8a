"""Hub placement reaches a fixed point; recommendations and forecasts beat
simple baselines on held-out data."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.functions.geo import great_circle_m
from larder.operators.clustering import place_hubs
from larder.plans.learning import daily_views, forecast_views, popular_recipes, recommend_for_sessions, session_recipe_views
from larder.plans.locations import (address_points, assign_to_hubs, customer_hub_assignment, hub_assignment_report,
                                   hub_points, hub_service_load_report)
from larder.sources import read_table
from tests.conftest import data_root


def base(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_hubs_are_centres_of_their_points(spark):
    pts = hub_points(read_table(spark, base(), "customer_address"), read_table(spark, base(), "us_cities"))
    hubs = place_hubs(pts, 10).collect()
    assert sorted(h.hub_id for h in hubs) == list(range(1, 11))
    assert all(h.n_points > 0 for h in hubs)
    centres = F.array(*[F.struct(great_circle_m("lat", "long", F.lit(h.lat), F.lit(h.long)).alias("d"),
                                 F.lit(h.hub_id).alias("hub")) for h in sorted(hubs, key=lambda h: h.hub_id)])
    again = pts.withColumn("_n", F.array_min(centres)).groupBy(F.col("_n.hub").alias("hub_id")).agg(
        F.avg("lat").alias("lat"), F.avg("long").alias("long"), F.count("*").alias("n"))
    by_id = {h.hub_id: h for h in hubs}
    for r in again.collect():
        h = by_id[r.hub_id]
        assert abs(r.lat - h.lat) <= 1e-6 and abs(r.long - h.long) <= 1e-6 and r.n == h.n_points


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_every_located_address_goes_to_its_nearest_hub(spark, dataset):
    addresses = read_table(spark, base(dataset), "customer_address")
    cities = read_table(spark, base(dataset), "us_cities")
    got = customer_hub_assignment(spark, base(dataset)).toPandas()
    points = address_points(addresses, cities).toPandas()
    assert sorted(got.address_id) == sorted(points.address_id)
    owners = addresses.select("address_id", "customer_id").toPandas().set_index("address_id").customer_id
    assert (got.set_index("address_id").customer_id == owners.reindex(got.address_id)).all()
    hubs = place_hubs(hub_points(addresses, cities), 10).toPandas()
    # Brute force: every point against every hub.
    lat1, lon1 = np.radians(points.lat.to_numpy())[:, None], np.radians(points.long.to_numpy())[:, None]
    lat2, lon2 = np.radians(hubs.lat.to_numpy())[None, :], np.radians(hubs.long.to_numpy())[None, :]
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    km = 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(h, 1.0)))
    best = pd.DataFrame({"address_id": points.address_id, "best_km": km.min(axis=1)})
    merged = got.merge(best, on="address_id")
    assert np.allclose(merged.distance_km, merged.best_km, rtol=1e-9, atol=1e-6)
    assert set(got.hub_id) <= set(hubs.hub_id)


def test_hub_load_sums_its_assigned_addresses(spark):
    hubs, assigned = hub_assignment_report(read_table(spark, base("odd"), "customer_address"),
                                           read_table(spark, base("odd"), "us_cities"))
    got = hub_service_load_report(hubs, assigned).toPandas().set_index("hub_id")
    a = assigned.toPandas()
    assert sorted(got.index) == sorted(hubs.toPandas().hub_id)
    want = a.groupby("hub_id").agg(n_addresses=("address_id", "size"), n_customers=("customer_id", "nunique"),
                                   mean_distance_km=("distance_km", "mean"), max_distance_km=("distance_km", "max"))
    want["addresses_within_100km"] = a.assign(near=a.distance_km <= 100.0).groupby("hub_id").near.sum()
    for hub, row in want.iterrows():
        g = got.loc[hub]
        assert g.n_addresses == row.n_addresses and g.n_customers == row.n_customers
        assert g.addresses_within_100km == row.addresses_within_100km
        assert np.isclose(g.mean_distance_km, row.mean_distance_km) and np.isclose(g.max_distance_km, row.max_distance_km)
    assert got.n_addresses.sum() == len(a)


def test_assignment_ties_go_to_the_lower_hub(spark):
    points = spark.createDataFrame([(1, 40.0, -90.0), (2, None, None)], "address_id long, lat double, long double")
    hubs = spark.createDataFrame([(2, 41.0, -90.0), (1, 39.0, -90.0), (3, 40.0, -80.0)],
                                 "hub_id int, lat double, long double")
    got = {r.address_id: r.hub_id for r in assign_to_hubs(points, hubs).collect()}
    assert got[1] == 1


def test_recommendations_beat_chance_on_held_out_views(spark):
    raw = read_table(spark, base(), "website_activity")
    recipe = read_table(spark, base(), "recipe")
    feedback = session_recipe_views(raw, recipe)
    # Hold out one viewed recipe of every session that viewed at least three.
    ranked = feedback.withColumn("_r", F.row_number().over(
        Window.partitionBy("session_id").orderBy(F.xxhash64("recipe_id"))))
    sizes = feedback.groupBy("session_id").count()
    held = ranked.join(sizes.where("count >= 3"), "session_id").where("_r = 1").select("session_id", "recipe_id")
    train = feedback.join(held, ["session_id", "recipe_id"], "left_anti")
    recs = recommend_for_sessions(train)
    hits = held.join(recs, ["session_id", "recipe_id"]).count()
    n_held = held.count()
    n_items = feedback.select("recipe_id").distinct().count()
    chance = n_held * 10 / n_items
    left = train.groupBy("session_id").agg((F.lit(train.select("recipe_id").distinct().count()) - F.count("*")).alias("left"))
    got = left.join(recs.groupBy("session_id").count(), "session_id", "left").fillna(0, ["count"])
    assert got.where("count <> least(10, left)").count() == 0
    assert recs.join(train, ["session_id", "recipe_id"]).count() == 0
    assert hits > 3 * chance


def test_recommendations_of_a_small_catalogue(spark):
    # "b" was viewed with "a" by five sessions, "c" by the most sessions; "all" has nothing left to view.
    rows = [(f"s{i}", r) for i in range(5) for r in "ab"] + [(f"t{i}", "c") for i in range(9)] + [("new", "a")]
    rows += [("all", r) for r in "abc"] + [(None, "a"), ("new", "a")]
    recs = recommend_for_sessions(spark.createDataFrame(rows, "session_id string, recipe_id string")).collect()
    by_session = {s: [r.recipe_id for r in sorted(recs, key=lambda r: r["rank"]) if r.session_id == s]
                  for s in ("new", "s0", "t0", "all")}
    assert by_session == {"new": ["b", "c"], "s0": ["c"], "t0": ["a", "b"], "all": []}


def test_recommendations_sum_over_all_shared_sessions(spark):
    # "r" is the second neighbour of both "x" and "y"; "rare" was viewed with "b" only twice.
    together = [("x", "p")] * 6 + [("y", "q")] * 6 + [("x", "r")] * 5 + [("y", "r")] * 5 + [("rare", "b")] * 2
    rows = [(f"s{i}", r) for i, pair in enumerate(together) for r in pair]
    rows += [("new", "x"), ("new", "y"), ("other", "rare")]
    recs = {r.session_id: r for r in recommend_for_sessions(
        spark.createDataFrame(rows, "session_id string, recipe_id string"), 1).collect()}
    assert recs["new"].recipe_id == "r"
    assert recs["other"].recipe_id == "b" and recs["other"].score > 0


def test_old_views_still_count_in_the_forecast(spark):
    rows = [("r", dt.date(2024, 1, 1) + dt.timedelta(days=i), 100 if i < 30 else 0) for i in range(120)]
    got = forecast_views(spark.createDataFrame(rows, "recipe_id string, event_day date, n_views long")).collect()
    assert len(got) == 7 and all(0 < r.predicted_views < 10 for r in got)


def test_forecast_beats_last_value_on_held_out_week(spark):
    series = daily_views(read_table(spark, base("sf0.1"), "website_activity"))
    series = series.join(popular_recipes(series), "recipe_id", "left_semi").cache()
    last = series.select(F.max("event_day")).first()[0]
    cut = last - dt.timedelta(days=7)
    train = series.where(F.col("event_day") <= F.lit(cut))
    test = series.where(F.col("event_day") > F.lit(cut))
    fc = forecast_views(train)
    mae = test.join(fc.withColumnRenamed("forecast_day", "event_day"), ["recipe_id", "event_day"]) \
        .select(F.avg(F.abs(F.col("predicted_views") - F.col("n_views")))).first()[0]
    naive = train.where(F.col("event_day") == F.lit(cut)).select("recipe_id", F.col("n_views").alias("p"))
    naive_mae = test.join(naive, "recipe_id").select(F.avg(F.abs(F.col("p") - F.col("n_views")))).first()[0]
    assert mae < naive_mae
