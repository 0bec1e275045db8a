"""Geocoding, nearest-site search against brute force, anchors and region rules."""

import functools
import math
import random

import pytest
from pyspark.sql import functions as F

from larder.operators import geo
from larder.operators.geo import (attach_anchor, greatest_separation, k_nearest_sites, nearest_site_per_key,
                                  region_predicate)
from larder.operators.sizing import deal_out

R = 6_371_000.0


def hav(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        (math.radians(lo2) - math.radians(lo1)) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


def brute(points, sites, k):
    out = {}
    for p in points:
        ranked = sorted(((round(hav(p, (s[1], s[2])), 3), s[0]) for s in sites))
        out[p] = [sid for _, sid in ranked[:k]]
    return out


@pytest.mark.parametrize("seed, k", [(1, 1), (2, 3), (3, 1)])
def test_k_nearest_matches_brute_force(spark, seed, k):
    rnd = random.Random(seed)
    # Clustered sites (many at one spot, ties by id), plus sites spread over the globe.
    sites = [(i, 41.0 + rnd.random(), -88.0 + rnd.random()) for i in range(30)]
    sites += [(100 + i, 41.5, -87.5) for i in range(4)]
    sites += [(200 + i, rnd.uniform(-80, 80), rnd.uniform(-180, 180)) for i in range(20)]
    points = [(rnd.uniform(-85, 85), rnd.uniform(-180, 180)) for _ in range(80)]
    points += [(41.0 + rnd.random(), -88.0 + rnd.random()) for _ in range(40)] + [(41.5, -87.5)]
    pdf = spark.createDataFrame(points, "lat double, long double")
    sdf = spark.createDataFrame(sites, "site_id long, lat double, long double")
    got = {}
    for r in k_nearest_sites(pdf, sdf, k).collect():
        got.setdefault((r.lat, r.long), []).append((r.site_rank, r.site_id))
    want = brute(points, sites, k)
    assert {p: [s for _, s in sorted(v)] for p, v in got.items()} == want


def test_nearest_rules_for_missing_coordinates(spark):
    sites = spark.createDataFrame([(5, 41.0, -88.0), (2, None, None), (3, None, None)],
                                  "site_id long, lat double, long double")
    locs = spark.createDataFrame([(1, 41.1, -88.0), (1, 30.0, -90.0), (2, None, None)],
                                 "key long, lat double, long double")
    got = {(r.key, r.site_rank): (r.site_id, r.distance_m)
           for r in nearest_site_per_key(locs, sites, "key", 2).collect()}
    # Key 1: the located site wins, the unlocated one with the lowest id follows.
    assert got[(1, 1)][0] == 5 and got[(1, 1)][1] == pytest.approx(hav((41.1, -88.0), (41.0, -88.0)))
    assert got[(1, 2)] == (2, None)
    # Key 2 has no coordinates: every site is equally unknown, lowest ids first.
    assert got[(2, 1)] == (2, None) and got[(2, 2)] == (3, None)


def test_no_sites_gives_no_rows(spark):
    sites = spark.createDataFrame([], "site_id long, lat double, long double")
    locs = spark.createDataFrame([(1, 41.1, -88.0)], "key long, lat double, long double")
    assert nearest_site_per_key(locs, sites, "key", 1).count() == 0


def test_all_sites_unlocated(spark):
    sites = spark.createDataFrame([(9, None, None), (4, None, None)], "site_id long, lat double, long double")
    locs = spark.createDataFrame([(1, 41.1, -88.0)], "key long, lat double, long double")
    assert [tuple(r) for r in nearest_site_per_key(locs, sites, "key", 1).collect()] == [(1, 1, 4, None)]


def test_anchor_rows_multiply_or_empty(spark):
    df = spark.createDataFrame([(1,), (2,)], "id int")
    two = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0)], "lat double, long double")
    none = spark.createDataFrame([], "lat double, long double")
    assert attach_anchor(df, two, "hub").count() == 4
    assert attach_anchor(df, none, "hub").count() == 0


@pytest.mark.parametrize("state, city, keep", [
    ("TN", "Brownsville", True), ("VA", "Arlington", False), ("ky", "Concord", False),
    ("KY", " new concord ", True), ("CA", "PLEASANT HILL", True), (None, None, False), ("TX", None, False),
])
def test_region_rules(spark, state, city, keep):
    df = spark.createDataFrame([(state, city)], "s string, c string")
    assert df.where(region_predicate(F.col("s"), F.col("c"))).count() == (1 if keep else 0)


def test_greatest_separation_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    # One key holds most points: a tight cluster plus two strays.
    rows += [("hot", 41.0 + rnd.random() * 0.01, -88.0 + rnd.random() * 0.01) for _ in range(600)]
    rows += [("hot", 41.2, -87.1), ("hot", 40.7, -88.9)]
    # Points spread over the globe, across the date line and near a pole.
    rows += [("wide", rnd.uniform(-89, 89), rnd.uniform(-180, 180)) for _ in range(60)]
    rows += [("dateline", 10.0, 179.9), ("dateline", 10.0, -179.9), ("dateline", 10.0, 180.0)]
    rows += [("pole", 89.999, 0.0), ("pole", 89.999, 180.0), ("pole", 90.0, 45.0)]
    # Repeats, NULL coordinates and a key with only one distinct point.
    rows += [("pair", 1.0, 2.0), ("pair", 1.0, 2.0), ("pair", 1.5, 2.5), ("pair", None, 3.0)]
    rows += [("single", 5.0, 5.0), ("single", 5.0, 5.0), ("single", None, None)]
    df = spark.createDataFrame(rows, "k string, lat double, long double")
    got = {r["k"]: (r["n_points"], r["max_distance_m"]) for r in greatest_separation(df, ["k"]).collect()}

    by_key = {}
    for k, la, lo in rows:
        if la is not None and lo is not None:
            by_key.setdefault(k, set()).add((la, lo))
    want = {k: (len(v), max(hav(a, b) for a in v for b in v)) for k, v in by_key.items() if len(v) >= 2}
    assert set(got) == set(want)
    for k, (n, d) in want.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(d, rel=1e-9, abs=1e-3), k


def test_a_task_searches_sites_for_a_bounded_number_of_locations(spark, monkeypatch):
    monkeypatch.setattr(geo, "deal_out", functools.partial(deal_out, rows=100))
    places = spark.range(2000).select("id", (F.col("id") % 7).cast("double").alias("lat"), F.lit(0.0).alias("long"))
    sites = spark.range(9).select(F.col("id").alias("site_id"), F.col("id").cast("double").alias("lat"), F.lit(0.0).alias("long"))
    found = geo.nearest_site_per_key(places, sites, "id", 3)
    per_task = found.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert per_task[0] == 6000 and per_task[1] <= 3 * 200
