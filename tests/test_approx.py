"""Approximate reports stay within their stated error against exact answers."""

import math
import os

from pyspark.sql import functions as F

from larder.functions.timecols import whole_seconds_between
from larder.operators.clickstream import distinct_events
from larder.plans.approx import (approx_daily_distinct_sessions_frame, approx_distinct_search_terms_frame,
                                 approx_session_length_percentiles_frame, approx_top_recipes_frame)
from larder.plans.clickstream import top_search_terms_daily_frame
from larder.plans.locations import approx_nearest_supplier, nearest_supplier
from larder.sources import read_table
from tests.conftest import data_root


def activity(spark, name="sf0.01"):
    return read_table(spark, os.path.join(data_root(), name), "website_activity")


def within(est, exact, rel=0.05):
    return est == exact if exact <= 100 else abs(est - exact) <= rel * exact


def test_daily_distinct_sessions(spark):
    raw = activity(spark)
    exact = {r[0]: r[1] for r in raw.groupBy(F.to_date("event_timestamp")).agg(F.countDistinct("session_id")).collect()}
    got = {r.event_day: r.n_sessions for r in approx_daily_distinct_sessions_frame(raw).collect()}
    assert got.keys() == exact.keys()
    assert all(within(got[d], exact[d]) for d in exact)


def test_distinct_search_terms(spark):
    raw = activity(spark)
    exact = {}
    for r in top_search_terms_daily_frame(raw, n=10_000).groupBy("event_day").count().collect():
        exact[r[0]] = r[1]
    got = {r.event_day: r.n_terms for r in approx_distinct_search_terms_frame(raw).collect()}
    assert got.keys() == exact.keys()
    assert all(within(got[d], exact[d]) for d in exact)


def test_session_length_percentiles(spark):
    raw = activity(spark)
    per = raw.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("event_timestamp").alias("s"), F.max("event_timestamp").alias("e"))
    lengths = {}
    for r in per.select(F.to_date("s").alias("d"), whole_seconds_between("s", "e").alias("l")).collect():
        lengths.setdefault(r.d, []).append(r.l)
    for r in approx_session_length_percentiles_frame(raw).collect():
        values = sorted(lengths[r.event_day])
        n = len(values)
        for q, v in ((0.5, r.p50_sec), (0.9, r.p90_sec), (0.99, r.p99_sec)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitters(spark):
    raw = activity(spark)
    views = distinct_events(raw).where((F.col("event_type") == "view_recipe") & F.col("recipe_id").isNotNull())
    exact = {r[0]: r[1] for r in views.groupBy("recipe_id").count().collect()}
    total = sum(exact.values())
    got = {r.recipe_id: r.est_views for r in approx_top_recipes_frame(raw).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.005 * total and exact[k] <= v <= exact[k] + 0.005 * total for k, v in got.items())


def test_approximate_nearest_supplier_is_close_to_the_nearest(spark):
    base = os.path.join(data_root(), "sf0.01")
    exact = nearest_supplier(spark, base).toPandas().set_index("customer_id")
    got = approx_nearest_supplier(spark, base).toPandas().set_index("customer_id")
    assert len(got) == len(exact) > 0 and set(got.index) == set(exact.index)
    nearest, found = exact.distance_in_km, got.distance_in_km.reindex(exact.index)
    # A city without coordinates has no distance in either report.
    assert (nearest.isna() == found.isna()).all()
    nearest, found = nearest.dropna(), found.dropna()
    slack = (nearest * 0.01).clip(lower=1.0)
    assert (found >= nearest - 1e-6).all() and (found <= nearest + slack + 1e-6).all()
