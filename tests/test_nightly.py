"""The nightly build writes the tables that its reports define, and replaces them whole."""

import os

import pytest

from larder.plans import clickstream, nightly, signins, supply
from larder.session import build_session
from larder.sources import read_table
from tests.conftest import data_root


def bag(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_written_tables_equal_their_reports(spark, tmp_path, dataset):
    base = os.path.join(data_root(), dataset)
    nightly.clickstream_nightly_build(spark, base, str(tmp_path))
    for name in (nightly.EVENTS, nightly.MALFORMED, nightly.SESSIONS, nightly.REPORT):
        want = getattr(clickstream, name)(spark, base)
        got = spark.read.parquet(f"{tmp_path}/{name}")
        assert set(got.columns) == set(want.columns)
        assert bag(got, want.columns) == bag(want, want.columns)


def test_rerun_drops_days_that_the_input_lost(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    activity, recipe = read_table(spark, base, "website_activity"), read_table(spark, base, "recipe")
    whole = nightly.build_clickstream_tables(activity, recipe, str(tmp_path)).collect()
    kept = sorted(r["event_day"] for r in whole)[:5]
    part = activity.where(activity["event_timestamp"].cast("date").isin(kept))
    assert sorted(r["event_day"] for r in nightly.build_clickstream_tables(part, recipe, str(tmp_path)).collect()) == kept
    for name in (nightly.EVENTS, nightly.REPORT):
        assert {r["event_day"] for r in spark.read.parquet(f"{tmp_path}/{name}").collect()} <= set(kept)


def test_raw_rows_are_read_once(spark, tmp_path):
    """The build ends on tables it wrote; its reconciliation does not go back to the raw rows."""
    base = os.path.join(data_root(), "sf0.001")
    result = nightly.clickstream_nightly_build(spark, base, str(tmp_path))
    assert not [f for f in result.inputFiles() if "website_activity" in f]


@pytest.mark.parametrize("job, name", [(signins.menu_mailing, "menu_mailing"), (supply.supplier_stock_plan, "supplier_stock_plan")])
def test_plans_are_written(spark, tmp_path, job, name):
    base = os.path.join(data_root(), "sf0.001")
    for _ in range(2):
        result = job(spark, base, str(tmp_path))
    assert bag(spark.read.parquet(f"{tmp_path}/{name}"), result.columns) == bag(result, result.columns) != []


def test_repeated_keys_are_read_in_any_session(spark):
    # Details made up for the test.
    fresh = spark.newSession()
    fresh.createDataFrame([('{"event":"a","event":"search"}',)], "d string").createOrReplaceTempView("t")
    previous = build_session()
    try:
        from larder.functions.clickstream import json_text, parse_details
        df = fresh.table("t")
        assert df.select(json_text(parse_details("d"), "event").alias("e")).first()["e"] == "search"
    finally:
        assert previous.sparkContext is spark.sparkContext
