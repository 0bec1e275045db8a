"""Column functions on small hand-built rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.functions.clickstream import json_text, malformed_reason, parse_details
from larder.functions.geo import great_circle_m, whole_units
from larder.functions.text import full_name, search_term
from larder.functions.timecols import hour_start, week_start, whole_seconds_between


@pytest.mark.parametrize("p, want", [
    ((0.0, 0.0, 0.0, 1.0), 111_194.93),
    ((0.0, 179.5, 0.0, -179.5), 111_194.93),
    ((10.0, 20.0, 10.0, 20.0), 0.0),
    ((0.0, 0.0, 0.0, 180.0), 20_015_086.80),
])
def test_great_circle(spark, p, want):
    lat1, lon1, lat2, lon2 = p
    got = spark.range(1).select(great_circle_m(F.lit(lat1), F.lit(lon1), F.lit(lat2), F.lit(lon2))).first()[0]
    assert got == pytest.approx(want, abs=0.01)


def test_great_circle_null(spark):
    df = spark.createDataFrame([(None, 1.0)], "lat double, lon double")
    assert df.select(great_circle_m("lat", "lon", F.lit(0.0), F.lit(0.0))).first()[0] is None


def test_whole_units_round_half_away(spark):
    df = spark.createDataFrame([(2.5 * 1609,), (2.7 * 1609,), (2.4 * 1609,)], "m double")
    assert [r[0] for r in df.select(whole_units("m", 1609.0)).collect()] == [3, 3, 2]


def test_whole_seconds_truncates_both_ends(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 0, 0, 900000), dt.datetime(2026, 3, 1, 0, 0, 1, 100000)),
                                (dt.datetime(2026, 3, 1, 23, 50), dt.datetime(2026, 3, 2, 0, 10))],
                               "s timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(whole_seconds_between("s", "e")).collect()] == [1, 1200]


def test_time_functions_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The wall-clock hour 02:xx does not exist in New York on this day.
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 1, 59, 59), dt.datetime(2026, 3, 8, 3, 0, 0))],
                                   "s timestamp_ntz, e timestamp_ntz")
        row = df.select(whole_seconds_between("s", "e"), hour_start("e"), week_start(F.to_date("e"))).first()
        assert row[0] == 3601
        assert row[1] == dt.datetime(2026, 3, 8, 3, 0, 0)
        assert row[2] == dt.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_json_fields_and_reasons(spark):
    rows = [
        ('{"event":"search","recipe_id":"12","x":1}', "search", "12", None),
        ('{"Event":"search"}', None, None, None),
        ('{"event":"view_recipe","recipe_id":null}', "view_recipe", None, None),
        ('{"event":5}', "5", None, None),
        ("null", None, None, "not_object"),
        ("[1, 2]", None, None, "not_object"),
        ("", None, None, "empty"),
        ("   ", None, None, "empty"),
        ('{"event":"sea', None, None, "invalid_json"),
        (' {"event":"login"} ', "login", None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "d string").withColumn("v", parse_details("d"))
    got = df.select(json_text("v", "event"), json_text("v", "recipe_id"), malformed_reason("d", "v")).collect()
    assert [tuple(r) for r in got] == [r[1:] for r in rows]


def test_search_term_and_full_name(spark):
    df = spark.createDataFrame([("  Crème   Brûlée\tBBQ ", "Ana", None), ("   ", "Ana", "Lee")],
                               "q string, f string, l string")
    got = df.select(search_term("q"), full_name("f", "l")).collect()
    assert [tuple(r) for r in got] == [("crème brûlée bbq", None), (None, "Ana Lee")]
