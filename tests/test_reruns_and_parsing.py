"""Reruns over changed input, text after a JSON document, and pairs across hours."""

from datetime import datetime

from larder.functions.clickstream import json_text, malformed_reason, parse_details
from larder.operators.sequences import consecutive_pairs
from larder.sources import write_table


def test_rerun_leaves_no_partition_of_lost_input(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, "mon"), (2, "tue")], "id int, day string")
    write_table(rows, path, ("day",))
    write_table(rows.where("day = 'tue'"), path, ("day",))
    assert [r["id"] for r in spark.read.parquet(path).collect()] == [2]


def test_text_after_an_object_is_malformed(spark):
    # Deliberately damaged details, made up for the test.
    texts = ['{"event":"search"}', '{"event":"search"} x', '{"event":"a"},{"event":"b"}', '{"event":"a"}}', '{"event":"a"}],["b"',
             '{"event":"a"},"end"]', '[1]', "null", "", '{"a":1,"a":2,"event":"z"}']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").withColumn("v", parse_details("t")).select(
        "i", json_text("v", "event").alias("event"), malformed_reason("t", "v").alias("reason")).orderBy("i").collect()
    assert [r["event"] for r in rows] == ["search"] + [None] * 8 + ["z"]
    assert [r["reason"] for r in rows] == [None, *["invalid_json"] * 5, "not_object", "not_object", "empty", None]


def test_pairs_cross_hours_without_exchange_reuse(spark):
    times = [datetime(2026, 3, 1, h, m) for h, m in ((1, 5), (1, 50), (4, 0), (4, 1), (9, 30))]
    rows = spark.createDataFrame([("s", t, i) for i, t in enumerate(times)], "s string, t timestamp_ntz, v int")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        pairs = consecutive_pairs(rows, "s", ["t", "v"], "v").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted((r["prev_value"], r["value"]) for r in pairs) == [(0, 1), (1, 2), (2, 3), (3, 4)]
