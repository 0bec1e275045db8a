"""Clickstream operators on small made-up clickstreams, and the pair operators
against brute force, with one session holding most rows."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from pyspark.sql import functions as F

from larder.operators.clickstream import daily_favorite, distinct_events, session_stats
from larder.operators.sequences import consecutive_pairs, set_pairs_with_support
from larder.plans.clickstream import daily_searches_before_view_frame, daily_session_report_frame

SCHEMA = "event_id long, session_id string, event_timestamp timestamp_ntz, event_details string, received_at timestamp_ntz"


def ts(h, m=0, s=0, us=0, day=1):
    return dt.datetime(2026, 3, day, h, m, s, us)


def activity(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_copies_collapse_but_retimed_ids_do_not(spark):
    # Made-up clickstream rows.
    rows = [
        (1, "a", ts(10), '{"event":"search","query":"x"}', ts(10, 0, 1)),
        (1, "a", ts(10), '{"retry":1,"event":"search","query":"x"}', ts(10, 5)),
        (1, "a", ts(10), '{"event":"search","query":"x"}', ts(10, 0, 1)),
        (2, "a", ts(11), '{"event":"view_recipe","recipe_id":"7"}', ts(11)),
        (2, "a", ts(11, 1), '{"event":"view_recipe","recipe_id":"7"}', ts(11, 1)),
    ]
    assert distinct_events(activity(spark, rows)).count() == 3


def test_session_stats_ratio_and_midnight(spark):
    # Made-up clickstream: 5 searches and 2 views, crossing midnight.
    rows = [(i, "s1", ts(23, 50 + i, day=1), '{"event":"search"}', ts(23, 59)) for i in range(5)]
    rows += [(10, "s1", ts(0, 10, day=2), '{"event":"view_recipe","recipe_id":"1"}', ts(0, 10, day=2)),
             (11, "s1", ts(0, 5, day=2), '{"event":"view_recipe","recipe_id":"1"}', ts(0, 5, day=2)),
             (20, "s2", ts(9), '{"event":"search"}', ts(9)),
             (21, None, ts(9), "not json", ts(9))]
    st = {r.session_id: r for r in session_stats(distinct_events(activity(spark, rows))).collect()}
    assert st["s1"].length_sec == 1200 and st["s1"].searches_per_view == 3
    assert st["s1"].start_ts.date() == dt.date(2026, 3, 1)
    assert st["s2"].searches_per_view is None
    assert st[None].n_events == 1


def test_searches_before_the_first_view_are_counted_without_a_join(spark, capsys):
    # Made-up clickstream: "a" searches in three hours before its first view, "b" only at and after it, "c" never views.
    times = {"a": ([ts(8), ts(8, 30), ts(9), ts(10, 5), ts(10, 10), ts(10, 20), ts(11)], [ts(10, 10), ts(12)]),
             "b": ([ts(9), ts(9, 1)], [ts(9)]), "c": ([ts(9)], [])}
    rows = [(i, session, t, '{"event":"%s"}' % kind, t) for session, both in times.items()
            for kind, group in zip(("search", "view_recipe"), both) for i, t in enumerate(group, 100 * len(kind))]
    out = daily_searches_before_view_frame(activity(spark, rows))
    assert [tuple(r) for r in out.collect()] == [(dt.date(2026, 3, 1), 2, 2.0, 4)]
    # A joined list of sessions may be sent whole to every task, however many sessions there are.
    out.explain()
    assert "Join" not in capsys.readouterr().out


def test_daily_report_skips_day_without_known_favorite(spark):
    rows = [(1, "a", ts(9, day=1), '{"event":"view_recipe","recipe_id":"r1"}', ts(9, day=1)),
            (2, "b", ts(9, day=2), '{"event":"view_recipe","recipe_id":"zz"}', ts(9, day=2)),
            (3, "c", ts(9, day=3), '{"event":"search"}', ts(9, day=3))]
    recipe = spark.createDataFrame([("r1", "Soup")], "recipe_id string, recipe_name string")
    out = daily_session_report_frame(activity(spark, rows), recipe).collect()
    assert [(r.event_day, r.favorite_recipe) for r in out] == [(dt.date(2026, 3, 1), "Soup")]


def test_favorite_ties_go_to_smaller_id(spark):
    rows = [(1, "a", ts(9), '{"event":"view_recipe","recipe_id":"b"}', ts(9)),
            (2, "a", ts(9), '{"event":"save_recipe","recipe_id":"a"}', ts(9))]
    fav = daily_favorite(distinct_events(activity(spark, rows))).collect()
    assert [(r.recipe_id, r.total_views) for r in fav] == [("a", 1)]


def _pairs_brute(seqs):
    out = Counter()
    for g, items in seqs.items():
        for a, b in zip(items, items[1:]):
            out[(g, a, b)] += 1
    return out


def test_consecutive_pairs_match_brute_force_under_skew(spark):
    rnd = random.Random(5)
    rows, seqs = [], {}
    groups = ["hot"] * 3000 + [f"g{i}" for i in range(200) for _ in range(rnd.randint(1, 8))]
    for n, g in enumerate(groups):
        rows.append((g, n, rnd.randint(0, 50), f"v{rnd.randint(0, 9)}"))
    for g, n, t, v in sorted(rows, key=lambda r: (r[0], r[2], r[1], r[3])):
        seqs.setdefault(g, []).append(v)
    df = spark.createDataFrame(rows, "g string, n long, t long, v string").repartition(7)
    got = Counter((r.g, r.prev_value, r.value) for r in consecutive_pairs(df, "g", ["t", "n", "v"], "v").collect())
    assert got == _pairs_brute(seqs)


def test_set_pairs_match_brute_force_with_heavy_groups(spark):
    rnd = random.Random(9)
    members = set()
    for g in range(300):
        for _ in range(rnd.randint(1, 6)):
            members.add((f"s{g}", f"r{rnd.randint(0, 15)}"))
    for h in range(3):  # a few very large groups
        for i in range(40):
            members.add((f"big{h}", f"r{i}"))
    by_group = {}
    for g, i in members:
        by_group.setdefault(g, set()).add(i)
    want = Counter()
    for items in by_group.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] += 1
    want = {k: v for k, v in want.items() if v >= 5}
    df = spark.createDataFrame(sorted(members) + [("s0", None)], "g string, i string")
    got = {(r.item_a, r.item_b): r.n_sessions for r in set_pairs_with_support(df, "g", "i", 5).collect()}
    assert got == want


@pytest.mark.parametrize("block_items", [1, 3, 512])
def test_set_pairs_split_long_groups_into_blocks(spark, block_items):
    rnd = random.Random(21)
    rows = []
    for g in range(80):
        for _ in range(rnd.randint(1, 12)):
            rows.append((f"s{g}", f"r{rnd.randint(0, 30)}"))
    for h in range(7):  # more long groups than the ones kept out of pairing
        rows.extend((f"long{h}", f"r{rnd.randint(0, 30)}") for _ in range(25))
    rows += rows[:20] + [("s1", None), (None, "r1"), ("s2", "")]  # repeats, NULLs and an empty item
    want = Counter()
    by_group = {}
    for g, i in rows:
        if g is not None and i is not None:
            by_group.setdefault(g, set()).add(i)
    for items in by_group.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] += 1
    want = {k: v for k, v in want.items() if v >= 5}
    df = spark.createDataFrame(rows, "g string, i string").repartition(5)
    got = {(r.item_a, r.item_b): r.n_sessions
           for r in set_pairs_with_support(df, "g", "i", 5, block_items=block_items).collect()}
    assert got == want


def test_results_do_not_depend_on_input_partitioning(spark):
    rnd = random.Random(3)
    rows = [(i, f"s{rnd.randint(0, 30)}", ts(rnd.randint(0, 23), rnd.randint(0, 59), day=rnd.randint(1, 3)),
             rnd.choice(['{"event":"search"}', '{"event":"view_recipe","recipe_id":"r%d"}' % rnd.randint(0, 5)]),
             ts(1)) for i in range(500)]
    a = session_stats(distinct_events(activity(spark, rows).repartition(1)))
    b = session_stats(distinct_events(activity(spark, rows).repartition(13, F.col("event_id"))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
