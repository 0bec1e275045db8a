"""Linked groups and as-of joins against plain Python, with hot keys, chains and ties."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from larder.operators.asof import join_as_of
from larder.operators.components import connected_components
from larder.operators.ranking import running_total
from larder.plans.signins import linked_accounts_report, ranked_candidates


def groups(links):
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {x: top(x) for x in list(parent)}


@pytest.mark.parametrize("links", [
    [], [(1, 1)], [(i, i + 1) for i in range(300)], [(500 - i, i) for i in range(250)] + [(i, i + 1) for i in range(0, 200, 3)],
    [(7, i) for i in range(100, 2000)], [(random.Random(i).randrange(400), random.Random(-i).randrange(400)) for i in range(1, 300)]])
def test_groups_equal_union_find(spark, links):
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: top for x, top in groups(links).items() if x != top}


def test_one_email_of_thousands_and_a_chain_of_sessions(spark):
    # Accounts made up for the test.
    people = [(i, None, None, " Shared@X.example" if i % 2 else "shared@x.example ") for i in range(1, 3001)]
    people += [(i, None, None, None) for i in range(5000, 5101)] + [(9000, None, None, "  ")]
    logins = [(i, f"s{i // 2}", 5000 + (i + 1) // 2, None, None) for i in range(200)] + [(900, "s0", 77777, None, None)]
    df = linked_accounts_report(
        spark.createDataFrame(people, "customer_id long, first_name string, last_name string, email string"),
        spark.createDataFrame(logins, "login_id long, session_id string, customer_id long, login_at timestamp_ntz, method string"))
    sizes = {(r["group_id"], r["group_size"]) for r in df.collect()}
    assert sizes == {(1, 3000), (5000, 101), (9000, 1)}


def test_as_of_join_equals_brute_force(spark):
    rng = random.Random(7)
    start = datetime(2026, 3, 1)

    def at():
        return start + timedelta(minutes=10 * rng.randrange(150))

    # One session holds half of the events; some have one login, none, or several at the same time.
    events = [(i, "hot" if i % 2 else f"s{rng.randrange(20)}", at()) for i in range(600)] + [(999, None, at())]
    logins = [(i, "hot" if i < 20 else f"s{rng.randrange(15)}", rng.choice([None, 1, 2, 3]), at()) for i in range(60)]
    logins += logins[:10]
    df = join_as_of(spark.createDataFrame(events, "event long, session string, t timestamp_ntz"),
                    spark.createDataFrame(logins, "login long, session string, customer long, l timestamp_ntz"),
                    "session", "t", "l", "login", "customer")
    want = set()
    for event, session, t in events:
        mine = [x for x in logins if x[1] == session and x[2] is not None and session]
        before = sorted((x for x in mine if x[3] <= t), key=lambda x: (x[3], -x[0]))
        after = sorted((x for x in mine if x[3] > t), key=lambda x: (x[3], x[0]))
        if mine:
            want.add((event, session, t, (before[-1] if before else after[0])[2]))
    got = [tuple(r) for r in df.select("event", "session", "t", "customer").collect()]
    assert len(got) == len(want) and set(got) == want


def test_running_total_over_many_partitions(spark):
    rows = [(None, 5)] + [(i, i % 7) for i in range(2000)]
    df = running_total(spark.createDataFrame(rows, "k int, n long").repartition(9), "k", "n", "total")
    total, want = 0, {}
    for k, n in rows:
        total += n
        want[k] = total
    assert {r["k"]: r["total"] for r in df.select("k", F.col("total")).collect()} == want


def test_candidate_lists_are_cut_and_spread_over_tasks(spark):
    lists = spark.range(400).select(F.col("id").alias("list_id"), F.array(F.lit("soup"), F.lit("vegan")).alias("held"),
                                    F.lit(3).alias("length"))
    tags = spark.createDataFrame([(f"r{i}", "soup", i) for i in range(9)] + [("r1", "vegan", 1), ("r9", "vegan", None)],
                                 "recipe_id string, tag string, n_views long")
    found = ranked_candidates(lists, tags, 20)
    first = found.where("list_id = 7").orderBy("place").collect()
    assert [(r.recipe_id, r.n_matches) for r in first] == [("r1", 2), ("r8", 1), ("r7", 1)]
    per_task = found.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert per_task[0] == 1200 and per_task[1] <= 3 * 50
