"""The best items of many sets against scoring every item, with ties and a large set."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from larder.operators.scoring import best_sums, candidate_sums, distinct_sets


@pytest.mark.parametrize("depth", [1, 4, 1000])
def test_best_sums_equal_scoring_every_item(spark, depth):
    rng = random.Random(depth)
    links = [(m, i, rng.choice([0.1, 0.2, 0.25, 0.5])) for m in range(60) for i in range(60) if m != i and rng.random() < 0.4]
    links += [(100, 101, 1.0)]
    sets = {0: list(range(55)), 1: [100], 2: [999], **{s: rng.sample(range(60), rng.randint(1, 5)) for s in range(3, 60)}}
    expected = {}
    for s, members in sets.items():
        sums = defaultdict(float)
        for m, i, score in links:
            if m in members and i not in members:
                sums[i] += score
        ranked = sorted((round(v, 9) for v in sums.values()), reverse=True)
        expected.update({(s, i): round(v, 9) for i, v in sums.items() if round(v, 9) >= ranked[:5][-1]})
    got = best_sums(spark.createDataFrame([(s, m) for s, ms in sets.items() for m in ms], "set_id long, member long"),
                    spark.createDataFrame(links, "member long, item long, score double"), 5, depth).collect()
    assert len(got) == len(expected)
    assert {(r["set_id"], r["item"]): round(r["score"], 9) for r in got} == expected


def test_groups_with_the_same_items_share_a_set(spark):
    rows = [("b", 1), ("b", 2), ("a", 2), ("a", 1), ("c", 1), ("d", 2), ("e", 1)]
    got = distinct_sets(spark.createDataFrame(rows, "g string, i long"), "g", "i").collect()
    assert {r["g"]: r["set_id"] for r in got} == {"a": "a", "b": "a", "c": "c", "e": "c", "d": "d"}


def test_only_items_that_can_be_among_the_best_are_summed(spark):
    # Each member has one strong link and many weak ones, all within its 40 best.
    links = [(m, m * 100 + i, 0.9 if i == 1 else 0.01) for m in range(1, 9) for i in range(1, 40)]
    links += [(m, m * 100 + i, 0.001) for m in range(1, 9) for i in range(40, 60)]
    sets = spark.createDataFrame([(s, m) for s in range(1, 8) for m in (s, s + 1)], "set_id long, member long")
    ranked = spark.createDataFrame([(*r, 1 if r[2] == 0.9 else 2 if r[2] == 0.01 else 40) for r in links],
                                   "member long, item long, score double, _place int")
    cuts = ranked.where("_place > 39").groupBy("member").agg(F.max("score").alias("_cut"))
    sums = candidate_sums(sets, ranked, cuts, 2, 39).collect()
    assert sorted((r["set_id"], r["item"]) for r in sums) == sorted((s, m * 100 + 1) for s in range(1, 8) for m in (s, s + 1))
