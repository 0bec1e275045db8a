"""Trie nodes and their totals equal those of a plain dictionary of prefixes."""

import random

import pytest

from larder.llm import conversation_trie
from larder.llm.conversation_trie import SpillingQueue, build_trie, fingerprint_turns

SCHEMA = "conv_id long, turn long, role string, text string, depth int, a string"


def expected(rows, conversations):
    turns = {c: [] for c in conversations}
    for c, turn, role, text, *_ in rows:
        turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for c, said in turns.items():
        said = [t[2:] for t in sorted(said)]
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
    result = []
    for node, convs in members.items():
        below = [p for p in members if p[:len(node)] == node]
        children = [p for p in below if len(p) == len(node) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        parent = min(members[node[:-1]]) if node else None
        result.append((len(node), min(convs), parent, len(convs), len(children), len(leaves), saved))
    return sorted(result, key=str)


def found(spark, rows, conversations=None):
    df = spark.createDataFrame(rows, SCHEMA)
    listed = spark.createDataFrame([(c,) for c in conversations], "conv_id long") if conversations is not None else None
    nodes, ends = build_trie(fingerprint_turns(df), listed)
    return sorted((tuple(r) for r in nodes.drop("a", "b").collect()), key=str), ends


def made_up(conversations, seed=2):
    """Chat turns made up from few texts, so that many conversations begin alike."""
    rng = random.Random(seed)
    return [(c, t, "user" if t % 2 == 0 else "assistant", rng.choice(["", "yes", "nö"]), 1, "x")
            for c in range(conversations) for t in range(rng.randint(1, 6))]


@pytest.mark.parametrize("least_shared", [1, 10, 10_000])
def test_totals_equal_brute_force(spark, monkeypatch, least_shared):
    """With few and with many nodes above the cut, or none."""
    monkeypatch.setattr(conversation_trie, "LEAST_SHARED", least_shared)
    rows = made_up(150)
    rows += [(200, None, None, None, None, None), (200, 1, "user", "yes", 1, "x"), (201, 0, "user", "yes", 1, "x")]
    rows += [(300, t, "user", f"turn {t}", 1, "x") for t in range(60)]
    listed = sorted({r[0] for r in rows} | {999})
    nodes, ends = found(spark, rows, listed)
    assert nodes == expected(rows, listed)
    assert sorted(r["conv_id"] for r in ends.collect()) == listed


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "again", 1, "x")] * 3
    nodes, _ = found(spark, rows)
    assert [n[0] for n in nodes] == [0, 1, 2, 3]


def test_no_conversations(spark):
    assert found(spark, [])[0] == []


def test_queue_keeps_order_when_it_spills():
    rng = random.Random(4)
    items = [(rng.randrange(50), i) for i in range(5_000)]
    queue = SpillingQueue(limit=300)
    for item in items:
        queue.push(item)
    for key in range(50):
        assert sorted(queue.pop_all((key,))) == sorted(i for i in items if i[0] == key)
