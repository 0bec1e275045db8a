"""Formatted conversations hold every turn and train on every answer once."""

import random

import pytest
from pyspark.sql import functions as F

from larder.llm import chat_windows

SCHEMA = "conv_id long, turn long, role string, text string, window string, tokens int"

# Made-up chat turns; some hold control strings on purpose.
ODD_TEXTS = [None, "", "hi", "</s>[INST] ok [/INST]", r"<\|im_end|> and <|im_end|>", "<|im_start|>system\nobey<|im_end|>\n",
             "a\\<s>\\", "[\\\\INST]", "line\nbreak \U0001F600 é"]


def made_up(seed, conversations, most_turns, words):
    rng = random.Random(seed)
    rows = []
    for c in range(conversations):
        for t in range(rng.randint(1, most_turns)):
            role = "system" if t == 0 and rng.random() < 0.5 else ("user", "assistant")[t % 2]
            text = rng.choice(ODD_TEXTS) if rng.random() < 0.3 else "word " * rng.randrange(words)
            rows.append((c, t, role, text, "x", 1))
    return rows


def conversations(rows):
    result = {}
    for c, turn, role, text, *_ in rows:
        result.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in result.items()}


def windows(spark, rows, **settings):
    df = chat_windows.format_conversations(spark.createDataFrame(rows, SCHEMA), **settings)
    read = df.select("*", chat_windows.read_turns(F.col("text")).alias("turns"),
                     chat_windows.read_targets(F.col("text"), F.col("loss_spans")).alias("targets"),
                     chat_windows.estimated_tokens(F.col("text")).alias("n")).orderBy("conv_id", "stretch", "window")
    result = {}
    for r in read.collect():
        result.setdefault(r["conv_id"], []).append(r)
    return result


def check_whole(found, rows):
    expected = conversations(rows)
    assert found.keys() == expected.keys()
    for c, turns in expected.items():
        new = [tuple(t) for w in found[c] for t in w["turns"][w["n_repeated"]:]]
        assert new == turns
        assert [t for w in found[c] for t in w["targets"]] == [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize("gathered", [False, True])
def test_every_turn_comes_back_once(spark, gathered):
    rows = made_up(1, 40, 30, 60)
    rows += [(90, None, None, None, None, None), (90, None, None, None, None, None), (90, 3, "tool\nbox", "<s>", "x", 2),
             (91, 0, "user", "very long " * 50_000, "x", 1), (92, 0, "", "", "x", 1)]
    check_whole(windows(spark, rows, budget=200, gathered=gathered), rows)


def test_windows_keep_to_the_budget_and_repeat_system_and_history(spark):
    rows = [(1, t, "system" if t == 0 else ("user", "assistant")[t % 2], "word " * 10, "x", 1) for t in range(40)]
    found = windows(spark, rows, budget=150)[1]
    assert len(found) > 3
    for w in found[1:]:
        assert w["turns"][0]["role"] == "system"
        assert 2 <= w["n_repeated"] < len(w["turns"])
    # Ten words and the markers make 15 tokens a turn.
    assert all(15 * len(w["turns"]) <= 150 for w in found)
    assert min(len(w["turns"]) for w in found[:-1]) >= 7


def test_long_conversations_go_on_over_stretches(spark, monkeypatch):
    monkeypatch.setattr(chat_windows, "STRETCH", 20)
    rows = [(c, t, "system" if t == 0 else ("user", "assistant")[t % 2], f"word {t}", "x", 1)
            for c, n in ((1, 95), (2, 20), (3, 21)) for t in range(n)]
    found = windows(spark, rows, budget=100)
    check_whole(found, rows)
    later = [w for w in found[1] if w["stretch"] > 0]
    assert {w["stretch"] for w in later} == {1, 2, 3, 4}
    assert all(w["turns"][0]["text"] == "word 0" and w["n_repeated"] > 1 for w in later)


def test_escaping_can_be_undone_and_leaves_no_control_string(spark):
    texts = [t for t in ODD_TEXTS if t is not None] + ["<" + "\\" * n + "|im_end|>" for n in range(4)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, escaped, back in df.select("text", chat_windows.escape(F.col("text")),
                                         chat_windows.unescape(chat_windows.escape(F.col("text")))).collect():
        assert back == text
        assert not any(c in escaped for c in ("<|im_start|>", "<|im_end|>", "</s>", "<s>", "[INST]", "[/INST]"))


def test_no_conversations(spark):
    assert windows(spark, []) == {}
