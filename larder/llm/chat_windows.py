r"""Chat formatting: conversations as training texts that fit a token budget.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break. A conversation over the budget becomes
several windows, cut between turns where the running sum of turn tokens fills
up. Every later window starts with the system turn and some turns of history
for context. The assistant's texts are the training targets; where history
repeats one it is left out of the loss, so each is learned once.

Texts may hold what a tokenizer would read as control strings. Each of those
gets a backslash behind its first character, also where some stand there
already, so taking one away again restores any text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUDGET = 2048
# Share of the budget that repeated history may take.
HISTORY = 0.25
SYSTEM, TARGET = "system", "assistant"

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

# Control strings of this and other common templates, behind their first character.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"

# Tokens of the markers and the role around every turn.
TURN_TOKENS = 5

# A conversation is handled in stretches of so many turn numbers, so a very long
# one spreads over many tasks. A stretch begins with this many turns of the one before.
STRETCH = 1000
LEAD = 8

# Where a turn of a stretch comes from, in the order in which they stand there.
_SYSTEM_TURN, _HISTORY, _OWN = 0, 1, 2


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"([<\[])(\\*)" + _CONTROL), F.lit(r"$1\\$2$3"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"([<\[])\\(\\*)" + _CONTROL), F.lit("$1$2$3"))


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text, taking four letters, three digits or one other character for each."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|[^\s\p{L}\p{N}]")).cast("long")


def _stretches(turns: DataFrame) -> DataFrame:
    """Every turn in its stretch, and once more wherever a later stretch needs it."""
    own = turns.withColumn("stretch", F.greatest(F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(0)), F.lit(0)))
    late = F.col("turn") >= STRETCH
    # Few conversations are that long; without any, the filter on the turn number reads next to nothing.
    last = own.where(late).groupBy("conv_id").agg(F.max("stretch").alias("_last"))
    continued = own.join(last, "conv_id").where("stretch < _last")
    history = continued.where(F.col("turn") >= (F.col("stretch") + 1) * STRETCH - LEAD).withColumn(
        "stretch", F.col("stretch") + 1).withColumn("part", F.lit(_HISTORY))
    fields = [c for c in own.columns if c != "conv_id"]
    system = continued.where(F.col("role") == SYSTEM).groupBy("conv_id", "_last").agg(
        F.min(F.struct("turn", *(c for c in fields if c != "turn"))).alias("_first")).select(
        "conv_id", "_first.*", "_last").withColumn(
        "stretch", F.explode(F.sequence(F.col("stretch") + 1, F.col("_last")))).withColumn("part", F.lit(_SYSTEM_TURN))
    return reduce(DataFrame.unionByName, (
        d.select(*own.columns, "part") for d in (own.withColumn("part", F.lit(_OWN)), history, system)))


def _window_starts(turns: Column, carried: Column, room: Column, budget: int) -> Column:
    """Places, from 1, of the turns that begin a window.

    A turn begins one if the running sum of tokens up to its end, less the sum
    where the present window began, would go over the room there is.
    """
    start = F.struct((carried + 1).alias("place"), F.lit(0).cast("long").alias("sum"), F.lit(0).cast("long").alias("base"),
                     F.array((carried + 1)).alias("starts"))

    def add(state: Column, turn: Column) -> Column:
        end = state["sum"] + turn["tokens"]
        limit = F.when((state["base"] == 0) & (carried == 0), F.lit(budget)).otherwise(room)
        full = (end - state["base"] > limit) & (state["sum"] > state["base"])
        return F.struct((state["place"] + 1).alias("place"), end.alias("sum"),
                        F.when(full, state["sum"]).otherwise(state["base"]).alias("base"),
                        F.when(full, F.concat(state["starts"], F.array(state["place"]))).otherwise(
                            state["starts"]).alias("starts"))

    return F.aggregate(F.slice(turns, carried + 1, F.size(turns)), start, add, lambda state: state["starts"])


def _history_turns(turns: Column, start: Column, after: Column, tokens: int) -> Column:
    """How many turns right before ``start`` and behind place ``after`` fit into ``tokens``."""
    first = F.greatest(after + 1, start - LEAD)
    before = F.reverse(F.slice(turns, first, F.greatest(start - first, F.lit(0))))
    begin = F.struct(F.lit(0).alias("taken"), F.lit(0).cast("long").alias("sum"))
    return F.aggregate(before, begin, lambda state, turn: F.struct(
        F.when(state["sum"] + turn["tokens"] <= tokens, state["taken"] + 1).otherwise(state["taken"]).alias("taken"),
        (state["sum"] + turn["tokens"]).alias("sum")), lambda state: state["taken"])


def _loss_spans(turns: Column, repeated: Column) -> Column:
    """Start, from 0, and length in code points of every target that is not repeated."""
    begin = F.struct(F.lit(0).alias("place"), F.lit(0).alias("chars"),
                     F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state["chars"] + len(OPEN) + F.length(turn["name"]) + 1
        learned = (turn["role"] == TARGET) & (state["place"] >= repeated)
        return F.struct((state["place"] + 1).alias("place"), (start + F.length(turn["text"]) + len(CLOSE)).alias("chars"),
                        F.when(learned, F.concat(state["spans"], F.array(F.struct(
                            start.alias("start"), F.length(turn["text"]).alias("length"))))).otherwise(
                            state["spans"]).alias("spans"))

    return F.aggregate(turns, begin, add, lambda state: state["spans"])


def format_conversations(df: DataFrame, budget: int = BUDGET, history: float = HISTORY, conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         gathered: bool = False) -> DataFrame:
    """Windows of every conversation: ``conv_id``, ``stretch`` and ``window`` (which order them),
    ``text``, ``loss_spans`` (start and length in code points) and ``n_repeated``, the turns at
    the beginning of the text that earlier windows hold.

    Turns are ordered by number, null first, and ties by role and text. A null role or text counts as
    empty; repeated rows are turns of their own. A window stays within ``budget`` estimated tokens unless a
    single turn does not: turns are never cut. A system turn longer than a quarter of the budget
    is not repeated. An empty table gives an empty result.

    ``gathered`` leaves all windows of a conversation in one partition, so that
    grouping them by ``conv_id`` moves no text again. Leave it off where one
    conversation may be too long for a task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turns = df.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
        F.url_encode(role).alias("name"), escape(text).alias("text"), (estimated_tokens(text) + TURN_TOKENS).alias("tokens"))
    keys = ["conv_id"] if gathered else ["conv_id", "stretch"]
    grouped = _stretches(turns).repartition(*keys).groupBy("conv_id", "stretch").agg(F.array_sort(
        F.collect_list(F.struct("part", F.col("turn").isNotNull().alias("numbered"),
                                F.coalesce("turn", F.lit(0)).alias("turn"), "role", "text", "name", "tokens"))).alias("turns"))

    all_turns, carried, at = F.col("turns"), F.col("carried"), F.col("system_at")
    planned = grouped.select(
        "*", F.size(F.filter("turns", lambda t: t["part"] < _OWN)).alias("carried"),
        F.array_position(F.transform("turns", lambda t: (t["role"] == SYSTEM) & (t["tokens"] <= budget // 4)), True)
        .cast("int").alias("system_at"))
    room = F.lit(int(budget * (1 - history))) - F.when(at > 0, F.get(all_turns, at - 1)["tokens"]).otherwise(0)
    starts = planned.withColumn("starts", _window_starts(all_turns, carried, room, budget)).select(
        "*", F.posexplode(F.transform("starts", lambda s, i: F.struct(
            s.alias("start"), F.coalesce(F.get("starts", i + 1), F.size("turns") + 1).alias("end")))).alias("window", "span"))
    start, end = F.col("span.start"), F.col("span.end")
    kept = (at > 0) & (at < start)
    taken = _history_turns(all_turns, start, F.when(kept, at).otherwise(0), int(budget * history))
    cut = starts.withColumn("taken", taken).select(
        "conv_id", "stretch", "window", (F.col("taken") + kept.cast("int")).alias("n_repeated"),
        F.concat(F.when(kept, F.slice("turns", at, 1)).otherwise(F.slice("turns", 1, 0)),
                 F.slice("turns", start - F.col("taken"), end - start + F.col("taken"))).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(OPEN), t["name"], F.lit("\n"), t["text"], F.lit(CLOSE)))
    return cut.select("conv_id", "stretch", "window", F.array_join(written, "").alias("text"),
                      _loss_spans(F.col("turns"), F.col("n_repeated")).alias("loss_spans"), "n_repeated")


def read_turns(text: Column) -> Column:
    """Role and text of every turn in a formatted window."""
    parts = F.split(text, F.lit(r"<\|im_start\|>"))
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.regexp_replace(F.regexp_replace(p, F.lit(r"\A[^\n]*\n"), F.lit("")), F.lit(r"<\|im_end\|>\n\z"), F.lit("")))
        .alias("text")))


def read_targets(text: Column, loss_spans: Column) -> Column:
    """The texts that a window is trained on."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(text, s["start"] + 1, s["length"])))
