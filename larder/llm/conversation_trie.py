"""The tree of shared conversation beginnings, with totals of every subtree.

Conversations that begin with the same turns share those turns' nodes, which
shows how much of a training set repeats and what reusing a computed prefix
saves. Totals rise from the leaves by time-forward processing: nodes are read
level by level from the deepest up, and each sends its totals to its parent
through a priority queue ordered like the nodes, so a parent finds everything
its children sent at the head of the queue when its turn comes.

The tree is cut into shards below the nodes that many conversations share.
Each shard holds whole subtrees of a bounded number of conversations. Their
roots' totals are summed per parent and go through the few nodes above the cut
in a last pass.
"""

from __future__ import annotations

import heapq
import math
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import materialize

# Messages that a queue keeps in memory before it writes them to a temporary file.
QUEUE_ITEMS = 500_000
_WRITTEN_AT_ONCE = 10_000

# Nodes shared by more conversations than this, or than the square root of all
# turns if that is more, lie above the cut; so there are at most as many of them.
LEAST_SHARED = 256


class SpillingQueue:
    """A priority queue of tuples that holds a bounded number of them in memory."""

    def __init__(self, limit: int = QUEUE_ITEMS):
        self._limit = limit
        self._near: list[tuple] = []
        self._runs: list[tuple] = []

    def push(self, item: tuple) -> None:
        heapq.heappush(self._near, item)
        if len(self._near) > self._limit:
            self._near.sort()
            file = tempfile.TemporaryFile()
            for i in range(0, len(self._near), _WRITTEN_AT_ONCE):
                pickle.dump(self._near[i:i + _WRITTEN_AT_ONCE], file)
            file.seek(0)
            self._near = []
            self._advance(len(self._runs), self._read(file))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def _advance(self, number: int, run: Iterator[tuple]) -> None:
        head = next(run, None)
        if head is not None:
            heapq.heappush(self._runs, (head, number, id(run), run))

    def pop_all(self, key: tuple) -> Iterator[tuple]:
        """Remove and return every item that starts with ``key``, the lowest in the queue."""
        while self._near and self._near[0][:len(key)] == key:
            yield heapq.heappop(self._near)
        while self._runs and self._runs[0][0][:len(key)] == key:
            head, number, _, run = heapq.heappop(self._runs)
            self._advance(number, run)
            yield head


def fingerprint_turns(df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """``conv_id``, ``turn``, ``size`` (UTF-8 bytes of the text) and a 128-bit fingerprint
    (``x``, ``y``) of role and text for every row. A null role or text counts as empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    return df.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.octet_length(text).cast("long").alias("size"),
        F.xxhash64(F.lit("x"), role, text).alias("x"), F.xxhash64(F.lit("y"), role, text).alias("y"))


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's nodes from the root down: ``a``, ``b`` name a node, ``up_a``, ``up_b`` its parent.

    A node's name combines its turns' fingerprints, each mixed with its depth,
    so it depends on their order and is found without carrying any text along.
    """
    roots = conversations.select("conv_id", F.lit(0).alias("begun"), F.lit(None).cast("long").alias("turn"),
                                 *(F.lit(0).cast("long").alias(c) for c in ("size", "x", "y")))
    rows = roots.unionByName(turns.select("conv_id", F.lit(1).alias("begun"), F.col("turn").cast("long"), "size", "x", "y"))
    order = Window.partitionBy("conv_id").orderBy("begun", F.col("turn").asc_nulls_first(), "x", "y")
    deep = rows.withColumn("depth", F.row_number().over(order) - 1)
    own = {side: F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.xxhash64(F.lit(side), "x", "y", "depth"))
           for side in ("a", "b")}
    named = deep.select("*", *(c.alias(f"own_{side}") for side, c in own.items()))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return named.select(
        "conv_id", "depth", "size", F.lead("depth").over(order).isNull().alias("ends"),
        *(F.bit_xor(f"own_{side}").over(so_far).alias(side) for side in ("a", "b")), "own_a", "own_b").select(
        "conv_id", "depth", "size", "ends", "a", "b",
        F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"))


def _send_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``n_children``, ``n_leaves`` and ``saved`` to nodes that come deepest first.

    ``from_below`` holds the sums that children outside this shard have sent.
    Roots of a shard (``cut``) send nothing here.
    """
    queue = SpillingQueue()
    for batch in batches:
        columns = {name: batch[name].to_pylist() for name in batch.schema.names}
        totals = []
        for depth, a, b, up_a, up_b, n, size, cut, below in zip(
                *(columns[c] for c in ("depth", "a", "b", "up_a", "up_b", "n_convs", "size", "cut", "from_below"))):
            children, leaves, saved = (below["n_children"], below["n_leaves"], below["saved"]) if below else (0, 0, 0)
            for message in queue.pop_all((-depth, a, b)):
                children, leaves, saved = children + 1, leaves + message[3], saved + message[4]
            leaves, saved = leaves or 1, saved + (n - 1) * size
            totals.append((children, leaves, saved))
            if not cut:
                queue.push((1 - depth, up_a, up_b, leaves, saved))
        rest = [batch[c] for c in batch.schema.names if c != "from_below"]
        yield pa.RecordBatch.from_arrays(
            rest + [pa.array([t[i] for t in totals], pa.int64()) for i in range(3)],
            [c for c in batch.schema.names if c != "from_below"] + ["n_children", "n_leaves", "saved"])


_NODE = "a long, b long, up_a long, up_b long, depth int, size long, conv_id long, n_convs long, cut boolean"
_BELOW = "struct<n_children: long, n_leaves: long, saved: long>"


def _totals(nodes: DataFrame) -> DataFrame:
    return nodes.sortWithinPartitions(F.desc("depth"), "a", "b").mapInArrow(
        _send_up, f"{_NODE}, n_children long, n_leaves long, saved long")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of all conversation beginnings, and the node that each conversation ends in.

    ``turns`` comes from ``fingerprint_turns``; a conversation's turns are
    ordered by ``turn``, null first, and ties by their fingerprints.
    ``conversations`` lists in ``conv_id`` every conversation once, those without turns
    included; left out, it is taken from ``turns``.

    Nodes have their name (``a``, ``b``), ``depth`` (0 for the root),
    ``conv_id`` and ``parent_conv_id`` (the smallest conversation through the node and
    its parent), ``n_convs`` (conversations through it), ``n_children``,
    ``n_leaves`` in its subtree and ``saved``: over its subtree, the size of each node's last
    turn times the conversations that repeat it. The second table has ``a``, ``b`` and ``conv_id``.
    No conversations give no nodes.
    """
    if conversations is None:
        conversations = turns.select("conv_id").distinct()
    paths = materialize(_paths(turns, conversations), "paths")
    shared = max(LEAST_SHARED, math.isqrt(paths.count()))
    above = materialize(paths.groupBy("a", "b").agg(F.count("*").alias("_n")).where(F.col("_n") > shared), "shared")
    # At most as many nodes as the bound itself at each depth: the broadcast cannot outgrow the square root.
    marked = paths.join(F.broadcast(above.withColumn("_above", F.lit(True))), ["a", "b"], "left").withColumn(
        "_above", F.coalesce("_above", F.lit(False)))
    down = Window.partitionBy("conv_id").orderBy("depth")
    first = F.first(F.when(~F.col("_above"), F.col("a")), ignorenulls=True).over(
        down.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = marked.withColumn("shard", first)
    nodes = materialize(placed.groupBy("a", "b").agg(
        *(F.max(c).alias(c) for c in ("up_a", "up_b", "depth", "size")), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.max("shard").alias("shard")), "nodes")

    nothing = F.lit(None).cast(_BELOW).alias("from_below")
    columns = ["a", "b", "up_a", "up_b", "depth", "size", "conv_id", "n_convs"]
    below = materialize(_totals(nodes.where("shard is not null").repartition("shard").select(
        *columns, (F.col("shard") == F.col("a")).alias("cut"), nothing)), "subtrees")
    sent = below.where("cut").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.struct(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")).alias("from_below"))
    top = _totals(nodes.where("shard is null").join(sent, ["a", "b"], "left").select(
        *columns, (F.col("depth") == 0).alias("cut"), "from_below").repartition(1))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("_parent"))
    whole = below.unionByName(top).join(parents, ["up_a", "up_b"], "left")
    return whole.select(
        "a", "b", "depth", "conv_id", F.when(F.col("depth") > 0, F.col("_parent")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved"), paths.where("ends").select("a", "b", "conv_id")
