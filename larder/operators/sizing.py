"""Size checks that guard broadcasts, small driver-side lists and the memory of a task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000
# Rows that one task gets before each of them is joined to several others.
TASK_ROWS = 100_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count.

    Beyond the bound the DataFrame is returned unmarked, and the planner
    falls back to a shuffled join (adaptive execution may still broadcast
    it if its measured size turns out small).
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def deal_out(df: DataFrame, key: str, rows: int = TASK_ROWS) -> DataFrame:
    """Deal ``df`` out by ``key`` to tasks of about ``rows`` rows each.

    Tasks are otherwise cut by compressed bytes. A few of these may hold
    millions of short rows, which no longer fit a task once each row is
    multiplied. ``df`` is counted first, so it should be a written table.
    """
    return df.repartition(max(1, math.ceil(df.count() / rows)), key)
