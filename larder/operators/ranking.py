"""Ranking, top-N per group and pivoting ranks into columns.

Per-group limits are written as ``row_number() <= n`` so the planner can add
its partial per-group limit before the shuffle, which also bounds the rows a
hot group sends to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import ColumnOrName
from larder.session import materialize


def _cols(cs: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def with_row_number(df: DataFrame, keys: Sequence[ColumnOrName],
                    order: Sequence[Column], name: str = "rn") -> DataFrame:
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_n_per_group(df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[Column],
                    n: int, rank_col: str = "rn") -> DataFrame:
    """Keep at most ``n`` rows per group, numbered 1..n in ``rank_col``."""
    return with_row_number(df, keys, order, rank_col).where(F.col(rank_col) <= n)


def first_per_group(df: DataFrame, keys: Sequence[ColumnOrName],
                    order: Sequence[Column]) -> DataFrame:
    """Keep one whole row per group: the first by ``order``."""
    return top_n_per_group(df, keys, order, 1, "_rn").drop("_rn")


def running_total(df: DataFrame, by: str, amount: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``amount`` over all rows up to each in the order of ``by``, NULL first.

    Sorted rows are summed within their partition, and the sums of the
    partitions before it are added, so the rows never meet in one task. ``by`` has no value twice.
    """
    ordered = materialize(df.orderBy(F.col(by).asc_nulls_first()).withColumn("_part", F.spark_partition_id()), "ordered")
    sums = ordered.groupBy("_part").agg(F.sum(amount).alias("_sum"))
    before = sums.select("_part", (F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")).alias("_before"))
    inside = F.sum(amount).over(Window.partitionBy("_part").orderBy(F.col(by).asc_nulls_first()))
    return ordered.withColumn(name, inside).join(before, "_part").withColumn(
        name, F.col(name) + F.col("_before")).drop("_part", "_before")


def pivot_ranks(df: DataFrame, keys: Sequence[str], rank_col: str,
                values: dict[str, str], n: int) -> DataFrame:
    """Turn ranks 1..n into numbered columns in one aggregate.

    ``values`` maps an output name pattern holding ``{i}`` to the input
    column, e.g. ``{"part_{i}_key": "l_partkey"}``; a missing rank is NULL.
    """
    aggs = []
    for i in range(1, n + 1):
        for pattern, source in values.items():
            aggs.append(F.max(F.when(F.col(rank_col) == i, F.col(source))).alias(pattern.format(i=i)))
    return df.groupBy(*keys).agg(*aggs)


def ordered_join(value: ColumnOrName, order: ColumnOrName, sep: str = ", ") -> Column:
    """Aggregate: values joined as text in ``order``, repeats kept."""
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    items = F.array_sort(F.collect_list(F.struct(o.alias("o"), v.cast("string").alias("v"))))
    return F.array_join(F.transform(items, lambda s: s["v"]), sep)
