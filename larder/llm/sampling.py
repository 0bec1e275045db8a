"""Bounded samples of rows on which small models are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import materialize


def about(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Around ``rows`` rows of ``df``, chosen by a hash of ``key``, or all if it has fewer.

    The same table gives the same rows, however it is partitioned.
    """
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def about_each(df: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """Around ``rows`` rows of every ``group``, chosen by a hash of ``key``, or all of a smaller one.

    No group is left out, however rare it is; rows without a group are.
    """
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30))
    groups = materialize(df.groupBy(group).agg(F.count("*").alias("_rows"), F.min(place).alias("_first")), "groups")
    bounds = groups.select(group, F.greatest(
        "_first", (F.lit(float(rows << 30)) / F.col("_rows")).cast("long")).alias("_last"))
    return df.join(F.broadcast(bounds), group).where(place <= F.col("_last")).drop("_last")
