"""Readers for the raw tables, batch and streaming.

A table named ``t`` lives at ``<base_dir>/t.parquet`` (a file or a folder of
files). Column pruning and filter pushdown reach the Parquet scan because the
readers return plain scans and leave projection to the caller's plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a folder of Parquet files holding rows of table ``name``.

    Streaming file sources need a declared schema; the source records which
    files it has read in the query's checkpoint, so a restart neither skips
    nor rereads a file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the table at ``path``, partitions that ``df`` no longer has included.

    Rows of one partition go to as many tasks as their size asks for.
    """
    if partition_by:
        df = df.hint("rebalance", *(F.col(c) for c in partition_by))
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
