"""From raw documents to training shards.

Each stage reads the table that the one before it wrote and keeps what it
accepts: documents in a known language, one of each group of near duplicates,
none with a benchmark passage, mixed to the target weights of their sources,
and dealt out to shards that all hold the same mixture.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.llm import decontamination, language, mixing, near_duplicates, sharding
from larder.llm.queries import SHARDS
from larder.session import materialize
from larder.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language."""
    return language.drop_unknown_language(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal or nearly equal texts."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them, in the order that its shards draw them."""
    return mixing.mix_sources(docs).repartitionByRange("shard", "place").sortWithinPartitions(
        "shard", "place").select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and slot."""
    return sharding.assign_shards(docs, SHARDS).select("row.*", "shard", "slot")


STAGES: list[tuple[str, Stage]] = [
    ("language ID", known_language),
    ("MinHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources to target weights", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing each stage's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "stage")
    return docs
