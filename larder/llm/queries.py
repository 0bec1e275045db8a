"""Each operator applied to its whole table, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (decontamination, fingerprints, html_extraction, language, license_scan, mixing,
                        near_duplicates, quality, sharding, token_files)
from larder.sources.tables import table_path

SHARDS = 24


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _read(spark, base_dir, "pages")
    return html_extraction.extract_text(pages, html_extraction.ElementModel.fit(pages))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, with its likeness to an edited copy and to the next document."""
    return fingerprints.fingerprint_with_edits(_read(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document; shards have equal row counts and the mixture of all sources."""
    docs = _read(spark, base_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, SHARDS).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, count and checksum of every document's token ids, read back from the written files.

    The vocabulary lies in the folder that TOKENIZER_DIR names.
    """
    return token_files.encode_collection(
        _read(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document go into the mixture of sources."""
    return mixing.mixture_by_document(_read(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each document is a good one, from its text, source and language section."""
    docs = _read(spark, base_dir, "documents")
    model = quality.QualityModel.fit(docs, _read(spark, base_dir, "labels"))
    return quality.score_quality(docs, model).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, from its text, declared language and source."""
    docs = _read(spark, base_dir, "documents")
    return language.identify_language(
        language.document_records(docs), language.TrigramModel.fit(docs)).withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every web page, from its text, markup, address suffix and host."""
    model = language.TrigramModel.fit(_read(spark, base_dir, "documents"))
    return language.identify_language(
        language.page_records(_read(spark, base_dir, "pages")), model).withColumnRenamed("id", "page_id")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of equal or nearly equal texts of every document, named by its smallest doc_id."""
    return near_duplicates.near_duplicate_groups(_read(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, and which items it matches."""
    return decontamination.contaminated_documents(
        _read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License statements of every document."""
    return license_scan.scan_licenses(_read(spark, base_dir, "documents"))
