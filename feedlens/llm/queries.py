"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (decontamination, divergence, html_text, licenses, line_dedup, near_duplicates, packing, quality, repeats, sharding,
                          signatures, surrogates, whitening)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals and verdict of the quality rules for every document."""
    return quality.quality_scores(_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier one, exactly or but for one character."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with each document's place in its shard."""
    return (sharding.sharded(_table(spark, data_dir, "documents"), shards=8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it found."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bucket length, batch and place for padded training batches."""
    return packing.packed_batches(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return licenses.license_scan(_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by consistent pseudonyms.

    The key comes from ``spark.feedlens.pseudonym_secret``; without one, a fresh
    random key is drawn, so nobody can link two runs.
    """
    key = spark.conf.get("spark.feedlens.pseudonym_secret", None) or secrets.token_hex(32)
    return surrogates.pseudonymised(_table(spark, data_dir, "documents"), key)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, named by its smallest doc_id."""
    return near_duplicates.linked_documents(_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_articles(_table(spark, data_dir, "pages"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size and fingerprint after removing 400-byte strings that occur elsewhere."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents"))


def source_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each source apart."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight leading principal components, scaled to unit variance."""
    return whitening.whitened_embeddings(_table(spark, data_dir, "embeddings"))


def signature_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates by four-word shingles, and whether it is the one that stays."""
    return signatures.similar_documents(_table(spark, data_dir, "documents"))
