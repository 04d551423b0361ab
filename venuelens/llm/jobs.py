"""Corpus jobs: each takes ``(spark, tables_dir)`` and covers a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuelens.llm import chunks, counts, decontamination, language, licenses, minhash, mixing, sharding, simhash, tokens
from venuelens.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def reshard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread documents over 24 shards of equal bytes, moving the fewest bytes."""
    return sharding.shard_report(_documents(spark, tables_dir))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, paraphrases included."""
    return decontamination.find_leaks(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts by chunk recipes, and the document that stays."""
    return chunks.exact_duplicates(_documents(spark, tables_dir))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, read back."""
    return tokens.encode_documents(_documents(spark, tables_dir))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document under a unigram vocabulary."""
    return counts.count_tokens(_documents(spark, tables_dir))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix with target weights per source takes from each document."""
    return mixing.mix_report(_documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, tables_dir))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return minhash.near_duplicates(_documents(spark, tables_dir), size=2)


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence sentences and licences found in documents."""
    return licenses.scan_licences(_documents(spark, tables_dir))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.predict_languages(_documents(spark, tables_dir))
