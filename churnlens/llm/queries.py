"""Corpus jobs over a folder of Parquet tables: each ``job(spark, source_dir)`` returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (
    alignment,
    curriculum,
    filter_audit,
    lattice_dedup,
    licenses,
    packing,
    quality,
    sharding,
    simhash,
    substring_dedup,
    syncmers,
    token_counts,
    url_filter,
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def best_fit_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack(table(spark, source_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings linked at cosine 0.95 and grouped."""
    return lattice_dedup.near_duplicates(table(spark, source_dir, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents grouped by SimHash over three-word shingles."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document the mix of sources takes, and when, in order of the first reading."""
    plan = curriculum.plan_mix(table(spark, source_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "positions").sort(F.get("positions", F.lit(0)), "doc_id")


def even_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return sharding.shard(table(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages that others hold too."""
    return substring_dedup.remove_repeats(table(spark, source_dir, "documents"))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences named or quoted in every document."""
    return licenses.scan(table(spark, source_dir, "documents"))


def quality_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the trusted ones, and whether the filter keeps it."""
    return quality.rated(table(spark, source_dir, "documents"), table(spark, source_dir, "labels")).select(
        "doc_id", "lang", "perplexity", "most", "keep")


def syncmer_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return syncmers.edit_report(table(spark, source_dir, "documents"))


def token_counts_by_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return token_counts.count_tokens(table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's URL judged by the rules, or by what they teach."""
    return url_filter.judge(table(spark, source_dir, "pages"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.interactions(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the tokens of two public vocabularies match in every document."""
    return alignment.report(table(spark, source_dir, "documents"))
