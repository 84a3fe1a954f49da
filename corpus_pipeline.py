"""Preparation of a training corpus in five stages, from raw documents to packed sequences."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import curriculum, packing, quality, simhash, substring_dedup
from churnlens.llm.queries import table
from churnlens.session import work_path


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that read like the trusted ones of their language."""
    return quality.rated(docs, table(spark, source_dir, "labels")).where("keep").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without the passages that other documents hold too."""
    return substring_dedup.remove_repeats(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix reads them, in the order of training."""
    return curriculum.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("source mix", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies the stages to ``documents``; each is written to the shared folder and read by the next."""
    docs, folder = table(spark, source_dir, "documents"), work_path(spark, "corpus", uuid.uuid4().hex)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
