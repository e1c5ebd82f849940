"""Prepare a text corpus for training: five stages, each stored before the next one reads it.

``run(spark, root)`` takes ``<root>/documents.parquet`` through quality rules,
exact and near de-duplication, the source mix and tokenization. Every stage is
a function of ``(spark, documents, root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality
from tickline.llm.common import saved
from tickline.llm.queries import default_ranks


def keep_good(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(documents, spark.read.parquet(f"{root}/labels.parquet"))


def drop_copies(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(documents)


def drop_near_copies(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(documents, words_per_shingle=3, max_bits=2)


def mix(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents in training order, as often as the source mix uses them."""
    return mixing.training_documents(documents)


def tokenize(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with its token count and digests."""
    encoded = byte_bpe.encode_documents(documents, byte_bpe.Vocabulary.load(default_ranks()))
    return byte_bpe.with_digests(encoded).drop("decoded")


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The tokenized training corpus made from the documents under ``root``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, root), name.replace(" ", "-"))
    return documents
