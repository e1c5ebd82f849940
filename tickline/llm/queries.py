"""Named jobs over a folder of text tables; each is a function of ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import byte_bpe, exact_dedup, hard_negatives, html_text, line_dedup, mixing, near_dedup, pii, quality, resampling


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def default_ranks() -> str:
    """Path of the multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    judged = quality.quality_rules(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "labels"))
    return judged.select("doc_id", "quality.*")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes of every document, in training order."""
    return mixing.training_order(mixing.mix_sources(_table(spark, root, "documents")))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), words_per_shingle=3, max_bits=2)


def encode_documents(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Token count and digests of every document's byte-level BPE encoding by the rank file at ``ranks``."""
    vocabulary = byte_bpe.Vocabulary.load(ranks or default_ranks())
    encoded = byte_bpe.encode_documents(_table(spark, root, "documents"), vocabulary)
    return byte_bpe.with_digests(encoded).drop("ids", "decoded")


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group and surviving row of every document whose text occurs elsewhere, and of all others."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document."""
    return pii.personal_data(_table(spark, root, "documents"))


def extract_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_table(spark, root, "pages"))


def mine_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with every seventh label moved on to stand for labelling errors."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, root, "embeddings").withColumn("label", moved)
    return hard_negatives.hard_negatives(rows, rows.filter("vec_id % 100 = 0"))


def draw_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Weight and rank of every document in a draw of those that read like the benchmark."""
    return resampling.importance_ranks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def drop_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, how many of them are common boilerplate, and a digest of the rest."""
    cleaned = line_dedup.drop_common_lines(_table(spark, root, "documents"))
    return cleaned.select("doc_id", "lines.*", exact_dedup.text_sha256(F.col("text")).alias("kept_sha256"))
