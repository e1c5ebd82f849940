"""Token totals by source, language and tokenizer, kept up to date by batches of changes.

A store holds append-only tables. ``documents`` has the count of every document
version per tokenizer, ``totals`` has what each batch adds to or takes from the
totals, and ``commits`` has one row per batch, written last and as one file. Only
rows of a committed try count, so a batch that was cut short has no effect, and
one that is sent again, or comes after a later one, changes nothing. Now and then
the latest versions of all documents are written out as a snapshot, so that a
batch reads the snapshot and a few batches instead of every version ever stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.byte_bpe import SPLIT
from tickline.llm.common import n_words_of
from tickline.session import bounded_broadcast

KEYS = ("source", "lang", "tokenizer")
_DOCUMENTS = "doc_id long, source string, lang string, tokenizer string, n_tokens long, batch long, attempt string"
_TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long, batch long, attempt string"
_COMMITS = "batch long, attempt string, snapshot string, since long"

#: Batches between two snapshots of the documents.
SNAPSHOT_EVERY = 16


def rank_file_counter(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """Counts the tokens of a text by a byte-level BPE vocabulary."""

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        import tiktoken

        encoding = tiktoken.Encoding("counter", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return texts.map(lambda t: len(encoding.encode_ordinary(t)))

    return lambda text: counted(F.coalesce(text, F.lit("")))


def create_store(spark: SparkSession, store: str) -> None:
    """Make an empty store in a new folder."""
    spark.createDataFrame([], _COMMITS).write.parquet(f"{store}/commits")
    spark.createDataFrame([], _DOCUMENTS).write.partitionBy("batch").parquet(f"{store}/documents")
    spark.createDataFrame([], _TOTALS).write.parquet(f"{store}/totals")


def _read(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{store}/{table}")


def _of_commits(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """The rows that the committed try of each batch has written."""
    return rows.join(bounded_broadcast(commits.select("batch", "attempt")), ["batch", "attempt"], "left_semi")


def _latest_versions(spark: SparkSession, store: str, commits: DataFrame, snapshot: str | None, since: int) -> DataFrame:
    """``doc_id, tokenizer, row`` of every document as it is after the batches in ``commits``."""
    later = F.col("batch") > since
    versions = _of_commits(_read(spark, store, "documents", _DOCUMENTS).filter(later), commits.filter(later))
    if snapshot is not None:
        versions = versions.unionByName(_read(spark, store, f"snapshots/{snapshot}", _DOCUMENTS))
    row = F.struct("source", "lang", "n_tokens", "batch", "attempt")
    return versions.groupBy("doc_id", "tokenizer").agg(F.max_by(row, "batch").alias("row"))


def commit_batch(
    spark: SparkSession, store: str, batch: int, changes: DataFrame, tokenizers: dict[str, Callable[[Column], Column]]
) -> None:
    """Apply one batch of changes: ``doc_id, source, lang, text, deleted``.

    A document that is new is inserted, one that is known is revised, and one
    with ``deleted`` true is taken out. A batch changes each document once; of
    repeated changes one is used. Batches are numbered in order from 0, and a
    batch changes nothing if it or a later one is already committed. A null text
    has no tokens; rows without a ``doc_id`` are passed over.
    """
    commits = _read(spark, store, "commits", _COMMITS)
    last = commits.orderBy(F.desc("batch")).first()
    if last is not None and batch <= last["batch"]:
        return
    snapshot, since = (last["snapshot"], last["since"]) if last else (None, -1)
    attempt = uuid.uuid4().hex
    mark = {"batch": F.lit(batch).cast("long"), "attempt": F.lit(attempt)}
    gone = F.coalesce("deleted", F.lit(False))
    counts = [
        F.struct(F.lit(name).alias("tokenizer"), F.when(~gone, count(F.col("text"))).cast("long").alias("n_tokens"))
        for name, count in tokenizers.items()
    ]
    # Texts are counted where they are read; only counts are shuffled.
    versions = changes.filter("doc_id is not null").select("doc_id", F.struct("source", "lang", F.array(*counts).alias("counts")).alias("version"))
    versions = versions.groupBy("doc_id").agg(F.max("version").alias("version"))
    counted = versions.select("doc_id", "version.source", "version.lang", F.inline("version.counts"))
    counted.withColumns(mark).write.mode("append").partitionBy("batch").parquet(f"{store}/documents")

    new = _read(spark, store, "documents", _DOCUMENTS).filter((F.col("batch") == batch) & (F.col("attempt") == attempt))
    old = _latest_versions(spark, store, commits, snapshot, since).join(new.select("doc_id").distinct(), "doc_id", "left_semi")
    signed = new.select(*KEYS, "n_tokens", F.lit(1).alias("sign")).unionByName(
        old.select("tokenizer", "row.source", "row.lang", "row.n_tokens", F.lit(-1).alias("sign"))
    )
    signed = signed.filter("n_tokens is not null")
    sums = signed.groupBy(*KEYS).agg(F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
    sums.withColumns(mark).write.mode("append").parquet(f"{store}/totals")
    own = (batch, attempt)
    if batch - since >= SNAPSHOT_EVERY:
        known = commits.union(spark.createDataFrame([(*own, None, -1)], _COMMITS))
        versions = _latest_versions(spark, store, known, snapshot, since).select("doc_id", "tokenizer", "row.*")
        versions.filter("n_tokens is not null").write.parquet(f"{store}/snapshots/{attempt}")
        snapshot, since = attempt, batch
    spark.createDataFrame([(*own, snapshot, since)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{store}/commits")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``source, lang, tokenizer, n_docs, n_tokens`` over all committed batches."""
    deltas = _of_commits(_read(spark, store, "totals", _TOTALS), _read(spark, store, "commits", _COMMITS))
    sums = deltas.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return sums.filter("n_docs > 0")


def word_counter(text: Column) -> Column:
    """Counts words split at white space."""
    return n_words_of(text)
