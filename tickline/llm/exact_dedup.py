"""Exact duplicates by an exchange of compressed fingerprints.

Each partition of the input (a sender) sorts the 64-bit fingerprints of its
texts and sends them, Golomb-Rice coded, to the partitions that own their
ranges. Owners answer every sender with one bit per fingerprint: seen
elsewhere or not. Only the texts behind set bits are then shuffled and
compared byte by byte, so a corpus of mostly different texts moves a few bits
per document instead of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import saved
from tickline.session import bounded_broadcast, checkpoint_root

_BLOCK = "sender int, owner int, n int, width int, first long, quotients binary, remainders binary"

#: Fingerprints and duplicate groups are broadcast up to this many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 1_000_000


def rice_encode(values: np.ndarray) -> tuple[int, int, bytes, bytes]:
    """Golomb-Rice code of ascending, distinct uint64 values.

    Returns the first value, the remainder width in bits, and the packed
    unary quotients and binary remainders of the gaps. The two parts are kept
    apart so both can be packed and read as whole arrays.
    """
    gaps = np.diff(values)
    if not len(gaps):
        return int(values[0]), 0, b"", b""
    width = max(0, int(gaps.astype(np.float64).mean()).bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    shifts = np.arange(width, dtype=np.uint64)
    bits = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    return int(values[0]), width, np.packbits(unary).tobytes(), np.packbits(bits).tobytes()


def rice_decode(n: int, first: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The values that ``rice_encode`` packed."""
    gaps = np.zeros(n, np.uint64)
    gaps[0] = first
    if n > 1:
        ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[: n - 1]
        gaps[1:] = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
        bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=(n - 1) * width).reshape(n - 1, width)
        for i in range(width):
            gaps[1:] += bits[:, i].astype(np.uint64) << np.uint64(i)
    return np.cumsum(gaps, dtype=np.uint64)


def _send(owners: int):
    """Per input partition: one coded block for each owner of some of its fingerprints."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender, parts = 0, []
        for batch in batches:
            if batch.num_rows:
                sender = batch.column("sender")[0].as_py()
                parts.append(np.unique(batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)))
        if not parts:
            return
        own = np.unique(np.concatenate(parts))
        owner = ((own >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
        rows = []
        for part in np.split(own, np.flatnonzero(np.diff(owner)) + 1):
            first, width, quotients, remainders = rice_encode(part)
            to = ((first >> 32) * owners) >> 32
            rows.append((sender, to, len(part), width, int(np.uint64(first).astype(np.int64)), quotients, remainders))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32()] * 4 + [pa.int64(), pa.binary(), pa.binary()])],
            names=["sender", "owner", "n", "width", "first", "quotients", "remainders"],
        )

    return blocks


def _decode(block) -> np.ndarray:
    first = int(np.int64(block.first).astype(np.uint64))
    return rice_decode(block.n, first, block.width, block.quotients, block.remainders)


def _answer(blocks: pd.DataFrame) -> pd.DataFrame:
    """Per owner: for every block, a bitmap of its fingerprints that another sender also has."""
    values = [_decode(b) for b in blocks.itertuples()]
    merged = np.sort(np.concatenate(values))
    shared = np.unique(merged[1:][merged[1:] == merged[:-1]])
    bitmaps = [np.packbits(np.isin(v, shared, assume_unique=True)).tobytes() for v in values]
    return pd.DataFrame({"sender": blocks["sender"], "owner": blocks["owner"], "n": blocks["n"], "bitmap": bitmaps})


def _receive(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Per sender: its fingerprints that it has twice itself or that an owner marked."""
    values, times = np.unique(own["fingerprint"].to_numpy().view(np.uint64), return_counts=True)
    answers = answers.sort_values("owner")
    marks = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(answers["bitmap"], answers["n"])]
    found = values[(times > 1) | np.concatenate(marks).astype(bool)]
    return pd.DataFrame({"fingerprint": found.view(np.int64)})


def text_sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _fingerprint(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def suspect_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Fingerprints held by two or more rows, found by the coded exchange.

    ``fingerprints`` has ``sender`` and ``fingerprint`` and is checkpointed, so
    that each of its partitions is one sender on every read.
    """
    owners = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = fingerprints.select("sender", "fingerprint").mapInArrow(_send(owners), _BLOCK)
    answers = blocks.groupBy("owner").applyInPandas(_answer, "sender int, owner int, n int, bitmap binary")
    own = fingerprints.select("sender", "fingerprint")
    marked = own.groupBy("sender").cogroup(answers.groupBy("sender")).applyInPandas(_receive, "fingerprint long")
    return marked.distinct()


def duplicate_groups(documents: DataFrame, suspects: DataFrame) -> DataFrame:
    """Texts that occur in more than one row: ``text_sha256, keep_id, group_size``.

    The suspects' texts are compared whole. Copies are combined within each
    task first, so a text with very many copies reaches the shuffle once per task.
    """
    hit = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hit = hit.withColumn("fingerprint", _fingerprint(F.col("text")))
    hit = hit.join(bounded_broadcast(suspects, BROADCAST_ROWS), "fingerprint", "left_semi")
    groups = hit.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return groups.filter("group_size > 1").select(text_sha256(F.col("text")).alias("text_sha256"), "keep_id", "group_size")


def _groups(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(documents.sparkSession)
    own = documents.select(
        "doc_id",
        text_sha256(F.col("text")).alias("text_sha256"),
        _fingerprint(F.col("text")).alias("fingerprint"),
        F.spark_partition_id().alias("sender"),
    ).checkpoint()
    suspects = saved(suspect_fingerprints(own), "suspects")
    return own, saved(duplicate_groups(documents, suspects), "duplicate-groups")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest ``doc_id`` stays; a null text
    counts as empty. Rows that repeat a ``doc_id`` with the same text are all
    counted in ``group_size`` and share ``kept``. A null ``doc_id`` ranks below
    every other. An empty table gives an empty result; other columns are ignored.
    """
    own, groups = _groups(documents)
    found = own.join(bounded_broadcast(groups, BROADCAST_ROWS), "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns kept.

    The row with the largest ``doc_id`` stays; of rows that repeat that
    ``doc_id``, one stays.
    """
    _, groups = _groups(documents)
    groups = bounded_broadcast(groups.select("text_sha256", "keep_id"), BROADCAST_ROWS)
    rows = documents.select(F.struct("*").alias("row"), text_sha256(F.col("text")).alias("text_sha256"))
    single = rows.join(groups, "text_sha256", "left_anti").select("row.*")
    copies = rows.join(groups, "text_sha256").filter(F.col("row.doc_id").eqNullSafe(F.col("keep_id")))
    return single.unionByName(copies.dropDuplicates(["text_sha256"]).select("row.*"))
