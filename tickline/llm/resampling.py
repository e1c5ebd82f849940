"""Resample a corpus towards a target: texts that read like the target are drawn more often.

Runs of words are hashed into buckets by CRC-32. How much more frequent a bucket
is in the target than in the corpus is its gain, a text's weight is the mean gain
of its runs, and the texts with the highest weight plus a fixed random term are
drawn, which draws without replacement in proportion to the weights.

CRCs are worked out for many runs at once. The different runs of one length form
a matrix of bytes, one run per row, whose CRCs advance together, column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import numbered, saved

#: Buckets of the hashed runs of words.
BUCKETS = 10_000

#: Bytes of text that are split into words at once, unless one text is longer.
TEXT_AT_ONCE = 4 << 20

#: Longer runs are rare and hardly ever of equal length, so they are hashed one by one.
LONGEST_COLUMN = 64


def crc_steps() -> np.ndarray:
    """What each value of the low byte adds to a CRC-32 when it is shifted out (reflected polynomial EDB88320)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = crc_steps()

#: Bytes as they stand in a run of words: ASCII letters in lower case, anything that is not part of a word as a space.
_BYTES = np.frombuffer(bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower(), np.uint8)


def column_crcs(matrix: np.ndarray) -> np.ndarray:
    """CRC-32 of every row of a matrix of bytes."""
    crcs = np.full(len(matrix), 0xFFFFFFFF, np.uint32)
    for column in matrix.T:
        crcs = _STEPS[(crcs ^ column) & 0xFF] ^ (crcs >> 8)
    return ~crcs


def span_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every span of ``data``; spans are not empty and hold no zero byte."""
    crcs = np.empty(len(starts), np.uint32)
    if not len(starts):
        return crcs
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[same[0]])
        if length > LONGEST_COLUMN:
            crcs[same] = [zlib.crc32(data[s : s + length]) for s in starts[same].tolist()]
        else:
            spans = data[starts[same][:, None] + np.arange(length)]
            different, which = np.unique(spans.view(f"S{length}").ravel(), return_inverse=True)
            crcs[same] = column_crcs(different.view(np.uint8).reshape(-1, length))[which]
    return crcs


def text_buckets(texts: pa.Array, longest_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of every text, number of its runs of up to ``longest_run`` words, and the buckets of all runs."""
    # The blank after every text keeps the words of neighbours apart.
    texts = pc.binary_join_element_wise(texts.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = _BYTES[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    in_word = data != 0x20
    after_word = np.zeros(len(data), bool)
    after_word[1:] = in_word[:-1]
    first = np.searchsorted(np.flatnonzero(in_word & ~after_word), offsets - offsets[0])
    n_words = np.diff(first)
    # Words, each with one blank behind it.
    data = data[in_word | after_word]
    ends = np.flatnonzero(data == 0x20)
    starts = np.concatenate([[0], ends + 1])[:-1]
    text_of = np.repeat(np.arange(len(n_words)), n_words)
    owners, found = [], []
    for n in range(1, longest_run + 1):
        whole = np.flatnonzero(text_of[n - 1 :] == text_of[: max(0, len(text_of) - n + 1)])
        owners.append(text_of[whole])
        found.append(span_crcs(data, starts[whole], ends[whole + n - 1] - starts[whole]) % np.uint32(buckets))
    owners, found = np.concatenate(owners), np.concatenate(found).astype(np.int32)
    return n_words, np.bincount(owners, minlength=len(n_words)), found[np.argsort(owners, kind="stable")]


def run_buckets(texts: DataFrame, longest_run: int, buckets: int) -> DataFrame:
    """``id, n_words, buckets`` of ``id, text``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["text"].fill_null("")
            part = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64)) // TEXT_AT_ONCE
            for at in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
                if len(at):
                    n_words, n_runs, found = text_buckets(text.slice(at[0], len(at)), longest_run, buckets)
                    lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(n_runs)]).astype(np.int32), pa.array(found))
                    columns = [batch["id"].slice(at[0], len(at)), pa.array(n_words), lists]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "buckets"])

    return texts.mapInArrow(split, "id long, n_words long, buckets array<int>")


def _counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many runs each bucket holds: one number per bucket."""
    counts = np.zeros(buckets)
    for bucket, n in found.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of a bucket's share of the target to its share of the corpus, rounded down.

    Every bucket counts one run more than it has.
    """
    n = len(corpus)
    ratios = (target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n))
    return np.floor(1000 * np.log(ratios)).astype(np.int64)


def weigh(found: DataFrame, gains: np.ndarray) -> DataFrame:
    """``id, n_words, n_features, weight``: the mean gain of every text's runs, rounded down."""

    def means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = pc.list_value_length(batch["buckets"]).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(gains[pc.list_flatten(batch["buckets"]).to_numpy()])])
            ends = np.cumsum(n)
            weights = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_words"], pa.array(n), pa.array(weights)], names=["id", "n_words", "n_features", "weight"]
            )

    return found.mapInArrow(means, "id long, n_words long, n_features long, weight long")


def importance_ranks(
    documents: DataFrame, target: DataFrame, longest_run: int = 1, buckets: int = BUCKETS,
    least_words: int = 20, percent: int = 10, seed: int = 2024,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``documents``.

    ``target`` has a ``text`` column. Of the documents with ``least_words`` words
    or more, ``percent`` per cent are drawn, those with the highest ``score``;
    ``rank`` counts them from 1 and is null for all others. Equal scores rank by
    ``doc_id``. The random part of a score rests on ``seed`` and ``doc_id`` alone,
    so reruns draw alike and rows that repeat a ``doc_id`` share it.

    A null or wordless text has no runs and weight 0. An empty target weighs by
    the corpus alone; an empty table gives an empty result; other columns are
    ignored.
    """
    found = saved(run_buckets(documents.select(F.col("doc_id").cast("long").alias("id"), "text"), longest_run, buckets), "run-buckets")
    wanted = run_buckets(target.select(F.lit(0).cast("long").alias("id"), "text"), longest_run, buckets)
    weighed = weigh(found, bucket_gains(_counts(found, buckets), _counts(wanted, buckets)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    scored = saved(scored, "scores")
    enough = F.col("n_words") >= least_words
    ranked = numbered(scored.filter(enough), F.desc("score"), F.asc_nulls_last("id"))
    drawn = math.floor(percent * scored.filter(enough).count() / 100)
    ranked = ranked.withColumn("rank", F.when(F.col("number") <= drawn, F.col("number")))
    rest = scored.filter(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(rest.columns).union(rest).select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def resample(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` that are drawn, with all their columns. Rows that repeat a drawn ``doc_id`` all stay."""
    drawn = saved(importance_ranks(documents, target, **options).filter("rank is not null").select("doc_id").distinct(), "drawn")
    return documents.join(drawn, "doc_id", "left_semi").select(documents.columns)
