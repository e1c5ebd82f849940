"""Hard negatives: rows of other labels that score close below an anchor's positives.

An anchor's positives are its best rows of the same label. Each positive opens a
window of scores, from some per cent of its own score up to an upper limit. The
windows of one anchor overlap, so they are not searched one by one: the upper
limits, highest first, cut the scores into disjoint slots, every row falls into
one slot, and each task keeps only the best few rows of each slot. The rows below
a window's upper limit are then its own slot and all lower ones, whose lists,
read in order, begin with the window's answer.

Anchors are a stated set of queries. They are sent to the tasks in groups of
bounded size, and every group is compared with all rows, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.common import saved

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256

#: Most anchors that are sent to the tasks at once, on average, and rows compared with them at a time.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 4096, 1024

_FOUND = "anchor_id long, slot int, id long, score long"


class Vectors(NamedTuple):
    """Rows whose vectors have one length."""

    ids: np.ndarray
    labels: np.ndarray
    parts: np.ndarray


class Search(NamedTuple):
    """Anchors and the scores wanted of them: down to ``lowest``, in slots that end at ``limits``.

    ``limits`` has a row per anchor, highest first, filled up with minus infinity.
    """

    anchors: Vectors
    limits: np.ndarray
    lowest: np.ndarray


def usable(rows: pa.RecordBatch) -> dict[int, Vectors]:
    """The rows without null or non-finite values, by the length of their vectors."""
    rows = rows.filter(pc.and_(pc.and_(rows["vec_id"].is_valid(), rows["label"].is_valid()), rows["embedding"].is_valid()))
    lengths = pc.list_value_length(rows["embedding"]).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(rows["embedding"]).to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    whole = np.ones(len(lengths), bool)
    whole[np.repeat(np.arange(len(lengths)), lengths)[~np.isfinite(values)]] = False
    found = {}
    for length in np.unique(lengths[whole]).tolist():
        at = np.flatnonzero(whole & (lengths == length))
        parts = np.floor(SCALE * values[starts[at][:, None] + np.arange(length)])
        found[length] = Vectors(rows["vec_id"].to_numpy()[at], rows["label"].to_numpy()[at], parts)
    return found


def exact_scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, in the smallest type that holds every sum exactly."""
    # No partial sum is larger than the product of the two lengths.
    most = np.linalg.norm(rows, axis=1).max(initial=0) * np.linalg.norm(anchors, axis=1).max(initial=0)
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return rows.astype(kind) @ anchors.astype(kind).T


class Best:
    """The ``k`` highest scores of every group; of equal ones, those with the smallest ids. Equal entries count once."""

    def __init__(self, open_groups: np.ndarray, k: int):
        self.k = k
        self.group, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        #: Lowest score that can still enter a group.
        self.least = np.where(open_groups, -np.inf, np.inf)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        near = score >= self.least[group]
        if not near.any():
            return
        columns = [
            np.concatenate([old, new[near].astype(np.int64)])
            for old, new in ((self.group, group), (self.score, score), (self.id, ids))
        ]
        order = np.lexsort((columns[2], -columns[1], columns[0]))
        group, score, ids = (c[order] for c in columns)
        new = np.ones(len(group), bool)
        new[1:] = (np.diff(group) != 0) | (np.diff(score) != 0) | (np.diff(ids) != 0)
        group, score, ids = group[new], score[new], ids[new]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        top = place < self.k
        self.group, self.score, self.id = group[top], score[top], ids[top]
        last = place == self.k - 1
        self.least[group[last]] = score[last]


def best_rows(searches: dict[int, Search], same_label: bool, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: the ``k`` best rows of every anchor and slot, of the anchor's label or of other ones."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {length: Best((s.limits > -np.inf).ravel(), k) for length, s in searches.items()}
        for batch in batches:
            for length, rows in usable(batch).items():
                if length in searches:
                    for at in range(0, len(rows.ids), ROWS_AT_ONCE):
                        _compare(Vectors(*(x[at : at + ROWS_AT_ONCE] for x in rows)), searches[length], same_label, best[length])
        for length, found in best.items():
            anchor, slot = np.divmod(found.group, searches[length].limits.shape[1])
            columns = [searches[length].anchors.ids[anchor], slot.astype(np.int32), found.id, found.score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "slot", "id", "score"])

    return scan


def _compare(rows: Vectors, search: Search, same_label: bool, best: Best) -> None:
    anchors, limits, lowest = search
    scores = exact_scores(rows.parts, anchors.parts)
    # A row that is too low for every slot of an anchor needs no closer look.
    lowest = np.maximum(lowest, best.least.reshape(limits.shape).min(axis=1))
    wanted = (rows.labels[:, None] == anchors.labels) == same_label
    wanted &= (scores >= lowest) & (scores <= limits[:, 0]) & (rows.ids[:, None] != anchors.ids)
    row, anchor = np.nonzero(wanted)
    score = scores[row, anchor]
    slot = (limits[anchor] >= score[:, None]).sum(axis=1) - 1
    best.add(anchor * limits.shape[1] + slot, score, rows.ids[row])


def _top(found: DataFrame, k: int) -> DataFrame:
    """The tasks' best rows cut to the best of all, ranked from 1."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, frames)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100)
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``vec_id``, ``label`` and ``embedding``. An anchor's
    positives are its ``positives`` best rows of the same label; for each, the
    ``negatives`` best rows of other labels are returned whose score lies in
    ``window`` per cent of the positive's, both ends included. Equal scores rank
    by ``vec_id``.

    Rows with a null ``vec_id`` or label, or a null or non-finite vector or
    component, take no part. Vectors are compared with anchors of their own
    length. A row with an anchor's ``vec_id`` is the anchor itself; exact copies
    of a row count once; of different anchors with one ``vec_id`` one is used.
    Scores must fit 64 bits. An empty table gives an empty result; other columns
    are ignored.
    """
    rows = rows.select("vec_id", "label", "embedding")
    anchors = anchors.filter("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    anchors = saved(anchors.select("vec_id", "row.label", "row.embedding"), "anchors")
    groups = max(1, math.ceil(anchors.count() / ANCHORS_AT_ONCE))

    def group_of(name: str, k: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(groups)) == k

    sent = []
    for k in range(groups):
        table = anchors.filter(group_of("vec_id", k)).toArrow().combine_chunks()
        sent.append(usable(table.to_batches()[0]) if table.num_rows else {})

    def everything(own: Vectors) -> Search:
        return Search(own, np.full((len(own.ids), 1), np.inf), np.full(len(own.ids), -np.inf))

    near = [rows.mapInArrow(best_rows({n: everything(v) for n, v in own.items()}, True, positives), _FOUND) for own in sent]
    low, high = (F.col("score") * percent / 100 for percent in window)
    near = _top(_union(near), positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(low).alias("lowest"), F.floor(high).alias("highest"),
    )
    falling = Window.partitionBy("anchor_id").orderBy(F.desc("highest"))
    near = saved(near.filter("lowest <= highest").withColumn("slot", F.dense_rank().over(falling) - 1), "positives")

    def in_slots(own: Vectors, ends: pa.Table) -> Search:
        place = {anchor: i for i, anchor in enumerate(own.ids.tolist())}
        limits, lowest = np.full((len(own.ids), positives), -np.inf), np.full(len(own.ids), np.inf)
        for anchor, slot, highest, least in zip(*(c.to_pylist() for c in ends.columns)):
            if anchor in place:
                limits[place[anchor], slot] = highest
                lowest[place[anchor]] = min(lowest[place[anchor]], least)
        return Search(own, limits, lowest)

    far = []
    for k, own in enumerate(sent):
        ends = near.filter(group_of("anchor_id", k)).select("anchor_id", "slot", "highest", "lowest").toArrow()
        far.append(rows.mapInArrow(best_rows({n: in_slots(v, ends) for n, v in own.items()}, False, negatives), _FOUND))
    # Slots are disjoint and fall, so an anchor's rows by slot and rank are its rows by falling score.
    listed = F.array_sort(F.collect_list(F.struct("slot", "rank", "id", "score"))).alias("found")
    listed = _top(_union(far), negatives).groupBy("anchor_id").agg(listed)
    onward = F.slice(F.filter("found", lambda x: x["slot"] >= F.col("slot")), 1, negatives)
    inside = F.filter(onward, lambda x: x["score"] >= F.col("lowest"))
    answers = near.join(listed, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("at", "row"))
    return answers.select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("row.id").alias("negative_id"),
        "positive_score", F.col("row.score").alias("negative_score"),
    )
