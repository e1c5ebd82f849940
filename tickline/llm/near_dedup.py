"""Near duplicates by SimHash and a self-join of the fingerprints' binary trie.

Two documents are linked when their 64-bit fingerprints differ in at most
``max_bits`` bits. The join walks pairs of trie nodes downwards, adds up the
differing bits and drops a pair as soon as it has more than the budget.

To spread the walk over the cluster, the 64 bits are cut into blocks. The
differing bits of a linked pair lie in at most ``max_bits`` blocks, so for some
choice of that many blocks all others are equal. Each choice gives a trie with
the equal blocks on top, where only a node paired with itself can be within
budget; those nodes are the groups that tasks walk on their own.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import saved
from tickline.session import bounded_broadcast

BITS = 64
SEED = 42

#: Shingles hashed at a time, which bounds a task's memory on very long texts.
PIECE = 65_536

BROADCAST_ROWS = 1_000_000


def simhash(text: str | None, words_per_shingle: int) -> int:
    """Fingerprint of one text; 0 without words.

    Letters A-Z are lowered and words split at ASCII white space. A bit is set
    if it is set in more than half of the shingles' hashes, repeats counted.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(words_per_shingle, len(words)) - 1
    starts, ends = starts[: len(words) - span], ends[span:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), PIECE):
        pairs = zip(starts[at : at + PIECE].tolist(), ends[at : at + PIECE].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in pairs], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(starts)).tolist())


def fingerprint_of(text: Column, words_per_shingle: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = (simhash(t, words_per_shingle) for t in texts)
        return pd.Series(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return fingerprints(text)


def trie_links(values: list[int], budget: int) -> Iterator[tuple[int, int]]:
    """Links that join the ascending, distinct ``values`` lying within ``budget`` bits.

    A trie node is a range of the sorted values that agree on all higher bits.
    Pairs already joined by earlier links are left out, so there are fewer
    links than values.
    """
    parent = list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    top = (values[0] ^ values[-1]).bit_length() - 1
    pairs = [(0, len(values), 0, len(values), top, 0)]
    while pairs:
        a, a_end, b, b_end, bit, errors = pairs.pop()
        if a_end - a == 1 and b_end - b == 1:
            if a != b and (values[a] ^ values[b]).bit_count() <= budget and root(a) != root(b):
                parent[root(a)] = root(b)
                yield values[a], values[b]
            continue
        # Where the bit turns to one in each node; both children keep its order.
        mask = (1 << bit) - 1
        a_one = bisect_left(values, (values[a] & ~(mask << 1 | 1)) | 1 << bit, a, a_end)
        b_one = a_one if a == b else bisect_left(values, (values[b] & ~(mask << 1 | 1)) | 1 << bit, b, b_end)
        children = [(a, a_one, b, b_one, errors), (a_one, a_end, b_one, b_end, errors), (a, a_one, b_one, b_end, errors + 1)]
        if a != b:
            children.append((a_one, a_end, b, b_one, errors + 1))
        for x, x_end, y, y_end, e in children:
            if x < x_end and y < y_end and e <= budget and not (x == y and x_end - x == 1):
                pairs.append((x, x_end, y, y_end, bit - 1, e))


def block_masks(max_bits: int) -> list[int]:
    """For each choice of blocks that may differ, the mask of the bits that must be equal."""
    n = max_bits + 3
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [((1 << BITS) - 1) ^ sum(free) for free in combinations(blocks, max_bits)]


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between distinct ``fingerprint`` values that join all pairs within ``max_bits``."""
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in block_masks(max_bits)]
    nodes = F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("top")) for i, m in enumerate(masks)
    ])).alias("node")
    groups = fingerprints.select("fingerprint", nodes).groupBy("node").agg(F.collect_list("fingerprint").alias("members"))

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def links(members: pd.Series) -> pd.Series:
        def signed(x: int) -> int:
            return x - (1 << BITS) if x >> (BITS - 1) else x

        return pd.Series([
            [{"a": signed(a), "b": signed(b)} for a, b in trie_links(sorted(np.asarray(m).view(np.uint64).tolist()), max_bits)]
            for m in members
        ])

    found = groups.filter(F.size("members") > 1).select(F.inline(links("members")))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every value in ``links`` (``a < b``); the root is its component's smallest.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones. Only minima are
    gathered per node, never its list of neighbours.
    """
    links = saved(links, "links")
    state = None
    while True:
        both = links.union(links.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
        large = large.distinct()
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select("m", F.explode(F.array("a", "b")).alias("v")).filter("v > m")
        links = saved(small.select(F.col("m").alias("a"), F.col("v").alias("b")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        links.select("a", "a").distinct()
    )


def _digits(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per input row: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 lowercase hex digits. ``component_id`` is the smallest
    ``doc_id`` that can be reached over links, the row's own included. Texts
    without words (null or blank) have fingerprint zero and link like any
    other. Repeated rows get equal results; null ``doc_id`` values are passed
    over when the smallest is taken; an empty table gives an empty result.
    """
    own = saved(documents.select("doc_id", fingerprint_of(F.col("text"), words_per_shingle).alias("fingerprint")), "simhash")
    distinct = saved(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = components(fingerprint_links(distinct, max_bits))
    joined = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    joined = joined.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = joined.select("root", "fingerprint").join(smallest, "root").select("fingerprint", "component_id")
    result = own.join(named, "fingerprint")
    return result.select("doc_id", _digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``documents`` with one document of each component: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` stay, as do all rows that repeat a kept one. Where
    different texts share a ``doc_id``, each is judged by itself.
    """
    found = saved(near_duplicates(documents, words_per_shingle, max_bits), "near-duplicates")
    dropped = bounded_broadcast(found.filter("doc_id > component_id").select("doc_id").distinct(), BROADCAST_ROWS)
    kept = documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
    # Only rows whose id stands for a dropped and a kept text need their fingerprint again.
    shared = found.filter("doc_id <= component_id").join(dropped, "doc_id", "left_semi").select("doc_id", "fingerprint")
    shared = saved(shared.distinct().toDF("shared_id", "shared_fingerprint"), "shared-ids")
    if shared.isEmpty():
        return kept
    ids = bounded_broadcast(shared.select(F.col("shared_id").alias("doc_id")).distinct(), BROADCAST_ROWS)
    again = documents.join(ids, "doc_id", "left_semi").select(F.struct(documents.columns).alias("row"))
    own = _digits(fingerprint_of(F.col("row.text"), words_per_shingle))
    again = again.withColumn("own_fingerprint", own)
    same = (F.col("row.doc_id") == F.col("shared_id")) & (F.col("own_fingerprint") == F.col("shared_fingerprint"))
    return kept.unionByName(again.join(shared, same, "left_semi").select("row.*"))
