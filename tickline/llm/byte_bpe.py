"""Byte-level BPE encoding and decoding with a rank file.

A text is split into pre-tokens. A minimal perfect hash finds pre-tokens that
are tokens themselves; the others are merged from single bytes, lowest rank
first, with a heap over a linked list.
"""

from __future__ import annotations

import base64
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the rank files' vocabularies split a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_pieces = regex.compile(SPLIT).findall

#: Pre-tokens whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000


#: Odd 64-bit factor that spreads the shifts of a key over all slots, whatever their number.
_MIX = 0x9E3779B97F4A7C15


class PerfectHash:
    """Minimal perfect hash: every key has a slot of its own in a table with no free slots.

    Keys fall into small groups. Each group, the largest first, gets the first
    shift that puts all its keys into free slots; groups of one key take any
    slot left, stored as a negative shift.
    """

    def __init__(self, keys: list[bytes]):
        n = self.n = len(keys)
        self.groups = n // 3 + 1
        hashes = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
        group = (hashes % np.uint64(self.groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(self.groups + 1))
        self.shifts = [0] * self.groups
        self.slots: list[int] = [0] * n  # index of the key in each slot
        free = np.ones(n, bool)
        sizes = np.diff(bounds)
        singles = []
        for g in np.argsort(-sizes, kind="stable").tolist():
            members = order[bounds[g] : bounds[g + 1]]
            if len(members) < 2:
                singles += [(g, int(m)) for m in members]
                continue
            start, step = self._start(hashes[members]), self._step(hashes[members])
            shift, tries = 0, np.arange(16, dtype=np.uint64)[:, None]
            while True:
                mixed = (start + (tries + np.uint64(shift)) * step) * np.uint64(_MIX)
                places = (mixed >> np.uint64(32)).astype(np.int64) % n
                fits = free[places].all(axis=1)
                ordered = np.sort(places, axis=1)
                fits &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    break
                shift += len(tries)
                tries = np.arange(min(4 * len(tries), 16_384), dtype=np.uint64)[:, None]
            found = int(fits.argmax())
            self.shifts[g] = shift + found
            free[places[found]] = False
            for place, member in zip(places[found].tolist(), members.tolist()):
                self.slots[place] = member
        for (g, member), place in zip(singles, np.flatnonzero(free).tolist()):
            self.shifts[g] = -1 - place
            self.slots[place] = member

    @staticmethod
    def _start(value):
        return value >> 8 & 0xFFFFFFF if isinstance(value, int) else value >> np.uint64(8) & np.uint64(0xFFFFFFF)

    @staticmethod
    def _step(value):
        return value >> 36 | 1 if isinstance(value, int) else value >> np.uint64(36) | np.uint64(1)

    def index(self, key: bytes) -> int:
        """Index of the only key that ``key`` can be equal to."""
        value = xxhash.xxh64_intdigest(key)
        shift = self.shifts[value % self.groups]
        if shift < 0:
            return self.slots[-1 - shift]
        mixed = (self._start(value) + shift * self._step(value)) * _MIX & 0xFFFFFFFFFFFFFFFF
        return self.slots[(mixed >> 32) % self.n]


class _Remembered(dict):
    """Ids, as little-endian 32-bit integers, of the pre-tokens met so far."""

    def __init__(self, vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.vocabulary.encode_piece(piece.encode())
        ids = pack(f"<{len(ids)}I", *ids)
        self[piece] = ids
        return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Vocabulary:
    """Tokens with their ranks; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        self.ids = list(self.tokens)
        self.hash = PerfectHash(list(self.tokens.values()))
        # For every token, the ids of the tokens it joins with: the id of the right one gives that of both.
        joins: dict[int, dict[int, int]] = {rank: {} for rank in self.tokens}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if token[:i] in ranks and token[i:] in ranks:
                    joins[ranks[token[:i]]][ranks[token[i:]]] = rank
        self.joins = joins
        self.remembered = _Remembered(self)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        return cls(read_ranks(path))

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        known = self.ids[self.hash.index(piece)]
        return [known] if self.tokens[known] == piece else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Join neighbouring tokens of ``piece``, the pair of lowest rank first and of equals the leftmost."""
        joins = self.joins
        ids = [self.bytes[b] for b in piece]
        end = len(ids)
        ranks = [joins[a].get(b) for a, b in zip(ids, ids[1:])]
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank is not None]
        if not heap:
            return ids
        heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            rank, i = heappop(heap)
            # The pair may have changed or gone since it was put on the heap.
            if ids[i] < 0:
                continue
            j = after[i]
            if j == end or joins[ids[i]].get(ids[j]) != rank:
                continue
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                right = joins[rank].get(ids[k])
                if right is not None:
                    heappush(heap, (right, i))
            h = before[i]
            if h >= 0:
                left = joins[ids[h]].get(rank)
                if left is not None:
                    heappush(heap, (left, h))
        return [x for x in ids if x >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian 32-bit integers."""
        return b"".join(map(self.remembered.__getitem__, _pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row per input row: ``doc_id``, ``ids`` and ``decoded``, both binary.

    ``ids`` are the token ids of ``text`` as little-endian 32-bit integers, and
    ``decoded`` the bytes they stand for, equal to the text's UTF-8 bytes. A
    null or empty text has no ids. The vocabulary, whose size the rank file
    fixes, is broadcast. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("ids binary, decoded binary")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        ids = texts.map(shared.value.encode)
        return pd.DataFrame({"ids": ids, "decoded": ids.map(shared.value.decode)})

    rows = documents.select("doc_id", encoded(F.coalesce("text", F.lit(""))).alias("encoded"))
    return rows.select("doc_id", "encoded.*")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Adds ``n_tokens`` and the SHA-256 digests of both columns, to compare runs or tokenizers."""
    return encoded.withColumns({
        "n_tokens": (F.octet_length("ids") / 4).cast("long"),
        "ids_sha256": F.sha2("ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    })
