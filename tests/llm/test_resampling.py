import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.conftest import prose
from tickline.llm.resampling import importance_ranks, resample, span_crcs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranks(rows, target, longest_run=1, buckets=10_000, percent=10):
    """One text after the other, one run after the other."""

    def found(text):
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    own = [(doc_id, *found(text)) for doc_id, text in rows]
    s, t = Counter(b for *_, x in own for b in x), Counter(b for text in target for b in found(text)[1])
    all_s, all_t = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in s}
    scored = []
    for doc_id, n_words, x in own:
        weight = sum(gain[b] for b in x) // len(x) if x else 0
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((n_words, doc_id, len(x), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    enough = sorted((r for r in scored if r[0] >= 20), key=lambda r: (-r[4], r[1] is None, r[1]))
    drawn = percent * len(enough) // 100
    ranked = [(*r[1:], i + 1 if i < drawn else None) for i, r in enumerate(enough)]
    return ranked + [(*r[1:], None) for r in scored if r[0] < 20]


@given(st.lists(st.binary(min_size=1, max_size=90).map(lambda b: b.replace(b"\0", b"x")), max_size=40))
def test_crcs_of_columns_equal_crcs_of_bytes(spans):
    lengths = np.array([len(s) for s in spans], np.int64)
    data = np.frombuffer(b"".join(spans) or b" ", np.uint8)
    expected = [zlib.crc32(s) for s in spans]
    assert span_crcs(data, np.cumsum(lengths) - lengths, lengths).tolist() == expected


@pytest.mark.parametrize("options", [{}, {"longest_run": 3, "buckets": 50, "percent": 45}])
def test_ranks_equal_a_plain_pass(spark, documents, rows, options):
    texts = [(r[0], r[1]) for r in rows] + [(100 + i, prose(100 + i, 15 + i)) for i in range(60)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    target = [prose(101, 80), None, "", "É漢 42", "a" * 500]
    found = importance_ranks(table, spark.createDataFrame([(t, "x") for t in target], "text string, doc_id string"), **options)
    assert Counter(map(tuple, found.collect())) == Counter(plain_ranks(texts, target, **options))


def test_long_texts_and_small_pieces_agree(spark, documents, monkeypatch):
    target = documents.filter("doc_id = 0")
    whole = Counter(map(tuple, importance_ranks(documents, target).collect()))
    monkeypatch.setattr("tickline.llm.resampling.TEXT_AT_ONCE", 100)
    assert Counter(map(tuple, importance_ranks(documents, target).collect())) == whole


def test_drawn_rows_keep_their_columns(spark, documents):
    drawn = resample(documents, documents.filter("doc_id = 0"), percent=50)
    assert drawn.columns == documents.columns and drawn.count() >= 4


def test_empty_tables(documents, nothing):
    assert importance_ranks(nothing, documents).count() == 0
    assert importance_ranks(documents, nothing).count() == documents.count()
    assert resample(nothing, nothing).count() == 0
