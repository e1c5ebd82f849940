import math
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from tests.llm.conftest import SCHEMA, prose
from tickline.llm import mixing, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def figures(text: str | None) -> tuple:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1, 0), (13, 1, 0), (14, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")


def test_figures_match_a_plain_count(documents, rows, labels):
    found = quality.quality_rules(documents, labels).select("doc_id", "quality.*").collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == Counter((r[0], *figures(r[1])) for r in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)


def plain_scores(rows: list[tuple], trusted: set[int]) -> list[float | None]:
    """Counts every word and every pair of endings in dictionaries."""

    def number(n: int, seed: int) -> int:
        return xxhash.xxh64_intdigest(n.to_bytes(8, "little"), seed)

    def bins(text: str | None) -> list[int]:
        words = WORD.findall(text or "")
        ends = [number_of(w[-3:]) for w in words]
        pairs = [number(b, number(a, 42)) for a, b in zip(ends, ends[1:])] + [number(a, 42) for a in ends[-1:]]
        return [h % quality.BINS for h in [*map(number_of, words), *pairs]]

    def number_of(word: str) -> int:
        return xxhash.xxh64_intdigest(word.encode(), 42)

    found = [bins(r[1]) for r in rows]
    raw = Counter(b for x in found for b in x)
    good = Counter(b for r, x in zip(rows, found) if r[0] in trusted for b in x)
    prior = max(good.total() / 2, 1)
    share = {b: (n + 1) / (raw.total() + quality.BINS) for b, n in raw.items()}
    ratio = {b: math.log((good[b] + prior * s) / (good.total() + prior) / s) for b, s in share.items()}
    ratio = {b: r * raw[b] / (raw[b] + quality.RARE) for b, r in ratio.items()}
    return [sum(ratio[b] for b in x) / len(x) if x else None for x in found]


def test_scores_match_a_plain_count(documents, rows, labels):
    found = quality.quality_rules(documents, labels).select("doc_id", "text", "quality.score").collect()
    expected = {(r[0], r[1]): score for r, score in zip(rows, plain_scores(rows, {0, 13}))}
    for r in found:
        assert r.score == pytest.approx(expected[r.doc_id, r.text], abs=1e-9)


def test_junk_scores_below_unseen_clean_text(spark):
    # Invented prose, and the same kind of prose with symbols at every word.
    clean = [(i, prose(i, 120)) for i in range(200)]
    junk = [(1000 + i, prose(i, 120).replace(" ", "%&% ")) for i in range(40)]
    documents = spark.createDataFrame(clean + junk, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 200, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(documents, labels).collect()}
    assert kept == {i for i, _ in clean}


def test_without_labels_only_the_base_rules_reject(documents, labels):
    for r in quality.quality_rules(documents, labels.limit(0)).select("quality.*").collect():
        assert r.kept != r.base_failed
        assert r.score is None or abs(r.score) < 1e-9


def level_targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Targets by handing out what is left again and again."""
    left, targets = 1.5 * sum(sizes), [0.0] * len(sizes)
    while left > 1e-6:
        free = [i for i in range(len(sizes)) if targets[i] < 2 * sizes[i] - 1e-9]
        share = left / sum(weights[i] for i in free)
        for i in free:
            more = min(share * weights[i], 2 * sizes[i] - targets[i])
            targets[i] += more
            left -= more
    return targets


def test_mix_reaches_the_targets(documents, rows):
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = dict(zip(sources, level_targets([sizes[s] for s in sources], [3.0, 1.0, 2.0, 3.0])))
    source_of = {r[0]: r[3] for r in rows}
    mixed = mixing.mix_sources(documents).collect()
    assert len(mixed) == len(rows)
    taken = Counter()
    for r in mixed:
        source = source_of[r.doc_id]
        assert (r.source_size, r.target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= r.taken <= 2 * r.size and all(0 <= p <= 1 for p in r.positions)
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sources)
    assert sorted(map(tuple, mixing.mix_sources(documents).collect()), key=str) == sorted(map(tuple, mixed), key=str)


def test_positions_follow_the_schedule(spark):
    # One source that is drawn ever more densely: by half time a quarter of its words are due.
    documents = spark.createDataFrame([(i, "w " * 10, "s") for i in range(2000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(documents, schedules=((0.0, 1.0),), budget=1.0).collect()
    assert sum(r.positions[0] <= 0.5 for r in mixed) == pytest.approx(500, abs=2)


def test_training_documents_are_whole_rows(documents, rows):
    used = mixing.training_documents(documents)
    assert used.columns == documents.columns
    assert {(r.doc_id, r.text) for r in used.collect()} <= {(r[0], r[1]) for r in rows}


def test_empty_tables(spark, nothing, labels):
    assert quality.quality_rules(nothing, labels).count() == 0
    assert mixing.mix_sources(nothing).count() == 0
    assert mixing.training_documents(spark.createDataFrame([], SCHEMA)).count() == 0
