from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tickline.llm import line_dedup
from tickline.llm.line_dedup import LineIndex, drop_common_lines, hashed_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_drop(rows: list[tuple], least_chars: int = 40, least_docs: int = 5) -> list[tuple]:
    """Holds every key with its documents in one dictionary."""

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(-1 if doc_id is None else doc_id)
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines for k in [key(line)]
            if len(k) < least_chars or len(holders[k]) < least_docs or max(holders[k]) == (-1 if doc_id is None else doc_id)
        ]
        found.append((doc_id, "\n".join(kept) if len(kept) < len(lines) else text, len(lines), len(lines) - len(kept)))
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    common = [prose(i, 12) for i in range(6)]
    texts = [(i, "\n".join([prose(50 + i, 10), *common[: i % 7], "short", common[0].upper() + "\t "])) for i in range(60)]
    texts += [(100 + i, common[5] + "\r\n" + common[5] + "\n\n") for i in range(4)]
    texts += [(200, None), (201, ""), (202, "\n"), (203, " é漢🙂" * 12), (204, common[0] * 2000), (None, common[1]), (None, common[1])]
    texts += [(300 + i, "x" * 39) for i in range(6)] + [(400 + i, "漢" * 40) for i in range(6)]
    return [*texts, texts[3], (3, common[2] + "\nanother text of a known number")]


@pytest.mark.parametrize("batches", [1, 4, 7])
def test_equals_a_dictionary_of_lines(spark, rows, batches):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, lines string, at string").repartition(5)
    found = drop_common_lines(table, batches=batches)
    assert found.columns == ["doc_id", "text", "lines", "at"]
    found = found.select("doc_id", "text", "lines.*").collect()
    assert Counter(map(tuple, found)) == Counter(plain_drop(rows))


def test_many_common_lines_are_dealt_to_parts(spark, rows, monkeypatch):
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", 0)
    found = drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text", "lines.*")
    assert Counter(map(tuple, found.collect())) == Counter(plain_drop(rows))


def test_index_takes_batches_in_any_order_and_keeps_few_runs(spark):
    line = "a line that is long enough to be taken as boilerplate"
    index = LineIndex(spark, least_docs=3)
    for ids in ([4, 5, 6], [1], [9], [2, 3], [7], [8]):
        texts = spark.createDataFrame([(i, f"{line}\n{line} {i}") for i in ids], "doc_id long, text string")
        index.add(texts.select("doc_id", F.inline(hashed_lines(F.col("text"), 40))))
    assert sum(map(len, index.levels)) <= 3
    assert [r.keep_id for r in index.common().collect()] == [9]


def test_runs_are_merged_without_a_shuffle(spark):
    index = LineIndex(spark)
    texts = spark.createDataFrame([(i, "x" * 50 + str(i)) for i in range(20)], "doc_id long, text string")
    for _ in range(3):
        index.add(texts.select("doc_id", F.inline(hashed_lines(F.col("text"), 40))))
    plan = index.common()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_empty_table(nothing):
    assert drop_common_lines(nothing).count() == 0
