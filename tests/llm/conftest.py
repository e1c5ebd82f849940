"""A small documents table with odd rows, invented for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, size string, row string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    base = prose(1, 300)
    texts = [
        base, base, base, base.replace(" a", " b", 1), base + " end", None, "", " \n\t", "one", "one two three",
        "é漢字🙂 x" * 30, "word " * 5000, "a" * 50_000, prose(2, 200), prose(3, 25), "A\tB\x0bC D\nA\tB\x0bC D\n\n",
    ]
    found = [(i, t, "en", f"s{i % 3}" if i % 5 else None, None, "x", "y", "z") for i, t in enumerate(texts)]
    return [*found, found[13], (None, "one two three", None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
