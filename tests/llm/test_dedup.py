from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tickline.llm import exact_dedup, near_dedup

UINT64 = st.integers(0, 2**64 - 1)


@given(st.sets(UINT64, min_size=1, max_size=60))
def test_rice_code_round_trip(values):
    values = np.array(sorted(values), np.uint64)
    assert exact_dedup.rice_decode(len(values), *exact_dedup.rice_encode(values)).tolist() == values.tolist()


def test_exact_duplicates_match_a_dictionary(documents, rows):
    sizes = Counter(r[1] or "" for r in rows)
    last = {}
    for doc_id, text, *_ in rows:
        last[text or ""] = max(last.get(text or "", -1), -1 if doc_id is None else doc_id)
    expected = Counter(
        (r[0], last[r[1] or ""], sizes[r[1] or ""], r[0] == last[r[1] or ""], sha256((r[1] or "").encode()).hexdigest()) for r in rows
    )
    assert Counter(map(tuple, exact_dedup.exact_duplicates(documents).collect())) == expected


def test_dropping_exact_duplicates_keeps_one_row_of_each_text(documents, rows):
    kept = exact_dedup.drop_exact_duplicates(documents)
    assert kept.columns == documents.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter({r[1] or "": 1 for r in rows})


def slow_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(values: list[int], budget: int) -> dict[int, int]:
    """Smallest value reachable from each, by comparing all pairs."""
    least = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= budget:
                    least[a] = min(least[a], least[b])
    return least


@given(st.sets(st.integers(0, 2**7 - 1), min_size=2, max_size=25), st.integers(0, 3))
def test_trie_links_join_what_all_pairs_join(values, budget):
    values = sorted(values)
    own = {v: v for v in values}
    for a, b in near_dedup.trie_links(values, budget):
        assert (a ^ b).bit_count() <= budget
        old, new = max(own[a], own[b]), min(own[a], own[b])
        own = {v: new if r == old else r for v, r in own.items()}
    assert own == linked(values, budget)


@given(UINT64, st.sets(st.integers(0, 63), max_size=2))
def test_some_block_choice_holds_every_pair_within_budget(value, flips):
    other = value ^ sum(1 << f for f in flips)
    assert any(value & m == other & m for m in near_dedup.block_masks(2))


def test_near_duplicates_match_all_pairs(documents, rows):
    prints = {r[1]: slow_simhash(r[1]) for r in rows}
    roots = linked(sorted(set(prints.values())), 2)
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[roots[prints[text]]] = min(doc_id, first.get(roots[prints[text]], doc_id))
    expected = Counter((r[0], f"{prints[r[1]]:016x}", first[roots[prints[r[1]]]]) for r in rows)
    assert Counter(map(tuple, near_dedup.near_duplicates(documents).collect())) == expected


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.root for r in near_dedup.components(chain).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_columns_may_have_any_name(spark):
    copied, other = "the same words again and again in every row", "a text of its own about quite different things"
    rows = [(1, copied, "a", "b"), (5, copied, "a", "b"), (5, other, "a", "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, shared_id string, own_fingerprint string")
    assert Counter(map(tuple, near_dedup.drop_near_duplicates(table).collect())) == Counter([rows[0], rows[2]])


def test_texts_that_share_an_id_are_judged_by_themselves(spark):
    copied, other = "the same words again and again in every row", "a text of its own about quite different things"
    rows = [(1, copied), (5, copied), (5, other), (7, copied), (None, other)]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, copied), (5, other), (None, other)])


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates, near_dedup.near_duplicates, near_dedup.drop_near_duplicates,
])
def test_empty_table(nothing, operator):
    assert operator(nothing).count() == 0
