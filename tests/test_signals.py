"""Sliced sequence signals equal a brute-force pass over each symbol's ticks.

The jobs cut each symbol's timeline into time slices and copy the few
preceding ticks a slice needs; the brute force walks every symbol's ticks
in order in plain Python. Small slices make many slice edges, empty slices
and slices holding fewer ticks than the frame reaches back.
"""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from tickline.operators import rollups, signals

TICKS = "seq BIGINT, timestamp TIMESTAMP, symbol STRING, price DOUBLE, volume BIGINT, change_percent DOUBLE"


def _ticks(seed: int, n: int = 600):
    rng = random.Random(seed)
    start = dt.datetime(2026, 2, 2, 14, 30)
    rows, seq = [], 0
    for _ in range(n):
        seq += 1
        sym = rng.choice(["HOT", "HOT", "HOT", "B", "c"])
        ts = start + dt.timedelta(seconds=rng.choice([rng.randint(0, 4 * 3600), rng.randint(0, 60)]))
        price = rng.choice([10.0, 10.5, 11.0, round(rng.uniform(5, 15), 2), 0.0])
        row = (seq, ts, sym, price, rng.randint(0, 50), 0.0)
        rows.append(row)
        if rng.random() < 0.05:  # delivered twice
            rows.append(row)
    rows.extend([rows[len(rows) // 2]] * 200)  # one tick delivered many times
    return rows


def _by_symbol(rows):
    distinct = {r[0]: r for r in rows}.values()
    out: dict[str, list] = {}
    for r in sorted(distinct, key=lambda r: (r[1], r[0])):
        out.setdefault(r[2], []).append(r)
    return out


@pytest.fixture(scope="module", params=[1, 2])
def sample(request, spark):
    rows = _ticks(request.param)
    return rows, spark.createDataFrame(rows, TICKS)


SLICE = 600  # ten-minute slices


def test_trailing_stats(sample):
    rows, df = sample
    got = {r["seq"]: r for r in signals.trailing_stats(df, 60, slice_seconds=SLICE).collect()}
    expected = 0
    for seq_rows in _by_symbol(rows).values():
        for i, r in enumerate(seq_rows):
            frame = seq_rows[max(0, i - 60): i + 1]
            g = got[r[0]]
            assert g["frame_rows"] == len(frame)
            assert g["max_price"] == max(x[3] for x in frame)
            assert g["total_volume"] == sum(x[4] for x in frame)
            assert g["avg_price"] == pytest.approx(sum(x[3] for x in frame) / len(frame))
            expected += 1
    assert len(got) == expected


def test_price_changed(sample):
    rows, df = sample
    got = {r["seq"]: (r["prev_price"], r["changed"]) for r in signals.price_changed(df, slice_seconds=SLICE).collect()}
    want = {}
    for seq_rows in _by_symbol(rows).values():
        prev = None
        for r in seq_rows:
            want[r[0]] = (prev, prev is not None and prev != r[3])
            prev = r[3]
    assert got == want


def test_price_anomalies(sample):
    rows, df = sample
    got = {r["seq"]: r["zscore"] for r in signals.price_anomalies(df, 20, 1.5, slice_seconds=SLICE).collect()}
    want = {}
    for seq_rows in _by_symbol(rows).values():
        for i, r in enumerate(seq_rows):
            prior = [x[3] for x in seq_rows[max(0, i - 20): i]]
            if len(prior) < 2:
                continue
            sd = statistics.stdev(prior)
            if sd == 0:
                continue
            z = (r[3] - statistics.fmean(prior)) / sd
            if abs(z) >= 1.5:
                want[r[0]] = z
    assert set(got) == set(want)
    for k, z in want.items():
        assert got[k] == pytest.approx(z)


def test_falling_runs(sample):
    rows, df = sample
    got = sorted(
        (r["symbol"], r["start_seq"], r["end_seq"], r["falls"], r["from_price"], r["to_price"])
        for r in signals.falling_runs(df, 2, slice_seconds=SLICE).collect()
    )
    want = []
    for sym, seq_rows in _by_symbol(rows).items():
        run = []
        for prev, cur in zip(seq_rows, seq_rows[1:]):
            if cur[3] < prev[3]:
                run.append((prev, cur))
            else:
                if len(run) >= 2:
                    want.append((sym, run[0][1][0], run[-1][1][0], len(run), run[0][0][3], run[-1][1][3]))
                run = []
        if len(run) >= 2:
            want.append((sym, run[0][1][0], run[-1][1][0], len(run), run[0][0][3], run[-1][1][3]))
    assert got == sorted(want)


def test_sessions_do_not_depend_on_slices(sample):
    _, df = sample

    def rows(slice_hours):
        out = rollups.session_rollup(df, 5, slice_hours=slice_hours).collect()
        return sorted((r["symbol"], r["session_start"], r["session_end"], r["tick_count"], r["total_volume"]) for r in out)

    one_slice = rows(10_000)
    assert rows(1) == one_slice
    assert sum(r[3] for r in one_slice) == df.count()  # every copy counts in its session


def test_trailing_stats_over_seconds(sample):
    rows, df = sample
    got = {r["seq"]: r for r in signals.trailing_stats(df, 120, slice_seconds=SLICE, unit="seconds").collect()}
    for seq_rows in _by_symbol(rows).values():
        for r in seq_rows:
            frame = [x for x in seq_rows if r[1] - dt.timedelta(seconds=120) <= x[1] <= r[1]]
            g = got[r[0]]
            assert g["frame_rows"] == len(frame)
            assert g["total_volume"] == sum(x[4] for x in frame)
            assert g["max_price"] == max(x[3] for x in frame)


def test_busy_symbols_get_narrower_slices(spark, sample, monkeypatch):
    rows, df = sample
    monkeypatch.setattr(signals, "TARGET_SLICE_ROWS", 95)
    widths = {r["symbol"]: r["slice_width"] for r in signals.slice_widths(df).collect()}
    assert widths["HOT"] < widths["c"]  # the busy symbol is cut finer
    got = {r["seq"]: (r["prev_price"], r["changed"]) for r in signals.price_changed(df).collect()}
    want = {}
    for seq_rows in _by_symbol(rows).values():
        prev = None
        for r in seq_rows:
            want[r[0]] = (prev, prev is not None and prev != r[3])
            prev = r[3]
    assert got == want
    trailing = {r["seq"]: r["frame_rows"] for r in signals.trailing_stats(df, 60).collect()}
    for seq_rows in _by_symbol(rows).values():
        for i, r in enumerate(seq_rows):
            assert trailing[r[0]] == min(i, 60) + 1
    assert sorted(
        (r["symbol"], r["session_start"], r["tick_count"]) for r in rollups.session_rollup(df, 5).collect()
    ) == sorted(
        (r["symbol"], r["session_start"], r["tick_count"]) for r in rollups.session_rollup(df, 5, slice_hours=10_000).collect()
    )


@pytest.mark.parametrize("often", [40, 400])
def test_copies_at_the_edges_of_slices(spark, monkeypatch, often):
    """Ticks delivered again count once, in their own slice and in the frames of the next."""
    rng, start = random.Random(3), dt.datetime(2026, 2, 2)
    rows = [(i, start + dt.timedelta(minutes=i), "HOT" if i % 4 else "B", rng.choice([9.0, 10.0, 11.0, 30.0]), i % 7, 0.0) for i in range(1200)]
    rows += rows[::3] + [rows[599]] * often + [rows[58]] * 3  # the last ticks of two hours among them
    df = spark.createDataFrame(rows, TICKS)
    monkeypatch.setattr(signals, "TARGET_SLICE_ROWS", 150)
    widths = signals.planned_widths(df, None)
    assert {r["slice_width"] for r in widths.collect()} <= {3600, 300}
    assert signals.few_copies(widths) == (often < 150)
    trailing = {r["seq"]: r for r in signals.trailing_stats(df, 60).collect()}
    changed = {r["seq"]: r["prev_price"] for r in signals.price_changed(df).collect()}
    assert signals.trailing_stats(df, 60).count() == len(trailing) == 1200
    for seq_rows in _by_symbol(rows).values():
        for i, r in enumerate(seq_rows):
            frame = seq_rows[max(0, i - 60): i + 1]
            assert trailing[r[0]]["frame_rows"] == len(frame)
            assert trailing[r[0]]["total_volume"] == sum(x[4] for x in frame)
            assert changed[r[0]] == (seq_rows[i - 1][3] if i else None)


def test_only_symbols_larger_than_a_slice_are_sliced(spark, monkeypatch):
    start = dt.datetime(2026, 2, 2)
    rows = [(i, start + dt.timedelta(minutes=i), ("HOT", "HOT", "q", None)[i % 4], float(i % 9), 1, 0.0) for i in range(800)]
    rows.append((800, dt.datetime(1969, 12, 1), "q", 5.0, 1, 0.0))
    df = spark.createDataFrame(rows, TICKS)
    monkeypatch.setattr(signals, "TARGET_SLICE_ROWS", 500)  # fewer than all ticks, more than any symbol has
    assert signals.planned_widths(df, None) == signals.WHOLE_TIMELINE
    monkeypatch.setattr(signals, "TARGET_SLICE_ROWS", 300)
    assert [r["symbol"] for r in signals.planned_widths(df, None).collect()] == ["HOT"]
    found = {r["seq"]: r["frame_rows"] for r in signals.trailing_stats(df, 60).collect()}
    assert found == {r[0]: min(i, 60) + 1 for seq_rows in _by_symbol(rows).values() for i, r in enumerate(seq_rows)}


def test_a_stray_timestamp_does_not_widen_slices(spark):
    ticks = spark.range(5000).selectExpr("'A' AS symbol", "timestamp_seconds(1770000000 + id % 3600) AS timestamp")
    stray = spark.sql("SELECT 'A' AS symbol, timestamp_seconds(5) AS timestamp")
    widths = [signals.slice_widths(t, target_rows=1000).first()["slice_width"] for t in (ticks, ticks.union(stray))]
    assert widths == [300, 300]


def test_lateness_does_not_depend_on_blocks(sample):
    rows, df = sample
    def report(block):
        return sorted(tuple(r) for r in signals.tick_lateness(df, seq_block=block).collect())
    small = report(7)
    assert small == report(10**12)
    by_symbol = _by_symbol(rows)
    late = 0
    for seq_rows in by_symbol.values():
        seen = None
        for r in sorted(seq_rows, key=lambda r: r[0]):  # arrival order
            if seen is not None and seen > r[1]:
                late += 1
            seen = r[1] if seen is None else max(seen, r[1])
    assert sum(r[3] for r in small) == late
