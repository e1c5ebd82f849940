"""Jobs that write each row once: equal to their batch operators whatever the
micro-batches, and unharmed by a restart or a batch that runs twice."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tickline.operators import patterns, reviews, rollups
from tickline.schemas import TICKS
from tickline.sources.tables import stream_table
from tickline.streaming import jobs
from tickline.streaming.closing import read_closed
from tests.compare import diff_rows

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def plain_rebounds(prices, alerts, rise):
    """Walks forward from every alert."""
    found = []
    for i in [i for i, alert in enumerate(alerts) if alert]:
        rebound = next((j for j in range(i + 1, len(prices)) if (prices[j] - prices[i]) / prices[i] * 100 >= rise), None)
        if rebound is not None:
            least = min(prices[i : rebound + 1])
            low = next((j for j in range(rebound + 1, len(prices)) if prices[j] < least), None)
            if low is not None:
                found.append((i, rebound, low))
    return found


@given(st.lists(st.tuples(st.integers(1, 12), st.booleans()), max_size=40), st.sampled_from([0.1, 10.0, 100.0]))
def test_rebounds_equal_a_walk_from_every_alert(ticks, rise):
    prices, alerts = [float(p) for p, _ in ticks], [a for _, a in ticks]
    assert sorted(patterns.rebounds_and_lows(prices, alerts, rise)) == plain_rebounds(prices, alerts, rise)


@pytest.fixture(scope="module")
def days() -> list[list[tuple]]:
    """Five days of ticks, each in any order. One symbol has half of them; some ticks come twice."""
    draw = random.Random(5)
    found, seq = [], 0
    for day in range(5):
        rows = []
        for _ in range(1200):
            seq += 1
            at = T0 + dt.timedelta(days=day, seconds=draw.randrange(0, 86_400, 7))
            symbol = draw.choice(["BUSY", "BUSY", "B", "C", "UNKNOWN"])
            price = draw.choice([0.0, float("nan"), *[round(draw.uniform(9, 10), 2)] * 20])
            rows.append((seq, at, symbol, price, draw.randrange(9), draw.choice([-5.0, -6.5, 0.0, 1.0, float("nan")])))
        rows += rows[:20]
        draw.shuffle(rows)
        found.append(rows)
    return found


def land(days: list[list[tuple]], folder: str, files_per_day: int, first: int = 0) -> None:
    names = ["seq", "timestamp", "symbol", "price", "volume", "change_percent"]
    kinds = [pa.int64(), pa.timestamp("us", "UTC"), pa.string(), pa.float64(), pa.int64(), pa.float64()]
    for d, rows in enumerate(days, first):
        step = -(-len(rows) // files_per_day)
        for part in range(files_per_day):
            columns = zip(*rows[part * step : (part + 1) * step])
            table = pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
            path = f"{folder}/day-{d}-{part}.parquet"
            pq.write_table(table, path)
            # A stream reads files by their time, which can be the same for files written in quick succession.
            landed = (T0 + dt.timedelta(hours=d, minutes=part)).timestamp()
            os.utime(path, (landed, landed))


def same(found, expected):
    assert expected.count() > 10
    only_found, only_expected = diff_rows(found.collect(), expected.collect())
    assert not only_found and not only_expected, (only_found[:3], only_expected[:3])


def run(spark, root, scratch, start):
    stream = stream_table(spark, root, "price_ticks", max_files_per_trigger=1)
    query = start(stream, f"{scratch}/out", f"{scratch}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None


CLOSING = {
    "outcomes": (jobs.start_alert_outcomes, reviews.alert_outcomes, "timestamp", 3600, jobs.OUTCOME_SCHEMA),
    "rebounds": (jobs.start_failed_rebounds, patterns.failed_rebounds, "alert_time", 1800, patterns.REBOUND_SCHEMA),
}


@pytest.mark.parametrize("name", CLOSING)
def test_each_row_is_written_once_across_batches_and_a_restart(spark, days, tmp_path, name):
    start, operator, time, within, schema = CLOSING[name]
    landing = tmp_path / "landing" / "price_ticks.parquet"
    landing.mkdir(parents=True)

    def final(upto):
        rows = [r for day in days[:upto] for r in day]
        ticks = spark.createDataFrame(rows, TICKS)
        last = max(r[1] for r in rows) - dt.timedelta(seconds=within + 86_400)
        return operator(ticks).where(f"{time} <= timestamp '{last:%Y-%m-%d %H:%M:%S}'")

    land(days[:3], str(landing), 2)
    run(spark, str(tmp_path / "landing"), tmp_path, start)
    same(read_closed(spark, f"{tmp_path}/out", schema), final(3))
    # The last batch is done, but its commit gets lost, so that it runs once more.
    commits = sorted((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    (commits[-1].parent / f".{commits[-1].name}.crc").unlink(missing_ok=True)
    land(days[3:], str(landing), 1, first=3)
    run(spark, str(tmp_path / "landing"), tmp_path, start)
    same(read_closed(spark, f"{tmp_path}/out", schema), final(5))


def test_rows_can_be_written_in_longer_spans(spark, days, tmp_path):
    landing = tmp_path / "landing" / "price_ticks.parquet"
    landing.mkdir(parents=True)
    land(days, str(landing), 3)

    def start(*args, **options):
        return jobs.start_alert_outcomes(*args, every=86_400, **options)

    run(spark, str(tmp_path / "landing"), tmp_path, start)
    found = read_closed(spark, f"{tmp_path}/out", jobs.OUTCOME_SCHEMA)
    batches = len(list((tmp_path / "out" / "rows").glob("batch_id=*")))
    assert batches <= 4
    expected = reviews.alert_outcomes(spark.createDataFrame([r for day in days for r in day], TICKS))
    assert not diff_rows(found.collect(), expected.collect())[0]


def test_sessions_and_breadth_in_small_batches(spark, days, tmp_path):
    landing = tmp_path / "landing" / "price_ticks.parquet"
    landing.mkdir(parents=True)
    # Only every fortieth tick, so that there are gaps.
    sparse = [sorted(rows, key=lambda r: r[0] % 40)[:40] for rows in days]
    land(sparse, str(landing), 2)
    ticks = spark.createDataFrame([r for day in sparse for r in day], TICKS)
    last = max(r[1] for r in sparse[-1]) - dt.timedelta(days=1)
    run(spark, str(tmp_path / "landing"), tmp_path / "s", jobs.start_final_sessions)
    expected = rollups.session_rollup(ticks).where(f"session_end <= timestamp '{last:%Y-%m-%d %H:%M:%S}'")
    same(jobs.read_sink(spark, f"{tmp_path}/s/out", jobs.SESSION_SCHEMA), expected)
    run(spark, str(tmp_path / "landing"), tmp_path / "b", jobs.start_market_breadth)
    found = jobs.read_sink(spark, f"{tmp_path}/b/out", jobs.BREADTH_SCHEMA).collect()
    windows = {}
    for seq, at, symbol, _, _, change in (r for day in sparse for r in day):
        if change == change and symbol != "UNKNOWN":
            start = at - dt.timedelta(seconds=at.timestamp() % 300)
            if start + dt.timedelta(minutes=5) <= last:
                windows.setdefault(start.replace(tzinfo=None), {}).setdefault(symbol, []).append((at, seq, change))
    expected = {start: [max(rows)[2] for rows in symbols.values()] for start, symbols in windows.items()}
    assert len(found) == len(expected) > 10
    for row in found:
        changes = expected[row["window_start"]]
        assert row["active_symbols"] == len(changes) == row["advancing"] + row["declining"] + row["unchanged"]
        assert row["declining"] == sum(c < 0 for c in changes) and abs(row["mean_change"] - sum(changes) / len(changes)) < 1e-9
