"""The physical plans have the shape the jobs are designed for.

Filters reach the Parquet scan, only needed columns are read, reductions
aggregate partially before the shuffle, per-symbol top-k is limited inside
each task, lookup lists are broadcast, and the sequence signals shuffle the
ticks once.
"""

from __future__ import annotations

import os
import re

import pytest

import tickline.queries as jobs
from tickline.operators import baselines, signals


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_reads_only_needed_columns_and_aggregates_partially(spark, root):
    p = plan(jobs.rollup_5min(spark, root))
    assert "ReadSchema: struct<timestamp:timestamp,symbol:string,price:double,volume:bigint>" in p
    assert "partial_avg" in p and "partial_max" in p


def test_latest_price_reduces_before_the_shuffle(spark, root):
    p = plan(jobs.latest_price(spark, root))
    assert "partial_max_by" in p


def test_recent_prices_limits_each_symbol_inside_tasks(spark, root):
    p = plan(jobs.recent_prices(spark, root))
    assert p.count("WindowGroupLimit") >= 2  # a partial limit below the shuffle and a final one
    assert "Partial" in p


def test_symbol_lists_are_broadcast(spark, root):
    for name in ("subscribed_ticks", "for_symbol", "move_alerts"):
        p = plan(getattr(jobs, name)(spark, root))
        assert "BroadcastHashJoin" in p, name
        assert "SortMergeJoin" not in p, name


def test_sequence_signal_drops_copies_before_shuffling(spark, root):
    ticks = spark.read.parquet(f"{root}/price_ticks.parquet")
    p = plan(signals.trailing_stats(ticks, slice_seconds=86_400))
    # Copies are dropped by a partial aggregate below the first shuffle; the
    # halo branch shuffles only ranked slice tails, and the union of ticks
    # and halo feeds the windows without another shuffle.
    scan_up = p[: p.rindex("FileScan")]
    assert re.search(r"HashAggregate\(keys=\[[^\]]*seq[^\]]*\], functions=\[partial", p)
    assert "Union" in p
    union_up = p[: p.index("Union")]
    assert "Exchange hashpartitioning" not in union_up
    assert "WindowGroupLimit" in scan_up


def test_sliced_signals_read_the_ticks_once(spark, root):
    ticks = spark.read.parquet(f"{root}/price_ticks.parquet")
    for job in (signals.trailing_stats, signals.price_changed):
        df = job(ticks, slice_seconds=86_400)
        df.collect()
        final = plan(df).split("== Initial Plan ==")[0]
        # Every other use of the ticks reads the shuffled rows again.
        once = final.count("FileScan parquet") == 1 and "ReusedExchange" in final
        assert "Union" in final and once, job


def test_signals_of_counted_ticks_shuffle_them_once(spark, root):
    for job in (jobs.price_anomalies, jobs.trailing_stats, jobs.price_changed):
        assert plan(job(spark, root)).count("Exchange") == 1, job


@pytest.mark.parametrize("slice_rows", [1_000, 1_000_000])
def test_adaptive_anomalies_read_and_shuffle_the_ticks_once(spark, root, monkeypatch, slice_rows):
    monkeypatch.setattr(baselines, "SLICE_ROWS", slice_rows)
    df = jobs.adaptive_anomalies(spark, root)
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final
