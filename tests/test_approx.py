"""Approximate jobs stay within their stated error, checked by brute force."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest

import tickline.queries as jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, data_dir):
    root = os.path.join(data_dir, request.param)
    rows = pq.read_table(f"{root}/price_ticks.parquet", columns=["symbol", "timestamp", "price"]).to_pylist()
    return root, rows


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_daily_quantiles_are_within_one_percent_of_rank(spark, landed):
    root, rows = landed
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r["symbol"], _utc(r["timestamp"]).date())].append(r["price"])
    got = {(r["symbol"], r["day"]): r for r in jobs.approx_price_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for key, prices in groups.items():
        prices.sort()
        n, row = len(prices), got[key]
        assert row["tick_count"] == n
        assert row["p05"] <= row["p50"] <= row["p95"]
        for q, value in ((0.05, row["p05"]), (0.5, row["p50"]), (0.95, row["p95"])):
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks, "the estimate is a price of the group"
            assert min(abs(rk - math.ceil(q * n)) for rk in ranks) <= 0.01 * n


def test_active_symbols_within_five_percent(spark, landed):
    root, rows = landed
    exact = collections.defaultdict(set)
    counts = collections.Counter()
    for r in rows:
        hour = _utc(r["timestamp"]).replace(minute=0, second=0, microsecond=0)
        exact[hour].add(r["symbol"])
        counts[hour] += 1
    got = {r["hour_start"]: r for r in jobs.approx_active_symbols(spark, root).collect()}
    assert set(got) == set(exact)
    for hour, symbols in exact.items():
        assert got[hour]["tick_count"] == counts[hour]
        assert abs(got[hour]["active_symbols"] - len(symbols)) <= 0.05 * len(symbols)
