"""Hand-worked cases for alerts, rollups, latest price, bars and bar loads."""

from __future__ import annotations

import datetime as dt

import pytest

from tickline.operators import alerts, loads, rollups, ticks

TICKS = "seq BIGINT, timestamp TIMESTAMP, symbol STRING, price DOUBLE, volume BIGINT, change_percent DOUBLE"
T0 = dt.datetime(2024, 1, 2, 9, 30, 0)


def _t(h, m, s=0):
    return dt.datetime(2024, 1, 2, h, m, s)


@pytest.fixture()
def one_symbol_ticks(spark):
    rows = [
        (1, _t(9, 30, 0), "AAPL", 10.0, 1, 0.0),
        (2, _t(9, 30, 59), "AAPL", 20.0, 2, 0.0),
        (3, _t(9, 31, 0), "AAPL", 40.0, 3, 0.0),
        (4, _t(9, 35, 0), "AAPL", 50.0, 4, 0.0),
        (5, _t(9, 35, 0), "AAPL", 60.0, 5, 0.0),
        (6, _t(9, 30, 30), "AAPL", 30.0, 6, 0.0),  # arrives late
    ]
    return spark.createDataFrame(rows, TICKS)


def _measures(df, key):
    return {
        r[key]: (r["avg_price"], r["max_price"], r["min_price"], r["total_volume"], r["tick_count"])
        for r in df.collect()
    }


def test_one_minute_rollup(one_symbol_ticks):
    got = _measures(rollups.rollup_1min(one_symbol_ticks), "minute_timestamp")
    assert got == {
        _t(9, 30): (20.0, 30.0, 10.0, 9, 3),
        _t(9, 31): (40.0, 40.0, 40.0, 3, 1),
        _t(9, 35): (55.0, 60.0, 50.0, 9, 2),
    }


def test_five_minute_rollup_is_not_a_mean_of_means(one_symbol_ticks):
    expected = {_t(9, 30): (25.0, 40.0, 10.0, 12, 4), _t(9, 35): (55.0, 60.0, 50.0, 9, 2)}
    assert _measures(rollups.rollup_5min(one_symbol_ticks), "interval_timestamp") == expected
    assert _measures(rollups.chained_rollup(one_symbol_ticks), "interval_timestamp") == expected


def test_latest_price_breaks_ties_by_seq_and_ignores_late_rows(one_symbol_ticks):
    (row,) = ticks.latest_price(one_symbol_ticks).collect()
    assert (row["price"], row["seq"]) == (60.0, 5)


def test_minute_candles_use_time_then_seq(one_symbol_ticks):
    got = {r["bucket_start"]: (r["open"], r["high"], r["low"], r["close"], r["volume"]) for r in rollups.minute_candles(one_symbol_ticks).collect()}
    assert got[_t(9, 30)] == (10.0, 30.0, 10.0, 20.0, 9)
    assert got[_t(9, 35)] == (50.0, 60.0, 50.0, 60.0, 9)


def test_sliding_windows_cover_each_tick_five_times(one_symbol_ticks):
    rows = rollups.sliding_rollup(one_symbol_ticks).collect()
    assert sum(r["tick_count"] for r in rows) == 6 * 5
    w = {r["window_start"]: r for r in rows}
    assert w[_t(9, 31)]["tick_count"] == 3 and w[_t(9, 31)]["window_end"] == _t(9, 36)


def test_sessions_split_on_gap(spark):
    rows = [
        (1, _t(9, 0), "X", 1.0, 1, 0.0),
        (2, _t(9, 29, 59), "X", 3.0, 1, 0.0),
        (3, _t(9, 59, 59), "X", 5.0, 1, 0.0),  # exactly 30 minutes later: new session
        (4, _t(11, 0), "X", 7.0, 1, 0.0),
    ]
    df = spark.createDataFrame(rows, TICKS)
    got = sorted((r["session_start"], r["session_end"], r["tick_count"]) for r in rollups.session_rollup(df, 30, slice_hours=1).collect())
    assert got == [
        (_t(9, 0), _t(9, 59, 59), 2),
        (_t(9, 59, 59), _t(10, 29, 59), 1),
        (_t(11, 0), _t(11, 30), 1),
    ]


CHANGES = [(-4.99, None), (0.0, None), (6.0, None), (float("nan"), None), (-5.0, "Alert: AAPL dropped -5.00%"),
           (-5.125, "Alert: AAPL dropped -5.12%"), (-6.5, "Alert: AAPL dropped -6.50%"), (-6.5, "Alert: AAPL dropped -6.50%")]


def test_drop_alerts_are_inclusive_and_round_half_even(spark):
    rows = [(i, T0, "AAPL", 100.0, 0, c) for i, (c, _) in enumerate(CHANGES)]
    got = sorted(r["message"] for r in alerts.price_alerts(spark.createDataFrame(rows, TICKS)).collect())
    assert got == sorted(m for _, m in CHANGES if m)


def test_move_alerts_use_rules_and_defaults(spark):
    rows = [(1, T0, "A", 1.0, 0, -3.0), (2, T0, "A", 1.0, 0, 2.5), (3, T0, "B", 1.0, 0, 5.0), (4, T0, "B", 1.0, 0, float("nan"))]
    rules = spark.createDataFrame([("A", -2.0, None, T0)], "symbol STRING, drop_pct DOUBLE, rise_pct DOUBLE, updated_at TIMESTAMP")
    got = sorted((r["seq"], r["type"], r["threshold"], r["message"]) for r in alerts.move_alerts(spark.createDataFrame(rows, TICKS), rules).collect())
    assert got == [(1, "price_drop", -2.0, "Alert: A dropped -3.00%"), (3, "price_rise", 5.0, "Alert: B rose 5.00%")]


def test_quote_cards(spark):
    rows = [(1, T0, "UP", 12.345, 0, 0.0), (2, T0, "DN", 9.999, 0, -1.005), (3, T0, "NA", 1.0, 0, float("nan"))]
    got = {r["symbol"]: (r["price_text"], r["arrow"], r["change_text"]) for r in alerts.quote_cards(spark.createDataFrame(rows, TICKS)).collect()}
    # Python's own two-decimal formatting gives the expected text.
    assert got["UP"] == (f"${12.345:.2f}", "▲", f"▲ {0.0:.2f}%")
    assert got["DN"] == (f"${9.999:.2f}", "▼", f"▼ {abs(-1.005):.2f}%")
    assert got["NA"] == ("$1.00", "▼", "▼ nan%")


BARS = "seq BIGINT, date DATE, symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"


@pytest.fixture()
def four_days(spark):
    d = dt.date
    rows = [
        (1, d(2024, 1, 1), "S", 80.0, 105.0, 79.0, 100.0, 10),
        (1, d(2024, 1, 2), "S", 100.0, 130.0, 95.0, 125.0, 10),
        (1, d(2024, 1, 3), "S", 125.0, 125.0, 0.0, 0.0, 10),
        (1, d(2024, 1, 4), "S", 0.0, 60.0, 0.0, 60.0, 10),
    ]
    return spark.createDataFrame(rows, BARS)


PAYLOADS = (
    "fetch_id BIGINT, run_id BIGINT, position INT, requested_symbol STRING, fetched_at TIMESTAMP, "
    "symbol STRING, records ARRAY<STRUCT<date: STRING, open: DOUBLE, high: DOUBLE, low: DOUBLE, "
    "close: DOUBLE, volume: BIGINT>>, record_count INT, "
    "date_range STRUCT<start: STRING, end: STRING, period: STRING>, error STRING"
)


def test_load_statuses_follow_the_three_outcomes(spark):
    rec = [("2024-01-01", 100.0, 105.0, 99.0, 102.0, 1000000)]
    ts = dt.datetime(2024, 1, 1, 6)
    rows = [
        (1, 7, 0, "TEST", ts, "TEST", rec, 1, ("2024-01-01", None, "1d"), None),
        (2, 7, 1, "INVALID", ts, None, None, None, None, "Connection failed"),
        (3, 7, 2, "EMPTY", ts, None, None, None, None, None),
        (4, 7, 3, "NONE", ts, "NONE", [], 0, None, None),
    ]
    payloads = spark.createDataFrame(rows, PAYLOADS)
    got = {r["symbol"]: (r["status"], r["records_inserted"], r["error"]) for r in loads.load_status(payloads).collect()}
    assert got == {
        "TEST": ("success", 1, None),
        "INVALID": ("error", None, "Connection failed"),
        "EMPTY": ("no_data", 0, None),
        "NONE": ("no_data", 0, None),
    }
    (summary,) = loads.load_summary(loads.load_status(payloads)).collect()
    assert summary["status"] == "completed" and summary["total_symbols"] == 4
    assert [e["symbol"] for e in summary["results"]] == ["TEST", "INVALID", "EMPTY", "NONE"]
    flat = loads.normalize_bars(payloads).collect()
    assert [(r["symbol"], r["date"], r["close"]) for r in flat] == [("TEST", dt.date(2024, 1, 1), 102.0)]


def test_provider_answers_become_statuses(spark):
    from tickline.sources.provider import fetch_payloads

    # A made-up provider standing in for a remote service.
    def provider(symbol, period="1d", start=None, end=None):
        if symbol == "INVALID":
            raise ConnectionError("Connection failed")
        if symbol == "EMPTY":
            return None
        return {
            "symbol": symbol,
            "records": [
                {"date": "2024-01-01", "open": 100.0, "high": 105.0, "low": 99.0, "close": 102.0, "volume": 1000000},
                {"date": "2024-01-02", "open": 101.0, "high": 106.0, "low": 98.0, "close": float("nan"), "volume": 5},
            ],
            "record_count": 1,
            "date_range": {"start": None, "end": None, "period": period},
        }

    requests = spark.createDataFrame([(0, "TEST"), (1, "INVALID"), (2, "EMPTY")], "position INT, symbol STRING")
    payloads = fetch_payloads(requests, provider, run_id=3, tasks=2)
    got = {r["symbol"]: (r["status"], r["records_inserted"], r["error"]) for r in loads.load_status(payloads).collect()}
    assert got == {"TEST": ("success", 2, None), "INVALID": ("error", None, "Connection failed"), "EMPTY": ("no_data", 0, None)}
    first, second = sorted(loads.normalize_bars(payloads).collect(), key=lambda r: r["date"])
    assert (first["symbol"], first["date"], first["volume"]) == ("TEST", dt.date(2024, 1, 1), 1000000)
    assert second["close"] != second["close"]  # NaN stays NaN
