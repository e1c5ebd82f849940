"""Alert outcomes across clock hours, checked loads and backfills that run twice."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from tickline.operators import breakouts, loads, reviews
from tickline.plans import tables
from tickline.plans.loads import run_backfill, run_validated_load
from tickline.schemas import BAR_PAYLOADS, DAILY_BARS, PROVIDER_ANSWERS, TICKS
from tickline.session import lookup_join

T0 = dt.datetime(2026, 2, 2, 14, 30)


def test_an_alert_is_followed_for_exactly_one_hour(spark):
    def tick(seq, seconds, price, change=0.0, symbol="A"):
        return seq, T0 + dt.timedelta(seconds=seconds), symbol, price, 1, change

    rows = [
        tick(1, 0, 10.0, -5.0), tick(2, 0, 1.0), tick(3, 60, 9.0), tick(3, 60, 9.0), tick(4, 3600, 12.0), tick(5, 3600, 11.0),
        tick(6, 3601, 2.0, -9.0), tick(7, 9000, 3.0), tick(8, 60, 4.0, symbol="B"), tick(9, 70, 0.0), tick(10, 80, float("nan")),
    ]
    found = {r["seq"]: r for r in reviews.alert_outcomes(spark.createDataFrame(rows, TICKS)).collect()}
    assert set(found) == {1, 6}
    first = found[1]
    assert (first["followers"], first["later_price"], first["lowest_price"]) == (3, 11.0, 9.0)
    assert abs(first["later_change"] - 10.0) < 1e-9
    assert (found[6]["followers"], found[6]["later_price"], found[6]["lowest_price"]) == (0, None, None)


@pytest.mark.parametrize("max_rows", [0, 100])
def test_a_lookup_table_of_any_size_gives_the_same_join(spark, max_rows):
    rows = spark.range(1000).selectExpr("id", "if(id % 3 = 0, 'BUSY', concat('S', id % 7)) AS symbol")
    lookup = spark.createDataFrame([("BUSY", 1), ("S1", 2), ("S2", 3), ("X", 4)], "symbol string, value int")
    found = lookup_join(rows, lookup, ["symbol"], max_rows=max_rows)
    assert found.columns == ["symbol", "id", "value"]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.join(lookup, "symbol").collect()))


def test_breakouts_leave_the_range_of_the_year_before(spark):
    def bar(seq, date, high, low, symbol="A"):
        return seq, dt.date.fromisoformat(date), symbol, low, high, low, low, 1

    def tick(seq, minute, price, symbol="A"):
        return seq, T0 + dt.timedelta(minutes=minute), symbol, price, 1, 0.0

    old = [bar(1, "2025-02-01", 90.0, 1.0), bar(2, "2025-02-02", 20.0, 11.0)]  # the first is 366 days old
    new = [bar(3, "2026-02-01", 50.0, 10.0), bar(4, "2026-02-01", 15.0, 12.0)]  # loaded again, lower
    odd = [bar(5, "2026-02-02", 99.0, 0.5), bar(6, "2026-01-05", float("inf"), 12.0), bar(7, "2026-01-06", float("nan"), 12.0)]
    rows = [tick(1, 0, 20.0), tick(2, 1, 20.5), tick(3, 1, 21.0), tick(4, 2, 10.9), tick(5, 3, 0.0), tick(6, 0, 99.0, "B")]
    rows += [tick(7, 1440, 99.5), tick(7, 1440, 99.5), tick(8, 1441, 0.5)]
    found = breakouts.range_breakouts(spark.createDataFrame(rows, TICKS), spark.createDataFrame(old + new + odd, DAILY_BARS))
    got = sorted((r["seq"], r["side"], r["passed_price"], r["bars"]) for r in found.collect())
    assert got == [(2, "high", 20.0, 2), (4, "low", 11.0, 2), (7, "high", 99.0, 2)]


def _payload(fetch_id, run_id, records):
    return fetch_id, run_id, 0, "A", T0, "A", records, len(records), None, None


def test_a_checked_load_that_runs_again_replaces_bars_and_quarantine(spark, scratch):
    good, bad = ("2026-02-02", 1.0, 2.0, 1.0, 2.0, 5), ("2026-02-03", 1.0, 2.0, 1.5, 2.0, 5)
    first = spark.createDataFrame([_payload(1, 7, [good, bad, good, None]), _payload(2, 8, [bad])], BAR_PAYLOADS)
    checked = run_validated_load(spark, first, scratch).orderBy("fetch_id", "item").collect()
    assert [r["problem"] for r in checked] == [None, "outside_range", "repeated_date", "missing_value", "outside_range"]
    assert tables.read_bars(spark, f"{scratch}/bars").count() == 1
    assert tables.read_quarantine(spark, f"{scratch}/quarantine").count() == 4
    run_validated_load(spark, spark.createDataFrame([_payload(1, 7, [bad])], BAR_PAYLOADS), scratch)
    assert tables.read_bars(spark, f"{scratch}/bars").count() == 0
    left = tables.read_quarantine(spark, f"{scratch}/quarantine").orderBy("run_id").collect()
    assert [(r["run_id"], r["problem"]) for r in left] == [(7, "outside_range"), (8, "outside_range")]


def test_a_second_backfill_appends_nothing(spark, scratch):
    table = f"bars_{uuid.uuid4().hex[:8]}"
    stored = [(5, dt.date(2026, 2, 2), "A", 1.0, 1.0, 1.0, 1.0, 1)]
    schema = "seq LONG, date DATE, symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume LONG"
    tables.store_bars(spark.createDataFrame(stored, schema), table, f"{scratch}/bars")
    bar = ("2026-02-03", 2.0, 2.0, 2.0, 2.0, 2)
    answers = [(1, "A", T0, [bar], None), (2, "A", T0, [("2026-02-30", 3.0, 3.0, 3.0, 3.0, 3), bar], None), (3, "A", T0, None, "down")]
    answers = spark.createDataFrame(answers, PROVIDER_ANSWERS)
    directory = spark.createDataFrame([("C", "crypto")], "symbol STRING, asset_class STRING")
    symbols = spark.createDataFrame([("A",), ("A",), ("C",)], "symbol STRING")
    wanted = loads.wanted_bars(symbols, directory, "2026-02-01", "2026-02-03")
    assert wanted.count() == 5
    report = run_backfill(spark, table, wanted, answers).collect()
    assert [(r["symbol"], r["run_id"], r["close"]) for r in report if r["status"] == "filled"] == [("A", 1, 2.0)]
    assert len(report) == 4
    again = run_backfill(spark, table, wanted, answers)
    assert again.count() == 3 and again.where("status = 'filled'").isEmpty()
    assert sorted(r["seq"] > 5 for r in spark.table(table).collect()) == [False, True]
