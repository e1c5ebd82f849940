"""Table upkeep: appends, retried loads, compaction, retention, alert fan-out."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tickline.operators import alerts, loads
from tickline.plans import tables
from tickline.plans.loads import run_bar_load
from tickline.sources.tables import read_table, stream_table
from tickline.streaming.fanout import AlertFanout
from tests.compare import diff_rows


def _same(a, b):
    only_a, only_b = diff_rows(a.collect(), b.collect())
    assert not only_a and not only_b, (only_a[:3], only_b[:3])


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _tick_table(spark, root, scratch, files_per_day):
    name = f"ticks_{uuid.uuid4().hex[:8]}"
    tables.create_tables(spark, name, f"{scratch}/ticks", f"{name}_bars", f"{scratch}/bars")
    rows = tables.prepare_ticks(read_table(spark, root, "price_ticks"))
    rows.repartition(files_per_day).write.mode("append").partitionBy("day").parquet(f"{scratch}/ticks")
    tables.register_partitions(spark, name)
    return name


def _files(path):
    return [f for f in glob.glob(f"{path}/**/*.parquet", recursive=True)]


def test_compaction_keeps_rows_and_the_open_day(spark, root, scratch):
    name = _tick_table(spark, root, scratch, files_per_day=6)
    before = spark.table(name).collect()
    days = sorted({r["day"] for r in before})
    open_day = days[-1]
    open_files = sorted(spark.table(name).where(F.col("day") == open_day).inputFiles())
    files_before = {d: len(spark.table(name).where(F.col("day") == d).inputFiles()) for d in days[:-1]}
    compacted = tables.compact_days(spark, name, f"{scratch}/compacted")
    assert compacted == [d.isoformat() for d in days[:-1] if files_before[d] > 1]
    after = spark.table(name)
    only_a, only_b = diff_rows(before, after.collect())
    assert not only_a and not only_b
    assert sorted(after.where(F.col("day") == open_day).inputFiles()) == open_files
    for d in days[:-1]:
        files = after.where(F.col("day") == d).inputFiles()
        assert len(files) == 1 and ("/compacted/" in files[0]) == (d.isoformat() in compacted)
    assert len(_files(f"{scratch}/ticks")) > 0  # old files are left, never deleted
    assert tables.compact_days(spark, name, f"{scratch}/compacted") == []


def test_compaction_splits_a_large_day(spark, scratch):
    name = f"ticks_{uuid.uuid4().hex[:8]}"
    tables.create_tables(spark, name, f"{scratch}/ticks", f"{name}_bars", f"{scratch}/bars")
    ticks = spark.range(300_000).selectExpr(
        "id as seq", "timestamp'2026-02-02' + make_dt_interval(if(id < 10, 1, 0), 0, 0, id % 9000) as timestamp",
        "concat('S', id % 7) as symbol", "rand(1) as price", "id as volume", "rand(2) as change_percent",
    )
    tables.prepare_ticks(ticks).repartition(80).write.mode("append").partitionBy("day").parquet(f"{scratch}/ticks")
    tables.register_partitions(spark, name)
    before = spark.table(name).collect()
    assert tables.compact_days(spark, name, f"{scratch}/compacted", 6 << 20) == ["2026-02-02"]
    after = spark.table(name)
    assert 1 < len(after.where("day = '2026-02-02'").inputFiles()) < 20
    assert sorted(before) == sorted(after.collect())
    assert tables.compact_days(spark, name, f"{scratch}/compacted", 6 << 20) == []


def test_retention_drops_whole_day_partitions(spark, root, scratch):
    name = _tick_table(spark, root, scratch, files_per_day=1)
    expired = tables.expire_days(spark, name, "2026-02-20", keep_days=10)
    kept = spark.table(name)
    assert expired and all(d <= "2026-02-10" for d in expired)
    assert kept.where(F.col("day") <= F.lit("2026-02-10").cast("date")).count() == 0
    _same(kept.select("seq", "timestamp", "symbol", "price", "volume", "change_percent", "day"),
          tables.retained_ticks(read_table(spark, root, "price_ticks"), "2026-02-20", 10))


def test_append_ticks_fills_defaults_and_cuts_seconds(spark, scratch):
    rows = [
        (1, dt.datetime(2026, 2, 2, 15, 0, 0, 700000), "A", float("nan"), None, None),
        (2, None, "B", 1.0, 5, -1.0),
    ]
    df = spark.createDataFrame(rows, "seq BIGINT, timestamp TIMESTAMP, symbol STRING, price DOUBLE, volume BIGINT, change_percent DOUBLE")
    tables.append_ticks(df, f"{scratch}/t", now="2026-02-03 10:11:12.5")
    got = {r["seq"]: r for r in tables.read_ticks(spark, f"{scratch}/t").collect()}
    assert got[1]["timestamp"] == dt.datetime(2026, 2, 2, 15, 0, 0) and got[1]["volume"] == 0
    assert got[1]["change_percent"] == 0.0 and got[1]["price"] != got[1]["price"]
    assert got[2]["timestamp"] == dt.datetime(2026, 2, 3, 10, 11, 12) and got[2]["day"] == dt.date(2026, 2, 3)
    tables.append_ticks(df.limit(0), f"{scratch}/t")
    assert tables.read_ticks(spark, f"{scratch}/t").count() == 2


def test_rerunning_a_load_replaces_only_its_own_output(spark, root, scratch):
    payloads = read_table(spark, root, "bar_payloads")
    first = run_bar_load(spark, payloads, scratch)
    bars_once = tables.read_bars(spark, first.bars_path).collect()
    again = run_bar_load(spark, payloads, scratch)
    assert again.statuses.count() == payloads.count()
    only_a, only_b = diff_rows(bars_once, tables.read_bars(spark, again.bars_path).collect())
    assert not only_a and not only_b
    _same(again.statuses, loads.load_status(payloads))
    assert spark.read.parquet(again.summary_path).count() == payloads.select("run_id").distinct().count()


def test_a_failing_consumer_does_not_block_the_others(spark, root, scratch):
    alert_stream = alerts.price_alerts(stream_table(spark, root, "price_ticks"))
    fan = AlertFanout(alert_stream, f"{scratch}/checkpoints", {"availableNow": True})

    def keep(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{scratch}/kept/batch_id={batch_id}")

    def broken(batch, batch_id):
        raise RuntimeError("consumer is down")

    fan.register("broken", broken)
    fan.register("kept", keep)
    errors = fan.await_all()
    assert errors["kept"] is None and errors["broken"] is not None
    delivered = spark.read.parquet(f"{scratch}/kept").drop("batch_id")
    _same(delivered, alerts.price_alerts(read_table(spark, root, "price_ticks")))
