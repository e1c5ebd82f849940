"""Streaming jobs end equal to their batch jobs, whatever the micro-batch
split, with late ticks, and across a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickline.operators import alerts, rollups, signals, ticks
from tickline.plans import tables
from tickline.sources.tables import stream_table
from tickline.streaming import jobs
from tests.compare import diff_rows

DRAIN = {"availableNow": True}


def _land(table: pa.Table, folder: str, parts: int) -> list[pa.Table]:
    """Cut a table into ``parts`` files in arrival (seq) order."""
    os.makedirs(folder, exist_ok=True)
    table = table.sort_by("seq")
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{folder}/part-{i:03d}.parquet")
    return chunks


@pytest.fixture(scope="module")
def tick_source(data_dir):
    t = pq.read_table(f"{data_dir}/sf0.001/price_ticks.parquet")
    # A tick that arrives last but belongs to an early, already-seen minute.
    first = t.slice(0, 1).to_pylist()[0]
    late = dict(first, seq=10**12, price=first["price"] + 1.0, volume=7)
    return pa.concat_tables([t, pa.Table.from_pylist([late], schema=t.schema)])


@pytest.fixture()
def landed(tick_source, scratch):
    root = f"{scratch}/landing"
    _land(tick_source, f"{root}/price_ticks.parquet", 5)
    return root


def _same(a, b):
    only_a, only_b = diff_rows(a.collect(), b.collect())
    assert not only_a and not only_b, (only_a[:3], only_b[:3])


def _run(start_fn, spark, root, scratch, *args, name="price_ticks"):
    stream = stream_table(spark, root, name, max_files_per_trigger=1)
    q = start_fn(stream, *args, f"{scratch}/out", f"{scratch}/checkpoint", trigger=DRAIN)
    q.awaitTermination()
    assert q.exception() is None
    return f"{scratch}/out"


def test_rollups_equal_batch(spark, landed, scratch):
    batch = spark.read.parquet(f"{landed}/price_ticks.parquet")
    out1 = _run(jobs.start_rollup, spark, landed, f"{scratch}/r1", "1 minute")
    _same(jobs.read_rollup(spark, out1, "minute_timestamp"), rollups.rollup_1min(batch))
    _same(jobs.read_sliding_rollup(spark, out1), rollups.sliding_rollup(batch))
    out5 = _run(jobs.start_rollup, spark, landed, f"{scratch}/r5", "5 minutes")
    _same(jobs.read_rollup(spark, out5, "interval_timestamp"), rollups.rollup_5min(batch))
    parts = spark.read.parquet(f"{out1}/partials")
    assert parts.select("batch_id").distinct().count() == 5


def test_candles_and_sessions_equal_batch(spark, landed, scratch):
    batch = spark.read.parquet(f"{landed}/price_ticks.parquet")
    out = _run(jobs.start_candles, spark, landed, f"{scratch}/c")
    _same(jobs.read_candles(spark, out), rollups.minute_candles(batch))
    out = _run(jobs.start_sessions, spark, landed, f"{scratch}/s")
    _same(jobs.read_sessions(spark, out), rollups.session_rollup(batch))


def test_restart_neither_loses_nor_repeats(spark, tick_source, scratch):
    root = f"{scratch}/landing"
    folder = f"{root}/price_ticks.parquet"
    os.makedirs(folder)
    table = tick_source.sort_by("seq")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{folder}/part-000.parquet")
    _run(jobs.start_rollup, spark, root, f"{scratch}/r", "1 minute")
    _run(jobs.start_price_alerts, spark, root, f"{scratch}/a")
    pq.write_table(table.slice(half), f"{folder}/part-001.parquet")  # more lands after a stop
    out = _run(jobs.start_rollup, spark, root, f"{scratch}/r", "1 minute")
    alerts_out = _run(jobs.start_price_alerts, spark, root, f"{scratch}/a")
    batch = spark.read.parquet(folder)
    assert batch.count() == table.num_rows
    _same(jobs.read_rollup(spark, out, "minute_timestamp"), rollups.rollup_1min(batch))
    _same(jobs.read_sink(spark, alerts_out, jobs.ALERT_SCHEMA), alerts.price_alerts(batch))


def test_quote_board_keeps_latest_and_previous(spark, landed, scratch):
    batch = spark.read.parquet(f"{landed}/price_ticks.parquet")
    out = _run(jobs.start_quote_board, spark, landed, f"{scratch}/b")
    board = jobs.read_quote_board(spark, out)
    flags = signals.price_changed(batch)
    expected = flags.groupBy("symbol").agg(
        F.max_by(F.struct("timestamp", "seq", "price", "prev_price", "changed"), F.struct("timestamp", "seq")).alias("b")
    ).select("symbol", "b.timestamp", "b.seq", "b.price", "b.prev_price", "b.changed")
    _same(board.select("symbol", "timestamp", "seq", "price", "prev_price", "changed"), expected)


def test_dedupe_and_alerts_equal_batch(spark, landed, scratch):
    batch = spark.read.parquet(f"{landed}/price_ticks.parquet")
    out = _run(jobs.start_dedupe, spark, landed, f"{scratch}/d")
    _same(jobs.read_sink(spark, out, "seq BIGINT, timestamp TIMESTAMP, symbol STRING, price DOUBLE, volume BIGINT, change_percent DOUBLE"), ticks.dedupe_ticks(batch))
    rules = spark.createDataFrame([("AAPL", -1.0, 1.0, dt.datetime(2026, 1, 1))], "symbol STRING, drop_pct DOUBLE, rise_pct DOUBLE, updated_at TIMESTAMP")
    out = _run(jobs.start_move_alerts, spark, landed, f"{scratch}/m", rules)
    _same(jobs.read_sink(spark, out, jobs.MOVE_ALERT_SCHEMA), alerts.move_alerts(batch, rules))


def _new_table(spark, scratch) -> str:
    name = f"ingested_{uuid.uuid4().hex[:8]}"
    tables.create_tables(spark, name, f"{scratch}/ticks", f"{name}_bars", f"{scratch}/bars")
    return name


def test_a_batch_cut_short_is_completed(spark, scratch):
    table = _new_table(spark, scratch)
    rows = [(i % 4, dt.datetime(2026, 2, 2 + i % 3), "A", float("nan") if i % 2 else 1.5, 1, 0.0) for i in range(12)]
    batch = spark.createDataFrame(rows, "seq LONG, timestamp TIMESTAMP, symbol STRING, price DOUBLE, volume LONG, change_percent DOUBLE")
    tables.append_tick_batch(batch.where("day(timestamp) = 2").limit(3), table, "job/7")
    tables.append_tick_batch(batch, table, "job/7", replayed=True)
    tables.append_tick_batch(batch, table, "job/7", replayed=True)
    _same(spark.table(table).drop("batch", "day"), batch)


def test_board_and_sessions_survive_a_restart(spark, tick_source, scratch):
    root = f"{scratch}/landing"
    folder = f"{root}/price_ticks.parquet"
    os.makedirs(folder)
    table = tick_source.sort_by("seq")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{folder}/part-000.parquet")
    _run(jobs.start_quote_board, spark, root, f"{scratch}/b")
    _run(jobs.start_sessions, spark, root, f"{scratch}/s")
    pq.write_table(table.slice(half), f"{folder}/part-001.parquet")  # the rest lands after a stop
    board = jobs.read_quote_board(spark, _run(jobs.start_quote_board, spark, root, f"{scratch}/b"))
    sessions = jobs.read_sessions(spark, _run(jobs.start_sessions, spark, root, f"{scratch}/s"))
    batch = spark.read.parquet(folder)
    flags = signals.price_changed(batch)
    expected = flags.groupBy("symbol").agg(
        F.max_by(F.struct("timestamp", "seq", "price", "prev_price", "changed"), F.struct("timestamp", "seq")).alias("b")
    ).select("symbol", "b.timestamp", "b.seq", "b.price", "b.prev_price", "b.changed")
    _same(board.select("symbol", "timestamp", "seq", "price", "prev_price", "changed"), expected)
    _same(sessions, rollups.session_rollup(batch))


def test_consolidated_partials_equal_batch(spark, landed, scratch):
    batch = spark.read.parquet(f"{landed}/price_ticks.parquet")

    def run(start_fn, name, *args):
        stream = stream_table(spark, landed, "price_ticks", max_files_per_trigger=1)
        q = start_fn(stream, *args, f"{scratch}/{name}/out", f"{scratch}/{name}/ck", trigger=DRAIN, consolidate_every=2)
        q.awaitTermination()
        assert q.exception() is None
        assert os.path.isdir(f"{scratch}/{name}/out/consolidated/upto=3")
        return f"{scratch}/{name}/out"

    _same(jobs.read_rollup(spark, run(jobs.start_rollup, "r", "1 minute"), "minute_timestamp"), rollups.rollup_1min(batch))
    _same(jobs.read_candles(spark, run(jobs.start_candles, "c")), rollups.minute_candles(batch))
    _same(jobs.read_sessions(spark, run(jobs.start_sessions, "s")), rollups.session_rollup(batch))


def test_watermarked_rollup_emits_closed_buckets_once(spark, tick_source, scratch):
    root = f"{scratch}/landing"
    in_time = tick_source.sort_by("timestamp")
    _land(in_time, f"{root}/price_ticks.parquet", 4)  # ticks arrive in event-time order
    stream = stream_table(spark, root, "price_ticks", max_files_per_trigger=1)
    q = jobs.start_final_rollup(stream, "5 minutes", "10 minutes", f"{scratch}/out", f"{scratch}/ck", trigger=DRAIN)
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    batch = spark.read.parquet(f"{root}/price_ticks.parquet")
    expected = rollups.rollup_5min(batch).withColumnRenamed("interval_timestamp", "bucket_start")
    rows = got.collect()
    assert len(rows) == len({(r["symbol"], r["bucket_start"]) for r in rows})  # each bucket once
    only_got, _ = diff_rows(rows, expected.collect())
    assert not only_got  # every emitted bucket is final and right
    latest = batch.agg(F.max("timestamp")).first()[0]
    closed = expected.where(F.col("bucket_start") < F.lit(latest - dt.timedelta(minutes=20)))
    _, missing = diff_rows(rows, closed.collect())
    assert not missing  # buckets well behind the watermark were all emitted


def test_batch_stats_add_up_to_the_whole(spark, landed, scratch):
    batch = spark.read.parquet(f"{landed}/price_ticks.parquet")
    out = _run(jobs.start_batch_stats, spark, landed, f"{scratch}/st")
    stats = jobs.read_batch_stats(spark, out)
    assert stats.select("batch_id").distinct().count() == 5
    summed = stats.groupBy("symbol").agg(
        F.sum(F.col("avg_price") * F.col("tick_count")).alias("price_sum"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("tick_count").alias("tick_count"),
    ).select(
        "symbol", (F.col("price_sum") / F.col("tick_count")).alias("avg_price"), "max_price", "min_price",
        F.col("total_volume").cast("bigint").alias("total_volume"), "tick_count",
    )
    _same(summed, rollups.symbol_stats(batch))


def test_state_on_rocksdb(spark, landed, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        board = jobs.read_quote_board(spark, _run(jobs.start_quote_board, spark, landed, f"{scratch}/b"))
        deduped = jobs.read_sink(spark, _run(jobs.start_dedupe, spark, landed, f"{scratch}/d"), jobs.TICKS_SCHEMA)
    finally:
        spark.conf.set(key, before)
    batch = spark.read.parquet(f"{landed}/price_ticks.parquet")
    latest = ticks.latest_price(ticks.dedupe_ticks(batch))
    _same(board.select("symbol", "timestamp", "seq", "price"), latest.select("symbol", "timestamp", "seq", "price"))
    _same(deduped, ticks.dedupe_ticks(batch))


def test_feed_sink_and_frame_reader_equal_batch(spark, data_dir, scratch):
    root = f"{scratch}/landing"
    odd = f"{data_dir}/odd"
    _land(pq.read_table(f"{odd}/quote_messages.parquet"), f"{root}/quote_messages.parquet", 3)
    _land(pq.read_table(f"{odd}/price_ticks.parquet"), f"{root}/price_ticks.parquet", 3)
    _land(pq.read_table(f"{odd}/quote_frames.parquet"), f"{root}/quote_frames.parquet", 3)
    messages = stream_table(spark, root, "quote_messages", max_files_per_trigger=1)
    tick_stream = stream_table(spark, root, "price_ticks", max_files_per_trigger=1)
    q = jobs.start_feed(messages, tick_stream, f"{scratch}/feed", f"{scratch}/feed-ck", trigger=DRAIN)
    q.awaitTermination()
    feed = jobs.read_feed(spark, f"{scratch}/feed")
    expected = alerts.event_feed(
        spark.read.parquet(f"{root}/quote_messages.parquet"),
        alerts.price_alerts(spark.read.parquet(f"{root}/price_ticks.parquet")),
    )
    only_a, only_b = diff_rows(feed.collect(), expected.collect(), json_columns=(1,))
    assert not only_a and not only_b
    assert {p.split("=")[1] for p in os.listdir(f"{scratch}/feed") if p.startswith("type=")} == {"alert", "price_update"}
    frames = stream_table(spark, root, "quote_frames", max_files_per_trigger=1)
    q = frames.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/fr-ck").trigger(availableNow=True).start(f"{scratch}/fr")
    q.awaitTermination()
    _same(spark.read.parquet(f"{scratch}/fr"), spark.read.parquet(f"{root}/quote_frames.parquet"))
