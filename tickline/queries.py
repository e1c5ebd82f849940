"""Ready-to-run jobs over a folder of landed tables.

Every function takes ``(spark, root)``, where ``root`` holds the landed
tables as ``<root>/<table>.parquet``, and returns the job's result as a
DataFrame. Report parameters (date ranges, thresholds, limits) default to
the values of the standard reports and can be overridden by keyword.
Streaming jobs run over everything landed so far (``availableNow``) with
their checkpoint and output under the session's checkpoint folder, then
return the stored result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline import session
from tickline.operators import (
    alerts, baselines, breakouts, correlations, envelopes, loads, matching, notifications, patterns, profile,
    reviews, rollups, signals, summaries, ticks,
)
from tickline.plans import reports, tables
from tickline.plans.loads import run_backfill, run_bar_load, run_validated_load
from tickline.schemas import QUOTE_FRAMES, TICK_COLUMNS
from tickline.sources.tables import read_table, stream_table, symbol_list
from tickline.streaming import jobs
from tickline.streaming.closing import read_closed
from tickline.streaming.fanout import AlertFanout
from tickline.streaming.runner import drain

BAR_START = "2025-06-02"
BAR_END = "2025-08-29"
BAR_AS_OF = "2026-02-27"


def _prep(spark: SparkSession) -> None:
    session.use_utc(spark)


def _ticks(spark, root):
    return read_table(spark, root, "price_ticks")


def _bars(spark, root):
    return read_table(spark, root, "daily_bars")


def _list(spark, root, name):
    return symbol_list(read_table(spark, root, "symbol_lists"), name)


# ------------------------------------------------------------------ bars


def history_envelope(spark, root, start=BAR_START, end=BAR_END, list_name: str = "watchlist"):
    """History response per watchlist entry, bars nested as a list."""
    _prep(spark)
    return envelopes.history_envelope(_bars(spark, root), _list(spark, root, list_name), start, end)


def candle_report(spark, root, start=BAR_START, end=BAR_END):
    """Candles with daily change plus each symbol's period summary and return."""
    _prep(spark)
    return reports.candle_report(_bars(spark, root), start, end)


def size_profile(spark, root):
    """Per-symbol record count and compact-JSON size of the bar data."""
    _prep(spark)
    return profile.size_profile(_bars(spark, root)).select(
        "symbol", "record_count", "size_bytes", "size_chars", "size_text"
    )


def storage_projection(spark, root):
    """Mean bytes per symbol scaled to 2,000 symbols for one and five years."""
    _prep(spark)
    return profile.storage_projection(profile.size_profile(_bars(spark, root)))


def storage_estimate(spark, root):
    """Size profile with the storage projection on every row."""
    _prep(spark)
    return reports.storage_estimate(_bars(spark, root))


# ------------------------------------------------------------------ ticks


def for_symbol(spark, root, list_name: str = "watchlist"):
    """Ticks of the requested symbols (request upper-cased)."""
    _prep(spark)
    return ticks.for_symbol(_ticks(spark, root), _list(spark, root, list_name))


def subscribed_ticks(spark, root, list_name: str = "tracked"):
    """Ticks of the subscribed symbols only."""
    _prep(spark)
    return ticks.subscribed_ticks(_ticks(spark, root), _list(spark, root, list_name))


def latest_price(spark, root):
    """Latest tick of every symbol."""
    _prep(spark)
    return ticks.latest_price(_ticks(spark, root))


def recent_prices(spark, root, limit: int = 100):
    """Newest ``limit`` ticks of every symbol, newest first."""
    _prep(spark)
    return ticks.recent_prices(_ticks(spark, root), limit)


def price_series(spark, root, limit: int = 100):
    """Newest ``limit`` ticks of every symbol in time order, for charts."""
    _prep(spark)
    return ticks.price_series(_ticks(spark, root), limit)


def price_band(spark, root, limit: int = 100):
    """Chart bounds per symbol from its newest ticks."""
    _prep(spark)
    return ticks.price_band(_ticks(spark, root), limit)


def watchlist_snapshot(spark, root, list_name: str = "watchlist"):
    """Latest tick of each watchlist entry, in watchlist order."""
    _prep(spark)
    return ticks.latest_for_requests(_ticks(spark, root), _list(spark, root, list_name))


def recent_envelope(spark, root, limit: int = 100, list_name: str = "watchlist"):
    """Recent-ticks response per watchlist entry, ticks nested as a list."""
    _prep(spark)
    return envelopes.recent_envelope(_ticks(spark, root), _list(spark, root, list_name), limit)


def quote_cards(spark, root):
    """Quote card text for each symbol's latest tick."""
    _prep(spark)
    return alerts.quote_cards(ticks.latest_price(_ticks(spark, root)))


def price_changed(spark, root):
    """Every tick flagged when its price differs from the previous tick."""
    _prep(spark)
    return signals.price_changed(_ticks(spark, root))


def dedupe_replay(spark, root):
    """Ticks with re-deliveries removed, by symbol and arrival sequence."""
    _prep(spark)
    return ticks.dedupe_ticks(_ticks(spark, root))


def merge_providers(spark, root):
    """One tick per symbol and second from the preferred provider."""
    _prep(spark)
    return ticks.merge_providers(
        _ticks(spark, root), read_table(spark, root, "backup_ticks"),
        {"primary": 1, "feed_b": 2, "feed_c": 3},
    )


# ---------------------------------------------------------------- alerts


def price_drops(spark, root, threshold: float = alerts.DROP_THRESHOLD):
    """Ticks whose change is at or below the drop threshold."""
    _prep(spark)
    return alerts.price_drops(_ticks(spark, root), threshold)


def price_alerts(spark, root, threshold: float = alerts.DROP_THRESHOLD):
    """One drop alert with message text per matching tick."""
    _prep(spark)
    return alerts.price_alerts(_ticks(spark, root), threshold)


def recent_alerts(spark, root, n: int = 20):
    """The ``n`` most recently arrived drop alerts."""
    _prep(spark)
    return alerts.recent_alerts(alerts.price_alerts(_ticks(spark, root)), n)


def move_alerts(spark, root):
    """Drop and rise alerts with per-symbol thresholds."""
    _prep(spark)
    return alerts.move_alerts(_ticks(spark, root), read_table(spark, root, "alert_rules"))


def event_feed(spark, root):
    """Price updates for every decoded message plus every drop alert."""
    _prep(spark)
    return alerts.event_feed(
        read_table(spark, root, "quote_messages"), alerts.price_alerts(_ticks(spark, root))
    )


def alert_history(spark, root, start="2026-02-09 00:00:00", end="2026-02-16 00:00:00", list_name: str = "tracked"):
    """Stored drop alerts for chosen symbols and a time window.

    Alerts are first stored as they arise (a streaming alert job into an
    alert table); the endpoint then reads that table.
    """
    _prep(spark)
    work = session.work_dir(spark, "alert_history")
    stream = stream_table(spark, root, "price_ticks")
    q_writer = alerts.price_alerts(stream).writeStream.format("parquet").outputMode("append")
    drain(q_writer, f"{work}/checkpoint", f"{work}/alerts")
    stored = jobs.read_sink(spark, f"{work}/alerts", jobs.ALERT_SCHEMA)
    return alerts.alerts_in_window(stored, _list(spark, root, list_name), start, end)


# --------------------------------------------------------------- rollups


def rollup_1min(spark, root):
    """Per symbol and minute: mean, extremes, volume and tick count."""
    _prep(spark)
    return rollups.rollup_1min(_ticks(spark, root))


def rollup_5min(spark, root):
    """Per symbol and five minutes, computed from ticks."""
    _prep(spark)
    return rollups.rollup_5min(_ticks(spark, root))


def chained_rollup(spark, root):
    """Five-minute rollups from one-minute partial sums and counts."""
    _prep(spark)
    return rollups.chained_rollup(_ticks(spark, root))


def sliding_rollup(spark, root):
    """Five-minute windows sliding every minute."""
    _prep(spark)
    return rollups.sliding_rollup(_ticks(spark, root))


def session_rollup(spark, root, gap_minutes: int = 30):
    """Bursts of ticks separated by quiet gaps, with rollup measures."""
    _prep(spark)
    return rollups.session_rollup(_ticks(spark, root), gap_minutes)


def symbol_stats(spark, root):
    """Per symbol: mean, extremes, volume and tick count."""
    _prep(spark)
    return rollups.symbol_stats(_ticks(spark, root))


def minute_candles(spark, root):
    """Per symbol and minute: open, high, low, close and volume."""
    _prep(spark)
    return rollups.minute_candles(_ticks(spark, root))


def ticks_to_daily_bars(spark, root):
    """Daily OHLCV bars built from ticks."""
    _prep(spark)
    return rollups.daily_bars_from_ticks(_ticks(spark, root))


def trailing_stats(spark, root, preceding: int = 60):
    """Mean, highest price and volume over each tick and its 60 previous ticks."""
    _prep(spark)
    return signals.trailing_stats(_ticks(spark, root), preceding)


def trailing_time_stats(spark, root, seconds: int = 60):
    """Mean, highest price and volume over each tick and the symbol's ticks of
    the 60 seconds before it (its own second included)."""
    _prep(spark)
    return signals.trailing_stats(_ticks(spark, root), seconds, unit="seconds")


def late_ticks(spark, root):
    """Per symbol and day, ticks that arrived after a later-stamped tick, and how late."""
    _prep(spark)
    return signals.tick_lateness(_ticks(spark, root))


def price_anomalies(spark, root, n: int = 60, z: float = 3.0):
    """Ticks three or more standard deviations from the previous 60 ticks' mean."""
    _prep(spark)
    return signals.price_anomalies(_ticks(spark, root), n, z)


def adaptive_anomalies(spark, root):
    """Ticks that leave their symbol's exponentially weighted price baseline."""
    _prep(spark)
    return baselines.adaptive_anomalies(_ticks(spark, root))


def falling_runs(spark, root, k: int = 3):
    """Runs of at least three consecutive price falls."""
    _prep(spark)
    return signals.falling_runs(_ticks(spark, root), k)


def approx_price_quantiles(spark, root):
    """Approximate daily price median and 5th/95th percentiles per symbol."""
    _prep(spark)
    return rollups.approx_price_quantiles(_ticks(spark, root))


def approx_range_quantiles(spark, root, start="2026-02-09 14:30:00", end="2026-02-13 21:00:00"):
    """Price median and bands per symbol for a range of minutes, from summaries stored per minute."""
    _prep(spark)
    path = f"{session.work_dir(spark, 'price_summaries')}/minutes"
    summaries.store_price_summaries(_ticks(spark, root), path)
    return summaries.range_quantiles(spark, path, start, end, {"p05": 0.05, "p50": 0.5, "p95": 0.95})


def active_symbol_changes(spark, root):
    """Symbols that appear in or vanish from the feed between trading days, from summaries stored per hour."""
    _prep(spark)
    path = f"{session.work_dir(spark, 'symbol_summaries')}/hours"
    summaries.store_symbol_summaries(_ticks(spark, root), path)
    return summaries.active_symbol_changes(spark, path)


def approx_active_symbols(spark, root):
    """Approximate distinct symbols ticking per hour."""
    _prep(spark)
    return rollups.approx_active_symbols(_ticks(spark, root))


# --------------------------------------------------------------- quotes


# ----------------------------------------------------------- bar loads


def normalize_bars(spark, root):
    """Successful provider answers flattened to bar rows."""
    _prep(spark)
    return loads.normalize_bars(read_table(spark, root, "bar_payloads"))


def load_status(spark, root):
    """One status per requested symbol of each load run."""
    _prep(spark)
    return loads.load_status(read_table(spark, root, "bar_payloads"))


def load_summary(spark, root):
    """One report per load run with statuses in request order."""
    _prep(spark)
    return loads.load_summary(loads.load_status(read_table(spark, root, "bar_payloads")))


def append_bars(spark, root):
    """Append normalised bars to a year-partitioned bar table; returns the rows written."""
    _prep(spark)
    work = session.work_dir(spark, "append_bars")
    tables.append_bars(loads.normalize_bars(read_table(spark, root, "bar_payloads")), f"{work}/bars")
    return tables.read_bars(spark, f"{work}/bars")


def bar_load_run(spark, root):
    """Whole bar load: append bars, write statuses and run summaries."""
    _prep(spark)
    work = session.work_dir(spark, "bar_load")
    result = run_bar_load(spark, read_table(spark, root, "bar_payloads"), work)
    return result.statuses


def provider_bar_load(spark, root, list_name: str = "load_default"):
    """Whole bar load that asks the provider for every listed symbol, once per
    load: store the good answers' bars, a status per request and a summary per load."""
    _prep(spark)
    asked = loads.asked_answers(read_table(spark, root, "provider_answers"), _list(spark, root, list_name))
    return run_bar_load(spark, asked, session.work_dir(spark, "provider_load")).statuses


def validated_bar_load(spark, root):
    """Whole bar load with checks between fetch and write: good records reach the
    bar table, the others a quarantine table with the reason."""
    _prep(spark)
    return run_validated_load(spark, read_table(spark, root, "bar_payloads"), session.work_dir(spark, "validated_load"))


def backfill_bars(spark, root, start="2026-02-02", end="2026-02-27", list_name: str = "load_default"):
    """Find the trading days missing from the bar table, fill them from provider
    answers and report what is filled and what is still open."""
    _prep(spark)
    work = session.work_dir(spark, "backfill")
    table = f"backfill_{work.rsplit('-', 1)[-1]}"
    tables.store_bars(_bars(spark, root), table, f"{work}/bars")
    wanted = loads.wanted_bars(_list(spark, root, list_name), read_table(spark, root, "symbol_directory"), start, end)
    return run_backfill(spark, table, wanted, read_table(spark, root, "provider_answers"))


# -------------------------------------------------------------- reviews


def alert_outcomes(spark, root):
    """What each price did in the hour after its drop alert, to tune the threshold."""
    _prep(spark)
    return reviews.alert_outcomes(_ticks(spark, root))


def failed_rebounds(spark, root):
    """Drop alerts whose recovery ended in a new low within half an hour, over all stored ticks."""
    _prep(spark)
    return patterns.failed_rebounds(_ticks(spark, root))


def alert_notifications(spark, root):
    """Drop alerts thinned to one an hour per symbol, so that subscribers are not flooded."""
    _prep(spark)
    return notifications.alert_notifications(_ticks(spark, root))


def alert_audit(spark, root):
    """Drop alerts missed or doubtful because the provider's change disagrees with stored prices."""
    _prep(spark)
    return reviews.alert_audit(_ticks(spark, root))


def provider_agreement(spark, root):
    """How well each secondary provider covers and matches the primary feed."""
    _prep(spark)
    return reviews.provider_agreement(_ticks(spark, root), read_table(spark, root, "backup_ticks"))


def tick_cross_check(spark, root):
    """The latest secondary price beside every primary tick, to spot bad prices."""
    _prep(spark)
    return matching.tick_cross_check(_ticks(spark, root), read_table(spark, root, "backup_ticks"))


def daily_movers(spark, root):
    """The ten biggest risers and fallers of every day in each asset class."""
    _prep(spark)
    return reviews.daily_movers(_bars(spark, root), read_table(spark, root, "symbol_directory"))


def return_correlations(spark, root):
    """How alike any two symbols move from day to day, to find related symbols and hedges."""
    _prep(spark)
    return correlations.return_correlations(_bars(spark, root))


def range_breakouts(spark, root, past_days: int = 365):
    """The first tick of each symbol and day outside the price range of the year before."""
    _prep(spark)
    return breakouts.range_breakouts(_ticks(spark, root), _bars(spark, root), past_days)


# ------------------------------------------------------- table upkeep


def append_ticks(spark, root):
    """Append backup-provider ticks to a day-partitioned tick table."""
    _prep(spark)
    work = session.work_dir(spark, "append_ticks")
    backup = read_table(spark, root, "backup_ticks").drop("provider")
    tables.append_ticks(backup, f"{work}/ticks")
    return tables.read_ticks(spark, f"{work}/ticks").select(*TICK_COLUMNS, "day")


def _new_tick_table(spark, name: str) -> tuple[str, str]:
    """An empty day-partitioned catalog tick table and the work folder it lies in."""
    work = session.work_dir(spark, name)
    table = f"{name}_{work.rsplit('-', 1)[-1]}"
    tables.create_tables(spark, table, f"{work}/ticks", f"{table}_bars", f"{work}/bars")
    return table, work


def _tick_table(spark, root, name: str, scattered: bool = False) -> tuple[str, str]:
    """A day-partitioned catalog tick table holding every ``price_ticks`` row,
    ``scattered`` over many small files (one per day and task) or not."""
    table, work = _new_tick_table(spark, name)
    rows = tables.prepare_ticks(_ticks(spark, root))
    if scattered:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows.repartition(tasks).write.mode("append").partitionBy("day").parquet(f"{work}/ticks")
    else:
        tables.write_ticks(rows, f"{work}/ticks")
    tables.register_partitions(spark, table)
    return table, work


def create_tables(spark, root):
    """Create the tick and bar tables, load the ticks and scan named columns."""
    _prep(spark)
    table, _ = _tick_table(spark, root, "tick_store")
    return tables.scan(spark, table, ["symbol", "timestamp", "price", "day"])


def compact_tick_days(spark, root):
    """Rewrite closed days of a many-small-files tick table into few files."""
    _prep(spark)
    table, work = _tick_table(spark, root, "compact", scattered=True)
    tables.compact_days(spark, table, f"{work}/compacted")
    return spark.table(table).select(*TICK_COLUMNS, "day")


def retained_ticks(spark, root, as_of="2026-05-10", keep_days: int = 90):
    """Apply the 90-day retention by dropping whole day partitions."""
    _prep(spark)
    table, _ = _tick_table(spark, root, "retention")
    tables.expire_days(spark, table, as_of, keep_days)
    return spark.table(table).select(*TICK_COLUMNS, "day")


def retained_bars(spark, root, as_of="2026-06-30", keep_years: int = 5):
    """Apply the five-year retention to a stored bar table and return what it keeps."""
    _prep(spark)
    work = session.work_dir(spark, "retained_bars")
    table = f"retained_bars_{work.rsplit('-', 1)[-1]}"
    tables.store_bars(_bars(spark, root), table, f"{work}/bars")
    tables.expire_bars(spark, table, as_of, f"{work}/rewritten", keep_years)
    return spark.table(table)


def expired_partitions(spark, root, tick_as_of="2026-05-10", bar_as_of="2026-06-30"):
    """Rows the tick and bar retention rules remove, per partition."""
    _prep(spark)
    return tables.expired_partitions(_ticks(spark, root), _bars(spark, root), tick_as_of, bar_as_of)


def route_by_asset(spark, root):
    """Tag ticks with their asset class and write them split by class."""
    _prep(spark)
    work = session.work_dir(spark, "route_by_asset")
    tagged = ticks.tag_asset_class(_ticks(spark, root), read_table(spark, root, "symbol_directory"))
    tables.write_partitioned(tagged, f"{work}/ticks", "asset_class")
    return spark.read.parquet(f"{work}/ticks").select(*TICK_COLUMNS, "asset_class")


# ------------------------------------------------------------ streaming


def read_frames(spark, root, max_files_per_trigger: int | None = None):
    """Landed frames read as a stream and stored as they arrive."""
    _prep(spark)
    work = session.work_dir(spark, "read_frames")
    stream = stream_table(spark, root, "quote_frames", max_files_per_trigger)
    drain(stream.writeStream.format("parquet"), f"{work}/checkpoint", f"{work}/frames")
    return spark.read.schema(QUOTE_FRAMES).parquet(f"{work}/frames")


def ingest_quote_frames(spark, root, list_name: str = "tracked"):
    """Live frame ingest: decode, keep tracked symbols, store ticks and rejects."""
    _prep(spark)
    table, work = _new_tick_table(spark, "ingest_frames")
    tracked = _list(spark, root, list_name)
    stream = stream_table(spark, root, "quote_frames")
    q = jobs.start_frame_ingest(stream, tracked, table, f"{work}/out", f"{work}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    return spark.table(table).select(*TICK_COLUMNS)


def ingest_quote_messages(spark, root):
    """Message ingest: validate, store accepted ticks and rejected messages."""
    _prep(spark)
    table, work = _new_tick_table(spark, "ingest_messages")
    stream = stream_table(spark, root, "quote_messages")
    q = jobs.start_message_ingest(stream, table, f"{work}/out", f"{work}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    return spark.table(table).select(*TICK_COLUMNS)


def _drain_ticks(spark, root, name, starter, *args):
    work = session.work_dir(spark, name)
    stream = stream_table(spark, root, "price_ticks")
    q = starter(stream, *args, f"{work}/out", f"{work}/checkpoint", trigger={"availableNow": True})
    q.awaitTermination()
    return f"{work}/out"


def stream_price_alerts(spark, root):
    """Streaming drop alerts stored in an append-only alert table."""
    _prep(spark)
    out = _drain_ticks(spark, root, "stream_alerts", jobs.start_price_alerts)
    return jobs.read_sink(spark, out, jobs.ALERT_SCHEMA)


def stream_move_alerts(spark, root):
    """Streaming drop and rise alerts with per-symbol rules."""
    _prep(spark)
    rules = read_table(spark, root, "alert_rules")
    out = _drain_ticks(spark, root, "stream_move_alerts", jobs.start_move_alerts, rules)
    return jobs.read_sink(spark, out, jobs.MOVE_ALERT_SCHEMA)


def stream_rollup_1min(spark, root):
    """Streaming one-minute rollups from mergeable per-batch partials."""
    _prep(spark)
    out = _drain_ticks(spark, root, "stream_rollup_1min", jobs.start_rollup, "1 minute")
    return jobs.read_rollup(spark, out, "minute_timestamp")


def stream_rollup_5min(spark, root):
    """Streaming five-minute rollups from mergeable per-batch partials."""
    _prep(spark)
    out = _drain_ticks(spark, root, "stream_rollup_5min", jobs.start_rollup, "5 minutes")
    return jobs.read_rollup(spark, out, "interval_timestamp")


def stream_final_rollup(spark, root, delay: str = "24 hours"):
    """One-minute rollups written once, when no tick can change them any more."""
    _prep(spark)
    work = session.work_dir(spark, "stream_final")
    stream = stream_table(spark, root, "price_ticks")
    q = jobs.start_final_rollup(stream, "1 minute", delay, f"{work}/out", f"{work}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    return jobs.read_sink(spark, f"{work}/out", jobs.FINAL_SCHEMA).withColumnRenamed("bucket_start", "minute_timestamp")


def stream_alert_outcomes(spark, root):
    """What each price did in the hour after its drop alert, written once that hour can no longer change."""
    _prep(spark)
    out = _drain_ticks(spark, root, "stream_outcomes", jobs.start_alert_outcomes)
    return read_closed(spark, out, jobs.OUTCOME_SCHEMA)


def stream_failed_rebounds(spark, root):
    """Drop alerts whose recovery ended in a new low within half an hour, to warn of false recoveries."""
    _prep(spark)
    out = _drain_ticks(spark, root, "stream_rebounds", jobs.start_failed_rebounds)
    return read_closed(spark, out, patterns.REBOUND_SCHEMA)


def stream_final_sessions(spark, root):
    """Activity sessions written once, when no tick can extend or join them any more."""
    _prep(spark)
    out = _drain_ticks(spark, root, "stream_final_sessions", jobs.start_final_sessions)
    return jobs.read_sink(spark, out, jobs.SESSION_SCHEMA)


def stream_market_breadth(spark, root):
    """How many symbols stand above and below their previous close in every five minutes."""
    _prep(spark)
    out = _drain_ticks(spark, root, "stream_breadth", jobs.start_market_breadth)
    return jobs.read_sink(spark, out, jobs.BREADTH_SCHEMA)


def stream_minute_candles(spark, root):
    """Streaming one-minute candles from per-batch OHLCV partials."""
    _prep(spark)
    out = _drain_ticks(spark, root, "stream_candles", jobs.start_candles)
    return jobs.read_candles(spark, out)


def stream_sliding_rollup(spark, root):
    """Streaming sliding five-minute windows from one-minute partials."""
    _prep(spark)
    out = _drain_ticks(spark, root, "stream_sliding", jobs.start_rollup, "1 minute")
    return jobs.read_sliding_rollup(spark, out)


def stream_session_rollup(spark, root, gap_minutes: int = 30):
    """Streaming activity sessions from per-batch partial sessions."""
    _prep(spark)
    out = _drain_ticks(spark, root, "stream_sessions", partial(jobs.start_sessions, gap_minutes=gap_minutes))
    return jobs.read_sessions(spark, out, gap_minutes)


def stream_batch_stats(spark, root):
    """Per micro-batch and symbol statistics of the tick stream."""
    _prep(spark)
    out = _drain_ticks(spark, root, "stream_batch_stats", jobs.start_batch_stats)
    return jobs.read_batch_stats(spark, out)


def stream_quote_board(spark, root):
    """Streaming board of each symbol's latest quote and changed flag."""
    _prep(spark)
    out = _drain_ticks(spark, root, "stream_quote_board", jobs.start_quote_board)
    return jobs.read_quote_board(spark, out)


def stream_dedupe_replay(spark, root):
    """Streaming removal of re-delivered ticks."""
    _prep(spark)
    out = _drain_ticks(spark, root, "stream_dedupe", jobs.start_dedupe)
    return jobs.read_sink(spark, out, "seq BIGINT, timestamp TIMESTAMP, symbol STRING, price DOUBLE, volume BIGINT, change_percent DOUBLE")


def feed_sink(spark, root):
    """Price updates and alerts written as JSON files split by type."""
    _prep(spark)
    work = session.work_dir(spark, "feed_sink")
    messages = stream_table(spark, root, "quote_messages")
    stream = stream_table(spark, root, "price_ticks")
    q = jobs.start_feed(messages, stream, f"{work}/out", f"{work}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    return jobs.read_feed(spark, f"{work}/out")


def alert_fanout(spark, root):
    """Alerts handed to two independent consumers (an alert table and a JSON
    notification log); returns what each consumer received."""
    _prep(spark)
    work = session.work_dir(spark, "alert_fanout")
    alert_stream = alerts.price_alerts(stream_table(spark, root, "price_ticks"))
    fan = AlertFanout(alert_stream, f"{work}/checkpoints", {"availableNow": True})

    def to_table(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{work}/table/batch_id={batch_id}")

    def to_log(batch, batch_id):
        batch.select(F.to_json(F.struct(*batch.columns)).alias("value")).write.mode("overwrite").text(
            f"{work}/log/batch_id={batch_id}"
        )

    fan.register("table", to_table)
    fan.register("log", to_log)
    failed = {name: error for name, error in fan.await_all().items() if error}
    if failed:
        raise RuntimeError(f"alert consumers failed: {failed}")
    table = spark.read.schema(jobs.ALERT_SCHEMA).parquet(f"{work}/table").select(
        F.lit("table").alias("consumer"), *jobs.ALERT_SCHEMA_COLUMNS
    )
    log = spark.read.text(f"{work}/log").select(
        F.lit("log").alias("consumer"),
        F.from_json("value", jobs.ALERT_SCHEMA).alias("a"),
    ).select("consumer", *[F.col(f"a.{c}").alias(c) for c in jobs.ALERT_SCHEMA_COLUMNS])
    return table.unionByName(log)
