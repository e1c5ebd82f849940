"""The streaming jobs: ingest, alerts, rollups, candles, sessions, quote
board, de-duplication, the event feed and per-batch statistics.

Each ``start_*`` function takes a streaming DataFrame and output and
checkpoint folders and returns the running query (time-based trigger by
default); each ``read_*`` function turns the stored output into the final
table. Stateless jobs write through the exactly-once file sink. Rollups and
candles store *mergeable partials* per micro-batch (sums, counts, extremes,
first and last ticks), so a late tick adds to its own bucket whenever it
arrives and the merged result equals the batch operator whatever the batch
split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tickline.operators import alerts as alert_ops
from tickline.operators import patterns, quotes, reviews, rollups
from tickline.operators.ticks import subscribed_ticks
from tickline.plans.tables import append_tick_batch
from tickline.schemas import TICK_COLUMNS
from tickline.schemas import TICKS as TICKS_SCHEMA
from tickline.streaming.closing import DELAY, start_closing
from tickline.streaming.runner import consolidate, idempotent_batch_writer, read_batches, read_partials, start

ALERT_SCHEMA = (
    "type STRING, symbol STRING, price DOUBLE, change_percent DOUBLE, "
    "timestamp TIMESTAMP, message STRING, seq BIGINT"
)
ALERT_SCHEMA_COLUMNS = ["type", "symbol", "price", "change_percent", "timestamp", "message", "seq"]
MOVE_ALERT_SCHEMA = (
    "seq BIGINT, type STRING, symbol STRING, price DOUBLE, change_percent DOUBLE, "
    "threshold DOUBLE, timestamp TIMESTAMP, message STRING"
)


# ------------------------------------------------------------------ ingest


def _tick_ingest(table: str, checkpoint: str, out: str, prepare, ticks_of, rejects_of):
    """A ``foreachBatch`` function appending each batch's ticks to ``table`` and
    writing its rejects to ``<out>/rejects``.

    Only the first batch after a start can be one that an earlier run left unfinished.
    """
    fresh = [True]
    write_rejects = idempotent_batch_writer(lambda batch: {"rejects": (rejects_of(batch), [])}, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = prepare(batch).persist()
        try:
            append_tick_batch(ticks_of(batch), table, f"{checkpoint}/{batch_id}", replayed=fresh[0])
            write_rejects(batch, batch_id)
        finally:
            batch.unpersist()
        fresh[0] = False

    return write


def start_frame_ingest(
    frames: DataFrame, tracked: DataFrame, table: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Decode landed frames, append the ticks of tracked symbols to the tick
    table ``table`` and put frames that do not decode under ``out`` with the reason."""

    def ticks(batch: DataFrame) -> DataFrame:
        return subscribed_ticks(quotes.frames_to_ticks(batch), tracked)

    write = _tick_ingest(table, checkpoint, out, quotes.decode_frames, ticks, quotes.frame_rejects)
    return start(frames.writeStream.foreachBatch(write), checkpoint, trigger)


def start_message_ingest(
    messages: DataFrame, table: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Validate landed messages, append accepted ticks to the tick table
    ``table`` and keep rejected messages under ``out`` with their reason."""
    write = _tick_ingest(
        table, checkpoint, out, quotes.classify_messages, quotes.accepted_ticks, quotes.rejected_messages
    )
    return start(messages.writeStream.foreachBatch(write), checkpoint, trigger)


def read_frame_rejects(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/rejects", "seq BIGINT, received_at TIMESTAMP, reason STRING")


def read_message_rejects(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(
        spark, f"{out}/rejects", "seq BIGINT, received_at TIMESTAMP, payload STRING, reason STRING"
    )


# ------------------------------------------------------------------ alerts


def start_price_alerts(
    ticks: DataFrame, out: str, checkpoint: str, threshold: float = alert_ops.DROP_THRESHOLD,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append one drop alert per matching tick to an alert table (file sink,
    append mode, exactly once)."""
    writer = alert_ops.price_alerts(ticks, threshold).writeStream.format("parquet").outputMode("append")
    return start(writer, checkpoint, trigger, out)


def start_move_alerts(
    ticks: DataFrame, rules: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Drop and rise alerts with thresholds from a static rules table."""
    writer = alert_ops.move_alerts(ticks, rules).writeStream.format("parquet").outputMode("append")
    return start(writer, checkpoint, trigger, out)


OUTCOME_SCHEMA = (
    "seq BIGINT, symbol STRING, timestamp TIMESTAMP, price DOUBLE, change_percent DOUBLE, later_price DOUBLE, "
    "later_change DOUBLE, lowest_price DOUBLE, followers BIGINT"
)


def start_alert_outcomes(
    ticks: DataFrame, out: str, checkpoint: str, within: int = 3600, delay: int = DELAY, every: int = 0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """What each price did in the ``within`` seconds after its drop alert, written once that time is over for good."""

    def outcomes(near: DataFrame) -> DataFrame:
        return reviews.alert_outcomes(near, within=within)

    return start_closing(ticks, outcomes, "timestamp", within, out, checkpoint, delay, every, trigger)


def start_failed_rebounds(
    ticks: DataFrame, out: str, checkpoint: str, within: int = 1800, delay: int = DELAY, every: int = 0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Drop alerts whose recovery ended in a new low within ``within`` seconds, written once."""

    def failed(near: DataFrame) -> DataFrame:
        return patterns.failed_rebounds(near, within=within)

    return start_closing(ticks, failed, "alert_time", within, out, checkpoint, delay, every, trigger)


def read_sink(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Rows committed by a file-sink query (its log lists the valid files)."""
    return spark.read.schema(schema).parquet(out)


# ------------------------------------------------------- rollups and candles


def _bucket(width: str):
    return F.window("timestamp", width).start.alias("bucket")


def _consolidator(spark, out: str, schema: str, merge, every: int | None):
    """An ``after(batch_id)`` hook merging older partials every ``every`` batches."""
    if not every:
        return None

    def after(batch_id: int) -> None:
        if (batch_id + 1) % every == 0:
            consolidate(spark, out, schema, batch_id, merge)

    return after


def start_rollup(
    ticks: DataFrame, width: str, out: str, checkpoint: str, trigger: dict | None = None,
    consolidate_every: int | None = None,
) -> StreamingQuery:
    """Keep per-batch partial rollups per symbol and bucket of ``width``;
    every ``consolidate_every`` batches, older partials are merged into one."""

    def outputs(batch: DataFrame):
        return {"partials": (rollups.partials(batch, [F.col("symbol"), _bucket(width)]), [])}

    merge = lambda df: rollups.merge_partials_keep_form(df, ["symbol", "bucket"])
    after = _consolidator(ticks.sparkSession, out, PARTIAL_SCHEMA, merge, consolidate_every)
    writer = ticks.writeStream.foreachBatch(idempotent_batch_writer(outputs, out, after=after))
    return start(writer, checkpoint, trigger)


def final_rollup_stream(ticks: DataFrame, width: str, delay: str, name: str = "bucket_start") -> DataFrame:
    """Rollup rows emitted once per bucket, when the event-time watermark
    (latest tick time minus ``delay``) has passed the bucket's end.

    The alternative to mergeable partials when consumers want each row once
    and final: Spark keeps open buckets in checkpointed state and drops
    ticks that arrive after their bucket closed. Use the partials jobs when
    every late tick must still count.
    """
    return (
        ticks.withWatermark("timestamp", delay)
        .groupBy("symbol", F.window("timestamp", width).alias("w"))
        .agg(
            F.avg("price").alias("avg_price"),
            F.max("price").alias("max_price"),
            F.min("price").alias("min_price"),
            F.sum("volume").cast("bigint").alias("total_volume"),
            F.count(F.lit(1)).alias("tick_count"),
        )
        .select("symbol", F.col("w.start").alias(name), "avg_price", "max_price", "min_price", "total_volume", "tick_count")
    )


FINAL_SCHEMA = (
    "symbol STRING, bucket_start TIMESTAMP, avg_price DOUBLE, max_price DOUBLE, min_price DOUBLE, "
    "total_volume BIGINT, tick_count BIGINT"
)


def start_final_rollup(
    ticks: DataFrame, width: str, delay: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append closed rollup buckets to a table (file sink, exactly once)."""
    writer = final_rollup_stream(ticks, width, delay).writeStream.format("parquet").outputMode("append")
    return start(writer, checkpoint, trigger, out)


def start_final_sessions(
    ticks: DataFrame, out: str, checkpoint: str, gap_seconds: int = 1800, delay: str = "24 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Append sessions that no tick can extend or join any more (file sink, exactly once).

    Open sessions are kept as sums in checkpointed state, one row per symbol and
    session, and merged within each task before the shuffle where the session
    allows ``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition``.
    """
    # Spark joins sessions that touch; a tick exactly one gap later begins a new one here.
    gap = F.session_window("timestamp", f"{gap_seconds * 1_000_000 - 1} microseconds").alias("session")
    sessions = ticks.withWatermark("timestamp", delay).groupBy("symbol", gap).agg(
        F.min("timestamp").alias("session_start"),
        (F.max("timestamp") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("tick_count"),
    )
    return start(sessions.drop("session").writeStream.format("parquet").outputMode("append"), checkpoint, trigger, out)


SESSION_SCHEMA = (
    "symbol STRING, session_start TIMESTAMP, session_end TIMESTAMP, avg_price DOUBLE, max_price DOUBLE, "
    "min_price DOUBLE, total_volume BIGINT, tick_count BIGINT"
)


def start_market_breadth(
    ticks: DataFrame, out: str, checkpoint: str, width: str = "5 minutes", delay: str = "24 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Append, per window of time, how many symbols stand above and below their previous close.

    Two windowed aggregations follow each other in one query: the last change of
    every symbol in a window, then the count over its symbols. So a busy symbol
    counts as one row per window in the second one.
    """
    # Ticks that do not count still move time on, so they are left out by the aggregates and not by a filter.
    known = ~F.isnan("change_percent") & (F.col("symbol") != "UNKNOWN")
    last = ticks.withWatermark("timestamp", delay).groupBy("symbol", F.window("timestamp", width).alias("span")).agg(
        F.max(F.when(known, F.struct("timestamp", "seq", "change_percent")))["change_percent"].alias("change")
    )
    breadth = last.groupBy(F.window(F.window_time("span"), width).alias("w")).agg(
        F.count("change").alias("active_symbols"),
        F.count_if(F.col("change") > 0).alias("advancing"),
        F.count_if(F.col("change") < 0).alias("declining"),
        F.count_if(F.col("change") == 0).alias("unchanged"),
        F.avg("change").alias("mean_change"),
    )
    rows = breadth.where("active_symbols > 0").select(F.col("w.start").alias("window_start"), *breadth.columns[1:])
    return start(rows.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, out)


BREADTH_SCHEMA = (
    "window_start TIMESTAMP, active_symbols BIGINT, advancing BIGINT, declining BIGINT, unchanged BIGINT, mean_change DOUBLE"
)


PARTIAL_SCHEMA = (
    "symbol STRING, bucket TIMESTAMP, price_sum DOUBLE, tick_count BIGINT, max_price DOUBLE, "
    "min_price DOUBLE, total_volume BIGINT"
)


def read_rollup(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Merge stored partials into final rollup rows; the bucket column is
    named ``name``."""
    parts = read_partials(spark, out, PARTIAL_SCHEMA)
    merged = rollups.merge_partials(parts, ["symbol", "bucket"])
    return merged.select(
        "symbol", F.col("bucket").alias(name), "avg_price", "max_price", "min_price",
        "total_volume", "tick_count",
    )


def read_sliding_rollup(spark: SparkSession, out: str, width_minutes: int = 5) -> DataFrame:
    """Sliding windows from stored one-minute partials."""
    parts = read_partials(spark, out, PARTIAL_SCHEMA).withColumnRenamed("bucket", "minute")
    return rollups.slide_minutes(parts, width_minutes)


CANDLE_SCHEMA = (
    "symbol STRING, bucket TIMESTAMP, first_key STRUCT<timestamp: TIMESTAMP, seq: BIGINT>, "
    "open DOUBLE, high DOUBLE, low DOUBLE, last_key STRUCT<timestamp: TIMESTAMP, seq: BIGINT>, "
    "close DOUBLE, volume BIGINT, tick_count BIGINT"
)


def start_candles(
    ticks: DataFrame, out: str, checkpoint: str, width: str = "1 minute", trigger: dict | None = None,
    consolidate_every: int | None = None,
) -> StreamingQuery:
    """Keep per-batch OHLCV partials; a late tick can still move its
    bucket's open or close when merged."""

    def outputs(batch: DataFrame):
        return {"partials": (rollups.candle_partials(batch, [F.col("symbol"), _bucket(width)]), [])}

    merge = lambda df: rollups.merge_candles_keep_form(df, ["symbol", "bucket"])
    after = _consolidator(ticks.sparkSession, out, CANDLE_SCHEMA, merge, consolidate_every)
    writer = ticks.writeStream.foreachBatch(idempotent_batch_writer(outputs, out, after=after))
    return start(writer, checkpoint, trigger)


def read_candles(spark: SparkSession, out: str) -> DataFrame:
    parts = read_partials(spark, out, CANDLE_SCHEMA)
    merged = rollups.merge_candles(parts, ["symbol", "bucket"])
    return merged.select(
        "symbol", F.col("bucket").alias("bucket_start"), "open", "high", "low", "close", "volume", "tick_count"
    )


SESSION_PARTS = (
    "symbol STRING, first_ts TIMESTAMP, last_ts TIMESTAMP, price_sum DOUBLE, tick_count BIGINT, "
    "max_price DOUBLE, min_price DOUBLE, total_volume BIGINT"
)


def start_sessions(
    ticks: DataFrame, out: str, checkpoint: str, gap_minutes: int = 30, trigger: dict | None = None,
    consolidate_every: int | None = None,
) -> StreamingQuery:
    """Keep per-batch partial sessions (found per symbol and day slice)."""
    gap = gap_minutes * 60

    def outputs(batch: DataFrame):
        sliced = batch.withColumn("slice", F.floor(F.unix_seconds("timestamp") / F.lit(86_400)))
        parts = rollups.local_sessions(sliced, gap, ["symbol", "slice"]).drop("slice")
        return {"partials": (parts, [])}

    merge = lambda df: rollups.merge_session_parts(df, gap)
    after = _consolidator(ticks.sparkSession, out, SESSION_PARTS, merge, consolidate_every)
    writer = ticks.writeStream.foreachBatch(idempotent_batch_writer(outputs, out, after=after))
    return start(writer, checkpoint, trigger)


def read_sessions(spark: SparkSession, out: str, gap_minutes: int = 30) -> DataFrame:
    """Merge stored partial sessions; late ticks join or bridge sessions
    exactly as in the batch result."""
    parts = read_partials(spark, out, SESSION_PARTS)
    return rollups.merge_sessions(parts, gap_minutes * 60)


STATS_SCHEMA = (
    "symbol STRING, avg_price DOUBLE, max_price DOUBLE, min_price DOUBLE, total_volume BIGINT, "
    "tick_count BIGINT"
)


def start_batch_stats(ticks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch and symbol: mean, extremes, volume and tick count, as a
    live monitor reports them."""

    def outputs(batch: DataFrame):
        return {"stats": (rollups.symbol_stats(batch), [])}

    writer = ticks.writeStream.foreachBatch(idempotent_batch_writer(outputs, out))
    return start(writer, checkpoint, trigger)


def read_batch_stats(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, f"{out}/stats", STATS_SCHEMA)
    return rows.select("batch_id", "symbol", "avg_price", "max_price", "min_price", "total_volume", "tick_count")


# -------------------------------------------------------------- quote board

BOARD_OUT = (
    "symbol STRING, timestamp TIMESTAMP, seq BIGINT, price DOUBLE, change_percent DOUBLE, "
    "prev_price DOUBLE, changed BOOLEAN"
)
BOARD_STATE_OUT = (
    "symbol STRING, timestamp TIMESTAMP, seq BIGINT, price STRING, change_percent STRING, "
    "prev_price STRING, changed BOOLEAN"
)
BOARD_STATE = (
    "ts1 BIGINT, seq1 BIGINT, price1 DOUBLE, cp1 DOUBLE, ts2 BIGINT, seq2 BIGINT, price2 DOUBLE"
)


def _board_update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the two latest distinct ticks of a symbol by ``(timestamp, seq)``.

    Ticks that arrive late but sort earlier never replace the latest; they
    can still become the previous tick. Times are held as epoch microseconds;
    the 64-bit ``seq`` stays an integer throughout.
    """
    ts_parts, seq_parts, price_parts, cp_parts = [], [], [], []
    for f in frames:
        if len(f):
            ts_parts.append(f["timestamp"].to_numpy(dtype="datetime64[us]").astype(np.int64))
            seq_parts.append(f["seq"].to_numpy(dtype=np.int64))
            price_parts.append(f["price"].to_numpy(dtype=np.float64))
            cp_parts.append(f["change_percent"].to_numpy(dtype=np.float64))
    if state.exists:
        ts1, seq1, p1, cp1, ts2, seq2, p2 = state.get
        held = [(ts1, seq1, p1, cp1)] + ([(ts2, seq2, p2, math.nan)] if seq2 is not None else [])
        ts_parts.append(np.array([h[0] for h in held], dtype=np.int64))
        seq_parts.append(np.array([h[1] for h in held], dtype=np.int64))
        price_parts.append(np.array([h[2] for h in held], dtype=np.float64))
        cp_parts.append(np.array([h[3] for h in held], dtype=np.float64))
    ts, seq = np.concatenate(ts_parts), np.concatenate(seq_parts)
    price, cp = np.concatenate(price_parts), np.concatenate(cp_parts)
    order = np.lexsort((seq, ts))  # ascending by (timestamp, seq)
    last = order[-1]
    prev = None
    for i in order[-2::-1]:  # the latest tick with another seq (copies share seq)
        if seq[i] != seq[last]:
            prev = i
            break
    prev_price = None if prev is None else float(price[prev])
    state.update(
        (
            int(ts[last]), int(seq[last]), float(price[last]), float(cp[last]),
            None if prev is None else int(ts[prev]),
            None if prev is None else int(seq[prev]),
            prev_price,
        )
    )
    now = float(price[last])
    changed = (
        prev_price is not None and not math.isnan(prev_price) and not math.isnan(now) and prev_price != now
    )
    yield pd.DataFrame(
        {
            "symbol": [key[0]],
            "timestamp": [pd.Timestamp(int(ts[last]), unit="us")],
            "seq": [int(seq[last])],
            "price": [_exact_text(now)],
            "change_percent": [_exact_text(float(cp[last]))],
            "prev_price": [_exact_text(prev_price)],
            "changed": [bool(changed)],
        }
    )


BOARD_INPUT = "seq BIGINT, timestamp TIMESTAMP, symbol STRING, price DOUBLE, change_percent DOUBLE"


def _two_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each symbol's two latest distinct ticks within one input partition.

    The board only ever needs a symbol's last two ticks, so this stateless
    step cuts a busy symbol's rows before they are grouped for the state.
    Rows are picked with ``take`` on the Arrow batch, so values (NaN
    included) pass through untouched.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = pd.DataFrame(
            {
                "symbol": batch.column("symbol").to_pandas(),
                "ts": pc.cast(batch.column("timestamp"), pa.int64()).to_numpy(),
                "seq": batch.column("seq").to_numpy(),
                "row": np.arange(batch.num_rows),
            }
        )
        keys = keys.drop_duplicates("seq").sort_values(["symbol", "ts", "seq"], kind="stable")
        rows = keys.groupby("symbol", sort=False).tail(2)["row"].to_numpy()
        yield batch.take(pa.array(rows))


def _exact_text(x: float | None) -> str | None:
    """A double as text that Spark casts back to exactly the same value."""
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    return repr(float(x))


def quote_board(ticks: DataFrame) -> DataFrame:
    """Latest quote per symbol with the changed flag, as a stateful stream.

    Every input partition is first reduced to each symbol's two latest
    ticks, then the per-symbol state merges them with what it holds.
    """
    reduced = ticks.select("seq", "timestamp", "symbol", "price", "change_percent").mapInArrow(
        _two_latest, BOARD_INPUT
    )
    # Doubles leave the state function as exact text: pandas would turn NaN
    # into null on the way back.
    board = reduced.groupBy("symbol").applyInPandasWithState(
        _board_update, BOARD_STATE_OUT, BOARD_STATE, "Update", "NoTimeout"
    )
    return board.select(
        "symbol", "timestamp", "seq",
        F.col("price").cast("double").alias("price"),
        F.col("change_percent").cast("double").alias("change_percent"),
        F.col("prev_price").cast("double").alias("prev_price"),
        "changed",
    )


def start_quote_board(ticks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit each symbol's updated board row per batch into per-batch folders."""

    def outputs(batch: DataFrame):
        return {"board": (batch, [])}

    writer = quote_board(ticks).writeStream.outputMode("update").foreachBatch(idempotent_batch_writer(outputs, out))
    return start(writer, checkpoint, trigger)


def read_quote_board(spark: SparkSession, out: str) -> DataFrame:
    """The current board: each symbol's row from its latest batch."""
    rows = read_batches(spark, f"{out}/board", BOARD_OUT)
    latest = F.max_by(
        F.struct("timestamp", "seq", "price", "change_percent", "prev_price", "changed"), "batch_id"
    )
    return rows.groupBy("symbol").agg(latest.alias("b")).select("symbol", "b.*")


# ----------------------------------------------------------- de-duplication


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the first row of every ``(symbol, seq)`` within one input partition."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = pd.DataFrame({"symbol": batch.column("symbol").to_pandas(), "seq": batch.column("seq").to_numpy()})
        rows = np.flatnonzero(~keys.duplicated(["symbol", "seq"]).to_numpy())
        yield batch.take(pa.array(rows))


def dedupe_stream(ticks: DataFrame, horizon: str = "1 hour") -> DataFrame:
    """Drop re-delivered ticks, keyed by ``(symbol, seq)``.

    Copies are first dropped inside each input partition (a stateless Arrow
    step), so a tick delivered many times reaches the keyed state about once
    per partition. Keys are remembered for ``horizon`` of *arrival* time (the
    processing clock), so state stays bounded while a tick that arrives days
    after its event time is never dropped for lateness.
    """
    local = ticks.select(*TICK_COLUMNS).mapInArrow(_first_copies, TICKS_SCHEMA)
    return (
        local.withColumn("arrived_at", F.current_timestamp())
        .withWatermark("arrived_at", horizon)
        .dropDuplicatesWithinWatermark(["symbol", "seq"])
        .drop("arrived_at")
    )


def start_dedupe(ticks: DataFrame, out: str, checkpoint: str, horizon: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    writer = dedupe_stream(ticks, horizon).writeStream.format("parquet").outputMode("append")
    return start(writer, checkpoint, trigger, out)


# ------------------------------------------------------------- event feed


def start_feed(
    messages: DataFrame, ticks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Price updates and alerts as JSON files partitioned by event type."""
    feed = alert_ops.event_feed(messages, alert_ops.price_alerts(ticks))
    writer = feed.writeStream.format("json").partitionBy("type").outputMode("append")
    return start(writer, checkpoint, trigger, out)


def read_feed(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("data STRING, seq BIGINT, type STRING").json(out).select("type", "data", "seq")

