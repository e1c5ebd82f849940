"""Time-bucket rollups, candles, sessions and approximate daily statistics.

All of them are hash aggregations with a partial (map-side) step: the
per-bucket sums, counts, minima, maxima and first/last picks are mergeable,
which is also what lets the streaming jobs keep the same figures from
per-batch partials. Buckets are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: str, width: str) -> Column:
    return F.window(ts, width).start


def partials(ticks: DataFrame, keys: list[Column]) -> DataFrame:
    """Mergeable partial rollup per key: price sum and count, extremes, volume."""
    return ticks.groupBy(*keys).agg(
        F.sum("price").alias("price_sum"),
        F.count(F.lit(1)).alias("tick_count"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.sum("volume").alias("total_volume"),
    )


def merge_partials(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial rollups into final rows; the mean is the summed price over
    the summed count, never a mean of means."""
    return parts.groupBy(*keys).agg(
        (F.sum("price_sum") / F.sum("tick_count")).alias("avg_price"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.sum("total_volume").cast("bigint").alias("total_volume"),
        F.sum("tick_count").cast("bigint").alias("tick_count"),
    )


def merge_partials_keep_form(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial rollups into fewer partials of the same form."""
    return parts.groupBy(*keys).agg(
        F.sum("price_sum").alias("price_sum"),
        F.sum("tick_count").cast("bigint").alias("tick_count"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.sum("total_volume").cast("bigint").alias("total_volume"),
    )


def rollup(ticks: DataFrame, width: str = "1 minute", name: str = "minute_timestamp") -> DataFrame:
    """Per symbol and UTC bucket of ``width``: mean, highest and lowest price,
    total volume and tick count. Empty buckets have no row."""
    return ticks.groupBy("symbol", _bucket("timestamp", width).alias(name)).agg(
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("tick_count"),
    )


def rollup_1min(ticks: DataFrame) -> DataFrame:
    return rollup(ticks, "1 minute", "minute_timestamp")


def rollup_5min(ticks: DataFrame) -> DataFrame:
    return rollup(ticks, "5 minutes", "interval_timestamp")


def minute_partials(ticks: DataFrame) -> DataFrame:
    return partials(ticks, [F.col("symbol"), _bucket("timestamp", "1 minute").alias("minute")])


def chained_rollup(ticks: DataFrame) -> DataFrame:
    """Five-minute rollups built from one-minute partial sums and counts."""
    minutes = minute_partials(ticks)
    five = minutes.withColumn("interval_timestamp", _bucket("minute", "5 minutes"))
    return merge_partials(five, ["symbol", "interval_timestamp"])


def slide_minutes(minutes: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Expand one-minute partials into every ``width``-minute window sliding by
    one minute that contains them, then merge. Expanding pre-aggregated
    minutes instead of raw ticks keeps the fan-out small."""
    starts = F.explode(
        F.transform(
            F.sequence(F.lit(0), F.lit(width_minutes - 1)),
            lambda k: F.col("minute") - F.make_interval(mins=k),
        )
    )
    expanded = minutes.select("*", starts.alias("window_start"))
    out = merge_partials(expanded, ["symbol", "window_start"])
    return out.select(
        "symbol",
        "window_start",
        (F.col("window_start") + F.make_interval(mins=F.lit(width_minutes))).alias("window_end"),
        "avg_price", "max_price", "min_price", "total_volume", "tick_count",
    )


def sliding_rollup(ticks: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Windows ``[s, s + width)`` for every whole UTC minute ``s``."""
    return slide_minutes(minute_partials(ticks), width_minutes)


def symbol_stats(ticks: DataFrame) -> DataFrame:
    """Per symbol over any set of ticks: mean, extremes, volume and count."""
    return ticks.groupBy("symbol").agg(
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("tick_count"),
    )


def candle_partials(ticks: DataFrame, keys: list[Column]) -> DataFrame:
    """Mergeable OHLCV partials: first and last tick by ``(timestamp, seq)``."""
    order = F.struct("timestamp", "seq")
    return ticks.groupBy(*keys).agg(
        F.min(order).alias("first_key"),
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(order).alias("last_key"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("tick_count"),
    )


def merge_candles(parts: DataFrame, keys: list[str]) -> DataFrame:
    return parts.groupBy(*keys).agg(
        F.min_by("open", "first_key").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_key").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.sum("tick_count").cast("bigint").alias("tick_count"),
    )


def merge_candles_keep_form(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Merge OHLCV partials into fewer partials of the same form."""
    return parts.groupBy(*keys).agg(
        F.min("first_key").alias("first_key"),
        F.min_by("open", "first_key").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last_key").alias("last_key"),
        F.max_by("close", "last_key").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.sum("tick_count").cast("bigint").alias("tick_count"),
    )


def minute_candles(ticks: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per symbol and bucket: open, high, low, close, volume and tick count."""
    parts = candle_partials(ticks, [F.col("symbol"), _bucket("timestamp", width).alias("bucket_start")])
    return parts.select(
        "symbol", "bucket_start", "open", "high", "low", "close",
        F.col("volume").cast("bigint").alias("volume"), "tick_count",
    )


def daily_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """Daily OHLCV bars per symbol and UTC date, in the bar table's schema."""
    order = F.struct("timestamp", "seq")
    return ticks.groupBy("symbol", F.to_date("timestamp").alias("date")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.max("seq").alias("seq"),
    )


# ---------------------------------------------------------------- sessions


def local_sessions(ticks: DataFrame, gap_seconds: int, part: list[str]) -> DataFrame:
    """Sessions of ticks inside each ``part`` group (gaps and islands).

    Ticks are first combined per group and timestamp (sums, counts and
    extremes merge), with a partial aggregate inside every task, so copies of
    a tick and ticks of one busy second cross the network as one row. Within
    a group, a timestamp starts a new session when it is at least
    ``gap_seconds`` after the previous one. Each output row is a partial
    session: first and last tick time with the mergeable measures.
    """
    per_second = partials(ticks, [F.col(c) for c in part] + [F.col("timestamp")])
    ts = F.col("timestamp")
    w = Window.partitionBy(*part).orderBy("timestamp")
    prev = F.lag("timestamp").over(w)
    flagged = per_second.withColumn(
        "new_session",
        F.when(prev.isNull() | (ts >= prev + F.make_interval(secs=F.lit(gap_seconds))), 1).otherwise(0),
    ).withColumn("local_id", F.sum("new_session").over(w.rangeBetween(Window.unboundedPreceding, 0)))
    return flagged.groupBy(*part, "local_id").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("tick_count").cast("bigint").alias("tick_count"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.sum("total_volume").cast("bigint").alias("total_volume"),
    ).drop("local_id")


def merge_session_parts(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge partial sessions per symbol into whole sessions, still in the
    partial form (first and last tick time, price sum, count, extremes,
    volume), so the result can itself be merged with later partials.

    Partial sessions sorted by first tick join the running session while
    their first tick is before the running last tick plus the gap. This is
    exact: a partial session never spans a gap, and adding ticks only closes
    gaps. The input holds one row per partial session, far fewer than ticks.
    """
    gap = F.make_interval(secs=F.lit(gap_seconds))
    w = Window.partitionBy("symbol").orderBy("first_ts", "last_ts")
    running_end = F.max("last_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = parts.withColumn(
        "new_session",
        F.when(running_end.isNull() | (F.col("first_ts") >= running_end + gap), 1).otherwise(0),
    ).withColumn("session_id", F.sum("new_session").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return flagged.groupBy("symbol", "session_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("tick_count").cast("bigint").alias("tick_count"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.sum("total_volume").cast("bigint").alias("total_volume"),
    ).drop("session_id")


def merge_sessions(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Final sessions from partial sessions: start, end (last tick plus the
    gap) and the rollup measures."""
    gap = F.make_interval(secs=F.lit(gap_seconds))
    merged = merge_session_parts(parts, gap_seconds)
    return merged.select(
        "symbol",
        F.col("first_ts").alias("session_start"),
        (F.col("last_ts") + gap).alias("session_end"),
        (F.col("price_sum") / F.col("tick_count")).alias("avg_price"),
        "max_price", "min_price", "total_volume", "tick_count",
    )


def session_rollup(ticks: DataFrame, gap_minutes: int = 30, slice_hours: int | None = None) -> DataFrame:
    """Per symbol, bursts of ticks separated by at least ``gap_minutes``.

    Two phases keep a busy symbol from landing in one task: sessions are
    first found inside ``(symbol, time slice)`` groups, then the far smaller
    set of partial sessions is merged across slice edges. Slices are
    ``slice_hours`` long, or (by default) as wide as each symbol's tick
    density allows.
    """
    from tickline.operators.signals import planned_widths, with_slice

    gap = gap_minutes * 60
    widths = planned_widths(ticks, None if slice_hours is None else slice_hours * 3600)
    sliced = with_slice(ticks, widths)
    parts = local_sessions(sliced, gap, ["symbol", "slice"]).drop("slice")
    return merge_sessions(parts, gap)


# ------------------------------------------------------ approximate figures


def approx_price_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily 5th, 50th and 95th price percentiles per symbol.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across map tasks, so a day of a busy symbol is summarised in pieces. The
    rank error is at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    return (
        ticks.groupBy("symbol", F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("tick_count"), q.alias("q"))
        .select(
            "symbol", "day", "tick_count",
            F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"),
        )
    )


def approx_active_symbols(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct symbols ticking in each UTC hour
    (HyperLogLog++ sketches, merged across tasks), with the exact tick count."""
    return ticks.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.approx_count_distinct("symbol", rsd).alias("active_symbols"),
    )
