"""Command-line reports: candles with summary, and the storage estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.bars import candle_range, summarize_period, with_daily_change, with_return
from tickline.operators.profile import size_profile, storage_projection


def candle_report(bars: DataFrame, start, end) -> DataFrame:
    """Candle rows with their daily change, and the symbol's period summary
    and return over the same rows repeated on each row.

    The summary is an aggregate over the candle rows joined back on
    ``symbol``; both sides are keyed by symbol, so the join needs no extra
    shuffle of the candles.
    """
    candles = candle_range(bars, start, end)
    changes = with_daily_change(candles)
    summary = with_return(summarize_period(candles))
    return changes.join(summary, "symbol").select(
        "symbol", "date", "open", "high", "low", "close", "volume", "daily_change",
        "first_open", "period_high", "period_low", "last_close", "trading_days", "return_pct",
    )


def storage_estimate(bars: DataFrame, symbols: int = 2000, years: int = 5) -> DataFrame:
    """Per-symbol size profile with the storage projection on every row.

    The projection is a one-row aggregate of the profile; it is attached to
    every profile row by an equi-join on a constant key with that single row
    broadcast (its size is one row by construction).
    """
    profile = size_profile(bars)
    projection = storage_projection(profile, symbols, years).drop("symbols")
    return profile.withColumn("one", F.lit(1)).join(
        F.broadcast(projection.withColumn("one", F.lit(1))), "one"
    ).select(
        "symbol", "record_count", "size_bytes", "size_chars", "size_text",
        "mean_bytes", "year_mb", "five_year_gb",
    )
