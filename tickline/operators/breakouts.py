"""Ticks that leave the range of the past year, the news that most watchlists wait for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.bars import latest_bars
from tickline.operators.patterns import valid_ticks
from tickline.session import lookup_join


def yearly_ranges(bars: DataFrame, days: DataFrame, past_days: int = 365) -> DataFrame:
    """``symbol, day, high, low, bars``: what the bars of the ``past_days`` before each of ``days`` reached.

    Bars and asked days are put on one timeline per symbol, of two rows a day at
    most, so no day is joined with all the bars before it.
    """
    good = latest_bars(bars).where((F.col("low") > 0) & (F.col("high") >= F.col("low")) & (F.col("high") < float("inf")))
    timeline = good.select("symbol", F.col("date").alias("day"), "high", "low").unionByName(
        days.select("symbol", "day", F.lit(True).alias("asked")), allowMissingColumns=True
    )
    before = Window.partitionBy("symbol").orderBy(F.unix_date("day")).rangeBetween(-past_days, -1)
    reached = timeline.select(
        "symbol", "day", "asked", F.max("high").over(before).alias("high"), F.min("low").over(before).alias("low"),
        F.count("high").over(before).alias("bars"),
    )
    return reached.where("asked and bars > 0").drop("asked")


def range_breakouts(ticks: DataFrame, bars: DataFrame, past_days: int = 365) -> DataFrame:
    """The first tick of each symbol and day above the highest high (``side`` high) or below
    the lowest low (low) of the ``past_days`` before.

    ``passed_price`` is the bound that was passed and ``bars`` the number of daily bars behind it.
    """
    rows = valid_ticks(ticks).select("symbol", F.to_date("timestamp").alias("day"), "seq", "timestamp", "price")
    ranges = yearly_ranges(bars, rows.select("symbol", "day").distinct(), past_days)
    above = F.col("price") > F.col("high")
    outside = lookup_join(rows, ranges, ["symbol", "day"]).where(above | (F.col("price") < F.col("low")))
    side = F.when(above, "high").otherwise("low").alias("side")
    passed = F.when(above, F.col("high")).otherwise(F.col("low")).alias("passed_price")
    first = F.min(F.struct("timestamp", "seq", "price", passed, "bars")).alias("first")
    return outside.groupBy("symbol", "day", side).agg(first).select(
        "symbol", "day", "side", "first.seq", "first.timestamp", "first.price", "first.passed_price", "first.bars"
    )
