"""Patterns over a symbol's ticks in order: drop alerts whose recovery failed."""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.alerts import DROP_THRESHOLD, _drops

#: Columns of failed rebounds.
REBOUND_SCHEMA = (
    "alert_seq BIGINT, symbol STRING, alert_time TIMESTAMP, alert_price DOUBLE, rebound_seq BIGINT, rebound_time TIMESTAMP, "
    "rebound_price DOUBLE, low_seq BIGINT, low_time TIMESTAMP, low_price DOUBLE"
)


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a symbol and a positive, finite price. Spark orders NaN above infinity."""
    return ticks.where((F.col("price") > 0) & (F.col("price") < float("inf")) & (F.col("symbol") != "UNKNOWN"))


def rebounds_and_lows(prices: list[float], alerts: list[bool], rise: float) -> list[tuple[int, int, int]]:
    """Places of each alert, its rebound by ``rise`` per cent, and the new low after that, where both exist.

    Goes backwards and keeps the record highs and record lows ahead, farthest
    first. A rebound is the nearest record high that is high enough; the new low is
    the nearest record low behind the rebound. So no alert walks through the ticks after it.
    """
    found, highs, lows = [], [], []
    for i in range(len(prices) - 1, -1, -1):
        price = prices[i]
        while lows and prices[lows[-1]] >= price:
            lows.pop()
        lows.append(i)
        if alerts[i]:
            high_enough = bisect_left(highs, True, key=lambda j: (prices[j] - price) / price * 100 < rise)
            if high_enough:
                rebound = highs[high_enough - 1]
                later = bisect_left(lows, True, key=lambda j: j <= rebound)
                if later:
                    found.append((i, rebound, lows[later - 1]))
        while highs and prices[highs[-1]] <= price:
            highs.pop()
        highs.append(i)
    return found


def failed_rebounds(
    ticks: DataFrame, threshold: float = DROP_THRESHOLD, rise: float = 0.1, within: int = 1800
) -> DataFrame:
    """Drop alerts followed by a rebound of ``rise`` per cent and then, at most
    ``within`` seconds after the alert, by a price below all since the alert.

    A symbol's timeline is cut into spans of ``within`` seconds. A span with
    alerts is judged together with the next one, all others are left out before
    any Python runs, so a task holds two spans of one symbol at most.
    """
    own = F.floor(F.unix_seconds("timestamp") / within)
    rows = valid_ticks(ticks).select(
        "symbol", "seq", "timestamp", "price", _drops(F.col("change_percent"), threshold).alias("alert"),
        F.explode(F.array(own, own - 1)).alias("span"),
    )
    rows = rows.withColumn("alert", F.col("alert") & (F.col("span") == own)).dropDuplicates(["symbol", "span", "seq"])
    rows = rows.withColumn("asked", F.max("alert").over(Window.partitionBy("symbol", "span"))).where("asked").drop("asked")

    ticks = F.sort_array(F.collect_list(F.struct("timestamp", "seq", "price", "alert"))).alias("ticks")
    spans = rows.groupBy("symbol", "span").agg(ticks)

    @F.pandas_udf("array<struct<alert: int, rebound: int, low: int>>")
    def places(prices: pd.Series, alerts: pd.Series) -> pd.Series:
        return pd.Series([
            [dict(zip(("alert", "rebound", "low"), at)) for at in rebounds_and_lows(p.tolist(), a.tolist(), rise)]
            for p, a in zip(prices, alerts)
        ])

    found = spans.select("symbol", "ticks", F.explode(places("ticks.price", "ticks.alert")).alias("at"))
    found = found.select("symbol", *[F.col("ticks")[F.col(f"at.{name}")].alias(name) for name in ("alert", "rebound", "low")])
    seconds = F.unix_seconds("low.timestamp") - F.unix_seconds("alert.timestamp")
    values = [
        F.col(f"{name}.{column}").alias(f"{name}_{label}")
        for name in ("alert", "rebound", "low") for column, label in (("seq", "seq"), ("timestamp", "time"), ("price", "price"))
    ]
    return found.where(seconds <= within).select(values[0], "symbol", *values[1:])
