"""Stored summaries that answer questions about any span of time without the ticks.

A summary is a small sketch that can be merged with others: of the prices of one
symbol and minute, or of the symbols active in one hour. Tables of summaries are
partitioned by day, so that a question reads only the days it asks for.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Size of a price sketch. Ranks are off by about 0.3% of the ticks, whatever number of sketches is merged.
PRICE_SKETCH = 1000

#: Binary logarithm of the size of a symbol sketch, which is exact up to about that many symbols.
SYMBOL_SKETCH = 14

PRICE_SUMMARIES = "symbol STRING, minute TIMESTAMP, tick_count BIGINT, prices BINARY, day DATE"
SYMBOL_SUMMARIES = "hour TIMESTAMP, symbols BINARY, day DATE"


def _store(summaries: DataFrame, time: str, path: str) -> None:
    summaries.withColumn("day", F.to_date(time)).write.mode("append").partitionBy("day").parquet(path)


def _span(time: str, start: str | datetime, end: str | datetime) -> Column:
    """``start <= time < end``, also as days, which leaves out whole partitions."""
    start, end = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    return F.col("day").between(F.to_date(start), F.to_date(end)) & (F.col(time) >= start) & (F.col(time) < end)


def store_price_summaries(ticks: DataFrame, path: str) -> None:
    """Append a price summary per symbol and minute. Prices that are no positive finite numbers are left out.

    A later call may bring more ticks of the same minute; its summaries count beside the earlier ones.
    """
    priced = ticks.where((F.col("price") > 0) & (F.col("price") < float("inf")))
    minutes = priced.groupBy("symbol", F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("tick_count"), F.kll_sketch_agg_double("price", PRICE_SKETCH).alias("prices")
    )
    _store(minutes, "minute", path)


def range_quantiles(
    spark: SparkSession, path: str, start: str | datetime, end: str | datetime, shares: dict[str, float]
) -> DataFrame:
    """Per symbol, the number of ticks in ``start <= minute < end`` and the price at each of ``shares``."""
    minutes = spark.read.schema(PRICE_SUMMARIES).parquet(path).where(_span("minute", start, end))
    merged = minutes.groupBy("symbol").agg(F.sum("tick_count").alias("tick_count"), F.kll_merge_agg_double("prices").alias("prices"))
    prices = [F.kll_sketch_get_quantile_double("prices", F.lit(share)).alias(name) for name, share in shares.items()]
    return merged.select("symbol", "tick_count", *prices)


def store_symbol_summaries(ticks: DataFrame, path: str) -> None:
    """Append a summary of the symbols that ticked in each hour."""
    known = ticks.where(F.col("symbol") != "UNKNOWN")
    hours = known.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(F.theta_sketch_agg("symbol", SYMBOL_SKETCH).alias("symbols"))
    _store(hours, "hour", path)


def active_symbol_changes(spark: SparkSession, path: str, first_hour: int = 14, last_hour: int = 20) -> DataFrame:
    """Per weekday, estimates of the active symbols and of those new and lost since the weekday before.

    Only the hours from ``first_hour`` to ``last_hour`` count, both included.
    """
    hours = spark.read.schema(SYMBOL_SUMMARIES).parquet(path)
    traded = hours.where(F.hour("hour").between(first_hour, last_hour) & (F.weekday("day") < 5))
    days = traded.groupBy("day").agg(F.theta_union_agg("symbols", SYMBOL_SKETCH).alias("now"))
    # One row per day, so a single task can put them in order.
    days = days.withColumn("before", F.lag("now").over(Window.orderBy("day")))
    return days.select(
        "day",
        F.theta_sketch_estimate("now").alias("active_symbols"),
        F.theta_sketch_estimate(F.theta_difference("now", "before")).alias("new_symbols"),
        F.theta_sketch_estimate(F.theta_difference("before", "now")).alias("lost_symbols"),
    )
