"""API-style responses: one row per request with its rows nested as a list.

Each nested list is bounded by the request itself (a tick limit or a date
range), so collecting it per symbol never gathers an unbounded group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.bars import bar_history
from tickline.operators.ticks import for_symbols, recent_prices, requested_symbols
from tickline.session import bounded_broadcast


def _with_lists(requests: DataFrame, nested: DataFrame, element_type: str) -> DataFrame:
    joined = requests.join(nested, "symbol", "left")
    records = F.coalesce("records", F.array().cast(f"array<{element_type}>"))
    return joined.withColumn("records", records).withColumn("count", F.size("records").cast("int"))


def recent_envelope(ticks: DataFrame, requests: DataFrame, limit: int = 100) -> DataFrame:
    """Per request: the upper-cased symbol and its newest ``limit`` ticks,
    newest first, as ``(timestamp, price, volume, change_percent)``."""
    req = requested_symbols(requests)
    recent = recent_prices(for_symbols(ticks, req), limit)
    nested = recent.groupBy("symbol").agg(
        F.sort_array(
            F.collect_list(F.struct("rank", "timestamp", "price", "volume", "change_percent"))
        ).alias("r")
    ).select(
        "symbol",
        F.transform(
            "r",
            lambda e: F.struct(
                e["timestamp"].alias("timestamp"),
                e["price"].alias("price"),
                e["volume"].alias("volume"),
                e["change_percent"].alias("change_percent"),
            ),
        ).alias("records"),
    )
    element = "struct<timestamp:timestamp,price:double,volume:bigint,change_percent:double>"
    return _with_lists(req, nested, element).select("position", "symbol", "records", "count")


def history_envelope(bars: DataFrame, requests: DataFrame, start, end) -> DataFrame:
    """Per request: the upper-cased symbol, its bars in ``[start, end]`` oldest
    first, their count, and the range echoed as ``YYYY-MM-DD`` text."""
    req = requested_symbols(requests)
    wanted = req.select("symbol").distinct()
    hist = bar_history(bars.join(bounded_broadcast(wanted), "symbol", "left_semi"), start, end)
    nested = hist.groupBy("symbol").agg(
        F.sort_array(
            F.collect_list(F.struct("rank", "date", "open", "high", "low", "close", "volume"))
        ).alias("r")
    ).select(
        "symbol",
        F.transform(
            "r",
            lambda e: F.struct(
                e["date"].alias("date"),
                e["open"].alias("open"),
                e["high"].alias("high"),
                e["low"].alias("low"),
                e["close"].alias("close"),
                e["volume"].alias("volume"),
            ),
        ).alias("records"),
    )
    element = "struct<date:date,open:double,high:double,low:double,close:double,volume:bigint>"

    def text(d) -> str:
        return d.isoformat() if isinstance(d, dt.date) else str(d)

    out = _with_lists(req, nested, element)
    return out.select(
        "position",
        "symbol",
        F.lit(text(start)).alias("start_date"),
        F.lit(text(end)).alias("end_date"),
        "records",
        "count",
    )
