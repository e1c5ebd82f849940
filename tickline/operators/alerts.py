"""Price alerts, quote cards and the combined event feed.

Alerts test the provider's own change figure on each tick; nothing is
computed from earlier ticks, so every operator here is a stateless
projection and filter that runs unchanged on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.messages import parse_message
from tickline.functions.text import drop_message, iso_utc, rise_message, two_decimals
from tickline.schemas import ALERT_COLUMNS, TICK_COLUMNS
from tickline.session import bounded_broadcast

DROP_THRESHOLD = -5.0
RISE_THRESHOLD = 5.0


def _drops(change: Column, threshold: float) -> Column:
    # Spark orders NaN above every number, so NaN <= threshold is false.
    return ~F.isnan(change) & (change <= F.lit(threshold))


def price_drops(ticks: DataFrame, threshold: float = DROP_THRESHOLD) -> DataFrame:
    """Ticks whose change is at or below ``threshold`` (inclusive)."""
    return ticks.where(_drops(F.col("change_percent"), threshold)).select(*TICK_COLUMNS)


def price_alerts(ticks: DataFrame, threshold: float = DROP_THRESHOLD) -> DataFrame:
    """One ``price_drop`` alert with its message for every matching tick."""
    return price_drops(ticks, threshold).select(
        F.lit("price_drop").alias("type"),
        "symbol",
        "price",
        "change_percent",
        "timestamp",
        drop_message(F.col("symbol"), F.col("change_percent")).alias("message"),
        "seq",
    )


def recent_alerts(alerts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` alerts with the greatest ``seq``, ranked from 1 (newest).

    A global top-k: each task keeps its own ``n`` best before one small
    merge; the ``n`` rows are then numbered through one sorted list of at
    most ``n`` entries.
    """
    top = alerts.orderBy(F.desc("seq")).limit(n)
    packed = top.agg(
        F.sort_array(F.collect_list(F.struct((-F.col("seq")).alias("newest_first"), *ALERT_COLUMNS))).alias("rows")
    )
    numbered = packed.select(F.posexplode("rows").alias("i", "r"))
    return numbered.select((F.col("i") + 1).cast("int").alias("rank"), *[F.col(f"r.{c}").alias(c) for c in ALERT_COLUMNS])


def move_alerts(
    ticks: DataFrame,
    rules: DataFrame,
    drop_default: float = DROP_THRESHOLD,
    rise_default: float = RISE_THRESHOLD,
) -> DataFrame:
    """Drop and rise alerts with per-symbol thresholds.

    The rules table is a bounded lookup joined after a size check (works as a
    stream-static join too); missing rules and null thresholds take the
    defaults. NaN never matches.
    """
    r = bounded_broadcast(rules.select("symbol", "drop_pct", "rise_pct"))
    joined = ticks.join(r, "symbol", "left").select(
        *TICK_COLUMNS,
        F.coalesce("drop_pct", F.lit(drop_default)).alias("drop"),
        F.coalesce("rise_pct", F.lit(rise_default)).alias("rise"),
    )
    cp = F.col("change_percent")
    valid = ~F.isnan(cp)
    is_drop = valid & (cp <= F.col("drop"))
    is_rise = valid & (cp >= F.col("rise"))
    return joined.where(is_drop | is_rise).select(
        "seq",
        F.when(is_drop, F.lit("price_drop")).otherwise(F.lit("price_rise")).alias("type"),
        "symbol",
        "price",
        "change_percent",
        F.when(is_drop, F.col("drop")).otherwise(F.col("rise")).alias("threshold"),
        "timestamp",
        F.when(is_drop, drop_message(F.col("symbol"), cp))
        .otherwise(rise_message(F.col("symbol"), cp))
        .alias("message"),
    )


def quote_cards(latest: DataFrame) -> DataFrame:
    """Card text for each latest tick: price, direction arrow, absolute change."""
    cp = F.col("change_percent")
    arrow = F.when(~F.isnan(cp) & (cp >= 0), F.lit("▲")).otherwise(F.lit("▼"))
    return latest.select(
        "symbol",
        F.concat(F.lit("$"), two_decimals(F.col("price"))).alias("price_text"),
        arrow.alias("arrow"),
        F.concat(arrow, F.lit(" "), two_decimals(F.abs(cp)), F.lit("%")).alias("change_text"),
    )


def alert_events(alerts: DataFrame) -> DataFrame:
    """Alerts as feed events: ``type`` ``alert``, ``data`` a JSON object."""
    data = F.to_json(
        F.struct(
            F.col("type"),
            F.col("symbol"),
            F.col("price"),
            F.col("change_percent"),
            iso_utc(F.col("timestamp")).alias("timestamp"),
            F.col("message"),
        )
    )
    return alerts.select(F.lit("alert").alias("type"), data.alias("data"), "seq")


def update_events(messages: DataFrame) -> DataFrame:
    """One ``price_update`` per message that is a non-empty JSON object; the
    data is the message as sent, every key included.

    The test is a single expression on the parsed shape, so the payload is
    parsed once per row even where the filter is evaluated.
    """
    shape = F.schema_of_variant(parse_message(F.col("payload")))
    return messages.where(shape.rlike(r"(?s)^OBJECT<.+>$")).select(
        F.lit("price_update").alias("type"), F.col("payload").alias("data"), "seq"
    )


def event_feed(messages: DataFrame, alerts: DataFrame) -> DataFrame:
    """Price updates and alerts on one channel, duplicates kept."""
    return update_events(messages).unionByName(alert_events(alerts))


def alerts_in_window(alerts: DataFrame, symbols: DataFrame, start, end) -> DataFrame:
    """Stored alerts for chosen symbols with ``start <= timestamp < end``."""
    wanted = bounded_broadcast(symbols.select("symbol").distinct())
    s = F.lit(start).cast("timestamp")
    e = F.lit(end).cast("timestamp")
    rows = alerts.where((F.col("timestamp") >= s) & (F.col("timestamp") < e))
    return rows.join(wanted, "symbol", "left_semi").select(
        F.col("type").alias("alert_type"), "symbol", "price", "change_percent", "timestamp", "message", "seq"
    )
