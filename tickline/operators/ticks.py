"""Tick readers: symbol filters, latest and recent ticks, de-duplication,
provider merging and asset-class tagging.

Ticks are ordered per symbol by ``(timestamp, seq)``: ``seq`` is the arrival
position, so it breaks ties between ticks of the same second. Reductions
that pick one tick per key use ``max_by`` / ``min_by`` aggregates, which
reduce inside every map task before the shuffle; a symbol that holds a third
of all rows therefore never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.schemas import TICK_COLUMNS
from tickline.session import bounded_broadcast

TICK_VALUES = ["timestamp", "seq", "price", "volume", "change_percent"]


def requested_symbols(requests: DataFrame) -> DataFrame:
    """Request list ``(position, symbol)`` with the request upper-cased.

    Only the request side changes case; stored symbols stay as they are, so a
    stored lower-case symbol is never found.
    """
    return requests.select("position", F.upper("symbol").alias("symbol"))


def for_symbols(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Ticks whose stored symbol equals one of ``symbols`` exactly.

    A left-semi join: a symbol listed twice never duplicates ticks. The list
    is broadcast only after its size is checked.
    """
    wanted = bounded_broadcast(symbols.select("symbol").distinct())
    return ticks.join(wanted, "symbol", "left_semi").select(*TICK_COLUMNS)


def for_symbol(ticks: DataFrame, requests: DataFrame) -> DataFrame:
    """Ticks of the symbols a user asks for, the request upper-cased."""
    return for_symbols(ticks, requested_symbols(requests))


def subscribed_ticks(ticks: DataFrame, tracked: DataFrame) -> DataFrame:
    """Ticks of the subscribed symbols, matched exactly. Works on streams."""
    return for_symbols(ticks, tracked)


def latest_price(ticks: DataFrame) -> DataFrame:
    """The tick with the greatest ``(timestamp, seq)`` for every stored symbol."""
    order = F.struct("timestamp", "seq")
    return (
        ticks.groupBy("symbol")
        .agg(F.max_by(F.struct(*TICK_VALUES), order).alias("t"))
        .select("symbol", *[F.col(f"t.{c}").alias(c) for c in TICK_VALUES])
    )


def recent_prices(ticks: DataFrame, limit: int = 100) -> DataFrame:
    """The newest ``limit`` ticks per symbol, ranked 1 (newest) to ``limit``.

    A repeated tick takes its own place. The ``rank <= limit`` filter on a
    row number lets Spark keep only ``limit`` rows per symbol in every map
    task before the shuffle (window group limit), so a hot symbol sends at
    most ``limit`` rows per task across the network.
    """
    w = Window.partitionBy("symbol").orderBy(F.desc("timestamp"), F.desc("seq"))
    ranked = ticks.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("symbol", "rank", "timestamp", "seq", "price", "volume", "change_percent")


def price_series(ticks: DataFrame, limit: int = 100) -> DataFrame:
    """The chart series: the newest ``limit`` ticks, ranked oldest first."""
    recent = recent_prices(ticks, limit)
    w = Window.partitionBy("symbol").orderBy("timestamp", "seq", F.desc("rank"))
    return recent.withColumn("rank", F.row_number().over(w)).select(
        "symbol", "rank", "timestamp", "price", "volume", "change_percent"
    )


def price_band(ticks: DataFrame, limit: int = 100, margin: float = 0.005) -> DataFrame:
    """Chart bounds from the newest ``limit`` ticks: lowest price less
    ``margin`` and highest price plus ``margin``."""
    recent = recent_prices(ticks, limit)
    return recent.groupBy("symbol").agg(
        (F.min("price") * (1.0 - margin)).alias("band_low"),
        (F.max("price") * (1.0 + margin)).alias("band_high"),
    )


def latest_for_requests(ticks: DataFrame, requests: DataFrame) -> DataFrame:
    """Latest tick of each requested symbol (upper-cased), in request order.

    Requests with no tick are left out. Ticks are cut to the requested
    symbols before the reduction, so only those symbols are aggregated.
    """
    req = requested_symbols(requests)
    latest = latest_price(for_symbols(ticks, req))
    return (
        req.join(latest, "symbol", "inner")
        .select("position", "symbol", "timestamp", "price", "volume", "change_percent", "seq")
    )


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """One row per ``(symbol, seq)``: a tick delivered twice is kept once.

    The shuffle is keyed by both columns, so a busy symbol spreads over
    every task; duplicates are also dropped map-side before the shuffle.
    """
    return ticks.dropDuplicates(["symbol", "seq"]).select(*TICK_COLUMNS)


def merge_providers(primary: DataFrame, backups: DataFrame, priority: dict[str, int]) -> DataFrame:
    """One tick per ``(symbol, timestamp)`` from the preferred provider.

    ``primary`` gets provider ``primary``; ``backups`` carry their own
    ``provider`` column. ``priority`` maps provider to rank (lower wins);
    among one provider's rows the greatest ``seq`` wins. Values are taken as
    they are.
    """
    ranks = F.create_map(*[x for k, v in priority.items() for x in (F.lit(k), F.lit(v))])
    rows = primary.select(F.lit("primary").alias("provider"), *TICK_COLUMNS).unionByName(
        backups.select("provider", *TICK_COLUMNS)
    )
    rows = rows.withColumn("prio", F.coalesce(ranks[F.col("provider")], F.lit(1 << 30)))
    best = F.max_by(
        F.struct("provider", "seq", "price", "volume", "change_percent"),
        F.struct(-F.col("prio"), F.col("seq")),
    )
    return (
        rows.groupBy("symbol", "timestamp")
        .agg(best.alias("t"))
        .select("symbol", "timestamp", "t.provider", "t.seq", "t.price", "t.volume", "t.change_percent")
    )


def tag_asset_class(ticks: DataFrame, directory: DataFrame) -> DataFrame:
    """Each tick with the asset class of its symbol (exact match), or
    ``unknown``. The directory is a bounded lookup, broadcast after a check."""
    classes = bounded_broadcast(directory.select("symbol", "asset_class"))
    return ticks.join(classes, "symbol", "left").select(
        *TICK_COLUMNS, F.coalesce("asset_class", F.lit("unknown")).alias("asset_class")
    )
