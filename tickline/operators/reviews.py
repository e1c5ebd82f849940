"""Reviews of the market data: how alerts turned out, which were missed, how
far secondary providers can be trusted, and the biggest daily moves.

All of them leave out prices that are zero, negative or NaN. Nothing gathers
the ticks of a symbol: they are first reduced to one row per symbol and second,
minute or day, inside every task where possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.alerts import DROP_THRESHOLD, _drops
from tickline.session import bounded_broadcast, lookup_join


def _priced(value: str) -> Column:
    return (F.col(value) > 0) & ~F.isnan(value)


def _sent(ticks: DataFrame) -> DataFrame:
    """Ticks with a price and a symbol."""
    return ticks.where(_priced("price") & (F.col("symbol") != "UNKNOWN"))


def alert_outcomes(ticks: DataFrame, threshold: float = DROP_THRESHOLD, within: int = 3600) -> DataFrame:
    """What the price did in the ``within`` seconds after each drop alert.

    The time after an alert is cut at the next full ``within`` seconds of the
    clock. The part before the cut is a running summary of its block read
    backwards, the part after it a running summary of the next block, so the
    work grows with the ticks, however many follow an alert.
    """
    sent = _sent(ticks)
    moment, span = F.unix_micros("timestamp"), within * 1_000_000
    moments = (
        sent.dropDuplicates(["symbol", "timestamp", "seq"])
        .groupBy("symbol", moment.alias("at"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("price").alias("low"),
            F.max(F.struct(moment.alias("at"), "seq", "price")).alias("last"),
            F.max(_drops(F.col("change_percent"), threshold)).alias("alerted"),
        )
    )
    # Each moment with an alert also asks the next block for what lies up to its own end.
    ends = F.when(F.col("alerted"), F.array(F.lit(0), F.lit(span))).otherwise(F.array(F.lit(0)))
    rows = moments.withColumn("ahead", F.explode(ends)).select(
        "symbol", "at", "alerted", "ahead",
        (F.col("at") + F.col("ahead")).alias("place"),
        *[F.when(F.col("ahead") == 0, F.col(c)).alias(c) for c in ("n", "low", "last")],
    )
    rows = rows.withColumn("block", F.floor(F.col("place") / span))
    block = Window.partitionBy("symbol", "block")
    later = block.orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, -1)
    earlier = block.orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summaries = {"n": F.sum, "low": F.min, "last": F.max}
    parts = rows.select(
        "symbol", "at", "alerted",
        *[F.when(F.col("ahead") == 0, f(c).over(later)).otherwise(f(c).over(earlier)).alias(c) for c, f in summaries.items()],
    )
    after = parts.where("alerted").groupBy("symbol", "at").agg(*[f(c).alias(c) for c, f in summaries.items()])
    alerts = sent.where(_drops(F.col("change_percent"), threshold)).dropDuplicates(["symbol", "timestamp", "seq"])
    later_price = F.col("last.price")
    return alerts.withColumn("at", moment).join(after, ["symbol", "at"]).select(
        "seq", "symbol", "timestamp", "price", "change_percent",
        later_price.alias("later_price"),
        ((later_price - F.col("price")) / F.col("price") * 100).alias("later_change"),
        F.col("low").alias("lowest_price"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("followers"),
    )


def alert_audit(ticks: DataFrame, threshold: float = DROP_THRESHOLD, max_gap_days: int = 4) -> DataFrame:
    """Ticks whose drop alert was ``missed`` or is ``doubtful``.

    The change is worked out anew against the symbol's last price on its latest
    earlier day (at most ``max_gap_days`` before) and held against the
    provider's figure; a row is returned where only one of them is a drop.
    """
    sent = _sent(ticks).withColumn("day", F.to_date("timestamp"))
    closes = sent.groupBy("symbol", "day").agg(F.max(F.struct("timestamp", "seq", "price")).alias("last"))
    before = Window.partitionBy("symbol").orderBy("day")
    bases = closes.select(
        "symbol", "day", F.lag("last.price").over(before).alias("base_price"), F.lag("day").over(before).alias("base_day")
    ).where(F.date_diff("day", "base_day") <= max_gap_days)
    judged = lookup_join(sent, bases.drop("base_day"), ["symbol", "day"])
    judged = judged.withColumn("own_change", (F.col("price") - F.col("base_price")) / F.col("base_price") * 100)
    own, given = F.col("own_change") <= threshold, _drops(F.col("change_percent"), threshold)
    finding = F.when(own & ~given, "missed").when(given & ~own, "doubtful")
    return (
        judged.withColumn("finding", finding)
        .where(F.col("finding").isNotNull())
        .dropDuplicates(["seq"])
        .select("seq", "symbol", "timestamp", "price", "base_price", "own_change", "change_percent", "finding")
    )


def _minute_prices(ticks: DataFrame, *keys: str) -> DataFrame:
    """The last price of every symbol and minute."""
    last = F.max(F.struct("timestamp", "seq", "price"))["price"]
    minute = F.date_trunc("minute", "timestamp").alias("minute")
    return ticks.where(_priced("price")).groupBy(*keys, "symbol", minute).agg(last.alias("price"))


def provider_agreement(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Per provider and symbol: minutes shared with the primary feed and the price difference in them."""
    own = _minute_prices(primary)
    theirs = _minute_prices(secondary, "provider").withColumnRenamed("price", "their_price")
    covered = own.groupBy("symbol").agg(F.count(F.lit(1)).alias("primary_minutes"))
    gap = F.abs(F.col("their_price") - F.col("price")) / F.col("price") * 100
    shared = theirs.join(own, ["symbol", "minute"]).groupBy("provider", "symbol").agg(
        F.count(F.lit(1)).alias("shared_minutes"), F.avg(gap).alias("mean_diff_pct"), F.max(gap).alias("max_diff_pct")
    )
    return shared.join(covered, "symbol").select(
        "provider", "symbol", "primary_minutes", "shared_minutes", "mean_diff_pct", "max_diff_pct"
    )


def close_moves(bars: DataFrame, max_gap_days: int = 4, highest: float | None = None) -> DataFrame:
    """``symbol, date, close, prev_close, prev_date`` where the previous bar is at most ``max_gap_days`` older.

    Of a symbol's bars for one day, the one loaded last counts. Closes above
    ``highest`` are left out like those that are no price.
    """
    latest = bars.groupBy("symbol", "date").agg(F.max_by("close", "seq").alias("close")).where(_priced("close"))
    if highest is not None:
        latest = latest.where(F.col("close") <= highest)
    before = Window.partitionBy("symbol").orderBy("date")
    moves = latest.withColumns({"prev_close": F.lag("close").over(before), "prev_date": F.lag("date").over(before)})
    return moves.where(F.date_diff("date", "prev_date") <= max_gap_days)


def daily_movers(bars: DataFrame, directory: DataFrame, top: int = 10, max_gap_days: int = 4) -> DataFrame:
    """The ``top`` risers and fallers of every day in each asset class.

    A bar counts as loaded last and is compared with the symbol's previous bar,
    if that is at most ``max_gap_days`` older.
    """
    moves = close_moves(bars, max_gap_days).withColumn("change_pct", (F.col("close") - F.col("prev_close")) / F.col("prev_close") * 100)
    classes = bounded_broadcast(directory.select("symbol", "asset_class").distinct())
    moves = moves.where("change_pct != 0").join(classes, "symbol")
    moves = moves.withColumn("direction", F.when(F.col("change_pct") > 0, "up").otherwise("down"))
    biggest = Window.partitionBy("date", "asset_class", "direction").orderBy(F.abs("change_pct").desc(), "symbol")
    return moves.withColumn("rank", F.row_number().over(biggest)).where(F.col("rank") <= top).select(
        "date", "asset_class", "direction", "rank", "symbol", "close", "prev_close", "change_pct"
    )
