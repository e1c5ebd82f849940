"""Per-symbol sequence signals: price-change flags, trailing statistics,
z-score anomalies and runs of falling prices.

Each of these looks at a tick and the ticks just before it in the symbol's
``(timestamp, seq)`` order. A plain window partitioned by symbol would sort
all ticks of a busy symbol in a single task. Instead the timeline of every
symbol is cut into time slices (one UTC day by default) and every slice gets
a *halo*: copies of exactly the ticks from earlier slices that its frames
reach back to. Windows then run per ``(symbol, slice)``; results are exact,
and no task holds more than one slice of one symbol plus ``n`` halo rows.

The ticks are shuffled once, by ``(symbol, slice)``. Copies of a tick meet there
and lie side by side once the slice is sorted for its frames, so they are dropped
in passing. Only where one tick may have more copies than a slice should hold rows
are copies dropped before, with a map-side partial aggregate. The halo comes from
the same clustered ticks, so they are read once: the last ``n`` of each slice are
gathered, and a window over slices, not ticks, picks the last ``n`` of them before
each slice. Symbols whose whole history fits a slice are kept apart and need no halo.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickline.session import bounded_broadcast, checkpoint_root

DAY_SECONDS = 86_400


# Candidate slice widths in seconds, widest first: a day, an hour, five minutes, a minute.
SLICE_WIDTHS = (86_400, 3_600, 300, 60)
# Width of a slice that holds a symbol's whole history (about 34,000 years).
WHOLE_TIMELINE = 1 << 40
# Ticks a slice should hold at most, on average, before a narrower width is chosen.
TARGET_SLICE_ROWS = 2_000_000


def slice_widths(ticks: DataFrame, target_rows: int | None = None, min_width: int = 0) -> DataFrame:
    """Per symbol, the widest slice width (of :data:`SLICE_WIDTHS`, at least
    ``min_width``) whose tick count stays under ``target_rows`` at the rate of
    the symbol's busiest hour, so quiet times or a stray timestamp do not
    widen the slices of a busy one.

    A busy symbol gets narrow slices and so spreads over many tasks; a quiet
    one keeps day slices and needs few halo copies. The table has one row per
    symbol and comes from a partial aggregate, so it is cheap to build.

    ``crowded`` marks symbols with more than ``target_rows`` in one hour. Copies
    of a tick share its hour, so no tick of another symbol has more copies.
    """
    target_rows = TARGET_SLICE_ROWS if target_rows is None else target_rows
    secs = F.unix_seconds("timestamp")
    hours = ticks.groupBy("symbol", F.floor(secs / 3600).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    stats = hours.groupBy("symbol").agg(F.sum("n").alias("n"), F.max("n").alias("busiest"))
    rate = F.col("busiest") / 3600
    allowed = [w for w in SLICE_WIDTHS if w >= min_width] or [max(SLICE_WIDTHS)]
    width = F.lit(allowed[-1])
    for w in reversed(allowed[:-1]):
        width = F.when(rate * w <= target_rows, F.lit(w)).otherwise(width)
    # A symbol whose whole history fits one slice needs no slicing at all.
    width = F.when(F.col("n") <= target_rows, F.lit(WHOLE_TIMELINE)).otherwise(width)
    return stats.select("symbol", width.cast("bigint").alias("slice_width"), (F.col("busiest") > target_rows).alias("crowded"))


def planned_widths(
    ticks: DataFrame, slice_seconds: int | None, min_width: int = 0, target_rows: int | None = None
) -> int | DataFrame:
    """The slice widths to use: ``slice_seconds`` when given; otherwise a table of
    the symbols with more ticks than one slice may hold, saved once to the
    checkpoint folder. It stays small however many symbols there are.

    Without such a symbol there are no slices. A table that holds no more rows
    than one slice may has none; its size comes from the files' footers, so this
    reads no ticks.
    """
    if slice_seconds is not None:
        return slice_seconds
    if ticks.count() <= (TARGET_SLICE_ROWS if target_rows is None else target_rows):
        return WHOLE_TIMELINE
    checkpoint_root(ticks.sparkSession)
    widths = slice_widths(ticks, target_rows, min_width).where(F.col("slice_width") < WHOLE_TIMELINE).checkpoint()
    return WHOLE_TIMELINE if widths.isEmpty() else widths


def with_slice(ticks: DataFrame, widths: int | DataFrame = DAY_SECONDS) -> DataFrame:
    """Adds ``slice_width`` and ``slice`` (the tick's slice number within its
    symbol). ``widths`` is one width for every symbol, or a per-symbol table
    from :func:`planned_widths`, joined as a size-checked broadcast; symbols
    that it leaves out have one slice."""
    if isinstance(widths, DataFrame):
        sized = ticks.join(bounded_broadcast(widths.select("symbol", "slice_width")), "symbol", "left")
        sized = sized.withColumn("slice_width", F.coalesce("slice_width", F.lit(WHOLE_TIMELINE)))
    elif widths == WHOLE_TIMELINE:
        return ticks.withColumns({"slice_width": F.lit(widths), "slice": F.lit(0).cast("bigint")})
    else:
        sized = ticks.withColumn("slice_width", F.lit(widths).cast("bigint"))
    number = F.floor(F.unix_seconds("timestamp") / F.col("slice_width")).cast("bigint")
    return sized.withColumn("slice", F.when(F.col("slice_width") < WHOLE_TIMELINE, number).otherwise(0))


def distinct_ticks(ticks: DataFrame, widths: int | DataFrame = DAY_SECONDS) -> DataFrame:
    """One row per tick (rows sharing ``seq`` are copies), clustered by
    ``(symbol, slice)`` for the per-slice windows.

    Copies are dropped with a partial aggregate inside every task before the
    shuffle, so even a tick delivered a huge number of times crosses the
    network about once per task.
    """
    return with_slice(ticks, widths).dropDuplicates(["symbol", "slice", "seq"]).repartition("symbol", "slice")


def few_copies(widths: int | DataFrame) -> bool:
    """Whether the ticks were counted and no tick has more copies than a slice should hold rows."""
    return isinstance(widths, DataFrame) and widths.where("crowded").isEmpty()


def clustered(sliced: DataFrame, widths: int | DataFrame) -> DataFrame:
    """Ticks of :func:`with_slice` brought together by symbol and slice. Their copies
    come along, unless a tick may have so many that they would fill a task."""
    if not isinstance(widths, DataFrame) and widths == WHOLE_TIMELINE:
        return sliced.repartition("symbol")
    if not few_copies(widths):
        sliced = sliced.dropDuplicates(["symbol", "slice", "seq"])
    return sliced.repartition("symbol", "slice")


def without_copies(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Drops every tick that follows a copy of itself in ``order``, which must sort by time and ``seq``."""
    again = F.lag("seq").over(order).eqNullSafe(F.col("seq")) & F.lag("timestamp").over(order).eqNullSafe(F.col("timestamp"))
    return rows.withColumn("again", again).where(~F.col("again")).drop("again")


def halo_rows(own: DataFrame, n: int) -> DataFrame:
    """For every ``(symbol, slice)``, the symbol's last ``n`` different ticks before it.

    They lie in the ``n`` slices before it, among the last ``n`` ticks of each.
    """
    from_end = Window.partitionBy("symbol", "slice").orderBy(F.desc("timestamp"), F.desc("seq"))
    last = own.withColumn("from_end", F.dense_rank().over(from_end)).where(F.col("from_end") <= n)
    last = without_copies(last, from_end)
    tick = F.struct("timestamp", "seq", *[c for c in own.columns if c not in ("symbol", "slice", "timestamp", "seq")])
    tails = last.groupBy("symbol", "slice").agg(F.sort_array(F.collect_list(tick)).alias("tail"))
    earlier = Window.partitionBy("symbol").orderBy("slice").rowsBetween(-n, -1)
    before = tails.select("symbol", "slice", F.flatten(F.collect_list("tail").over(earlier)).alias("before"))
    nearest = F.slice("before", F.greatest(F.size("before") - n + 1, F.lit(1)), n)
    return before.select("symbol", "slice", F.inline(nearest)).repartition("symbol", "slice")


def framed(ticks: DataFrame, n: int, slice_seconds: int | None, values: list[str]) -> DataFrame:
    """Distinct ticks (``own`` true) with the columns ``values``, plus the halo
    their ``n``-tick frames need, clustered by ``(symbol, slice)``.
    ``slice_seconds=None`` picks a width per symbol from its tick density."""
    widths = planned_widths(ticks, slice_seconds)
    ticks = ticks.select("symbol", "timestamp", "seq", *values)
    if not isinstance(widths, DataFrame) and widths == WHOLE_TIMELINE:
        return without_copies(with_slice(ticks, widths).withColumn("own", F.lit(True)), _order())
    rows = with_slice(ticks, widths)
    own = clustered(rows.where(F.col("slice_width") < WHOLE_TIMELINE), widths).drop("slice_width")
    halo = halo_rows(own, n).withColumn("own", F.lit(False))
    found = own.withColumn("own", F.lit(True)).unionByName(halo)
    if isinstance(widths, DataFrame):
        whole = rows.where(F.col("slice_width") == WHOLE_TIMELINE).drop("slice_width").repartition("symbol", "slice")
        found = found.unionByName(whole.withColumn("own", F.lit(True)))
    return without_copies(found, _order())


def _order(*extra) -> Window:
    return Window.partitionBy("symbol", "slice").orderBy("timestamp", "seq", *extra)


def price_changed(ticks: DataFrame, slice_seconds: int | None = None) -> DataFrame:
    """Every tick flagged when its price differs from the symbol's previous
    tick; false on the first tick. A NaN on either side is never a change."""
    rows = framed(ticks, 1, slice_seconds, ["price"])
    prev = F.lag("price").over(_order())
    out = rows.withColumn("prev_price", prev).where("own")
    changed = (
        F.col("prev_price").isNotNull()
        & ~F.isnan("prev_price")
        & ~F.isnan("price")
        & (F.col("prev_price") != F.col("price"))
    )
    return out.select(
        "seq", "symbol", "timestamp", "price", "prev_price",
        F.coalesce(changed, F.lit(False)).alias("changed"),
    )


def trailing_stats(
    ticks: DataFrame, preceding: int = 60, slice_seconds: int | None = None, unit: str = "rows"
) -> DataFrame:
    """Mean and highest price and total volume over each tick and the ticks
    before it, with the frame's tick count.

    ``unit="rows"``: the tick and up to ``preceding`` ticks before it.
    ``unit="seconds"``: every tick of the symbol stamped within ``preceding``
    seconds before it, up to its own second (ticks sharing its second
    included). For the time frame the halo of a slice is simply the ticks of
    the last ``preceding`` seconds before it.
    """
    if unit == "rows":
        rows = framed(ticks, preceding, slice_seconds, ["price", "volume"])
        frame = _order().rowsBetween(-preceding, 0)
    elif unit == "seconds":
        if slice_seconds is not None and preceding >= slice_seconds:
            raise ValueError("a time frame must be shorter than a slice")
        widths = planned_widths(ticks, slice_seconds, min_width=preceding + 1)
        sliced = distinct_ticks(ticks.select("symbol", "timestamp", "seq", "price", "volume"), widths)
        next_start = (F.col("slice") + 1) * F.col("slice_width")
        halo = (
            sliced.where(F.unix_seconds("timestamp") >= next_start - preceding)
            .withColumn("slice", F.col("slice") + 1)
            .withColumn("own", F.lit(False))
            .repartition("symbol", "slice")
        )
        rows = sliced.withColumn("own", F.lit(True)).unionByName(halo)
        frame = (
            Window.partitionBy("symbol", "slice")
            .orderBy(F.unix_seconds("timestamp"))
            .rangeBetween(-preceding, 0)
        )
    else:
        raise ValueError(f"unknown unit {unit!r}")
    out = rows.select(
        "*",
        F.avg("price").over(frame).alias("avg_price"),
        F.max("price").over(frame).alias("max_price"),
        F.sum("volume").over(frame).cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).over(frame).cast("int").alias("frame_rows"),
    ).where("own")
    return out.select(
        "seq", "symbol", "timestamp", "price", "avg_price", "max_price", "total_volume", "frame_rows"
    )


def price_anomalies(
    ticks: DataFrame, n: int = 60, z: float = 3.0, slice_seconds: int | None = None
) -> DataFrame:
    """Ticks whose price lies ``z`` or more sample standard deviations from the
    mean of the symbol's previous ``n`` ticks (the tick itself excluded).
    Undefined with fewer than two previous ticks or zero deviation."""
    rows = framed(ticks, n, slice_seconds, ["price"])
    frame = _order().rowsBetween(-n, -1)
    scored = rows.select(
        "*",
        F.avg("price").over(frame).alias("mean_price"),
        F.stddev_samp("price").over(frame).alias("std_price"),
        F.count(F.lit(1)).over(frame).alias("prior"),
    ).where("own")
    zscore = (F.col("price") - F.col("mean_price")) / F.col("std_price")
    defined = (F.col("prior") >= 2) & (F.col("std_price") != 0) & ~F.isnan("std_price")
    return (
        scored.where(defined)
        .withColumn("zscore", zscore)
        .where(~F.isnan("zscore") & (F.abs("zscore") >= z))
        .select("seq", "symbol", "timestamp", "price", "mean_price", "std_price", "zscore")
    )


def falling_runs(ticks: DataFrame, k: int = 3, slice_seconds: int | None = None) -> DataFrame:
    """Runs of at least ``k`` consecutive price falls per symbol.

    A tick is a fall when its price is below the previous tick's. A run is
    keyed by its anchor, the ``(timestamp, seq)`` of the last non-fall tick
    before it: a running maximum inside the slice, carried across slices
    through a small per-slice table. Runs are then summarised with an
    ordinary aggregate.
    """
    rows = framed(ticks, 1, slice_seconds, ["price"])
    pos = F.struct("timestamp", "seq")
    prev = F.lag("price").over(_order())
    fall = prev.isNotNull() & ~F.isnan("price") & ~F.isnan(prev) & (F.col("price") < prev)
    flagged = rows.select(
        "*", prev.alias("prev_price"), F.coalesce(fall, F.lit(False)).alias("fall")
    ).where("own")
    not_fall = F.when(~F.col("fall"), pos)
    upto = _order().rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn("anchor_local", F.max(not_fall).over(upto))
    # Last non-fall of all earlier slices, from the per-slice maxima.
    per_slice = flagged.groupBy("symbol", "slice").agg(F.max(not_fall).alias("slice_anchor"))
    earlier = Window.partitionBy("symbol").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select("symbol", "slice", F.max("slice_anchor").over(earlier).alias("carry"))
    falls = flagged.where("fall").join(carry, ["symbol", "slice"], "left")
    falls = falls.withColumn("anchor", F.coalesce(F.col("anchor_local"), F.col("carry")))
    start = F.min_by(F.struct("seq", "timestamp", "prev_price"), pos)
    end = F.max_by(F.struct("seq", "timestamp", "price"), pos)
    runs = falls.groupBy("symbol", "anchor").agg(
        F.count(F.lit(1)).alias("falls"), start.alias("s"), end.alias("e")
    )
    return runs.where(F.col("falls") >= k).select(
        "symbol",
        F.col("s.seq").alias("start_seq"),
        F.col("s.timestamp").alias("start_time"),
        F.col("e.seq").alias("end_seq"),
        F.col("e.timestamp").alias("end_time"),
        "falls",
        F.col("s.prev_price").alias("from_price"),
        F.col("e.price").alias("to_price"),
    )


def tick_lateness(ticks: DataFrame, seq_block: int = 1_000_000) -> DataFrame:
    """Per symbol and UTC day: ticks, late ticks and the largest lateness.

    A tick is late when an earlier-arrived tick of the same symbol (smaller
    ``seq``) carries a later timestamp; its lateness is that latest earlier
    timestamp minus its own, in seconds. The latest timestamp seen so far is
    a running maximum in arrival order: it runs per ``(symbol, block of
    seq)``, and the maximum of all earlier blocks comes from a small
    per-block table, so a busy symbol spreads over tasks by block. Copies of
    a tick count once.
    """
    unique = ticks.select("symbol", "seq", "timestamp").dropDuplicates(["symbol", "seq"])
    blocked = unique.withColumn("block", F.floor(F.col("seq") / F.lit(seq_block)).cast("bigint"))
    earlier = Window.partitionBy("symbol", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    seen_in_block = blocked.withColumn("seen_here", F.max("timestamp").over(earlier))
    per_block = blocked.groupBy("symbol", "block").agg(F.max("timestamp").alias("block_max"))
    before = Window.partitionBy("symbol").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("symbol", "block", F.max("block_max").over(before).alias("seen_before"))
    rows = seen_in_block.join(carry, ["symbol", "block"], "left")
    seen = F.greatest("seen_here", "seen_before")
    late = F.unix_seconds(seen) - F.unix_seconds("timestamp")
    is_late = F.coalesce(seen > F.col("timestamp"), F.lit(False))
    return rows.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(is_late).alias("late_ticks"),
        F.max(F.when(is_late, late)).alias("max_late_seconds"),
    )
