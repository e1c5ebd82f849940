"""Ticks that leave their symbol's exponentially weighted price baseline.

Every tick moves the baseline, so each depends on all ticks before it. To spread
a busy symbol over tasks, its timeline is cut into slices. What a slice does to
any baseline that enters it is a handful of numbers: the mean that leaves is
linear in the mean that enters, and the variance is quadratic in it. These effects
are worked out for all slices at once, chained per symbol to find the baseline at
the start of every slice, and then all slices are judged at once.
"""

from __future__ import annotations

from math import sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.patterns import valid_ticks
from tickline.operators.signals import WHOLE_TIMELINE, clustered, planned_widths, with_slice

#: Ticks that a slice should hold at most, on average.
SLICE_ROWS = 200_000

_EFFECT = "struct<ticks: bigint, centre: double, keep: double, shift: double, square: double, linear: double, constant: double>"
_START = "struct<slice: bigint, mean: double, variance: double, earlier: bigint>"


def slice_effect(prices: list[float], weight: float) -> dict[str, float]:
    """What ``prices`` do to a baseline of mean ``centre + u`` and variance ``v``.

    The mean becomes ``centre + keep * u + shift`` and the variance
    ``keep * v + square * u**2 + linear * u + constant``.
    """
    rest, centre = 1 - weight, prices[0]
    keep, shift, square, linear, constant = 1.0, 0.0, 0.0, 0.0, 0.0
    for price in prices:
        gap = price - centre - shift  # the tick's distance from the mean is gap - keep * u
        square = rest * (square + weight * keep * keep)
        linear = rest * (linear - 2 * weight * gap * keep)
        constant = rest * (constant + weight * gap * gap)
        keep, shift = rest * keep, shift + weight * gap
    return dict(ticks=len(prices), centre=centre, keep=keep, shift=shift, square=square, linear=linear, constant=constant)


def slice_starts(effects: list[dict]) -> list[dict]:
    """The baseline before each slice of a symbol. The first price sets the first one."""
    mean, variance, earlier, found = effects[0]["centre"], 0.0, 0, []
    for e in effects:
        found.append(dict(slice=e["slice"], mean=mean, variance=variance, earlier=earlier))
        u = mean - e["centre"]
        mean = e["centre"] + e["keep"] * u + e["shift"]
        variance = max(0.0, e["keep"] * variance + e["square"] * u * u + e["linear"] * u + e["constant"])
        earlier += e["ticks"]
    return found


def outliers(prices: list[float], start: dict, weight: float, z: float, least_ticks: int) -> list[dict]:
    """Places of the prices that lie ``z`` or more deviations from the baseline before them."""
    mean, variance, found = start["mean"], start["variance"], []
    for at, price in enumerate(prices):
        gap, deviation = price - mean, sqrt(variance)
        if deviation >= mean / 10_000 and abs(gap / deviation) >= z and start["earlier"] + at >= least_ticks:
            found.append(dict(at=at, mean=mean, deviation=deviation))
        variance = (1 - weight) * (variance + weight * gap * gap)
        mean += weight * gap
    return found


def adaptive_anomalies(
    ticks: DataFrame, n: int = 60, z: float = 3.0, slice_seconds: int | None = None
) -> DataFrame:
    """Ticks at least ``z`` deviations off the baseline of the ticks before them, of which there must be ``n``.

    A tick's weight in the baseline is ``2 / (n + 1)``. Baselines that hardly
    move (a deviation under a ten-thousandth of the mean) give no anomalies.
    """
    weight = 2 / (n + 1)
    widths = planned_widths(ticks, slice_seconds, target_rows=SLICE_ROWS)
    rows = with_slice(valid_ticks(ticks).select("symbol", "seq", "timestamp", "price"), widths)
    # A slice number that is never null lets both uses of the slices below share one shuffle. Ticks without a time come first.
    rows = clustered(rows.withColumn("slice", F.coalesce("slice", F.lit(-WHOLE_TIMELINE))), widths)
    slices = rows.groupBy("symbol", "slice").agg(F.sort_array(F.collect_set(F.struct("timestamp", "seq", "price"))).alias("ticks"))

    @F.pandas_udf(_EFFECT)
    def effect(prices: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([slice_effect(p.tolist(), weight) for p in prices])

    @F.pandas_udf(f"array<{_START}>")
    def starts(effects: pd.Series) -> pd.Series:
        return effects.map(lambda listed: slice_starts(list(listed)))

    @F.pandas_udf("array<struct<at: int, mean: double, deviation: double>>")
    def judge(prices: pd.Series, start: pd.DataFrame) -> pd.Series:
        return pd.Series([outliers(p.tolist(), s, weight, z, n) for p, s in zip(prices, start.to_dict("records"))])

    effects = slices.select("symbol", "slice", effect("ticks.price").alias("e")).select("symbol", F.struct("slice", "e.*").alias("e"))
    begins = effects.groupBy("symbol").agg(F.sort_array(F.collect_list("e")).alias("e"))
    begins = begins.select("symbol", F.explode(starts("e")).alias("start")).withColumn("slice", F.col("start.slice"))
    found = slices.join(begins, ["symbol", "slice"]).select("symbol", "ticks", F.explode(judge("ticks.price", "start")).alias("off"))
    found = found.select(F.col("ticks")[F.col("off.at")].alias("tick"), "symbol", "off")
    return found.select(
        "tick.seq", "symbol", "tick.timestamp", "tick.price", F.col("off.mean").alias("mean_price"), F.col("off.deviation").alias("std_price"),
        ((F.col("tick.price") - F.col("off.mean")) / F.col("off.deviation")).alias("zscore"),
    )
