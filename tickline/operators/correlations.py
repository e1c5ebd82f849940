"""How alike symbols move: the correlation of daily returns for every pair of symbols.

Joining bars by day would make a row per pair and day. Instead the symbols are
dealt into blocks, every pair of blocks meets in one task, and a few matrix
products there give the sums of all its pairs at once.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.reviews import close_moves

#: Symbols that a block should hold.
BLOCK_SYMBOLS = 256

PAIR_SCHEMA = "symbol_a STRING, symbol_b STRING, shared_days BIGINT, correlation DOUBLE"


def correlation(a: np.ndarray, b: np.ndarray) -> float:
    """Pearson correlation of two series; NaN if the values of either are all equal."""
    if a.min() == a.max() or b.min() == b.max():
        return np.nan
    # Scaled first, so that squares of tiny differences do not vanish.
    a, b = a - a.mean(), b - b.mean()
    a, b = a / np.abs(a).max(), b / np.abs(b).max()
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def _matrix(series: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """Returns by day and symbol, NaN where a symbol has none."""
    filled = np.full((len(days), len(series)), np.nan)
    for column, (own_days, returns) in enumerate(zip(series["days"], series["returns"])):
        filled[np.searchsorted(days, own_days), column] = returns
    return filled


def pair_correlations(left: pd.DataFrame, right: pd.DataFrame, least_days: int) -> pd.DataFrame:
    """Every symbol of ``left`` with every later one of ``right`` that shares ``least_days`` days or more."""
    days = np.unique(np.concatenate([*left["days"], *right["days"]]))
    a, b = _matrix(left, days), _matrix(right, days)
    has_a, has_b = (~np.isnan(a)).astype(float), (~np.isnan(b)).astype(float)
    # Sums of returns less their symbol's mean lose no digits to it.
    x, y = np.nan_to_num(a - np.nanmean(a, axis=0)), np.nan_to_num(b - np.nanmean(b, axis=0))
    n = has_a.T @ has_b
    names_a, names_b = left["symbol"].to_numpy(dtype=object), right["symbol"].to_numpy(dtype=object)
    i, j = np.nonzero((n >= least_days) & (names_a[:, None] < names_b[None, :]))
    n = n[i, j]
    sum_x, sum_y = (x.T @ has_b)[i, j], (has_a.T @ y)[i, j]
    squares_x, squares_y = ((x * x).T @ has_b)[i, j], (has_a.T @ (y * y))[i, j]
    spread_x, spread_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
    with np.errstate(divide="ignore", invalid="ignore"):
        found = ((x.T @ y)[i, j] - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    # Where hardly any spread is left, rounding would decide: take these pairs by themselves.
    for k in np.nonzero((spread_x <= 1e-6 * squares_x) | (spread_y <= 1e-6 * squares_y))[0]:
        shared = ~np.isnan(a[:, i[k]]) & ~np.isnan(b[:, j[k]])
        found[k] = correlation(a[shared, i[k]], b[shared, j[k]])
    return pd.DataFrame({
        "symbol_a": names_a[i], "symbol_b": names_b[j], "shared_days": n.astype("int64"), "correlation": np.clip(found, -1, 1),
    })


def _pairs_of_blocks(least_days: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def correlate(blocks: tuple, series: pd.DataFrame) -> pd.DataFrame:
        first, second = (series[series["block"] == block] for block in blocks)
        found = [pair_correlations(first, second, least_days)] if len(first) and len(second) else []
        if blocks[0] != blocks[1] and found:
            found.append(pair_correlations(second, first, least_days))
        return pd.concat(found) if found else pd.DataFrame(columns=["symbol_a", "symbol_b", "shared_days", "correlation"])

    return correlate


def return_correlations(
    bars: DataFrame, least_days: int = 20, max_gap_days: int = 4, block_symbols: int = BLOCK_SYMBOLS
) -> DataFrame:
    """``symbol_a, symbol_b, shared_days, correlation`` of all pairs with ``least_days`` common return dates.

    A return compares a close with the symbol's previous one, at most
    ``max_gap_days`` older. The correlation is null where a symbol's returns on the
    common dates are all equal. A task holds the returns of two blocks of symbols.
    """
    change = ((F.col("close") - F.col("prev_close")) / F.col("prev_close")).alias("return")
    moves = close_moves(bars, max_gap_days, highest=sys.float_info.max)
    returns = moves.select("symbol", F.unix_date("date").alias("day"), change)
    listed = F.sort_array(F.collect_list(F.struct("day", "return"))).alias("r")
    series = returns.groupBy("symbol").agg(listed).where(F.size("r") >= least_days)
    blocks = ceil(bars.select("symbol").distinct().count() / block_symbols) or 1
    series = series.select(
        "symbol", F.col("r.day").alias("days"), F.col("r.return").alias("returns"),
        F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block"),
    )
    met = series.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("other")
    return met.groupBy("first", "second").applyInPandas(_pairs_of_blocks(least_days), PAIR_SCHEMA)
