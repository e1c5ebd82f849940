"""Text formatting as column expressions (JVM side, inside code generation)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(x: Column) -> Column:
    """``x`` with exactly two decimals, as Python's ``f"{x:.2f}"`` prints it.

    ``format_number`` with the pattern ``0.00`` rounds the exact binary value
    half-to-even and keeps the sign of a negative value that rounds to zero,
    like Python; ``format_string('%.2f')`` does not. NaN and infinities are
    spelled the Python way.
    """
    return (
        F.when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .otherwise(F.call_function("format_number", x, F.lit("0.00")))
    )


def drop_message(symbol: Column, change_percent: Column) -> Column:
    """``Alert: SYM dropped -6.50%`` with the sign of the change kept."""
    return F.concat(
        F.lit("Alert: "), symbol, F.lit(" dropped "), two_decimals(change_percent), F.lit("%")
    )


def rise_message(symbol: Column, change_percent: Column) -> Column:
    """``Alert: SYM rose 6.50%``."""
    return F.concat(
        F.lit("Alert: "), symbol, F.lit(" rose "), two_decimals(change_percent), F.lit("%")
    )


def readable_size(size_bytes: Column) -> Column:
    """``N B`` below 1024, ``x.xx KB`` below 1024², otherwise ``x.xx MB``."""
    return (
        F.when(size_bytes < 1024, F.concat(size_bytes.cast("string"), F.lit(" B")))
        .when(
            size_bytes < 1024 * 1024,
            F.concat(two_decimals(size_bytes / F.lit(1024.0)), F.lit(" KB")),
        )
        .otherwise(F.concat(two_decimals(size_bytes / F.lit(1024.0 * 1024.0)), F.lit(" MB")))
    )


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of a timestamp in UTC, e.g. ``2026-02-02T14:30:00Z``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
