"""Size profile of the bar data and projected storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.text import readable_size


def record_json(bars: DataFrame):
    """Compact JSON text of one bar record: date, open, high, low, close, volume."""
    return F.to_json(
        F.struct(
            F.date_format("date", "yyyy-MM-dd").alias("date"),
            "open", "high", "low", "close", "volume",
        )
    )


def size_profile(bars: DataFrame) -> DataFrame:
    """Per symbol: record count, UTF-8 bytes and characters of the records'
    compact JSON, and a readable size."""
    text = record_json(bars)
    prof = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.sum(F.octet_length(text)).cast("bigint").alias("size_bytes"),
        F.sum(F.char_length(text)).cast("bigint").alias("size_chars"),
    )
    return prof.withColumn("size_text", readable_size(F.col("size_bytes")))


def storage_projection(profile: DataFrame, symbols: int = 2000, years: int = 5) -> DataFrame:
    """Mean bytes per profiled symbol scaled to ``symbols`` symbols, for one
    year (MB) and ``years`` years (GB); 0 when nothing is profiled."""
    mean = F.coalesce(F.avg("size_bytes").cast("double"), F.lit(0.0))
    return profile.agg(F.count(F.lit(1)).alias("symbols"), mean.alias("mean_bytes")).select(
        "symbols",
        "mean_bytes",
        (F.col("mean_bytes") * symbols / (1024.0 ** 2)).alias("year_mb"),
        (F.col("mean_bytes") * symbols * years / (1024.0 ** 3)).alias("five_year_gb"),
    )
