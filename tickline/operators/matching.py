"""As-of matching: the latest price of another feed beside every tick, though their times differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.patterns import valid_ticks

#: Seconds of one symbol that a task matches at a time.
BLOCK = 3600


def tick_cross_check(primary: DataFrame, secondary: DataFrame, within: int = 60, block: int = BLOCK) -> DataFrame:
    """Every primary tick with the last secondary one of its symbol, at most ``within`` seconds older.

    The other feeds are first reduced to their last tick of each symbol and
    second. Both sides then meet in blocks of time, so that a busy symbol is dealt
    to many tasks; a secondary tick near the end of a block is copied into the
    blocks it can still match in, and within a block the last one is carried on.
    """
    second = F.unix_seconds("timestamp")
    ticks = valid_ticks(primary).select("seq", "symbol", "timestamp", "price", second.alias("at"))
    ticks = ticks.withColumn("block", F.floor(F.col("at") / block)).dropDuplicates(["symbol", "block", "seq"])
    last = F.max(F.struct("timestamp", "seq", "provider", "price")).alias("match")
    others = valid_ticks(secondary).groupBy("symbol", second.alias("at")).agg(last)
    reach = F.sequence(F.floor(F.col("at") / block), F.floor((F.col("at") + within) / block))
    rows = ticks.unionByName(others.withColumn("block", F.explode(reach)), allowMissingColumns=True)
    # In the same second the other feed comes first.
    carried = Window.partitionBy("symbol", "block").orderBy("at", F.col("seq").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("match", F.last("match", ignorenulls=True).over(carried)).where("seq is not null")
    age = F.col("at") - F.unix_seconds("match.timestamp")
    rows = rows.withColumn("match", F.when(age <= within, F.col("match")))
    return rows.select(
        "seq", "symbol", "timestamp", "price",
        F.col("match.seq").alias("match_seq"), F.col("match.provider").alias("match_provider"), F.col("match.price").alias("match_price"),
        F.when(F.col("match").isNotNull(), age).alias("age_seconds"),
        ((F.col("price") - F.col("match.price")) / F.col("match.price") * 100).alias("diff_pct"),
    )
