"""The stored tick and bar tables: creation, appends, compaction, retention.

Ticks are partitioned by UTC ``day`` and bars by ``year``, so time filters
prune whole folders and retention drops whole partitions. Files are sorted
by symbol and time inside each partition, so Parquet row-group statistics
skip most of a file for a one-symbol read.

Tables are external catalog tables over a folder: compaction and retention
change which folder a partition points at, or whether it is listed, in one
catalog operation, so readers never see a half-rewritten day. The library
never deletes a folder it did not create in the same call; old files left
behind by compaction or retention are reported, not removed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.schemas import TICK_COLUMNS
from tickline.session import bounded_broadcast

TICK_TABLE_DDL = (
    "seq BIGINT, timestamp TIMESTAMP, symbol STRING, price DOUBLE, volume BIGINT, "
    "change_percent DOUBLE, batch STRING, day DATE"
)
BAR_TABLE_DDL = (
    "seq BIGINT, date DATE, symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume BIGINT, attempt STRING, year INT, load BIGINT"
)
QUARANTINE_DDL = (
    "fetch_id BIGINT, item INT, symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume BIGINT, problem STRING, attempt STRING, load BIGINT"
)
LOAD_LOG_DDL = "load BIGINT, attempt STRING"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_tables(spark: SparkSession, tick_table: str, tick_path: str, bar_table: str, bar_path: str) -> None:
    """Create the tick and bar tables if absent (external, over the folders).

    Bars are partitioned by ``year`` and, inside a year, by the load that
    wrote them.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(tick_table)} ({TICK_TABLE_DDL}) "
        f"USING parquet PARTITIONED BY (day) LOCATION '{tick_path}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(bar_table)} ({BAR_TABLE_DDL}) "
        f"USING parquet PARTITIONED BY (year, load) LOCATION '{bar_path}'"
    )


def scan(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """Read named columns of a table (pruned at the Parquet scan)."""
    return spark.table(table).select(*columns)


def prepare_ticks(ticks: DataFrame, now=None) -> DataFrame:
    """Tick rows as stored: defaults filled, time cut to the second, ``day`` added.

    Null volume becomes 0, null change 0.0 and a null time the run's clock
    (``now``, default the query's current time).
    """
    clock = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    ts = F.date_trunc("second", F.coalesce(F.col("timestamp"), clock))
    return ticks.select(
        "seq",
        ts.alias("timestamp"),
        "symbol",
        "price",
        F.coalesce(F.col("volume"), F.lit(0).cast("bigint")).alias("volume"),
        F.coalesce(F.col("change_percent"), F.lit(0.0)).alias("change_percent"),
        F.lit(None).cast("string").alias("batch"),
    ).withColumn("day", F.to_date("timestamp"))


def write_ticks(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write tick rows (with ``day``) partitioned by day, sorted by symbol and
    time inside each file.

    Range partitioning on ``(day, symbol, timestamp)`` samples the keys, so a
    symbol holding a large share of a day is split over several tasks by
    time instead of landing in one, and every file covers a narrow, sorted
    key range.
    """
    (
        rows.repartitionByRange("day", "symbol", "timestamp")
        .sortWithinPartitions("day", "symbol", "timestamp", "seq")
        .write.mode(mode)
        .partitionBy("day")
        .parquet(path)
    )


def write_partitioned(rows: DataFrame, path: str, column: str, mode: str = "errorifexists") -> None:
    """Write tick rows partitioned by ``column``, files sorted by symbol and
    time; range partitioning splits a busy symbol over several tasks."""
    (
        rows.repartitionByRange(column, "symbol", "timestamp")
        .sortWithinPartitions(column, "symbol", "timestamp", "seq")
        .write.mode(mode)
        .partitionBy(column)
        .parquet(path)
    )


def append_ticks(ticks: DataFrame, path: str, now=None) -> None:
    """Append a batch of ticks to the tick folder; an empty batch writes nothing."""
    write_ticks(prepare_ticks(ticks, now), path)


def append_tick_batch(ticks: DataFrame, table: str, batch: str, replayed: bool = False) -> None:
    """Append one batch of a live job to a tick table, marked with the name ``batch``.

    A batch that was cut short and is ``replayed`` adds only the rows that its
    first attempt did not store, so none is lost or repeated. Writing through
    the catalog table also reaches days that compaction has moved.
    """
    spark = ticks.sparkSession
    rows = ticks.select(*TICK_COLUMNS, F.lit(batch).alias("batch"), F.to_date("timestamp").alias("day"))
    if replayed:
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        if days:  # the first attempt may have ended before its days were listed
            listed = " ".join(f"PARTITION (day='{day}')" for day in days)
            spark.sql(f"ALTER TABLE {_quote(table)} ADD IF NOT EXISTS {listed}")
            spark.catalog.refreshTable(table)
        stored = spark.table(table).where(F.col("day").isin(days) & (F.col("batch") == batch))
        if not stored.isEmpty():
            rows = rows.exceptAll(stored.select(rows.columns)).checkpoint()
    (
        rows.repartitionByRange("day", "symbol", "timestamp")
        .sortWithinPartitions("day", "symbol", "timestamp", "seq")
        .write.insertInto(table)
    )


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Tick rows of a day-partitioned tick folder, with ``day``."""
    return spark.read.schema(TICK_TABLE_DDL).option("basePath", path).parquet(path)


def register_partitions(spark: SparkSession, table: str) -> None:
    """Pick up partition folders written straight to a table's location."""
    spark.sql(f"MSCK REPAIR TABLE {_quote(table)}")
    spark.catalog.refreshTable(table)


def _new_attempt() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _finish_attempt(loads: DataFrame, path: str, attempt: str) -> None:
    """Note that ``attempt`` has written all it has for ``loads``."""
    done = loads.select(F.col("run_id").cast("bigint").alias("load")).distinct()
    done.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{path}_loads")


def _last_attempts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows under ``path`` that each load's last finished attempt wrote."""
    log = spark.read.schema(LOAD_LOG_DDL).parquet(f"{path}_loads")
    last = log.groupBy("load").agg(F.max("attempt").alias("attempt"))
    rows = spark.read.schema(schema).option("basePath", path).parquet(path)
    return rows.join(bounded_broadcast(last), ["load", "attempt"], "left_semi")


def append_quarantine(records: DataFrame, path: str, loads: DataFrame) -> None:
    """Append records that failed a check; like bars, a load's last attempt replaces its earlier ones."""
    attempt = _new_attempt()
    rows = records.select(
        "fetch_id", "item", "symbol", "date", "open", "high", "low", "close", "volume", "problem",
        F.lit(attempt).alias("attempt"), F.col("run_id").alias("load"),
    )
    rows.repartitionByRange("load", "fetch_id", "item").write.mode("append").partitionBy("load").parquet(path)
    _finish_attempt(loads, path, attempt)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Records written by :func:`append_quarantine`, of each load's last attempt."""
    return _last_attempts(spark, path, QUARANTINE_DDL).withColumnRenamed("load", "run_id").drop("attempt")


def append_bars(bars: DataFrame, path: str, loads: DataFrame | None = None) -> None:
    """Append loaded bars; ``seq`` is the load's run id, ``year`` the bar's.

    Nothing is overwritten. Each call is an attempt at its loads, written to
    ``<path>_loads`` last, and readers use the last attempt of each load. So a
    load that is run again replaces all its earlier rows, also when it now
    has fewer or none, and an attempt that was cut short never counts.
    ``loads`` (``run_id``) names the loads attempted, by default those in
    ``bars``; give it where a load may have no bars. Range partitioning splits
    a large backfill over many tasks.
    """
    attempt = _new_attempt()
    rows = bars.select(
        F.col("run_id").alias("seq"), "date", "symbol", "open", "high", "low", "close", "volume",
        F.lit(attempt).alias("attempt"), F.year("date").alias("year"), F.col("run_id").alias("load"),
    )
    (
        rows.repartitionByRange("year", "load", "symbol", "date")
        .sortWithinPartitions("year", "load", "symbol", "date")
        .write.mode("append")
        .partitionBy("year", "load")
        .parquet(path)
    )
    _finish_attempt(loads if loads is not None else bars, path, attempt)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Bar rows written by :func:`append_bars`, of each load's last attempt."""
    return _last_attempts(spark, path, BAR_TABLE_DDL).select(
        "seq", "date", "symbol", "open", "high", "low", "close", "volume", "year"
    )


def store_bars(bars: DataFrame, table: str, path: str) -> None:
    """A catalog bar table over a new folder, partitioned by ``year``."""
    rows = bars.withColumn("year", F.year("date")).repartitionByRange("year", "symbol", "date")
    rows.sortWithinPartitions("year", "symbol", "date").write.partitionBy("year").option("path", path).saveAsTable(table)


def expire_bars(spark: SparkSession, table: str, as_of: str, target_root: str, keep_years: int = 5) -> list[int]:
    """Remove the rows dated before ``as_of`` less ``keep_years`` from a bar table partitioned by ``year``.

    Wholly expired years leave the catalog and no row of theirs is rewritten.
    The year of the cut-off, if it has expired rows, is rewritten without them
    to a new folder, and its partition then switched to that in one step. Other
    years are left alone. Returns the years changed.
    """
    cut = spark.range(1).select(F.add_months(F.lit(as_of).cast("date"), -12 * keep_years)).first()[0]
    years = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {_quote(table)}").collect()]
    changed = [int(y) for y in years if y.isdigit() and int(y) < cut.year]
    for year in changed:
        spark.sql(f"ALTER TABLE {_quote(table)} DROP IF EXISTS PARTITION (year={year})")
    split = spark.table(table).where(F.col("year") == cut.year)
    if not split.where(F.col("date") < F.lit(cut)).isEmpty():
        target = f"{target_root.rstrip('/')}/{uuid.uuid4().hex[:8]}"
        kept = split.where(F.col("date") >= F.lit(cut)).drop("year").repartitionByRange("symbol", "date")
        kept.sortWithinPartitions("symbol", "date").write.parquet(target)
        spark.sql(f"ALTER TABLE {_quote(table)} PARTITION (year={cut.year}) SET LOCATION '{target}'")
        changed.append(cut.year)
    spark.catalog.refreshTable(table)
    return changed


def scattered_days(spark: SparkSession, table: str, small_bytes: int) -> list[str]:
    """Closed days (all but the latest) with two or more files under ``small_bytes``.

    Only the files' names and sizes are read, not their rows.
    """
    folders = sorted({name.rsplit("/", 1)[0] for name in spark.table(table).inputFiles()})
    if not folders:
        return []
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders)
    day = F.regexp_extract("path", r"/day=([0-9-]+)/", 1).alias("day")
    days = files.groupBy(day).agg(F.count_if(F.col("length") < small_bytes).alias("small")).orderBy("day").collect()
    return [r["day"] for r in days[:-1] if r["small"] > 1]


def compact_days(spark: SparkSession, table: str, target_root: str, file_bytes: int = 1 << 30) -> list[str]:
    """Rewrite closed days (all but the latest) that lie in many small files.

    A day is rewritten if two or more of its files are under a 32nd of
    ``file_bytes``. It becomes one file, or several where it holds more than
    about ``file_bytes`` of shuffled rows, so a large day is split over tasks and a second
    run finds nothing to do. The files are sorted by symbol and time and lie
    under ``target_root``; each partition is then switched to its new folder in
    one catalog operation, so a reader sees either the old files or the new
    ones. The latest (open) day is never touched. Run it where no job is
    appending to the closed days. Returns the days compacted.
    """
    chosen = scattered_days(spark, table, max(file_bytes // 32, 1))
    if not chosen:
        return []
    target = f"{target_root.rstrip('/')}/{uuid.uuid4().hex[:8]}"
    rows = spark.table(table).where(F.col("day").isin([dt.date.fromisoformat(d) for d in chosen]))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, str(file_bytes))
    try:
        (
            rows.hint("rebalance", "day")
            .sortWithinPartitions("day", "symbol", "timestamp", "seq")
            .write.partitionBy("day")
            .parquet(target)
        )
    finally:
        spark.conf.set(size, before)
    for d in chosen:
        spark.sql(
            f"ALTER TABLE {_quote(table)} PARTITION (day='{d}') SET LOCATION '{target}/day={d}'"
        )
    spark.catalog.refreshTable(table)
    return chosen


def expire_days(spark: SparkSession, table: str, as_of, keep_days: int = 90) -> list[str]:
    """Unlist every day partition with ``day <= as_of - keep_days``.

    Whole partitions leave the catalog; no row is rewritten. Their folders
    stay: delete them, or a tick that arrives later for such a day lists the
    old rows again. Returns the expired days.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    cutoff = as_of - dt.timedelta(days=keep_days)
    expired = []
    for r in spark.sql(f"SHOW PARTITIONS {_quote(table)}").collect():
        day = dt.date.fromisoformat(r[0].split("=", 1)[1])
        if day <= cutoff:
            expired.append(day.isoformat())
    for d in expired:
        spark.sql(f"ALTER TABLE {_quote(table)} DROP IF EXISTS PARTITION (day='{d}')")
    spark.catalog.refreshTable(table)
    return expired


def retained_ticks(ticks: DataFrame, as_of, keep_days: int = 90) -> DataFrame:
    """Tick rows kept by the retention rule: ``day > as_of - keep_days``.

    On a day-partitioned table the filter on ``day`` prunes whole folders.
    """
    cutoff = F.date_sub(F.lit(as_of).cast("date"), keep_days)
    rows = ticks if "day" in ticks.columns else ticks.withColumn("day", F.to_date("timestamp"))
    return rows.where(F.col("day") > cutoff).select(*TICK_COLUMNS, "day")


def expired_partitions(
    ticks: DataFrame, bars: DataFrame, tick_as_of, bar_as_of, tick_keep_days: int = 90, bar_keep_years: int = 5
) -> DataFrame:
    """Rows each retention rule removes, counted per partition.

    Ticks expire by whole UTC day (``day <= as_of - keep``); bars expire by
    row (``date < as_of - keep years``) and are counted per ``year``.
    """
    t_cut = F.date_sub(F.lit(tick_as_of).cast("date"), tick_keep_days)
    b_cut = F.add_months(F.lit(bar_as_of).cast("date"), -12 * bar_keep_years)
    t = (
        ticks.select(F.to_date("timestamp").alias("day"))
        .where(F.col("day") <= t_cut)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("expired_rows"))
        .select(F.lit("price_ticks").alias("table_name"), F.date_format("day", "yyyy-MM-dd").alias("partition"), "expired_rows")
    )
    b = (
        bars.where(F.col("date") < b_cut)
        .groupBy(F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("expired_rows"))
        .select(F.lit("daily_bars").alias("table_name"), F.col("year").cast("string").alias("partition"), "expired_rows")
    )
    return t.unionByName(b)
