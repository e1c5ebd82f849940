"""The scheduled bar load as one Spark job.

Landed provider answers (one row per requested symbol per run) are read
once and saved to the shared checkpoint folder, which cuts the lineage: the
bar append, the status table and the run summary all read that copy, so the
answers are never scanned or fetched twice, and a lost executor recomputes
from the saved copy rather than from the source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators.loads import answered_bars, check_records, load_status, load_summary, normalize_bars
from tickline.plans.tables import append_bars, append_quarantine
from tickline.schemas import BAR_VALUES


@dataclass
class LoadResult:
    statuses: DataFrame
    summary: DataFrame
    bars_path: str
    status_path: str
    summary_path: str


def run_bar_load(spark: SparkSession, payloads: DataFrame, out_root: str) -> LoadResult:
    """Append every successful answer's bars, then write statuses and summary.

    A symbol loads whole or not at all: only answers with no error and a
    non-empty list produce bar rows, and one failing symbol never stops the
    others. Status and summary files are overwritten per run (dynamic
    partition overwrite on ``run_id``), and the bars of a run's last attempt
    count, so re-running a run replaces its own output. No answers at all are
    a valid load with empty results.
    """
    answers = payloads.select(
        "run_id", "position", "fetch_id", "requested_symbol", "records", "error"
    ).checkpoint(eager=True)
    append_bars(normalize_bars(answers), f"{out_root}/bars", answers)
    statuses = load_status(answers)
    status_path = f"{out_root}/status"
    summary_path = f"{out_root}/summary"
    (
        statuses.repartition("run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(status_path)
    )
    stored = spark.read.schema(statuses.schema).parquet(status_path)
    summary = load_summary(stored)
    (
        summary.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(summary_path)
    )
    return LoadResult(
        statuses=stored.select(
            F.col("run_id").cast("bigint").alias("run_id"),
            "position", "symbol", "status", "records_inserted", "error",
        ),
        summary=spark.read.schema(summary.schema).parquet(summary_path),
        bars_path=f"{out_root}/bars",
        status_path=status_path,
        summary_path=summary_path,
    )


def run_validated_load(spark: SparkSession, payloads: DataFrame, out_root: str) -> DataFrame:
    """Load only records that pass every check; put the others in quarantine with their problem.

    Bars go to ``<out_root>/bars`` and the rest to ``<out_root>/quarantine``. A
    load that is run again replaces its own output in both. Returns all records
    with the verdict.
    """
    checked = check_records(payloads).checkpoint()
    loads = payloads.select("run_id").distinct().checkpoint()
    append_bars(checked.where("accepted"), f"{out_root}/bars", loads)
    append_quarantine(checked.where("not accepted"), f"{out_root}/quarantine", loads)
    return checked


def run_backfill(spark: SparkSession, table: str, wanted: DataFrame, answers: DataFrame) -> DataFrame:
    """Fill the ``wanted`` bars (``symbol, date``) that ``table`` lacks from provider answers.

    ``table`` is a catalog bar table partitioned by ``year``. Filled bars are
    appended with a ``seq`` above all others; a second run finds them there and
    appends nothing. Returns every missing bar, ``filled`` or still ``open``.
    """
    missing = wanted.join(spark.table(table).select("symbol", "date"), ["symbol", "date"], "left_anti")
    status = F.when(F.col("run_id").isNull(), "open").otherwise("filled").alias("status")
    report = missing.join(answered_bars(answers), ["symbol", "date"], "left").select(
        "symbol", "date", status, "run_id", *BAR_VALUES
    ).checkpoint()
    last = spark.table(table).agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    filled = report.where("status = 'filled'").withColumn("seq", F.monotonically_increasing_id() + last + 1)
    filled.withColumn("year", F.year("date")).select(spark.table(table).columns).write.insertInto(table)
    return report
