"""Starting, draining and reading back streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LIVE_TRIGGER = {"processingTime": "1 second"}
DRAIN_TRIGGER = {"availableNow": True}


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, path: str | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint. The default trigger is time
    based (one second), never row based, so no row is held back or dropped."""
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER))
    return w.start(path) if path is not None else w.start()


def drain(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything landed so far in rate-limited micro-batches, then stop.

    Raises if the query failed.
    """
    q = start(writer, checkpoint, DRAIN_TRIGGER, path)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def per_batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def idempotent_batch_writer(
    outputs: Callable[[DataFrame], dict[str, tuple[DataFrame, list[str]]]],
    root: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    after: Callable[[int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each output to ``<root>/<name>/batch_id=N``.

    ``outputs(batch)`` maps output names to ``(frame, partition columns)``;
    ``after(batch_id)``, when given, runs once the batch is written.
    Each write overwrites its batch folder, so a batch that runs twice after
    a failure replaces its own output instead of adding to it. When a batch
    (after ``prepare``, when given) feeds several outputs it is persisted
    while they are written, so shared work runs once per batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if prepare is not None:
            batch = prepare(batch)
        frames = outputs(batch)
        shared = len(frames) > 1
        if shared:
            batch.persist()
        try:
            for name, (frame, parts) in frames.items():
                w = frame.write.mode("overwrite")
                if parts:
                    w = w.partitionBy(*parts)
                w.parquet(per_batch_folder(f"{root}/{name}", batch_id))
        finally:
            if shared:
                batch.unpersist()
        if after is not None:
            after(batch_id)

    return write


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch folders of one output (with ``batch_id``); empty if none."""
    full = f"{schema}, batch_id BIGINT"
    try:
        df = spark.read.schema(full).option("basePath", root).parquet(root)
        df.schema  # resolves the path now, so a missing folder is caught here
        return df
    except AnalysisException:
        return spark.createDataFrame([], full)


def read_partials(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Mergeable partials of a streaming job: its latest consolidation plus
    the per-batch partials written after it.

    ``root`` holds ``partials/batch_id=N`` folders and, once consolidated,
    ``consolidated/upto=N`` folders; readers never need old batch folders
    again, so the set they merge stays small on a long-running stream.
    """
    batches = read_batches(spark, f"{root}/partials", schema)
    done = read_consolidations(spark, root, schema)
    if done is None:
        return batches.drop("batch_id")
    frame, upto = done
    newer = batches.where(F.col("batch_id") > upto).drop("batch_id")
    return frame.unionByName(newer)


def read_consolidations(spark: SparkSession, root: str, schema: str):
    """``(rows, upto)`` of the latest consolidation, or ``None``."""
    try:
        cons = spark.read.schema(f"{schema}, upto BIGINT").option("basePath", f"{root}/consolidated").parquet(
            f"{root}/consolidated"
        )
        cons.schema
    except AnalysisException:
        return None
    latest = cons.agg(F.max("upto")).first()[0]
    if latest is None:
        return None
    return cons.where(F.col("upto") == latest).drop("upto"), latest


def consolidate(
    spark: SparkSession, root: str, schema: str, upto: int, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge the latest consolidation and all batch partials up to ``upto``
    into ``consolidated/upto=<upto>`` (overwritten if it exists, so a retry
    is harmless). The merged rows keep the partial form."""
    batches = read_batches(spark, f"{root}/partials", schema)
    done = read_consolidations(spark, root, schema)
    rows = batches.where(F.col("batch_id") <= upto)
    if done is not None:
        frame, prev = done
        rows = frame.unionByName(rows.where(F.col("batch_id") > prev).drop("batch_id"))
    else:
        rows = rows.drop("batch_id")
    merge(rows).write.mode("overwrite").parquet(f"{root}/consolidated/upto={upto}")
