"""Session settings and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> None:
    """All bucket, day and hour boundaries in this library are UTC, and of a
    key repeated in a JSON message the last value holds."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set in a local session, a fresh local folder is made
    and registered; on a cluster that is an error, as executors do not share
    their local disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tickline-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tickline/{name}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows``.

    Above the bound the frame is returned as is and the planner falls back to
    a shuffled join, so a lookup list that grows never blows up executors.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_join(rows: DataFrame, lookup: DataFrame, keys: list[str], parts: int = 32, max_rows: int = 200_000) -> DataFrame:
    """Inner join of many ``rows`` with a ``lookup`` table that grows with time.

    The lookup table is stored once, so that counting it does not work it out twice.
    Up to ``max_rows`` it is broadcast. Beyond, ``rows`` are dealt into ``parts`` per
    key and the lookup rows copied into each, so a busy key does not meet in one task.
    """
    checkpoint_root(rows.sparkSession)
    lookup = lookup.checkpoint()
    if lookup.count() <= max_rows:
        return rows.join(F.broadcast(lookup), keys)
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int"))
    copied = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copied, [*keys, "_part"]).drop("_part")


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer partitions than the cluster has cores.

    CPU-heavy per-row work (decoding, parsing) on one unsplittable file
    would otherwise run in a single task. Inputs that already have enough
    partitions, as any large landed table does, pass through untouched, so
    no shuffle is added at scale.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
