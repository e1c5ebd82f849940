"""Batch and streaming scans of the landed Parquet tables.

Tables live as ``<root>/<name>.parquet`` (a file or a folder of part files).
Every read uses the declared schema from :mod:`tickline.schemas`, so column
pruning and filter pushdown reach the Parquet scan and nothing is inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tickline import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one landed table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


#: Most input of one micro-batch, unless a number of files is given.
BATCH_BYTES = 64 << 30


def _limited(reader: DataStreamReader, max_files: int | None, max_bytes: int) -> DataStreamReader:
    if max_files is not None:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", max_bytes)


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None, max_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Unbounded scan of a landed table: every new file is a new batch of rows.

    ``<root>/<name>.parquet`` may be a folder that keeps receiving part files
    (it may start empty), or a single landed file; in the second case the
    stream watches ``root`` and only picks files with that exact name. A
    micro-batch takes up to ``max_bytes`` of landed files (size it to the
    cluster), or ``max_files_per_trigger`` files where that is given. The source
    offsets live in the query's checkpoint, so a restart resumes where it stopped.
    """
    path = table_path(root, name)
    reader = _limited(spark.readStream.schema(schemas.TABLES[name]), max_files_per_trigger, max_bytes)
    if _is_single_file(spark, path, name):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str, name: str) -> bool:
    """Whether ``path`` is one landed file rather than a folder of parts,
    from Spark's own file listing (no rows are read; any filesystem)."""
    try:
        files = spark.read.schema(schemas.TABLES[name]).parquet(path).inputFiles()
    except AnalysisException:
        return False
    return any(f.rstrip("/").rsplit("/", 1)[-1] == f"{name}.parquet" for f in files)


def symbol_list(lists: DataFrame, list_name: str) -> DataFrame:
    """Rows ``(position, symbol)`` of one named symbol list, in list order."""
    return lists.where(F.col("list_name") == list_name).select("position", "symbol")


def stream_frames_json(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Landed frames as JSON lines ``{"seq": .., "received_at": .., "frame": ..}``,
    read as a stream with the declared frame schema."""
    return _limited(spark.readStream.schema(schemas.QUOTE_FRAMES), max_files_per_trigger, max_bytes).json(folder)


def stream_frame_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Bare frames, one base64 text per line, read as a stream.

    Such files carry no arrival position, so ``seq`` is null (it is never
    invented); ``received_at`` is the landing time of the file. Downstream
    order then rests on the quote time alone.
    """
    lines = _limited(spark.readStream.format("text"), max_files_per_trigger, max_bytes).load(folder)
    return lines.select(
        F.lit(None).cast("bigint").alias("seq"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("frame"),
    )
