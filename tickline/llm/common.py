"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.session import work_dir

#: Words are separated by the six ASCII white-space characters only.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def n_words_of(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def saved(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """``df`` written to the shared work folder, in ``folders`` by these columns, and read back.

    Cuts the lineage: later steps, and tasks repeated after a lost executor,
    read the stored rows instead of computing them again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with a column ``number`` that counts its rows from 1 in the given order.

    The sorted rows stay spread over tasks; only their number per task is summed up.
    """
    rows = saved(df.orderBy(*order).withColumn("number", F.monotonically_increasing_id()), "ordered")
    # The upper bits of the id are the task, the lower 33 the place in it.
    rows = rows.withColumns({"task": F.shiftright("number", 33), "number": F.col("number").bitwiseAND((1 << 33) - 1) + 1})
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("task").agg(F.count("*").alias("size"))
    ahead = sizes.select("task", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("ahead"))
    return rows.join(F.broadcast(ahead), "task").withColumn("number", F.col("number") + F.col("ahead")).drop("task", "ahead")
