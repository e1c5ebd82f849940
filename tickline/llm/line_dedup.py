"""Drop lines that stand in many documents, by a growing index of line hashes.

The index is a list of runs: tables of line hashes, bucketed and sorted by hash,
so that merge joins read them without a shuffle. Every batch of documents is
merged against the runs. Lines that a run already knows in enough documents need
no further record; all others form the batch's own run. Once a level holds a few
runs they are merged into one run of the next level, so a long-lived index has
few runs and rewrites a row only a few times.

A line is compared by its key: without white space at its ends and with ASCII
letters in lower case. Keys are known by 128 bits of hash.
"""

from __future__ import annotations

import uuid
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.common import bind, saved
from tickline.session import bounded_broadcast, work_dir

#: Shorter keys are common by nature, and keys in fewer documents are no boilerplate.
LEAST_CHARS, LEAST_DOCS = 40, 5

#: Batches that a whole table is indexed in, and runs of one level that are merged.
BATCHES, RUNS_PER_LEVEL = 4, 2

#: Common lines are broadcast up to this many. Beyond, the lines of one key are dealt to so many tasks.
BROADCAST_ROWS, PARTS = 1_000_000, 16


def hashed_lines(text: Column, least_chars: int) -> Column:
    """``a, b, at, first`` of every line with a long key: hash, place from 0, and whether no earlier line has the key."""
    lines = F.split(F.translate(text, ascii_uppercase, ascii_lowercase), "\n")
    keys = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")))
    placed = F.transform(keys, lambda key, at: F.when(
        F.length(key) >= least_chars, F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"), at.alias("at"))
    ))

    def marked(order: Column) -> Column:
        def repeated(x: Column, before: Column) -> Column:
            return (x["a"] == before["a"]) & (x["b"] == before["b"])

        return F.transform(order, lambda x, i: x.withField("first", ~F.coalesce(repeated(x, F.get(order, i - 1)), F.lit(False))))

    return bind(F.array_sort(F.array_compact(placed)), marked)


class LineIndex:
    """In how many documents each line stands, and the largest ``doc_id`` that holds it.

    Only lines in fewer than ``least_docs`` documents, or whose largest
    ``doc_id`` may still change, are counted exactly.
    """

    def __init__(self, spark: SparkSession, least_docs: int = LEAST_DOCS):
        self.spark, self.least_docs = spark, least_docs
        self.folder = work_dir(spark, "line-index")
        self.levels: list[list[str]] = [[]]

    def _store(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        run.write.bucketBy(buckets, "a", "b").sortBy("a", "b").option("path", f"{self.folder}/{name}").saveAsTable(name)
        return name

    def _merged(self, runs: list[str]) -> DataFrame:
        def merge(left: DataFrame, right: DataFrame) -> DataFrame:
            right = right.toDF("a", "b", "more_docs", "other_id")
            n_docs = F.coalesce("n_docs", F.lit(0)) + F.coalesce("more_docs", F.lit(0))
            return left.join(right, ["a", "b"], "full").select("a", "b", n_docs.alias("n_docs"), F.greatest("keep_id", "other_id").alias("keep_id"))

        return reduce(merge, map(self.spark.table, runs))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of documents, given as their ``doc_id`` with :func:`hashed_lines`."""
        own = lines.filter("first").groupBy("a", "b").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keep_id"))
        for run in sum(self.levels, []):
            known = self.spark.table(run).filter(F.col("n_docs") >= self.least_docs).hint("merge").alias("known")
            same = (F.col("own.a") == F.col("known.a")) & (F.col("own.b") == F.col("known.b"))
            own = own.alias("own").join(known, same & (F.col("own.keep_id") <= F.col("known.keep_id")), "left_anti")
        self.levels[0].append(self._store(own))
        for level, runs in enumerate(self.levels):
            if len(runs) >= RUNS_PER_LEVEL:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._store(self._merged(runs)))
                self.levels[level] = []

    def common(self) -> DataFrame:
        """``a, b, keep_id`` of the lines that stand in ``least_docs`` documents or more."""
        return self._merged(sum(self.levels, [])).filter(F.col("n_docs") >= self.least_docs).select("a", "b", "keep_id")


def _common_lines(lines: DataFrame, common: DataFrame) -> DataFrame:
    """``lines`` with the ``keep_id`` of their key, where it is common. A key may hold a third of all lines."""
    if common.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return lines.join(F.broadcast(common), ["a", "b"])
    common = common.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    part = F.pmod(F.xxhash64("doc_id", "text_hash", "at"), F.lit(PARTS)).cast("int")
    return lines.withColumn("part", part).join(common, ["a", "b", "part"])


def drop_common_lines(
    documents: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS, batches: int = BATCHES
) -> DataFrame:
    """``documents`` with common lines taken out of ``text``, and a column ``lines``.

    ``lines`` has ``n_lines``, counted before, and ``n_dropped``. Lines end at
    ``\\n``. A key of ``least_chars`` code points or more that stands in
    ``least_docs`` documents or more stays only in the largest ``doc_id`` that
    holds it, there in all its lines. Every row counts as a document, so all
    rows with that ``doc_id`` keep it; a null ``doc_id`` is the smallest. A null
    or empty text has one empty line and stays as it is. A column that is
    already called ``lines`` is replaced; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    text_hash = F.xxhash64(text).alias("text_hash")
    least, most = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    # The newest documents come first, as they settle which document keeps a line.
    part = F.coalesce(F.floor((F.lit(most) - F.col("doc_id")) / F.lit((most or 0) - (least or 0) + 1) * batches), F.lit(batches - 1))
    found = documents.select("doc_id", text_hash, part.cast("int").alias("batch"), F.inline(hashed_lines(text, least_chars)))
    lines = saved(found, "lines", "batch")
    index = LineIndex(spark, least_docs)
    for batch in range(batches):
        index.add(lines.filter(F.col("batch") == batch))
    common = saved(index.common(), "common-lines")

    dropped = _common_lines(lines, common).filter(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    dropped = saved(dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("dropped")), "dropped-lines")
    rows = documents.select(F.struct("*").alias("row"), text_hash, F.size(F.split(text, "\n")).alias("n_lines")).alias("all")
    same = F.col("row.doc_id").eqNullSafe(F.col("hit.doc_id")) & (F.col("all.text_hash") == F.col("hit.text_hash"))
    rows = rows.join(bounded_broadcast(dropped).alias("hit"), same, "left")

    def rest(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(places, lambda at: lines[at]), "\n")

    kept = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(bind(F.split("row.text", "\n"), rest))
    n_dropped = F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")
    counts = F.struct(F.col("n_lines").cast("long").alias("n_lines"), n_dropped)
    return rows.select(F.col("row").withField("text", kept).withField("lines", counts).alias("row")).select("row.*")
