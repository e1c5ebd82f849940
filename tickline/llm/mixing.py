"""Mix sources to target weights along a training schedule.

Every source gets a number of words to contribute (its target). How densely it
is drawn changes over the course of training: its schedule is a weight at the
start and at the end, linear in between. The integral of the schedule is the
share of the target that is due by any moment, so inverting it turns a place in
the source's own queue of words into a training position between 0 and 1.
Sorting all documents by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.common import n_words_of, saved

#: Weights by the order of the sources, repeated when there are more sources.
WEIGHTS = (3.0, 1.0, 2.0)

#: Start and end weight of the schedules, given out in turn like the weights:
#: drawn evenly, mostly late, mostly early.
SCHEDULES = ((1.0, 1.0), (0.5, 1.5), (1.5, 0.5))

#: Each source's queue is dealt into this many stretches, so that no task orders a whole source.
STRETCHES = 1024


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Words wanted of each source: ``source, source_size, target, turn``.

    ``sizes`` has a row per source with ``source`` and ``source_size``. The
    whole mix has ``budget`` times all words, shared by weight; no source gives
    more than ``most`` times its size, and what it cannot give is shared among
    the others by weight. Sources rank by code point, a null source last.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    sizes = sizes.withColumn("turn", F.row_number().over(ranked) - 1)
    sizes = sizes.withColumn("weight", F.array(*map(F.lit, weights))[F.col("turn") % len(weights)])
    # Sources fill up in the order of limit per weight. The level is the words
    # per unit of weight left for a source once all that fill up earlier have.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    sizes = sizes.withColumn("limit", most * F.col("source_size"))
    left = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    sizes = sizes.withColumn("level", left / F.sum("weight").over(onward))
    full = F.col("level") * F.col("weight") >= F.col("limit")
    # Past the first source that does not fill up the running level only falls.
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    target = F.when(full, F.col("limit")).otherwise(level * F.col("weight"))
    return sizes.select("source", "source_size", target.cast("double").alias("target"), "turn")


def _due(share: Column, start: Column, end: Column) -> Column:
    """Moment in [0, 1] by which ``share`` of a linear schedule's integral is due."""
    slope = end - start
    total = (start + end) / 2
    curved = (F.sqrt(start * start + 2 * slope * share * total) - start) / slope
    return F.when(slope == 0, share).otherwise(F.least(F.greatest(curved, F.lit(0.0)) + 0.0, F.lit(1.0)))


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    schedules: tuple[tuple[float, float], ...] = SCHEDULES,
    budget: float = 1.5,
    most: int = 2,
) -> DataFrame:
    """What the mix takes of each row: ``doc_id, size, source_size, target, taken, positions``.

    ``size`` counts the words of ``text`` (null: none). A source's documents
    queue in a fixed pseudo-random order and the queue is read from the start,
    again if the target is longer, until the target is reached; the document at
    the end is taken in part. ``taken`` is the words taken, repeats counted, and
    ``positions`` the training position of each time it is taken (empty if never). Rows
    that repeat a ``doc_id`` queue separately; a null source is a source of its
    own; an empty table gives an empty result; other columns are ignored.
    """
    sized = saved(
        documents.select("doc_id", "source", n_words_of(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("draw")),
        "sizes",
    )
    sized = sized.withColumn("stretch", F.pmod("draw", F.lit(STRETCHES)))
    # Lengths of the stretches, and how many words of the source lie before each.
    stretches = sized.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    in_source = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("ahead", F.coalesce(F.sum("words").over(in_source), F.lit(0)))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, most)
    n = len(schedules)
    targets = targets.withColumns({
        "start": F.array(*[F.lit(s) for s, _ in schedules])[F.col("turn") % n],
        "end": F.array(*[F.lit(e) for _, e in schedules])[F.col("turn") % n],
    })
    same = stretches["source"].eqNullSafe(targets["source"])
    stretches = stretches.join(targets, same).drop(targets["source"]).drop("words", "turn")

    queue = Window.partitionBy("source", "stretch").orderBy("draw", "doc_id", "size")
    within = F.sum("size").over(queue.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    queued = sized.withColumn("within", within).alias("d")
    key = F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.stretch") == F.col("s.stretch"))
    queued = queued.join(stretches.alias("s"), key).withColumn("offset", F.col("ahead") + F.col("within"))

    wanted = F.round("target").cast("long")
    begins = [F.col("offset") + k * F.col("source_size") for k in range(most)]
    takes = [F.greatest(F.lit(0), F.least(F.col("size"), wanted - b)) for b in begins]
    taken = sum(takes[1:], takes[0])
    times = F.array(*[
        F.when(t > 0, _due(b / F.col("target"), F.col("start"), F.col("end"))) for b, t in zip(begins, takes)
    ])
    return queued.select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), F.array_compact(times).alias("positions")
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """The mix sorted by the moment a document is first needed, those never taken last."""
    first = F.try_element_at("positions", F.lit(1))
    return mixed.withColumn("position", first).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def training_documents(documents: DataFrame, **mix) -> DataFrame:
    """``documents`` as the mix uses them: in training order, repeated or left out, all columns kept.

    A document that the mix takes in part is used whole if at least half of it
    is taken. Rows that repeat a ``doc_id`` all follow the first of them.
    """
    first = F.min(F.struct("positions", "taken", "size")).alias("first")
    mixed = mix_sources(documents, **mix).filter("taken > 0").groupBy("doc_id").agg(first).select("doc_id", "first.*")
    whole = F.slice("positions", 1, F.round(F.col("taken") / F.col("size")).cast("int"))
    uses = saved(mixed.select(F.col("doc_id").alias("id"), F.explode(whole).alias("position")), "positions")
    rows = documents.select(F.struct("*").alias("row"))
    return rows.join(uses, F.col("row.doc_id").eqNullSafe(F.col("id"))).orderBy("position").select("row.*")
