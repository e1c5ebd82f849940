"""Rows written once, when the ticks they rest on can no longer change.

Some results need the ticks after a tick: what a price did in the hour after an
alert, or whether its recovery held. Such a row is final once ticks are so far
ahead that none can still arrive for the time it looks at. Holding a day of ticks
in keyed state for this would put a busy symbol's day into one task, so each
micro-batch lands its ticks in a folder, and when time has moved on, the batch
operator runs over the landed ticks around the span that has closed.

What the job knows is a small table per micro-batch, made from the one before:
how far results are final, and which batches hold ticks that are still needed. A
batch that runs again after a failure starts from the same table and replaces
its own output, so no row is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.schemas import TICKS
from tickline.streaming.runner import per_batch_folder, read_batches, start

_PROGRESS = "closed BIGINT, latest BIGINT, held ARRAY<STRUCT<batch: BIGINT, first: BIGINT, last: BIGINT>>"

#: How long after a tick's time ticks of the same time may still arrive, in seconds.
DELAY = 86_400


def start_closing(
    ticks: DataFrame, operator: Callable[[DataFrame], DataFrame], time: str, within: int, out: str, checkpoint: str,
    delay: int = DELAY, every: int = 0, trigger: dict | None = None,
) -> StreamingQuery:
    """Write each row of ``operator(ticks)`` once it is final.

    A row may rest on ticks from its column ``time`` to ``within`` seconds later,
    and is final once a tick stamped ``within + delay`` seconds after it has
    arrived. With ``every``, rows are written in spans of at least that many
    seconds, so that a short trigger does not read the same ticks again and again.
    """
    spark = ticks.sparkSession
    at = F.unix_micros("timestamp")

    def write(batch: DataFrame, batch_id: int) -> None:
        landed = per_batch_folder(f"{out}/ticks", batch_id)
        batch.write.mode("overwrite").parquet(landed)
        first, last = spark.read.schema(TICKS).parquet(landed).agg(F.min(at), F.max(at)).first()
        closed, latest, held = _progress(spark, out, batch_id - 1)
        if last is not None:
            latest = last if latest is None else max(last, latest)
            held.append((batch_id, first, last))
        final = None if latest is None else latest - (within + delay) * 1_000_000
        due = final is not None and (closed is None or final - closed >= max(1, every * 1_000_000))
        if due:
            needed = [b for b, start, end in held if start <= final + within * 1_000_000 and (closed is None or end > closed)]
            if needed:
                near = spark.read.schema(TICKS).parquet(*[per_batch_folder(f"{out}/ticks", b) for b in needed])
                near = near.where(at <= final + within * 1_000_000)
                near = near if closed is None else near.where(at > closed)
                rows = operator(near).where(F.unix_micros(time) <= final)
                rows.write.mode("overwrite").parquet(per_batch_folder(f"{out}/rows", batch_id))
            closed = final
            held = [h for h in held if h[2] > closed]
        state = spark.createDataFrame([(closed, latest, held)], _PROGRESS)
        state.coalesce(1).write.mode("overwrite").parquet(per_batch_folder(f"{out}/progress", batch_id))

    return start(ticks.writeStream.foreachBatch(write), checkpoint, trigger)


def _progress(spark: SparkSession, out: str, batch_id: int) -> tuple[int | None, int | None, list[tuple]]:
    """What was known after a batch; nothing before the first one."""
    if batch_id < 0:
        return None, None, []
    row = spark.read.schema(_PROGRESS).parquet(per_batch_folder(f"{out}/progress", batch_id)).first()
    return row["closed"], row["latest"], [tuple(h) for h in row["held"]]


def read_closed(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All rows written so far."""
    return read_batches(spark, f"{out}/rows", schema).drop("batch_id")
