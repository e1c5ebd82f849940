"""Fetching daily bars from a remote provider, spread over executors.

The provider is any Python callable ``provider(symbol, period=..., start=...,
end=...)`` returning a dict ``{"symbol", "records", "record_count",
"date_range"}`` (records as dicts with ``date, open, high, low, close,
volume``), or ``None`` when it has nothing. Requests are spread over tasks
with ``mapInArrow``, each task calling the provider for its own symbols, and
every answer becomes one row in the landed-answer schema, so the bar load
(:mod:`tickline.plans.loads`) treats fetched and landed answers alike.

An exception raised by the provider is kept as the row's ``error`` text; it
never stops the other symbols.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tickline.schemas import BAR_PAYLOADS

Provider = Callable[..., dict | None]

_RECORD_KEYS = ["date", "open", "high", "low", "close", "volume"]


def _answer_row(provider: Provider, symbol: str, period: str, start, end) -> dict:
    try:
        answer = provider(symbol, period=period, start=start, end=end)
    except Exception as exc:  # the provider's failure becomes this symbol's status
        return {"symbol": None, "records": None, "record_count": None, "date_range": None, "error": str(exc)}
    if answer is None:
        return {"symbol": None, "records": None, "record_count": None, "date_range": None, "error": None}
    records = [
        {k: (None if r.get(k) is None else (str(r[k]) if k == "date" else r[k])) for k in _RECORD_KEYS}
        for r in answer.get("records") or []
    ]
    rng = answer.get("date_range") or {}
    return {
        "symbol": answer.get("symbol"),
        "records": records,
        "record_count": answer.get("record_count", len(records)),
        "date_range": {k: rng.get(k) for k in ("start", "end", "period")},
        "error": None,
    }


def fetch_payloads(
    requests: DataFrame,
    provider: Provider,
    run_id: int,
    period: str = "1d",
    start: str | None = None,
    end: str | None = None,
    fetched_at: dt.datetime | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Call ``provider`` for every request ``(position, symbol)`` of one run.

    Returns rows in the landed-answer schema: ``fetch_id`` is
    ``run_id * 1_000_000 + position``, ``requested_symbol`` the request as
    given. ``tasks`` sets how many parallel callers share the requests.
    """
    when = fetched_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    reqs = requests.select("position", "symbol")
    if tasks:
        reqs = reqs.repartition(tasks, "position")
    arrow_schema = _arrow_schema()

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Built straight as Arrow arrays: a NaN in an answer stays NaN.
        for batch in batches:
            rows = []
            for position, symbol in zip(batch.column("position").to_pylist(), batch.column("symbol").to_pylist()):
                row = _answer_row(provider, symbol, period, start, end)
                row.update(
                    fetch_id=int(run_id) * 1_000_000 + int(position),
                    run_id=int(run_id),
                    position=int(position),
                    requested_symbol=symbol,
                    fetched_at=when,
                )
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return reqs.mapInArrow(call, BAR_PAYLOADS)


def _arrow_schema() -> pa.Schema:
    record = pa.struct(
        [("date", pa.string()), ("open", pa.float64()), ("high", pa.float64()), ("low", pa.float64()),
         ("close", pa.float64()), ("volume", pa.int64())]
    )
    return pa.schema(
        [
            ("fetch_id", pa.int64()), ("run_id", pa.int64()), ("position", pa.int32()),
            ("requested_symbol", pa.string()), ("fetched_at", pa.timestamp("us")),
            ("symbol", pa.string()), ("records", pa.list_(record)), ("record_count", pa.int32()),
            ("date_range", pa.struct([("start", pa.string()), ("end", pa.string()), ("period", pa.string())])),
            ("error", pa.string()),
        ]
    )
