"""Hand every alert to each registered consumer independently.

Each consumer is its own streaming query with its own checkpoint over the
same alert stream, so consumers progress, fail and restart independently:
a failing consumer stops only its own query, and the others keep every
alert. Registering starts a consumer; unregistering stops it. The same class
fans out any stream, such as the event feed of price updates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickline.streaming.runner import start

Consumer = Callable[[DataFrame, int], None]


class AlertFanout:
    """Fan one alert stream out to many ``foreachBatch`` consumers."""

    def __init__(self, alerts: DataFrame, checkpoint_root: str, trigger: dict | None = None):
        self._alerts = alerts
        self._root = checkpoint_root.rstrip("/")
        self._trigger = trigger
        self._queries: dict[str, StreamingQuery] = {}

    def register(self, name: str, consumer: Consumer) -> StreamingQuery:
        """Start delivering alerts to ``consumer`` (a ``foreachBatch`` function)."""
        if name in self._queries:
            raise ValueError(f"consumer {name!r} is already registered")
        writer = self._alerts.writeStream.queryName(f"alerts_{name}").foreachBatch(consumer)
        q = start(writer, f"{self._root}/{name}", self._trigger)
        self._queries[name] = q
        return q

    def unregister(self, name: str) -> None:
        q = self._queries.pop(name, None)
        if q is not None:
            q.stop()

    def await_all(self) -> dict[str, str | None]:
        """Wait for every consumer to finish; returns each one's error text
        (``None`` for success). One consumer's failure is reported, never
        raised, so it cannot stop the others."""
        errors: dict[str, str | None] = {}
        for name, q in self._queries.items():
            try:
                q.awaitTermination()
            except Exception as exc:  # the consumer's own failure
                errors[name] = str(exc).splitlines()[0]
                continue
            err = q.exception()
            errors[name] = None if err is None else str(err).splitlines()[0]
        return errors

    @property
    def consumers(self) -> list[str]:
        return list(self._queries)
