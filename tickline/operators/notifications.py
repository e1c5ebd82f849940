"""Drop alerts thinned out for subscribers: one per symbol, then silence for an hour.

Which alerts are sent depends on all alerts before them. To spread a busy symbol
over tasks, its alerts are cut into days. All a day needs to know of the past is
when the silence after the last sent alert ends, and all it passes on is the same
for its own last one. So each day is first reduced to a short table "silence
ending by then leads to silence ending then", these tables are chained per symbol,
and then the alerts of all days are judged at once.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.text import drop_message
from tickline.operators.alerts import DROP_THRESHOLD, price_drops
from tickline.operators.patterns import valid_ticks

#: Before any alert, nothing is withheld.
_ALWAYS_OPEN = -(1 << 62)


def day_outcomes(times: list[int], wait: int) -> list[dict[str, int]]:
    """Where a day of alerts at ``times`` leads: a silence that ends at or before ``until`` is
    followed, in the end, by one that ends at ``then``. Later silences pass the day unchanged.

    A silence that began before the day ends less than ``wait`` after its first
    alert, so the table goes no further than the next alert after that.
    """
    ends = [0] * len(times)
    for i in range(len(times) - 1, -1, -1):
        following = bisect_left(times, times[i] + wait, lo=i)
        ends[i] = ends[following] if following < len(times) else times[i] + wait
    reached = min(bisect_left(times, times[0] + wait) + 1, len(times))
    last = [i for i in range(reached) if i + 1 == reached or ends[i] != ends[i + 1]]
    return [dict(until=times[i], then=ends[i]) for i in last]


def day_openings(days: list[dict]) -> list[dict[str, int]]:
    """For each day of a symbol, in order, when the silence it starts with ends."""
    opening, found = _ALWAYS_OPEN, []
    for day in days:
        found.append(dict(day=day["day"], opening=opening))
        opening = next((o["then"] for o in day["outcomes"] if o["until"] >= opening), opening)
    return found


def sent_places(times: list[int], alerts: list[int], opening: int, wait: int) -> list[dict[str, int]]:
    """Places of the sent alerts of a day and how many are withheld after each.

    Place -1 stands for the last alert sent before the day.
    """
    found, place, withheld = [], -1, 0
    for i, (time, n) in enumerate(zip(times, alerts)):
        if time >= opening:
            found.append(dict(place=place, withheld=withheld))
            place, withheld, opening = i, n - 1, time + wait
        else:
            withheld += n
    found.append(dict(place=place, withheld=withheld))
    return [f for f in found if f["place"] >= 0 or f["withheld"]]


def alert_notifications(ticks: DataFrame, threshold: float = DROP_THRESHOLD, wait_seconds: int = 3600) -> DataFrame:
    """The drop alerts to send, each with the number of alerts ``withheld`` until the next one.

    A symbol's alert is sent if the last one sent is ``wait_seconds`` or more
    older. Alerts of one symbol with the same time are counted together before any
    day is gathered, so a day is at most 86,400 entries where times are whole seconds.
    """
    wait = wait_seconds * 1_000_000
    alerts = price_drops(valid_ticks(ticks), threshold).dropDuplicates(["symbol", "timestamp", "seq"])
    moments = alerts.groupBy("symbol", "timestamp").agg(
        F.min(F.struct("seq", "price", "change_percent")).alias("first"), F.count(F.lit(1)).alias("alerts")
    )
    moment = F.struct(F.unix_micros("timestamp").alias("time"), "alerts", "first")
    days = moments.groupBy("symbol", F.unix_date(F.to_date("timestamp")).alias("day")).agg(
        F.sort_array(F.collect_list(moment)).alias("moments")
    )

    @F.pandas_udf("array<struct<until: bigint, then: bigint>>")
    def outcomes(times: pd.Series) -> pd.Series:
        return times.map(lambda of_day: day_outcomes(of_day.tolist(), wait))

    @F.pandas_udf("array<struct<day: int, opening: bigint>>")
    def openings(listed: pd.Series) -> pd.Series:
        return listed.map(lambda of_symbol: day_openings(list(of_symbol)))

    @F.pandas_udf("array<struct<place: int, withheld: bigint>>")
    def places(times: pd.Series, counts: pd.Series, opening: pd.Series) -> pd.Series:
        return pd.Series([sent_places(t.tolist(), n.tolist(), o, wait) for t, n, o in zip(times, counts, opening)])

    tables = days.select("symbol", F.struct("day", outcomes("moments.time").alias("outcomes")).alias("of_day"))
    starts = tables.groupBy("symbol").agg(F.sort_array(F.collect_list("of_day")).alias("days"))
    starts = starts.select("symbol", F.inline(openings("days")))
    sent = days.join(starts, ["symbol", "day"]).select(
        "symbol", "moments", "opening", F.inline(places("moments.time", "moments.alerts", "opening"))
    )
    # Alerts withheld early in a day belong to an alert of an earlier day, known by its time.
    here = F.when(F.col("place") >= 0, F.col("moments")[F.greatest("place", F.lit(0))])
    sent = sent.select("symbol", here.alias("sent"), F.col("opening") - wait, "withheld").toDF("symbol", "sent", "before", "withheld")
    found = sent.groupBy("symbol", F.coalesce("sent.time", "before").alias("time")).agg(
        F.max("sent.first").alias("tick"), F.sum("withheld").alias("withheld")
    )
    return found.select(
        "tick.seq", "symbol", F.timestamp_micros("time").alias("timestamp"), "tick.price", "tick.change_percent",
        drop_message(F.col("symbol"), F.col("tick.change_percent")).alias("message"), "withheld",
    )
