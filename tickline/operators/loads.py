"""Bar loads: provider answers to bar rows, per-symbol statuses and run reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.schemas import BAR_VALUES


def normalize_bars(payloads: DataFrame) -> DataFrame:
    """Successful answers flattened to one bar row per record.

    Only answers with no error and a non-empty list count; a repeated record
    stays. The symbol is the one requested, as given. ``inline`` flattens the
    record structs without any Python; a date that is not ``YYYY-MM-DD`` text
    becomes null instead of failing the load.
    """
    ok = payloads.where(F.col("error").isNull() & (F.size("records") > 0))
    flat = ok.select("run_id", "fetch_id", F.col("requested_symbol").alias("symbol"), F.inline("records"))
    return flat.select(
        "run_id",
        "fetch_id",
        "symbol",
        F.try_to_date("date", "yyyy-MM-dd").alias("date"),
        "open", "high", "low", "close",
        F.col("volume").cast("bigint").alias("volume"),
    )


def load_status(payloads: DataFrame) -> DataFrame:
    """One status per requested symbol of each run: ``error`` with its text,
    ``no_data`` with 0 records, or ``success`` with the record count."""
    n = F.coalesce(F.size("records"), F.lit(-1))
    status = (
        F.when(F.col("error").isNotNull(), F.lit("error"))
        .when(F.col("records").isNull() | (n <= 0), F.lit("no_data"))
        .otherwise(F.lit("success"))
    )
    inserted = (
        F.when(F.col("error").isNotNull(), F.lit(None).cast("bigint"))
        .when(F.col("records").isNull() | (n <= 0), F.lit(0).cast("bigint"))
        .otherwise(n.cast("bigint"))
    )
    return payloads.select(
        "run_id",
        "position",
        F.col("requested_symbol").alias("symbol"),
        status.alias("status"),
        inserted.alias("records_inserted"),
        F.when(F.col("error").isNotNull(), F.col("error")).alias("error"),
    )


def load_summary(statuses: DataFrame) -> DataFrame:
    """One report per run: ``completed``, the request count and the statuses
    in request order. A run's list is bounded by its request list."""
    entry = F.struct("position", "status", "symbol", "records_inserted", "error")
    return statuses.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_symbols"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    ).select(
        "run_id",
        F.lit("completed").alias("status"),
        "total_symbols",
        F.transform(
            "entries",
            lambda e: F.struct(
                e["status"].alias("status"),
                e["symbol"].alias("symbol"),
                e["records_inserted"].alias("records_inserted"),
                e["error"].alias("error"),
            ),
        ).alias("results"),
    )


def _record_date(record: Column) -> Column:
    """A record's date; null unless it is a calendar date written ``YYYY-MM-DD``."""
    return F.when(record["date"].rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(record["date"], "yyyy-MM-dd"))


def _incomplete(record: Column) -> Column:
    """Whether a record is null, lacks a field or has no real date."""
    lacks = record.isNull() | _record_date(record).isNull()
    for field in BAR_VALUES:
        lacks = lacks | record[field].isNull()
    return lacks


def asked_answers(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """What the provider answered to every request of every load, in the shape the bar load takes.

    Every load in ``answers`` (``run_id, symbol, records, error``) asks for
    each entry of ``requests`` (``position, symbol``) once. An answer with a
    record that is null, lacks a field or has no real ``YYYY-MM-DD`` date is an
    error as a whole.
    """
    listed = requests.dropDuplicates(["position"]).agg(F.collect_list(F.struct("position", "symbol")).alias("listed"))
    asked = answers.select("run_id").distinct().withColumn("listed", listed.scalar())
    asked = asked.select("run_id", F.inline("listed"))
    given = answers.dropDuplicates(["run_id", "symbol"]).select("run_id", "symbol", "records", "error")

    invalid = F.when(F.exists("records", _incomplete), F.lit("invalid record"))
    return asked.join(given, ["run_id", "symbol"], "left").select(
        "run_id", "position", F.lit(None).cast("bigint").alias("fetch_id"), F.col("symbol").alias("requested_symbol"),
        "records", F.coalesce("error", invalid).alias("error"),
    )


def check_records(payloads: DataFrame) -> DataFrame:
    """Every record of the answers without an error, with the first ``problem`` found in it.

    Problems in order: ``missing_value``, ``nonpositive_price``,
    ``outside_range`` (open or close beyond low or high) and ``repeated_date``
    (an earlier record of the list without the other problems has its date).
    Each list is checked within its row, so nothing is shuffled.
    """
    prices = BAR_VALUES[:4]

    def own_problem(r: Column) -> Column:
        missing, low_price = _incomplete(r), F.lit(False)
        for field in prices:
            missing, low_price = missing | F.isnan(r[field]), low_price | (r[field] <= 0)
        outside = F.least(r["open"], r["close"]) < r["low"]
        outside = outside | (F.greatest(r["open"], r["close"]) > r["high"])
        return F.when(missing, "missing_value").when(low_price, "nonpositive_price").when(outside, "outside_range")

    checked = F.transform("records", lambda r: F.struct(r.alias("r"), _record_date(r).alias("date"), own_problem(r).alias("problem")))
    lists = payloads.where(F.col("error").isNull()).select("fetch_id", "run_id", "requested_symbol", checked.alias("checked"))
    good = F.transform("checked", lambda c: F.when(c["problem"].isNull(), c["date"]))
    rows = lists.withColumn("good", good).select("*", F.posexplode("checked").alias("item", "c"))
    # A good record is repeated if its date is found before its own place.
    repeated = F.array_position("good", F.col("c.date")) <= F.col("item")
    problem = F.coalesce("c.problem", F.when(repeated, "repeated_date"))
    return rows.select(
        "fetch_id", "item", "run_id", F.col("requested_symbol").alias("symbol"), "c.date",
        *[F.col(f"c.r.{field}").alias(field) for field in BAR_VALUES],
        problem.isNull().alias("accepted"), problem.alias("problem"),
    )


def wanted_bars(symbols: DataFrame, directory: DataFrame, start: str, end: str) -> DataFrame:
    """``symbol, date`` of every bar that should exist: each day for crypto, Monday to Friday for all others."""
    crypto = directory.where("asset_class = 'crypto'").select("symbol", F.lit(True).alias("daily")).distinct()
    days = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date")
    dates = symbols.select("symbol").distinct().join(crypto, "symbol", "left").select("symbol", "daily", days)
    return dates.where(F.coalesce("daily", F.weekday("date") < 5)).drop("daily")


def answered_bars(answers: DataFrame) -> DataFrame:
    """The newest bar that whole, valid provider answers give for each ``symbol`` and ``date``."""
    valid = answers.where(F.col("error").isNull() & ~F.exists("records", _incomplete))
    records = valid.select("run_id", "symbol", F.posexplode("records").alias("item", "r"))
    newest = F.max_by(F.struct("run_id", "r"), F.struct("run_id", "item")).alias("b")
    found = records.groupBy("symbol", _record_date(F.col("r")).alias("date")).agg(newest)
    return found.select("symbol", "date", "b.run_id", *[F.col(f"b.r.{field}").alias(field) for field in BAR_VALUES])
