"""Declared schemas of every table the library reads or writes.

Nothing is inferred: sources are read with these DDL strings.
"""

QUOTE_FRAMES = "seq BIGINT, received_at TIMESTAMP, frame STRING"
QUOTE_MESSAGES = "seq BIGINT, received_at TIMESTAMP, payload STRING"

TICKS = (
    "seq BIGINT, timestamp TIMESTAMP, symbol STRING, price DOUBLE, "
    "volume BIGINT, change_percent DOUBLE"
)
TICK_COLUMNS = ["seq", "timestamp", "symbol", "price", "volume", "change_percent"]

BACKUP_TICKS = (
    "seq BIGINT, provider STRING, timestamp TIMESTAMP, symbol STRING, price DOUBLE, "
    "volume BIGINT, change_percent DOUBLE"
)

BAR_PAYLOADS = (
    "fetch_id BIGINT, run_id BIGINT, position INT, requested_symbol STRING, "
    "fetched_at TIMESTAMP, symbol STRING, "
    "records ARRAY<STRUCT<date: STRING, open: DOUBLE, high: DOUBLE, low: DOUBLE, "
    "close: DOUBLE, volume: BIGINT>>, "
    "record_count INT, date_range STRUCT<start: STRING, end: STRING, period: STRING>, "
    "error STRING"
)

PROVIDER_ANSWERS = (
    "run_id BIGINT, symbol STRING, called_at TIMESTAMP, "
    "records ARRAY<STRUCT<date: STRING, open: DOUBLE, high: DOUBLE, low: DOUBLE, "
    "close: DOUBLE, volume: BIGINT>>, error STRING"
)

DAILY_BARS = (
    "seq BIGINT, date DATE, symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume BIGINT"
)
BAR_VALUES = ["open", "high", "low", "close", "volume"]

SYMBOL_DIRECTORY = (
    "symbol STRING, asset_class STRING, exchange STRING, currency STRING, "
    "name STRING, listed_on DATE"
)
SYMBOL_LISTS = "list_name STRING, position INT, symbol STRING"
ALERT_RULES = "symbol STRING, drop_pct DOUBLE, rise_pct DOUBLE, updated_at TIMESTAMP"

TABLES = {
    "quote_frames": QUOTE_FRAMES,
    "quote_messages": QUOTE_MESSAGES,
    "price_ticks": TICKS,
    "backup_ticks": BACKUP_TICKS,
    "bar_payloads": BAR_PAYLOADS,
    "provider_answers": PROVIDER_ANSWERS,
    "daily_bars": DAILY_BARS,
    "symbol_directory": SYMBOL_DIRECTORY,
    "symbol_lists": SYMBOL_LISTS,
    "alert_rules": ALERT_RULES,
}

ROLLUP_MEASURES = ["avg_price", "max_price", "min_price", "total_volume", "tick_count"]

ALERT_COLUMNS = ["type", "symbol", "price", "change_percent", "timestamp", "message", "seq"]
