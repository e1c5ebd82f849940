"""Properties that hold for any input."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickline.functions.frame_columns import decode_batches
from tickline.functions.frames import QUOTE_FIELDS, decode_frame
from tickline.operators import rollups
from tests.compare import diff_rows

TICKS = "seq BIGINT, timestamp TIMESTAMP, symbol STRING, price DOUBLE, volume BIGINT, change_percent DOUBLE"
SPARK_SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@given(st.binary(max_size=64))
@settings(max_examples=500, deadline=None)
def test_decoder_never_raises_on_bytes(raw):
    fields, reason = decode_frame(base64.b64encode(raw).decode())
    assert (fields is None) == (reason is not None)


@given(st.text(max_size=40))
@settings(max_examples=300, deadline=None)
def test_decoder_never_raises_on_text(text):
    fields, reason = decode_frame(text)
    assert (fields is None) == (reason is not None)


json_values = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=8),
    st.sampled_from(["NaN", "2.5", " 7 ", "1e3", "+4", "-0", "abc", ""]),
)
messages = st.lists(
    st.one_of(
        st.dictionaries(st.sampled_from(["id", "price", "volume", "change_percent", "time", "x"]), json_values, max_size=5).map(json.dumps),
        st.text(max_size=12),
        st.none(),
    ),
    min_size=1,
    max_size=25,
)


tick_rows = st.lists(
    st.tuples(
        st.integers(0, 3),  # symbol
        st.integers(0, 3 * 3600),  # seconds after the start
        st.sampled_from([1.0, 2.5, 10.0, 0.0, 99.99]),
        st.integers(0, 1000),
        st.integers(0, 3),  # batch the tick arrives in
    ),
    min_size=1,
    max_size=40,
)


@given(tick_rows)
@SPARK_SETTINGS
def test_rollup_partials_merge_to_the_same_result_for_any_batch_split(spark, rows):
    start = dt.datetime(2026, 2, 2, 14, 30)
    data = [
        (i, start + dt.timedelta(seconds=s), f"S{sym}", p, v, 0.0, b)
        for i, (sym, s, p, v, b) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, TICKS + ", batch INT")
    keys = [F.col("symbol"), F.window("timestamp", "5 minutes").start.alias("interval_timestamp")]
    parts = rollups.partials(df, keys + [F.col("batch")])
    merged = rollups.merge_partials(parts, ["symbol", "interval_timestamp"])
    only_a, only_b = diff_rows(merged.collect(), rollups.rollup_5min(df.drop("batch")).collect())
    assert not only_a and not only_b
    assert sum(r["tick_count"] for r in merged.collect()) == len(rows)


def _varint(n: int) -> bytes:
    out = b""
    while n >= 0x80:
        out, n = out + bytes([n & 0x7F | 0x80]), n >> 7
    return out + bytes([n])


FIELDS = st.one_of(
    st.tuples(st.sampled_from([3, 6, 7, 27, 30, 200]), st.integers(0, 2**64 - 1)).map(lambda f: _varint(f[0] << 3) + _varint(f[1])),
    st.tuples(st.sampled_from([2, 8, 12, 13]), st.binary(min_size=4, max_size=4)).map(lambda f: _varint(f[0] << 3 | 5) + f[1]),
    st.tuples(st.sampled_from([1, 5, 9]), st.text(max_size=9)).map(lambda f: _varint(f[0] << 3 | 2) + _varint(len(f[1].encode())) + f[1].encode()),
    st.binary(max_size=4),
)


@given(st.lists(st.one_of(st.lists(FIELDS, max_size=7).map(lambda f: base64.b64encode(b"".join(f)).decode()), st.text("AQ=g\n é", max_size=8), st.none()), max_size=12))
@settings(max_examples=300, deadline=None)
def test_frames_decode_in_bulk_as_one_by_one(frames):
    rows = pa.record_batch({"seq": range(len(frames)), "received_at": pa.nulls(len(frames)), "frame": pa.array(frames, pa.string())})
    found = {r["seq"]: r for batch in decode_batches(iter([rows])) for r in batch.to_pylist()}
    assert sorted(found) == list(range(len(frames)))
    for seq, text in enumerate(frames):
        fields, reason = decode_frame(text)
        assert found[seq]["reason"] == reason and found[seq]["decoded"] == (reason is None)
        for name, _, _ in QUOTE_FIELDS.values():
            expected, value = (fields or {}).get(name), found[seq][name]
            assert value == expected or (value != value and expected != expected), (name, value, expected)
