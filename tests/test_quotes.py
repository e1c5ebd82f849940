"""Decoding frames and validating messages, including malformed input."""

from __future__ import annotations

import base64
import datetime as dt
import struct

import pytest

from tickline.functions.frames import decode_frame, decode_quote

SAMPLE_FRAME = "CgRBQVBMFYUrikMYwJ/jw+FmKgNOTVMwCDgERe0PYL9lACkcwNgBBA=="


def _varint(n: int) -> bytes:
    out = bytearray()
    n &= (1 << 64) - 1
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _key(field: int, wire: int) -> bytes:
    return _varint(field << 3 | wire)


def _string(field: int, text: str) -> bytes:
    raw = text.encode()
    return _key(field, 2) + _varint(len(raw)) + raw


def _float(field: int, x: float) -> bytes:
    return _key(field, 5) + struct.pack("<f", x)


def _zigzag(field: int, n: int) -> bytes:
    return _key(field, 0) + _varint((n << 1) ^ (n >> 63))


def _b64(raw: bytes) -> str:
    return base64.b64encode(raw).decode()


def test_sample_frame_decodes_to_known_fields():
    fields, reason = decode_frame(SAMPLE_FRAME)
    assert reason is None
    assert fields == {
        "id": "AAPL",
        "price": 276.34,
        "time_ms": 1765436844000,
        "exchange": "NMS",
        "quote_type": 8,
        "market_hours": 4,
        "change_percent": -0.875243,
        "change": -2.4400024,
        "price_hint": 2,
    }


def test_float_reads_through_shortest_text():
    assert decode_quote(_float(2, 179.99))["price"] == 179.99


def test_unknown_fields_skipped_and_last_value_wins():
    raw = (
        _string(1, "OLD") + _key(99, 0) + _varint(7) + _key(40, 2) + _varint(2) + b"xy"
        + _key(41, 1) + b"\0" * 8 + _string(1, "NEW") + _zigzag(3, -5)
    )
    assert decode_quote(raw) == {"id": "NEW", "time_ms": -5}


@pytest.mark.parametrize(
    "text, reason",
    [
        ("", "empty"),
        (None, "not_base64"),
        ("not base64!", "not_base64"),
        (SAMPLE_FRAME[:-6] + "*", "not_base64"),
        (_b64(base64.b64decode(SAMPLE_FRAME)[:7]), "malformed"),  # cut short
        (_b64(_key(1, 0) + _varint(3)), "malformed"),  # id with the wrong wire type
        (_b64(_key(0, 0) + _varint(3)), "malformed"),  # field number 0
        (_b64(_key(60, 0) + _varint(3)), "empty"),  # only unknown fields
        (_b64(_key(1, 2) + _varint(2) + b"\xff\xfe"), "malformed"),  # id not UTF-8
    ],
)
def test_frames_that_do_not_decode(text, reason):
    fields, why = decode_frame(text)
    assert fields is None and why == reason


# Made-up quote messages for the test, covering each acceptance rule.
MESSAGES = [
    (1, '{"id": "AAPL", "price": 1.5, "time": "1704067200999"}', None),
    (2, '{"exchange": "NMS"}', None),
    (3, '{"id": "aapl", "price": "2.5"}', None),
    (4, '{"id": "AAPL", "price": "abc", "change_percent": -9}', "bad_price"),
    (5, '{"id": "AAPL", "volume": null}', "bad_volume"),
    (6, None, "undecodable"),
    (7, '{"id": "AAPL", "price": 1', "undecodable"),
    (8, "[1, 2]", "undecodable"),
    (9, "{}", "empty"),
    (10, '{"id": "AAPL", "volume": 1.9}', "bad_volume"),
    (11, '{"id": "AAPL", "volume": -5}', "bad_volume"),
    (12, '{"id": "AAPL", "volume": "18446744073709551616"}', "bad_volume"),
    (13, '{"id": "AAPL", "price": "NaN", "volume": "42"}', None),
    (14, '{"id": 5}', "bad_id"),
    (15, '{"id": "AAPL", "time": "n/a"}', "bad_time"),
    (16, '{"id": null, "price": "abc"}', "bad_id"),
    (17, '{"id": " ＡＡＰＬ ", "change_percent": "-5.125", "other": [1]}', None),
    (18, '{"id": "AAPL", "change_percent": "n/a"}', "bad_change_percent"),
]


@pytest.fixture()
def messages(spark):
    received = dt.datetime(2026, 2, 2, 15, 0, 0)
    return spark.createDataFrame(
        [(seq, received, payload) for seq, payload, _ in MESSAGES],
        "seq BIGINT, received_at TIMESTAMP, payload STRING",
    )


def _protobuf_quote_class():
    """The quote message built with the protobuf runtime, as an independent decoder."""
    descriptor_pb2 = pytest.importorskip("google.protobuf.descriptor_pb2")
    from google.protobuf import descriptor_pool, message_factory

    f = descriptor_pb2.FieldDescriptorProto
    fields = [
        (1, "id", f.TYPE_STRING), (2, "price", f.TYPE_FLOAT), (3, "time", f.TYPE_SINT64),
        (5, "exchange", f.TYPE_STRING), (6, "quote_type", f.TYPE_INT32), (7, "market_hours", f.TYPE_INT32),
        (8, "change_percent", f.TYPE_FLOAT), (12, "change", f.TYPE_FLOAT), (27, "price_hint", f.TYPE_SINT64),
    ]
    proto = descriptor_pb2.FileDescriptorProto(name="quote_check.proto", package="check", syntax="proto3")
    msg = proto.message_type.add(name="Quote")
    for number, name, kind in fields:
        msg.field.add(name=name, number=number, type=kind, label=f.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("check.Quote"))
