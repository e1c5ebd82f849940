"""Decoding of base64 protobuf quote frames.

The quote message is small and flat, so a protobuf wire-format reader of a
few dozen lines decodes it. This is the careful decoder, which says what is wrong
with a frame; :mod:`tickline.functions.frame_columns` decodes ordinary ones in bulk.

Field numbers, wire types and names of the quote message:
1 id string, 2 price float32, 3 time sint64 (epoch ms), 5 exchange string,
6 quote_type int32, 7 market_hours int32, 8 change_percent float32,
12 change float32, 27 price_hint sint64.
"""

from __future__ import annotations

import base64
import binascii
import struct

import numpy as np

# field number -> (name, wire type, kind)
QUOTE_FIELDS = {
    1: ("id", 2, "string"),
    2: ("price", 5, "float"),
    3: ("time_ms", 0, "sint64"),
    5: ("exchange", 2, "string"),
    6: ("quote_type", 0, "int32"),
    7: ("market_hours", 0, "int32"),
    8: ("change_percent", 5, "float"),
    12: ("change", 5, "float"),
    27: ("price_hint", 0, "sint64"),
}

DECODED_SCHEMA = (
    "seq BIGINT, received_at TIMESTAMP, decoded BOOLEAN, reason STRING, id STRING, "
    "price DOUBLE, time_ms BIGINT, exchange STRING, quote_type INT, market_hours INT, "
    "change_percent DOUBLE, change DOUBLE, price_hint BIGINT"
)


class MalformedFrame(ValueError):
    """The bytes are not a well-formed quote message."""


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    for shift in range(0, 70, 7):
        if pos >= len(buf):
            raise MalformedFrame("truncated varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            if result >= 1 << 64:
                raise MalformedFrame("varint overflow")
            return result, pos
    raise MalformedFrame("varint too long")


#: Deepest nesting of groups in a well-formed message.
MAX_DEPTH = 100


def _skip(buf: bytes, pos: int, wire: int, field: int, depth: int = 0) -> int:
    if depth > MAX_DEPTH:
        raise MalformedFrame("groups nested too deeply")
    if wire == 0:
        return _varint(buf, pos)[1]
    if wire == 1:
        end = pos + 8
    elif wire == 5:
        end = pos + 4
    elif wire == 2:
        n, pos = _varint(buf, pos)
        end = pos + n
    elif wire == 3:
        while True:
            key, pos = _varint(buf, pos)
            inner_field, inner_wire = key >> 3, key & 7
            if inner_wire == 4:
                if inner_field != field:
                    raise MalformedFrame("unmatched group end")
                return pos
            if inner_field == 0:
                raise MalformedFrame("field number 0")
            pos = _skip(buf, pos, inner_wire, inner_field, depth + 1)
    else:
        raise MalformedFrame(f"bad wire type {wire}")
    if end > len(buf):
        raise MalformedFrame("truncated field")
    return end


def _float32(raw: bytes) -> float:
    """A 32-bit float as the double of its shortest decimal text."""
    return float(str(np.float32(struct.unpack("<f", raw)[0])))


def decode_quote(buf: bytes) -> dict:
    """Decode one quote message; raises :class:`MalformedFrame` if not well-formed.

    Unknown fields are skipped; a repeated known field keeps its last value.
    """
    out: dict = {}
    pos = 0
    while pos < len(buf):
        key, pos = _varint(buf, pos)
        field, wire = key >> 3, key & 7
        if field == 0:
            raise MalformedFrame("field number 0")
        spec = QUOTE_FIELDS.get(field)
        if spec is None:
            pos = _skip(buf, pos, wire, field)
            continue
        name, expected_wire, kind = spec
        if wire != expected_wire:
            raise MalformedFrame(f"field {field} has wire type {wire}")
        if kind == "string":
            n, pos = _varint(buf, pos)
            if pos + n > len(buf):
                raise MalformedFrame("truncated string")
            try:
                out[name] = buf[pos : pos + n].decode("utf-8")
            except UnicodeDecodeError as exc:
                raise MalformedFrame("string is not UTF-8") from exc
            pos += n
        elif kind == "float":
            if pos + 4 > len(buf):
                raise MalformedFrame("truncated float")
            out[name] = _float32(buf[pos : pos + 4])
            pos += 4
        else:
            n, pos = _varint(buf, pos)
            if kind == "sint64":
                out[name] = (n >> 1) ^ -(n & 1)
            else:
                n &= 0xFFFFFFFF
                out[name] = n - (1 << 32) if n & 0x80000000 else n
    return out


def decode_frame(text: str | None) -> tuple[dict | None, str | None]:
    """Base64 text to ``(fields, None)``, or ``(None, reason)`` when it fails.

    Reasons: ``not_base64``, ``malformed`` and ``empty`` (no known field,
    empty text included).
    """
    if text is None:
        return None, "not_base64"
    try:
        raw = base64.b64decode(text, validate=True)
    except (binascii.Error, ValueError):
        return None, "not_base64"
    try:
        fields = decode_quote(raw)
    except MalformedFrame:
        return None, "malformed"
    if not fields:
        return None, "empty"
    return fields, None
