"""Decode many quote frames at once, as columns.

Frames differ in which fields they hold, so all frames of a batch advance
together by one field per step: the keys of their next fields are read, and the
frames that hold the same field have its value read together. Frames that are
damaged, empty or hold anything unusual are handed back, to be decoded one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickline.functions.frames import QUOTE_FIELDS, decode_frame

_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_SIX_BITS = np.full(256, 64, np.uint8)
_SIX_BITS[np.frombuffer(_ALPHABET, np.uint8)] = np.arange(64)

#: Bytes of a value of fixed width, by wire type.
_WIDTHS = {1: 8, 5: 4}


def base64_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, whose lengths are multiples of four: ``data, starts, ends, valid``."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    chars = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    bits = _SIX_BITS[chars]
    padded = chars[offsets[1:] - 1] == ord("=")
    twice = padded & (chars[offsets[1:] - 2] == ord("="))
    bits[offsets[1:][padded] - 1] = 0
    bits[offsets[1:][twice] - 2] = 0
    valid = np.ones(len(texts), bool)
    valid[np.searchsorted(offsets, np.flatnonzero(bits == 64), side="right") - 1] = False
    a, b, c, d = (bits & 63).reshape(-1, 4).T
    data = np.stack([a << 2 | b >> 4, b << 4 | c >> 2, c << 6 | d], axis=1).ravel()
    return data, offsets[:-1] // 4 * 3, offsets[1:] // 4 * 3 - padded - twice, valid


def varints(data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The varints that begin at each of ``at``: value, place behind it, and whether it is whole."""
    values, at = np.zeros(len(at), np.uint64), at.copy()
    whole, going = np.ones(len(at), bool), np.arange(len(at))
    for shift in range(0, 70, 7):
        whole[going[at[going] >= ends[going]]] = False
        going = going[whole[going]]
        byte = data[at[going]]
        if shift == 63:
            whole[going[byte > 1]] = False
        values[going] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
        at[going] += 1
        going = going[byte >= 0x80]
        if not len(going):
            break
    return values, at, whole


def _spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def _strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, present: np.ndarray) -> pa.Array:
    lengths = np.where(present, lengths, 0)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    missing = np.packbits(present, bitorder="little")
    buffers = [pa.py_buffer(missing), pa.py_buffer(offsets), pa.py_buffer(_spans(data, starts, lengths))]
    return pa.StringArray.from_buffers(len(lengths), buffers[1], buffers[2], buffers[0])


def decode_columns(frames: pa.Array) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Which frames were decoded, and their fields as one column per name."""
    lengths = pc.fill_null(pc.binary_length(frames), 0).to_numpy(zero_copy_only=False)
    chosen = np.flatnonzero((lengths > 0) & (lengths % 4 == 0))
    if not len(chosen):
        return np.zeros(len(frames), bool), {}
    data, at, ends, good = base64_bytes(frames.take(pa.array(chosen)))
    n = len(chosen)
    present = {name: np.zeros(n, bool) for name, _, _ in QUOTE_FIELDS.values()}
    values = {name: np.zeros(n, np.uint64) for name in present}
    sizes = {name: np.zeros(n, np.int64) for name, _, kind in QUOTE_FIELDS.values() if kind == "string"}
    going = np.flatnonzero(good)
    while len(going):
        keys, at[going], whole = varints(data, at[going], ends[going])
        good[going[~whole]] = False
        going, keys = going[whole], keys[whole]
        for key in np.unique(keys).tolist():
            rows, wire = going[keys == key], key & 7
            name, expected, kind = QUOTE_FIELDS.get(key >> 3, (None, wire, None))
            if wire != expected or key < 8 or wire not in (0, 1, 2, 5):
                good[rows] = False
                continue
            value = at[rows]
            if wire in (0, 2):
                value, at[rows], whole = varints(data, at[rows], ends[rows])
                whole &= (wire == 0) | (value <= len(data))
                good[rows[~whole]] = False
                rows, value = rows[whole], value[whole]
            size = value.astype(np.int64) if wire == 2 else _WIDTHS.get(wire, 0)
            if name is not None:
                present[name][rows] = True
                values[name][rows] = at[rows] if wire == 2 else value
            if kind == "string":
                sizes[name][rows] = size
            at[rows] += size
            good[rows[at[rows] > ends[rows]]] = False
        going = going[good[going] & (at[going] < ends[going])]
    good &= np.any(list(present.values()), axis=0)
    for name, size in sizes.items():  # text beyond ASCII is left to the careful decoder
        rows = np.flatnonzero(good & present[name])
        high = _spans(data, values[name][rows].astype(np.int64), size[rows]) >= 0x80
        good[np.repeat(rows, size[rows])[high]] = False

    columns = {}
    for name, _, kind in QUOTE_FIELDS.values():
        has, value = present[name][good], values[name][good]
        if kind == "string":
            columns[name] = _strings(data, value.astype(np.int64), sizes[name][good], has)
            continue
        if kind == "float":
            places = np.where(has, value, 0).astype(np.int64)[:, None] + np.arange(4)
            floats = np.ascontiguousarray(data[np.minimum(places, len(data) - 1)]).view("<f4").ravel()
            # The shortest decimal text of the 32-bit number, as a 64-bit one.
            columns[name] = pc.if_else(has, pa.array(floats).cast(pa.string()).cast(pa.float64()), None)
            continue
        if kind == "sint64":
            value = ((value >> np.uint64(1)) ^ (~(value & np.uint64(1)) + np.uint64(1))).view(np.int64)
        else:
            value = value.astype(np.uint32).view(np.int32)
        columns[name] = pa.array(value, mask=~has)
    decoded = np.zeros(len(frames), bool)
    decoded[chosen[good]] = True
    return decoded, columns


_KINDS = {"string": pa.string(), "float": pa.float64(), "sint64": pa.int64(), "int32": pa.int32()}


def _one_by_one(frames: pa.Array) -> tuple[pa.Array, dict[str, pa.Array]]:
    """Why each frame does not decode (null if it does), and the fields of those that do."""
    found = [decode_frame(text) for text in frames.to_pylist()]
    columns = {
        name: pa.array([(fields or {}).get(name) for fields, _ in found], _KINDS[kind]) for name, _, kind in QUOTE_FIELDS.values()
    }
    return pa.array([reason for _, reason in found], pa.string()), columns


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(seq, received_at, frame)`` to :data:`~tickline.functions.frames.DECODED_SCHEMA`; rows may change places."""
    for batch in batches:
        decoded, columns = decode_columns(batch["frame"])
        usual, rest = batch.filter(pa.array(decoded)), batch.filter(pa.array(~decoded))
        parts = [(usual, pa.nulls(usual.num_rows, pa.string()), columns)] if usual.num_rows else []
        if rest.num_rows:
            parts.append((rest, *_one_by_one(rest["frame"])))
        for rows, reasons, fields in parts:
            start = {"seq": rows["seq"], "received_at": rows["received_at"], "decoded": reasons.is_null(), "reason": reasons}
            yield pa.RecordBatch.from_pydict({**start, **fields})
