"""Order-free comparison of result rows, with a relative float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", float(f"{v:.9g}"))
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and len(b) == 2 and a[0] == "f" and b[0] == "f":
            return abs(a[1] - b[1]) <= 1e-8 * max(1.0, abs(a[1]))
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _cell(value, json_text: bool):
    if json_text and isinstance(value, str):
        try:
            parsed = json.loads(value)
        except ValueError:
            return norm(value)
        if isinstance(parsed, dict):
            return ("json", tuple(sorted((k, norm(v)) for k, v in parsed.items())))
    return norm(value)


def diff_rows(left: list, right: list, json_columns: tuple[int, ...] = ()) -> tuple[list, list]:
    """Rows only in ``left`` and only in ``right``, as multisets. Cells at
    ``json_columns`` holding JSON objects compare as parsed objects."""
    lc = Counter(tuple(_cell(x, i in json_columns) for i, x in enumerate(r)) for r in left)
    rc = Counter(tuple(_cell(x, i in json_columns) for i, x in enumerate(r)) for r in right)
    only_l, only_r = list((lc - rc).elements()), list((rc - lc).elements())
    unmatched = []
    for row in only_l:
        for i, other in enumerate(only_r):
            if _close(row, other):
                only_r.pop(i)
                break
        else:
            unmatched.append(row)
    return unmatched, only_r
