"""Personal data: fixed rules first, then identifiers found through their context.

Identifiers that the rules find are seeds. The words around a seed are lexical
patterns ("call me at ..."). Patterns and the values that occur in them form a
graph whose confidences are worked out in turn for a few rounds: a pattern is
trusted by the share that identifiers of one kind have in its values of known
kind, other tokens with digits or @ included, and a value by the best pattern it
occurs in. Values of a fitting form that end up trusted are identifiers the rules
missed.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import saved

KINDS = ("email", "ip", "card", "phone")

#: Rounds of scoring, lowest trusted confidence, and doubt added to every pattern's count of known values.
ROUNDS, CONFIDENT, DOUBT = 3, 0.8, 1

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*", re.ASCII)
_WORD = re.compile(r"[^\W\d_]+")

#: Forms that a value found by context alone must have.
_FORMS = (
    ("email", re.compile(r"[^\s@]+@[^\s@]+")),
    ("ip", re.compile(r"[0-9A-Fa-f]*(?:[:.][0-9A-Fa-f]*){3,7}")),
    ("card", re.compile(r"(?:[0-9]-?){13,19}")),
    ("phone", re.compile(r"\+?(?:[().-]*[0-9]){7,12}")),
)

#: Digits between spaces, and cards in their usual groups.
_PIECE = re.compile(r"[+(]?[0-9]++(?:[().-]{1,2}[0-9]++)*+\)?+(?!\w|@|[.,:/-][0-9])")
_AREA = re.compile(r"[0-9]+\)")
_CARD_GROUPS = re.compile(r"(?:[0-9]{4}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?!\w|[.,:/-][0-9])")

#: Kind of tokens whose form fits no identifier.
_OTHER = -1

_SPAN = "kind: int, start: int, stop: int"
_FOUND = f"struct<base: array<struct<{_SPAN}>>, values: array<struct<{_SPAN}, seed: boolean, value: string, left: string, right: string>>>"


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost e-mail addresses, found from their @ signs so that long words cost no more than short ones."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append((start, end))
        else:
            end = max(end, at + 1)
        at = text.find("@", max(end, at + 1))
    return spans


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, stop)`` of everything the fixed rules find, by kind and start, in code points."""
    spans = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            spans.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            spans.append((3, m.start(), m.end()))
    return spans


def _context(text: str, start: int, stop: int) -> tuple[str | None, str | None]:
    """The two words before a span and the two after it, in lower case."""
    before = _WORD.findall(text[max(0, start - 40) : start].lower())[-2:]
    after = _WORD.findall(text[stop : stop + 40].lower())[:2]
    return " ".join(before) if len(before) == 2 else None, " ".join(after) if len(after) == 2 else None


def _number(text: str, start: int) -> tuple[int, int] | None:
    """``(kind, stop)`` of a card or phone number that starts here and is written in groups between single spaces.

    A phone number is complete with ten digits, twelve if 00 stands before the
    country's, or with a group of seven, so that it does not run into numbers after it.
    """
    card = _CARD_GROUPS.match(text, start)
    if card:
        return 2, card.end()
    full = 12 if text.startswith("00", start) else 10
    digits, at, found = 0, start, None
    while piece := _PIECE.match(text, at):
        size = sum(map(str.isdigit, piece.group()))
        digits += size
        if digits > 15:
            break
        if digits >= 7 and size > 1:
            # A bracket around the whole number is not part of it.
            found = 3, piece.end() - (text.count(")", start, piece.end()) > text.count("(", start, piece.end()))
        if digits >= full or size >= 7 or piece.group()[-1] == ")" and found and found[1] < piece.end():
            break
        if not text.startswith(" ", piece.end()):
            break
        at = piece.end() + 1
    return found


def _compared(value: str) -> str:
    """What values are compared by: long ones by a digest, so that a huge token is not carried along."""
    return value if len(value) <= 64 else sha256(value.encode("utf-8", "surrogatepass")).hexdigest()


def _values(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """Seeds, values of a fitting form and other tokens with digits or @, each with its context."""
    found = [(k, a, b, True, _compared(text[a:b]), *_context(text, a, b)) for k, a, b in spans]
    taken = sorted((a, b) for _, a, b in spans)
    at = done = 0
    for m in _TOKEN.finditer(text):
        if m.start() < done:
            continue
        value = m.group().strip(".,;:!?\"'()[]<>")
        kind = next((k for k, (_, form) in enumerate(_FORMS) if form.fullmatch(value)), _OTHER)
        start = text.index(value, m.start())
        stop = start + len(value)
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        free = taken[at][0] if at < len(taken) else len(text)
        if kind in (_OTHER, 3):
            opening = start - (text[m.start() : start].endswith("(") and _AREA.match(text, start) is not None)
            number = _number(text, opening)
            if number and stop <= number[1] <= free:
                start, (kind, stop) = opening, number
        if stop <= free:
            found.append((kind, start, stop, False, _compared(text[start:stop]), *_context(text, start, stop)))
            done = stop
    return found


def _scan(texts: pd.Series) -> pd.DataFrame:
    base = [base_spans(t) for t in texts]
    names = ("kind", "start", "stop", "seed", "value", "left", "right")
    return pd.DataFrame({
        "base": [[dict(zip(names, s)) for s in spans] for spans in base],
        "values": [[dict(zip(names, v)) for v in _values(t, spans)] for t, spans in zip(texts, base)],
    })


def trusted_values(values: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``kind, value`` of the values that context shows to be identifiers.

    ``values`` has ``kind, value, seed, left, right``. Only scores per pattern
    and per value move between rounds. Values still to be judged have no weight
    in a pattern's score, however many they are.
    """
    patterns = F.explode(F.array(
        F.struct(F.lit("before").alias("side"), F.col("left").alias("words")),
        F.struct(F.lit("after").alias("side"), F.col("right").alias("words")),
    )).alias("pattern")
    edges = values.select("kind", "value", "seed", patterns).filter("pattern.words is not null")
    edges = saved(edges.groupBy("pattern", "kind", "value").agg(F.max("seed").alias("seed")), "pattern-edges")
    open_edges = edges.filter(~F.col("seed") & (F.col("kind") != _OTHER))
    settled = edges.filter(F.col("seed") | (F.col("kind") == _OTHER)).select("pattern", "kind", "value")
    known = settled
    found = None
    for _ in range(rounds):
        hits = known.groupBy("pattern", "kind").agg(F.count("*").alias("hits"))
        sizes = hits.groupBy("pattern").agg(F.sum("hits").alias("n"))
        scored = hits.join(sizes, "pattern").filter(F.col("hits") >= CONFIDENT * (F.col("n") + DOUBT))
        found = saved(open_edges.join(scored, ["pattern", "kind"]).select("kind", "value").distinct(), "trusted-values")
        known = settled.union(
            open_edges.join(found, ["kind", "value"]).select("pattern", "kind", "value")
        )
    return found


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    text = F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"]))
    return F.array_join(text, ",")


def personal_data(documents: DataFrame) -> DataFrame:
    """One row per input row with the places of personal data in ``text``.

    Columns: ``doc_id``; ``n_email, n_ip, n_card, n_phone``, what the fixed
    rules find; ``base_sha256``, a digest of those spans; ``spans``, all spans
    with those found by context, as ``kind:start:stop`` in code points, by kind
    and start; ``n_added``. A null text is empty. Repeated rows get equal
    results; an empty table gives an empty result; other columns are ignored.
    """
    scan = F.pandas_udf(_scan, _FOUND)
    rows = documents.select("doc_id", scan(F.coalesce("text", F.lit(""))).alias("found"))
    rows = saved(rows.select("doc_id", "found.*", F.monotonically_increasing_id().alias("row")), "personal-data")
    values = rows.select("row", F.inline("values"))
    trusted = trusted_values(values)
    span = F.struct("kind", "start", "stop")
    added = values.filter("not seed").join(trusted, ["kind", "value"]).groupBy("row").agg(F.collect_list(span).alias("added"))
    rows = rows.join(added, "row", "left").withColumn("added", F.coalesce("added", F.array().cast(f"array<struct<{_SPAN}>>")))
    counts = [_count(F.col("base"), kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return rows.select(
        "doc_id",
        *counts,
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )
