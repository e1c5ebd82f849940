"""Licences of files, from their notices and from the licence files above them.

Notices (lines, and stretches of text across lines, that speak of licences or
rights, anywhere in a file) and licence files as a whole are compared with short
templates, and licence files also with the full texts of licences, by the cosine
of their sparse TF-IDF vectors. Terms are weighed by how many of the known wordings
and texts have them, so every file is judged by itself and only its path and
licence are shuffled. A full text outranks a notice, and a notice that names a
licence outranks a mere reservation of rights, which stands in many licence texts
too. A file without a notice of its own takes the licence of the nearest directory,
upwards from its own, that holds a licence file.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from functools import cache, lru_cache
from math import log, sqrt
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickline.llm.common import saved

#: Licences by SPDX identifier, with customary notices and opening lines of each.
TEMPLATES = {
    "MIT": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification", "BSD 3-Clause License"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International"),
    "Proprietary": ("All rights reserved.",),
}

#: What notices contain, and names of licence files.
NOTICE = r"(?i)licen[sc]|copyright|copyleft|SPDX|(?<!some )(?<!no )rights reserved|public domain"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"

#: Lowest cosine of a match with a template, and with a full text: related licences share up to 0.7 of their wording.
SIMILAR, SAME_TEXT = 0.6, 0.75


@cache
def licence_texts() -> dict[str, tuple[str, ...]]:
    """Full texts of licences by SPDX identifier."""
    texts = {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "licences").glob("*.txt"))}
    # The Affero licence is the GNU one under its own name, but for one section.
    affero = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return {licence: (text,) for licence, text in {**texts, "AGPL-3.0": affero}.items()}


_NOTICE = re.compile(NOTICE)
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def passages(text: str) -> list[str]:
    """Around every notice word of a text, the stretch that shares most words with each template, as long as the template.

    So a notice is compared without the words around it, however long its line
    is, and also if it runs over several lines.
    """
    forms = [[m.lower() for m in _WORD.findall(form)] for forms in TEMPLATES.values() for form in forms]
    longest = max(map(len, forms))
    spans = [m.span() for m in _WORD.finditer(text)]
    starts, found, seen = [start for start, _ in spans], {}, set()
    for mark in _NOTICE.finditer(text):
        at = max(0, bisect_right(starts, mark.start()) - 1)
        first = max(0, at - longest + 1)
        words = tuple(text[a:b].lower() for a, b in spans[first : at + longest])
        if (at - first, words) in seen:
            continue
        seen.add((at - first, words))
        for form in forms:
            begins = range(max(0, at - first - len(form) + 1), at - first + 1)
            begin = max(begins, key=lambda i: len(set(form).intersection(words[i : i + len(form)])))
            found[" ".join(words[begin : begin + len(form)])] = None
    return list(found)


class Templates:
    """Known wordings as TF-IDF vectors of length one, listed by term.

    A term's weight falls with the number of known texts that have it, and grows
    with the logarithm of its count, so that common words do not make all long
    texts alike. Terms that no known text has weigh most.
    """

    def __init__(self, texts: dict[str, tuple[str, ...]], known: list[str]):
        counts = Counter(term for text in known for term in set(_terms(text)))
        self.unknown = log(1 + len(known)) + 1
        self.weights = {term: log((1 + len(known)) / (1 + n)) + 1 for term, n in counts.items()}
        self.licences: list[str] = []
        self.entries: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for licence, wordings in texts.items():
            for wording in wordings:
                vector, length = self.vector(wording)
                for term, weight in vector.items():
                    self.entries[term].append((len(self.licences), weight / length))
                self.licences.append(licence)

    def vector(self, text: str) -> tuple[dict[str, float], float]:
        vector = {t: (1 + log(n)) * self.weights.get(t, self.unknown) for t, n in Counter(_terms(text)).items()}
        return vector, sqrt(sum(w * w for w in vector.values()))

    def matches(self, text: str, similar: float) -> list[tuple[float, str]]:
        """Cosine and licence of every wording that is ``similar`` enough."""
        vector, length = self.vector(text)
        dots: dict[int, float] = defaultdict(float)
        for term, weight in vector.items():
            for place, other in self.entries.get(term, ()):
                dots[place] += weight * other
        return [(dot / length, self.licences[place]) for place, dot in dots.items() if dot >= similar * length]


def _terms(text: str) -> list[str]:
    return _WORD.findall(text.lower())


@cache
def _known() -> tuple[Templates, Templates]:
    """The short templates and the full texts, weighed together."""
    full = licence_texts()
    known = [text for texts in (*TEMPLATES.values(), *full.values()) for text in texts]
    return Templates(TEMPLATES, known), Templates(full, known)


@lru_cache(maxsize=100_000)
def notice_match(notice: str) -> tuple[int, float, str] | None:
    """Rank, cosine and licence of the best template: rank 0 for a mere reservation of rights, else 1."""
    found = _known()[0].matches(notice, SIMILAR)
    return max(((int(licence != "Proprietary"), cosine, licence) for cosine, licence in found), default=None)


def own_licence(text: str, whole: bool) -> tuple[int, float, str] | None:
    """The best match of all notices of a file, or, with rank 2, of a ``whole`` licence file with a full text."""
    found = [notice_match(line) for line in text.split("\n") if _NOTICE.search(line)]
    found += map(notice_match, passages(text))
    if whole and text:
        found += [notice_match.__wrapped__(text), *((2, *match) for match in _known()[1].matches(text, SAME_TEXT))]
    return max(filter(None, found), default=None)


_MATCH = StructType().add("rank", "integer").add("similarity", "double").add("licence", "string")


@F.pandas_udf(_MATCH)
def _own_licence(texts: pd.Series, whole: pd.Series) -> pd.DataFrame:
    found = [own_licence(text, entire) or (None, None, None) for text, entire in zip(texts, whole)]
    return pd.DataFrame(found, columns=_MATCH.names, dtype=object)


def scan_licences(files: DataFrame) -> DataFrame:
    """One row per row of ``files``: ``path, licence, similarity, found_in``.

    ``files`` has ``path`` (parts split by ``/``) and ``text``. ``found_in`` is
    ``notice``, ``licence file``, ``directory`` (inherited) or null when no
    licence is known. A licence file is judged by the full text it holds, if any.
    Of several notices in a file the most similar one counts, ``All rights
    reserved`` only if there is no other; of several licence files in a directory
    likewise. A null text has no notice;
    a null path inherits nothing; repeated rows get equal results; an empty
    table gives an empty result; other columns are ignored.
    """
    text, whole = F.coalesce("text", F.lit("")), F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    asked = F.when(whole | text.rlike(NOTICE), text).otherwise("")
    rows = files.select("path", whole.alias("whole"), _own_licence(asked, whole).alias("own"))
    rows = rows.withColumn("own", F.when(F.col("own.licence").isNotNull(), F.col("own")))
    rows = saved(rows.withColumn("directory", F.regexp_replace("path", r"/?[^/]*$", "")), "own-licences")

    held = rows.filter("whole and own is not null").groupBy("directory").agg(F.max("own").alias("held"))
    parts = F.split("directory", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/")))
    directories = rows.select("directory").filter("directory is not null").distinct()
    nearest = directories.select("directory", above.alias("holder")).join(held.withColumnRenamed("directory", "holder"), "holder")
    nearest = nearest.groupBy("directory").agg(F.max_by("held", F.length("holder")).alias("inherited"))
    found = rows.join(nearest, "directory", "left").withColumn("best", F.coalesce("own", "inherited"))
    origin = F.when(F.col("own").isNotNull(), F.when(F.col("whole"), "licence file").otherwise("notice"))
    origin = F.coalesce(origin, F.when(F.col("inherited").isNotNull(), "directory"))
    return found.select("path", "best.licence", "best.similarity", origin.alias("found_in"))
