"""Main text of web pages by tag-path ratios.

Text blocks are grouped by their tag path, the block elements from the root
down with their classes and ids. Content paths hold much text and punctuation per block; menus and notices
do not. Both ratios are summed per path, smoothed over neighbouring blocks and
fused into one score, and paths that reach a share of the best one are content,
together with what else lies in the best path's article, less boxes of its own name
("div promo7") all of whose paths score far below the best. On a page without an
article element, this is the highest element in which content paths hold most of
the text, less menus and copyright lines.

Elements that a tag or name marks as menus, notices and the like are left out,
unless they hold the article or most of the page's text. Where a name only
contains such a word ("entry-header"), the scores decide.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Share of the best path's score that content outside its article must reach.
SHARE = 0.5
#: Share that some path of a named box inside the article must reach, and how much a neighbouring block counts there.
BOX_SHARE, NEAR = 0.2, 0.1

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s>/]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))"
    r"|<[!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)

#: Elements within a line of text; they do not end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
#: Elements that set a part of the page apart. Paragraphs, headings and quotes never do.
_BOXES = frozenset("div ul ol dl table".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that do not hold the main text, unless the page's markup is broken or a form spans it.
_ASIDE = frozenset("nav footer aside form button menu dialog head".split())

#: Words in class, id or role that mark such elements.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright disclaimer disqus footer header masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related reply respond share sharing sidebar social sponsor sponsored"
    " subscribe toolbar widget".split()
)
#: Names of what readers wrote or may read next, which can be longer than the article.
_REPLIES = frozenset("comment comments disqus related reply respond".split())
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_WORDS = re.compile(r"[a-z0-9]+")
_COPYRIGHT = re.compile(r"©|\bcopyright\b.*\d{4}|\ball rights reserved\b", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")

#: A new element of the first kind ends an open element of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Block(NamedTuple):
    """A block's tag path and text, how much of it is links, and whether a name around it only contains a word for asides."""

    path: tuple[str, ...]
    text: str
    linked: int
    doubtful: bool


class _Aside:
    """An element marked as a menu, notice or the like."""

    def __init__(self, sure: bool, may_span: bool, may_hold: bool):
        self.sure, self.may_span, self.may_hold = sure, may_span, may_hold
        self.size, self.has_article, self.kept = 0, False, False


def _names(attributes: str) -> list[str]:
    """An element's classes, ids and roles."""
    return " ".join(_NAMED.findall(attributes)).lower().replace('"', " ").replace("'", " ").split() if "=" in attributes else []


def _aside(tag: str, names: list[str], in_article: bool) -> _Aside | None:
    if tag in _ASIDE or tag == "header" and not in_article:
        return _Aside(True, tag in ("form", "header"), _REPLIES.isdisjoint(names))
    if tag in ("html", "body", "article", "main"):
        return None
    # The header of an article holds its title.
    words = [found for name in names if (found := set(_WORDS.findall(name)) - ({"header"} if in_article else set()))]
    if any(found <= _ASIDE_WORDS for found in words):
        return _Aside(True, True, _REPLIES.isdisjoint(names))
    return None if all(found.isdisjoint(_ASIDE_WORDS) for found in words) else _Aside(False, True, True)


def _keep_main(found: list[tuple[tuple[str, ...], str, int, tuple[_Aside, ...]]]) -> None:
    """Mark the asides that hold the article or most of the page's text, links not counted, as kept."""
    total = free = free_article = 0
    asides, in_articles = {}, {}
    for path, text, linked, around in found:
        if path not in in_articles:
            in_articles[path] = any(name.split()[0] in ("article", "main") for name in path)
        size, in_article = len(text) - linked, in_articles[path]
        total += size
        asides |= {id(aside): (aside, around[:i]) for i, aside in enumerate(around)}
        if around:
            around[-1].size += size
            around[-1].has_article |= in_article
        else:
            free += size
            free_article += size * in_article
    # Inner ones first: what they keep counts for the elements around them.
    for aside, around in sorted(asides.values(), key=lambda x: -len(x[1])):
        holds_article = aside.has_article and aside.size > free
        holds_most = aside.may_span and 2 * aside.size > total and aside.size > 4 * free_article
        aside.kept = aside.may_hold and (holds_article or holds_most)
        if aside.kept and around:
            around[-1].size += aside.size
            around[-1].has_article |= aside.has_article


def text_blocks(html: str) -> list[Block]:
    """The page's blocks in order, those of menus, notices and the like left out."""
    stack: list[tuple[str, str, _Aside | None]] = []  # open block elements: tag, name in the path, whether marked as an aside
    found, parts = [], []
    linked, in_link = 0, False

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            around = tuple(aside for _, _, aside in stack if aside)
            found.append((tuple(name for _, name, _ in stack), text, min(linked, len(text)), around))
        parts.clear()
        linked = 0

    for m in _PART.finditer(html):
        if m["text"]:
            parts.append(unescape(m["text"]))
            linked += len(parts[-1]) * in_link
            continue
        tag = (m["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in _EMPTY and tag != "hr":
            continue
        if tag == "a":
            in_link = not m["end"]
        if tag in _INLINE:
            # An inline element that is left out as a whole is a block of its own.
            aside = None if m["end"] else _aside(tag, _names(m["attributes"]), True)
            if not (aside and aside.sure):
                if not (m["end"] and stack and stack[-1][0] == tag):
                    continue
        end_block()
        if tag == "hr":
            continue
        if m["end"]:
            in_link = False
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        while stack and (stack[-1][0] == "p" or stack[-1][0] in _ENDS.get(tag, ())):
            stack.pop()
        in_article = any(open_tag in ("article", "main") for open_tag, *_ in stack)
        names = _names(m["attributes"])
        stack.append((tag, " ".join([tag, *_WORDS.findall(" ".join(names))]), _aside(tag, names, in_article)))
    end_block()
    _keep_main(found)
    left = [(block, [aside.sure for aside in around if not aside.kept]) for *block, around in found]
    return [Block(*block, bool(sure)) for block, sure in left if not any(sure)]


def _scores(blocks: list[Block], near_weight: float = 1.0) -> dict[tuple[str, ...], float]:
    """Fused text and punctuation ratio of every tag path, each block smoothed with its neighbours at ``near_weight``."""
    sums = defaultdict(lambda: [0, 0, 0])
    for path, text, *_ in blocks:
        of_path = sums[path]
        of_path[0] += 1
        of_path[1] += len(text)
        of_path[2] += len(_PUNCTUATION.findall(text))
    ratios = [(sums[path][1] / sums[path][0], sums[path][2] / sums[path][0]) for path, *_ in blocks]
    scores = defaultdict(float)
    for i, (path, *_) in enumerate(blocks):
        near = [(1.0 if j == i else near_weight, *ratios[j]) for j in range(max(0, i - 1), min(i + 2, len(blocks)))]
        total = sum(weight for weight, *_ in near)
        length, marks = (sum(x[0] * x[k] for x in near) / total for k in (1, 2))
        scores[path] += length * (1 + marks) / sums[path][0]
    return scores


def _box(path: tuple[str, ...], depth: int) -> tuple[str, ...] | None:
    """The outermost box with a name of its own below ``depth``."""
    ends = (i + 1 for i in range(depth, len(path)) if " " in path[i] and path[i].split()[0] in _BOXES)
    return next((path[:end] for end in ends), None)


def _poor_boxes(blocks: list[Block], article: tuple[str, ...]) -> set[tuple[str, ...]]:
    """Boxes in the article, such as adverts and menus, in which no path comes near the article's best."""
    inside = [block for block in blocks if block.path[: len(article)] == article]
    scores = _scores(inside, NEAR)
    boxes = defaultdict(float)
    for path, score in scores.items():
        box = _box(path, len(article))
        if box:
            boxes[box] = max(boxes[box], score)
    return {box for box, score in boxes.items() if score < BOX_SHARE * max(scores.values())}


def _is_title(block: Block) -> bool:
    return bool(block.path) and block.path[-1].split()[0] == "h1"


def _is_menu(block: Block) -> bool:
    """Whether a block is mostly links, a list's entry without punctuation or a copyright line."""
    in_list = any(name.split()[0] == "li" for name in block.path) and not _PUNCTUATION.search(block.text)
    return 2 * block.linked > len(block.text) or in_list or _COPYRIGHT.search(block.text) is not None


def _depth_of_content(blocks: list[Block], best: tuple[str, ...], content: set[tuple[str, ...]]) -> int:
    """Length of the shortest part of the best path below which content paths hold most of the text."""
    for depth in range(1, len(best)):
        sizes = [(len(b.text), b.path in content) for b in blocks if b.path[:depth] == best[:depth]]
        if 2 * sum(size for size, is_content in sizes if is_content) > sum(size for size, _ in sizes):
            return depth
    return max(1, len(best) - 1)


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if there are none."""
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    scores = _scores(blocks)
    best = max(scores, key=lambda path: (scores[path], path))
    content = {path for path, score in scores.items() if score >= SHARE * scores[best]}
    article = next((i + 1 for i, name in enumerate(best) if name.split()[0] in ("article", "main")), None)
    inner = article or max(1, len(best) - 1)
    outer = article or _depth_of_content(blocks, best, content)
    poor = _poor_boxes(blocks, best[:article]) if article else set()

    def belongs(block: Block) -> bool:
        if poor and not _is_title(block) and _box(block.path, article) in poor and block.path[:article] == best[:article]:
            return False
        if block.path in content:
            return True
        if block.path[:outer] != best[:outer] or block.doubtful and not _is_title(block):
            return False
        return block.path[:inner] == best[:inner] or not _is_menu(block)

    return "\n".join(block.text for block in blocks if belongs(block))


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    ``text`` is the main text of ``html``: character references decoded, white
    space inside a block turned into single spaces, blocks joined by line
    breaks. It is empty for a null or empty page. Repeated rows get equal
    results; an empty table gives an empty result; other columns are ignored.
    """
    texts = pages.select("page_id", "url", _main_text(F.coalesce("html", F.lit(""))).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
