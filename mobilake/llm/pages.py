"""Main text of web pages by a maximum-scoring run of words and tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.llm.batches import slices

# elements that stay inside a line of text
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# elements that never hold text of an article
SIDE = frozenset("nav aside footer form button select textarea script style template noscript iframe svg title dialog menu".split())
# those that hold no readable text at all, however long
UNREAD = frozenset("button select textarea script style template noscript iframe svg title".split())
SIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav\w*|breadcrumbs?|footer|cookies?|consent|notice|newsletter"
    r"|subscribe|popup|modal|share|social|related|comments?|replies|disqus)(?:$|[\s_-])", re.I)
# what a name says about something else in the same element does not make it a side element itself
_LAYOUT_NAME = re.compile(r"(?:^|(?<=[\s_-]))(?:with|has|no)[_-]?[\w-]+", re.I)
# a tag that the end of the page cuts off
_CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*$")
MARKED = frozenset(["article", "main"])
_BLOCKS = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_CELLS = frozenset(["td", "th"])
_PARTS = frozenset(["tbody", "thead", "tfoot"])
# open element -> start tags that end it, and the elements beyond which they do not reach
IMPLIED_ENDS = {
    "p": (_BLOCKS | {"li", "dt", "dd", "tr", "td", "th"}, frozenset(["table", "button", "object"])),
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    **dict.fromkeys(["dt", "dd"], (frozenset(["dt", "dd"]), frozenset(["dl"]))),
    **dict.fromkeys(_CELLS, (_CELLS | _PARTS | {"tr"}, frozenset(["table"]))),
    "tr": (_PARTS | {"tr"}, frozenset(["table"])),
    **dict.fromkeys(_PARTS, (_PARTS, frozenset(["table"]))),
    "option": (frozenset(["option", "optgroup"]), frozenset(["select", "datalist"])),
}
#: start tag -> elements that it can end
ENDS = {tag: frozenset(k for k, (tags, _) in IMPLIED_ENDS.items() if tag in tags) for every, _ in IMPLIED_ENDS.values() for tag in every}
WALLS = {wall: frozenset(k for k, (_, walls) in IMPLIED_ENDS.items() if wall in walls) for _, every in IMPLIED_ENDS.values() for wall in every}


class _Tokens(HTMLParser):
    """A page as a list of ``(tag, words, block, in article)``; words follow their tag.

    ``sides`` holds the bounds of wrappers that look like side elements but may hold the article, such as forms.  Elements
    that never do, such as menus, footers and comments, and those without readable text are ``hidden``; their tokens
    count nothing.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tokens, self.texts, self.sides, self._open, self._block = [], [], [], [], 0
        self._marked, self._last_mark, self._names, hidden = 0, -1, Counter(), []
        self._hidden = hidden
        self.feed(_CUT_TAG.sub("", html))
        self.close()
        self._close(0)
        self.hidden = covered(hidden, len(self.tokens))
        self.tokens = [("", 0, *t[2:]) if gone else t for t, gone in zip(self.tokens, self.hidden)]

    def handle_starttag(self, tag, attrs):
        if tag in ENDS:
            self._end_implied(tag)
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        side = tag in SIDE or bool(named and tag not in ("html", "body", *MARKED) and SIDE_NAME.search(named))
        side = side or tag == "header" and not self._marked
        if tag not in INLINE:
            self._block += 1
        if tag in MARKED:
            self._last_mark = len(self.tokens)
        if tag not in VOID:
            wrapper = tag == "form" or tag not in SIDE and tag != "header" and not SIDE_NAME.search(_LAYOUT_NAME.sub("", named))
            self._open.append((tag, side, wrapper, len(self.tokens)))
            self._names[tag] += 1
            self._marked += tag in MARKED
        self._add(f"<{tag}" + (".side" if side and tag not in SIDE else ""), " " if tag == "br" else "")

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._block += 1
        if self._names[tag]:
            # an end tag also closes what was left open inside it
            self._close(next(i for i in reversed(range(len(self._open))) if self._open[i][0] == tag))
        self._add(f"</{tag}", "")

    def handle_data(self, data):
        self._add("", data)

    def _end_implied(self, tag):
        """Close elements whose end tag may be left out before ``tag``."""
        last, open_ = None, {name for name in ENDS[tag] if self._names[name]}
        for i in reversed(range(len(self._open) if open_ else 0)):
            name = self._open[i][0]
            if name in open_:
                last = i
            open_ -= WALLS.get(name, frozenset())
            if not open_ or name == "table":
                break
        if last is not None:
            self._close(last)

    def _close(self, depth):
        while len(self._open) > depth:
            name, side, wrapper, start = self._open.pop()
            self._names[name] -= 1
            self._marked -= name in MARKED
            if name in UNREAD or side and self._last_mark < start:
                (self.sides if wrapper and name not in UNREAD else self._hidden).append((start, len(self.tokens)))

    def _add(self, tag, text):
        self.tokens.append((tag, len(text.split()), self._block, self._marked > 0))
        self.texts.append(text)


def covered(bounds: Iterable[tuple[int, int]], n: int) -> list[int]:
    """For each of ``n`` places, how many of the bounds hold it."""
    change = [0] * (n + 1)
    for a, b in bounds:
        change[a] += 1
        change[b] -= 1
    return list(accumulate(change[:n]))


def best_region(tokens: list[tuple], weights: dict[str, float]) -> tuple[int, int]:
    """Bounds of the longest run of tokens with the largest sum, where each word counts 1 and each tag its weight."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, (tag, words, *_) in enumerate(tokens):
        if total <= 0:
            total, start = 0.0, i
        total += weights.get(tag, -1.0) if tag else words
        if total >= best:
            best, region = total, (start, i + 1)
    return region


def learn_weights(pages: list[str], rounds: int = 12) -> dict[str, float]:
    """Tag weights under which the best region of pages that mark their article is that article.

    A structured perceptron: tags that the region wrongly covers lose weight, tags
    that it wrongly leaves out gain, and none rises to zero.
    """
    parsed = [_Tokens(p).tokens for p in pages]
    parsed = [t for t in parsed if any(x[3] and x[1] for x in t)]
    weights: dict[str, float] = {}
    for _ in range(rounds):
        wrong = 0
        for tokens in parsed:
            start, stop = best_region(tokens, weights)
            change = Counter()
            for i, (tag, words, _, marked) in enumerate(tokens):
                if marked != (start <= i < stop):
                    wrong += words > 0
                    if tag:
                        change[tag] += 1 if marked else -1
            for tag, n in change.items():
                weights[tag] = min(-0.01, weights.get(tag, -1.0) + n)
        if not wrong:
            break
    return weights


def main_text(html: str, weights: dict[str, float]) -> str:
    """Text blocks of the best region, without side elements inside it; blocks are parted by an empty line.

    A wrapper named like a side element stays if it holds most of the region's words.
    """
    page = _Tokens(html)
    start, stop = best_region(page.tokens, weights)
    words = list(accumulate((t[1] if start <= i < stop else 0 for i, t in enumerate(page.tokens)), initial=0))
    aside = covered(((a, b) for a, b in page.sides if 2 * (words[b] - words[a]) <= words[-1]), len(page.tokens))
    blocks: dict[int, list[str]] = {}
    for i in range(start, stop):
        if page.texts[i] and not aside[i] and not page.hidden[i]:
            blocks.setdefault(page.tokens[i][2], []).append(page.texts[i])
    return "\n\n".join(x for b in blocks.values() if (x := " ".join("".join(b).split())))


def extract_main_text(df: DataFrame, max_labelled: int = 500, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns and ``text``, the main text of each whole page; empty for null or empty pages.

    Tag weights are learned from at most ``max_labelled`` pages, chosen by hash, that mark their content with an
    ``article`` or ``main`` element; they then serve pages without such marks too.
    """
    marked = df.where(F.col(html_col).rlike("(?i)<(article|main)[ >]")).select(html_col, F.xxhash64(html_col).alias("hash"))
    # hashes first, so that only the chosen pages travel, each once
    chosen = [r["hash"] for r in marked.select("hash").distinct().orderBy("hash").limit(max_labelled).collect()]
    sample = marked.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min(html_col).alias("html")).orderBy("hash").collect()
    weights = learn_weights([r["html"] for r in sample])

    def run(batches):
        for part in slices(batches, html_col):
            texts = [main_text(h or "", weights) for h in part.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(texts, pa.string())], names=[*keep, "text"])

    source = df.select(*keep, html_col)
    schema = source.drop(html_col).schema.add("text", "string")
    return source.mapInArrow(run, schema)
