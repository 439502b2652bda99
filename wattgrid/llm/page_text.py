"""Main text of web pages by boosted trees over the features of page elements.

Each element of a page is scored from its tag, attribute tokens, depth,
siblings and the density of text and links below it.  Decoding is
hierarchical: an element that is dropped takes everything below it along, and
the choice with the greatest total likelihood wins, so an element is never
kept inside a dropped one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.boosted_trees import BoostedTrees, fit_trees
from wattgrid.llm.sample_pages import sample_pages

TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)|<[!?/]")
# What stands between a tag's name and its end; a quoted > is no end.
TAG_REST = re.compile(r"(?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+>")
ATTRIBUTE = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")
SPACE = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is no text of the page.
UNSEEN = frozenset("script style noscript template head title svg math iframe object canvas textarea select".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var br wbr".split())
# A start tag of the first kind ends an open element of the second.
CLOSES = {tag: ("p",) for tag in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
          "header hr main nav ol p pre section table ul".split()}
CLOSES |= {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
           "td": ("td", "th"), "th": ("td", "th")}
SCOPE = frozenset("article aside blockquote body div footer form header main nav ol section table td th ul".split())

# Elements nested deeper than this become siblings, so that unclosed tags cannot pile up.
MAX_DEPTH = 256

TAGS = "nav header footer aside form article main section div p ul ol li table figure blockquote pre h1 h2 h3".split()
TOKENS = [
    ("nav", "menu", "navbar", "breadcrumb", "breadcrumbs", "tabs", "toolbar", "pagination", "pager"),
    ("header", "masthead", "banner", "topbar", "logo", "branding"),
    ("footer", "bottom", "copyright", "colophon", "legal"),
    ("sidebar", "aside", "widget", "related", "recommended", "promo", "rail", "complementary"),
    ("ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "adsense"),
    ("cookie", "cookies", "consent", "notice", "popup", "modal", "alert", "gdpr", "overlay"),
    ("comment", "comments", "disqus", "replies", "reply", "respond", "discussion"),
    ("share", "social", "newsletter", "subscribe", "signup", "login", "search", "form"),
    ("article", "content", "main", "post", "entry", "story", "body", "text", "articlebody", "page"),
]
TOKEN_GROUP = {token: group for group, tokens in enumerate(TOKENS) for token in tokens}
TAG_INDEX = {tag: at for at, tag in enumerate(TAGS)}


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    groups: tuple[int, ...] = ()
    children: list[int] = field(default_factory=list)
    text: int = 0        # characters directly within it and its inline content
    all_text: int = 0    # with all elements below
    links: int = 0       # characters inside links, likewise
    all_links: int = 0
    below: int = 0       # elements below


@dataclass
class Page:
    elements: list[Element]
    blocks: list[tuple[int, str]]   # text of each block with the element it lies in


def _groups(attributes: str) -> tuple[int, ...]:
    found = set()
    for value in ATTRIBUTE.findall(attributes):
        for part in NAME_PART.findall(value):
            group = TOKEN_GROUP.get(part.lower())
            if group is not None:
                found.add(group)
    return tuple(found)


def parse(source: str) -> Page:
    """Elements and text blocks of a page, however broken its markup is."""
    elements = [Element("body", -1, 0)]
    blocks: list[tuple[int, str]] = []
    stack, here, pieces = [0], 0, []
    link_depth = 0
    quotes = True                   # until a quote is found to have no end
    endless: set[str] = set()       # unseen elements that nothing closes any more

    def tag_end(start: int) -> int:
        """Place after the tag whose name ends at ``start``, or 0 without one."""
        nonlocal quotes
        rest = TAG_REST.match(source, start) if quotes else None
        if rest:
            return rest.end()
        quotes = False
        return source.find(">", start) + 1

    def flush() -> None:
        nonlocal pieces
        if pieces:
            text = SPACE.sub(" ", html.unescape("".join(pieces))).strip()
            if text:
                blocks.append((stack[-1], text))
                elements[stack[-1]].text += len(text)
            pieces = []

    while here < len(source):
        match = TAG.search(source, here)
        start = match.start() if match else len(source)
        if match and source.startswith("<!--", start):
            end = source.find("-->", start + 4) + 3
            end = end if end > 2 else len(source)
        elif match:
            end = tag_end(match.end())
            start = start if end else len(source)   # no tag ends any more: the rest is text
        if start > here:
            pieces.append(source[here:start])
            if link_depth:
                elements[stack[-1]].links += start - here
        if start == len(source):
            break
        here = end
        name = (match.group(2) or "").lower()
        if not name:
            continue
        closing = bool(match.group(1))
        attributes = source[match.end():end - 1]
        if name in UNSEEN and not closing:
            if not attributes.endswith("/"):
                found = None if name in endless else re.compile(rf"</{name}\s*>", re.I).search(source, here)
                if found:
                    here = found.end()
                else:
                    endless.add(name)
                    # An unclosed one hides the rest, except that a page may lack </head>.
                    here = here if name in ("head", "title") else len(source)
            continue
        if name in INLINE:
            if name == "a":
                link_depth = 0 if closing else 1
            elif name in ("br", "img"):
                pieces.append(" ")
            continue
        flush()
        if name in VOID or name in ("html", "body"):
            continue
        if closing:
            for at in range(len(stack) - 1, 0, -1):
                if elements[stack[at]].tag == name:
                    del stack[at:]
                    link_depth = 0
                    break
            continue
        closes = CLOSES.get(name, ())
        for at in range(len(stack) - 1 if closes else 0, 0, -1):
            tag = elements[stack[at]].tag
            if tag in closes:
                del stack[at:]
                break
            if tag in SCOPE:
                break
        elements.append(Element(name, stack[-1], len(stack), _groups(attributes)))
        elements[stack[-1]].children.append(len(elements) - 1)
        if len(stack) < MAX_DEPTH:
            stack.append(len(elements) - 1)
    flush()
    for element in reversed(elements):
        element.all_text += element.text
        element.all_links += min(element.links, element.text)
        if element.parent >= 0:
            up = elements[element.parent]
            up.all_text += element.all_text
            up.all_links += element.all_links
            up.below += element.below + 1
    return Page(elements, blocks)


N_FEATURES = 2 * len(TAGS) + 2 * len(TOKENS) + 12


def features(page: Page) -> np.ndarray:
    """One row of features for each element."""
    x = np.zeros((len(page.elements), N_FEATURES), dtype=np.float32)
    total = max(page.elements[0].all_text, 1)
    seen = 0
    n_tags, n_groups = 2 * len(TAGS), len(TOKENS)
    for at, e in enumerate(page.elements):
        row = x[at]
        if e.tag in TAG_INDEX:
            row[TAG_INDEX[e.tag]] = 1
        for group in e.groups:
            row[n_tags + group] = 1
        up = page.elements[max(e.parent, 0)]
        if up.tag in TAG_INDEX:
            row[len(TAGS) + TAG_INDEX[up.tag]] = 1
        for group in up.groups:
            row[n_tags + n_groups + group] = 1
        same = sum(page.elements[s].tag == e.tag for s in up.children[:50]) if e.parent >= 0 else 1
        row[n_tags + 2 * n_groups:] = (
            e.depth, min(len(up.children), 50), same, min(len(e.children), 50), min(e.below, 500),
            np.log1p(e.all_text), e.all_text / total, e.all_text / (e.below + 1), e.all_links / max(e.all_text, 1),
            up.all_links / max(up.all_text, 1), up.all_text / total, seen / total)
        seen += e.text
    return x


# Log odds that it costs to drop an element out of a kept one.
BOUNDARY = 2.0


def choose(page: Page, log_odds: np.ndarray) -> list[bool]:
    """Most likely set of kept elements in which none lies inside a dropped one."""
    n = len(page.elements)
    keep = np.zeros(n)      # best value below and with a kept element
    drop = np.zeros(n)      # value of dropping all of it
    for at in range(n - 1, -1, -1):
        e = page.elements[at]
        keep[at] += log_odds[at] / 2
        drop[at] -= log_odds[at] / 2
        if e.parent >= 0:
            keep[e.parent] += max(keep[at], drop[at] - BOUNDARY)
            drop[e.parent] += drop[at]
    kept = [True] * n       # the page itself is always kept
    for at in range(1, n):
        kept[at] = kept[page.elements[at].parent] and bool(keep[at] >= drop[at] - BOUNDARY)
    return kept


def fit_page_model(n_pages: int = 600, seed: int = 5) -> BoostedTrees:
    """Boosted trees fitted on made-up pages of many layouts, whose main text is known."""
    rows, labels = [], []
    for source, main in sample_pages(n_pages, seed):
        page = parse(source)
        inside = [False] * len(page.elements)
        held = [0] * len(page.elements)
        for element, text in page.blocks:
            is_main = text in main
            while element >= 0:
                held[element] += len(text) if is_main else -len(text)
                inside[element] |= is_main
                element = page.elements[element].parent
        x = features(page)
        for at, e in enumerate(page.elements):
            if at and e.all_text:
                rows.append(x[at])
                labels.append(inside[at])
    return fit_trees(np.array(rows), np.array(labels, dtype=float), n_trees=80)


def main_text(source: str | None, model: BoostedTrees) -> str:
    page = parse(source or "")
    if not page.blocks:
        return ""
    kept = choose(page, model.log_odds(features(page)))
    return "\n".join(text for element, text in page.blocks if kept[element])


def _texts(pages: list[Page], model: BoostedTrees) -> list[str]:
    log_odds = model.log_odds(np.concatenate([features(p) for p in pages]))
    texts, start = [], 0
    for page in pages:
        kept = choose(page, log_odds[start:start + len(page.elements)])
        texts.append("\n".join(text for element, text in page.blocks if kept[element]))
        start += len(page.elements)
    return texts


def _extract(model: BoostedTrees):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, pages = [], []
            for source in batch.column("html"):
                pages.append(parse(source.as_py() or ""))
                # Scored together for speed, but never too many elements at once.
                if len(pages) == 200 or sum(len(p.elements) for p in pages) > 50_000:
                    texts += _texts(pages, model)
                    pages = []
            texts += _texts(pages, model) if pages else []
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array(texts, pa.string())})
    return rows


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``pages``.

    White space inside a block becomes one space and blocks are joined by a
    line feed, in page order.  Defined results: a null or empty page, or one
    without main text, gives an empty text; repeated rows are read alike; an
    empty table gives an empty one; other columns are not read.
    """
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        _extract(model), "page_id bigint, url string, text string")
