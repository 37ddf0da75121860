"""Main text of web pages from flat text blocks and a small decision tree.

A page becomes a sequence of text blocks. The tree sees how many words a block
and its two neighbours have, which share of them are links, and where the
block stands. Links beside a block tell against it only if it is short and
outside the article. The tree is grown from the labelled blocks in EXAMPLES.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm.staging import sliced
from paytide.sources.batches import map_batches

#: Words and link density (percent) of the block, of the one before and of the one after; whether it stands in a part
#: named as page furniture; whether it stands in the article; and whether it belongs to the main text.
EXAMPLES = """
  1 100   0   0    1 100  1 0  0
  1 100   1 100    1 100  1 0  0
  2 100   1 100   12   0  1 0  0
  6   0   1 100    9   0  1 0  0
 14   0   2 100    8   0  1 0  0
 40   0   1 100   10   0  1 0  0
 12   0  80   0    0   0  1 0  0
  3   0 120   0    0   0  1 0  0
 25  20  90   0    0   0  1 0  0
 30   0  60   0   22   0  1 1  0
  5  50  60   0   40   0  1 1  0
  8   0   6 100   90   0  1 0  0
  5   0   0   0   75   0  1 0  0
 20   0   1 100   70   0  1 1  0
 60   0  70   0   80   0  1 1  0
 55   0  60   0   64   0  1 0  0
 90   0  60   0   12   0  1 1  0
  1   0  10   0   40   0  0 1  1
  9   0   6   0   60   0  0 1  1
 60   0   9   0    2   0  0 1  1
  2   0  60   0   70   0  0 1  1
150   3   2   0   80   0  0 1  1
 80  10 150   0    5   0  0 1  1
  4   0  80   0   12   0  0 1  1
 12  60  80   0   50   0  0 1  1
  7 100  80   0    6 100  0 1  0
  5 100   7 100    9 100  0 1  0
 70   0   8   0   65   0  0 0  1
 35   5  70   0   90   0  0 0  1
 18   0  60   0   45   0  0 0  1
 28  10  12   0   50   0  0 0  1
  8   0  55   0   70   0  0 0  1
 20   0   2   0   12   0  0 0  1
 22   0   3 100    2   0  0 0  1
 45   0  20   0    4   0  0 0  1
 17   0   0   0    3 100  0 0  1
  7   0   2 100   60   0  0 0  1
  5   0  60   0   66   0  0 0  1
 16   0   0   0    0   0  0 0  1
 11   0   0   0   15   0  0 0  1
  1 100   1 100    1 100  0 0  0
  3 100   2 100    3 100  0 0  0
  2 100   3 100   60   0  0 0  0
  4 100  70   0   55   0  0 0  0
 12  90   9 100    4 100  0 0  0
 30  80  10 100   15  90  0 0  0
  4   0   1 100    2 100  0 0  0
  3   0   3 100    0   0  0 0  0
  6  50   2 100    3 100  0 0  0
  2   0   4   0    3 100  0 0  0
 90   0  60   0    3 100  0 1  1
  2   0  60   0    3 100  0 1  1
 90   0   3 100   60   0  0 1  1
  2   0   3 100   60   0  0 1  1
 90   0   3 100    2 100  0 1  1
  2   0   3 100    2 100  0 1  1
  4   0   1 100    2 100  0 1  1
  3   0   3 100    0   0  0 1  1
  2   0   4   0    3 100  0 1  1
 90   0  60   0    3 100  0 0  1
 12   0  60   0    3 100  0 0  1
 90   0   3 100    2 100  0 0  1
 12   0   3 100    2 100  0 0  1
 12   0   3 100    0   0  0 0  1
  2   0   3 100   60   0  0 0  1
  2   0  60   0    3 100  0 0  1
  2   0   4   0    5   0  0 0  1
  3   0   4   0    0   0  0 0  1
  3   0   0   0    4   0  0 0  1
  1   0   0   0    0   0  0 0  1
  4   0   3 100    5   0  0 0  1
  2   0   1 100    1   0  0 0  1
  2   0   0   0    3 100  0 0  1
  4  50   0   0    3 100  0 0  1
  4  50  60   0   70   0  0 1  1
  6  50   3 100    2 100  0 1  1
  2  50   3 100    0   0  0 1  1
  6  50   4   0    5   0  0 0  1
  2  50  40   0    0   0  0 0  1
  4  50   3 100   12   0  0 0  1
  6   0   3 100    1   0  0 0  1
  3   0   9 100    2   0  0 0  1
  4   0   1 100    3  30  0 0  1
"""
MARKED, INSIDE = 6, 7

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split())
CONTAINERS = BLOCKS - frozenset("p li dd dt h1 h2 h3 h4 h5 h6 hr td th tr option html body".split())
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog fieldset".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer discussion disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices notification "
    "pager pagination popup promo promoted promotion recommended related replies reply respond share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription tags teaser toolbar widget widgets".split())
#: What a compound name ends with that says no more than its beginning, as in `social-links`; `social-science` is about something else.
GENERAL_NAMES = frozenset(
    "area bar block body bottom box button buttons col column container content count icon icons inner item items label left link links list "
    "main media message outer panel right row section side slot text title top unit wrap wrapper".split())
CONTENT_NAMES = frozenset("article content entry hentry post story".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|title|textarea|iframe|object|select|button|canvas|audio|video)(?![\w:-])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+)>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^<>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)


#: What only a form around the whole page or article holds.
WRAPPED = re.compile(r"<(?:article|main|h1|nav|header|footer)(?![\w:-])", re.I)
FORM_END = re.compile(r"</form(?![\w:-])", re.I)
NEXT_LINK = re.compile(r"<(/?)a(?![\w:-])", re.I)


def compound(name: str) -> bool:
    """Whether a class or id such as `site-footer` or `share_buttons` names page furniture."""
    parts = [p for p in re.split(r"[^a-z]+", name) if p]
    while len(parts) > 1 and parts[-1] in GENERAL_NAMES:
        parts.pop()
    return bool(parts) and parts[-1] in FURNITURE_NAMES


def class_names(attributes: str) -> set[str]:
    return {n for name, value in ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id") for n in value.strip("\"'").lower().split()}


def furniture(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element's tag, role or names mark it as something other than content; `inside` tells whether it stands in content."""
    if tag in FURNITURE_TAGS or tag == "header" and not inside:
        return True
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        value, name = value.strip("\"'").lower(), name.lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value) \
                or name == "role" and value in FURNITURE_ROLES:
            return True
        if name in ("class", "id") and tag not in ("html", "body", "main"):
            found = {n for n in value.split() if compound(n)}
            if found and not CONTENT_NAMES.intersection(value.split()) and not (inside and all("header" in n for n in found)):
                return True
    return False


def text_blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The page's text blocks in order, and for each its words, linked words, and whether it is marked and inside the article."""
    texts, facts = [], []
    parts: list[str] = []
    words = linked = 0
    open_parts: list[tuple[str, bool, bool, bool]] = []
    marked = inside = named = block_marked = in_link = ends = False

    def add(text: str) -> None:
        nonlocal words, linked
        text = html.unescape(text)
        n = len(text.split())
        words, linked = words + n, linked + n * in_link
        parts.append(text)

    def close() -> None:
        nonlocal words, linked
        if text := " ".join("".join(parts).split()):
            texts.append(text)
            facts.append((words, linked, marked or block_marked, inside))
        parts.clear()
        words = linked = 0

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            add(page[at:m.start()])
        at = m.end()
        closing, tag, attributes = (m[2], m[3], m[4]) if m[3] else (m[5], m[6], m[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing
            ends = in_link and (after := NEXT_LINK.search(page, at)) is not None and after[1] == "/"
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close()
            in_link, block_marked = in_link and ends, False  # a link that is never closed ends with its block
            if tag not in CONTAINERS:
                block_marked = not closing and furniture(tag, attributes, inside or named)
            elif not closing:
                open_parts.append((tag, marked, inside, named))
                if tag != "form" or not WRAPPED.search(page, at, end.start() if (end := FORM_END.search(page, at)) else len(page)):
                    marked = marked or furniture(tag, attributes, inside or named)
                inside = inside or tag in ("article", "main")
                named = named or bool(attributes) and not CONTENT_NAMES.isdisjoint(class_names(attributes))
            elif any(part[0] == tag for part in open_parts):
                while True:
                    last, marked, inside, named = open_parts.pop()
                    if last == tag:
                        break
    add(page[at:])
    close()
    return texts, np.array(facts, float).reshape(-1, 4)


def with_neighbours(facts: np.ndarray) -> np.ndarray:
    """A row of features for each block, in the order of EXAMPLES; a text that ends at page furniture has no neighbour there."""
    own = np.column_stack([facts[:, 0], 100 * facts[:, 1] / np.maximum(1, facts[:, 0]), facts[:, 2]])
    none = np.zeros((1, 3))
    before, after = np.vstack([none, own])[:-1], np.vstack([own, none])[1:]
    for beside in (before, after):
        beside[beside[:, 2] > facts[:, 2]] = 0
    return np.hstack([own[:, :2], before[:, :2], after[:, :2], facts[:, 2:]])


def grow(x: np.ndarray, y: np.ndarray) -> tuple | bool:
    """A decision tree (feature, threshold, below, above) by the Gini index, grown until its leaves are pure."""
    if y.all() or not y.any():
        return bool(y[0])
    best = None
    for feature in reversed(range(x.shape[1])):
        values = np.unique(x[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            below = x[:, feature] < cut
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in (y[below], y[~below]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, cut
    if best is None:
        return bool(2 * y.sum() > len(y))
    _, feature, cut = best
    below = x[:, feature] < cut
    return feature, float(cut), grow(x[below], y[below]), grow(x[~below], y[~below])


def trained() -> tuple | bool:
    table = np.array([line.split() for line in EXAMPLES.strip().splitlines()], float)
    return grow(table[:, :-1], table[:, -1] == 1)


def is_content(tree: tuple | bool, row: list[float]) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] < tree[1] else tree[3]
    return tree


def main_text(page: str | None, tree: tuple | bool) -> str:
    """The page's content blocks, joined by line breaks; empty if there are none."""
    texts, facts = text_blocks(page or "")
    return "\n".join(t for t, row in zip(texts, with_neighbours(facts).tolist()) if is_content(tree, row))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) of every row; null and empty pages have an empty text."""
    tree = trained()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in sliced(batches, "html"):
            yield pa.record_batch({"id": b.column("id"), "url": b.column("url"),
                                   "text": pa.array([main_text(p, tree) for p in b.column("html").to_pylist()], pa.string())})

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
    return map_batches(rows, run, "id long, url string, text string")
