"""Main text of web pages: flat text blocks, told apart by a decision tree.

A page is cut into blocks at every element that starts a new line. For each
block the tree looks at its number of words, the share of them inside links, the
same of the blocks before and after it, and where it stands. It is trained here,
on the small table of labelled blocks below.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled blocks: words and link share of the block, of the one before and of the one after;
# its place (1 in an article, 2 there but under a word of DOUBTFUL_WORDS, 0 on a page that marks none, -1 in a part of the page that is not its text
# or outside the marked article); 1 for main text.
LABELLED_BLOCKS = """
120 0.00  40 0.00  80 0.00  1 1
 45 0.05 120 0.00  30 0.00  1 1
  1 0.00  60 0.00  70 0.00  1 1
  2 0.00   0 0.00  90 0.00  1 1
  3 1.00  50 0.00  40 0.00  1 1
  8 0.00   1 1.00  30 0.00  1 1
 12 0.50  80 0.00  25 0.10  1 1
  6 1.00   4 1.00   5 1.00  1 0
 10 0.00  90 0.00   0 0.00  1 1
 25 0.90  30 0.80  10 1.00  1 0
 40 0.00  90 0.00   2 1.00  1 1
  3 0.00   0 0.00   0 0.00  1 1
  5 1.00   0 0.00   0 0.00  1 1
  1 0.00   2 1.00   3 1.00  1 1
  5 0.00  60 0.00   6 1.00  1 1
 12 0.00  40 0.00   3 1.00  1 1
  2 0.00  30 0.00   8 1.00  1 1
150 0.00  40 0.00   5 1.00  1 1
  2 0.00  40 0.00  12 0.00  1 1
  1 0.00   5 0.00   9 0.00  1 1
 70 0.10   6 0.00   4 0.00  1 1
  2 1.00   1 1.00   1 1.00  1 0
  2 1.00   0 0.00  60 0.00  1 1
  7 1.00  70 0.00  90 0.00  1 1
  1 1.00 100 0.00   0 0.00  1 1
  3 1.00   5 0.00   5 0.00  1 1
  2 1.00  40 0.00   0 0.00  1 1
  4 1.00 100 0.00   5 0.00  1 1
 12 1.00  40 0.00  60 0.00  1 1
  3 1.00  20 0.00   4 0.00  1 1
  1 1.00   8 1.00 200 0.00  1 0
  2 1.00   3 1.00  80 0.00  1 0
  3 1.00   3 1.00  50 0.00  1 0
  5 1.00   2 1.00  45 0.00  1 0
  6 1.00   1 1.00  20 0.00  1 0
  4 1.00   5 1.00   6 0.00  1 0
  1 0.00   4 0.00   3 1.00  1 1
  3 0.00  60 0.00   3 1.00  1 1
  8 0.00  80 0.00   2 1.00  1 1
  1 1.00  40 0.00   8 1.00  1 0
  2 1.00 200 0.00   8 1.00  1 0
  1 1.00   5 0.00   1 1.00  1 0
  4 1.00  60 0.00   5 1.00  1 0
  3 1.00  90 0.00   3 1.00  1 0
  5 1.00   4 1.00  70 0.00  1 0
  8 0.90   6 1.00  40 0.00  1 0
  6 1.00   5 1.00   0 0.00  1 0
 60 0.00  50 0.00  70 0.00  2 1
 45 0.05  80 0.00  35 0.00  2 1
 90 0.00  40 0.00  60 0.00  2 1
120 0.00  30 0.00  45 0.00  2 1
 60 0.00  50 0.00   0 0.00  2 0
 70 0.00   4 0.00   3 1.00  2 0
 12 0.00  80 0.00  60 0.00  2 0
  8 0.00  70 0.00  90 0.00  2 0
 20 0.10  60 0.00  40 0.00  2 0
  5 1.00  60 0.00   4 1.00  2 0
 50 0.80  60 0.00  70 0.00  2 0
  1 1.00   0 0.00   0 0.00 -1 0
  5 1.00   0 0.00   0 0.00 -1 0
  9 1.00   0 0.00   0 0.00 -1 0
  2 1.00   0 0.00  60 0.00 -1 0
  7 1.00  70 0.00  90 0.00 -1 0
  3 1.00  50 0.00  40 0.00 -1 0
  1 1.00   0 0.00   1 1.00 -1 0
 80 0.00  70 0.00  90 0.00 -1 0
 35 0.00   5 0.00  45 0.00 -1 0
 20 0.10 100 0.00  75 0.00 -1 0
110 0.00   0 0.00   0 0.00 -1 0
  2 1.00   1 1.00   1 1.00 -1 0
  7 0.00   1 1.00  12 0.00 -1 0
 15 0.00 100 0.00   0 0.00 -1 0
 60 0.00  80 0.00  20 0.00 -1 0
 90 0.00   8 0.00 110 0.00 -1 0
 30 0.30  60 0.00   5 1.00 -1 0
  4 0.00  70 0.00  60 0.00 -1 0
 12 0.00   0 0.00   9 0.00 -1 0
150 0.10  10 0.00  40 0.20 -1 0
100 0.00  50 0.00  60 0.00  0 1
 40 0.05  80 0.00  35 0.00  0 1
 25 0.10  60 0.05  70 0.00  0 1
 18 0.00  45 0.00  20 0.00  0 1
  9 0.00   3 1.00  85 0.00  0 1
  6 0.00  90 0.00  75 0.00  0 1
  4 0.00  60 0.00 100 0.05  0 1
 12 0.00  55 0.10  40 0.00  0 1
 70 0.20   5 0.00  30 0.00  0 1
 30 0.25  90 0.00  10 0.00  0 1
 40 0.00  30 0.00   0 0.00  0 1
 90 0.00   1 1.00  40 0.00  0 1
 30 0.00   0 0.00   0 0.00  0 1
 22 0.00   1 1.00   1 1.00  0 1
 60 0.00  30 0.00   2 1.00  0 1
 45 0.10   0 0.00   3 0.00  0 1
  1 1.00   1 1.00  90 0.00  0 0
  2 1.00  40 0.00   1 1.00  0 0
  4 1.00  80 0.00  60 0.00  0 0
  1 1.00   1 1.00   2 1.00  0 0
  3 1.00   2 1.00   1 1.00  0 0
  5 0.80   3 1.00   4 1.00  0 0
 12 0.90   6 1.00   8 0.90  0 0
 35 0.85   4 1.00  12 1.00  0 0
 20 0.70  10 0.90   5 1.00  0 0
  4 0.00   2 1.00   3 1.00  0 0
  6 0.00   5 0.00   2 1.00  0 0
  8 0.00   0 0.00   2 1.00  0 0
  7 0.00   4 0.00   0 0.00  0 0
  3 0.00   2 0.50   4 0.00  0 0
 50 0.75  40 0.80  30 0.90  0 0
"""

# Elements that start a new block.
BLOCKS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID = frozenset("br hr".split())
# Elements, and words in the class, id or role of an element, that mark parts of a page beside its text.
BESIDE = frozenset("nav aside footer menu dialog button select head".split())
BESIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer login menu modal nav navbar navigation newsletter notice pagination popup promo promoted recommended related respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Those of them that names of ordinary parts of a text have too; in an article the tree decides.
DOUBTFUL_WORDS = frozenset("banner menu notice recommended related search share sharing social sponsor widget".split())

# Words that such names are made of besides; a name with any other word, as in "comments-in-code", is about the text.
LAYOUT_WORDS = frozenset(
    "action actions area article articles bar bars block blocks body bottom box btn buttons card cards col column container content "
    "desktop entries entry feed fixed foot form global group head header heading holder icon icons inner item items js label left link "
    "links list lists main message meta mobile module msg outer overlay page pane panel policy post posts primary region replies reply "
    "response responses right row secondary section site slot sticky stories story text thread title top unit user wp wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is no text.
OPAQUE = frozenset("script style noscript template textarea title svg iframe object".split())

_NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")
_UNQUOTED = re.compile(r"[^\"'>]*")
_VALUE_NEXT = re.compile(r"=\s*\Z")
_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in OPAQUE}
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*+=\s*+(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_NOT_SHOWN = re.compile(r"display\s*+:\s*+none", re.IGNORECASE)


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """The tags (name, with a slash first if it closes, attributes, "") and texts ("", "", text) of a page, in one pass.

    What was looked for in vain, such as the end of a tag, is not looked for again, so
    the time follows the length of any page.
    """
    at, size = 0, len(page)
    missing: set[str] = set()  # marks that no longer occur

    def find(mark: str, start: int) -> int:
        found = -1 if mark in missing else page.find(mark, start)
        if found < 0:
            missing.add(mark)
        return found

    def tag_end(start: int) -> int:
        """Where the tag's > stands; those in quoted values do not count, unless the tag would never end."""
        i = start
        while "whole" not in missing:
            part = _UNQUOTED.match(page, i)
            before, i = part[0], part.end()
            if i == size:
                missing.add("whole")
            elif page[i] == ">":
                return i
            else:
                close = find(page[i], i + 1) if _VALUE_NEXT.search(before[-20:]) else -1
                i = max(close, i) + 1
        return find(">", start)

    while at < size:
        start = page.find("<", at)
        if start < 0:
            start = size
        if start > at:
            yield "", "", page[at:start]
        if start == size:
            return
        at = start + 1
        if page.startswith("<!--", start):
            end = find("-->", start + 4)
            at = size if end < 0 else end + 3
        elif page[at : at + 1] in ("!", "?"):
            at = find(">", at) + 1 or at
        elif (name := _NAME.match(page, at)) and (end := tag_end(name.end())) >= 0:
            tag, attributes, at = name[0].lower(), page[name.end() : end], end + 1
            if tag not in OPAQUE:
                yield tag, attributes, ""
            elif not (tag == "svg" and attributes.endswith("/")):
                close = _END[tag].search(page, at)
                at = close.end() if close else size
        else:
            yield "", "", "<"


def _listed(name: str) -> set[str]:
    """The words of BESIDE_WORDS in a class, id or role, if all of it speaks of the page's layout."""
    words = {w for w in re.split(r"[^a-z]+", name.lower()) if len(w) > 1}
    return words & BESIDE_WORDS if words <= BESIDE_WORDS | LAYOUT_WORDS else set()


def _signs(tag: str, attributes: str, in_article: bool) -> tuple[bool, int]:
    """Whether an element stands beside the text by its kind, and whether listed words say so: 1 if only doubtful ones, 2 if others."""
    beside = tag in BESIDE or (tag == "header" and not in_article)
    if not attributes:
        return beside, 0
    found = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
    # Headings take their id from their own words.
    names = [*found.get("class", "").split(), found.get("role", ""), "" if tag in HEADINGS else found.get("id", "")]
    listed = set() if tag in ("html", "body") else set().union(*map(_listed, names))
    hidden = "hidden" in found or bool(_NOT_SHOWN.search(found.get("style", "")))
    return beside or hidden, bool(listed) + bool(listed - DOUBTFUL_WORDS)


def _places(elements: list[tuple[int, bool, int, int]], held: list[tuple[int, int]], forms: list[int]) -> list[int]:
    """The place of each block, given as its (element, words); `forms` are the elements that are forms.

    Listed words do not count on the page's longest article and what is around it:
    there they tell of the layout, as in "sidebar-right". Nor does a form around it, or, on
    a page without an article, one that holds at least half of the words.
    """
    apart, length = [False], {}
    for around, beside, _, _ in elements[1:]:
        apart.append(apart[around] or beside)
    for at, words in held:
        article = elements[at][3]
        if article and not apart[at]:
            length[article] = length.get(article, 0) + words
    at, layout = max(length, key=length.__getitem__, default=0), set()
    while at:
        layout.add(at)
        at = elements[at][0]
    if forms:
        inside = [0] * len(elements)
        for at, words in held:
            inside[at] += words
        for i in range(len(elements) - 1, 0, -1):  # elements come after those around them
            inside[elements[i][0]] += inside[i]
        half = inside[0] / 2
        marked = any(e[3] for e in elements)
        for form in forms:
            if form not in layout and (marked or inside[form] < half):
                around, _, listed, article = elements[form]
                elements[form] = (around, True, listed, article)
    doubtful = [False] * len(elements)
    for i, (around, beside, listed, article) in enumerate(elements[1:], 1):
        listed = 0 if i in layout else listed
        apart[i] = apart[around] or beside or listed > (1 if article else 0)
        doubtful[i] = doubtful[around] or listed == 1
    outside = -1 if any(e[3] for e in elements) else 0
    return [-1 if apart[at] else 1 + doubtful[at] if elements[at][3] else outside for at, _ in held]


def blocks(page: str | None) -> tuple[list[str], list[tuple[int, float, int]]]:
    """The text of each block, and its (words, link share, place)."""
    texts, facts, held = [], [], []
    parts: list[str] = []
    linked: list[str] = []
    # The element around it, its two signs, and the outermost article (or else main element) it is in; 0 is the page.
    elements: list[tuple[int, bool, int, int]] = [(0, False, 0, 0)]
    open_: list[tuple[str, int]] = [("", 0)]
    n_open: dict[str, int] = {}
    in_main = {0}  # articles that are main elements, or none
    forms: list[int] = []
    link = False

    def close() -> None:
        nonlocal parts, linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                words = text.count(" ") + 1
                texts.append(text)
                facts.append((words, min(1.0, len("".join(linked).split()) / words)))
                held.append((open_[-1][1], words))
        parts, linked = [], []

    for tag, attributes, text in _tokens(page or ""):
        if text:
            parts.append(text)
            if link:
                linked.append(text + " ")
        else:
            end, tag = tag.startswith("/"), tag.lstrip("/")
            if tag == "a":
                link = not end
            elif tag in BLOCKS:
                close()
                if tag in VOID:
                    continue
                if end:
                    while n_open.get(tag):  # an end without its start closes nothing
                        closed = open_.pop()[0]
                        n_open[closed] -= 1
                        if closed == tag:
                            break
                else:
                    if tag in ("p", "li") and open_[-1][0] == tag:  # closes itself
                        n_open[open_.pop()[0]] -= 1
                    around, at = open_[-1][1], len(elements)
                    article = elements[around][3]
                    if (tag == "article" and article in in_main) or (tag == "main" and not article):
                        article = at
                        if tag == "main":
                            in_main.add(at)
                    elements.append((around, *_signs(tag, attributes, bool(article)), article))
                    if tag == "form":
                        forms.append(at)
                    open_.append((tag, at))
                    n_open[tag] = n_open.get(tag, 0) + 1
    close()
    return texts, [(*f, place) for f, place in zip(facts, _places(elements, held, forms), strict=True)]


def features(facts: list[tuple[int, float, int]]) -> np.ndarray:
    """A row for each block: words and link share of it, the one before and the one after, and its place.

    Neighbours in another part of the page, such as a menu before an article, count as none.
    """
    own = np.array(facts, float).reshape(-1, 3)
    before, after = np.zeros((2, len(own), 2))
    part = np.minimum(own[:, 2:], 1)
    together = part[1:] == part[:-1]
    before[1:], after[:-1] = own[:-1, :2] * together, own[1:, :2] * together
    return np.hstack([own[:, :2], before, after, own[:, 2:]])


def train_tree(x: np.ndarray, y: np.ndarray, depth: int = 8):
    """A decision tree by Gini impurity: a label, or (column, limit, tree up to the limit, tree above it)."""
    if depth == 0 or len(set(y)) == 1:
        return int(2 * y.sum() >= len(y))
    best = None
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, column] <= limit
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, column, limit)
    if best is None:
        return int(2 * y.sum() >= len(y))
    _, column, limit = best
    low = x[:, column] <= limit
    return column, limit, train_tree(x[low], y[low], depth - 1), train_tree(x[~low], y[~low], depth - 1)


def classify(tree, x: np.ndarray) -> np.ndarray:
    """Whether each row is main text."""
    if isinstance(tree, int):
        return np.full(len(x), bool(tree))
    column, limit, low, high = tree
    return np.where(x[:, column] <= limit, classify(low, x), classify(high, x))


def labelled_tree():
    """The tree trained on the labelled blocks."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return train_tree(table[:, :-1], table[:, -1])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`pages` with the column main_text: the page's article without markup and without what stands beside it.

    `pages` has html (string); a null or empty page, or one without main text,
    gives an empty string. Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and comments go. Character references are decoded,
    white space in a block becomes one space, and blocks are joined by one space
    in page order. Unclosed elements end with the page. A column named main_text is replaced.
    """
    tree = labelled_tree()

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        out = []
        for page in column:
            texts, facts = blocks(page)
            main = classify(tree, features(facts)) if texts else ()
            out.append(" ".join(t for t, m in zip(texts, main, strict=True) if m))
        return pd.Series(out, dtype=object)

    return pages.withColumn("main_text", text("html"))
