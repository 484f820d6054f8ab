"""Main text of web pages by text density.

Parser events cut a page into lines at block boundaries. Each line's ratio of
text to tags is smoothed with a Gaussian over its neighbours, since an article
is a run of dense lines and a menu a run of thin ones. Lines above a threshold
form clusters, and the larger clusters mark where the content is: the articles
they lie in, or the least element around each. These elements are returned
whole, so short paragraphs stay, without the parts that markup declares to be
something else.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SPREAD = 1.5  # standard deviation of the smoothing, in lines
THRESHOLD = 0.5  # of the mean smoothed ratio: lines below it part clusters
LARGE = 0.25  # of the text of the largest cluster: smaller clusters mark no content

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
CONTAINERS = frozenset("article aside blockquote body details dialog div dl fieldset figure footer form header html main "
                       "menu nav ol section table tbody td tr ul".split())
# Elements that are never part of an article.
DROPPED = frozenset("aside button canvas dialog fieldset footer form head iframe menu nav noscript object option script "
                    "select style svg template textarea title".split())
# Words in class, id and role that mark comments, adverts and notices wherever they stand.
DROPPED_NAMES = frozenset("advert adverts advertisement advertising breadcrumb breadcrumbs comment comments cookie cookies "
                          "disqus navbar newsletter sidebar sponsored".split())
# Words that do so only if the name has no other words than these and the fillers: "site-header", not "article-header".
VAGUE_NAMES = DROPPED_NAMES | frozenset(
    "ad ads banner complementary consent contentinfo dialog footer header masthead menu modal nav navigation notice notices "
    "pagination popup promo promoted promotion related replies respond reviews search share sharing social sponsor subscribe "
    "subscription toolbar topbar widget".split())
FILLERS = frozenset("area bar block bottom box button buttons container form global inner item items left links list main page "
                    "panel post posts primary right secondary section site top wrap wrapper".split())
LONGEST_NAME = 3  # words; longer names are taken for titles, like "comments-on-the-new-law"
ARTICLES = frozenset(("article", "main"))
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def is_furniture(name: str) -> bool:
    """Whether a class, id or role says that an element is no part of an article."""
    words = [w.lower() for w in NAME.findall(name)]
    return len(words) <= LONGEST_NAME and (
        not DROPPED_NAMES.isdisjoint(words) or not VAGUE_NAMES.isdisjoint(words) and VAGUE_NAMES.union(FILLERS).issuperset(words))


@dataclass(eq=False, slots=True)
class Element:
    """An open or closed element; ``first`` and ``last`` are the numbers of its lines."""

    tag: str
    parent: Element | None
    dropped: bool = False
    article: Element | None = None  # the nearest article, itself included
    first: int = 0
    last: float = math.inf


@dataclass(eq=False, slots=True)
class Line:
    """Text between two block boundaries."""

    element: Element
    tags: int = 0
    pieces: list[str] = field(default_factory=list)
    text: str = ""


class Lines(HTMLParser):
    """Collects lines from parser events; unclosed and stray tags are taken as browsers take them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.element = Element("", None)
        self.open: Counter[str] = Counter()
        self.lines = [Line(self.element)]

    def cut(self) -> None:
        line = self.lines[-1]
        line.text = " ".join("".join(line.pieces).split())
        if line.text:
            self.lines.append(Line(self.element))
        else:
            line.element, line.pieces = self.element, []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.cut()
            if tag in CONTAINERS or tag in DROPPED and tag not in VOID:
                self.enter(tag, attrs)
        self.lines[-1].tags += 1

    def enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        up = self.element
        names = [name for k, v in attrs if k in ("class", "id", "role") for name in (v or "").split()]
        dropped = (up.dropped or tag in DROPPED or tag == "header" and up.article is None
                   or tag not in ("html", "body", "main") and any(map(is_furniture, names))
                   or any(k == "hidden" for k, _ in attrs))
        self.element = Element(tag, up, dropped, up.article, len(self.lines) - 1)
        if tag in ARTICLES:
            self.element.article = self.element
        self.lines[-1].element = self.element
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        if tag in INLINE:
            return
        self.cut()
        while self.open[tag]:
            closed, self.element = self.element, self.element.parent
            closed.last = len(self.lines) - 2
            self.open[closed.tag] -= 1
            if closed.tag == tag:
                break
        self.lines[-1].element = self.element

    def handle_data(self, data: str) -> None:
        self.lines[-1].pieces.append(data)


def smooth(values: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Gaussian mean of each value and its neighbours."""
    reach = math.ceil(3 * spread)
    kernel = np.exp(-(np.arange(-reach, reach + 1) ** 2) / (2 * spread * spread))
    return np.convolve(values, kernel)[reach:reach + len(values)] / kernel.sum()


def main_text(html: str | None) -> str:
    """The content of a page: its blocks in page order, joined by one space; empty if there is none."""
    parser = Lines()
    parser.feed(html or "")
    if parser.rawdata.startswith("<!--"):  # a comment that never ends is no text
        parser.rawdata = ""
    parser.close()
    parser.cut()
    lines = [(i, line) for i, line in enumerate(parser.lines) if line.text and not line.element.dropped]
    chosen = [(e.first, e.last) for e in regions(lines)][::-1]
    kept, end = [], -1.0
    for i, line in lines:
        while chosen and chosen[-1][0] <= i:
            end = max(end, chosen.pop()[1])
        if i <= end:
            kept.append(line.text)
    return " ".join(kept)


def regions(lines: list[tuple[int, Line]]) -> list[Element]:
    """The elements that hold the content, in page order."""
    if not lines:
        return []
    ratios = np.array([len(line.text) / (line.tags + 1) for _, line in lines])
    smoothed = smooth(ratios)
    threshold = THRESHOLD * smoothed.mean()
    # A cluster starts and ends with lines that are dense themselves, not just next to such.
    dense = np.flatnonzero((smoothed >= threshold) & (ratios >= threshold))
    dense = dense if len(dense) else np.array([ratios.argmax()])
    thin = np.cumsum(smoothed < threshold)
    clusters = [lines[some[0]:some[-1] + 1] for some in np.split(dense, np.flatnonzero(np.diff(thin[dense])) + 1)]
    size = lambda some: sum(len(line.text) for _, line in some)
    least = LARGE * max(map(size, clusters))
    large = [c for c in clusters if size(c) >= least]
    inside = [(i, line) for c in large for i, line in c if line.element.article]
    if 2 * size(inside) > sum(map(size, large)):
        found = {line.element.article for _, line in inside}
    else:
        found = {_around(c[0][1].element, c[-1][0]) for c in large}
    return sorted(found, key=lambda e: e.first)


def _around(element: Element, last: int) -> Element:
    """The least element around the line of ``element`` and all up to the line ``last``."""
    while element.last < last:
        element = element.parent
    return element


@F.arrow_udf(StringType())
def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column function from markup to its main text; empty for null and for pages without text."""
    for pages in batches:
        yield pa.array([main_text(p.as_py()) for p in pages], pa.string())


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return (pages.select("page_id", "url", extract("html").alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
