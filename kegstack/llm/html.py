"""Main text of web pages from a stream of parser events.

The page is read once with the standard library's parser. Block elements cut its text into lines,
each with its number of tags and its share of link text. Lines of menus, adverts, forms and the
like are left out by element, role, class or id. The rest is scored by text-to-tag ratio, smoothed with a
Gaussian over neighbouring lines, and the regions (lines of one container) whose peak
reaches the threshold show where the content is. All of the article around them is kept, short lines and
short sections too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_SKIP = frozenset("aside button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
_REGION = frozenset("article aside body div main section td".split())
_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in a class or id that mark page furniture.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|widgets?|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|cookies?|"
    r"consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommended|pagination|"
    r"pager|comments?|commentlist|disqus|respond|replies)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names such as with-sidebar or no-comments tell what an element has around or in it, not what it is.
_MODIFIER = re.compile(r"(?:^|[\s_-])(?:has|with|no|without)[_-]\S*", re.IGNORECASE)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
#: Width of the smoothing in lines, and the threshold as a multiple of the ratios' standard deviation.
SIGMA, THRESHOLD = 1.0, 0.5


def _named_furniture(name: str) -> bool:
    return bool(_FURNITURE.search(name) and _FURNITURE.search(_MODIFIER.sub(" ", name)))


class _Lines(HTMLParser):
    """Collects ``(text, tags, link characters, region)`` per line outside page furniture.

    Elements are numbered by their start tags. Those in ``wrappers`` are no furniture whatever their class or id.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        # Tag, whether it is left out, region, whether it is left out whatever its names, and its number if its names are furniture's.
        self.open: list[tuple[str, bool, int, bool, int]] = []
        self.wrappers, self.number = wrappers, 0
        self.places: dict[str, list[int]] = {}  # where in ``open`` each tag's elements stand
        self.regions: list[int] = []  # and where regions do
        self.around: dict[str, list[list[int]]] = {"main": [], "article": [], "form": []}  # furniture by name around each of them
        self.parts: list[str] = []
        self.tags = self.linked = self.links = 0
        self.kinds, self.above = [""], [0]  # each region's tag, and the region around it

    def cut(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.linked, self.open[-1][2] if self.open else 0))
        self.parts, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK:
            self.cut()
            if self.open and self.open[-1][0] == "p":  # a new block ends an open paragraph
                self._close(len(self.open) - 1)
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        self.tags += 1
        self.number += 1
        if tag in _VOID:
            return
        _, out, region, never, _ = self.open[-1] if self.open else ("", False, 0, False, 0)
        values = {k: v or "" for k, v in attrs}
        within = self.places.get("article") or self.places.get("main")
        never = (
            never
            or tag in _SKIP
            or tag == "header" and not within
            or "hidden" in values
            or values.get("role", "").lower() in _ROLES
            or bool(_HIDDEN.search(values.get("style", "")))
        )
        # An article inside another one is a comment or a teaser, and its names count.
        own = tag in ("html", "body", "main") or tag == "article" and not self.places.get("article")
        named = not (never or own or self.number in self.wrappers) and (tag == "form" or any(_named_furniture(values.get(k, "")) for k in ("class", "id")))
        if own and not never and tag in self.around and not self.places.get(tag):
            self.around[tag].append([n for *_, n in self.open if n])
        elif tag == "form" and named and not out:
            self.around[tag].append([self.number])
        if tag in _REGION:
            self.kinds.append(tag)
            self.above.append(region)
            region = len(self.above) - 1
            self.regions.append(len(self.open))
        self.places.setdefault(tag, []).append(len(self.open))
        self.links += tag == "a"
        self.open.append((tag, out or never or named, region, never, self.number if named else 0))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK:
            self.cut()
        at = self.places.get(tag)
        # A stray inline end tag closes nothing outside its container.
        if at and (tag in _BLOCK or tag in _REGION or not self.regions or self.regions[-1] < at[-1]):
            self._close(at[-1])

    def _close(self, at: int) -> None:
        """Close the element that stands at ``at`` and all inside it."""
        while len(self.open) > at:
            tag = self.open.pop()[0]
            self.places[tag].pop()
            self.links -= tag == "a"
            if tag in _REGION:
                self.regions.pop()

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def _parse(html: str, wrappers: frozenset[int] = frozenset()) -> _Lines:
    parser = _Lines(wrappers)
    parser.feed(html)
    parser.close()
    parser.cut()
    return parser


def _read(html: str) -> _Lines:
    """The page's lines outside furniture.

    A form or an element named like furniture is a wrapper if it holds the page's main element, or its only articles and in
    them more text than the rest of the page has; so is a form that holds most of the page's text. The page is then read again with it.
    """
    page = _parse(html)
    for tag in ("main", "article", "form"):
        fewest = min(page.around[tag], key=len, default=[])
        if fewest:
            found = {n for names in page.around[tag] if len(names) == len(fewest) for n in names}
            again = _parse(html, page.wrappers | found)
            before, after = (sum(len(text) - linked for text, _, linked, _ in p.lines) for p in (page, again))
            if tag == "main" or after > 2 * before:
                page = again
    return page


def _content(parser: _Lines, region: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which lines belong to the text that the ``chosen`` lines are part of.

    That is the article or main element around them. On a page without one it is their common container, less
    regions that are mostly links; if only the body holds them all, it is what stands between them.
    """
    kinds, above = parser.kinds, parser.above
    home = [0] * len(above)
    for r in range(1, len(above)):  # a region's number is higher than that of the region around it
        around = home[above[r]]
        home[r] = r if kinds[r] in ("article", "main") and kinds[around] != "article" else around
    home = np.array(home)[region]
    keep = chosen | (home > 0) & np.isin(home, home[chosen])
    loose = np.flatnonzero(chosen & (home == 0))
    if not len(loose):
        return keep
    parts = np.unique(region[loose]).tolist()
    inside = np.bincount(parts, minlength=len(above)).tolist()
    common = 0
    for r in range(len(above) - 1, 0, -1):  # the innermost region that holds all parts
        if inside[r] == len(parts):
            common = r
            break
        inside[above[r]] += inside[r]
    if common in parts and kinds[above[common]] not in ("", "body"):
        common = above[common]
    within = np.zeros(len(above), dtype=bool)
    within[common] = True
    for r in range(common + 1, len(above)):
        within[r] = within[above[r]]
    near = within[region] & (home == 0)
    if kinds[common] in ("", "body"):
        near[: loose[0]] = near[loose[-1] :] = False
    length, linked = (np.bincount(region, [line[k] if k else len(line[0]) for line in parser.lines]) for k in (0, 2))
    return keep | near & (2 * linked < length)[region]


def main_text(html: str) -> str:
    """The article's blocks, one per line; empty if the page has none."""
    parser = _read(html)
    lines = parser.lines
    if not lines:
        return ""
    ratio = np.array([max(len(t) - linked, 0) / (tags + 1) for t, tags, linked, _ in lines])
    reach = int(3 * SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    smooth = np.convolve(ratio, kernel / kernel.sum())[reach : reach + len(ratio)]
    region = np.array([r for *_, r in lines])
    peak = np.zeros(region.max() + 1)
    np.maximum.at(peak, region, smooth)
    keep = _content(parser, region, peak[region] >= min(THRESHOLD * ratio.std(), smooth.max()))
    return "\n".join(line[0] for line, k in zip(lines, keep) if k)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h or "") for h in (x.as_py() for x in batch.column("html"))]
        names = [c for c in batch.schema.names if c != "html"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.string())], [*names, "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page from its whole ``html``.

    A null or empty page, and one without an article, has an empty text. Character references
    are decoded, white space within a block becomes one blank, and blocks follow page order. Repeated
    pages stay.
    """
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(_extract, f"{kinds}, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every crawled page and its length."""
    pages = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
