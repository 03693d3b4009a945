"""The main text of web pages, by scoring the page's element tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martworks.session import ship_package
from martworks.tables import read_table

#: Elements whose text is never read, and those that mostly stand around an article.
UNREAD = frozenset("head title script style noscript template select button textarea iframe svg object canvas dialog".split())
AROUND = frozenset("nav footer aside form menu".split())
#: Elements that hold blocks of text. Others that break lines are in BREAKS; the rest are inline.
CONTAINERS = frozenset("html body main article section div header blockquote table tbody thead tfoot tr td th ul ol dl "
                       "li dd dt figure figcaption details center".split()) | UNREAD | AROUND
BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 pre hr address summary caption legend".split())
#: A class, id or role names surroundings if it has a word of the first list, or one that begins
#: like those of the second, and all its other words are in the third.
MARKS = frozenset("ad ads banner cookie cookies consent notice popup modal newsletter subscribe share sharing social sidebar "
                  "side related menu navbar nav navigation breadcrumb breadcrumbs pagination pager footer masthead comment "
                  "comments disqus replies respond complementary contentinfo search".split())
MARK_STEMS = ("advert", "sponsor", "promo", "recommend")
FILLERS = frozenset("area bar block bottom box container content form group inner item items left link links list main module "
                    "outer page panel post posts primary right row secondary section site slot text top unit widget widgets "
                    "wrap wrapper".split())
#: What a block in marked surroundings counts, compared with one outside.
MARKED_WEIGHT = 0.2


class _Node:
    """An element: the points and text of its own blocks, and later those of all blocks in it."""

    __slots__ = ("tag", "parent", "unread", "marked", "weight", "own", "own_text", "own_links", "points", "text", "links",
                 "good", "open", "kept")

    def __init__(self, tag: str, parent: _Node | None, unread: bool = False, marked: bool = False):
        self.tag, self.parent, self.unread, self.marked = tag, parent, unread, marked
        self.weight = (parent.weight if parent else 1.0) * (MARKED_WEIGHT if marked else 1.0)
        self.own = self.points = 0.0
        self.own_text = self.own_links = self.text = self.links = self.good = 0
        self.open = self.kept = False


def _names_surroundings(name: str) -> bool:
    words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
    marks = [w in MARKS or w.startswith(MARK_STEMS) for w in words]
    return any(marks) and all(mark or w in FILLERS for mark, w in zip(marks, words))


def _is_marked(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a name or a setting says that the element is hidden or surrounds the article."""
    return any(k == "hidden" or (k == "aria-hidden" and v == "true")
               or (k in ("class", "id", "role") and any(map(_names_surroundings, (v or "").split()))) for k, v in attrs)


class _Page(HTMLParser):
    """Blocks of text of a page, each with the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.node = _Node("", None)
        self.nodes = [self.node]
        self.blocks: list[tuple[_Node, str, bool]] = []
        self._parts: list[str] = []
        self._links = self._in_link = 0
        self._skipped = self._title = False

    def flush(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text and not self.node.unread and not self._skipped:
            self.blocks.append((self.node, text, self._title))
            self.node.own += (1 + text.count(",") + min(len(text) / 100, 3)) * self.node.weight
            self.node.own_text += len(text)
            self.node.own_links += self._links
        self._parts, self._links, self._skipped, self._title = [], 0, False, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = 1
        elif tag in CONTAINERS:
            self.flush()
            page_header = tag == "header" and self.node.tag in ("", "html", "body")
            marked = tag in AROUND or page_header or (tag not in ("html", "body", "main") and _is_marked(attrs))
            self.node = _Node(tag, self.node, self.node.unread or tag in UNREAD, marked)
            self.nodes.append(self.node)
        elif tag in BREAKS:
            self.flush()
            self._skipped, self._title = _is_marked(attrs), tag == "h1"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in CONTAINERS and tag not in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = 0
        elif tag in CONTAINERS:
            self.flush()
            node: _Node | None = self.node
            while node is not None and node.tag != tag:
                node = node.parent
            if node is not None and node.parent is not None:
                self.node = node.parent
        elif tag in BREAKS:
            self.flush()

    def handle_data(self, data: str) -> None:
        if not self.node.unread:
            self._parts.append(data)
            self._links += len(data) * self._in_link


def _unlinked(points: float, links: int, text: int) -> float:
    return points * (1 - min(1.0, links / max(1, text)))


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one per line; empty if there is none.

    Every block gives its element points for its length and commas, and every element passes
    half of its points on to the one around it. Points count less the more of an element's
    text is in links, and in surroundings such as menus, forms or what a class name calls a
    sidebar. The element with the most points is part of the article, whatever stands around
    it. All other surroundings are left out.

    The article is the lowest element that holds all elements whose own text has at least a
    fifth of the most points, widened to the ``article`` or ``main`` around it. If there is
    neither, a main heading just beside it is kept, and lists of links in it are not.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.flush()
    # An element comes after the one around it, so one pass goes up the tree and one goes down.
    for node in reversed(page.nodes):
        node.points += node.own
        node.text += node.own_text
        node.links += node.own_links
        if node.parent:
            node.parent.points += node.points / 2
            node.parent.text += node.text
            node.parent.links += node.links
    best: _Node | None = max(page.nodes, key=lambda n: _unlinked(n.points, n.links, n.text))
    while best:
        best.open, best = True, best.parent
    for node in page.nodes:
        node.kept = (node.open or not node.marked) and (node.parent is None or node.parent.kept)

    holders = [node for node in page.nodes if node.kept and node.own_text]
    if not holders:
        return ""
    least = 0.2 * max(_unlinked(n.own, n.own_links, n.own_text) for n in holders)
    for node in holders:
        node.good = int(_unlinked(node.own, node.own_links, node.own_text) >= least)
    total = sum(node.good for node in holders)
    for node in reversed(page.nodes[1:]):
        node.parent.good += node.good
    around = next(node for node in reversed(page.nodes) if node.good == total)
    article: _Node | None = around
    while article and article.tag not in ("article", "main"):
        article = article.parent
    for node in page.nodes:
        node.open = node is (article or around) or node.parent is not None and node.parent.open
    return "\n".join(text for node, text, title in page.blocks if node.kept and (
        node.open and (article or 2 * node.own_links <= node.own_text) or not article and title and node is around.parent))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h.as_py()) for h in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` and ``n_chars`` (code points) of every page; see :func:`main_text`.

    A null or empty page has an empty text. Repeated rows are extracted each. Other
    columns are ignored.
    """
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
