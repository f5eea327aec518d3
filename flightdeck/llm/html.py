"""Main text of web pages by wrapper induction.

Pages of one host are made from one or a few templates.  Counting over all distinct pages
of the host shows what those are: text that most pages have at the same place is constant,
and the part that holds nearly all text of the pages that have it is the main slot.  The
main text is what a page has in its main slot, less constant text and the parts that say
of themselves that they are navigation, advertising, forms or comments.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import map_texts
from flightdeck.session import stored

#: Templates are sent to all tasks up to so many bytes in total; beyond, pages are joined to them.
BROADCAST_BYTES = 32 << 20

#: Share of the text around it that a main slot holds, over all pages that have it.
MAIN_SHARE = 0.8

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
AROUND_P = BLOCKS - {"p"}
#: What an opening tag ends if it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that never hold main text.
APART = {
    "head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "nav", "header", "footer", "aside",
    "menu", "form", "button", "select", "textarea", "input", "label", "dialog",
}
#: Words in class, id and role that name such parts.
APART_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "header", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "related", "replies", "reply", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
    "complementary", "contentinfo", "search", "modal", "alert", "gdpr", "responses", "discussion",
}
#: Elements that such words only describe, as in ``<body class="no-sidebar">``.
WHOLE = {"html", "body", "main", "article"}
#: Elements that the main text starts with.
LEADS = {"main", "article", "h1"}


@dataclass(eq=False)
class Node:
    tag: str
    name: str = ""  #: class, id and role
    children: list[Node | str] = field(default_factory=list)
    place: int = 0  #: code of the tags and names from the root; 0 if the node holds no main text
    spot: int = 0  #: the same, with the number of the node among its equals
    size: int = 0  #: characters of text that may be main text
    within: bool = False  #: whether it is an article or in one
    main: bool = False  #: whether it is a main slot
    length: int = 0  #: characters in it; while it is open, those before it
    leads: bool = False  #: whether it holds the first main element, article or main heading


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("")
        self.open = [self.root]
        self.tags: defaultdict[str, int] = defaultdict(int)  # how many are open
        self.length = 0

    def updatepos(self, i, j):
        return j  # line numbers are not needed

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS and self.tags["p"]:
            self._end("p", AROUND_P)
        if tag in CLOSES:
            while self.open[-1].tag in CLOSES[tag]:
                self._close(len(self.open) - 1)
        if tag in LEADS and not self.root.leads:
            for above in self.open:
                above.leads = True
        name = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        if any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs):
            name += " popup"
        node = Node(tag, name, length=self.length)
        self.open[-1].children.append(node)
        if tag in VOID:
            node.length = 0
        else:
            self.open.append(node)
            self.tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.open[-1].tag == tag and tag in ("svg", "path"):
            self._close(len(self.open) - 1)

    def _close(self, first):
        """Close the open elements from the ``first`` on."""
        for node in self.open[first:]:
            node.length = self.length - node.length
            self.tags[node.tag] -= 1
        del self.open[first:]

    def _end(self, tag, barrier=frozenset()):
        if not self.tags[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                self._close(k)
                return
            if self.open[k].tag in barrier:
                return

    def handle_endtag(self, tag):
        # An inline end tag never closes the block around it.
        self._end(tag, frozenset() if tag in BLOCKS or tag in APART else BLOCKS)

    def handle_data(self, data):
        if data:
            self.open[-1].children.append(data)
            if self.open[-1].tag not in ("script", "style"):
                self.length += len(data)


def parse(html: str | None) -> Node:
    """The tree of a page; unclosed and stray tags are tolerated."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    builder._close(0)
    return builder.root


@lru_cache(1 << 14)
def _named_apart(name: str) -> bool:
    words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
    return bool(APART_WORDS & words) and not {"related", "work"} <= words


def apart(node: Node, page: Node) -> bool:
    """Whether a node says of itself that it holds no main text.

    The words in its name are only a hint.  They say nothing about elements that stand for
    the page or its text, nor about one that holds most text and the start of the main text."""
    if node.tag in APART:
        return True
    if not node.name or node.tag in WHOLE or not _named_apart(node.name):
        return False
    return 2 * node.length <= page.length or (page.leads and not node.leads)


def _code(*parts: int | str) -> int:
    """A 64-bit code, the same in every process and never 0."""
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode(), digest_size=8).digest(), "little", signed=True) or 1


@lru_cache(1 << 16)
def _below(above: int, tag: str, name: str, number: int = 0) -> int:
    """The code of a node's place, or with its ``number`` among its equals of its spot."""
    return _code(above, tag, re.sub(r"[0-9]+", "0", name), number)


def survey(html: str | None) -> list[Node]:
    """The nodes of a page that may hold main text, parents first, with place and size.

    Numbers in names are left out of places, as they often count pages."""
    root = parse(html)
    root.place = root.spot = 1
    nodes, parents = [root], [root]
    for node in nodes:
        equals: dict[int, int] = {}
        for child in node.children:
            if isinstance(child, str):
                node.size += len(" ".join(child.split()))
            elif not apart(child, root) or (node.within and child.tag == "header" and not child.name):
                child.place = _below(node.place, child.tag, child.name)
                equals[child.place] = number = equals.get(child.place, 0) + 1
                child.spot = _below(node.spot, child.tag, child.name, number)
                child.within = node.within or child.tag in ("article", "main")
                nodes.append(child)
                parents.append(node)
    for node, parent in zip(nodes[:0:-1], parents[:0:-1]):
        parent.size += node.size
    return nodes


def _text_code(node: Node, text: str) -> int:
    return _code(node.place, " ".join(text.split()))


def _only_article(node: Node) -> Node | None:
    """The child that is the only article among a node's children."""
    articles = [c for c in node.children if isinstance(c, Node) and c.place and c.tag in ("article", "main")]
    return articles[0] if len(articles) == 1 else None


def marks(html: str) -> dict[int, tuple[int, int]]:
    """What a page tells of its template: the code of each text at its place, with zeros, and of
    each block, with the text that speaks for it as the main slot and all text of its parent.
    Texts in articles are marked by a -1.

    The only article has all text for it.  Beside it or a main heading, a block has none."""
    found = {0: (0, 0)}
    for node in survey(html):
        own = (-1 if node.within else 0, 0)
        found.update((_text_code(node, c), own) for c in node.children if isinstance(c, str) and c.strip())
        if node.tag == "article" or not node.size:
            continue
        inner = [c for c in node.children if isinstance(c, Node) and c.place]
        article, headings = _only_article(node), [c for c in inner if c.tag == "h1"]
        for c in inner:
            if c.tag in BLOCKS and c.tag != "p":
                beside = article or any(h is not c for h in headings)
                found[c.spot] = (node.size if c is article else 0 if beside else c.size, node.size)
    return found


def _mark_main(root: Node, template: frozenset[int]) -> None:
    """Mark the main slots of a page, from the top: a part is entered if the template has it as
    main slot and it is the only article or holds at least half of the text on this page too."""
    left = [root]
    while left:
        node = left.pop()
        slots = [c for c in node.children if isinstance(c, Node) and c.spot in template]
        if slots and (slots == [_only_article(node)] or 2 * sum(c.size for c in slots) >= node.size):
            left += slots
        else:
            node.main = True


def _leaves(root: Node, template: frozenset[int]) -> Iterator[tuple[str, bool, bool] | None]:
    """Text, whether the template has it, and whether it lies in a main slot; None between blocks."""
    left: list[tuple[Node | str | None, Node, bool]] = [(root, root, False)]
    while left:
        item, parent, inside = left.pop()
        if item is None:
            yield None
        elif isinstance(item, str):
            yield item, bool(item.strip()) and _text_code(parent, item) in template, inside
        elif item.tag == "br":
            yield " ", True, inside
        elif item.place:
            if block := item.tag in BLOCKS or item.tag == "header":
                yield None
                left.append((None, item, inside))
            left += [(c, item, inside or item.main) for c in reversed(item.children)]


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The main text of a page, given the codes of its host's constant texts and main slots."""
    root = survey(html)[0]
    _mark_main(root, template)
    blocks: list[tuple[str, bool, bool]] = []
    text: list[str] = []
    constant, inside = True, root.main
    for leaf in [*_leaves(root, template), None]:
        if leaf is not None:
            text.append(leaf[0])
            if leaf[0].strip():
                constant, inside = constant and leaf[1], leaf[2]
        elif text:
            if own := " ".join("".join(text).split()):
                blocks.append((own, constant, inside))
            text, constant = [], True
    if not any(inside for _, _, inside in blocks):  # a page of another make
        blocks = [(own, constant, True) for own, constant, _ in blocks]
    return "\n\n".join(own for own, constant, inside in blocks if inside and not constant)


def learn_templates(pages: DataFrame) -> DataFrame:
    """``_host`` and ``_template``, the codes of constant texts and main slots, from all
    distinct pages with ``_host`` and ``html``.

    A text is constant if at least three pages and more than half of the host's pages have
    it at the same place; in an article, which may be copied, nineteen in twenty.  Slots that fewer than one page in a hundred has are left out, so
    that a template stays small; nothing is dropped beside them."""
    kind = pa.struct([("code", pa.int64()), ("part", pa.int64()), ("whole", pa.int64())])

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [marks(html) for html in batch.column("html").to_pylist()]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        rows = np.array([(code, *sizes) for own in found for code, sizes in own.items()], np.int64).reshape(-1, 3)
        return [pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], fields=list(kind)))]

    told = pages.where("html <> ''").select("_host", "html", F.xxhash64("html").alias("_page"))
    told = map_texts(told, ["_host", "_page"], "_marks array<struct<code: long, part: long, whole: long>>", run, ("html",))
    told = told.groupBy("_host", "_page").agg(F.first("_marks").alias("_marks")).select("_host", F.inline("_marks"))
    told = told.groupBy("_host", "code").agg(F.count("*").alias("n"), F.sum("part").alias("part"), F.sum("whole").alias("whole"))
    slot = (F.col("whole") > 0) & (F.col("part") >= MAIN_SHARE * F.col("whole"))
    told = stored(told.where((F.col("code") == 0) | slot | ((F.col("whole") == 0) & (F.col("n") >= 3))), "page-marks")
    number = told.where("code = 0").select("_host", F.col("n").alias("pages"))
    told = told.where("code <> 0").join(number, "_host").where("if(whole > 0, 100 * n >= pages, if(part < 0, 20 * n >= 19 * pages, 2 * n > pages))")
    return told.groupBy("_host").agg(F.collect_list("code").alias("_template"))


def extract_text(pages: DataFrame, keep: list[str] | None = None, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add ``text``, the main text of each page, to ``pages`` with ``url`` and ``html``.

    Templates are learned by host from all its distinct pages, see :func:`learn_templates`.
    White space within a block becomes one space, blocks are joined by an empty line, and
    character references are decoded.  Null or empty pages, and pages without main text,
    give an empty text.  Pages with a null URL are treated as one host.  A column ``text``
    is replaced; ``keep`` names the columns to return, all by default."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    keep = list(pages.columns) if keep is None else keep
    pages = pages.withColumn("_host", F.xxhash64(host))
    templates = stored(learn_templates(pages), "page-templates")
    size = 8 * (templates.agg(F.sum(F.size("_template"))).first()[0] or 0)
    if size <= broadcast_bytes:
        known = pages.sparkSession.sparkContext.broadcast({h: np.array(t, np.int64) for h, t in templates.collect()})
        reads = ("html", "_host")
    else:
        known, reads = None, ("html", "_host", "_template")
        pages = pages.join(templates, "_host", "left")
    loaded: dict[int, frozenset[int]] = {}

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = []
        for k, (html, own) in enumerate(zip(batch.column("html").to_pylist(), batch.column("_host").to_pylist())):
            if own not in loaded:
                if len(loaded) >= 1000:
                    loaded.clear()
                codes = known.value.get(own, np.zeros(0, np.int64)).tolist() if known else batch.column("_template")[k].as_py()
                loaded[own] = frozenset(codes or ())
            texts.append(main_text(html, loaded[own]) if html else "")
        return [pa.array(texts, pa.string())]

    return map_texts(pages, keep, "text string", run, reads)
