"""The main text of web pages by composite text density.

A page's tags are read into a tree.  Every node gets the number of characters
and tags below it, of link characters and of link tags.  Its density is the
characters per tag, adjusted so that text inside links counts against it.  The
density sum of a node adds up its children's densities.  The node with the
largest sum marks the article's centre; the smallest density on the path from
the body to it is the threshold, and the highest node on that path whose own
density reaches the threshold without taking in the page's furniture is the
article.

Elements that never belong to an article (menus, page headers and footers,
sidebars, forms, scripts, styles, hidden parts and blocks with such a role) are left out
beforehand, so they neither count nor appear.  So are blocks whose class or id names them
as furniture, such as ``reader-comments``, ``cookie-consent`` or ``ad-banner``, however long
they are; only a block that holds all of the page's ``main`` or ``article`` elements stays.

Other names, such as widget, social or promo, also stand on blocks that hold the article.
They count only where the page's structure agrees: the block is mostly links, or the
article's centre lies outside of it.

The text has one line per block.  Character references are decoded and white
space inside a block becomes one space.

Defined results: null, empty and text-free pages give an empty text.  Tags left
open are closed where their parent ends; text outside of any tag counts as the
body's.  Repeated rows give equal texts.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select|math|object|noframes|xmp)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")
#: Layout flags such as ``has-sidebar`` say what a page has, not what the element is.
_LAYOUT_FLAG = re.compile(r"(?<!\S)(?:has|with|no|without)[-_]\S*", re.I)

#: Attributes that name an element.
_NAMING = frozenset(["class", "id", "data-role", "data-component"])
#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are part of the line they stand in.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark output q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of an article.
_FURNITURE = frozenset("nav footer aside form button menu dialog head input fieldset audio video canvas map".split())
_FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar form".split())
#: Words for the box that something stands in.
_BOX_WORDS = frozenset("area block body box container content inner item list outer section slot thread unit wrap wrapper".split())
#: Words that name furniture when a class or id ends with them, boxes aside.
_FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsored cookie cookies consent gdpr newsletter subscribe signup login nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar sidebars footer masthead topbar comment comments disqus replies respond pagination pager "
    "toolbar popup modal overlay copyright disclaimer outbrain taboola".split()
)
#: Words that name furniture together with one of those, and may name it alone.
_FURNITURE_WORDS = _FURNITURE_NAMES | frozenset(
    "sponsor promo promotion banner notice notices subscription rail share sharing social related recommended recommendations widget widgets skip".split()
)
#: Of these, words that page builders give to every block; only links tell furniture.
_BLOCK_WORDS = frozenset(["widget", "widgets"])
#: An opening tag that ends an open element of these names.
_CLOSES = {
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "tbody": {"tr", "td", "th", "thead", "tbody"}, "tfoot": {"tr", "td", "th", "tbody"},
}
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
_SCOPE = frozenset("ul ol dl table body html article section div td th blockquote main aside header footer nav form".split())


class _Node:
    __slots__ = ("name", "children", "parent", "skip", "named", "outright", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, parent: _Node | None, skip: bool = False) -> None:
        self.name, self.parent, self.skip, self.children = name, parent, skip, []
        self.named: set[str] = set()
        self.outright = False
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _is_furniture(name: str, attributes: str, inside_article: bool) -> bool:
    if name in _FURNITURE or name == "header" and not inside_article:
        return True
    if not attributes or name in ("body", "html", "article", "main"):
        return False
    for found in _ATTRIBUTE.finditer(attributes):
        key, value = found[1].lower(), found[2] or found[3] or found[4] or ""
        if key == "role" and value.strip().lower() in _FURNITURE_ROLES:
            return True
        elif key == "hidden" or key == "aria-hidden" and value.lower() == "true":
            return True
        elif key == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return True
    return False


def _furniture_words(name: str, attributes: str) -> tuple[set[str], bool]:
    """Words in an element's class or id that may name furniture, and whether one of its names does outright."""
    if not attributes or name in ("body", "html", "article", "main"):
        return set(), False
    named, outright = set(), False
    for value in [f[2] or f[3] or f[4] or "" for f in _ATTRIBUTE.finditer(attributes) if f[1].lower() in _NAMING]:
        for one in _LAYOUT_FLAG.sub("", value).split():
            words = [w for w in (w.lower() for w in _WORDS.findall(one)) if w not in _BOX_WORDS]
            found = _FURNITURE_WORDS.intersection(words)
            named |= found
            outright |= bool(found) and (words[-1] in _FURNITURE_NAMES or len(found) == len(set(words)) and not found.isdisjoint(_FURNITURE_NAMES))
    return named, outright


def _parse(html: str) -> _Node:
    root = _Node("body", None)
    at, position = root, 0
    for token in _TOKEN.finditer(html):
        if token.start() > position and not at.skip:
            at.children.append(html[position : token.start()])
        position = token.end()
        name = token[3]
        if name is None:
            continue
        name = name.lower()
        if token[2]:
            node = at
            while node is not root and node.name != name:
                node = node.parent
            if node is not root:
                at = node.parent
            elif name == "p" or name == "br":
                at.children.append(_Node("br", at, at.skip))
            continue
        if name in ("html", "body"):
            continue
        closes = _CLOSES.get(name, frozenset())
        if name in _ENDS_PARAGRAPH:
            closes = closes | {"p"}
        if closes:
            node = at
            while node is not root and (node.name in closes or node.name not in _SCOPE):
                if node.name in closes:
                    at = node.parent
                node = node.parent
        inside = False
        node = at
        while name == "header" and node is not None and not inside:
            inside, node = node.name in ("article", "main"), node.parent
        new = _Node(name, at, at.skip or _is_furniture(name, token[4], inside))
        if not new.skip:
            new.named, new.outright = _furniture_words(name, token[4])
        at.children.append(new)
        if name not in _VOID and not token[4].endswith("/") or name not in _VOID and name in _SCOPE:
            at = new
    if position < len(html) and not at.skip:
        at.children.append(html[position:])
    return root


def _count(root: _Node) -> list[_Node]:
    """Counts characters, tags and links from the leaves up; all nodes, each before its children."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(c for c in node.children if isinstance(c, _Node) and not c.skip)
    for node in reversed(order):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child) - child.count(" ")
            elif not child.skip:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    return order


def _drop_outright(root: _Node, order: list[_Node]) -> None:
    """Leaves out elements that their name calls furniture, but for those that hold all of the page's articles."""
    articles = {id(n): int(n.name in ("main", "article")) for n in order}
    for node in reversed(order[1:]):
        articles[id(node.parent)] += articles[id(node)]
    for node in order:
        node.skip = node.skip or node.outright and not 0 < articles[id(node)] == articles[id(root)]


def _drop_named(root: _Node) -> None:
    """Leaves out elements with a furniture word that are mostly links or do not hold the article's centre."""
    path, node = set(), _centre(root)
    while node is not None:
        path.add(id(node))
        node = node.parent
    stack: list[tuple[_Node, frozenset[str]]] = [(root, _BLOCK_WORDS)]
    while stack:
        node, of_article = stack.pop()
        if node.named:
            central = id(node) in path
            if 2 * node.link_chars > node.chars or not central and node.named - of_article:
                node.skip = True
                continue
            # Parts of a block that holds the article often repeat its name.
            of_article = of_article | node.named if central else of_article
        stack.extend((c, of_article) for c in node.children if isinstance(c, _Node) and not c.skip)


def _measure(root: _Node) -> None:
    """Leaves out the furniture that names and structure agree on, then finds the densities of every node."""
    order = _count(root)
    if any(node.outright for node in order):
        _drop_outright(root, order)
        order = _count(root)
        if not root.chars:
            # The names cannot be right: nothing else is on the page.
            for node in _outright(root):
                node.skip, node.named = False, set()
            order = _count(root)
    _weigh(root, order)
    if any(node.named for node in order):
        _drop_named(root)
        _weigh(root, _count(root))


def _outright(root: _Node) -> list[_Node]:
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.outright:
            found.append(node)
        stack.extend(c for c in node.children if isinstance(c, _Node))
    return found


def _weigh(root: _Node, order: list[_Node]) -> None:
    """Densities and their sums from the leaves up."""
    whole = root.link_chars / max(root.chars, 1)
    for node in reversed(order):
        node.density = 0.0
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            links, link_tags = max(node.link_chars, 1), max(node.link_tags, 1)
            base = log(node.chars * links / plain + whole * node.chars + e)
            density = node.chars / max(node.tags, 1)
            inner = node.chars * max(node.tags, 1) / (links * link_tags)
            node.density = density * max(log(max(inner, 1.0)), 0.0) / base
        node.total = sum(c.density for c in node.children if isinstance(c, _Node) and not c.skip)
        node.total += sum(len(c) for c in node.children if isinstance(c, str) and not c.isspace()) / max(node.tags, 1)


def _centre(root: _Node) -> _Node:
    """The node with the largest density sum."""
    best, stack = root, [root]
    while stack:
        node = stack.pop()
        if node.total > best.total:
            best = node
        stack.extend(c for c in reversed(node.children) if isinstance(c, _Node) and not c.skip)
    return best


def _article(root: _Node) -> _Node:
    best = _centre(root)
    path, node = [], best
    while node is not None:
        path.append(node)
        node = node.parent
    threshold = min(n.density for n in path)
    # From the centre up: a parent joins while the text it adds is as dense as the path's thinnest part.
    chosen = best
    for parent in path[1:]:
        chars, tags = parent.chars - chosen.chars, parent.tags - chosen.tags
        links = parent.link_chars - chosen.link_chars
        if chars and (chars - 2 * links) / max(tags, 1) < min(threshold, 3.0):
            break
        chosen = parent
    return chosen


def _lines(top: _Node) -> str:
    lines: list[str] = []
    line: list[str] = []

    def end() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            lines.append(text)
        line.clear()

    stack: list = [top]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            line.append(item)
        elif not item.skip:
            if item.name not in _INLINE:
                end()
                stack.append(None)
            stack.extend(reversed(item.children))
    end()
    return "\n".join(lines)


def main_text(html: str | None) -> str:
    """The article's text, one line per block; empty if the page has none."""
    if not html:
        return ""
    root = _parse(html)
    _measure(root)
    return _lines(_article(root)) if root.chars else ""


def extracted_text(html: Column) -> Column:
    """The main text of a column of web pages."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    return of(html)


def page_texts(spark, data_dir: str) -> DataFrame:
    """Every page's main text."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", extracted_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
