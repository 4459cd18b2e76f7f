"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered where
much of its text is links. An element is dense if it is at least as dense as the
thinnest one on the way from the densest one up to the body. Each dense element
gives the part of it whose children have the largest sum of densities, and the
article is what holds all these parts: one element on a plain page, several where
an article has sections, lists or tables.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements whose text is never part of an article.
SKIPPED = frozenset(
    "aside button datalist dialog embed footer form frameset head iframe input label map menu nav noframes noscript object option select svg template textarea title video audio canvas".split()
)
RAW = frozenset("script style".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Parts of a class, id or role that mark what isn't the article.
ASIDE = frozenset(
    "ad ads banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer masthead menu modal newsletter notice pagination "
    "popup related search share sharing sidebar social subscribe toolbar widget".split()
)
ASIDE_BEGINNINGS = ("advert", "nav", "promo", "sponsor")
COMMENTS = frozenset("comment comments disqus replies".split())
# Beside one of these parts the others only tell what a page has or lacks.
STATES = frozenset("closed count disabled enabled free has hidden hide no not off on open show with without".split())
ARTICLES = ("article", "main")
# Elements that a start tag of the given name closes if they are open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# An open element of these names is out of reach of CLOSES and of end tags.
SCOPES = frozenset("article body div dl html main ol section table td th ul".split())

_QUOTED = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>"
_UNQUOTED = r"[^>]*(?:>|\Z)"


def _token(end: str) -> re.Pattern[str]:
    """Comments, scripts, styles and tags; end is what a tag may hold after its name."""
    return re.compile(
        rf"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b{end}.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*(?:>|\Z)|"
        rf"<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?:(?P<attributes>{end})|(?P<broken>))",
        re.I | re.S,
    )


_TOKEN, _BROKEN_TOKEN = _token(_QUOTED), _token(_UNQUOTED)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PARTS = re.compile(r"[\s_-]+")


def _tokens(page: str) -> Iterator[re.Match[str]]:
    """The page's tokens. From the first tag on whose quotes have no end, quotes mean nothing."""
    pattern, at = _TOKEN, 0
    while token := pattern.search(page, at):
        if token["broken"] is not None:
            pattern = _BROKEN_TOKEN
            continue
        yield token
        at = token.end()


def _marks(attributes: str) -> frozenset[str]:
    """The parts of names in ASIDE and COMMENTS, with beginnings for names in ASIDE_BEGINNINGS."""
    found: set[str] = set()
    for names in _NAMES.findall(attributes):
        for name in "".join(names).lower().split():
            parts = set(_PARTS.split(name))
            if not parts & STATES:
                found |= parts & (ASIDE | COMMENTS)
                found |= {p for p in parts if p.startswith(ASIDE_BEGINNINGS)}
    return frozenset(found)


@dataclass
class Element:
    name: str
    parent: Element | None
    skipped: bool
    # What its names say that it is, if not part of the article.
    marks: frozenset[str] = frozenset()
    # Names of open elements, itself included, up to the next one in SCOPES.
    within: frozenset[str] = frozenset()
    in_article: bool = False
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    children: list[Element | str] = field(default_factory=list)
    density: float = 0.0
    # The element in this one, or itself, whose children have the largest sum.
    fullest: Element | None = None
    rank: tuple[float, int] = (0.0, 0)
    is_part: bool = False
    parts: int = 0


def parse(page: str) -> Element:
    """The page's elements as a tree. Unclosed and misnested tags are mended
    the way browsers do it for paragraphs, lists and tables."""
    root = open_ = Element("html", None, False)
    at, opened = 0, Counter()
    for token in _tokens(page):
        if token.start() > at:
            open_.children.append(html.unescape(page[at : token.start()]))
        at, name = token.end(), (token["name"] or "").lower()
        if not name or name in ("html", "body") and token["end"]:
            continue
        closes = {name} if token["end"] else CLOSES.get(name, set() if name in INLINE else {"p"})
        if opened[name] if token["end"] and name in SCOPES else closes & open_.within:
            while open_.name not in closes:
                opened[open_.name] -= 1
                open_ = open_.parent
            opened[open_.name] -= 1
            open_ = open_.parent
        if token["end"]:
            continue
        marks = frozenset() if name in ("html", "body", *ARTICLES) else _marks(token["attributes"])
        skipped = open_.skipped or name == "header" and not open_.in_article or name in SKIPPED or bool(marks & COMMENTS)
        element = Element(name, open_, skipped, marks)
        open_.children.append(element)
        if name not in VOID:
            element.within = frozenset({name}) if name in SCOPES else open_.within if name in open_.within else open_.within | {name}
            element.in_article = open_.in_article or name in ARTICLES
            opened[name] += 1
            open_ = element
    if at < len(page):
        open_.children.append(html.unescape(page[at:]))
    _skip_marked(root)
    return root


def _skip_marked(root: Element) -> None:
    """Skip elements by their names. A name speaks of the page's layout if its element holds most of
    the text outside of links and no article or main heading stands elsewhere."""
    nodes = _elements(root)
    if not any(n.marks for n in nodes):
        return
    held = {id(n): [sum(len(c.strip()) for c in n.children if isinstance(c, str)), n.name in ("h1", *ARTICLES)] for n in nodes}
    for node in reversed(nodes[1:]):
        chars, heads = held[id(node)]
        held[id(node.parent)][0] += 0 if node.name == "a" else chars
        held[id(node.parent)][1] += heads
    chars, heads = held[id(root)]
    for node in nodes:
        node.skipped = bool(node.marks) and (2 * held[id(node)][0] <= chars or held[id(node)][1] < heads)


def _inside(node: Element | None, names: tuple[str, ...]) -> bool:
    while node and node.name not in names:
        node = node.parent
    return node is not None


def _inner(node: Element) -> list[Element]:
    return [c for c in node.children if isinstance(c, Element) and not c.skipped]


def _elements(root: Element) -> list[Element]:
    """All elements that aren't skipped, parents before their children."""
    found = [root]
    for node in found:
        found += _inner(node)
    return found


def measure(root: Element) -> list[Element]:
    """Set the densities of all elements that aren't skipped and return them."""
    nodes = _elements(root)
    for node in reversed(nodes):
        node.chars += sum(len(" ".join(c.split())) for c in node.children if isinstance(c, str))
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            node.parent.chars += node.chars
            node.parent.tags += node.tags + 1
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
    for node in nodes:
        if node.chars:
            tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars * links / plain + root.link_chars * node.chars / max(root.chars, 1) + math.e)
            node.density = node.chars / tags * math.log(max(node.chars * tags / (links * link_tags), 1.0) + 1) / math.log(base + 1)
    return nodes


def article(root: Element) -> Element:
    """The smallest element that holds all dense parts of the page. Blocks
    between the parts, such as headings and short paragraphs, belong to it; those
    that are mostly links are marked as skipped, unless they are in an <article>.
    """
    nodes = measure(root)
    node = max((n for n in nodes if n.name not in INLINE), key=lambda n: n.density)
    threshold = node.density
    while node.parent:
        node = node.parent
        threshold = min(threshold, node.density)
    for node in reversed(nodes):
        inner = _inner(node)
        node.fullest = max((c.fullest for c in inner if c.fullest), key=lambda n: n.rank, default=None)
        if node.name not in INLINE and node.density >= threshold:
            node.rank = max(sum(c.density for c in inner if c.name not in INLINE), node.density), node.chars
            if not node.fullest or node.rank >= node.fullest.rank:
                node.fullest = node
            node.fullest.is_part = True
    for node in reversed(nodes):
        node.parts = node.is_part + sum(c.parts for c in _inner(node))
    top = root
    while not top.is_part and (only := [c for c in _inner(top) if c.parts == root.parts]):
        top = only[0]
    around = [] if _inside(top, ("article",)) else [top]
    for node in around:
        for child in [] if node.is_part else _inner(node):
            if child.parts:
                around.append(child)
            elif child.name not in INLINE and 2 * child.link_chars > child.chars:
                child.skipped = True
    return top


def text_of(element: Element) -> str:
    """The blocks of an element in order, one to a line. White space within a
    block becomes one space."""
    blocks: list[list[str]] = [[]]
    stack: list[Element | str | None] = [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            blocks[-1].append(node)
        elif node is None or node.name not in INLINE:
            blocks.append([])
        if isinstance(node, Element) and not node.skipped:
            if node.name == "br":
                blocks[-1].append(" ")
            if node.name not in INLINE:
                stack.append(None)
            stack.extend(reversed(node.children))
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def main_text(page: str | None) -> str:
    """The article of a page; empty for a null or empty page and where there is
    no text outside of skipped elements."""
    return text_of(article(parse(page))) if page else ""


def extract_text(page: Column) -> Column:
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its number of characters."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    texts = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
