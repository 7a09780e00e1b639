"""The main text of web pages, found by scoring the page's tree.

Every paragraph earns points for its length and its commas, less the share of its text that
is links. It passes them to the element around it, half of them to the next one up, and so
on. The element with the most points holds the article. If it lies in an ``article`` or
``main`` element, all of that is kept; otherwise the best element is kept with those of its
siblings that look like parts of the same text.

What a page marks as a menu, header, footer, sidebar, notice, advert, form, script, style or
reader comment is left out first, by its tag, role or class, and so are lists of links.

Defined cases: a null or empty page, and one without text, gives an empty text. Character
references are decoded once. White space of any length and kind becomes one space, also
between blocks. A text that the markup breaks off, or tags that are never closed, end with
the element around them. A ``<`` before anything but a name, ``/``, ``!`` or ``?`` is text.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadfit.llm.tables import read_table

# A comment, a declaration, or a tag with its attributes; a quoted value may hold ``>``.
MARKUP = re.compile(r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z)))""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noembed", "noframes", "iframe", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
LEFT_OUT = RAW | {"head", "noscript", "template", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "object",
                  "audio", "video", "canvas", "math"}
PARAGRAPHS = {"p", "pre", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "blockquote", "figcaption", "caption", "summary"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "header", "hgroup", "ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "tr",
              "figure", "details", "address", "fieldset", "center"}
BLOCKS = PARAGRAPHS | CONTAINERS | LEFT_OUT
# A new element of the first kind ends an open one of the second, within the third.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

# Words in a class, id or role that mark what does not belong to the article.
MARKS = set("""
    ad ads advert advertisement advertising adsense adslot sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert popup
    modal overlay newsletter subscribe subscription signup login paywall nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar
    topbar masthead footer colophon copyright sidebar aside complementary contentinfo widget related recommended trending share sharing social
    search comment comments disqus replies responses discussion skip
""".split())
# A class with one of these words describes the page around a mark, such as ``has-sidebar``.
AROUND = {"has", "with", "no", "without", "layout"}
TITLES = {"article", "entry", "post", "story", "content"}
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Node:
    """An element with what lies in it; ``texts`` counts from its first to behind its last piece of text."""

    tag: str
    parent: int
    names: str = ""
    out: bool = False
    texts: list[int] = field(default_factory=lambda: [0, 0])
    length: int = 0
    linked: int = 0
    links: int = 0
    own_length: int = 0
    own_linked: int = 0
    commas: int = 0
    points: float = 0.0

    def link_share(self) -> float:
        return self.linked / self.length if self.length else 0.0


def _marked(tag: str, attributes: str, in_article: bool) -> tuple[bool, str]:
    """Whether an element is left out by its attributes, and its class."""
    found = {a.lower(): b or c or d for a, b, c, d in ATTRIBUTE.findall(attributes)}
    names = found.get("class", "")
    if "hidden" in found or found.get("aria-hidden", "").lower() == "true" or HIDDEN.search(found.get("style", "").lower()):
        return True, names
    for name in f"{names} {found.get('id', '')} {found.get('role', '')}".split():
        words = {w.lower() for w in NAME_WORD.findall(name)}
        header = "header" in words and not in_article and not words & TITLES
        if (header or words & MARKS) and not words & AROUND and tag not in ("html", "body", "main"):
            return True, names
    return False, names


def _parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's blocks in order, and its pieces of text with the block of each."""
    nodes, pieces, stack = [Node("html", -1)], [], [0]
    open_tags: dict[str, int] = {}
    link = in_article = at = 0

    def close(depth: int) -> None:
        nonlocal link, in_article
        while len(stack) > depth:
            node = nodes[stack.pop()]
            node.texts[1] = len(pieces)
            open_tags[node.tag] -= 1
            in_article -= node.tag in ("article", "main")
            link = 0 if link > len(stack) else link

    def add(text: str) -> None:
        text = html.unescape(text) if "&" in text else text
        pieces.append((stack[-1], text))
        node, n = nodes[stack[-1]], len(text) - text.count(" ")
        node.own_length += n
        node.own_linked += n if link else 0
        node.commas += text.count(",")

    while found := MARKUP.search(page, at):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, attributes = found[2].lower(), found[3]
        if found[1]:
            if tag == "a":
                link = 0
            elif open_tags.get(tag):
                depth = len(stack) - 1
                while nodes[stack[depth]].tag != tag:
                    depth -= 1
                close(depth)
            if tag in BLOCKS:
                pieces.append((stack[-1], " "))
            continue
        if tag in BLOCKS or tag in EMPTY:
            pieces.append((stack[-1], " "))
        if tag in EMPTY or tag in ("html", "body"):
            continue
        if tag == "a":
            link = len(stack)
            nodes[stack[-1]].links += 1
        marked, names = _marked(tag, attributes, in_article > 0) if len(attributes) > 1 else (False, "")
        if tag not in BLOCKS and not marked:
            continue
        if tag in BLOCKS and open_tags.get("p"):
            close(max(i for i, n in enumerate(stack) if nodes[n].tag == "p"))
        if tag in ENDS:
            ended, within = ENDS[tag]
            for depth in range(len(stack) - 1, 0, -1):
                if nodes[stack[depth]].tag in within:
                    break
                if nodes[stack[depth]].tag in ended:
                    close(depth)
                    break
        out = marked or tag in LEFT_OUT or (tag == "header" and not in_article)
        nodes.append(Node(tag, stack[-1], names, out, [len(pieces), len(pieces)]))
        stack.append(len(nodes) - 1)
        open_tags[tag] = open_tags.get(tag, 0) + 1
        in_article += tag in ("article", "main")
        if tag in RAW:
            end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
    if at < len(page):
        add(page[at:])
    close(1)
    nodes[0].texts[1] = len(pieces)
    return nodes, pieces


def _score(nodes: list[Node]) -> None:
    """Leave out what lies in left-out elements and lists of links, and pass points up."""
    articles = {i for i, n in enumerate(nodes) if n.tag in ("article", "main")}
    for i in sorted(articles, reverse=True):
        while (i := nodes[i].parent) > 0 and i not in articles:
            articles.add(i)
    for i, node in enumerate(nodes[1:], 1):  # some pages are one form
        node.out = nodes[node.parent].out or (node.out and not (node.tag == "form" and i in articles))
    for node in reversed(nodes):
        if node.out:
            continue
        node.length += node.own_length
        node.linked += node.own_linked
        node.out = node.links > 2 and node.link_share() > 0.8 and node.tag in ("ul", "ol", "dl", "div", "section", "table")
        if node.out or node.parent < 0:
            continue
        parent = nodes[node.parent]
        if node.own_length:
            points = (1 + node.commas + node.own_length / 100) * (1 - node.own_linked / node.own_length)
            (parent if node.tag in PARAGRAPHS else node).points += points
        parent.length += node.length
        parent.linked += node.linked
        parent.links += node.links
        parent.points += node.points / 2
    for node in nodes[1:]:
        node.out = node.out or nodes[node.parent].out


def _kept(nodes: list[Node]) -> list[int]:
    """The elements that hold the article, in page order."""
    def worth(i: int) -> float:
        return (nodes[i].points + 25 * (nodes[i].tag in ("article", "main"))) * (1 - nodes[i].link_share())

    best = max((i for i, n in enumerate(nodes) if not n.out and (i == 0 or n.tag not in PARAGRAPHS)), key=worth)
    above, whole = best, {}
    while above > 0:
        whole[nodes[above].tag] = above
        above = nodes[above].parent
    if "article" in whole or "main" in whole:
        return [whole.get("article", whole.get("main"))]

    def belongs(i: int) -> bool:
        node = nodes[i]
        if i == best or node.tag in ("h1", "h2"):
            return True
        alike = node.tag == nodes[best].tag and node.names and node.names == nodes[best].names
        paragraph = node.tag in PARAGRAPHS and node.length > 80
        return node.link_share() < 0.25 and bool(alike or paragraph or node.points >= max(nodes[best].points / 5, 1))

    return [i for i, n in enumerate(nodes) if i == best or (n.parent == nodes[best].parent and i and not n.out and belongs(i))]


def article_text(page: str) -> str:
    """The main text of one page."""
    nodes, pieces = _parse(page)
    _score(nodes)
    return " ".join(" ".join("".join(text for node, text in pieces[slice(*nodes[i].texts)] if not nodes[node].out) for i in _kept(nodes)).split())


@F.arrow_udf(StringType())
def _texts(pages: pa.Array) -> pa.Array:
    return pa.array((article_text(page.as_py() or "") for page in pages), pa.string())


def main_text(column: str = "html") -> Column:
    """The main text of the page in ``column``."""
    return _texts(F.col(column).cast("string"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page with its main text and the number of characters in it."""
    texts = read_table(spark, source_dir, "pages").select("page_id", "url", main_text().alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
