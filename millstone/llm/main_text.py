"""Main text of web pages by scoring the element tree.

Each block of text passes points for its length and its commas to the elements
around it.  An element's points are discounted by the share of its text that
stands in links.  The best container is kept, widened to the article element around
it, with the articles beside it.  On pages without one it is widened as long as that
adds text outside links.  Menus, forms, notices, adverts and reader comments are cut out
wherever they stand.  Where only names in a class, id or role speak for clutter, an element
stays if it holds the article or most of the text.

What an element inherits, and what its parts add up to, is kept with it, so that time
grows with the length of a page, however deep its elements nest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.batches import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select)\b[^>]*+(?<!/)>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+(?:>|\Z)",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"([a-z-]++)\s*+(?:=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++)))?", re.I)
WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)
SKIPPED = frozenset("nav footer aside form button input menu dialog object embed head".split())
# Words in a class or id, and roles, of what is not part of an article.
CLUTTER = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead comment comments disqus respond replies notice notices cookie cookies "
    "consent gdpr popup modal overlay newsletter subscribe signup login share sharing social related recommended widget "
    "toolbar pagination pager search skip complementary contentinfo alert".split()
)
# Words that say nothing about what such an element holds.
PLAIN = frozenset(
    "area bar block body bottom box button buttons container content entry form header inner item items js left link links list "
    "main outer page panel post posts right row section site slot text thread title top unit wrap wrapper".split()
)
CLOSED_BY = {  # an opening tag ends these elements if they are still open
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
SCOPES = frozenset("ul ol dl table article section div body blockquote main".split())
ARTICLES = frozenset(("article", "main"))
WHOLE = frozenset(("html", "body", "article", "main"))  # never clutter themselves
LISTS = frozenset(("ul", "ol", "dl", "table", "div", "section"))
LINKED = 0.5  # share of linked text from which a list is a menu
PROSE = 80  # characters of a block that reads like text


class Element:
    __slots__ = ("block", "chars", "cut", "in_article", "in_link", "linked", "named", "parent", "points", "prose", "tag")

    def __init__(self, tag: str, parent: Element | None, cut: bool = False, named: str = ""):
        self.tag, self.parent, self.cut, self.named = tag, parent, cut, named
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.in_article = tag == "article" or (parent is not None and parent.in_article)
        self.block: Element = parent.block if parent is not None and tag in INLINE else self
        self.points, self.chars, self.linked, self.prose = 0.0, 0, 0, False

    def link_share(self) -> float:
        return self.linked / self.chars if self.chars else 0.0

    def unlinked(self) -> int:
        return self.chars - self.linked

    def above(self) -> Iterator[Element]:
        node: Element | None = self
        while node is not None:
            yield node
            node = node.parent


Block = tuple[str, Element, int]  # text, element, characters in links


def is_clutter(tag: str, attributes: list[tuple[str, str]], in_article: bool) -> bool:
    """True if an element of this kind is never part of an article's text."""
    if tag in SKIPPED or (tag == "header" and not in_article):
        return True
    return tag not in WHOLE and any(
        name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and "display:none" in value.replace(" ", ""))
        for name, value in attributes
    )


def clutter_name(tag: str, attributes: list[tuple[str, str]]) -> str:
    """"sure" if a class, id or role names clutter and nothing else, "maybe" if it has other words too."""
    found = ""
    for name, value in attributes if tag not in WHOLE else ():
        for words in map(WORD.findall, value.split() if name in ("class", "id", "role") else ()):
            if not CLUTTER.isdisjoint(words):
                if all(word in CLUTTER or word in PLAIN for word in words):
                    return "sure"
                found = "maybe"
    return found


def blocks_of(page: str) -> tuple[list[Element], list[Block]]:
    """The page's elements, outer ones first, and its blocks of text."""
    root = Element("html", None)
    here, elements, blocks, parts, linked = root, [root], [], [], 0
    opened = Counter({"html": 1})

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            blocks.append((text, here.block, min(linked, len(text))))
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and not here.cut:
            text = html.unescape(text)
            parts.append(text)
            if here.in_link:
                linked += len(text.strip())

    def close(node: Element) -> None:
        """End ``node`` and all elements in it."""
        nonlocal here
        while node.parent is not None:
            opened[here.tag] -= 1
            ended, here = here, here.parent
            if ended is node:
                break

    at = 0
    for token in TOKEN.finditer(page):
        take(page[at : token.start()])
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if closing:
            if opened[tag]:
                close(next(node for node in here.above() if node.tag == tag))
        elif tag not in VOID and tag not in ("html", "body"):
            ends = CLOSED_BY.get(tag, frozenset()) | (frozenset() if tag in INLINE else {"p"})  # a block ends a paragraph
            if any(opened[other] for other in ends):
                for node in here.above():
                    if node.tag in ends:
                        close(node)
                    elif node.tag in SCOPES:
                        break
            attributes = [(name.lower(), "".join(values).lower()) for name, *values in ATTRIBUTE.findall(token[4] or "")]
            here = Element(tag, here, here.cut or is_clutter(tag, attributes, here.in_article), clutter_name(tag, attributes))
            opened[tag] += 1
            elements.append(here)
    take(page[at:])
    end_block()
    return elements, blocks


def count(elements: list[Element], blocks: list[Block]) -> None:
    """Add up the blocks' characters in all elements around them."""
    for node in elements:
        node.chars, node.linked, node.prose = 0, 0, False
    for text, own, linked in blocks:
        own.chars += len(text)
        own.linked += linked
        own.prose = own.prose or (len(text) >= PROSE and linked < LINKED * len(text))
    for node in reversed(elements):
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.prose = node.parent.prose or node.prose


def within(elements: list[Element], tops: set[int]) -> set[int]:
    """The elements whose ids are in ``tops``, and all elements in them."""
    found = set(tops)
    for node in elements:  # outer ones first
        if id(node.parent) in found:
            found.add(id(node))
    return found


def without_clutter(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """The blocks outside elements whose names speak for clutter and whose text doesn't speak against it."""
    count(elements, blocks)
    filled = [node for node in elements if node.chars]
    if not any(node.named for node in filled):
        return blocks
    # The article is the longest one; without any, all of the page stands for it.
    articles = [n for n in filled if n.tag == "article"] or [n for n in filled if n.tag == "main"] or elements[:1]
    article = max(articles, key=Element.unlinked)
    around, inside = {id(node) for node in article.above()}, within(elements, {id(article)})

    def stays(node: Element) -> bool:
        if not node.named or id(node) in around:
            return True
        most = 2 * node.unlinked() > article.unlinked()
        return id(node) in inside and (most or (node.named == "maybe" and node.prose))

    left = within(elements, {id(node) for node in filled if not stays(node)})
    return [block for block in blocks if id(block[1]) not in left]


def extract(page: str | None) -> str:
    """The main text, one line for each block; empty if the page has none."""
    elements, blocks = blocks_of(page or "")
    blocks = without_clutter(elements, blocks)
    count(elements, blocks)
    # Outside articles, a list or section that is mostly links is a menu.
    menus = within(elements, {
        id(node) for node in elements if node.tag in LISTS and not node.in_article and node.link_share() > LINKED})
    blocks = [block for block in blocks if id(block[1]) not in menus]
    if not blocks:
        return ""
    for text, own, _ in blocks:
        points = 1 + text.count(",") + text.count("，") + min(len(text) / 100, 3)
        holder = own.parent if own.tag not in SCOPES and own.parent else own
        for node, share in zip(holder.above(), (1, 0.5), strict=False):
            node.points += share * points
    best = max((node for node in elements if node.points), key=lambda node: node.points * (1 - node.link_share()))
    wider = [node for node in best.above() if node.tag in ARTICLES]
    if wider:
        top = wider[-1]
        beside = (node for node in elements if node.tag == "article" and node.parent is top.parent and node.link_share() < LINKED)
        kept = {id(top), *map(id, beside)}
    else:
        count(elements, blocks)
        for node in best.above():
            if node.unlinked() > best.unlinked():
                best = node
        kept = {id(best)}
    inside = within(elements, kept)
    return "\n".join(text for text, own, _ in blocks if id(own) in inside)


def main_text(page: Column) -> Column:
    """The main text of a column of HTML pages; null and empty pages give an empty text."""

    @F.arrow_udf("string")
    def text(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([extract(page.as_py()) for page in batch], pa.string())

    return text(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
