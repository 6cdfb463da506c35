"""Main text of web pages by composite text density.

Every element's density is its characters per tag, lowered by the share of
them that lies in links. The element whose children's densities sum to most
holds the article. Boxes beside it join if they are as dense as the sparsest
element between the article and the body, and so do headings and paragraphs
beside it; lists of mere links inside it leave.
"""

from __future__ import annotations

import html
import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, tags and declarations.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>|<[!?][^>]*>", re.S)
# Elements nest as deep as browsers let them; what lies deeper becomes a sibling.
DEEPEST = 512
# Elements whose content is no text of the page.
RAW = frozenset("script style textarea title noscript template iframe svg object annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br"
    " math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot msub msup msubsup munder mover munderover mtable mtr mtd mstyle mpadded mfenced".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Elements that can hold a whole article, or a whole box beside it.
BOXES = frozenset("body div article main section center td".split())
LISTS = frozenset("ul ol dl menu table".split())
# Elements that end an open paragraph.
ENDS_PARAGRAPH = HEADINGS | LISTS | frozenset(
    "address article aside blockquote center details dialog dir div fieldset figcaption figure footer form header hr main nav p pre search section".split()
)
# Elements that a new element of the same kind closes, up to the given border.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
BOILERPLATE = frozenset("nav footer aside form button select dialog menu head".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
COMMENTS = r"comments?|replies|disqus"
NAMES = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|signup|popup|modal|overlay"
    r"|nav|navbar|navigation|menu|breadcrumbs?|sidebar|widget|related|recommended|share|sharing|social"
    rf"|footer|masthead|toolbar|pagination|pager|skip|hidden|{COMMENTS}"
)
NAMED = re.compile(rf"(?:^|[\s_-])(?:{NAMES})(?:$|[\s_-])", re.I)
# An id may also be the anchor of a chapter, made from its heading, so all its words must tell of page furniture.
PLACES = r"site|page|main|top|bottom|left|right|post|wrap|wrapper|container|box|bar|list|section|area|block|\d+"
IDENTIFIED = re.compile(rf"(?:(?:{PLACES})[_-])*(?:{NAMES})(?:[_-](?:{NAMES}|{PLACES}))*", re.I)
CHAPTER_IDENTIFIED = re.compile(rf"(?:{COMMENTS})(?:[_-](?:{PLACES}))*", re.I)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")


class Element:
    __slots__ = ("tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "links", "density", "total", "skipped", "chosen", "depth")

    def __init__(self, tag: str, parent: Element | None, skipped: bool = False):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.parts: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = self.links = 0
        self.density = self.total = 0.0
        self.chosen = False
        self.depth = parent.depth + 1 if parent else 0


def is_boilerplate(tag: str, attributes: str, within: Element) -> bool:
    """Whether an element's name, role, class or id says that it is no part of an article."""
    if tag in BOILERPLATE or tag in RAW:
        return True
    if tag == "header":
        return not _inside(within, "article", "main")
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}
    if "hidden" in found or found.get("role", "").lower() in ROLES:
        return True
    if tag in HEADINGS:
        return False
    by_id = CHAPTER_IDENTIFIED if tag == "section" else IDENTIFIED
    return bool(NAMED.search(found.get("class", "")) or by_id.fullmatch(found.get("id", "")))


def _inside(element: Element | None, *tags: str) -> bool:
    """Whether an element or one around it has one of the tags."""
    while element and element.tag not in tags:
        element = element.parent
    return element is not None


def parse(page: str) -> list[Element]:
    """All elements of a page in order, the root first; unclosed elements end with what holds them."""
    root = at = Element("body", None)
    elements, place, last = [root], 0, page.rfind(">") + 1
    while True:
        token = TOKEN.search(page, place, last)
        text = page[place : token.start()] if token else page[place:].partition("<!--")[0]
        if text:
            at.parts.append(text)
        if not token:
            return elements
        place = token.end()
        closing, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            open_element = at
            while open_element and open_element.tag != tag:
                open_element = open_element.parent
            if open_element and open_element is not root:
                at = open_element.parent
            continue
        if tag in ("html", "body"):
            continue
        if tag in CLOSES or tag in ENDS_PARAGRAPH:
            closed, border = CLOSES.get(tag, ({"p"}, {"table"}))
            open_element = at
            while open_element and open_element.tag not in closed and open_element.tag not in border:
                open_element = open_element.parent
            if open_element and open_element.tag in closed and open_element is not root:
                at = open_element.parent
        child = Element(tag, at, at.skipped or is_boilerplate(tag, attributes, at))
        at.parts.append(child)
        elements.append(child)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, place)
            place = end.end() if end else len(page)
        elif tag not in VOID and child.depth < DEEPEST:
            at = child


def _measure(elements: list[Element]) -> None:
    for e in reversed(elements):
        if e.skipped:
            continue
        e.chars += sum(len(" ".join(p.split())) for p in e.parts if isinstance(p, str))
        if e.tag == "a":
            e.link_chars, e.link_tags, e.links = e.chars, e.tags + 1, 1
        if e.parent:
            up = e.parent
            up.chars += e.chars
            up.tags += e.tags + 1
            up.link_chars += e.link_chars
            up.link_tags += e.link_tags
            up.links += e.links
    body = elements[0]
    share = body.link_chars / max(1, body.chars)
    for e in elements:
        if e.skipped or not e.chars:
            continue
        tags = max(1, e.tags)
        base = math.log(e.chars * e.link_chars / max(1, e.chars - e.link_chars) + share * e.chars + math.e)
        odds = e.chars / max(1, e.link_chars) * tags / max(1, e.link_tags)
        e.density = e.chars / tags * math.log(max(odds, 1)) / math.log(max(base, 1.1))
        if e.parent:
            e.parent.total += e.density


def _choose(elements: list[Element]) -> None:
    """Mark the elements that hold the article."""
    best = max((e for e in elements if not e.skipped), key=lambda e: e.total)
    # A single paragraph or list is no article: what holds it is.
    while best.tag not in BOXES and best.parent:
        best = best.parent
    best.chosen = True
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(e.density for e in path)
    for inner, around in zip(path, path[1:], strict=False):
        bare = sum(len(p.strip()) for p in around.parts if isinstance(p, str))
        if bare > (0 if around.parent else best.chars):
            # Text without an element of its own can't be told from what surrounds it.
            around.chosen = True
        for e in around.parts:
            if isinstance(e, str) or e is inner or e.skipped or not e.chars:
                continue
            if e.tag in BOXES:
                e.chosen = e.density >= threshold
            elif e.tag in HEADINGS or around.parent:
                e.chosen = 2 * e.link_chars < e.chars
            else:
                e.chosen = e.density >= threshold


def _only_links(e: Element) -> bool:
    """Whether a box or list is a choice of links to other pages."""
    return e.links > 1 and (e.tag in BOXES or e.tag in LISTS) and 10 * e.link_chars > 9 * e.chars


def main_text(page: str | None) -> str:
    """The article's blocks, joined by an empty line; empty for a page without text."""
    elements = parse(page or "")
    _measure(elements)
    _choose(elements)
    blocks: list[list[str]] = [[]]
    # None ends a block.
    stack: list[tuple[Element | str | None, bool]] = [(elements[0], False)]
    while stack:
        part, taken = stack.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            if taken:
                blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif not part.skipped and not _only_links(part):
            if part.tag not in INLINE:
                blocks.append([])
                stack.append((None, False))
            stack.extend((p, taken or part.chosen) for p in reversed(part.parts))
    texts = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n\n".join(t for t in texts if t)


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Add the main text of every page; a column named ``out_col`` is replaced.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out. Character references are decoded and white
    space inside a block becomes one space. A null or empty page has an empty
    text. No row leaves its partition.
    """

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn(out_col, extract(F.coalesce(F.col(html_col), F.lit(""))))
