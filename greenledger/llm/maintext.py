"""Extract the main text of web pages by tag-path ratios.

A page's text comes in blocks, each below a path of tags from the root: the
paragraphs of an article share one path, the entries of a menu another. Two
features are averaged per path, the letters and the punctuation marks of a block
outside links: running text has much of both, page furniture has little. Each is
smoothed over similar paths, the two are multiplied, and paths that reach a
share of the best one hold the content.

Short blocks of an article (headings, list items, captions) may lie on paths
below the threshold. So the element around the selected blocks is looked up, and
what else it holds is content too, other than lists of links. What a page itself
marks as furniture (menus, footers, forms, adverts, comments, ...) by its tags,
classes or ids never is, however much it reads like running text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements that end when one of the named ones begins, since their end tag may be left out.
ENDED_BY = {
    "p": set(
        "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
        "h6 header hgroup hr main menu nav ol p pre search section table ul".split()
    ),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"}, "tr": {"tr", "tbody", "tfoot"}, "option": {"option", "optgroup"},
    "head": {"body"},
}
# An open element doesn't end beyond these, so a list inside a list item leaves the item open.
BOUNDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}}
# Never part of the text.
FURNITURE = set(
    "applet aside audio button canvas datalist dialog embed footer form head iframe input map math menu nav noframes noscript object "
    "script search select style svg template textarea title video".split()
)
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in classes and ids that name page furniture.
NAMES = set(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs captcha comment comments consent cookie "
    "cookies copyright disqus disclaimer discussion footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "notices notification outbrain pager pagination popup promo promotion promoted recommendations recommended related replies "
    "respond responses search share sharing signup social sponsor sponsored subscribe subscription taboola teaser toolbar widget "
    "widgets".split()
)
# Furniture too, unless the name also says that it belongs to the text, as in "article-header".
LAYOUT = {"aside", "header", "side", "sidebar", "sidebars"}
TEXT_NAMES = {"article", "body", "content", "entry", "main", "post", "story", "text"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that can be the whole of a page's main part.
CONTAINERS = {"article", "main", "section", "div", "td", "body", "html", ""}
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？।؟،]")
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A comment, an element whose content is never markup, another declaration, or a tag with its slash, name and attributes.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>iframe|noembed|noframes|script|style|textarea|title|xmp)(?=[\s/>]){ATTRIBUTES}>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    r"|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE)
THRESHOLD = 0.2
MOST_DEPTH = 500


class Element:
    """An open tag: its path from the root, and whether it or one around it is page furniture or a link."""

    __slots__ = ("tag", "parent", "path", "depth", "furniture", "link", "text")

    def __init__(self, tag: str, attributes: dict, parent: Element | None, path: int):
        self.tag, self.parent, self.path = tag, parent, path
        self.depth = parent.depth + 1 if parent else 0
        self.text = tag in ("article", "main") or bool(parent and parent.text)
        self.link = tag == "a" or bool(parent and parent.link)
        self.furniture = bool(parent and parent.furniture) or self._is_furniture(attributes)

    def _is_furniture(self, attributes: dict) -> bool:
        if self.tag in ("", "html", "body", "main"):
            return False
        # A header at the top of an article holds its headline; any other is the page's.
        if self.tag in FURNITURE or self.tag == "header" and not self.text or attributes.get("role") in ROLES:
            return True
        if self.tag in INLINE - {"span", "a"}:
            return False
        words = {w.lower() for key in ("class", "id") for w in NAME.findall(attributes.get(key) or "")}
        if self.tag == "article" and words & TEXT_NAMES:
            return False
        return bool(words & NAMES) or bool(words & LAYOUT) and not words & TEXT_NAMES


class Page:
    """Reads a page into blocks ``(element, text, letters outside links, letters in links)`` in page order.

    Paths are numbered; ``above`` has the number of the path that each one extends.
    """

    def __init__(self, html: str):
        self.numbers: dict[tuple[int, str], int] = {}
        self.above = [0]
        self.at = Element("", {}, None, 0)
        self.blocks: list[tuple[Element, str, int, int]] = []
        self.parts: list[str] = []
        self.linked = 0
        done = 0
        for markup in MARKUP.finditer(html):
            if markup.start() > done:
                self.add(html[done : markup.start()])
            done = markup.end()
            tag = markup["tag"]
            if tag and markup["end"]:
                self.close(tag.lower())
            elif tag:
                self.open(tag.lower(), markup["attributes"])
        self.add(html[done:])
        self.end_block()

    def path(self, name: str) -> int:
        """The number of the path that leads from the present one to ``name``."""
        key = (self.at.path, name)
        if key not in self.numbers:
            self.numbers[key] = len(self.above)
            self.above.append(self.at.path)
        return self.numbers[key]

    def add(self, text: str):
        if not self.at.furniture:
            text = unescape(text) if "&" in text else text
            self.parts.append(text)
            if self.at.link:
                self.linked += len(text.strip())

    def end_block(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                around = self.at
                while around.tag in INLINE:
                    around = around.parent
                self.blocks.append((around, text, max(0, len(text) - self.linked), self.linked))
            self.parts, self.linked = [], 0

    def open(self, tag: str, attributes: str):
        if tag not in INLINE:
            self.end_block()
            # An element whose end tag was left out ends here, with all that is still open inside it.
            around = self.at
            while around.parent:
                if around.tag in ENDED_BY and tag in ENDED_BY[around.tag]:
                    self.at = around.parent
                if around.tag in ("table", "button") or tag in BOUNDS and around.tag in BOUNDS[tag]:
                    break
                around = around.parent
        elif tag in ("br", "img"):
            self.parts.append(" ")
        # Like browsers, stop nesting at some depth; the text there still counts.
        if tag not in VOID and self.at.depth < MOST_DEPTH:
            named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if "=" in attributes else {}
            name = f"{tag}.{named.get('class')}" if tag in ("div", "section") else tag
            self.at = Element(tag, named, self.at, self.at.path if tag in INLINE else self.path(name))

    def close(self, tag: str):
        if tag not in INLINE or self.at.tag not in INLINE:
            self.end_block()
        around = self.at
        while around.parent and around.tag != tag:
            around = around.parent
        if around.parent:
            self.at = around.parent


def content_paths(page: Page) -> set[int]:
    """Paths whose blocks are running text."""
    # Per path: number of blocks, letters outside links, punctuation marks.
    totals = defaultdict(lambda: [0, 0, 0])
    for element, text, letters, _ in page.blocks:
        total = totals[element.path]
        total[0] += 1
        total[1] += letters
        total[2] += len(PUNCTUATION.findall(text)) if letters else 0
    ratios = {path: (1, letters / n, 1 + marks / n) for path, (n, letters, marks) in totals.items()}
    # Sums over the paths that lie one step and two steps below each path.
    above, none = page.above, (0, 0, 0)
    below, further = defaultdict(lambda: none), defaultdict(lambda: none)
    for path, values in ratios.items():
        parent = above[path]
        below[parent] = tuple(map(sum, zip(below[parent], values)))
        further[above[parent]] = tuple(map(sum, zip(further[above[parent]], values)))
    score = {}
    for path, own in ratios.items():
        parent = above[path]
        # The paths one step away weigh half, those two steps away a quarter.
        near = zip(own, ratios.get(parent, none), below[path], ratios.get(above[parent], none), further[path], below[parent])
        n, letters, marks = (x + (up + down) / 2 + (up2 + down2 + beside - x) / 4 for x, up, down, up2, down2, beside in near)
        score[path] = letters * marks / n**2
    best = max((score[path] for path, (_, letters, _) in ratios.items() if letters), default=0)
    return {path for path, (_, letters, _) in ratios.items() if letters and score[path] >= THRESHOLD * best}


def main_text(html: str) -> str:
    """The page's main text, its blocks joined by newlines."""
    page = Page(html)
    paths = content_paths(page)
    # How much selected text each element holds.
    held: dict[Element, int] = defaultdict(int)
    for element, text, *_ in page.blocks:
        selected = element.path in paths
        while selected and element:
            held[element] += len(text)
            element = element.parent
    most = 0.9 * max(held.values(), default=0)
    body = max((e for e, n in held.items() if n >= most and e.tag in CONTAINERS), key=lambda e: e.depth, default=None)
    around = body
    while around:
        if around.tag in ("article", "main"):
            body = around
        around = around.parent

    def within(element):
        while element and element is not body:
            element = element.parent
        return element is body

    # Each block: is it running text, is it more than links, is it a heading?
    blocks = [(text, e.path in paths, letters >= linked, e.tag in HEADINGS) for e, text, letters, linked in page.blocks if within(e)]
    if body and body.tag in ("", "html", "body"):
        # The text stands among other parts of the page: it reaches from the headings before its first block to its last one.
        places = [i for i, (_, running, *_) in enumerate(blocks) if running]
        first = places[0]
        while first and blocks[first - 1][3]:
            first -= 1
        blocks = blocks[first : places[-1] + 1]
    return "\n".join(text for text, running, own, _ in blocks if running or own)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page: ``id_col, url_col, text, n_chars``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by a newline in page order. ``text`` is empty for a
    null or empty page and for one without text of its own; ``n_chars`` counts code
    points. Pages are read one by one, whole, whatever their length, so repeated
    rows and repeated or null ids give a row each; other columns are left out.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(html) if html else "" for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[id_col, url_col, "text", "n_chars"],
            )

    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(extract, T.StructType(rows.schema.fields[:2]).add("text", "string").add("n_chars", "long"))
