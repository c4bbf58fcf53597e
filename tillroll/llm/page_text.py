"""The main text of a web page, found by the density of its text.

A page is read into a tree of blocks.  A block is dense if it has many
characters for each tag in it and few of them in links.  The densities of a
block's children add up, which is highest for the block that holds the
paragraphs of the article.  The least density on the way from the body down to
it is what other blocks need to belong to the article as well.

Parts that say what they are (menus, footers, adverts, comments and the like) are
left out before blocks are weighed.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.common import map_texts

#: Elements that go on in the line of text around them; all others are blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that hold no part of an article.
LEFT_OUT = frozenset(
    "aside dialog fieldset footer form head menu nav optgroup option title".split()
)
#: The same, where the text around them goes on in one line.
LEFT_OUT_INLINE = frozenset(
    "audio base button canvas datalist embed iframe input link meta noembed noframes noscript object script select "
    "style svg template textarea video xmp".split()
)
#: Roles of elements that hold no part of an article.
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in class names and ids of such elements.
MARKS = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices notification pager "
    "pagination popup promo promotion related replies reply respond share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget widgets".split()
)
#: Words beside them that say that the element is something else.
NOT_MARKED = frozenset("has no with without".split())
#: Words that, beside ``header``, stand for the head of an article.
ARTICLE_WORDS = frozenset("article content entry post story".split())
#: For each block that may lack an end tag: blocks whose start ends it.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "thead", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "thead", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "thead", "tfoot"},
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks that the start of another can end; their own end tags don't reach beyond other blocks.
SHORT = HEADINGS | ENDED_BY.keys() | {"p"}

_VALUE = r"""=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))"""
_MARKUP = re.compile(
    rf"<!--(?:.*?-->|.*)|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>=]+|{_VALUE}|=)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Block:
    """A block with its text and child blocks in order, and the sums that its density needs."""

    __slots__ = ("children", "chars", "density", "left_out", "link_chars", "links", "name", "parent", "parts", "tags", "total")

    def __init__(self, name: str, parent: Block | None, left_out: bool):
        self.name, self.parent, self.left_out = name, parent, left_out
        self.parts: list[str | Block] = []
        self.children: list[Block] = []
        self.chars = self.tags = self.links = self.link_chars = 0
        self.density = self.total = 0.0


def _is_other(block: Block, name: str, attributes: str) -> bool:
    """Whether an element in ``block`` says that it is no part of an article."""
    if name in LEFT_OUT or name in LEFT_OUT_INLINE:
        return True
    header = name == "header"
    for key, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        value, key = "".join(values), key.lower()
        if key == "hidden" or key == "role" and value.strip().lower() in ROLES:
            return True
        if key in ("class", "id") and name not in ("body", "main"):
            for label in value.split():
                words = {w.lower() for w in _NAME_WORD.findall(label)}
                header |= "header" in words and not words & ARTICLE_WORDS
                if words & MARKS and not words & NOT_MARKED:
                    return True
    while header and block.parent and block.name != "article":
        block = block.parent
    return header and block.name != "article"


def read_blocks(page: str) -> list[Block]:
    """The blocks of ``page`` that may belong to an article, in order, the root first.

    Missing and stray end tags are borne with.
    """
    block = Block("html", None, False)
    blocks, at, link = [block], 0, None
    opened: Counter[str] = Counter()

    def add(text: str) -> None:
        if text and not block.left_out:
            text = html.unescape(text)
            block.parts.append(text)
            size = len(text) - text.count(" ")
            block.chars += size
            block.link_chars += size if link else 0

    def close(last: Block) -> None:
        nonlocal block
        while block is not last.parent:
            opened[block.name] -= 1
            block = block.parent

    while found := _MARKUP.search(page, at):
        add(page[at : found.start()])
        at, name = found.end(), (found["name"] or "").lower()
        if name in INLINE:
            if name == "br":
                add(" ")
            if name == "a":
                link = None if found["end"] else block
            if not found["end"]:
                block.tags += 1
                block.links += name == "a"
        elif name in ("", "html") or name == "body" and found["end"]:
            continue
        elif found["end"]:
            inside = block
            while opened[name] and inside.name != name and (inside.name in SHORT or name not in SHORT):
                inside = inside.parent
            if opened[name] and inside.name == name:
                link = None if link in (block, inside) else link
                close(inside)
        else:
            inside, ended = block, None
            while inside.name in SHORT and name not in LEFT_OUT_INLINE:
                if inside.name == "p" or {inside.name, name} <= HEADINGS or name in ENDED_BY.get(inside.name, ()):
                    ended = inside
                inside = inside.parent
            if ended:
                close(ended)
            child = Block(name, block, block.left_out or _is_other(block, name, found["rest"]))
            if name not in LEFT_OUT_INLINE:
                block.parts.append(child)
            if not child.left_out:
                block.children.append(child)
                blocks.append(child)
            if name in RAW:
                end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
                at = end.start() if end else len(page)
            if name not in VOID:
                block = child
                opened[name] += 1
    add(page[at:])
    return blocks


def _weigh(blocks: list[Block]) -> None:
    """Set the density of each block, and the total density of its parts."""
    own = [(b.chars, b.tags, b.link_chars, b.links) for b in blocks]
    for block in reversed(blocks[1:]):
        up = block.parent
        up.chars, up.tags = up.chars + block.chars, up.tags + block.tags + 1
        up.link_chars, up.links = up.link_chars + block.link_chars, up.links + block.links
    body = blocks[0]
    share = body.link_chars / max(1, body.chars)

    def density(chars: int, tags: int, link_chars: int, links: int) -> float:
        if not chars:
            return 0.0
        tags, plain = max(1, tags), max(1, chars - link_chars)
        base = math.log(chars / plain * link_chars + share * chars + math.e)
        worth = chars / max(1, link_chars) * tags / max(1, links)
        return chars / tags * math.log(max(1.0, worth) + 1) / math.log(base + 1)

    for block, mine in zip(blocks, own, strict=True):
        block.density = density(block.chars, block.tags, block.link_chars, block.links)
        block.total = density(*mine)
        if block.parent:
            block.parent.total += block.density


def _article(blocks: list[Block]) -> list[Block]:
    """The blocks that make up the article."""
    _weigh(blocks)
    path = [max(blocks, key=lambda b: b.total)]  # the first, so the outermost, of equals
    while path[-1].parent:
        path.append(path[-1].parent)
    least = min(b.density for b in path)
    inner = [b for b in path if b.name not in ("body", "html")]
    if not inner:
        return path[:1]
    named = next((b for b in inner if b.name in ("article", "main")), None)

    def joins(block: Block) -> bool:
        """Whether a block beside the article is a heading, or dense enough to go on with it."""
        return block.name in HEADINGS or block.density >= least and (not named or block.name == "article")

    article = named or inner[0]
    for block in inner[inner.index(article) : -1]:
        if any(joins(b) for b in block.parent.children if b is not block):
            article = block.parent
    if article is not inner[-1]:
        return [article]
    # Everything else on the page lies beside this block, so only what is like it joins it.
    return [b for b in article.parent.children if b is article or joins(b)]


def _lines(block: Block) -> Iterator[str]:
    """The text of ``block`` and the blocks in it, one line for each stretch between their borders."""
    waiting: list[Iterator[str | Block]] = [iter(block.parts)]
    text: list[str] = []
    while waiting:
        part = next(waiting[-1], None)
        if isinstance(part, str):
            text.append(part)
            continue
        if line := " ".join("".join(text).split()):
            yield line
        text = []
        if part is None:
            waiting.pop()
        elif not part.left_out:
            waiting.append(iter(part.parts))


def main_text(page: str | None) -> str:
    """The article in ``page``: one line for each block, with single spaces; empty if there is none."""
    blocks = read_blocks(page or "")
    return "\n".join(line for block in _article(blocks) for line in _lines(block))


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with the article of the column ``page`` as ``main_text``, which replaces an old column of that name.

    Null and empty pages, and pages without text, give an empty text.
    """

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda texts: [pa.array([main_text(t.as_py()) for t in texts], pa.string())]

    return map_texts(pages, page, "main_text string", make)
