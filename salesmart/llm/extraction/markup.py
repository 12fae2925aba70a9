"""Parse an HTML page into text blocks and the element subtrees that span them.

Crawled HTML is rarely well formed, so parsing is lenient: an end tag closes any open descendants,
unmatched end tags are ignored, and all remaining elements are closed at the end of the page.
"""

import re
from collections.abc import Iterator
from enum import IntEnum
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Block elements start a new text block, void elements have no content, and raw text is not parsed.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLIED_END_TAGS = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags, and keywords in a class, id or role, that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav select svg template video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe widget""".split()
)
PAGE_HEADERS = ("header", "site-header", "topbar")
# Keywords indicating that a class describes a layout or topic, e.g. "has-sidebar" or "tag-cookies".
MODIFIER_KEYWORDS = frozenset("category has layout no tag with without".split())

_TAG = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


class Block(NamedTuple):
    """Text between two block boundaries, with flags describing its context."""

    text: str
    in_article: bool
    mostly_links: bool
    is_title: bool


class Subtree(NamedTuple):
    """An element with a hash of its tag, text and structure, and the range of blocks it spans."""

    tag: str
    digest: int
    start: int
    stop: int


class _HintStrength(IntEnum):
    """How strongly the markup indicates boilerplate or article content.

    Some sites wrap the whole page in a form, or in a container named after its sidebar. An article
    nested in boilerplate is therefore kept if its own hint is at least as strong.
    """

    NONE = 0
    WEAK = 1
    FIRM = 2
    FINAL = 3


class _Element(NamedTuple):
    tag: str
    start: int
    parts: list[str]
    furniture: _HintStrength
    in_article: bool


def parse(html: str) -> tuple[list[Block], list[Subtree]]:
    """Return a page's text blocks in order and its non-empty subtrees, skipping elements marked as
    boilerplate. Hashes exclude attributes, which often vary within a template.
    """
    state = _ParserState()
    for text, is_end_tag, tag, attributes in _tokenize(html):
        if text:
            state.add_text(text)
        if tag in BLOCK_TAGS:
            state.end_block()
        if is_end_tag:
            state.close(tag)
        elif tag:
            state.open(tag, attributes)
    state.end_block()
    state.close("#page")
    return state.blocks, state.subtrees


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments and raw text elements have an empty name."""
    pos = 0
    while match := _TAG.search(html, pos):
        text = html[pos : match.start()]
        pos = match.end()
        tag = (match[2] or "").lower()
        if tag in RAW_TEXT_TAGS and not match[1] and not match[3].endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            tag = ""
        yield text, bool(match[1]), tag, match[3]
    yield html[pos:], False, "", ""


class _ParserState:
    """Tracks the stack of open elements and the current text block during parsing."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("#page", 0, [], _HintStrength.NONE, False)]
        self._open_count = {"#page": 1}
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._in_article = False

    def add_text(self, text: str) -> None:
        if not self._open[-1].furniture:
            self._pieces.append(unescape(text))
            self._link_chars += len(self._pieces[-1].strip()) * self._in_link
            self._in_article |= self._open[-1].in_article

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            mostly_links = 3 * self._link_chars > 2 * len(text)
            is_title = self._open[-1].tag == "h1"
            self.blocks.append(Block(text, self._in_article, mostly_links, is_title))
            self._open[-1].parts.append(text)
        self._pieces, self._link_chars, self._in_link, self._in_article = (
            [],
            0,
            False,
            False,
        )

    def open(self, tag: str, attributes: str) -> None:
        while tag in IMPLIED_END_TAGS.get(self._open[-1].tag, ()):
            self.close(self._open[-1].tag)
        self._in_link |= tag == "a"
        if tag in VOID_TAGS or tag not in BLOCK_TAGS and attributes.endswith("/"):
            return
        parent = self._open[-1]
        boilerplate_hint, article_hint = _classify_element(
            tag, attributes, parent.in_article
        )
        if (
            tag in BLOCK_TAGS
            or boilerplate_hint
            or article_hint
            or self._open_count.get(tag)
        ):
            inherited_hint = (
                _HintStrength.NONE
                if article_hint >= parent.furniture
                else parent.furniture
            )
            context = max(inherited_hint, boilerplate_hint), parent.in_article or bool(
                article_hint
            )
            self._open.append(_Element(tag, len(self.blocks), [], *context))
            self._open_count[tag] = self._open_count.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        closed_tag = None
        while closed_tag != tag and self._open_count.get(tag):
            element = self._open.pop()
            closed_tag = element.tag
            self._open_count[closed_tag] -= 1
            if element.parts and self._open:
                digest = (
                    xxh3_64_intdigest("\0".join([closed_tag, *element.parts]).encode())
                    >> 1
                )
                self.subtrees.append(
                    Subtree(closed_tag, digest, element.start, len(self.blocks))
                )
                self._open[-1].parts.append(f"<{digest}>")


def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[_HintStrength, _HintStrength]:
    """Return the element's (boilerplate, article) hint strengths."""
    if tag in ("html", "body", "main"):
        return _HintStrength.NONE, (
            _HintStrength.FIRM if tag == "main" else _HintStrength.NONE
        )
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_article:
        return _HintStrength.FINAL, _HintStrength.NONE
    boilerplate_hint = _HintStrength.WEAK if tag == "form" else _HintStrength.NONE
    article_hint = _HintStrength.WEAK if tag == "article" else _HintStrength.NONE
    if not attributes:
        return boilerplate_hint, article_hint

    attr_map = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in attr_map or "display:none" in attr_map.get("style", "").replace(
        " ", ""
    ):
        return _HintStrength.FINAL, _HintStrength.NONE
    if attr_map.get("role") == "main" or attr_map.get("itemprop") == "articlebody":
        article_hint = _HintStrength.FIRM
    for name in " ".join(
        attr_map.get(key, "") for key in ("class", "id", "role")
    ).split():
        # Match whole names on articles: "comment" is boilerplate, "comments-open" is only a flag.
        words = {name} if article_hint else set(re.findall("[a-z]+", name))
        is_boilerplate = (
            words & BOILERPLATE_KEYWORDS or name in PAGE_HEADERS and not in_article
        )
        if is_boilerplate and not words & MODIFIER_KEYWORDS:
            boilerplate_hint = _HintStrength.FIRM
    return boilerplate_hint, article_hint
