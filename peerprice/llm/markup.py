"""Strip HTML markup from a page, producing one line per block of visible text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import count

from peerprice.llm.element_names import (
    CLAIM,
    BoilerplateEvidence,
    score_element_names,
    word_set,
)

# HTML tags grouped by layout role.
_VOID_TAGS = word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = word_set(
    "iframe noembed noframes noscript script style textarea title"
)
_CONTAINER_TAGS = word_set(
    "article aside body center div footer form header html main nav section td"
)
HEADING_TAGS = word_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = HEADING_TAGS | word_set("blockquote p pre")
_OTHER_BLOCK_TAGS = word_set(
    "address caption dd details dialog dl dt fieldset figcaption figure hgroup li menu ol summary "
    "table tbody tfoot th thead tr ul"
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PROSE_TAGS | _OTHER_BLOCK_TAGS
_LIST_AND_TABLE_TAGS = word_set("dl ol table ul")
_ITEM_TAGS = word_set("caption dd dt figcaption li td th")
PAGE_TAGS = frozenset(["", "html", "body"])
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Elements and ARIA roles that are never part of the article.
_BOILERPLATE_TAGS = word_set(
    "aside audio button canvas dialog footer iframe label menu nav noembed noframes noscript "
    "object script select style svg template textarea title video"
)
_BOILERPLATE_ROLES = word_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)

# Matches a comment, tag or declaration. As in a browser, an unclosed one runs to the end of the page.
# This avoids backtracking, whereas Python's built-in parser takes quadratic time on unclosed tags.
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|["'\s])/\Z""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python refuses to parse integers with thousands of digits. Eight digits are already out of Unicode range.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element, its `number` in document order, and its nearest ancestor-or-self of each category.

    `furniture` marks definite boilerplate. `named` is the nearest element suspected of being boilerplate,
    based on `evidence` that its text may outweigh. `home` is the nearest container other than a
    <section>, since sections count as part of their enclosing container.
    """

    tag: str
    classes: str = ""
    parent: Element | None = None
    number: int = 0
    furniture: bool = False
    evidence: BoilerplateEvidence = BoilerplateEvidence()
    is_inner_article: bool = False
    in_link: bool = False
    in_headline: bool = False
    holds_title: bool = False
    block: Element | None = None
    container: Element | None = None
    home: Element | None = None
    listing: Element | None = None
    article: Element | None = None
    main: Element | None = None
    named: Element | None = None

    @property
    def kind(self) -> tuple[str, str]:
        """The (tag, classes) key used to group repeated elements."""
        return self.tag, self.classes

    @property
    def post(self) -> Element:
        """The element that would wrap this block as a thread post: its parent list item or its container."""
        return (
            self.parent if self.parent and self.parent.tag == "li" else self.container
        )


@dataclass(frozen=True)
class Line:
    """A block's `text`, its `length` excluding links, and any enclosing suspected boilerplate (`named`)."""

    text: str
    length: int
    block: Element
    named: Element | None

    @property
    def is_link_item(self) -> bool:
        """Whether this is an item in a link list, rather than prose that happens to be linked."""
        return self.block.tag not in _PROSE_TAGS and 4 * self.length < len(self.text)


def _get_boilerplate_evidence(
    tag: str, attributes: dict[str, str], parent: Element
) -> BoilerplateEvidence:
    """Score an element's class and id as boilerplate, ignoring heading ids and inline elements in prose."""
    is_inline = tag not in _BLOCK_TAGS and (
        parent.block.tag in _PROSE_TAGS or parent.block.tag in _ITEM_TAGS
    )
    if tag in PAGE_TAGS or is_inline or parent.block.tag == "pre":
        return BoilerplateEvidence()
    html_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
    return score_element_names(
        tag, attributes.get("class", ""), html_id, bool(parent.article or parent.main)
    )


def _build_element(
    tag: str, attributes: dict[str, str], parent: Element, number: int
) -> Element:
    element = Element(tag, attributes.get("class", ""), parent, number)
    role = attributes.get("role", "").lower()
    is_article = "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.container = element if tag in _CONTAINER_TAGS else parent.container
    element.home = (
        element if tag in _CONTAINER_TAGS and tag != "section" else parent.home
    )
    element.listing = element if tag in _LIST_AND_TABLE_TAGS else parent.listing
    element.article = parent.article or (element if is_article else None)
    element.main = parent.main or (element if "main" in (tag, role) else None)
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
    element.furniture = (
        parent.furniture
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    element.is_inner_article = "article" in (tag, role) and parent.article is not None
    evidence = _get_boilerplate_evidence(tag, attributes, parent)
    element.evidence = (
        evidence._replace(weight=CLAIM) if element.is_inner_article else evidence
    )
    element.named = element if element.evidence.weight else parent.named
    element.in_headline = parent.in_headline or evidence.is_headline
    return element


class _Page:
    """Parses HTML into `rows` of (text fragment, element) pairs, split at block boundaries."""

    def __init__(self, html: str) -> None:
        self._current = Element("")
        self._current.block = self._current.container = self._current.home = (
            self._current
        )
        self._open: Counter[str] = Counter()
        self._numbers = count(1)
        self.rows: list[list[tuple[str, Element]]] = [[]]
        self._read(html)

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            is_end_tag, tag, raw_attrs = markup.groups("")
            position, tag = markup.end(), tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag:
                self._start(tag, raw_attrs)
                if _SELF_CLOSING_PATTERN.search(raw_attrs[-2:]):
                    self._end(tag)
                elif tag in _RAW_TEXT_TAGS:
                    end_tag_match = re.compile(rf"</{tag}\b", re.IGNORECASE).search(
                        html, position
                    )
                    position = end_tag_match.start() if end_tag_match else len(html)
        self._add_text(html[position:])

    def _break_line(self) -> None:
        if self.rows[-1]:
            self.rows.append([])

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            while self._current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._end(self._current.block.tag)
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._break_line()
        if tag in _VOID_TAGS:
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        self._current = element = _build_element(
            tag, attributes, self._current, next(self._numbers)
        )
        self._open[tag] += 1
        if tag in ("h1", "main") and not element.furniture:
            while element and not element.holds_title:
                element.holds_title, element = True, element.parent

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._break_line()
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                break

    def _add_text(self, text: str) -> None:
        if text and not self._current.furniture:
            self.rows[-1].append((unescape(text), self._current))


def extract_text_lines(html: str) -> list[Line]:
    """Extract a page's text lines, removing markup and definite boilerplate and decoding HTML entities.

    Lines end at block elements and line-break tags, so minified and formatted pages give the same result.
    """
    page = _Page(_OVERLONG_REFERENCE_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    lines = []
    for fragments in page.rows:
        if text := " ".join("".join(text for text, _ in fragments).split()):
            link_length = sum(
                len(" ".join(text.split()))
                for text, element in fragments
                if element.in_link
            )
            block = fragments[0][1].block
            candidates = {element.named for text, element in fragments if text.strip()}
            suspected_boilerplate = (
                candidates.pop() if len(candidates) == 1 else block.named
            )
            lines.append(
                Line(text, len(text) - link_length, block, suspected_boilerplate)
            )
    return lines
