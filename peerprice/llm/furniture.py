"""Detect boilerplate by combining signals from element names with text density.

Only whole lines are removed. A strong signal removes its element unless it wraps the page. A weak
signal (a hint) removes it only if it is short, mostly links, a thread, or outside the main content.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from peerprice.llm.element_names import HINT, word_set
from peerprice.llm.markup import HEADING_TAGS, PAGE_TAGS, Element, Line

# Words commonly used to name page-level wrappers, as in "content-sidebar-wrap".
_WRAPPER_WORDS = word_set("form sidebar")
_THREAD_WORDS = word_set("comment comments discussion replies reply")
# Tags that structure authored content, whereas page layout typically uses `div`.
_CONTENT_TAGS = HEADING_TAGS | word_set(
    "blockquote dd dl dt figure li ol p pre section table td th tr ul"
)

Lines = Sequence[Line]


@dataclass
class _ElementStats:
    """A flagged element's own `lines`, plus statistics that include its flagged descendants.

    `size` counts all characters, `plain` excludes links, and `prose` also excludes descendants with a
    strong boilerplate signal.
    """

    lines: list[Line] = field(default_factory=list)
    size: int = 0
    plain: int = 0
    prose: int = 0
    surges: bool = False
    is_divided: bool = False


def _parts(
    lines: Lines, is_dense: Callable[[Lines], bool]
) -> dict[Element, _ElementStats]:
    """Compute statistics for each flagged element that contains text, in document order."""
    stats_by_element: dict[Element, _ElementStats] = defaultdict(_ElementStats)
    for line in lines:
        if element := line.named:
            stats_by_element[element].lines.append(line)
            while (element := element.parent.named) and element not in stats_by_element:
                stats_by_element[element] = _ElementStats()
    sorted_elements = sorted(stats_by_element, key=lambda element: element.number)
    for element in reversed(sorted_elements):
        stats = stats_by_element[element]
        own_length = sum(line.length for line in stats.lines)
        stats.size += sum(len(line.text) for line in stats.lines)
        stats.plain += own_length
        stats.prose += own_length
        stats.surges |= is_dense(stats.lines)
        stats.is_divided |= any(
            line.block.tag in HEADING_TAGS or line.block.container is not element
            for line in stats.lines
        )
        if parent_stats := stats_by_element.get(element.parent.named):
            parent_stats.size += stats.size
            parent_stats.plain += stats.plain
            parent_stats.prose += stats.prose * (element.evidence.weight == HINT)
            parent_stats.surges |= stats.surges
            parent_stats.is_divided = True
    return {element: stats_by_element[element] for element in sorted_elements}


class BoilerplateScorer:
    """Filter a page's lines by evaluating the elements whose names flag them as possible boilerplate."""

    def __init__(self, lines: Lines, is_dense: Callable[[Lines], bool]) -> None:
        self._lines = lines
        self._surges = is_dense
        self._parts = _parts(lines, is_dense)
        self._plain = sum(line.length for line in lines)
        candidate_lines = self._admitted(
            lambda element, _: element.evidence.weight == HINT
        )
        self._has_surge = is_dense(candidate_lines)
        self._is_declared = any(
            line.block.article or line.block.tag == "h1" for line in candidate_lines
        )
        self._posts = Counter(
            element.article for element in self._parts if element.is_inner_article
        )
        self._own_text: dict[Element | None, list[Line]] = defaultdict(list)
        for line in lines:
            article = line.block.article
            if (
                article
                and line.named is article.named
                and line.block.tag not in HEADING_TAGS
            ):
                self._own_text[article].append(line)

    @property
    def has_hints(self) -> bool:
        """Whether any element is only weakly flagged and may be restored once the main content is known."""
        return any(element.evidence.weight == HINT for element in self._parts)

    def undisputed(self) -> list[Line]:
        """Return the lines outside flagged elements, treating wrappers as unflagged."""
        return self._admitted(self._is_wrapper)

    def around(self, content: Lines) -> list[Line]:
        """Return the `undisputed` lines plus weakly flagged text that belongs to or outweighs `content`."""
        containers = {
            node
            for line in content
            for node in (line.block.home, line.block.article)
            if node
        }
        kind_counts = Counter(
            post.kind for post in {line.block.post for line in content}
        )
        size = sum(line.length for line in content)
        has_title = any(x.block.tag == "h1" for x in content)
        paragraphs = [line for line in content if line.block.tag not in HEADING_TAGS]
        is_full_article = (
            has_title and sum(self._surges([line]) for line in paragraphs) > 1
        )
        span = (
            range(content[0].block.number, content[-1].block.number) if content else ()
        )

        def should_restore(element: Element, stats: _ElementStats) -> bool:
            if element.evidence.weight > HINT or 2 * stats.prose < stats.size:
                return False
            posts = {line.block.post for line in stats.lines} - {element.post}
            unrelated = [
                post
                for post in posts
                if kind_counts[post.kind] < 2 and post.tag in ("div", "li")
            ]
            if element.evidence.words & _THREAD_WORDS and len(unrelated) > 1:
                return False
            container = element.parent.article or element.parent.home
            has_content_tag = element.tag in _CONTENT_TAGS
            is_adjacent = container.tag not in PAGE_TAGS or element.tag == "section"
            in_content = container in containers and (
                is_adjacent or element.number in span
            )
            if in_content and (
                stats.surges
                or has_content_tag
                or (element.holds_title and not has_title)
            ):
                return True
            return (
                stats.prose > size
                and not is_full_article
                and (stats.surges or not paragraphs)
            )

        return self._admitted(
            lambda *args: self._is_wrapper(*args) or should_restore(*args)
        )

    def _is_wrapper(self, element: Element, stats: _ElementStats) -> bool:
        """Return whether an element holds the title and most text, or wraps the page's only main content.

        A nested article is treated as a user comment unless the outer article is only a header for it.
        """
        if element.holds_title and 2 * stats.plain > self._plain:
            return True
        if element.is_inner_article:
            outer = self._own_text[element.article]
            is_only_post = self._posts[element.article] == 1
            is_body = is_only_post and stats.surges and len(stats.lines) > 2
            return not element.evidence.words and (
                not outer or (is_body and not self._surges(outer))
            )
        has_content = (
            stats.surges or sum(line.block.tag == "p" for line in stats.lines) > 1
        )
        is_layout_wrapper = (
            element.evidence.words <= _WRAPPER_WORDS
            and stats.is_divided
            and has_content
        )
        is_dominant = (
            element.holds_title
            or not self._has_surge
            or stats.plain > 0.9 * self._plain
        )
        return is_layout_wrapper and is_dominant and not self._is_declared

    def _admitted(
        self, should_keep: Callable[[Element, _ElementStats], bool]
    ) -> list[Line]:
        """Return lines whose flagged ancestors all pass `should_keep`, minus headings of dropped threads."""
        included: set[Element | None] = {None}
        for element, stats in self._parts.items():
            if element.parent.named in included and should_keep(element, stats):
                included.add(element)
        excluded = self._parts.keys() - included
        threads = {
            node
            for node in excluded
            if node.is_inner_article or node.evidence.words & _THREAD_WORDS
        }
        next_nodes = [*(line.named for line in self._lines[1:]), None]
        return [
            line
            for line, next_node in zip(self._lines, next_nodes)
            if line.named in included
            and not (next_node in threads and _is_thread_heading(line.block, next_node))
        ]


def _is_thread_heading(block: Element, thread: Element) -> bool:
    """Return whether a block is a subheading with the same parent as a block-level thread element."""
    return (
        block.tag in HEADING_TAGS - {"h1"}
        and block.parent is thread.parent
        and thread.block is thread
    )


def find_link_list_lines(lines: Lines, window: int) -> set[int]:
    """Return the indices of the lines that are entries in a menu or link list.

    A table or list is exempt if at least a quarter of its entries are not links. It is also exempt if
    it sits between two paragraphs and is either a table or too short to bring the window sum to zero.
    """
    link_indices = {i for i, line in enumerate(lines) if line.is_link_item}
    indices_by_listing, spans = defaultdict(list), {}
    for i, line in enumerate(lines):
        indices_by_listing[line.block.listing].append(i)
        if i not in link_indices:
            container = line.block.article or line.block.home
            spans[container] = range(
                spans[container].start if container in spans else i, i
            )
    indices_by_listing.pop(None, None)
    for listing, indices in indices_by_listing.items():
        is_enclosed = indices[-1] in spans.get(listing.article or listing.home, ())
        is_mixed = 4 * len(link_indices.intersection(indices)) <= 3 * len(indices)
        if is_mixed or (
            is_enclosed and (listing.tag == "table" or len(indices) < window)
        ):
            link_indices.difference_update(indices)
    return link_indices
