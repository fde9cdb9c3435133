"""Extract the main text of web pages using the line-block text density distribution.

Once the markup is stripped, an article is a dense run of long lines. Menus and notices are short
lines, separated by the blank lines that layout elements leave. Line lengths are therefore summed over
a sliding window, and a run of non-zero sums is kept if its peak reaches a density threshold. The sums
cover the whole page; `article` and `main` landmarks are only used to trim and select the resulting
regions. Class names and ids are scored against the same sums in the `furniture` module.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from peerprice.llm.frames import annotate, text_of
from peerprice.llm.furniture import BoilerplateScorer, find_link_list_lines
from peerprice.llm.markup import (
    HEADING_TAGS,
    PAGE_TAGS,
    Element,
    Line,
    extract_text_lines,
)


@dataclass(frozen=True)
class BlockRules:
    """Density thresholds: a region is dense if a `window`-line sum reaches `surge` characters.

    If no window on the page does, the page's peak sum is the threshold. A region is kept if it has the
    title or is at least `min_share` as long as the longest one. Threads spanning many containers are
    dropped after a titled region of several paragraphs. A region in the main content's own container
    only has to be dense.
    """

    window: int = 3
    surge: int = 120
    min_share: float = 0.4


@dataclass(eq=False)
class _TextRegion:
    """A run of `lines`, flagged if it is dense (`surges`) or inside a content landmark (`declared`)."""

    lines: list[Line]
    surges: bool
    declared: bool


def _window_sums(lengths: Sequence[int], window: int) -> list[int]:
    prefix_sums = [0, *accumulate(lengths)]
    return [
        prefix_sums[min(i + window, len(lengths))] - prefix_sums[i]
        for i in range(len(lengths))
    ]


def find_dense_ranges(
    lengths: Sequence[int], rules: BlockRules
) -> Iterator[tuple[int, int]]:
    """Yield the half-open line range of each run of non-zero window sums that reaches the threshold.

    A range starts at the run's first non-zero sum, which keeps a heading or a short opening paragraph.
    """
    sums = _window_sums(lengths, rules.window)
    threshold = min(rules.surge, max(sums, default=0))
    for has_text, indices in groupby(range(len(sums)), key=lambda i: sums[i] > 0):
        indices = list(indices)
        if has_text and max(sums[i] for i in indices) >= threshold:
            yield indices[0], indices[-1] + 1


def _total_length(lines: Iterable[Line]) -> int:
    return sum(line.length for line in lines)


def _largest_share(
    lines: Sequence[Line], get_ancestor: Callable[[Element], Element | None]
) -> float:
    """Return the largest fraction of the text that falls under a single ancestor element."""
    sizes: Counter[Element] = Counter()
    for line in lines:
        if ancestor := get_ancestor(line.block):
            sizes[ancestor] += line.length
    return max(sizes.values(), default=0) / max(_total_length(lines), 1)


def _has_title(lines: Iterable[Line]) -> bool:
    return any(line.block.tag == "h1" for line in lines)


def _is_body(lines: Iterable[Line], rules: BlockRules) -> bool:
    """Return whether the lines contain at least two long paragraphs."""
    return (
        sum(line.length >= rules.surge and line.block.tag != "h1" for line in lines) > 1
    )


def _is_article(lines: Sequence[Line], rules: BlockRules) -> bool:
    """Return whether the lines contain a title and at least two long paragraphs."""
    return _has_title(lines) and _is_body(lines, rules)


def _get_landmark_lines(
    lines: Sequence[Line], landmark: str, rules: BlockRules
) -> list[Line]:
    """Return the lines inside the page's `article` or `main` landmarks, if those can be trusted.

    Titled landmarks are trusted, and any others are then treated as teasers. Untitled ones are trusted
    if one holds over a quarter of the text and neither an article nor the page's only body is outside.
    """
    get_landmark = attrgetter(landmark)
    inside = [line for line in lines if get_landmark(line.block)]
    titled_lines = [line for line in inside if get_landmark(line.block).holds_title]
    if titled_lines:
        return (
            titled_lines
            if any(line.block.tag != "h1" for line in titled_lines)
            else inside
        )
    title_containers = {
        line.block.container for line in lines if line.block.tag == "h1"
    }
    if _is_article(
        [line for line in lines if line.block.container in title_containers], rules
    ):
        return []
    outside = [line for line in lines if not get_landmark(line.block)]
    is_body_outside = _is_body(outside, rules) and not _is_body(inside, rules)
    if (
        is_body_outside
        and _total_length(outside) > _total_length(inside)
        and not _is_thread(outside)
    ):
        return []
    return inside if _largest_share(lines, get_landmark) > 0.25 else []


def _are_related_blocks(first: Element, second: Element) -> bool:
    """Return whether two blocks belong to the same part of the layout.

    They do if they are in one container or its sections, in nested containers, or in similar sibling
    containers. A title is also related to the sibling that follows it, regardless of its kind.
    """
    a, b = first.container, second.container
    outer_a, outer_b = (
        container.parent and container.parent.container for container in (a, b)
    )
    are_sections = a.home is b.home and (a.kind == b.kind or a.home in (a, b))
    if are_sections or outer_a is b or outer_b is a:
        return True
    is_repeatable = (
        a.classes or a.tag in ("article", "section") or first.tag == second.tag == "div"
    )
    return outer_a is outer_b and (
        first.tag == "h1" or (a.kind == b.kind and bool(is_repeatable))
    )


def _insert_layout_breaks(
    lines: Sequence[Line], rules: BlockRules
) -> Iterator[Line | None]:
    """Yield the lines, with blanks (None) replacing link lists and separating unrelated blocks.

    A table or box between the paragraphs of one container does not cause a break.
    """
    last_index_by_container = {line.block.container: i for i, line in enumerate(lines)}
    link_indices = find_link_list_lines(lines, rules.window)
    enclosed_until = 0
    for i, line in enumerate(lines):
        if i > enclosed_until and not _are_related_blocks(
            lines[i - 1].block, line.block
        ):
            yield from [None] * rules.window
        yield None if i in link_indices else line
        container = line.block.container
        if line.length >= rules.surge and container.tag not in PAGE_TAGS:
            enclosed_until = max(enclosed_until, last_index_by_container[container])


def _is_thread(lines: Sequence[Line]) -> bool:
    """Return whether no single container or list item dominates the text, as with comments or teasers."""
    return _largest_share(lines, attrgetter("post")) < 0.75


def _is_teaser(lines: Sequence[Line], rules: BlockRules) -> bool:
    """Return whether the text is mostly several short `article` elements, or one with its own heading."""
    inside = [line for line in lines if line.block.article]
    if 2 * _total_length(inside) <= _total_length(lines):
        return False
    articles = [
        list(group) for _, group in groupby(inside, attrgetter("block.article"))
    ]
    if any(_is_body(article, rules) for article in articles):
        return False
    return len(articles) > 1 or inside[0].block.tag in ("h2", "h3", "h4", "h5", "h6")


def _find_text_regions(
    lines: Sequence[Line], rules: BlockRules
) -> Iterator[_TextRegion]:
    """Yield every text region on the page, dense or not, split at content landmark boundaries."""
    padded_lines = list(_insert_layout_breaks(lines, rules))
    lengths = [max(line.length, 1) if line else 0 for line in padded_lines]
    dense_ranges = set(find_dense_ranges(lengths, rules))
    landmark_lines = _get_landmark_lines(
        lines, "article", rules
    ) or _get_landmark_lines(lines, "main", rules)
    landmark_blocks = {line.block for line in landmark_lines}
    for start, end in find_dense_ranges(lengths, replace(rules, surge=0)):
        range_lines = filter(None, padded_lines[start:end])
        for in_landmark, group in groupby(
            range_lines, lambda line: line.block in landmark_blocks
        ):
            yield _TextRegion(list(group), (start, end) in dense_ranges, in_landmark)


def _candidates(
    regions: Sequence[_TextRegion], rules: BlockRules
) -> Iterator[_TextRegion]:
    """Yield the candidate regions for the main content, based on density and content landmarks.

    Sparse regions inside an `article` landmark also qualify, as does its title elsewhere in `main`.
    Any other region outside the landmarks must be longer than the landmark text, and either continue
    from its title and lead or qualify as main content on its own.
    """
    landmark_regions = [region for region in regions if region.declared]
    if not landmark_regions:
        yield from (region for region in regions if region.surges)
        return
    longest = max(landmark_regions, key=lambda region: _total_length(region.lines))
    inside = [line for region in landmark_regions for line in region.lines]
    size = _total_length(inside)
    has_title = _has_title(inside)
    is_full_article = _is_article(inside, rules)
    follows_title = False
    for region in regions:
        lines = region.lines
        if region.declared:
            follows_title |= _has_title(lines)
            is_candidate = (
                region.surges or region is longest or bool(lines[0].block.article)
            )
        elif not has_title and _has_title(lines) and lines[0].block.main:
            is_candidate = True
        elif (
            not region.surges
            or _total_length(lines) <= size
            or _is_teaser(lines, rules)
        ):
            is_candidate = False
        elif is_full_article:
            is_candidate = (
                follows_title and _is_body(lines, rules) and not lines[0].block.article
            )
        elif follows_title or _has_title(lines):
            is_candidate = True
        else:
            is_candidate = not _is_thread(lines) and (
                _is_body(lines, rules) or not has_title
            )
        if is_candidate:
            yield region


def _select_article_regions(
    regions: Sequence[_TextRegion], rules: BlockRules
) -> Iterator[_TextRegion]:
    """Yield regions that are titled, in an `article` landmark, or long and not a trailing thread."""
    min_length = rules.min_share * max(
        (_total_length(region.lines) for region in regions), default=0
    )
    has_article = False
    for region in regions:
        lines = region.lines
        always_keep = _has_title(lines) or (region.declared and lines[0].block.article)
        if always_keep or (
            _total_length(lines) >= min_length
            and not (has_article and _is_thread(lines))
        ):
            yield region
        has_article |= _is_article(lines, rules)


def _find_main_containers(lines: Sequence[Line], rules: BlockRules) -> set[Element]:
    """Return the containers with at least `rules.surge` characters, falling back to the largest."""
    sizes: Counter[Element] = Counter()
    for line in lines:
        sizes[line.block.home] += line.length
    threshold = min(rules.surge, max(sizes.values()))
    return {container for container, size in sizes.items() if size >= threshold}


def _select_main_lines(lines: Sequence[Line], rules: BlockRules) -> list[Line]:
    regions = list(_find_text_regions(lines, rules))
    selected = set(_select_article_regions(list(_candidates(regions, rules)), rules))
    containers = {
        element
        for region in selected
        for element in _find_main_containers(region.lines, rules)
    }
    return [
        line
        for region in regions
        if region in selected
        or (region.surges and containers & _find_main_containers(region.lines, rules))
        for line in region.lines
    ]


def _with_title(content: list[Line], lines: Sequence[Line]) -> list[Line]:
    """Prepend a missing title, taken from an earlier headline element or a directly preceding `h1`."""
    if not content or _has_title(content):
        return content
    preceding = lines[: lines.index(content[0])]
    titles = [
        line for line in preceding if line.block.in_headline and line.block.tag == "h1"
    ]
    if (
        not titles
        and content[0].block.tag not in HEADING_TAGS
        and _has_title(preceding[-1:])
    ):
        titles = [line for line in preceding[-1:] if line.length]
    return [*(line for line in titles if line.block is titles[-1].block), *content]


def extract_main_blocks(html: str, rules: BlockRules = BlockRules()) -> list[str]:
    """Return the blocks of a page's main text in document order."""

    def is_dense(lines: Sequence[Line]) -> bool:
        sums = _window_sums([line.length for line in lines], rules.window)
        return max(sums, default=0) >= rules.surge

    scorer = BoilerplateScorer(extract_text_lines(html), is_dense)
    content = _select_main_lines(lines := scorer.undisputed(), rules)
    if scorer.has_hints:
        content = _select_main_lines(lines := scorer.around(content), rules)
    return [line.text for line in _with_title(content, lines)]


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    separator: str = " ",
    html: str = "html",
) -> DataFrame:
    """Add a `text` column with the main text blocks of each full page, joined by `separator`.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed, and whitespace within a block is collapsed. Malformed markup is parsed on a best-effort
    basis. A null or empty page, or one without an article, yields ''. Regions of equal length are all
    kept. All rows, including duplicates, and all columns are preserved, except that an existing `text`
    is replaced. Empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> list:
        return [
            [
                separator.join(extract_main_blocks(page, rules))
                for page in batch.to_pylist()
            ]
        ]

    return annotate(pages, text_of(html), extract_batch, "text string")
