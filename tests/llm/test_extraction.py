"""Tests for main-text extraction on synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerprice.llm import queries
from peerprice.llm.extraction import (
    BlockRules,
    extract_main_text,
    extract_main_blocks,
    find_dense_ranges,
)
from tests.llm.corpus import prose, make_df, collect_tuples, with_extra_columns

BODY = [prose(60, 1), "Short.", prose(45, 2), "End."]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in BODY)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(6, n)}</a>' for n in range(8))
    + "</ul>"
)
OTHER_TEXT = prose(25, 9)


def test_finds_dense_range_boundaries():
    lengths = [5, 0, 0, 3, 200, 0, 4, 0, 0, 7, 0, 0, 60, 60]
    assert list(find_dense_ranges(lengths, BlockRules(window=2))) == [(2, 7), (11, 14)]
    assert list(find_dense_ranges([5, 0, 0, 9], BlockRules(window=2))) == [(2, 4)]
    assert list(find_dense_ranges([], BlockRules())) == []


def test_text_density_finds_article_without_semantic_markup():
    page = (
        f"<div><div>{LINKS}</div><div>We use biscuits.</div><div><h2>Title</h2>{PARAGRAPHS}</div>"
        f"<div><p>{OTHER_TEXT}</p>{LINKS}</div><div>Imprint</div></div>"
    )
    assert extract_main_blocks(page) == ["Title", *BODY]
    assert extract_main_blocks(page.replace("><", ">\n\n\n\n<")) == ["Title", *BODY]


@pytest.mark.parametrize(
    "wrapper", ["<div>{}</div>", '<div class="part"><p>{}</p></div>', "{}<br><br>"]
)
def test_paragraphs_do_not_require_p_tags(wrapper):
    body = "".join(map(wrapper.format, BODY))
    assert (
        extract_main_blocks(f"<table><tr><td>{LINKS}<td>{body}<td>Imprint</table>")
        == BODY
    )


@pytest.mark.parametrize(
    "furniture",
    [
        "<aside><p>{}</p></aside>",
        "<footer>{}</footer>",
        "<form><p>{}</p></form>",
        '<script>var end = "</p>{}";</script>',
        "<style>{}</style>",
        "<!-- {} -->",
        '<div class="slot adBox">{}</div>',
        '<div role="dialog">{}</div>',
        '<p style="display: none">{}</p>',
        '<section id="comments"><article><p>{0}{0}{0}{0}{0}{0}{0}{0}</p></article></section>',
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_boilerplate_inside_and_around_article(furniture, tag):
    snippet = furniture.format(OTHER_TEXT)
    assert (
        extract_main_blocks(
            f"{snippet}<{tag}>{PARAGRAPHS}{snippet}{PARAGRAPHS}</{tag}>{snippet}"
        )
        == BODY * 2
    )


def test_removes_long_unmarked_comment_thread():
    thread = "".join(f'<div class="x"><p>{prose(80, n)}</p></div>' for n in range(9))
    page = f"<div><h1>Title</h1>{PARAGRAPHS}</div><div>{thread}</div>"
    assert extract_main_blocks(page) == ["Title", *BODY]
    assert (
        len(extract_main_blocks(page.replace(PARAGRAPHS, f"<p>{OTHER_TEXT}</p>"))) == 11
    )


def test_keeps_page_wrapped_in_form_and_boilerplate_class():
    page = f'<form><div class="sidebar-layout"><h1>Title</h1>{PARAGRAPHS}</div></form>'
    assert extract_main_blocks(page) == ["Title", *BODY]


@pytest.mark.parametrize(
    "layout",
    [
        "<article>{story}</article><article><h3>Next</h3><p>{long}</p></article>",
        "<div>{story}</div><div><article><p>{long}</p></article><article><p>{long}</p></article></div>",
        "<main><div>{story}</div><div><h3>More</h3>{links}<p>{other}</p></div></main>",
        '<main><div>{story}</div><div><div class="c">{long}</div><div class="c">{long}</div></div></main>',
        "<div>{story}</div><div><ol><li>A<p>{long}</p></li><li>B<p>{long}</p></li></ol></div>",
    ],
)
def test_removes_unmarked_teasers_sidebars_and_comments_beside_titled_article(layout):
    article = f"<h1>Title</h1>{PARAGRAPHS}"
    page = layout.format(
        story=article, long=prose(100, 5), links=LINKS, other=OTHER_TEXT
    )
    assert extract_main_blocks(page) == ["Title", *BODY]


@pytest.mark.parametrize(
    "layout",
    [
        '<article class="post comments-open">{}</article>',
        '<div class="content-sidebar-wrap"><div>{}</div><div class="sidebar">Also</div></div>',
        "<form><div><a href='/'>Home</a></div><div>{}</div></form>",
    ],
)
def test_keeps_untitled_article_in_misleading_wrapper(layout):
    assert extract_main_blocks(layout.format(PARAGRAPHS)) == BODY


@pytest.mark.parametrize("tag", ["form", 'div class="sidebar"', 'div class="ad"'])
def test_boilerplate_only_page_has_no_text(tag):
    assert extract_main_blocks(f"<{tag}>{PARAGRAPHS}") == []


@pytest.mark.parametrize(
    ("inset", "blocks"),
    [
        ("<table><tr><td>a<td>b<tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
        ('<pre>x = 1 <span class="token comment"># one</span></pre>', ["x = 1 # one"]),
        ('<h2 id="related-work">Related work</h2>', ["Related work"]),
    ],
)
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_keeps_tables_code_and_headings_between_paragraphs(inset, blocks, tag):
    assert extract_main_blocks(f"<{tag}>{PARAGRAPHS}{inset}<p>Last.</p></{tag}>") == [
        *BODY,
        *blocks,
        "Last.",
    ]


@pytest.mark.parametrize("tag", ["main", "div"])
def test_keeps_separate_title_and_short_sections(tag):
    sections = f"<section>{PARAGRAPHS}</section><section><p>Last.</p></section>"
    page = f'<{tag}><div class="top"><h1>Title</h1></div>{sections}</{tag}>'
    assert extract_main_blocks(page) == ["Title", *BODY, "Last."]


def test_prefers_short_article_element_over_longer_surrounding_text():
    assert extract_main_blocks(
        f"<div>{OTHER_TEXT}</div><article><h1>Hi</h1><p>Bye</article>"
    ) == ["Hi", "Bye"]


@pytest.mark.parametrize("lead", ["Lead.", OTHER_TEXT])
@pytest.mark.parametrize(
    "body", ["div", "section", "article", 'div itemprop="articleBody"']
)
@pytest.mark.parametrize("tag", ["article", "main"])
def test_keeps_body_outside_element_with_title_and_lead(tag, body, lead):
    page = f"<{tag}><h1>Title</h1><p>{lead}</p></{tag}><{body}>{PARAGRAPHS}</{body.split()[0]}>"
    assert extract_main_blocks(f"{page}<div>Imprint</div>") == ["Title", lead, *BODY]


def test_prefers_unmarked_content_over_teaser_in_article_element():
    page = (
        f"<div><h2>Title</h2>{PARAGRAPHS}</div><article><p>{prose(40, 5)}</p></article>"
    )
    assert extract_main_blocks(page) == ["Title", *BODY]


def test_text_after_article_element_must_meet_density_threshold():
    page = (
        f"<article><h1>Title</h1><p>Lead.</p></article><div><p>{OTHER_TEXT}</p></div>"
    )
    assert extract_main_blocks(page) == ["Title", "Lead.", OTHER_TEXT]
    long_page = page.replace("<article>", f"<div>{prose(200, 1)}</div><article>")
    assert extract_main_blocks(long_page, BlockRules(surge=500)) == ["Title", "Lead."]


@pytest.mark.parametrize("count", [1, 3])
def test_removes_teasers_after_short_article(count):
    teasers = f"<article><h3>Next</h3><p>{prose(100, 5)}</p></article>" * count
    assert extract_main_blocks(
        f"<article><h1>Title</h1><p>{OTHER_TEXT}</p></article>{teasers}"
    ) == ["Title", OTHER_TEXT]


def test_keeps_short_blocks_inside_article_element():
    page = f"<article><h1>Title</h1>{LINKS}<div>{PARAGRAPHS}</div>{LINKS}<p>Last.</p></article>"
    assert extract_main_blocks(page) == ["Title", *BODY, "Last."]


@pytest.mark.parametrize(
    "part", ["<p>{}</p>", "<section><p>{}</p></section>", "{}<br>"]
)
@pytest.mark.parametrize("tag", ["div", "main"])
def test_keeps_short_dense_range_only_inside_main_container(tag, part):
    texts = [prose(40, 1), prose(460, 2), prose(90, 3)]
    article = f"<{tag}><h1>Title</h1>{LINKS.join(map(part.format, texts))}</{tag}>"
    page = f"{article}<div><p>{prose(90, 4)}</p></div>"
    assert extract_main_blocks(page) == ["Title", *texts]
    assert extract_main_blocks(page.replace("<h1>Title</h1>", "")) == texts


@pytest.mark.parametrize(
    "name", ["discussion", "related-work", "social-impact", "ad-hoc-networks"]
)
@pytest.mark.parametrize("text", ["Brief.", OTHER_TEXT])
@pytest.mark.parametrize("tag", ["article", "main", "div", "body"])
def test_keeps_content_section_with_boilerplate_like_id(tag, text, name):
    section = f'<section id="{name}"><h2>More</h2><p>{text}</p></section>'
    page = f"<{tag}><h1>Title</h1>{PARAGRAPHS}{section}</{tag}>"
    assert extract_main_blocks(page) == ["Title", *BODY, "More", text]
    nested = page.replace(section, f"<section><section>{section}</section></section>")
    assert extract_main_blocks(nested) == extract_main_blocks(page)


@pytest.mark.parametrize(
    "part",
    [
        f'<section id="related-reading"><h2>More</h2>{LINKS}</section>',
        f'<section id="discussion"><h2>Talk</h2><div class="comment"><p>{OTHER_TEXT}</p></div></section>',
        f'<section id="discussion"><div><p>{OTHER_TEXT}</p></div><div><p>{OTHER_TEXT}</p></div></section>',
        f'<section id="comments"><h2>Comments</h2><p>{OTHER_TEXT}</p></section>',
        '<div class="newsletter-teaser">Sign up today!</div>',
        '<span class="ad">Advertisement</span>',
        f'<div class="cookie-notice">{OTHER_TEXT}</div>',
        f'<div class="partner-ad">{OTHER_TEXT}</div>',
        f'<div class="c-newsletter__call">{OTHER_TEXT}</div>',
        f'<ol class="blog-comments-v2"><li>{OTHER_TEXT}</ol>',
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_links_comments_and_banners_by_class_or_id(tag, part):
    assert (
        extract_main_blocks(f"<{tag}>{PARAGRAPHS}{part}{PARAGRAPHS}{part}</{tag}>")
        == BODY * 2
    )


def test_removes_prose_with_boilerplate_id_outside_main_content():
    notice = f'<div id="cookie-policy"><p>{prose(70, 4)}</p></div>'
    assert extract_main_blocks(f"{notice}<div>{PARAGRAPHS}</div>{notice}") == BODY
    assert extract_main_blocks(f"{notice}{PARAGRAPHS}{notice}") == BODY


@pytest.mark.parametrize("name", ["share-price", "comment", "ad"])
@pytest.mark.parametrize("tag", ["p", "div", "li"])
def test_keeps_mid_line_span_with_boilerplate_class(tag, name):
    line = f'<{tag}>The <span class="{name}">$41.20</span> close</{tag}>'
    assert extract_main_blocks(f"<article>{PARAGRAPHS}{line}</article>") == [
        *BODY,
        "The $41.20 close",
    ]


@pytest.mark.parametrize(
    "layout",
    [
        '<h1>Title</h1><div class="story ad-free">{}</div>',
        '<div><h1>Title</h1></div><div><div class="story ad-free">{}</div></div>',
        '<div class="entry-header"><h1>Title</h1></div><article>{}</article>',
        '<div class="entry-header"><h1>Title</h1></div><div class="entry-content">{}</div>',
        '<header class="site"><h1>Site</h1></header><article><h2>Title</h2>{}</article>',
        "<div><h1>Title</h1></div><article>{}</article>",
        "<div><header><h1>Title</h1></header>{}</div>",
        "<form><div><h2>Title</h2>{}</div></form>",
        f'<form><div><h2>Title</h2>{{}}</div></form><div class="footer">{OTHER_TEXT}</div>',
        f'<div class="content-sidebar-wrap"><h1>Title</h1>{{}}</div><div id="comments">{OTHER_TEXT * 9}</div>',
        "<form><article><h2>Title</h2>{}</article></form>",
        "<article><h1>Title</h1><article>{}</article></article>",
    ],
)
def test_keeps_title_and_body_in_misleading_wrappers(layout):
    page = f"<body><div>{LINKS}</div>{layout.format(PARAGRAPHS)}<footer>Imprint</footer></body>"
    assert extract_main_blocks(page) == ["Title", *BODY]


@pytest.mark.parametrize(
    "layout",
    [
        '<h1>Title</h1><div class="story ad-free">{}</div>',
        "<form><div><h2>Title</h2>{}</div></form>",
    ],
)
def test_keeps_short_article_in_misleading_wrapper_when_no_other_content(layout):
    assert extract_main_blocks(layout.format("<p>First.<p>Second.")) == [
        "Title",
        "First.",
        "Second.",
    ]


def test_form_without_article_has_no_text():
    assert (
        extract_main_blocks(
            "<form><h2>Sign in</h2><div>Forgot your password?</div></form>"
        )
        == []
    )


@pytest.mark.parametrize(
    "inset",
    [
        '<table><tr><td><a href="/">a</a><td>b</table>',
        '<table><tr><td><a href="/">a</a><td><a href="/">b</a></table>',
        '<ul><li>a<li><a href="/">b</a></ul>',
        '<ol><li><a href="/">a</a><li><a href="/">b</a></ol>',
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_linked_cells_and_list_items_between_paragraphs(tag, inset):
    nav_links = '<ul><li><a href="/">Previous</a><li><a href="/">Next</a></ul>'
    page = f"<{tag}>{nav_links}{PARAGRAPHS}{inset}{PARAGRAPHS}{nav_links}</{tag}>"
    assert extract_main_blocks(page) == [*BODY, "a", "b", *BODY]


@pytest.mark.parametrize("count", [1, 6])
@pytest.mark.parametrize("story", [BODY, ["Brief."]])
def test_treats_nested_articles_as_comments(story, count):
    thread = "".join(
        f"<article><p>Reader</p><p>{prose(90, n)}</p></article>" for n in range(count)
    )
    page = f"<article><h1>Title</h1><p>{'<p>'.join(story)}<section><h2>Talk</h2>{thread}</section></article>"
    assert extract_main_blocks(page) == ["Title", *story]


def test_keeps_all_dense_ranges_of_equal_length():
    assert extract_main_blocks(
        f"<div><p>one</p></div>{LINKS}<div><p>two</p></div>"
    ) == ["one", "two"]


def reference_line_blocks(source_lines, rules):
    """Apply the standard line-block density algorithm to a page with one element per source line."""
    lines = [re.sub("<a .*</a>|<[^>]*>", "", line) for line in source_lines]
    window_sums = [
        sum(map(len, lines[i : i + rules.window])) for i in range(len(lines) + 1)
    ]
    blocks, start = [], 0
    for i, total in enumerate(window_sums):
        if not total:
            if max(window_sums[start : i + 1]) >= min(rules.surge, max(window_sums)):
                blocks += filter(None, lines[start:i])
            start = i
    return blocks


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([0, 0, 0, 0, 1, 3, 8, 15, 60]), max_size=40),
    st.integers(1, 4),
)
def test_matches_reference_on_pages_without_semantic_markup(sizes, window):
    link = '<div><a href="/">elsewhere</a></div>'
    rules = BlockRules(window=window)
    source = [
        f"<p>{prose(size, n)}</p>" if size else link for n, size in enumerate(sizes)
    ]
    assert extract_main_blocks("\n".join(source), rules) == reference_line_blocks(
        source, rules
    )


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = (
        "<p> a&amp;b &lt;i&gt;\n\t&#233;&nbsp;un<b>bro</b>ken <b>x<br><p>&#"
        + "9" * 5000
        + ";"
    )
    assert extract_main_blocks(page) == ["a&b <i> é unbroken x", "\ufffd"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< </ > /> <! <![ -- p div li td a h1 nav main & # = ' x".split() + [" "]
        )
    )
)
def test_malformed_markup_yields_normalized_non_empty_blocks(parts):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_main_blocks("".join(parts))
    )


@pytest.mark.parametrize(
    "opening", ["<a ", '<a href="', "<!--", "<![", "<script>", "<b x= "]
)
def test_handles_long_runs_of_unclosed_markup(opening):
    assert extract_main_blocks('<p title="a > b">1 < 2</p>' + opening * 200_000) == [
        "1 < 2"
    ]


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + PARAGRAPHS * 500
    rows = [
        (1, None),
        (2, ""),
        (None, "<nav>menu</nav>"),
        (4, "plain"),
        (4, "plain"),
        (5, nested_html),
    ]
    pages = with_extra_columns(
        make_df(spark, rows, "page_id long, html string"), "text"
    )
    texts = [text for (text,) in extract_main_text(pages).select("text").collect()]
    assert texts == ["", "", "", "plain", "plain", " ".join(BODY * 500)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in queries.read_table(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_tuples(queries.page_texts(spark, medium_dir)) == expected


def test_sample_page_output_is_unchanged_without_article_tag(spark, medium_dir):
    for (page,) in (
        queries.read_table(spark, medium_dir, "pages").select("html").collect()
    ):
        assert extract_main_blocks(
            re.sub("<(/?)article>", r"<\1div>", page)
        ) == extract_main_blocks(page)
