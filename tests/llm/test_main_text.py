"""Tests for main text extraction. The pages defined here are synthetic."""

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boutbook.llm import main_text
from boutbook.llm.main_text import (
    extract_content_lines,
    extract_main_text,
    smooth,
    find_upper_cluster,
)
from boutbook.llm.page_lines import Page
from boutbook.llm.queries import page_articles
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support.frames import to_multiset, make_df, rows

FIRST_PARAGRAPH = ("The tide came in early that day. " * 9).strip()
SECOND_PARAGRAPH = ("Nets were mended. " * 12).strip()
ARTICLE_HTML = f"<h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p><h2>Later</h2><ul><li>Rope<li>Tar</ul><p>{SECOND_PARAGRAPH}<p>End."
ARTICLE_BLOCKS = [
    "Harbour",
    FIRST_PARAGRAPH,
    "Later",
    "Rope",
    "Tar",
    SECOND_PARAGRAPH,
    "End.",
]
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
COMMENTS_HTML = "<p>" + "I have a great deal to say about this. " * 30 + "</p>"
SHARE_BUTTONS_HTML = (
    '<div><span><img src="a.png"></span><span>Tell a friend</span></div>' * 8
)

LAYOUTS = {
    "buttons inside": f"{NAV_LINKS_HTML}<article>{ARTICLE_HTML.replace('<h2>', SHARE_BUTTONS_HTML + '<h2>')}{SHARE_BUTTONS_HTML}",
    "headlines at the end": f"<main>{ARTICLE_HTML}{NAV_LINKS_HTML.replace('Section', SECOND_PARAGRAPH[:70])}</main>",
    "comments under a bare heading": f"{NAV_LINKS_HTML}<main>{ARTICLE_HTML}<h2>Comments</h2>{COMMENTS_HTML * 2}</main>",
    "elements": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article>{COMMENTS_HTML}</article></section></main>
        <aside>{COMMENTS_HTML}</aside><footer>{COMMENTS_HTML}</footer>""",
    "classes": f"""<body class="sidebar-left"><div class="cookieNotice">{COMMENTS_HTML}</div>
        <div class="post has-comments">{ARTICLE_HTML}</div><div class="comment-list">{COMMENTS_HTML * 3}</div>""",
    "no hints": f"""<div><div>{NAV_LINKS_HTML}</div><div><b>Buy</b> <i>now</i></div><div>{ARTICLE_HTML}</div>
        <div>{NAV_LINKS_HTML}</div><div><small>All rights reserved</small></div></div>""",
    "short article": f"<div>{COMMENTS_HTML}</div>{NAV_LINKS_HTML}<article>{ARTICLE_HTML}</article>{NAV_LINKS_HTML}<p>Imprint",
    "teaser as article": f"<article><h1>Also</h1></article>{NAV_LINKS_HTML}<div>{ARTICLE_HTML}</div>{NAV_LINKS_HTML}",
    "reply as article": f"<div>{ARTICLE_HTML}</div>{NAV_LINKS_HTML}<article><p>{SECOND_PARAGRAPH[:150]}</article>{NAV_LINKS_HTML}",
    "open anchor": f'<a name="top">{NAV_LINKS_HTML}<div>{ARTICLE_HTML}</div>',
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Home</a> 2025</table>",
    "flat": f"{NAV_LINKS_HTML}{ARTICLE_HTML}{NAV_LINKS_HTML}<div><small>Imprint</small></div>",
    "wrapped in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
    "announced comments": f"""<div><div>{ARTICLE_HTML}</div><div><h3>3 Comments</h3>
        <div><b>ann</b>{COMMENTS_HTML}</div><div><b>bo</b>{COMMENTS_HTML}</div></div></div>""",
    "labelled comments": f"""<div><div>{ARTICLE_HTML}</div><div itemprop="comment">{COMMENTS_HTML}</div>
        <section aria-label="Cookie notice">{COMMENTS_HTML}</section></div>""",
    "states as classes": f"""<div class="layout-sidebar">
        <div class="post comments-open ads-enabled">{ARTICLE_HTML}</div></div>
        <div class="comments">{COMMENTS_HTML * 3}</div>""",
    "inline adverts": "<article>"
    + ARTICLE_HTML.replace("<h2>", '<ins class="ad-slot">Buy rope</ins><h2>').replace(
        "End.",
        '<span class="comment">End.</span> <a class="sponsored" href="/">Buy tar</a>',
    ),
    "custom elements": f"""<site-header>{COMMENTS_HTML}</site-header><div>{ARTICLE_HTML}</div>
        <reader-thread class="comments">{COMMENTS_HTML * 2}</reader-thread>""",
    "furniture inside": "<article>"
    + ARTICLE_HTML.replace(
        "<h1>Harbour</h1>", "<header><h1>Harbour</h1><div>By a clerk</div></header>"
    )
    .replace(
        "<h2>",
        f'<div class="ad">{COMMENTS_HTML}</div><form><label>Mail<input></label></form><h2>',
    )
    .replace("<ul>", '<script>a = "<p>b"</script><div hidden>c</div><!-- <p>d --><ul>')
    + f"{NAV_LINKS_HTML}<footer>Filed under boats</footer></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = Page(f"<title>Tab</title><style>p{{}}</style>{LAYOUTS[layout]}")
    assert extract_content_lines(page) == ARTICLE_BLOCKS


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    ("part", "blocks"),
    [
        (
            f'<section id="related-work"><p>{SECOND_PARAGRAPH}</section>',
            [SECOND_PARAGRAPH],
        ),
        (
            f'<section id="social-impact"><h2>Impact</h2><p>{SECOND_PARAGRAPH}</section>',
            ["Impact", SECOND_PARAGRAPH],
        ),
        (f'<div class="cookie-recipe"><p>{SECOND_PARAGRAPH}</div>', [SECOND_PARAGRAPH]),
        (
            '<table><tr class="header"><th>Boat<tr><td><a href=/>Gull</a></table>',
            ["Boat", "Gull"],
        ),
        ("<ul>" + '<li><a href="/">Tide table</a>' * 3 + "</ul>", ["Tide table"] * 3),
    ],
    ids=["related", "social", "cookie", "table", "linked items"],
)
def test_keeps_article_content_that_resembles_boilerplate(wrapper, part, blocks):
    article_html = (
        f"<h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p>{part}<p>{FIRST_PARAGRAPH}<p>End.</p>"
    )
    page = Page(
        f"{NAV_LINKS_HTML}<{wrapper}>{article_html}</{wrapper}>{NAV_LINKS_HTML}"
    )
    assert extract_content_lines(page) == [
        "Harbour",
        FIRST_PARAGRAPH,
        *blocks,
        FIRST_PARAGRAPH,
        "End.",
    ]


def test_keeps_lead_paragraph_in_article_header():
    html = f"<article><header><h1>Harbour</h1><p>{SECOND_PARAGRAPH}</header><p>{FIRST_PARAGRAPH}</article>"
    assert extract_content_lines(Page(html)) == [
        "Harbour",
        SECOND_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]


@pytest.mark.parametrize("wrapper", ["form", 'div class="content-sidebar-wrap"'])
def test_extracts_untitled_article_from_boilerplate_like_wrapper(wrapper):
    html = f"<{wrapper}><nav>{NAV_LINKS_HTML}</nav><article><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article><aside>Tides"
    assert extract_content_lines(Page(html)) == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]


@pytest.mark.parametrize("wrapper", ["div", "body"])
@pytest.mark.parametrize(
    ("tag", "gap"),
    [
        ("section", ""),
        ("section", NAV_LINKS_HTML),
        ("div", ""),
        ("div", '<div class="ad">Buy tar</div>'),
    ],
    ids=["sections", "links between", "divisions", "advert between"],
)
def test_extracts_full_article_split_unevenly_across_siblings(wrapper, tag, gap):
    parts = (
        f"<{tag}>{text}</{tag}>"
        for text in (f"<p>{FIRST_PARAGRAPH}" * 12, f"<p>{SECOND_PARAGRAPH}" * 2)
    )
    article_html = f"<h1>Harbour</h1><p>{SECOND_PARAGRAPH}</p>{gap.join(parts)}"
    html = f"{NAV_LINKS_HTML}<{wrapper}>{article_html}</{wrapper}>{NAV_LINKS_HTML}<div>Imprint</div>"
    assert extract_content_lines(Page(html)) == [
        "Harbour",
        SECOND_PARAGRAPH,
        *[FIRST_PARAGRAPH] * 12,
        SECOND_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_merges_sibling_article_elements_and_excludes_teaser():
    article_html = f"<article>{ARTICLE_HTML}</article><article><h2>Night</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>"
    teaser_html = f'<article><h2><a href="/next">Next</a></h2>{COMMENTS_HTML}</article>'
    html = f"{NAV_LINKS_HTML}<div>{article_html}{teaser_html}</div>{NAV_LINKS_HTML}"
    assert extract_content_lines(Page(html)) == [
        *ARTICLE_BLOCKS,
        "Night",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_excludes_label_adjacent_to_article():
    article_html = f"<p>{FIRST_PARAGRAPH}" * 4
    html = f"<div>{NAV_LINKS_HTML}<div>{article_html}</div><div>Back to top</div>{NAV_LINKS_HTML}<div>Imprint</div></div>"
    assert extract_content_lines(Page(html)) == [FIRST_PARAGRAPH] * 4


def test_keeps_sponsored_link_text_inside_sentence():
    html = '<article><p>We tried <a rel="sponsored" href="/">this rope</a> for a week.'
    assert extract_content_lines(Page(html)) == ["We tried this rope for a week."]


def test_decodes_html_entities_and_collapses_whitespace():
    html = "<article><p> A&amp;<b>B</b>\n\t&#233;&lt;p&gt; <a href=/>c</a><br>d<p>&amp;amp;"
    assert extract_content_lines(Page(html)) == ["A&B é<p> c", "d", "&amp;"]


def test_smoothing_moves_short_line_between_long_lines_into_upper_cluster():
    ratios = np.array([0, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0, 0], float)
    assert not find_upper_cluster(ratios)[6]
    assert np.flatnonzero(find_upper_cluster(smooth(ratios, 1.0))).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <a> </a> <h1> <td> <nav> <article> <main> <script>"
)
HTML_FRAGMENTS += " <![x[ <!-- < &#"


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS.split(), "word", FIRST_PARAGRAPH, "9" * 5000]),
        max_size=25,
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_content_lines(Page("".join(fragments)))
    )


def extract_expected_article(html: str) -> list[str]:
    article = re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace(
        "<b>", ""
    )
    blocks = (
        " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
    )
    return list(filter(None, blocks))


def test_extracts_exact_article_from_sample_pages(spark, medium_dir):
    pages = run_reference_sql(medium_dir, "FROM pages")[1]
    expected = (
        (page_id, url, "\n".join(extract_expected_article(html)))
        for page_id, url, html in pages
    )
    assert to_multiset(page_articles(spark, medium_dir)) == to_multiset(
        (*page, len(page[2])) for page in expected
    )


def test_sample_page_extraction_works_without_article_tags_or_class_names(large_dir):
    for (html,) in run_reference_sql(large_dir, "SELECT html FROM pages")[1]:
        html_without_hints = re.sub(r"<(/?)article>", r"<\1div>", html).replace(
            ' class="ad"', ""
        )
        assert extract_content_lines(
            Page(html_without_hints)
        ) == extract_expected_article(html)


def test_sample_page_extraction_degrades_with_random_ratios(small_dir, monkeypatch):
    rng, pages = (
        np.random.default_rng(0),
        run_reference_sql(small_dir, "SELECT html FROM pages")[1],
    )
    monkeypatch.setattr(
        main_text, "_ratios", lambda lines: rng.lognormal(0, 2, len(lines))
    )
    exact_matches = sum(
        extract_content_lines(Page(html)) == extract_expected_article(html)
        for (html,) in pages
    )
    assert exact_matches < 0.8 * len(pages)


def test_handles_edge_case_pages(spark):
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        *[(2, "u", "bare text", "bare text")] * 2,
        (
            3,
            "u",
            f"<nav>{NAV_LINKS_HTML}</nav><article></article><footer>{COMMENTS_HTML}</footer>",
            "",
        ),
        (4, "u", "<div><b>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (5, "u", f"<p>{FIRST_PARAGRAPH}" * 5000, "\n".join([FIRST_PARAGRAPH] * 5000)),
    ]
    pages_df = make_df(
        spark, "page_id bigint, url string, html string, text string", cases
    )
    result_df = extract_main_text(with_conflicting_columns(pages_df)).drop(
        "declared_lang"
    )
    assert to_multiset(result_df) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert rows(extract_main_text(pages_df.filter("page_id < 0"))) == []
