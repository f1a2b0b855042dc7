"""Unit tests for the HTML parser. All markup is synthetic, and much is deliberately malformed."""

import time
from functools import partial
from html.parser import HTMLParser

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boutbook.functions import markup

FIND_RECORD_TABLE = partial(markup.first_table_body, "a b")
UNCLOSED_MARKUP = [
    "<",
    "<a ",
    "<a href='",
    '<a b="',
    "<!--",
    "<script>",
    "<table>",
    "<span>",
    "<td",
]
UNCLOSED_MARKUP += ["<tr><td", "<tr><td><span>"]


def split(pages, find_sections=markup.whole_page) -> list[list]:
    return markup.parse_pages(pa.array(pages, pa.string()), find_sections).tolist()


def extract_cell_texts(html, find_sections=markup.whole_page) -> list[list[str]]:
    ((section,),) = split([html], find_sections)
    return [[cell["text"] for cell in row] for row in section]


def cell(content: str) -> tuple:
    ((((parsed_cell,),),),) = split([f"<tr><td>{content}</td></tr>"])
    return tuple(parsed_cell.values())


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ("", ("", None, False, None)),
        (" a < b > c ", (" a < b > c ", None, False, None)),
        (
            "&amp;lt; &#x1F94B; &Omega; &copy &nope;",
            ("&lt; 🥋 Ω © &nope;", None, False, None),
        ),
        pytest.param(
            f"&#{'9' * 5000};",
            ("\N{REPLACEMENT CHARACTER}", None, False, None),
            id="9s",
        ),
        ("&am<b>p;</b>", ("&amp;", None, False, None)),
        ("<span></span><span>late</span>", ("late", "", False, None)),
        ("<span><span>A</span> B</span> C", ("A B C", "A B", False, None)),
        ("<span>open", ("open", "open", False, None)),
        ("<abbr href=x>no</abbr>", ("no", None, False, None)),
        ("<a>1</a><a href=2>2</a>", ("12", None, True, None)),
        ("<A\nHREF = '/?a=1&amp;b=2'>x</A>", ("x", None, True, "/?a=1&b=2")),
        (
            "<a data-href=no title='href=no' href=/?p=3>x</a>",
            ("x", None, True, "/?p=3"),
        ),
        ('<a title="a > b </td>" href="/<x>">y</a>', ("y", None, True, "/<x>")),
        ('<a href="">x</a>', ("x", None, True, "")),
        ("a<!-- <span>x</span></td> -->b", ("ab", None, False, None)),
        (
            "a<script>'<a href=1></td><!--'</script>b<style>i{}</style>",
            ("ab", None, False, None),
        ),
        ('<b title="<!--">x</b>', ("x", None, False, None)),
    ],
)
def test_cell_content(content, expected):
    assert cell(content) == expected


def test_ignores_header_cells_and_similarly_named_tags():
    assert extract_cell_texts(
        "<tr><th>h</th><td>a</td><tdx>b</tdx></tr><track><td>stray</td>"
    ) == [["a"]]


def test_unclosed_rows_and_cells_are_closed_implicitly():
    assert extract_cell_texts("<table><tr><td>a<td>b<tr><td>c</table>") == [
        ["a", "b"],
        ["c"],
    ]


def test_selects_first_tbody_of_first_table_with_exact_class():
    def render_table(attributes, text):
        bodies = f"<tbody><tr><td>{text}</td></tr></tbody><tbody><tr><td>2nd</td></tr></tbody>"
        return (
            f"<table {attributes}><tfoot><tr><td>foot</td></tr></tfoot>{bodies}</table>"
        )

    non_matching_attrs = [
        'class="a b c"',
        'class="b a"',
        'class="A B"',
        'data-class="a b"',
    ]
    page = "".join(render_table(attributes, "no") for attributes in non_matching_attrs)
    page += (
        "<table><tr><td>"
        + render_table("id=r CLASS='a b'", "yes")
        + "</td></tr></table>"
    )
    assert extract_cell_texts(
        page + render_table('class="a b"', "late"), FIND_RECORD_TABLE
    ) == [["yes"]]


def test_distinguishes_missing_table_missing_tbody_and_empty_tbody():
    pages = [
        None,
        "",
        '<table class="a b"></table><tbody>',
        '<table class="a b"><tbody></tbody>',
    ]
    assert split(pages, FIND_RECORD_TABLE) == [[], [], [None], [[]]]


@pytest.mark.parametrize("ending", UNCLOSED_MARKUP)
def test_malformed_page_does_not_affect_next_page(ending):
    page = "<tr><td>it's</td></tr><!-- --></script>"
    assert split([ending, page])[1:] == split([page])


@pytest.mark.parametrize("piece", UNCLOSED_MARKUP)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.perf_counter()
    split(["<table><tr><td>" + piece * 100_000], markup.every_table)
    assert time.perf_counter() - start_time < 10


class ReferenceCellParser(HTMLParser):
    """Reference cell extractor built on the standard library's HTML parser."""

    def __init__(self):
        super().__init__()
        self.rows, self.cell, self.spans = [], None, 0

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.rows.append([])
        elif tag == "td":
            self.cell = {"text": "", "span_text": None, "has_link": False, "href": None}
            self.rows[-1].append(self.cell)
        elif (
            self.cell
            and tag == "span"
            and (self.spans or self.cell["span_text"] is None)
        ):
            self.spans += 1
            self.cell["span_text"] = self.cell["span_text"] or ""
        elif self.cell and tag == "a" and not self.cell["has_link"]:
            self.cell.update(has_link=True, href=dict(attrs).get("href"))

    def handle_endtag(self, tag):
        if tag == "td":
            self.cell = None
        elif tag == "span" and self.spans:
            self.spans -= 1

    def handle_data(self, data):
        if self.cell and not self.cdata_elem:
            self.cell["text"] += data
            if self.spans:
                self.cell["span_text"] += data


ATTRIBUTES = st.sampled_from(
    ["", " href='/a?b=1&amp;c'", ' HREF="x>y"', " id=1", ' t="<td>" u=\'"\'']
)
HIDDEN_MARKUP = ["<!-- <tr> -->", "<script><td></script>"]
LEAVES = st.sampled_from(
    ["a", " ", "é", "&amp;", "&#246;", "1 < 2", ">", "'", "<br>", *HIDDEN_MARKUP]
)


def element(names: list[str], children):
    parts = st.tuples(
        st.sampled_from(names), ATTRIBUTES, st.lists(children, max_size=3)
    )
    return parts.map(lambda p: f"<{p[0]}{p[1]}>{''.join(p[2])}</{p[0]}>")


INLINE = st.recursive(
    LEAVES, partial(element, ["span", "SPAN", "a", "b"]), max_leaves=5
)
ROWS = element(["tr", "TR"], element(["td", "TD", "th"], INLINE))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(ROWS | INLINE, max_size=4).map("".join), min_size=1, max_size=3)
)
def test_well_formed_markup_matches_stdlib_parser(pages):
    parser = ReferenceCellParser()
    parser.feed("".join(pages))
    assert [row for (section,) in split(pages) for row in section] == parser.rows


FRAGMENTS = ["<", ">", "</", "td", "tr", "table", "tbody", " class='a b'", '"', "="]
FRAGMENTS += ["!--", "a", "é", "span"]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | ROWS).map("".join), min_size=1, max_size=3
    )
)
def test_parsing_is_independent_of_batching(pages):
    for find_sections in (markup.whole_page, markup.every_table, FIND_RECORD_TABLE):
        batch_results = split(pages, find_sections)
        assert batch_results[:1] == split(pages[:1], find_sections)
        assert (
            batch_results[1:]
            == markup.parse_pages(pa.array(pages)[1:], find_sections).tolist()
        )
