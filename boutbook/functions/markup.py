"""Parse HTML pages into table rows and cells. Runs in Python workers on the executors.

Spark's XML functions reject real-world HTML, and a general HTML parser spends most of its time on
elements that hold no data. This module uses Arrow to split batches of pages on the relevant tags
only. It accepts any input and runs in linear time.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from html import unescape

import pyarrow as pa
import pyarrow.compute as pc

CELL_TYPE = "struct<text string, span_text string, has_link boolean, href string>"

# Parsing uses many times the HTML's size in memory, so batches are limited to about this size.
_BYTES_AT_ONCE = 1 << 20

# Selects the sections of a page to parse rows from; None represents a missing section.
SectionFinder = Callable[[str], list[str | None]]


def _compile_pattern(source: str) -> re.Pattern[str]:
    return re.compile(source, re.IGNORECASE | re.DOTALL | re.ASCII)


_TABLE, _TBODY, _SPAN = (
    _compile_pattern(rf"</?+{name}(?=[\s/>])([^>]*+)>?")
    for name in ("table", "tbody", "span")
)
_ANY_TAG = _compile_pattern(r"<[a-zA-Z/!?][^>]*>?")
_ATTRIBUTE = _compile_pattern(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Text that only looks like markup: comments, scripts, styles, and brackets in attribute values.
_HIDDEN = r"<!--.*?(?:-->|$)|<script[\s/>].*?(?:</script\s*>|$)|<style[\s/>].*?(?:</style\s*>|$)"
_BRACKET_IN_VALUE = r"""<[a-zA-Z][^<>]*=\s*(?:"[^"]*[<>]|'[^']*[<>])"""
_HIDDEN_OR_TAG = _compile_pattern(
    rf"""{_HIDDEN}|<([a-z](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)"""
)

# Very long numeric references can exceed Python's int conversion limit and are not real characters.
_ENDLESS_REFERENCE = _compile_pattern(r"&#[0-9]{600,}")


def _decode_entities(text: str) -> str:
    return unescape(_ENDLESS_REFERENCE.sub("&#0", text)) if "&" in text else text


def _apply_fallback(
    pattern: str,
    fallback: Callable[[str], str | None],
    markup: pa.Array,
    defaults: pa.Array,
) -> pa.Array:
    """Apply ``fallback`` to the markup values matching ``pattern``; use ``defaults`` elsewhere."""
    needs_fallback = pc.match_substring_regex(markup, pattern).fill_null(False)
    replacements = pa.array(
        map(fallback, markup.filter(needs_fallback).tolist()), defaults.type
    )
    return pc.replace_with_mask(defaults, needs_fallback, replacements)


def _escape_brackets(found: re.Match[str]) -> str:
    tag = found[1]
    return "<" + tag.replace("<", "&lt;").replace(">", "&gt;") if tag else found[0]


def _sanitize_markup(pages: pa.Array) -> pa.Array:
    """Escape angle brackets in attribute values and blank out comments, scripts and styles."""
    escape = partial(_HIDDEN_OR_TAG.sub, _escape_brackets)
    escaped = _apply_fallback(_BRACKET_IN_VALUE, escape, pages, pages)
    return pc.replace_substring_regex(escaped, f"(?is){_HIDDEN}", "<!>")


def _get_attribute(attributes: str, wanted: str) -> str | None:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == wanted:
            return _decode_entities("".join(value_groups))
    return None


def _iter_elements(
    markup: str, tag_pattern: re.Pattern[str], css_class: str | None = None
) -> Iterator[str]:
    """Yield the content of each outermost matching element. An unclosed one extends to the end."""
    depth = start = 0
    for tag in tag_pattern.finditer(markup):
        is_closing = tag[0].startswith("</")
        if depth:
            depth += -1 if is_closing else 1
            if not depth:
                yield markup[start : tag.start()]
        elif not is_closing and (
            css_class is None or _get_attribute(tag[1], "class") == css_class
        ):
            depth, start = 1, tag.end()
    if depth:
        yield markup[start:]


def whole_page(page: str) -> list[str | None]:
    """Return the whole page as one section, covering the rows of all its tables."""
    return [page]


def every_table(page: str) -> list[str | None]:
    """Return each top-level table of the page as a separate section."""
    return list(_iter_elements(page, _TABLE))


def first_table_body(css_class: str, page: str) -> list[str | None]:
    """Return the first ``tbody`` of the first table whose class is exactly ``css_class``."""
    table = next(_iter_elements(page, _TABLE, css_class), None)
    return [] if table is None else [next(_iter_elements(table, _TBODY), None)]


def _extract_first_match(pattern: str, markup: pa.Array) -> pa.Array:
    return pc.struct_field(pc.extract_regex(markup, f"(?is){pattern}"), "found")


def _extract_text(markup: str) -> str:
    return "".join(map(_decode_entities, _ANY_TAG.split(markup)))


def _extract_texts(markup: pa.Array) -> pa.Array:
    stripped = pc.replace_substring_regex(markup, _ANY_TAG.pattern, "")
    return _apply_fallback("&", _extract_text, markup, stripped)


def _extract_first_spans(cells: pa.Array) -> pa.Array:
    flat_spans = _extract_first_match(
        r"<span(?:[\s/][^>]*)?>(?P<found>.*?)(?:</span[\s/>]|$)", cells
    )
    nested_pattern = "(?is)<span.*<span"
    return _apply_fallback(
        nested_pattern,
        lambda c: next(_iter_elements(c, _SPAN), None),
        cells,
        flat_spans,
    )


def _build_cell_structs(cells: pa.Array) -> pa.StructArray:
    links = _extract_first_match(r"<a(?P<found>(?:[\s/][^>]*)?)>", cells)
    null_hrefs = pa.nulls(len(cells), pa.string())
    hrefs = _apply_fallback(
        "(?i)href", partial(_get_attribute, wanted="href"), links, null_hrefs
    )
    fields = [
        _extract_texts(cells),
        _extract_texts(_extract_first_spans(cells)),
        links.is_valid(),
        hrefs,
    ]
    return pa.StructArray.from_arrays(fields, ["text", "span_text", "has_link", "href"])


def _map_list_values(
    lists: pa.ListArray, transform: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lists.offsets, transform(lists.values), mask=lists.is_null()
    )


def _split_on_tag(tag: str, markup: pa.Array) -> pa.ListArray:
    return pc.list_slice(
        pc.split_pattern_regex(markup, rf"(?i)<{tag}(?:[\s/][^>]*)?>"), 1
    )


def _truncate_at_tag(tag: str, markup: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(markup, rf"(?is)</?{tag}[\s/>].*", "")


def _parse_cells(cells: pa.Array) -> pa.Array:
    # Most cells repeat (results, methods, years), so parse each distinct value only once.
    encoded = cells.dictionary_encode()
    return _build_cell_structs(_truncate_at_tag("t[dh]", encoded.dictionary)).take(
        encoded.indices
    )


def _parse_rows(rows: pa.Array) -> pa.ListArray:
    return _map_list_values(
        _split_on_tag("td", _truncate_at_tag("tr", rows)), _parse_cells
    )


def parse_pages(pages: pa.Array, find: SectionFinder) -> pa.ListArray:
    """Parse each page into nested lists of sections, rows and cells."""
    sections_per_page = map(find, _sanitize_markup(pages.fill_null("")).tolist())
    sections = pa.array(sections_per_page, pa.list_(pa.string()))
    return _map_list_values(
        sections,
        lambda markup: _map_list_values(_split_on_tag("tr", markup), _parse_rows),
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``_BYTES_AT_ONCE`` of HTML. A larger page gets its own slice."""
    start = slice_bytes = 0
    for index, page_bytes in enumerate(
        pc.binary_length(batch["html"]).fill_null(0).tolist()
    ):
        if slice_bytes and slice_bytes + page_bytes > _BYTES_AT_ONCE:
            yield batch.slice(start, index - start)
            start, slice_bytes = index, 0
        slice_bytes += page_bytes
    yield batch.slice(start)


def read_batches(
    find: SectionFinder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the ``html`` column of each batch with its parsed ``sections``."""
    for pages in (chunk for batch in batches for chunk in _split_batch(batch)):
        yield pages.drop_columns("html").append_column(
            "sections", parse_pages(pages["html"], find)
        )
