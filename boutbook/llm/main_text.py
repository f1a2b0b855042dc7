"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Content has a high text-to-tag ratio, while menus and buttons have a low one; tags used to format
prose carry almost no weight. Per-line ratios are smoothed with a Gaussian kernel, so that a sparse
line among dense ones counts as content, and 2-means clustering picks a threshold for each page. The
lines above it locate the article, which extends to the boundaries of their enclosing element. Runs
of lines that stay below the threshold are removed even within that element.

The ratio alone cannot distinguish a long comment or cookie notice from an article, so lines that
the markup identifies as boilerplate get a ratio of zero, and lines outside a declared article are
down-weighted.
"""

from collections import Counter
from collections.abc import Callable, Iterable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boutbook.llm.arrays import Batches, find_run_offsets, split_batches
from boutbook.llm.page_lines import (
    CONTAINER_TAGS,
    BOILERPLATE_HEADING_PATTERN,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    Page,
)
from boutbook.llm.words import encode_utf8

# A line with at least this fraction of its text in links is a menu entry.
_LINK_SHARE = 0.7
# The article search starts at the smallest container with this fraction of the dense text.
_REGION_SHARE = 0.75
# An <article> or <main> without the page title is trusted only above this fraction of the text.
_LANDMARK_SHARE = 0.5
# Weight applied to the ratios of lines outside the declared article.
_OUTSIDE_WEIGHT = 0.1
# Floor on a line's tag count, and cap on its ratio (at which it is considered plain text).
_LEAST_TAGS, _FULL_RATIO = 0.02, 50
# Weight of link text, and the maximum number of characters it can contribute per line.
_LINK_WEIGHT, _MOST_LINK_CHARS = 0.5, 8
# Upper bound on a page's ratio threshold, regardless of how its lines cluster.
_THIN_RATIO = 5
_WHOLE_PAGE = ("body", "html")
_SUBHEADINGS = HEADING_TAGS - {"h1"}


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalizing the kernel weights at the edges."""
    radius = ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(values)), kernel)
    return (np.convolve(values, kernel) / weights)[radius:-radius]


def find_upper_cluster(values: np.ndarray) -> np.ndarray:
    """Return a mask for the higher of the two clusters that minimize within-cluster variance."""
    if len(values) < 2:
        return np.ones(len(values), bool)
    sorted_values = np.sort(values)
    lower_sizes = np.arange(1, len(values))
    deviations = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return (
        values
        >= sorted_values[
            1 + np.argmax(deviations**2 / (lower_sizes * lower_sizes[::-1]))
        ]
    )


def _count_chars_by_element(page: Page, lines: Iterable[Line]) -> Counter[Element]:
    """Count the characters of the given lines in each element, including its descendants."""
    char_counts = Counter()
    for line in lines:
        char_counts[line.element] += len(line.text)
    for element in reversed(page.elements[1:]):
        if element in char_counts:
            char_counts[element.parent] += char_counts[element]
    return char_counts


def _collect_subtrees(page: Page, is_root: Callable[[Element], object]) -> set[Element]:
    """Return the elements that match ``is_root`` and all their descendants."""
    matched = set()
    for element in page.elements:
        if element.parent in matched or is_root(element):
            matched.add(element)
    return matched


def _find_boilerplate_sections(page: Page) -> set[Element]:
    """Return the elements in sections with a boilerplate subheading such as "Comments".

    A section ends at the next sibling heading of the same or a higher level.
    """
    boilerplate, open_sections = set(), {}
    lines = (line for line in page.lines if line.element.tag in _SUBHEADINGS)
    headings = {
        line.element
        for line in lines
        if BOILERPLATE_HEADING_PATTERN.fullmatch(line.text)
    }
    for element in page.elements if headings else ():
        if element in headings:
            open_sections[element.parent] = element.tag
        elif element.tag in HEADING_TAGS and element.tag <= open_sections.get(
            element.parent, ""
        ):
            del open_sections[element.parent]
        if element.parent in open_sections or element.parent in boilerplate:
            boilerplate.add(element)
    return boilerplate


def _remove_boilerplate(page: Page) -> list[Line]:
    """Return the non-boilerplate lines, including the title and lead in an article's own header.

    A marked element is treated as a page wrapper rather than boilerplate if it contains the page's
    ``main``, or most of its text and its title. On a page without a title, a form or a sidebar
    layout must contain every ``article`` instead. A suspect element counts as marked, unless it is
    inside an article or next to the title.
    """
    char_counts = _count_chars_by_element(page, page.lines)
    title_chars = _count_chars_by_element(
        page, (line for line in page.lines if line.element.tag == "h1")
    )
    in_main = _collect_subtrees(page, lambda element: element.tag == "main")
    main_chars = _count_chars_by_element(
        page, (line for line in page.lines if line.element in in_main)
    )
    in_article = in_main | _collect_subtrees(
        page, lambda element: element.tag == "article"
    )
    article_chars = _count_chars_by_element(
        page, (line for line in page.lines if line.element in in_article)
    )
    title_parents = {
        e.parent
        for e in title_chars
        if e.tag == "h1" and e.parent.tag not in _WHOLE_PAGE
    }
    trusted = in_article | _collect_subtrees(page, title_parents.__contains__)

    def is_boilerplate(element: Element) -> bool:
        is_marked = element.marks or (element.suspect and element not in trusted)
        if not is_marked or (element in main_chars and element not in in_main):
            return False
        if element.marks == {"header"}:
            return element not in in_article
        has_every_article = (
            0 < article_chars[element] == article_chars[page.elements[0]]
        )
        is_layout = (
            not title_chars
            and has_every_article
            and element.marks <= {"form", "sidebar"}
        )
        is_wrapper = (element in title_chars or is_layout) and 2 * char_counts[
            element
        ] > char_counts[page.elements[0]]
        return not is_wrapper

    boilerplate = _collect_subtrees(page, is_boilerplate) | _find_boilerplate_sections(
        page
    )
    headers = _collect_subtrees(
        page, lambda element: "header" in element.marks and element in in_article
    )
    return [
        line
        for line in page.lines
        if line.element not in boilerplate
        and (line.element not in headers or line.element.tag in PROSE_TAGS)
    ]


def _find_content_landmark(page: Page, lines: list[Line]) -> Element | None:
    """Return the ``article`` that marks the page's content, falling back to ``main``, or None."""
    char_counts = _count_chars_by_element(page, lines)
    title_chars = _count_chars_by_element(
        page, (line for line in lines if line.element.tag == "h1")
    )
    min_chars = _LANDMARK_SHARE * char_counts[page.elements[0]]
    for tag in ("article", "main"):
        candidates = [
            e
            for e in page.elements
            if e.tag == tag and (e in title_chars or char_counts[e] > min_chars)
        ]
        if candidates:
            return max(
                candidates,
                key=lambda element: (element in title_chars, char_counts[element]),
            )
    return None


def _is_link(line: Line) -> bool:
    return line.link_chars >= _LINK_SHARE * len(line.text)


def _is_menu_entry(line: Line) -> bool:
    return _is_link(line) and line.element.tag not in HEADING_TAGS


def _expand_to_sibling_sections(
    page: Page, lines: list[Line], root: Element
) -> set[Element]:
    """Return the subtrees of ``root`` and of the sibling articles or sections that continue it.

    A sibling with its own title or a linked heading is a separate article and is excluded.
    """
    siblings = {
        e for e in page.elements if e.tag == root.tag and e.parent is root.parent
    }
    if root.tag not in ("article", "section") or len(siblings) == 1:
        return _collect_subtrees(page, lambda element: element is root)
    headings = (line for line in lines if line.element.tag in HEADING_TAGS)
    title_chars = _count_chars_by_element(
        page, (h for h in headings if h.element.tag == "h1" or _is_link(h))
    )
    return _collect_subtrees(
        page, lambda e: e is root or (e in siblings and e not in title_chars)
    )


def _get_elements_from_title(lines: list[Line]) -> set[Element]:
    """Return the elements of the lines from the title onward, or of all lines if there is none.

    When a page declares no article, its content is assumed to start at the title.
    """
    title_index = next(
        (i for i, line in enumerate(lines) if line.element.tag == "h1"), 0
    )
    return {line.element for line in lines[title_index:]}


def _ratios(lines: list[Line]) -> np.ndarray:
    char_counts, link_chars, tag_counts = np.array(
        [(len(line.text), line.link_chars, line.tags) for line in lines]
    ).T
    weighted_chars = (char_counts - link_chars).clip(min=0) + (
        _LINK_WEIGHT * link_chars
    ).clip(max=_MOST_LINK_CHARS)
    return weighted_chars / np.maximum(tag_counts, _LEAST_TAGS)


def _compute_text_density(
    lines: list[Line], weights: np.ndarray | float = 1
) -> np.ndarray:
    """Return the capped, weighted, log-scaled ratios used for smoothing and clustering."""
    return np.log1p(_ratios(lines).clip(max=_FULL_RATIO) * weights)


def _find_dense_lines(
    page: Page, weights: dict[Element, float], sigma: float
) -> tuple[list[int], float]:
    """Return the indices of the lines in the upper cluster and the threshold between clusters."""
    line_weights = np.array([weights.get(line.element, 0.0) for line in page.lines])
    density = smooth(_compute_text_density(page.lines, line_weights), sigma)
    is_eligible = (line_weights > 0) & [not _is_menu_entry(line) for line in page.lines]
    in_upper = find_upper_cluster(density)
    threshold = (
        0
        if in_upper.all()
        else (density[in_upper].mean() + density[~in_upper].mean()) / 2
    )
    is_dense = is_eligible & in_upper
    return (
        np.flatnonzero(is_dense if is_dense.any() else is_eligible).tolist(),
        threshold,
    )


def _remove_low_density_runs(
    lines: list[Line], threshold: float, sigma: float
) -> list[Line]:
    """Remove each run of below-threshold lines in which any line is still below after smoothing.

    Inside an article, the kernel is twice as wide, so that it spans a short list or a table row.
    """
    density = _compute_text_density(lines)
    threshold = min(threshold, np.log1p(_THIN_RATIO))
    is_sparse = density < threshold
    # All the tags leading into an article count toward its first line, lowering its density.
    is_sparse[0] &= lines[0].element.tag not in HEADING_TAGS | {"p"}
    run_offsets = find_run_offsets(is_sparse)
    drop_mask = np.logical_or.reduceat(
        is_sparse & (smooth(density, 2 * sigma) < threshold), run_offsets[:-1]
    )
    return [
        line
        for line, drop in zip(lines, drop_mask.repeat(np.diff(run_offsets)))
        if not drop
    ]


def _find_main_container(page: Page, dense_lines: list[Line]) -> Element:
    """Return the innermost container with most of the dense text."""
    char_counts = _count_chars_by_element(page, dense_lines)
    child_counts = Counter(
        element.parent for element in _count_chars_by_element(page, page.lines)
    )
    min_chars = _REGION_SHARE * char_counts[page.elements[0]]
    candidates = (
        e
        for e in page.elements
        if e.tag in CONTAINER_TAGS and char_counts[e] >= min_chars
    )
    return [
        page.elements[0],
        *(element for element in candidates if child_counts[element] > 1),
    ][-1]


def _infer_article(
    page: Page, lines: list[Line], dense_indices: list[int]
) -> tuple[Element, list[int]]:
    """Return the common ancestor and the indices of the article's core lines.

    Core lines are dense lines that are not separated from the main container by a menu.
    """
    region = _find_main_container(page, [page.lines[i] for i in dense_indices])
    inside = _expand_to_sibling_sections(page, lines, region)
    in_navigation = _collect_subtrees(page, lambda element: "nav" in element.marks)
    outside = ({line.element for line in lines} | in_navigation) - inside
    segment_ids = np.cumsum(
        [line.element in outside and _is_menu_entry(line) for line in page.lines]
    )
    content_segments = {
        segment_ids[i] for i in dense_indices if page.lines[i].element in inside
    }
    # Smoothing also boosts isolated labels next to the container; they must not widen the region.
    is_content = find_upper_cluster(np.log1p(_ratios(page.lines)))
    is_content |= [
        line.element in inside or line.element.tag in PROSE_TAGS for line in page.lines
    ]
    core_indices = [
        i for i in dense_indices if is_content[i] and segment_ids[i] in content_segments
    ]
    core_chars = _count_chars_by_element(page, (page.lines[i] for i in core_indices))
    while core_chars[region] < core_chars[page.elements[0]]:
        region = region.parent
    return region, core_indices


def extract_content_lines(page: Page, sigma: float = 1.0) -> list[str]:
    """Return the text blocks of a page's article in document order."""
    lines = _remove_boilerplate(page)
    landmark = _find_content_landmark(page, lines)
    declared = (
        _expand_to_sibling_sections(page, lines, landmark)
        if landmark
        else _get_elements_from_title(lines)
    )
    weights = {
        line.element: 1 if line.element in declared else _OUTSIDE_WEIGHT
        for line in lines
    }
    dense_indices, threshold = (
        _find_dense_lines(page, weights, sigma) if weights else ([], 0)
    )
    if not dense_indices:
        return []
    region, core_indices = landmark, [
        i for i in dense_indices if page.lines[i].element in declared
    ]
    if not (region and core_indices):
        region, core_indices = _infer_article(
            page, lines, core_indices or dense_indices
        )
    is_bounded = region.tag not in _WHOLE_PAGE
    core_chars = _count_chars_by_element(page, (page.lines[i] for i in core_indices))
    roots = (
        declared
        if region is landmark
        else _expand_to_sibling_sections(page, lines, region)
    ) & set(core_chars)
    in_region = _collect_subtrees(
        page, lambda element: element in roots and element.tag not in _WHOLE_PAGE
    )

    def continues_article(line: Line) -> bool:
        if is_bounded or line.element in in_region:
            return line.element in in_region
        return line.element not in weights or line.element.tag in PROSE_TAGS

    first, last = core_indices[0], core_indices[-1]
    while first and (
        continues_article(previous := page.lines[first - 1])
        or previous.element.tag == "h1"
    ):
        first -= 1
    while last + 1 < len(page.lines) and continues_article(page.lines[last + 1]):
        last += 1
    article_lines = [
        line for line in page.lines[first : last + 1] if line.element in weights
    ]
    return [
        line.text for line in _remove_low_density_runs(article_lines, threshold, sigma)
    ]


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Extract article text from ``pages`` (``page_id``, ``url``, ``html``) without a shuffle.

    ``sigma`` is the smoothing width, in lines. Returns one row per input row, with ``page_id``,
    ``url``, ``text`` and ``declared_lang``. Character references are decoded, whitespace inside a
    block is collapsed to one space, and blocks are joined by a newline; ``<br>`` ends a block.

    A null or empty page, or one without an article, yields an empty string. Pages of any length or
    depth are parsed in full, and malformed markup is parsed on a best-effort basis. Null ids, null
    URLs and duplicate rows are preserved. Other columns are ignored, and empty input produces an
    empty result.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    def extract(batches: Batches) -> Batches:
        for batch in split_batches(batches, "html"):
            texts, languages = [], []
            for html in encode_utf8(batch["html"]):
                page = Page(html.decode(errors="replace"))
                texts.append("\n".join(extract_content_lines(page, sigma)))
                languages.append(page.language)
            with_text = batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )
            yield with_text.append_column(
                "declared_lang", pa.array(languages, pa.string())
            )

    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string, declared_lang string"
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
