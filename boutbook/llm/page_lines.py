"""Extract text lines from a web page using the standard library's streaming HTML parser."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import chain


def _to_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their role in the text flow.
HEADING_TAGS = _to_name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _to_name_set("blockquote caption dd dt figcaption li p pre")
CONTAINER_TAGS = _to_name_set("article body center div form html main section td")
_BLOCK_TAGS = (
    PROSE_TAGS
    | CONTAINER_TAGS
    | _to_name_set(
        "address aside br details dialog dl fieldset figure footer header hgroup hr legend"
    )
    | _to_name_set("menu nav ol summary table tbody tfoot th thead tr ul")
)
# Tags used to mark up body text; all others count as layout tags.
_TEXT_TAGS = PROSE_TAGS | _to_name_set(
    "abbr b br cite code dl em i mark ol q s strong sub sup table tbody td th thead tr u ul"
)
_VOID_TAGS = _to_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _to_name_set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video"""
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {"li": ("li",), "tr": ("td", "th", "tr")}
_IMPLIED_END_TAGS |= {
    tag: pair for pair in (("dd", "dt"), ("td", "th")) for tag in pair
}

# Tags, roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _to_name_set("aside dialog footer form header menu nav")
_ADVERT_WORDS = _to_name_set(
    "ad ads advert advertisement adverts promo sponsor sponsored"
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | _to_name_set(
    """alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright dialog footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pagination popup related replies share sidebar signup social subscribe toolbar
    widget"""
)
# Generic keywords that only describe a container's position or shape.
_LAYOUT_WORDS = _to_name_set(
    """area article articles bar block body bottom box button buttons col container content entry
    form global icons inner item items left link links list main media outer page panel post posts
    primary reader right secondary section site slot stories thread top unit user wrap wrapper"""
)
# Headings that identify their container as boilerplate, with an optional count.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|comentarios?|commentaires?|kommentare?|replies"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)|advertisement)[\W\d]*",
    re.IGNORECASE,
)
_TABLE_PART_TAGS = _to_name_set("tbody td tfoot th thead tr")
_NEVER_BOILERPLATE_TAGS = _to_name_set("body html main")
# Modifier classes describe an element's state or properties rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|layout|no|tag|with)[-_]\S*"
    r"|(?:ads|comments)[-_](?:closed|disabled|enabled|open)\b)"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block element that starts after ``lines_before`` lines of its page.

    ``marks`` holds its boilerplate markers. ``suspect`` is set even if a boilerplate keyword only
    appears within a longer name, as in "related-work".
    """

    tag: str
    parent: "Element | None"
    marks: frozenset[str] = frozenset()
    lines_before: int = 0
    suspect: bool = False


@dataclass
class Line:
    """The text between two block boundaries, with the layout tag count since the previous line."""

    text: str
    link_chars: int
    tags: int
    element: Element


def _tokenize_attributes(
    attributes: dict[str, str | None], *keys: str
) -> list[set[str]]:
    """Split each name in the given attributes into lowercase words, skipping modifier classes."""
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(filter(None, map(attributes.get, keys)))
    )
    return [
        set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) for name in names.split()
    ]


def _detect_boilerplate_markers(
    tag: str, attributes: dict[str, str | None]
) -> tuple[frozenset[str], bool]:
    """Return the boilerplate markers and ``suspect`` flag. Hyphenated tags are custom elements."""
    if tag in _NEVER_BOILERPLATE_TAGS or not (attributes or "-" in tag):
        return _BOILERPLATE_TAGS & {tag}, False
    if tag not in _BLOCK_TAGS and "-" not in tag:
        # On inline elements, classes like "comment" or "notice" usually style real content.
        return (
            _ADVERT_WORDS.intersection(
                chain(*_tokenize_attributes(attributes, "class"))
            ),
            False,
        )
    # A heading's id and label are usually derived from its text.
    label_attrs = () if tag in HEADING_TAGS else ("id", "itemprop")
    names = [
        set(tag.split("-")),
        *_tokenize_attributes(attributes, "class", "role", *label_attrs),
    ]
    # aria-label is free text, such as a title, so use it only if every word indicates boilerplate.
    if (
        label_attrs
        and (aria_words := set(chain(*_tokenize_attributes(attributes, "aria-label"))))
        <= _BOILERPLATE_WORDS
    ):
        names.append(aria_words)
    keywords = (
        _BOILERPLATE_WORDS - {"header", "footer"}
        if tag in _TABLE_PART_TAGS
        else _BOILERPLATE_WORDS
    )
    matches = (
        name
        for name in names
        if name - _LAYOUT_WORDS <= keywords or len(name & keywords) > 1
    )
    return keywords.intersection(chain(*matches)), not _BOILERPLATE_WORDS.isdisjoint(
        chain(*names)
    )


class Page(HTMLParser):
    """Parse a page into its visible ``lines``, block ``elements`` and declared ``language``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html", None)]
        self.language: str | None = None
        # Stack of open tags: (tag name, enclosing block, block depth, whether text is visible).
        self._open = [("", self.elements[0], 0, True)]
        self._depths = defaultdict(list)
        self._parts = []
        self._link_chars = 0
        self._tags = 0
        self.feed(
            _OVERLONG_REFERENCE_PATTERN.sub(
                r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}")
            )
        )
        self.close()
        self._end_line()

    def _end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._open[-1][1]
                if self._heads_a_box(element) and BOILERPLATE_HEADING_PATTERN.fullmatch(
                    text
                ):
                    element.parent.marks |= {"announced"}
                self.lines.append(Line(text, self._link_chars, self._tags, element))
                self._tags = 0
            self._parts, self._link_chars = [], 0

    def _heads_a_box(self, element: Element) -> bool:
        """Return whether the current line is a subheading and the first line of its parent."""
        return (
            element.tag in HEADING_TAGS
            and element.tag != "h1"
            and element.parent.tag not in _NEVER_BOILERPLATE_TAGS
            and element.parent.lines_before == len(self.lines)
        )

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag != "br" and self._open[-1][1].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_to(self._open[-1][2])
        self._tags += tag not in _TEXT_TAGS
        if tag == "html":
            self.language = (
                attributes.get("lang") or attributes.get("xml:lang") or self.language
            )
        elif (
            tag == "meta"
            and (attributes.get("http-equiv") or "").lower() == "content-language"
        ):
            self.language = self.language or attributes.get("content")
        if tag in _VOID_TAGS or (tag == "a" and "href" not in attributes):
            return
        _, block, depth, visible = self._open[-1]
        markers, suspect = _detect_boilerplate_markers(tag, attributes)
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if tag in _BLOCK_TAGS or (markers and "-" in tag):
            self._end_line()
            block = Element(tag, block, markers, len(self.lines), suspect)
            depth = len(self._open)
            self.elements.append(block)
        elif markers:
            hidden = True
        self._depths[tag].append(len(self._open))
        self._open.append(
            (tag, block, depth, visible and not hidden and tag not in _IGNORED_TAGS)
        )

    def handle_endtag(self, tag: str) -> None:
        self._tags += tag not in _TEXT_TAGS
        depths = self._depths[tag]
        is_block = tag in _BLOCK_TAGS or (
            depths and self._open[depths[-1]][2] == depths[-1]
        )
        if is_block:
            self._end_line()
        if not depths:
            return
        # A misnested inline end tag must not close a block that was opened inside it.
        if is_block or tag in _IGNORED_TAGS or depths[-1] > self._open[-1][2]:
            self._close_to(depths[-1])

    def handle_data(self, data: str) -> None:
        if self._open[-1][3]:
            self._parts.append(data)
            if self._depths["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)
