"""A lenient HTML tree builder that inserts implied tags and omits hidden content.

The element lists and rules follow the parsing and rendering sections of the HTML Living Standard.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

from stampwatch.llm.html_styles import StyleIndex


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
NON_RENDERED_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video"
)
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
BLOCK_TAGS = _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr legend li listing main nav p pre search section summary table"
    " xmp"
).union(HEADING_TAGS, LIST_TAGS, TABLE_PART_TAGS)

# Scope boundaries: a tag inside one of these cannot close an element outside it.
SCOPE_TAGS = _tag_set("button caption object table td template th")
TABLE_SCOPE_TAGS = _tag_set("table template")

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, SCOPE_TAGS | {"select"}),
    "optgroup": ({"option", "optgroup"}, SCOPE_TAGS | {"select"}),
    "tr": (TABLE_PART_TAGS - ROW_GROUP_TAGS | {"colgroup"}, TABLE_SCOPE_TAGS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(
        HEADING_TAGS, (HEADING_TAGS, SCOPE_TAGS | BLOCK_TAGS - HEADING_TAGS)
    ),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, TABLE_SCOPE_TAGS)),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption"}, (TABLE_PART_TAGS | {"colgroup"}, TABLE_SCOPE_TAGS)
    ),
}

# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
MAX_DEPTH = 128

MARKUP = re.compile(
    r"""<(?: (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")
UP_TO_LAST_STYLE_TAG = re.compile(r".*</style[\s/>]", re.IGNORECASE | re.DOTALL)


@dataclass(slots=True)
class Element:
    """An HTML element. `displayed=False` hides its subtree; descendants can override `visible`."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    displayed: bool = True
    visible: bool = True
    children: list["Element | str"] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse a page and return its body, keeping only visible elements and text."""
    stack = [Element("body")]
    styles = _parse_stylesheets(html)
    for text, tag, is_end, raw_attrs in _tokenize(html):
        if text and stack[-1].visible:
            stack[-1].children.append(text)
        # Every valid child of `head` is hidden by its own tag, so html/head/body can be ignored.
        if tag in ("", "html", "head", "body"):
            continue
        if not is_end or tag == "br":
            _open_element(stack, tag, raw_attrs, styles)
        elif not _close_element(stack, tag) and tag == "p":
            stack[-1].children.append(Element("p"))
    return stack[0]


def _parse_stylesheets(html: str) -> StyleIndex:
    """Index stylesheets outside templates up front, since they also apply to earlier elements."""
    styles = StyleIndex()
    template_depth = 0
    prefix_match = UP_TO_LAST_STYLE_TAG.match(html)
    for (_, tag, is_end, raw_attrs), (css, *_) in pairwise(
        _tokenize(prefix_match[0] if prefix_match else "")
    ):
        if tag == "template":
            template_depth = max(template_depth + (-1 if is_end else 1), 0)
        elif tag == "style" and not is_end and not template_depth:
            styles.add_sheet(css, _parse_attributes(raw_attrs).get("media", ""))
    return styles


def _tokenize(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, tag name or "", is end tag, raw attributes) tuples."""
    html = (
        html.removeprefix("\N{BOM}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    position = 0
    while markup := MARKUP.search(html, position):
        is_end, tag, raw_attrs = markup.groups("")
        tag = tag.lower()
        yield _decode_entities(html[position : markup.start()]), tag, bool(
            is_end
        ), raw_attrs
        position = markup.end()
        if tag in RAW_TEXT_TAGS and not is_end and not raw_attrs.endswith("/"):
            end = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            raw_text, position = html[position:end], end
            yield (
                _decode_entities(raw_text) if tag == "textarea" else raw_text
            ), "", False, ""
    yield _decode_entities(html[position:]), "", False, ""


def _decode_entities(text: str) -> str:
    return unescape(OVERLONG_REFERENCE.sub("&#xFFFD;", text)) if "&" in text else text


def _open_element(
    stack: list[Element], tag: str, raw_attrs: str, styles: StyleIndex
) -> None:
    if tag in IMPLIED_END_TAGS:
        _close_implied_elements(stack, *IMPLIED_END_TAGS[tag])
    if tag in BLOCK_TAGS:
        _close_implied_elements(stack, {"p"}, SCOPE_TAGS)
    if tag in CELL_TAGS and stack[-1].tag in ROW_GROUP_TAGS | {"table"}:
        _open_element(stack, "tr", "", styles)
    element = Element(
        tag, {}, stack[-1].displayed and tag not in NON_RENDERED_TAGS, stack[-1].visible
    )
    if raw_attrs or styles or tag == "dialog":
        _apply_attributes(element, raw_attrs, styles)
    if len(stack) > MAX_DEPTH:
        stack.pop()
    if element.displayed:
        stack[-1].children.append(element)
    is_self_closing = raw_attrs.endswith("/") and (
        tag in RAW_TEXT_TAGS or _in_foreign_content([*stack, element])
    )
    if tag not in VOID_TAGS and not is_self_closing:
        stack.append(element)


def _in_foreign_content(stack: list[Element]) -> bool:
    return any(element.tag in ("svg", "math") for element in stack)


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse an attribute string, keeping the first value of any duplicate attribute."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(ATTRIBUTE.findall(raw_attrs))
    }


def _apply_attributes(element: Element, raw_attrs: str, styles: StyleIndex) -> None:
    element.attributes = attributes = _parse_attributes(raw_attrs)
    style = (
        styles.of(element.tag, attributes) if styles or "style" in attributes else {}
    )
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    if (
        is_closed_dialog
        or "hidden" in element.attributes
        or style.get("display") == "none"
    ):
        element.displayed = False
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        element.visible = style["visibility"] == "visible"


def _close_implied_elements(
    stack: list[Element], tags_to_close: set[str], boundary_tags: frozenset[str]
) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags_to_close:
            del stack[depth:]
        elif stack[depth].tag in boundary_tags:
            return


def _close_element(stack: list[Element], tag: str) -> bool:
    """Close the innermost matching element and its descendants. Return False if none is in scope."""
    tags_to_close = HEADING_TAGS if tag in HEADING_TAGS else (tag,)
    boundary_tags = SCOPE_TAGS if tag in BLOCK_TAGS else BLOCK_TAGS
    if tag in TABLE_PART_TAGS or tag == "table":
        boundary_tags = TABLE_SCOPE_TAGS
    elif tag in NON_RENDERED_TAGS or tag in SCOPE_TAGS:
        boundary_tags = ()
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags_to_close:
            del stack[depth:]
            return True
        if stack[depth].tag in boundary_tags:
            break
    return False
