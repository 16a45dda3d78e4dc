"""A lenient HTML tree builder that inserts implied tags and keeps only content a browser would render."""

from __future__ import annotations

import re
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

from caseflow.llm.html_style import StyleSheet

# Element categories, following the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript rp script style svg template title video".split()
)
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
    )
)

# Document structure tags contribute no text themselves, so they may be missing or misplaced.
DOCUMENT_TAGS = frozenset("html head body".split())

# Scope boundaries: an explicit or implied end tag does not close elements outside these.
SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
TABLE_SCOPE_TAGS = frozenset({"table", "template"})

# Start tags that implicitly close an open element, mapped to (tags to close, scope boundaries).
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, SCOPE_TAGS),
    "optgroup": ({"option", "optgroup"}, SCOPE_TAGS),
    "tr": (TABLE_PART_TAGS - ROW_GROUP_TAGS, TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, SCOPE_TAGS | BLOCK_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, TABLE_SCOPE_TAGS)),
    **dict.fromkeys(ROW_GROUP_TAGS, (TABLE_PART_TAGS, TABLE_SCOPE_TAGS)),
}

# Values of the media attribute for which a style sheet applies to every screen.
SCREEN_MEDIA_TYPES = ("", "all", "screen")

# As in browsers, elements nested beyond this depth become siblings. Their text is kept.
MAX_DEPTH = 100

# An unterminated comment, declaration or tag matches through the end of the input, so no input is scanned twice.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?|(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")


@dataclass(slots=True)
class Element:
    """An HTML element with its text and child elements in document order. ``number`` is set for ordered list items."""

    tag: str
    attributes: dict[str, str]
    visible: bool = True
    preformatted: bool = False
    number: int | None = None
    children: list[Element | str] = field(default_factory=list)


class TreeBuilder:
    """Parses a page into a tree at ``root`` and records its first ``title``.

    Omits non-rendered elements such as scripts and styles, ``hidden`` elements, closed dialogs, the contents of a
    closed ``details`` except its summary, and anything hidden by inline styles or ``stylesheet``. Embedded style
    elements apply regardless of position, so they are only collected in ``own_sheet``; :func:`build_tree` applies them.
    """

    def __init__(self, html: str, stylesheet: StyleSheet) -> None:
        self.own_sheet = StyleSheet()
        self._sheet = stylesheet
        self.root = Element("body", {})
        self.title: str | None = None
        self._open = [self.root]
        position = 0
        while markup := MARKUP.search(html, position):
            if markup.start() > position:
                self._text(_decode_entities(html[position : markup.start()]))
            position = markup.end()
            closing_slash, name, raw_attributes = markup.groups()
            if not name or (tag := name.lower()) in DOCUMENT_TAGS:
                continue
            if closing_slash:
                self._end(tag)
                continue
            self._start(tag, raw_attributes)
            if tag in RAW_TEXT_TAGS:
                position = self._raw_text(tag, html, position)
        self._text(_decode_entities(html[position:]))

    def _raw_text(self, tag: str, html: str, start: int) -> int:
        end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE | re.ASCII).search(
            html, start
        )
        end = end_tag.start() if end_tag else len(html)
        if (
            tag == "title"
            and self.title is None
            and all(element.tag != "svg" for element in self._open)
        ):
            self.title = " ".join(_decode_entities(html[start:end]).split())
        elif tag == "style" and all(
            element.tag != "template" for element in self._open
        ):
            media = self._open[-1].attributes.get("media", "").strip().lower()
            self.own_sheet.add(
                html[start:end], conditional=media not in SCREEN_MEDIA_TYPES
            )
        elif tag in PREFORMATTED_TAGS:
            self._text(
                _decode_entities(html[start:end])
                if tag == "textarea"
                else html[start:end]
            )
        return end

    def _text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.visible and not _is_collapsed(parent):
            parent.children.append(text)

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in TABLE_PART_TAGS and all(
            element.tag != "table" for element in self._open
        ):
            return
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        while tag in IMPLIED_END_TAGS and self._close(*IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELL_TAGS and (
            self._open[-1].tag == "table" or self._open[-1].tag in ROW_GROUP_TAGS
        ):
            self._start("tr", "")

        parent = self._open[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(ATTRIBUTE.findall(raw_attributes))
        }
        style = (
            self._sheet.style_of(tag, attributes)
            if self._sheet.rules or "style" in attributes
            else {}
        )
        element = Element(
            tag,
            attributes,
            parent.visible,
            parent.preformatted or tag in PREFORMATTED_TAGS,
        )
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            element.visible = style["visibility"] == "visible"
        if "white-space" in style:
            element.preformatted = style["white-space"].startswith("pre")
        is_hidden = (
            tag in NON_RENDERED_TAGS
            or "hidden" in attributes
            or style.get("display") == "none"
            or (tag == "dialog" and "open" not in attributes)
            or (tag != "summary" and _is_collapsed(parent))
        )
        if not is_hidden:
            parent.children.append(element)
        is_self_closing = tag in VOID_TAGS or (
            tag == "svg" and raw_attributes.endswith("/")
        )
        if not is_self_closing and len(self._open) < MAX_DEPTH + is_hidden:
            self._open.append(element)

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._start(tag, "")
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close({tag}, TABLE_SCOPE_TAGS)
        elif tag in BLOCK_TAGS:
            scope = SCOPE_TAGS | LIST_TAGS if tag == "li" else SCOPE_TAGS
            if (
                not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope)
                and tag == "p"
            ):
                self._open[-1].children.append(Element(tag, {}))
        else:
            # A misnested inline end tag leaves the blocks inside it open.
            self._close(
                {tag},
                (
                    ()
                    if tag in NON_RENDERED_TAGS or tag in SCOPE_TAGS
                    else IMPLIED_END_TAGS["a"][1]
                ),
            )

    def _close(self, tags: Container[str], scope: Container[str]) -> bool:
        """Close the innermost open element in ``tags`` and its descendants, unless a ``scope`` tag is reached first."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth:]
                return True
            if self._open[depth].tag in scope:
                break
        return False


def build_tree(html: str) -> TreeBuilder:
    """Parse a page and apply its embedded style sheets. A second pass runs only if they contain relevant rules."""
    tree = TreeBuilder(html, StyleSheet())
    return TreeBuilder(html, tree.own_sheet) if tree.own_sheet.rules else tree


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes


def _decode_entities(text: str) -> str:
    return unescape(OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
