"""Minimal CSS support for resolving element visibility and whitespace handling from a page's embedded style sheets.

Selectors made of a tag, classes and an id follow the standard cascade. A rule with further conditions, such as
ancestors, hover state or media queries, may show an element but never hides one.
"""

from __future__ import annotations

import re
import sys
from typing import NamedTuple

DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
HIDING_VALUES = frozenset({"none", "hidden", "collapse"})

COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|(?<!\\)(?:"(?:[^"\\\n]|\\.)*"?|'(?:[^'\\\n]|\\.)*'?)|<!--|-->""",
    re.DOTALL,
)
UP_TO_BRACE = re.compile(r"([^{}]*)([{}]|\Z)")
ESCAPE = re.compile(r"\\(?:([0-9a-fA-F]{1,6})\s?|(.))")
COMMA = re.compile(r"(?<!\\),")
COMBINATOR = re.compile(r"[\s>+~]+")
PLAIN_SELECTOR = re.compile(r"(\*|[\w-]*)((?:[.#][\w-]+)*)")
CLASS_OR_ID = re.compile(r"[.#][\w-]+")

# Specificity is the tuple (inline style, ids, classes, tags).
INLINE_SPECIFICITY = (1, 0, 0, 0)


class _CascadeValue(NamedTuple):
    """A declared property value, ordered by cascade precedence. The highest takes effect."""

    important: bool
    specificity: tuple[int, int, int, int]
    order: int
    value: str


class StyleSheet:
    """A page's CSS ``rules``, each indexed by one of the simple selectors an element must match."""

    def __init__(self) -> None:
        self.rules: dict[str, dict[tuple[frozenset[str], str], _CascadeValue]] = {}
        self._claims = 0

    def add(self, css: str, conditional: bool = False) -> None:
        """Parse possibly malformed CSS and add its rules. A ``conditional`` sheet applies only to some media."""
        block_stack = [("", conditional)]
        for text, brace in UP_TO_BRACE.findall(COMMENT_OR_STRING.sub("", css)):
            body, _, prelude = text.rpartition(";") if brace == "{" else (text, "", "")
            selectors, is_conditional = block_stack[-1]
            if declarations := DECLARATION.findall(body.lower()):
                for selector in filter(None, map(str.strip, COMMA.split(selectors))):
                    self._add_rule(selector, declarations, is_conditional)
            if prelude.lstrip().startswith("@"):
                block_stack.append((selectors, True))
            elif brace == "{":
                # Commas inside parentheses do not separate selectors, so treat the whole list as conditional.
                block_stack.append(
                    (prelude, conditional or len(block_stack) > 1 or "(" in prelude)
                )
            elif len(block_stack) > 1:
                block_stack.pop()

    def style_of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Resolve an element's property values from the matching rules and its inline ``style``."""
        inline_declarations = enumerate(
            DECLARATION.findall(attributes.get("style", "").lower())
        )
        candidates = [
            (_CascadeValue(bool(important), INLINE_SPECIFICITY, order, value), prop)
            for order, (prop, value, important) in inline_declarations
        ]
        if self.rules:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            element_selectors = {"*", tag, f"#{attributes.get('id', '')}", *classes}
            indexed_rules = (
                rule
                for selector in element_selectors & self.rules.keys()
                for rule in self.rules[selector].items()
            )
            candidates += [
                (candidate, prop)
                for (required, prop), candidate in indexed_rules
                if required <= element_selectors
            ]
        return {prop: candidate.value for candidate, prop in sorted(candidates)}

    def _add_rule(
        self,
        selector: str,
        declarations: list[tuple[str, str, str]],
        is_conditional: bool,
    ) -> None:
        # Mask escape sequences, since an escaped character is always part of an identifier.
        masked = ESCAPE.sub(lambda escape: "_" * len(escape[0]), selector)
        compounds = COMBINATOR.split(masked)
        subject = PLAIN_SELECTOR.match(masked, len(masked) - len(compounds[-1]))
        raw_names = (
            selector[slice(*match.span())]
            for match in CLASS_OR_ID.finditer(masked, *subject.span(2))
        )
        required = [
            subject[1].lower() or "*",
            *(ESCAPE.sub(_decode_escape, name) for name in raw_names),
        ]
        always_applies = subject[0] == masked and not is_conditional
        tag_count = sum(compound[:1].isalpha() for compound in compounds)
        specificity = (0, masked.count("#"), sum(map(masked.count, ".:[")), tag_count)
        for prop, value, important in declarations:
            if always_applies or (prop != "white-space" and value not in HIDING_VALUES):
                self._claims += 1
                candidate = _CascadeValue(
                    bool(important), specificity, self._claims, value
                )
                bucket = self.rules.setdefault(required[-1], {})
                key = (frozenset(required), prop)
                bucket[key] = max(candidate, bucket.get(key, candidate))


def _decode_escape(escape: re.Match) -> str:
    return escape[2] or chr(min(int(escape[1], 16), sys.maxunicode))
