"""Resolve CSS `display` and `visibility` from a page's embedded stylesheets and inline styles.

Selectors made up of a tag, classes and an id are matched exactly. Other rules depend on ancestors,
element state or media queries. They can show an element but never hide one, so text is kept when
its visibility is uncertain.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

HIDDEN_STYLE_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}

# Values of the `media` attribute for which a stylesheet applies on every screen.
SCREEN_MEDIA_TYPES = ("", "all", "screen")

COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?|<!--|-->""", re.DOTALL
)
UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
SELECTOR_NAME = re.compile(r"[.#]?[\w-]++")
PLAIN_SELECTOR = re.compile(f"(?:{SELECTOR_NAME.pattern})++")
BRACKETED = re.compile(r"\([^()]*+\)|\[[^][]*+\]")
PSEUDO_CLASS = re.compile(r":[\w-]*+")
COMBINATOR = re.compile(r"[\s>+~]")


class CssDeclaration(NamedTuple):
    """A declaration that sorts by cascade precedence: the greatest matching one applies."""

    important: bool
    inline: bool
    specificity: tuple[int, ...]
    position: int
    value: str


class StyleIndex:
    """A page's CSS rules, each indexed by one tag, class or id that its selector requires."""

    def __init__(self):
        self._rules: dict[str, dict[tuple[frozenset[str], str], CssDeclaration]] = (
            defaultdict(dict)
        )
        self._positions = count()

    def __bool__(self) -> bool:
        return bool(self._rules)

    def add_sheet(self, css: str, media: str = "") -> None:
        """Add the rules of a `style` element, skipping malformed ones."""
        preludes = []
        always_applies = media.strip().lower() in SCREEN_MEDIA_TYPES
        for text, brace in UP_TO_BRACE.findall(COMMENT_OR_STRING.sub("", css)):
            if brace == "{":
                preludes.append(text.rpartition(";")[2])
            elif preludes:
                selectors = preludes.pop()
                for declaration in _parse_declarations(text):
                    self._add_rule(
                        selectors, *declaration, certain=always_applies and not preludes
                    )

    def of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return an element's cascaded `display` and `visibility` values, omitting unset ones."""
        names = {"*", tag, f"#{attributes.get('id', '')}"}
        names.update(f".{name}" for name in attributes.get("class", "").split())
        matches = [
            (declaration, prop)
            for name in names
            for (required, prop), declaration in self._rules.get(name, {}).items()
            if required <= names
        ]
        for prop, value, important in _parse_declarations(attributes.get("style", "")):
            matches.append(
                (CssDeclaration(important, True, (), len(matches), value), prop)
            )
        return {prop: declaration.value for declaration, prop in sorted(matches)}

    def _add_rule(
        self, selectors: str, prop: str, value: str, important: bool, certain: bool
    ) -> None:
        for selector in map(str.strip, BRACKETED.sub(":", selectors).split(",")):
            if value in HIDDEN_STYLE_VALUES[prop] and not (
                certain and PLAIN_SELECTOR.fullmatch(selector)
            ):
                continue
            subject = SELECTOR_NAME.findall(
                COMBINATOR.split(PSEUDO_CLASS.sub("", selector))[-1]
            )
            required = frozenset(
                name if name[0] in ".#" else name.lower() for name in subject
            )
            num_ids, num_classes = selector.count("#"), selector.count(
                "."
            ) + selector.count(":")
            specificity = num_ids, num_classes, len(SELECTOR_NAME.findall(selector))
            declaration = CssDeclaration(
                important, False, specificity, next(self._positions), value
            )
            bucket = self._rules[min(required, default="*")]
            bucket[required, prop] = max(
                bucket.get((required, prop), declaration), declaration
            )


def _parse_declarations(block: str) -> Iterator[tuple[str, str, bool]]:
    """Yield (property, value, important) for each `display` or `visibility` declaration."""
    for declaration in block.lower().split(";"):
        prop, _, rest = declaration.partition(":")
        value, _, priority = rest.partition("!")
        if prop.strip() in HIDDEN_STYLE_VALUES and value.strip():
            yield prop.strip(), value.strip(), priority.strip() == "important"
