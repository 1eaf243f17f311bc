"""Resolve ``display``, ``visibility`` and ``white-space`` from a page's embedded style sheets and inline styles.

Supported selectors are a tag, a class, an id, or a tag with one class or id. Other rules depend on the device,
user interaction or the element's context, so they are handled conservatively: they never hide text, and if one
might make an element visible, style sheet rules that hide it are ignored. Text is kept when in doubt.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

_HIDDEN_VALUES = frozenset({"collapse", "hidden", "none"})
# Inline styles outrank every selector. Selector specificity is (has id, has class, has tag).
_INLINE_SPECIFICITY = (2, 0, 0)

_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*)([{}]|\Z)")
_PLAIN_SELECTOR = re.compile(r"(?=.)([\w-]*)([.#][\w-]+)?")
_QUALIFIER = re.compile(r"\[[^\[\]]*\]|\(.*|:[\w-]*", re.DOTALL)
_NAME = re.compile(r"[.#]?[\w-]+|[\s>+~*]")


class StyleSheet:
    """The combined CSS rules from all of a page's ``<style>`` elements."""

    def __init__(self):
        self.rules: dict[str, dict[str, tuple]] = defaultdict(dict)
        self.may_show: set[tuple[str, str]] = set()
        self.size = 0

    def add(self, css: str, conditional: bool = False) -> None:
        """Parse a style sheet and add its rules. A ``conditional`` sheet applies only to some media."""
        for selectors, body, is_nested in _parse_rules(css):
            declarations, self.size = _parse_declarations(body), self.size + 1
            for selector in map(
                str.strip, selectors.split(",") if declarations else []
            ):
                plain_match = not (
                    conditional or is_nested
                ) and _PLAIN_SELECTOR.fullmatch(selector)
                for name, (important, value) in declarations.items():
                    if plain_match:
                        rule = self.rules[
                            plain_match[1].lower() + (plain_match[2] or "")
                        ]
                        specificity = (
                            "#" in selector,
                            "." in selector,
                            bool(plain_match[1]),
                        )
                        rule[name] = max(
                            rule.get(name, ()),
                            (important, specificity, self.size, value),
                        )
                    elif value not in _HIDDEN_VALUES:
                        self.may_show.add((_key_selector(selector), name))

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return an element's cascaded style, resolved by importance, then specificity, then source order."""
        if not self.rules and "style" not in attributes:
            return {}
        suffixes = [
            "",
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in attributes.get("class", "").split()),
        ]
        selectors = suffixes + [tag + suffix for suffix in suffixes]
        candidates = [
            (*entry, name)
            for selector in selectors
            for name, entry in self.rules.get(selector, {}).items()
        ]
        ambiguous = {
            name
            for name in ("display", "visibility")
            for selector in selectors
            if (selector, name) in self.may_show
        }
        candidates = [
            (*rank, value, name)
            for *rank, value, name in candidates
            if value not in _HIDDEN_VALUES or name not in ambiguous
        ]
        for name, (important, value) in _parse_declarations(
            attributes.get("style", "")
        ).items():
            candidates.append((important, _INLINE_SPECIFICITY, 0, value, name))
        return {name: value for *_, value, name in sorted(candidates)}


def _parse_rules(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each block's selectors, its declarations and whether it is nested, for example in a media query."""
    prelude_stack = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", css)):
        if brace == "{":
            prelude_stack.append(text.rpartition(";")[2])
        elif prelude_stack:
            yield prelude_stack.pop(), text, bool(prelude_stack)


def _parse_declarations(body: str) -> dict[str, tuple[bool, str]]:
    """Map each property to ``(important, value)``, using its last ``!important`` value, or else its last value."""
    declarations = sorted(
        _DECLARATION.findall(body.lower()), key=lambda declaration: bool(declaration[2])
    )
    return {name: (bool(important), value) for name, value, important in declarations}


def _key_selector(selector: str) -> str:
    """Return a tag, class or id that every matching element must have, or an empty string if any might match."""
    last_token = ["", *_NAME.findall(_QUALIFIER.sub("", selector))][-1].strip(
        " \t\n>+~*"
    )
    if "\\" in selector or ("(" in selector and not selector.endswith(")")):
        return ""
    return last_token if last_token.startswith((".", "#")) else last_token.lower()
