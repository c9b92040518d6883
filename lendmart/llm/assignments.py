"""Extract literal assignments from text in common source code and configuration syntaxes.

One lexer handles ``a = "x"``, ``a: x``, ``"a": "x"``, ``a := "x"``, ``'a' => 'x'``, ``a: str = "x"``,
``env["a"] = "x"``, ``#define A "x"`` and ``<a>x</a>``, including inside prose and comments. A value
may concatenate literals and previously assigned variables with ``+``, or interpolate those variables
as ``$a``, ``${a}`` or ``{a}``.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# A hyphen is allowed only after a word character, so a name cannot start inside another name.
_NAME = r"[$@]?[^\W\d][\w.]*+(?:(?<=\w)-[\w.]*+)*+"
_STRING = r"""(?:"{3}(?s:.)*?"{3}|'{3}(?s:.)*?'{3}|"(?:\\.|[^"\\\n])*+"|'(?:\\.|[^'\\\n])*+'|`[^`]*+`)"""

_ASSIGNMENT_OPERATOR = re.compile(r"[:=<#]")
_TARGET = re.compile(
    rf"""
      <(?P<element>[\w.:-]++)>(?P<content>[^<>\n]++)</(?P=element)>
    | \#[ \t]*+define[ \t]++(?P<macro>\w++)[ \t]++
    | (?<![\w.$@])(?<!\w-)(?P<name>(?>{_NAME}))["']?\]?[ \t]*+
      (?::[ \t]*+[\w&.\[\]]++[ \t]++(?==[^=]))?
      (?P<sign>:=|=>|=(?!=)|:(?!:|//))[ \t]*+
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    rf"""
    (?:\(\s*+)?
    (?: (?P<prefix>[bfru]{{0,2}})(?P<string>{_STRING})
      | (?P<reference>(?>{_NAME}))(?=[\s+,;)\]}}]|\Z)
    )
    """,
    re.VERBOSE | re.IGNORECASE,
)
_CONCAT_OPERATOR = re.compile(
    r"""\s*+(?:\+|\|\||\.\.?)\s*+|[ \t]*+(?:\\\n\s*+)?(?=["'])"""
)
_UNQUOTED_VALUE = re.compile(r"""(?:\$\{\w++\}|\?(?!\w++=)|[^\s"'`,;&?<>()\[\]{}])++""")
_LINE_END = re.compile(r"[ \t\r]*+(?:[#\n]|\Z)")
_PLACEHOLDER = re.compile(r"[$#]?\{([\w.]++)\}|\$(\w++)")


class Literal(NamedTuple):
    """The text span of a literal part of a value, excluding its quotes."""

    start: int
    end: int


class Assignment(NamedTuple):
    """A ``name`` and its value, as literal spans and indices of referenced earlier assignments."""

    name: str
    parts: list[Literal | int]
    quoted: bool


def parse_assignments(text: str) -> list[Assignment]:
    """Return all assignments in order, resolving each reference to its latest prior assignment."""
    assignments: list[Assignment] = []
    bindings: dict[str, int] = {}
    unquoted_end = 0
    for target in _find_targets(text):
        if target.end() < unquoted_end:
            continue
        name = _normalize_name(target["element"] or target["macro"] or target["name"])
        parts = _parse_expression(text, target, bindings)
        quoted = bool(parts)
        if not quoted and (unquoted_match := _UNQUOTED_VALUE.match(text, target.end())):
            if _is_value(text, target, unquoted_match.end()):
                parts = list(
                    _parse_interpolation(text, *unquoted_match.span(), bindings)
                )
            # Operators inside an unquoted value are part of it, but "note: a=b" still assigns to a.
            if not target[0].endswith(": "):
                unquoted_end = unquoted_match.end()
        if parts:
            bindings[name] = len(assignments)
            assignments.append(Assignment(name, parts, quoted))
        else:
            bindings.pop(name, None)
    return assignments


def _find_targets(text: str) -> Iterator[re.Match[str]]:
    """Yield assignment targets, lexing only the lines that contain an assignment operator."""
    line_end = 0
    while operator := _ASSIGNMENT_OPERATOR.search(text, line_end):
        line_start = text.rfind("\n", 0, operator.start()) + 1
        line_end = text.find("\n", operator.end()) + 1 or len(text)
        yield from _TARGET.finditer(text, line_start, line_end)


def _parse_expression(
    text: str, target: re.Match[str], bindings: dict[str, int]
) -> list[Literal | int]:
    """Parse the right-hand side into its concatenated string literals and resolved references."""
    if target["element"]:
        return list(_parse_interpolation(text, *target.span("content"), bindings))
    parts: list[Literal | int] = []
    pos = target.end()
    while term := _TERM.match(text, pos):
        if term["string"]:
            start, end = term.span("string")
            quote_len = 3 if end - start >= 6 and text[start] == text[start + 1] else 1
            parts += _parse_interpolation(
                text, start + quote_len, end - quote_len, bindings
            )
        elif (
            ref_index := bindings.get(_normalize_name(term["reference"]))
        ) is not None:
            parts.append(ref_index)
        if not (operator := _CONCAT_OPERATOR.match(text, term.end())) or not (
            parts or "+" in operator[0]
        ):
            break
        pos = operator.end()
    return parts


def _is_value(text: str, target: re.Match[str], end: int) -> bool:
    """Return whether the unquoted token ending at ``end`` is a value rather than a call or prose."""
    if target["sign"] == ":":
        return bool(_LINE_END.match(text, end))
    return not text.startswith(("(", "["), end)


def _parse_interpolation(
    text: str, start: int, end: int, bindings: dict[str, int]
) -> Iterator[Literal | int]:
    for placeholder in _PLACEHOLDER.finditer(text, start, end):
        ref_index = bindings.get(_normalize_name(placeholder[1] or placeholder[2]))
        if ref_index is not None:
            if start < placeholder.start():
                yield Literal(start, placeholder.start())
            yield ref_index
            start = placeholder.end()
    if start < end:
        yield Literal(start, end)


def _normalize_name(name: str) -> str:
    return name.lstrip("$@").removeprefix("self.").removeprefix("this.")
