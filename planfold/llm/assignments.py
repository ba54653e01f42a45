"""Extract name-literal pairs from source code and configuration, with constant propagation.

A single lexer handles the assignment syntax shared by common languages and formats:

    name = "text"      name: type = 'a' + b      "name": "text"      name: text
    name := other      settings["name"] = ...    NAME=${OTHER}       'name' => 'text'
    <name>text</name>  set("name", "text")       <add key="name" value="text"/>
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Concatenated text is truncated to this length, which is enough for scoring, because `b = a + a`
# could double it on every line. Its spans are never truncated.
_MAX_CONCAT_CHARS = 256

_ASSIGNMENT_HINT = re.compile(r"""[=:]|</|["'] *,""")
_TOKEN = re.compile(
    r"""
    [bfru]?(?P<quote>["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\])*+)(?P=quote)
    | <(?P<tag>[\w.:-]++)>(?P<element>[^<]*+)</(?P=tag)>
    | (?P<comparison>[=!<>]=+|::)
    | (?P<assign>:=|=>|=|:)
    | (?P<word>\$\{[\w.]+\}|(?:\\.|[^\s"'`=:,;()\[\]{}<>]|(?<=\w)'(?=\w))++(?:=+$)?)
    | (?P<mark>\S)
    """,
    re.VERBOSE,
)
_REFERENCE = re.compile(r"\$\{([\w.]+)\}|\$(\w+)|\{(\w+)\}")


class _Token(NamedTuple):
    kind: str
    text: str
    span: tuple[int, int] = (0, 0)


_EMPTY_TOKEN = _Token("mark", "")


@dataclass(frozen=True, eq=False)
class Value:
    """A literal at `span` in the source text, or a concatenation of other values."""

    text: str
    quoted: bool
    span: tuple[int, int] | None = None
    parts: tuple["Value", ...] = ()


def find_assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Yield (name, value) for each constant assignment in source order, resolving references."""
    constants: dict[str, Value] = {}
    for tokens in _tokenize_assignment_lines(text):
        pending_key = None
        for pos in range(len(tokens)):
            name = _parse_target(tokens, pos)
            if name and (value := _parse_value(tokens, pos + 1, constants)):
                constants[name] = constants[name.rpartition(".")[2]] = value
                yield (
                    pending_key if pending_key and name.lower() == "value" else name
                ), value
                pending_key = value.text if name.lower() in ("name", "key") else None


def _tokenize_assignment_lines(text: str) -> Iterator[list[_Token]]:
    end = 0
    while hint := _ASSIGNMENT_HINT.search(text, end):
        start = text.rfind("\n", 0, hint.start()) + 1
        end = text.find("\n", hint.start())
        end = len(text) if end < 0 else end
        tokens = []
        for match in _TOKEN.finditer(text, start, end):
            kind = match.lastgroup
            if kind == "element":
                tokens += [_Token("word", match["tag"]), _Token("assign", "=")]
            tokens.append(
                _Token(kind.replace("element", "string"), match[kind], match.span(kind))
            )
        yield tokens


def _token_at(tokens: list[_Token], pos: int) -> _Token:
    return tokens[pos] if 0 <= pos < len(tokens) else _EMPTY_TOKEN


def _parse_target(tokens: list[_Token], pos: int) -> str | None:
    """Return the target name if the token at `pos` acts as an assignment operator, else None."""
    if tokens[pos].kind != "assign" and tokens[pos].text != ",":
        return None
    prev3, prev2, prev1, operator, _, next2 = (
        _token_at(tokens, pos + i) for i in range(-3, 3)
    )
    if operator.text == ",":
        return prev1.text if prev1.kind == "string" and prev2.text == "(" else None
    if operator.text == ":" and next2.text == "=":
        return None
    if prev1.text == "]":
        prev1 = prev2
    elif operator.text == "=" and prev2.text == ":" and prev2.span[0] == prev3.span[1]:
        prev1 = prev3
    return prev1.text.lstrip("$-") if prev1.kind in ("word", "string") else None


def _parse_value(
    tokens: list[_Token], pos: int, constants: dict[str, Value]
) -> Value | None:
    """Parse the constant starting at `pos`: terms joined by `+` or `.`, or adjacent strings."""
    terms = []
    while (token := _token_at(tokens, pos)).kind in ("word", "string"):
        next_token = _token_at(tokens, pos + 1)
        if token.kind == "word" and next_token.text in ("(", "["):
            break
        terms.append(_resolve_term(token, constants))
        if next_token.kind == "word" and next_token.text in ("+", "."):
            pos += 2
        elif token.kind == next_token.kind == "string":
            pos += 1
        else:
            break
    return _concat_values(terms) if terms else None


def _resolve_term(token: _Token, constants: dict[str, Value]) -> Value:
    """Resolve a token to a known constant, or to a literal with known references interpolated."""
    quoted = token.kind == "string"
    if not quoted and token.text in constants:
        return constants[token.text]

    def make_literal(start: int, end: int) -> Value:
        return Value(
            token.text[start:end], quoted, (token.span[0] + start, token.span[0] + end)
        )

    parts, last_end = [], 0
    for reference in _REFERENCE.finditer(token.text):
        if resolved := constants.get(reference[reference.lastindex]):
            parts += [make_literal(last_end, reference.start()), resolved]
            last_end = reference.end()
    return _concat_values([*parts, make_literal(last_end, len(token.text))])


def _concat_values(parts: list[Value]) -> Value:
    if len(parts) == 1:
        return parts[0]
    text = "".join(part.text[:_MAX_CONCAT_CHARS] for part in parts)[:_MAX_CONCAT_CHARS]
    return Value(text, any(part.quoted for part in parts), parts=tuple(parts))
