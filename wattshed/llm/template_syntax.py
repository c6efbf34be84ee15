"""Parser for chat templates, a small Jinja-like language.

Plain text is output verbatim, ``{{ value }}`` prints a value and ``{# ... #}`` is a comment. A ``-`` inside a
delimiter strips adjacent whitespace. Supported blocks are ``{% if %}`` with ``elif`` and ``else``, ``{% for name in
messages %}``, and ``{% generation %}``, which marks the text a model is trained to generate.

Expressions support strings, integers, ``true``, ``false``, ``none``, lists and variables, with ``.field`` or
``['field']``, ``| filter``, ``%``, ``+ - ~``, comparisons, ``in``, ``not``, ``and``, ``or``,
``a if test else b`` and ``raise_exception(text)``. Assignments and other function calls are not supported.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Iterator
from dataclasses import dataclass

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_PATTERN = re.compile(
    rf"\{{(?:([{{%])(-?)((?:{_STRING_PATTERN}|[^'\"])*?)(-?)([}}%])|#(-?).*?(-?)#)\}}",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII)

_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators from lowest to highest precedence. Unary ``not`` ranks just below comparisons.
_PRECEDENCE = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-", "~"),
    ("%",),
)
_COMPARISON_PRECEDENCE = 2


class TemplateError(ValueError):
    """Raised when a template is malformed, violates its sandbox, or rejects a conversation."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    operation: str
    operands: tuple[Node, ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression or an ``if`` block."""

    test: Node
    then: Node
    otherwise: Node


@dataclass(frozen=True)
class Output:
    value: Node


@dataclass(frozen=True)
class Block:
    parts: tuple[Node, ...]


@dataclass(frozen=True)
class Generation:
    body: Node


@dataclass(frozen=True)
class Loop:
    variable: str
    body: Node


Node = Constant | Name | Apply | Conditional | Output | Block | Generation | Loop


class _TagParser:
    """Recursive descent parser for the contents of a single tag."""

    def __init__(self, source: str):
        self.source = source.strip()
        self.tokens = _TOKEN_PATTERN.findall(source)[::-1]

    def fail(self, message: str) -> TemplateError:
        return TemplateError(f"{message} in {self.source!r}")

    def take(self) -> str:
        if not self.tokens:
            raise self.fail("unexpected end")
        return self.tokens.pop()

    def accept(self, *options: str) -> str | None:
        return self.tokens.pop() if self.tokens and self.tokens[-1] in options else None

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise self.fail(f"expected {token!r}")

    def end(self) -> None:
        if self.tokens:
            raise self.fail(f"unexpected {self.tokens[-1]!r}")

    def final_value(self) -> Node:
        node = self.value()
        self.end()
        return node

    def value(self, closing_token: str | None = None) -> Node:
        node = self._binary(0)
        if self.accept("if"):
            node = Conditional(
                self._binary(0),
                node,
                self.value() if self.accept("else") else Constant(""),
            )
        if closing_token:
            self.expect(closing_token)
        return node

    def _binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE):
            return self._suffixed()
        if level == _COMPARISON_PRECEDENCE and self.accept("not"):
            return Apply("not", (self._binary(level),))
        left = self._binary(level + 1)
        while op := self.accept(*_PRECEDENCE[level]):
            if op == "not":
                self.expect("in")
            right = self._binary(level + 1)
            if op in ("and", "or"):
                left = (
                    Conditional(left, right, left)
                    if op == "and"
                    else Conditional(left, left, right)
                )
            else:
                left = Apply("not in" if op == "not" else op, (left, right))
        return left

    def _suffixed(self) -> Node:
        node = self._atom()
        while op := self.accept(".", "[", "|"):
            if op == "|":
                node = Apply(f"|{self.take()}", (node,))
            else:
                node = Apply(
                    "field",
                    (node, Constant(self.take()) if op == "." else self.value("]")),
                )
        return node

    def _atom(self) -> Node:
        token = self.take()
        if token == "(":
            return self.value(")")
        if token == "[":
            items = [self.value()]
            while self.accept(","):
                items.append(self.value())
            self.expect("]")
            return Apply("list", tuple(items))
        if token == "raise_exception":
            self.expect("(")
            return Apply("raise", (self.value(")"),))
        if token[0] in "'\"":
            return Constant(ast.literal_eval(token.replace("\n", "\\n")))
        if token.isdecimal():
            return Constant(int(token))
        if not token.isidentifier():
            raise self.fail(f"unexpected {token!r}")
        return Constant(_LITERALS[token]) if token in _LITERALS else Name(token)


def _tokenize_template(source: str) -> Iterator[Output | _TagParser]:
    """Yield an `Output` for each text segment or expression, and a `_TagParser` for each block tag."""

    def parse_text(text: str, trim_start: bool, trim_end: bool) -> Output:
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"unclosed tag in {text!r}")
        text = text.lstrip() if trim_start else text
        return Output(Constant(text.rstrip() if trim_end else text))

    position, trim_next = 0, False
    for match in _TAG_PATTERN.finditer(source):
        (
            open_delimiter,
            trim_before,
            body,
            trim_after,
            close_delimiter,
            trim_before_comment,
            trim_after_comment,
        ) = match.groups()
        yield parse_text(
            source[position : match.start()],
            trim_next,
            bool(trim_before or trim_before_comment),
        )
        if (open_delimiter == "%") != (close_delimiter == "%"):
            raise TemplateError(f"mismatched delimiters in {match[0]!r}")
        if open_delimiter:
            yield (
                _TagParser(body)
                if open_delimiter == "%"
                else Output(_TagParser(body).final_value())
            )
        position = match.end()
        trim_next = bool(trim_after or trim_after_comment)
    yield parse_text(source[position:], trim_next, False)


def _block(
    items: Iterator[Output | _TagParser], *end_keywords: str
) -> tuple[Block, str | None, _TagParser | None]:
    """Parse until a tag starts with one of `end_keywords`. Return the block, that keyword and the tag's parser."""
    parts = []
    for item in items:
        if isinstance(item, Output):
            parts.append(item)
        elif end_keyword := item.accept(*end_keywords):
            if end_keyword != "elif":
                item.end()
            return Block(tuple(parts)), end_keyword, item
        elif item.accept("if"):
            parts.append(_parse_conditional(item, items))
        elif item.accept("for"):
            variable = item.take()
            item.expect("in")
            item.expect("messages")
            item.end()
            parts.append(Loop(variable, _block(items, "endfor")[0]))
        elif item.accept("generation"):
            item.end()
            parts.append(Generation(_block(items, "endgeneration")[0]))
        else:
            raise item.fail("unknown tag")
    if end_keywords:
        raise TemplateError(f"missing {end_keywords[-1]!r}")
    return Block(tuple(parts)), None, None


def _parse_conditional(
    tag: _TagParser, items: Iterator[Output | _TagParser]
) -> Conditional:
    test = tag.final_value()
    then, end_keyword, end_tag = _block(items, "elif", "else", "endif")
    if end_keyword == "elif":
        return Conditional(test, then, _parse_conditional(end_tag, items))
    return Conditional(
        test, then, _block(items, "endif")[0] if end_keyword == "else" else Block(())
    )


def parse_template(source: str) -> Block:
    """Parse a template into an abstract syntax tree."""
    return _block(_tokenize_template(source))[0]
