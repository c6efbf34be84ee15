"""Compile chat templates by folding constants and converting the remaining AST into nested closures.

Templates are never evaluated as Python. They can access only the values passed in and the operations
listed here, and field access reads dictionary keys, never attributes. The single loop must be at the top
level and keeps no state between turns, so any slice of a conversation can be rendered independently.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from wattshed.llm.template_syntax import (
    Apply,
    Block,
    Conditional,
    Constant,
    Generation,
    Loop,
    Name,
    Node,
    Output,
    TemplateError,
    parse_template,
)

Operations = Mapping[str, Callable]


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _get_field(record: object, name: object) -> object:
    if not isinstance(record, dict) or name not in record:
        raise TemplateError(f"there is no field {name!r}")
    return record[name]


def _raise_template_error(reason: object) -> None:
    raise TemplateError(_text(reason))


_OPERATIONS: Operations = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % operator.index(right),
    "~": lambda left, right: _text(left) + _text(right),
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "list": lambda *items: items,
    "field": _get_field,
    "raise": _raise_template_error,
    "|trim": str.strip,
    "|lower": str.lower,
    "|upper": str.upper,
    "|capitalize": str.capitalize,
    "|length": len,
}


def make_escaper(control_strings: Collection[str]) -> Callable[[str], str]:
    """Return a function that doubles backslashes and inserts one after the first character of each control string."""
    if any(len(string) < 2 or "\\" in string for string in control_strings):
        raise TemplateError("a control string needs two characters, and no backslash")
    first_char_patterns = (
        f"{re.escape(string[0])}(?={re.escape(string[1:])})"
        for string in control_strings
    )
    pattern = re.compile("|".join([r"\\", *first_char_patterns]))
    return lambda text: pattern.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by any function from `make_escaper`."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def fold_constants(
    node: Node, constants: Mapping[str, object], operations: Operations = _OPERATIONS
) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text."""

    def fold(child: Node) -> Node:
        return fold_constants(child, constants, operations)

    match node:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Apply(operation, operands):
            if operation not in operations:
                raise TemplateError(f"unknown filter {operation[1:]!r}")
            operands = tuple(map(fold, operands))
            if operation == "raise" or not all(
                isinstance(operand, Constant) for operand in operands
            ):
                return Apply(operation, operands)
            return Constant(
                operations[operation](*(operand.value for operand in operands))
            )
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test), Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Output(value):
            return Output(fold(value))
        case Generation(body):
            return Generation(fold(body))
        case Loop(variable, body):
            unshadowed_constants = {
                name: value
                for name, value in constants.items()
                if name not in (variable, "loop")
            }
            return Loop(
                variable, fold_constants(body, unshadowed_constants, operations)
            )
        case Block(parts):
            return _merge_adjacent_text(
                [
                    child
                    for part in map(fold, parts)
                    for child in getattr(part, "parts", (part,))
                ]
            )
    return node


def _merge_adjacent_text(parts: list[Node]) -> Block:
    merged = []
    for part in parts:
        match merged[-1:], part:
            case [Output(Constant(previous))], Output(Constant(value)):
                merged[-1] = Output(Constant(_text(previous) + _text(value)))
            case _ if part != Output(Constant("")):
                merged.append(part)
    return Block(tuple(merged))


@dataclass
class _RenderContext:
    """Variables in scope and the output rendered so far."""

    names: dict[str, object] = field(default_factory=dict)
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


def _compile_node(
    node: Node, names: Collection[str], operations: Operations
) -> Callable[[_RenderContext], object]:
    def compile_children(*children: Node) -> list[Callable]:
        return [_compile_node(child, names, operations) for child in children]

    match node:
        case Constant(value):
            return lambda context: value
        case Name(name) if name in names:
            return lambda context: context.names[name]
        case Name(name):
            raise TemplateError(f"unknown name {name!r}")
        case Apply(operation, operands):
            function = operations[operation]
            arguments = compile_children(*operands)
            return lambda context: function(
                *[argument(context) for argument in arguments]
            )
        case Conditional():
            test, then, otherwise = compile_children(
                node.test, node.then, node.otherwise
            )
            return lambda context: (
                then(context) if test(context) else otherwise(context)
            )
        case Block(parts):
            steps = compile_children(*parts)
            return lambda context: [step(context) for step in steps]
        case Output(value):
            (evaluate,) = compile_children(value)

            def render_output(context: _RenderContext) -> None:
                context.pieces.append(_text(evaluate(context)))
                context.length += len(context.pieces[-1])

            return render_output
        case Generation(body):
            (render_body,) = compile_children(body)

            def render_generation(context: _RenderContext) -> None:
                start = context.length
                prior_span_count = len(context.spans)
                render_body(context)
                context.spans[prior_span_count:] = [(start, context.length)]

            return render_generation
    raise TemplateError("the loop over messages must stand at the top level")


class ChatTemplate:
    """A compiled chat template. Its ``escape`` filter reversibly escapes any `control_strings` in the text."""

    def __init__(
        self, source: str, control_strings: Collection[str] = (), **constants: object
    ):
        operations = {**_OPERATIONS, "|escape": make_escaper(control_strings)}
        parts = fold_constants(parse_template(source), constants, operations).parts
        loop_indices = [
            index for index, part in enumerate(parts) if isinstance(part, Loop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs exactly one loop over messages, at its top level"
            )
        loop = parts[loop_indices[0]]
        self._variable = loop.variable
        self._opening = _compile_node(Block(parts[: loop_indices[0]]), (), operations)
        self._turn = _compile_node(loop.body, (loop.variable, "loop"), operations)
        self._closing = _compile_node(
            Block(parts[loop_indices[0] + 1 :]), (), operations
        )

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        start_index: int = 0,
        total_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, content) pairs, returning the text and the code point spans of its ``generation`` blocks.

        To render a slice of a conversation, pass its zero-based `start_index` and the conversation's `total_turns`.
        Concatenating all rendered slices gives the same text as rendering the full conversation.
        """
        total_turns = start_index + len(turns) if total_turns is None else total_turns
        context = _RenderContext()
        if start_index == 0:
            self._opening(context)
        for index, (role, content) in enumerate(turns, start_index):
            loop = {"index0": index, "index": index + 1, "length": total_turns}
            loop |= {"first": index == 0, "last": index + 1 == total_turns}
            context.names = {
                "loop": loop,
                self._variable: {"role": role, "content": content},
            }
            self._turn(context)
        if start_index + len(turns) == total_turns:
            self._closing(context)
        return "".join(context.pieces), context.spans
