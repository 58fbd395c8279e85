"""A small compiler for chat templates.

A template is text with ``{{ expression }}`` and the blocks ``{% for x in xs %}``, ``{% if %}`` / ``{% else %}`` and
``{% generation %}``, which marks text the model is to learn. ``value | name`` applies one of the filters given to
``compile_template``; like Python's ``|``, it binds weaker than ``+`` and stronger than comparisons. The template becomes
a syntax tree, constant parts are folded, and each node turns into a Python closure. Only names, attributes of mappings,
constants, comparisons, ``and``/``or``/``not``, ``+`` and filters exist, so a template can reach nothing else.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any

Scope = dict[str, Any]
Emit = Callable[[str, bool], None]
COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b}
TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass
class Constant:
    value: Any


@dataclass
class Computed:
    run: Callable[[Scope], Any]


@dataclass
class Loop:
    name: str
    values: Constant | Computed
    body: list


@dataclass
class Choice:
    test: Constant | Computed
    then: list
    other: list


@dataclass
class Generation:
    body: list


def value_of(node: Constant | Computed) -> Callable[[Scope], Any]:
    return node.run if isinstance(node, Computed) else lambda scope: node.value


def folded(call: Callable[..., Any], *parts: Constant | Computed) -> Constant | Computed:
    """``call`` over the parts' values: at once if all are constant, else at each rendering."""
    if all(isinstance(part, Constant) for part in parts):
        return Constant(call(*[part.value for part in parts]))
    runs = [value_of(part) for part in parts]
    return Computed(lambda scope: call(*[run(scope) for run in runs]))


def lookup(holder: Mapping[str, Any], key: str) -> Any:
    if not isinstance(holder, Mapping):
        raise TemplateError(f"only mappings have attributes, not {type(holder).__name__}")
    return holder.get(key)


def expression(text: str, filters: Mapping[str, Callable[[Any], Any]]) -> Constant | Computed:
    def build(node: ast.expr) -> Constant | Computed:
        match node:
            case ast.Constant(value=value):
                return Constant(value)
            case ast.Name(id=name):
                return Computed(lambda scope: scope.get(name))
            case ast.Attribute(value=holder, attr=name):
                return folded(lambda value: lookup(value, name), build(holder))
            case ast.Subscript(value=holder, slice=ast.Constant(value=str(name))):
                return folded(lambda value: lookup(value, name), build(holder))
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
                return folded(filters[name], build(left))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return folded(operator.add, build(left), build(right))
            case ast.UnaryOp(op=ast.Not(), operand=operand):
                return folded(operator.not_, build(operand))
            case ast.BoolOp(op=op, values=values):
                pick = all if isinstance(op, ast.And) else any
                return folded(lambda *found: pick(found), *[build(value) for value in values])
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARISONS:
                return folded(COMPARISONS[type(op)], build(left), build(right))
        raise TemplateError(f"not allowed in a template: {text.strip()}")

    try:
        return build(ast.parse(text.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"cannot read {text.strip()!r}") from error


def parse(template: str, filters: Mapping[str, Callable[[Any], Any]]) -> list:
    """The template's syntax tree; text between tags is constant."""
    root: list = []
    open_blocks: list[tuple[str, list]] = [("", root)]
    at = 0
    for tag in TAG.finditer(template):
        body = open_blocks[-1][1]
        if tag.start() > at:
            body.append(Constant(template[at : tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            body.append(expression(tag[1], filters))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "for" and (found := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
            body.append(Loop(found[1], expression(found[2], filters), []))
            open_blocks.append(("endfor", body[-1].body))
        elif word == "if":
            body.append(Choice(expression(rest, filters), [], []))
            open_blocks.append(("endif", body[-1].then))
        elif word == "else" and open_blocks[-1][0] == "endif":
            open_blocks.pop()
            open_blocks.append(("endif", open_blocks[-1][1][-1].other))
        elif word == "generation":
            body.append(Generation([]))
            open_blocks.append(("endgeneration", body[-1].body))
        elif word and word == open_blocks[-1][0]:
            open_blocks.pop()
        else:
            raise TemplateError(f"unexpected block: {tag[2].strip()}")
    if len(open_blocks) > 1:
        raise TemplateError(f"missing {open_blocks[-1][0]}")
    if at < len(template):
        root.append(Constant(template[at:]))
    return root


def fold(nodes: list) -> list:
    """The same tree with decided choices replaced by their branch and neighbouring constants joined."""
    out: list = []
    for node in nodes:
        match node:
            case Choice(test=Constant(value=value)):
                new = fold(node.then if value else node.other)
            case Choice():
                new = [Choice(node.test, fold(node.then), fold(node.other))]
            case Loop():
                new = [Loop(node.name, node.values, fold(node.body))]
            case Generation():
                new = [Generation(fold(node.body))]
            case Constant(value=value):
                new = [Constant(written(value))]
            case _:
                new = [node]
        for one in new:
            if isinstance(one, Constant) and out and isinstance(out[-1], Constant):
                out[-1] = Constant(out[-1].value + one.value)
            else:
                out.append(one)
    return out


def written(value: Any) -> str:
    return "" if value is None else str(value)


def closure(nodes: list, learned: bool = False) -> Callable[[Scope, Emit], None]:
    def one(node: Any) -> Callable[[Scope, Emit], None]:
        match node:
            case Constant(value=value):
                return lambda scope, emit: emit(value, learned)
            case Computed(run=run):
                return lambda scope, emit: emit(written(run(scope)), learned)
            case Generation(body=body):
                return closure(body, True)
            case Choice():
                test, then, other = value_of(node.test), closure(node.then, learned), closure(node.other, learned)
                return lambda scope, emit: (then if test(scope) else other)(scope, emit)
            case Loop():
                values, body, name = value_of(node.values), closure(node.body, learned), node.name

                def loop(scope: Scope, emit: Emit) -> None:
                    for value in values(scope) or ():
                        body(scope | {name: value}, emit)

                return loop
        raise TemplateError(f"unknown node {node!r}")

    steps = [one(node) for node in nodes]

    def run(scope: Scope, emit: Emit) -> None:
        for step in steps:
            step(scope, emit)

    return run


def compile_template(
    template: str, filters: Mapping[str, Callable[[Any], Any]]
) -> Callable[[Iterable[Mapping[str, Any]]], tuple[str, list[tuple[int, int]]]]:
    """A function from a conversation's messages to its text and the spans of characters to learn."""
    render = closure(fold(parse(template, filters)))

    def run(messages: Iterable[Mapping[str, Any]]) -> tuple[str, list[tuple[int, int]]]:
        parts: list[str] = []
        spans: list[tuple[int, int]] = []
        size = 0

        def emit(text: str, learned: bool) -> None:
            nonlocal size
            parts.append(text)
            if learned:
                spans.append((size, size + len(text)))
            size += len(text)

        render({"messages": messages}, emit)
        return "".join(parts), spans

    return run
