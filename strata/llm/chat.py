"""Formatting conversations for training, with a mask for generated text.

Templates are written in a small language::

    text {{ expression }} {% for m in messages %} {% endfor %}
    {% if a %} {% elif b %} {% else %} {% endif %}
    {% generation %} what the model shall learn to write {% endgeneration %}

Expressions know names, fields, text and number literals, ``+``, comparisons,
``and``, ``or``, ``not`` and the functions ``upper``, ``lower`` and ``strip``;
nothing else can be reached. A template is parsed to a syntax tree, constant
parts are folded, and the tree becomes nested Python closures. They render
lazily, so a conversation of any length passes through a task turn by turn.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FUNCTIONS = {"upper": str.upper, "lower": str.lower, "strip": str.strip}
COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt,
           ast.Gt: operator.gt, ast.LtE: operator.le, ast.GtE: operator.ge}

#: Instructions and answers are marked in a common public way; other roles by
#: their name.
TEMPLATE = (
    "{% for m in messages %}"
    "{% if m.role == 'user' %}[INST] {{ m.text }} [/INST]"
    "{% elif m.role == 'assistant' %}<s>"
    "{% generation %}{{ m.text }}{% endgeneration %}</s>"
    "{% else %}[ROLE]{{ m.role }}[TEXT]{{ m.text }}[/ROLE]{% endif %}"
    "{% endfor %}")
CONTROL = ("[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]")

Piece = tuple[str, bool]


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    text = text.replace("\\", "\\\\")
    for mark in CONTROL:
        text = text.replace(mark, f"{mark[0]}\\{mark[1:]}")
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def expression(source: str) -> tuple[bool, Callable]:
    """Whether an expression is constant, and a function of the names."""

    def build(node: ast.AST) -> tuple[bool, Callable]:
        match node:
            case ast.Constant(value=str() | int() | float() | None as value):
                return True, lambda names: value
            case ast.Name(id=name):
                return False, lambda names: names[name]
            case ast.Attribute(value=inner, attr=field):
                _, of = build(inner)
                return False, lambda names: of(names)[field]
            case ast.UnaryOp(op=ast.Not(), operand=inner):
                parts, run = [build(inner)], operator.not_
            case ast.BinOp(op=ast.Add(), left=a, right=b):
                parts, run = [build(a), build(b)], operator.add
            case ast.Compare(left=a, ops=[op], comparators=[b]) \
                    if type(op) in COMPARE:
                parts, run = [build(a), build(b)], COMPARE[type(op)]
            case ast.Call(func=ast.Name(id=name), args=[inner], keywords=[]) \
                    if name in FUNCTIONS:
                parts, run = [build(inner)], FUNCTIONS[name]
            case ast.BoolOp(op=op, values=values):
                parts, stop = [build(v) for v in values], isinstance(op, ast.Or)

                def choose(names):
                    for _, part in parts:
                        if bool(value := part(names)) == stop:
                            break
                    return value
                return fold(all(c for c, _ in parts), choose)
            case _:
                raise ValueError(f"not allowed in a template: {source}")
        return fold(all(c for c, _ in parts),
                    lambda names: run(*(p(names) for _, p in parts)))

    def fold(constant: bool, run: Callable) -> tuple[bool, Callable]:
        if constant:
            value = run({})
            return True, lambda names: value
        return False, run

    return build(ast.parse(source.strip(), mode="eval").body)


def parse(template: str) -> list[tuple]:
    """Syntax tree of a template: a list of nodes, each ``(kind, ...)``."""
    tokens = iter(re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template,
                           flags=re.DOTALL))

    def block(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        for token in tokens:
            if token.startswith("{{"):
                nodes.append(("print", token[2:-2]))
            elif not token.startswith("{%"):
                nodes.append(("text", token))
            else:
                word, _, rest = token[2:-2].strip().partition(" ")
                if word in ends:
                    return nodes, f"{word} {rest}"
                if word == "for":
                    name, _, items = rest.partition(" in ")
                    nodes.append(("for", name.strip(), items,
                                  block(("endfor",))[0]))
                elif word == "generation":
                    nodes.append((word, block(("endgeneration",))[0]))
                elif word == "if":
                    nodes.append(branch(rest))
                else:
                    raise ValueError(f"unexpected {token}")
        if ends:
            raise ValueError(f"missing {ends[-1]}")
        return nodes, ""

    def branch(test: str) -> tuple:
        body, end = block(("elif", "else", "endif"))
        word, _, rest = end.partition(" ")
        if word == "elif":
            return "if", test, body, [branch(rest)]
        return "if", test, body, block(("endif",))[0] if word == "else" else []

    return block(())[0]


def compile_template(template: str, write: Callable[[str], str] = escape
                     ) -> Callable[[dict], Iterator[Piece]]:
    """A function from names to pieces of text with their generation flag.

    ``write`` is applied to every printed value, never to template text.
    """

    def build(nodes: list[tuple], learn: bool) -> Callable:
        steps: list[str | Callable] = []

        def text(value: str) -> None:
            if steps and isinstance(steps[-1], str):
                value = steps.pop() + value
            if value:
                steps.append(value)

        for kind, *args in nodes:
            if kind == "text":
                text(args[0])
            elif kind == "print":
                constant, value = expression(args[0])
                if constant:
                    text(write(str(value({}))))
                else:
                    steps.append(lambda names, value=value: iter(
                        [(write(str(value(names))), learn)]))
            elif kind == "generation":
                steps.append(build(args[0], True))
            elif kind == "if":
                constant, test = expression(args[0])
                yes, no = (build(a, learn) for a in args[1:])
                if constant:
                    steps.append(yes if test({}) else no)
                else:
                    steps.append(lambda names, test=test, yes=yes, no=no:
                                 (yes if test(names) else no)(names))
            else:
                name, items, body = (args[0], expression(args[1])[1],
                                     build(args[2], learn))

                def loop(names, name=name, items=items, body=body):
                    for item in items(names):
                        yield from body({**names, name: item})
                steps.append(loop)

        def render(names: dict) -> Iterator[Piece]:
            for step in steps:
                if isinstance(step, str):
                    yield step, learn
                else:
                    yield from step(names)
        return render

    return build(parse(template), False)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str], types: list,
             most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``most`` characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 50 + sum(len(x) for x in row if isinstance(x, str))
        if size > most:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def format_conversations(turns: DataFrame,
                         template: str = TEMPLATE) -> DataFrame:
    """Conversations rendered by ``template``, in pieces.

    ``turns`` holds ``conv_id, turn, role, text``. Returns ``conv_id, piece,
    text, learn``: a conversation's formatted text is its pieces in order, and
    ``learn`` marks those under the loss mask. Pieces of a conversation lie
    together and in order within a partition.

    NULL roles and texts are empty. Turns are taken in order, NULL first, with
    ties by role and text; repeated rows are turns of their own. Rows without
    a conversation id form one conversation. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)

        def pieces() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), lambda r: r[0]):
                messages = ({"role": r[1], "text": r[2]} for r in rows)
                for i, (text, learn) in enumerate(
                        render({"messages": messages})):
                    yield conv, i, text, learn
        yield from _batches(pieces(), ["conv_id", "piece", "text", "learn"],
                            [pa.int64(), pa.int64(), pa.string(), pa.bool_()])

    return (turns.select(F.col("conv_id").cast("long"), "turn",
                         *(F.coalesce(c, F.lit("")).alias(c)
                           for c in ("role", "text")))
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(run, "conv_id long, piece long, text string, "
                             "learn boolean"))


def read_turns(pieces: Iterator[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a text formatted by ``TEMPLATE``."""
    marks = re.compile("|".join(map(re.escape, CONTROL)))
    roles = {"[INST]": "user", "<s>": "assistant"}
    held, role, start = "", "", None
    for piece in pieces:
        # A mark may be cut between pieces, so text waits for the next mark.
        held += piece
        done = 0
        for m in marks.finditer(held):
            mark = m[0]
            if mark in roles:
                role, start = roles[mark], m.end() + (mark == "[INST]")
            elif mark == "[ROLE]":
                start = m.end()
            elif mark == "[TEXT]":
                role, start = unescape(held[start:m.start()]), m.end()
            else:
                end = m.start() - (mark == "[/INST]")
                yield role, unescape(held[start:end])
                done = m.end()
        held = held[done:]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, newline, text, newline
    for each turn), ``loss_chars, loss_sha256`` (of all text under the loss
    mask) and ``formatted_chars``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), lambda r: r[0]):
                count = chars = learnt = 0
                loss, turns = sha256(), sha256()

                def text() -> Iterator[str]:
                    nonlocal chars, learnt
                    for _, _, piece, learn in rows:
                        chars += len(piece)
                        if learn:
                            plain = unescape(piece)
                            learnt += len(plain)
                            loss.update(plain.encode())
                        yield piece
                for role, said in read_turns(text()):
                    count += 1
                    turns.update(f"{role}\n{said}\n".encode())
                yield (conv, count, turns.hexdigest(), learnt,
                       loss.hexdigest(), chars)
        n, s = pa.int64(), pa.string()
        yield from _batches(
            digests(), ["conv_id", "n_turns", "turns_sha256", "loss_chars",
                        "loss_sha256", "formatted_chars"], [n, n, s, n, s, n])

    return format_conversations(turns).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, "
             "loss_chars long, loss_sha256 string, formatted_chars long")
