"""Chat formatting by a small template language compiled to Python closures.

A template is text with ``{{ expression }}`` and ``{% statement %}`` marks. Statements are
``for name in name``, ``if``/``elif``/``else``, ``generation`` (text that a model learns to
write) and their ``end...`` forms. Expressions are strings, numbers, names, fields
(``message.role``), ``==``, ``!=``, ``~`` (joins strings), ``and``, ``or``, ``not`` and
brackets. There are no calls, attributes of Python objects or imports, so a template can't
reach anything but the values given to it. The text is parsed into a tree, constant parts are
folded, and each node becomes a closure; rendering runs no parser.

Values that come from a conversation are escaped, so that no text can imitate a control
string of the template, and can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each turn: a start mark, the role, a separator, the text, an end mark. Assistant texts are learned.
TEMPLATE = (
    "{% for message in messages %}"
    "{{ '<|start|>' ~ message.role ~ '<|text|>' }}"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text }}{% endgeneration %}"
    "{% else %}{{ message.text }}{% endif %}"
    "{{ '<|end|>' }}"
    "{% endfor %}")
#: Strings that must not appear in a text as such: those of the template and of other common formats.
CONTROLS = ("<|start|>", "<|text|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>",
            "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[~.()]))")


@dataclass(frozen=True)
class Node:
    """A node of the syntax tree: its kind, a value, and the nodes below it."""

    kind: str
    value: object = None
    below: tuple[Node, ...] = ()


class _Expression:
    """Recursive descent over the words of one expression."""

    def __init__(self, source: str):
        self.words, at = [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise ValueError(f"can't read {source[at:]!r} in a template")
            self.words.append(found.group().strip())
            at = found.end()

    def peek(self) -> str:
        return self.words[0] if self.words else ""

    def take(self, *wanted: str) -> str:
        word = self.words.pop(0) if self.words else ""
        if not word or (wanted and word not in wanted):
            raise ValueError(f"found {word!r} in a template where {wanted or 'a value'} should stand")
        return word

    def whole(self) -> Node:
        node = self.binary()
        if self.words:
            raise ValueError(f"{self.words[0]!r} is left over in a template")
        return node

    def binary(self, level: int = 0) -> Node:
        levels = (("or",), ("and",), ("==", "!="), ("~",))
        if level == len(levels):
            return self.value()
        if level == 2 and self.peek() == "not":
            self.take()
            return Node("not", below=(self.binary(2),))
        left = self.binary(level + 1)
        while self.peek() in levels[level]:
            left = Node(self.take(), below=(left, self.binary(level + 1)))
        return left

    def value(self) -> Node:
        word = self.take()
        if word == "(":
            node = self.binary()
            self.take(")")
        elif word[0] in "'\"":
            node = Node("constant", word[1:-1])
        elif word.isdigit():
            node = Node("constant", int(word))
        elif word.isidentifier():
            node = Node("name", word)
        else:
            raise ValueError(f"{word!r} isn't a value in a template")
        while self.peek() == ".":
            self.take()
            node = Node("field", self.take(), (node,))
        return node


def parse(template: str) -> Node:
    """The syntax tree of a template; raises ``ValueError`` for anything it doesn't know."""
    parts = re.split(r"({{.*?}}|{%.*?%})", template, flags=re.DOTALL)

    def block(*ends: str) -> tuple[Node, str]:
        nodes: list[Node] = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(Node("print", below=(_Expression(part[2:-2]).whole(),)))
            elif part.startswith("{%"):
                words = part[2:-2].strip()
                head = words.split(None, 1)[0] if words else ""
                if head in ends:
                    return Node("block", below=tuple(nodes)), words
                nodes.append(statement(head, words[len(head):].strip()))
            elif part:
                nodes.append(Node("constant", part))
        if ends:
            raise ValueError(f"a template ends before {ends[-1]}")
        return Node("block", below=tuple(nodes)), ""

    def statement(head: str, rest: str) -> Node:
        if head == "for":
            found = re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest)
            if not found:
                raise ValueError(f"can't read 'for {rest}' in a template")
            return Node("for", found[1], (_Expression(found[2]).whole(), block("endfor")[0]))
        if head == "if":
            test = _Expression(rest).whole()
            body, end = block("elif", "else", "endif")
            if end.startswith("elif"):
                other = statement("if", end[4:].strip())
            else:
                other = block("endif")[0] if end == "else" else Node("block")
            return Node("if", below=(test, body, other))
        if head == "generation":
            return Node("generation", below=(block("endgeneration")[0],))
        raise ValueError(f"a template can't use {head!r}")

    return block()[0]


_OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "~": lambda a, b: f"{a}{b}",
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a}


def folded(node: Node) -> Node:
    """The tree with constant expressions computed, constant tests decided and texts joined."""
    below = tuple(map(folded, node.below))
    constant = bool(below) and all(b.kind == "constant" for b in below)
    if node.kind in _OPERATIONS and constant:
        return Node("constant", _OPERATIONS[node.kind](*[b.value for b in below]))
    if node.kind == "~" and below[0].kind == "~" and below[1].kind == below[0].below[1].kind == "constant":
        return Node("~", below=(below[0].below[0], Node("constant", f"{below[0].below[1].value}{below[1].value}")))
    if node.kind == "print" and constant:
        return Node("constant", str(below[0].value))
    if node.kind == "if" and below[0].kind == "constant":
        return below[1] if below[0].value else below[2]
    if node.kind == "block":
        joined: list[Node] = []
        for part in (p for b in below for p in (b.below if b.kind == "block" else (b,))):
            if joined and part.kind == joined[-1].kind == "constant":
                joined[-1] = Node("constant", joined[-1].value + part.value)
            else:
                joined.append(part)
        return Node("block", below=tuple(joined))
    return Node(node.kind, node.value, below)


def _compiled(node: Node) -> Callable:
    """A closure for a node: of values for expressions, of values and an output for the rest."""
    below = [_compiled(b) for b in node.below]
    if node.kind == "name":
        return lambda values: values.get(node.value, "")
    if node.kind == "field":
        def field(values):
            held = below[0](values)
            return held.get(node.value, "") if isinstance(held, Mapping) else ""
        return field
    if node.kind in _OPERATIONS:
        operation = _OPERATIONS[node.kind]
        return lambda values: operation(*[b(values) for b in below])
    if node.kind == "constant":
        return lambda values, out=None: node.value if out is None else out.write(node.value)
    if node.kind == "print":
        return lambda values, out: out.write(str(below[0](values)))
    if node.kind == "block":
        def block(values, out):
            for part in below:
                part(values, out)
        return block
    if node.kind == "if":
        return lambda values, out: below[1 if below[0](values) else 2](values, out)
    if node.kind == "generation":
        def generation(values, out):
            start = out.length
            below[0](values, out)
            out.spans.append((start, out.length))
        return generation

    def loop(values, out):
        for item in below[0](values) or ():
            below[1]({**values, node.value: item}, out)
    return loop


class _Output:
    def __init__(self):
        self.parts, self.length, self.spans = [], 0, []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class Template:
    """A compiled template with reversible escaping of its control strings."""

    def __init__(self, source: str = TEMPLATE, controls: Sequence[str] = CONTROLS):
        self.source, self.controls = source, tuple(controls)
        self._render = _compiled(folded(parse(source)))
        either = "|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in sorted(controls, key=len, reverse=True))
        self._shielded = re.compile(either)

    def __reduce__(self):
        return Template, (self.source, self.controls)

    def escape(self, text: str) -> str:
        """``text`` with a backslash more after the first character of every control string."""
        return self._shielded.sub(lambda found: found[0][0] + "\\" + found[0][1:], text)

    def unescape(self, text: str) -> str:
        """The text that ``escape`` was given."""
        return self._shielded.sub(lambda found: found[0][0] + found[0][2:] if found[0][1] == "\\" else found[0], text)

    def render(self, messages: Sequence[Mapping[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """The formatted conversation and the spans of it that are learned."""
        out = _Output()
        self._render({"messages": [{k: self.escape(v) for k, v in m.items()} for m in messages]}, out)
        return "".join(out.parts), out.spans


def format_conversations(conversations: DataFrame, template: Template | None = None) -> DataFrame:
    """One row for each conversation: ``conv_id, formatted, spans``.

    ``conversations`` has ``conv_id, turn, role, text``. Turns stand in order of ``turn``
    (null last), then role and text; repeated rows stay. Null roles and texts are empty. The
    spans are code-point ranges of ``formatted`` that carry the learning loss. A conversation
    is one training text, so its turns meet in one row; conversations are dealt by id.
    """
    template = template or Template()
    turn = F.struct(F.col("turn").isNull().alias("open"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf("formatted string, spans array<struct<start: long, stop: long>>")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for role, text in zip(roles, texts):
            done, spans = template.render([{"role": r, "text": t} for r, t in zip(role, text)])
            rows.append((done, [{"start": a, "stop": b} for a, b in spans]))
        return pd.DataFrame(rows, columns=["formatted", "spans"])

    return whole.select("conv_id", formatted(F.col("turns.role"), F.col("turns.text")).alias("out")).select(
        "conv_id", "out.formatted", "out.spans")


def read_turns(formatted: str, template: Template) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a conversation formatted with ``TEMPLATE``."""
    for part in formatted.split("<|end|>")[:-1]:
        role, text = part.removeprefix("<|start|>").split("<|text|>")
        yield template.unescape(role), template.unescape(text)


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from conversations formatted with ``TEMPLATE``.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: a
    digest of all roles and texts, each followed by a line break, and one of all learned text.
    """
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        template, rows = Template(), []
        for text, ranges in zip(texts, spans):
            turns = list(read_turns(text, template))
            learned = "".join(template.unescape(text[r["start"]:r["stop"]]) for r in ranges)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", digest("formatted", "spans").alias("out")).select("conv_id", "out.*")
