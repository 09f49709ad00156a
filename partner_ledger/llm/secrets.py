"""Secret scanning with one deterministic automaton for all rules.

The rules' regular expressions become one automaton by subset construction, which is then minimised and laid out as a
transition array. A single pass over the bytes tells where any rule can match; the rule's own expression then fixes the
exact span within that line. No rule may match a line break.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partner_ledger.llm.texts import PIECE_BYTES, CharacterIndex, encoded, narrowed


@dataclass(frozen=True)
class Rule:
    """A secret is ``head`` followed by a greedy run of ``tail`` bytes; runs shorter than ``least`` are no secrets."""

    kind: str
    head: str
    tail: str
    least: int
    any_case: bool = False

    @property
    def exact(self) -> re.Pattern:
        return re.compile(f"{self.head}(?P<tail>{self.tail}+)".encode(), re.IGNORECASE * self.any_case)

    @property
    def opening(self) -> re.Pattern:
        """What every secret of this kind begins with. After a head few tail bytes suffice, which keeps states few."""
        needed = min(self.least, 4) if self.head else self.least
        return re.compile(f"{self.head}{self.tail}{{{needed}}}".encode(), re.IGNORECASE * self.any_case)


RULES = (
    Rule("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6,
         any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]", 16),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 16),
)
LANES = 2048
WARM_UP = 64


class _Fragments:
    """A nondeterministic automaton built from parsed expressions: byte moves and free moves between numbered nodes."""

    def __init__(self) -> None:
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.free: list[set[int]] = []

    def node(self) -> int:
        self.moves.append(None)
        self.free.append(set())
        return len(self.moves) - 1

    def add(self, parsed, start: int, any_case: bool) -> int:
        """Append an expression after node ``start``; returns its last node."""
        for op, value in parsed:
            name, end = str(op), self.node()
            if name in ("LITERAL", "IN"):
                taken = self._bytes([(op, value)] if name == "LITERAL" else value, any_case)
                step = self.node()
                self.free[start].add(step)
                self.moves[step] = (taken, end)
            elif name == "SUBPATTERN":
                self.free[self.add(value[3], start, any_case)].add(end)
            elif name == "BRANCH":
                for option in value[1]:
                    self.free[self.add(option, self._after(start), any_case)].add(end)
            elif name == "MAX_REPEAT":
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, start, any_case)
                if str(most) == "MAXREPEAT":
                    loop = self._after(start)
                    self.free[self.add(inner, loop, any_case)].add(loop)
                    start = loop
                else:
                    for _ in range(most - least):
                        self.free[start].add(end)
                        start = self.add(inner, start, any_case)
                self.free[start].add(end)
            else:
                raise ValueError(f"rules can't use {name}")
            start = end
        return start

    def _after(self, start: int) -> int:
        node = self.node()
        self.free[start].add(node)
        return node

    @staticmethod
    def _bytes(items, any_case: bool) -> frozenset[int]:
        taken: set[int] = set()
        for op, value in items:
            if str(op) not in ("LITERAL", "RANGE"):
                raise ValueError(f"rules can't use {op} in a set")
            taken |= {value} if str(op) == "LITERAL" else set(range(value[0], value[1] + 1))
        if any_case:
            taken |= {ord(chr(b).swapcase()) for b in taken if b < 128}
        return frozenset(taken)

    def closure(self, nodes: set[int]) -> frozenset[int]:
        seen, todo = set(nodes), list(nodes)
        while todo:
            for node in self.free[todo.pop()] - seen:
                seen.add(node)
                todo.append(node)
        return frozenset(seen)


@dataclass
class Automaton:
    """``step[state + column[byte]]`` is the next state; states are multiples of the number of columns.

    State 0 is the start. States from ``accepting`` on end an opening of the rules whose bits ``rules`` holds.
    """

    column: np.ndarray
    step: np.ndarray
    accepting: int
    rules: np.ndarray


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Automaton:
    """One minimal automaton that accepts wherever a rule's opening ends, whatever stands before it."""
    parts, begin = _Fragments(), set()
    ends = {}
    for bit, rule in enumerate(rules):
        begin.add(first := parts.node())
        ends[parts.add(re._parser.parse(rule.opening.pattern), first, rule.any_case)] = 1 << bit
    member = np.array([[byte in taken for taken in {m[0] for m in parts.moves if m}] for byte in range(256)])
    kinds, column = np.unique(member, axis=0, return_inverse=True)
    example = [int(np.flatnonzero(column == k)[0]) for k in range(len(kinds))]
    start = parts.closure(begin)
    states, todo, table = {start: 0}, [start], []
    for nodes in todo:
        row = []
        for byte in example:
            reached = {parts.moves[n][1] for n in nodes if parts.moves[n] and byte in parts.moves[n][0]}
            following = parts.closure(reached) | start
            if following not in states:
                states[following] = len(states)
                todo.append(following)
            row.append(states[following])
        table.append(row)
    moves = np.array(table)
    found = np.array([sum(bit for end, bit in ends.items() if end in nodes) for nodes in todo])
    block, count = np.unique(found, return_inverse=True)[1], 0
    while block.max() + 1 > count:  # states stay together while their rules and their successors' blocks agree
        count = block.max() + 1
        block = np.unique(np.column_stack([block, block[moves]]), axis=0, return_inverse=True)[1].ravel()
    first = np.unique(block, return_index=True)[1]
    order = sorted(range(len(first)), key=lambda b: (found[first[b]] > 0, b != block[0]))
    place = np.empty(len(first), np.int32)
    place[order] = np.arange(len(first)) * len(kinds)
    chosen = first[order]
    accepted = found[chosen]
    if (moves[chosen][:, column[ord("\n")]] != 0).any():
        raise ValueError("a rule matches a line break")
    return Automaton(column.ravel().astype(np.int32), place[block[moves[chosen]]].ravel().astype(np.int32),
                     int((accepted == 0).sum()) * len(kinds), accepted)


def match_ends(data: bytes, automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose byte ends a rule's opening, in order, with the bits of those rules.

    The bytes are dealt to lanes that advance together. Each lane first reads the few bytes before its own. Where that
    doesn't lead to the state in which the lane before it ends, it runs again from that state.
    """
    width = max(256, -(-len(data) // LANES))
    lanes = max(1, -(-len(data) // width))
    padded = np.full(WARM_UP + lanes * width, ord("\n"), np.uint8)
    padded[WARM_UP:WARM_UP + len(data)] = np.frombuffer(data, np.uint8)
    columns = np.ascontiguousarray(automaton.column[padded[WARM_UP:].reshape(lanes, width)].T)
    state = np.zeros(lanes, np.int32)
    for back in range(WARM_UP):
        state = automaton.step[state + automaton.column[padded[back:back + lanes * width:width]]]
    path = np.empty((width, lanes), np.int32)
    begun, behind = state, np.arange(lanes)
    while len(behind):
        state = begun[behind]
        for i in range(width):
            state = automaton.step[state + columns[i, behind]] if len(behind) < lanes else np.take(
                automaton.step, state + columns[i], out=path[i])
            if len(behind) < lanes:
                path[i, behind] = state
        true = np.concatenate([[0], path[-1, :-1]]).astype(np.int32)
        behind = np.flatnonzero(true != begun)
        begun = true
    at, lane = np.nonzero(path >= automaton.accepting)
    order = np.argsort(where := lane * width + at)
    return where[order], automaton.rules[path[at, lane][order] // (len(automaton.step) // len(automaton.rules))]


def find_spans(texts: list[bytes], automaton: Automaton, rules: tuple[Rule, ...] = RULES) -> list[list[tuple]]:
    """Each text's secrets as (start, kind's number, end) in bytes, sorted; those of one kind never overlap."""
    exact = [rule.exact for rule in rules]
    found: list[list[tuple]] = [[] for _ in texts]
    group, size = [], 0
    for row, text in enumerate(texts):
        group.append(row)
        size += len(text) + 1
        if size < PIECE_BYTES and row + 1 < len(texts):
            continue
        data = b"\n".join(texts[i] for i in group)
        starts = np.cumsum([0, *(len(texts[i]) + 1 for i in group)])
        searched = [-1] * len(rules)
        for end, bits in zip(*(x.tolist() for x in match_ends(data, automaton)), strict=True):
            for kind, rule in enumerate(rules):
                if not bits >> kind & 1 or end < searched[kind]:
                    continue
                line = data.rfind(b"\n", 0, end) + 1
                searched[kind] = stop = data.find(b"\n", end) % (len(data) + 1)
                owner = int(np.searchsorted(starts, line, "right")) - 1
                found[group[owner]] += [
                    (m.start() - int(starts[owner]), kind, m.end() - int(starts[owner]))
                    for m in exact[kind].finditer(data, line, stop) if len(m["tail"]) >= rule.least]
        group, size = [], 0
    return [sorted(spans) for spans in found]


def in_characters(text: bytes, spans: list[tuple], rules: tuple[Rule, ...]) -> list[dict]:
    """Spans with their places counted in characters. The text is looked through once, however many spans it has."""
    if not spans:
        return []
    index = CharacterIndex(np.frombuffer(text, np.uint8))
    starts, kinds, ends = zip(*spans, strict=True)
    return [{"kind": rules[kind].kind, "start": start, "end": end} for start, kind, end in zip(
        index.to_point(np.array(starts)).tolist(), kinds, index.to_point(np.array(ends)).tolist(), strict=True)]


def scan(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (array of kind, start, end in code points, end exclusive) for every row.

    Spans are ordered by start, then by the rules' order. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compile_rules(rules))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = encoded(batch["text"])
            spans = [in_characters(t, found, rules)
                     for t, found in zip(texts, find_spans(texts, shared.value, rules), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    rows = narrowed(docs, doc_id=doc_id, text=text)
    schema = T.StructType([rows.schema["doc_id"], T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType())])))])
    return rows.mapInArrow(scanned, schema)


def redact(docs: DataFrame, text: str = "text", length: str = "n_chars", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All rows and columns of ``docs``, with each secret in ``text`` replaced by its kind in brackets.

    Where secrets overlap, the one that begins first names the whole stretch. ``length``, if there is such a column, is
    brought in line with changed texts. Texts without secrets, nulls included, stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compile_rules(rules))

    def cleaned(old: bytes, spans: list[tuple]) -> str:
        kept, done = [], 0
        for start, kind, end in spans:
            if start >= done:
                kept += [old[done:start], f"[{rules[kind].kind}]".encode()]
            done = max(done, end)
        return b"".join([*kept, old[done:]]).decode()

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, old = encoded(batch[text]), batch[text].to_pylist()
            changed = {row: cleaned(texts[row], spans)
                       for row, spans in enumerate(find_spans(texts, shared.value, rules)) if spans}
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns[text] = pa.array([changed.get(row, t) for row, t in enumerate(old)], batch[text].type)
            if length in columns:
                sizes = [len(changed[row]) if row in changed else n for row, n in enumerate(batch[length].to_pylist())]
                columns[length] = pa.array(sizes, batch[length].type)
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return docs.mapInArrow(rewritten, docs.schema)


BASE_KINDS = ("assign", "access", "hex")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of secrets of each base kind, a digest of those spans, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base, counts = of(*BASE_KINDS), [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return scan(docs).select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                             listed(F.col("spans")).alias("spans"))
