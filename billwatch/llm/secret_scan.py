"""Finding secrets with one automaton for all rules.

The rules' regular expressions become one non-deterministic automaton, which
subset construction turns into a deterministic one and partition refinement
makes minimal.  It is held as a flat transition array and reads every text once,
from its end to its start: an accepting state then says that a match of some
rules starts at this very character.  At those places alone the rule itself is
matched, which gives the span and its parts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from re import _parser as parser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.llm.common import per_text, text_or_empty


class Rule(NamedTuple):
    """A kind of secret; ``group`` must have at least ``least`` characters.

    A length stated there, not in the pattern, keeps the automaton small.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Token formats that name their issuer.
TOKEN_RULES = (
    Rule("github", r"gh[opsu]_[A-Za-z0-9]+", least=40),
    Rule("slack", r"xox[abprs]-[0-9A-Za-z-]+", least=15),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


class Fragments:
    """A non-deterministic automaton built from parsed expressions, read backwards."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []  # steps that read nothing
        self.reads: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.reads.append(None)
        return len(self.free) - 1

    def read(self, at: int, bytes_: frozenset[int]) -> int:
        to = self.state()
        here = self.state()
        self.free[at].append(here)
        self.reads[here] = (bytes_, to)
        return to

    def add(self, items, at: int, fold: bool) -> int:
        """Append ``items`` after state ``at``, last item first; returns the end."""
        for kind, value in reversed(list(items)):
            name = str(kind)
            if name == "LITERAL":
                at = self.read(at, cased({value}, fold))
            elif name == "IN":
                at = self.read(at, cased(members(value), fold))
            elif name == "SUBPATTERN":
                _, on, off, inner = value
                at = self.add(inner, at, (fold or bool(on & re.I)) and not off & re.I)
            elif name == "BRANCH":
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, at, fold)].append(end)
                at = end
            elif name == "MAX_REPEAT":
                least, most, inner = value
                for _ in range(least):
                    at = self.add(inner, at, fold)
                if most is parser.MAXREPEAT:
                    loop = self.state()
                    self.free[at].append(loop)
                    self.free[self.add(inner, loop, fold)].append(loop)
                    at = loop
                else:
                    end = self.state()
                    self.free[at].append(end)
                    for _ in range(most - least):
                        at = self.add(inner, at, fold)
                        self.free[at].append(end)
                    at = end
            else:
                raise ValueError(f"a rule uses {name}, which the automaton cannot read")
        return at


def members(parts) -> set[int]:
    """The characters of a bracket expression."""
    out: set[int] = set()
    for kind, value in parts:
        name = str(kind)
        if name == "LITERAL":
            out.add(value)
        elif name == "RANGE":
            out.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"a rule's bracket uses {name}, which the automaton cannot read")
    return out


def cased(codes: set[int], fold: bool) -> frozenset[int]:
    if any(c > 127 for c in codes):
        raise ValueError("rules may name ASCII characters only")
    if fold:
        codes = {ord(x) for c in codes for x in (chr(c).lower(), chr(c).upper())}
    return frozenset(codes)


class Automaton(NamedTuple):
    """``steps[state * 256 + byte]`` is the next state times 256; states from
    ``accepting`` on say which rules start here, as bits in ``rules``."""

    steps: list[int]
    accepting: int
    rules: dict[int, int]
    start: int


def compile_rules(rules: tuple[Rule, ...]) -> Automaton:
    """One minimal deterministic automaton for all rules."""
    nfa = Fragments()
    root, ends = nfa.state(), {}
    for i, rule in enumerate(rules):
        ends[nfa.add(parser.parse(rule.pattern), root, False)] = 1 << i

    def closure(states) -> frozenset[int]:
        seen, stack = set(states), list(states)
        while stack:
            for to in nfa.free[stack.pop()]:
                if to not in seen:
                    seen.add(to)
                    stack.append(to)
        return frozenset(s for s in seen if nfa.reads[s] or s in ends)

    # Bytes that every expression treats alike share a column.
    used = {r[0] for r in nfa.reads if r}
    columns: dict[tuple, list[int]] = {}
    for byte in range(256):
        columns.setdefault(tuple(byte in u for u in used), []).append(byte)
    samples = [c[0] for c in columns.values()]

    anywhere = closure([root])
    number, queue, table = {anywhere: 0}, [anywhere], []
    for states in queue:
        row = []
        for byte in samples:
            to = closure([r[1] for s in states if (r := nfa.reads[s]) and byte in r[0]]) | anywhere
            if to not in number:
                number[to] = len(queue)
                queue.append(to)
            row.append(number[to])
        table.append(row)
    marks = [sum(ends[s] for s in states if s in ends) for states in queue]

    # Split classes of states until all members of a class step to the same classes.
    classes, found = marks, len(set(marks))
    while True:
        keys = [(classes[i], *(classes[t] for t in row)) for i, row in enumerate(table)]
        ids = {k: n for n, k in enumerate(dict.fromkeys(keys))}
        classes = [ids[k] for k in keys]
        if len(ids) == found:
            break
        found = len(ids)
    member = {c: i for i, c in reversed(list(enumerate(classes)))}
    order = sorted(member, key=lambda c: (marks[member[c]] > 0, c))
    place = {c: n for n, c in enumerate(order)}
    steps = [0] * (256 * len(order))
    for c in order:
        for bytes_, to in zip(columns.values(), table[member[c]]):
            for byte in bytes_:
                steps[256 * place[c] + byte] = 256 * place[classes[to]]
    rules_at = {256 * place[c]: marks[member[c]] for c in order if marks[member[c]]}
    return Automaton(steps, min(rules_at, default=len(steps)), rules_at, 256 * place[classes[0]])


def scanner(rules: tuple[Rule, ...], automaton: Automaton) -> Callable[[str], list[dict]]:
    """A function from a text to its secrets: leftmost matches of each rule that
    do not overlap, in order of start, then rule; too short ones are dropped."""
    steps, accepting, rules_at, start = automaton
    matchers = [(1 << i, i, rule, re.compile(rule.pattern).match) for i, rule in enumerate(rules)]

    def scan(text: str) -> list[dict]:
        state, places = start, []
        # One byte per character, so offsets are those of the text.
        backwards = text.encode("ascii", "replace")[::-1]
        for i, byte in enumerate(backwards):
            state = steps[state + byte]
            if state >= accepting:
                places.append((i, state))
        if not places:
            return []
        free, found, last = [0] * len(rules), [], len(text) - 1
        for i, state in reversed(places):
            at, bits = last - i, rules_at[state]
            for bit, n, rule, match in matchers:
                if bits & bit and at >= free[n] and (m := match(text, at)):
                    free[n] = m.end()
                    if len(m[rule.group]) >= rule.least:
                        found.append({"kind": rule.kind, "start": at, "end": m.end()})
        return found

    return scan


SPANS = "array<struct<kind:string,start:int,end:int>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``secrets``, an array of (kind,
    start, end) in code points, end exclusive, empty where there are none.

    Null and empty texts have no secrets; repeated rows stay, an empty table
    gives an empty result, and other columns are ignored.
    """
    rules = BASE_RULES + TOKEN_RULES
    automaton = compile_rules(rules)
    find = per_text(lambda: scanner(rules, automaton), SPANS, SPANS_ARROW)
    return docs.select(id_col, find(text_or_empty(text_col)).alias("secrets"))


def joined(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count_kind(spans: str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, counted and listed."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kinds = [rule.kind for rule in BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return secret_spans(docs).select(
        "doc_id",
        *(count_kind("secrets", kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
