"""Passages of benchmark items in training texts, found with a suffix automaton.

The automaton holds every run of words of every item.  A text streams through it
once, word by word, while it tracks the longest run that ends at the current word.
Where that run holds a whole window of an item, the window's words are a match.
Matches can then be cut from the texts, and texts that mostly consist of them left out.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.llm.common import stage, text_or_empty

# Words that an item and a text must share in a row; a shorter item counts as a whole.
WINDOW = 10
# Share of matched words above which a text is left out rather than cut.
MAX_SHARE = 0.5
# Benchmark words that one automaton holds at most, which bounds what a task keeps in
# memory (about 60 MB).  A larger benchmark is matched in several passes.
BLOCK_WORDS = 100_000
# Long items are cut into overlapping pieces of about this many words.
PIECE_WORDS = 1000

# Words are runs of digits, letters and all characters beyond ASCII.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
NORMAL = bytes(range(256)).lower().translate(bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS)))

Span = tuple[int, int]
FOUND = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<bigint>>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("spans", SPANS), ("items", pa.list_(pa.int64()))])


def words_of(text: str) -> list[bytes]:
    """The words of a text in order, with A to Z in lower case."""
    return text.encode().translate(NORMAL).split()


class SuffixAutomaton:
    """The smallest automaton of all runs of words of the added sequences.

    A state stands for runs that occur at the same places; ``length`` is its longest
    run, and ``link`` leads to the state of the longest shorter end of that run.
    """

    def __init__(self) -> None:
        self.follow: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, words: Iterable[bytes]) -> None:
        last = 0
        for word in words:
            known = self.follow[last].get(word)
            last = self._new_end(last, word) if known is None else self._exact(last, word, known)

    def _state(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.follow.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _new_end(self, last: int, word: bytes) -> int:
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.follow[last]:
            self.follow[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._exact(last, word, self.follow[last][word])
        return new

    def _exact(self, before: int, word: bytes, state: int) -> int:
        """The state whose longest run is that of ``before`` and ``word``, split off if need be."""
        length = self.length[before] + 1
        if self.length[state] == length:
            return state
        split = self._state(length, dict(self.follow[state]), self.link[state])
        self.link[state] = split
        while before >= 0 and self.follow[before].get(word) == state:
            self.follow[before][word] = split
            before = self.link[before]
        return split


def matcher(pieces: list[tuple[int, list[bytes]]], window: int) -> Callable[[list[bytes]], tuple[list[Span], set[int]]]:
    """A function that finds, in a list of words, the words covered by windows of the
    ``pieces`` (item, words), as merged spans, and the items these windows are from."""
    automaton = SuffixAutomaton()
    for _, words in pieces:
        automaton.add(words)
    follow, link, lengths = automaton.follow, automaton.link, automaton.length

    # Windows by the state that holds them, each with its length and items.
    windows: dict[int, dict[int, set[int]]] = {}
    for item, words in pieces:
        size, state = min(window, len(words)), 0
        for i, word in enumerate(words, 1):
            state = follow[state][word]
            while lengths[link[state]] >= size:
                state = link[state]
            if i >= size:
                windows.setdefault(state, {}).setdefault(size, set()).add(item)
    # All windows that end where a state's runs end, and the shortest of them.
    ending: list[tuple] = [()] * len(link)
    shortest = [math.inf] * len(link)
    for state in sorted(range(1, len(link)), key=lengths.__getitem__):
        ending[state] = (*windows.get(state, {}).items(), *ending[link[state]])
        shortest[state] = min((size for size, _ in ending[state]), default=math.inf)

    def find(words: list[bytes]) -> tuple[list[Span], set[int]]:
        covered: list[Span] = []
        items: set[int] = set()
        seen: set[tuple[int, int]] = set()
        state = length = 0
        for i, word in enumerate(words, 1):
            after = follow[state].get(word)
            if after is None:
                while state and after is None:
                    state = link[state]
                    after = follow[state].get(word)
                length = lengths[state]
                if after is None:
                    continue
            state = after
            length += 1
            if length >= shortest[state]:
                whole = [(size, named) for size, named in ending[state] if size <= length]
                longest = max(size for size, _ in whole)
                covered.append((i - longest, i))
                if (state, longest) not in seen:
                    seen.add((state, longest))
                    items.update(*(named for _, named in whole))
        return merged(covered), items

    return find


def merged(spans: Iterable[Span]) -> list[Span]:
    """The spans in order, with those that overlap or touch joined."""
    out: list[Span] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_pieces(items: DataFrame, window: int) -> DataFrame:
    """(item, text): items as pieces that together hold each of their windows once."""
    word = F.regexp_extract_all(text_or_empty("text"), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0))
    starts = F.expr(f"sequence(0, greatest(size(words) - {window}, 0), {PIECE_WORDS})")
    return (
        items.select(F.col("item_id").cast("bigint").alias("item"), word.alias("words"))
        .filter("size(words) > 0")
        .select("item", "words", F.explode(starts).alias("start"))
        .selectExpr("item", f"array_join(slice(words, start + 1, {PIECE_WORDS + window - 1}), ' ') AS text")
        .distinct()
    )


def matches_of(pieces: list[tuple[int, str]], window: int) -> Callable[..., Column]:
    """A column function of a text and what earlier pieces found in it, null at first."""

    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        find = matcher([(item, words_of(text)) for item, text in pieces], window)

        def one(text: str, before: dict | None) -> dict:
            words = words_of(text)
            spans, items = find(words)
            if before:
                spans = merged([*spans, *((s["start"], s["end"]) for s in before["spans"])])
                items.update(before["items"])
            named = sorted(x for x in items if x is not None)
            return {"n_words": len(words), "spans": [{"start": s, "end": e} for s, e in spans], "items": named}

        for texts, found in batches:
            yield pa.array([one(t.as_py(), f.as_py()) for t, f in zip(texts, found)], type=FOUND_ARROW)

    return F.arrow_udf(apply, returnType=FOUND)


def with_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each row of ``docs`` (with a column ``text``) as ``doc``, and as ``matches`` what of
    the items (``item_id``, ``text``) its text holds.

    ``spans`` are ranges of the text's words, ``items`` the items they are from.  A null
    text has no words, like an empty one; items without words match nothing, and
    items without an id are matched but not named.  Repeated rows stay, repeated items
    count once, and an empty table of either kind gives no matches.
    """
    pieces = item_pieces(items, window)
    total = pieces.select(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    # Half full on average, so that no block outgrows its bound.
    blocks = math.ceil(2 * total / BLOCK_WORDS) if total > BLOCK_WORDS else 1
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    found = docs.select(F.struct(*docs.columns).alias("doc"), F.lit(None).cast(FOUND).alias("matches"))
    for block in range(blocks):
        if block:
            found = stage(found, "benchmark-matches")
        rows = [(r["item"], r["text"]) for r in pieces.filter(F.col("block") == block).collect()]
        found = found.withColumn("matches", matches_of(rows, window)(text_or_empty("doc.text"), "matches"))
    return found


WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def without_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Texts without the given ranges of their words."""

    def cut(text: str, spans: list[dict]) -> str:
        places = [m.span() for m in WORD.finditer(text)]
        out, kept = [], 0
        for span in spans:
            out.append(text[kept : places[span["start"]][0]])
            kept = places[span["end"] - 1][1]
        return "".join(out) + text[kept:]

    for texts, spans in batches:
        yield pa.array([cut(t.as_py(), s.as_py()) if len(s) else t.as_py() for t, s in zip(texts, spans)], type=pa.string())


def matched_words(matches: str = "matches") -> Column:
    """How many words of the text are inside a match."""
    return F.expr(f"aggregate({matches}.spans, 0L, (n, s) -> n + s.end - s.start)")


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = MAX_SHARE) -> DataFrame:
    """``docs`` with all matches cut from their texts, in the columns they came with.

    Documents with more than ``max_share`` of their words inside matches are left out.
    Texts without a match, null ones included, stay as they are.
    """
    found = with_matches(docs, items, window).filter(matched_words() <= max_share * F.col("matches.n_words"))
    cut = F.arrow_udf(without_spans, returnType="string")(text_or_empty("doc.text"), "matches.spans")
    text = F.when(matched_words() > 0, cut).otherwise(F.col("doc.text")).alias("text")
    return found.select(*(text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def document_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its matched words and a digest of the items they are from."""
    docs, items = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    names = F.array_join(F.array_sort(F.col("matches.items").cast("array<string>")), ",")
    return with_matches(docs.select("doc_id", "text"), items).select(
        "doc.doc_id",
        "matches.n_words",
        matched_words().alias("n_hit"),
        F.size("matches.items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("matches.spans") > 0).alias("contaminated"),
    )
