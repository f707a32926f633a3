"""Finding personal data, also where its writer disguised it.

Plain identifiers are found in the text as it stands.  The text then passes
through transducers that undo disguises: look-alike characters become the ASCII
ones they imitate, invisible characters go, digits written as words become
digits, and "at" and "dot" in an address become their signs.  Each rewrite keeps
a map from its output to its input, so an identifier found in the rewritten text
is reported by the characters of the source text that spell it.
"""

from __future__ import annotations

import os
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.llm.common import per_text, text_or_empty

KINDS = ("email", "ip", "card", "phone")

# The digits from 0 to 9 as words in English, German, French and Spanish, with
# "oh" for 0 as read aloud.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {word: str(i) for line in DIGIT_WORDS for i, word in enumerate(line.split())} | {"oh": "0"}
# Words for the @ of an address, each with those for its dots.
SIGN_WORDS = {"at": "dot|punkt", "arobase": "point", "arroba": "punto"}
# How an address in words must end, so that ordinary prose is not one.  Countries have two
# letters; after a plain dot those that are words may just begin the next sentence.
ENDINGS = "com|org|net|edu|gov|info"
SHORT_WORDS = "am an as at be by do go he if in is it me my no of on or so to up we"

# Letters and signs of other scripts that look like ASCII ones, and those.
LOOK_ALIKES = ("АВЕЅІЈКМНОРСТХУаеѕіјорсхуԁһΑΒΕΖΗΙΚΜΝΟΡΤΥΧοѵ‐‑‒–—−․﹒﹫＠\xa0  ",
               "ABESIJKMHOPCTXYaesijopcxydhABEZHIKMNOPTYXov------..@@   ")
INVISIBLE = "­​‌‍⁠﻿"


def homoglyphs() -> dict[int, str]:
    """ASCII for look-alikes, full-width forms and the decimal digits of any script."""
    table = dict(zip(map(ord, LOOK_ALIKES[0]), LOOK_ALIKES[1]))
    table |= {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    others = (c for c in range(128, 0x20000) if unicodedata.category(chr(c)) == "Nd")
    return table | {c: str(unicodedata.decimal(chr(c))) for c in others}


# Patterns that find the same as the plain ones below them would, but look at
# each stretch of digits once.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of ``[A-Za-z0-9._%+-]+@`` and a domain, found from each @."""
    free, sign = 0, text.find("@")
    while sign >= 0:
        domain = DOMAIN.match(text, sign + 1)
        if domain:
            start = sign
            while start > free and LOCAL.fullmatch(text, start - 1, start):
                start -= 1
            if start < sign:
                yield start, domain.end()
                free = domain.end()
        sign = text.find("@", max(free, sign + 1))


def is_ip(match: str) -> bool:
    parts = (part.lstrip("0") for part in match.split("."))
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def is_card(match: str) -> bool:
    """13 to 19 digits with a right check digit."""
    digits = [int(c) for c in match if c.isdigit()]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def is_phone(match: str) -> bool:
    return 9 <= sum(c.isdigit() for c in match) <= 15


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(kind's place in KINDS, start, end) of all plain identifiers, in order."""
    found = [(0, *span) for span in emails(text)]
    for kind, pattern, holds in ((1, IP, is_ip), (2, CARD, is_card), (3, PHONE, is_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if holds(m[0])]
    return found


WORD_END = re.compile(r"\w")


class Transducer:
    """Rewrites parts of a text and maps spans of the result back.

    With ``lead`` the white space before a part goes with it, and a part that the pattern
    names ``spoken`` must stand apart from a word before it.
    """

    def __init__(self, pattern: str, output: Callable[[re.Match], str], lead: bool = False):
        self.pattern, self.output, self.lead = re.compile(pattern), output, lead

    def sites(self, text: str) -> Iterator[tuple[int, int, str]]:
        """(start, end, output) of each part, found in time linear in the text."""
        before = 0
        for site in self.pattern.finditer(text):
            start = site.start()
            while self.lead and start > before and text[start - 1].isspace():
                start -= 1
            if self.lead and site["spoken"] and (start == site.start() or not WORD_END.match(text, max(0, start - 1))):
                continue
            yield start, site.end(), self.output(site)
            before = site.end()

    def __call__(self, text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
        parts, at, length = [], 0, 0
        # Where pieces of the result begin, and the source span of each: a copied
        # piece maps character by character, a rewritten one as a whole.
        begins, sources, copied = [], [], []

        def put(piece: str, start: int, end: int, copy: bool) -> None:
            nonlocal length
            if piece:
                parts.append(piece)
                begins.append(length)
                sources.append((start, end))
                copied.append(copy)
                length += len(piece)

        for start, end, output in self.sites(text):
            put(text[at:start], at, start, True)
            put(output, start, end, False)
            at = end
        put(text[at:], at, len(text), True)

        def back(start: int, end: int) -> tuple[int, int]:
            first, last = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
            return (
                sources[first][0] + (start - begins[first]) * copied[first],
                sources[last][0] + end - begins[last] if copied[last] else sources[last][1],
            )

        return "".join(parts), back


def transducers() -> list[Transducer]:
    """Invisible characters, signs written as words, then digits written as words."""
    dots = "|".join(SIGN_WORDS.values())
    digit = "|".join(sorted(DIGITS, key=len, reverse=True))
    name, country = r"[\w-]++", rf"(?!(?:{SHORT_WORDS.replace(' ', '|')})\b)[a-z]{{2}}"

    def bracketed(sign: str) -> str:
        return rf"[\[({{<]\s*+(?:{sign})\s*+[\])}}>]\s*+"

    def spoken_at(word: str) -> str:
        """The word before a host name, whose dots may be signs or words."""
        dot = rf"(?:\s++(?:{SIGN_WORDS[word]})\s++|\s*+{bracketed(rf'{dots}|[.]')})"
        return rf"{word}\s++(?={name}(?:(?:{dot}|\.){name})*?(?:{dot}(?:{ENDINGS}|[a-z]{{2}})|\.(?:{ENDINGS}|{country}))\b)"

    at = "|".join(map(spoken_at, SIGN_WORDS))
    signs = (
        rf"(?i)(?P<at>{bracketed('|'.join(SIGN_WORDS) + '|@')})|{bracketed(rf'{dots}|[.]')}"
        rf"|(?P<spoken>\b(?:(?P<spoken_at>{at})|(?:{dots})\s++(?=\w)))"
    )
    digits = rf"(?i)\b(?:(?P<word>{digit})\b(?:[\s-]++(?=(?:{digit}|[0-9])\b))?|plus\s++(?=(?:{digit}|[0-9])\b))"
    return [
        Transducer(f"[{INVISIBLE}]+", lambda m: ""),
        Transducer(signs, lambda m: "@" if m["at"] or m["spoken_at"] else ".", lead=True),
        Transducer(digits, lambda m: DIGITS[m["word"].lower()] if m["word"] else "+"),
    ]


def finder() -> Callable[[str], list[dict]]:
    """A function from a text to its personal data, disguised or plain."""
    table, steps = homoglyphs(), transducers()
    foreign = frozenset(map(chr, table))

    def find(text: str) -> list[dict]:
        plain = identifiers(text)
        found = [(*span, True) for span in plain]
        imitated = not text.isascii() and not foreign.isdisjoint(text)
        rewritten, maps = text.translate(table) if imitated else text, []
        for step in steps:
            rewritten, back = step(rewritten)
            maps.append(back)
        if rewritten != text:
            taken = sorted((start, end) for _, start, end in plain)
            for kind, start, end in identifiers(rewritten):
                for back in reversed(maps):
                    start, end = back(start, end)
                near = bisect_right(taken, (end,)) - 1
                if near < 0 or taken[near][1] <= start:
                    found.append((kind, start, end, False))
        return [{"kind": KINDS[k], "start": s, "end": e, "plain": p} for k, s, e, p in sorted(found)]

    return find


SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"
SPANS_ARROW = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])
)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``found``, an array of (kind, start,
    end, plain) in code points of the text, end exclusive, by kind, then start.

    ``plain`` is false for what only the rewritten text shows; such a span
    never overlaps a plain one.  Null and empty texts hold nothing; repeated rows
    stay, an empty table gives an empty result, and other columns are ignored.
    """
    return docs.select(id_col, per_text(finder, SPANS, SPANS_ARROW)(text_or_empty(text_col)).alias("found"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, counted and listed."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: (s["kind"] == kind) & s["plain"])).cast("long")

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return personal_data(docs).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(F.filter("found", lambda s: s["plain"])), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
