"""Main text of web pages by comparing each with the nearest page of its host.

Pages of one site share their furniture.  Pages are ordered by host and URL path,
each is compared with the neighbour whose path is nearest and whose text is not a
copy of its own, and their lines are aligned by longest common subsequence:
lines that both pages have are furniture.  Only digests of lines are ordered and
compared; the texts meet the outcome once, in a join.

Markup is a further hint.  Menus, forms, notices and the like go wherever they stand.
An article's text stays, even where a neighbour repeats it, if most of what is the page's own
stands in it; else the article is a teaser, and all lines that are the page's own count.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.llm.common import per_text, stage

# Elements whose content is never text of the page.
SILENT = set("script style noscript template title iframe svg select textarea object".split())
# Elements of page furniture, and words in class names or ids that tell it.
FURNITURE = set("nav header footer aside button dialog menu".split())
FURNITURE_WORDS = re.compile(
    r"(?i)ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|nav|navbar|navigation|newsletter"
    r"|notice|popup|promo|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget"
)
# First words of names that describe a layout, or the head of the text itself.
LAYOUT = set("with without no has is not hide show".split())
TEXT_PARTS = set("article content entry post story".split())
ARTICLE = {"article", "main"}
# Share of its characters from which a page is a copy of another, such as a later
# visit or a print version, and does not show what is furniture.
COPY = 0.9
# Elements that stand inside a line of text; all others end it.
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)""", re.S
)
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")


class Line(NamedTuple):
    """One line of text, whether it is in an article, and the element that makes it furniture."""

    text: str
    article: bool
    furniture: str


def names_furniture(names: str, in_article: bool) -> bool:
    """Whether one of the class names or ids, as a whole, names page furniture."""
    for name in names.split():
        parts = re.split(r"[-_]+", name.lower())
        found = [p for p in parts if FURNITURE_WORDS.fullmatch(p)]
        if found == ["header"] and (in_article or parts[0] in TEXT_PARTS):
            continue
        if found and parts[0] not in LAYOUT:
            return True
    return False


def lines_of(html: str) -> list[Line]:
    """The page's lines in order, white space joined and references decoded."""
    lines: list[Line] = []
    parts: list[str] = []
    # The element that makes furniture, how many of its name are open, and how many forms;
    # and what these were when each open article began.  Some sites wrap all in a form.
    within, depth, forms = "", 0, 0
    articles: list[tuple[str, int, int]] = []

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(Line(text, bool(articles), within or ("form" if forms else "")))

    at = 0
    while tag := TAG.search(html, at):
        parts.append(html[at : tag.start()])
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE or name == within:
            end_line()
        if name in SILENT and not closing:
            stop = re.compile(rf"(?i)</{re.escape(name)}\s*>").search(html, at)
            at = stop.end() if stop else len(html)
        elif closing:
            if name in ARTICLE:
                if articles:
                    within, depth, forms = articles.pop()
            elif name == "form":
                forms = max(0, forms - 1)
            elif name == within:
                depth -= 1
                within = within if depth else ""
        elif name in ARTICLE:
            articles.append((within, depth, forms))
            forms = 0
        elif name == "form":
            forms += 1
        elif name == within:
            depth += 1
        elif within == "p" and name not in INLINE:
            within = ""
        if not closing and not within and name not in VOID | ARTICLE | {"html", "body", "form"}:
            names = " ".join(filter(None, (x for m in NAMES.findall(tag[3]) for x in m)))
            if (name in FURNITURE and not (name == "header" and articles)) or names_furniture(names, bool(articles)):
                end_line()
                within, depth = name, 1
    parts.append(html[at:])
    end_line()
    return lines


def shared(own: list, other: list) -> set[int]:
    """Places in ``own`` on a longest common subsequence with ``other``.

    Rows of the alignment table are the bits of one integer each.
    """
    bits: dict = {}
    for i, line in enumerate(own):
        bits[line] = bits.get(line, 0) | 1 << i
    both = [line for line in other if line in bits]
    full = (1 << len(own)) - 1
    row, rows = full, []
    for line in both:
        match = row & bits[line]
        row = ((row + match) | (row - match)) & full
        rows.append(row)
    out, i, j = set(), len(own), len(both)
    while i and j:
        if rows[j - 1] >> (i - 1) & 1:
            i -= 1
        else:
            j -= 1
            if not j or rows[j - 1] >> (i - 1) & 1:
                i -= 1
                out.add(i)
    return out


def main_lines(page: list[Line], common: set[int]) -> list[str]:
    """The lines that are the page's main text, given the places of those it shares."""
    own = [(i, x) for i, x in enumerate(page) if not x.furniture]
    # A page that is all form is one that a form wraps.
    own = own or [(i, x) for i, x in enumerate(page) if x.furniture == "form"]
    inside, outside = (sum(len(x.text) for i, x in own if x.article == side and i not in common) for side in (True, False))
    if inside >= outside and any(x.article for _, x in own):
        return [x.text for _, x in own if x.article]
    return [x.text for i, x in own if i not in common]


class Mark(NamedTuple):
    """What a line is compared by."""

    digest: int
    chars: int
    furniture: bool


class Page(NamedTuple):
    row: dict
    marks: list[Mark]

    def shares(self, other: Page | None) -> list[int]:
        return sorted(shared([m.digest for m in self.marks], [m.digest for m in other.marks])) if other else []

    def is_copy(self, other: Page) -> bool:
        """Whether the pages share nearly all characters outside marked furniture."""
        own, others = ([m for m in page.marks if not m.furniture] for page in (self, other))
        digests = [m.digest for m in own], [m.digest for m in others]
        if digests[0] == digests[1]:
            return True
        most = max(sum(m.chars for m in lines) for lines in (own, others))
        return sum(own[i].chars for i in shared(*digests)) >= COPY * most


def page_of(row: dict, marks: list[dict] | None) -> Page:
    return Page(row, [Mark(**m) for m in marks or ()])


def common_prefix(a: str, b: str) -> int:
    return len(os.path.commonprefix((a, b)))


MARKS = "array<struct<digest:bigint,chars:int,furniture:boolean>>"
COMPARED = f"key binary, host string, shared array<int>, marks {MARKS}, edge boolean"
MARKS_ARROW = pa.list_(pa.struct([("digest", pa.int64()), ("chars", pa.int32()), ("furniture", pa.bool_())]))
COMPARED_ARROW = pa.schema(
    [("key", pa.binary()), ("host", pa.string()), ("shared", pa.list_(pa.int32())), ("marks", MARKS_ARROW), ("edge", pa.bool_())]
)


def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the lines that pages, arriving in order of host and path, share with others.

    The first and the last host may have more pages in other ranges.  Of these hosts, a page
    that only has copies here comes with its marks instead, and two further rows,
    ``edge``, hold pages for others to compare with.
    """

    def found(page: Page, *others: Page | None) -> dict:
        path = page.row["path"]
        nearest = max(filter(None, others), key=lambda x: common_prefix(path, x.row["path"]), default=None)
        return {"key": page.row["key"], "shared": page.shares(nearest), "edge": False}

    def rows() -> Iterator[dict]:
        # Pages in a row that are copies of each other wait for the next that is not;
        # ``before`` is the last page ahead of them.
        first = before = None
        waiting: list[Page] = []
        hosts = 0

        def end_host(last: bool) -> Iterator[dict]:
            partial = bool(first.row["host"]) and (hosts == 1 or last)
            for page in waiting:
                if partial and not before:
                    yield {k: page.row[k] for k in ("key", "host", "marks")} | {"edge": False}
                else:
                    yield found(page, before)
            if partial:
                for page in (first, waiting[-1]):
                    yield {k: page.row[k] for k in ("host", "marks")} | {"edge": True}

        for batch in batches:
            for row in batch.to_pylist():
                page = page_of(row, row["marks"])
                if not first or not row["host"] or row["host"] != first.row["host"]:
                    if first:
                        yield from end_host(False)
                    first, before, waiting = page, None, []
                    hosts += 1
                elif not waiting[-1].is_copy(page):
                    for x in waiting:
                        yield found(x, before, page)
                    before, waiting = waiting[-1], []
                waiting.append(page)
        if first:
            yield from end_host(True)

    out = rows()
    while some := list(islice(out, 1000)):
        yield pa.RecordBatch.from_pylist(some, COMPARED_ARROW)


def compare_rest(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Shared places of pages with the first of two other pages that is not a copy."""
    for columns in batches:
        pages = ([page_of({}, marks) for marks in column.to_pylist()] for column in columns)
        out = [own.shares(next((x for x in others if x.marks and not own.is_copy(x)), None)) for own, *others in zip(*pages)]
        yield pa.array(out, type=pa.list_(pa.int32()))


def join_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, places in batches:
        texts = (main_lines([Line(**x) for x in lines], set(common or ())) for lines, common in zip(pages.to_pylist(), places.to_pylist()))
        yield pa.array([" ".join(lines) for lines in texts], type=pa.string())


LINES = "array<struct<text:string,article:boolean,furniture:string>>"
LINES_ARROW = pa.list_(pa.struct([("text", pa.string()), ("article", pa.bool_()), ("furniture", pa.string())]))


def main_text(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row per row of ``pages`` (id, url, html): its id, ``url`` and ``text``.

    A null page counts as empty and has an empty text.  A page without a host, or
    with nothing but copies of itself on its host, keeps all but marked furniture.
    The range sort spreads a large host over many tasks; a page that finds only
    copies in its range is compared with pages from the edges of others.  Repeated
    rows stay, an empty table gives an empty result, and other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    lines = per_text(lambda: lambda html: [x._asdict() for x in lines_of(html)], LINES, LINES_ARROW)
    html = F.coalesce("html", F.lit(""))
    # Equal rows have one key, and any of their outcomes will do.
    key = F.unhex(F.sha2(F.to_json(F.struct(F.col(id_col), "url", F.sha2(html, 256))), 256))
    parsed = pages.select(F.col(id_col), "url", key.alias("key"), lines(html).alias("lines"))
    mark = F.transform(
        "lines",
        lambda x: F.struct(
            F.xxhash64(x["text"]).alias("digest"), F.length(x["text"]).alias("chars"), (x["furniture"] != "").alias("furniture")
        ),
    )
    ordered = (
        parsed.select(
            F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)).alias("host"),
            F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://[^/?#]*([^?#]*)", 1).alias("path"),
            "key",
            mark.alias("marks"),
        )
        .repartitionByRange("host", "path", "key")
        .sortWithinPartitions("host", "path", "key")
    )
    compared = stage(ordered.mapInArrow(compare, COMPARED), "compared-pages")
    # Two pages of each host that differ if any do.
    edges = compared.filter("edge").groupBy("host").agg(F.min("marks").alias("one"), F.max("marks").alias("two"))
    rest = compared.filter("NOT edge AND shared IS NULL").join(edges, "host", "left")
    found = compared.filter("shared IS NOT NULL").select("key", "shared").unionAll(
        rest.select("key", F.arrow_udf(compare_rest, returnType="array<int>")("marks", "one", "two").alias("shared"))
    )
    found = found.groupBy("key").agg(F.max("shared").alias("shared"))
    text = F.arrow_udf(join_lines, returnType="string")("lines", "shared")
    return parsed.join(found, "key", "left").select(id_col, "url", text.alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length."""
    pages = spark.read.parquet(os.path.join(folder, "pages.parquet"))
    return main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
