"""Joining documents whose five-word sequences overlap by a Jaccard similarity of 0.8.

Documents with the same set of sequences are copies and count as one text.  Of
each text a MinHash signature is taken, and texts that agree on a whole band of
it may be similar; connected through such bands they form a neighbourhood, the
only place where pairs are compared.  There, signatures are compared a few values
at a time, and a pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below a tolerance.  The pairs left are
verified on their exact sets.

A large neighbourhood is cut into blocks, and every two blocks meet in one task
of bounded size.  A task returns a count of links and one label per text, never
pairs, so a group of thousands of similar texts makes thousands of rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.llm.common import stage, text_or_empty
from billwatch.operators.components import connected_components

WIDTH = 5  # words in a sequence
# The threshold as a fraction, so exact sets compare in whole numbers.
SIMILAR = (4, 5)
# 32 bands of 6 values: two texts of similarity 0.8 share none once in 16,000.
BANDS, ROWS = 32, 6
VALUES = BANDS * ROWS
# Numbers of values after which a pair may be dropped, and the tolerance.
CHECKS = (24, 48, 96, VALUES)
TOLERANCE = 1e-7
# Texts in a block; a task holds two blocks.
BLOCK = 1000
# Word hashes that one task remembers.
REMEMBERED = 300_000


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()
_random = np.random.default_rng(7)
FACTORS = _random.integers(1, 1 << 63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SCALES = (_random.integers(0, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
SHIFTS = _random.integers(0, 1 << 32, VALUES, dtype=np.uint32)[:, None]


def sequences(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word sequences, ignoring case.

    A text of fewer words is one sequence; one without words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    width = min(WIDTH, len(words))
    if not width:
        return hashes
    n = len(words) - width + 1
    mixed = np.full(n, width, np.uint64)
    for k in range(width):
        mixed += hashes[k : k + n] * FACTORS[k]
    mixed ^= mixed >> np.uint64(32)
    mixed *= FACTORS[0]
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def digest(members: np.ndarray) -> bytes:
    """128 bits that name a set of sequences."""
    return xxhash.xxh3_128_digest(members.tobytes())


def signature(members: np.ndarray) -> np.ndarray:
    """The set's MinHash values."""
    low = (members >> np.uint64(32)).astype(np.uint32)
    out = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 1024):
        np.minimum(out, (SCALES * low[start : start + 1024] + SHIFTS).min(axis=1), out=out)
    return out


def band_keys(values: np.ndarray) -> list[int]:
    """One key per band; equal keys mean equal values in that band."""
    data, size = values.tobytes(), ROWS * 4
    return [
        int.from_bytes(xxhash.xxh3_64_digest(data[i * size : i * size + size], seed=i), "big", signed=True)
        for i in range(BANDS)
    ]


def least_matches() -> dict[int, int]:
    """After n values, the matches below which similarity 0.8 is improbable.

    With every similarity equally likely beforehand, m of n matches give the
    posterior density x^m (1 - x)^(n - m), summed here on a fine grid.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    high = x >= SIMILAR[0] / SIMILAR[1]

    def probable(m: int, n: int) -> bool:
        log = m * np.log(x) + (n - m) * np.log1p(-x)
        density = np.exp(log - log.max())
        return density[high].sum() >= TOLERANCE * density.sum()

    return {n: next(m for m in range(n + 1) if probable(m, n)) for n in CHECKS}


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, members' digest, band keys)."""
    for batch in batches:
        names, keys = [], []
        for text in batch["text"]:
            members = sequences(text.as_py())
            names.append(digest(members))
            keys.append(band_keys(signature(members)) if len(members) else [])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["id", "node", "bands"]
        )
    HASHES.clear()  # the worker lives on


def compare(rows: list[dict], least: dict[int, int]) -> list[tuple[bytes, int, bytes]]:
    """Links among the texts of one or two blocks: (node, links, label).

    Within one block all pairs are compared, of two blocks those across.  Links
    count the copies of the other text; linked texts share a label.
    """
    texts = {}
    for row in rows:
        if row["node"] not in texts:
            members = sequences(row["text"])
            if digest(members) == row["node"]:
                texts[row["node"]] = (row["block"], row["copies"], members)
    nodes = sorted(texts, key=lambda node: (texts[node][0], node))
    if len(nodes) < 2:
        return []
    blocks, copies = (np.array([texts[node][i] for node in nodes]) for i in (0, 1))
    sets = [texts[node][2] for node in nodes]
    values = np.stack([signature(members) for members in sets])
    sizes = np.array([len(members) for members in sets])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(flat.max() + 1, np.int32)
    links, labels = np.zeros(len(nodes), np.int64), list(range(len(nodes)))

    def root(i: int) -> int:
        while labels[i] != i:
            labels[i] = i = labels[labels[i]]
        return i

    first_of_second = int(np.searchsorted(blocks, blocks[0], "right"))
    across = first_of_second < len(nodes)
    for i in range(first_of_second if across else len(nodes) - 1):
        others = np.arange(first_of_second if across else i + 1, len(nodes))
        matches, done = np.zeros(len(others), np.int64), 0
        for n in CHECKS:
            matches += (values[others, done:n] == values[i, done:n]).sum(axis=1)
            likely = matches >= least[n]
            others, matches, done = others[likely], matches[likely], n
            if not len(others):
                break
        if not len(others):
            continue
        own = flat[ends[i] : ends[i + 1]]
        present[own] = 1
        common = np.array([present[flat[ends[j] : ends[j + 1]]].sum() for j in others])
        present[own] = 0
        similar = others[common * SIMILAR[1] >= (sizes[i] + sizes[others] - common) * SIMILAR[0]]
        links[i] += copies[similar].sum()
        links[similar] += copies[i]
        for j in similar.tolist():
            low, high = sorted((root(i), root(j)))
            labels[high] = low
    return [(node, int(links[i]), nodes[root(i)]) for i, node in enumerate(nodes) if links[i]]


TILE = ("neighbourhood", "low", "high")


def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each tile; rows arrive sorted by tile."""
    least = least_matches()
    rows = (row for batch in batches for i in range(0, len(batch), 200) for row in batch.slice(i, 200).to_pylist())
    for _, tile in groupby(rows, key=lambda row: tuple(row[k] for k in TILE)):
        if found := compare(list(tile), least):
            node, links, label = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node, pa.binary()), pa.array(links, pa.int64()), pa.array(label, pa.binary())],
                ["node", "links", "label"],
            )
    HASHES.clear()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` and ``n_links``.

    Texts linked directly or through others form a class, named by its smallest
    id; ``n_links`` counts the other rows whose similarity to this one is at least
    0.8, copies included.  Texts without words, null ones too, are copies of each
    other.  Rows that repeat an id are rows like any other; a class whose rows all
    lack an id has none.  An empty table gives an empty result, and other columns
    are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    rows = stage(texts.mapInArrow(describe, f"id {id_type}, node binary, bands array<bigint>"), "signatures")
    groups = stage(rows.groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "texts")

    # Each band key links its texts to one of them.
    keys = rows.select("node", "bands").distinct().select("node", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("dst"), F.count("*").alias("n")).filter("n > 1")
    edges = keys.join(hubs, "key").filter("node != dst").select(F.col("node").alias("src"), "dst").distinct()
    near = connected_components(edges).withColumnRenamed("component", "neighbourhood")
    blocks = near.groupBy("neighbourhood").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = stage(
        near.join(blocks, "neighbourhood")
        .join(groups, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")),
        "neighbourhoods",
    )
    tiles = (
        # The list of members grows with the documents, so texts meet it by exchange.
        texts.join(members.hint("shuffle_hash"), texts["id"].eqNullSafe(members["first"]))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "neighbourhood",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            "node",
            "copies",
            "text",
        )
        .repartition(*TILE)
        .sortWithinPartitions(*TILE)
    )
    links = stage(tiles.mapInArrow(compare_tiles, "node binary, links bigint, label binary"), "links")
    linked = connected_components(
        links.filter("node != label").select(F.col("node").alias("src"), F.col("label").alias("dst"))
    )
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    placed = (
        groups.join(linked, "node", "left")
        .join(counted, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    classes = placed.groupBy("component").agg(F.min("first").alias("class_id"))
    found = placed.join(classes, "component").select(
        "node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return rows.join(found, "node").select(F.col("id").alias(id_col), "class_id", "n_links")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id."""
    first = near_copies(docs).select(F.col("class_id").alias("first")).distinct()
    return docs.join(first.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(first["first"]), "left_semi")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_copies(spark.read.parquet(os.path.join(folder, "documents.parquet")))
