"""Byte-pair encoding and decoding of whole texts.

A text is split into pieces, and the bytes of a piece are merged pair by pair:
always the pair with the lowest rank, the leftmost of equal ones.  The ranks of
adjacent pairs stand in a segment tree whose root names that pair; a merge
changes at most three leaves, so a piece of n bytes takes n log n steps however
long it is.  Pieces repeat, so each Python worker keeps the ids of those it has
met, up to a fixed number.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.llm.common import text_or_empty

# How byte-level vocabularies split a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces that one worker remembers, and the longest of them in characters.
REMEMBERED, LONGEST = 450_000, 64
# Nodes under one node of the segment tree.
FAN = 32
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Ids, merges and whole-string tokens of a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        ids = content["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        # The rank of each mergeable pair of ids, and by rank what it becomes.
        self.ranks, self.merged = {}, []
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[ids[left] << 32 | ids[right]] = rank
            self.merged.append(ids[left + right])
        self.whole = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes_of |= {i: text.encode() for text, i in self.whole.items()}

    def known(self) -> PieceIds:
        """The ids of pieces met so far, shared by the tasks of one worker."""
        if not hasattr(self, "_known"):
            self._known = PieceIds(self)
        return self._known


def merge_in_one_node(ids: list[int], leaves: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """The merges of a piece whose pairs all stand under the root itself: merged
    places leave the short lists, so no links between places are needed."""
    get = ranks.get
    while leaves and (low := min(leaves)) < NEVER:
        i = leaves.index(low)
        ids[i] = new = merged[low]
        del ids[i + 1], leaves[i]
        if i < len(leaves):
            leaves[i] = get(new << 32 | ids[i + 1], NEVER)
        if i:
            leaves[i - 1] = get(ids[i - 1] << 32 | new, NEVER)
    return ids


def merge_pairs(ids: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merge the lowest-ranked, leftmost adjacent pair until none can be merged.

    ``levels[0]`` holds the rank of the pair that starts at each position, and a
    node above holds the least of ``FAN`` nodes below it.
    """
    n = len(ids)
    leaves = [ranks.get(left << 32 | right, NEVER) for left, right in zip(ids, ids[1:])]
    if n <= FAN:
        return merge_in_one_node(ids, leaves, ranks, merged)
    levels = [leaves]
    while len(levels[-1]) > FAN:
        below = levels[-1]
        levels.append([min(below[i : i + FAN]) for i in range(0, len(below), FAN)])
    top, inner = levels[-1], levels[-2::-1]
    after, before = [*range(1, n + 1)], [*range(-1, n - 1)]

    def refresh(i: int) -> None:
        for below, level in zip(levels, levels[1:]):
            i //= FAN
            level[i] = min(below[i * FAN : i * FAN + FAN])

    while (low := min(top)) < NEVER:
        i = top.index(low)
        for level in inner:
            i = level.index(low, i * FAN)
        gone = after[i]
        left, right = before[i], after[gone]
        ids[i] = new = merged[low]
        ids[gone] = -1
        after[i] = right
        if right < n:
            before[right] = i
            leaves[gone] = NEVER
            leaves[i] = ranks.get(new << 32 | ids[right], NEVER)
        else:
            leaves[i] = NEVER
        if left >= 0:
            leaves[left] = ranks.get(ids[left] << 32 | new, NEVER)
        if inner:
            for changed in {i, min(gone, n - 2), max(left, 0)}:
                refresh(changed)
    return [i for i in ids if i >= 0]


class PieceIds(dict):
    """Ids of each piece as packed 32-bit integers, computed at its first use."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        start = [*map(self.vocabulary.byte_ids.__getitem__, piece.encode())]
        ids = array("i", merge_pairs(start, self.vocabulary.ranks, self.vocabulary.merged)).tobytes()
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def encoder(vocabulary: Vocabulary) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids; whole-string tokens are found first."""
    known, split = vocabulary.known(), regex.compile(PIECES).findall
    whole = vocabulary.whole
    longest_first = sorted(whole, key=len, reverse=True)
    cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split if whole else None

    def encode(text: str) -> np.ndarray:
        if cut and any(w in text for w in whole):
            parts = [
                array("i", [whole[part]]).tobytes() if part in whole else b"".join(map(known.__getitem__, split(part)))
                for part in cut(text)
            ]
        else:
            parts = map(known.__getitem__, split(text))
        return np.frombuffer(b"".join(parts), np.int32)

    return encode


def _read(spark: SparkSession, path: str):
    """The vocabulary, sent once to every executor: its size is the file's."""
    return spark.sparkContext.broadcast(Vocabulary(path))


def decoder(vocabulary: Vocabulary) -> Callable[[list[int]], str]:
    """A function from ids to their text; bytes that are not UTF-8 become
    replacement characters, and unknown ids give nothing."""
    known = vocabulary.bytes_of
    table = [known.get(i, b"") for i in range(max(known) + 1)]

    def decode(ids: list[int]) -> str:
        return b"".join(map(table.__getitem__, ids)).decode("utf-8", "replace")

    return decode


def tokens(spark: SparkSession, path: str) -> Callable[[str | Column], Column]:
    """A column function from a text to (token_ids, decoded): its ids, and the text
    that these decode to."""
    shared = _read(spark, path)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, decode = encoder(shared.value), decoder(shared.value)
        # Few texts at a time, so that little is held beside the batch itself.
        for texts in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            ids, decoded = [], []
            for text in texts:
                ids.append(encode(text.as_py() or ""))
                decoded.append(decode(ids[-1].tolist()))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["token_ids", "decoded"])

    return F.arrow_udf(apply, returnType="struct<token_ids:array<int>,decoded:string>")


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``token_ids`` and the text ``decoded``
    from them.  Null texts count as empty and have no tokens; repeated rows stay,
    an empty table gives an empty result, and other columns are ignored."""
    found = tokens(docs.sparkSession, path)(text_or_empty(text_col))
    return docs.select(id_col, found.alias("found")).select(id_col, "found.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return encode_documents(docs, default_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
