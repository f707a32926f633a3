"""The trie of conversation openings: who shares which first turns, and what that saves.

A node stands for one distinct sequence of first turns, its members are the
conversations that start with it, and the root has no turn.  Turns are named by
running digests, each of which covers all turns up to its own, and a conversation is
cut into blocks of a fixed number of turns.  Conversations are grouped by the digests of
whole blocks first.  Single turns are grouped only inside blocks after whose start
the members part ways; everywhere else the block's numbers hold for each of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwatch.llm.common import stage, text_or_empty

# Turns in a block.
BLOCK = 8
# Ids of conversations that end at one node are joined to texts of at most this many.
ID_BITS = 10

TURNS = "array<struct<node:binary,bytes:bigint>>"
BLOCKS = f"conv_id bigint, depth bigint, before binary, after binary, ends bigint, turns {TURNS}"
BLOCKS_ARROW = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("before", pa.binary()),
        ("after", pa.binary()),
        ("ends", pa.int64()),
        ("turns", pa.list_(pa.struct([("node", pa.binary()), ("bytes", pa.int64())]))),
    ]
)


def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of conversations whose turns (conv_id, digest, bytes) arrive in order.

    The root counts as the first turn of each; ``depth`` is that of the block's first turn.
    """
    conv, depth, before, turns = None, 0, b"", []

    def block(ends: int) -> dict:
        first = depth - len(turns)
        return {"conv_id": conv, "depth": first, "before": before, "after": turns[-1]["node"], "ends": ends, "turns": turns}

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["conv_id"] != conv:
                if turns:
                    out.append(block(1))
                conv, depth, before, turns = row["conv_id"], 0, b"", []
            elif len(turns) == BLOCK:
                out.append(block(0))
                before, turns = turns[-1]["node"], []
            last = turns[-1]["node"] if turns else before
            node = hashlib.blake2b(last + row["digest"], digest_size=16).digest()
            turns.append({"node": node, "bytes": row["bytes"]})
            depth += 1
        yield pa.RecordBatch.from_pylist(out, BLOCKS_ARROW)
    if turns:
        yield pa.RecordBatch.from_pylist([block(1)], BLOCKS_ARROW)


def conversation_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation as blocks of running digests.  Texts stay where they are read."""
    role, text = text_or_empty("role"), text_or_empty("text")
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("bytes"), F.lit(1).alias("real"))
    roots = conversations.select("conv_id").union(turns.select("conv_id")).distinct()
    roots = roots.selectExpr("conv_id", "CAST(NULL AS BIGINT) AS turn", "X'' AS digest", "0L AS bytes", "0 AS real")
    return (
        rows.withColumn("turn", F.col("turn").cast("bigint"))
        .unionByName(roots)
        .filter("conv_id IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "real", "turn", "digest")
        .select("conv_id", "digest", "bytes")
        .mapInArrow(cut_blocks, BLOCKS)
    )


def at_nodes(blocks: DataFrame, *totals: str) -> DataFrame:
    """One row per node: ``node``, ``parent``, ``depth``, ``bytes``, ``ends`` (members with no
    further turn), the smallest member ``conv_id``, and the sums of ``totals`` over all members."""
    same = blocks.groupBy("before", "after").agg(
        F.first("depth").alias("depth"),
        F.first("turns").alias("turns"),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("ends", *totals)),
    )
    same = stage(same, "trie-blocks")
    parting = same.groupBy("before").agg((F.min("after") < F.max("after")).alias("parting"))
    turn = F.col("turn")
    turns = (
        same.join(parting, "before")
        .select("*", F.posexplode("turns").alias("at", "turn"))
        .select(
            turn["node"].alias("node"),
            F.coalesce(F.get("turns", F.col("at") - 1)["node"], "before").alias("parent"),
            (F.col("depth") + F.col("at")).alias("depth"),
            turn["bytes"].alias("bytes"),
            F.when(F.col("at") == F.size("turns") - 1, F.col("ends")).otherwise(0).alias("ends"),
            "conv_id",
            *totals,
            "parting",
        )
    )
    merged = turns.filter("parting").groupBy("node").agg(
        *(F.min(c).alias(c) for c in ("parent", "depth", "bytes")),
        F.sum("ends").alias("ends"),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in totals),
    )
    return turns.filter("NOT parting").drop("parting").unionByName(merged)


def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per node of its comma-joined ids, which arrive in order as pieces of text."""
    node, digest = None, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["node"] == node:
                digest.update(b",")
            else:
                if digest:
                    out.append((node, digest.hexdigest()))
                node, digest = row["node"], hashlib.sha256()
            digest.update(row["ids"].encode())
        yield _hashes(out)
    if digest:
        yield _hashes([(node, digest.hexdigest())])


def _hashes(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([n for n, _ in rows], pa.binary()), pa.array([h for _, h in rows], pa.string())], ["node", "ends_sha256"]
    )


def ending_digests(blocks: DataFrame) -> DataFrame:
    """(node, ends_sha256) of nodes where conversations end: a hash of their ids in order.

    Ids are joined in bounded groups first, so that many equal conversations reach the
    task that hashes them as few long texts, which it reads as a stream.
    """
    group = F.shiftright("conv_id", ID_BITS)
    return (
        blocks.filter("ends > 0")
        .groupBy(F.col("after").alias("node"), group.alias("group"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "group")
        .select("node", "ids")
        .mapInArrow(hash_ids, "node binary, ends_sha256 string")
    )


def saved() -> Column:
    """Bytes of the node's last text that its members but one need not process again."""
    return (F.col("n_convs") - 1) * F.col("bytes")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    ``conversations`` names all of them, with or without turns.  Turns stand in the
    order of ``turn``, null first; turns of one number are ordered by a digest of their
    content.  Null roles and texts count as empty, turns without a conversation are left
    out, repeated rows are turns of their own, and no conversations give no nodes.

    ``conv_id`` is the smallest member and ``parent_conv_id`` the parent's; ``n_leaves`` and
    ``saved_tokens`` sum over the node and all below it.  For these sums each node belongs
    to its smallest member.  Below a node, then, lies all that its members own, less
    what its own owner has above it.
    """
    blocks = stage(conversation_blocks(turns, conversations), "conversation-blocks")
    nodes = stage(at_nodes(blocks.withColumn("n_convs", F.lit(1)), "n_convs"), "trie-nodes")
    owned = nodes.groupBy("conv_id").agg(
        F.sum(saved()).alias("saved"), F.count_if(F.col("ends") == F.col("n_convs")).alias("leaves")
    )
    owners = blocks.join(owned, "conv_id", "left").fillna(0, ["saved", "leaves"])
    below = at_nodes(owners, "saved", "leaves").select("node", "saved", "leaves")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    inner = stage(
        nodes.withColumn("above", F.coalesce(F.sum(saved()).over(above), F.lit(0)))
        .join(below, "node")
        .join(children, "node", "left")
        .join(ending_digests(blocks), "node", "left"),
        "trie-sums",
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inner.join(parents, "parent", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
