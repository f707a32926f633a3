"""Exact duplicate documents by comparing recipes of content-defined chunks.

A text is cut where its own content says so: at the first blank after a run of
at least ``CHUNK_MIN`` characters that follows one of a few letters.  Equal
texts are cut alike, and texts that share long passages share most chunks.
Each chunk is named by a digest, and the digests are verified: every distinct
chunk moves once to the task of its digest's group, and a digest that stands
for two different contents stops the job.  Documents are then compared by their
ordered lists of digests (recipes), which are a few bytes per thousand
characters, so long documents never move.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.llm.common import stage, text_or_empty

CHUNK_MIN, CHUNK_MAX = 500, 4000
# A chunk ends after a blank that follows one of these characters; a stretch
# without such a place is cut at the maximum length.
CHUNK = rf"(?s).{{{CHUNK_MIN},{CHUNK_MAX}}}?[aeinorst.]\s|.{{1,{CHUNK_MAX}}}"


def chunks(text: Column) -> Column:
    """The text as an array of chunks whose concatenation is the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_digest(chunk: Column) -> Column:
    """The first 128 bits of the chunk's SHA-256."""
    return F.substring(F.unhex(F.sha2(chunk, 256)), 1, 16)


def verify_digests(texts: DataFrame) -> None:
    """Raise if two different chunks of the column ``text`` share a digest."""
    distinct = (
        texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
        .distinct()
        .select(chunk_digest(F.col("chunk")).alias("digest"))
    )
    clash = distinct.groupBy("digest").count().filter("count > 1")
    if not clash.isEmpty():
        raise ValueError("two different chunks have the same digest")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.

    Texts are equal when identical; a null text equals an empty one.  Of equal
    texts the largest id stays; rows that repeat that id are all marked as
    kept.  A row without an id stays only where no equal text has one.  An empty
    table gives an empty result, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    verify_digests(texts)
    recipes = stage(
        texts.select(
            "id",
            F.transform(chunks(F.col("text")), chunk_digest).alias("recipe"),
            F.sha2("text", 256).alias("text_sha256"),
        ),
        "recipes",
    )
    # Written first, so that the join below may split a recipe that many rows share.
    groups = stage(
        recipes.groupBy("recipe").agg(
            F.max("id").alias("keep_id"), F.count("*").alias("group_size")
        ),
        "recipe-groups",
    )
    return recipes.join(groups, "recipe").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text: the one with the largest ``doc_id``."""
    kept = exact_copies(docs).filter("kept").select("doc_id", "text_sha256").distinct()
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (
        F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == kept["text_sha256"]
    )
    return docs.join(kept.hint("shuffle_hash"), same, "left_semi").dropDuplicates(["doc_id", "text"])


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_copies(spark.read.parquet(os.path.join(folder, "documents.parquet")))
