"""From raw documents to a deduplicated, mixed and tokenised training corpus.

Each stage takes all that the stage before it kept.  It is written as a table and
read again, so a stage can be rerun alone and a lost executor costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.llm.byte_pairs import default_vocabulary, tokens
from billwatch.llm.common import stage, text_or_empty
from billwatch.llm.exact_copies import without_copies
from billwatch.llm.fluency import fluent_documents, trusted_ids
from billwatch.llm.mixture import mixed_documents
from billwatch.llm.near_copies import without_near_copies


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted texts of their language."""
    return fluent_documents(docs, trusted_ids(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target words."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    found = tokens(spark, default_vocabulary())(text_or_empty("text"))
    return docs.withColumn("found", found).select(
        "doc_id",
        "lang",
        "source",
        F.size("found.token_ids").alias("n_tokens"),
        "found.token_ids",
        (F.col("found.decoded") == text_or_empty("text")).alias("decodes"),
    )


STAGES = [
    ("quality classifier", keep_fluent),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenised corpus from the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), "corpus")
    return docs
