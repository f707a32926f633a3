"""Quality classifier: an n-gram language model trained on trusted text.

The model is an interpolated modified Kneser-Ney model over sequences of characters,
so words it has never met can still read like language.  Sequences are counted in the
trusted texts, and joins of these counts with those of their contexts and shorter forms
give probabilities.  Every document gets its perplexity by joins as well, split by how
common a sequence is: the most common ones, a table of bounded size, go to every
executor, and only the others of a document travel to meet their probabilities.  A
document stays if its perplexity is not above what nearly all trusted texts of its
language have, measured on trusted texts that the model did not learn from.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch.llm.common import stage, text_or_empty

LENGTH = 4  # characters in a sequence
# Most sequences that go to every executor.
COMMON = 1 << 20
# Share of a language's trusted texts that its limit keeps.
SHARE = 0.99
# One trusted text in so many sets the limits; the others are learnt from.
HELD_OUT = 4
# With fewer texts to set it, a limit allows for their spread, and a language's is at
# least that of all languages.
LEAST = 100
# Characters handled at once.
PIECE = 1 << 20
FACTORS = np.random.default_rng(11).integers(1, 1 << 63, LENGTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def pieces(text: str) -> Iterator[np.ndarray]:
    """The text's code points after line starts, in pieces that share no sequence."""
    text = "\n" * (LENGTH - 1) + text
    for start in range(0, len(text) - LENGTH + 1, PIECE):
        piece = text[start : start + PIECE + LENGTH - 1]
        # NumPy drops a zero at the end of a string, so it counts as character 1.
        yield np.maximum(np.frombuffer(piece.encode("utf-32-le"), np.uint32), 1)


def hashes(codes: np.ndarray) -> np.ndarray:
    """One number for each sequence of the piece."""
    codes, n = codes.astype(np.uint64), len(codes) - LENGTH + 1
    out = codes[:n] * FACTORS[0]
    for i in range(1, LENGTH):
        out += codes[i : i + n] * FACTORS[i]
    return out


def distinct(codes: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different sequences at ``starts``, whose hashes are ``keys``, and how often each occurs."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    found = codes[starts[order[first]][:, None] + np.arange(LENGTH)]
    return found.view(f"<U{LENGTH}").ravel(), np.diff(first, append=len(keys))


def count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(sequence, n), counted over a few texts at a time."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        ends = np.cumsum([len(codes) for codes in held])
        codes = np.concatenate(held)
        inside = np.ones(len(codes), bool)
        for i in range(1, LENGTH):
            inside[ends - i] = False  # sequences that would run into the next text
        starts = np.flatnonzero(inside)
        found, n = distinct(codes, starts, hashes(codes)[starts])
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(n, pa.int64())], ["sequence", "n"])

    held, size = [], 0
    for batch in batches:
        for text in batch.column(0):
            for codes in pieces(text.as_py()):
                held.append(codes)
                size += len(codes)
                if size >= 4 * PIECE:
                    yield counted(held)
                    held, size = [], 0
    if held:
        yield counted(held)


def discounts(counts: DataFrame) -> Column:
    """What modified Kneser-Ney smoothing takes off each count ``n``."""
    n1, n2, n3, n4 = counts.agg(*(F.count_if(F.col("n") == i) for i in range(1, 5))).first()
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    # Without rows to estimate a discount from, half a count is held back.
    d1, d2, d3 = (
        min(max(i - (i + 1) * y * more / some, 0.1), i - 0.1) if some and more else 0.5
        for i, some, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    )
    return F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)


def context(length: int) -> Column:
    return F.substring("sequence", 1, length - 1)


def shorter(length: int) -> Column:
    return F.substring("sequence", 2, length - 1)


class Common:
    """Log probabilities by a sequence's hash."""

    def __init__(self, keys: np.ndarray, logs: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.logs = keys[order], logs[order]
        # The highest bits of a hash lead to one sequence that has them, mostly the right one.
        bits = max(len(keys), 1).bit_length() + 3
        self.shift = np.uint64(64 - bits)
        self.places = np.zeros(1 << bits, np.int32)
        self.places[self.keys >> self.shift] = np.arange(len(keys))

    def look_up(self, wanted: np.ndarray) -> tuple[float, np.ndarray]:
        """The sum over those of ``wanted`` that are here, and the places of the others."""
        if not len(self.keys):
            return 0.0, np.arange(len(wanted))
        at = self.places[wanted >> self.shift]
        missed = np.flatnonzero(self.keys[at] != wanted)
        at[missed] = again = np.minimum(np.searchsorted(self.keys, wanted[missed]), len(self.keys) - 1)
        absent = missed[self.keys[again] != wanted[missed]]
        logs = self.logs[at]
        logs[absent] = 0
        return float(logs.sum()), absent


class Model:
    """Tables by length of sequence: ``shares`` with the discounted share of a
    sequence in its context, ``rests`` with what a context leaves to shorter forms."""

    def __init__(self, texts: DataFrame):
        counted = texts.mapInArrow(count_sequences, "sequence string, n bigint")
        self.counts = counts = stage(counted.groupBy("sequence").agg(F.sum("n").alias("n")), "sequences")
        self.shares, self.rests = {}, {}
        for length in range(LENGTH, 0, -1):
            held = discounts(counts)
            totals = counts.groupBy(context(length).alias("context")).agg(
                F.sum("n").alias("total"), F.sum(held).alias("held")
            )
            shares = counts.withColumn("context", context(length)).join(totals, "context")
            self.shares[length] = stage(
                shares.select("sequence", ((F.col("n") - held) / F.col("total")).alias("share")), "shares"
            )
            self.rests[length] = stage(totals.select("context", (F.col("held") / F.col("total")).alias("rest")), "rests")
            if length > 1:
                # Shorter forms count the different characters before them, not their occurrences.
                counts = stage(counts.groupBy(shorter(length).alias("sequence")).agg(F.count("*").alias("n")), "shorter")
        self.characters = counts.count()

    def probabilities(self, wanted: DataFrame, length: int = LENGTH) -> DataFrame:
        """``wanted``, different sequences of one length, with the probability ``p``
        of their last character after the others."""
        if not length:
            return wanted.withColumn("p", F.lit(1 / (self.characters + 1)))
        lower = self.probabilities(wanted.select(shorter(length).alias("sequence")).distinct(), length - 1)
        return (
            wanted.select("sequence", context(length).alias("context"), shorter(length).alias("shorter"))
            .join(self.shares[length], "sequence", "left")
            .join(self.rests[length], "context", "left")
            .join(lower.select(F.col("sequence").alias("shorter"), F.col("p").alias("lower")), "shorter")
            .select("sequence", (F.coalesce("share", F.lit(0)) + F.coalesce("rest", F.lit(1)) * F.col("lower")).alias("p"))
        )

    def common(self) -> Common:
        """At most ``COMMON`` sequences, the most frequent, with their log probabilities."""
        step = F.floor(F.log2("n") * 4)
        least, total = None, 0
        for row in self.counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # at most 256 rows
            total += row["count"]
            if total > COMMON:
                break
            least = row["step"]
        found = self.probabilities(self.counts.filter(step >= F.lit(least)).select("sequence")).toArrow()
        codes = np.array(found["sequence"].to_pylist(), f"<U{LENGTH}").view(np.uint32)
        keys = hashes(codes)[::LENGTH] if len(codes) else np.zeros(0, np.uint64)
        return Common(keys, np.log(found["p"].to_numpy()))


SCORE = "struct<known:double,length:bigint,others:array<struct<sequence:string,n:bigint>>>"


def scorer(spark: SparkSession, model: Model) -> Column:
    """From a text to the log probability of its common sequences, the number of all
    its sequences, and the others with their counts."""
    shared = spark.sparkContext.broadcast(model.common())  # at most COMMON rows

    def score(text: str) -> dict:
        known, others = 0.0, {}
        for codes in pieces(text) if text else ():
            own = hashes(codes)
            total, rare = shared.value.look_up(own)
            known += total
            if len(rare):
                for sequence, n in zip(*(x.tolist() for x in distinct(codes, rare, own[rare]))):
                    others[sequence] = others.get(sequence, 0) + n
        return {"known": known, "length": len(text), "others": [{"sequence": s, "n": n} for s, n in others.items()]}

    types = pa.struct(
        {"known": pa.float64(), "length": pa.int64(), "others": pa.list_(pa.struct({"sequence": pa.string(), "n": pa.int64()}))}
    )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([score(t.as_py()) for t in texts], types)

    return F.arrow_udf(apply, returnType=SCORE)(text_or_empty("text"))


def text_key() -> Column:
    """Names a text."""
    return F.md5(text_or_empty("text"))


def perplexities(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang, key, perplexity) for every row of ``docs``."""
    scored = stage(
        docs.select("doc_id", "lang", text_key().alias("key"), scorer(docs.sparkSession, model).alias("score")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "lang", "key", "score.*"
        ),
        "scores",
    )
    rare = scored.select("row", F.inline("others"))
    values = model.probabilities(stage(rare.select("sequence").distinct(), "rare-sequences"))
    sums = rare.join(values, "sequence").groupBy("row").agg(F.sum(F.col("n") * F.log("p")).alias("rare"))
    total = F.col("known") + F.coalesce("rare", F.lit(0))
    return scored.drop("others").join(sums, "row", "left").select(
        "doc_id", "lang", "key", F.when(F.col("length") > 0, F.exp(-total / F.col("length"))).alias("perplexity")
    )


def judged(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, lang, key, perplexity, limit, kept) for every row of ``docs``."""
    ids = trusted.select("doc_id").distinct()
    held_out = F.pmod(F.xxhash64("key"), F.lit(HELD_OUT)) == 0
    # The list of ids grows with the documents, so texts meet it by exchange.
    known = docs.select("doc_id", text_or_empty("text").alias("text")).join(ids.hint("shuffle_hash"), "doc_id", "left_semi")
    model = Model(known.filter((F.pmod(F.xxhash64(F.md5("text")), F.lit(HELD_OUT)) != 0) & (F.col("text") != "")).select("text"))
    if not model.characters:
        # Nothing to learn from.
        return docs.select(
            "doc_id",
            "lang",
            text_key().alias("key"),
            F.lit(None).cast("double").alias("perplexity"),
            F.lit(None).cast("double").alias("limit"),
            (text_or_empty("text") != "").alias("kept"),
        )
    found = stage(perplexities(docs, model), "perplexities")
    good = found.join(ids, "doc_id", "left_semi").filter("perplexity IS NOT NULL")
    setting = F.when(held_out, F.col("perplexity"))
    few = F.count(setting) < LEAST
    most = F.percentile_approx(setting, SHARE, 10000)
    # The highest of a few values lies below what their spread lets one expect.
    most = F.when(few, F.greatest(most, F.avg(setting) + 3 * F.stddev(setting))).otherwise(most)
    overall = good.agg(F.coalesce(most, F.percentile_approx("perplexity", SHARE, 10000))).first()[0]
    own = F.when(few, F.greatest(most, F.lit(overall))).otherwise(most)
    limits = good.groupBy(F.col("lang").alias("of")).agg(own.alias("own"))
    limit = F.coalesce("own", F.lit(overall))
    return found.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "lang", "key", "perplexity", limit.alias("limit"), F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("kept")
    )


def fluency(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``perplexity``, its language's
    ``limit`` and ``kept``.

    ``trusted`` lists the ``doc_id`` of the texts to learn from and to set the limits by,
    all of which are used.  Null and empty texts have no perplexity and are not kept.  A
    language without trusted texts takes the limit of all; a null language is one of its
    own.  Without any text to learn from there is no model and every text with a
    character stays.  Repeated rows stay, an empty table gives an empty result,
    and other columns are ignored.
    """
    return judged(docs, trusted).select("doc_id", "perplexity", "limit", "kept")


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    return labels.filter("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")


def fluent_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps; null and empty texts go."""
    kept = judged(docs, trusted).filter("kept").select("doc_id", "lang", "key").distinct()
    same = (
        docs["doc_id"].eqNullSafe(kept["doc_id"])
        & docs["lang"].eqNullSafe(kept["lang"])
        & (F.md5(F.coalesce(docs["text"], F.lit(""))) == kept["key"])
    )
    return docs.join(kept.hint("shuffle_hash"), same, "left_semi")


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict for every document."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return fluency(docs, trusted_ids(spark, folder))
