"""Linking patient records that probably belong to one person despite typing errors.

Records that share part of their names and birth date are compared.  Each comparison is a
pattern: how close the surnames are, the given names and the birth dates.  How
much each kind of agreement counts is learned without known pairs.  Persons brought
together at random show how often strangers agree.  How often true pairs do is found by
expectation maximisation: the rates that best explain the patterns of all compared
records give every pattern its likelihood.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwatch.session import shared_dir

PERSON = ("surname", "given_name", "birth_date")
# Letters changed between two names (the last stands for more), and days between dates.
MOST_CHANGES = 3
DAYS_OFF = 31
LEVELS = (MOST_CHANGES + 1, MOST_CHANGES + 1, 3)
# Letters at either end of a name that show where to look for a misspelt one.
ENDS = 2
# Strangers that each person is compared with, on average.
STRANGERS = 20
LEAST_SCORE = 0.5
ROUNDS = 200


def _name(c: str) -> Column:
    return F.upper(F.trim(c))


def people(records: DataFrame) -> DataFrame:
    """The distinct persons that records describe; equal records are compared only once."""
    named = records.select(_name("surname").alias("surname"), _name("given_name").alias("given_name"), "birth_date")
    return named.dropna().distinct()


def _keys(months: Column) -> Column:
    """Digests of the places where a record is looked for.

    One is the birth date with either name.  Others are the months with either whole
    name and the first or last letters of the other, which finds a date slightly off.
    """

    def by_month(whole: str, other: str, start: int) -> Column:
        end = F.substring(other, start, ENDS)
        return F.transform(months, lambda month: F.xxhash64(F.lit(f"{whole} {start}"), whole, end, month))

    by_date = F.array(*(F.xxhash64(F.lit(c), c, "birth_date") for c in PERSON[:2]))
    return F.flatten(F.array(by_date, *(by_month(*names, start) for names in (PERSON[:2], PERSON[1::-1]) for start in (1, -ENDS))))


def compared(pairs: DataFrame) -> DataFrame:
    """Pairs of persons ``l`` and ``r`` with the ``pattern`` of their agreement and the days
    between their birth dates."""
    changes = [F.least(F.levenshtein(f"l.{c}", f"r.{c}"), F.lit(MOST_CHANGES)) for c in PERSON[:2]]
    days = F.abs(F.datediff("l.birth_date", "r.birth_date"))
    off = F.when(days == 0, 0).when(days <= DAYS_OFF, 1).otherwise(2)
    pattern = (changes[0] * LEVELS[1] + changes[1]) * LEVELS[2] + off
    return pairs.select("l", "r", pattern.alias("pattern"), days.alias("days"))


def candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of persons that are looked for in a common place."""
    month = F.year("birth_date") * 12 + F.month("birth_date")
    near = left.select(F.struct(*PERSON).alias("l"), F.explode(_keys(F.array(month - 1, month, month + 1))).alias("key"))
    there = right.select(F.struct(*PERSON).alias("r"), F.explode(_keys(F.array(month))).alias("key"))
    return near.join(there, "key").select("l", "r").distinct()


def strangers(left: DataFrame, right: DataFrame, places: int) -> DataFrame:
    """Pairs of persons that chance puts into the same one of ``places``."""

    def put(persons: DataFrame, side: str) -> DataFrame:
        place = F.pmod(F.xxhash64(F.lit(side), "draw", *PERSON), F.lit(places))
        draws = persons.withColumn("draw", F.explode(F.array(*map(F.lit, range(STRANGERS)))))
        return draws.select(F.struct(*PERSON).alias(side), "draw", place.alias("place"))

    return put(left, "l").join(put(right, "r"), ["draw", "place"])


def pattern_counts(pairs: DataFrame) -> np.ndarray:
    counts = np.zeros(np.prod(LEVELS))
    for pattern, n in pairs.groupBy("pattern").count().collect():
        counts[pattern] = n
    return counts


def pattern_scores(counts: np.ndarray, chance: np.ndarray, pairs: int, true: int) -> np.ndarray:
    """Likelihood, per pattern, that a pair is one person.

    ``counts`` are of compared pairs, ``chance`` of strangers.  Of all ``pairs`` that could
    be made about ``true`` are expected to be true at first; the counts decide the rest.
    """
    levels = np.unravel_index(np.arange(counts.size), LEVELS)

    def likelihood(weights: list[np.ndarray]) -> np.ndarray:
        return np.prod([w[level] / w.sum() for w, level in zip(weights, levels)], axis=0)

    by_chance = likelihood([np.bincount(x, chance, n) + 0.5 for x, n in zip(levels, LEVELS)])
    same = [np.array([0.5**i for i in range(n)]) for n in LEVELS]
    for _ in range(ROUNDS):
        odds = true / max(pairs, 1) * likelihood(same) / by_chance
        score = odds / (1 + odds)
        true = (score * counts).sum()
        same = [np.bincount(x, score * counts, n) + 1e-3 for x, n in zip(levels, LEVELS)]
    return score


def probable_same_patient(copies: DataFrame, patients: DataFrame) -> DataFrame:
    """The patient that each copy probably is, at most one, with a ``score`` from 0.5 to 1.

    Both hold names and a birth date; ``copies`` are numbered by ``copy_no``, ``patients`` by
    ``file_no``.  Of patients with equal names and birth date the smallest number is
    given.  Records without a name or date are linked to none.
    """
    shared_dir(copies.sparkSession)
    left, right = people(copies).checkpoint(), people(patients).checkpoint()
    sizes = left.count(), right.count()
    pairs = compared(candidates(left, right)).checkpoint()
    chance = pattern_counts(compared(strangers(left, right, max(sizes[1], 1))))
    found = pattern_scores(pattern_counts(pairs), chance, sizes[0] * sizes[1], min(sizes))
    scores = F.array(*map(F.lit, found.tolist()))
    best = (
        pairs.withColumn("score", F.get(scores, "pattern"))
        .filter(F.col("score") >= LEAST_SCORE)
        .groupBy("l")
        .agg(F.max(F.struct("score", -F.col("days"), "r")).alias("best"))
        .select("l", "best.r", "best.score")
    )
    key = F.struct(*(_name(c).alias(c) for c in PERSON[:2]), "birth_date")
    numbered = patients.withColumn("r", key).groupBy("r").agg(F.min(F.struct("file_no", *PERSON)).alias("patient"))
    return (
        copies.withColumn("l", key)
        .join(best, "l")
        .join(numbered, "r")
        .select(
            "copy_no",
            "patient.file_no",
            *(F.col(c).alias(f"copy_{c}") for c in PERSON),
            *(F.col("patient")[c].alias(c) for c in PERSON),
            "score",
        )
    )
