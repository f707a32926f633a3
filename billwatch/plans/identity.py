"""Patient files that probably belong to one person.

Two files are linked when the card report gives both the same usable card
number, or when both carry the same normalised billing name and share a
parsed birth date.  Groups are the connected components of those links.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from billwatch.functions import to_id
from billwatch.operators.birthdates import parsed_birth_dates
from billwatch.operators.components import connected_components, star_edges


@pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each name, in Arrow batches."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normalised_name(c) -> F.Column:
    """NFC, white space runs as one space, trimmed, upper case."""
    return F.upper(F.trim(F.regexp_replace(nfc(c), r"\s+", " ")))


def card_memberships(registry: DataFrame) -> DataFrame:
    """(key, node): each file number with each usable card number the report gives it."""
    return (
        registry.select(
            to_id("file_number").alias("node"),
            to_id("health_care_card").alias("_card"),
        )
        .filter((F.col("node") != -1) & (F.col("_card") != -1))
        .select(F.concat(F.lit("card:"), F.col("_card").cast("string")).alias("key"), "node")
        .distinct()
    )


def name_birth_memberships(lines: DataFrame, births: DataFrame) -> DataFrame:
    """(key, node): each billed file with each (normalised name, parsed birth date) it carries.

    Names are normalised once per distinct (file, name) pair, so the Python
    step sees each pair once rather than once per line.
    """
    names = (
        lines.filter(F.col("file_no").isNotNull() & (F.col("file_no") != -1))
        .select("file_no", "patient")
        .distinct()
        .select("file_no", normalised_name(F.col("patient")).alias("_name"))
        .filter(F.col("_name").isNotNull())
        .distinct()
    )
    return (
        names.join(parsed_birth_dates(births), "file_no")
        .select(
            F.concat_ws("|", F.lit("name"), F.col("_name"), F.col("birth_date").cast("string")).alias("key"),
            F.col("file_no").alias("node"),
        )
        .distinct()
    )


def duplicate_patient_files(lines: DataFrame, births: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per file in a group of two or more: its group's smallest file and size."""
    keyed = card_memberships(registry).unionByName(name_birth_memberships(lines, births))
    components = connected_components(star_edges(keyed, "key"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("files"))
    return (
        components.join(sizes, "component")
        .filter(F.col("files") >= 2)
        .select(
            F.col("node").cast("bigint").alias("file_no"),
            F.col("component").cast("bigint").alias("group_id"),
            F.col("files").cast("bigint"),
        )
    )
