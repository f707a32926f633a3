"""Birth dates from attendance, and ages at the time of an event.

Attendance repeats each patient once per appointment and birth dates are
typed by hand, so a patient can carry several texts for one date or several
dates.  The audit keeps every distinct text: a line is matched to each of its
patient's texts, so such patients repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwatch.functions import age_years, parse_date_lenient


def patient_birth_dates(attendance: DataFrame, *by: str) -> DataFrame:
    """Distinct (file number, birth date text) pairs with the parsed date.

    Distinct runs before parsing, so the parse touches each pair once.  Null
    file numbers and null texts are values like any other.  ``by`` names further
    columns, such as a site, to keep apart.
    """
    return (
        attendance.select(*by, "file_no", F.col("birth_date").alias("birth_date_text"))
        .distinct()
        .withColumn("birth_date", parse_date_lenient("birth_date_text"))
    )


def with_birth_dates(lines: DataFrame, births: DataFrame) -> DataFrame:
    """Each line matched to every birth-date pair of its file number.

    Null file numbers match each other; a line without a pair keeps one row
    with a null birth date.  The pair side is one row per patient and text, so
    Spark broadcasts it when its measured size is small and otherwise shuffles
    both sides on the file number; adaptive execution splits the hot
    placeholder patient's partition.
    """
    pairs = births.select(
        F.col("file_no").alias("_bd_file_no"), F.col("birth_date")
    )
    return lines.join(
        pairs, lines["file_no"].eqNullSafe(pairs["_bd_file_no"]), "left"
    ).drop("_bd_file_no")


def with_age(df: DataFrame, event: str, name: str = "age_years") -> DataFrame:
    """Add the age in years on column ``event``: elapsed days / 365.2425."""
    return df.withColumn(name, age_years(event, "birth_date"))


def parsed_birth_dates(births: DataFrame) -> DataFrame:
    """Only the pairs whose text parses, as (file_no, birth_date)."""
    return births.filter(F.col("birth_date").isNotNull()).select("file_no", "birth_date")


def month_of(c: Column | str) -> Column:
    """The first day of the month of a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")
