"""Rules on odd texts, each with rows made up for the test."""

from __future__ import annotations

import datetime as dt

from billwatch.functions import parse_date_lenient
from billwatch.plans.identity import normalised_name
from billwatch.plans.quality import site_quality_summary
from billwatch.sources.exports import file_census
from billwatch.sources.tables import BILLING_SCHEMA


def test_dates_have_one_or_two_digit_days(spark):
    texts = ["1/3/2024", "01/03/2024", "001/3/2024", "1/003/2024", "31/02/2024", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date_lenient("t")).collect()
    assert [r[0] for r in rows] == [dt.date(2024, 3, 1)] * 2 + [None] * 4


def test_names_lose_outer_white_space_of_any_kind(spark):
    names = spark.createDataFrame([("\tSmith,  Ann ",), ("SMITH, ANN",)], "n string")
    assert names.select(normalised_name("n").alias("n")).distinct().count() == 1


def test_minus_one_is_a_readable_invoice(spark):
    template = {f.name: None for f in BILLING_SCHEMA} | {"source_file": "site1/x.csv", "exported_at": dt.datetime(2024, 1, 1), "txn_date": "1/1/2024"}
    lines = [tuple((template | {"invoice_no": i}).values()) for i in ("-1", "12", "VOID", "", None)]
    assert site_quality_summary(spark.createDataFrame(lines, BILLING_SCHEMA)).first()["bad_invoices"] == 3


def test_a_marked_file_keeps_its_encoding_name(spark):
    files = spark.createDataFrame(
        [(1, "f", "a.csv", bytearray(b"\xef\xbb\xbfA,B\n1,\xff\n"))], "file_id bigint, folder string, file_name string, content binary"
    )
    row = file_census(files).first()
    assert (row["encoding"], row["header"], row["records"]) == ("UTF-8-BOM", "A,B", 1)
