"""The worklist on patients made up for the test, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from billwatch.operators.typed import typed_billing_lines
from billwatch.operators.ordering import first_per_group
from billwatch.plans.worklist import counted_worklist, counted_worklist_of, missed_incentive_worklist
from billwatch.sources.tables import ATTENDANCE_SCHEMA, BILLING_SCHEMA

DAY = "01/03/2024"
OLD = "01/01/1940"


def _line(file_no, invoice, item, day=DAY):
    return (file_no, "SMITH, Ann", invoice, item, day, DAY, "Medicare", "DA", "KT", "Invoice", "Paid", "41.40", "Bulk", "GP",
            "site001/transactions_20240302.csv", dt.datetime(2024, 3, 2))


def _worklist(spark, lines, births, excluded=(), plan=missed_incentive_worklist):
    visits = [(n, born, DAY, "DA", "Attended", "site001/attendance_20240302.csv", dt.datetime(2024, 3, 2)) for n, born in births]
    codes = spark.createDataFrame([("item", c) for c in excluded], "list_name string, code string")
    typed = typed_billing_lines(spark.createDataFrame(lines, BILLING_SCHEMA), keep_source=False)
    return plan(typed, spark.createDataFrame(visits, ATTENDANCE_SCHEMA), codes)


def test_listed_rows(spark):
    lines = [
        # Two services and one incentive: both services are listed, without details,
        # since their invoice carries an incentive.
        _line(1, "100", "23"), _line(1, "100", "36"), _line(1, "100", "10990"),
        # As many incentives as services: not listed.
        _line(2, "200", "23"), _line(2, "200", "10990"),
        # 65 and a half years old: never listed.
        _line(3, "300", "23"),
        # Two spellings of one birth date: the line is matched to each, and so are its details.
        _line(4, "400", "23"),
        # Unreadable invoice numbers are one invoice, on which another patient has an incentive.
        _line(5, "VOID", "23"), _line(6, "N/A", "10990"),
        # An excluded item is not listed but counts, so the other one is.
        _line(7, "700", "99"), _line(7, "700", "23"), _line(7, "701", "10990"),
        # A child without an incentive: listed with its details.
        _line(8, "800", "23"),
        # No birth date: never listed.
        _line(9, "900", "23"),
    ]
    births = [(1, OLD), (2, OLD), (3, "01/09/1958"), (4, OLD), (4, "1/1/1940"), (5, OLD), (6, OLD), (7, OLD), (8, "01/01/2015")]
    got = Counter((r["file"], r["invoice"], r["item"], r["document"]) for r in _worklist(spark, lines, births, ["99"]).collect())
    assert got == {
        (1, 100, "23", None): 1,
        (1, 100, "36", None): 1,
        (4, 400, "23", "DA"): 4,
        (5, -1, "23", None): 1,
        (7, 700, "23", "DA"): 1,
        (8, 800, "23", "DA"): 1,
    }


def test_a_bad_billing_date_fails_the_job(spark):
    with pytest.raises(Exception, match="31/02/2024"):
        _worklist(spark, [_line(1, "100", "23", "31/02/2024")], [(1, OLD)]).collect()


def test_equal_rows_are_counted_until_the_end(spark):
    # A line without a file number meets every birth date without one, twice over.
    data = [_line(None, "100", "23")], [(None, f"{day}/01/1940") for day in range(1, 21)]
    assert _worklist(spark, *data).count() == 400
    assert [r["copies"] for r in _worklist(spark, *data, plan=counted_worklist).collect()] == [20] * 20


def test_first_row_by_column_names(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", 2, 9), ("a", 2, 8), (None, None, 3)], "k string, v int, w int")
    got = first_per_group(rows, ["k"], ["k", "v", rows["w"]]).collect()
    assert {tuple(r) for r in got} == {("a", 2, 8), (None, None, 3)}


def test_part_of_the_worklist(spark):
    lines = [_line(1, "100", "23"), _line(1, "100", "36"), _line(1, "101", "10990"), _line(None, "200", "23"), _line(3, "300", "23")]
    births = [(1, OLD), (None, OLD), (None, "02/01/1940"), (3, OLD)]
    whole = _worklist(spark, lines, births, plan=counted_worklist)
    rows = whole.filter("file IS NULL OR item = '36'").localCheckpoint()
    part = _worklist(spark, lines, births, plan=lambda *tables: counted_worklist_of(rows, *tables))
    assert rows.count() == 3
    assert Counter(part.collect()) == Counter(rows.collect())
