"""Review entries carried across runs, and incentive lines proposed from them.

The worklist rows, review entries and billed lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from billwatch.plans.review import billing_proposals, unpriced_confirmations

SCHEMA = (
    "file bigint, patient string, invoice bigint, item string, service_date date, "
    "date_of_birth date, account_payer_type string, document string, staff string, "
    "transaction_type string, transaction_status string, amount decimal(12,2), "
    "fee_type string, analysis_group string, billed_10990 string, "
    "processed_by string, notes string"
)
D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
BORN = dt.date(1950, 1, 1)


def row(file, invoice, item, day, fee="Bulk", review=(None, None, None)):
    return (
        file, "SMITH, Ann", invoice, item, day, BORN, "Medicare", "DA", "KT",
        "Invoice", "Paid", Decimal("41.40"), fee, "GP", *review,
    )


def test_confirmed_rows_become_one_line_each(spark):
    reviewed = spark.createDataFrame(
        [
            # Two equal lines are two services.
            row(1, 10, "23", D1, review=("N", "KT", None)),
            row(1, 10, "23", D1, review=("N", "KT", None)),
            row(4, 40, "23", D1, fee="Private", review=("N", "KT", None)),
            row(1, 10, "36", D1, fee="Reduced", review=("n", "KT", None)),
            row(2, 20, "23", D2, review=("Y", "AB", None)),
            row(3, 30, "23", D2, review=("N", None, None)),
        ],
        SCHEMA,
    )
    typed = spark.createDataFrame(
        [
            (1, "10990", Decimal("7.10"), "Bulk", "Incentive"),
            (2, "10990", Decimal("7.10"), "Bulk", "Incentive"),
            (3, "10990", Decimal("9.00"), "Bulk", "Incentive"),
            (4, "10990", Decimal("6.00"), "Reduced", "Incentive"),
            (5, "23", Decimal("41.40"), "Bulk", "GP"),
        ],
        "file_no bigint, item string, amount decimal(12,2), fee_type string, analysis_group string",
    )
    got = sorted(billing_proposals(reviewed, typed).collect(), key=lambda r: r["for_item"])
    assert [(r["file_no"], r["for_item"], r["amount"]) for r in got] == [
        (1, "23", Decimal("7.10")),
        (1, "23", Decimal("7.10")),
        (1, "36", Decimal("6.00")),
    ]
    # No incentive was ever billed for this fee type.
    assert [r["file"] for r in unpriced_confirmations(reviewed, typed).collect()] == [4]
    assert all(r["item"] == "10990" and r["staff"] == "KT" for r in got)
