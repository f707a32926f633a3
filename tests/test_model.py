"""The omission model learns a pattern it can be measured on, from made-up lines.

In the made-up history one doctor never bills the incentive and the others
always do; the fit sees the months before the split date and is measured on
the months after it.  Patients 136 to 139 are 40 years old; only 136 and 137
hold a card.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from billwatch.plans.model import incentive_omission_scores
from billwatch.sources.tables import REGISTRY_SCHEMA

LINES = (
    "file_no bigint, patient string, invoice_no bigint, item string, txn_date date, "
    "service_date date, payer_type string, doc string, staff string, txn_type string, "
    "txn_status string, amount decimal(12,2), fee_type string, analysis_group string, "
    "source_file string, exported_at timestamp_ntz"
)
BIRTHS = "file_no bigint, birth_date_text string, birth_date date"


def test_held_out_lines_are_ranked_by_the_learned_pattern(spark):
    lines, births = [], []
    start = dt.date(2024, 7, 1)
    invoice = 1000
    for i in range(240):
        day = start + dt.timedelta(days=i * 2)
        file_no = 100 + i % 40
        doc = "DX" if i % 4 == 0 else f"D{i % 3}"
        invoice += 1
        lines.append((file_no, "A, B", invoice, "23", day, day, "Medicare", doc, "KT", "Invoice",
                      "Paid", Decimal("41.40"), "Bulk", "GP", f"site00{i % 2}/t.csv", None))
        if doc != "DX":
            lines.append((file_no, "A, B", invoice, "10990", day, day, "Medicare", doc, "KT",
                          "Invoice", "Paid", Decimal("7.10"), "Bulk", "Incentive",
                          f"site00{i % 2}/t.csv", None))
    for f in range(100, 140):
        births.append((f, "x", dt.date(1940 if f < 136 else 1984, 1, 1)))
    cards = [(str(f), "A", "B", "555" if f < 138 else None, 40.0, "site000/d.csv", None)
             for f in range(136, 140)]
    scored = incentive_omission_scores(
        spark.createDataFrame(lines, LINES),
        spark.createDataFrame(births, BIRTHS),
        spark.createDataFrame(cards, REGISTRY_SCHEMA),
        learn_until=dt.date(2025, 2, 28),
    ).collect()
    services = [r for r in lines if r[3] == "23" and r[0] < 138]
    assert len(scored) == len(services)
    assert {r["file_no"] for r in scored if r["eligible_as"] == "card holder"} == {136, 137}
    assert {r["held_out_auc"] > 0.95 for r in scored} == {True}
    rows = [r for r in scored if r["held_out"]]
    assert rows and len(rows) == sum(1 for r in services if r[4] > dt.date(2025, 2, 28))
    dx = [r["omission_score"] for r in rows if r["doc"] == "DX"]
    other = [r["omission_score"] for r in rows if r["doc"] != "DX"]
    assert min(dx) > max(other)


def test_no_eligible_line_gives_no_score(spark):
    scored = incentive_omission_scores(
        spark.createDataFrame([], LINES),
        spark.createDataFrame([], BIRTHS),
        spark.createDataFrame([], REGISTRY_SCHEMA),
    )
    assert scored.collect() == []
