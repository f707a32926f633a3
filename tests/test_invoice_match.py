"""Matching by invoice does not sort the wide service lines.  The lines are made up for the test."""

from __future__ import annotations

import pytest

from billwatch.operators import lines as L
from billwatch.operators.typed import LINE_COLUMNS


@pytest.mark.parametrize("match", [L.services_without_incentive, L.orphan_incentives, L.invoice_match_status])
def test_matching_by_invoice_needs_no_sort(spark, capsys, match):
    columns = ", ".join(f"{c} {'bigint' if c == 'invoice_no' else 'string'}" for c in LINE_COLUMNS)
    rows = [(None, None, invoice, item) + (None,) * 10 for invoice, item in ((1, "23"), (1, "10990"), (2, "36"), (3, "10990"))]
    matched = match(spark.createDataFrame(rows, columns))
    matched.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan.replace("SortOrder", "")
    want = {L.services_without_incentive: [2], L.orphan_incentives: [3], L.invoice_match_status: [1, 2]}
    assert sorted(r["invoice_no"] for r in matched.collect()) == want[match]
