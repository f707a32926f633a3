"""Repeated billing lines: one pass of the lines over the network."""

from __future__ import annotations

import datetime as dt
import re

from billwatch.plans.quality import RAW_LINE_COLUMNS, repeated_billing_lines, site_quality_summary
from billwatch.sources.tables import BILLING_SCHEMA


def test_lines_are_dealt_out_once(spark):
    schema = ", ".join(f"{c} {'bigint' if c == 'file_no' else 'string'}" for c in (*RAW_LINE_COLUMNS, "source_file"))
    # Made up for the test: one line in two exports, twice in the second, and one on its own.
    line, other = (1, *"abcdefghijklm"), (2, *"abcdefghijklm")
    found = repeated_billing_lines(spark.createDataFrame([(*line, "x"), (*line, "y"), (*line, "y"), (*other, "x")], schema))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in found.collect()] == [(*line, 3, 2)]


def test_sites_count_repeats_without_moving_whole_lines(spark):
    template = {f.name: None for f in BILLING_SCHEMA} | {"source_file": "site1/x.csv", "exported_at": dt.datetime(2024, 1, 1), "txn_date": "1/1/2024"}
    # Made up for the test: only the first two are equal, though the others' texts join to the same.
    changes = [{"doc": "ab"}, {"doc": "ab"}, {"staff": "ab"}, {"doc": "a", "staff": "b"}, {"doc": "ab", "staff": ""}, {"doc": "ab", "staff": "-"}]
    found = site_quality_summary(spark.createDataFrame([tuple((template | c).values()) for c in changes], BILLING_SCHEMA))
    row = found.first()
    assert (row["lines"], row["repeated_rows"]) == (6, 1)
    assert not re.search(r"hashpartitioning\([^)]*staff", found._jdf.queryExecution().executedPlan().toString())
