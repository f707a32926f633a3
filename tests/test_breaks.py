"""Months where a site's capture rate shifts, on planted shifts and against all single splits."""

from __future__ import annotations

import os
import random
from datetime import date

import pytest

from billwatch.jobs import records
from billwatch.plans.breaks import LEAST_GAIN, fit, steady_runs


def test_planted_shifts():
    rates = [0.8] * 9 + [0.5] * 6 + [0.9] * 9
    months = [(1000, round(1000 * r) + (i % 3)) for i, r in enumerate(rates)]
    assert steady_runs(months) == [(0, 8), (9, 14), (15, 23)]
    assert steady_runs([(50, 25)] * 24) == [(0, 23)]
    assert steady_runs([(5, 0)]) == [(0, 0)]
    assert steady_runs([(100, 0), (100, 100)]) == [(0, 0), (1, 1)]


def test_runs_are_steady_and_cover_all_months():
    rng = random.Random(1)
    for _ in range(300):
        months = [(n, rng.randint(0, n)) for n in rng.choices(range(1, 40), k=rng.randint(1, 24))]
        runs = steady_runs(months)
        assert [i for a, b in runs for i in range(a, b + 1)] == list(range(len(months)))
        for a, b in runs:
            run = months[a : b + 1]
            assert all(fit(run[:i]) + fit(run[i:]) - fit(run) < LEAST_GAIN for i in range(1, len(run)))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_one_site_equals_the_monthly_measure(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    rows = records.capture_breaks(spark, folder).collect()
    sites: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["site"], r["first_month"])):
        assert r["first_month"] <= r["last_month"] and r["capture_rate"] == r["days_with_incentive"] / r["eligible_days"]
        assert not sites.get(r["site"]) or sites[r["site"]][-1] < r["first_month"]
        sites.setdefault(r["site"], []).append(r["last_month"])
    if len(sites) == 1:
        months = records.monthly_incentive_capture(spark, folder).collect()
        assert sum(r["eligible_days"] for r in rows) == sum(m["eligible_days"] for m in months)
    assert sites and all(isinstance(d, date) for runs in sites.values() for d in runs)
