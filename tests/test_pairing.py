"""Pairing incentives with services, against the least weight found by trying all ways."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from billwatch.jobs import records
from billwatch.plans.pairing import ALONE, MOST_APART, pair_days


def least_weight(services: list[int], incentives: list[int]) -> int:
    """In order of dates, each next service pairs with some next incentive or stays alone."""
    row = [0] * (len(incentives) + 1)
    for s in sorted(services):
        new = [row[0] + ALONE]
        for j, i in enumerate(sorted(incentives), 1):
            pair = row[j - 1] + abs(s - i) if abs(s - i) <= MOST_APART else row[j] + ALONE
            new.append(min(new[-1], row[j] + ALONE, pair))
        row = new
    return row[-1]


def weight(pairs) -> int:
    return sum(n * (ALONE if i is None else abs(d - i)) for d, i, n in pairs)


@pytest.mark.parametrize("length", [5, 40, 200])
def test_least_weight(length):
    rng = random.Random(length)
    for _ in range(700):
        days = {d: (rng.choice([0, 0, 1, 2, 5]), rng.choice([0, 0, 1, 3])) for d in rng.sample(range(length), min(length, rng.randint(1, 12)))}
        pairs = pair_days(sorted((d, *n) for d, n in days.items()))
        services = [d for d, (s, _) in days.items() for _ in range(s)]
        incentives = [d for d, (_, i) in days.items() for _ in range(i)]
        served, used = Counter(), Counter()
        for day, incentive, n in pairs:
            served[day] += n
            used[incentive] += n
            assert n > 0 and (incentive is None or abs(day - incentive) <= MOST_APART)
        assert served == Counter(services)
        assert all(n <= days[d][1] for d, n in used.items() if d is not None)
        assert weight(pairs) == least_weight(services, incentives), days


def test_busy_patient_needs_only_counts():
    days = [(d, 10**9 * (d % 3), 10**9 * (d % 2)) for d in range(0, 3000)]
    assert sum(n for _, _, n in pair_days(days)) == sum(s for _, s, _ in days)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_pairs_of_the_tables(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    rows = records.incentive_pairing(spark, folder).collect()
    owed = {(r["file_no"], r["txn_date"]): r for r in records.owed_incentives(spark, folder).collect()}
    by_day = Counter((r["file_no"], r["txn_date"]) for r in rows)
    assert all(by_day[day] == r["services"] for day, r in owed.items())
    # Where more is owed than paired on other days, some service of the day is alone.
    paired = [r for r in rows if r["incentive_date"]]
    assert paired and all(r["days_apart"] == abs((r["txn_date"] - r["incentive_date"]).days) <= MOST_APART for r in paired)
