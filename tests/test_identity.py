"""Duplicate patient files: connected components against a union-find.

The small rows are made up for the test: a chain of files linked alternately
by card and by name and birth date, a name spelt with different spacing,
case and Unicode composition, a card shared by many files, and files whose
numbers or cards do not read as numbers.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import duckdb

from billwatch.jobs import records
from billwatch.operators.components import connected_components
from billwatch.plans.identity import duplicate_patient_files


def _to_id(s):
    if s is None:
        return -1
    try:
        d = Decimal(s.strip(" \t\r\n\f\v"))
    except InvalidOperation:
        return -1
    return int(d) if d.is_finite() else -1


def _parse(s):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s or "")
    if not m:
        return None
    try:
        return dt.date(int(m[3]), int(m[2]), int(m[1]))
    except ValueError:
        return None


def brute_groups(registry, lines, attendance):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = defaultdict(set)
    for file_number, card in registry:
        f, c = _to_id(file_number), _to_id(card)
        if f != -1 and c != -1:
            keys[("card", c)].add(f)
    births = defaultdict(set)
    for f, text in attendance:
        d = _parse(text)
        if f is not None and d is not None:
            births[f].add(d)
    for f, patient in lines:
        if f is None or f == -1 or patient is None:
            continue
        name = re.sub(r"\s+", " ", unicodedata.normalize("NFC", patient).strip()).upper()
        for d in births.get(f, ()):
            keys[("name", name, d)].add(f)
    for files in keys.values():
        files = sorted(files)
        for f in files[1:]:
            a, b = find(files[0]), find(f)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return sorted((x, g, len(m)) for g, m in groups.items() if len(m) >= 2 for x in m)


REGISTRY = [
    ("101", "555000001"),
    ("102.0", "555000001"),
    ("104", "555000002"),
    (" 105 ", "555000002"),
    ("X", "555000002"),
    ("106", "555000003D"),
    ("107", "555000003D"),
    *[(str(200 + i), "777000000") for i in range(30)],
]
LINES = [
    (102, "SMITH,  Renée "),
    (103, "smith, renée"),
    (105, "LEE, Ann"),
    (108, "LEE, Ann"),
    (109, "LEE, Ann"),
    (None, "NOBODY"),
]
ATTENDANCE = [
    (102, "05/03/1950"),
    (103, "5/3/1950"),
    (105, "01/01/2000"),
    (108, "1/1/2000"),
    (109, "31/02/2000"),
]


def test_small_graph_matches_union_find(spark):
    registry = spark.createDataFrame(REGISTRY, "file_number string, health_care_card string")
    lines = spark.createDataFrame(LINES, "file_no bigint, patient string")
    attendance = spark.createDataFrame(ATTENDANCE, "file_no bigint, birth_date string")
    births = attendance.select("file_no", "birth_date").distinct().selectExpr(
        "file_no", "birth_date AS birth_date_text", "try_to_date(birth_date, 'd/M/yyyy') AS birth_date"
    )
    got = sorted(tuple(r) for r in duplicate_patient_files(lines, births, registry).collect())
    assert got == brute_groups(REGISTRY, LINES, ATTENDANCE)
    by_file = {r[0]: r for r in got}
    # 101-102 by card, 102-103 by name and birth date: one chain of three.
    assert by_file[103] == (103, 101, 3)
    assert by_file[108] == (108, 104, 3)
    assert 109 not in by_file and 106 not in by_file
    assert by_file[229] == (229, 200, 30)


def test_long_chain_settles(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert set(got.values()) == {0} and len(got) == 41


def test_odd_tables_match_union_find(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    registry = con.sql(
        f"SELECT file_number, health_care_card FROM '{folder}/registry.parquet'"
    ).fetchall()
    lines = con.sql(
        f"SELECT DISTINCT file_no, patient FROM '{folder}/billing_lines.parquet'"
    ).fetchall()
    attendance = con.sql(
        f"SELECT DISTINCT file_no, birth_date FROM '{folder}/attendance.parquet'"
    ).fetchall()
    got = sorted(tuple(r) for r in records.duplicate_patient_files(spark, folder).collect())
    assert got == brute_groups(registry, lines, attendance)
