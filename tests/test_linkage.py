"""Record linkage on a made-up patient list with planted typing errors."""

from __future__ import annotations

import datetime as dt
import random

from billwatch.plans import linkage

SCHEMA = "{} bigint, surname string, given_name string, birth_date date"


def _people(n: int, rng: random.Random) -> list[tuple]:
    # Names and dates made up for the test.
    part = lambda k: "".join(rng.choice(["ba", "ker", "lo", "min", "sta", "ru", "vel", "to", "gra", "hi"]) for _ in range(k)).upper()
    surnames, given = [part(3) for _ in range(60)], [part(2) for _ in range(40)]
    born = lambda: dt.date(1930, 1, 1) + dt.timedelta(days=rng.randrange(30_000))
    return [(i, rng.choice(surnames), rng.choice(given), born()) for i in range(n)]


def _misspell(name: str, rng: random.Random) -> str:
    i = rng.randrange(len(name) - 1)
    return rng.choice([name[:i] + name[i + 1 :], name[:i] + "Q" + name[i + 1 :], name[:i] + name[i + 1] + name[i] + name[i + 2 :]])


def test_misspelt_copies_are_linked(spark):
    rng = random.Random(8)
    people = _people(600, rng)
    copies = []
    for i, surname, given, born in people[:400]:
        born += dt.timedelta(days=9 if i % 20 == 0 else 0)
        surname, given = (_misspell(surname, rng), given) if i % 2 else (surname, _misspell(given, rng))
        copies.append((-i, surname, f" {given.lower()}", born))
    unknown = [(1000 + i, *person) for i, (_, *person) in enumerate(_people(200, random.Random(99)))]
    odd = [(2000, None, "ANN", dt.date(1950, 1, 1)), (2001, "SMITH", "ANN", None), (2002, "", "", dt.date(1950, 1, 1))]
    patients = spark.createDataFrame(people + [(9000, *people[0][1:]), (9001, None, None, None)], SCHEMA.format("file_no"))
    rows = linkage.probable_same_patient(spark.createDataFrame(copies + unknown + odd, SCHEMA.format("copy_no")), patients).collect()
    assert len({r["copy_no"] for r in rows}) == len(rows)
    right = sum(r["file_no"] == -r["copy_no"] for r in rows)
    assert right >= 0.95 * len(rows) and right >= 0.9 * len(copies)
    assert all(0.5 <= r["score"] <= 1 for r in rows)


def test_no_patients(spark):
    none = [spark.createDataFrame([], SCHEMA.format(c)) for c in ("copy_no", "file_no")]
    assert linkage.probable_same_patient(*none).collect() == []
