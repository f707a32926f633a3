"""The approximate measures stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from billwatch.jobs import records
from billwatch.plans import metrics


def test_distinct_patients_within_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = dict(
        duckdb.sql(
            f"""SELECT date_trunc('month', strptime(txn_date, '%d/%m/%Y'))::DATE AS m,
                       count(DISTINCT file_no)
                FROM '{folder}/billing_lines.parquet' WHERE file_no IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    got = {r["month"]: r["patients"] for r in records.approx_patients_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= max(2, 0.05 * n), (month, got[month], n)


def test_lag_quantiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = duckdb.sql(
        f"""SELECT date_trunc('month', strptime(txn_date, '%d/%m/%Y'))::DATE AS m,
                   list(CAST(exported_at AS DATE) - CAST(strptime(txn_date, '%d/%m/%Y') AS DATE))
            FROM '{folder}/billing_lines.parquet' GROUP BY 1"""
    ).fetchall()
    lags = {m: sorted(v) for m, v in rows}
    got = {r["month"]: r for r in records.approx_export_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(lags)
    for month, values in lags.items():
        n = len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            value = got[month][name]
            # The value's rank must lie within 1% of n of the asked rank.
            below = sum(1 for v in values if v < value)
            at_most = sum(1 for v in values if v <= value)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1, (month, name)


def test_patient_sketches_combine(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    by_month = {r["month"]: r["patients"] for r in records.patient_count_sketches(spark, folder, str(tmp_path / "s")).collect()}
    lines = spark.read.parquet(os.path.join(folder, "billing_lines.parquet")).filter("file_no IS NOT NULL")
    lines = lines.selectExpr("substring_index(source_file, '/', 1) AS site", "file_no", "trunc(to_date(txn_date, 'd/M/yyyy'), 'month') AS month")
    exact = {r["month"]: r["n"] for r in lines.groupBy("month").agg(F.countDistinct("site", "file_no").alias("n")).collect()}
    assert by_month.keys() == exact.keys()
    assert all(abs(by_month[m] - n) <= 0.05 * n + 1 for m, n in exact.items())
    sketches = spark.read.parquet(str(tmp_path / "s")).filter("month >= '2024-01-01'")
    (total,) = metrics.patients_from_sketches(sketches).collect()
    (n,) = lines.filter("month >= '2024-01-01'").agg(F.countDistinct("site", "file_no")).first()
    assert abs(total["patients"] - n) <= 0.05 * n
