"""Reading the audit's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The tables the audit reads, one Parquet file or folder each.
TABLES = ("billing_lines", "attendance", "registry", "export_files", "exclusion_codes")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; the scan prunes columns and pushes filters."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


# Schemas of the raw export tables, as a stream of landed files must declare them.
BILLING_SCHEMA = T.StructType(
    [
        T.StructField("file_no", T.LongType()),
        *[
            T.StructField(c, T.StringType())
            for c in (
                "patient",
                "invoice_no",
                "item",
                "txn_date",
                "service_date",
                "payer_type",
                "doc",
                "staff",
                "txn_type",
                "txn_status",
                "amount",
                "fee_type",
                "analysis_group",
                "source_file",
            )
        ],
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)
ATTENDANCE_SCHEMA = T.StructType(
    [
        T.StructField("file_no", T.LongType()),
        *[
            T.StructField(c, T.StringType())
            for c in ("birth_date", "attend_date", "doc", "appt_status", "source_file")
        ],
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)
REGISTRY_SCHEMA = T.StructType(
    [
        *[
            T.StructField(c, T.StringType())
            for c in ("file_number", "surname", "given_name", "health_care_card")
        ],
        T.StructField("age", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)
