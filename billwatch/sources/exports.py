"""Reading the practice software's CSV export folders.

An export tree holds one folder per site and kind (``site001/transactions``,
``site001/attendance``, ``site001/dsp``).  Files differ in encoding, column
order and layout, and the folders hold stray non-CSV files.

Files are read as lines of bytes, so a large one splits across tasks.  One
pass finds each file's header and whether all its lines are UTF-8; that table
of one row per file is joined to the lines, which are then decoded, parsed and
bound to columns by header name.  No list of files or layouts passes through
Spark's driver, and the plan is the same for any number of them.  Where a
folder's encoding and header are known, ``load_declared_layout`` takes them as
given and sets aside the files that differ.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwatch import rules
from billwatch.functions import null_tokens_to_null
from billwatch.session import scratch_path, shared_dir

BOM = bytes([0xEF, 0xBB, 0xBF])

# Encodings a file can be read in, as the census names them.
UTF8_BOM = "UTF-8-BOM"
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# Export header names of each kind and the table column each means.
TRANSACTION_HEADERS = {
    "File #": "file_no",
    "Patient": "patient",
    "Inv #": "invoice_no",
    "Item": "item",
    "Date": "txn_date",
    "ServDate": "service_date",
    "Account Payer Type": "payer_type",
    "Doc": "doc",
    "Stf": "staff",
    "Transaction Type": "txn_type",
    "Transaction Status": "txn_status",
    "Amount": "amount",
    "Fee Type": "fee_type",
    "Analysis Group": "analysis_group",
}
ATTENDANCE_HEADERS = {
    "File_Number": "file_no",
    "Patient_Name": "patient",
    "Date_Of_Birth": "birth_date",
    "Attend_Date": "attend_date",
    "Doctor": "doc",
}

# Columns of the raw scans: every field kept as text under a plain name.
TRANSACTION_SCAN_COLUMNS = (
    "file_no",
    "patient",
    "inv_no",
    "item",
    "date",
    "servdate",
    "account_payer_type",
    "doc",
    "stf",
    "transaction_type",
    "transaction_status",
    "amount",
    "fee_type",
    "analysis_group",
    "location",
)
DSP_SCAN_COLUMNS = (
    "FILE_NUMBER",
    "PATIENT_SURNAME",
    "PATIENT_FIRSTNAME",
    "PATIENT_HEALTH_CARE_CARD",
    "AGE",
    "Location",
)


def scan_name(header: str) -> str:
    """A transaction header as a plain column name: lower case, spaces as underscores."""
    special = {"File #": "file_no", "Inv #": "inv_no"}
    return special.get(header, header.lower().replace(" ", "_"))


# --- per-file census, as column expressions over a file's bytes -------------


def _has_bom(content: Column) -> Column:
    return F.substring(content, 1, 3) == F.lit(BOM)


def _valid_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def detected_encoding(content: Column) -> Column:
    """'UTF-8-BOM', 'UTF-8' (pure ASCII included) or 'ISO-8859-1', from a file's bytes."""
    return (
        F.when(_has_bom(content) & _valid_utf8(content), F.lit(UTF8_BOM))
        .when(_valid_utf8(content), F.lit(UTF8))
        .otherwise(F.lit(LATIN1))
    )


def decoded_text(content: Column, encoding: Column) -> Column:
    """A file's text in ``encoding`` (a census name), without a byte-order mark."""
    return (
        F.when(encoding == UTF8_BOM, F.make_valid_utf8(F.substring(content, F.lit(4), F.length(content)).cast("string")))
        .when(encoding == UTF8, F.decode(content, "UTF-8"))
        .otherwise(F.decode(content, "ISO-8859-1"))
    )


def _first_line(text: Column) -> Column:
    return F.substring_index(text, "\n", 1)


def _count_of(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def file_census(files: DataFrame) -> DataFrame:
    """One row per file of an export table (``file_id, folder, file_name, content``).

    Every measure is a column expression over the file's bytes, so the
    census runs as a single map stage with no shuffle.
    """
    content = F.col("content")
    # A file that starts with the mark is named for it, whatever follows.
    enc = F.when(_has_bom(content), F.lit(UTF8_BOM)).otherwise(detected_encoding(content))
    staged = files.select(
        "file_id",
        "folder",
        "file_name",
        enc.alias("encoding"),
        decoded_text(content, enc).alias("_text"),
    )
    first = _first_line(F.col("_text"))
    has_lf = F.instr(F.col("_text"), "\n") > 0
    ends_lf = F.col("_text").endswith(F.lit("\n"))
    lines = _count_of(F.col("_text"), "\n") + F.when(
        (F.length("_text") > 0) & ~ends_lf, 1
    ).otherwise(0)
    header = F.regexp_replace(first, "\r$", "")
    return staged.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        "folder",
        "file_name",
        F.col("file_name").endswith(".csv").alias("is_csv"),
        "encoding",
        header.alias("header"),
        F.size(F.split(header, ",", -1)).cast("int").alias("columns"),
        F.greatest(lines - 1, F.lit(0)).cast("bigint").alias("records"),
        F.when(has_lf & first.endswith("\r"), F.lit("CRLF"))
        .when(has_lf, F.lit("LF"))
        .alias("line_end"),
    )


# --- reading a folder tree ---------------------------------------------------


def kind_glob(root: str, kind: str) -> str:
    """The glob of every CSV export of ``kind`` under ``root`` (one folder per site)."""
    return os.path.join(root, "*", kind, "*.csv")


def empty_files(spark: SparkSession, glob: str) -> list[str]:
    """Paths of files without bytes, which Spark's own sources leave out of their listings."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(glob)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or () if f.isFile() and f.getLen() == 0]


def is_blank(line: str = "value") -> Column:
    return F.btrim(line, F.lit(rules.WHITESPACE)) == ""


def csv_lines(spark: SparkSession, root: str, kind: str) -> DataFrame | None:
    """The lines of every CSV export of ``kind`` as bytes.

    The text source drops a leading byte-order mark and passes bytes that are
    not UTF-8 on unchanged.  ``_id`` rises down each block of a file.  None when the
    tree has no such file.
    """
    try:
        lines = spark.read.text(kind_glob(root, kind))
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return lines.select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        (F.col("_metadata.file_block_start") == 0).alias("_first_block"),
        F.monotonically_increasing_id().alias("_id"),
    )


def _text(value: Column, encoding: Column) -> Column:
    latin1 = F.decode(value.cast("binary"), LATIN1)
    return F.when(encoding == LATIN1, latin1).otherwise(value)


def file_headers(lines: DataFrame, encoding: str | None = None) -> DataFrame:
    """One row per file: its encoding, its header's names and where the header stands.

    Without a given ``encoding`` a file is UTF-8 when every line is, and
    ISO-8859-1 otherwise.  The aggregate combines before its shuffle, so a file
    costs one short row per task that reads it.
    """
    first = F.min(F.when(F.col("_first_block"), F.struct("_id", "value")))
    valid = F.every(F.is_valid_utf8("value"))
    found = F.lit(encoding) if encoding else F.when(valid, F.lit(UTF8)).otherwise(F.lit(LATIN1))
    files = lines.groupBy("path").agg(first.alias("_first"), found.alias("encoding"))
    header = _text(F.col("_first.value"), F.col("encoding"))
    unquoted = F.transform(F.split(header, ",", -1), lambda h: F.regexp_replace(h, '^"(.*)"$', "$1"))
    return files.select(
        "path", "encoding", unquoted.alias("names"), F.col("_first._id").alias("_header_id")
    )


def parsed_records(
    lines: DataFrame, files: DataFrame, width: int, null_tokens: Iterable[str]
) -> DataFrame:
    """The data records of ``files`` as arrays of ``width`` fields, with their header's names.

    Quotes are unwrapped and doubled quotes undone; then fields equal to a null
    token become null.  Both sides come from the same scan, so a header is known
    by its ``_id``.
    """
    tokens = list(null_tokens)
    schema = ", ".join(f"_c{i} string" for i in range(width))
    record = F.from_csv(_text(F.col("value"), F.col("encoding")), schema, {"quote": '"', "escape": '"'})
    return (
        lines.join(files, "path")
        .filter(F.col("_id") != F.col("_header_id"))
        .select("file_name", "names", record.alias("_record"))
        .select(
            "file_name",
            "names",
            F.transform(
                F.array(*[F.col(f"_record._c{i}") for i in range(width)]),
                lambda field: null_tokens_to_null(field, tokens),
            ).alias("fields"),
        )
    )


def read_export_kind(
    spark: SparkSession,
    root: str,
    kind: str,
    names: Mapping[str, str],
    columns: Iterable[str],
    null_tokens: Iterable[str] = rules.SCAN_NULL_TOKENS,
    detect: bool = True,
    required: bool = False,
) -> DataFrame:
    """Every CSV export of ``kind`` under ``root`` as one table of text columns.

    ``names`` maps header names to columns; a column whose header a file lacks
    is null there, and fields equal to a null token become null.  With
    ``detect`` off every file reads as ISO-8859-1.  A header-only file yields no
    rows.  With ``required`` set, a tree holding no CSV export of the kind raises.
    """
    columns = list(columns)
    lines = csv_lines(spark, root, kind)
    width = None
    if lines is not None:
        shared_dir(spark)
        lines = lines.filter(~is_blank())
        trimmed = F.transform("names", lambda h: F.btrim(h, F.lit(rules.WHITESPACE)))
        files = file_headers(lines, None if detect else LATIN1).withColumn("names", trimmed).checkpoint()
        width = files.agg(F.max(F.size("names"))).first()[0]
    if width is None:
        if required:
            raise FileNotFoundError(f"no CSV export of kind '{kind}' under {root}")
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in [*columns, "file_name"]))
    header_of = {column: header for header, column in names.items()}
    # A header the file lacks has position 0, and reading field -1 gives null.
    fields = [
        F.get("fields", F.array_position("names", F.lit(header_of[c])).cast("int") - 1).alias(c)
        for c in columns
    ]
    return parsed_records(lines, files, width, null_tokens).select(*fields, "file_name")


def load_declared_layout(
    spark: SparkSession,
    root: str,
    kind: str = "attendance",
    header: Iterable[str] = tuple(ATTENDANCE_HEADERS),
    encoding: str = LATIN1,
    null_tokens: Iterable[str] = rules.SCAN_NULL_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """The records of the exports that have exactly ``header``, and the files set aside.

    ``encoding`` is ISO-8859-1 or UTF-8 and is not checked.  A file whose first
    line differs from ``header`` in a name or in their order is left out whole,
    so no value lands under a wrong name.  The second table lists those files'
    paths, those of empty files included.
    """
    header = list(header)
    lines = csv_lines(spark, root, kind)
    if lines is None:
        raise FileNotFoundError(f"no CSV export of kind '{kind}' under {root}")
    declared = F.array(*[F.lit(h) for h in header])
    fitting = file_headers(lines, encoding).filter(F.col("names") == declared)
    records = parsed_records(lines.filter(~is_blank()), fitting, len(header), null_tokens).select(
        *[F.get("fields", F.lit(i)).alias(h) for i, h in enumerate(header)], "file_name"
    )
    # Only the listing is read here, not the files' content.
    listed = spark.read.format("binaryFile").load(kind_glob(root, kind)).select("path")
    listed = listed.union(spark.createDataFrame([(p,) for p in empty_files(spark, kind_glob(root, kind))], "path string"))
    local = F.regexp_replace("path", "^file:/+", "file:///")
    known = fitting.select(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("path"))
    return records, listed.withColumn("path", local).join(known.withColumn("path", local), "path", "left_anti")


def scan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every transactions CSV as text columns, each file read as ISO-8859-1."""
    names = {h: scan_name(h) for h in [*TRANSACTION_HEADERS, "Location"]}
    return read_export_kind(
        spark, root, "transactions", names, TRANSACTION_SCAN_COLUMNS, detect=False
    )


def scan_card_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every card-report (dsp) CSV as text columns, each file in its own encoding."""
    names = {c: c for c in DSP_SCAN_COLUMNS}
    return read_export_kind(spark, root, "dsp", names, DSP_SCAN_COLUMNS)


def _staged(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table in the shared folder: the audit reads its inputs several
    times, and the exports are parsed once."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def load_billing_exports(spark: SparkSession, root: str) -> DataFrame:
    """Transactions exports as a raw billing table (file number as a whole number)."""
    raw = read_export_kind(
        spark,
        root,
        "transactions",
        TRANSACTION_HEADERS,
        TRANSACTION_HEADERS.values(),
        null_tokens=rules.AUDIT_NULL_TOKENS,
        required=True,
    )
    return _staged(raw.withColumn("file_no", _whole_number("file_no")), "billing-exports")


def load_attendance_exports(spark: SparkSession, root: str) -> DataFrame:
    """Attendance exports as a raw attendance table (file number as a whole number)."""
    raw = read_export_kind(
        spark,
        root,
        "attendance",
        ATTENDANCE_HEADERS,
        ATTENDANCE_HEADERS.values(),
        null_tokens=rules.AUDIT_NULL_TOKENS,
        required=True,
    )
    return _staged(raw.withColumn("file_no", _whole_number("file_no")), "attendance-exports")


def _whole_number(name: str) -> Column:
    """Number text as a whole number; null when it is not a number."""
    text = F.btrim(F.col(name), F.lit(rules.WHITESPACE))
    return text.try_cast("decimal(38,18)").try_cast("bigint")
