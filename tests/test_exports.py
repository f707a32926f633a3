"""The export census and the CSV folder readers, over small files the test writes.

The files are made up for the test: a UTF-8 file with a byte-order mark and
CRLF line ends, an ISO-8859-1 file with its columns in another order and an
extra column, a header-only file and a stray text file.  Expected rows come
from Python's own csv module reading the same bytes.
"""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import types as T
from billwatch.sources import exports as X

BOM = b"\xef\xbb\xbf"
TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A"}

TX_A = (
    "File #,Patient,Inv #,Item,Date,ServDate,Account Payer Type,Doc,Stf,"
    "Transaction Type,Transaction Status,Amount,Fee Type,Analysis Group\r\n"
    '10,"SMITH, Renée",100,23,01/03/2024,01/03/2024,Medicare ,DA,KT,Invoice,Paid,41.40,Bulk,GP\r\n'
    '10,"SMITH, Renée",100,10990,1/3/2024,1/3/2024,Medicare,DA,KT,Invoice,Paid,7.10,bulk,"say ""hi"", ok"\r\n'
    "11,\"O'NEIL, Zoë\",NA,36,02/03/2024,,N/A,DB,,Reversal,NULL,-80.10,Bulk,\r\n"
)
TX_B = (
    "Amount,Item,File #,Patient,Date,ServDate,Inv #,Transaction Type,Location\n"
    "41.40,23,12,\"M\xdcLLER, Jos\xe9\",05/04/2024,05/04/2024,  101 ,Invoice,North\n"
    "41.40,23,12,\"M\xdcLLER, Jos\xe9\",05/04/2024,05/04/2024,101,Invoice,\n"
)
DSP_U = (
    "FILE_NUMBER,PATIENT_SURNAME,PATIENT_FIRSTNAME,PATIENT_HEALTH_CARE_CARD,AGE\r\n"
    "10,SMITH,Renée,,40\r\n"
    "11,O'NEIL,Zoë,123456789D,16\r\n"
    "12,LEE,Ann,987654321,65.5\r\n"
    "X,KIM,Bo,NULL,30\r\n"
)
DSP_L = (
    "AGE,FILE_NUMBER,PATIENT_SURNAME,PATIENT_FIRSTNAME,PATIENT_HEALTH_CARE_CARD,Location\n"
    "70,13,N\xdc\xd1EZ,Ren\xe9e,,East\n"
    "20,14.0,BRONT\xcb,Zo\xeb,N/A,\n"
)
ATT = (
    "File_Number,Patient_Name,Date_Of_Birth,Attend_Date,Doctor\n"
    '10,"SMITH, Renée",05/03/1950,01/03/2024,DA\n'
    "11,O'NEIL,unknown,02/03/2024,DB\n"
    "12,MULLER,1/1/2015,05/04/2024,DC\n"
)

FILES = {
    ("site001/transactions", "tx_a.csv"): BOM + TX_A.encode("utf-8"),
    ("site002/transactions", "tx_b.csv"): TX_B.encode("latin-1"),
    ("site002/transactions", "only_header.csv"): TX_A.split("\r\n")[0].encode() + b"\r\n",
    ("site002/transactions", "README.txt"): b"Exports are written every Monday.\n",
    ("site001/dsp", "dsp_u.csv"): DSP_U.encode("utf-8"),
    ("site002/dsp", "dsp_l.csv"): DSP_L.encode("latin-1"),
    ("site001/attendance", "att.csv"): ATT.encode("utf-8"),
}


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    root = tmp_path_factory.mktemp("exports")
    for (folder, name), data in FILES.items():
        os.makedirs(root / folder, exist_ok=True)
        (root / folder / name).write_bytes(data)
    return str(root)


def _expected(kind, decode, rename, columns):
    rows = []
    for (folder, name), data in sorted(FILES.items()):
        if not folder.endswith("/" + kind) or not name.endswith(".csv"):
            continue
        text = decode(data)
        records = list(csv.reader(io.StringIO(text, newline="")))
        header = [rename(h) for h in records[0]]
        for rec in records[1:]:
            values = dict(zip(header, rec))
            row = []
            for c in columns:
                v = values.get(c)
                row.append(None if v is None or v in TOKENS else v)
            rows.append((*row, name))
    return sorted(rows, key=repr)


def _latin1_after_bom(data):
    return (data[3:] if data.startswith(BOM) else data).decode("latin-1")


def _detected(data):
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return data.decode("latin-1")
    return text[1:] if text.startswith("﻿") else text


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_census_measures_each_file(spark):
    rows = [
        (i, folder, name, bytearray(data))
        for i, ((folder, name), data) in enumerate(sorted(FILES.items()))
    ]
    schema = T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("folder", T.StringType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("content", T.BinaryType()),
        ]
    )
    got = {r["file_id"]: r for r in X.file_census(spark.createDataFrame(rows, schema)).collect()}
    for i, folder, name, data in rows:
        data = bytes(data)
        r = got[i]
        try:
            data.decode("utf-8")
            enc = "UTF-8-BOM" if data.startswith(BOM) else "UTF-8"
        except UnicodeDecodeError:
            enc = "ISO-8859-1"
        text = _detected(data) if enc != "ISO-8859-1" else data.decode("latin-1")
        first = text.split("\n")[0]
        lines = text.count("\n") + (0 if text.endswith("\n") or not text else 1)
        assert r["is_csv"] == name.endswith(".csv")
        assert r["encoding"] == enc
        assert r["header"] == first.rstrip("\r")
        assert r["columns"] == len(first.rstrip("\r").split(","))
        assert r["records"] == max(lines - 1, 0)
        assert r["line_end"] == ("CRLF" if first.endswith("\r") else "LF")
