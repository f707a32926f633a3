"""Runnable jobs: each takes a session and a folder of the clinic tables.

A folder holds one Parquet table per export kind (``billing_lines``,
``attendance``, ``registry``, ``export_files``, ``exclusion_codes``).  Each
job reads what it needs from there and returns a DataFrame; nothing is
collected.  Reference SQL for a job whose result SQL can state sits beside
its module as ``<job>.sql``, with the tables as views under their names.
"""

from __future__ import annotations

import os


# Folders holding reference SQL: the batch jobs and the streaming jobs.
SQL_FOLDERS = (
    os.path.dirname(__file__),
    os.path.join(os.path.dirname(os.path.dirname(__file__)), "streaming"),
)


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when it has none."""
    for folder in SQL_FOLDERS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as f:
                return f.read()
    return None
