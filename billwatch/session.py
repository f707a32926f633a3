"""Session settings the library relies on.

Jobs that cut lineage (checkpoints) or stage intermediate tables need a
folder every executor can reach.  On a cluster that folder is named by
``spark.checkpoint.dir``; the library reads it from the session and never
invents a machine-local one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session in local mode without the setting gets a fresh temporary
    folder, since its one machine is the whole cluster.  Any other session
    without it raises: staging data in a folder local to one machine would
    lose it when an executor is replaced.
    """
    path = spark.conf.get(CHECKPOINT_SETTING, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by all executors"
            )
        path = use_checkpoint_dir(spark, tempfile.mkdtemp(prefix="billwatch-"))
    spark.sparkContext.setCheckpointDir(path)
    return path


def use_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's shared folder, or ``default`` when none is set."""
    path = spark.conf.get(CHECKPOINT_SETTING, None) or default
    try:
        spark.conf.set(CHECKPOINT_SETTING, path)
    except Exception:
        # Core settings can be fixed once the session runs; the checkpoint
        # folder set below is then what the session uses.
        pass
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run's staging."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, worked out once into a new Parquet table under the shared folder."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
