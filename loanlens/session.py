"""Session helpers: shared scratch folders and stage tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Stage tables, saved models and stream checkpoints live under it, so that
    they survive the loss of any executor.  Only when the session names no
    folder is a fresh local one created and registered, and only with a local
    master: on a cluster each executor would write to its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        # spark.checkpoint.dir cannot be changed on a running session; the
        # context's checkpoint folder can, and later calls find it there.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanlens-"))
        root = spark.sparkContext.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run's output."""
    return f"{shared_root(spark)}/loanlens/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared root and read it back.

    Cuts the lineage before a table is scanned several times, so a lost
    executor re-reads the stage instead of recomputing the whole plan.
    """
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
