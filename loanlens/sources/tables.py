"""Stage tables, write-once versioned snapshots and content fingerprints."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .raw import read_table


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=()) -> None:
    """Write ``df`` to ``path``, replacing an earlier table there.  CSV gets a
    header row."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "parquet":
        w.parquet(path)
    elif fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/version={version}"


def save_version(df: DataFrame, root: str, version: str) -> str:
    """Save ``df`` as snapshot ``version`` under ``root``, once.  Saving a
    version that exists raises ``FileExistsError`` and leaves it unchanged."""
    path = version_path(root, version)
    try:
        df.write.mode("errorifexists").parquet(path)
    except AnalysisException as exc:
        if "PATH_ALREADY_EXISTS" in str(exc) or "already exists" in str(exc):
            raise FileExistsError(f"snapshot {version!r} already exists at {path}") from exc
        raise
    return path


def read_version(spark: SparkSession, root: str, version: str) -> DataFrame:
    """Read snapshot ``version`` back; a missing version raises
    ``FileNotFoundError``."""
    return read_table(spark, version_path(root, version))


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and an order-independent ``fingerprint`` of all values.

    Each row is hashed with two independent 64-bit hashes over every column
    (with a null marker per column, so moving a null changes the hash); the
    hashes are summed exactly as decimals, so row order and partitioning do
    not matter while any changed, added, removed or repeated row does.  The
    count and both sums are then digested with SHA-256.
    """
    parts = []
    for c in df.columns:
        parts += [F.col(c).isNull(), F.col(c)]
    big = "decimal(38,0)"
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(F.lit(17), *parts).cast(big)).alias("_a"),
        F.sum(F.xxhash64(F.lit(91), *parts).cast(big)).alias("_b"),
    )
    text = F.concat_ws(":", F.col("rows").cast("string"), F.coalesce(F.col("_a"), F.lit(0)).cast("string"),
                       F.coalesce(F.col("_b"), F.lit(0)).cast("string"))
    return agg.select("rows", F.sha2(text, 256).alias("fingerprint"))
