"""Locating and loading the input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.raw import NA_TOKENS, read_raw_applications, read_table
from ..spec import ColumnSpec


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_spec(spark: SparkSession, tables_dir: str) -> ColumnSpec:
    return ColumnSpec.from_table(read_table(spark, table_path(tables_dir, "column_spec")))


def load_raw(spark: SparkSession, tables_dir: str, null_tokens: bool = True) -> DataFrame:
    """Raw intake lines.  ``null_tokens=False`` skips turning missing-value
    tokens into nulls; the number parse rule rejects every token anyway, so
    cleaning reads the lines this way and generates far less code."""
    tokens = NA_TOKENS if null_tokens else ()
    raw = read_raw_applications(spark, table_path(tables_dir, "loan_applications"), tokens=tokens)
    return spread(raw) if not null_tokens else raw


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer input splits than task slots over all slots.

    Parsing is per-cell CPU work; an intake delivered as one large file would
    otherwise be parsed by one task.  Inputs with enough splits (any large
    table) are left as they are, so no shuffle is added at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name))


def load_as(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """The named columns only; times declared as ``timestamp`` are UTC instants,
    also where the file keeps them without a zone."""
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))
