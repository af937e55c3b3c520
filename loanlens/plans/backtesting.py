"""Backtests over the history of the intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backtest
from ..operators.calibration import utc_day
from ..session import scratch_path
from ..sources.raw import read_table
from .cleaning import clean_pipeline
from .tables import load_raw, load_spec


def monthly_backtest(spark: SparkSession, tables_dir: str, c: float = 0.1) -> DataFrame:
    """Fit on all earlier months of the cleaned applications, score the next month and
    compare with what happened; one row for each month of receipt but the first."""
    spec, path = load_spec(spark, tables_dir), scratch_path(spark, "clean-by-month")
    run = clean_pipeline(load_raw(spark, tables_dir, null_tokens=False), spec, keep=("received_at",), persist=True)
    try:
        month = F.trunc(utc_day("received_at"), "month")
        run.clean.withColumn("month", month).write.partitionBy("month").parquet(path)
    finally:
        run.release()
    return backtest.monthly_backtest(read_table(spark, path), spec.features, spec.target, c)
