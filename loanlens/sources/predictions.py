"""Reading a prediction log (one row per model and scored application)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .raw import read_table

LOG_COLUMNS = ("score_id", "model", "split", "fold", "true_label", "predicted_label", "probability")


def clean_prediction_log(log: DataFrame, splits=None) -> DataFrame:
    """Each ``score_id`` once (replayed copies ignored), failed scorings (null
    probability) left out, optionally only some splits.

    Filters run before the deduplication so they reach the Parquet scan; the
    copies are equal in all columns, so a hash aggregate with map-side combine drops them.
    """
    df = log.select(*LOG_COLUMNS).filter(F.col("probability").isNotNull())
    if splits is not None:
        df = df.filter(F.col("split").isin(*splits))
    return df.distinct()


def read_prediction_log(spark: SparkSession, path: str, splits=None) -> DataFrame:
    return clean_prediction_log(read_table(spark, path), splits)
