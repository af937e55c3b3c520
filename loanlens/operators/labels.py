"""Codes 0 to k-1 for the sorted distinct values of a text label, and the way back.

Labels are sorted in ranges: each gets its place in its range plus the number of labels
in the ranges before, so no task holds all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage
from .reshape import look_up


def fit_labels(df: DataFrame, label: str) -> DataFrame:
    """The mapping: each distinct non-null label, ascending by code point, its ``code``
    and the number ``n`` of rows that have it."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    # The number's upper bits are the range, its lower 33 bits the place in it.
    placed = counts.repartitionByRange("label").sortWithinPartitions("label").withColumn("_at", F.monotonically_increasing_id())
    placed = stage(placed, df.sparkSession, "sorted-labels").withColumn("_range", F.shiftright("_at", 33))
    before = F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))  # one row for each range
    offsets = placed.groupBy("_range").count().select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    code = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(offsets), "_range").select("label", code.cast("int").alias("code"), "n")


def encode_labels(df: DataFrame, label: str, mapping: DataFrame) -> DataFrame:
    """Add ``code``; rows whose label is null or not in the mapping are left out."""
    return look_up(df, mapping.withColumnRenamed("label", label), [label], "n")


def decode_labels(df: DataFrame, mapping: DataFrame, label: str = "label") -> DataFrame:
    """Turn the codes in ``code`` back into labels."""
    return look_up(df, mapping.withColumnRenamed("label", label), ["code"], "n")
