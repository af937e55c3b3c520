"""Reports on the probabilities in a prediction log: calibration, drift and the
cheapest cut-off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage
from .evaluate import misclassification_cost, roc_curve

BINS = 10


def utc_day(time: str) -> Column:
    """The UTC calendar day, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def valid_scores(log: DataFrame) -> DataFrame:
    """Rows with a probability from 0 to 1, replayed copies merged."""
    return log.filter("probability between 0 and 1").distinct()


def _bin() -> Column:
    return F.least(F.floor(F.col("probability") * BINS), F.lit(BINS - 1)).cast("int")


def calibration_bins(scores: DataFrame, keys=("model", "split")) -> DataFrame:
    """Per group and tenth of the probability range: rows, their mean probability
    and the share of good credits among them."""
    return scores.groupBy(*keys, _bin().alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("probability").alias("mean_probability"),
        F.avg((F.col("true_label") == 1).cast("double")).alias("good_rate"))


def score_drift(scores: DataFrame, least_share: float = 0.0001) -> DataFrame:
    """Population stability index of each model's months against its first one."""
    in_bin = [F.greatest(F.count_if(_bin() == b) / F.count(F.lit(1)), F.lit(least_share)) for b in range(BINS)]
    months = scores.groupBy("model", F.trunc(utc_day("scored_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*in_bin).alias("now"))
    by_month = Window.partitionBy("model").orderBy("month")
    parts = F.zip_with("now", "first", lambda a, e: (a - e) * F.ln(a / e))
    return months.withColumn("first", F.first("now").over(by_month)).select(
        "model", "month", "n", F.aggregate(parts, F.lit(0.0), lambda s, x: s + x).alias("psi"))


def threshold_cost_curve(scores: DataFrame, keys=("model", "split")) -> DataFrame:
    """Misclassification cost at every distinct probability as threshold, and with
    nobody approved; the cheapest is marked, on a tie the highest threshold."""
    spark = scores.sparkSession
    # Groups by other names, so that a null key meets its own totals.
    own = [F.col(k).alias(f"_{k}") for k in keys]
    same = [F.equal_null(F.col(k), F.col(f"_{k}")) for k in keys]
    curve = stage(roc_curve(scores, keys).select(*keys, "threshold", "fp", "tp"), spark, "thresholds")
    goods = curve.groupBy(*own).agg(F.max("tp").alias("goods"))
    counts = curve.join(goods, same).withColumn("fn", F.col("goods") - F.col("tp"))
    costs = stage(misclassification_cost(counts, (*keys, "threshold")), spark, "costs")
    best = costs.groupBy(*own).agg(F.min(F.struct("total_cost", (-F.col("threshold")).alias("order"))).alias("best"))
    cheapest = (F.col("total_cost") == F.col("best.total_cost")) & (-F.col("threshold") == F.col("best.order"))
    return costs.join(best, same).select(*keys, "threshold", "fp", "fn", "total_cost", cheapest.alias("is_cheapest"))
