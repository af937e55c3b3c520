"""Reports over tracked training runs and logged grid-search fold scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _nan_to_null(c):
    return F.when(~F.isnan(c), c)


def cv_results(trials: DataFrame) -> DataFrame:
    """Per run and candidate: folds, mean and population spread of the fold
    AUC (null if any fold failed or is NaN), rank within the run (equal means
    share the smallest rank) and the winner (lowest-numbered rank-1
    candidate).  The rank windows run per ``run_id`` over per-candidate
    aggregates, never over raw rows."""
    auc = F.col("auc")
    bad = auc.isNull() | F.isnan(auc)
    per = trials.groupBy("run_id", "candidate").agg(
        F.first("model_name").alias("model_name"),
        F.count(F.lit(1)).alias("n_folds"),
        F.count_if(bad).alias("_bad"),
        # Decimal sums don't depend on the order of the folds, so equal means tie.
        F.avg(F.when(~bad, auc).cast("decimal(18,12)")).cast("double").alias("_m"),
        F.stddev_pop(F.when(~bad, auc)).alias("_s"),
    )
    mean = F.when(F.col("_bad") == 0, F.col("_m"))
    std = F.when(F.col("_bad") == 0, F.col("_s"))
    per = per.select("run_id", "candidate", "model_name", "n_folds", mean.alias("mean_auc"),
                     std.alias("std_auc"))
    by_run = Window.partitionBy("run_id").orderBy(F.col("mean_auc").desc_nulls_last())
    ranked = per.withColumn("rank", F.when(F.col("mean_auc").isNotNull(), F.rank().over(by_run)).cast("int"))
    first_best = Window.partitionBy("run_id")
    best_candidate = F.min(F.when(F.col("rank") == 1, F.col("candidate"))).over(first_best)
    return ranked.withColumn("is_best", F.coalesce(F.col("candidate") == best_candidate, F.lit(False)))


def search_cost(trials: DataFrame) -> DataFrame:
    """Per run: candidates, fits, failed fits, total and slowest fit seconds,
    first and last finish time."""
    auc = F.col("auc")
    return trials.groupBy("run_id").agg(
        F.first("model_name").alias("model_name"),
        F.countDistinct("candidate").alias("candidates"),
        F.count(F.lit(1)).alias("fits"),
        F.count_if(auc.isNull() | F.isnan(auc)).alias("failed_fits"),
        F.sum("fit_seconds").alias("total_fit_seconds"),
        F.max("fit_seconds").alias("max_fit_seconds"),
        F.min("finished_at").alias("first_finished"),
        F.max("finished_at").alias("last_finished"),
    )


def latest_runs(runs: DataFrame, top: int = 5) -> DataFrame:
    """For each experiment the ``top`` most recently started runs (ties by
    run_id descending) with test AUC and CV AUC read from the metrics map
    (missing map, key or NaN give null).

    A top-k per experiment written as ``row_number() <= top``, which Spark
    plans with a partial group limit before the shuffle: each task sends at
    most ``top`` rows per experiment, so a hot experiment costs no more than
    any other.
    """
    w = Window.partitionBy("experiment").orderBy(F.col("start_time").desc(), F.col("run_id").desc())
    def metric(k):
        return _nan_to_null(F.col("metrics").getItem(k))

    ranked = runs.select(
        "experiment", F.row_number().over(w).alias("rank"), "run_id", "run_name", "model_name",
        "status", "start_time", metric("test_auc").alias("test_auc"),
        metric("cv_auc_mean").alias("cv_auc_mean"),
    )
    return ranked.filter(F.col("rank") <= top)
