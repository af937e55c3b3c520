"""Reports over the run-tracking tables ``model_runs`` and ``tuning_trials``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import tracking as T
from .tables import load


def cv_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.cv_results(load(spark, tables_dir, "tuning_trials"))


def search_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.search_cost(load(spark, tables_dir, "tuning_trials"))


def latest_runs(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    return T.latest_runs(load(spark, tables_dir, "model_runs"), top)


# ------------------------------------------------------------------ SQL statements
# DuckDB statements over the tracking tables; the tests compare the jobs with
# them.

CV_RESULTS_SQL = """WITH c AS (
  SELECT run_id, candidate, first(model_name) AS model_name, count(*) AS n_folds,
    CASE WHEN count(*) FILTER (WHERE auc IS NULL OR isnan(auc)) = 0 THEN avg(TRY_CAST(auc AS DECIMAL(18, 12))) END AS mean_auc,
    CASE WHEN count(*) FILTER (WHERE auc IS NULL OR isnan(auc)) = 0 THEN stddev_pop(auc) END AS std_auc
  FROM tuning_trials GROUP BY run_id, candidate
),
r AS (
  SELECT *, CASE WHEN mean_auc IS NOT NULL
    THEN CAST(rank() OVER (PARTITION BY run_id ORDER BY mean_auc DESC NULLS LAST) AS INTEGER) END AS rank
  FROM c
)
SELECT run_id, candidate, model_name, CAST(n_folds AS BIGINT) AS n_folds, mean_auc, std_auc, rank,
  coalesce(candidate = min(CASE WHEN rank = 1 THEN candidate END) OVER (PARTITION BY run_id), false) AS is_best
FROM r"""

SEARCH_COST_SQL = """SELECT run_id, first(model_name) AS model_name, count(DISTINCT candidate) AS candidates,
  count(*) AS fits, count(*) FILTER (WHERE auc IS NULL OR isnan(auc)) AS failed_fits,
  sum(fit_seconds) AS total_fit_seconds, max(fit_seconds) AS max_fit_seconds,
  min(finished_at) AS first_finished, max(finished_at) AS last_finished
FROM tuning_trials GROUP BY run_id"""

LATEST_RUNS_SQL = """SELECT experiment,
  CAST(row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id DESC) AS INTEGER) AS rank,
  run_id, run_name, model_name, status, start_time,
  CASE WHEN isnan(metrics['test_auc']) THEN NULL ELSE metrics['test_auc'] END AS test_auc,
  CASE WHEN isnan(metrics['cv_auc_mean']) THEN NULL ELSE metrics['cv_auc_mean'] END AS cv_auc_mean
FROM model_runs QUALIFY rank <= 5"""
