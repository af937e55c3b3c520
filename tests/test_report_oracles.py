"""Quality, evaluation and tracking reports against their DuckDB statements."""

import pytest

from loanlens.plans import evaluation, quality, tracking
from oracle import assert_same

CASES = [
    (quality.table_overview, quality.TABLE_OVERVIEW_SQL),
    (quality.missing_report, quality.MISSING_REPORT_SQL),
    (quality.imputation_report, quality.IMPUTATION_REPORT_SQL),
    (quality.domain_violation_report, quality.DOMAIN_VIOLATION_REPORT_SQL),
    (quality.duplicate_count, quality.DUPLICATE_COUNT_SQL),
    (quality.outlier_report, quality.OUTLIER_REPORT_SQL),
    (quality.branch_quality_summary, quality.BRANCH_QUALITY_SUMMARY_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.confusion_shares, evaluation.CONFUSION_SHARES_SQL),
    (evaluation.binary_metrics, evaluation.BINARY_METRICS_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.error_rates, evaluation.ERROR_RATES_SQL),
    (evaluation.misclassification_cost, evaluation.MISCLASSIFICATION_COST_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.youden_threshold, evaluation.YOUDEN_THRESHOLD_SQL),
    (evaluation.model_leaderboard, evaluation.MODEL_LEADERBOARD_SQL),
    (evaluation.auc_gate, evaluation.AUC_GATE_SQL),
    (evaluation.select_model, evaluation.SELECT_MODEL_SQL),
    (evaluation.tuning_gain, evaluation.TUNING_GAIN_SQL),
    (evaluation.cv_vs_test, evaluation.CV_VS_TEST_SQL),
    (evaluation.calibration_bins, evaluation.CALIBRATION_BINS_SQL),
    (evaluation.score_drift, evaluation.SCORE_DRIFT_SQL),
    (evaluation.threshold_cost_curve, evaluation.THRESHOLD_COST_CURVE_SQL),
    (quality.intake_latency, quality.INTAKE_LATENCY_SQL),
    (tracking.cv_results, tracking.CV_RESULTS_SQL),
    (tracking.search_cost, tracking.SEARCH_COST_SQL),
    (tracking.latest_runs, tracking.LATEST_RUNS_SQL),
]

ODD = [c for c in CASES if c[0].__module__.endswith(("evaluation", "tracking")) or c[0] is quality.intake_latency]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir, rel=1e-6, abs_=1e-7)


@pytest.mark.parametrize("job,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir, rel=1e-6, abs_=1e-7)


def test_branch_summary_counts_every_line_when_a_code_has_no_legal_values(spark, odd_dir):
    rows = quality.branch_quality_summary(spark, odd_dir).collect()
    lines = spark.read.parquet(f"{odd_dir}/loan_applications.parquet").count()
    assert sum(r["lines"] for r in rows) == lines
    assert all(0 <= r["clean_rows"] <= r["valid_target"] <= r["lines"] for r in rows)
