"""Reports over a prediction log (``scored_applications``): each score_id
once, failed scorings left out, grouped by model, split and fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import calibration as B
from ..operators import evaluate as E
from ..operators import selection as S
from ..sources.predictions import LOG_COLUMNS, read_prediction_log
from .tables import load, load_as, table_path


def predictions(spark: SparkSession, tables_dir: str, splits=None) -> DataFrame:
    return read_prediction_log(spark, table_path(tables_dir, "scored_applications"), splits)


def _valid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.valid_scores(load(spark, tables_dir, "scored_applications").select(*LOG_COLUMNS))


def calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.calibration_bins(_valid_scores(spark, tables_dir))


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = "score_id long, model string, probability double, scored_at timestamp"
    return B.score_drift(B.valid_scores(load_as(spark, tables_dir, "scored_applications", columns)))


def threshold_cost_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.threshold_cost_curve(_valid_scores(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.confusion_counts(predictions(spark, tables_dir))


def confusion_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.confusion_shares(E.confusion_counts(predictions(spark, tables_dir)))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.binary_metrics(E.confusion_counts(predictions(spark, tables_dir)))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.classification_report(E.confusion_counts(predictions(spark, tables_dir)))


def error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.error_rates(E.confusion_counts(predictions(spark, tables_dir)))


def misclassification_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.misclassification_cost(E.confusion_counts(predictions(spark, tables_dir)))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.roc_curve(predictions(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.roc_auc(predictions(spark, tables_dir))


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.approx_roc_auc(predictions(spark, tables_dir))


def youden_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.youden_threshold(predictions(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.leaderboard(predictions(spark, tables_dir, splits=("test",)))


def auc_gate(spark: SparkSession, tables_dir: str, gate: float = 0.75) -> DataFrame:
    auc = E.roc_auc(predictions(spark, tables_dir, splits=("test",)), ("model",))
    return S.auc_gate(auc, gate)


def select_model(spark: SparkSession, tables_dir: str, gate: float = 0.75) -> DataFrame:
    return S.select_model(auc_gate(spark, tables_dir, gate))


def tuning_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.tuning_gain(predictions(spark, tables_dir, splits=("test",)))


def auc_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether one model's test AUC really beats another's, for every two models."""
    columns = ["score_id", "application_id", "model", "true_label", "probability"]
    test = load(spark, tables_dir, "scored_applications").filter("split = 'test' and not isnan(probability)")
    return S.auc_difference(test.filter("probability is not null").select(*columns))


def cv_vs_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.cv_vs_test(predictions(spark, tables_dir))


# ------------------------------------------------------------------ SQL statements
# DuckDB statements over ``scored_applications`` stating what the reports
# return; the tests compare the jobs with them.

PREDICTIONS_CTE = """p AS (
  SELECT DISTINCT ON (score_id) score_id, model, split, fold, true_label, predicted_label, probability
  FROM scored_applications WHERE probability IS NOT NULL
),
cm AS (
  SELECT model, split, fold,
    count(*) FILTER (WHERE true_label = 0 AND predicted_label = 0) AS tn,
    count(*) FILTER (WHERE true_label = 0 AND predicted_label = 1) AS fp,
    count(*) FILTER (WHERE true_label = 1 AND predicted_label = 0) AS fn,
    count(*) FILTER (WHERE true_label = 1 AND predicted_label = 1) AS tp
  FROM p GROUP BY model, split, fold
),
sc AS (
  SELECT model, split, fold, probability,
    count(*) FILTER (WHERE true_label = 1) AS pos, count(*) FILTER (WHERE true_label = 0) AS neg
  FROM p GROUP BY model, split, fold, probability
),
pts AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    row_number() OVER w AS point
  FROM sc WINDOW w AS (PARTITION BY model, split, fold ORDER BY probability DESC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
auc AS (
  SELECT model, split, fold, sum(pos) AS n_pos, sum(neg) AS n_neg,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
      THEN sum(neg * (tp - pos + pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM pts GROUP BY model, split, fold
)"""


def _ratio(a, b, zero="0.0"):
    return f"CASE WHEN ({b}) = 0 THEN {zero} ELSE ({a}) * 1.0 / ({b}) END"


CONFUSION_MATRIX_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT model, split, fold, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp,
  CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp FROM cm"""

CONFUSION_SHARES_SQL = f"""WITH {PREDICTIONS_CTE},
cells AS (
  SELECT model, split, fold, 0 AS true_label, 0 AS predicted_label, tn AS n, tn + fp AS t, tn + fp + fn + tp AS a FROM cm
  UNION ALL SELECT model, split, fold, 0, 1, fp, tn + fp, tn + fp + fn + tp FROM cm
  UNION ALL SELECT model, split, fold, 1, 0, fn, fn + tp, tn + fp + fn + tp FROM cm
  UNION ALL SELECT model, split, fold, 1, 1, tp, fn + tp, tn + fp + fn + tp FROM cm
)
SELECT model, split, fold, true_label, predicted_label, CAST(n AS BIGINT) AS n,
  {_ratio('100 * n', 't', 'NULL')} AS pct_of_true_class, {_ratio('100 * n', 'a', 'NULL')} AS pct_of_all
FROM cells"""

BINARY_METRICS_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT model, split, fold, CAST(tn + fp + fn + tp AS BIGINT) AS n,
  {_ratio('tp + tn', 'tn + fp + fn + tp')} AS accuracy, {_ratio('tp', 'tp + fp')} AS precision,
  {_ratio('tp', 'tp + fn')} AS recall, {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1
FROM cm"""

CLASSIFICATION_REPORT_SQL = f"""WITH {PREDICTIONS_CTE},
m AS (
  SELECT model, split, fold, tn + fp + fn + tp AS n, tn + fp AS s0, fn + tp AS s1,
    {_ratio('tn', 'tn + fn')} AS p0, {_ratio('tn', 'tn + fp')} AS r0, {_ratio('2 * tn', '2 * tn + fn + fp')} AS f0,
    {_ratio('tp', 'tp + fp')} AS p1, {_ratio('tp', 'tp + fn')} AS r1, {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1,
    {_ratio('tp + tn', 'tn + fp + fn + tp')} AS acc
  FROM cm
)
SELECT model, split, fold, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM m
UNION ALL SELECT model, split, fold, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM m
UNION ALL SELECT model, split, fold, 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM m
UNION ALL SELECT model, split, fold, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM m
UNION ALL SELECT model, split, fold, 'weighted avg', {_ratio('p0 * s0 + p1 * s1', 'n')},
  {_ratio('r0 * s0 + r1 * s1', 'n')}, {_ratio('f0 * s0 + f1 * s1', 'n')}, CAST(n AS BIGINT) FROM m"""

ERROR_RATES_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT model, split, fold, {_ratio('tn', 'tn + fp', 'NULL')} AS bad_detection,
  {_ratio('tp', 'tp + fn', 'NULL')} AS good_approval, {_ratio('fp', 'tn + fp', 'NULL')} AS fpr,
  {_ratio('fn', 'tp + fn', 'NULL')} AS fnr
FROM cm"""

MISCLASSIFICATION_COST_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT model, split, fold, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
  fp * 2320 * 0.80::DOUBLE AS cost_fp, fn * 2320 * 0.05::DOUBLE AS cost_fn,
  fp * 2320 * 0.80::DOUBLE + fn * 2320 * 0.05::DOUBLE AS total_cost
FROM cm"""

ROC_CURVE_SQL = f"""WITH {PREDICTIONS_CTE},
tot AS (SELECT model, split, fold, sum(pos) AS P, sum(neg) AS N FROM sc GROUP BY model, split, fold),
allp AS (
  SELECT model, split, fold, 0 AS point, CAST('Infinity' AS DOUBLE) AS threshold, 0 AS fp, 0 AS tp FROM tot
  UNION ALL SELECT model, split, fold, point, probability, fp, tp FROM pts
)
SELECT a.model, a.split, a.fold, CAST(point AS INTEGER) AS point, threshold, CAST(fp AS BIGINT) AS fp,
  CAST(tp AS BIGINT) AS tp, {_ratio('fp', 'N', 'NULL')} AS fpr, {_ratio('tp', 'P', 'NULL')} AS tpr
FROM allp a JOIN tot t ON a.model = t.model AND a.split = t.split AND a.fold IS NOT DISTINCT FROM t.fold"""

ROC_AUC_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT model, split, fold, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg, auc FROM auc"""

YOUDEN_THRESHOLD_SQL = f"""{ROC_CURVE_SQL.split('SELECT a.model', 1)[0]}
SELECT a.model, a.split, a.fold, threshold, tp * 1.0 / P AS tpr, fp * 1.0 / N AS fpr,
  tp * 1.0 / P - fp * 1.0 / N AS j
FROM allp a JOIN tot t ON a.model = t.model AND a.split = t.split AND a.fold IS NOT DISTINCT FROM t.fold
WHERE P > 0 AND N > 0
QUALIFY row_number() OVER (PARTITION BY a.model, a.split, a.fold
                           ORDER BY CAST(tp AS HUGEINT) * N - CAST(fp AS HUGEINT) * P DESC, threshold DESC) = 1"""

_TEST_CTE = PREDICTIONS_CTE.replace(
    "FROM scored_applications WHERE probability IS NOT NULL",
    "FROM scored_applications WHERE probability IS NOT NULL AND split = 'test'")

_TEST_METRICS = f"""WITH {_TEST_CTE},
mm AS (
  SELECT cm.model, tn + fp + fn + tp AS n, {_ratio('tp + tn', 'tn + fp + fn + tp')} AS accuracy,
    {_ratio('tp', 'tp + fp')} AS precision, {_ratio('tp', 'tp + fn')} AS recall,
    {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1, auc.auc
  FROM cm JOIN auc ON cm.model = auc.model
)"""

MODEL_LEADERBOARD_SQL = f"""{_TEST_METRICS}
SELECT model, CAST(row_number() OVER (ORDER BY coalesce(auc, 0) DESC, model) AS INTEGER) AS rank,
  CAST(n AS BIGINT) AS n, accuracy, precision, recall, f1, auc FROM mm"""

AUC_GATE_SQL = f"""{_TEST_METRICS}
SELECT model, auc, coalesce(auc >= 0.75, false) AS passed FROM mm"""

SELECT_MODEL_SQL = f"""{_TEST_METRICS},
g AS (
  SELECT model, auc, coalesce(auc >= 0.75, false) AS passed,
    CASE WHEN starts_with(model, 'logistic_regression') THEN 3
         WHEN starts_with(model, 'decision_tree') THEN 2
         WHEN starts_with(model, 'random_forest') THEN 1 ELSE 0 END AS interpretability
  FROM mm
)
SELECT model, auc, passed, interpretability FROM g
ORDER BY passed DESC, CASE WHEN passed THEN interpretability ELSE 0 END DESC, coalesce(auc, 0) DESC, model
LIMIT 1"""

TUNING_GAIN_SQL = f"""{_TEST_METRICS}
SELECT t.model, d.model AS default_model, t.accuracy AS accuracy_tuned, d.accuracy AS accuracy_default,
  t.auc AS auc_tuned, d.auc AS auc_default, (t.auc - d.auc) * 100 AS auc_gain_points
FROM mm t JOIN mm d ON d.model = t.model || '_default'"""

CV_VS_TEST_SQL = f"""WITH {PREDICTIONS_CTE},
cv AS (
  SELECT model, count(DISTINCT fold) AS n_folds,
    CASE WHEN count(*) FILTER (WHERE auc IS NULL) = 0 THEN avg(auc) END AS cv_auc_mean,
    CASE WHEN count(*) FILTER (WHERE auc IS NULL) = 0 THEN stddev_pop(auc) END AS cv_auc_std
  FROM auc WHERE split = 'validation' GROUP BY model
),
te AS (SELECT model, auc AS test_auc FROM auc WHERE split = 'test'),
m AS (SELECT DISTINCT model FROM p)
SELECT m.model, CAST(coalesce(n_folds, 0) AS BIGINT) AS n_folds, cv_auc_mean, cv_auc_std, test_auc
FROM m LEFT JOIN cv ON m.model = cv.model LEFT JOIN te ON m.model = te.model"""

_VALID = """v AS (
  SELECT DISTINCT ON (score_id) *, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin
  FROM scored_applications WHERE probability >= 0 AND probability <= 1
)"""

CALIBRATION_BINS_SQL = f"""WITH {_VALID}
SELECT model, split, bin, count(*) AS n, avg(probability) AS mean_probability,
  avg(CASE WHEN true_label = 1 THEN 1.0 ELSE 0.0 END) AS good_rate
FROM v GROUP BY model, split, bin"""

SCORE_DRIFT_SQL = f"""WITH {_VALID},
m AS (SELECT *, CAST(date_trunc('month', scored_at) AS DATE) AS month FROM v),
t AS (SELECT model, month, count(*) AS n, row_number() OVER (PARTITION BY model ORDER BY month) AS nth FROM m GROUP BY model, month),
s AS (
  SELECT t.model, t.month, t.n, t.nth, b.bin,
    greatest((SELECT count(*) FROM m WHERE m.model = t.model AND m.month = t.month AND m.bin = b.bin) / t.n, 0.0001) AS share
  FROM t, (SELECT unnest(range(10)) AS bin) b
)
SELECT a.model, a.month, a.n, sum((a.share - e.share) * ln(a.share / e.share)) AS psi
FROM s a JOIN s e ON e.model = a.model AND e.bin = a.bin AND e.nth = 1 GROUP BY a.model, a.month, a.n"""

THRESHOLD_COST_CURVE_SQL = f"""WITH {_VALID},
p AS (SELECT model, split, probability AS threshold,
    count(*) FILTER (WHERE true_label = 0) AS bad, count(*) FILTER (WHERE true_label = 1) AS good
  FROM v GROUP BY ALL UNION ALL SELECT DISTINCT model, split, CAST('Infinity' AS DOUBLE), 0, 0 FROM v),
c AS (SELECT model, split, threshold,
    CAST(sum(bad) OVER (PARTITION BY model, split ORDER BY threshold DESC) AS BIGINT) AS fp,
    CAST(sum(good) OVER (PARTITION BY model, split)
      - sum(good) OVER (PARTITION BY model, split ORDER BY threshold DESC) AS BIGINT) AS fn FROM p),
t AS (SELECT *, CAST(fp * 1856 + fn * 116 AS DOUBLE) AS total_cost FROM c)
SELECT *, row_number() OVER (PARTITION BY model, split ORDER BY total_cost, threshold DESC) = 1 AS is_cheapest FROM t"""
