"""Data-quality reports over the intake and its cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean as C
from ..operators import quality as Q
from ..operators.calibration import utc_day
from ..session import stage
from ..sources.raw import RAW_DATA_COLUMNS
from .cleaning import CLEAN_CTES, CREDIT_COLUMNS, clean_pipeline, cleaned_table
from .tables import load_as, load_raw, load_spec


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, data columns, text columns and missing cells of the raw intake."""
    raw = load_raw(spark, tables_dir)
    return Q.table_overview(raw, RAW_DATA_COLUMNS)


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per feature after parsing and the target check, before filling."""
    spec = load_spec(spark, tables_dir)
    raw = load_raw(spark, tables_dir, null_tokens=False)
    checked = C.filter_binary_target(C.parse_applications(raw, spec), spec.target)
    return Q.missing_report(checked, spec.features)


def imputation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_spec(spark, tables_dir)
    run = clean_pipeline(load_raw(spark, tables_dir, null_tokens=False), spec)
    return Q.imputation_report(spark, run.fills)


def domain_violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_spec(spark, tables_dir)
    run = clean_pipeline(load_raw(spark, tables_dir, null_tokens=False), spec)
    return Q.domain_violation_report(run.filled, spec.code_legal)


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_spec(spark, tables_dir)
    run = clean_pipeline(load_raw(spark, tables_dir, null_tokens=False), spec)
    return Q.duplicate_count(run.legal, spec.clean_columns)


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_spec(spark, tables_dir)
    return Q.outlier_report(cleaned_table(spark, tables_dir), spec.continuous, exact=True)


def approx_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """outlier_report with sketch quartiles (rank error at most 1/10000 of the
    rows) and exact counts against the reported fences."""
    spec = load_spec(spark, tables_dir)
    return Q.outlier_report(cleaned_table(spark, tables_dir), spec.continuous, exact=False)


def branch_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receiving branch: lines, valid targets, incomplete lines, lines with
    an illegal code, and cleaned rows whose id comes from the branch.

    Both sides are per-branch aggregates (map-side combined, so a branch with
    a large share of the lines costs no more than any other) joined on
    ``branch_id``.
    """
    spec = load_spec(spark, tables_dir)
    raw = load_raw(spark, tables_dir, null_tokens=False)
    run = clean_pipeline(raw, spec, keep=("branch_id",), persist=True)
    p = run.parsed
    incomplete = F.lit(False)
    for c in spec.features:
        incomplete = incomplete | F.col(c).isNull()
    illegal = F.lit(False)
    for c, legal in spec.code_legal.items():
        illegal = illegal | F.coalesce(~F.col(c).isin(*legal), F.lit(False))
    lines = p.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(C.is_binary(spec.target)).alias("valid_target"),
        F.count_if(incomplete).alias("incomplete"),
        F.count_if(illegal).alias("illegal_code"),
    )
    kept = run.clean.groupBy("branch_id").agg(F.count(F.lit(1)).alias("clean_rows"))
    summary = lines.join(kept, "branch_id", "left").select(
        "branch_id", "lines", "valid_target", "incomplete", "illegal_code",
        F.coalesce(F.col("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"))
    try:
        return stage(summary, spark, "branch-quality")  # a row for each branch
    finally:
        run.release()


def intake_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from submission to loading per UTC day of submission and branch, and
    the share of lines that took over a day."""
    micros = F.unix_micros("loaded_at") - F.unix_micros("received_at")
    hours = 3_600_000_000
    columns = "branch_id long, received_at timestamp, loaded_at timestamp"
    lines = load_as(spark, tables_dir, "loan_applications", columns).select(
        utc_day("received_at").alias("day"), "branch_id", micros.alias("m"))
    return lines.groupBy("day", "branch_id").agg(
        F.count(F.lit(1)).alias("lines"), (F.avg("m") / hours).alias("mean_hours"),
        (F.percentile("m", F.lit(0.5)) / hours).alias("median_hours"), (F.max("m") / hours).alias("max_hours"),
        (100 * F.count_if(F.col("m") > 24 * hours) / F.count(F.lit(1))).alias("late_pct"))


INTAKE_LATENCY_SQL = """SELECT CAST(received_at AS DATE) AS day, branch_id, count(*) AS lines,
  avg(m) / 3.6e9 AS mean_hours, median(m) / 3.6e9 AS median_hours, max(m) / 3.6e9 AS max_hours,
  100.0 * count(*) FILTER (WHERE m > 86400000000) / count(*) AS late_pct
FROM (SELECT *, epoch_us(loaded_at) - epoch_us(received_at) AS m FROM loan_applications) GROUP BY ALL"""


# ------------------------------------------------------------------ SQL statements
# DuckDB statements over ``loan_applications`` stating what the reports
# return on the credit column set; the tests compare the jobs with them.

_FEATS = [c for _, c, _ in CREDIT_COLUMNS]
_CONT = [c for _, c, v in CREDIT_COLUMNS if v is None]
_CODES = [(c, v) for _, c, v in CREDIT_COLUMNS if v is not None]
_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
           "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
_RAW = [r for r, _, _ in CREDIT_COLUMNS] + ["kredit", "mixed_type_col"]
_TOKEN_LIST = ", ".join("'" + t + "'" for t in _TOKENS)

TABLE_OVERVIEW_SQL = f"""SELECT count(*) AS rows, CAST(22 AS INTEGER) AS n_columns,
  CAST(22 AS INTEGER) AS n_string_columns,
  CAST({' + '.join(f'count(*) FILTER (WHERE "{c}" IS NULL OR "{c}" IN ({_TOKEN_LIST}))' for c in _RAW)}
    AS BIGINT) AS missing_cells
FROM loan_applications"""

MISSING_REPORT_SQL = f"""WITH {CLEAN_CTES}, l AS (
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS missing, count(*) AS n FROM checked"
    for c in _FEATS) + """)
SELECT "column", CAST(missing AS BIGINT) AS missing, 100.0 * missing / n AS missing_pct FROM l WHERE missing > 0"""

IMPUTATION_REPORT_SQL = f"""WITH {CLEAN_CTES}, l AS (
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{'median' if c in _CONT else 'mode'}' AS strategy, "
    f"(SELECT {c} FROM fills) AS fill_value, (SELECT count(*) FROM checked WHERE {c} IS NULL) AS cells_filled"
    for c in _FEATS) + """)
SELECT "column", strategy, CAST(fill_value AS DOUBLE) AS fill_value, CAST(cells_filled AS BIGINT) AS cells_filled
FROM l WHERE cells_filled > 0"""

DOMAIN_VIOLATION_REPORT_SQL = f"""WITH {CLEAN_CTES}, ch AS (
  SELECT CASE {' '.join(f"WHEN NOT coalesce({c} IN ({', '.join(str(x) for x in v)}), false) THEN '{c}'" for c, v in _CODES)} END AS "column",
    CASE {' '.join(f"WHEN NOT coalesce({c} IN ({', '.join(str(x) for x in v)}), false) THEN {c}" for c, v in _CODES)} END AS illegal_value
  FROM imputed
)
SELECT "column", CAST(illegal_value AS DOUBLE) AS illegal_value, count(*) AS rows FROM ch
WHERE "column" IS NOT NULL GROUP BY ALL"""

DUPLICATE_COUNT_SQL = f"""WITH {CLEAN_CTES}
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT {', '.join(_FEATS + ['credit_risk'])} FROM legal)) AS BIGINT) AS distinct_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(_FEATS + ['credit_risk'])} FROM legal)) AS BIGINT) AS duplicates
FROM legal"""

OUTLIER_REPORT_SQL = f"""WITH {CLEAN_CTES}, l AS (
""" + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM clean" for c in _CONT) + """),
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, count(*) AS n
      FROM l GROUP BY "column"),
f AS (SELECT q.*, k, q3 - q1 AS iqr, q1 - k * (q3 - q1) AS lower, q3 + k * (q3 - q1) AS upper
      FROM q, (VALUES (1.5), (3.0)) t(k))
SELECT f."column", CAST(k AS DOUBLE) AS k, q1, q3, iqr, lower, upper,
  count(*) FILTER (WHERE value < lower) AS n_low, count(*) FILTER (WHERE value > upper) AS n_high,
  count(*) FILTER (WHERE value < lower OR value > upper) AS n_outliers,
  100.0 * count(*) FILTER (WHERE value < lower OR value > upper) / n AS pct
FROM f JOIN l USING ("column") GROUP BY f."column", k, q1, q3, iqr, lower, upper, n"""

_INCOMPLETE = " OR ".join(f"{c} IS NULL" for c in _FEATS)
_ILLEGAL = " OR ".join(f"NOT coalesce({c} IN ({', '.join(str(x) for x in v)}), true)" for c, v in _CODES)

BRANCH_QUALITY_SUMMARY_SQL = f"""WITH {CLEAN_CTES.replace('SELECT min(application_id) AS application_id,', 'SELECT min(application_id) AS application_id, arg_min(branch_id, application_id) AS branch_id,')},
b AS (
  SELECT branch_id, count(*) AS lines, count(*) FILTER (WHERE credit_risk IN (0, 1)) AS valid_target,
    count(*) FILTER (WHERE {_INCOMPLETE}) AS incomplete, count(*) FILTER (WHERE {_ILLEGAL}) AS illegal_code
  FROM parsed GROUP BY branch_id
),
c AS (SELECT branch_id, count(*) AS clean_rows FROM clean GROUP BY branch_id)
SELECT b.branch_id, CAST(lines AS BIGINT) AS lines, CAST(valid_target AS BIGINT) AS valid_target,
  CAST(incomplete AS BIGINT) AS incomplete, CAST(illegal_code AS BIGINT) AS illegal_code,
  CAST(coalesce(clean_rows, 0) AS BIGINT) AS clean_rows
FROM b LEFT JOIN c ON b.branch_id = c.branch_id"""
