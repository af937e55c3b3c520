"""Exploratory reports over the cleaned applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile as P
from ..operators.features import derive_features, DERIVED
from ..operators.features import apply_standardizer, fit_standardizer
from .cleaning import CLEAN_CTES, CREDIT_COLUMNS, cleaned, cleaned_table
from .tables import load_spec


def clean_class_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good and bad applicants differ after cleaning: count, share and the
    mean of each continuous feature per class."""
    spec = load_spec(spark, tables_dir)
    return P.class_profile(cleaned(spark, tables_dir), spec.target, spec.continuous)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_spec(spark, tables_dir)
    return P.class_distribution(cleaned(spark, tables_dir), spec.target)


def class_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_spec(spark, tables_dir)
    return P.class_means(cleaned(spark, tables_dir), spec.target, spec.continuous)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_spec(spark, tables_dir)
    return P.describe_numeric(cleaned(spark, tables_dir), spec.clean_columns, exact=True)


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """describe_numeric with sketch quartiles (rank error at most 1/10000 of
    the rows), for tables too large for exact quantiles."""
    spec = load_spec(spark, tables_dir)
    return P.describe_numeric(cleaned(spark, tables_dir), spec.clean_columns, exact=False)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_spec(spark, tables_dir)
    return P.value_counts(cleaned(spark, tables_dir), spec.codes + (spec.target,))


def histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    spec = load_spec(spark, tables_dir)
    return P.histogram(cleaned_table(spark, tables_dir), spec.continuous, bins)


def histogram_by_class(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    spec = load_spec(spark, tables_dir)
    return P.histogram(cleaned_table(spark, tables_dir), spec.continuous, bins, by=spec.target)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_spec(spark, tables_dir)
    return P.correlation_pairs(cleaned_table(spark, tables_dir), spec.clean_columns, ordered=True)


def target_correlation(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    spec = load_spec(spark, tables_dir)
    return P.target_correlation(cleaned(spark, tables_dir), spec.features, spec.target, top)


def collinear_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Feature pairs with |r| above the threshold, the three derived features
    (amount per month, age at the end of the loan, debt burden) included."""
    spec = load_spec(spark, tables_dir)
    df = derive_features(cleaned_table(spark, tables_dir))
    return P.collinear_pairs(df, spec.features + DERIVED, threshold)


def boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = load_spec(spark, tables_dir)
    df = cleaned_table(spark, tables_dir)
    return P.boxplot_stats(df, spec.continuous)


def scaling_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments of each feature before and after standardization over all rows."""
    spec = load_spec(spark, tables_dir)
    df = cleaned_table(spark, tables_dir)
    scaler = fit_standardizer(df, spec.features)
    before = P.moments(df, spec.features).withColumn("stage", F.lit("before"))
    after = P.moments(apply_standardizer(df, scaler), spec.features).withColumn("stage", F.lit("after"))
    return before.unionByName(after).select("stage", "column", "mean", "std", "min", "max")


# ------------------------------------------------------------------ SQL statements
# DuckDB statements over ``loan_applications`` stating what the reports
# return on the credit column set; the tests compare the jobs with them.

_FEATS = [c for _, c, _ in CREDIT_COLUMNS]
_CONT = [c for _, c, v in CREDIT_COLUMNS if v is None]
_CODES = [c for _, c, v in CREDIT_COLUMNS if v is not None]
_ALL = _FEATS + ["credit_risk"]


def _long(cols, source="clean", extra=()) -> str:
    """Rows (column, value) of ``cols`` of ``source`` as doubles, nulls kept."""
    ex = "".join(f", {e}" for e in extra)
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value{ex} FROM {source}" for c in cols)


CLEAN_CLASS_PROFILE_SQL = f"""WITH {CLEAN_CTES}
SELECT credit_risk, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
  {', '.join(f'avg({c}) AS mean_{c}' for c in _CONT)}
FROM clean GROUP BY credit_risk"""

CLASS_DISTRIBUTION_SQL = f"""WITH {CLEAN_CTES}
SELECT credit_risk, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM clean GROUP BY credit_risk"""

CLASS_MEANS_SQL = f"""WITH {CLEAN_CTES}, l AS ({_long(_CONT, extra=('credit_risk',))})
SELECT credit_risk, "column", avg(value) AS mean FROM l GROUP BY credit_risk, "column\""""

DESCRIBE_NUMERIC_SQL = f"""WITH {CLEAN_CTES}, l AS ({_long(_ALL)})
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
  quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY "column\""""

VALUE_COUNTS_SQL = f"""WITH {CLEAN_CTES}, l AS ({_long(_CODES + ['credit_risk'])})
SELECT "column", value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY "column", value"""


def _histogram_sql(bins: int, by_class: bool) -> str:
    g = ("credit_risk",) if by_class else ()
    gk = "".join(f"{x}, " for x in g)
    return f"""WITH {CLEAN_CTES}, l AS ({_long(_CONT, extra=g)}),
r AS (
  SELECT {gk}"column", CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS a,
    CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS b,
    quantile_cont(value, 0.5) AS median
  FROM l WHERE value IS NOT NULL GROUP BY {gk}"column"
),
c AS (
  SELECT {''.join(f'l.{x}, ' for x in g)}l."column",
    CAST(least(floor((value - a) * {bins} / (b - a)), {bins - 1}) AS INTEGER) AS bin, count(*) AS n
  FROM l JOIN r USING ({gk}"column") WHERE value IS NOT NULL GROUP BY ALL
)
SELECT {''.join(f'r.{x}, ' for x in g)}r."column", CAST(s.bin AS INTEGER) AS bin,
  a + s.bin * (b - a) / {bins} AS lo, a + (s.bin + 1) * (b - a) / {bins} AS hi,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n, median
FROM r CROSS JOIN (SELECT range AS bin FROM range({bins})) s
LEFT JOIN c ON {''.join(f'c.{x} = r.{x} AND ' for x in g)}c."column" = r."column" AND c.bin = s.bin"""


HISTOGRAM_SQL = _histogram_sql(30, False)
HISTOGRAM_BY_CLASS_SQL = _histogram_sql(20, True)


def _corr(a: str, b: str) -> str:
    r = f"corr({a}, {b})"
    return f"CASE WHEN isnan({r}) OR var_pop({a}) = 0 OR var_pop({b}) = 0 THEN NULL ELSE {r} END"


CORRELATION_MATRIX_SQL = f"WITH {CLEAN_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"(SELECT {_corr(a, b)} FROM clean WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS r"
    for a in _ALL for b in _ALL)

TARGET_CORRELATION_SQL = f"""WITH {CLEAN_CTES}, r AS (
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", (SELECT {_corr(c, 'credit_risk')} FROM clean) AS r" for c in _FEATS
) + """)
SELECT CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, "column") AS INTEGER) AS rank, "column", r
FROM r QUALIFY rank <= 10"""

_DERIVED_SQL = ("CASE WHEN duration = 0 THEN NULL ELSE amount / duration END AS amount_per_month, "
                "age + duration / 12.0 AS age_at_end, installment_rate * duration AS debt_burden")
_WITH_DERIVED = _FEATS + ["amount_per_month", "age_at_end", "debt_burden"]

COLLINEAR_PAIRS_SQL = f"""WITH {CLEAN_CTES}, d AS (SELECT *, {_DERIVED_SQL} FROM clean), p AS (
""" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"(SELECT {_corr(a, b)} FROM d WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS r"
    for i, a in enumerate(_WITH_DERIVED) for b in _WITH_DERIVED[i + 1:]
) + """)
SELECT col_a, col_b, r, abs(r) AS abs_r FROM p WHERE abs(r) > 0.8"""

BOXPLOT_STATS_SQL = f"""WITH {CLEAN_CTES}, l AS ({_long(_CONT)}),
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3 FROM l GROUP BY "column")
SELECT q."column", q1, median, q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
  max(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_fliers
FROM l JOIN q USING ("column") GROUP BY q."column", q1, median, q3"""

SCALING_PROFILE_SQL = f"""WITH {CLEAN_CTES}, l AS ({_long(_FEATS)}),
m AS (SELECT "column", avg(value) AS mu,
        CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS sd
      FROM l GROUP BY "column")
SELECT 'before' AS stage, "column", avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  max(value) AS max FROM l GROUP BY "column"
UNION ALL
SELECT 'after', "column", avg((value - mu) / sd), stddev_samp((value - mu) / sd),
  min((value - mu) / sd), max((value - mu) / sd)
FROM l JOIN m USING ("column") GROUP BY "column\""""
