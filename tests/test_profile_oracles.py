"""Cleaning and exploratory reports against their DuckDB statements."""

import pytest

from loanlens.plans import cleaning, profiling
from oracle import assert_same

CASES = [
    (cleaning.clean_applications, cleaning.CLEAN_APPLICATIONS_SQL),
    (cleaning.cleaning_summary, cleaning.CLEANING_SUMMARY_SQL),
    (profiling.clean_class_profile, profiling.CLEAN_CLASS_PROFILE_SQL),
    (profiling.class_distribution, profiling.CLASS_DISTRIBUTION_SQL),
    (profiling.class_means, profiling.CLASS_MEANS_SQL),
    (profiling.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.histogram, profiling.HISTOGRAM_SQL),
    (profiling.histogram_by_class, profiling.HISTOGRAM_BY_CLASS_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.target_correlation, profiling.TARGET_CORRELATION_SQL),
    (profiling.collinear_pairs, profiling.COLLINEAR_PAIRS_SQL),
    (profiling.boxplot_stats, profiling.BOXPLOT_STATS_SQL),
    (profiling.scaling_profile, profiling.SCALING_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir, rel=1e-6, abs_=1e-7)


def test_odd_rows_clean_to_one_complete_row_per_id(spark, odd_dir):
    # The odd tables shuffle the spec rows and leave one code without legal
    # values; cleaning must still give one complete row per application.
    from pyspark.sql import functions as F

    df = cleaning.clean_applications(spark, odd_dir)
    n = df.count()
    assert n > 0
    assert df.select("application_id").distinct().count() == n
    nulls = df.select([F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    assert all(v == 0 for v in nulls)
    assert df.columns[0] == "application_id" and df.columns[-1] == "credit_risk"
    assert df.columns[1:4] == ["checking_account", "duration", "credit_history"]
