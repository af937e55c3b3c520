"""Cleaning rules on small hand-made inputs."""

import os

import pytest
from pyspark.sql import functions as F

from loanlens.functions.text import parse_cell, strip_unicode
from loanlens.operators import clean as C
from loanlens.sources.raw import NA_TOKENS, RAW_SCHEMA, read_raw_applications
from loanlens.spec import ColumnSpec


def _parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(parse_cell("s")).collect()]


def test_numbers_parse(spark):
    got = _parse(spark, [" 1.0 ", "1e3", "+2", ".5", "5.", "04", "\t4 ", " 7.5e-1 "])
    assert got == [1.0, 1000.0, 2.0, 0.5, 5.0, 4.0, 4.0, 0.75]


def test_non_numbers_are_null(spark):
    got = _parse(spark, ["", "?", "nan", "NaN", "inf", "1d", "1f", "0x1p3", "1,000", "1_000",
                         "1 234", "error", "-", "k.A.", None, "1e999", "."])
    assert got == [None] * len(got)


def test_strip_keeps_null_and_inner_space(spark):
    df = spark.createDataFrame([("\t a b  ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_unicode("s")).collect()] == ["a b", None]


def test_read_nulls_tokens_exactly(spark, tmp_path):
    tokens = list(NA_TOKENS)
    kept = ["?", " NA ", "na", "0"]
    rows = [(i, 1, None, None, "f", *( [t] + [None] * 21)) for i, t in enumerate(tokens + kept)]
    path = str(tmp_path / "raw")
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(path)
    got = read_raw_applications(spark, path).orderBy("application_id").select("laufkont").collect()
    assert [r[0] for r in got] == [None] * len(tokens) + kept


def test_missing_input_fails_clearly(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_raw_applications(spark, str(tmp_path / "absent.parquet"))


def test_fill_values(spark):
    df = spark.createDataFrame(
        [(1.0, 3.0, None), (2.0, 3.0, None), (4.0, 1.0, None), (10.0, 1.0, None), (None, None, None)],
        "a double, b double, c double")
    stats = {s.column: s for s in C.fit_fill_values(df, ["a"], ["b", "c"])}
    assert stats["a"].value == 3.0 and stats["a"].nulls == 1
    assert stats["b"].value == 1.0  # tie between 3 and 1 goes to the smaller
    assert stats["c"].value == 0.0  # all-null code column is filled with 0
    filled = C.apply_fill_values(df, list(stats.values()))
    assert filled.filter(F.col("a").isNull() | F.col("b").isNull()).count() == 0


def test_all_null_continuous_removes_every_row(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    stats = C.fit_fill_values(df, ["a"], ["b"])
    assert C.apply_fill_values(df, stats).count() == 0


def test_dedupe_keeps_smallest_id(spark):
    df = spark.createDataFrame([(7, 1.0, 2.0), (3, 1.0, 2.0), (5, 1.0, 3.0)], "application_id long, x double, y double")
    got = sorted(tuple(r) for r in C.drop_duplicate_rows(df, ["x", "y"]).collect())
    assert got == [(3, 1.0, 2.0), (5, 1.0, 3.0)]


def test_target_checks_differ_on_padded_decimal(spark):
    df = spark.createDataFrame([(1, "1.00"), (2, " 1 "), (3, "1.0"), (4, "2"), (5, None)], "application_id long, t string")
    numeric = C.filter_binary_target(df.withColumn("t", parse_cell("t")), "t")
    tokens = C.filter_target_tokens(df, "t")
    assert sorted(r[0] for r in numeric.collect()) == [1, 2, 3]
    assert sorted(r[0] for r in tokens.collect()) == [2, 3]


def test_domain_filter_treats_null_as_illegal(spark):
    df = spark.createDataFrame([(1.0,), (7.0,), (None,)], "purpose double")
    kept = C.filter_domains(df, {"purpose": (0.0, 1.0, 8.0)})
    assert [r[0] for r in kept.collect()] == [1.0]


def test_clean_job_counts_each_step(spark, small_dir):
    from loanlens.plans.cleaning import clean_applications_job

    out, steps = clean_applications_job(spark, small_dir)
    assert [s[0] for s in steps] == ["read", "target check", "imputation", "domain filter", "deduplication"]
    assert steps[-1][2] == out.count()
    assert all(b >= a for _, b, a in steps)
    assert os.path.basename(small_dir) == "sf0.001"


def test_applications_parse_like_single_cells(spark):
    # Made-up cells: numbers, near-numbers, every kind of white space and bytes that are no text.
    cells = [" 1.0 ", "1e3", "+2", ".5", "5.", "04", "-0", "　 7.5e-1\u0085", "1\n", "4.9e-324", "1" * 40, "١", "", "?", "nan", "inf",
             "1d", "0x1p3", "1,000", "1 2", "1\n2", None, "1e999", ".", "0.1", " 0.1", "1.0"]
    spec = ColumnSpec(("a", "y"), {"a": "amount", "y": "good"}, {"a": "continuous", "y": "target"}, {"good": (0.0, 1.0)})
    raw = spark.createDataFrame([(i, v) for i, v in enumerate(cells)], "application_id long, a string")
    raw = raw.unionByName(spark.range(1).selectExpr("99L AS application_id", "CAST(X'31FF' AS STRING) AS a")).withColumn("y", F.col("a"))
    parsed = C.parse_applications(raw, spec, keep=("application_id", "a"))
    got = parsed.select("amount", "good", parse_cell("a").alias("want")).collect()
    assert len(got) == len(cells) + 1
    assert [(repr(r[0]), repr(r[1])) for r in got] == [(repr(r["want"]),) * 2 for r in got]
    # One parser call for each cell, also below a filter on the parsed value.
    plan = C.filter_binary_target(parsed, "good")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
