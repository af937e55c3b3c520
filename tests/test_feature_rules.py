"""Feature preparation, profiling and snapshot rules on small inputs."""

import pytest
from pyspark.sql import functions as F

from loanlens.operators import features as FE
from loanlens.operators import profile as P
from loanlens.sources.tables import fingerprint, read_version, save_version


def test_standardize_population_sd(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0), (10.0, 5.0)], "a double, c double")
    s = FE.fit_standardizer(df, ["a", "c"])
    assert s.scales["a"] == pytest.approx(3.491060, abs=1e-6)
    assert s.scales["c"] == 1.0
    out = FE.apply_standardizer(df, s).collect()
    assert all(r["c"] == 0.0 for r in out)


def test_fences_keep_nulls_and_values_on_fence(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 4.0, 10.0, None]], "a double")
    (f,) = FE.fit_fences(df, ["a"], k=1.5)
    assert (f.q1, f.q3) == (1.75, 5.5)
    probe = spark.createDataFrame([(f.upper,), (f.lower,), (None,), (f.upper + 1,)], "a double")
    kept = [r[0] for r in FE.remove_outliers_iqr(probe, [f]).collect()]
    assert kept == [f.upper, f.lower, None]
    capped = FE.winsorize_iqr(spark.createDataFrame([(100.0,), (None,)], "a double"), [f]).collect()
    assert capped[0][0] == pytest.approx(f.upper) and capped[1][0] is None


def test_derived_features_divide_safely(spark):
    df = spark.createDataFrame([(0.0, 100.0, 30.0, 2.0)], "duration double, amount double, age double, installment_rate double")
    r = FE.derive_features(df).first()
    assert r["amount_per_month"] is None and r["age_at_end"] == 30.0 and r["debt_burden"] == 0.0


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(v, 7.0) for v in [0.0, 1.0, 2.0, 3.0]], "x double, k double")
    h = {(r["column"], r["bin"]): r for r in P.histogram(df, ["x", "k"], 3).collect()}
    assert h[("x", 2)]["n"] == 2 and h[("x", 0)]["n"] == 1
    assert h[("k", 0)]["lo"] == 6.5 and h[("k", 2)]["hi"] == 7.5
    assert sum(h[("k", b)]["n"] for b in range(3)) == 4


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.1), (2.0, 4.1, 0.1), (3.0, 5.9, 0.1)], "a double, b double, c double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in P.correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert r[("a", "c")] is None and r[("c", "c")] is None
    assert r[("a", "b")] == pytest.approx(r[("b", "a")]) and r[("a", "a")] == pytest.approx(1.0)


def test_describe_matches_pandas(spark):
    import pandas as pd

    vals = [1.0, 2.0, 4.0, 10.0, None, 3.5]
    df = spark.createDataFrame([(v,) for v in vals], "a double")
    d = P.describe_numeric(df, ["a"]).first()
    s = pd.Series(vals, dtype="float64")
    assert d["count"] == s.count()
    assert (d["mean"], d["std"], d["q25"], d["q50"], d["q75"]) == pytest.approx(
        (s.mean(), s.std(), s.quantile(0.25), s.quantile(0.5), s.quantile(0.75)))


def test_fingerprint_laws(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 4.0)], "id long, v double")
    f = fingerprint(df).first()
    assert f["rows"] == 3
    assert fingerprint(df.repartition(3).orderBy(F.desc("id"))).first()["fingerprint"] == f["fingerprint"]
    assert fingerprint(df.union(df.limit(1))).first()["fingerprint"] != f["fingerprint"]
    moved = spark.createDataFrame([(1, None), (2, 2.0), (3, 4.0)], "id long, v double")
    assert fingerprint(moved).first()["fingerprint"] != f["fingerprint"]


def test_snapshot_is_write_once(spark, tmp_path):
    root = str(tmp_path / "snap")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    save_version(df, root, "v1")
    with pytest.raises(FileExistsError):
        save_version(df.limit(1), root, "v1")
    assert sorted(r[0] for r in read_version(spark, root, "v1").collect()) == [1, 2]
    with pytest.raises(FileNotFoundError):
        read_version(spark, root, "v9")
