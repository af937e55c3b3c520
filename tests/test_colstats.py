"""Per-column statistics from value counts against brute-force answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators.colstats import column_stats
from loanlens.operators.models import median_table

ROWS = [  # a, b, keep
    (1.0, 3.0, True), (2.0, 3.0, True), (2.0, None, True), (10.0, 1.0, True),
    (None, 1.0, True), (7.0, 2.0, False), (2.0, 2.0, False), (-0.5, 1.0, True),
]
SCHEMA = "a double, b double, keep boolean"


def brute(values, probs):
    x = np.array([v for v in values if v is not None], dtype=float)
    return tuple(float(np.quantile(x, p)) for p in probs) if len(x) else None


def brute_mode(values):
    x = [v for v in values if v is not None]
    if not x:
        return None
    best = max(x.count(v) for v in set(x))
    return min(v for v in set(x) if x.count(v) == best)


@pytest.mark.parametrize("filtered", [False, True])
def test_matches_brute_force(spark, filtered):
    df = spark.createDataFrame(ROWS, SCHEMA)
    probs = (0.0, 0.25, 0.5, 0.9, 1.0)
    rows = [r for r in ROWS if r[2] or not filtered]
    per, n = column_stats(df, ["a", "b"], probs=probs, mode=True,
                          where=F.col("keep") if filtered else None)
    assert n == len(ROWS)
    for i, c in enumerate(["a", "b"]):
        vals = [r[i] for r in rows]
        assert per[c].rows == len(rows)
        assert per[c].nulls == sum(v is None for v in vals)
        assert per[c].quantiles == pytest.approx(brute(vals, probs))
        assert per[c].mode == brute_mode(vals)


def test_all_null_and_empty(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 1.0)], "a double, b double")
    per, n = column_stats(df, ["a", "b"], probs=(0.5,), mode=True)
    assert n == 2 and per["a"].quantiles is None and per["a"].mode is None and per["a"].nulls == 2
    assert per["b"].quantiles == (1.0,) and per["b"].mode == 1.0
    empty, n = column_stats(df.filter("false"), ["a"], probs=(0.5,))
    assert n == 0 and empty["a"].quantiles is None and empty["a"].rows == 0


def test_median_table_lists_every_column(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["feature"]: (r["median"], r["n_missing"]) for r in median_table(df, ["a", "b"]).collect()}
    assert got["a"] == (pytest.approx(brute([r[0] for r in ROWS], (0.5,))[0]), 1)
    assert got["b"] == (pytest.approx(brute([r[1] for r in ROWS], (0.5,))[0]), 1)
    none = {r["feature"]: (r["median"], r["n_missing"])
            for r in median_table(df.filter("false"), ["a", "b"]).collect()}
    assert none == {"a": (None, 0), "b": (None, 0)}


def test_close_values_of_any_size_are_told_apart(spark):
    """Values nearer to each other than a first bucket, and negative, tiny and huge ones."""
    rng = np.random.default_rng(4)
    x = np.concatenate([1 + rng.random(3000) * 1e-9, -5 - rng.random(2000) * 1e-13, [0.0, -0.0, 5e-324, -1e308, 1e308], np.full(500, 7.25)])
    df = spark.createDataFrame([(float(v), float(-v)) for v in rng.permutation(x)], "a double, b double").repartition(5)
    probs = (0.0, 0.01, 0.3, 0.5, 0.77, 0.95, 1.0)
    per, _ = column_stats(df, ["a", "b"], probs=probs)
    for c, sign in (("a", 1), ("b", -1)):
        assert per[c].quantiles == pytest.approx([np.quantile(sign * x, p) for p in probs], rel=1e-15)
