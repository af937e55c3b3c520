"""Exact-size splits, folds and weights."""

import pytest
from pyspark.sql import functions as F

from loanlens.operators import sampling as S


def test_quota_matches_known_split():
    q = S.test_quota({0: 256, 1: 590}, 0.2)
    assert q == {0: 51, 1: 119}


def _table(spark, n=3000):
    # Made-up keys with a 30/70 class mix.
    return spark.range(n).select(
        (F.col("id") * 7919 + 13).alias("application_id"),
        (F.col("id") % 10 >= 3).cast("int").alias("credit_risk"))


def test_holdout_split_exact_and_partition_free(spark):
    df = _table(spark)
    a = S.holdout_split(df, "credit_risk", 0.2, 42)
    b = S.holdout_split(df.repartition(7).orderBy(F.rand(1)), "credit_risk", 0.2, 42)
    counts = {(r[0], r[1]): r[2] for r in a.groupBy("split", "credit_risk").count().collect()}
    assert counts[("test", 0)] + counts[("test", 1)] == 600
    quota = S.test_quota({0: 900, 1: 2100}, 0.2)
    assert counts[("test", 0)] == quota[0] and counts[("test", 1)] == quota[1]
    ta = {r[0] for r in a.filter("split = 'test'").select("application_id").collect()}
    tb = {r[0] for r in b.filter("split = 'test'").select("application_id").collect()}
    assert ta == tb
    other = {r[0] for r in S.holdout_split(df, "credit_risk", 0.2, 0).filter("split = 'test'")
             .select("application_id").collect()}
    assert other != ta  # the seed is honoured, 0 included


def test_unstratified_split_size(spark):
    df = _table(spark, 1001)
    got = S.holdout_split(df, None, 0.2, 42).filter("split = 'test'").count()
    assert got == 201


def test_folds_balanced_and_partition_free(spark):
    df = _table(spark, 2003)
    f = S.stratified_folds(df, "credit_risk", 5, 42)
    g = S.stratified_folds(df.repartition(5), "credit_risk", 5, 42)
    sizes = {}
    for r in f.groupBy("credit_risk", "fold").count().collect():
        sizes.setdefault(r[0], []).append(r[2])
    for v in sizes.values():
        assert len(v) == 5 and max(v) - min(v) <= 1
    a = {(r[0], r[1]) for r in f.select("application_id", "fold").collect()}
    b = {(r[0], r[1]) for r in g.select("application_id", "fold").collect()}
    assert a == b
    with pytest.raises(ValueError):
        S.stratified_folds(df, "credit_risk", 11)


def test_balanced_weights_sum_to_half(spark):
    df = _table(spark, 1000)
    w = S.balanced_weights(df, "credit_risk").groupBy("credit_risk").agg(F.sum("weight")).collect()
    assert all(abs(r[1] - 500.0) < 1e-9 for r in w)
