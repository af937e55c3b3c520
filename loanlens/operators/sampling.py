"""Reproducible sampling: exact-size stratified and plain holdout splits,
stratified cross-validation folds and balancing class weights.

Rows are ordered by a seeded 64-bit hash of their key, so the result depends
only on the seed and the keys, never on partitioning or row order.  The holdout
split needs no shuffle of the rows: the hash range is cut into buckets, bucket
counts per class (a small table) locate the bucket holding each class's cut,
and only that bucket's rows are ranked to find the exact cut-off hash.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_ALL = "__all__"


def seeded_hash(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(id_col))


def _bucket_bits(n: int, per_bucket: int = 2000, max_bits: int = 20) -> int:
    if n <= per_bucket:
        return 0
    return min(max_bits, math.ceil(math.log2(n / per_bucket)))


def class_counts(df: DataFrame, label: str | None) -> dict:
    """Rows per class (one record per class, so a handful of rows)."""
    if label is None:
        return {_ALL: df.count()}
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def test_quota(counts: dict, test_size: float) -> dict:
    """Test rows per class: test gets ceil(test_size * n) rows in all; train's
    n - that many rows are shared in proportion to class sizes by largest
    remainder (ties broken by class value); each class's other rows are test."""
    n = sum(counts.values())
    n_test = math.ceil(Fraction(str(test_size)) * n)
    n_train = n - n_test
    exact = {c: Fraction(n_train * k, n) if n else Fraction(0) for c, k in counts.items()}
    train = {c: math.floor(v) for c, v in exact.items()}
    left = n_train - sum(train.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - train[c]), str(c)))
    for c in order[:left]:
        train[c] += 1
    return {c: counts[c] - train[c] for c in counts}


def _label_match(label: str | None, value) -> Column:
    return F.lit(True) if label is None else (F.col(label) == F.lit(value))


def holdout_split(df: DataFrame, label: str | None, test_size: float = 0.2, seed: int = 42,
                  id_col: str = "application_id", out: str = "split") -> DataFrame:
    """Add ``out`` = 'test' for exactly the quota of each class (the rows with
    the smallest seeded hashes) and 'train' for the rest."""
    counts = class_counts(df, label)
    quota = test_quota(counts, test_size)
    bits = _bucket_bits(max(counts.values()) if counts else 0)
    h = seeded_hash(id_col, seed)
    keyed = df.select(F.lit(_ALL).alias("_c") if label is None else F.col(label).alias("_c"),
                      h.alias("_h"), F.col(id_col).alias("_id"))
    keyed = keyed.withColumn("_b", F.shiftright("_h", 64 - bits) if bits else F.lit(0))
    per_bucket = keyed.groupBy("_c", "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_c").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = per_bucket.select("_c", "_b", "_n", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    need = [(c, q) for c, q in quota.items() if q > 0]
    cond = F.lit(False)
    if need:
        want = F.create_map(*[x for c, q in need for x in (F.lit(c), F.lit(q))])
        boundary = cum.filter((F.col("_before") < want[F.col("_c")])
                              & (F.col("_before") + F.col("_n") >= want[F.col("_c")]))
        bound = {r["_c"]: (r["_b"], quota[r["_c"]] - r["_before"])
                 for r in boundary.select("_c", "_b", "_before").collect()}
        pick = F.lit(False)
        for c, (b, _) in bound.items():
            pick = pick | ((F.col("_c") == F.lit(c)) & (F.col("_b") == F.lit(b)))
        rank = Window.partitionBy("_c").orderBy("_h", "_id")
        edge = keyed.filter(pick).select("_c", "_h", "_id", F.row_number().over(rank).alias("_r"))
        kth = F.create_map(*[x for c, (_, k) in bound.items() for x in (F.lit(c), F.lit(k))])
        cut = {r["_c"]: (r["_h"], r["_id"]) for r in edge.filter(F.col("_r") == kth[F.col("_c")]).collect()}
        for c, (hc, ic) in cut.items():
            at_or_below = (h < F.lit(hc)) | ((h == F.lit(hc)) & (F.col(id_col) <= F.lit(ic)))
            cond = cond | (_label_match(label, c) & at_or_below)
    return df.withColumn(out, F.when(cond, F.lit("test")).otherwise(F.lit("train")))


def stratified_folds(df: DataFrame, label: str | None, k: int = 5, seed: int = 42,
                     id_col: str = "application_id", out: str = "fold") -> DataFrame:
    """Add ``out`` in 0..k-1: within each class, rows ranked by seeded hash get
    folds round-robin, so fold sizes differ by at most one.

    The rank is bucket offset (from a small per-class, per-bucket count table,
    joined back by adaptive execution as a broadcast when small) plus the rank
    inside the bucket, so no window spans a whole class.
    """
    if not 2 <= k <= 10:
        raise ValueError(f"fold count must be between 2 and 10, got {k}")
    n = df.count()
    bits = _bucket_bits(n)
    cls = F.lit(_ALL) if label is None else F.col(label)
    keyed = df.withColumn("_c", cls).withColumn("_h", seeded_hash(id_col, seed))
    keyed = keyed.withColumn("_b", F.shiftright("_h", 64 - bits) if bits else F.lit(0).cast("long"))
    per_bucket = keyed.groupBy("_c", "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_c").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_c", "_b", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    inner = Window.partitionBy("_c", "_b").orderBy("_h", F.col(id_col))
    ranked = keyed.join(offsets, ["_c", "_b"]).withColumn(
        out, ((F.col("_off") + F.row_number().over(inner) - 1) % k).cast("int"))
    return ranked.drop("_c", "_h", "_b", "_off")


def balanced_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """weight = n / (classes * rows of the row's class); each class sums to
    n / classes."""
    counts = class_counts(df, label)
    n, k = sum(counts.values()), len(counts)
    expr = F.lit(None).cast("double")
    for c, m in counts.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(n / (k * m))).otherwise(expr)
    return df.withColumn(out, expr)


def split_summary(df: DataFrame, label: str, n_features: int, split: str = "split") -> DataFrame:
    """Rows per split and class with shares of the split and of all rows."""
    agg = df.groupBy(split, label).agg(F.count(F.lit(1)).alias("n"))
    per_split = F.sum("n").over(Window.partitionBy(split))
    total = F.sum("n").over(Window.partitionBy())  # over the few aggregated rows
    return agg.select(split, label, "n", (F.col("n") * 100.0 / per_split).alias("pct_of_split"),
                      (F.col("n") * 100.0 / total).alias("pct_of_all"),
                      F.lit(int(n_features)).alias("n_features"))
