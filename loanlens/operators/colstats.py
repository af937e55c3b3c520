"""Exact per-column statistics of many columns at once, from value counts.

The columns are unpivoted to (column, value) pairs and counted by a hash
aggregate with map-side combine, so repeated values collapse before the
shuffle.  Quantiles are selected by counting: values fall into ordered
buckets of at most ``FINE`` for each power of two, running totals show which
buckets hold the wanted ranks, and only a bucket with several different values
is counted again in finer ones.  So no task holds a column's distinct values,
and the driver reads a few buckets for each column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets in a power of two, and parts of a bucket that is counted again.
FINE = 1 << 16


@dataclass(frozen=True)
class ColumnStats:
    rows: int  # rows counted (those where the filter held)
    nulls: int
    quantiles: tuple | None  # one value per requested probability, None if all null
    mode: float | None  # most frequent value, ties to the smallest


def values_long(df: DataFrame, columns, where: Column | None = None) -> DataFrame:
    """``(c, v, n)``: each row's column names and values (nulls included), ``n`` being 1.

    With ``where``, each row where it fails contributes one pair with a null
    column name instead, so one pass also counts the skipped rows.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v"))
                      for c in columns])
    if where is not None:
        skipped = F.array(F.struct(F.lit(None).cast("string").alias("c"),
                                   F.lit(None).cast("double").alias("v")))
        pairs = F.when(where, pairs).otherwise(skipped)
    return df.select(F.explode(pairs).alias("_p")).select("_p.c", "_p.v", F.lit(1).alias("n"))


def _bucket(v: Column) -> Column:
    """A whole number that rises with the value."""
    size = F.floor(F.log2(F.abs(v)) * FINE) + (1 << 27)
    return F.when(v == 0, 0).when(v > 0, size).otherwise(-size)


def _count_buckets(counts: DataFrame, keys, bucket: Column, ranks, mode: bool = False) -> list:
    """One row per group of ``keys``: rows, nulls, smallest and largest value, mode, and
    the buckets that hold one of the ``ranks`` (a function of the number of values)."""
    v, n = F.col("v"), F.col("n")
    per = counts.groupBy(*keys, bucket.alias("b")).agg(
        F.sum(n).alias("rows"), F.sum(F.when(v.isNotNull(), n).otherwise(0)).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"),
        *([F.max(F.when(v.isNotNull(), F.struct(n.alias("n"), (-v).alias("v")))).alias("most")] if mode else []))
    group = Window.partitionBy(*keys)
    before = F.coalesce(F.sum(n).over(group.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = per.withColumns({"before": before, "ranks": ranks(F.sum(n).over(group))})
    hit = F.exists("ranks", lambda r: (r >= F.col("before")) & (r < F.col("before") + n))
    found = F.collect_list(F.when(hit, F.struct("before", "n", "lo", "hi")))
    return placed.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") - n).alias("nulls"), F.min("lo").alias("lo"),
                                     F.max("hi").alias("hi"), found.alias("found"), *([(-F.max("most")["v"]).alias("mode")] if mode else [])).collect()


def group_stats(counts: DataFrame, keys, probs=(), mode: bool = False) -> dict:
    """Statistics of values ``v`` that occur ``n`` times each: for each group of ``keys``
    its row of ``_count_buckets`` and its interpolated quantiles, None without values."""
    keys, probs = list(keys), [float(p) for p in probs]
    places = lambda total, p: (F.floor((total - 1) * p), F.ceil((total - 1) * p))
    wanted = lambda total: F.array(*(r for p in probs for r in places(total, p))).cast("array<bigint>")
    if mode:  # it needs the count of every single value
        counts = counts.groupBy(*keys, "v").agg(F.sum("n").alias("n"))
    groups = {tuple(r[k] for k in keys): r for r in _count_buckets(counts, keys, _bucket(F.col("v")), wanted, mode)}
    values, open_buckets = {}, []  # (group, rank) -> value; buckets that need a closer look

    def settle(group, ranks, found, offset=0):
        for b in found:
            inside = [r for r in ranks if offset + b["before"] <= r < offset + b["before"] + b["n"]]
            if b["lo"] == b["hi"]:
                values.update({(group, r): b["lo"] for r in inside})
            elif inside:
                open_buckets.append((group, inside, offset + b["before"], b["lo"], b["hi"]))

    for group, r in groups.items():
        last = r["rows"] - r["nulls"] - 1
        settle(group, {f(last * p) for p in probs for f in (math.floor, math.ceil)}, r["found"])
    while open_buckets:
        parts, open_buckets = open_buckets, []
        inside = lambda g, lo, hi: _same(keys, g) & F.col("v").between(lo, hi)
        part = F.coalesce(*(F.when(inside(g, lo, hi), i) for i, (g, _, _, lo, hi) in enumerate(parts)))
        of_part = lambda values: F.get(F.array(*map(F.lit, values)), F.col("part"))
        low, high = of_part([p[3] for p in parts]), of_part([p[4] for p in parts])
        ranks = F.array(*(F.array(*(F.lit(r - before) for r in rs)).cast("array<bigint>") for _, rs, before, _, _ in parts))
        again = counts.withColumn("part", part).filter("part is not null")
        finer = F.floor((F.col("v") - low) / (high - low) * FINE)
        for r in _count_buckets(again, ["part"], finer, lambda _: F.get(ranks, F.col("part"))):
            group, rs, before, _, _ = parts[r["part"]]
            settle(group, rs, r["found"], before)

    def quantile(group, last, p):
        at = last * p
        low, high = math.floor(at), math.ceil(at)
        a, b = values[group, low], values[group, high]
        return a if a == b else (high - at) * a + (at - low) * b

    return {g: (r, tuple(quantile(g, r["rows"] - r["nulls"] - 1, p) for p in probs) if r["lo"] is not None else None)
            for g, r in groups.items()}


def _same(keys, group) -> Column:
    same = F.lit(True)
    for k, value in zip(keys, group):
        same = same & F.col(k).eqNullSafe(F.lit(value))
    return same


def column_stats(df: DataFrame, columns, probs=(), mode: bool = False,
                 where: Column | None = None) -> tuple[dict, int]:
    """``({column: ColumnStats}, rows)`` where ``rows`` counts every row of
    ``df``, including those ``where`` skipped."""
    columns = list(columns)
    if not columns:
        return {}, df.count()
    stats, skipped = {}, 0
    for (c,), (r, quantiles) in group_stats(values_long(df, columns, where), ["c"], probs, mode).items():
        if c is None:
            skipped = r["rows"]
        else:
            stats[c] = ColumnStats(r["rows"], r["nulls"], quantiles if probs else None, r["mode"] if mode else None)
    kept = stats[columns[0]].rows if columns[0] in stats else 0
    for c in columns:
        stats.setdefault(c, ColumnStats(0, 0, None, None))
    return stats, kept + skipped
