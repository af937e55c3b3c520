"""Exploratory statistics over a cleaned table.

Every report is a long-form DataFrame computed by aggregates; nothing row-level
is collected.  Where a second pass needs values from a first (fences,
standardization), only that small statistics record is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import approx_quantiles, equal_width_bin, pearson
from .colstats import column_stats, group_stats
from .reshape import melt, rows_of_structs


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Count and percentage of rows per label value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())  # over the per-label aggregate
    return counts.select(label, "n", (F.col("n") * 100.0 / total).alias("pct"))


def class_profile(df: DataFrame, label: str, continuous) -> DataFrame:
    """Per label: count, share and mean of each continuous feature."""
    agg = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in continuous]
    )
    total = F.sum("n").over(Window.partitionBy())
    return agg.select(label, "n", (F.col("n") * 100.0 / total).alias("pct"),
                      *[f"mean_{c}" for c in continuous])


def class_means(df: DataFrame, label: str, continuous) -> DataFrame:
    """Mean of each continuous feature per label, in long form."""
    agg = df.groupBy(label).agg(*[F.avg(c).alias(c) for c in continuous])
    return melt(agg, continuous, ids=(label,), value="mean")


def describe_numeric(df: DataFrame, columns, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column.

    ``exact`` takes interpolated quartiles from per-value counts grouped by
    column (a second pass; state grows with distinct values, one column per
    task); otherwise a sketch with rank error 1/accuracy in the same pass as
    the moments.
    """
    probs = (0.25, 0.5, 0.75)
    if exact:
        per, _ = column_stats(df, columns, probs=probs)
    aggs = []
    for c in columns:
        if exact:
            q = F.array(*[F.lit(x).cast("double") for x in (per[c].quantiles or (None,) * 3)])
        else:
            q = approx_quantiles(c, probs, accuracy)
        aggs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count(c).alias("count"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("std"),
                F.min(c).cast("double").alias("min"),
                q.alias("q"),
                F.max(c).cast("double").alias("max"),
            ).alias(c)
        )
    one = df.agg(*aggs)
    out = rows_of_structs(one, [F.col(c) for c in columns])
    return out.select(
        "column", "count", "mean", "std", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
        "max",
    )


def value_counts(df: DataFrame, columns) -> DataFrame:
    """Frequency of each present value of each column (nulls left out)."""
    long = melt(df, columns).filter(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def histogram(df: DataFrame, columns, bins: int, by: str | None = None) -> DataFrame:
    """Equal-width histogram of each column (per ``by`` group), empty bins
    included, over the group's own [min, max] (widened by 0.5 each way when
    min = max), with the group's interpolated median on every row.

    ``by`` is a class with few values: the range table, with one row per group
    and column, is built on the driver.
    """
    ids = (by,) if by else ()
    long = melt(df, columns, ids=ids, name="column", value="x").filter(F.col("x").isNotNull())
    keys = [*ids, "column"]
    values = long.select(*keys, F.col("x").alias("v"), F.lit(1).alias("n"))
    rows = [(*group, r["lo"], r["hi"], q[0]) for group, (r, q) in group_stats(values, keys, (0.5,)).items()]
    schema = T.StructType([long.schema[k] for k in keys] + [T.StructField(c, T.DoubleType()) for c in ("a", "b", "median")])
    ranges = df.sparkSession.createDataFrame(rows, schema).select(
        *keys,
        F.when(F.col("a") == F.col("b"), F.col("a") - 0.5).otherwise(F.col("a")).alias("lo0"),
        F.when(F.col("a") == F.col("b"), F.col("b") + 0.5).otherwise(F.col("b")).alias("hi0"),
        "median",
    )
    binned = long.join(F.broadcast(ranges), keys).select(
        *keys, equal_width_bin(F.col("x"), F.col("lo0"), F.col("hi0"), bins).alias("bin")
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(*keys, "lo0", "hi0", "median",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi0") - F.col("lo0")) / F.lit(bins)
    out = grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("lo0") + F.col("bin") * width).alias("lo"),
        (F.col("lo0") + (F.col("bin") + 1) * width).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        "median",
    )
    return out


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(v) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else f"CAST({float(v)!r} AS DOUBLE)"


def correlation_pairs(df: DataFrame, columns, ordered: bool = True) -> DataFrame:
    """Pearson r of column pairs over pairwise non-null rows.

    ``ordered`` gives every ordered pair (diagonal included); otherwise pairs
    a before b in the given order.  r is null when either column is constant.

    Two passes keep the aggregate small and numerically stable: the first
    finds each column's count, mean, min and max; the second sums centred
    cross products for pairs of complete columns (one sum per pair), and
    falls back to pairwise regression sums only for columns with nulls.  The
    wide expressions are written as SQL text so that building them costs one
    call each rather than one per node.
    """
    columns = list(columns)
    first = df.selectExpr(
        "count(1) AS _n",
        *[f"count({_q(c)}) AS n_{i}" for i, c in enumerate(columns)],
        *[f"avg({_q(c)}) AS m_{i}" for i, c in enumerate(columns)],
        *[f"CAST(min({_q(c)}) AS DOUBLE) AS lo_{i}" for i, c in enumerate(columns)],
        *[f"CAST(max({_q(c)}) AS DOUBLE) AS hi_{i}" for i, c in enumerate(columns)],
    ).first()
    n = first["_n"]
    complete = {c: first[f"n_{i}"] == n for i, c in enumerate(columns)}
    mean = {c: first[f"m_{i}"] for i, c in enumerate(columns)}
    const = {c: first[f"lo_{i}"] is None or first[f"lo_{i}"] == first[f"hi_{i}"]
             for i, c in enumerate(columns)}
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    if not ordered:
        pairs = [(a, b) for (a, b) in pairs if a != b]

    def centred(c):
        return f"({_q(c)} - {_lit(mean[c])})"

    aggs = []
    ss = {}
    for j, c in enumerate(columns):
        if complete[c] and not const[c]:
            ss[c] = f"ss_{j}"
            aggs.append(f"sum({centred(c)} * {centred(c)}) AS ss_{j}")
    r_sql = []
    for i, (a, b) in enumerate(pairs):
        if const[a] or const[b]:
            r_sql.append("CAST(NULL AS DOUBLE)")
        elif complete[a] and complete[b]:
            aggs.append(f"sum({centred(a)} * {centred(b)}) AS sp_{i}")
            r_sql.append(f"sp_{i} / sqrt({ss[a]} * {ss[b]})")
        else:
            x, y = _q(a), _q(b)
            aggs.append(
                f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN "
                f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS rr_{i}"
            )
            r_sql.append(f"rr_{i}")
    one = df.selectExpr(*aggs) if aggs else df.selectExpr("count(1) AS _n")

    def row(a, b, r):
        return f"named_struct('col_a', '{a}', 'col_b', '{b}', 'r', CAST({r} AS DOUBLE))"

    rows = [row(a, b, r) for (a, b), r in zip(pairs, r_sql)]
    if ordered:
        rows += [row(b, a, r) for (a, b), r in zip(pairs, r_sql) if a != b]
    return one.selectExpr(f"inline(array({', '.join(rows)}))")


def target_correlation(df: DataFrame, features, target: str, top: int = 10) -> DataFrame:
    """Features ranked by signed correlation with the target, nulls last, ties
    by name; ranks 1..top."""
    one = df.agg(*[pearson(c, target).alias(c) for c in features])
    long = melt(one, features, value="r")
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("column"))  # over 20 rows
    return long.select(F.row_number().over(w).alias("rank"), "column", "r").filter(
        F.col("rank") <= top
    )


def collinear_pairs(df: DataFrame, columns, threshold: float = 0.8) -> DataFrame:
    """Pairs (a before b) with |r| strictly above ``threshold``."""
    pairs = correlation_pairs(df, columns, ordered=False)
    return pairs.select("col_a", "col_b", "r", F.abs("r").alias("abs_r")).filter(
        F.col("abs_r") > threshold
    )


def quartiles(df: DataFrame, columns, exact: bool = True, accuracy: int = 10000) -> dict:
    """``{column: (q1, median, q3)}`` (a small record): exact from per-value
    counts grouped by column, or from one aggregate of fixed-size sketches."""
    probs = (0.25, 0.5, 0.75)
    if exact:
        per, _ = column_stats(df, columns, probs=probs)
        return {c: per[c].quantiles or (None, None, None) for c in columns}
    row = df.agg(*[approx_quantiles(c, probs, accuracy).alias(c) for c in columns]).first()
    return {c: tuple(row[c]) if row[c] is not None else (None, None, None) for c in columns}


def boxplot_stats(df: DataFrame, columns, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within the fences) and flier
    counts per column.  Two passes: quartiles, then a conditional aggregate."""
    q = quartiles(df, columns)
    structs = []
    for c in columns:
        q1, med, q3 = q[c]
        if q1 is None:
            lo = hi = None
        else:
            lo, hi = q1 - whisker * (q3 - q1), q3 + whisker * (q3 - q1)
        x = F.col(c)
        inside = (x >= F.lit(lo)) & (x <= F.lit(hi))
        structs.append(F.struct(
            F.lit(c).alias("column"),
            F.lit(q1).cast("double").alias("q1"),
            F.lit(med).cast("double").alias("median"),
            F.lit(q3).cast("double").alias("q3"),
            F.min(F.when(inside, x)).cast("double").alias("whisker_low"),
            F.max(F.when(inside, x)).cast("double").alias("whisker_high"),
            F.count_if(F.coalesce((x < F.lit(lo)) | (x > F.lit(hi)), F.lit(False))).alias("n_fliers"),
        ))
    return _explode_aggregate(df, structs)


def moments(df: DataFrame, columns) -> DataFrame:
    """Mean, sample std, min and max per column, in long form."""
    structs = [F.struct(F.lit(c).alias("column"), F.avg(c).alias("mean"),
                        F.stddev_samp(c).alias("std"), F.min(c).cast("double").alias("min"),
                        F.max(c).cast("double").alias("max"))
               for c in columns]
    return _explode_aggregate(df, structs)


def _explode_aggregate(df: DataFrame, structs) -> DataFrame:
    """Run aggregate struct expressions in one pass; one output row each."""
    one = df.agg(*[s.alias(f"s{i}") for i, s in enumerate(structs)])
    return rows_of_structs(one, [F.col(f"s{i}") for i in range(len(structs))])
