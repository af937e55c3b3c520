"""Data-quality reports on the intake: overview, missing cells, imputation,
illegal codes, duplicates and outliers.  Each is one or two aggregate passes;
only small statistics records reach the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .clean import FillStat
from .profile import _lit, _q, quartiles


def table_overview(df: DataFrame, data_columns) -> DataFrame:
    """rows, number of data columns, how many are text, and null cells."""
    data_columns = list(data_columns)
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    n_string = sum(1 for c in data_columns if types.get(c) == "string")
    nulls = " + ".join(f"count_if({_q(c)} IS NULL)" for c in data_columns) or "0"
    return df.selectExpr(
        "count(1) AS rows",
        f"CAST({len(data_columns)} AS INT) AS n_columns",
        f"CAST({n_string} AS INT) AS n_string_columns",
        f"CAST({nulls} AS BIGINT) AS missing_cells",
    )


def missing_report(df: DataFrame, columns) -> DataFrame:
    """Null count and share per column, for columns with at least one null."""
    columns = list(columns)
    one = df.selectExpr("count(1) AS _n", *[f"count_if({_q(c)} IS NULL) AS m{i}" for i, c in enumerate(columns)])
    rows = ", ".join(f"named_struct('column', '{c}', 'missing', m{i})" for i, c in enumerate(columns))
    long = one.selectExpr("_n", f"inline(array({rows}))")
    return long.filter(F.col("missing") > 0).select(
        "column", "missing", (F.col("missing") * 100.0 / F.col("_n")).alias("missing_pct"))


def imputation_report(spark: SparkSession, stats: list[FillStat]) -> DataFrame:
    """Strategy, fill value and cells filled, for columns that had nulls.
    Built from the fitted statistics (one record per feature)."""
    rows = [(s.column, s.strategy, None if s.value is None else float(s.value), int(s.nulls))
            for s in stats if s.nulls > 0]
    return spark.createDataFrame(rows, "column string, strategy string, fill_value double, cells_filled bigint")


def domain_violation_report(df: DataFrame, legal: dict) -> DataFrame:
    """Charge each row to the first coded column (in the given order) whose
    value is not legal; count rows per column and illegal value."""
    cases = " ".join(
        f"WHEN NOT coalesce({_q(c)} IN ({', '.join(_lit(v) for v in vals)}), false) "
        f"THEN named_struct('column', '{c}', 'illegal_value', CAST({_q(c)} AS DOUBLE))"
        for c, vals in legal.items()
    )
    charged = df.selectExpr(f"CASE {cases} END AS _v").filter("_v IS NOT NULL")
    return charged.groupBy(F.col("_v.column").alias("column"),
                           F.col("_v.illegal_value").alias("illegal_value")).agg(
        F.count(F.lit(1)).alias("rows"))


def duplicate_count(df: DataFrame, columns) -> DataFrame:
    """rows, distinct value combinations of ``columns``, and their difference.
    One aggregate by the columns (map-side combined), then a global one."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("distinct_rows").cast("long"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicates"),
    )


def outlier_report(df: DataFrame, columns, ks=(1.5, 3.0), exact: bool = True,
                   accuracy: int = 10000) -> DataFrame:
    """Per column and fence width k: quartiles, fences, and counts of values
    strictly below / above them.  Two passes: quartiles, then counts."""
    columns = list(columns)
    q = quartiles(df, columns, exact=exact, accuracy=accuracy)
    structs = []
    for c in columns:
        q1, _, q3 = q[c]
        for k in ks:
            if q1 is None:
                lo = hi = iqr = None
                low = high = "CAST(0 AS BIGINT)"
            else:
                iqr = q3 - q1
                lo, hi = q1 - k * iqr, q3 + k * iqr
                low = f"count_if({_q(c)} < {_lit(lo)})"
                high = f"count_if({_q(c)} > {_lit(hi)})"
            structs.append(
                f"named_struct('column', '{c}', 'k', {_lit(k)}, 'q1', {_lit(q1)}, 'q3', {_lit(q3)}, "
                f"'iqr', {_lit(iqr)}, 'lower', {_lit(lo)}, 'upper', {_lit(hi)}, "
                f"'n_low', {low}, 'n_high', {high}, '_n', count(1))"
            )
    one = df.selectExpr(f"array({', '.join(structs)}) AS a")
    long = one.selectExpr("inline(a)")
    n_out = F.col("n_low") + F.col("n_high")
    return long.select("column", "k", "q1", "q3", "iqr", "lower", "upper", "n_low", "n_high",
                       n_out.alias("n_outliers"),
                       F.when(F.col("_n") > 0, n_out * 100.0 / F.col("_n")).alias("pct"))
