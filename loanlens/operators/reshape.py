"""Wide-to-long helpers used by the report operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, columns, ids=(), name: str = "column", value: str = "value",
         cast: str = "double") -> DataFrame:
    """One row per input row and column: ``ids``, column name, value."""
    return df.unpivot(
        [F.col(i) for i in ids],
        [F.col(c).cast(cast).alias(c) for c in columns],
        name,
        value,
    )


def rows_of_structs(df: DataFrame, structs: list[Column], keep=()) -> DataFrame:
    """Explode a list of same-shaped struct expressions into rows (used to turn
    a one-row aggregate into a long report)."""
    return df.select(*keep, F.explode(F.array(*structs)).alias("_r")).select(*keep, "_r.*")


def look_up(rows: DataFrame, table: DataFrame, keys, n: str, share: int = 1024) -> DataFrame:
    """Inner join of ``rows`` with a table that has one row for each key and, in ``n``,
    the number of rows with that key.

    Keys that hold over 1/``share`` of the rows are ``share`` at most.  Their part of the
    table is broadcast, so that no task gets all rows of a common key.
    """
    keys = list(keys)
    many = (table.agg(F.sum(n)).first()[0] or 0) // share
    hot = F.broadcast(table.filter(F.col(n) > many))
    rare = rows.join(hot.select(*keys), keys, "left_anti").join(table.filter(F.col(n) <= many), keys)
    return rows.join(hot, keys).unionByName(rare).drop(n)
