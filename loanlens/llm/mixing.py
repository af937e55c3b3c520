"""Sample documents so that a corpus meets target weights.

Token counts are summed by cell (one value of each mixed column).  Iterative
proportional fitting rakes the cells to each column's target shares in turn; the
fitted over the present tokens give each cell's sampling probability.  A document
is kept if a hash of its id and text, uniform in [0, 1), is below it, so the choice
is repeatable and needs no shuffle of documents.

Every value has its own target, however many there are: cells that are too many
for one process are raked as a table, by the same steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage

#: The value that stands for nulls and, in a column with given targets, for all
#: values without one.
OTHER = "(other)"

Cells = dict[tuple[str, ...], float]


def count_words(text: str | Column) -> Column:
    """Words between white space; a null text has none."""
    words = F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+")
    return F.size(F.array_remove(words, "")).cast("long")


def marginals(cells: Mapping[tuple[str, ...], float], column: int) -> dict[str, float]:
    out: dict[str, float] = defaultdict(float)
    for cell, tokens in cells.items():
        out[cell[column]] += tokens
    return out


def tempered(tokens: Mapping[str, float], exponent: float) -> dict[str, float]:
    """Target shares in proportion to ``tokens ** exponent``: below 1 it lifts small parts."""
    raised = {k: v ** exponent for k, v in tokens.items() if v > 0}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def rake(cells: Cells, targets: Sequence[Mapping[str, float]], total: float, rounds: int = 100, tolerance: float = 1e-6) -> Cells:
    """Fit the cells to each column's target shares of ``total`` tokens.

    No cell can give more tokens than it has, so cells are held at their size and
    the rest of the column's value makes up for them, as far as it can.  Values
    without a target get nothing; targets of values that no cell has are spread
    over the column's other values.  A round that moves less than ``tolerance``
    of all tokens is the last.
    """
    size = np.fromiter(cells.values(), float, len(cells))
    fitted = size * total / max(1.0, size.sum())
    sides = []
    for column, target in enumerate(targets):
        place = {v: i for i, v in enumerate(dict.fromkeys(c[column] for c in cells))}
        goal = np.array([target.get(v, 0.0) for v in place], float)
        sides.append((np.fromiter((place[c[column]] for c in cells), int, len(cells)), goal * total / (goal.sum() or 1.0)))
    for _ in range(rounds):
        moved = 0.0
        for value, goal in sides:
            now = np.bincount(value, fitted, len(goal))
            factor = np.divide(goal, now, out=np.zeros_like(goal), where=now > 0)
            new = np.minimum(size, fitted * factor[value])
            moved, fitted = moved + np.abs(new - fitted).sum(), new
        if moved <= tolerance * total:
            break
    return dict(zip(cells, fitted.tolist()))


def rake_table(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | None], share: float, exponent: float,
               rounds: int = 100, tolerance: float = 1e-6) -> DataFrame:
    """``rake`` for a table of cells with their tokens ``n``: adds ``fitted``.

    ``targets`` has the columns; one without target shares is tempered.
    """
    spark = cells.sparkSession
    size = float(cells.agg(F.sum("n")).first()[0] or 0)
    table = cells.withColumn("fitted", F.col("n") * F.lit(share))
    for column, target in targets.items():
        sums = cells.groupBy(column).agg(F.sum("n").cast("double").alias("_n"))
        if target:
            given = spark.createDataFrame([(v, float(t)) for v, t in target.items()], f"{column} string, _goal double")
            goals = sums.join(given, column, "left").select(column, F.coalesce("_goal", F.lit(0.0)).alias("_goal"))
        else:
            goals = sums.select(column, F.when(F.col("_n") > 0, F.pow("_n", F.lit(exponent))).otherwise(0.0).alias("_goal"))
        scale = share * size / (goals.agg(F.sum("_goal")).first()[0] or 1.0)
        table = table.join(goals.select(column, (F.col("_goal") * scale).alias(f"{column}_goal")), column)
    table = stage(table, spark, "raked")
    for _ in range(rounds):
        moved = 0.0
        for column in targets:
            sums = table.groupBy(column).agg(F.sum("fitted").alias("_now"))
            new = F.when(F.col("_now") > 0, F.least("n", F.col("fitted") * F.col(f"{column}_goal") / F.col("_now"))).otherwise(0.0)
            changed = table.join(sums, column).withColumns({"_moved": F.abs(new - F.col("fitted")), "fitted": new}).drop("_now")
            moved += (changed := stage(changed, spark, "raked")).agg(F.sum("_moved")).first()[0] or 0.0
            table = changed.drop("_moved")
        if moved <= tolerance * share * size:
            break
    return table.select(*targets, "n", "fitted")


def _value(column: str, target: Mapping[str, float] | None) -> Column:
    value = F.col(column).cast("string")
    return F.when(value.isin(*target), value).otherwise(OTHER) if target else F.coalesce(value, F.lit(OTHER))


def sample_mixture(docs: DataFrame, columns: Sequence[str], share: float, targets: Mapping[str, Mapping[str, float]] | None = None,
                   exponent: float = 0.7, local_cells: int = 200_000) -> DataFrame:
    """Add ``n_tokens`` (words), ``probability`` and ``sampled`` to every row, for
    a sample with ``share`` of all words.

    ``targets`` gives the wanted shares by column and value; values it leaves out
    share the target of "(other)", if there is one.  A column without targets is
    tempered by ``exponent``, each value on its own and nulls as one.  Cells without
    words are sampled at ``share``.  Repeated rows are kept or left out together.
    More than ``local_cells`` cells are raked as a table.
    """
    spark, counted = docs.sparkSession, docs.withColumn("n_tokens", count_words("text"))
    given = {f"_{i}": (targets or {}).get(c) for i, c in enumerate(columns)}
    values = {name: _value(c, given[name]) for name, c in zip(given, columns)}
    cells = counted.groupBy(*(v.alias(name) for name, v in values.items())).agg(F.sum("n_tokens").alias("n"))
    cells = stage(cells, spark, "cells")
    if cells.count() > local_cells:
        fitted = rake_table(cells, given, share, exponent)
        chances = fitted.select(*given, F.when(F.col("n") > 0, F.col("fitted") / F.col("n")).otherwise(share).alias("probability"))
    else:
        tokens = {tuple(r[:-1]): float(r["n"]) for r in cells.collect()}
        wanted = [t or tempered(marginals(tokens, i), exponent) for i, t in enumerate(given.values())]
        fitted = rake(tokens, wanted, share * sum(tokens.values()))
        rows = [(*cell, fitted[cell] / n if n else share) for cell, n in tokens.items()]
        chances = F.broadcast(spark.createDataFrame(rows, ", ".join(f"{name} string" for name in given) + ", probability double"))
    chosen = counted.drop("probability").withColumns(values).join(chances, [*given]).drop(*given)
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit("mixture"), "doc_id", "text"), 11) / float(1 << 53)
    return chosen.withColumn("sampled", uniform < F.col("probability"))
