"""Many logistic regressions fitted side by side, as a search or a backtest needs them.

The rows lie in numbered parts: folds, or months.  Each group of fits learns from some
parts and is judged on another one.  One pass over the rows gives the loss, gradient and
curvature of every fit, so a handful of Newton steps fits them all; only these sums
leave the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .colstats import group_stats

MAX_PASSES = 100
SMALL_STEP = 1e-7  # a Newton step this small leaves an error of about its square


@dataclass(frozen=True)
class Scaling:
    """What one group's rows become: nulls filled, then ``(x - mean) / sd``."""

    fill: np.ndarray
    mean: np.ndarray
    sd: np.ndarray

    @classmethod
    def none(cls, size: int) -> Scaling:
        return cls(np.zeros(size), np.zeros(size), np.ones(size))


def fit_scalings(rows: DataFrame, features, part: str, uses: np.ndarray) -> list[Scaling]:
    """Median, and mean and population deviation after filling, of every group's rows.
    ``uses[g, p]`` tells whether group ``g`` learns from part ``p``."""
    features = list(features)
    cells = F.array(*(F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in features))
    counts = rows.select(F.col(part).cast("int").alias("part"), F.explode(cells).alias("cell")).groupBy("part", "cell.c", "cell.v").agg(F.count(F.lit(1)).alias("n"))
    counts = stage(counts, rows.sparkSession, "value-counts")
    groups = F.array(*(F.array(*(F.lit(int(g)) for g in np.flatnonzero(uses[:, p]))).cast("array<int>") for p in range(uses.shape[1])))
    counts = counts.withColumn("g", F.explode(F.get(groups, F.col("part"))))
    medians = {key: q[0] if q else 0.0 for key, (_, q) in group_stats(counts, ["g", "c"], (0.5,)).items()}
    table = rows.sparkSession.createDataFrame([(*key, float(m)) for key, m in medians.items()], "g int, c string, median double")
    off = F.coalesce(F.col("v") - F.col("median"), F.lit(0.0))
    sums = counts.join(F.broadcast(table), ["g", "c"]).groupBy("g", "c").agg(
        F.sum("n").alias("n"), F.sum(off * F.col("n")).alias("off"), F.sum(off * off * F.col("n")).alias("square"))
    found = [Scaling.none(len(features)) for _ in uses]
    for r in sums.collect():
        s, i, off = found[r["g"]], features.index(r["c"]), r["off"] / r["n"]
        s.fill[i] = medians[r["g"], r["c"]]
        s.mean[i] = s.fill[i] + off
        s.sd[i] = max(r["square"] / r["n"] - off * off, 0.0) ** 0.5 or 1.0
    return found


def _cells(rows: DataFrame, features, label: str, part: str) -> DataFrame:
    return rows.select(F.col(part).cast("int"), F.col(label).cast("int"), *(F.col(c).cast("double") for c in features))


def _reader(scalings: list[Scaling]):
    """A function from a batch to parts, labels and features, and one from features to a
    group's scaled features with a leading 1."""
    scales = [(s.fill, s.mean, s.sd) for s in scalings]

    def read(batch):
        part, label, *cells = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        return part, label, np.column_stack(cells).astype(float)

    def scaled(x, group):
        fill, mean, sd = scales[group]
        return np.hstack([np.ones((len(x), 1)), (np.where(np.isnan(x), fill, x) - mean) / sd])

    return read, scaled


def fit_groups(rows: DataFrame, features, label: str, part: str, uses: np.ndarray, scalings: list[Scaling],
               settings: list[tuple[float, bool]]) -> np.ndarray:
    """Coefficients, intercept first, for each group and each setting (C, balanced).

    Minimises ``sum(weight * log-loss) + |w|^2 / (2C)`` with a free intercept.  A group
    without rows of both classes gets zeros.
    """
    size = len(features) + 1
    table = {(r[0], r[1]): r[2] for r in rows.groupBy(F.col(part).cast("int"), F.col(label).cast("int")).count().collect()}
    per_class = uses @ np.array([[table.get((p, y), 0) for y in (0, 1)] for p in range(uses.shape[1])], dtype=float)
    weights = lambda g, balanced: per_class[g].sum() / (2 * per_class[g]) if balanced else np.ones(2)
    fits = {(g, i): weights(g, balanced) for g in range(len(uses)) if per_class[g].all() for i, (_, balanced) in enumerate(settings)}
    found = np.zeros((len(uses), len(settings), size))
    steps, losses = {fit: np.zeros(size) for fit in fits}, dict.fromkeys(fits, np.inf)
    cells, (read, scaled) = _cells(rows, features, label, part), _reader(scalings)

    def pass_over(tried: dict) -> dict:
        def add(batches):
            sums = {fit: np.zeros(1 + size + size * size) for fit in tried}
            for batch in batches:
                parts, labels, x = read(batch)
                for g in sorted({g for g, _ in tried}):
                    used = uses[g, parts]
                    z, y = scaled(x[used], g), labels[used]
                    for fit in (f for f in tried if f[0] == g):
                        margin, weight = z @ tried[fit], fits[fit][y]
                        chance = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                        sums[fit][0] += weight @ (np.logaddexp(0, margin) - y * margin)
                        sums[fit][1:size + 1] += (weight * (chance - y)) @ z
                        sums[fit][size + 1:] += ((z * (weight * chance * (1 - chance))[:, None]).T @ z).ravel()
            for (g, i), values in sums.items():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), v, np.int32)) for v in (g, i)]
                                                 + [pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["g", "i", "at", "value"])

        totals = cells.mapInArrow(add, "g int, i int, at int, value double").groupBy("g", "i", "at").agg(F.sum("value").alias("value"))
        sums = {fit: np.zeros(1 + size + size * size) for fit in tried}
        for r in totals.collect():
            sums[r["g"], r["i"]][r["at"]] = r["value"]
        return sums

    for _ in range(MAX_PASSES):
        if not steps:
            break
        for fit, values in pass_over({fit: found[fit] + step for fit, step in steps.items()}).items():
            ridge = np.full(size, 1 / settings[fit[1]][0])
            ridge[0] = 0.0
            tried = found[fit] + steps[fit]
            loss = values[0] + ridge @ tried**2 / 2
            if loss > losses[fit] * (1 + 1e-12):  # too far: go half the way
                steps[fit] = steps[fit] / 2
            else:
                found[fit], losses[fit] = tried, loss
                slope, curve = values[1:size + 1] + ridge * tried, values[size + 1:].reshape(size, size) + np.diag(ridge)
                steps[fit] = -np.linalg.lstsq(curve, slope, rcond=None)[0]
            if np.abs(steps[fit]).max() < SMALL_STEP:
                found[fit] += steps.pop(fit)
    return found


def judged(rows: DataFrame, features, label: str, part: str, scalings: list[Scaling], coefficients: np.ndarray) -> DataFrame:
    """The rows of every part under the fits of the group with its number: ``part``,
    ``setting``, ``true_label`` and ``probability``."""
    read, scaled = _reader(scalings)

    def score(batches):
        for batch in batches:
            parts, labels, x = read(batch)
            for g in np.unique(parts):
                own = parts == g
                margins = scaled(x[own], g) @ coefficients[g].T
                n, m = margins.shape
                chances = 1 / (1 + np.exp(-np.clip(margins, -700, 700)))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n * m, g, np.int32)), pa.array(np.tile(np.arange(m, dtype=np.int32), n)),
                                                  pa.array(np.repeat(labels[own], m).astype(np.int32)), pa.array(chances.ravel())],
                                                 ["part", "setting", "true_label", "probability"])

    return _cells(rows, features, label, part).mapInArrow(score, "part int, setting int, true_label int, probability double")
