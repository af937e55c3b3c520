"""Random forests grown side by side, with each tree whole inside a task.

A search grows thousands of deep trees on a table that is small beside them.  Growing
them level by level over all machines costs a job for each level, so here every task gets
the rows, as one byte for each feature, and grows some trees of one fold.  What leaves a
task of a search are the held-out rows' sums over its trees, cut as each grid point wants
them; what leaves a task of a fit are its trees' nodes, which MLlib loads as its own model.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .colstats import values_long
from .trees import Cut, last_kept

BINS = 32  # values, or ranges of values, that a split tells apart
MISSING = 255
GOOD = 1 << 26  # more than the rows of all trees that grow together
#: Training rows that a task holds in memory; larger tables need trees grown over all machines.
MOST_ROWS = 4_000_000
TREES_PER_TASK = 50
TREES_PER_FIT_TASK = 10
ROWS_PER_PARTITION = 50_000
ROWS_TOGETHER = 100_000  # small trees grow several at a time
SHARE = 1 << 32  # leaf shares are summed as whole parts of this, so their order doesn't matter
LIBRARY = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@dataclass(frozen=True)
class Trees:
    """Nodes of some trees level by level, the roots first; ``left`` is -1 at leaves."""

    levels: list
    parent: np.ndarray
    rows: np.ndarray
    weight: np.ndarray
    value: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    def leaves(self, bins: np.ndarray, tree: int) -> np.ndarray:
        """Each row's leaf in one of the trees."""
        at, moving = np.full(len(bins), tree), np.arange(len(bins))
        while len(moving := moving[self.left[at[moving]] >= 0]):
            node = at[moving]
            at[moving] = self.left[node] + (bins[moving, self.feature[node]] > self.cut[node])
        return at


def _running_rows(key: np.ndarray, times: np.ndarray, keys: int):
    """The keys that occur, ascending, and the rows up to and with each."""
    if keys <= 2 * len(key):
        table = np.bincount(key, times, keys)
        found = np.flatnonzero(table)
        return found, np.cumsum(table[found])
    place = np.sort(key << 23 | np.arange(len(key))) & (1 << 23) - 1  # faster than argsort
    key = key[place]
    ends = np.append(np.flatnonzero(key[1:] != key[:-1]), len(key) - 1)
    return key[ends], np.cumsum(times[place])[ends]


def grow(bins: np.ndarray, labels: np.ndarray, times: np.ndarray, weights, least: int, min_split: int, depth: int, tried: int, rng) -> Trees:
    """Gini trees on the rows, the i-th taking each row ``times[i]`` times and weighing it by
    its class.  Every node looks for its split among ``tried`` random features.

    Rows are counted in one number for both classes: those of class 1 count ``GOOD`` each.
    """
    purity = lambda bad, good: ((weights[0] * bad)**2 + (weights[1] * good)**2) / (weights[0] * bad + weights[1] * good)

    def classes(rows):
        good = np.floor(rows / GOOD)
        return rows - good * GOOD, good

    node, rows = np.nonzero(times)
    x, t = bins.take(rows, axis=0), times[node, rows] * np.where(labels[rows] == 1, GOOD, 1.0)  # rows of a node lie together
    n, first, grown, parent = len(times), 0, [], np.full(len(times), -1)
    for level in count():
        totals = np.bincount(node, t, n)
        bad, good = classes(totals)
        weight = weights[0] * bad + weights[1] * good
        feature, cut, best = np.zeros(n, np.int64), np.full(n, -1), purity(bad, good) * (1 + 1e-12)
        inner = (bad > 0) & (good > 0) & (bad + good >= max(min_split, 2 * least)) & (level < depth)
        if not inner.all():
            going = np.flatnonzero(inner[node])
            x, t, node = x.take(going, axis=0), t[going], node[going]
        before = np.cumsum(totals * inner) - totals * inner
        features = np.zeros((n, tried), np.int64)
        features[inner] = rng.random((np.count_nonzero(inner), bins.shape[1])).argpartition(tried - 1, axis=1)[:, :tried]
        cells, base = np.arange(len(x)) * bins.shape[1], node * BINS
        for chosen in features.T.copy() if len(x) else ():
            place, left = _running_rows(base + x.ravel()[cells + chosen[node]], t, n * BINS)
            owner = place // BINS
            left_bad, left_good = classes(left - before[owner])
            right_bad, right_good = bad[owner] - left_bad, good[owner] - left_good
            fits = np.flatnonzero((left_bad + left_good >= least) & (right_bad + right_good >= least))
            owner, place = owner[fits], place[fits]
            gains = purity(left_bad[fits], left_good[fits]) + purity(right_bad[fits], right_good[fits])
            better = np.flatnonzero(gains > best[owner])
            owner, place, gains = owner[better], place[better], gains[better]
            if len(owner):
                starts = np.append(0, np.flatnonzero(owner[1:] != owner[:-1]) + 1)
                best[owner[starts]] = np.maximum.reduceat(gains, starts)
                top = np.flatnonzero(gains == best[owner])[::-1]  # of equals, the first is written last
                feature[owner[top]], cut[owner[top]] = chosen[owner[top]], place[top] % BINS
        splits = cut >= 0
        number = np.cumsum(splits) - 1
        grown.append((parent, bad + good, weight, weights[1] * good / weight, feature, cut, np.where(splits, first + n + 2 * number, -1)))
        if not splits.any():
            break
        right, going = x.ravel()[cells + feature[node]] > cut[node], splits[node]
        lower, upper = np.flatnonzero(going & ~right), np.flatnonzero(going & right)
        node = np.concatenate([2 * number[node[lower]], 2 * number[node[upper]] + 1])
        order = np.argsort(node, kind="stable")
        node, rows = node[order], np.concatenate([lower, upper])[order]
        x, t = x.take(rows, axis=0), t[rows]
        parent = first + np.repeat(np.flatnonzero(splits), 2)
        first, n = first + n, len(parent)
    ends = np.cumsum([len(g[0]) for g in grown])
    levels = [np.arange(end - len(g[0]), end) for g, end in zip(grown, ends)]
    return Trees(levels, *map(np.concatenate, zip(*grown)))


def bin_edges(rows: DataFrame, features) -> list[np.ndarray]:
    """Up to ``BINS - 1`` edges for each feature: its values if they are so few, else quantiles."""
    counts = stage(values_long(rows, features).filter("v is not null").groupBy("c", "v").agg(F.sum("n").alias("n")), rows.sparkSession, "value-counts")
    few = counts.groupBy("c").count().filter(F.col("count") <= BINS).select("c")
    edges: dict = {}
    for c, v in counts.join(F.broadcast(few), "c").select("c", "v").collect():
        edges.setdefault(c, []).append(v)
    many = [c for c in features if c not in edges]
    if many:
        shares = [i / BINS for i in range(1, BINS)]
        found = rows.agg(*(F.percentile_approx(F.col(c).cast("double"), shares, 10_000).alias(f"q{i}") for i, c in enumerate(many))).first()
        edges |= {c: q or [] for c, q in zip(many, found)}
    return [np.unique(edges[c])[:BINS - 1] for c in features]


def _packed(rows: DataFrame, features, label: str, fold: str, edges: list[np.ndarray]) -> DataFrame:
    """Rows as bytes: a bin for each feature, the label and the fold.  They are placed by
    content, so that seeded draws find the same rows however the table is stored."""
    columns = [F.col(label).cast("int").alias("y"), F.col(fold).cast("int").alias("f"), *(F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features))]
    named = rows.select(*columns)
    placed = named.withColumn("key", F.xxhash64(*named.columns)).repartition(max(1, rows.count() // ROWS_PER_PARTITION), "key")

    def pack(batches):
        for i, batch in enumerate(batches):
            label, fold, *cells = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            found = [np.where(np.isnan(x), MISSING, np.searchsorted(e, x)) for x, e in zip(cells, edges)]
            packed = np.column_stack([*found, label, fold]).astype(np.uint8)
            yield pa.record_batch([[TaskContext.get().partitionId()], [i], [packed.tobytes()]], ["part", "i", "packed"])

    return stage(placed.sortWithinPartitions("key", *named.columns).drop("key").mapInArrow(pack, "part long, i long, packed binary"), rows.sparkSession, "packed-rows")


def _in_tasks(packed: DataFrame, features, jobs: int, work, schema: str) -> DataFrame:
    """What ``work`` yields for the number of a job and all rows, with a task for each job."""
    packed.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", LIBRARY)  # tasks import this module
    width = len(features) + 2

    def run(batches):
        blocks = [block for batch in batches for block in batch.to_pylist()]
        if blocks:
            blocks.sort(key=lambda b: (b["part"], b["i"]))
            table = np.frombuffer(b"".join(b["packed"] for b in blocks), np.uint8).reshape(-1, width)
            yield from work(blocks[0]["job"], table[:, :-2], table[:, -2].astype(np.int64), table[:, -1])

    dealt = packed.withColumn("job", F.explode(F.sequence(F.lit(0), F.lit(jobs - 1)))).repartitionById(jobs, "job")
    return dealt.mapInArrow(run, schema)


def _forest(bins, labels, trees: range, balanced: bool, seed: list[int], **limits):
    """Bootstrapped trees, some at a time: the number of the first, how many, and their nodes."""
    weights = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1)) if balanced else np.ones(2)
    together = max(1, ROWS_TOGETHER // len(labels))
    for first in trees[::together]:
        rng, n = np.random.default_rng([*seed, first]), min(together, trees.stop - first)
        times = np.stack([np.bincount(rng.integers(0, len(labels), len(labels)), minlength=len(labels)) for _ in range(n)])
        yield first, n, grow(bins, labels, times, weights, tried=math.ceil(math.sqrt(bins.shape[1])), rng=rng, **limits)


def search_areas(rows: DataFrame, features, label: str, fold: str, points: list[dict], fills: list[np.ndarray], seed: int) -> dict:
    """AUC of every grid point on every fold's held-out rows, by (point, fold).

    ``points`` are complete settings, ``fills`` what each fold's missing values become.
    """
    edges = bin_edges(rows, features)
    filled = [np.array([np.searchsorted(e, v) for e, v in zip(edges, fill)]) for fill in fills]
    fit_of = lambda p: (int(p["min_samples_leaf"]), p["class_weight"] is not None)
    fits = sorted({*map(fit_of, points)})
    cut_of = lambda p: Cut(p["max_depth"], int(p["min_samples_split"]))
    cuts = list(dict.fromkeys(map(cut_of, points)))
    sizes = {int(p["n_estimators"]) for p in points}
    ends = sorted({*sizes, *range(TREES_PER_TASK, max(sizes), TREES_PER_TASK)})
    jobs = [(f, fit, range(first, end)) for fit in range(len(fits)) for first, end in zip([0, *ends], ends) for f in range(len(fills))]
    wanted = [(i, fits.index(fit_of(p)), int(p["n_estimators"]), cuts.index(cut_of(p))) for i, p in enumerate(points)]

    def held_out_sums(job, bins, labels, folds):
        fold, fit, trees = jobs[job]
        out, (least, balanced) = folds == fold, fits[fit]
        bins = np.where(bins == MISSING, filled[fold], bins).astype(np.uint8)
        if out.all() or not out.any():
            return
        held, sums = bins[out], np.zeros((np.count_nonzero(out), len(cuts)), np.int64)
        for _, n, grown in _forest(bins[~out], labels[~out], trees, balanced, [seed, fold], least=least, min_split=2, depth=max(c.depth for c in cuts)):
            parts = np.rint(grown.value * SHARE).astype(np.int64)
            parts = np.stack([parts[last_kept(grown.levels, grown.parent, grown.rows, cut)] for cut in cuts], axis=1)
            for tree in range(n):
                sums += parts.take(grown.leaves(held, tree), axis=0)
        for i, column in enumerate(sums.T):
            yield pa.record_batch([[fold], [fit], [i], [trees.stop], [labels[out].astype(np.uint8).tobytes()], [column.tobytes()]], ["fold", "fit", "cut", "trees", "labels", "sums"])

    def areas(key, table):
        fold, fit, cut = (k.as_py() for k in key)
        parts = {r["trees"]: r for r in table.to_pylist()}
        good = np.frombuffer(next(iter(parts.values()))["labels"], np.uint8) == 1
        total, found = np.zeros(len(good), np.int64), {}
        for end in sorted(parts):
            total += np.frombuffer(parts[end]["sums"], np.int64)
            if end in sizes and good.any() and not good.all():
                low, high = np.sort(total[~good]), np.sort(total[good])
                below = np.searchsorted(low, high, "left").sum() + np.searchsorted(low, high, "right").sum()
                found[end] = float(below / 2 / len(low) / len(high))
        answers = [(i, found[size]) for i, f, size, c in wanted if (f, c) == (fit, cut) and size in found]
        return pa.table({"candidate": pa.array([i for i, _ in answers], pa.int32()), "fold": pa.array([fold] * len(answers), pa.int32()),
                         "auc": pa.array([a for _, a in answers], pa.float64())})

    packed = _packed(rows, features, label, fold, edges)
    sums = stage(_in_tasks(packed, features, len(jobs), held_out_sums, "fold long, fit long, cut long, trees long, labels binary, sums binary"), rows.sparkSession, "forest-sums")
    found = sums.groupBy("fold", "fit", "cut").applyInArrow(areas, "candidate int, fold int, auc double")
    return {(r["candidate"], r["fold"]): r["auc"] for r in found.collect()}


def fit_nodes(vectors: DataFrame, size: int, features: str, label: str, settings: dict, seed: int) -> DataFrame:
    """The nodes of a forest on vectors of this ``size``, as MLlib saves them."""
    names = [f"x{i}" for i in range(size)]
    rows = vectors.select(label, F.lit(0).alias("fold"), vector_to_array(features).alias("x")).select(label, "fold", *(F.get("x", F.lit(i)).alias(c) for i, c in enumerate(names)))
    edges = bin_edges(rows, names)
    trees = int(settings["n_estimators"])
    jobs = [range(first, min(first + TREES_PER_FIT_TASK, trees)) for first in range(0, trees, TREES_PER_FIT_TASK)]
    limits = {"least": int(settings["min_samples_leaf"]), "min_split": int(settings["min_samples_split"]), "depth": settings["max_depth"]}

    def nodes(job, bins, labels, _):
        for first, n, grown in _forest(bins, labels, jobs[job], settings["class_weight"] is not None, [seed], **limits):
            tree = np.concatenate([np.arange(n), np.zeros(len(grown.parent) - n, np.int64)])
            for level in grown.levels[1:]:
                tree[level] = tree[grown.parent[level]]
            place = np.zeros(len(tree), np.int64)
            for i in range(n):
                place[tree == i] = np.arange(np.count_nonzero(tree == i))
            inner = grown.left >= 0
            left = np.where(inner, grown.left, 0)
            impurity = grown.value * (1 - grown.value)
            spread = impurity * grown.weight
            gain = np.where(inner, (spread - spread[left] - spread[left + inner]) / grown.weight, -1.0)
            edge = np.array([edges[f][c] if i else 0.0 for f, c, i in zip(grown.feature, grown.cut, inner)])
            columns = {"treeID": tree + first, "id": place, "prediction": grown.value, "impurity": impurity, "weight": grown.weight, "rawCount": grown.rows.astype(np.int64), "gain": gain,
                       "leftChild": np.where(inner, place[left], -1), "rightChild": np.where(inner, place[left + inner], -1), "feature": np.where(inner, grown.feature, -1), "edge": edge}
            yield pa.RecordBatch.from_pydict(columns)

    schema = "treeID long, id long, prediction double, impurity double, weight double, rawCount long, gain double, leftChild long, rightChild long, feature long, edge double"
    found = _in_tasks(_packed(rows, names, label, "fold", edges), names, len(jobs), nodes, schema)
    ones = F.col("weight") * F.col("prediction")
    edge = F.when(F.col("feature") >= 0, F.array("edge")).otherwise(F.array().cast("array<double>"))
    split = F.struct(F.col("feature").alias("featureIndex"), edge.alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    return found.withColumns({"impurityStats": F.array("weight", ones, ones), "split": split}).drop("weight", "feature", "edge")
