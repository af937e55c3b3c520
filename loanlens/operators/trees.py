"""One grown forest read as many smaller ones.

A tree that may not split nodes of fewer than ``s`` rows, or below depth ``d``, is the
fully grown tree cut at those nodes, and the first trees of a forest are a forest.  So a
search over sizes, depths and split limits needs one fit for each leaf size, and MLlib,
which has no split limit, gets one: the grown model is cut and loaded again.

Node tables come from MLlib's saved models.  They are as large as the model, which the
driver holds anyway.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path


@dataclass(frozen=True)
class Cut:
    """Where trees end: at this depth, and at nodes with fewer rows than ``min_split``."""

    depth: int
    min_split: int


def last_kept(levels: list, parent: np.ndarray, rows: np.ndarray, cut: Cut) -> np.ndarray:
    """For each node, itself or the node above at which the cut tree ends."""
    kept = np.arange(len(parent))
    ends = rows < cut.min_split
    for depth, level in enumerate(levels[1:], start=1):
        above = kept[parent[level]]
        ended = (above != parent[level]) | ends[above] | (depth > cut.depth)
        kept[level] = np.where(ended, above, level)
    return kept


class Nodes:
    """The nodes of all trees of a saved model, parents before their children."""

    def __init__(self, spark: SparkSession, path: str):
        table = spark.read.parquet(f"{path}/data")
        if "nodeData" not in table.columns:  # a single tree
            table = table.select(F.lit(0).alias("treeID"), F.struct("*").alias("nodeData"))
        self.table = table.select("treeID", "nodeData.*").orderBy("treeID", "id").toArrow()
        column = lambda name: self.table[name].to_numpy()
        self.tree, ids, left, right = map(column, ("treeID", "id", "leftChild", "rightChild"))
        self.value, self.rows, self.is_leaf = column("prediction"), column("rawCount"), left < 0
        self.first = np.searchsorted(self.tree, self.tree)  # where each node's tree starts
        self.parent = np.full(len(ids), -1)
        for child in (left, right):
            self.parent[(self.first + child)[~self.is_leaf]] = np.flatnonzero(~self.is_leaf)
        self.levels = [np.flatnonzero(self.parent < 0)]
        while len(self.levels[-1]):
            inner = self.levels[-1][~self.is_leaf[self.levels[-1]]]
            self.levels.append(np.sort(np.concatenate([self.first[inner] + c[inner] for c in (left, right)])))

    def last_kept(self, cut: Cut) -> np.ndarray:
        return last_kept(self.levels, self.parent, self.rows, cut)

    def leaf_values(self, cuts: list[Cut]) -> tuple[np.ndarray, np.ndarray]:
        """Value of each leaf under each cut, and the number of leaves before each tree."""
        leaves = np.flatnonzero(self.is_leaf)
        values = np.stack([self.value[self.last_kept(cut)[leaves]] for cut in cuts])
        return values, np.searchsorted(self.tree[leaves], np.arange(self.tree[-1] + 1))


def cut_scores(model, held_out: DataFrame, points: list[tuple[int, Cut]], leaf_column: str) -> Column:
    """For each (number of trees, cut), the mean value of the first trees so cut, as an
    array column over ``model.transform(held_out)``."""
    spark = held_out.sparkSession
    path = scratch_path(spark, "grown-forest")
    model.save(path)
    cuts = list(dict.fromkeys(cut for _, cut in points))
    values, starts = Nodes(spark, path).leaf_values(cuts)
    shipped = spark.sparkContext.broadcast((values, starts))

    @F.arrow_udf("array<double>")
    def scores(leaves: pa.Array) -> pa.Array:
        values, starts = shipped.value
        at = leaves.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(starts)).astype(np.int64) + starts
        sums = {cut: np.cumsum(values[i][at], axis=1) for i, cut in enumerate(cuts)}
        found = np.stack([sums[cut][:, trees - 1] / trees for trees, cut in points], axis=1)
        return pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * len(points), found.ravel())

    return scores(vector_to_array(F.col(leaf_column)))


def with_min_split(model, spark: SparkSession, min_split: int):
    """The fitted tree or forest without the splits of nodes with fewer rows."""
    path, out = (scratch_path(spark, name) for name in ("grown-model", "cut-model"))
    model.save(path)
    nodes = Nodes(spark, path)
    kept = nodes.last_kept(Cut(len(nodes.levels), min_split))
    stays = kept == np.arange(len(kept))
    number = np.cumsum(stays) - 1
    number -= number[nodes.first]
    ends = nodes.is_leaf | (nodes.rows < min_split)
    columns = {name: nodes.table[name] for name in nodes.table.column_names}
    columns["id"] = pa.array(number, pa.int32())
    for side in ("leftChild", "rightChild"):
        child = nodes.first + nodes.table[side].to_numpy()
        columns[side] = pa.array(np.where(ends, -1, number[np.where(ends, 0, child)]), pa.int32())
    return _with_nodes(model, path, out, spark.createDataFrame(pa.table(columns).filter(pa.array(stays))))


def with_nodes(model, nodes: DataFrame):
    """A fitted forest with the same settings but these trees."""
    path, out = (scratch_path(nodes.sparkSession, name) for name in ("model", "model-of-nodes"))
    model.save(path)
    return _with_nodes(model, path, out, nodes)


def _with_nodes(model, path: str, out: str, rows: DataFrame):
    """The model saved at ``path`` with other nodes, saved at ``out`` and loaded."""
    spark = rows.sparkSession
    saved = spark.read.parquet(f"{path}/data")
    if "nodeData" in saved.columns:
        kinds = saved.schema["nodeData"].dataType
        rows = rows.select("treeID", F.struct(*(F.col(f.name).cast(f.dataType) for f in kinds)).alias("nodeData"))
        spark.read.parquet(f"{path}/treesMetadata").write.parquet(f"{out}/treesMetadata")
    rows.select(*(F.col(f.name).cast(f.dataType) for f in saved.schema)).write.parquet(f"{out}/data")
    spark.read.text(f"{path}/metadata").coalesce(1).write.text(f"{out}/metadata")
    return type(model).load(out)
