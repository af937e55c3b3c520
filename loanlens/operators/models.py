"""Classifiers on Spark MLlib: preprocessing estimators, the model factory,
grid search by stratified cross-validation, scoring, and model explanation.

The search fits preprocessing once for each fold, and trees once for each fold and
leaf size: ``trees`` reads every other grid point off the largest forest.  Logistic
regressions of all folds and grid points are fitted together by ``linear``, and forests
on tables that fit in a task by ``forests``.

Preprocessing that must be refitted on every fold is written as small
estimators whose fitted form is a ``SQLTransformer`` with the statistics
inlined, so a fitted pipeline holds only native stages and saves and reloads
like any MLlib model.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target, keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCols, HasLabelCol, HasWeightCol
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from . import forests, linear
from .colstats import column_stats
from .evaluate import roc_auc
from .sampling import balanced_weights
from .trees import Cut, cut_scores, with_min_split, with_nodes

IMPUTED = "__imp"
SCALED = "__std"
FEATURES = "features"
CHANCE = "class_1_share"  # a tree model's class-1 probability


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _num(v) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else f"CAST({float(v)!r} AS DOUBLE)"


class MedianImputer(Estimator, HasInputCols):
    """Learns the exact interpolated median of each input column and fills
    nulls with it into ``<column>__imp``.  Fitted form: a SQLTransformer."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        cols = self.getInputCols()
        per, _ = column_stats(dataset, cols, probs=(0.5,))
        med = {c: per[c].quantiles[0] if per[c].quantiles else None for c in cols}
        outs = ", ".join(f"coalesce({_q(c)}, {_num(med[c])}) AS {_q(c + IMPUTED)}" for c in cols)
        return SQLTransformer(statement=f"SELECT *, {outs} FROM __THIS__")


class PopulationScaler(Estimator, HasInputCols):
    """Learns mean and population standard deviation (0 replaced by 1) and
    writes ``(x - mean) / sd`` into ``<column>__std``."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        cols = self.getInputCols()
        row = dataset.selectExpr(
            *[f"avg({_q(c)}) AS m{i}" for i, c in enumerate(cols)],
            *[f"stddev_pop({_q(c)}) AS s{i}" for i, c in enumerate(cols)],
        ).first()
        outs = []
        for i, c in enumerate(cols):
            sd = row[f"s{i}"]
            sd = 1.0 if sd in (None, 0.0) or math.isnan(sd) else sd
            base = c[: -len(IMPUTED)] if c.endswith(IMPUTED) else c
            outs.append(f"({_q(c)} - {_num(row[f'm{i}'])}) / {_num(sd)} AS {_q(base + SCALED)}")
        return SQLTransformer(statement=f"SELECT *, {', '.join(outs)} FROM __THIS__")


class PenalizedLogisticRegression(Estimator, HasFeaturesCol, HasLabelCol, HasWeightCol):
    """L2 logistic regression with the penalty stated as an inverse strength C
    on the summed log-loss (``sum(loss) + |w|^2 / (2C)``, intercept free).

    MLlib penalises the mean loss, so the fit uses
    ``regParam = 1 / (C * total weight)`` of the rows being fitted, which is
    recomputed on every fold.  The fitted form is the plain MLlib model.
    """

    C = Param(Params._dummy(), "C", "inverse regularization strength", TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "maximum iterations", TypeConverters.toInt)
    tol = Param(Params._dummy(), "tol", "convergence tolerance", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, C=1.0, featuresCol=FEATURES, labelCol="label", weightCol=None,
                 maxIter=1000, tol=1e-9):
        super().__init__()
        self._setDefault(C=1.0, maxIter=1000, tol=1e-9, featuresCol=FEATURES, labelCol="label")
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame):
        w = self.getOrDefault(self.weightCol) if self.isSet(self.weightCol) else None
        total = dataset.agg(F.sum(F.col(w)) if w else F.count(F.lit(1))).first()[0]
        c = self.getOrDefault(self.C)
        lr = LogisticRegression(
            featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(),
            regParam=1.0 / (c * float(total)), elasticNetParam=0.0, standardization=False,
            maxIter=self.getOrDefault(self.maxIter), tol=self.getOrDefault(self.tol),
            family="binomial",
        )
        if w:
            lr.setWeightCol(w)
        return lr.fit(dataset)


MODEL_NAMES = ("logistic_regression", "decision_tree", "random_forest")

# Default search grids per model (hyperparameter -> values).  None means
# unlimited depth.
DEFAULT_GRIDS = {
    "logistic_regression": {"C": [0.01, 0.1, 1, 10, 100]},
    "decision_tree": {
        "max_depth": [5, 10, 15, 20, None],
        "min_samples_split": [2, 5, 10],
        "min_samples_leaf": [1, 2, 4],
    },
    "random_forest": {
        "n_estimators": [50, 100, 200],
        "max_depth": [10, 20, None],
        "min_samples_split": [2, 5, 10],
        "min_samples_leaf": [1, 2, 4],
    },
}

# Library defaults of each model's settings when a caller leaves them out.
DEFAULT_SETTINGS = {
    "logistic_regression": {"C": 1.0},
    "decision_tree": {"max_depth": None, "min_samples_split": 2, "min_samples_leaf": 1},
    "random_forest": {"n_estimators": 100, "max_depth": None, "min_samples_split": 2,
                      "min_samples_leaf": 1},
}

MAX_DEPTH = 30  # deepest tree MLlib builds; stands in for unlimited depth
MAX_BINS = 32  # cut points tried for a feature; more cost time and memory in proportion
WEIGHT = "class_weight"
LEAF = "leaf"
#: Training rows of trees that fill a partition.  Each partition reports on every node,
#: so small training sets are fitted faster in few partitions.
ROWS_PER_PARTITION = 50_000


def check_model_name(name: str) -> None:
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model {name!r}; choose one of {', '.join(MODEL_NAMES)}")


def expand_grid(grid: dict) -> list[dict]:
    """Grid points in grid order: keys sorted, the last key varying fastest."""
    keys = sorted(grid)
    return [dict(zip(keys, vals)) for vals in itertools.product(*(grid[k] for k in keys))]


def complete_settings(name: str, settings: dict) -> dict:
    """One grid point with defaults filled in; unknown names and class weights fail."""
    check_model_name(name)
    full = {**DEFAULT_SETTINGS[name], WEIGHT: None, **settings}
    unknown = set(full) - set(DEFAULT_SETTINGS[name]) - {WEIGHT}
    if unknown:
        raise ValueError(f"unknown settings of {name}: {', '.join(sorted(unknown))}")
    if full[WEIGHT] not in (None, "balanced"):
        raise ValueError(f"class_weight must be None or 'balanced', not {full[WEIGHT]!r}")
    if "max_depth" in full:
        full["max_depth"] = MAX_DEPTH if full["max_depth"] in (None, "None") else min(int(full["max_depth"]), MAX_DEPTH)
    return full


def preprocessing(features) -> Pipeline:
    """Median imputation and standardization into one vector column."""
    features = list(features)
    return Pipeline(stages=[
        MedianImputer(inputCols=features),
        PopulationScaler(inputCols=[c + IMPUTED for c in features]),
        VectorAssembler(inputCols=[c + SCALED for c in features], outputCol=FEATURES),
    ])


def as_given(features) -> Pipeline:
    """Features that are standardized already, in one vector column; nulls count as 0."""
    features = list(features)
    outs = ", ".join(f"coalesce({_q(c)}, 0D) AS {_q(c + SCALED)}" for c in features)
    return Pipeline(stages=[SQLTransformer(statement=f"SELECT *, {outs} FROM __THIS__"),
                            VectorAssembler(inputCols=[c + SCALED for c in features], outputCol=FEATURES)])


def fit_classifier(vectors: DataFrame, name: str, label: str, settings: dict, seed: int = 42, max_bins: int = MAX_BINS):
    """Fit one classifier on ``features`` and ``label``.  Balanced class weights are
    those of the rows being fitted.

    Trees regress the 0/1 label: its variance is half the Gini impurity, so they
    split as Gini trees do, but keep the class-1 share of every leaf.  MLlib's
    classifiers merge neighbouring leaves of equal majority and lose those shares.
    """
    s = complete_settings(name, settings)
    weight = "weight" if s[WEIGHT] else None
    if weight:
        vectors = balanced_weights(vectors, label, weight)
    if name != "logistic_regression":
        # Seeded forests draw rows by place, so rows are placed by content, not by arrival.
        vectors = vectors.repartition(max(1, vectors.count() // ROWS_PER_PARTITION), "_key").sortWithinPartitions("_key")
    else:
        return PenalizedLogisticRegression(C=float(s["C"]), featuresCol=FEATURES, labelCol=label, weightCol=weight).fit(vectors)
    shared = {"featuresCol": FEATURES, "labelCol": label, "predictionCol": CHANCE, "leafCol": LEAF,
              "maxDepth": s["max_depth"], "minInstancesPerNode": int(s["min_samples_leaf"]), "maxBins": max_bins,
              "seed": seed, "cacheNodeIds": True, **({"weightCol": weight} if weight else {})}
    if name == "decision_tree":
        model = DecisionTreeRegressor(**shared).fit(vectors)
    else:
        model = RandomForestRegressor(numTrees=int(s["n_estimators"]), featureSubsetStrategy="sqrt", **shared).fit(vectors)
    if int(s["min_samples_split"]) > 2 * int(s["min_samples_leaf"]):
        model = with_min_split(model, vectors.sparkSession, int(s["min_samples_split"]))
    return model


def _fit_small_forest(vectors: DataFrame, label: str, settings: dict, seed: int):
    """A forest grown inside tasks, as MLlib's model.  MLlib makes models only by fitting,
    so it fits two rows, and the trees are put in their place."""
    spark, size = vectors.sparkSession, len(vectors.first()[FEATURES])
    two = spark.createDataFrame([(Vectors.dense([float(y)] * size), y) for y in (0, 1)], [FEATURES, label]).coalesce(1)
    shell = RandomForestRegressor(featuresCol=FEATURES, labelCol=label, predictionCol=CHANCE, leafCol=LEAF, numTrees=int(settings["n_estimators"]), seed=seed,
                                  maxDepth=settings["max_depth"], minInstancesPerNode=int(settings["min_samples_leaf"]), featureSubsetStrategy="sqrt").fit(two)
    return with_nodes(shell, forests.fit_nodes(vectors, size, FEATURES, label, settings, seed))


def _scaled_columns(prepared: PipelineModel, rows: DataFrame) -> list[str]:
    return [c for c in prepared.transform(rows.limit(0)).columns if c.endswith(SCALED)]


def training_vectors(prepared: PipelineModel, rows: DataFrame, label: str) -> DataFrame:
    """The preprocessed rows as written vectors, with a ``_key`` of their content."""
    names = _scaled_columns(prepared, rows)
    keyed = prepared.transform(rows).select(FEATURES, label, F.xxhash64(label, *names).alias("_key"))
    return stage(keyed, rows.sparkSession, "vectors")


def fit_pipeline(train: DataFrame, name: str, features, label: str, settings=None,
                 seed: int = 42, prepare=preprocessing, searched: bool = False) -> PipelineModel:
    """Preprocessing (``prepare`` makes it from the features) and classifier as one fitted unit.
    With ``searched``, forests grow as they do in a search."""
    settings = complete_settings(name, settings or {})
    prepared = prepare(features).fit(train)
    model = _fit_linear(prepared, train, label, settings) if name == "logistic_regression" else None
    if model is None:
        vectors = training_vectors(prepared, train, label)
        small = searched and name == "random_forest" and vectors.count() <= forests.MOST_ROWS
        model = _fit_small_forest(vectors, label, settings, seed) if small else fit_classifier(vectors, name, label, settings, seed)
    return PipelineModel(stages=[*prepared.stages, model])


def _fit_linear(prepared: PipelineModel, rows: DataFrame, label: str, settings: dict):
    """A logistic regression fitted by a few passes over the rows as they are stored, or
    None if they lack a class."""
    names = _scaled_columns(prepared, rows)
    vectors = prepared.transform(rows).select(F.lit(0).alias("_part"), label, *names)
    c, balanced = float(settings["C"]), settings[WEIGHT] is not None
    found = linear.fit_groups(vectors, names, label, "_part", np.ones((1, 1), dtype=bool), [linear.Scaling.none(len(names))], [(c, balanced)])
    return linear_model(found[0, 0], label, rows.sparkSession) if found.any() else None


def linear_model(coefficients: np.ndarray, label: str, spark: SparkSession):
    """MLlib's model with these coefficients, intercept first.

    MLlib makes models only by fitting, so it fits three rows with every coefficient
    bounded to its value.  Their features have a deviation of 1, so none is rescaled.
    """
    intercept, weights = [float(coefficients[0])], [float(w) for w in coefficients[1:]]
    rows = spark.createDataFrame([(Vectors.dense([x] * len(weights)), y) for x, y in ((-1.0, 0), (0.0, 1), (1.0, 1))], [FEATURES, label])
    at, start = Matrices.dense(1, len(weights), weights), Vectors.dense(intercept)
    return LogisticRegression(featuresCol=FEATURES, labelCol=label, maxIter=0, standardization=False, family="binomial",
                              lowerBoundsOnCoefficients=at, upperBoundsOnCoefficients=at,
                              lowerBoundsOnIntercepts=start, upperBoundsOnIntercepts=start).fit(rows)


@dataclass
class Search:
    """Grid points and each one's AUC on every fold."""

    points: list[dict]
    fold_scores: list[list[float]]

    @property
    def means(self) -> list[float]:
        return [sum(s) / len(s) for s in self.fold_scores]

    @property
    def stds(self) -> list[float]:
        return [math.sqrt(sum((v - m)**2 for v in s) / len(s)) for s, m in zip(self.fold_scores, self.means)]


def _shared_fits(name: str, points: list[dict]) -> list[tuple[dict, list[int]]]:
    """Settings to fit, each with the grid points that its model answers."""
    groups: dict[tuple, list[int]] = {}
    full = [complete_settings(name, p) for p in points]
    for i, p in enumerate(full):
        groups.setdefault((p["min_samples_leaf"], p[WEIGHT]), []).append(i)
    fits = []
    for members in groups.values():
        largest = dict(full[members[0]])
        for size in {"n_estimators", "max_depth"} & set(largest):
            largest[size] = max(full[i][size] for i in members)
        largest["min_samples_split"] = 2
        fits.append((largest, members))
    return fits


def _chances(name: str, model, held_out: DataFrame, points: list[dict]) -> DataFrame:
    """Held-out rows with ``chances``, the class-1 probability at every point."""
    scored = model.transform(held_out)
    if name == "decision_tree":
        scored = scored.withColumn(LEAF, array_to_vector(F.array(LEAF)))
    cuts = [(int(p.get("n_estimators", 1)), Cut(p["max_depth"], int(p["min_samples_split"]))) for p in points]
    return scored.withColumn("chances", cut_scores(model, held_out, cuts, LEAF))


def grid_search(train: DataFrame, name: str, features, label: str, grid=None, fold_col: str = "fold",
                k: int = 5, seed: int = 42, parallelism: int = 8, prepare=preprocessing) -> Search:
    """AUC of every grid point on every fold in ``fold_col``, preprocessing fitted on the
    other folds.  Fits run side by side.  Raises when a fold has no AUC."""
    spark = train.sparkSession
    points = expand_grid(grid if grid is not None else DEFAULT_GRIDS[name])
    full = [complete_settings(name, p) for p in points]
    if name == "logistic_regression":
        return _scores(points, k, _linear_chances(train, features, label, full, fold_col, k, prepare is as_given))
    if name == "random_forest" and train.count() <= forests.MOST_ROWS:
        scalings = [linear.Scaling.none(len(features))] * k if prepare is as_given else linear.fit_scalings(train, features, fold_col, ~np.eye(k, dtype=bool))
        return _search(points, k, forests.search_areas(train, list(features), label, fold_col, full, [s.fill for s in scalings], seed))

    def split(fold: int):
        fitted = prepare(features).fit(train.filter(F.col(fold_col) != fold))
        return tuple(training_vectors(fitted, train.filter(rows), label) for rows in (F.col(fold_col) != fold, F.col(fold_col) == fold))

    def run(job):
        fold, (settings, members) = job
        fit_rows, held_out = folds[fold]
        model = fit_classifier(fit_rows, name, label, settings, seed)
        scored = _chances(name, model, held_out, [full[i] for i in members])
        scored = scored.select(F.col(label).alias("true_label"), F.posexplode("chances").alias("_at", "probability"))
        candidate = F.get(F.array(*map(F.lit, members)), F.col("_at"))
        return stage(scored.select(F.lit(fold).alias("fold"), candidate.alias("candidate"), "true_label", "probability"), spark, "fold-scores")

    with ThreadPool(parallelism) as pool:
        folds = pool.map(inheritable_thread_target(spark)(split), range(k), chunksize=1)
        fits = sorted(_shared_fits(name, points), key=lambda fit: fit[0]["min_samples_leaf"])
        scored = pool.map(inheritable_thread_target(spark)(run), [(f, fit) for fit in fits for f in range(k)], chunksize=1)
    return _scores(points, k, reduce(DataFrame.unionByName, scored))


def _linear_chances(train: DataFrame, features, label: str, points: list[dict], fold_col: str, k: int, scaled: bool) -> DataFrame:
    """Held-out rows with their class-1 probability at every point, all folds and points
    fitted together."""
    uses = ~np.eye(k, dtype=bool)
    scalings = [linear.Scaling.none(len(features))] * k if scaled else linear.fit_scalings(train, features, fold_col, uses)
    settings = [(float(p["C"]), p[WEIGHT] is not None) for p in points]
    fitted = linear.fit_groups(train, features, label, fold_col, uses, scalings, settings)
    return linear.judged(train, features, label, fold_col, scalings, fitted).withColumnsRenamed({"part": "fold", "setting": "candidate"})


def _scores(points: list[dict], k: int, scored: DataFrame) -> Search:
    """AUC of every point on every fold, from the held-out rows' probabilities."""
    return _search(points, k, {(r["candidate"], r["fold"]): r["auc"] for r in roc_auc(scored, ("candidate", "fold")).collect()})


def _search(points: list[dict], k: int, areas: dict) -> Search:
    scores = [[areas.get((i, f)) for f in range(k)] for i in range(len(points))]
    if any(v is None or math.isnan(v) for s in scores for v in s):
        raise ValueError("a cross-validation score is NaN; the search cannot pick a model")
    return Search(points, scores)


def best_index(means) -> int:
    """First grid point with the highest mean."""
    top = max(means)
    return next(i for i, m in enumerate(means) if m == top)


def score(model: PipelineModel, df: DataFrame, keep=("application_id",)) -> DataFrame:
    """Class-1 probability and predicted label (1 when probability > 0.5)."""
    out = model.transform(df)
    p1 = F.col(CHANCE) if CHANCE in out.columns else vector_to_array(F.col("probability"))[1]
    return out.select(*keep, p1.alias("probability"),
                      (p1 > F.lit(0.5)).cast("int").alias("predicted_label"))


def classifier_of(model: PipelineModel):
    return model.stages[-1]


def feature_importances(model: PipelineModel, features) -> list[tuple[str, float]]:
    imp = classifier_of(model).featureImportances.toArray()
    return list(zip(features, [float(v) for v in imp]))


def coefficients(model: PipelineModel, features) -> list[tuple[str, float]]:
    clf = classifier_of(model)
    return [("intercept", float(clf.intercept))] + list(
        zip(features, [float(v) for v in clf.coefficients.toArray()]))


def median_table(df: DataFrame, columns) -> DataFrame:
    """One row per column: exact interpolated median of its non-null values
    (null if none) and its null count."""
    per, _ = column_stats(df, columns, probs=(0.5,))
    rows = [(c, s.quantiles[0] if s.quantiles else None, s.nulls) for c, s in per.items()]
    return df.sparkSession.createDataFrame(rows, "feature string, median double, n_missing bigint")


def apply_medians(df: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill nulls with saved medians (a table with one row per feature)."""
    values = {r["feature"]: r["median"] for r in medians.collect()}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()
                           if c in df.columns and v is not None})
