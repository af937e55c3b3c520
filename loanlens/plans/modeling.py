"""Training, tuning, scoring and evaluation jobs.

A workspace folder (default: a fresh folder under the shared checkpoint
root) holds every stage a job writes: the cleaned table, the prepared splits
and scaler, each model's fitted pipeline and metadata, predictions, metrics
and importances, and the append-only runs table.  Later stages read earlier
ones back, so a job can resume from saved stages and a lost executor never
forces a recomputation from raw input.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import evaluate as E
from ..operators import models as M
from ..operators import sampling as S
from ..operators.features import apply_standardizer, fit_standardizer
from ..session import scratch_path, stage
from ..sources.raw import read_table
from ..sources.tables import fingerprint, write_table
from .cleaning import run_cleaning
from .preparation import Prepared, prepare
from .tables import load_raw, load_spec

ID = "application_id"
SEED = 42


def _path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


class Workspace:
    """Folder layout of one credit-model workspace."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __getattr__(self, name):
        raise AttributeError(name)

    @property
    def clean(self):
        return f"{self.root}/clean"

    @property
    def prepared(self):
        return f"{self.root}/prepared"

    def model(self, name):
        return f"{self.root}/models/{name}"

    def metadata(self, name):
        return f"{self.root}/metadata/{name}"

    def predictions(self, name):
        return f"{self.root}/predictions/{name}"

    def metrics(self, name):
        return f"{self.root}/metrics/{name}"

    def importances(self, name):
        return f"{self.root}/importances/{name}"

    @property
    def runs(self):
        return f"{self.root}/runs"


def stage_clean(spark: SparkSession, tables_dir: str, ws: Workspace, skip: bool = False) -> DataFrame:
    """Run the cleaning job into the workspace, or read its saved output."""
    if skip:
        if not _path_exists(spark, ws.clean):
            raise FileNotFoundError(f"no saved cleaned table at {ws.clean}")
        return read_table(spark, ws.clean)
    spec = load_spec(spark, tables_dir)
    clean, _ = run_cleaning(spark, load_raw(spark, tables_dir, null_tokens=False), spec, ws.clean)
    return clean


def stage_prepared(spark: SparkSession, tables_dir: str, ws: Workspace, skip_clean: bool = False,
                   skip: bool = False) -> Prepared:
    """Prepare splits into the workspace, or reuse the saved ones."""
    spec = load_spec(spark, tables_dir)
    if skip:
        if not _path_exists(spark, f"{ws.prepared}/unscaled"):
            raise FileNotFoundError(f"no saved splits at {ws.prepared}")
        return Prepared(ws.prepared, spec, spec.features, {})
    clean = stage_clean(spark, tables_dir, ws, skip=skip_clean)
    return prepare(spark, clean, spec, ws.prepared)


def workspace_for(spark: SparkSession, tables_dir: str, root: str | None = None):
    ws = Workspace(root or scratch_path(spark, "credit"))
    return ws, stage_prepared(spark, tables_dir, ws)


# ------------------------------------------------------------------ training

TRAIN_META_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("best_params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("cv_auc_mean", T.DoubleType()),
    T.StructField("cv_auc_std", T.DoubleType()),
    T.StructField("cv_folds", T.IntegerType()),
    T.StructField("n_samples", T.LongType()),
    T.StructField("n_features", T.IntegerType()),
    T.StructField("class_0", T.LongType()),
    T.StructField("class_1", T.LongType()),
    T.StructField("training_date", T.TimestampType()),
])


def params_text(p: dict) -> dict:
    return {k: ("None" if v is None else str(v)) for k, v in p.items()}


def with_folds(spark: SparkSession, train: DataFrame, label: str, k: int, seed: int) -> DataFrame:
    """Train rows with a seeded stratified fold column, written once so that
    every fit of the search re-reads the same stage."""
    return stage(S.stratified_folds(train, label, k, seed, id_col=ID), spark, "folds")


def train_model_job(spark: SparkSession, prepared: Prepared, ws: Workspace, model_name: str,
                    grid=None, k: int = 5, seed: int = SEED):
    """Grid search on the train split, refit the best point on all train rows,
    save the pipeline and a metadata record.  Returns (metadata, model, search)."""
    M.check_model_name(model_name)
    if not 2 <= k <= 10:
        raise ValueError(f"fold count must be between 2 and 10, got {k}")
    spec = prepared.spec
    train = with_folds(spark, prepared.unscaled(spark, "train"), spec.target, k, seed)
    search = M.grid_search(train, model_name, spec.features, spec.target, grid, "fold", k, seed)
    best = M.best_index(search.means)
    model = M.fit_pipeline(train, model_name, spec.features, spec.target, search.points[best], seed, searched=True)
    model.write().overwrite().save(ws.model(model_name))
    counts = train.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col(spec.target) == 0).alias("c0"),
                       F.count_if(F.col(spec.target) == 1).alias("c1")).first()
    row = (model_name, params_text(search.points[best]), search.means[best], search.stds[best], k,
           counts["n"], len(spec.features), counts["c0"], counts["c1"],
           dt.datetime.now(dt.timezone.utc))
    meta = spark.createDataFrame([row], TRAIN_META_SCHEMA)
    meta.write.mode("overwrite").json(ws.metadata(model_name))
    return meta, model, search


# ---------------------------------------------------------------- evaluation

EVAL_COLUMNS = ("model_name", "n_test", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall",
                "f1_score", "auc_roc")


def test_predictions(prepared: Prepared, spark: SparkSession, model: PipelineModel) -> DataFrame:
    spec = prepared.spec
    test = prepared.unscaled(spark, "test")
    return M.score(model, test, keep=(ID, F.col(spec.target).alias("true_label")))


def metrics_of(preds: DataFrame, model_name: str) -> DataFrame:
    """One row of class-1 metrics and confusion counts from scored rows."""
    keyed = preds.withColumn("model_name", F.lit(model_name))
    conf = E.confusion_counts(keyed, ("model_name",))
    met = E.binary_metrics(conf, ("model_name",))
    auc = E.roc_auc(keyed, ("model_name",)).select("model_name", F.col("auc").alias("auc_roc"))
    out = conf.join(met, "model_name").join(auc, "model_name")
    return out.select("model_name", F.col("n").alias("n_test"), "tn", "fp", "fn", "tp", "accuracy",
                      "precision", "recall", F.col("f1").alias("f1_score"), "auc_roc")


def evaluate_model_job(spark: SparkSession, prepared: Prepared, ws: Workspace,
                       model_name: str) -> DataFrame:
    """Score the test split with the saved model; write per-row predictions,
    the metrics record and, for tree models, feature importances."""
    model = PipelineModel.load(ws.model(model_name))
    preds = test_predictions(prepared, spark, model)
    write_table(preds.select(ID, "true_label", "predicted_label", "probability"),
                ws.predictions(model_name))
    preds = read_table(spark, ws.predictions(model_name))
    metrics = metrics_of(preds, model_name)
    metrics.write.mode("overwrite").json(ws.metrics(model_name))
    clf = M.classifier_of(model)
    if hasattr(clf, "featureImportances"):
        imp = M.feature_importances(model, prepared.spec.features)
        spark.createDataFrame(imp, "feature string, importance double").write.mode(
            "overwrite").parquet(ws.importances(model_name))
    return spark.read.schema(metrics.schema).json(ws.metrics(model_name)).select(*EVAL_COLUMNS)


# ------------------------------------------------------------ registered jobs

def train_model(spark: SparkSession, tables_dir: str, model_name: str = "logistic_regression",
                grid=None, k: int = 5) -> DataFrame:
    """Tune one classifier on the train split and save it with its metadata."""
    ws, prepared = workspace_for(spark, tables_dir)
    meta, _, _ = train_model_job(spark, prepared, ws, model_name, grid, k)
    return meta


def evaluate_model(spark: SparkSession, tables_dir: str, model_name: str = "logistic_regression",
                   k: int = 5) -> DataFrame:
    """Train (as train_model) and evaluate the saved model on the test split."""
    ws, prepared = workspace_for(spark, tables_dir)
    train_model_job(spark, prepared, ws, model_name, None, k)
    return evaluate_model_job(spark, prepared, ws, model_name)


def run_credit_model(spark: SparkSession, tables_dir: str, model_name: str = "random_forest",
                     k: int = 5, skip_cleaning: bool = False, skip_preparation: bool = False,
                     workspace: str | None = None, grid=None) -> DataFrame:
    """Clean, prepare, train and evaluate one model end to end.  The skip
    flags reuse the workspace's saved cleaned table or saved splits; a skipped
    stage whose output is absent fails.  Any failure raises."""
    M.check_model_name(model_name)
    ws = Workspace(workspace or scratch_path(spark, "credit"))
    prepared = stage_prepared(spark, tables_dir, ws, skip_clean=skip_cleaning or skip_preparation,
                              skip=skip_preparation)
    train_model_job(spark, prepared, ws, model_name, grid, k)
    return evaluate_model_job(spark, prepared, ws, model_name)


LEADERBOARD_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("cv_auc_mean", T.DoubleType()),
    T.StructField("test_accuracy", T.DoubleType()),
    T.StructField("test_precision", T.DoubleType()),
    T.StructField("test_recall", T.DoubleType()),
    T.StructField("test_f1", T.DoubleType()),
    T.StructField("test_auc", T.DoubleType()),
    T.StructField("error", T.StringType()),
])


def compare_models(spark: SparkSession, tables_dir: str, models=M.MODEL_NAMES, k: int = 3,
                   skip_prep: bool = False, workspace: str | None = None, grids=None) -> DataFrame:
    """Prepare once, then train and evaluate the models side by side; a failing
    model gets an error row and the others still run.  Ranked by test AUC (null
    as 0), ties by name; only a successful rank-1 model is best."""
    ws = Workspace(workspace or scratch_path(spark, "credit"))
    prepared = stage_prepared(spark, tables_dir, ws, skip_clean=skip_prep, skip=skip_prep)

    def row(name: str) -> tuple:
        try:
            grid = (grids or {}).get(name)
            meta, _, _ = train_model_job(spark, prepared, ws, name, grid, k)
            met = evaluate_model_job(spark, prepared, ws, name).first()
            return (name, meta.first()["cv_auc_mean"], met["accuracy"], met["precision"],
                    met["recall"], met["f1_score"], met["auc_roc"], None)
        except Exception as exc:  # one failure must not stop the comparison
            return (name, None, None, None, None, None, None, f"{type(exc).__name__}: {exc}")

    # Much of a search waits for small jobs, so another model can use the machines meanwhile.
    names = list(dict.fromkeys(models))
    with ThreadPool(max(1, len(names))) as pool:
        found = dict(zip(names, pool.map(inheritable_thread_target(spark)(row), names, chunksize=1)))
    rows = [found[name] for name in models]
    board = spark.createDataFrame(rows, LEADERBOARD_SCHEMA)
    board.write.mode("overwrite").parquet(f"{ws.root}/leaderboard")
    board = read_table(spark, f"{ws.root}/leaderboard")
    from pyspark.sql import Window
    w = Window.orderBy(F.coalesce(F.col("test_auc"), F.lit(0.0)).desc(), F.col("model_name"))
    ranked = board.withColumn("rank", F.row_number().over(w))  # one row per model
    return ranked.withColumn("is_best", (F.col("rank") == 1) & F.col("error").isNull())


def score_batch(spark: SparkSession, tables_dir: str, model_name: str = "logistic_regression") -> DataFrame:
    """Score every cleaned application with the tuned model."""
    ws, prepared = workspace_for(spark, tables_dir)
    _, model, _ = train_model_job(spark, prepared, ws, model_name)
    clean = read_table(spark, ws.clean)
    return M.score(model, clean)


def reload_and_score(spark: SparkSession, tables_dir: str, model_name: str = "logistic_regression") -> DataFrame:
    """Save the tuned model, load it back without refitting and score the
    test rows."""
    ws, prepared = workspace_for(spark, tables_dir)
    train_model_job(spark, prepared, ws, model_name)
    model = PipelineModel.load(ws.model(model_name))
    return M.score(model, prepared.unscaled(spark, "test"))


def fit_preprocess_and_model(spark: SparkSession, tables_dir: str,
                             model_name: str = "logistic_regression", settings=None) -> DataFrame:
    """Fit imputation, scaling and a classifier as one unit on the train rows
    and score the unscaled test rows with it."""
    M.check_model_name(model_name)
    ws, prepared = workspace_for(spark, tables_dir)
    spec = prepared.spec
    model = M.fit_pipeline(prepared.unscaled(spark, "train"), model_name, spec.features,
                           spec.target, settings)
    return M.score(model, prepared.unscaled(spark, "test"))


def _fit_on_all_clean(spark: SparkSession, tables_dir: str, c: float):
    ws = Workspace(scratch_path(spark, "credit"))
    clean = stage_clean(spark, tables_dir, ws)
    spec = load_spec(spark, tables_dir)
    model = M.fit_pipeline(clean, "logistic_regression", spec.features, spec.target, {"C": c})
    return model, spec


def train_logistic_regression(spark: SparkSession, tables_dir: str, c: float = 0.1) -> DataFrame:
    """L2 logistic regression (C = 0.1) on all cleaned rows, features
    standardized over those rows; intercept and coefficients."""
    model, spec = _fit_on_all_clean(spark, tables_dir, c)
    return spark.createDataFrame(M.coefficients(model, spec.features), "term string, coefficient double")


def feature_coefficients(spark: SparkSession, tables_dir: str, c: float = 0.1, top: int = 15) -> DataFrame:
    """Features ranked by absolute logistic coefficient, top 15."""
    model, spec = _fit_on_all_clean(spark, tables_dir, c)
    coef = M.coefficients(model, spec.features)[1:]
    ranked = sorted(coef, key=lambda t: (-abs(t[1]), t[0]))[:top]
    rows = [(i + 1, f, v, abs(v)) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, coefficient double, abs_coefficient double")


def _fit_tree(spark, tables_dir, name, settings):
    ws, prepared = workspace_for(spark, tables_dir)
    spec = prepared.spec
    model = M.fit_pipeline(prepared.unscaled(spark, "train"), name, spec.features, spec.target,
                           settings, seed=SEED)
    preds = test_predictions(prepared, spark, model).withColumn("model_name", F.lit(name))
    auc = E.roc_auc(preds, ("model_name",)).select("model_name", F.col("auc").alias("test_auc"))
    return model, auc, spec


def train_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One seeded Gini tree (depth 5, 5 rows to split, 1 per leaf) fitted on
    the train split; its depth, leaves and test AUC."""
    model, auc, _ = _fit_tree(spark, tables_dir, "decision_tree",
                              {"max_depth": 5, "min_samples_split": 5, "min_samples_leaf": 1})
    tree = M.classifier_of(model)
    leaves = (tree.numNodes + 1) // 2
    return auc.select("model_name", F.lit(tree.depth).alias("depth"),
                      F.lit(leaves).alias("n_leaves"), "test_auc")


def _forest(spark, tables_dir):
    return _fit_tree(spark, tables_dir, "random_forest",
                     {"n_estimators": 50, "max_depth": 10, "min_samples_split": 5,
                      "min_samples_leaf": 1})


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded forest of 50 bootstrapped Gini trees (depth 10) fitted on the
    train split; its size and test AUC."""
    model, auc, _ = _forest(spark, tables_dir)
    return auc.select("model_name", F.lit(M.classifier_of(model).getNumTrees).alias("n_trees"),
                      "test_auc")


def feature_importance(spark: SparkSession, tables_dir: str, top: int = 15) -> DataFrame:
    """Impurity importance of each feature in the forest, highest 15."""
    model, _, spec = _forest(spark, tables_dir)
    imp = sorted(M.feature_importances(model, spec.features), key=lambda t: (-t[1], t[0]))[:top]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(imp)],
                                 "rank int, feature string, importance double")


def grid_search(spark: SparkSession, tables_dir: str, model_name: str = "logistic_regression",
                grid=None, k: int = 5) -> DataFrame:
    """Every grid point's fold-mean AUC, population spread, rank (equal means
    share the lower rank) and the winner (first best in grid order)."""
    ws, prepared = workspace_for(spark, tables_dir)
    spec = prepared.spec
    train = with_folds(spark, prepared.unscaled(spark, "train"), spec.target, k, SEED)
    search = M.grid_search(train, model_name, spec.features, spec.target, grid, "fold", k, SEED)
    means, best = search.means, M.best_index(search.means)
    rows = [(i, params_text(p), m, s, 1 + sum(o > m for o in means), i == best)
            for i, (p, m, s) in enumerate(zip(search.points, means, search.stds))]
    return spark.createDataFrame(rows, "candidate int, params map<string,string>, mean_auc double, "
                                       "std_auc double, rank int, is_best boolean")


def cross_val_score(spark: SparkSession, tables_dir: str, c: float = 0.1, k: int = 5) -> DataFrame:
    """Per-fold AUC of logistic regression with C = 0.1 under seeded stratified
    k-fold, preprocessing refitted per fold; mean and population spread."""
    ws, prepared = workspace_for(spark, tables_dir)
    spec = prepared.spec
    train = with_folds(spark, prepared.unscaled(spark, "train"), spec.target, k, SEED)
    search = M.grid_search(train, "logistic_regression", spec.features, spec.target, {"C": [c]}, "fold", k, SEED)
    rows = [(fold, auc, search.means[0], search.stds[0]) for fold, auc in enumerate(search.fold_scores[0])]
    return spark.createDataFrame(rows, "fold int, auc double, mean_auc double, std_auc double")


RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    T.StructField("n_features", T.IntegerType()),
    T.StructField("train_class_0", T.LongType()),
    T.StructField("train_class_1", T.LongType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("cv_auc_mean", T.DoubleType()),
    T.StructField("cv_auc_std", T.DoubleType()),
    T.StructField("test_auc", T.DoubleType()),
    T.StructField("test_accuracy", T.DoubleType()),
    T.StructField("test_f1", T.DoubleType()),
    T.StructField("passed_gate", T.BooleanType()),
    T.StructField("dataset_fingerprint", T.StringType()),
])


def record_run(spark: SparkSession, prepared: Prepared, ws: Workspace, model_name: str,
               gate: float = 0.75, grid=None, k: int = 5) -> DataFrame:
    """Train and evaluate one model and append one record to the runs table
    (never rewriting earlier records).  Returns the appended record."""
    started = dt.datetime.now(dt.timezone.utc)
    run_id = time.time_ns() // 1000 * 10 + os.getpid() % 10
    meta, _, _ = train_model_job(spark, prepared, ws, model_name, grid, k)
    met = evaluate_model_job(spark, prepared, ws, model_name).first()
    m = meta.first()
    train = prepared.unscaled(spark, "train").select(ID, *prepared.spec.features, prepared.spec.target)
    fp = fingerprint(train).first()
    test_rows = prepared.unscaled(spark, "test").count()
    auc = met["auc_roc"]
    row = (run_id, model_name, started, m["n_samples"], test_rows, m["n_features"], m["class_0"],
           m["class_1"], dict(m["best_params"]), m["cv_auc_mean"], m["cv_auc_std"], auc,
           met["accuracy"], met["f1_score"], auc is not None and auc >= gate, fp["fingerprint"])
    rec = spark.createDataFrame([row], RUN_SCHEMA)
    rec.write.mode("append").parquet(ws.runs)
    return read_table(spark, ws.runs).filter(F.col("run_id") == run_id)


def run_record(spark: SparkSession, tables_dir: str, model_name: str = "logistic_regression") -> DataFrame:
    """Append a tracked run record for one trained and evaluated model."""
    ws, prepared = workspace_for(spark, tables_dir)
    return record_run(spark, prepared, ws, model_name)


def standardized_all(spark: SparkSession, clean: DataFrame, features) -> DataFrame:
    return apply_standardizer(clean, fit_standardizer(clean, features))
