"""Model invariants on small made-up data."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from loanlens.operators import forests
from loanlens.operators import models as M

FEATURES = ["f1", "f2", "f3"]


@pytest.fixture(scope="module")
def data(spark):
    # Made-up rows with a planted linear signal and a few nulls.
    rng = np.random.default_rng(5)
    n = 400
    x = rng.normal(size=(n, 3)) * [1.0, 3.0, 0.5] + [0.0, 10.0, -2.0]
    logit = 0.8 * x[:, 0] - 0.3 * (x[:, 1] - 10) + 0.1
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i, *[float(v) for v in x[i]], int(y[i])) for i in range(n)]
    rows[0] = (0, None, rows[0][2], rows[0][3], rows[0][4])
    df = spark.createDataFrame(rows, "application_id long, f1 double, f2 double, f3 double, y int")
    return df, x, y


def _newton(z, y, c):
    """Minimise sum(log-loss) + |w|^2 / (2C), intercept unpenalised."""
    a = np.hstack([np.ones((len(y), 1)), z])
    w = np.zeros(a.shape[1])
    reg = np.eye(a.shape[1]) / c
    reg[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ w))
        g = a.T @ (p - y) + reg @ w
        h = a.T @ (a * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(h, g)
    return w


def test_logistic_matches_newton_solve(spark, data):
    df, x, y = data
    df = df.filter(F.col("f1").isNotNull())
    keep = np.arange(1, len(y))
    xs, ys = x[keep], y[keep]
    z = (xs - xs.mean(axis=0)) / xs.std(axis=0)
    want = _newton(z, ys, 0.1)
    model = M.fit_pipeline(df, "logistic_regression", FEATURES, "y", {"C": 0.1})
    got = [v for _, v in M.coefficients(model, FEATURES)]
    assert np.allclose(got, want, atol=1e-4)


def test_a_linear_model_has_the_given_coefficients(spark, tmp_path):
    given = np.array([0.3, -1.7, 1e-3, 25.0, 0.0])
    M.linear_model(given, "y", spark).save(str(tmp_path / "m"))
    model = LogisticRegressionModel.load(str(tmp_path / "m"))
    assert [model.intercept, *model.coefficients] == list(given)


def test_reloaded_pipeline_scores_the_same(spark, data, tmp_path):
    df, _, _ = data
    model = M.fit_pipeline(df, "decision_tree", FEATURES, "y", {"max_depth": 3})
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    a = {r[0]: (r[1], r[2]) for r in M.score(model, df).collect()}
    b = {r[0]: (r[1], r[2]) for r in M.score(PipelineModel.load(path), df).collect()}
    assert a == b
    assert all(0.0 <= p <= 1.0 for p, _ in a.values())


def test_null_feature_scored_as_train_median(spark, data):
    df, _, _ = data
    model = M.fit_pipeline(df, "logistic_regression", FEATURES, "y")
    med = df.selectExpr("percentile(f1, 0.5)").first()[0]
    probe = spark.createDataFrame([(1, None, 10.0, -2.0), (2, med, 10.0, -2.0)],
                                  "application_id long, f1 double, f2 double, f3 double")
    p = [r[1] for r in M.score(model, probe).orderBy("application_id").collect()]
    assert p[0] == pytest.approx(p[1])


def test_tree_laws_and_importances(spark, data):
    df, _, _ = data
    tree = M.fit_pipeline(df, "decision_tree", FEATURES, "y",
                          {"max_depth": 5, "min_samples_split": 5, "min_samples_leaf": 1})
    t = M.classifier_of(tree)
    assert t.depth <= 5 and (t.numNodes + 1) // 2 <= 32
    forest = M.fit_pipeline(df, "random_forest", FEATURES, "y",
                            {"n_estimators": 10, "max_depth": 4})
    imp = [v for _, v in M.feature_importances(forest, FEATURES)]
    assert all(v >= 0 for v in imp) and sum(imp) == pytest.approx(1.0, abs=1e-9)
    again = M.fit_pipeline(df, "random_forest", FEATURES, "y", {"n_estimators": 10, "max_depth": 4})
    assert M.feature_importances(again, FEATURES) == M.feature_importances(forest, FEATURES)


def _gini_leaves(x, y, depth, least, min_split=2):
    """Share of class 1 for each row by a plain Gini tree over all cuts."""
    best = (0.0, None, None)
    gini = lambda part: 2 * part.mean() * (1 - part.mean()) * len(part)
    for c in range(x.shape[1]) if depth and len(y) >= min_split else ():
        for cut in np.unique(x[:, c])[:-1]:
            left = x[:, c] <= cut
            if min(left.sum(), (~left).sum()) >= least:
                gain = gini(y) - gini(y[left]) - gini(y[~left])
                if gain > best[0] + 1e-9:
                    best = (gain, c, cut)
    out = np.full(len(y), y.mean())
    if best[1] is not None:
        left = x[:, best[1]] <= best[2]
        for side in (left, ~left):
            out[side] = _gini_leaves(x[side], y[side], depth - 1, least, min_split)
    return out


def test_tree_keeps_the_class_share_of_every_leaf(spark):
    rng = np.random.default_rng(11)
    x = rng.integers(0, 6, size=(300, 2)).astype(float)
    y = (rng.random(300) < 0.55 + 0.07 * x[:, 0] - 0.02 * x[:, 1]).astype(int)
    df = spark.createDataFrame([(i, *map(float, x[i]), int(y[i])) for i in range(300)],
                               "application_id long, f1 double, f2 double, y int")
    tree = M.fit_pipeline(df, "decision_tree", ["f1", "f2"], "y", {"max_depth": 3, "min_samples_leaf": 3})
    got = [r["probability"] for r in M.score(tree, df).orderBy("application_id").collect()]
    assert got == pytest.approx(_gini_leaves(x, y, 3, 3).tolist())


def test_unknown_model_fails_before_fitting(spark, data):
    with pytest.raises(ValueError):
        M.fit_pipeline(data[0], "svm", FEATURES, "y")


def test_grid_order_and_dedup():
    pts = M.expand_grid({"min_samples_split": [2, 5], "max_depth": [5, None]})
    assert pts[0] == {"max_depth": 5, "min_samples_split": 2}
    assert pts[1] == {"max_depth": 5, "min_samples_split": 5}
    assert len(M.expand_grid(M.DEFAULT_GRIDS["random_forest"])) == 81
    assert M.best_index([0.7, 0.8, 0.8]) == 1


def test_grid_search_scores_every_fold(spark, data):
    from loanlens.operators.sampling import stratified_folds

    df, _, _ = data
    folded = stratified_folds(df, "y", 3, 42)
    search = M.grid_search(folded, "logistic_regression", FEATURES, "y", {"C": [0.1, 1.0]}, "fold", 3)
    assert len(search.points) == 2 and all(len(s) == 3 and min(s) > 0.5 for s in search.fold_scores)
    assert search.means == pytest.approx([np.mean(s) for s in search.fold_scores])
    assert search.stds == pytest.approx([np.std(s) for s in search.fold_scores])


def test_linear_search_equals_fits_of_every_point(spark, data):
    """Fits made together give the AUC of a single fit, without a job for each."""
    from loanlens.operators.evaluate import roc_auc
    from loanlens.operators.sampling import stratified_folds

    folded = stratified_folds(data[0], "y", 4, 42).cache()
    group = "linear-search"
    spark.sparkContext.setJobGroup(group, group)
    search = M.grid_search(folded, "logistic_regression", FEATURES, "y", {"C": [0.01, 0.1, 1, 10, 100], "class_weight": [None, "balanced"]}, "fold", 4)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext.setJobGroup("tests", "tests")
    assert len(search.points) == 10 and jobs < 80  # 40 fits
    for i, fold in ((0, 0), (3, 2), (9, 3)):
        model = M.fit_pipeline(folded.filter(F.col("fold") != fold), "logistic_regression", FEATURES, "y", search.points[i])
        scored = M.score(model, folded.filter(F.col("fold") == fold), keep=(F.lit("m").alias("model"), F.col("y").alias("true_label")))
        assert roc_auc(scored, ("model",)).first()["auc"] == pytest.approx(search.fold_scores[i][fold], abs=1e-3)


def test_tree_search_equals_fits_of_every_point(spark, data):
    """Every point read off the largest tree has the AUC of a tree fitted with its settings."""
    from loanlens.operators.evaluate import roc_auc
    from loanlens.operators.sampling import stratified_folds

    folded = stratified_folds(data[0], "y", 2, 42).cache()
    grid = {"max_depth": [2, 5, None], "min_samples_split": [2, 30], "min_samples_leaf": [1, 4], "class_weight": [None, "balanced"]}
    search = M.grid_search(folded, "decision_tree", FEATURES, "y", grid, "fold", 2)
    assert len(search.points) == 24
    for i in (0, 3, 10, 13, 23):
        model = M.fit_pipeline(folded.filter("fold <> 0"), "decision_tree", FEATURES, "y", search.points[i])
        scored = M.score(model, folded.filter("fold = 0"), keep=(F.lit("m").alias("model"), F.col("y").alias("true_label")))
        assert roc_auc(scored, ("model",)).first()["auc"] == pytest.approx(search.fold_scores[i][0], abs=1e-12)


def test_a_forest_search_covers_its_grid(spark, data):
    from loanlens.operators.sampling import stratified_folds

    grid = {"n_estimators": [1, 5, 20], "max_depth": [1, None], "min_samples_split": [2, 40]}
    search = M.grid_search(stratified_folds(data[0], "y", 2, 42), "random_forest", FEATURES, "y", grid, "fold", 2)
    best = M.best_index(search.means)
    assert len(search.points) == 12 and search.points[best]["n_estimators"] > 1 and search.means[best] > 0.6
    assert len({tuple(s) for s in search.fold_scores}) > 8


def test_a_forest_search_needs_few_jobs(spark, data):
    """Forests of all folds and leaf sizes grow side by side, not level by level."""
    from loanlens.operators.sampling import stratified_folds

    folded = stratified_folds(data[0], "y", 4, 42).cache()
    spark.sparkContext.setJobGroup("forest-search", "forest-search")
    search = M.grid_search(folded, "random_forest", FEATURES, "y", {"n_estimators": [20], "min_samples_leaf": [1, 2, 4], "class_weight": [None, "balanced"]}, "fold", 4)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("forest-search"))
    spark.sparkContext.setJobGroup("tests", "tests")
    assert len(search.points) == 6 and jobs < 60  # 24 forests of about ten levels


def test_grown_trees_equal_plain_gini_trees():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, size=(300, 2))
    y = (rng.random(300) < 0.2 + 0.1 * x[:, 0]).astype(int)
    times = rng.integers(0, 3, size=(2, 300))
    grown = forests.grow(x.astype(np.uint8), y, times, np.ones(2), least=3, min_split=20, depth=4, tried=2, rng=rng)
    for tree, taken in enumerate(times):
        rows = np.repeat(np.arange(300), taken)
        want = _gini_leaves(x[rows], y[rows], 4, 3, min_split=20)
        assert grown.value[grown.leaves(x[rows], tree)] == pytest.approx(want)


def test_a_fitted_forest_scores_as_its_trees(spark, data):
    """The nodes that MLlib loads give every leaf's share and keep the limits."""
    model = M.fit_pipeline(data[0], "random_forest", FEATURES, "y", {"n_estimators": 12, "max_depth": 5, "min_samples_leaf": 2, "min_samples_split": 30}, searched=True)
    forest = M.classifier_of(model)
    assert forest.getNumTrees == 12 and max(t.depth for t in forest.trees) <= 5 and len({t.toDebugString for t in forest.trees}) == 12
    scored = M.score(model, data[0], keep=("y",))
    means = {r["y"]: r["p"] for r in scored.groupBy("y").agg(F.avg("probability").alias("p")).collect()}
    assert means[1] > means[0] + 0.1


def test_nodes_below_the_split_limit_are_leaves(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 5, size=(200, 2)).astype(float)
    y = (rng.random(200) < 0.3 + 0.1 * x[:, 0]).astype(int)
    df = spark.createDataFrame([(i, *map(float, x[i]), int(y[i])) for i in range(200)], "application_id long, f1 double, f2 double, y int")
    tree = M.fit_pipeline(df, "decision_tree", ["f1", "f2"], "y", {"min_samples_split": 25})
    got = [r["probability"] for r in M.score(tree, df).orderBy("application_id").collect()]
    assert got == pytest.approx(_gini_leaves(x, y, 30, 1, min_split=25).tolist())


def test_balanced_weights_reach_the_fit(spark, data):
    """With balanced weights the mean chances over both classes add up to one."""
    df = data[0].filter("y = 1 or application_id % 3 = 0")
    model = M.fit_pipeline(df, "logistic_regression", FEATURES, "y", {"C": 1.0, "class_weight": "balanced"})
    means = M.score(model, df, keep=("y",)).groupBy("y").agg(F.avg("probability").alias("p")).collect()
    assert sum(r["p"] for r in means) == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("settings", [{"class_weight": "heavy"}, {"penalty": "l1"}])
def test_unknown_settings_fail(data, settings):
    with pytest.raises(ValueError):
        M.fit_pipeline(data[0], "logistic_regression", FEATURES, "y", settings)
