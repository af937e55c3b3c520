"""Laws of the end-to-end jobs on the smallest tables."""

import threading

import pytest
from pyspark.sql import functions as F

from loanlens.plans import modeling, preparation
from loanlens.plans.modeling import Workspace


@pytest.fixture(scope="module")
def prepared(spark, small_dir, tmp_path_factory):
    ws = Workspace(str(tmp_path_factory.mktemp("ws")))
    return ws, modeling.stage_prepared(spark, small_dir, ws)


def test_prepared_train_is_standardized(spark, prepared):
    _, p = prepared
    scaled = p.scaled(spark)
    train = scaled.filter("split = 'train'")
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in p.features],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in p.features]).first()
    for c in p.features:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert abs(stats[f"s_{c}"] - 1.0) < 1e-9 or stats[f"s_{c}"] == 0.0
    n = scaled.count()
    assert scaled.filter("split = 'test'").count() == -(-n * 2 // 10)
    assert scaled.select("application_id").distinct().count() == n


def test_split_summary_counts(spark, small_dir):
    s = preparation.split_summary(spark, small_dir).collect()
    assert {r["split"] for r in s} == {"train", "test"}
    assert all(r["n_features"] == 20 for r in s)
    assert sum(r["pct_of_all"] for r in s) == pytest.approx(100.0)


def test_resumed_run_equals_full_run(spark, small_dir, tmp_path):
    root = str(tmp_path / "run")
    grid = {"C": [0.1, 1.0]}
    full = modeling.run_credit_model(spark, small_dir, "logistic_regression", 3,
                                     workspace=root, grid=grid).first()
    resumed = modeling.run_credit_model(spark, small_dir, "logistic_regression", 3,
                                        skip_preparation=True, workspace=root, grid=grid).first()
    assert tuple(full) == tuple(resumed)
    assert full["tn"] + full["fp"] + full["fn"] + full["tp"] == full["n_test"]
    with pytest.raises(FileNotFoundError):
        modeling.run_credit_model(spark, small_dir, "logistic_regression", 3,
                                  skip_preparation=True, workspace=str(tmp_path / "empty"))
    with pytest.raises(ValueError):
        modeling.run_credit_model(spark, small_dir, "svm", workspace=str(tmp_path / "x"))


def test_compare_models_keeps_going_after_a_failure(spark, small_dir, tmp_path):
    board = modeling.compare_models(
        spark, small_dir, models=("logistic_regression", "svm"), k=3,
        workspace=str(tmp_path / "cmp"), grids={"logistic_regression": {"C": [1.0]}}).collect()
    rows = {r["model_name"]: r for r in board}
    assert rows["svm"]["error"] and rows["svm"]["test_auc"] is None and not rows["svm"]["is_best"]
    assert rows["logistic_regression"]["rank"] == 1 and rows["logistic_regression"]["is_best"]


def test_compared_models_train_side_by_side(spark, small_dir, prepared, monkeypatch):
    both = threading.Barrier(2, timeout=20)

    def train(spark, prepared, ws, name, grid, k):
        both.wait()  # passes only while the other model trains too
        raise ValueError(name)

    monkeypatch.setattr(modeling, "train_model_job", train)
    models = ["decision_tree", "random_forest", "decision_tree"]
    board = modeling.compare_models(spark, small_dir, models, skip_prep=True, workspace=prepared[0].root).collect()
    assert sorted(r["error"] for r in board) == [f"ValueError: {m}" for m in sorted(models)]


def test_run_record_appends(spark, prepared):
    ws, p = prepared
    a = modeling.record_run(spark, p, ws, "logistic_regression", grid={"C": [1.0]}, k=3).first()
    b = modeling.record_run(spark, p, ws, "logistic_regression", grid={"C": [1.0]}, k=3).first()
    assert a["run_id"] != b["run_id"]
    assert spark.read.parquet(ws.runs).count() == 2
    assert a["passed_gate"] == (a["test_auc"] >= 0.75)
    assert a["train_class_0"] + a["train_class_1"] == a["train_rows"]
    assert a["dataset_fingerprint"] == b["dataset_fingerprint"]
