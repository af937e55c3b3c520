"""Evaluation operators on small made-up prediction sets, checked against
brute-force definitions."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from loanlens.operators import evaluate as E

SCHEMA = "model string, split string, fold int, true_label int, predicted_label int, probability double"


def _preds(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _brute_auc(ys, ps):
    pos = [p for y, p in zip(ys, ps) if y == 1]
    neg = [p for y, p in zip(ys, ps) if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return s / (len(pos) * len(neg))


def test_metrics_from_known_counts(spark):
    rows = ([("m", "test", None, 0, 0, 0.1)] * 42 + [("m", "test", None, 0, 1, 0.9)] * 9
            + [("m", "test", None, 1, 0, 0.2)] * 39 + [("m", "test", None, 1, 1, 0.8)] * 80)
    conf = E.confusion_counts(_preds(spark, rows))
    m = E.binary_metrics(conf).first()
    assert (m["accuracy"], m["precision"], m["recall"], m["f1"]) == pytest.approx(
        (0.717647, 0.898876, 0.672269, 0.769231), abs=1e-6)
    r = E.error_rates(conf).first()
    assert r["fpr"] == pytest.approx(9 / 51) and r["fnr"] == pytest.approx(39 / 119)
    c = E.misclassification_cost(conf).first()
    assert (c["cost_fp"], c["cost_fn"], c["total_cost"]) == pytest.approx((16704, 4524, 21228))


def test_no_positive_predictions_give_zero_precision(spark):
    rows = [("m", "test", None, 1, 0, 0.2), ("m", "test", None, 0, 0, 0.1)]
    m = E.binary_metrics(E.confusion_counts(_preds(spark, rows))).first()
    assert m["precision"] == 0.0 and m["f1"] == 0.0


def test_auc_matches_pairwise_definition(spark):
    rng = random.Random(7)
    rows = []
    for model, fold in [("a", None), ("a", 0), ("b", 1)]:
        split = "test" if fold is None else "validation"
        for _ in range(300):
            y = rng.random() < 0.6
            p = round(min(1.0, max(0.0, rng.gauss(0.6 if y else 0.45, 0.2))), 2)  # many ties
            rows.append((model, split, fold, int(y), int(p > 0.5), p))
    got = {(r["model"], r["fold"]): r["auc"] for r in E.roc_auc(_preds(spark, rows)).collect()}
    for key in got:
        ys = [r[3] for r in rows if (r[0], r[2]) == key]
        ps = [r[5] for r in rows if (r[0], r[2]) == key]
        assert got[key] == pytest.approx(_brute_auc(ys, ps), abs=1e-12)
    approx = {(r["model"], r["fold"]): r["auc"] for r in E.approx_roc_auc(_preds(spark, rows)).collect()}
    for key in got:
        assert abs(approx[key] - got[key]) <= 0.001


def test_approx_auc_on_continuous_scores(spark):
    rng = random.Random(11)
    rows = [("m", "test", None, int(y), 0, rng.betavariate(2 + y, 2))
            for y in (rng.random() < 0.5 for _ in range(3000))]
    exact = E.roc_auc(_preds(spark, rows)).first()["auc"]
    approx = E.approx_roc_auc(_preds(spark, rows), bins=8).first()["auc"]
    assert abs(exact - approx) <= 0.001


def test_auc_edge_cases(spark):
    rows = [("eq", "test", None, y, 1, 0.5) for y in (0, 1, 1, 0)] + \
           [("one", "test", None, 1, 1, p) for p in (0.2, 0.7)]
    got = {r["model"]: r["auc"] for r in E.roc_auc(_preds(spark, rows)).collect()}
    assert got["eq"] == 0.5 and got["one"] is None


def test_auc_unchanged_by_monotone_transform(spark):
    rng = random.Random(3)
    rows = [("m", "test", None, int(rng.random() < 0.5), 0, rng.random()) for _ in range(500)]
    df = _preds(spark, rows)
    a = E.roc_auc(df).first()["auc"]
    b = E.roc_auc(df.withColumn("probability", F.exp(F.col("probability") * 3))).first()["auc"]
    assert a == pytest.approx(b, abs=1e-12)


def test_roc_curve_points(spark):
    rows = [("m", "test", None, y, 0, p) for y, p in
            [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.4), (1, 0.4), (0, 0.1)]]
    pts = E.roc_curve(_preds(spark, rows)).orderBy("point").collect()
    assert [p["point"] for p in pts] == [0, 1, 2, 3, 4]
    assert pts[0]["threshold"] == float("inf") and pts[0]["tp"] == 0
    assert [(p["tp"], p["fp"]) for p in pts] == [(0, 0), (1, 1), (2, 1), (3, 2), (3, 3)]
    y = E.youden_threshold(_preds(spark, rows)).first()
    assert y["threshold"] == 0.7 and y["j"] == pytest.approx(2 / 3 - 1 / 3)


def _brute_youden(ys, ps):
    P, N = sum(ys), len(ys) - sum(ys)
    if not P or not N:
        return None
    best = None
    for t in [float("inf")] + sorted(set(ps), reverse=True):
        tp = sum(1 for y, p in zip(ys, ps) if y == 1 and p >= t)
        fp = sum(1 for y, p in zip(ys, ps) if y == 0 and p >= t)
        key = (tp * N - fp * P, t)
        if best is None or key > best[0]:
            best = (key, t, tp / P, fp / N)
    return best[1:]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_youden_and_auc_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in range(6):
        n = rnd.randint(1, 40)
        # Few distinct scores, so many ties; group 0 holds one class only and
        # group 1 has scores that rank the classes backwards.
        for _ in range(n):
            y = 1 if g == 0 else rnd.randint(0, 1)
            p = round(rnd.choice([0.1, 0.2, 0.5, 0.5, 0.8, 0.9]), 2)
            if g == 1:
                p = 0.2 if y == 1 else 0.8
            rows.append((f"m{g}", "test", None, y, int(p >= 0.5), p))
    preds = _preds(spark, rows)
    got = {r["model"]: r for r in E.youden_threshold(preds).collect()}
    auc = {r["model"]: r["auc"] for r in E.roc_auc(preds).collect()}
    for g in range(6):
        ys = [r[3] for r in rows if r[0] == f"m{g}"]
        ps = [r[5] for r in rows if r[0] == f"m{g}"]
        want = _brute_youden(ys, ps)
        if want is None:
            assert f"m{g}" not in got
        else:
            r = got[f"m{g}"]
            assert (r["threshold"], r["tpr"], r["fpr"]) == pytest.approx(want)
            assert r["j"] == pytest.approx(want[1] - want[2])
        assert auc[f"m{g}"] == (None if _brute_auc(ys, ps) is None else pytest.approx(_brute_auc(ys, ps)))


def test_equal_fold_means_share_a_rank(spark):
    from loanlens.operators.tracking import cv_results

    scores = {0: (0.1, 0.2, 0.3), 1: (0.3, 0.2, 0.1), 2: (0.2, 0.1, 0.1)}
    trials = spark.createDataFrame([(1, c, "m", a) for c, aucs in scores.items() for a in aucs],
                                   "run_id long, candidate int, model_name string, auc double")
    got = {r["candidate"]: (r["rank"], r["is_best"]) for r in cv_results(trials).collect()}
    assert got == {0: (1, True), 1: (1, False), 2: (3, False)}
