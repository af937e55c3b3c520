"""Whitening: against numpy's eigenvectors and exact integers."""

import numpy as np
import pytest

from loanlens.llm import whitening


@pytest.fixture
def table(spark):
    def make(vectors):
        return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")

    return make


def whiten(vectors, components=4):
    model = whitening.fit_whitening(vectors, "embedding", components)
    return model, {r["vec_id"]: r for r in whitening.with_whitened(vectors, "embedding", model).collect()}


def test_components_and_values_match_numpy(table):
    numbers = np.random.default_rng(3)
    data = (numbers.normal(size=(300, 7)) * np.arange(1, 8) @ numbers.normal(size=(7, 7)) / 9).astype("float32")
    data[100:200] = data[0]  # copies count once in the fit
    model, rows = whiten(table(data.tolist()))
    steps = np.floor(data.astype(float) * 256).astype(int)
    distinct = np.unique(steps, axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (steps - distinct.mean(axis=0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = np.array([rows[i]["whitened"] for i in range(len(data))])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert np.allclose(model.explained, values[:-5:-1] / values.sum()) and model.identity_error < 1e-9
    sums = distinct.sum(axis=0)
    assert all(rows[i]["deviation"] == int(((len(distinct) * x - sums)**2).sum()) for i, x in enumerate(steps))


def test_a_flat_cloud_has_fewer_components(table):
    model, rows = whiten(table([[a, 2 * a, 0.5] for a in (0.0, 0.25, 0.5, 1.0)]))
    assert len(model.eigenvalues) == 1 and model.explained == pytest.approx([1.0])
    values = [rows[i]["whitened"][0] for i in range(4)]
    assert np.mean(values) == pytest.approx(0) and np.std(values) == pytest.approx(1)


def test_broken_vectors_are_left_out(table):
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [0.0, 1.0], [1.0, 0.0], [1.0, 0.0]]
    model, rows = whiten(table(odd))
    assert model.n == 2 and sorted(rows) == [6, 7, 8]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_without_spread_there_is_no_component(table, vectors):
    _, rows = whiten(table(vectors))
    assert all(r["whitened"] == [] for r in rows.values())


def test_given_columns_of_the_same_name(table):
    given = table([[0.0, 1.0], [1.0, 0.0]]).selectExpr("*", "1 AS Whitened", "2 AS x", "3 AS row")
    model = whitening.fit_whitening(given, "embedding", 1)
    rows = whitening.with_whitened(given, "embedding", model).collect()
    assert [(r["x"], r["row"], len(r["whitened"])) for r in rows] == [(2, 3, 1)] * 2
