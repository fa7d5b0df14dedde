"""Whitening against a dense eigenvector decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from tiffin.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component int, x string"


def rows(vectors):
    return [(i, v, 7, "extra") for i, v in enumerate(vectors)]


def test_whitened_embeddings(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 40)) * np.linspace(1, 3, 40)).astype(np.float32).tolist()
    good += good[:1] * 80 + good[5:9]  # copies count once in the statistics
    bad = [None, [], [1.0] * 39 + [None], [1.0] * 39 + [float("nan")], [float("inf")] * 40, [1.0] * 7]
    found = whitening.whiten(spark.createDataFrame(rows(good + bad), SCHEMA), components=5).toPandas()
    x = np.floor(np.array(good, float) * 64).astype(int) + 1_000_000
    each = np.unique(x, axis=0)
    n, sums = len(each), each.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(each.T, bias=True))
    expected = (x - sums / n) @ (axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5]))
    got = found.pivot(index="vec_id", columns="component", values="whitened")
    assert got.index.tolist() == list(range(len(good))) and got.columns.tolist() == [1, 2, 3, 4, 5]
    sign = np.sign((got.to_numpy() * expected).sum(axis=0))
    assert np.abs(got.to_numpy() * sign - expected).max() < 1e-9
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    deviation = dict(zip(found["vec_id"], found["deviation"], strict=True))
    assert [int(deviation[i]) for i in range(len(good))] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found.groupby("component")["explained"].first(), values[::-1][:5] / values.sum())


def test_tables_without_directions(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame(rows([None, []]), SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame(rows([[0.5, 1.0]] * 3), SCHEMA)).count() == 0
    line = whitening.whiten(spark.createDataFrame(rows([[0.0, 1.0], [1.0, 2.0], [3.0, 4.0]]), SCHEMA)).toPandas()
    assert set(line["component"]) == {1} and np.allclose(line["explained"], 1)


def test_deviations_beyond_64_bits_are_exact():
    model = whitening.Whitening(10**9, np.array([10**15 + 1, 5]), np.zeros((2, 0)), np.zeros(0), 1.0)
    x = np.array([[10**6 + 9000, 400]])
    assert model.deviation(x).to_pylist() == [(9000 * 10**9 - 1) ** 2 + (400 * 10**9 - 5) ** 2]


@pytest.mark.parametrize("values", [[1e12, 1e6, 1, 1e-3] + [1e-8] * 30, [5.0] * 20 + [1.0] * 30, list(2.0 ** -np.arange(100)), list(1 / (1 + np.arange(300.0)))])
def test_directions_of_other_spectra(values):
    axes = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = (axes * np.array(values)) @ axes.T
    found, q = whitening.strongest_directions(lambda b: matrix @ b, len(values), 16)
    assert np.abs(found - np.sort(values)[::-1][: len(found)]).max() < 1e-12 * max(values)
    assert np.abs(q.T @ q - np.eye(len(found))).max() < 1e-12 and np.abs(matrix @ q - q * found).max() < 1e-11 * max(values)
