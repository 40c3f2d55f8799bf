"""Whitening against a standard eigensolver."""

import math

import numpy as np
import pytest

from shopflow.llm.whitening import fit_whitening, identity_error, spectral_components, whiten


@pytest.mark.parametrize("variances", [
    [3.0], [2.0, 2.0], [5.0, 1.0, 1.0, 0.0], [0.0, 0.0, 0.0], [1.0, 1.0 + 1e-13, 7.0],
    list(np.geomspace(1e6, 1e-3, 40)), [1.0] * 20 + [4.0] * 13 + [9.0]])
def test_components_are_eigenvectors(variances):
    random = np.random.default_rng(len(variances))
    basis, _ = np.linalg.qr(random.normal(size=(len(variances),) * 2))
    matrix = basis * variances @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = spectral_components(matrix)
    scale = max(variances) or 1.0
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1]).max() < 1e-13 * scale * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale * len(values)


def test_whitened_vectors(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(400, 6)) @ random.normal(size=(6, 6))
    rows = [(i, [float(np.float32(x)) for x in vector], 0) for i, vector in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (902, [1.0], 1),
           (903, [math.nan] * 6, 1), (904, [math.inf] * 6, 1), (905, [], 1)]
    table = spark.createDataFrame(rows + rows[:1] + odd,
                                  "vec_id long, embedding array<float>, component int")
    model = fit_whitening(table.repartition(5), components=4)
    found = whiten(table, model).toPandas()

    steps = np.floor(64 * np.array([row[1] for row in rows + rows[:1]])).astype(int) + 1_000_000
    centred = steps - steps.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(steps))
    values, directions = values[::-1], directions[:, ::-1]
    want = centred @ directions / np.sqrt(values)
    assert model.rows == 401 and len(found) == 401 * 4
    exact = ((401 * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
    for component in range(4):
        part = found[found.component == component + 1].sort_values("vec_id", kind="stable")
        order = [0, 400, *range(1, 400)]
        assert part.vec_id.tolist() == [0, 0, *range(1, 400)]
        assert part.deviation.tolist() == exact[order].tolist()
        sign = np.sign(part.whitened.iloc[0] * want[0, component])
        assert np.abs(part.whitened * sign - want[order, component]).max() < 1e-9
        assert part.explained.iloc[0] == pytest.approx(values[component] / values.sum())
    assert identity_error(table, model) < 1e-9


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 3.0])],
                                  "vec_id long, embedding array<double>")
    model = fit_whitening(table)
    rows = {(row["vec_id"], row["component"]): row["whitened"]
            for row in whiten(table, model).collect()}
    assert abs(rows[1, 1]) == pytest.approx(1) and rows[1, 1] == pytest.approx(-rows[2, 1])
    assert rows[1, 2] is None and rows[2, 2] is None
    assert identity_error(table, model) < 1e-12
    empty = table.where("vec_id > 5")
    assert whiten(empty, fit_whitening(empty)).collect() == []
