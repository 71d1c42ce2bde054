from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from staysight.llm.whitening import principal_components, whiten, whitened_embeddings


def grid_numbers(vector):
    return [math.floor(64 * float(x)) + 1_000_000 for x in vector]


def check(rows, vectors, components):
    """Compare with NumPy's eigenvectors and Python's whole numbers."""
    ids = {i: grid_numbers(v) for i, v in vectors.items()}
    fit = np.array(sorted(set(map(tuple, ids.values()))))
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    found = {(r.vec_id, r.component): r for r in rows}
    assert len(found) == len(rows) and found.keys() == {(i, c + 1) for i in ids for c in range(components)}
    signs = {}
    for (i, component), r in found.items():
        value = (np.array(ids[i]) - fit.mean(axis=0)) @ directions[:, component - 1] / np.sqrt(values[component - 1])
        if abs(value) > 1e-3:
            signs.setdefault(component, np.sign(value * r.whitened))
        assert abs(r.whitened - signs.get(component, 1) * value) < 1e-7
        assert r.n == n and r.deviation == sum((n * x - s) ** 2 for x, s in zip(ids[i], sums))
        assert abs(r.explained / (values[component - 1] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    table = spark.read.parquet(f"{path}/embeddings.parquet").dropDuplicates(["vec_id"]).collect()
    usable = {r.vec_id: r.embedding for r in table if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    check(whitened_embeddings(spark, path).dropDuplicates(["vec_id", "component"]).collect(), usable, 16)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = {1: [0.5, 2.0, 1.0], 2: [0.5, 2.0, 1.0], 3: [3.0, -1.0, 1.0], 4: [-7.25, 0.0, 1.0], 5: [1.0, 1.0, 1.0]}
    bad = [(6, None), (7, [nan, 1.0, 1.0]), (8, [1.0, None, 1.0]), (9, [inf, 0.0, 0.0]), (10, [1.0]), (11, []), (12, [1e300, 0.0, 0.0])]
    vectors = spark.createDataFrame([*good.items(), *bad], "vec_id long, embedding array<double>").withColumns(
        {"x": F.lit("clash"), "component": F.lit(1), "a.b": F.lit(1)})
    check(whiten(vectors).collect(), good, 2)  # the third entry doesn't vary
    twice = whiten(vectors.union(vectors)).collect()
    assert len(twice) == 2 * 2 * len(good) and {r.n for r in twice} == {4}
    same = vectors.where("vec_id <= 2")
    assert whiten(same).count() == 0 and whiten(vectors.where("vec_id = 6")).count() == 0 and whiten(vectors.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [-2e9]), (2, [2e9])], "vec_id long, embedding array<double>")
    assert [r.deviation for r in whiten(huge).collect()] == [None, None]


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [1, 1, 1, 0, 0], [2, 1, 0], [3, 3, 3], [1e6, 1, 1e-6, 0], np.geomspace(1, 1e-8, 40)])
def test_spectra(values):
    values = np.array(values, float)
    rotation = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))[0]
    for matrix in (rotation * values @ rotation.T, np.diag(values)):
        matrix = (matrix + matrix.T) / 2
        for wanted in (1, len(values)):
            found, vectors = principal_components(matrix, wanted)
            assert np.allclose(found, np.sort(values)[::-1][:wanted], rtol=1e-12, atol=1e-13 * values.max())
            assert np.abs(vectors.T @ vectors - np.eye(wanted)).max() < 1e-12
            assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values.max()
