"""Estimators against brute force and known answers, on small rows the tests build."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from staysight.models.neighbours import cell_knn_regress, knn_regress
from staysight.plans.pipelines import NumericPrep, code_of, one_hot


def test_knn_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    pts = rng.integers(0, 4, size=(300, 3)).astype(float)  # many exact ties
    y = rng.normal(size=300)
    train = spark.createDataFrame(
        [(i + 1, float(y[i]), *map(float, pts[i])) for i in range(300)], "id long, y double, a double, b double, c double"
    ).repartition(5)
    qs = rng.integers(0, 4, size=(40, 3)).astype(float)
    reqs = spark.createDataFrame([(i, *map(float, qs[i])) for i in range(40)], "request_id long, a double, b double, c double")
    got = {r[0]: r[1] for r in knn_regress(train, reqs, ["a", "b", "c"], "y", "id", 5).collect()}
    for i in range(40):
        d = ((pts - qs[i]) ** 2).sum(axis=1)
        order = np.lexsort((np.arange(1, 301), d))[:5]
        assert math.isclose(got[i], y[order].mean(), rel_tol=1e-9, abs_tol=1e-12)


def test_knn_line_example(spark):
    train = spark.createDataFrame([(x + 1, 10.0 * x, float(x)) for x in range(7)], "id long, y double, x double")
    reqs = spark.createDataFrame([(1, 0.4)], "request_id long, x double")
    assert knn_regress(train, reqs, ["x"], "y", "id", 5).first()["prediction"] == 20.0


def test_knn_with_fewer_rows_than_k_uses_all(spark):
    train = spark.createDataFrame([(1, 1.0, 0.0), (2, 3.0, 1.0)], "id long, y double, x double")
    reqs = spark.createDataFrame([(7, 0.0)], "request_id long, x double")
    assert knn_regress(train, reqs, ["x"], "y", "id", 5).first()["prediction"] == 2.0


def test_cell_knn_equals_exact_when_cells_hold_single_points(spark):
    train = spark.createDataFrame([(x + 1, 10.0 * x, float(x)) for x in range(7)], "id long, y double, x double")
    reqs = spark.createDataFrame([(1, 0.4)], "request_id long, x double")
    assert cell_knn_regress(train, reqs, ["x"], "y", k=5, cell_width=0.5).first()["prediction"] == 20.0


def test_numeric_preparation_uses_training_median_mean_and_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    prep = NumericPrep(["x"]).fit(df)
    assert prep.medians == [2.5]
    assert math.isclose(prep.means[0], 18.5 / 5) and math.isclose(prep.stds[0], float(np.std([1, 2, 3, 10, 2.5])))
    scaled = [r[0] for r in df.select(*prep.scaled()).collect()]
    assert math.isclose(scaled[4], (2.5 - prep.means[0]) / prep.stds[0]) and math.isclose(sum(scaled), 0, abs_tol=1e-9)


def test_category_codes_and_indicators(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("z",)], "c string")
    labels = ["a", "b", "c"]
    assert [r[0] for r in df.select(code_of("c", labels)).collect()] == [1.0, 0.0, 3.0, 2.0, None]
    hot = df.select(*one_hot("c", labels, drop_first=True)).collect()
    assert [tuple(r) for r in hot] == [(1.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (0.0, 0.0)]


def test_price_feature_vectors_are_consistent(spark):
    from listing_helpers import sf_dir
    from staysight.plans import jobs

    folder = sf_dir("sf0.001")
    feats = {r["id"]: r["features"] for r in jobs.assemble_price_features_job(spark, folder).collect()}
    flags = {r["id"]: list(r)[1:] for r in jobs.amenity_flags_job(spark, folder).collect()}
    current = {r["id"]: r for r in jobs.prepared(spark, folder).collect()}
    lengths = {len(v) for v in feats.values()}
    assert len(lengths) == 1
    n_rooms = len({r["room_type"] for r in current.values() if r["room_type"] is not None})
    for i, f in feats.items():
        assert [int(x) for x in f[4:12]] == flags[i]
        assert all(x is not None for x in f[:4])
        rooms = f[12 : 12 + n_rooms]
        assert sum(rooms) == (1.0 if current[i]["room_type"] is not None else 0.0) or sum(rooms) == 0.0


def test_neighbour_blocks_do_not_change_the_result(spark):
    points = spark.range(200).selectExpr("id", "cast(id % 17 AS double) AS x", "cast(id AS double) AS y")
    asked = spark.range(40).selectExpr("id AS request_id", "cast(id AS double) / 2 AS x")
    whole = {r[0]: r[1] for r in knn_regress(points, asked, ["x"], "y").collect()}
    split = {r[0]: r[1] for r in knn_regress(points, asked, ["x"], "y", block_rows=7).collect()}
    assert len(whole) == 40 and whole == split


def test_neighbour_search_skips_most_rows(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 4)) * 20
    points = np.round(centres[rng.integers(0, 30, 6000)] + rng.normal(size=(6000, 4)), 3)
    points[:2000] = points[0]  # one place holds a third of all rows
    y, ids = rng.normal(size=6000), rng.permutation(6000) + 10**17
    asked = np.vstack([points[rng.integers(0, 6000, 200)], rng.normal(size=(20, 4)) * 60, points[:1] + 0.001])
    names = ["a", "b", "c", "d"]
    train = spark.createDataFrame([(int(i), float(t), *map(float, p)) for i, t, p in zip(ids, y, points)], "id long, y double, " + ", ".join(f"{n} double" for n in names))
    requests = spark.createDataFrame([(i, *map(float, q)) for i, q in enumerate(asked)] + [(999, None, 0.0, 0.0, 0.0)],
                                     "request_id long, " + ", ".join(f"{n} double" for n in names))
    for block_rows in (50_000, 50):
        found = {r["request_id"]: r for r in knn_regress(train, requests, names, "y", block_rows=block_rows).collect()}
        assert found.keys() == set(range(len(asked)))
        for i, q in enumerate(asked):
            nearest = np.lexsort((ids, np.round(((points - q) ** 2).sum(axis=1), 10)))[:5]
            assert math.isclose(found[i]["prediction"], y[nearest].mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert sum(r["compared"] for r in found.values()) < 0.1 * len(asked) * len(points)
    assert knn_regress(train.limit(0), requests, names, "y").count() == 0
