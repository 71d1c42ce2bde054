from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from staysight.llm.nearest import embedding_neighbours, fit_index, nearest_neighbours, probed_rows


def brute_force(ids, vectors, queries, k):
    out = {}
    for q in queries:
        scores = (vectors * vectors[q]).sum(axis=1)
        order = sorted((j for j in range(len(ids)) if j != q), key=lambda j: (-scores[j], ids[j]))[:k]
        out[ids[q]] = [(ids[j], scores[j]) for j in order]
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_recall_on_embeddings(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding and any(r.embedding)]
    ids, vectors = [r.vec_id for r in rows], np.array([r.embedding for r in rows], float)
    expected = brute_force(ids, vectors, [i for i, v in enumerate(ids) if v % 20 == 0], 20)
    found = {}
    for r in embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.keys() == expected.keys() and all(len(x) == 20 for x in found.values())
    hits = sum(len({v for v, _ in found[q]} & {v for v, _ in expected[q]}) for q in expected)
    assert hits >= 0.95 * 20 * len(expected)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [2.0, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]),
            (7, [1.0, 2.0]), (8, [1.0, 2.0]), (9, [1.0, 2.0, 3.0]), (10, [-5.0, -5.0]), (11, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found = nearest_neighbours(vectors, F.col("vec_id").isin(0, 2, 3)).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 7, 5.0), (0, 2, 8, 5.0), (0, 3, 1, 3.0), (0, 4, 10, -15.0)]
    assert nearest_neighbours(vectors, F.col("vec_id").isin(0, 2, 3)).count() == 4
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(vectors.where("vec_id = 1"), F.lit(True)).count() == 0


def test_queries_far_from_all_others_are_compared_with_every_row(spark):
    rng = np.random.default_rng(5)
    # One close group, and two rows on the other side of it.
    vectors = np.vstack([rng.normal(0, 0.02, (400, 8)) + 1, -np.ones((1, 8)), np.eye(8)[:1] - 1])
    ids = list(range(len(vectors)))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(df, F.col("vec_id") >= 400, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == brute_force(ids, vectors, [400, 401], 5)


def test_probing_finds_every_code_within_the_radius():
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((700, 16))
    index = fit_index(vectors, np.linalg.norm(vectors, axis=1).max(), 5)
    codes, asked = index.codes(vectors), index.codes(vectors[:20], query=True)
    for radius in (3, 9, 14):
        codes[:60, :] = np.repeat(asked, 3, axis=0)
        for row in range(60):  # some copies of each query's code with a few bits changed
            bits = np.unpackbits(codes[row])
            bits[rng.choice(index.projections.shape[1], radius, replace=False)] ^= 1
            codes[row] = np.packbits(bits)
        apart = np.unpackbits(codes[None] ^ asked[:, None], axis=2).sum(axis=2)
        probes = probed_rows(codes, asked, radius)
        for place, code in enumerate(asked):
            bits = np.bitwise_or.reduce([probe[value] for probe, value in zip(probes, code)])
            probed = np.unpackbits(bits, count=len(codes)).astype(bool)
            assert probed[apart[place] <= radius].all() and (apart[place] <= radius).sum() >= 3
            assert probed.sum() < len(codes)
