"""Matrix operators: the published weighted-sum value and products against NumPy."""

from __future__ import annotations

import numpy as np

from sensilab.operators import matrix

# Sum of all cells of t(U) %*% (W * (U %*% S)) for counting matrices U 100x1000, S 1000x100 and
# W 100x100, computed exactly with integers.
EXACT = 12526052592176266646250000000


def test_weighted_sum_of_counting_matrices(spark):
    u = matrix.generate(spark, 100, 1000)
    s = matrix.generate(spark, 1000, 100)
    w = matrix.generate(spark, 100, 100)
    total = matrix.weighted_sum(u, s, w).first()["total"]
    assert abs(total - EXACT) / EXACT < 1e-12


def dense(df, shape):
    out = np.zeros(shape)
    for r in df.collect():
        out[r["i"], r["j"]] = r["v"]
    return out


def test_products_transpose_reshape_bind(spark):
    a = matrix.generate(spark, 7, 5, "uniform", seed=1)
    b = matrix.generate(spark, 5, 3, "uniform", seed=2)
    da, db = dense(a, (7, 5)), dense(b, (5, 3))
    assert np.allclose(dense(matrix.multiply(a, b), (7, 3)), da @ db)
    assert np.allclose(dense(matrix.tiled_multiply(a, b, tile=2), (7, 3)), da @ db)
    assert np.allclose(dense(matrix.transpose(a), (5, 7)), da.T)
    assert np.allclose(dense(matrix.reshape(a, (7, 5), (5, 7)), (5, 7)), da.reshape(5, 7))
    assert np.allclose(dense(matrix.bind(a, a, (7, 5), axis=1), (7, 10)), np.hstack([da, da]))
    assert np.allclose(dense(matrix.elementwise(a, a), (7, 5)), da * da)


def test_weighted_sum_over_sonar_features(spark, sf001):
    from sensilab.plans import sonar

    rows = sonar.sonar_rows(spark.read.parquet(f"{sf001}/sonar_lines.parquet")).collect()
    u = np.array([r["features"] for r in rows]).T
    got = sonar.sonar_gram_weighted_sum(spark, sf001).first()
    assert got["n"] == len(rows)
    assert np.isclose(got["total"], (u.T @ (np.arange(3600.0).reshape(60, 60) * (u @ u.T))).sum())


def test_dense_inner_indices_are_cut_into_shares(spark):
    rng = np.random.default_rng(3)
    a, b = (rng.random((30, 9)) < 0.2).astype(float), (rng.random((9, 40)) < 0.2).astype(float)
    a[:, 4], b[4], a[:, 5], b[:, 7] = 1, 1, 1, 0  # one index that occurs everywhere, one in A alone
    cells = [spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))], "i long, j long, v double") for m in (a, b)]
    found = np.zeros((30, 40))
    for i, j, v in matrix.multiply(*cells, most=7).collect():
        found[i, j] = v
    assert (found == a @ b).all()


def test_uniform_matrices_depend_on_the_seed_alone(spark):
    one = sorted(matrix.generate(spark, 20, 30, "uniform", seed=4).collect())
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", 3)
    try:
        assert sorted(matrix.generate(spark, 20, 30, "uniform", seed=4).collect()) == one
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert 0.45 < np.mean([r["v"] for r in one]) < 0.55 and sorted(matrix.generate(spark, 20, 30, "uniform", seed=5).collect()) != one
