"""Statistics operators against hand-computed values and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensilab.operators import stats
from sensilab.operators.ordering import exact_quantiles

LISTS = {
    "a": [1, 2, 4, 5, 34, 1, 32, 4, 34, 2, 1, 3],
    "b": [34, 1, 23, 4, 3, 3, 12, 4, 3, 1],
    "c": list(range(100)),
    "d": [49] * 100 + [100],
    "e": [49] * 100,
}
# Expected (mean, median, population sd, sample sd, skewness, kurtosis, sample-scaled, bias-corrected)
EXPECTED = {
    "a": (10.25, 3.5, 13.392317, 13.987819, 1.129998, 2.326136, 1.954600, 2.662638),
    "b": (8.8, 3.5, 10.562197, 11.133533, 1.454907, 3.663124, 2.967130, 5.136594),
    "c": (49.5, 49.5, 28.866070, 29.011492, 0.0, 1.799760, 1.763945, 1.8),
    "d": (49.504950, 49.0, 5.049505, 5.074690, 9.9, 99.01, 97.059112, 104.0),
    "e": (49.0, 49.0, 0.0, 0.0, None, None, 0.0, None),
}


@pytest.fixture(scope="module")
def lists(spark):
    rows = [(k, float(v)) for k, vs in LISTS.items() for v in vs]
    return spark.createDataFrame(rows, "k string, v double")


def close(a, b, tol=1e-5):
    if b is None:
        return a is None
    return a is not None and abs(a - b) <= tol * max(1.0, abs(b))


def test_moments_and_kurtosis_variants(spark, lists):
    got = {r["k"]: r for r in lists.groupBy("k").agg(*stats.moment_columns(F.col("v")), F.stddev_samp("v").alias("sds")).collect()}
    medians = {r["k"]: r["q0"] for r in exact_quantiles(lists, "v", [0.5], ["k"]).collect()}
    for k, (mean, median, sd, sds, skew, kurt, scaled, corrected) in EXPECTED.items():
        r = got[k]
        assert close(r["mean"], mean) and close(medians[k], median) and close(r["sd"], sd) and close(r["sds"], sds)
        assert close(r["skewness"], skew) and close(r["kurtosis"], kurt)
    for k, (*_, scaled, corrected) in EXPECTED.items():
        v = stats.kurtosis_variants(lists.where(F.col("k") == k), ["v"]).first()
        assert close(v["sample_scaled"], scaled) and close(v["bias_corrected"], corrected)


def test_quartiles_and_histogram_of_second_list(spark, lists):
    b = lists.where(F.col("k") == "b")
    q = exact_quantiles(b, "v", [0.25, 0.5, 0.75]).first()
    assert (q["q0"], q["q1"], q["q2"]) == (3.0, 3.5, 10.0)
    counts = [r["count"] for r in stats.histogram(b, "v", 10).orderBy("bin").collect()]
    assert counts == [7, 0, 0, 1, 0, 0, 1, 0, 0, 1]


def test_histogram_of_constant_and_empty_series(spark):
    const = spark.createDataFrame([(5.0,)] * 4, "v double")
    rows = stats.histogram(const, "v", 10).orderBy("bin").collect()
    assert rows[0]["lower"] == 4.5 and rows[-1]["upper"] == pytest.approx(5.5) and sum(r["count"] for r in rows) == 4
    empty = spark.createDataFrame([(None,)], "v double")
    assert stats.histogram(empty, "v", 10).count() == 0


def test_covariance_and_correlation(spark):
    cases = [
        (list(range(1, 11)), [7, 6, 5, 4, 5, 6, 7, 8, 9, 10], 3.65, 0.709273),
        (list(range(1, 8)), [7, 6, 5, 4, 5, 6, 7], 0.0, 0.0),
        (list(range(100)), list(range(100, 200)), 833.25, 1.0),
        (list(range(100)), list(range(99, -1, -1)), -833.25, -1.0),
    ]
    for x, y, cov, r in cases:
        df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
        m = stats.pair_measures(F.col("x"), F.col("y"))
        got = df.agg(m["cov"].alias("cov"), m["r"].alias("r")).first()
        assert close(got["cov"], cov) and close(got["r"], r)


def test_correlation_matrix_matches_numpy_on_complete_pairs(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(200, 3))
    data[rng.random(200) < 0.2, 1] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in data]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    ok = ~np.isnan(data[:, 1])
    assert got[("a", "b")]["n"] == ok.sum()
    assert got[("a", "b")]["r"] == pytest.approx(np.corrcoef(data[ok, 0], data[ok, 1])[0, 1], abs=1e-9)
    assert got[("b", "a")]["r"] == pytest.approx(got[("a", "b")]["r"])
    assert got[("c", "c")]["r"] == pytest.approx(1.0)


def test_boxplot_brute_force(spark):
    values = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 40.0, -30.0, 3.5]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    r = stats.boxplot_stats(df, "v").first()
    q1, med, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    lo = min(v for v in values if v >= q1 - 1.5 * iqr)
    hi = max(v for v in values if v <= q3 + 1.5 * iqr)
    assert (r["n"], r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"]) == (len(values), q1, med, q3, lo, hi)
    assert r["n_outliers"] == sum(1 for v in values if v < lo or v > hi)
    empty = stats.boxplot_stats(spark.createDataFrame([(None,)], "v double"), "v").first()
    assert empty["n"] == 0 and empty["median"] is None


def test_classification_report_brute_force(spark):
    pairs = [(0, 0)] * 5 + [(0, 1)] * 2 + [(1, 1)] * 3 + [(1, 0)] * 4
    df = spark.createDataFrame(pairs, "t int, p int")
    got = {r["class"]: r for r in stats.classification_report(df, "t", "p", [0, 1]).collect()}
    p0, r0 = 5 / 9, 5 / 7
    p1, r1 = 3 / 5, 3 / 7
    assert got["0"]["precision"] == pytest.approx(p0) and got["0"]["recall"] == pytest.approx(r0)
    assert got["1"]["f1"] == pytest.approx(2 * p1 * r1 / (p1 + r1))
    assert got["macro avg"]["recall"] == pytest.approx((r0 + r1) / 2)
    assert got["accuracy"]["precision"] == pytest.approx(8 / 14) and got["accuracy"]["support"] == 14
    never = stats.classification_report(spark.createDataFrame([(0, 0), (1, 0)], "t int, p int"), "t", "p", [0, 1])
    assert {r["class"]: r["precision"] for r in never.collect()}["1"] == 0.0
