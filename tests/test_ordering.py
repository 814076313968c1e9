"""Skew-safe ordering operators against brute force, with a hot key holding most rows, nulls
in the order and repeated keys."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sensilab.operators.ordering import count_before, exact_quantiles, exact_size_cut, fill_gaps, row_index


def skewed_rows(seed=0, n=3000):
    rng = np.random.default_rng(seed)
    keys = np.where(rng.random(n) < 0.7, "hot", rng.choice(["a", "b", "c", None], n))
    t = rng.integers(0, 500, n).astype(float)
    t[rng.random(n) < 0.05] = np.nan
    v = rng.normal(size=n)
    v[rng.random(n) < 0.6] = np.nan
    return pd.DataFrame({"k": keys, "t": t, "u": np.arange(n), "v": v})


def to_spark(spark, pdf):
    rows = [(None if k is None else str(k), None if np.isnan(t) else float(t), int(u), None if np.isnan(v) else float(v))
            for k, t, u, v in pdf.itertuples(index=False)]
    return spark.createDataFrame(rows, "k string, t double, u long, v double")


def test_row_index_is_a_dense_rank_per_group(spark):
    pdf = skewed_rows()
    df = to_spark(spark, pdf)
    got = row_index(df, [("t", True), "u"], by=["k"], name="idx", buckets=6).toPandas()
    for key, g in got.groupby(got["k"].fillna("<null>")):
        ordered = g.assign(tn=g["t"].isna()).sort_values(["tn", "t", "u"])
        assert list(ordered["idx"]) == list(range(len(g))), key


def test_row_index_without_groups(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("x"))
    got = sorted((r["x"], r["i"]) for r in row_index(df, ["x"], name="i", buckets=5).collect())
    assert [i for _, i in got] == list(range(1000))


def test_fill_gaps_matches_pandas(spark):
    pdf = skewed_rows(1)
    df = to_spark(spark, pdf)
    got = fill_gaps(df, ["v"], [("t", True), "u"], by=["k"], buckets=7).select("u", "v").toPandas().set_index("u")["v"]
    want = {}
    for _, g in pdf.assign(kk=pdf["k"].fillna("<null>"), tn=pdf["t"].isna()).groupby("kk"):
        g = g.sort_values(["tn", "t", "u"])
        filled = g["v"].ffill().bfill()
        want.update(dict(zip(g["u"], filled)))
    for u, v in want.items():
        assert (np.isnan(v) and pd.isna(got[u])) or abs(got[u] - v) < 1e-12


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    vals = rng.normal(size=999)
    df = spark.createDataFrame([("g" if i % 3 else "h", float(v)) for i, v in enumerate(vals)], "k string, v double")
    got = {r["k"]: r for r in exact_quantiles(df, "v", [0.1, 0.5, 0.9], ["k"]).collect()}
    for key, sel in (("g", [v for i, v in enumerate(vals) if i % 3]), ("h", [v for i, v in enumerate(vals) if not i % 3])):
        want = np.quantile(sel, [0.1, 0.5, 0.9])
        assert np.allclose([got[key]["q0"], got[key]["q1"], got[key]["q2"]], want)
        assert got[key]["n"] == len(sel)


def test_exact_size_cut_with_ties(spark):
    rows = [(i, f"{i % 37:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "id long, h string")
    got = exact_size_cut(df, "h", 0.2).toPandas()
    test = got[got["split"] == "test"]
    assert len(test) == 100 and len(got) == 500
    assert test["h"].max() <= got[got["split"] == "train"]["h"].min()


def test_exact_size_cut_equals_a_sort(spark):
    rng = np.random.default_rng(5)
    keys = [f"{k:016x}" for k in rng.integers(0, 2**62, 700)] + ["00", "000", "0000", "3"] + [None] * 5
    df = spark.createDataFrame(list(enumerate(keys)), "id long, h string")
    order = sorted(k or "" for k in keys)
    for fraction in (0.0, 0.004, 0.2, 0.5, 1.0):
        got = exact_size_cut(df, "h", fraction).collect()
        assert len(got) == len(keys) == len({r["id"] for r in got}) and list(got[0].asDict()) == ["id", "h", "split"]
        assert sorted(r["h"] or "" for r in got if r["split"] == "test") == order[:int(np.ceil(fraction * len(keys)))]
    assert exact_size_cut(df.limit(0), "h", 0.2).count() == 0


def test_row_index_with_a_thousand_buckets(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("x"))
    got = sorted((r["x"], r["i"]) for r in row_index(df, ["x"], name="i", buckets=1000).collect())
    assert got == [(i, i) for i in range(5000)]


def test_exact_quantiles_of_few_distinct_values(spark):
    vals = [float(i * i % 10) for i in range(1001)]
    got = exact_quantiles(spark.createDataFrame([(v,) for v in vals], "v double"), "v", [0.1, 0.25, 0.5, 0.99]).first()
    assert np.allclose([got[f"q{i}"] for i in range(4)], np.quantile(vals, [0.1, 0.25, 0.5, 0.99]))


def test_count_before_counts_flagged_rows(spark):
    pdf = skewed_rows(3)
    got = count_before(to_spark(spark, pdf), ["u"], by=["k"], flag=F.col("v").isNotNull(), name="n", buckets=6).toPandas()
    for _, g in got.groupby(got["k"].fillna("<null>")):
        known = g.sort_values("u")["v"].notna()
        assert list(g.sort_values("u")["n"]) == list(known.cumsum() - known)


def test_rows_are_shuffled_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = to_spark(spark, skewed_rows(4))
        for out in (row_index(df, ["u"], by=["k"], buckets=6), fill_gaps(df, ["v"], ["u"], by=["k"], buckets=6)):
            plan = out._jdf.queryExecution().executedPlan().toString()
            join = plan[plan.index("SortMergeJoin"):]
            wide = join[:join.index("Window")]
            assert "Exchange" not in wide, plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
