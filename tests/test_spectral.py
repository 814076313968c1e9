"""Fourier transforms against NumPy and direct sums."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensilab.operators.spectral import dft, dft_together, with_length
from sensilab.plans import vibration


@pytest.mark.parametrize("length", [1, 2, 3, 4, 7, 64, 997])
def test_dft_matches_numpy(spark, length):
    rng = np.random.default_rng(length)
    sig = rng.normal(size=length)
    df = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(sig)], "g string, n long, v double")
    got = sorted((r["k"], complex(r["re"], r["im"])) for r in dft(df, ["g"]).collect())
    assert [k for k, _ in got] == list(range(length))
    ref = np.fft.fft(sig)
    err = max(abs(c - ref[k]) for k, c in got) / np.abs(sig).sum()
    assert err < 1e-9


def test_dft_sign_convention_on_small_signal(spark):
    df = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate([1, 2, 3, 4])], "g string, n long, v double")
    got = sorted((r["k"], round(r["re"], 9), round(r["im"], 9)) for r in dft(df, ["g"]).collect())
    assert [(re, im) for _, re, im in got] == [(10, 0), (-2, 2), (-2, 0), (-2, -2)]


def test_several_signals_in_one_pass(spark):
    sigs = {"a": [1.0, -1.0, 2.0], "b": list(np.linspace(0, 1, 50))}
    rows = [(g, i, float(v)) for g, s in sigs.items() for i, v in enumerate(s)]
    got = dft(spark.createDataFrame(rows, "g string, n long, v double"), ["g"]).collect()
    for g, s in sigs.items():
        ref = np.fft.fft(s)
        mine = {r["k"]: complex(r["re"], r["im"]) for r in got if r["g"] == g}
        assert len(mine) == len(s) and max(abs(mine[k] - ref[k]) for k in mine) < 1e-9


def test_signals_sampled_together(spark):
    rng = np.random.default_rng(5)
    signals = {"a": rng.normal(size=(1, 3)), "b": rng.normal(size=(300, 3)), "c": np.ones((1025, 3))}
    rows = [(g, i, *map(float, v)) for g, s in signals.items() for i, v in enumerate(s)]
    got = dft_together(spark.createDataFrame(rows, "g string, n long, x double, y double, z double"), ["g"], ["x", "y", "z"]).toPandas()
    for g, s in signals.items():
        mine = got[got["g"] == g].sort_values("k")
        assert list(mine["k"]) == list(range(len(s)))
        for i, axis in enumerate(["x", "y", "z"]):
            assert np.abs(mine[f"{axis}_re"] + 1j * mine[f"{axis}_im"] - np.fft.fft(s[:, i])).max() < 1e-9 * len(s)


def test_window_spectrum_and_bins(spark):
    rng = np.random.default_rng(3)
    n = 7000
    rows = [("m1", i, None if i % 97 == 0 else float(v), float(v) * 2, 1.0) for i, v in enumerate(rng.normal(size=n))]
    rows += rows[:50]  # re-sent points count once
    pts = spark.createDataFrame(rows, "device_id string, seq long, x double, y double, z double")
    windows = vibration.count_windows(pts, 3000)
    assert windows.count() == 6000
    spectra = {(r["window_id"], r["axis"]): r for r in vibration.window_spectra(windows).collect()}
    xs = np.array([0.0 if r[2] is None else r[2] for r in rows[:n]])
    ref = np.fft.fft(xs[3000:6000])
    got = np.array(spectra[(1, "x")]["re"]) + 1j * np.array(spectra[(1, "x")]["im"])
    assert np.abs(got - ref).max() / np.abs(xs[3000:6000]).sum() < 1e-9
    examples = {(r["window_id"], r["axis"]): r["features"] for r in vibration.scaled_examples(vibration.window_spectra(windows)).collect()}
    assert min(examples[(0, "x")]) == 0.0 and max(examples[(0, "x")]) == 1.0
    bins = {r["k"]: r for r in vibration.dft_bins(vibration.distinct_points(pts), "x", 4).collect()}
    for k in range(4):
        a = sum(v * math.cos(2 * math.pi * ((k * i) % n) / n) for i, v in enumerate(xs))
        assert bins[k]["a"] == pytest.approx(a, abs=1e-9 * np.abs(xs).sum()) and bins[k]["n"] == n


def test_long_signal_is_spread_over_tasks(spark):
    samples = spark.range(200_000).select(F.lit("a").alias("key"), F.col("id").alias("n"))
    options = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in options}
    try:
        for k, v in options.items():
            spark.conf.set(k, v)
        parts = with_length(samples, ["key"]).groupBy(F.spark_partition_id(), "_sig_len").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r["_sig_len"] for r in parts} == {200_000} and sum(r["count"] for r in parts) == 200_000
    assert len(parts) > 1 and max(r["count"] for r in parts) < 150_000
