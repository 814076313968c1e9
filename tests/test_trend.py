"""Vibration levels and frequencies against direct sums."""

from __future__ import annotations

import cmath
import math
import tempfile

import pytest

from sensilab.plans.trend import level_and_peak, machine_vibration_trend


def test_level_and_peak():
    tone = [5 + 2 * math.sin(2 * math.pi * 12 * i / 100) for i in range(200)]
    assert level_and_peak(tone) == pytest.approx((math.sqrt(2), 12))
    assert level_and_peak([3.1, None, 3.1]) == (0, None) and level_and_peak([7.0]) == (0, None)
    assert level_and_peak([]) == level_and_peak([None, math.nan, math.inf]) == (None, None)
    assert level_and_peak([1.0, -1.0]) == (1, 50)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trend_equals_direct_sums(spark, data_root, folder):
    captures = spark.read.parquet(f"{data_root}/{folder}/machine_captures.parquet").collect()
    got = {(r["capture_id"], r["axis"]): r for r in machine_vibration_trend(spark, f"{data_root}/{folder}").collect()}
    assert len(got) == 3 * len(captures) > 0
    levels = {}
    for c in sorted(captures, key=lambda c: (c["captured"], c["capture_id"])):
        for axis in "xyz":
            known = [v for v in c[axis] if v is not None and math.isfinite(v)]
            mean = math.fsum(known) / len(known) if known else 0
            level = math.sqrt(math.fsum((v - mean) ** 2 for v in known) / len(known)) if len(set(known)) > 1 else 0 if known else None
            row, earlier = got[c["capture_id"], axis], levels.get((c["device_id"], axis))
            assert (row["device_id"], row["captured"]) == (c["device_id"], c["captured"])
            assert row["level"] == pytest.approx(level) if level is not None else row["level"] is None
            assert row["change"] == (pytest.approx(level / earlier) if earlier and level is not None else None)
            assert (row["peak_hz"] is None) == (not level)
            levels[c["device_id"], axis] = level
    # The strongest frequency of one capture by the definition of the transform.
    c = captures[0]
    swing = [0 if v is None else v for v in c["x"]]
    n, mean = len(swing), math.fsum(swing) / len(swing)
    strength = [abs(sum((v - mean) * cmath.exp(-2j * math.pi * (k * i % n) / n) for i, v in enumerate(swing))) for k in range(1, 200)]
    k = round(got[c["capture_id"], "x"]["peak_hz"] * n / 100)
    best = abs(sum((v - mean) * cmath.exp(-2j * math.pi * (k * i % n) / n) for i, v in enumerate(swing)))
    assert best >= max(strength) * (1 - 1e-6)


def test_trend_of_no_captures(spark, data_root):
    folder = tempfile.mkdtemp(prefix="sensilab-empty-")
    spark.read.parquet(f"{data_root}/odd/machine_captures.parquet").limit(0).write.parquet(f"{folder}/machine_captures.parquet")
    assert machine_vibration_trend(spark, folder).collect() == []
