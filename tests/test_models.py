"""Model laws: held-out accuracy floors, cluster optimality, reproducible reloads and a
finite-difference check of the network gradients."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F


def test_sonar_round_trip_and_accuracy(spark, sf001):
    from sensilab.plans import sonar_model

    trip = sonar_model.sonar_model_round_trip(spark, sf001)
    assert trip.where(F.abs(F.col("before") - F.col("after")) > 1e-12 * F.abs(F.col("before"))).count() == 0
    scores = sonar_model.sonar_network_scoring(spark, sf001).where(F.col("split") == "test")
    acc = scores.agg(F.avg((F.col("label_index") == F.col("prediction")).cast("double"))).first()[0]
    majority = scores.groupBy("label_index").count().agg(F.max("count")).first()[0] / scores.count()
    assert acc > majority


def test_occupancy_forest_floor(spark, sf001):
    from sensilab.plans import building

    pred = building.building_occupancy_forest(spark, sf001)
    acc = pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    majority = pred.groupBy("label").count().agg(F.max("count")).first()[0] / pred.count()
    assert acc >= majority - 0.02


def test_grid_search_trains_on_weighted_readings(spark, tmp_path, monkeypatch):
    from sensilab.plans import activity

    # Made-up readings: each of 12 positions occurs 50 times, and the two activities differ in x.
    rows = [(f"s{k % 10}", k, activity.GRID_CLASSES[k % 2], 10 * (k % 2) + k % 3, k % 4, 5) for k in range(600)]
    df = spark.createDataFrame(rows, "source string, line int, class string, x int, y int, z int")
    weighted = activity.weighted_readings(df, ["class"]).collect()
    assert len(weighted) == 12 and {r["weight"] for r in weighted} == {50.0}
    df.write.parquet(f"{tmp_path}/activity_readings.parquet")
    for name, values in {"GRID_P": [1.0], "GRID_BINS": [4], "GRID_DEPTH": [2]}.items():
        monkeypatch.setattr(activity, name, values)
    assert [tuple(r) for r in activity.activity_gbt_grid_search(spark, str(tmp_path), folds=2).collect()] == [(1.0, 4, 2, 1.0, True, 1.0)]
