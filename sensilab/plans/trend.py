"""Vibration level and strongest frequency of machine captures, compared from capture to capture."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.operators.ordering import row_index
from sensilab.session import materialize, table

SAMPLES_PER_SECOND = 100
AXES = ["x", "y", "z"]


def level_and_peak(samples) -> tuple[float | None, float | None]:
    """Root mean square around the mean, and the strongest frequency in hertz, of one axis.

    Null and non-finite samples are missing: they don't count for the level and are 0 in the spectrum. An axis without
    samples has no level, one that stands still has level 0, and neither has a strongest frequency."""
    values = np.array(samples, dtype=float)
    present = np.isfinite(values)
    if not present.any():
        return None, None
    known = values[present]
    if known.min() == known.max():
        return 0.0, None
    swing = np.where(present, values - known.mean(), 0.0)
    strength = np.abs(np.fft.rfft(swing))[1:]
    return float(np.sqrt(np.square(swing).sum() / len(known))), float(SAMPLES_PER_SECOND * (strength.argmax() + 1) / len(values))


def _measured(batches):
    for batch in batches:
        measures = {axis: [level_and_peak(samples) for samples in batch[axis]] for axis in AXES}
        yield pd.DataFrame({"capture_id": batch["capture_id"], "device_id": batch["device_id"], "captured": batch["captured"],
                            "levels": [[measures[a][i][0] for a in AXES] for i in range(len(batch))],
                            "peaks": [[measures[a][i][1] for a in AXES] for i in range(len(batch))]})


def machine_vibration_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Level and strongest frequency of every capture and axis, with the change of level since the machine's last capture.

    ``change`` is null for a machine's first capture and where one of both levels is missing or the earlier one is 0."""
    captures = table(spark, table_dir, "machine_captures").select("capture_id", "device_id", "captured", *AXES)
    measured = materialize(captures.mapInPandas(
        _measured, "capture_id bigint, device_id string, captured timestamp, levels array<double>, peaks array<double>"))
    placed = materialize(row_index(measured, ["captured", "capture_id"], by=["device_id"], name="place"))
    before = placed.select("device_id", (F.col("place") + 1).alias("place"), F.col("levels").alias("earlier"))
    axes = F.arrays_zip(F.array(*map(F.lit, AXES)).alias("axis"), "levels", "peaks", "earlier")
    rows = placed.join(before, ["device_id", "place"], "left").withColumn("earlier", F.coalesce("earlier", F.array()))
    return rows.select("capture_id", "device_id", "captured", F.inline(axes).alias("axis", "level", "peak_hz", "earlier")).select(
        "capture_id", "axis", "device_id", "captured", "level", "peak_hz",
        F.when(F.col("earlier") != 0, F.col("level") / F.col("earlier")).alias("change"))
