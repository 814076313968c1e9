"""Machine vibration: count windows of 3000 points per machine, their Fourier spectra and scaled
spectral examples, the literal reshape, and low-frequency DFT bins of whole signals."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.operators.ordering import row_index
from sensilab.session import table

WINDOW_SIZE = 3000
AXES = ["x", "y", "z"]
SPECTRUM_SCHEMA = "device_id string, window_id bigint, axis string, re array<double>, im array<double>"


def distinct_points(points: DataFrame) -> DataFrame:
    """Re-sent points (same device and seq) counted once."""
    return points.dropDuplicates(["device_id", "seq"])


def count_windows(points: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Full tumbling windows of ``size`` points per device in seq order; the trailing partial
    window is left out. Numbering is skew-safe (see :func:`row_index`)."""
    pts = distinct_points(points)
    ranked = row_index(pts, ["seq"], by=["device_id"], name="idx")
    full = pts.groupBy("device_id").agg((F.floor(F.count(F.lit(1)) / size) * size).alias("_limit"))
    kept = ranked.join(full, "device_id").where(F.col("idx") < F.col("_limit"))
    return kept.select("device_id", (F.col("idx") / size).cast("long").alias("window_id"),
                       (F.col("idx") % size).cast("int").alias("pos"), "seq", "x", "y", "z")


def vibration_count_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each machine's recording cut into full windows of 3000 points."""
    return count_windows(table(spark, table_dir, "vibration_points"))


def window_arrays(windows: DataFrame) -> DataFrame:
    """One row per window with the points in position order as arrays ``x``, ``y``, ``z``. A
    window holds a bounded number of points, so the per-window collect is bounded too."""
    pts = F.array_sort(F.collect_list(F.struct("pos", "x", "y", "z")))
    grouped = windows.groupBy("device_id", "window_id").agg(pts.alias("_p"))
    return grouped.select("device_id", "window_id", *[F.transform("_p", _field(a)).alias(a) for a in AXES])


def _field(name: str):
    return lambda p: p[name]


def _fft_batches(batches):
    """Arrow batches of windows -> complex spectra per axis, one vectorised FFT for each 200 windows."""
    for pdf in (batch.iloc[k:k + 200] for batch in batches for k in range(0, len(batch), 200)):
        out = []
        for axis in AXES:
            mat = np.vstack([np.asarray([np.nan if v is None else v for v in arr], dtype=float) for arr in pdf[axis]])
            spec = np.fft.fft(np.nan_to_num(mat, nan=0.0), axis=1)
            out.append(pd.DataFrame({"device_id": pdf["device_id"].values, "window_id": pdf["window_id"].values,
                                     "axis": axis, "re": list(spec.real), "im": list(spec.imag)}))
        yield pd.concat(out, ignore_index=True)


def array_spectra(arrays: DataFrame) -> DataFrame:
    """Unnormalised forward DFT along time of each window and axis (nulls count as 0), as
    arrays ``re`` and ``im`` indexed by frequency. A window's axes are equally long arrays, and all
    windows have the same length. NumPy runs inside Arrow batches on executors."""
    return arrays.mapInPandas(_fft_batches, SPECTRUM_SCHEMA)


def window_spectra(windows: DataFrame) -> DataFrame:
    """Spectra (see :func:`array_spectra`) of windows that hold one point a row."""
    return array_spectra(window_arrays(windows))


def vibration_window_spectrum(spark: SparkSession, table_dir: str) -> DataFrame:
    """Complex spectrum of every full window, per machine and axis, one row per frequency."""
    spectra = window_spectra(vibration_count_windows(spark, table_dir))
    return spectra.select("device_id", "window_id", "axis", F.posexplode(F.arrays_zip("re", "im")).alias("k", "c")).select(
        "device_id", "window_id", "axis", F.col("k").cast("int"), F.col("c.re").alias("re"), F.col("c.im").alias("im"))


def scaled_examples(spectra: DataFrame) -> DataFrame:
    """The real part of each window's spectrum scaled to 0..1 within the window and axis (all 0
    when constant): the input rows of the health classifier."""
    bounded = spectra.select("device_id", "window_id", "axis", "re", F.array_min("re").alias("_lo"), F.array_max("re").alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    scaled = F.transform("re", lambda v: F.when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo)))
    return bounded.select("device_id", "window_id", "axis", scaled.alias("features"))


def vibration_spectrum_examples(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scaled spectral examples per window and axis."""
    return scaled_examples(window_spectra(vibration_count_windows(spark, table_dir)))


def vibration_window_reshape(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row-major reshape of each 3000 x 3 window into 3 rows of 3000 values (rows mix axes)."""
    arrays = window_arrays(vibration_count_windows(spark, table_dir))
    flat = F.flatten(F.transform(F.arrays_zip("x", "y", "z"), lambda p: F.array(p["x"], p["y"], p["z"])))
    rows = F.array(*[F.struct(F.lit(r).alias("r"), F.slice(F.col("_f"), r * WINDOW_SIZE + 1, WINDOW_SIZE).alias("values"))
                     for r in range(3)])
    return arrays.select("device_id", "window_id", flat.alias("_f")).select("device_id", "window_id", F.explode(rows).alias("o")).select(
        "device_id", "window_id", "o.r", "o.values")


def dft_bins(points: DataFrame, value: str, bins: int, by: str = "device_id", order: str = "seq") -> DataFrame:
    """Chosen DFT bins k = 0..bins-1 of each whole signal: a = sum v cos(2 pi k n / N),
    b = sum v sin(2 pi k n / N) with k n reduced modulo N first. Every point contributes one
    term per bin, so the work is bins x N and spreads over all tasks."""
    ranked = row_index(points, [order], by=[by], name="_n")
    sizes = points.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    terms = ranked.join(sizes, by).select(by, "n", "_n", F.coalesce(F.col(value), F.lit(0.0)).alias("_v"),
                                          F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("k"))
    angle = F.lit(2 * math.pi) * ((F.col("k").cast("long") * F.col("_n")) % F.col("n")).cast("double") / F.col("n")
    return terms.groupBy(by, "k").agg(F.first("n").alias("n"), F.sum(F.col("_v") * F.cos(angle)).alias("a"),
                                      F.sum(F.col("_v") * F.sin(angle)).alias("b"))


def vibration_dft_bins(spark: SparkSession, table_dir: str, bins: int = 16) -> DataFrame:
    """Low-frequency DFT bins of each machine's whole x signal."""
    pts = distinct_points(table(spark, table_dir, "vibration_points"))
    return dft_bins(pts, "x", bins).select("device_id", F.col("k").cast("int"), "n", "a", "b")


# Reference SQL (DuckDB dialect) over a view named vibration_points.
VIBRATION_COUNT_WINDOWS_SQL = """
WITH p AS (SELECT DISTINCT ON (device_id, seq) * FROM vibration_points),
r AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY seq) - 1 AS idx, count(*) OVER (PARTITION BY device_id) AS n FROM p)
SELECT device_id, idx // 3000 AS window_id, CAST(idx % 3000 AS INTEGER) AS pos, seq, x, y, z FROM r WHERE idx < (n // 3000) * 3000
"""

VIBRATION_DFT_BINS_SQL = """
WITH p AS (SELECT DISTINCT ON (device_id, seq) * FROM vibration_points),
r AS (SELECT device_id, coalesce(x, 0) AS v, row_number() OVER (PARTITION BY device_id ORDER BY seq) - 1 AS i,
             count(*) OVER (PARTITION BY device_id) AS n FROM p)
SELECT device_id, CAST(k AS INTEGER) AS k, any_value(n) AS n, sum(v * cos(2 * pi() * ((k * i) % n) / n)) AS a,
       sum(v * sin(2 * pi() * ((k * i) % n) / n)) AS b
FROM r, range(16) t(k) GROUP BY device_id, k
"""
