"""Distributed discrete Fourier transforms of long signals.

A signal of N samples is transformed without ever gathering it into one task:

* four-step FFT (Bailey, 1990) for a composite length M = M1 * M2: FFTs of length M1 over the
  M2 decimated sub-sequences, a twiddle-factor multiply, then FFTs of length M2 across them.
  Each step groups about sqrt(M) values, so tasks stay small however long the signal is;
* Bluestein's chirp-z identity turns a DFT of any length N into a cyclic convolution of a
  power-of-two length M >= 2N - 1, which the four-step FFT computes.

Signals that are sampled together, such as the axes of a sensor, are columns of the same rows
``(keys..., n, values...)``. They share every shuffle and the transform of the chirp, which depends
on the length alone. NumPy FFTs run inside Arrow batches on executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

# Values that are transformed at a time in a Python worker.
BLOCK_VALUES = 1 << 20
# Bits of a sample's number within its stretch, the part of a signal that meets the signal's length in one task.
STRETCH_BITS = 14


def _parts(signals: int) -> list[str]:
    """Names of the real and imaginary columns of ``signals`` complex signals."""
    return [f"{part}{i}" for i in range(signals) for part in ("re", "im")]


def _transformed(groups: pa.RecordBatch, keys: list[str], signals: int, size: int, inverse: bool) -> pa.RecordBatch:
    """FFTs of equally long groups, one row for each group and frequency."""
    points = groups.column("_points")
    flat = points.flatten()
    at = pc.list_parent_indices(points).to_numpy() * size + flat.field("p").to_numpy(zero_copy_only=False)
    owner = pa.array(np.repeat(np.arange(len(groups)), size))
    columns = [groups.column(key).take(owner) for key in keys] + [pa.array(np.tile(np.arange(size), len(groups)))]
    for i in range(signals):
        buffer = np.zeros(len(groups) * size, dtype=complex)
        buffer.real[at] = flat.field(f"re{i}").to_numpy(zero_copy_only=False)
        buffer.imag[at] = flat.field(f"im{i}").to_numpy(zero_copy_only=False)
        rows = buffer.reshape(-1, size)
        spectrum = (np.fft.ifft(rows, axis=1) * size if inverse else np.fft.fft(rows, axis=1)).ravel()
        columns += [pa.array(spectrum.real.copy()), pa.array(spectrum.imag.copy())]
    return pa.RecordBatch.from_arrays(columns, names=[*keys, "_k", *_parts(signals)])


def _small_fft(df: DataFrame, keys: Sequence[str], pos: str, length: str, signals: int, inverse: bool) -> DataFrame:
    """FFTs of each ``keys`` group, whose values sit at positions ``pos`` of zero-filled buffers
    of ``length``, one of the keys. Groups are small by construction (about sqrt of the signal length)."""
    keys = list(keys)
    points = F.collect_list(F.struct(F.col(pos).alias("p"), *_parts(signals)))

    def run(batches):
        for batch in batches:
            sizes = batch.column(length).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                rows, step = np.flatnonzero(sizes == size), max(1, BLOCK_VALUES // size)
                for start in range(0, len(rows), step):
                    yield _transformed(batch.take(pa.array(rows[start:start + step])), keys, signals, size, inverse)

    schema = StructType([df.schema[k] for k in keys] + [StructField("_k", LongType())]
                        + [StructField(name, DoubleType()) for name in _parts(signals)])
    return df.groupBy(*keys).agg(points.alias("_points")).mapInArrow(run, schema)


def _cmul(re1, im1, re2, im2):
    return re1 * re2 - im1 * im2, re1 * im2 + im1 * re2


def _times(signals: int, re: Column, im: Column) -> list[Column]:
    """The columns of ``signals`` complex signals, each multiplied by (re, im)."""
    return [part.alias(f"{name}{i}") for i in range(signals)
            for name, part in zip(("re", "im"), _cmul(F.col(f"re{i}"), F.col(f"im{i}"), re, im))]


def four_step_fft(df: DataFrame, keys: Sequence[str], size: str, signals: int = 1, inverse: bool = False) -> DataFrame:
    """Length-``size`` FFTs of the complex signals in rows ``(keys..., m, re0, im0, re1, im1, ...)``;
    absent m are zeros. ``size`` must be a column holding a power of two per key. With ``inverse`` the
    unscaled inverse transform (sum with exp(+2 pi i k m / M)) is computed. ``size`` is kept as a
    column of the result."""
    keys = list(keys)
    sign = 1.0 if inverse else -1.0
    len1 = F.pow(F.lit(2), F.ceil(F.log2(F.col(size)) / 2)).cast("long")
    staged = df.withColumn("_len1", len1).withColumn("_len2", (F.col(size) / F.col("_len1")).cast("long"))
    staged = staged.withColumn("_m2", F.col("m") % F.col("_len2")).withColumn("_m1", (F.col("m") / F.col("_len2")).cast("long"))
    carry = [size, "_len1", "_len2"]
    step1 = _small_fft(staged, keys + carry + ["_m2"], "_m1", "_len1", signals, inverse)
    angle = F.lit(sign * 2 * math.pi) * ((F.col("_m2") * F.col("_k")) % F.col(size)).cast("double") / F.col(size).cast("double")
    twiddled = step1.select(*keys, *carry, "_m2", F.col("_k").alias("_k1"), *_times(signals, F.cos(angle), F.sin(angle)))
    step2 = _small_fft(twiddled, keys + carry + ["_k1"], "_m2", "_len2", signals, inverse)
    return step2.select(*keys, size, (F.col("_k1") + F.col("_len1") * F.col("_k")).alias("k"), *_parts(signals))


def with_length(samples: DataFrame, keys: Sequence[str], n: str = "n") -> DataFrame:
    """``samples`` with the length of their signal, ``_sig_len``. Joined by the keys alone, a long signal would lie in one task."""
    stretch = lambda at: F.shiftright(at.cast("long"), STRETCH_BITS)
    sizes = samples.groupBy(*keys).agg(F.count(F.lit(1)).alias("_sig_len"))
    sizes = sizes.withColumn("_stretch", F.explode(F.sequence(F.lit(0).cast("long"), stretch(F.col("_sig_len") - 1))))
    return samples.withColumn("_stretch", stretch(F.col(n))).join(sizes, [*keys, "_stretch"]).drop("_stretch")


def dft_together(samples: DataFrame, keys: Sequence[str], values: Sequence[str], n: str = "n") -> DataFrame:
    """Unnormalised forward DFTs of signals that are sampled together: rows ``(keys..., n, values...)`` with
    n = 0..N-1 in each key give rows ``(keys..., k, <value>_re, <value>_im, ...)`` for k = 0..N-1, with
    X[k] = sum_n v[n] exp(-2 pi i k n / N) (Bluestein over four-step FFTs). ``samples`` is read twice."""
    keys, signals = list(keys), len(values)
    pow2 = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.col("_sig_len") * 2 - 1, F.lit(2))))).cast("long")
    rows = with_length(samples, keys, n).select(*keys, F.col(n).cast("long").alias("_n"), "_sig_len", pow2.alias("_fft_len"),
                                                *[F.col(v).cast("double").alias(f"_v{i}") for i, v in enumerate(values)])

    def chirp(idx: Column, sign: float):
        # exp(sign * pi i idx^2 / N), with idx^2 reduced modulo 2N before the angle is taken
        ang = F.lit(sign * math.pi) * ((idx * idx) % (F.col("_sig_len") * 2)).cast("double") / F.col("_sig_len").cast("double")
        return F.cos(ang), F.sin(ang)

    cre, cim = chirp(F.col("_n"), -1.0)

    # The last signal is the chirp's conjugate, the kernel of the convolution. It also fills the end of the buffer.
    def point(m: Column, modulated: list[Column]) -> Column:
        return F.struct(m.alias("m"), *[c.alias(name) for c, name in zip([*modulated, cre, -cim], _parts(signals + 1))])

    front = point(F.col("_n"), [F.col(f"_v{i}") * c for i in range(signals) for c in (cre, cim)])
    back = point(F.col("_fft_len") - F.col("_n"), [F.lit(0.0)] * (2 * signals))
    points = F.when(F.col("_n") > 0, F.array(front, back)).otherwise(F.array(front))
    sized = [*keys, "_sig_len"]
    inputs = rows.select(*sized, "_fft_len", F.inline(points))
    spectra = four_step_fft(inputs, sized, "_fft_len", signals + 1)
    product = spectra.select(*sized, "_fft_len", F.col("k").alias("m"),
                             *_times(signals, F.col(f"re{signals}"), F.col(f"im{signals}")))
    conv = four_step_fft(product, sized, "_fft_len", signals, inverse=True)
    kre, kim = chirp(F.col("k"), -1.0)
    scale = F.col("_fft_len").cast("double")
    names = [f"{v}_{part}" for v in values for part in ("re", "im")]
    return conv.where(F.col("k") < F.col("_sig_len")).select(
        *keys, "k", *[c.alias(name) for c, name in zip(_times(signals, kre / scale, kim / scale), names)])


def dft(signal: DataFrame, keys: Sequence[str], n: str = "n", value: str = "v") -> DataFrame:
    """Unnormalised forward DFT of one signal a key: rows ``(keys..., n, v)`` give rows ``(keys..., k, re, im)``."""
    return dft_together(signal, keys, [value], n).select(
        *keys, "k", F.col(f"{value}_re").alias("re"), F.col(f"{value}_im").alias("im"))
