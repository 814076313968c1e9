"""Vectors as whole numbers, so that distances and scores are exact and the same on any cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_point(rows: DataFrame, vector: str, scale: int, multiple: int = 1) -> DataFrame:
    """``rows`` with each component x of the column ``vector`` replaced by floor(scale * x).

    Rows whose vector is null or holds null or non-finite components are left out. Vectors shorter than the longest
    one, or than the next multiple of ``multiple`` components, count as zero at the missing places. Numbers are held
    within 2^26 / sqrt(components), so that sums of their products stay exact in 64-bit numbers of either kind."""
    good = rows.where(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    longest = good.agg(F.max(F.size(vector))).first()[0] or 0
    length = -(-longest // multiple) * multiple
    most = float(int(2**26 / max(length, 1) ** 0.5))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(most)), F.lit(-most))).cast("int"))
    return good.withColumn(vector, F.concat(whole, F.array_repeat(F.lit(0), F.lit(length) - F.size(vector))))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)
