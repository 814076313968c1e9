"""Distributed matrices as cell tables ``(i, j, v)`` (0-based, absent cells are 0).

Products join on the inner index and sum per output cell, a partial-then-final aggregate, so no
matrix is ever gathered into one task. For dense products of large matrices, cut both sides into
square tiles with :func:`to_tiles` and multiply tile pairs with NumPy (:func:`tiled_multiply`).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate(spark: SparkSession, rows: int, cols: int, kind: str = "counting", seed: int = 0) -> DataFrame:
    """A rows x cols matrix: 'counting' holds 0, 1, 2, ... in row-major order; 'uniform' holds
    numbers in [0, 1) hashed from the seed and the cell's place, the same for any partitioning."""
    cells = spark.range(rows * cols).select((F.col("id") / cols).cast("long").alias("i"), (F.col("id") % cols).alias("j"),
                                            F.col("id"))
    value = F.col("id").cast("double") if kind == "counting" else F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) * F.lit(2.0**-53)
    return cells.select("i", "j", value.alias("v"))


def transpose(a: DataFrame) -> DataFrame:
    return a.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def multiply(a: DataFrame, b: DataFrame, most: int | None = None) -> DataFrame:
    """Matrix product: join A's columns with B's rows and sum per (i, j).

    With ``most``, an inner index that has more cells than that in A or B is cut into shares, and each share of its
    column in A meets each share of its row in B under a join key of its own. So no task multiplies more than about
    ``most`` by ``most`` cells of one index, however dense it is."""
    left = a.select("i", F.col("j").alias("_k"), F.col("v").alias("_a"))
    right = b.select(F.col("i").alias("_k"), "j", F.col("v").alias("_b"))
    keys = ["_k"]
    if most:
        keys = ["_k", "_left", "_right"]
        shares = F.ceil(F.count("*") / most).cast("int")
        dense = (left.groupBy("_k").agg(shares.alias("_lefts")).join(right.groupBy("_k").agg(shares.alias("_rights")), "_k")
                 .where("_lefts > 1 or _rights > 1"))
        left, right = (side.join(dense, "_k", "left").fillna(1, ["_lefts", "_rights"]).select(
            *side.columns, *[F.explode(F.sequence(F.lit(0), F.col(f"{name}s") - 1)).alias(name) if name == other
                             else F.pmod(F.xxhash64(own), F.col(f"{name}s")).cast("int").alias(name) for name in keys[1:]])
            for side, own, other in ((left, "i", "_right"), (right, "j", "_left")))
    return left.join(right, keys).groupBy("i", "j").agg(F.sum(F.col("_a") * F.col("_b")).alias("v"))


def elementwise(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cell-by-cell product (absent cells are 0, so only cells present in both survive)."""
    return a.join(b.withColumnRenamed("v", "_b"), ["i", "j"]).select("i", "j", (F.col("v") * F.col("_b")).alias("v"))


def scale(a: DataFrame, factor: float) -> DataFrame:
    return a.select("i", "j", (F.col("v") * F.lit(float(factor))).alias("v"))


def reshape(a: DataFrame, shape: tuple[int, int], new_shape: tuple[int, int]) -> DataFrame:
    """Row-major reshape: cell (i, j) keeps its flat index i * cols + j."""
    flat = F.col("i") * shape[1] + F.col("j")
    return a.select((flat / new_shape[1]).cast("long").alias("i"), (flat % new_shape[1]).alias("j"), "v")


def bind(a: DataFrame, b: DataFrame, a_shape: tuple[int, int], axis: int = 0) -> DataFrame:
    """``b`` below ``a`` (axis 0) or to its right (axis 1)."""
    if axis == 0:
        moved = b.select((F.col("i") + a_shape[0]).alias("i"), "j", "v")
    else:
        moved = b.select("i", (F.col("j") + a_shape[1]).alias("j"), "v")
    return a.unionByName(moved)


def row_sums(a: DataFrame) -> DataFrame:
    return a.groupBy("i").agg(F.sum("v").alias("s"))


def weighted_sum(u: DataFrame, s: DataFrame, w: DataFrame) -> DataFrame:
    """sum(t(U) %*% (W * (U %*% S))) as one row ``total``.

    With H = W * (U %*% S), the sum of all cells of t(U) %*% H is sum_k rowsum(U)[k] *
    rowsum(H)[k], so the large product t(U) %*% H is never formed."""
    return weighted_total(row_sums(u), elementwise(w, multiply(u, s)))


def weighted_total(sums: DataFrame, h: DataFrame) -> DataFrame:
    """Sum of all cells of t(U) %*% H as one row ``total``, from the row sums ``(i, s)`` of U."""
    joined = sums.withColumnRenamed("s", "su").join(row_sums(h).withColumnRenamed("s", "sh"), "i")
    return joined.agg(F.sum(F.col("su") * F.col("sh")).alias("total"))


def gram(rows: DataFrame, column: str) -> DataFrame:
    """Cells of t(X) %*% X, where the arrays in ``column``, all of one length, are the rows of X.

    Each task multiplies its batches with NumPy and emits one partial matrix; these are added cell by cell."""

    def partial(batches):
        total = 0.0
        for batch in batches:
            if len(batch):
                x = np.vstack(batch[column].to_numpy()).astype(float)
                total = total + x.T @ x
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    return rows.select(column).mapInPandas(partial, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))


def to_tiles(a: DataFrame, tile: int) -> DataFrame:
    """Square tiles ``(bi, bj, cells)`` of a cell table, each holding at most tile x tile cells."""
    return a.groupBy((F.col("i") / tile).cast("long").alias("bi"), (F.col("j") / tile).cast("long").alias("bj")).agg(
        F.collect_list(F.struct((F.col("i") % tile).alias("r"), (F.col("j") % tile).alias("c"), "v")).alias("cells"))


def tiled_multiply(a: DataFrame, b: DataFrame, tile: int = 512) -> DataFrame:
    """Dense product through tiles: tile pairs meeting on the inner block index are multiplied
    with NumPy in Arrow batches and partial tiles are summed per output cell."""
    ta = to_tiles(a, tile).select("bi", F.col("bj").alias("bk"), F.col("cells").alias("ca"))
    tb = to_tiles(b, tile).select(F.col("bi").alias("bk"), "bj", F.col("cells").alias("cb"))
    pairs = ta.join(tb, "bk").select("bi", "bj", "ca", "cb")

    def run(batches):
        for pdf in batches:
            out = []
            for bi, bj, ca, cb in zip(pdf["bi"], pdf["bj"], pdf["ca"], pdf["cb"]):
                ma, mb = np.zeros((tile, tile)), np.zeros((tile, tile))
                for m, cells in ((ma, ca), (mb, cb)):
                    r = np.array([c["r"] for c in cells], dtype=np.int64)
                    c_ = np.array([c["c"] for c in cells], dtype=np.int64)
                    m[r, c_] = [c["v"] for c in cells]
                prod = ma @ mb
                rr, cc = np.nonzero(prod)
                out.append(pd.DataFrame({"i": bi * tile + rr, "j": bj * tile + cc, "v": prod[rr, cc]}))
            if out:
                yield pd.concat(out, ignore_index=True)

    partial = pairs.mapInPandas(run, "i long, j long, v double")
    return partial.groupBy("i", "j").agg(F.sum("v").alias("v"))
