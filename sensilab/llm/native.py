"""Column helpers shared by the corpus operators; all of them run inside Spark's own expressions."""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.session import run_folder


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone, so that a repeated task draws it again."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") * F.lit(2.0**-53)


def inverse_draw(u: Column, low: Column, high: Column, ratio: Callable[[Column], Column]) -> Column:
    """Invert a discrete distribution on ``low..high``: the smallest x whose cumulated weight exceeds ``u``.

    ``ratio(x)`` is p(x + 1) / p(x). Weights are relative to p(low) and normalised by their sum, so
    the caller may cut off tails that lie below double precision."""
    values = F.sequence(low, high)

    def step(acc: Column, x: Column) -> Column:
        return F.struct((acc["w"] * ratio(x)).alias("w"), (acc["sum"] + acc["w"]).alias("sum"))

    total = F.aggregate(values, F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum")), step, lambda a: a["sum"])

    def pick(acc: Column, x: Column) -> Column:
        return F.struct((acc["w"] * ratio(x)).alias("w"), (acc["left"] - acc["w"]).alias("left"),
                        F.when(acc["left"] > 0, x).otherwise(acc["x"]).alias("x"))

    start = F.struct(F.lit(1.0).alias("w"), (u * total).alias("left"), low.alias("x"))
    return F.aggregate(values, start, pick, lambda a: a["x"])


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scopes: list[list[tuple[SparkSession, str]]] = []


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and go on from the files.

    Later steps read the copy instead of computing it again, and a lost executor costs a re-read."""
    spark: SparkSession = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    copy = spark.read.schema(df.schema).parquet(path)
    _folders[copy] = path
    if _scopes:
        _scopes[-1].append((spark, path))
    return copy


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def discard(*copies: DataFrame) -> None:
    """Delete the files of tables made by `stored`, once nothing reads them any more."""
    for copy in copies:
        _delete(copy.sparkSession, _folders.pop(copy))


def stored_alone(make: Callable[[], DataFrame], job: str) -> DataFrame:
    """`stored` for the table that ``make`` returns; all tables that `stored` writes on the way to it are deleted afterwards."""
    _scopes.append([])
    last = None
    try:
        result = stored(make(), job)
        last = _folders[result]
    finally:
        for spark, folder in _scopes.pop():
            if folder != last:
                _delete(spark, folder)
    if _scopes:
        _scopes[-1].append((result.sparkSession, last))
    return result


def packed(rows: DataFrame) -> DataFrame:
    """All columns of ``rows`` in one, ``row``, so that columns added beside it can't clash with them."""
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcasting if it has ``rows`` rows at most, else as it is, to be joined by shuffling."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
