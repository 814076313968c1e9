"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.llm.native import inverse_draw, let, uniform
from sensilab.session import table

#: Rate tables of up to this many sources are sent to all executors; longer ones are joined by shuffling.
BROADCAST_SOURCES = 100_000


def poisson(u: Column, rate: Column) -> Column:
    """Invert the Poisson distribution with mean ``rate`` at ``u``; works for any size of mean."""
    reach = 12 * F.sqrt(rate) + 30
    span = F.struct(F.greatest(F.lit(0).cast("long"), F.floor(rate - reach)).alias("low"),
                    F.ceil(rate + reach).alias("high"), rate.alias("rate"))
    return let(span, lambda s: inverse_draw(u, s["low"], s["high"], lambda x: s["rate"] / (x + 1)))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.5) -> DataFrame:
    """Mean number of copies of a document by source: (source, rate).

    ``weights`` has (source, weight), in any unit; a source without a weight gets none. Without ``weights``, a
    source weighs as its row count to the power ``temperature``: 1 keeps the proportions, 0 makes all sources
    equal. The rates keep the expected number of rows."""
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n", F.lit(temperature)))
    else:
        given = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = sizes.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    return sizes.crossJoin(F.broadcast(total)).select(
        "source", F.coalesce(F.try_divide(F.col("weight") * F.col("all_n"), F.col("n") * F.col("all_weight")),
                             F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.5,
                seed: int = 0) -> DataFrame:
    """``docs`` with every row repeated as often as its source's rate asks, in random order over all partitions.

    The number of copies of a row is a Poisson number drawn from a hash of its columns, so a repeated task
    draws it again; rows equal in every column get equal numbers. Adds ``copy`` (1, 2, ...) and ``rate``,
    replacing columns of those names. A null source is a source of its own; an empty table stays empty."""
    rates = repetition_rates(docs, weights, temperature).select(F.col("source").alias("of"), "rate")
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    kept = [c for c in docs.columns if c.lower() not in ("copy", "rate")]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    copies = (packed.join(rates, F.col("row.source").eqNullSafe(F.col("of")))
              .withColumn("key", F.xxhash64(F.lit(seed), "row"))
              .withColumn("copies", poisson(uniform(F.col("key")), F.col("rate")))
              .where("copies > 0")
              .select("row", "rate", "key", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
              .withColumn("order", F.xxhash64("key", "copy")))
    return copies.repartition("order").sortWithinPartitions("order").select("row.*", "copy", "rate")


def mixed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every copy of a document in the mixed corpus, whole, with the repetition rate of its source."""
    return mix_sources(table(spark, table_dir, "documents"))
