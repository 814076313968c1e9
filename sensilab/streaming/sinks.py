"""Exactly-once sinks for micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ddl(df: DataFrame) -> str:
    """The columns of ``df`` as a schema text."""
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def stored_rows(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The rows of a Parquet folder, none if nothing has been written to it yet."""
    path, nothing = spark._jvm.org.apache.hadoop.fs.Path(store), spark.createDataFrame([], schema)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(schema).parquet(store).select(*nothing.columns)
    return nothing


def insert_new(batch: DataFrame, store: str, key: str, partition: str) -> DataFrame:
    """Append the rows of ``batch`` whose ``key`` is not yet in ``store`` (a Parquet folder
    partitioned by ``partition``) and return them.

    Copies of a row share its partition value, so only the partitions the batch touches are read
    for the check (partition pruning); no state grows with the stream, no row is ever dropped for
    arriving late, and a replayed batch finds its rows already stored and appends nothing.
    """
    spark: SparkSession = batch.sparkSession
    fresh = batch.dropDuplicates([key]).persist()
    try:
        parts = [r[0] for r in fresh.select(partition).distinct().collect()]
        existing = stored_rows(spark, store, ddl(batch)).where(F.col(partition).isin(parts)).select(key)
        new = fresh.join(existing, key, "left_anti")
        # Rows of a partition are brought together, or every task would write a small file to each.
        new.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(store)
        return new
    finally:
        fresh.unpersist()
