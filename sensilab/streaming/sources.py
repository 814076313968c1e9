"""Stream sources over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Bytes of files that a micro-batch takes in, unless a job counts files.
BATCH_BYTES = 256 << 20


def table_stream(spark: SparkSession, table_dir: str, name: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` from ``table_dir`` with a declared schema.

    The table is ``<name>.parquet``, a file or a folder of part files, plus any ``<name>-<part>.parquet``
    dropped beside it later; new files are picked up as they arrive. One micro-batch takes in files of about
    ``BATCH_BYTES``, or ``max_files_per_trigger`` files if that is given. Excess files wait for later triggers, none
    are dropped. By size, many small files don't cost a batch each.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return (spark.readStream.schema(schema)
            .option(*limit)
            .parquet(f"{table_dir.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
