"""Incremental ingest of the washer document change feed into a latest-revision target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.plans.washer import WASHER_COLUMNS, WASHER_SCHEMA
from sensilab.session import run_folder
from sensilab.streaming.merged import MergedTable
from sensilab.streaming.sources import run_to_end, table_stream


def revision_number(rev) -> F.Column:
    """The integer before the first '-' of a revision tag, null when there is none.

    It may have any number of digits, so it is given as (length, digits), which sorts as the number does."""
    c = F.col(rev) if isinstance(rev, str) else rev
    digits = F.regexp_extract(c, r"^0*([0-9]*)-", 1)
    return F.when(c.rlike(r"^[0-9]+-"), F.struct(F.length(digits).alias("length"), digits.alias("digits")))


def latest_revisions(changes: DataFrame) -> DataFrame:
    """One row per _id: the record with the highest revision number, then the greatest ts, then
    the greatest _rev text. A partial-then-final aggregate, so a hot _id never sits in one task."""
    rank = F.struct(revision_number("_rev").alias("n"), F.col("ts"), F.col("_rev"))
    record = F.struct(*[F.col(c) for c in WASHER_COLUMNS])
    return changes.groupBy("_id").agg(F.max_by(record, rank).alias("r")).select("r.*")


def washer_target(out: str) -> MergedTable:
    """The upsert target below ``out``: the latest revision of every document."""
    return MergedTable(out, WASHER_SCHEMA, "_id", latest_revisions)


def washer_feed_upsert(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the washer change feed and keep the latest revision of every document.

    Records whose _rev has no integer prefix go to a quarantine folder unchanged. All others are merged into the target
    (see :class:`MergedTable`). As taking a maximum is idempotent and order-free, the result equals one batch run over
    the feed, whatever the batches and restarts.
    """
    out = out or run_folder(spark, "washer_feed_upsert")
    feed = table_stream(spark, table_dir, "washer_docs", WASHER_SCHEMA, max_files_per_trigger)
    target = washer_target(out)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_ok", revision_number("_rev").isNotNull()).persist()
        try:
            tagged.where(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
            target.write(tagged.where(F.col("_ok")).drop("_ok"), batch_id)
        finally:
            tagged.unpersist()

    query = (feed.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return target.read(spark)
