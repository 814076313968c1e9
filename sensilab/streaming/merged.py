"""Tables that keep one merged row for each key and are fed by micro-batches."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def complete_folders(spark: SparkSession, pattern: str) -> list[tuple[int, str]]:
    """Folders below ``pattern`` whose write has ended, with the number in the last ``name=<number>`` of their path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = [marker.getPath().getParent().toString() for marker in found]
    return sorted((int(re.findall(r"=(\d+)", folder)[-1]), folder) for folder in folders)


@dataclass(frozen=True)
class MergedTable:
    """One row for each ``key``, stored as a snapshot and the changes since.

    ``merge`` reduces rows of ``schema`` to one for each key. It must give the same result in any order and however often
    a row comes, so that a repeated batch changes nothing. Each batch writes a change folder of its own. Every ``every``
    batches they are merged into a new snapshot, so that a read costs one snapshot and less than ``every`` change
    folders, however long the stream runs. A folder counts once its write has ended: a crash while a snapshot is being
    written leaves the one before it and its changes in force.

    Nothing is deleted, so that readers never lose a file. ``superseded`` lists what a clean-up may remove.
    """

    folder: str
    schema: str
    key: str
    merge: Callable[[DataFrame], DataFrame]
    every: int = 16

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch. A repeated batch replaces its own change folder."""
        self.merge(rows).write.mode("overwrite").parquet(f"{self.folder}/changes/batch={batch_id}")
        if (batch_id + 1) % self.every == 0:
            self.compact(rows.sparkSession, batch_id)

    def compact(self, spark: SparkSession, last: int) -> None:
        """Write a snapshot of the table with all batches up to ``last``."""
        self.read(spark).write.parquet(f"{self.folder}/snapshots/last={last}/{uuid.uuid4().hex}")

    def parts(self, spark: SparkSession) -> tuple[list[str], list[str]]:
        """The newest snapshot, if there is one, and the change folders that it doesn't hold."""
        last, snapshot = max(complete_folders(spark, f"{self.folder}/snapshots/last=*/*"), default=(-1, None))
        changes = [path for batch, path in complete_folders(spark, f"{self.folder}/changes/batch=*") if batch > last]
        return [snapshot] if snapshot else [], changes

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as it is now. Only rows of changed keys are merged; the rest of the snapshot isn't shuffled
        as long as the changed keys are few enough for Spark to broadcast them."""
        snapshot, changes = self.parts(spark)
        if not changes:
            return spark.read.schema(self.schema).parquet(*snapshot) if snapshot else spark.createDataFrame([], self.schema)
        recent = spark.read.schema(self.schema).parquet(*changes)
        if not snapshot:
            return self.merge(recent)
        stored = spark.read.schema(self.schema).parquet(*snapshot)
        changed = recent.select(F.col(self.key).alias("_changed")).distinct()
        same = F.col(self.key).eqNullSafe(F.col("_changed"))
        return stored.join(changed, same, "left_anti").unionByName(
            self.merge(stored.join(changed, same, "left_semi").unionByName(recent)))

    def superseded(self, spark: SparkSession) -> list[str]:
        """Folders that no new read needs. Readers that have already begun may still use them."""
        used = {path for paths in self.parts(spark) for path in paths}
        found = [*complete_folders(spark, f"{self.folder}/snapshots/last=*/*"), *complete_folders(spark, f"{self.folder}/changes/batch=*")]
        return [path for _, path in found if path not in used]
