"""A stored queue of rows in a fixed order, and a streaming source that reads it a set number of rows at a time.

The offsets of the source are row numbers, so a batch is the same rows whenever it is repeated, and its size doesn't depend
on how the rows are spread over files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from sensilab.operators.ordering import row_index
from sensilab.session import materialize
from sensilab.streaming.sinks import ddl, stored_rows

#: Rows of the queue that one task reads at most.
SEGMENT = 100_000


def enqueue(rows: DataFrame, path: str, key: str, order: Sequence[str]) -> int:
    """Add the rows whose ``key`` the queue doesn't hold yet, each key once, sorted by ``order``; returns the queue's length.

    ``place`` numbers the rows of the queue from 0. Rows that come in a later call stand behind all earlier ones."""
    spark = rows.sparkSession
    held = stored_rows(spark, path, f"{ddl(rows)}, place bigint, segment bigint")
    start = held.count()
    new = materialize(rows.dropDuplicates([key]).join(held.select(key), key, "left_anti").select(rows.columns))
    placed = row_index(new, order, name="place").withColumn("place", F.col("place") + start)
    placed.withColumn("segment", F.floor(F.col("place") / SEGMENT)).write.mode("append").partitionBy("segment").parquet(path)
    return start + new.count()


class QueueSource(DataSource):
    """Reads a queue with the options path, schema, rows (its length), limit (rows of a batch at most) and start (rows
    that an earlier run has taken in). The file system of ``path`` must be one that PyArrow can open."""

    @classmethod
    def name(cls) -> str:
        return "row_queue"

    def schema(self) -> str:
        return self.options["schema"]

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return QueueReader(self.options, schema)


class QueueReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.path, self.columns = options["path"], schema.names
        self.rows, self.limit, self.planned = int(options["rows"]), int(options["limit"]), int(options["start"])

    def initialOffset(self) -> dict:
        return {"row": 0}

    def latestOffset(self) -> dict:
        return {"row": min(self.rows, self.planned + self.limit)}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        self.planned = max(self.planned, end["row"])
        return [InputPartition((segment, start["row"], end["row"])) for segment in range(start["row"] // SEGMENT, -(-end["row"] // SEGMENT))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        segment, start, end = partition.value
        store, folder = fs.FileSystem.from_uri(f"{self.path}/segment={segment}")
        place = ds.field("place")
        rows = ds.dataset(folder, filesystem=store, format="parquet").to_table(self.columns, filter=(place >= start) & (place < end))
        yield from rows.to_batches()


def queue_stream(spark: SparkSession, path: str, schema: str, rows: int, limit: int, start: int) -> DataFrame:
    """The queue at ``path`` as a stream whose batches hold ``limit`` rows at most."""
    spark.dataSource.register(QueueSource)
    options = {"path": path, "schema": schema, "rows": str(rows), "limit": str(limit), "start": str(start)}
    return spark.readStream.format(QueueSource.name()).options(**options).load()
