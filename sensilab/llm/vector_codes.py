"""Short codes for vectors: a vector is cut into parts, and each part is replaced by the number of its nearest codebook entry.

The nearest entry is found by Orchard's search. Every entry has a list of all entries, nearest first. A search stands
at one entry and walks down its list; an entry that is nearer to the vector takes over, and the search goes on in that
entry's list. Entries seen before are skipped. A list ends where its entries are more than twice as far from the
current entry as the vector is: by the triangle inequality, none of them can be nearer."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sensilab.llm.native import small_side, stored
from sensilab.llm.vectors import fixed_point, matrix
from sensilab.session import table

#: Error sums of up to this many labels are sent to all executors; longer tables are joined by shuffling.
BROADCAST_LABELS = 100_000


def orchard_search(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest of ``entries`` for each of ``points``, the lower one of equally near ones, and the squared
    distance to it. Both hold whole numbers."""
    gaps = ((entries[:, None] - entries) ** 2).sum(axis=2)
    lists = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, lists, axis=1)
    best, place = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    distance = ((points - entries[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(points), len(entries)), bool)
    seen[:, 0] = True
    searching = np.arange(len(points))
    while len(searching):
        searching = searching[gaps[best[searching], place[searching]] <= 4 * distance[searching]]
        entry = lists[best[searching], place[searching]]
        place[searching] += 1
        new = ~seen[searching, entry]
        who, entry = searching[new], entry[new]
        seen[who, entry] = True
        found = ((points[who] - entries[entry]) ** 2).sum(axis=1)
        nearer = (found < distance[who]) | ((found == distance[who]) & (entry < best[who]))
        who = who[nearer]
        best[who], distance[who], place[who] = entry[nearer], found[nearer], 0
        searching = searching[place[searching] < len(entries)]
    return best, distance


def _parts(column: pa.Array, books: np.ndarray) -> Iterator[np.ndarray]:
    """The vectors of a batch, part by part."""
    points = matrix(column).astype(np.int64)
    return (points[:, k * books.shape[2]:(k + 1) * books.shape[2]] for k in range(len(books)))


def _sums(vector: str, books: np.ndarray):
    """Count and sum of the parts nearest to each codebook entry, added up within a task: (place, total)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for k, part in enumerate(_parts(batch[vector], books)):
                nearest, _ = orchard_search(part, books[k])
                np.add.at(total[k], nearest, np.column_stack((part, np.ones(len(part), np.int64))))
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

    return run


def learn_codebooks(whole: DataFrame, order: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (part, entry, component) for the whole-number vectors of ``whole``.

    Each starts as that part of the ``entries`` vectors that come first by the column ``order``. Every round replaces an
    entry by the mean, rounded down, of the parts nearest to it; an entry that is nearest to none stays. What comes to
    the driver is as large as the codebooks. Without rows, there are no entries."""
    first = whole.orderBy(F.col(order).asc_nulls_last(), vector).select(vector).limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for place, value in (whole.select(vector).mapInArrow(_sums(vector, books), "place long, total long")
                             .groupBy("place").agg(F.sum("total")).collect()):
            total.ravel()[place] = value
        sums, counts = total[..., :-1], total[..., -1:]
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)
    return books


def encode(whole: DataFrame, vector: str, books: np.ndarray) -> DataFrame:
    """``whole`` with ``vector`` replaced by ``code``, the number of the nearest entry of each part in two hexadecimal
    digits, and ``error``, the squared distance to these entries. Columns of these names are replaced."""
    kept = [f for f in whole.schema.fields if f.name != vector and f.name.lower() not in ("code", "error")]
    schema = StructType([*kept, StructField("code", StringType()), StructField("error", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            found = [orchard_search(part, books[k]) for k, part in enumerate(_parts(batch[vector], books))]
            codes = [bytes(row).hex() for row in np.column_stack([f[0] for f in found]).astype(np.uint8)]
            columns = [batch[f.name] for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(codes, pa.string()), pa.array(sum(f[1] for f in found))], schema.names)

    return whole.mapInArrow(run, schema)


def decode(code: str, books: np.ndarray) -> np.ndarray:
    """The whole-number vector that a code stands for."""
    return np.concatenate([books[k][entry] for k, entry in enumerate(bytes.fromhex(code))])


def compress_vectors(rows: DataFrame, order: str, vector: str, scale: int = 4096, parts: int = 8, entries: int = 16,
                     rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``vector`` replaced by its ``code`` and ``error``, and the codebooks learned from all of them.

    There are 256 ``entries`` at most. Rows without a whole, finite vector are left out, as `fixed_point` says; rows that
    repeat and null ids stay."""
    whole = stored(fixed_point(rows, vector, scale, parts), "vectors")
    books = learn_codebooks(whole, order, vector, parts, entries, rounds)
    return encode(whole, vector, books), books


def embedding_codes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Code of every embedding with its error, the error of all embeddings of its label, and a checksum of the codebooks."""
    coded, books = compress_vectors(table(spark, table_dir, "embeddings").select("vec_id", "label", "embedding"), "vec_id", "embedding")
    coded = stored(coded, "codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return coded.join(small_side(errors, BROADCAST_LABELS), F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
