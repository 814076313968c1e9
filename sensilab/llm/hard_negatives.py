"""Hard negatives: for an anchor and a row like it, the rows of other labels that score nearly as high.

All rows are dealt along a Hilbert curve into Parquet files of neighbours, the blocks. A zone map keeps the least and
greatest value of every component of a block. By interval arithmetic it bounds the score of any row of the block with an
anchor, and a search reads only the blocks whose bounds reach one of its windows of scores. Anchors are searched in
groups of neighbours; a group has a fixed size at most and is sent to all executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensilab.llm.vectors import fixed_point, matrix
from sensilab.session import run_folder

#: Rows of a block at least, and number of blocks that a table is cut into at most.
BLOCK_ROWS, MOST_BLOCKS = 8192, 10_000
#: Anchors of a group, and how many of them a task scores at a time.
GROUP, TILE = 32_768, 512
#: The curve runs through the components of the widest range, with so many bits each.
AXES, BITS = 6, 4


def hilbert_number(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, whole numbers below 2^bits, one column an axis."""
    x = list(cells.T.astype(np.int64))
    for bit in range(bits - 1, 0, -1):  # undo the turns of the curve, from the largest cube to the smallest
        low = (1 << bit) - 1
        for k in range(len(x)):
            upper = (x[k] >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[k]) & low)
            x[k] = x[k] ^ swap
            x[0] = x[0] ^ np.where(upper, low, swap if k else 0)
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    number = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            number = number << 1 | ((axis ^ turn) >> bit) & 1
    return number


def _extents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch["block"].dictionary_encode()
        which, points = names.indices.to_numpy(), matrix(batch["embedding"])
        for k, name in enumerate(names.dictionary.to_pylist()):
            of = points[which == k]
            yield pa.RecordBatch.from_pydict({"block": pa.array([name] * of.shape[1], pa.string()), "axis": pa.array(range(of.shape[1]), pa.int32()),
                                              "low": of.min(axis=0), "high": of.max(axis=0)})


def zone_map(points: DataFrame, block: Column) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Names of the blocks in order, and the least and greatest value of each component in them."""
    found = (points.select(block.alias("block"), "embedding").mapInArrow(_extents, "block string, axis int, low int, high int")
             .groupBy("block", "axis").agg(F.min("low").alias("low"), F.max("high").alias("high"))
             .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("axis", "low", "high"))).alias("zone"))
             .select("block", "zone.low", "zone.high").orderBy("block").collect())
    return [r["block"] for r in found], np.array([r["low"] for r in found], np.float64), np.array([r["high"] for r in found], np.float64)


def _bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with a row between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _first(key: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best entries of each key: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, key))
    sorted_key = key[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_key, sorted_key) < count]


class _Group:
    """Anchors that are searched together, with the windows of scores (low and high, one row an anchor) of a search."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.points = matrix(rows["embedding"].combine_chunks()).astype(np.float64)

    def blocks(self, zones: tuple[list[str], np.ndarray, np.ndarray], low: np.ndarray, high: np.ndarray) -> list[str]:
        """Blocks that may hold a row in one of the windows."""
        names, lows, highs = zones
        needed = np.zeros(len(names), bool)
        for a in range(0, len(self.ids), TILE):
            least, most = _bounds(self.points[a:a + TILE], lows, highs)
            for w in range(low.shape[1]):
                needed |= ((most >= low[a:a + TILE, w, None]) & (least <= high[a:a + TILE, w, None])).any(axis=0)
        return [name for name, read in zip(names, needed) if read]

    def search(self, low: np.ndarray, high: np.ndarray, same_label: bool, count: int):
        """The first ``count`` rows of each window in a task's blocks: (place, score, id), place being anchor x windows + window."""
        ids, labels, points, windows = self.ids, self.labels, self.points, low.shape[1]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            least = low.copy()  # rises to the score that a row must reach to be among the first
            place, score, found = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
            for batch in batches:
                if not len(batch):
                    continue
                rows, own, tags = matrix(batch["embedding"]).astype(np.float64), batch["vec_id"].to_numpy(zero_copy_only=False), batch["label"].to_numpy()
                reach = _bounds(points, rows.min(axis=0)[None], rows.max(axis=0)[None])
                near = np.flatnonzero(((reach[1] >= least) & (reach[0] <= high)).any(axis=1))
                for start in range(0, len(near), TILE):
                    who = near[start:start + TILE]
                    scores = points[who] @ rows.T
                    fits = (labels[who, None] == tags) == same_label
                    a, b = np.nonzero(fits & (scores >= least[who].min(axis=1)[:, None]))
                    value, a = scores[a, b], who[a]
                    for w in range(windows):
                        hit = (value >= least[a, w]) & (value <= high[a, w]) & (own[b] != ids[a])
                        place = np.concatenate((place, a[hit] * windows + w))
                        score, found = np.concatenate((score, value[hit])), np.concatenate((found, own[b[hit]]))
                    keep = _first(place, score, found, count)
                    place, score, found = place[keep], score[keep], found[keep]
                    last = np.arange(len(place)) - np.searchsorted(place, place) == count - 1
                    least.ravel()[place[last]] = score[last]
            yield pa.RecordBatch.from_pydict({"place": place, "score": score.astype(np.int64), "id": found})

        return run


def _best(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows of each place over all tasks, numbered from 1."""
    order = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _merged(found: DataFrame, count: int, *held: np.ndarray) -> tuple[np.ndarray, ...]:
    """Place, rank from 0, score and id of the first ``count`` rows of each place among those found and those ``held``."""
    new = found.toArrow()
    place, score, ids = (np.concatenate((old, new[c].to_numpy())) for old, c in zip(held or [np.zeros(0, np.int64)] * 3, ("place", "score", "id")))
    keep = _first(place, score, ids, count)
    place = place[keep]
    return place, np.arange(len(place)) - np.searchsorted(place, place), score[keep], ids[keep]


def _groups(counts: list[tuple[str, int]]) -> Iterator[list[str]]:
    """Blocks next to each other, put together until they hold `GROUP` anchors."""
    names, held = [], 0
    for name, n in counts:
        if names and held + n > GROUP:
            yield names
            names, held = [], 0
        names.append(name)
        held += n
    if names:
        yield names


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows (vec_id, label, embedding) that ``is_anchor``, a condition on these columns, admits.

    The score of two rows is the inner product of their components, each multiplied by ``scale`` and rounded down. An
    anchor's positives are the ``positives`` rows of its label that score highest with it. For each of them, rows of other
    labels are returned whose score is at least ``least_percent`` of the positive's and not above it: the first
    ``negatives`` in order of falling scores, equal scores by vec_id.
    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Rows with a null id or label or
    without a whole, finite vector take no part. Rows that repeat an id count one by one, but none is compared with its own
    id; other columns are ignored. Work grows with anchors x rows where the zone maps can't exclude blocks."""
    spark = rows.sparkSession
    points = fixed_point(rows.select("vec_id", "label", "embedding").where("vec_id is not null and label is not null"), "embedding", scale)
    _, low, high = zone_map(points, F.lit(""))
    total = points.count() if len(low) else 0
    result = run_folder(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not total:
        return spark.createDataFrame([], schema)
    axes = np.argsort(low[0] - high[0], kind="stable")[:AXES]
    start, width = low[0][axes], (high[0][axes] - low[0][axes] + 1) / (1 << BITS)

    @F.pandas_udf("long")
    def along_curve(vectors: pd.Series) -> pd.Series:
        return pd.Series(hilbert_number(((np.stack(vectors.to_numpy())[:, axes] - start) / width).astype(np.int64), BITS))

    size = max(BLOCK_ROWS, -(-total // MOST_BLOCKS))
    path = run_folder(spark, "blocks")
    # Rows of one place on the curve, such as equal vectors, are spread over blocks by their ids.
    (points.select(F.col("vec_id").cast("long"), "label", "embedding", is_anchor.alias("anchor"), along_curve("embedding").alias("curve"))
     .repartitionByRange(-(-total // size), "curve", F.xxhash64("vec_id")).sortWithinPartitions("curve")
     .write.option("maxRecordsPerFile", size).parquet(path))
    blocks = spark.read.parquet(path)
    file = F.col("_metadata.file_name")
    zones = zone_map(blocks, file)

    def read(names: list[str]) -> DataFrame:
        return spark.read.schema(blocks.schema).parquet(*[f"{path}/{name}" for name in names])

    spark.createDataFrame([], schema).write.parquet(result)
    for home in _groups(blocks.where("anchor").groupBy(file.alias("file")).agg(F.count("*")).orderBy("file").collect()):
        group = _Group(read(home).where("anchor").toArrow())

        def scan(names: list[str], low: np.ndarray, high: np.ndarray, same_label: bool, count: int) -> DataFrame:
            return _best(read(names).select("vec_id", "label", "embedding").mapInArrow(
                group.search(low, high, same_label, count), "place long, score long, id long"), count)

        # The blocks that hold the anchors come first: what is found there bounds the search in the others.
        low, high = np.full((len(group.ids), 1), -np.inf), np.full((len(group.ids), 1), np.inf)
        place, rank, score, ids = _merged(scan(home, low, high, True, positives), positives)
        low[place[rank == positives - 1], 0] = score[rank == positives - 1]
        others = sorted(set(group.blocks(zones, low, high)) - set(home))
        if others:
            place, rank, score, ids = _merged(scan(others, low, high, True, positives), positives, place, score, ids)

        low, high = np.full((len(group.ids), positives), np.inf), np.full((len(group.ids), positives), -np.inf)
        low[place, rank], high[place, rank] = -(-score * least_percent // 100), score
        chosen = group.blocks(zones, low, high)
        if chosen:
            pairs = spark.createDataFrame(pa.table({"place": place * positives + rank, "anchor_id": group.ids[place],
                                                    "positive_id": ids, "positive_score": score}))
            (scan(chosen, low, high, False, negatives).join(F.broadcast(pairs), "place")
             .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                     F.col("score").alias("negative_score"))
             .write.mode("append").parquet(result))
    return spark.read.schema(schema).parquet(result)
