"""Uniform shuffle of a table into shards whose row counts differ by one at most.

A random permutation of N rows sends a fixed number of rows from every source bucket to every shard.
Those numbers follow a multivariate hypergeometric distribution. They are drawn first, exactly, as a small
matrix; then each bucket permutes its rows and cuts them by its row of the matrix, and every shard permutes what it gets.
Both permutations are calculated row by row, so that the rows themselves move only once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensilab.llm.native import inverse_draw, let, small_side, stored, uniform
from sensilab.session import table

#: Tables of up to this many numbers are sent to all executors.
MOST_NUMBERS = 4_000_000
#: Rounds of swaps in a permutation. Each one leaves a place where it was with a probability of one half.
ROUNDS = 48


def _hypergeometric(u: Column, good: Column, bad: Column, draws: Column) -> Column:
    """How many of ``draws`` rows taken from ``good + bad`` are good. Twelve standard deviations around the
    mean hold all the probability that a double can tell from one."""
    total = F.greatest(good + bad, F.lit(1)).cast("double")
    mean = draws * good / total
    reach = 12 * F.sqrt(mean * (bad / total)) + 30

    def ratio(span: Column):
        return lambda x: ((span["good"] - x).cast("double") * (span["draws"] - x)
                          / ((x + 1).cast("double") * (span["bad"] - span["draws"] + x + 1)))

    span = F.struct(
        F.greatest(F.lit(0).cast("long"), draws - bad, F.floor(mean - reach)).alias("low"),
        F.least(good, draws, F.ceil(mean + reach)).alias("high"),
        good.alias("good"), bad.alias("bad"), draws.alias("draws"))
    return let(span, lambda s: inverse_draw(u, s["low"], s["high"], ratio(s)))


def _deal(sizes: Column, room: Column, *seed: Column) -> Column:
    """Spread groups of the given ``sizes`` over places with the given ``room``: one array of counts per group."""

    def place(i: Column, rest: Column, acc: Column, j: Column) -> Column:
        good = rest[j]
        drawn = _hypergeometric(uniform(*seed, i, j), good, acc["room"] - good, acc["size"])
        return let(drawn, lambda x: F.struct(
            (acc["size"] - x).alias("size"), (acc["room"] - good).alias("room"),
            F.concat(acc["counts"], F.array(x)).alias("counts")))

    def group(acc: Column, i: Column) -> Column:
        start = F.struct(
            sizes[i].alias("size"),
            F.aggregate(acc["room"], F.lit(0).cast("long"), lambda a, x: a + x).alias("room"),
            F.array().cast("array<bigint>").alias("counts"))
        counts = F.aggregate(F.sequence(F.lit(0), F.size(room) - 1), start,
                             lambda a, j: place(i, acc["room"], a, j), lambda a: a["counts"])
        return let(counts, lambda c: F.struct(
            F.zip_with(acc["room"], c, lambda a, b: a - b).alias("room"),
            F.concat(acc["rows"], F.array(c)).alias("rows")))

    start = F.struct(room.alias("room"), F.array().cast("array<array<bigint>>").alias("rows"))
    return F.aggregate(F.sequence(F.lit(0), F.size(sizes) - 1), start, group, lambda a: a["rows"])


def communication_matrix(sizes: DataFrame, buckets: int, shards: int, seed: int) -> DataFrame:
    """Draw how many rows of each bucket go to each shard.

    ``sizes`` has (bucket, n). Groups of about sqrt(buckets) buckets are dealt first, then the buckets of each
    group in parallel. Returns (bucket, counts) for the buckets that hold rows."""
    width = max(1, math.isqrt(buckets))
    listed = (sizes.groupBy(F.floor(F.col("bucket") / width).alias("part"))
              .agg(F.array_sort(F.collect_list(F.struct("bucket", "n"))).alias("members"), F.sum("n").alias("part_n")))
    whole = (listed.groupBy().agg(F.array_sort(F.collect_list(F.struct("part", "part_n", "members"))).alias("parts"),
                                  F.sum("part_n").alias("total"))
             .where("total > 0"))
    shard_sizes = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda j: (
        F.floor(F.col("total") / shards) + F.when(j < F.col("total") % shards, 1).otherwise(0)).cast("long"))
    groups = (whole.withColumn("room", _deal(F.col("parts.part_n"), shard_sizes, F.lit(seed), F.lit(-1)))
              .select(F.explode(F.arrays_zip("parts", "room")).alias("g"))
              .select("g.parts.part", "g.parts.members", "g.room").repartition("part"))
    return (groups.withColumn("counts", _deal(F.col("members.n"), F.col("room"), F.lit(seed), F.col("part")))
            .select(F.explode(F.arrays_zip("members", "counts")).alias("m"))
            .select("m.members.bucket", "m.counts"))


def permuted(place: Column, size: Column, *seed: Column) -> Column:
    """Where a random permutation of 0 to ``size`` - 1 sends ``place``, found for each place on its own.

    In each round a random pivot pairs every place with another one, and a coin for the pair says whether they swap."""

    def swap(x: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*seed, i), size) - x, size)
        return let(other, lambda y: F.when(F.xxhash64(*seed, i, F.greatest(x, y)) < 0, y).otherwise(x))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), place, swap)


def _numbered(rows: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """The ``columns`` of all rows, packed in ``row``, with ``file`` and the row's ``index`` in it.

    A Parquet table is numbered as it lies in its files. Other rows are written first, in the order of a hash of their columns."""
    relation = rows._jdf.queryExecution().analyzed()
    packed = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    if relation.nodeName() != "LogicalRelation" or relation.relation().toString().lower() != "parquet":
        key = F.xxhash64("row")
        rows, packed = stored(rows.select(packed).repartition(parts, key).sortWithinPartitions(key), "sharding"), F.col("row")
    place = rows.metadataColumn("_metadata")
    return rows.select(packed, place["file_path"].alias("file"), place["row_index"].alias("index"))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, buckets: int | None = None) -> DataFrame:
    """All ``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) added.

    Every assignment of rows to slots is equally likely; shard sizes differ by one row at most. Source buckets are runs of
    consecutive rows of the files of ``rows``, so a repeated task finds the same places again, and equal rows go their own
    ways. Places are permuted by calculation, before the one exchange that moves the rows. Nulls count as values; an empty table
    gives an empty result. Columns of ``rows`` named ``shard`` or ``slot`` are replaced. The matrix has buckets x shards
    numbers; a large one is joined by shuffling."""
    spark = rows.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = _numbered(rows, [c for c in rows.columns if c.lower() not in ("shard", "slot")], buckets)
    files = numbered.groupBy("file").agg(F.count("*").alias("n"))
    total = files.agg(F.sum("n")).first()[0] or 0
    width = max(1, math.ceil(total / buckets))
    sizes = spark.range(math.ceil(total / width)).select(
        F.col("id").alias("bucket"), F.least(F.lit(width), total - F.col("id") * width).alias("n"))
    # A bucket's rows go to shard after shard. ``shift`` turns a rank in the bucket into a place among all rows of the shard.
    sent = Window.partitionBy("bucket").orderBy("shard")
    arrived = Window.partitionBy("shard").orderBy("bucket")
    routes = (communication_matrix(sizes, buckets, shards, seed).select("bucket", F.posexplode("counts").alias("shard", "n"))
              .withColumn("end", F.sum("n").over(sent)).withColumn("shift", F.sum("n").over(arrived) - F.col("end"))
              .groupBy("bucket").agg(F.array_sort(F.collect_list(F.struct("end", "shard", "shift"))).alias("routes")))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    starts = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("index")
    rank = permuted(F.pmod(place, F.lit(width)), F.least(F.lit(width), total - F.col("bucket") * width), F.lit(seed), F.col("bucket"))
    size = F.lit(total // shards) + F.when(F.col("route.shard") < total % shards, 1).otherwise(0)
    slot = permuted(F.col("rank") + F.col("route.shift"), size, F.lit(seed), F.lit("slot"), F.col("route.shard"))
    return (numbered.join(small_side(starts, MOST_NUMBERS), "file")
            .withColumn("bucket", F.floor(place / width)).withColumn("rank", rank)
            .join(small_side(routes, MOST_NUMBERS // shards), "bucket")
            .withColumn("route", F.filter("routes", lambda r: r["end"] > F.col("rank"))[0])
            .select("row", "route.shard", slot.alias("slot"))
            .repartition("shard", F.pmod("slot", F.lit(max(1, buckets // shards))))
            .sortWithinPartitions("shard", "slot").select("row.*", "shard", "slot"))


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Place of every document in eight shards of equal row count, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(table(spark, table_dir, "documents"), shards=8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
