"""Near duplicates by bottom-k sketches: of the hashes of a text's word runs, its sketch retains the smallest ones.

One hash function serves all texts, so similar texts retain mostly the same values. Inverted lists give the texts that
retain a value. In each list, the union of two sketches estimates how similar their texts are. Texts that may be similar,
directly or through others, form a family, and the families are settled by exact Jaccard similarity of the full sets.

A common line puts its values into the sketches of many different texts. Such texts go into the lists of further values
instead, see `_lists`. The long lists and large families that remain aren't compared pair by pair. Most of their texts are
near copies of a few, the pivots, and need no comparison with each other. For the others, lists are split by a second value
and by size: see `linked`."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensilab.llm.components import connected_components
from sensilab.llm.native import small_side, stored, stored_alone
from sensilab.llm.shingles import hash_words, joined
from sensilab.session import table

#: Values of a sketch, those that go into inverted lists, those searched for rare ones if some of these are common, and the
#: next ones after each by which long lists are split.
SKETCH, LISTED, SEARCHED, NEXT = 64, 8, 24, 3
#: Texts whose pairs a task compares at a time, by sketch and by full set; one task's texts have about so many characters at
#: most, unless a single one is longer.
BY_SKETCH, BY_SET, CHARS = 512, 256, 4_000_000
#: Texts of a large group that every task compares with its own share of the group, on average.
PIVOTS = 8
#: Texts that are linked with the same earlier one, so that links form neither long chains nor large stars.
BRANCHES = 8
#: Stands for the pivot of texts that are connected already.
SETTLED = b""
#: Tables of up to this many short rows are sent to all executors; longer ones are joined by shuffling.
BROADCAST_ROWS = 200_000

_WORD = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
_COMPLETE = np.iinfo(np.uint32).max


def word_runs(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words of a text; of all its words if there are fewer.

    Words are split at ASCII white space, and A to Z are lower-cased."""
    words, _ = hash_words(np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8), _WORD)
    return np.unique(joined(words, min(width, len(words)))) if len(words) else words


def sketch(found: np.ndarray) -> bytes:
    """The upper halves of the smallest values of a sorted set; that is enough to tell them apart."""
    return (found[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes()


def _sketches(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [word_runs(text, width) for text in batch.pop("text")]
            batch["n_shingles"] = [len(x) for x in found]
            batch["key"] = [blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in found]
            batch["sketch"] = [sketch(x) for x in found]
            batch["retained"] = [x[:SEARCHED + NEXT].view(np.int64) for x in found]
            yield batch

    return run


def shared_values(sets: list[np.ndarray]) -> np.ndarray:
    """Number of values that each pair of sorted sets has in common."""
    if len(sets) == 2:
        return np.full((2, 2), len(np.intersect1d(*sets, assume_unique=True)))
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    size = np.diff(np.append(first, len(values)))
    column = np.repeat(np.cumsum(size > 1) - 1, size)
    owners, column = owners[np.repeat(size > 1, size)], column[np.repeat(size > 1, size)]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int((size > 1).sum()), 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owners[low:high], column[low:high] - start] = 1
        shared += held @ held.T
    return shared.astype(np.int64)


def by_sketch(least: float) -> Callable[[pd.Series], np.ndarray]:
    """Which sketches belong to sets whose estimated similarity is ``least`` or more.

    Up to the lower one of their greatest values both sketches are complete. The share of common values among all values up
    to there estimates the similarity of the sets."""

    def similar(bodies: pd.Series) -> np.ndarray:
        sketches = [np.unique(np.frombuffer(b, np.uint32)) for b in bodies]
        last = np.array([s[-1] if len(b) == 4 * SKETCH else _COMPLETE for s, b in zip(sketches, bodies)], np.uint32)
        counts = np.stack([np.searchsorted(s, last, "right") for s in sketches])
        shared = shared_values(sketches)
        return shared >= least * (counts + counts.T - shared)

    return similar


def by_set(percent: int, width: int) -> Callable[[pd.Series], np.ndarray]:
    """Which texts have sets of word runs with a Jaccard similarity of ``percent`` / 100 or more."""

    def similar(bodies: pd.Series) -> np.ndarray:
        sets = [word_runs(text, width) for text in bodies]
        sizes, shared = np.array([len(s) for s in sets]), shared_values(sets)
        return 100 * shared >= percent * (sizes[:, None] + sizes - shared)

    return similar


def _parts_of(similar: np.ndarray) -> np.ndarray:
    """For each row the first one it is linked with, directly or through others."""
    root = np.arange(len(similar))
    for first in range(len(similar)):
        if root[first] == first:
            edge = reached = np.arange(len(similar)) == first
            while edge.any():
                edge = similar[edge].any(axis=0) & ~reached
                reached = reached | edge
            root[reached] = first
    return root


def _compare(similar: Callable[[pd.Series], np.ndarray]):
    """Link the texts of each ``part``, a run of rows: each text with an earlier one of its component, if any, and with the
    component's least pivot.

    ``settled`` texts of a group are connected already. One of them stands for all, with ``SETTLED`` as their pivot. Texts
    without a link are only given for large groups."""

    def of(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("key")
        settled = group["settled"].to_numpy(bool)
        if len(group) > 1 and not settled.all():
            matches = similar(group["body"])
            matches[np.ix_(settled, settled)] = True
            root = _parts_of(matches)
        else:
            root = np.zeros(len(group), np.int64)
        keys = group["key"].to_numpy()
        # The least one, whatever the order of rows, so that all shares of a group name the same.
        pivots = {}
        for r, k in sorted(zip(root[group["pivot"]], keys[group["pivot"]]), reverse=True):
            pivots[r] = k
        pivots |= dict.fromkeys(root[settled][:1], SETTLED)
        given = ~settled
        given[np.flatnonzero(settled)[:1]] = True
        keys, root = keys[given], root[given]
        order = np.argsort(root, kind="stable")
        keys, root = keys[order], root[order]
        start = np.searchsorted(root, root)
        place = np.arange(len(root)) - start
        near = np.where(place > 0, keys[start + np.maximum(place - 1, 0) // BRANCHES], None)
        found = pd.DataFrame({"grp": group["grp"].iloc[0], "key": keys, "near": near, "pivot": [pivots.get(r) for r in root]})
        return found if group["large"].iloc[0] else found[place > 0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, part = [], None
        for batch in batches:
            for found, rows in batch.groupby("part", sort=False):
                if held and found != part:
                    yield of(pd.concat(held))
                    held = []
                part = found
                held.append(rows)
        if held:
            yield of(pd.concat(held))

    return run


def linked(rows: DataFrame, similar: Callable[[pd.Series], np.ndarray], split: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Links (a, b) that connect the same keys as all pairs of similar rows of one group do.

    ``rows`` has grp, key, weight, body and settled; a task compares rows of a weight of about one. The settled rows of a group
    are connected by other links. A larger group is cut into shares. A few of its rows, the pivots, are compared with all
    shares. In a group of near copies, nearly all rows are then connected with the same pivot and need no comparison with each
    other. Only the rest (grp, key) is compared with the whole group, or within the smaller groups that ``split`` makes of the
    rest and of all rows that may be similar to it."""
    size = F.ceil(F.sum("weight")).cast("int")
    large = stored(rows.groupBy("grp").agg(size.alias("shares"), F.count("*").alias("n")).where("shares > 1"), "large")
    number = F.xxhash64("key", F.lit("share"))
    sized = rows.join(small_side(large, BROADCAST_ROWS), "grp", "left").select(
        "grp", "key", "weight", "body", "settled", F.coalesce("shares", F.lit(1)).alias("shares"), F.col("n").isNotNull().alias("large"),
        F.coalesce(F.pmod(F.xxhash64("key"), "n") < PIVOTS, F.lit(False)).alias("pivot"))
    own = F.pmod(number, "shares").cast("int")
    everywhere = F.sequence(F.lit(0), F.col("shares") - 1)
    columns = ["part", "grp", "key", "large", "pivot", "settled", "body"]

    def compared(parts: DataFrame) -> DataFrame:
        return stored(parts.select(columns).repartition("part").sortWithinPartitions("part")
                      .mapInPandas(_compare(similar), "grp long, key binary, near binary, pivot binary"), "compared")

    first = compared(sized.withColumn("share", F.explode(F.when(F.col("pivot"), everywhere).otherwise(F.array(own))))
                     .withColumn("part", F.xxhash64("grp", "share")))
    found = first.where("near is not null").select(F.col("key").alias("a"), F.col("near").alias("b"))
    in_large = first.join(small_side(large, BROADCAST_ROWS).select("grp"), "grp", "left_semi")
    # Settled rows are the main part of their group, even if no other row is connected with them.
    main = (in_large.groupBy("grp", "pivot").agg(F.count("*").alias("n")).groupBy("grp").agg(F.max_by("pivot", F.when(
        F.col("pivot").isNotNull(), F.struct(F.col("pivot") == F.lit(SETTLED), "n"))).alias("main")))
    rest = stored(in_large.join(small_side(main, BROADCAST_ROWS), "grp").where(~F.col("pivot").eqNullSafe(F.col("main")) | F.col("main").isNull())
                  .select("grp", "key").distinct(), "rest")
    if rest.isEmpty():
        return found
    if split:
        return found.union(linked(split(rest), similar))
    # The rest of a group is cut into shares as well, and each of them meets each share of the group.
    marked = sized.drop("settled").join(small_side(rest.withColumn("settled", F.lit(False)), BROADCAST_ROWS), ["grp", "key"], "left").withColumn(
        "settled", F.col("settled").isNull())
    left = marked.where(~F.col("settled"))
    sizes = left.groupBy("grp").agg(size.alias("rests"))
    again = F.pmod(F.xxhash64("key", F.lit("rest")), "rests").cast("int")
    left = left.join(small_side(sizes, BROADCAST_ROWS), "grp").withColumn("other", F.explode(everywhere)).withColumn("part", F.xxhash64("grp", again, "other"))
    right = (marked.join(small_side(sizes, BROADCAST_ROWS), "grp").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("rests") - 1)))
             .withColumn("part", F.xxhash64("grp", "other", own)))
    return found.union(compared(left.select(columns).union(right.select(columns))).where("near is not null").select("key", "near"))


def _rare_needed(percent: int) -> list[int]:
    """How many of a text's first 1, 2, ... values must be rare, so that lists of rare values alone miss a similar text as
    seldom as the lists of the first ``LISTED`` values do.

    Similar texts differ in few values, but all of these may be rare ones."""
    differ = 1 - percent / 100
    missed = differ**LISTED * (1 + 1e-9)
    return [next((m for m in range(LISTED, n + 1) if (differ * n / m) ** m <= missed), n + 1) for n in range(1, SEARCHED + 1)]


def _lists(texts: DataFrame, percent: int) -> DataFrame:
    """Inverted lists (grp, key) of two texts or more. Lists of the same texts are given once.

    A text goes into the lists of its first values. If some of them are common, it goes into those of enough rare values
    instead; a text without enough of them goes into all of these lists."""
    values = texts.select("key", F.posexplode(F.slice("retained", 1, SEARCHED)).alias("at", "grp"))
    common = small_side(stored(values.groupBy("grp").agg(F.count("*").alias("n")).where(F.col("n") > BY_SKETCH)
                               .select("grp", F.lit(True).alias("common")), "common"), BROADCAST_ROWS)
    first = values.where(F.col("at") < LISTED)
    touched = small_side(stored(first.join(common, "grp", "left_semi").select("key").distinct(), "touched"), BROADCAST_ROWS)
    text = Window.partitionBy("key")
    rare = F.count_if(F.col("common").isNull()).over(text.orderBy("at"))
    enough = rare >= F.get(F.array(*map(F.lit, _rare_needed(percent))), F.col("at"))
    searched = (values.join(touched, "key", "left_semi").join(common, "grp", "left").withColumn("enough", enough)
                .withColumn("last", F.min(F.when(F.col("enough"), F.col("at"))).over(text)))
    chosen = searched.where(F.when(F.col("common").isNull(), F.coalesce(F.col("at") <= F.col("last"), F.lit(True)))
                            .otherwise(F.col("last").isNull() & (F.col("at") < LISTED)))
    lists = stored(first.join(touched, "key", "left_anti").select("key", "grp").union(chosen.select("key", "grp")), "lists")
    once = (lists.groupBy("grp").agg(F.count("*").alias("n"), F.sum(F.xxhash64("key").cast("decimal(20,0)")).alias("texts"))
            .where("n > 1").groupBy("n", "texts").agg(F.min("grp").alias("grp")))
    return lists.join(once.select("grp"), "grp")


def _split(texts: DataFrame, lists: DataFrame, percent: int) -> Callable[[DataFrame], DataFrame]:
    """How to split long lists: similar texts share another value soon after the list's own, and their sizes are in the same
    class or in neighbouring ones."""
    step = F.floor(F.log("n_shingles") / -np.log(percent / 100))
    later = F.slice("retained", F.array_position("retained", F.col("value")).cast("int") + 1, NEXT)
    listed = lists.withColumnRenamed("grp", "value").join(texts.select("key", "n_shingles", "retained"), "key")

    def smaller(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("second", F.explode(later)).withColumn("class", F.explode(F.array(step, step + 1)))
                .select(F.xxhash64("value", "second", "class").alias("grp"), "key", "settled"))

    def of(rest: DataFrame) -> DataFrame:
        rest = small_side(rest.select(F.col("grp").alias("value"), "key", F.lit(False).alias("settled")), BROADCAST_ROWS)
        wanted = stored(smaller(listed.join(rest, ["value", "key"])).select("grp").distinct(), "wanted")
        values = small_side(stored(rest.select("value").distinct(), "long-lists"), BROADCAST_ROWS)
        marked = listed.join(values, "value", "left_semi").join(rest, ["value", "key"], "left").withColumn("settled", F.col("settled").isNull())
        rows = stored(smaller(marked).join(small_side(wanted, BROADCAST_ROWS), "grp", "left_semi"), "split")
        several = rows.groupBy("grp").agg(F.count("*").alias("n")).where("n > 1").select("grp")
        return _with_sketches(rows.join(several, "grp"), texts)

    return of


def _with_sketches(lists: DataFrame, texts: DataFrame) -> DataFrame:
    return lists.join(texts.select("key", F.col("sketch").alias("body")), "key").withColumn("weight", F.lit(1 / BY_SKETCH))


def near_copies(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of similar documents: (doc_id, n_shingles, component_id, kept), one row for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word runs is at least ``percent`` / 100.
    ``component_id`` is the least doc_id that a document reaches over links, ``kept`` says whether it is its own. A text of
    fewer words is one run. Null texts and texts without words have no runs and no links. Documents without an id link others,
    but don't give a component its id; they are kept if no document of their group has one. A pair at the limit is missed with a
    probability of about one in a million, in lists too long for one task one in 100,000."""
    read = stored(docs.select(F.col("doc_id").cast("long"), F.unhex(F.md5("text")).alias("digest"), "text").mapInPandas(
        _sketches(width), "doc_id long, digest binary, n_shingles long, key binary, sketch binary, retained array<long>"), "sketches")
    texts = stored(read.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "digest")).alias("one"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"), F.first("retained").alias("retained")), "texts")

    def of_sketches() -> DataFrame:
        lists = stored(_lists(texts, percent), "lists")
        rows = _with_sketches(lists.withColumn("settled", F.lit(False)), texts)
        found = connected_components(linked(rows, by_sketch(percent / 100 - 0.25), _split(texts, lists, percent)))
        return found.union(found.select("root", "root").distinct()).select(F.col("member").alias("key"), F.xxhash64("root").alias("grp"))

    families = stored_alone(of_sketches, "families")
    wanted = families.join(texts.select("key", "one"), "key").select("grp", "key", F.col("one.doc_id").alias("of_id"), F.col("one.digest").alias("of_digest"))
    members = docs.select("doc_id", "text").join(
        small_side(stored(wanted, "members"), BROADCAST_ROWS),
        F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.unhex(F.md5("text")) == F.col("of_digest"))).select(
        "grp", "key", (1 / BY_SET + F.length("text") / CHARS).alias("weight"), F.col("text").alias("body"), F.lit(False).alias("settled"))
    roots = stored_alone(lambda: connected_components(linked(members, by_set(percent, width))), "roots")
    classed = texts.select("key", "least_id").join(roots, F.col("key") == F.col("member"), "left").select(
        "key", "least_id", F.coalesce("root", "key").alias("root"))
    least = classed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classed = classed.join(least, "root").select("key", "component_id")
    return read.select("doc_id", "n_shingles", "key").join(classed, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group of near copies of every document, at 85 % of common three-word runs, and the one to keep."""
    return near_copies(table(spark, table_dir, "documents"), percent=85, width=3)
