"""N-gram Jaccard join: documents whose sets of word shingles overlap, and the groups they form.

Candidates come from MinHash LSH with bands of one fixed length: two texts meet if all min-hashes of some band are
equal. Long bands separate well, short ones miss less. The length is the longest at which a pair at the wanted similarity
meets with the target probability; that follows from a formula, so no labels need sorting or shortening.
Sketches then split the bands' groups into families of likely neighbours, and inside a family every pair is compared
exactly. Equal texts are handled once and counted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.llm.components import connected_components
from sensilab.llm.native import packed, small_side, stored, stored_alone
from sensilab.llm.shingles import shingles
from sensilab.session import table

#: Texts of one trie node, and texts and characters of one family, that a task compares at a time. Larger ones
#: are cut into blocks, and every pair of blocks is compared.
NODE_BLOCK, FAMILY_BLOCK, FAMILY_CHARS = 8192, 512, 4_000_000
#: Lists of up to this many documents are sent to all executors, so that texts needn't move; longer ones are joined by shuffling.
BROADCAST_ROWS = 200_000


def prefix_length(threshold: float, recall: float, tries: int, longest: int = 16) -> int:
    """The longest prefix at which a pair of similarity ``threshold`` meets in one of the tries with
    probability ``recall`` or more."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** tries < recall:
        length -= 1
    return length


def _sketches(width: int, tries: int, length: int):
    """Trie nodes and a one-byte-per-hash sketch for each text."""
    seeds = np.random.default_rng(20260301).integers(1, 1 << 62, (2, tries * length, 1), dtype=np.uint64)
    factor, offset = seeds[0] * np.uint64(2) + np.uint64(1), seeds[1]

    def of(text: str) -> tuple[list[int], bytes] | tuple[None, None]:
        found = shingles(text, width)
        if not len(found):
            return None, None
        least = np.full(tries * length, np.iinfo(np.uint64).max)
        for k in range(0, len(found), 4096):
            least = np.minimum(least, (factor * found[k:k + 4096] + offset).min(axis=1))
        least >>= np.uint64(20)  # the low bits of a product are weak
        node = np.arange(tries, dtype=np.uint64)
        for part in least.reshape(tries, length).T:
            node = (node ^ part) * np.uint64(0x9E3779B97F4A7C15)
            node ^= node >> np.uint64(29)
        return node.view(np.int64).tolist(), (least >> np.uint64(30)).astype(np.uint8).tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [of(text) for text in batch.pop("text")]
            batch["nodes"], batch["sketch"] = [x[0] for x in found], [x[1] for x in found]
            yield batch

    return run


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each value of ``part``; the batches are sorted by it, and a group may span several."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        parts = batch["part"].to_numpy()
        cuts = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[0]["part"].iloc[0] != parts[start]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[start:end])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def _families(least: float):
    """Links (a, b) that join texts of a trie node whose sketches agree in a share of ``least`` or more.

    Links spread from text to text, so that each one is compared with the texts not reached yet."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches):
            keys = group["key"].to_numpy()
            sketch = np.frombuffer(b"".join(group["sketch"]), np.uint8).reshape(len(group), -1)
            left, a, b = np.arange(len(group)), [], []
            while len(left) > 1:
                queue, left = [left[0]], left[1:]
                first = queue[0]
                while queue and len(left):
                    near = (sketch[left] == sketch[queue.pop()]).mean(axis=1) >= least
                    queue.extend(left[near])
                    a.extend(keys[left[near]])
                    b.extend([keys[first]] * int(near.sum()))
                    left = left[~near]
            if a:
                yield pd.DataFrame({"a": a, "b": b})

    return run


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each pair of sets shares."""
    shared = np.zeros((len(sets), len(sets)), np.float32)
    if len(sets) == 2:
        shared[0, 1] = shared[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
        return shared
    values, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keep = counts[where] > 1
    rank = np.cumsum(counts > 1) - 1
    column, owner = rank[where[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int((counts > 1).sum()), 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        table_ = np.zeros((len(sets), 4096), np.float32)
        table_[owner[low:high], column[low:high] - start] = 1
        shared += table_ @ table_.T
    return shared


def _exact(width: int, threshold: float):
    """For each text of a family its similar texts: their number with copies, and links that join them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches):
            keys, copies = group["key"].to_numpy(), group["copies"].to_numpy()
            sets = [shingles(text, width) for text in group["text"]]
            sizes = np.array([len(s) for s in sets], np.float64)
            shared = _overlaps(sets)
            similar = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-6
            side, other = group["side"].to_numpy(), group["other"].iloc[0]
            if (side != other).any():  # two different blocks: pairs inside one are counted elsewhere
                similar &= side[:, None] != side
            np.fill_diagonal(similar, False)
            linked = similar.any(axis=1)
            if linked.any():
                joined = _spanning(similar)
                yield pd.DataFrame({"key": keys[linked], "links": (similar @ copies)[linked],
                                    "near": keys[joined[linked]]})

    return run


def _spanning(similar: np.ndarray) -> np.ndarray:
    """For each text one text of its component, the same for all."""
    root = np.arange(len(similar))
    for first in range(len(similar)):
        if root[first] != first or not similar[first].any():
            continue
        reached = np.zeros(len(similar), bool)
        reached[first] = True
        edge = reached
        while edge.any():
            edge = similar[edge].any(axis=0) & ~reached
            reached |= edge
        root[reached] = first
    return root


def _blocks(rows: DataFrame, blocks: str) -> DataFrame:
    """Give each row to all pairs of blocks of its ``family`` that it belongs to: ``part`` names the pair."""
    own = F.pmod(F.xxhash64("key", F.lit("block")), F.col(blocks)).cast("int")
    return (rows.withColumn("side", own)
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
            .withColumn("part", F.xxhash64("family", F.least("side", "with"), F.greatest("side", "with")))
            .withColumn("other", F.least("side", "with")))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5, tries: int = 20,
                    recall: float = 0.999) -> DataFrame:
    """Similar documents: (doc_id, digest, class_id, n_links, root), one row for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is at least
    ``threshold``, or if their texts are equal. ``n_links`` counts a document's links, copies included.
    ``class_id`` is the least doc_id of all documents it is linked to directly or through others, and its own
    if there are none. ``digest`` is the MD5 of the text, ``root`` that of one text of the class. A text of fewer words is one shingle; texts without
    words are linked to equal texts only, null texts to none. Rows may repeat an id."""
    length = prefix_length(threshold, recall, tries)
    sketched = stored(
        docs.select(F.col("doc_id"), F.unhex(F.md5("text")).alias("key"), F.length("text").alias("chars"),
                    F.coalesce("text", F.lit("")).alias("text"))
        .mapInPandas(_sketches(width, tries, length),
                     "doc_id long, key binary, chars int, nodes array<long>, sketch binary"), "sketches")
    texts = stored(sketched.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("chars").alias("chars"),
        F.first("nodes").alias("nodes"), F.first("sketch").alias("sketch")), "texts")

    members = texts.where("nodes is not null").select("key", F.explode("nodes").alias("node"))
    # Many tries find the same set of texts; one node of each set is enough.
    nodes = (members.groupBy("node").agg(F.count("*").alias("n"), F.sum(F.xxhash64("key").cast("decimal(20,0)")).alias("set"))
             .where("n > 1").groupBy("n", "set").agg(F.min("node").alias("node")))
    met = _blocks(members.join(nodes, "node").withColumn("blocks", F.ceil(F.col("n") / NODE_BLOCK))
                  .withColumnRenamed("node", "family"), "blocks").select("part", "key")
    likely = (met.join(texts.select("key", "sketch"), "key").repartition("part").sortWithinPartitions("part")
              .mapInPandas(_families(threshold - 0.25), "a binary, b binary"))
    roots = connected_components(likely)
    families = stored(roots.select(F.col("member").alias("key"), F.col("root").alias("family")).union(
        roots.select("root", "root").distinct()), "families").join(
        texts.select("key", "first_id", "copies", "chars"), "key")
    sizes = families.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / FAMILY_BLOCK), F.ceil(F.sum("chars") / FAMILY_CHARS)).alias("blocks"))
    chosen = small_side(families.join(sizes, "family"), BROADCAST_ROWS)
    bodies = docs.select("doc_id", F.unhex(F.md5("text")).alias("digest"), "text")
    compared = (_blocks(chosen.join(bodies, F.col("first_id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("digest")))
                        .dropDuplicates(["key"]), "blocks")
                .select("part", "key", "copies", "side", "other", "text")
                .repartition("part").sortWithinPartitions("part")
                .mapInPandas(_exact(width, threshold), "key binary, links long, near binary"))
    compared = stored(compared, "links")
    roots = connected_components(compared.select(F.col("key").alias("a"), F.col("near").alias("b")))
    links = compared.groupBy("key").agg(F.sum("links").alias("links"))
    classed = (texts.select("key", "first_id", "copies").join(links, "key", "left")
               .join(roots.withColumnRenamed("member", "key"), "key", "left")
               .select("key", "first_id", F.coalesce("root", "key").alias("root"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    least = classed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return (sketched.select("doc_id", "key").join(classed.join(least, "root").select("key", "class_id", "n_links", "root"), "key", "left")
            .select("doc_id", F.lower(F.hex("key")).alias("digest"), F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.lower(F.hex("root")).alias("root")))


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one of the least id, or one without an id if none
    has any. Of rows that repeat both id and text one stays. Null texts are in no group and all stay."""

    def of_groups() -> DataFrame:
        found = stored(near_duplicates(docs, threshold).where("digest is not null").groupBy("root", "digest", "doc_id").agg(
            F.count("*").alias("n")), "groups")
        best = found.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "digest")).alias("best"))
        return found.join(best, "root").select(
            "doc_id", "digest", "n",
            ((F.col("digest") == F.col("best.digest")) & F.col("doc_id").eqNullSafe(F.col("best.doc_id"))).alias("stays")).where("n > 1 or not stays")

    others = stored_alone(of_groups, "others")
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.md5("row.text") == F.col("digest"))
    rows = packed(docs)
    repeated = (rows.join(small_side(others.where("stays"), BROADCAST_ROWS), same, "left_semi")
                .withColumn("doc_id", F.col("row.doc_id")).withColumn("text", F.col("row.text")).dropDuplicates(["doc_id", "text"]).select("row"))
    return rows.join(small_side(others, BROADCAST_ROWS), same, "left_anti").union(repeated).select("row.*")


def document_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group of near duplicates of every document, with the number of documents similar to it."""
    return near_duplicates(table(spark, table_dir, "documents")).drop("digest", "root")
