"""Finding benchmark passages in training text.

The benchmark's word windows form a broadcast hash set: flags for the hash of three spaced words of each window,
which reject nearly every window of the training text, and the windows themselves, against which the few
survivors are verified word by word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.llm.native import let, packed, small_side, stored
from sensilab.session import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything between words: ASCII except digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: There are up to this many flags (1 MB). Benchmarks of over a hundred thousand windows fill them more
#: densely: then more windows go on to the exact comparison, and the result stays the same.
MOST_FLAGS = 1 << 20
#: Window tables of up to this many rows are sent to all executors; longer ones are joined by shuffling.
BROADCAST_WINDOWS = 200_000
#: The same for lists of documents that hold benchmark text.
BROADCAST_DOCUMENTS = 200_000


def normalised_words(text: Column) -> Column:
    """Words of a text in order, A to Z lower-cased; none for null."""
    plain = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(plain, BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, length: int = 13) -> DataFrame:
    """Distinct windows of ``length`` consecutive words: (window, items), with the ids of the items that hold
    them. An item of fewer words is one window; an item without words has none."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), normalised_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (words.where(F.size("words") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("window"))
            .groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items")))


def _flag(words: Column, first: Column, length: int, flags: int) -> Column:
    """Number of the flag of the window that starts at ``first``, counted from 0, by three of its words."""
    chosen = [F.get(words, first + at) for at in sorted({0, length // 2, length - 1})]
    return F.pmod(F.xxhash64(*chosen), F.lit(flags)).cast("int")


def _flags(windows: DataFrame, number: Column, count: int) -> Column:
    """A literal array of ``count`` booleans, true at the ``number`` of each window."""
    known = windows.select(number.alias("at")).distinct()
    row = (windows.sparkSession.range(count).join(known, F.col("id") == F.col("at"), "left")
           .agg(F.array_sort(F.collect_list(F.struct("id", F.when(F.col("at").isNull(), "f").otherwise("t").alias("flag")))).alias("all"))
           .select(F.concat_ws(",", "all.flag")).first())
    return F.split(F.lit(row[0]), ",").cast("array<boolean>")


def _window_filter(windows: DataFrame, lengths: list[int]):
    """A function of a word array that gives (at, window) for each window that the benchmark may hold.

    Three words decide first; windows that pass are hashed whole and looked up once more."""
    count = 1 << 12
    while count < min(16 * windows.count(), MOST_FLAGS):
        count *= 2

    def whole(window: Column) -> Column:
        return F.pmod(F.xxhash64(window), F.lit(count)).cast("int")

    numbers = [F.when(F.size("window") == n, _flag(F.col("window"), F.lit(0), n, count)) for n in lengths]
    by_three = _flags(windows, F.coalesce(F.lit(None).cast("int"), *numbers), count)
    by_all = _flags(windows, whole(F.col("window")), count)

    def of_length(words: Column, n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(
            F.array().cast("array<int>"))
        likely = F.filter(starts, lambda i: F.get(by_three, _flag(words, i, n, count)))
        cut = F.transform(likely, lambda i: F.struct(
            i.alias("at"), F.transform(F.sequence(i, i + (n - 1)), lambda k: F.get(words, k)).alias("window")))
        return F.filter(cut, lambda s: F.get(by_all, whole(s["window"])))

    return lambda words: [of_length(words, n) for n in lengths]


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 13, share: float = 0.05) -> DataFrame:
    """How much of each document is benchmark text, one row for each row of ``docs``.

    Returns doc_id, digest (MD5 of the text), n_words, n_hit (words inside any occurrence of a benchmark window),
    spans (start and end of these words, merged, counted from 0), items (ids of the items found, sorted as
    strings) and contaminated: whether the hit words are at least ``share`` of all, and one at least. Null and
    empty texts have no words and are clean. Equal rows are scanned apart and stay apart."""
    windows = benchmark_windows(benchmark, length).persist()
    lengths = sorted(r[0] for r in windows.select(F.size("window")).distinct().collect())  # at most ``length`` values
    suspects = _window_filter(windows, lengths)
    nothing = F.lit(None)
    # The first entry of a text has its number of words, the others a window each.
    entries = let(normalised_words(F.col("text")), lambda words: F.concat(
        F.array(F.struct(F.size(words).alias("n_words"), nothing.cast("int").alias("at"),
                         nothing.cast("array<string>").alias("window"))),
        *[F.transform(found, lambda s: F.struct(nothing.cast("int").alias("n_words"), s["at"].alias("at"),
                                                s["window"].alias("window"))) for found in suspects(words)]))
    scanned = docs.select("doc_id", F.md5("text").alias("digest"), F.inline(entries))
    known = F.broadcast(windows) if windows.count() <= BROADCAST_WINDOWS else windows
    summed = (scanned.join(known, "window", "left").groupBy("doc_id", "digest").agg(
        F.max("n_words").alias("n_words"), F.count("n_words").alias("rows"),
        F.array_sort(F.collect_set(F.when(F.col("items").isNotNull(), F.struct(
            F.col("at").alias("start"), (F.col("at") + F.size("window")).alias("end"))))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    spans = F.aggregate("hits", F.array().cast("array<struct<start:int,end:int>>"), _merge)
    measured = (summed.withColumn("spans", spans)
                .withColumn("n_hit", F.aggregate("spans", F.lit(0), lambda a, s: a + s["end"] - s["start"])))
    return measured.select(
        "doc_id", "digest", F.col("n_words").cast("long"), F.col("n_hit").cast("long"), "spans", "items",
        ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share).cast("decimal(9,6)"))).alias("contaminated"),
        F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("copy")).drop("copy")


def _merge(spans: Column, hit: Column) -> Column:
    """Add a span to a list in order of starts, joining it to the last one if they touch."""
    last = F.try_element_at(spans, F.lit(-1))
    joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], hit["end"]).alias("end"))
    return F.when(last["end"] >= hit["start"], F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(joined))).otherwise(
        F.concat(spans, F.array(hit)))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 13, share: float = 0.05) -> DataFrame:
    """``docs`` without the contaminated rows; all other rows and all columns stay as they are."""
    bad = contamination(docs, benchmark, length, share).where("contaminated").select("doc_id", "digest").distinct()
    return packed(docs).join(small_side(stored(bad, "contaminated"), BROADCAST_DOCUMENTS), _same_document(), "left_anti").select("row.*")


def _same_document() -> Column:
    return F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.md5("row.text") == F.col("digest"))


def remove_spans(docs: DataFrame, benchmark: DataFrame, length: int = 13) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``, whatever their share.

    The words of a passage go, with what stands between them; a text without any is unchanged."""
    found = contamination(docs, benchmark, length).where("n_hit > 0").select("doc_id", "digest", "spans").distinct()
    joined = packed(docs).join(small_side(stored(found, "spans"), BROADCAST_DOCUMENTS), _same_document(), "left")
    # Splitting after each word keeps everything: piece i is the i-th word with what stands before it.
    pieces = F.split("row.text", r"(?<=[0-9A-Za-z[^\x00-\x7F]])(?![0-9A-Za-z[^\x00-\x7F]])")
    clean = F.filter(pieces, lambda p, i: ~F.exists("spans", lambda s: (i >= s["start"]) & (i < s["end"])))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.concat_ws("", clean))
    return joined.select(*[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def benchmark_overlap(spark: SparkSession, table_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark, and whether it counts as contaminated."""
    found = contamination(table(spark, table_dir, "documents"), table(spark, table_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
