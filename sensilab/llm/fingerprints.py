"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the sum of its paragraphs' vectors modulo
powers of two. The order of paragraphs doesn't matter, and adding or taking away a paragraph's vector updates the
fingerprint without reading the rest. Sixteen numbers modulo 2^64 decide equality; 512 numbers modulo 2^16 hold
signed counts of the paragraph's three-word shingles, from which the likeness of two texts is estimated."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.llm.shingles import paragraph_shingles
from sensilab.session import table

WIDE, LANES = 16, 512


def fingerprint(text: str | None) -> bytes:
    """Fingerprint of a text; null counts as empty. Paragraphs are its non-blank lines, trimmed."""
    text = text or ""
    total = np.zeros(WIDE, np.uint64)
    for paragraph in text.split("\n"):
        if paragraph := paragraph.strip():
            total += np.frombuffer(hashlib.shake_128(paragraph.encode("utf-8", "replace")).digest(8 * WIDE), np.uint64)
    found = paragraph_shingles(text, 3)
    sign = np.where(found >> np.uint64(63), 1, -1)
    lanes = np.bincount((found % np.uint64(LANES)).astype(np.int64), sign, LANES)
    return total.tobytes() + (lanes.astype(np.int64) & 0xFFFF).astype(np.uint16).tobytes()


def combine(a: bytes, b: bytes, sign: int = 1) -> bytes:
    """Fingerprint of all paragraphs of both texts, or with ``sign`` -1 of ``a`` without those of ``b``."""
    step = (lambda x, y: x + y) if sign > 0 else (lambda x, y: x - y)
    cut = 8 * WIDE
    return (step(np.frombuffer(a[:cut], np.uint64), np.frombuffer(b[:cut], np.uint64)).tobytes()
            + step(np.frombuffer(a[cut:], np.uint16), np.frombuffer(b[cut:], np.uint16)).tobytes())


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal fingerprints, else the estimated cosine of the texts' shingle counts, from 0 to below 1."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(v[8 * WIDE:], np.int16).astype(np.float64) for v in (a, b))
    size = float(np.sqrt((x @ x) * (y @ y)))
    return min(max(float(x @ y) / size, 0.0), 0.999999) if size else 0.0


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with the Base64 ``fingerprint`` of ``text`` added, replacing a column of that name."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([base64.b64encode(fingerprint(t)).decode() for t in texts], dtype=object)

    return docs.withColumn("fingerprint", of("text"))


def in_order_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Rows (doc_id, text) cut into ``block``s of consecutive ids. Each block also gets a copy of the row that
    follows its last one (``guest``), so that neighbours can be compared inside a block. The first row follows the
    last. Null ids come first."""
    ids = docs.select(F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).alias("id"))
    cuts = ids.agg(F.percentile_approx("id", F.array(*[F.lit(k / blocks) for k in range(1, blocks)]), 10 * blocks)
                   .alias("cuts")).first()["cuts"] if blocks > 1 else []
    cuts = sorted(set(cuts or []))

    def block(value):
        return F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda c: c < value)) if cuts else F.lit(0)

    firsts = [tuple(r) for r in ids.groupBy(block(F.col("id")).alias("block")).agg(F.min("id")).orderBy("block").collect()]
    guests = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}  # one entry a block
    # The first row of a block is the guest of the block before it.
    where = F.create_map(*[F.lit(x) for pair in guests.items() for x in pair]) if guests else F.lit(None).cast("map<bigint,int>")
    row = docs.select(F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).alias("id"), "doc_id", "text")
    to = F.try_element_at(where, F.col("id"))
    return row.select("id", "doc_id", "text", F.explode(F.filter(F.array(
        F.struct(block(F.col("id")).alias("block"), F.lit(False).alias("guest")),
        F.struct(to.alias("block"), F.lit(True).alias("guest"))), lambda s: s["block"].isNotNull())).alias("at")).select(
        "at.block", "at.guest", "id", "doc_id", "text")


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each text with the next one and with its edited form; the rows come in order, block by block."""
    last = None
    for batch in batches:
        out = []
        for block, guest, doc_id, text in zip(batch["block"], batch["guest"], batch["doc_id"], batch["text"]):
            text = text or ""
            own = fingerprint(text)
            if last and last[0] == block and not last[1]:
                _, _, last_id, before, print_ = last
                half = len(before) // 2
                edited = before[:len(before) - half] + text[:half]
                changed = fingerprint(edited)
                out.append((last_id, len(before), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                            base64.b64encode(print_).decode(), base64.b64encode(changed).decode(),
                            likeness(print_, changed), likeness(print_, own)))
            last = block, guest, doc_id, text, own
        yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                         "near_edited", "near_next"]).astype({"doc_id": "Int64"})


def edited_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint of every document beside that of an edited copy, whose second half comes from the next document,
    and the likeness of the document to the copy and to the next document."""
    docs = table(spark, table_dir, "documents").select("doc_id", "text")
    blocks = in_order_blocks(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (blocks.repartition("block").sortWithinPartitions("block", "guest", "id", "text")
            .select("block", "guest", "doc_id", "text")
            .mapInPandas(_edited, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))
