"""Order-dependent operators that stay parallel when one key holds most of the rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task, and an
unkeyed window sends the whole table to one task. The operators here range-partition the rows
on (key, order) instead, so a hot key is cut into several ordered buckets. Each bucket is
processed on its own; a small per-bucket summary (a row count or a last non-null value) is
prefix-scanned and joined back, which turns the local result into the global one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensilab.session import materialize

_BUCKET, _PLACE = "_bucket", "_place"
#: Digits by which keys are counted at a time; three hexadecimal ones give 4,096 counts at most.
DIGITS = 3


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_struct(order: Sequence) -> Column:
    """A struct whose natural ordering equals ``order``. Items are columns (ascending, nulls
    first) or ``(column, nulls_last)`` pairs; nulls-last keys carry an explicit null flag."""
    fields = []
    for i, o in enumerate(order):
        if isinstance(o, tuple):
            c, nulls_last = o
            if nulls_last:
                fields.append(_col(c).isNull().alias(f"_n{i}"))
            fields.append(_col(c).alias(f"_o{i}"))
        else:
            fields.append(_col(o).alias(f"_o{i}"))
    return F.struct(*fields)


def _sort_keys(order: Sequence) -> list[Column]:
    keys = []
    for o in order:
        if isinstance(o, tuple):
            c, nulls_last = o
            keys.append(_col(c).asc_nulls_last() if nulls_last else _col(c).asc_nulls_first())
        else:
            keys.append(_col(o).asc_nulls_first())
    return keys


def _bucket_of(key: Column, bounds: list[Column]) -> Column:
    """Number of ``bounds`` that are <= key, by binary search in one literal array."""
    if not bounds:
        return F.lit(0)
    listed = F.array(*bounds)

    def halve(span: Column, _: Column) -> Column:
        middle = F.shiftright(span["low"] + span["high"], 1)
        left = key < F.get(listed, middle)
        return (F.when(span["low"] >= span["high"], span)
                .when(left, F.struct(span["low"].alias("low"), middle.alias("high")))
                .otherwise(F.struct((middle + 1).alias("low"), span["high"].alias("high"))))

    start = F.struct(F.lit(0).alias("low"), F.lit(len(bounds)).alias("high"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(len(bounds).bit_length())), start, halve, lambda s: s["low"])


def ordered_buckets(df: DataFrame, order: Sequence, by: Sequence[str] = (), buckets: int | None = None,
                    sample_per_bucket: int = 64) -> DataFrame:
    """Tag each row with a bucket number that follows the order of (by, order).

    Boundaries are taken once from a bounded random sample of the keys (at most
    ``buckets * sample_per_bucket`` rows reach the driver) and then fixed as literals, so the
    bucket of a row is a pure function of its key: every branch of a plan, and every retry of
    a task, assigns the same bucket. Equal keys share a bucket; a hot ``by`` group spreads over
    several buckets.
    """
    n = _bucket_count(df, buckets)
    key = _key_struct([*by, *order])
    keyed = df.withColumn("_key", key)
    sample = (keyed.select("_key").orderBy(F.rand(17)).limit(n * sample_per_bucket)
              .orderBy(*[F.col(f"_key.{f}").asc_nulls_first() for f in keyed.schema["_key"].dataType.fieldNames()]))
    picked = sample.collect()
    step = len(picked) / n if picked else 0
    raw = [picked[min(int(step * i), len(picked) - 1)]["_key"] for i in range(1, n)] if picked else []
    ktype = keyed.schema["_key"].dataType
    bounds = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, ktype.fields)]) for row in raw]
    return keyed.withColumn(_BUCKET, _bucket_of(F.col("_key"), bounds)).drop("_key")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return left.crossJoin(right) if len(right.columns) else left
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def _placed(df: DataFrame, order: Sequence, by: Sequence[str], buckets: int | None) -> DataFrame:
    """Rows with their ordered bucket in ``_place``, a struct of the ``by`` columns and the bucket number.

    Structs are equal where their fields are, nulls included. So windows and joins share one partitioning by
    ``_place``, and the rows are shuffled once."""
    return ordered_buckets(df, order, by, buckets).withColumn(_PLACE, F.struct(*by, _BUCKET)).drop(_BUCKET)


def _group(by: Sequence[str]) -> list[Column]:
    return [F.col(_PLACE)[k] for k in by]


def count_before(df: DataFrame, order: Sequence, by: Sequence[str] = (), flag: Column | None = None, name: str = "before",
                 buckets: int | None = None) -> DataFrame:
    """Number of earlier rows of the ``by`` group in ``order`` for which ``flag`` holds, or of all earlier rows.

    Works without funnelling a group (or, with no ``by``, the whole table) through one task."""
    by = list(by)
    one = F.lit(1) if flag is None else F.when(flag, 1).otherwise(0)
    ranged = _placed(df.withColumn("_one", one), order, by, buckets)
    upto = Window.partitionBy(_PLACE).orderBy(*_sort_keys(order)).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum("_one").over(upto) - F.col("_one"))
    sizes = ranged.groupBy(_PLACE).agg(F.sum("_one").alias("_size"))
    before = Window.partitionBy(*_group(by)).orderBy(F.col(_PLACE)[_BUCKET]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PLACE, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, _PLACE, "left")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(_PLACE, "_one", "_local", "_offset")


def row_index(df: DataFrame, order: Sequence, by: Sequence[str] = (), name: str = "idx",
              buckets: int | None = None) -> DataFrame:
    """Consecutive 0-based row number per ``by`` group in ``order`` (ties broken arbitrarily), as
    ``row_number() - 1`` over ``Window.partitionBy(by).orderBy(order)`` gives it."""
    return count_before(df, order, by, name=name, buckets=buckets)


def fill_gaps(df: DataFrame, cols: Sequence[str], order: Sequence, by: Sequence[str] = (),
              backward: bool = True, buckets: int | None = None) -> DataFrame:
    """Forward fill, then (optionally) fill leading gaps from the next non-null value.

    Each of ``cols`` takes the last non-null value at or before the row in ``order`` within its
    ``by`` group; with ``backward`` the nulls that remain (those before the first non-null
    value) take the group's first non-null value. ``order`` items are columns (ascending,
    nulls first) or ``(column, nulls_last)`` pairs.
    """
    by, cols = list(by), list(cols)
    ranged = _placed(df, order, by, buckets)
    ostruct = _key_struct(order)
    upto = Window.partitionBy(_PLACE).orderBy(*_sort_keys(order)).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.last(c, ignorenulls=True).over(upto).alias(f"_ff_{c}") for c in cols])
    present = {c: F.when(F.col(c).isNotNull(), ostruct) for c in cols}
    ends = ranged.groupBy(_PLACE).agg(*[F.max_by(c, present[c]).alias(f"_tail_{c}") for c in cols],
                                      *[F.min_by(c, present[c]).alias(f"_head_{c}") for c in cols if backward])
    buckets_in_order = Window.partitionBy(*_group(by)).orderBy(F.col(_PLACE)[_BUCKET])
    before = buckets_in_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = buckets_in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = ends.select(_PLACE, *[F.last(f"_tail_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols],
                        *[F.first(f"_head_{c}", ignorenulls=True).over(whole).alias(f"_first_{c}") for c in cols if backward])
    sources = ("ff", "carry", "first") if backward else ("ff", "carry")
    out = local.join(carry, _PLACE, "left").withColumns(
        {c: F.coalesce(*[F.col(f"_{source}_{c}") for source in sources]) for c in cols})
    return out.drop(_PLACE, *[f"_{source}_{c}" for c in cols for source in sources])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position (n - 1) * p of the sorted non-null
    values, one row per ``by`` group with columns ``names`` (default q0, q1, ...) and ``n``.

    Each distinct value is counted first, so a value that fills half the table is one row. The counts are
    added up in order of the values, bucket by bucket, which gives the positions that a value takes.
    """
    by = list(by)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    present = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ranged = ordered_buckets(present.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c")), ["_v"], by)
    upto = Window.partitionBy(*by, _BUCKET).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*by, _BUCKET).agg(F.sum("_c").alias("_size")).select(
        *by, _BUCKET, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = _null_safe_join(ranged.withColumn("_end", F.sum("_c").over(upto)), offsets, by + [_BUCKET]).withColumn(
        "_end", F.col("_end") + F.col("_offset"))
    counts = present.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    takes = lambda i: (F.col("_end") - F.col("_c") <= i) & (i < F.col("_end"))
    wanted = F.array(*[f((F.col("n") - 1) * F.lit(float(p))) for p in probs for f in (F.floor, F.ceil)])
    hits = _null_safe_join(ranked, counts, by).where(F.exists(wanted, takes))
    aggs = []
    for p, name in zip(probs, names):
        pos = (F.col("n") - 1) * F.lit(float(p))
        lo = F.max(F.when(takes(F.floor(pos)), F.col("_v")))
        hi = F.max(F.when(takes(F.ceil(pos)), F.col("_v")))
        aggs.append((lo, hi, name, p))
    grouped = hits.groupBy(*by, "n").agg(*[a[0].alias(f"_lo_{a[2]}") for a in aggs], *[a[1].alias(f"_hi_{a[2]}") for a in aggs])
    cols = []
    for lo, hi, name, p in aggs:
        pos = (F.col("n") - 1) * F.lit(float(p))
        frac = pos - F.floor(pos)
        cols.append((F.col(f"_lo_{name}") + frac * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))).alias(name))
    return grouped.select(*by, "n", *cols)


def _cut_limit(keys: DataFrame, fraction: float) -> tuple[int, str, int, int]:
    """Where the smallest ``fraction`` of the texts ``_cut_key`` ends: (length, start, n, taken).

    ``n`` texts begin with the same ``length`` digits, ``start``, and ``taken`` of them belong to the fraction. Texts are counted
    by their first digits, then those at the limit by more digits, until all at the limit are taken or equal."""
    start, taken = "", None
    while True:
        length = len(start) + DIGITS
        counts = sorted(keys.where(F.col("_cut_key").startswith(start)).groupBy(F.substring("_cut_key", 1, length)).count().collect())
        if taken is None:
            total = sum(n for _, n in counts)
            taken = min(total, math.ceil(fraction * total))
            if taken == 0:
                return length, "", 0, 0
        for start, n in counts:
            if taken <= n:
                break
            taken -= n
        if taken == n or len(start) < length:
            return length, start, n, taken


def exact_size_cut(df: DataFrame, key: Column | str, fraction: float, name: str = "split",
                   first: str = "test", rest: str = "train") -> DataFrame:
    """Label exactly ceil(fraction * n) rows with the smallest ``key`` as ``first``, the rest as
    ``rest``. Rows with equal keys are interchangeable; null keys come first.

    Keys are texts of digits, such as hashes in hexadecimal form. The limit is found by counting keys, so rows are neither
    sorted nor moved. Only where some of several rows with one key are taken, those rows are numbered."""
    keyed = df.withColumn("_cut_key", F.coalesce(_col(key), F.lit("")))
    length, limit, n, taken = _cut_limit(materialize(keyed.select("_cut_key")), fraction)
    start = F.substring("_cut_key", 1, length)

    def labelled(rows: DataFrame, chosen: Column) -> DataFrame:
        return rows.withColumn(name, F.when(chosen, F.lit(first)).otherwise(F.lit(rest))).drop("_cut_key", "_cut_i")

    if taken == n:
        return labelled(keyed, (start <= limit) & F.lit(n > 0))
    equal = row_index(keyed.where(start == limit), ["_cut_key"], name="_cut_i")
    return labelled(keyed.where(start != limit), start < limit).unionByName(labelled(equal, F.col("_cut_i") < taken))


def first_rows(df: DataFrame, n: int, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` with 1-based positions (a top-k, planned as
    TakeOrderedAndProject so only k rows per task are kept)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("int"))


def last_rows(df: DataFrame, n: int, order: Sequence[Column], reverse: Sequence[Column], pos: str = "pos") -> DataFrame:
    """The last ``n`` rows in ``order`` (``reverse`` is that order descending), numbered 1..n in
    ascending order so the last row has the largest position."""
    top = df.orderBy(*reverse).limit(n)
    return top.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("int"))
