"""Reusable column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _seeded_text(seed, parts) -> Column:
    pieces = [F.lit(f"{seed}")]
    for p in parts:
        pieces += [F.lit(":"), p if isinstance(p, Column) else F.col(p)]
    return F.concat(*pieces)


def hash_unit(seed, *parts) -> Column:
    """Portable uniform number in [0, 1): the first 8 hex digits of md5('<seed>:<a>:<b>...')
    read as an unsigned integer and divided by 2^32. Any engine with md5 computes the same
    value, so samples and splits are reproducible across engines and reruns."""
    text = _seeded_text(seed, [p.cast("string") if isinstance(p, Column) else F.col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def hash_key16(seed, *parts) -> Column:
    """The first 16 hex digits of md5('<seed>:<a>:...'). Fixed-width lower-case hex sorts like
    the unsigned 64-bit number it spells, so it can be ordered as text."""
    text = _seeded_text(seed, [p.cast("string") if isinstance(p, Column) else F.col(p).cast("string") for p in parts])
    return F.substring(F.md5(text), 1, 16)


def trimmed(col) -> Column:
    """Text without white space around it, tabs and line ends included."""
    return F.regexp_replace(col if isinstance(col, Column) else F.col(col), r"^\s+|\s+$", "")


def lenient_double(col) -> Column:
    """Decimal text to double: surrounding white space ignored, exponents allowed. Anything else gives null, also
    what a cast would take, such as '7d', 'NaN' or 'Infinity'."""
    text = trimmed((col if isinstance(col, Column) else F.col(col)).cast("string"))
    return F.when(text.rlike(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def item_device(col) -> Column:
    """Device id of an item name: the text up to the first '_' (all of it when there is none)."""
    c = col if isinstance(col, Column) else F.col(col)
    return F.substring_index(c, "_", 1)


def number_text(col) -> Column:
    """Shortest decimal text of a double without a trailing '.0' (40.0 -> '40', 39.9 -> '39.9')."""
    c = col if isinstance(col, Column) else F.col(col)
    return F.regexp_replace(c.cast("string"), r"\.0$", "")


def utc_day(col) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = col if isinstance(col, Column) else F.col(col)
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86400000000)).cast("int"))


def parse_utc_time(col, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Parse local-time text as a UTC instant; unparseable text gives null."""
    c = col if isinstance(col, Column) else F.col(col)
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(pattern + "X"))
