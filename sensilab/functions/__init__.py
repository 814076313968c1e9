"""Column expressions shared by the jobs. All are built-in Spark SQL functions, so they stay in
whole-stage code generation and never call Python per row."""

from sensilab.functions.columns import (
    hash_unit,
    hash_key16,
    lenient_double,
    item_device,
    number_text,
    utc_day,
    parse_utc_time,
)
