"""Column expressions built only from ``pyspark.sql.functions`` (JVM-side, codegen-friendly)."""

from quarry.functions.numbers import (
    block_of,
    parse_decimal_comma,
    round_half_up,
    valid_decimal_comma,
    widen,
)
from quarry.functions.time import (
    add_seconds,
    epoch_seconds,
    from_epoch,
    in_year,
    minutes_elapsed,
    minutes_rounded,
    seconds_between,
    time_label,
    whole_seconds,
    year_bounds,
)

__all__ = [
    "add_seconds",
    "block_of",
    "epoch_seconds",
    "from_epoch",
    "in_year",
    "minutes_elapsed",
    "minutes_rounded",
    "parse_decimal_comma",
    "round_half_up",
    "seconds_between",
    "time_label",
    "valid_decimal_comma",
    "whole_seconds",
    "widen",
    "year_bounds",
]
