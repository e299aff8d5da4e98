"""Numeric column helpers: decimal-comma text, rounding and block numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain number written with a decimal comma: optional minus, digits, optional comma and digits.
PLAIN_DECIMAL_COMMA = r"^-?[0-9]+(,[0-9]+)?$"
# What the ride export is allowed to hold: digits, optionally a comma and one or two decimals.
EXPORT_PRICE = r"^[0-9]+(,[0-9]{1,2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def widen(c: Column | str) -> Column:
    """Cast to double so 32-bit float inputs are never multiplied or rounded as floats."""
    return _col(c).cast("double")


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round a number to ``scale`` places, halves away from zero, as a double."""
    return F.round(widen(c), scale)


def parse_decimal_comma(c: Column | str, scale: int | None = None) -> Column:
    """``"12,5"`` -> 12.5; anything that is not a plain number (``"1.234,5"``, ``"n/d"``, empty) -> null.

    Validation happens before the cast, so the expression never raises under ANSI mode.
    """
    text = _col(c)
    value = F.when(
        text.rlike(PLAIN_DECIMAL_COMMA),
        F.regexp_replace(text, ",", ".").cast("double"),
    )
    return F.round(value, scale) if scale is not None else value


def valid_decimal_comma(c: Column | str, pattern: str = EXPORT_PRICE) -> Column:
    """True when the text is null, empty, or matches ``pattern``; the quarantine rule for prices."""
    text = _col(c)
    return text.isNull() | (text == "") | text.rlike(pattern)


def block_of(position: Column | str, size: int = 100) -> Column:
    """One-based block number of a zero-based position: ``floor(position / size) + 1``."""
    return (F.floor(_col(position) / F.lit(size)) + F.lit(1)).cast("bigint")
