"""Time helpers. Calendar results are in the session time zone; jobs pin it to UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sortable labels for event volumes at month, day and minute grain.
GRAIN_PATTERNS = {"month": "yyyy-MM", "day": "yyyy-MM-dd", "minute": "yyyy-MM-dd HH:mm"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str, pattern: str | None = None) -> Column:
    """Whole seconds since 1970 as a 64-bit number (sub-seconds cut); ``pattern`` parses text."""
    if pattern is None:
        return F.unix_timestamp(_col(ts))
    return F.unix_timestamp(_col(ts), pattern)


def whole_seconds(ts: Column | str) -> Column:
    """The instant with its fraction of a second dropped."""
    return F.timestamp_seconds(F.unix_timestamp(_col(ts)))


def from_epoch(seconds: Column | str) -> Column:
    """Seconds since 1970 (fractions allowed) to a timestamp."""
    return F.timestamp_seconds(_col(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole-second ends subtracted: 64-bit, so instants after 2038 are fine."""
    return epoch_seconds(end) - epoch_seconds(start)


def minutes_rounded(start: Column | str, end: Column | str) -> Column:
    """Seconds between whole-second ends divided by 60, rounded half away from zero (90 s -> 2)."""
    return F.round(seconds_between(start, end) / F.lit(60.0)).cast("bigint")


def minutes_elapsed(start: Column | str, end: Column | str) -> Column:
    """Completed minutes between the exact instants, truncated toward zero (89.9 s -> 1, -90 s -> -1)."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def add_seconds(ts: Column | str, seconds: Column | str | int) -> Column:
    """Drop sub-seconds from ``ts`` and add a duration in seconds."""
    n = F.lit(seconds) if isinstance(seconds, int) else _col(seconds)
    return F.timestamp_seconds(F.unix_timestamp(_col(ts)) + n)


def time_label(ts: Column | str, grain: str) -> Column:
    """``yyyy-MM``, ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm`` label of an instant."""
    return F.date_format(_col(ts), GRAIN_PATTERNS[grain])


def year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC range of a calendar year."""
    utc = dt.timezone.utc
    return dt.datetime(year, 1, 1, tzinfo=utc), dt.datetime(year + 1, 1, 1, tzinfo=utc)


def in_year(ts: Column | str, year: int) -> Column:
    """``ts`` lies in the UTC calendar year; a range, so it reaches the Parquet scan as pushed filters."""
    lo, hi = year_bounds(year)
    c = _col(ts)
    return (c >= F.lit(lo)) & (c < F.lit(hi))
