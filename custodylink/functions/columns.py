"""Scalar column helpers: zone-free time arithmetic, text keys, list rendering."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def ntz(value: datetime | str) -> Column:
    """A zone-free timestamp literal (no session time zone involved)."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: date | str) -> Column:
    return F.lit(str(value)).cast("date")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 to a zone-free timestamp."""
    return F.timestamp_diff("SECOND", ntz(EPOCH), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """1970-01-01 plus ``seconds``, as a zone-free timestamp."""
    return F.timestamp_add("SECOND", seconds, ntz(EPOCH))


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed whole 24-hour periods (36 hours is 1), not calendar midnights."""
    return F.timestamp_diff("DAY", start, end)


def blank_to_null(text: Column) -> Column:
    """Trimmed, upper-cased text for identity comparison; blank becomes null."""
    cleaned = F.upper(F.trim(text))
    return F.when(cleaned != "", cleaned)


def join_sorted(values: Column) -> Column:
    """Sort an array of strings ascending and join with ', ' ('' when empty)."""
    return F.coalesce(F.array_join(F.sort_array(values), ", "), F.lit(""))
