"""Timestamp parsing and elapsed-time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: YYYY-MM-DD HH:MM:SS, with surrounding white space allowed.
TIMESTAMP_TEXT = r"^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*$"

_MICROS_PER_DAY = 86_400_000_000.0
_MICROS_PER_HOUR = 3_600_000_000.0


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text to a zone-less timestamp; anything else gives null.

    The layout is checked first, then ``try_cast`` rejects impossible values
    (month 00, February 30, hour 24), so bad input never fails the job.
    """
    return F.regexp_extract(text, TIMESTAMP_TEXT, 1).try_cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``; null when either is null."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_days_late(delivered: Column, estimated: Column) -> Column:
    """Floor of the days from the estimate to the delivery: +23 h gives 0, -1 h gives -1."""
    return F.floor(micros_between(estimated, delivered) / F.lit(_MICROS_PER_DAY)).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``; may be negative."""
    return micros_between(start, end) / F.lit(_MICROS_PER_HOUR)


def late_flag(delay_days: Column) -> Column:
    """1 when the delay is at least one whole day, else 0; an unknown delay counts as on time."""
    return F.when(delay_days > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def monday_weekday(ts: Column) -> Column:
    """Weekday with Monday 0 through Sunday 6."""
    return F.weekday(ts).cast("int")
