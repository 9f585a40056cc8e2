"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

``unix_micros``, ``timestampdiff`` and ``date_format`` first convert these values to the session
time zone, which shifts them around DST transitions. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, day, expr, month, substring, year

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(time: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return call_function("div", time - expr(_EPOCH), expr(_MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return call_function("div", end - start, expr(_MICROSECOND)) / MICROS_PER_SECOND


def month_label(time: Column) -> Column:
    """Format the month as ``YYYY-MM``."""
    return substring(time.cast("date").cast("string"), 1, 7)


def age_in_years(dob: Column, as_of: Column) -> Column:
    """Return the age in whole years at ``as_of``. In non-leap years 29 Feb counts as 1 March."""
    before_birthday = month(as_of) * 100 + day(as_of) < month(dob) * 100 + day(dob)
    return year(as_of) - year(dob) - before_birthday.cast("int")
