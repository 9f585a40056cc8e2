"""Strict parsers for numbers, timestamps and dates. Invalid input yields null, never an error.

Spark's casts alone are too lenient for money and identifiers: they accept ``12.5f`` as a number
and ``2024`` as a timestamp. Each parser therefore validates the format first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, regexp_extract, substring, when

_INTEGER = r"^ *[+-]?\d+ *\z"
_DOUBLE = r"^ *(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN) *\z"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_TIMESTAMP = rf"^ *({_DATE}(?: *\z|[ T]{_TIME_OF_DAY})){_OFFSET}? *\z"


def is_integer_string(text: Column) -> Column:
    """Check whether the string is an optionally signed sequence of ASCII digits of any length."""
    return text.rlike(_INTEGER)


def is_double_string(text: Column) -> Column:
    """Check whether the string is decimal or scientific notation, ``NaN`` or ``Infinity``."""
    return text.rlike(_DOUBLE)


def parse_integer(text: Column, kind: str = "bigint") -> Column:
    """Parse a string that satisfies :func:`is_integer_string` and fits the type ``kind``."""
    return when(is_integer_string(text), text.try_cast(kind))


def parse_double(text: Column) -> Column:
    """Parse a string that satisfies :func:`is_double_string`."""
    return when(is_double_string(text), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time as ``timestamp_ntz``, without zone conversion.

    A trailing ``Z`` or UTC offset is dropped, and date-only values default to midnight.
    """
    return _parse_timestamp_ntz(text, usual_length=19, last_separator=":")


def parse_date(text: Column) -> Column:
    """Parse the date from any string accepted by :func:`parse_timestamp`."""
    return _parse_timestamp_ntz(text, usual_length=10, last_separator="-").cast("date")


def _parse_timestamp_ntz(
    text: Column, usual_length: int, last_separator: str
) -> Column:
    # Fast path: the standard format is too short to hold an offset. Skipping the regex halves
    # the parsing cost; the cast still rejects invalid dates and unexpected characters.
    is_standard_format = (
        (octet_length(text) == usual_length)
        & (substring(text, 5, 1) == "-")
        & (substring(text, usual_length - 2, 1) == last_separator)
        & (text >= "0001")
    )
    # A failed cast throws a costly internal exception, so null out non-matching strings first.
    without_offset = when(text.rlike(_TIMESTAMP), regexp_extract(text, _TIMESTAMP, 1))
    return (
        when(is_standard_format, text)
        .otherwise(without_offset)
        .try_cast("timestamp_ntz")
    )


def parse_as(text: Column, kind: str) -> Column:
    """Parse a string as ``kind``, one of the types used in the transaction schema."""
    if kind in ("int", "bigint"):
        return parse_integer(text, kind)
    parsers = {
        "double": parse_double,
        "timestamp_ntz": parse_timestamp,
        "date": parse_date,
    }
    return parsers[kind](text)


def column_as(df: DataFrame, name: str, kind: str) -> Column:
    """Return column ``name`` as type ``kind``, parsing it unless it already has that type."""
    if dict(df.dtypes).get(name) == kind:
        return col(name)
    return parse_as(col(name).cast("string"), kind)
