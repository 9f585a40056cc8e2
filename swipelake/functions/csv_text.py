"""Parsing of raw CSV lines, exposing structure that Spark's CSV reader does not report."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!")[^,]*+)'
_WELL_QUOTED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf",({_QUOTED}(?=,|\z)|[^,]*+)"


def is_blank(line: Column) -> Column:
    """Check whether the line contains only whitespace. CSV readers skip such lines."""
    return ~line.rlike(r"[^\x00-\x20]")


def is_well_quoted(line: Column) -> Column:
    """Check that every quoted field closes immediately before a comma or the end of the line."""
    return ~line.contains('"') | line.rlike(_WELL_QUOTED_LINE)


def split_fields(line: Column) -> Column:
    """Split the line into a variable-length array of unquoted fields."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_NEXT_FIELD), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def parse_header(header: Column) -> Column:
    """Parse a header line into column names. Empty names become ``_c<position>``."""
    return transform(
        split_fields(header),
        lambda name, position: when(name == "", concat(lit("_c"), position)).otherwise(
            name
        ),
    )


def deduplicate_column_names(
    names: Column, declared: Collection[str], reserved: Collection[str]
) -> Column:
    """Deduplicate header names, since table columns must be unique regardless of case.

    The first exact match of a ``declared`` name is unchanged. Any other name that collides with
    a declared, ``reserved`` or earlier name is suffixed with its position.
    """
    lowercase_names = transform(names, lambda name: lower(name))

    def make_unique(name: Column, position: Column) -> Column:
        is_declared = name.isin(*declared) & (
            array_position(names, name) == position + 1
        )
        is_available = ~lower(name).isin(*declared, *reserved) & (
            array_position(lowercase_names, lower(name)) == position + 1
        )
        return when(is_declared | is_available, name).otherwise(
            concat_ws("_", name, position)
        )

    return transform(names, make_unique)
