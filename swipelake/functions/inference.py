"""Schema inference: find the narrowest type that fits every value in a string column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    octet_length,
    posexplode,
    trim,
    when,
)

from swipelake.functions.parsing import (
    parse_as,
    parse_timestamp,
    is_double_string,
    is_integer_string,
)
from swipelake.schema import quote_identifier

# Each family is ordered from narrowest to widest type. Mixed families fall back to string.
TYPE_FAMILIES = (
    ("int", "bigint", "decimal", "double"),
    ("date", "timestamp"),
    ("boolean",),
    ("string",),
)
_TYPES = [dtype for family in TYPE_FAMILIES for dtype in family]
_FAMILY_OF_TYPE = [index for index, family in enumerate(TYPE_FAMILIES) for _ in family]

# Spark SQL types for the inferred types whose names differ.
STORAGE_TYPES = {"decimal": "decimal(38,0)", "timestamp": "timestamp_ntz"}


def narrowest_type(value: Column) -> Column:
    """Return the code of the first type in :data:`TYPE_FAMILIES` that fits the value."""
    code = _TYPES.index
    number = value.try_cast(STORAGE_TYPES["decimal"])
    integer_code = (
        when(
            (octet_length(value) < 10) | number.between(-(2**31), 2**31 - 1),
            code("int"),
        )
        .when(number.between(-(2**63), 2**63 - 1), code("bigint"))
        .when(number.isNotNull(), code("decimal"))
        .otherwise(code("double"))
    )
    temporal_code = when(value.contains(":"), code("timestamp")).otherwise(code("date"))
    return (
        when(is_integer_string(value), integer_code)
        .when(is_double_string(value), code("double"))
        .when(parse_timestamp(value).isNotNull(), temporal_code)
        .when(value.rlike(r"(?i)^ *(true|false) *\z"), code("boolean"))
        .otherwise(code("string"))
    )


def common_type(codes: Column) -> Column:
    """Aggregate a group's :func:`narrowest_type` codes into the name of their common type."""
    family_ids = lit(_FAMILY_OF_TYPE)
    is_same_family = get(family_ids, F.min(codes)) == get(family_ids, F.max(codes))
    return when(is_same_family, get(lit(_TYPES), F.max(codes))).otherwise("string")


def cast_to_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to their inferred types without introducing nulls. Scans the data once."""
    values_df = df.select(
        posexplode(array(*map(quote_identifier, columns))).alias("place", "value")
    )
    types_df = (
        values_df.filter("value IS NOT NULL")
        .withColumn("code", narrowest_type(col("value")))
        .groupBy("place")
        .agg(common_type(col("code")))
    )
    dtypes = {
        columns[index]: dtype
        for index, dtype in types_df.collect()
        if dtype != "string"
    }
    return df.withColumns(
        {c: _cast_value(col(quote_identifier(c)), dtype) for c, dtype in dtypes.items()}
    )


def _cast_value(value: Column, dtype: str) -> Column:
    sql_type = STORAGE_TYPES.get(dtype, dtype)
    return (
        trim(value).cast(sql_type)
        if dtype in ("decimal", "boolean")
        else parse_as(value, sql_type)
    )
