"""Schema inference and validation for archived CSV exports, stored as one row per numbered line."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from swipelake.functions.csv_text import (
    parse_header,
    is_blank,
    is_well_quoted,
    split_fields,
)
from swipelake.functions.inference import common_type, narrowest_type
from swipelake.functions.parsing import parse_as
from swipelake.scaling.hints import evaluate_once
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.staging import Staged, stage
from swipelake.schema import BRONZE_COLUMNS, NUMBER_COLUMNS
from swipelake.sources.csv_archive import FILE_KEYS
from swipelake.sources.csv_files import map_header_to_bronze

# Limit on distinct column names across all files. More suggests data rows are read as headers.
MAX_COLUMNS = 2_000


def _extract_headers(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*FILE_KEYS).agg(
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("header"),
    )


def _parse_records(lines: DataFrame, headers: Staged) -> DataFrame:
    """Join non-blank data lines to their file's header and split them into ``fields``."""
    lines_with_header = lookup_join(
        lines.filter(~is_blank(col("line_text"))), headers, FILE_KEYS, row_id="line_no"
    )
    records = lines_with_header.filter(col("line_no") > col("header_no"))
    return evaluate_once(
        records.withColumn("fields", split_fields(col("line_text"))), "fields"
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return the name, narrowest type and non-empty value count of each column in each file.

    Inference uses every value, so one bad value widens the type. Empty columns default to string.
    """
    headers = stage(_extract_headers(lines))
    values = _parse_records(lines, headers).select(
        *FILE_KEYS, posexplode("fields").alias("field_position", "value")
    )
    column_stats = (
        values.filter(col("value") != "")
        .withColumn("kind", narrowest_type(col("value")))
        .groupBy(*FILE_KEYS, "field_position")
        .agg(
            common_type(col("kind")).alias("inferred_type"),
            count("*").alias("filled_values"),
        )
    )
    header_columns = headers.frame.select(
        *FILE_KEYS,
        posexplode(parse_header(col("header"))).alias("field_position", "column_name"),
    )
    return header_columns.join(
        column_stats, [*FILE_KEYS, "field_position"], "left"
    ).select(
        *FILE_KEYS,
        "field_position",
        "column_name",
        coalesce("inferred_type", lit("string")).alias("inferred_type"),
        coalesce("filled_values", lit(0)).alias("filled_values"),
    )


def split_valid_and_malformed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into typed bronze rows and malformed lines with a rejection ``reason``.

    The reason is the first of ``repeated_header``, ``bad_quoting``, ``too_few_fields``,
    ``too_many_fields`` and ``bad_number`` that applies. Data quality checks on the values are
    handled by :func:`swipelake.operators.quality.validate`.
    """
    headers, columns = _resolve_header_positions(lines)
    raw_fields = {
        name: get("fields", get("positions", index))
        for index, name in enumerate(columns)
    }
    numeric_fields = struct(
        *(
            parse_as(raw_fields[name], dtype).alias(name)
            for name, dtype in NUMBER_COLUMNS.items()
        )
    )
    parsed = evaluate_once(
        _parse_records(lines, headers).withColumn("numbers", numeric_fields), "numbers"
    )
    validated = evaluate_once(
        parsed.withColumn("reason", _rejection_reason(raw_fields)), "reason"
    )

    def get_typed_column(name: str) -> Column:
        if name in NUMBER_COLUMNS:
            return col("numbers")[name].alias(name)
        return when(raw_fields[name] != "", raw_fields[name]).alias(name)

    is_valid = col("reason").isNull()
    return (
        validated.filter(is_valid).select(*map(get_typed_column, columns), *FILE_KEYS),
        validated.filter(~is_valid).select(
            *FILE_KEYS, "line_no", "reason", "line_text"
        ),
    )


def _resolve_header_positions(lines: DataFrame) -> tuple[Staged, list[str]]:
    """Return the headers with each bronze column's field index, and the columns of all files."""
    with stage(
        _extract_headers(lines).withColumn("names", map_header_to_bronze(col("header")))
    ) as headers:
        distinct_names = headers.frame.select(explode("names")).distinct()
        header_names = {name for (name,) in distinct_names.take(MAX_COLUMNS + 1)}
        if len(header_names) > MAX_COLUMNS:
            raise ValueError(
                f"the files name over {MAX_COLUMNS} columns; do some lack a header?"
            )
        columns = [*BRONZE_COLUMNS, *sorted(header_names - set(BRONZE_COLUMNS))]
        positions = transform(
            lit(columns), lambda name: array_position("names", name).cast("int") - 1
        )
        resolved = headers.frame.withColumns(
            {"positions": positions, "width": size("names")}
        )
        return stage(resolved.drop("names")), columns


def _rejection_reason(raw_fields: Mapping[str, Column]) -> Column:
    line = col("line_text")
    parse_failures = (
        (raw_fields[name] != "") & col("numbers")[name].isNull()
        for name in NUMBER_COLUMNS
    )
    return (
        when(line == col("header"), "repeated_header")
        .when(~is_well_quoted(line), "bad_quoting")
        .when(size("fields") < col("width"), "too_few_fields")
        .when(size("fields") > col("width"), "too_many_fields")
        .when(reduce(operator.or_, parse_failures), "bad_number")
    )
