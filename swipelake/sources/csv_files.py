"""Read CSV exports whose column order and count vary between files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    from_csv,
    lit,
    map_from_arrays,
    transform,
)

from swipelake.functions.csv_text import (
    parse_header,
    is_blank,
    deduplicate_column_names,
)
from swipelake.functions.inference import cast_to_inferred_types
from swipelake.functions.parsing import parse_as
from swipelake.scaling.concurrent import map_concurrently
from swipelake.schema import BRONZE_COLUMNS, NUMBER_COLUMNS, to_ddl
from swipelake.sources.csv_headers import group_files_by_header
from swipelake.sources.parquet import create_empty_df

SOURCE_FILE = "source_file"

# Names reserved for columns added by the loaders. Source columns cannot keep these names.
_METADATA_COLUMNS = ("split", "file_id", "batch", SOURCE_FILE, "_metadata")

# Quotes inside a quoted field are escaped by doubling, and backslashes are literal.
_DIALECT = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def map_header_to_bronze(header: Column) -> Column:
    """Map each field of a header line to its bronze column name."""
    return deduplicate_column_names(
        parse_header(header), BRONZE_COLUMNS, _METADATA_COLUMNS
    )


def read_transactions(
    spark: SparkSession, paths: str | Sequence[str], with_source: bool = False
) -> DataFrame:
    """Read CSV files as bronze rows, one per non-blank line after the header.

    Spark applies an explicit schema by position, so files are grouped by header and each group is
    read with a schema in its own column order. Unparseable numbers and missing columns become
    null; extra columns are kept as strings. Large files are split across tasks.
    """
    group_dfs = [
        spark.read.options(
            header=group.has_header, recursiveFileLookup=True, **_DIALECT
        )
        .schema(_string_schema(group.names))
        .csv(group.paths)
        .withColumn(SOURCE_FILE, col("_metadata.file_path"))
        for group in group_files_by_header(spark, paths, map_header_to_bronze)
    ]
    empty_bronze_df = create_empty_df(
        spark, _string_schema((*BRONZE_COLUMNS, SOURCE_FILE))
    )
    transactions_df = _balanced_union([empty_bronze_df, *group_dfs]).withColumns(
        {name: parse_as(col(name), dtype) for name, dtype in NUMBER_COLUMNS.items()}
    )
    return transactions_df if with_source else transactions_df.drop(SOURCE_FILE)


def read_as_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV files without a predefined schema, as one string column per distinct header name.

    Blank lines and repeated header lines are skipped. If a header has duplicate column names, the
    first occurrence is used.
    """
    group_dfs = []
    for group in group_files_by_header(spark, paths, _normalize_header_names):
        line = col("value")
        positions = [str(position) for position in range(len(group.names))]
        fields = from_csv(line, _string_schema(positions), _DIALECT).alias("fields")
        position_by_name = {
            name: positions[group.names.index(name)] for name in group.names
        }
        group_dfs.append(
            spark.read.text(group.paths, recursiveFileLookup=True)
            .filter(~is_blank(line) & (line != group.header))
            .select(fields)
            .select(
                *(
                    col("fields")[position].alias(name)
                    for name, position in position_by_name.items()
                )
            )
        )
    return _balanced_union([spark.range(0).limit(0).select(), *group_dfs])


def read_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files with :func:`read_as_text` and infer each column's type from its values.

    Use this for exports with an unknown schema. It takes two passes, a single malformed value
    leaves a column as a string, and postal codes can lose their leading zeros.
    """
    return _cast_to_inferred_types(read_as_text(spark, paths))


def read_splits(
    spark: SparkSession, inputs: Mapping[str, str], infer: bool = False
) -> DataFrame:
    """Read and union named inputs, recording each input's name in the ``split`` column.

    With ``infer``, the schema is inferred across all inputs, as in :func:`read_inferred`.
    """
    if not inputs:
        raise ValueError("there are no inputs to read")
    read_fn = read_as_text if infer else read_transactions

    def read_split(split: str) -> DataFrame:
        return read_fn(spark, inputs[split]).withColumn("split", lit(split))

    combined_df = _balanced_union(map_concurrently(spark, read_split, inputs))
    return _cast_to_inferred_types(combined_df) if infer else combined_df


def _string_schema(columns: Sequence[str]) -> str:
    return to_ddl(dict.fromkeys(columns, "string"))


def _normalize_header_names(header: Column) -> Column:
    """Like :func:`map_header_to_bronze`, but duplicate names map to the same column name."""
    names = parse_header(header)
    distinct_names = array_distinct(names)
    name_mapping = map_from_arrays(
        distinct_names, deduplicate_column_names(distinct_names, (), ["split"])
    )
    return transform(names, lambda name: name_mapping[name])


def _cast_to_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast every column except ``split`` to its inferred type.

    A table cannot be written without data columns, so add null bronze columns if there are none.
    """
    data_cols = [name for name in raw_df.columns if name != "split"]
    if not data_cols:
        return raw_df.withColumns(
            dict.fromkeys(BRONZE_COLUMNS, lit(None).cast("string"))
        )
    return cast_to_inferred_types(raw_df, data_cols)


def _balanced_union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree. Chaining would reanalyse the whole plan at each step."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return _balanced_union(dfs[:middle]).unionByName(
        _balanced_union(dfs[middle:]), allowMissingColumns=True
    )
