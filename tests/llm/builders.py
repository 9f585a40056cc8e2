"""Builders for small test corpora. All texts, hosts and labels are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import assert_same_rows

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "variant",
    "name",
    "level",
    "kept",
    "other",
    "score",
    "toxic",
    "ids",
    "copy",
    "draw",
    "identity",
    "first",
    "removed",
    "component_id",
    "vector",
    "host",
    "_salt",
    "a.b",
)


def rows(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_documents_with_ids(
    spark: SparkSession, data: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs."""
    return rows(spark, "doc_id long, text string", data)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in :data:`CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def words(rng: random.Random, count: int, vocabulary: int = 10**6) -> list[str]:
    """Generate ``count`` random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def assert_agrees_with_sql(actual: DataFrame, sql: str, docs: DataFrame) -> None:
    """Assert that columns and rows match ``sql`` run in DuckDB with ``docs`` as ``documents``."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())
