"""Document column expressions, and helpers for passing input columns through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitised_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def variant() -> Column:
    """Return a hash of ``text`` to distinguish rows with duplicate or null ids."""
    return xxhash64("text").alias("variant")


def is_held_out(num_folds: int = 5) -> Column:
    """Flag documents in the holdout fold, one of ``num_folds``. Null if ``doc_id`` is null."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def pack_row(frame: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return frame.select(struct("*").alias("row"), *columns)


def unpack_row(frame: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding or overwriting the given ``columns``."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return frame.select(row.alias("row")).select("row.*")
