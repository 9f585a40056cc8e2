"""Builders for test DataFrames and data lakes. All cards, merchants and places are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from swipelake.operators.features import enrich
from swipelake.schema import BRONZE_COLUMNS, FEED_COLUMNS, to_ddl
from swipelake.settings import Settings, WarehouseSettings
from swipelake.sources import rewrite
from swipelake.sources.parquet import replace_layer

RUN_DATE = date(2024, 12, 31)
NOON = datetime(2024, 5, 1, 12)

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_TRANSACTION = {
    "trans_date_trans_time": str(NOON),
    "cc_num": 9900000000000001,
    "merchant": "Alder and Birch",
    "category": "grocery",
    "amt": 10.0,
    "city": "Larkfield",
    "state": "MA",
    "zip": "01234",
    "lat": 42.0,
    "long": -72.0,
    "merch_lat": 42.01,
    "merch_long": -72.01,
    "unix_time": 1714564800,
    "dob": "1990-06-15",
    "is_fraud": 0,
    "memo": None,
}


def make_arrow_table(rows: Iterable[Mapping], columns: Mapping[str, str]) -> pa.Table:
    """Build an Arrow table from rows and a mapping of column names to Spark types."""
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(rows), schema)


def frame(
    spark: SparkSession, rows: Iterable[Mapping], columns: Mapping[str, str]
) -> DataFrame:
    """Build a DataFrame from rows given as mappings."""
    return spark.createDataFrame(make_arrow_table(rows, columns), to_ddl(columns))


def make_df(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    """Build a DataFrame from tuples, with the schema given as ``name="type"`` arguments."""
    return frame(spark, (dict(zip(columns, row)) for row in rows), columns)


def at(**offset: float) -> dict[str, str]:
    """Return an override that sets the transaction time to :data:`NOON` plus ``offset``."""
    return {"trans_date_trans_time": str(NOON + timedelta(**offset))}


def bronze(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build one default bronze transaction per mapping of overrides, with ids starting at 1."""
    rows = (
        {**DEFAULT_TRANSACTION, "trans_id": trans_id, **overrides}
        for trans_id, overrides in enumerate(changes, 1)
    )
    return frame(spark, rows, BRONZE_COLUMNS)


def silver(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build transactions with :func:`bronze` and add the feature columns."""
    return enrich(bronze(spark, *changes), RUN_DATE)


def make_message(
    message_id: int, trans_id: int, change_type: str = "new", **changes: object
) -> dict:
    """Build a change feed message, received at noon, for a default transaction with overrides."""
    envelope = {
        "message_id": message_id,
        "received_at": NOON,
        "change_type": change_type,
    }
    return {**DEFAULT_TRANSACTION, **envelope, "trans_id": trans_id, **changes}


def feed(spark: SparkSession, *messages: Mapping) -> DataFrame:
    """Build a change feed DataFrame from messages."""
    return frame(spark, messages, FEED_COLUMNS)


def values(rows: DataFrame, *column_names: str, by: str = "trans_id") -> list:
    """Collect one column as a list, or several as a list of tuples, ordered by column ``by``."""
    collected = rows.orderBy(by).select(*column_names).collect()
    return [row[0] if len(column_names) == 1 else tuple(row) for row in collected]


def make_lake_settings(base_dir: Path) -> Settings:
    """Build settings for a lake in ``base_dir`` with a unique warehouse namespace."""
    return Settings(
        root=str(base_dir / "lake"),
        inputs={"train": str(base_dir / "train"), "test": str(base_dir / "test")},
        run_date=RUN_DATE,
        warehouse=WarehouseSettings(namespace=f"test_{uuid4().hex}"),
    )


def write_csv(path: str | Path, *changes: Mapping) -> None:
    """Write a CSV file with one default transaction per mapping of overrides."""
    rows = [
        {**DEFAULT_TRANSACTION, "trans_id": trans_id, **overrides}
        for trans_id, overrides in enumerate(changes, 1)
    ]
    lines = [",".join(BRONZE_COLUMNS)]
    for row in rows:
        fields = (
            "" if row[name] is None else str(row[name]) for name in BRONZE_COLUMNS
        )
        lines.append(",".join(fields))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("\n".join(lines))


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session options, restoring them on exit."""
    original_values = {option: spark.conf.get(option, None) for option in options}
    for option, value in options.items():
        spark.conf.set(option, value)
    try:
        yield
    finally:
        for option, value in original_values.items():
            if value is None:
                spark.conf.unset(option)
            else:
                spark.conf.set(option, value)


@contextmanager
def inject_failure(
    owner: type, method: str, afterwards: bool = False
) -> Iterator[None]:
    """Patch a method to raise, optionally after running it, and assert that the block fails."""
    original_method = getattr(owner, method)

    def failing_method(*args: object, **options: object) -> None:
        if afterwards:
            original_method(*args, **options)
        raise OSError("made-up crash")

    with mock.patch.object(owner, method, failing_method), pytest.raises(
        Exception, match="made-up crash"
    ):
        yield


@contextmanager
def inject_failure_during_swap() -> Iterator[None]:
    """Fail a rewrite between deleting old files and writing new ones, and assert that it raises."""

    def failing_replace_layer(rows: DataFrame, path: str) -> None:
        replace_layer(
            rows.select(raise_error("made-up crash").cast("int").alias("x")), path
        )

    with mock.patch.object(rewrite, "replace_layer", failing_replace_layer):
        with pytest.raises(Exception, match="made-up crash"):
            yield
