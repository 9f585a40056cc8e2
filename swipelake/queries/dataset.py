"""Helpers to read the exported input tables and create a temporary lake for query output."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators.features import enrich
from swipelake.scaling.staging import scratch_folder
from swipelake.schema import BRONZE_COLUMNS, CSV_LINE_COLUMNS, FEED_COLUMNS, to_ddl
from swipelake.settings import Settings, WarehouseSettings
from swipelake.sources.files import LakePath
from swipelake.sources.parquet import read_layer

RUN_DATE = date(2024, 12, 31)

TABLES = {
    "card_transactions": BRONZE_COLUMNS,
    "holdout_transactions": BRONZE_COLUMNS,
    "untyped_transactions": {
        **dict.fromkeys(BRONZE_COLUMNS, "string"),
        "trans_id": "bigint",
    },
    "transaction_csv_lines": CSV_LINE_COLUMNS,
    "transaction_feed": FEED_COLUMNS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of one of the :data:`TABLES`."""
    return f"{data_dir}/{name}.parquet"


def table(
    spark: SparkSession, data_dir: str, name: str = "card_transactions"
) -> DataFrame:
    """Read one of the :data:`TABLES` with its declared schema."""
    return read_layer(spark, table_path(data_dir, name), to_ddl(TABLES[name]))


def silver(
    spark: SparkSession, data_dir: str, name: str = "card_transactions"
) -> DataFrame:
    """Read a transactions table and add the silver features. Spark prunes any that are unused."""
    return enrich(table(spark, data_dir, name), RUN_DATE)


def create_temp_lake(spark: SparkSession, data_dir: str, **tables: str) -> Settings:
    """Return settings for an empty temporary lake; ``tables`` maps its folders to input tables."""
    return Settings(
        root=scratch_folder(spark, "lake").absolute(),
        folders={
            folder: LakePath(spark, table_path(data_dir, name)).absolute()
            for folder, name in tables.items()
        },
        run_date=RUN_DATE,
        warehouse=WarehouseSettings(namespace=f"trial_{uuid4().hex}"),
    )
