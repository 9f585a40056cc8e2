"""Jobs that load CSV exports through bronze, silver and gold into the warehouse.

Each job fully overwrites its output, so reruns are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators.features import enrich
from swipelake.operators.marts import build_stacked_marts, unstack_marts
from swipelake.scaling.concurrent import map_concurrently
from swipelake.scaling.staging import stage
from swipelake.schema import MART_DIMENSIONS
from swipelake.settings import Settings
from swipelake.sources.csv_files import read_inferred, read_splits, read_transactions
from swipelake.sources.gold import GoldLayer
from swipelake.sources.parquet import read_layer, replace_layer
from swipelake.sources.warehouse import Warehouse


def build_bronze(spark: SparkSession, settings: Settings) -> DataFrame:
    """Load the ``train`` input into bronze, keeping every record."""
    reader = read_inferred if settings.infer_types else read_transactions
    return replace_layer(
        reader(spark, settings.input("train")), settings.folder("bronze")
    )


def build_bronze_splits(spark: SparkSession, settings: Settings) -> DataFrame:
    """Load all inputs into one bronze table partitioned by split."""
    inputs = {split: settings.input(split) for split in settings.inputs}
    df = read_splits(spark, inputs, infer=settings.infer_types)
    return replace_layer(df, settings.folder("bronze_splits"), partition_by="split")


def build_silver(spark: SparkSession, settings: Settings) -> DataFrame:
    """Enrich every bronze row with the five features and write the result to silver."""
    bronze = read_layer(spark, settings.folder("bronze"))
    return replace_layer(enrich(bronze, settings.run_date), settings.folder("silver"))


def read_silver(
    spark: SparkSession, settings: Settings, folder: str = "silver"
) -> DataFrame:
    """Read transactions from ``folder``, adding the feature columns if they are missing."""
    df = read_layer(spark, settings.folder(folder))
    return df if "customer_age" in df.columns else enrich(df, settings.run_date)


def build_gold(spark: SparkSession, settings: Settings) -> None:
    """Build the five marts from the silver layer."""
    write_marts(spark, settings, read_silver(spark, settings))


def write_marts(spark: SparkSession, settings: Settings, silver: DataFrame) -> None:
    """Rebuild the marts from ``silver``. All are materialized before any is overwritten."""
    with stage(build_stacked_marts(silver)) as stacked:
        GoldLayer(spark, settings.folder("gold")).replace(unstack_marts(stacked.frame))


def read_gold(spark: SparkSession, settings: Settings) -> dict[str, DataFrame]:
    """Read the five gold marts, keyed by name."""
    return GoldLayer(spark, settings.folder("gold")).read()


def publish(spark: SparkSession, settings: Settings) -> None:
    """Copy the five marts to warehouse tables. If gold is incomplete, no table is modified."""
    marts = read_gold(spark, settings)
    warehouse = Warehouse(spark, settings)
    warehouse.ensure_namespace()
    map_concurrently(
        spark, lambda name: warehouse.replace_table(name, marts[name]), marts
    )


def read_warehouse_tables(
    spark: SparkSession, settings: Settings
) -> dict[str, DataFrame]:
    """Read the five warehouse tables, keyed by name."""
    warehouse = Warehouse(spark, settings)
    return {name: warehouse.read_table(name) for name in MART_DIMENSIONS}
