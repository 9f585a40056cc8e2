"""Compute, write, publish and query the five fraud marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import marts
from swipelake.plans import layers, star_schema
from swipelake.plans.refresh import refresh
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import silver, table, create_temp_lake
from swipelake.queries.ingestion import create_lake_with_csv_files
from swipelake.schema import DISTANCE, TIME
from swipelake.settings import Settings
from swipelake.sources.warehouse import Warehouse


def create_lake_with_gold(
    spark: SparkSession, data_dir: str, **tables: str
) -> Settings:
    """Create a temporary lake with the training export as bronze and write its gold marts."""
    settings = create_temp_lake(spark, data_dir, bronze="card_transactions", **tables)
    layers.write_marts(spark, settings, silver(spark, data_dir))
    return settings


def fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall fraud rate, which each mart breaks down by one dimension."""
    return marts.fraud_summary(table(spark, data_dir))


FRAUD_RATE_SQL = f"SELECT {sql.MART_COUNTS}, {sql.FRAUD_RATE} FROM card_transactions"


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and mean amount by merchant category."""
    return marts.by_category(table(spark, data_dir))


FRAUD_BY_CATEGORY_SQL = f"""
    SELECT category, {sql.MART_COUNTS}, avg(amt) AS avg_amount, {sql.FRAUD_RATE}
    FROM card_transactions GROUP BY category"""


def fraud_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by cardholder state of residence."""
    return marts.by_state(table(spark, data_dir))


FRAUD_BY_STATE_SQL = f"SELECT state, {sql.MART_COUNTS}, {sql.FRAUD_RATE} FROM card_transactions GROUP BY state"


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by hour of day."""
    return marts.by_hour(silver(spark, data_dir))


FRAUD_BY_HOUR_SQL = f"""
    SELECT transaction_hour, {sql.MART_COUNTS}, {sql.FRAUD_RATE} FROM {sql.SILVER} GROUP BY transaction_hour"""


def fraud_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by cardholder age group."""
    return marts.by_age_group(silver(spark, data_dir))


FRAUD_BY_AGE_GROUP_SQL = f"""
    SELECT age_group, {sql.MART_COUNTS}, {sql.FRAUD_RATE} FROM {sql.SILVER} GROUP BY age_group"""


def fraud_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by distance between the cardholder's home and the merchant."""
    return marts.by_distance(silver(spark, data_dir))


FRAUD_BY_DISTANCE_SQL = f"""
    SELECT distance_bucket, {sql.MART_COUNTS}, {sql.FRAUD_RATE} FROM {sql.SILVER} GROUP BY distance_bucket"""


def mart_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five gold marts without materializing silver and return their union."""
    return marts.stack_marts(
        layers.read_gold(spark, create_lake_with_gold(spark, data_dir))
    )


MART_SINK_SQL = sql.stacked_marts("card_transactions")


def gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver and gold jobs and return the union of the five gold marts."""
    settings = create_temp_lake(spark, data_dir, bronze="card_transactions")
    layers.build_silver(spark, settings)
    layers.build_gold(spark, settings)
    return marts.stack_marts(layers.read_gold(spark, settings))


GOLD_MARTS_SQL = sql.stacked_marts("card_transactions")


def warehouse_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state mart to a warehouse table and read it back."""
    warehouse = Warehouse(spark, create_temp_lake(spark, data_dir))
    warehouse.ensure_namespace()
    warehouse.replace_table("fraud_by_state", marts.by_state(table(spark, data_dir)))
    return warehouse.read_table("fraud_by_state")


WAREHOUSE_SINK_SQL = FRAUD_BY_STATE_SQL


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold marts and return the union of the five warehouse tables."""
    settings = create_lake_with_gold(spark, data_dir)
    layers.publish(spark, settings)
    published_df = marts.stack_marts(layers.read_warehouse_tables(spark, settings))
    return published_df.withColumnRenamed("mart", "table_name")


PUBLISH_MARTS_SQL = (
    f"SELECT mart AS table_name, * EXCLUDE (mart) FROM ({GOLD_MARTS_SQL})"
)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the training files and return the union of the warehouse marts."""
    settings = create_lake_with_csv_files(spark, data_dir, "train")
    refresh(spark, settings)
    return marts.stack_marts(layers.read_warehouse_tables(spark, settings))


FULL_REFRESH_SQL = sql.stacked_marts(sql.TRAINING_BRONZE)

RISKIEST_STATES = """
    SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC, state) AS INT) AS rate_rank, *
    FROM (
        SELECT * FROM fraud_by_state
        WHERE state IS NOT NULL AND fraud_rate IS NOT NULL
        ORDER BY fraud_rate DESC, state
        LIMIT 5)"""


def mart_sql(
    spark: SparkSession, data_dir: str, question: str = RISKIEST_STATES
) -> DataFrame:
    """Run ad hoc SQL on the gold marts; by default, return the top five states by fraud rate."""
    stored_marts = layers.read_gold(spark, create_lake_with_gold(spark, data_dir))
    return marts.query_marts(spark, stored_marts, question)


RISKIEST_STATES_SQL = f"WITH fraud_by_state AS ({FRAUD_BY_STATE_SQL}) {RISKIEST_STATES}"


_DIMENSION_COLUMNS = ("cc_num", "dob", "city", "state", "zip", "merchant", "category")
_FACT_COLUMNS = (TIME, "amt", DISTANCE, "is_fraud")


def warehouse_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each split into the star schema and return the facts joined to their dimensions."""
    source_tables = {"silver": "card_transactions", "holdout": "holdout_transactions"}
    settings = create_temp_lake(spark, data_dir, **source_tables)
    for split in star_schema.SPLIT_FOLDERS:
        star_schema.publish_star_schema(spark, settings, split)
    return star_schema.read_star_schema(spark, settings).select(
        "split",
        "trans_id",
        "cardholder_key",
        "merchant_key",
        *_DIMENSION_COLUMNS,
        *_FACT_COLUMNS,
    )


# The warehouse_star_schema result without the surrogate keys, whose values are arbitrary.
FLAT_FACTS_SQL = " UNION ALL ".join(
    f"""SELECT '{split}' AS split, trans_id, {", ".join(_DIMENSION_COLUMNS + _FACT_COLUMNS)}
    FROM {sql.with_features(table_name)}"""
    for split, table_name in (
        ("train", "card_transactions"),
        ("test", "holdout_transactions"),
    )
)
