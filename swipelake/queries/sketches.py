"""Approximate queries based on sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import sketches
from swipelake.plans import extracts
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import table, create_temp_lake


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active and defrauded cards by state and month from stored sketches."""
    settings = create_temp_lake(spark, data_dir, silver="card_transactions")
    return sketches.estimate_distinct_cards(
        extracts.build_card_sketches(spark, settings)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles for legitimate and fraudulent transactions in each category."""
    return sketches.amount_quantiles(table(spark, data_dir))


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: merchants with at least 0.5% of all transactions or of all frauds."""
    return sketches.find_frequent_merchants(table(spark, data_dir))


APPROX_HEAVY_MERCHANTS_SQL = f"""
    WITH counts AS (
        SELECT unnest(['all', 'fraud']) AS population, merchant,
            unnest([count(*), {sql.FRAUD_COUNT}]) AS estimated_transactions
        FROM card_transactions WHERE merchant IS NOT NULL GROUP BY merchant)
    SELECT *, sum(estimated_transactions) OVER (PARTITION BY population)::BIGINT AS population_size
    FROM counts WHERE estimated_transactions > 0
    QUALIFY 200 * estimated_transactions >= population_size"""


def sampled_mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the category mart from a stored sample of the silver layer."""
    settings = create_temp_lake(spark, data_dir, silver="card_transactions")
    return sketches.preview_category_mart(extracts.build_sample(spark, settings))
