"""Drill-down and trend queries for fraud metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import drilldowns, trends
from swipelake.plans import extracts
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import silver, table, create_temp_lake


def fraud_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cube over the five mart dimensions."""
    return extracts.build_cube(
        spark, create_temp_lake(spark, data_dir, silver="card_transactions")
    )


FRAUD_CUBE_SQL = f"""
    SELECT grouping({sql.DIMENSIONS})::INT AS rolled_up, {sql.DIMENSIONS}, {sql.MART_COUNTS}, {sql.FRAUD_RATE}
    FROM {sql.SILVER} GROUP BY CUBE ({sql.DIMENSIONS}) HAVING count(*) > 0"""


def fraud_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fraud counts, losses and affected cards by state, city and ZIP code."""
    return drilldowns.location_rollup(table(spark, data_dir))


FRAUD_LOCATION_ROLLUP_SQL = f"""
    SELECT CASE grouping(state, city, zip)
            WHEN 0 THEN 'zip' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END AS area_level,
        state, city, zip, {sql.TRANSACTION_AND_FRAUD_COUNTS}, {sql.FRAUD_AMOUNT},
        count(DISTINCT cc_num) AS cards,
        count(DISTINCT cc_num) FILTER (is_fraud = 1) AS cards_hit
    FROM card_transactions GROUP BY ROLLUP (state, city, zip)"""


def fraud_by_age_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the age mart by the cardholder's actual age on the purchase date."""
    return drilldowns.by_age_at_purchase(silver(spark, data_dir))


FRAUD_BY_AGE_AT_PURCHASE_SQL = f"""
    SELECT age_group,
        CASE WHEN years IS NULL OR years < 0 THEN 'unknown' WHEN years < 18 THEN 'under 18'
            WHEN years < 25 THEN '18-24' WHEN years < 35 THEN '25-34'
            WHEN years < 50 THEN '35-49' ELSE '50+' END AS purchase_age_group,
        {sql.MART_COUNTS}, {sql.FRAUD_RATE}
    FROM (
        SELECT *, (strftime(ts, '%Y%m%d')::INT
            - strftime({sql.try_parse("dob", "date")}, '%Y%m%d')::INT) / 10000 AS years
        FROM {sql.SILVER})
    GROUP BY age_group, purchase_age_group"""


def fraud_by_amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and losses by amount decile within each category."""
    return drilldowns.by_amount_decile(table(spark, data_dir))


FRAUD_BY_AMOUNT_DECILE_SQL = f"""
    SELECT category, decile, min(amt) AS min_amount, max(amt) AS max_amount, {sql.TRANSACTION_AND_FRAUD_COUNTS},
        {sql.FRAUD_AMOUNT}, frauds / transactions AS fraud_rate
    FROM (
        SELECT *, (10 * (rank() OVER (PARTITION BY category ORDER BY amt) - 1)
            // count(*) OVER (PARTITION BY category) + 1)::INT AS decile
        FROM card_transactions WHERE isfinite(amt))
    GROUP BY category, decile"""


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics per category, with the current and previous rolling 7-day fraud rates."""
    return trends.daily_trend(silver(spark, data_dir))


def _lookback_rate_sql(min_days_ago: int, max_days_ago: int) -> str:
    return f"""(
        SELECT sum(past.frauds) / sum(past.transactions) FROM days past
        WHERE past.category IS NOT DISTINCT FROM days.category
            AND days.transaction_date - past.transaction_date BETWEEN {min_days_ago} AND {max_days_ago})"""


DAILY_FRAUD_TREND_SQL = f"""
    WITH days AS (
        SELECT category, ts::DATE AS transaction_date, {sql.TRANSACTION_AND_FRAUD_COUNTS}, {sql.FRAUD_AMOUNT}
        FROM {sql.SILVER} WHERE ts IS NOT NULL GROUP BY category, transaction_date)
    SELECT *, {_lookback_rate_sql(0, 6)} AS rate_7d, {_lookback_rate_sql(7, 13)} AS previous_rate_7d FROM days"""


def fraud_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a state's fraud rate spiked relative to the previous four weeks."""
    return trends.fraud_spikes(silver(spark, data_dir))


FRAUD_SPIKES_SQL = f"""
    WITH days AS (
        SELECT state, ts::DATE AS transaction_date, {sql.TRANSACTION_AND_FRAUD_COUNTS}
        FROM {sql.SILVER} GROUP BY state, transaction_date),
    compared AS (
        SELECT days.*, sum(past.transactions)::BIGINT AS baseline_transactions,
            sum(past.frauds)::BIGINT AS baseline_frauds
        FROM days JOIN days past ON past.state = days.state
            AND days.transaction_date - past.transaction_date BETWEEN 1 AND 28
        GROUP BY ALL)
    SELECT *, transactions * baseline_frauds / baseline_transactions AS expected_frauds
    FROM compared
    WHERE frauds >= 3 AND frauds * baseline_transactions > 3 * baseline_frauds * transactions"""
