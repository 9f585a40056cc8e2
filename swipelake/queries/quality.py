"""Queries for casting, validating, deduplicating and profiling the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swipelake.operators import profiling, quality
from swipelake.operators.marts import stack_marts
from swipelake.plans import cleaning, layers
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import silver, table, create_temp_lake
from swipelake.schema import BRONZE_COLUMNS, DISTANCE, TIME, TYPED_COLUMNS

_SPLIT_TABLES = {"train": "card_transactions", "test": "holdout_transactions"}


def standardize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the untyped export to its declared types and count cast failures per row."""
    return quality.standardize_types(table(spark, data_dir, "untyped_transactions"))


_CAST_FAILURE_COUNT = " + ".join(
    f"(text.{name} IS NOT NULL AND typed.{name} IS NULL)::INT" for name in TYPED_COLUMNS
)

STANDARDIZE_TYPES_SQL = f"""
    SELECT typed.*, {_CAST_FAILURE_COUNT} AS failed_values
    FROM {sql.STANDARDIZED} typed JOIN untyped_transactions text USING (trans_id)"""


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's validation result, read from the valid and quarantine outputs."""
    settings = create_temp_lake(spark, data_dir, bronze="card_transactions")
    valid_df, rejected_df = cleaning.validate_bronze(spark, settings)
    results_df = valid_df.withColumn("reasons", lit("")).unionByName(rejected_df)
    return results_df.select(
        "trans_id", (col("reasons") == "").alias("is_valid"), "reasons"
    )


VALIDATE_TRANSACTIONS_SQL = f"""
    SELECT trans_id, reasons = '' AS is_valid, reasons FROM {sql.with_failure_reasons("card_transactions")}"""


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly violation counts and rates for each data quality rule."""
    return quality.build_quality_scorecard(silver(spark, data_dir))


QUALITY_SCORECARD_SQL = f"""
    SELECT transaction_month, rule_name, count(*) AS transactions,
        count(*) FILTER (contains(reasons, rule_name)) AS breaches,
        breaches / transactions AS breach_rate,
        count(*) FILTER (reasons = rule_name) AS sole_breaches,
        count(*) FILTER (contains(reasons, rule_name) AND is_fraud = 1) AS frauds_affected
    FROM (
        SELECT coalesce(strftime(ts, '%Y-%m'), 'unknown') AS transaction_month, reasons, is_fraud,
            unnest(['time', 'amount', 'label', 'coordinates', 'dob']) AS rule_name
        FROM {sql.with_failure_reasons(sql.SILVER)})
    GROUP BY transaction_month, rule_name"""


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions and count how many times each appears in the export."""
    return quality.deduplicate(table(spark, data_dir))


_DEDUP_WINDOW = "(PARTITION BY cc_num, trans_date_trans_time, merchant, amt)"

DEDUPE_TRANSACTIONS_SQL = f"""
    SELECT *, count(*) OVER {_DEDUP_WINDOW} AS copies FROM card_transactions
    QUALIFY trans_id = min(trans_id) OVER {_DEDUP_WINDOW}"""


def clean_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the untyped export, rebuild the five marts and return their union."""
    settings = create_temp_lake(spark, data_dir, bronze="untyped_transactions")
    cleaning.clean_refresh(spark, settings)
    return stack_marts(layers.read_gold(spark, settings))


CLEAN_REFRESH_SQL = sql.stacked_marts(
    f"""(SELECT * FROM {sql.with_failure_reasons(sql.STANDARDIZED)} WHERE reasons = ''
        QUALIFY trans_id = min(trans_id) OVER {_DEDUP_WINDOW})"""
)


def refresh_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build clean silver from the training export with surrogate IDs independent of source IDs."""
    settings = create_temp_lake(spark, data_dir, bronze="card_transactions")
    cleaning.refresh_without_ids(spark, settings)
    return layers.read_silver(spark, settings, "clean_silver").select(
        *("trans_id", "cc_num", TIME, "merchant", "amt"),
        *("category", "state", "is_fraud", "customer_age", DISTANCE, "copies"),
    )


# The refresh_without_ids columns that do not depend on generated IDs or which duplicate is kept.
DISTINCT_VALID_TRANSACTIONS_SQL = f"""
    SELECT cc_num, transaction_timestamp, merchant, amt, max(is_fraud) AS is_fraud,
        count(*) AS copies
    FROM {sql.with_failure_reasons(sql.SILVER)} WHERE reasons = '' GROUP BY ALL"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts, ranges and lengths in the training and test exports."""
    return profiling.profile_columns(
        {
            split: table(spark, data_dir, name).drop("trans_id")
            for split, name in _SPLIT_TABLES.items()
        }
    )


def _profile_sql(split: str, column: str) -> str:
    is_string = BRONZE_COLUMNS[column] == "string"
    numeric_expr = (
        "NULL::DOUBLE" if is_string or column == "cc_num" else f"{column}::DOUBLE"
    )
    return f"""
        SELECT '{split}' AS split, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
            coalesce(max(alike), 0) AS top_count,
            min({numeric_expr}) FILTER (isfinite({numeric_expr})) AS min_value,
            max({numeric_expr}) FILTER (isfinite({numeric_expr})) AS max_value,
            {f"max(length({column}))" if is_string else "NULL"}::INT AS max_length
        FROM (
            SELECT {column}, count({column}) OVER (PARTITION BY {column}) AS alike
            FROM {_SPLIT_TABLES[split]})"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(split, column)
    for split in _SPLIT_TABLES
    for column in BRONZE_COLUMNS
    if column != "trans_id"
)


def split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train-to-test distribution drift with the population stability index (PSI)."""
    return profiling.split_drift(
        *(silver(spark, data_dir, name) for name in _SPLIT_TABLES.values())
    )


SPLIT_DRIFT_SQL = f"""
    WITH counts AS (
        SELECT mart, dimension_value, count(*) FILTER (split = 'train') AS train_rows,
            count(*) FILTER (split = 'test') AS test_rows
        FROM (
            SELECT *, 'train' AS split FROM {sql.explode_by_mart("card_transactions")}
            UNION ALL SELECT *, 'test' FROM {sql.explode_by_mart("holdout_transactions")})
        GROUP BY mart, dimension_value),
    shares AS (
        SELECT *,
            (train_rows + 0.5) / (sum(train_rows) OVER own + 0.5 * count(*) OVER own)
                AS train_share,
            (test_rows + 0.5) / (sum(test_rows) OVER own + 0.5 * count(*) OVER own)
                AS test_share
        FROM counts WINDOW own AS (PARTITION BY mart))
    SELECT *,
        sum((test_share - train_share) * ln(test_share / train_share)) OVER (PARTITION BY mart)
            AS psi
    FROM shares"""


def rate_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the train-to-test fraud rate change into mix and rate effects per mart group."""
    split_dfs = (silver(spark, data_dir, name) for name in _SPLIT_TABLES.values())
    return profiling.rate_change_attribution(*split_dfs)


def _shares_and_rates_sql(split: str) -> str:
    return f"""(
        SELECT [mart, dimension_value] AS mart_group, {sql.FRAUD_COUNT} / count(*) AS {split}_rate,
            count(*) / (SELECT count(*) FROM {_SPLIT_TABLES[split]}) AS share
        FROM {sql.explode_by_mart(_SPLIT_TABLES[split])} GROUP BY mart_group) AS {split}"""


RATE_CHANGE_ATTRIBUTION_SQL = f"""
    SELECT mart_group[1] AS mart, mart_group[2] AS dimension_value,
        coalesce(train.share, 0) AS train_share, coalesce(test.share, 0) AS test_share,
        train_rate, test_rate,
        (test_share - train_share) * list_avg([train_rate, test_rate]) AS mix_effect,
        coalesce(test_rate - train_rate, 0) * (train_share + test_share) / 2 AS rate_effect
    FROM {_shares_and_rates_sql("train")} FULL JOIN {_shares_and_rates_sql("test")} USING (mart_group)"""
