"""Queries that audit the change feed and apply it to silver and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from swipelake.functions.measures import is_fraud
from swipelake.operators import feed_audit
from swipelake.operators.history import AS_OF
from swipelake.operators.marts import MART_KEYS, MEASURES, stack_marts
from swipelake.plans.backfill import MONTH, backfill, build_monthly_silver
from swipelake.plans.extracts import build_mart_history
from swipelake.plans.incremental import FeedTarget, IncrementalGold, MergedSilver
from swipelake.plans.layers import read_gold
from swipelake.plans.reports import REPORTS
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import silver, table, create_temp_lake
from swipelake.queries.marts import GOLD_MARTS_SQL, create_lake_with_gold
from swipelake.scaling.staging import stage
from swipelake.sources.feed import split_feed_into_batches
from swipelake.sources.parquet import read_layer


def _merge_feed_batches(
    spark: SparkSession, data_dir: str, target: FeedTarget, num_batches: int
) -> None:
    target.start_from(silver(spark, data_dir))
    for batch_df in split_feed_into_batches(
        table(spark, data_dir, "transaction_feed"), num_batches
    ):
        target.merge(batch_df)


def silver_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Merge the feed into silver in ``num_batches`` batches and return the resulting table."""
    merged_silver = MergedSilver(spark, create_temp_lake(spark, data_dir))
    _merge_feed_batches(spark, data_dir, merged_silver, num_batches)
    return merged_silver.read()


SILVER_UPSERT_SQL = f"""
    SELECT * EXCLUDE (last_message_id), last_message_id
    FROM {sql.with_features(sql.CURRENT_TRANSACTIONS)}"""


def gold_incremental(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Apply the feed to gold in ``num_batches`` batches and return the stacked marts."""
    settings = create_temp_lake(spark, data_dir)
    _merge_feed_batches(spark, data_dir, IncrementalGold(spark, settings), num_batches)
    return stack_marts(read_gold(spark, settings))


GOLD_INCREMENTAL_SQL = sql.stacked_marts(sql.CURRENT_TRANSACTIONS)


def silver_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-partitioned silver from the feed and summarize the changes per partition."""
    settings = create_temp_lake(
        spark, data_dir, silver="card_transactions", changes="transaction_feed"
    )
    monthly_silver = build_monthly_silver(spark, settings)
    counts_before = stage(
        monthly_silver.groupBy(MONTH).agg(count("*").alias("rows_before"))
    ).frame
    rewritten_months = backfill(spark, settings)
    counts_after = (
        read_layer(
            spark, settings.folder("monthly_silver"), f"is_fraud int, {MONTH} string"
        )
        .groupBy(MONTH)
        .agg(count("*").alias("rows_after"), count_if(is_fraud()).alias("frauds_after"))
    )
    count_cols = ["rows_before", "rows_after", "frauds_after"]
    summary_df = counts_before.join(counts_after, MONTH, "full").fillna(0, count_cols)
    return summary_df.select(
        MONTH, col(MONTH).isin(rewritten_months).alias("rewritten"), *count_cols
    )


_MONTH = "coalesce(strftime(ts, '%Y-%m'), 'unknown')"

SILVER_MONTH_BACKFILL_SQL = f"""
    SELECT transaction_month,
        bool_or(trans_id IN (SELECT trans_id FROM transaction_feed)) AS rewritten,
        count(*) FILTER (NOT is_after) AS rows_before,
        count(*) FILTER (is_after) AS rows_after,
        count(*) FILTER (is_after AND is_fraud = 1) AS frauds_after
    FROM (
        SELECT {_MONTH} AS transaction_month, trans_id, is_fraud, false AS is_after
        FROM {sql.SILVER}
        UNION ALL
        SELECT {_MONTH}, trans_id, is_fraud, true FROM {sql.with_features_and_bands(sql.CURRENT_TRANSACTIONS)})
    GROUP BY transaction_month"""


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published marts against marts recomputed with the feed applied."""
    settings = create_lake_with_gold(spark, data_dir, changes="transaction_feed")
    return REPORTS["mart_reconciliation"].compute(spark, settings)


MART_RECONCILIATION_SQL = f"""
    SELECT coalesce(old.mart, new.mart) AS mart,
        coalesce(old.dimension_value, new.dimension_value) AS dimension_value,
        old.total_transactions AS published_transactions,
        old.fraud_transactions AS published_frauds,
        new.total_transactions AS current_transactions,
        new.fraud_transactions AS current_frauds,
        new.fraud_rate - old.fraud_rate AS rate_change,
        CASE WHEN old.mart IS NULL THEN 'added'
            WHEN new.mart IS NULL THEN 'removed'
            WHEN published_transactions = current_transactions
                AND published_frauds IS NOT DISTINCT FROM current_frauds THEN 'same'
            ELSE 'changed' END AS status
    FROM ({GOLD_MARTS_SQL}) old FULL JOIN ({GOLD_INCREMENTAL_SQL}) new
        ON old.mart = new.mart AND old.dimension_value IS NOT DISTINCT FROM new.dimension_value"""


def mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of the five stacked marts for each day of the feed."""
    settings = create_temp_lake(
        spark, data_dir, silver="card_transactions", feed="transaction_feed"
    )
    return build_mart_history(spark, settings).select(AS_OF, *MART_KEYS, *MEASURES)


_TRANSACTIONS_BY_DATE = f"""(
    WITH dates AS (SELECT DISTINCT received_at::DATE AS as_of_date FROM transaction_feed)
    SELECT *
    FROM dates JOIN (
        SELECT DISTINCT * FROM transaction_feed UNION ALL BY NAME FROM card_transactions)
        ON received_at IS NULL OR received_at::DATE <= as_of_date
    QUALIFY change_type IS DISTINCT FROM 'void' AND message_id
        IS NOT DISTINCT FROM max(message_id) OVER (PARTITION BY as_of_date, trans_id))"""

MART_HISTORY_SQL = sql.stacked_marts(_TRANSACTIONS_BY_DATE, by=[AS_OF])


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's daily message counts, redeliveries and delivery lag."""
    return feed_audit.feed_health(table(spark, data_dir, "transaction_feed"))


FEED_HEALTH_SQL = f"""
    WITH deliveries AS (
        SELECT *, row_number() OVER (PARTITION BY message_id) = 1 AS is_first,
            is_first AND change_type = 'new' AS is_new,
            (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag,
            coalesce(abs(lag) <= 86400, false) AS on_time
        FROM {sql.with_features_and_bands("transaction_feed")})
    SELECT received_at::DATE AS received_date, count(*) FILTER (is_first) AS messages,
        count(*) FILTER (NOT is_first) AS redeliveries,
        count(*) FILTER (is_new) AS new_transactions,
        count(*) FILTER (is_first AND change_type = 'correction') AS corrections,
        count(*) FILTER (is_first AND change_type = 'void') AS voids,
        count(*) FILTER (is_new AND NOT on_time) AS untimely,
        avg(lag) FILTER (is_new AND on_time) AS mean_lag_seconds,
        max(lag) FILTER (is_new AND on_time) AS max_lag_seconds
    FROM deliveries GROUP BY received_date"""


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of the feed's fraud labels by days since transaction receipt."""
    return feed_audit.label_maturity(table(spark, data_dir, "transaction_feed"))


LABEL_MATURITY_SQL = f"""
    WITH waits AS (
        SELECT trans_id,
            epoch_us(min(received_at) FILTER (is_fraud = 1 AND change_type <> 'void'))
                - epoch_us(min(received_at) FILTER (change_type = 'new')) AS micros
        FROM transaction_feed GROUP BY trans_id HAVING micros IS NOT NULL)
    SELECT ceil(greatest(micros, 0) / 86400e6)::INT AS days_after_receipt, count(*) AS frauds,
        {sql.FRAUD_AMOUNT},
        sum(frauds) OVER (ORDER BY days_after_receipt) / sum(frauds) OVER () AS known_share
    FROM {sql.LATEST_MESSAGES} JOIN waits USING (trans_id)
    WHERE is_fraud = 1 AND change_type <> 'void' GROUP BY days_after_receipt"""


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the feed's corrections change, null out or populate each column."""
    feed = table(spark, data_dir, "transaction_feed")
    return feed_audit.correction_audit(table(spark, data_dir), feed)


_CORRECTION_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS corrections,
        count(*) FILTER (earlier.{name} IS DISTINCT FROM {name}) AS changed,
        count(earlier.{name}) FILTER ({name} IS NULL) AS blanked,
        count({name}) FILTER (earlier.{name} IS NULL) AS filled,
        changed / corrections AS changed_share
    FROM pairs HAVING corrections > 0""" for name in feed_audit.CORRECTABLE_COLUMNS
)

CORRECTION_AUDIT_SQL = f"""
    WITH versions AS (
        SELECT DISTINCT * FROM transaction_feed WHERE change_type <> 'void'
        UNION ALL BY NAME FROM card_transactions),
    pairs AS (
        SELECT *, lag(versions) OVER own AS earlier FROM versions
        WINDOW own AS (PARTITION BY trans_id ORDER BY message_id NULLS FIRST)
        QUALIFY change_type = 'correction' AND earlier IS NOT NULL)
    {_CORRECTION_STATS_SQL}"""
