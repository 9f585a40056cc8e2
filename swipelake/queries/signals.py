"""Queries for fraud signals and alert rule backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import signals
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import silver, table


def unusual_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusually high amounts by z-score against the card's prior transactions."""
    return signals.flag_unusual_amounts(silver(spark, data_dir)).select(
        "trans_id",
        "cc_num",
        "amt",
        "earlier_amounts",
        "amount_zscore",
        "is_unusual_amount",
    )


UNUSUAL_AMOUNT_SQL = f"""
    SELECT trans_id, cc_num, amt, {sql.AMOUNT_SCORE_COLUMNS}
    FROM (
        SELECT *, if(isfinite(amt) AND cc_num IS NOT NULL AND ts IS NOT NULL, amt, NULL) AS counted
        FROM {sql.SILVER})
    WINDOW history AS (
        PARTITION BY cc_num, ts IS NULL ORDER BY ts, trans_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

_FLAGGED_TRANSACTIONS = f"""(
    SELECT silver.*, is_unusual_amount,
        coalesce(distance_customer_merchant BETWEEN 200 AND 'Infinity'::DOUBLE, false)::INT
            AS is_far
    FROM {sql.SILVER} silver JOIN ({UNUSUAL_AMOUNT_SQL}) USING (trans_id))"""


def suspicious_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each combination of night, unusual amount and distance flags."""
    return signals.suspicious_patterns(silver(spark, data_dir))


SUSPICIOUS_PATTERNS_SQL = f"""
    SELECT is_night_transaction, is_unusual_amount, is_far, {sql.MART_COUNTS}, {sql.FRAUD_RATE}
    FROM {_FLAGGED_TRANSACTIONS} GROUP BY is_night_transaction, is_unusual_amount, is_far"""


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each fraud signal as an alert rule and return monthly metrics."""
    return signals.backtest_rules(silver(spark, data_dir))


RULE_BACKTEST_SQL = f"""
    SELECT transaction_month, rule_name,
        count(*) FILTER (fires AND is_fraud = 1) AS true_alerts,
        count(*) FILTER (fires AND is_fraud = 0) AS false_alerts,
        count(*) FILTER (NOT fires AND is_fraud = 1) AS missed_frauds,
        true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
        true_alerts / nullif(true_alerts + missed_frauds, 0) AS recall,
        coalesce(sum(amt) FILTER (fires AND is_fraud = 1 AND isfinite(amt)), 0) AS caught_amount
    FROM (
        SELECT strftime(ts, '%Y-%m') AS transaction_month, is_fraud, amt,
            is_night_transaction + is_unusual_amount + is_far AS signs,
            unnest(['night', 'unusual_amount', 'far', 'any', 'two_or_more', 'all']) AS rule_name,
            unnest([is_night_transaction = 1, is_unusual_amount = 1, is_far = 1,
                signs >= 1, signs >= 2, signs = 3]) AS fires
        FROM {_FLAGGED_TRANSACTIONS} WHERE ts IS NOT NULL AND is_fraud IN (0, 1))
    GROUP BY transaction_month, rule_name"""


def amount_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert precision, recall and false positive rate at each amount threshold."""
    return signals.amount_threshold_curve(table(spark, data_dir))


AMOUNT_THRESHOLD_CURVE_SQL = """
    SELECT DISTINCT amt AS threshold, count(*) OVER alerted AS alerts,
        (sum(is_fraud) OVER alerted)::BIGINT AS true_alerts,
        true_alerts / alerts AS alert_precision,
        true_alerts / nullif(sum(is_fraud) OVER (), 0) AS recall,
        (alerts - true_alerts) / nullif(sum(1 - is_fraud) OVER (), 0) AS false_alarm_rate
    FROM card_transactions WHERE isfinite(amt) AND is_fraud IN (0, 1)
    WINDOW alerted AS (ORDER BY amt DESC)"""


def category_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-amount outliers within each category using a robust z-score."""
    return signals.category_amount_outliers(table(spark, data_dir))


CATEGORY_AMOUNT_OUTLIERS_SQL = """
    SELECT trans_id, category, amt, median_amount,
        median(abs(amt - median_amount)) OVER (PARTITION BY category) AS mad,
        0.6745 * (amt - median_amount) / nullif(mad, 0) AS robust_zscore, is_fraud
    FROM (
        SELECT *, median(amt) OVER (PARTITION BY category) AS median_amount
        FROM card_transactions WHERE isfinite(amt))
    QUALIFY robust_zscore > 3.5"""
