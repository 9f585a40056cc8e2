"""Queries for merchant-level fraud risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import merchants
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import silver, table


def riskiest_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants per category by the Wilson lower bound of their fraud rate."""
    return merchants.riskiest_merchants(table(spark, data_dir))


RISKIEST_MERCHANTS_SQL = f"""
    WITH rates AS (
        SELECT category, merchant, {sql.TRANSACTION_AND_FRAUD_COUNTS}, frauds / transactions AS p, count(*)::DOUBLE AS n,
            1.96::DOUBLE AS z
        FROM card_transactions WHERE category IS NOT NULL AND merchant IS NOT NULL
        GROUP BY category, merchant HAVING frauds > 0),
    bounds AS (
        SELECT *, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
            / (1 + z * z / n) AS rate_lower_bound
        FROM rates)
    SELECT category, merchant,
        row_number() OVER (PARTITION BY category ORDER BY rate_lower_bound DESC, merchant)::INT
            AS risk_rank,
        transactions, frauds, p AS fraud_rate, rate_lower_bound
    FROM bounds QUALIFY risk_rank <= 10"""


def merchant_prior_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time merchant risk as of the start of each transaction's day."""
    return merchants.merchant_prior_risk(silver(spark, data_dir))


MERCHANT_PRIOR_RISK_SQL = f"""
    SELECT trans_id, merchant, count(*) OVER past AS prior_transactions,
        {sql.FRAUD_COUNT} OVER past AS prior_frauds,
        prior_frauds / nullif(prior_transactions, 0) AS prior_fraud_rate,
        CASE WHEN cc_num IS NOT NULL
            THEN row_number() OVER (PARTITION BY cc_num, merchant ORDER BY ts, trans_id) = 1
            END AS is_first_visit
    FROM {sql.SILVER} WHERE merchant IS NOT NULL AND ts IS NOT NULL
    WINDOW past AS (
        PARTITION BY merchant ORDER BY ts::DATE
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common points of purchase: merchants where cards may have been compromised."""
    return merchants.common_purchase_points(silver(spark, data_dir))


COMMON_PURCHASE_POINTS_SQL = f"""
    WITH purchases AS (
        SELECT *, min(ts) FILTER (is_fraud = 1) OVER (PARTITION BY cc_num) AS first_fraud,
            ts < first_fraud AND ts >= first_fraud - INTERVAL 720 HOURS AS is_suspect
        FROM {sql.TIMESTAMPED_CARD_TRANSACTIONS})
    SELECT merchant, count(DISTINCT cc_num) FILTER (is_suspect) AS victim_cards,
        count(DISTINCT cc_num) AS visiting_cards, victim_cards / visiting_cards AS victim_share,
        min(ts) FILTER (is_suspect) AS first_suspect_at,
        max(ts) FILTER (is_suspect) AS last_suspect_at
    FROM purchases WHERE is_fraud = 0 AND merchant IS NOT NULL
    GROUP BY merchant HAVING victim_cards >= 2"""


def merchant_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of the same merchant to a canonical name."""
    return merchants.merchant_aliases(table(spark, data_dir))


MERCHANT_ALIASES_SQL = rf"""
    SELECT merchant, first(merchant) OVER (alike ORDER BY transactions DESC, merchant)
            AS canonical_merchant,
        count(*) OVER alike AS spellings, transactions, frauds,
        sum(frauds) OVER alike / sum(transactions) OVER alike AS pooled_rate
    FROM (
        SELECT merchant, {sql.TRANSACTION_AND_FRAUD_COUNTS} FROM card_transactions
        WHERE merchant IS NOT NULL GROUP BY merchant)
    WINDOW alike AS (
        PARTITION BY nfc_normalize(
            replace(lower(trim(regexp_replace(merchant, '[\s\pZ]+', ' ', 'g'))), 'ß', 'ss')))
    QUALIFY spellings > 1"""
