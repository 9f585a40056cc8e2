"""Audit queries that detect anomalous merchant amounts, regardless of fraud labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import audits
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import silver, table

_IS_SALE = "merchant IS NOT NULL AND isfinite(amt) AND amt > 0"


def split_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a card paid a merchant at least 100 in separate charges each under 100."""
    return audits.split_purchases(silver(spark, data_dir))


SPLIT_PURCHASES_SQL = f"""
    SELECT cc_num, merchant, ts::DATE AS purchase_date, {sql.TRANSACTION_AND_FRAUD_COUNTS},
        sum(round(amt * 100)) / 100 AS total_amount, min(ts) AS first_at, max(ts) AS last_at
    FROM {sql.TIMESTAMPED_CARD_TRANSACTIONS} WHERE {_IS_SALE} AND amt < 100
    GROUP BY cc_num, merchant, purchase_date
    HAVING total_amount >= 100 AND count(DISTINCT ts) > 1"""


def leading_digit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the leading-digit distribution of each merchant's amounts with its category's."""
    return audits.leading_digit_audit(table(spark, data_dir))


LEADING_DIGIT_AUDIT_SQL = f"""
    WITH sales AS (
        SELECT *, left(amt::VARCHAR, 1) AS digit FROM card_transactions
        WHERE {_IS_SALE} AND amt >= 1),
    shares AS (
        SELECT category AS peers, digit,
            count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
        FROM sales GROUP BY category, digit),
    cells AS (
        SELECT *, transactions * share AS expected, coalesce(digits[digit], 0) - expected AS gap
        FROM (
            SELECT category, merchant, {sql.TRANSACTION_AND_FRAUD_COUNTS}, histogram(digit) AS digits
            FROM sales GROUP BY category, merchant)
        JOIN shares ON category IS NOT DISTINCT FROM peers)
    SELECT category, merchant, transactions, frauds,
        sum(abs(gap)) / (2 * transactions) AS misplaced_share,
        sum(gap * gap / expected) AS chi_square,
        (transactions >= 50 AND chi_square > 26.12)::INT AS is_suspicious
    FROM cells GROUP BY category, merchant, transactions, frauds"""


def turnover_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which a merchant's turnover was at least 5x its prior eight-week average."""
    return audits.turnover_surges(silver(spark, data_dir))


TURNOVER_SURGES_SQL = f"""
    SELECT *, sum(turnover) OVER (so_far RANGE BETWEEN INTERVAL 56 DAYS PRECEDING
                AND INTERVAL 1 DAY PRECEDING)
            / least((week_start - min(week_start) OVER so_far) / 7, 8) AS usual_turnover,
        turnover / usual_turnover AS surge
    FROM (
        SELECT merchant, date_trunc('week', ts)::DATE AS week_start, {sql.TRANSACTION_AND_FRAUD_COUNTS},
            sum(amt) AS turnover
        FROM {sql.SILVER} WHERE {_IS_SALE} AND ts IS NOT NULL GROUP BY merchant, week_start)
    WINDOW so_far AS (PARTITION BY merchant ORDER BY week_start)
    QUALIFY round(surge, 9) >= 5 AND transactions >= 3"""
