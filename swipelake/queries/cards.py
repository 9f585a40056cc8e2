"""Queries for card-level behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import cards, sequences, velocity, victims
from swipelake.plans import extracts
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import silver, create_temp_lake


def card_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each card's typical activity as a baseline for investigations."""
    return cards.card_profiles(silver(spark, data_dir))


CARD_PROFILES_SQL = f"""
    SELECT cc_num, {sql.TRANSACTION_AND_FRAUD_COUNTS}, min(ts) AS first_seen, max(ts) AS last_seen,
        avg(is_night_transaction) AS night_share,
        sum(amt) FILTER (isfinite(amt)) AS total_amount,
        median(amt) FILTER (isfinite(amt)) AS median_amount,
        count(DISTINCT merchant) AS merchants,
        first(category ORDER BY in_category DESC, category) AS top_category
    FROM (
        SELECT *, count(category) OVER (PARTITION BY cc_num, category) AS in_category
        FROM {sql.SILVER} WHERE cc_num IS NOT NULL)
    GROUP BY cc_num"""


def cardholder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each card's address history (SCD Type 2)."""
    settings = create_temp_lake(spark, data_dir, silver="card_transactions")
    return extracts.build_cardholder_history(spark, settings)


CARDHOLDER_HISTORY_SQL = f"""
    WITH moves AS (
        SELECT *, [city, state, zip] IS DISTINCT FROM
            lag([city, state, zip]) OVER (PARTITION BY cc_num ORDER BY ts, trans_id) AS moved
        FROM {sql.TIMESTAMPED_CARD_TRANSACTIONS} WHERE city IS NOT NULL AND state IS NOT NULL AND zip IS NOT NULL),
    numbered AS (
        SELECT *,
            sum(moved::INT) OVER (PARTITION BY cc_num ORDER BY ts, trans_id)::INT AS address_no
        FROM moves)
    SELECT cc_num, address_no, city, state, zip, min(ts) AS valid_from,
        lead(min(ts)) OVER (PARTITION BY cc_num ORDER BY address_no) AS valid_to,
        valid_to IS NULL AS is_current, count(*) AS transactions
    FROM numbered GROUP BY cc_num, address_no, city, state, zip"""


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card velocity features over the 1 hour and 24 hours before each transaction."""
    return velocity.card_velocity(silver(spark, data_dir))


def _lookback_window_sql(lookback: str) -> str:
    return f"""(PARTITION BY cc_num ORDER BY ts
        RANGE BETWEEN {lookback} PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""


CARD_VELOCITY_SQL = f"""
    SELECT trans_id, cc_num,
        count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h,
        round(coalesce(sum(amt) FILTER (isfinite(amt)) OVER last_day, 0), 2) AS amount_24h,
        count(DISTINCT merchant) OVER last_day AS merchants_24h,
        (epoch_us(ts) - epoch_us(max(ts) OVER past)) / 1e6 AS seconds_since_previous
    FROM {sql.TIMESTAMPED_CARD_TRANSACTIONS}
    WINDOW last_hour AS {_lookback_window_sql("INTERVAL 1 HOUR")},
        last_day AS {_lookback_window_sql("INTERVAL 24 HOURS")},
        past AS {_lookback_window_sql("UNBOUNDED")}"""


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases at least 200 km from the card's previous one that imply a speed over 900 km/h."""
    return sequences.impossible_travel(silver(spark, data_dir))


IMPOSSIBLE_TRAVEL_SQL = f"""
    WITH legs AS (
        SELECT *, lag(trans_id) OVER card AS previous_trans_id, lag(ts) OVER card AS last_ts,
            lag(merch_lat) OVER card AS last_lat, lag(merch_long) OVER card AS last_long
        FROM {sql.TIMESTAMPED_CARD_TRANSACTIONS} WHERE abs(merch_lat) <= 90 AND abs(merch_long) <= 180
        WINDOW card AS (PARTITION BY cc_num ORDER BY ts, trans_id))
    SELECT trans_id, previous_trans_id, cc_num,
        {sql.distance_km("last_lat", "last_long", "merch_lat", "merch_long")} AS distance_km,
        (epoch_us(ts) - epoch_us(last_ts)) / 1e6 AS elapsed_seconds,
        distance_km * 3600 / nullif(elapsed_seconds, 0) AS speed_kmh
    FROM legs WHERE distance_km >= 200 AND distance_km * 3600 > 900 * elapsed_seconds"""


def repeat_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges repeated with the same card, merchant and amount within five minutes."""
    return sequences.repeat_charges(silver(spark, data_dir))


REPEAT_CHARGES_SQL = f"""
    WITH gaps AS (
        SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER charge)) / 1e6 AS gap_seconds
        FROM {sql.TIMESTAMPED_CARD_TRANSACTIONS} WHERE merchant IS NOT NULL AND isfinite(amt) AND amt > 0
        WINDOW charge AS (PARTITION BY cc_num, merchant, amt ORDER BY ts, trans_id)),
    chains AS (
        SELECT *, count(*) FILTER (gap_seconds > 300) OVER charge AS chain_no FROM gaps
        WINDOW charge AS (PARTITION BY cc_num, merchant, amt ORDER BY ts, trans_id))
    SELECT trans_id, first(trans_id) OVER own AS first_trans_id,
        (row_number() OVER own - 1)::INT AS repeat_no, gap_seconds, cc_num, merchant, amt
    FROM chains WINDOW own AS (PARTITION BY cc_num, merchant, amt, chain_no ORDER BY ts, trans_id)
    QUALIFY repeat_no > 0"""


def fraud_by_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by time elapsed since the card's previous purchase."""
    return sequences.aggregate_by_idle_time(silver(spark, data_dir))


FRAUD_BY_IDLE_TIME_SQL = f"""
    SELECT CASE WHEN last_ts IS NULL THEN 'first purchase'
            WHEN ts < last_ts + INTERVAL 1 MINUTE THEN '<1min'
            WHEN ts < last_ts + INTERVAL 1 HOUR THEN '1min-1h'
            WHEN ts < last_ts + INTERVAL 1 DAY THEN '1h-1d'
            WHEN ts < last_ts + INTERVAL 7 DAYS THEN '1d-7d'
            WHEN ts < last_ts + INTERVAL 30 DAYS THEN '7d-30d' ELSE '30d+' END AS idle_time,
        {sql.MART_COUNTS}, {sql.FRAUD_RATE}
    FROM (
        SELECT *, lag(ts) OVER (PARTITION BY cc_num ORDER BY ts, trans_id) AS last_ts
        FROM {sql.TIMESTAMPED_CARD_TRANSACTIONS})
    GROUP BY idle_time"""


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's fraud episodes with their time span, losses and legitimate purchase count."""
    return cards.fraud_episodes(silver(spark, data_dir))


FRAUD_EPISODES_SQL = f"""
    WITH purchases AS {sql.TIMESTAMPED_CARD_TRANSACTIONS},
    gaps AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY cc_num ORDER BY ts) + INTERVAL 48 HOURS AS opens
        FROM purchases WHERE is_fraud = 1),
    numbered AS (
        SELECT *, (1 + count(*) FILTER (opens) OVER (PARTITION BY cc_num ORDER BY ts))::INT
            AS episode_no
        FROM gaps),
    episodes AS (
        SELECT cc_num, episode_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS frauds,
            {sql.FRAUD_AMOUNT}, count(DISTINCT merchant) AS merchants
        FROM numbered GROUP BY cc_num, episode_no)
    SELECT *, (
        SELECT count(*) FROM purchases
        WHERE cc_num = episodes.cc_num AND is_fraud = 0 AND ts BETWEEN started_at AND ended_at
        ) AS honest_transactions
    FROM episodes"""


def blocking_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute losses avoided by a one-week card block after the first fraud, by reaction time."""
    return victims.blocking_savings(silver(spark, data_dir))


BLOCKING_SAVINGS_SQL = f"""
    WITH purchases AS (
        SELECT *, if(isfinite(amt), amt, 0) AS amount,
            min(ts) FILTER (is_fraud = 1) OVER (PARTITION BY cc_num) AS first_fraud
        FROM {sql.TIMESTAMPED_CARD_TRANSACTIONS} QUALIFY first_fraud IS NOT NULL),
    trials AS (
        SELECT *, first_fraud + to_hours(reaction_hours) AS blocked_at,
            ts > blocked_at AND ts <= blocked_at + INTERVAL 7 DAYS AS declined
        FROM (SELECT *, unnest([0, 1, 6, 24, 72]) AS reaction_hours FROM purchases))
    SELECT reaction_hours, count(*) FILTER (declined AND is_fraud = 1) AS prevented_frauds,
        sum(if(declined AND is_fraud = 1, amount, 0)) AS prevented_amount,
        prevented_amount / nullif(sum(amount) FILTER (is_fraud = 1), 0) AS prevented_share,
        count(*) FILTER (declined AND is_fraud = 0) AS declined_honest,
        sum(if(declined AND is_fraud = 0, amount, 0)) AS declined_honest_amount
    FROM trials GROUP BY reaction_hours"""


def time_to_first_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of cards that have been defrauded, week by week after their first purchase."""
    return victims.time_to_first_fraud(silver(spark, data_dir))


TIME_TO_FIRST_FRAUD_SQL = f"""
    WITH cards AS (
        SELECT min(ts) FILTER (is_fraud = 1) AS first_fraud,
            (epoch_us(coalesce(first_fraud, max(ts))) - epoch_us(min(ts))) // 604800000000 AS week
        FROM {sql.TIMESTAMPED_CARD_TRANSACTIONS} GROUP BY cc_num),
    weeks AS (
        SELECT week::INT AS week,
            sum(count(*)) OVER (ORDER BY week DESC)::BIGINT AS cards_at_risk,
            count(first_fraud) AS cards_hit, cards_hit / cards_at_risk AS weekly_risk
        FROM cards GROUP BY week)
    SELECT *, 1 - product(1 - weekly_risk) OVER (ORDER BY week) AS share_hit FROM weeks"""
