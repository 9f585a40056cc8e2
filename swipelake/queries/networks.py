"""Queries for graph analysis of fraud across cards, merchants and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import clusters
from swipelake.operators.risk_walk import propagate_risk
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import silver, table


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each defrauded card to a fraud ring using connected components."""
    return clusters.fraud_rings(silver(spark, data_dir))


FRAUD_RINGS_SQL = f"""
    WITH RECURSIVE frauds AS (
        SELECT cc_num, merchant, ts::DATE AS day FROM {sql.TIMESTAMPED_CARD_TRANSACTIONS}
        WHERE is_fraud = 1 AND merchant IS NOT NULL),
    links AS (
        SELECT DISTINCT one.cc_num AS source, other.cc_num AS target
        FROM frauds one JOIN frauds other USING (merchant, day)),
    reached AS (
        SELECT source AS cc_num, target FROM links
        UNION
        SELECT cc_num, links.target FROM reached JOIN links ON links.source = reached.target),
    members AS (SELECT cc_num, min(target) AS ring_id FROM reached GROUP BY cc_num),
    rings AS (
        SELECT ring_id, count(DISTINCT cc_num) AS ring_cards, count(*) AS ring_frauds,
            min(day) AS first_date, max(day) AS last_date
        FROM frauds JOIN members USING (cc_num) GROUP BY ring_id)
    SELECT * FROM members JOIN rings USING (ring_id)"""


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarter-degree grid cells with elevated fraud rates and assign each to a hotspot."""
    return clusters.fraud_hotspots(table(spark, data_dir))


FRAUD_HOTSPOTS_SQL = f"""
    WITH RECURSIVE hot AS (
        SELECT floor(4 * merch_lat)::INT AS cell_y, floor(4 * merch_long)::INT AS cell_x,
            {sql.TRANSACTION_AND_FRAUD_COUNTS}
        FROM card_transactions WHERE abs(merch_lat) <= 90 AND abs(merch_long) <= 180
        GROUP BY cell_y, cell_x
        QUALIFY frauds >= 2
            AND frauds * sum(transactions) OVER () >= 2 * sum(frauds) OVER () * transactions),
    reached AS (
        SELECT *, cell_y AS y, cell_x AS x, frauds AS reached_frauds FROM hot
        UNION
        SELECT reached.* REPLACE (hot.cell_y AS y, hot.cell_x AS x, hot.frauds AS reached_frauds)
        FROM reached JOIN hot ON abs(hot.cell_y - y) <= 1 AND abs(hot.cell_x - x) <= 1)
    SELECT cell_y, cell_x, transactions, frauds, min(y) AS hotspot_y,
        first(x ORDER BY y, x) AS hotspot_x, count(*) AS hotspot_cells,
        sum(reached_frauds)::BIGINT AS hotspot_frauds
    FROM reached GROUP BY cell_y, cell_x, transactions, frauds"""


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card and merchant by graph proximity to known fraud."""
    return propagate_risk(table(spark, data_dir))
