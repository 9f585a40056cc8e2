"""Queries for cardholder re-identification risk and data erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import privacy
from swipelake.plans import layers
from swipelake.plans.erasure import erase_and_audit
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import silver, table, create_temp_lake
from swipelake.sources.parquet import replace_layer


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many cards can be re-identified by location, age or last four digits."""
    return privacy.reidentification_risk(silver(spark, data_dir))


_EQUIVALENCE_CLASSES_SQL = " UNION ALL ".join(
    f"""SELECT '{",".join(columns)}' AS known_columns,
        count(*) OVER (PARTITION BY {", ".join(columns)}) AS crowd
    FROM (SELECT DISTINCT cc_num, {", ".join(columns)} FROM holders)
    WHERE COLUMNS(*) IS NOT NULL""" for columns in privacy.QUASI_IDENTIFIERS
)

REIDENTIFICATION_RISK_SQL = f"""
    WITH holders AS (SELECT *, right(cc_num::VARCHAR, 4) AS card_last4 FROM {sql.SILVER})
    SELECT known_columns, count(*) AS profiles, min(crowd) AS smallest_crowd,
        count(*) FILTER (crowd = 1) AS unique_profiles,
        count(*) FILTER (crowd < 5) AS exposed_profiles, avg(1 / crowd) AS guess_success
    FROM ({_EQUIVALENCE_CLASSES_SQL}) GROUP BY known_columns"""


def cardholder_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase cards that are inactive in the test period and return an audit of each layer."""
    settings = create_temp_lake(spark, data_dir)
    bronze_df = replace_layer(table(spark, data_dir), settings.folder("bronze"))
    for job in (layers.build_silver, layers.build_gold, layers.publish):
        job(spark, settings)
    inactive_cards_df = privacy.find_inactive_cards(
        bronze_df, table(spark, data_dir, "holdout_transactions")
    )
    replace_layer(inactive_cards_df, settings.folder("erasure_requests"))
    return erase_and_audit(spark, settings)


_RETAINED_TRANSACTIONS = """(
    SELECT * FROM card_transactions
    WHERE cc_num IS NULL OR cc_num IN (SELECT cc_num FROM holdout_transactions))"""

CARDHOLDER_ERASURE_SQL = f"""
    SELECT *,
        if(dataset = 'transactions', (SELECT count(DISTINCT cc_num) FROM {_RETAINED_TRANSACTIONS}), NULL)
            AS cards,
        (SELECT count(*) FROM card_transactions) - total_transactions AS erased_transactions
    FROM ({sql.layer_audit(_RETAINED_TRANSACTIONS)})"""
