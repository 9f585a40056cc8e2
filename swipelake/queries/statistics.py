"""Statistical fraud queries: associations, effect sizes and confidence intervals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators import statistics
from swipelake.operators.adjusted_rates import compute_adjusted_rates
from swipelake.operators.marts import DIMENSIONS
from swipelake.operators.rule_mining import mine_rules
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import silver, table
from swipelake.schema import MART_DIMENSIONS


def dimension_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each mart dimension's association with fraud using chi-square and Cramer's V."""
    return statistics.dimension_association(silver(spark, data_dir))


DIMENSION_ASSOCIATION_SQL = f"""
    WITH cells AS (
        SELECT mart, {sql.TRANSACTION_AND_FRAUD_COUNTS},
            transactions * sum(frauds) OVER own / sum(transactions) OVER own AS expected
        FROM {sql.explode_by_mart("card_transactions")} WHERE is_fraud IN (0, 1)
        GROUP BY mart, dimension_value WINDOW own AS (PARTITION BY mart))
    SELECT mart, coalesce(sum(transactions), 0)::BIGINT AS labelled_rows,
        count(transactions) AS dimension_values,
        sum((frauds - expected) ^ 2 / nullif(expected, 0)
            + (frauds - expected) ^ 2 / nullif(transactions - expected, 0)) AS chi_square,
        if(chi_square IS NULL, NULL, dimension_values - 1) AS degrees_of_freedom,
        sqrt(chi_square / labelled_rows) AS cramers_v
    FROM (SELECT unnest({list(MART_DIMENSIONS)}) AS mart) LEFT JOIN cells USING (mart)
    GROUP BY mart"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of the model features and the label."""
    return statistics.feature_correlations(silver(spark, data_dir))


_MEAN_RANKS = ", ".join(
    f"(rank() OVER (ORDER BY {name}) + count(*) OVER (ORDER BY {name})) / 2 AS {name}_rank"
    for name in statistics.VARIABLES
)

_PAIRWISE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS row_count,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS pearson,
        if(pearson IS NULL, NULL, corr({a}_rank, {b}_rank)) AS spearman
    FROM ranked""" for a, b in combinations(statistics.VARIABLES, 2)
)

FEATURE_CORRELATIONS_SQL = f"""
    WITH ranked AS (SELECT *, {_MEAN_RANKS} FROM {sql.TRAINING_ROWS}) {_PAIRWISE_CORRELATIONS}"""


def fraud_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal combinations of mart dimension values with a fraud lift of at least 3."""
    return mine_rules(silver(spark, data_dir))


_IS_SUBRULE = " AND ".join(
    f"(shorter.{name} IS NULL OR shorter.{name} = strong.{name})" for name in DIMENSIONS
)

FRAUD_RULE_MINING_SQL = f"""
    WITH rules AS (
        SELECT {sql.DIMENSIONS}, {sql.TRANSACTION_AND_FRAUD_COUNTS},
            bit_count(grouping({sql.DIMENSIONS})) AS unset,
            max(transactions) OVER () AS all_rows, max(frauds) OVER () AS all_frauds
        FROM {sql.SILVER} GROUP BY CUBE ({sql.DIMENSIONS})),
    strong AS (
        SELECT * FROM rules
        WHERE unset = {" + ".join(f"({name} IS NULL)::INT" for name in DIMENSIONS)}
            AND frauds >= 5 AND 100 * frauds >= all_frauds
            AND frauds * all_rows >= 3 * all_frauds * transactions)
    SELECT {sql.DIMENSIONS}, transactions, frauds,
        (frauds / transactions) / (all_frauds / all_rows) AS lift
    FROM strong
    WHERE NOT EXISTS (FROM strong shorter WHERE shorter.unset > strong.unset AND {_IS_SUBRULE})"""


def fraud_rate_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's fraud rate with a 95% bootstrap interval, clustered by card."""
    return statistics.bootstrap_fraud_rates(table(spark, data_dir))


def adjusted_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how category, night, age and distance affect fraud, each adjusted for the others."""
    return compute_adjusted_rates(silver(spark, data_dir))
