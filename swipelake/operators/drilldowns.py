"""Fraud metrics at a finer grain than the five marts provide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, grouping_id, lit, when

from swipelake.functions.bands import AGE_GROUPS, Bands
from swipelake.functions.clock import age_in_years
from swipelake.functions.measures import (
    fraud_amount,
    is_finite,
    sum_or_zero,
    sum_columns,
    transaction_count_aggs,
)
from swipelake.functions.parsing import column_as
from swipelake.operators.features import with_bands
from swipelake.operators.marts import (
    DIMENSIONS,
    fraud_counts,
    fraud_summary,
    with_fraud_rate,
)
from swipelake.scaling.ranks import quantile_band, with_rank
from swipelake.scaling.staging import stage
from swipelake.schema import TIME

TRUE_AGE_GROUPS = Bands(
    edges=(0, 18, *AGE_GROUPS.edges),
    labels=("unknown", "under 18", *AGE_GROUPS.labels),
    null_label="unknown",
)

_LOCATION_COLUMNS = ("state", "city", "zip")


def fraud_cube(silver: DataFrame) -> DataFrame:
    """Compute the mart measures for all 32 grouping sets of the five mart dimensions.

    ``rolled_up`` is a bitmask of the omitted dimensions, from 16 for category to 1 for distance.
    Transactions are pre-aggregated to the finest grain, so only those rows are expanded 32-fold.
    """
    base_counts = with_bands(silver).groupBy(*DIMENSIONS).agg(*fraud_counts())
    count_columns = ("total_transactions", "fraud_transactions")
    rolled_up = grouping_id().cast("int").alias("rolled_up")
    cube = base_counts.cube(*DIMENSIONS).agg(rolled_up, *sum_columns(*count_columns))
    return with_fraud_rate(cube.select("rolled_up", *DIMENSIONS, *count_columns))


def location_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up frauds, losses and exact card counts by postal code, city, state and grand total.

    Distinct card counts are not additive across levels, because cardholders move.
    """
    additive_measures = ("transactions", "frauds", "fraud_amount")
    area_level = lit(["zip", "city", "state", "all"])[bit_count(grouping_id())]
    per_card = (
        transactions.groupBy("cc_num", *_LOCATION_COLUMNS)
        .agg(*transaction_count_aggs(), fraud_amount())
        .groupingSets(
            [["cc_num", *_LOCATION_COLUMNS[:depth]] for depth in range(4)],
            "cc_num",
            *_LOCATION_COLUMNS,
        )
        .agg(area_level.alias("area_level"), *sum_columns(*additive_measures))
    )
    # The grand total row must exist even when the input is empty.
    grand_total_row = transactions.sparkSession.sql("SELECT 'all' AS area_level")
    return (
        per_card.unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy("area_level", *_LOCATION_COLUMNS)
        .agg(
            *(sum_or_zero(name).alias(name) for name in additive_measures),
            count("cc_num").alias("cards"),
            count(when(col("frauds") > 0, col("cc_num"))).alias("cards_hit"),
        )
    )


def by_age_at_purchase(silver: DataFrame) -> DataFrame:
    """Break down the age mart by the cardholder's actual age on the purchase date.

    The mart computes age from the run year; this shows which rows change group as a result.
    """
    with_birth_date = silver.withColumn("born", column_as(silver, "dob", "date"))
    with_age = with_birth_date.withColumn(
        "true_age", age_in_years(col("born"), col(TIME).cast("date"))
    )
    purchase_age_group = TRUE_AGE_GROUPS.label(col("true_age")).alias(
        "purchase_age_group"
    )
    return fraud_summary(with_bands(with_age), "age_group", purchase_age_group)


def by_amount_decile(transactions: DataFrame) -> DataFrame:
    """Compute fraud rate and losses per exact decile of each category's finite amounts.

    Tied amounts share a decile, so some deciles may be missing.
    """
    per_amount = stage(
        transactions.filter(is_finite("amt"))
        .groupBy("category", "amt")
        .agg(*transaction_count_aggs())
    )
    ranked = with_rank(per_amount.frame, ["category"], ["amt"], col("transactions"))
    return (
        ranked.groupBy("category", quantile_band(10).alias("decile"))
        .agg(
            F.min("amt").alias("min_amount"),
            F.max("amt").alias("max_amount"),
            *sum_columns("transactions", "frauds"),
            F.sum(col("amt") * col("frauds")).alias("fraud_amount"),
        )
        .withColumn("fraud_rate", col("frauds") / col("transactions"))
    )
