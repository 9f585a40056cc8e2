"""The five fraud-rate marts: by category, state, hour, age group and distance.

Each mart is stored and published as a separate table. For computation and comparison, the marts
are *stacked* into one long-format table keyed by ``mart`` and ``dimension_value``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    grouping,
    lit,
    struct,
    try_divide,
    when,
)

from swipelake.operators.features import with_bands
from swipelake.schema import MART_COLUMNS, MART_DIMENSIONS

DIMENSIONS = tuple(MART_DIMENSIONS.values())
MART_KEYS = ("mart", "dimension_value")
MEASURES = ("total_transactions", "fraud_transactions", "avg_amount", "fraud_rate")

# The only mart that reports a mean amount.
AMOUNT_MART = "fraud_by_category"


def fraud_counts() -> list[Column]:
    """Return the transaction and fraud count aggregates shared by all marts.

    Labels are summed without validation: a row with a null label counts only as a transaction,
    and a group whose labels are all null has a null fraud count.
    """
    return [
        count("*").alias("total_transactions"),
        F.sum("is_fraud").alias("fraud_transactions"),
    ]


def with_fraud_rate(counts: DataFrame) -> DataFrame:
    """Add ``fraud_rate``, the unrounded ratio of frauds to transactions."""
    return counts.withColumn(
        "fraud_rate", try_divide("fraud_transactions", "total_transactions")
    )


def fraud_summary(
    transactions: DataFrame, *dimensions: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute transaction count, fraud count, fraud rate and the ``also`` aggregates per group.

    Null dimension values form their own group.
    """
    return with_fraud_rate(
        transactions.groupBy(*dimensions).agg(*fraud_counts(), *also)
    )


def by_category(transactions: DataFrame) -> DataFrame:
    """Build the category mart. The mean amount includes both fraudulent and legitimate rows."""
    return fraud_summary(
        transactions, "category", also=[avg("amt").alias("avg_amount")]
    )


def by_state(transactions: DataFrame) -> DataFrame:
    """Build the fraud mart by cardholder state."""
    return fraud_summary(transactions, "state")


def by_hour(silver: DataFrame) -> DataFrame:
    """Build the fraud mart by hour of day, aggregated across all dates."""
    return fraud_summary(silver, "transaction_hour")


def by_age_group(silver: DataFrame) -> DataFrame:
    """Build the fraud mart by cardholder age group."""
    return fraud_summary(with_bands(silver), "age_group")


def by_distance(silver: DataFrame) -> DataFrame:
    """Build the fraud mart by distance between the cardholder's home and the purchase."""
    return fraud_summary(with_bands(silver), "distance_bucket")


def explode_by_mart(silver: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot each row into five, one per mart key, keeping the ``passthrough_columns``."""
    wide_df = with_bands(silver).select(
        *passthrough_columns,
        *(
            col(column).cast("string").alias(mart)
            for mart, column in MART_DIMENSIONS.items()
        ),
    )
    return wide_df.unpivot(list(passthrough_columns), list(MART_DIMENSIONS), *MART_KEYS)


def mart_total(value: Column) -> Column:
    """Sum ``value`` over each mart. Rows are already aggregated, so window partitions are small."""
    return F.sum(value).over(Window.partitionBy("mart"))


def build_stacked_marts(silver: DataFrame) -> DataFrame:
    """Build all five marts with one scan and one shuffle of partial aggregates.

    Keys are cast to string only after aggregation.
    """
    mart = coalesce(
        *(
            when(grouping(dimension) == 0, name)
            for name, dimension in MART_DIMENSIONS.items()
        )
    )
    dimension_value = coalesce(*(col(name).cast("string") for name in DIMENSIONS))
    return with_fraud_rate(
        with_bands(silver)
        .groupingSets([[name] for name in DIMENSIONS], *DIMENSIONS)
        .agg(mart.alias("mart"), *fraud_counts(), avg("amt").alias("avg_amount"))
        .select(
            "mart",
            dimension_value.alias("dimension_value"),
            "total_transactions",
            "fraud_transactions",
            when(col("mart") == AMOUNT_MART, col("avg_amount")).alias("avg_amount"),
        )
    )


def unstack_marts(stacked: DataFrame) -> dict[str, DataFrame]:
    """Split stacked marts into five tables, each with its own schema."""
    return {
        mart: stacked.filter(col("mart") == mart)
        .withColumnRenamed("dimension_value", MART_DIMENSIONS[mart])
        .select(
            *(col(name).try_cast(dtype).alias(name) for name, dtype in columns.items())
        )
        for mart, columns in MART_COLUMNS.items()
    }


def stack_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the marts into one stacked table. Inverse of :func:`unstack_marts`."""
    keyed_marts = [
        mart.withColumns(
            {
                "mart": lit(name),
                "dimension_value": col(MART_DIMENSIONS[name]).cast("string"),
            }
        ).drop(MART_DIMENSIONS[name])
        for name, mart in marts.items()
    ]
    stacked = reduce(lambda acc, df: acc.unionByName(df, True), keyed_marts)
    return stacked.select(*MART_KEYS, *MEASURES)


def query_marts(
    spark: SparkSession, marts: Mapping[str, DataFrame], sql: str
) -> DataFrame:
    """Register each mart as a temporary view under its name, then run ``sql``."""
    for name, mart in marts.items():
        mart.createOrReplaceTempView(name)
    return spark.sql(sql)


def reconcile_marts(published: DataFrame, current: DataFrame) -> DataFrame:
    """Compare published and current stacked marts to find stale metrics.

    ``status`` is ``added`` or ``removed`` for a group on only one side, ``same`` if both counts
    match, and ``changed`` otherwise.
    """

    def prefix_measures(stacked: DataFrame, prefix: str) -> DataFrame:
        return stacked.select(
            struct(*MART_KEYS).alias("group"),
            col("total_transactions").alias(f"{prefix}_transactions"),
            col("fraud_transactions").alias(f"{prefix}_frauds"),
            col("fraud_rate").alias(f"{prefix}_rate"),
        )

    def counts_match(measure: str) -> Column:
        return col(f"published_{measure}").eqNullSafe(col(f"current_{measure}"))

    joined = prefix_measures(published, "published").join(
        prefix_measures(current, "current"), "group", "full"
    )
    return joined.select(
        "group.*",
        "published_transactions",
        "published_frauds",
        "current_transactions",
        "current_frauds",
        (col("current_rate") - col("published_rate")).alias("rate_change"),
        when(col("published_transactions").isNull(), "added")
        .when(col("current_transactions").isNull(), "removed")
        .when(counts_match("transactions") & counts_match("frauds"), "same")
        .otherwise("changed")
        .alias("status"),
    )
