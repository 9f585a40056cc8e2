"""Merchant fraud risk and detection of possible points of card compromise."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    desc,
    lit,
    regexp_replace,
    row_number,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from swipelake.functions.measures import (
    is_legitimate,
    transaction_count_aggs,
    wilson_lower_bound,
)
from swipelake.operators.features import filter_timestamped
from swipelake.operators.victims import with_first_fraud_time
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.ordered import OrderedRows, SumBefore
from swipelake.scaling.staging import stage
from swipelake.schema import TIME


def riskiest_merchants(
    transactions: DataFrame, top: int = 10, z: float = 1.96
) -> DataFrame:
    """Return the ``top`` merchants with fraud per category, by their rate's Wilson lower bound.

    The bound prevents a low-volume merchant from ranking first on a single fraud. Spark limits
    each category to ``top`` rows per task before the ranking shuffle.
    """
    frauds = col("frauds")
    total = col("transactions")
    rank_window = Window.partitionBy("category").orderBy(
        desc("rate_lower_bound"), "merchant"
    )
    return (
        transactions.filter(col("category").isNotNull() & col("merchant").isNotNull())
        .groupBy("category", "merchant")
        .agg(*transaction_count_aggs())
        .filter(frauds > 0)
        .withColumn("rate_lower_bound", wilson_lower_bound(frauds, total, z))
        .select(
            "category",
            "merchant",
            row_number().over(rank_window).alias("risk_rank"),
            total,
            frauds,
            (frauds / total).alias("fraud_rate"),
            "rate_lower_bound",
        )
        .filter(col("risk_rank") <= top)
    )


def merchant_prior_risk(silver: DataFrame) -> DataFrame:
    """Return each transaction's merchant statistics as of the previous day, and a first-visit flag.

    Labels from the same or a later day are excluded, so the features are free of target leakage.
    """
    transactions = filter_timestamped(silver, "merchant").select(
        "trans_id",
        "cc_num",
        "merchant",
        "is_fraud",
        TIME,
        col(TIME).cast("date").alias("day"),
    )
    merchant_window = Window.partitionBy("merchant").orderBy("day")
    prior_window = merchant_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_counts = (
        transactions.groupBy("merchant", "day")
        .agg(*transaction_count_aggs())
        .select(
            "merchant",
            "day",
            *(
                coalesce(F.sum(name).over(prior_window), lit(0)).alias(f"prior_{name}")
                for name in ("transactions", "frauds")
            ),
        )
    )
    ordered = OrderedRows.of(transactions, ["cc_num", "merchant"], [TIME, "trans_id"])
    visits = ordered.accumulate(earlier_visits=SumBefore(lit(1))).rows
    return lookup_join(
        visits, stage(prior_counts), ["merchant", "day"], sample_from=transactions
    ).select(
        "trans_id",
        "merchant",
        "prior_transactions",
        "prior_frauds",
        try_divide("prior_frauds", "prior_transactions").alias("prior_fraud_rate"),
        when(col("cc_num").isNotNull(), col("earlier_visits") == 0).alias(
            "is_first_visit"
        ),
    )


def common_purchase_points(
    silver: DataFrame, look_back: timedelta = timedelta(days=30), min_victims: int = 2
) -> DataFrame:
    """Find merchants where several cards were used legitimately shortly before their first fraud.

    These are possible points of compromise. ``victim_share`` normalizes the victim count by all
    visiting cards, because a popular merchant has many victims by chance.
    """
    transactions = filter_timestamped(silver, "cc_num").select(
        "trans_id", "cc_num", "merchant", "is_fraud", TIME
    )
    time = col(TIME)
    first_fraud = col("first_fraud")
    suspect_time = when(
        (time < first_fraud) & (first_fraud - time <= lit(look_back)), time
    )
    return (
        with_first_fraud_time(transactions)
        .filter(is_legitimate() & col("merchant").isNotNull())
        .groupBy("merchant", "cc_num")
        .agg(F.min(suspect_time).alias("first"), F.max(suspect_time).alias("last"))
        .groupBy("merchant")
        .agg(
            count("first").alias("victim_cards"),
            count("*").alias("visiting_cards"),
            (count("first") / count("*")).alias("victim_share"),
            F.min("first").alias("first_suspect_at"),
            F.max("last").alias("last_suspect_at"),
        )
        .filter(col("victim_cards") >= min_victims)
    )


def merchant_aliases(transactions: DataFrame) -> DataFrame:
    """Map merchant names that have multiple spellings to their most frequent spelling.

    Spellings match if they differ only in case, whitespace or Unicode form. The other reports
    match names exactly and treat variants as separate merchants; join on this table to merge them.
    """
    # Uppercase first: the collation alone misses multi-character case mappings such as ß to SS.
    normalized_name = upper(trim(regexp_replace("merchant", r"[\s\p{Z}]+", " ")))
    # Each window partition holds one row per spelling, not one per transaction.
    name_window = Window.partitionBy("name")
    most_frequent = F.min(struct(-col("transactions"), "merchant")).over(name_window)
    return (
        transactions.filter(col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(*transaction_count_aggs())
        .withColumn("name", collate(normalized_name, "UNICODE_CI"))
        .select(
            "merchant",
            most_frequent["merchant"].alias("canonical_merchant"),
            count("*").over(name_window).alias("spellings"),
            "transactions",
            "frauds",
            (
                F.sum("frauds").over(name_window)
                / F.sum("transactions").over(name_window)
            ).alias("pooled_rate"),
        )
        .filter(col("spellings") > 1)
    )
