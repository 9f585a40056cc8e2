"""Approximate aggregations whose memory and shuffle do not grow with card or merchant count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    when,
)

from swipelake.functions.clock import month_label
from swipelake.functions.hashing import row_fingerprint, uniform_hash
from swipelake.functions.measures import is_finite, is_fraud, is_labelled, sum_columns
from swipelake.operators.features import filter_timestamped
from swipelake.schema import TIME

_POPULATION_FILTERS = {"all": "true", "fraud": "is_fraud = 1"}

# Per-task sketches are merged into this many, so that no single task has to merge them all.
_NUM_SKETCHES = 512


def card_sketches(silver: DataFrame, precision: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of active cards and defrauded cards per state and month.

    A sketch has ``2 ** precision`` registers; the default gives a standard error of 0.8%.
    """
    card = col("cc_num")
    return (
        filter_timestamped(silver, "cc_num")
        .groupBy("state", month_label(col(TIME)).alias("transaction_month"))
        .agg(
            hll_sketch_agg(card, precision).alias("cards"),
            hll_sketch_agg(when(is_fraud(), card), precision).alias("cards_hit"),
        )
    )


def estimate_distinct_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards from sketches: per state and month, per state, per month and overall."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("cards", "cards_hit")
    ]
    keys = ["state", "transaction_month"]
    level = lit(["state_month", "state", "month"])[grouping_id()].alias("group_level")
    grouped = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        level, *estimates
    )
    overall = sketches.agg(lit("all").alias("group_level"), *estimates)
    return grouped.unionByName(overall, allowMissingColumns=True).select(
        "group_level", *keys, "cards", "cards_hit"
    )


def amount_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per category and label.

    Each result is an observed amount, with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx("amt", list(probabilities.values()), accuracy)
    return (
        transactions.filter(is_finite("amt") & is_labelled())
        .groupBy("category", "is_fraud")
        .agg(
            F.count("*").alias("transactions"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def find_frequent_merchants(transactions: DataFrame, one_in: int = 200) -> DataFrame:
    """Find merchants that account for at least ``1 / one_in`` of all transactions or all frauds.

    The first scan builds frequent-items sketches, which miss no heavy hitter and yield at most
    ``4 * one_in`` candidates per population. The second counts them to remove false positives.
    """
    merchant = col("merchant")
    count = col("estimated_transactions")
    merchant_rows = transactions.filter(merchant.isNotNull())
    candidate = when(
        merchant.isin(_find_candidate_merchants(merchant_rows, one_in)), merchant
    ).alias("merchant")
    population_size = (
        F.sum(count).over(Window.partitionBy("population")).alias("population_size")
    )
    return (
        merchant_rows.groupBy(candidate)
        .agg(
            *(
                count_if(expr(predicate)).alias(name)
                for name, predicate in _POPULATION_FILTERS.items()
            )
        )
        .unpivot(
            "merchant",
            list(_POPULATION_FILTERS),
            "population",
            "estimated_transactions",
        )
        .select("population", merchant, count, population_size)
        .filter(
            merchant.isNotNull()
            & (count > 0)
            & (count * one_in >= col("population_size"))
        )
    )


def _find_candidate_merchants(transactions: DataFrame, one_in: int) -> list[str]:
    """Return the merchants that may be heavy hitters in any population.

    A sketch omits only merchants whose share of its rows is below about a quarter of the threshold,
    so a heavy hitter retains most of its count when the top-k lists are summed.
    """
    top_k, max_tracked = 4 * one_in, 20 * one_in
    top_k_aggs = (
        expr(
            f"approx_top_k(merchant, {top_k}, {max_tracked}) FILTER (WHERE {predicate})"
        ).alias(name)
        for name, predicate in _POPULATION_FILTERS.items()
    )
    rank_window = Window.partitionBy("population").orderBy(desc("count"), "item")
    candidates = (
        transactions.withColumn("sketch", spark_partition_id() % _NUM_SKETCHES)
        .groupBy("sketch")
        .agg(*top_k_aggs)
        .unpivot([], list(_POPULATION_FILTERS), "population", "commonest")
        .select("population", inline("commonest"))
        .groupBy("population", "item")
        .agg(*sum_columns("count"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
    )
    return sorted({row["item"] for row in candidates.collect()})


def weighted_sample(
    transactions: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample all frauds and ``1 / one_in`` of other rows, with an inverse-probability ``weight``.

    Sampling is deterministic: it depends on the seed and on ``trans_id`` (or the row's values if it
    has none), not on input order or partitioning.
    """
    is_sampled = uniform_hash(row_fingerprint(transactions), seed=seed) < 1 / one_in
    weight = when(is_fraud(), 1).otherwise(one_in)
    return transactions.filter(is_fraud() | is_sampled).withColumn("weight", weight)


def preview_category_mart(sample: DataFrame) -> DataFrame:
    """Estimate the category mart from a :func:`weighted_sample`."""
    frauds = count_if(is_fraud())
    estimated_total = F.sum("weight")
    return sample.groupBy("category").agg(
        F.count("*").alias("sampled_rows"),
        frauds.alias("frauds"),
        estimated_total.alias("estimated_transactions"),
        (frauds / estimated_total).alias("estimated_fraud_rate"),
    )
