"""Fraud association statistics, feature correlations and fraud rate confidence intervals."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    pandas_udf,
    percentile,
    posexplode_outer,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from swipelake.functions.measures import is_labelled, transaction_count_aggs
from swipelake.operators.features import MODEL_FEATURES, training_rows
from swipelake.operators.marts import MART_KEYS, mart_total, explode_by_mart
from swipelake.scaling.concurrent import map_concurrently
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.ranks import with_rank
from swipelake.scaling.staging import Staged, stage
from swipelake.schema import MART_DIMENSIONS

VARIABLES = (*MODEL_FEATURES, "label")

# Binary variables need no ranking: their ranks are a linear transform, so correlations are equal.
_RANKED_VARIABLES = tuple(
    name for name in VARIABLES if name not in ("is_night_transaction", "label")
)


def dimension_association(silver: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each mart dimension and the fraud label.

    Always returns five rows. The statistics are null unless both label classes are present.
    """
    group_counts = (
        explode_by_mart(silver.where(is_labelled()), "is_fraud")
        .groupBy(*MART_KEYS)
        .agg(*transaction_count_aggs())
    )
    rate = mart_total(col("frauds")) / mart_total(col("transactions"))
    expected = col("transactions") * rate
    # A group's fraud and non-fraud cells have the same squared residual, so one term covers both.
    chi_square_term = try_divide((col("frauds") - expected) ** 2, expected * (1 - rate))
    all_marts = silver.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(MART_DIMENSIONS))).alias("mart")
    )
    chi_square = F.sum("term")
    row_count = F.sum("transactions")
    cardinality = count("transactions")
    return (
        group_counts.withColumn("term", chi_square_term)
        .unionByName(all_marts, allowMissingColumns=True)
        .groupBy("mart")
        .agg(
            coalesce(row_count, lit(0)).alias("labelled_rows"),
            cardinality.alias("dimension_values"),
            chi_square.alias("chi_square"),
            when(chi_square.isNotNull(), cardinality - 1).alias("degrees_of_freedom"),
            sqrt(try_divide(chi_square, greatest(row_count, chi_square))).alias(
                "cramers_v"
            ),
        )
    )


def feature_correlations(silver: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations for the model features and the label.

    Ranks are exact, and ties get their average rank. Correlations with a constant are null.
    """
    training = stage(
        training_rows(silver).select("trans_id", *VARIABLES),
        **{name: when(F.min(name) < F.max(name), avg(name)) for name in VARIABLES},
    )
    rank_tables = map_concurrently(
        silver.sparkSession,
        lambda name: _centred_ranks(training.frame, name),
        _RANKED_VARIABLES,
    )
    df = training.frame
    for name, ranks in zip(_RANKED_VARIABLES, rank_tables):
        df = lookup_join(df, ranks, [name], sample_from=training.frame)

    centred = {
        name: col(name) - lit(mean).cast("double")
        for name, mean in training.totals.items()
    }
    ranks = {**centred, **{name: col(f"{name}_rank") for name in _RANKED_VARIABLES}}
    pairs = [
        struct(
            lit(a).alias("variable_a"),
            lit(b).alias("variable_b"),
            count("*").alias("row_count"),
            _correlation(centred[a], centred[b]).alias("pearson"),
            _correlation(ranks[a], ranks[b]).alias("spearman"),
        )
        for a, b in combinations(VARIABLES, 2)
    ]
    return df.agg(array(*pairs).alias("pairs")).select(inline("pairs"))


def _centred_ranks(df: DataFrame, col_name: str) -> Staged:
    """Return the mean-centred average rank of each distinct value in a column."""
    with stage(df.groupBy(col_name).count()) as counts:
        ranked = with_rank(counts.frame, [], [col_name], col("count"))
        centred_rank = col("rows_before") + (col("count") - col("group_rows")) / 2
        return stage(ranked.select(col_name, centred_rank.alias(f"{col_name}_rank")))


def _correlation(a: Column, b: Column) -> Column:
    """Correlate two centred columns, clamping to [-1, 1] to guard against floating-point error."""
    dot_product = F.sum(a * b)
    return try_divide(
        dot_product, greatest(sqrt(F.sum(a * a) * F.sum(b * b)), F.abs(dot_product))
    )


def bootstrap_fraud_rates(
    transactions: DataFrame,
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate fraud rate confidence intervals per category with a card-level Poisson bootstrap.

    Fraud is clustered by card, so treating transactions as independent would give too narrow
    an interval. Each resample assigns every card a Poisson(1) weight. The weights of *m* cards
    with identical counts sum to a single Poisson(*m*) draw, so the resampling cost scales with
    the number of distinct (transactions, frauds) pairs rather than the number of cards.
    """
    frauds = col("frauds")
    total = col("transactions")
    card_histogram = (
        transactions.where(col("cc_num").isNotNull())
        .groupBy("category", "cc_num")
        .agg(*transaction_count_aggs())
        .groupBy("category", total, frauds)
        .agg(count("*").alias("cards"))
    )

    @pandas_udf("array<bigint>")
    def draw_weights(card_counts: pd.Series, seeds: pd.Series) -> pd.Series:
        generators = (
            np.random.default_rng(row_seed % 2**64) for row_seed in seeds.tolist()
        )
        return pd.Series(
            [rng.poisson(mean, resamples) for rng, mean in zip(generators, card_counts)]
        )

    weights = draw_weights("cards", xxhash64(lit(seed), "category", total, frauds))
    card_count = col("cards")
    weight = col("weight")
    resampled = (
        card_histogram.select(
            "*", posexplode_outer(weights).alias("resample", "weight")
        )
        .groupBy("category", "resample")
        .agg(
            F.sum(card_count * total).alias("transactions"),
            F.sum(card_count * frauds).alias("frauds"),
            try_divide(F.sum(weight * frauds), F.sum(weight * total)).alias("rate"),
        )
    )
    tail_probability = (1 - confidence) / 2
    return resampled.groupBy("category", total, frauds).agg(
        (frauds / total).alias("fraud_rate"),
        percentile("rate", tail_probability).alias("rate_low"),
        percentile("rate", 1 - tail_probability).alias("rate_high"),
    )
