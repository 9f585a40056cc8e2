"""Ranking and calibration metrics for fraud scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, try_divide, when

from swipelake.functions.clock import month_label
from swipelake.functions.measures import (
    is_labelled,
    sum_columns,
    transaction_count_aggs,
)
from swipelake.scaling.hints import evaluate_once
from swipelake.scaling.ordered import OrderedRows, SumBefore, Total
from swipelake.scaling.ranks import quantile_band, with_rank
from swipelake.scaling.staging import stage
from swipelake.schema import TIME


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Compute exact ROC AUC, average precision and Brier score, per month and overall.

    Rows without a ``fraud_score`` or a valid label are excluded. The two ranking metrics are null
    for a period that contains only one class.
    """
    score = col("fraud_score")
    row_count = col("transactions")
    positives = col("frauds")
    periods = array(month_label(col(TIME)), lit("all"))
    counts_by_score = stage(
        filter_evaluable(scored)
        .withColumn("test_period", explode(periods))
        .groupBy("test_period", score)
        .agg(*transaction_count_aggs())
    )
    cumulative = OrderedRows.of(
        counts_by_score.frame, ["test_period"], ["fraud_score"]
    ).accumulate(
        rows_below=SumBefore(row_count),
        frauds_below=SumBefore(positives),
        all_rows=Total(row_count),
        all_frauds=Total(positives),
    )
    rows_below = col("rows_below")
    frauds_below = col("frauds_below")
    all_rows = col("all_rows")
    all_frauds = col("all_frauds")
    negatives = row_count - positives
    true_negative_rate = try_divide(
        rows_below - frauds_below + negatives / 2, all_rows - all_frauds
    )
    precision = when(
        all_rows > all_frauds, (all_frauds - frauds_below) / (all_rows - rows_below)
    )

    def average_over_positives(value: Column) -> Column:
        return try_divide(F.sum(positives * value), F.sum(positives))

    return cumulative.rows.groupBy("test_period").agg(
        *sum_columns("transactions", "frauds"),
        (F.sum(row_count * score) / F.sum(row_count)).alias("mean_score"),
        average_over_positives(true_negative_rate).alias("roc_auc"),
        average_over_positives(precision).alias("average_precision"),
        (
            F.sum(positives * (1 - score) ** 2 + negatives * score**2)
            / F.sum(row_count)
        ).alias("brier_score"),
    )


def compute_calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Compute the mean score and observed fraud rate per quantile band, from low scores to high.

    The scores are well calibrated if the two agree. Tied scores share a band, so some bands may
    be missing. Rows without a score or a valid label are excluded.
    """
    score = col("fraud_score")
    row_count = col("transactions")
    counts_by_score = stage(
        filter_evaluable(scored).groupBy(score).agg(*transaction_count_aggs())
    )
    return (
        with_rank(counts_by_score.frame, [], ["fraud_score"], row_count)
        .groupBy(quantile_band(bands).alias("score_band"))
        .agg(
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
            *sum_columns("transactions", "frauds"),
            (F.sum(row_count * score) / F.sum(row_count)).alias("mean_score"),
            (F.sum("frauds") / F.sum(row_count)).alias("fraud_rate"),
        )
    )


def filter_evaluable(scored: DataFrame) -> DataFrame:
    """Return the rows that have a score and a valid label."""
    labelled = evaluate_once(scored.filter(is_labelled()), "fraud_score")
    return labelled.filter(col("fraud_score").isNotNull())
