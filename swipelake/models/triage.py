"""Prioritise fraud alerts for investigation and measure alert disparity across groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, row_number, try_divide

from swipelake.functions.measures import (
    is_finite,
    is_fraud,
    is_legitimate,
    transaction_count_aggs,
)
from swipelake.models.evaluation import filter_evaluable
from swipelake.operators.features import filter_timestamped, with_bands
from swipelake.operators.marts import DIMENSIONS, MART_KEYS, mart_total, explode_by_mart
from swipelake.scaling.hints import evaluate_once
from swipelake.scaling.ranks import flag_top_percent
from swipelake.scaling.staging import stage
from swipelake.schema import TIME


def investigation_queue(scored: DataFrame, cases_per_day: int = 10) -> DataFrame:
    """Return each day's top transactions by expected loss (score times amount).

    Ranking by score alone would waste investigators' time on likely but low-value frauds. For
    limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default, Spark applies
    the daily limit within each task before the ranking shuffle.
    """
    charges = scored.filter(is_finite("amt") & (col("amt") > 0))
    rank_window = Window.partitionBy("transaction_date").orderBy(
        desc("expected_loss"), "trans_id"
    )
    return (
        filter_timestamped(evaluate_once(charges, "fraud_score"), "fraud_score")
        .select(
            col(TIME).cast("date").alias("transaction_date"),
            "trans_id",
            "amt",
            "is_fraud",
            "fraud_score",
            (col("fraud_score") * col("amt")).alias("expected_loss"),
        )
        .withColumn("queue_position", row_number().over(rank_window))
        .filter(col("queue_position") <= cases_per_day)
    )


def alert_disparity(scored: DataFrame, percent: float = 5) -> DataFrame:
    """Compute alert metrics per group in the five marts, alerting on the top ``percent`` of scores.

    ``false_alarm_ratio`` is the group's false positive rate divided by the overall false positive
    rate. Rows without a score or a valid label are excluded.
    """
    evaluable = with_bands(filter_evaluable(scored)).select(
        "trans_id", *DIMENSIONS, "is_fraud", "fraud_score"
    )
    flagged = flag_top_percent(
        stage(evaluable).frame, "fraud_score", percent, "is_alert"
    )
    is_alert = col("is_alert")
    false_positives = col("false_alerts")
    negatives = col("transactions") - col("frauds")
    group_fpr = try_divide(false_positives, negatives)
    overall_fpr = try_divide(mart_total(false_positives), mart_total(negatives))
    return (
        explode_by_mart(flagged, "is_fraud", "is_alert")
        .groupBy(*MART_KEYS)
        .agg(
            *transaction_count_aggs(),
            count_if(is_alert & is_fraud()).alias("true_alerts"),
            count_if(is_alert & is_legitimate()).alias("false_alerts"),
        )
        .withColumns(
            {
                "recall": try_divide("true_alerts", "frauds"),
                "false_alarm_rate": group_fpr,
                "false_alarm_ratio": try_divide(group_fpr, overall_fpr),
            }
        )
    )
