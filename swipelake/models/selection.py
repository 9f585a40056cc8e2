"""Tune the baseline model's L2 penalty with walk-forward validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from swipelake.functions.clock import month_label
from swipelake.models.baseline import baseline_score, fit_baselines
from swipelake.operators.features import MODEL_FEATURES, training_rows
from swipelake.scaling.concurrent import map_concurrently
from swipelake.scaling.staging import stage
from swipelake.schema import TIME
from swipelake.sources.parquet import create_empty_df

_TRIAL_SCHEMA = (
    "validation_month string, penalty double, training_rows bigint, validation_rows bigint, "
    "brier_score double"
)


def select_penalty(
    silver: DataFrame,
    penalties: Sequence[float] = (0.0005, 0.005, 0.05),
    validation_months: int = 3,
) -> DataFrame:
    """Validate the baseline model's penalties on the latest months, training only on earlier ones.

    Returns one row per month and penalty. ``is_best`` marks the penalty with the lowest mean Brier
    score, with ties going to the larger penalty. Scores are null for a month whose training data
    is missing either class.
    """
    spark = silver.sparkSession
    month = month_label(col(TIME)).alias("validation_month")
    examples = stage(
        training_rows(silver).select(month, *MODEL_FEATURES, "label")
    ).frame
    folds = _build_folds(examples, validation_months).collect()
    trials = map_concurrently(
        spark, lambda fold: _evaluate_fold(examples, fold, penalties), folds
    )

    # Every month has a row for every penalty, so ranking within a month finds the overall best.
    rank_window = Window.partitionBy("validation_month").orderBy(
        "mean_score", desc("penalty")
    )
    is_best = col("mean_score").isNotNull() & (row_number().over(rank_window) == 1)
    return (
        reduce(DataFrame.unionByName, trials, create_empty_df(spark, _TRIAL_SCHEMA))
        .withColumn(
            "mean_score", avg("brier_score").over(Window.partitionBy("penalty"))
        )
        .withColumn("is_best", is_best)
        .drop("mean_score")
    )


def _evaluate_fold(
    examples: DataFrame, fold: Row, penalties: Sequence[float]
) -> DataFrame:
    """Fit a model per penalty on prior months and validate all on the fold's month in one pass."""
    month = col("validation_month")
    if fold.has_both_labels:
        models = fit_baselines(
            examples.filter(month < fold.validation_month), penalties
        )
        scores = list(map(baseline_score, models))
    else:
        scores = [lit(None).cast("double")] * len(penalties)
    trials = [
        struct(
            lit(fold.validation_month).alias("validation_month"),
            lit(float(penalty)).alias("penalty"),
            lit(fold.training_rows).alias("training_rows"),
            count("*").alias("validation_rows"),
            avg((score - col("label")) ** 2).alias("brier_score"),
        )
        for penalty, score in zip(penalties, scores)
    ]
    validation_df = examples.filter(month == fold.validation_month)
    return validation_df.agg(array(*trials).alias("trials")).select(inline("trials"))


def _build_folds(examples: DataFrame, num_folds: int) -> DataFrame:
    """Return one fold for each of the latest months, with statistics on its training data.

    The unpartitioned window only processes one row per month.
    """
    train_window = Window.orderBy("validation_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    train_count = F.sum("validation_rows").over(train_window)
    train_frauds = F.sum("frauds").over(train_window)
    return (
        examples.groupBy("validation_month")
        .agg(count("*").alias("validation_rows"), F.sum("label").alias("frauds"))
        .withColumns(
            {
                "training_rows": coalesce(train_count, lit(0)),
                "has_both_labels": (train_frauds > 0) & (train_frauds < train_count),
            }
        )
        .orderBy(desc("validation_month"))
        .limit(num_folds)
    )
