"""Queries that fit models on the training export and score the test export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipelake.models import (
    anomaly,
    baseline,
    classifier,
    evaluation,
    reasons,
    segments,
    selection,
    triage,
)
from swipelake.plans import scoring
from swipelake.queries.dataset import silver, create_temp_lake

_TRAIN = "card_transactions"
_TEST = "holdout_transactions"
_SCORE_COLUMNS = ("trans_id", "is_fraud", "fraud_score")


def fraud_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the baseline model, then write and return its scores."""
    settings = create_temp_lake(spark, data_dir, silver=_TRAIN, holdout=_TEST)
    scoring.save_baseline(spark, settings)
    return scoring.build_baseline_scores(spark, settings).select(*_SCORE_COLUMNS)


def fraud_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the non-linear model, then write and return its scores."""
    settings = create_temp_lake(spark, data_dir, silver=_TRAIN, holdout=_TEST)
    scoring.save_classifier(spark, settings)
    return scoring.build_classifier_scores(spark, settings).select(*_SCORE_COLUMNS)


def fraud_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for the top 1% of the non-linear model's scores."""
    train_df = silver(spark, data_dir, _TRAIN)
    model = classifier.train_classifier(train_df)
    reference_inputs = reasons.compute_reference_inputs(train_df)
    return reasons.explain_top_scores(
        model, reference_inputs, silver(spark, data_dir, _TEST)
    )


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline error under three regularization penalties using walk-forward validation."""
    return selection.select_penalty(silver(spark, data_dir, _TRAIN))


def _baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    model = baseline.train_baseline(silver(spark, data_dir, _TRAIN))
    return baseline.score_baseline(model, silver(spark, data_dir, _TEST))


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline model on the test period, by month and overall."""
    return evaluation.evaluate_scores(_baseline_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline model's mean score with the observed fraud rate per score decile."""
    return evaluation.compute_calibration(_baseline_scores(spark, data_dir))


def investigation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priority transactions to review for each day of the test period."""
    return triage.investigation_queue(_baseline_scores(spark, data_dir))


def alert_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline model's false positives and false negatives across mart groups."""
    return triage.alert_disparity(_baseline_scores(spark, data_dir))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test transactions for anomalies against the training period and flag the top 1%."""
    return anomaly.anomaly_scores(
        silver(spark, data_dir, _TRAIN), silver(spark, data_dir, _TEST)
    )


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spending features per card and assign each card to one of five segments."""
    return segments.segment_cards(silver(spark, data_dir, _TRAIN))
