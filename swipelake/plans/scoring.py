"""Jobs that train models on silver and score the holdout transactions with the saved models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from swipelake.models.baseline import score_baseline, train_baseline
from swipelake.models.classifier import score_classifier, train_classifier
from swipelake.plans.layers import read_silver
from swipelake.schema import TIME
from swipelake.settings import Settings
from swipelake.sources.parquet import replace_layer

_SCORE_COLUMNS = ("trans_id", TIME, "amt", "is_fraud", "fraud_score")


def save_baseline(spark: SparkSession, settings: Settings) -> None:
    """Train the baseline model and save its pipeline, including feature scaling."""
    model = train_baseline(read_silver(spark, settings))
    model.write().overwrite().save(settings.folder("baseline_model"))


def save_classifier(spark: SparkSession, settings: Settings) -> None:
    """Train the non-linear classifier and save its pipeline, including feature encoding."""
    model = train_classifier(
        read_silver(spark, settings), tasks=settings.training_tasks
    )
    model.write().overwrite().save(settings.folder("classifier_model"))


def build_baseline_scores(spark: SparkSession, settings: Settings) -> DataFrame:
    """Score the holdout transactions with the saved baseline model and write the scores."""
    model = PipelineModel.load(settings.folder("baseline_model"))
    scored_df = score_baseline(model, read_silver(spark, settings, "holdout"))
    return replace_layer(
        scored_df.select(*_SCORE_COLUMNS), settings.folder("baseline_scores")
    )


def build_classifier_scores(spark: SparkSession, settings: Settings) -> DataFrame:
    """Score the holdout transactions with the saved non-linear classifier and write the scores."""
    model = PipelineModel.load(settings.folder("classifier_model"))
    scored_df = score_classifier(model, read_silver(spark, settings, "holdout"))
    return replace_layer(
        scored_df.select(*_SCORE_COLUMNS), settings.folder("classifier_scores")
    )
