"""The baseline fraud model: a ridge logistic regression on the five standardised features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, when

from swipelake.operators.features import (
    MODEL_FEATURES,
    has_model_features,
    training_rows,
)
from swipelake.scaling.concurrent import map_concurrently
from swipelake.scaling.staging import stage

DEFAULT_PENALTY = 0.005


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(
        inputCols=[*MODEL_FEATURES], outputCol="features", handleInvalid="keep"
    )


def build_feature_vectors(silver: DataFrame) -> DataFrame:
    """Return the training rows as ``trans_id``, ``cc_num``, a ``features`` vector and ``label``."""
    vectors = _build_assembler().transform(training_rows(silver))
    return vectors.select("trans_id", "cc_num", "features", "label")


def fit_baselines(
    train_df: DataFrame, penalties: Sequence[float]
) -> list[PipelineModel]:
    """Fit one model per L2 penalty, minimising ``mean log loss + penalty * sum(weights ** 2)``.

    Each model includes the scaler fitted on ``train_df``, which must contain both classes.
    """
    scaler = StandardScaler(
        inputCol="features", outputCol="scaled_features", withMean=True
    )
    preprocessor = Pipeline(stages=[_build_assembler(), scaler]).fit(train_df)
    scaled_df = preprocessor.transform(train_df)

    def fit(penalty: float) -> PipelineModel:
        regression = LogisticRegression(
            featuresCol="scaled_features",
            # MLlib scales the L2 term by 1/2, so double the penalty.
            regParam=2 * penalty,
            standardization=False,
            tol=1e-12,
            maxIter=200,
        )
        return PipelineModel([*preprocessor.stages, regression.fit(scaled_df)])

    return map_concurrently(train_df.sparkSession, fit, penalties)


def train_baseline(
    silver: DataFrame, penalty: float = DEFAULT_PENALTY
) -> PipelineModel:
    """Fit the model on all training rows. Return an empty pipeline if either class is missing."""
    train_df = training_rows(silver).select(*MODEL_FEATURES, "label")
    with stage(train_df, has_both_labels=F.min("label") < F.max("label")) as staged:
        if not staged.totals["has_both_labels"]:
            return PipelineModel([])
        (model,) = fit_baselines(staged.frame, [penalty])
        return model


def baseline_score(model: PipelineModel) -> Column:
    """Return the fraud probability, or null if a feature is missing or the pipeline is empty.

    Uses column arithmetic to avoid building vectors and to stay within whole-stage codegen.
    """
    if not model.stages:
        return lit(None).cast("double")
    _, scaler, regression = model.stages
    terms = zip(MODEL_FEATURES, scaler.mean, scaler.std, regression.coefficients)
    margin = lit(regression.intercept)
    for name, mean, std, weight in terms:
        if std:
            margin += (col(name) - float(mean)) * float(weight / std)
    return when(has_model_features(), 1 / (1 + exp(-margin)))


def score_baseline(model: PipelineModel, silver: DataFrame) -> DataFrame:
    """Append :func:`baseline_score` as ``fraud_score``."""
    return silver.withColumn("fraud_score", baseline_score(model))
