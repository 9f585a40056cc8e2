"""A non-linear fraud model that also uses the merchant category and scores every row.

A random forest trains all its trees in the same few passes over the data, whereas boosting would
need a pass per tree and level. The trees regress on the 0/1 label, so their mean is a probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    SQLTransformer,
    StringIndexer,
    TargetEncoder,
    VectorAssembler,
)
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from swipelake.functions.measures import is_labelled
from swipelake.operators.features import MODEL_FEATURES
from swipelake.scaling.staging import stage
from swipelake.schema import quote_identifier

CLASSIFIER_INPUTS = (*MODEL_FEATURES, "category")

# Imputed for missing numeric values. It is below any real value, so a tree split can isolate it.
_MISSING_SENTINEL = -1e30


def _build_pipeline(trees: int, max_depth: int, seed: int) -> Pipeline:
    imputation_sql = ", ".join(
        f"if(abs({name}) < double('Infinity'), {name}, {_MISSING_SENTINEL}D) AS filled_{name}"
        for name in MODEL_FEATURES
    )
    # The prefix prevents a real category from colliding with the placeholder for null.
    category_sql = "coalesce('=' || category, 'missing') AS category_label"
    feature_cols = [*(f"filled_{name}" for name in MODEL_FEATURES), "category_risk"]
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {imputation_sql}, {category_sql} FROM __THIS__"
            ),
            StringIndexer(
                inputCol="category_label",
                outputCol="category_code",
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            TargetEncoder(
                inputCol="category_code",
                outputCol="category_risk",
                labelCol="is_fraud",
                handleInvalid="keep",
                smoothing=50.0,
            ),
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            RandomForestRegressor(
                labelCol="is_fraud",
                predictionCol="fraud_score",
                numTrees=trees,
                maxDepth=max_depth,
                maxBins=64,
                minInstancesPerNode=10,
                featureSubsetStrategy="sqrt",
                seed=seed,
            ),
        ]
    )


def train_classifier(
    silver: DataFrame,
    trees: int = 30,
    max_depth: int = 7,
    seed: int = 0,
    tasks: int = 8,
) -> PipelineModel:
    """Fit the encoders and the forest on all rows labelled 0 or 1. If there are none, scores are 0.

    Training uses ``tasks`` partitions, or more if the row count requires it. Random sampling
    depends on both the seed and the partition count.
    """
    train_df = silver.filter(is_labelled()).select(
        "trans_id", *CLASSIFIER_INPUTS, "is_fraud"
    )
    with stage(train_df) as staged:
        if not staged.rows:
            constant_scorer = SQLTransformer(
                statement="SELECT *, 0D AS fraud_score FROM __THIS__"
            )
            return PipelineModel([constant_scorer])
        return _build_pipeline(trees, max_depth, seed).fit(
            staged.in_fixed_order(tasks, "trans_id")
        )


def score_classifier(model: PipelineModel, silver: DataFrame) -> DataFrame:
    """Append ``fraud_score`` to every row, even with missing features or an unseen category."""
    return model.transform(silver).select(
        *map(quote_identifier, silver.columns), "fraud_score"
    )
