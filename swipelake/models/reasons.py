"""Explain high classifier scores with Shapley feature attributions.

The difference between a transaction's score and that of a reference transaction is attributed to
the inputs by their Shapley values (Sundararajan and Najmi, 2020). With five inputs the values are
exact, because all 32 coalitions are scored.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil, comb
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    desc,
    explode,
    get,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from swipelake.functions.measures import finite_or_null
from swipelake.models.classifier import CLASSIFIER_INPUTS, score_classifier
from swipelake.operators.features import night_flag
from swipelake.scaling.ranks import flag_top_percent
from swipelake.scaling.staging import stage

# The night flag is derived from the hour, so that the two are consistent in every coalition.
EXPLAINED_INPUTS = tuple(
    name for name in CLASSIFIER_INPUTS if name != "is_night_transaction"
)

_FULL_COALITION = 2 ** len(EXPLAINED_INPUTS) - 1

# Spark sizes partitions by input bytes, which does not account for scoring each alert 32 times.
_ALERTS_PER_TASK = 5_000


def compute_reference_inputs(silver: DataFrame) -> dict[str, Any]:
    """Return the approximate median of each numeric input and the most frequent category."""
    numeric_cols = [name for name in EXPLAINED_INPUTS if name != "category"]
    medians = silver.agg(
        *(
            percentile_approx(finite_or_null(name), 0.5).alias(name)
            for name in numeric_cols
        )
    )
    mode_row = (
        silver.groupBy("category").count().orderBy(desc("count"), "category").first()
    )
    return {
        **medians.first().asDict(),
        "category": mode_row.category if mode_row else None,
    }


def explain_top_scores(
    model: PipelineModel,
    typical: Mapping[str, Any],
    silver: DataFrame,
    percent: float = 1,
) -> DataFrame:
    """Return one attribution row per input for each transaction in the top ``percent`` by score.

    A transaction's ``contribution`` values sum to ``fraud_score`` minus ``typical_score``.
    ``reason_rank`` 1 marks the input that raised the score most.
    """
    scores = stage(
        score_classifier(model, silver.select("trans_id", *CLASSIFIER_INPUTS))
    )
    alerts = flag_top_percent(scores.frame, "fraud_score", percent, "is_alert").filter(
        "is_alert"
    )
    input_values = array(*(col(name).cast("string") for name in EXPLAINED_INPUTS))
    num_partitions = max(
        1, ceil(scores.rows * min(percent, 100) / 100 / _ALERTS_PER_TASK)
    )
    repartitioned = alerts.withColumn("values", input_values).repartition(
        num_partitions, "trans_id", "values"
    )

    # "own" is the coalition bitmask: input i takes the transaction's value if bit i is set, and
    # the reference value otherwise.
    coalitions = repartitioned.withColumn(
        "own", explode(sequence(lit(0), lit(_FULL_COALITION)))
    ).select(
        "trans_id",
        "own",
        "values",
        *(
            when(_is_in_coalition(input_idx), col(name))
            .otherwise(typical[name])
            .alias(name)
            for input_idx, name in enumerate(EXPLAINED_INPUTS)
        ),
    )
    scored = score_classifier(
        model,
        coalitions.withColumn(
            "is_night_transaction", night_flag(col("transaction_hour"))
        ),
    )
    attributions = [
        struct(
            _shapley_value(input_idx).alias("contribution"),
            lit(name).alias("input_name"),
            col("values")[input_idx].alias("input_value"),
        )
        for input_idx, name in enumerate(EXPLAINED_INPUTS)
    ]
    return (
        scored.groupBy("trans_id", "values")
        .agg(
            max_by("fraud_score", "own").alias("fraud_score"),
            min_by("fraud_score", "own").alias("typical_score"),
            sort_array(array(*attributions), asc=False).alias("reasons"),
        )
        .select("*", posexplode("reasons").alias("place", "reason"))
        .select(
            "trans_id",
            "fraud_score",
            "typical_score",
            (col("place") + 1).alias("reason_rank"),
            "reason.input_name",
            "reason.input_value",
            "reason.contribution",
        )
    )


def _is_in_coalition(input_idx: int) -> Column:
    return col("own").bitwiseAND(1 << input_idx) != 0


def _shapley_value(input_idx: int) -> Column:
    """Sum the weighted scores of coalitions that include the input, minus those that exclude it."""
    num_inputs = len(EXPLAINED_INPUTS)
    weights = lit(
        [1 / (num_inputs * comb(num_inputs - 1, k)) for k in range(num_inputs)]
    )
    size = bit_count("own")
    weight = when(_is_in_coalition(input_idx), get(weights, size - 1)).otherwise(
        -get(weights, size)
    )
    return F.sum(weight * col("fraud_score"))
