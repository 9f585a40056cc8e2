"""Rule mining for minimal combinations of mart dimension values with high fraud lift."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    grouping_id,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from swipelake.functions.measures import (
    compare_fraud_rate,
    flag,
    sum_columns,
    transaction_count_aggs,
)
from swipelake.operators.features import with_bands
from swipelake.operators.marts import DIMENSIONS
from swipelake.scaling.staging import stage

# Each dimension's bit in a grouping ID. A set bit means the dimension is not in the grouping set.
_GROUPING_BITS = {name: 1 << index for index, name in enumerate(reversed(DIMENSIONS))}
_GRAND_TOTAL_GROUPING_ID = sum(_GROUPING_BITS.values())


def mine_rules(
    silver: DataFrame,
    min_lift: float = 3,
    min_frauds: int = 5,
    min_fraud_share: float = 0.01,
) -> DataFrame:
    """Return the minimal strong rules: those that contain no shorter strong rule.

    A rule fixes some of the five dimensions to non-null values; the others are null in the
    result. It is strong if its fraud rate is at least ``min_lift`` times the overall rate and it
    covers at least ``min_frauds`` frauds and ``min_fraud_share`` of all frauds.
    """
    frauds = col("frauds")
    total = col("transactions")
    base_counts = stage(
        with_bands(silver).groupBy(*DIMENSIONS).agg(*transaction_count_aggs()),
        transactions=F.sum(total),
        frauds=F.sum(frauds),
    )
    total_rows = base_counts.totals["transactions"] or 0
    total_frauds = base_counts.totals["frauds"] or 0
    min_support = max(
        min_frauds, math.ceil(Fraction(str(min_fraud_share)) * total_frauds)
    )

    null_mask = sum(
        flag(col(name).isNull()) * bit for name, bit in _GROUPING_BITS.items()
    )
    strong_rules = (
        base_counts.frame.cube(*DIMENSIONS)
        .agg(grouping_id().alias("left_out"), *sum_columns("transactions", "frauds"))
        .filter(
            (col("left_out") == null_mask)
            & (col("left_out") != _GRAND_TOTAL_GROUPING_ID)
        )
        .filter(frauds >= min_support)
        .filter(compare_fraud_rate(min_lift, total_frauds, total_rows) >= 0)
    )
    lift = try_divide(frauds * float(total_rows), total * float(total_frauds))
    return _filter_minimal_rules(strong_rules).select(
        *DIMENSIONS, total, frauds, lift.alias("lift")
    )


def _filter_minimal_rules(strong_rules: DataFrame) -> DataFrame:
    """Keep the rules for which no proper subset of their conditions is in ``strong_rules``."""
    rule_mask = col("rule.left_out")
    subset_mask = col("part")
    conditions = [
        when(subset_mask.bitwiseAND(bit) == 0, col("rule")[name])
        for name, bit in _GROUPING_BITS.items()
    ]
    candidate_masks = explode(
        sequence(lit(0), lit(_GRAND_TOTAL_GROUPING_ID - 1))
    ).alias("part")
    return (
        strong_rules.select(struct("*").alias("rule"), candidate_masks)
        .filter(subset_mask.bitwiseAND(rule_mask) == rule_mask)
        .withColumn(
            "is_strong",
            bool_or(subset_mask == rule_mask).over(Window.partitionBy(*conditions)),
        )
        .groupBy("rule")
        .agg(count_if("is_strong").alias("strong_parts"))
        .filter(col("strong_parts") == 1)
        .select("rule.*")
    )
