"""Estimate the adjusted effects of category, night, age and distance on the fraud rate.

These effects are confounded in the marts: a category used at night looks risky for that reason
alone. Here a transaction's rate is modelled as a base rate times one factor per dimension,
estimated by iterative proportional fitting. Category can have high cardinality, so its factors
stay distributed. Night, age and distance form at most 32 strata, and only their totals are
collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from swipelake.functions.measures import sum_columns, transaction_count_aggs
from swipelake.operators.features import with_bands
from swipelake.scaling.staging import stage

_COVARIATES = ("is_night_transaction", "age_group", "distance_bucket")
_ITERATIONS_PER_PASS = 25

# Dimension -> value -> factor. The factor defaults to 1 for unlisted values.
Factors = dict[str, dict[str, float]]


def compute_adjusted_rates(
    silver: DataFrame, tolerance: float = 0.005, max_passes: int = 1000
) -> DataFrame:
    """Return one ``risk_factor`` per value of the four dimensions, and the shared ``base_rate``.

    Each value's fitted fraud count matches its observed count within ``tolerance``. A dimension's
    factors average 1 over all transactions, and the factor is 0 for a value without frauds.
    """
    contingency_table = stage(
        with_bands(silver)
        .groupBy(
            "category", *(col(name).cast("string").alias(name) for name in _COVARIATES)
        )
        .agg(*transaction_count_aggs())
    ).frame
    factors: Factors = {name: {} for name in _COVARIATES}
    for _ in range(max_passes):
        fitted = _fit_categories(contingency_table, factors)
        exposure = F.sum(col("transactions") * col("category_factor")).alias("exposure")
        totals = [*sum_columns("transactions", "frauds"), exposure]
        strata = fitted.groupBy(*_COVARIATES).agg(*totals).collect()
        if all(
            abs(correction - 1) <= tolerance
            for name in _COVARIATES
            for correction in _compute_corrections(strata, factors, name).values()
        ):
            return _build_factor_report(fitted, strata, factors)
        for name in _COVARIATES * _ITERATIONS_PER_PASS:
            for value, correction in _compute_corrections(
                strata, factors, name
            ).items():
                factors[name][value] = factors[name].get(value, 1.0) * correction
    raise RuntimeError(f"the risk factors did not settle within {max_passes} passes")


def _fit_categories(contingency_table: DataFrame, factors: Factors) -> DataFrame:
    """Append the covariate factors, and category factors fitted to each category's fraud count."""

    def lookup_factor(name: str) -> Column:
        cases = (
            when(col(name) == value, factor) for value, factor in factors[name].items()
        )
        return coalesce(*cases, lit(1.0))

    factor_cols = {f"{name}_factor": lookup_factor(name) for name in _COVARIATES}
    weighted_count = math.prod(map(col, factor_cols), start=col("transactions"))
    window = Window.partitionBy("category")
    category_factor = try_divide(
        F.sum("frauds").over(window), F.sum(weighted_count).over(window)
    )
    return contingency_table.withColumns(factor_cols).withColumn(
        "category_factor", coalesce(category_factor, lit(0.0))
    )


def _compute_corrections(
    strata: Sequence[Row], factors: Factors, dimension: str
) -> dict[str, float]:
    """Return the multiplicative update (observed / fitted frauds) for each value of a dimension."""
    observed = defaultdict(int)
    fitted = defaultdict(float)
    for stratum in strata:
        weight = math.prod(
            factors[name].get(stratum[name], 1.0) for name in _COVARIATES
        )
        observed[stratum[dimension]] += stratum.frauds
        fitted[stratum[dimension]] += stratum.exposure * weight
    return {
        value: frauds / fitted[value] if frauds else 0.0
        for value, frauds in observed.items()
        if factors[dimension].get(value) != 0
    }


def _build_factor_report(
    fitted: DataFrame, strata: Sequence[Row], factors: Factors
) -> DataFrame:
    """Normalise each dimension's factors to a mean of 1, absorbing the scale into the base rate."""
    row_count = sum(stratum.transactions for stratum in strata)

    def compute_mean(get_total: Callable[[Row], float]) -> float:
        return sum(map(get_total, strata)) / row_count if row_count else 0.0

    means = {"category": compute_mean(lambda stratum: stratum.exposure)}
    for name, factor_by_value in factors.items():
        means[name] = compute_mean(
            lambda stratum: stratum.transactions
            * factor_by_value.get(stratum[name], 1.0)
        )
    base_rate = math.prod(means.values())

    dimensions = [
        struct(
            lit(name).alias("dimension_name"),
            col(name).alias("dimension_value"),
            (col(f"{name}_factor") / scale if base_rate else lit(0.0)).alias(
                "risk_factor"
            ),
        )
        for name, scale in means.items()
    ]
    return (
        fitted.select(inline(array(*dimensions)), "transactions", "frauds")
        .groupBy("dimension_name", "dimension_value")
        .agg(
            *sum_columns("transactions", "frauds"),
            F.max("risk_factor").alias("risk_factor"),
        )
        .withColumn("base_rate", lit(base_rate))
    )
