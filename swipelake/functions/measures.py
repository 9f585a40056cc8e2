"""Predicates, aggregates and ratios shared across reports."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, sqrt, when


def is_finite(name: str) -> Column:
    """Return false for NaN and infinities, null for null. Supports Parquet predicate pushdown."""
    return (col(name) > -math.inf) & (col(name) < math.inf)


def finite_or_null(name: str) -> Column:
    """Replace non-finite values in the column with null."""
    return when(is_finite(name), col(name))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_fraud() -> Column:
    """Check whether the transaction is labelled as fraud."""
    return col("is_fraud") == 1


def is_legitimate() -> Column:
    """Check whether the transaction is labelled as legitimate."""
    return col("is_fraud") == 0


def is_labelled() -> Column:
    """Check whether the transaction has a valid label (0 or 1)."""
    return col("is_fraud").isin(0, 1)


def transaction_count_aggs() -> list[Column]:
    """Return the count aggregates ``transactions`` (all rows) and ``frauds`` (rows labelled 1)."""
    return [F.count("*").alias("transactions"), count_if(is_fraud()).alias("frauds")]


def fraud_amount() -> Column:
    """Sum the finite amounts of fraudulent transactions as ``fraud_amount``, defaulting to 0."""
    return sum_or_zero(when(is_fraud(), finite_or_null("amt"))).alias("fraud_amount")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def exact_product(*counts: Column | int) -> Column:
    """Multiply counts as wide decimals, so ratios can be compared without division or overflow."""
    return math.prod(lit(count).cast("decimal(38,0)") for count in counts)


def compare_fraud_rate(
    factor: float, frauds: Column | int, transactions: Column | int
) -> Column:
    """Compare a row's fraud rate with ``factor * frauds / transactions`` using exact arithmetic.

    The result is positive if the row's rate is higher, zero if equal and negative if lower.
    Requires the columns produced by :func:`transaction_count_aggs`.
    """
    numerator, denominator = Fraction(str(factor)).as_integer_ratio()
    scaled_frauds = exact_product(col("frauds"), transactions, denominator)
    return scaled_frauds - exact_product(col("transactions"), frauds, numerator)


def wilson_lower_bound(successes: Column, trials: Column, z: float) -> Column:
    """Return the lower bound of the Wilson score interval for ``successes / trials``."""
    margin = z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)
