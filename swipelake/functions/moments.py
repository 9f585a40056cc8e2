"""Mergeable summary statistics for computing the mean and standard deviation.

A moments struct has ``size``, ``mean``, ``scatter`` (the sum of squared deviations from the
mean), ``low`` and ``high``. Unlike a plain sum of squares, it is numerically stable when values
are large and close together (Chan, Golub and LeVeque, 1983).
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    greatest,
    least,
    lit,
    reduce,
    regr_sxx,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)


def build_moments(
    size: Column, mean: Column, scatter: Column, low: Column, high: Column
) -> Column:
    """Build a moments struct from its fields."""
    return struct(
        size.alias("size"),
        mean.alias("mean"),
        scatter.alias("scatter"),
        low.alias("low"),
        high.alias("high"),
    )


def compute_moments(value: Column, window: WindowSpec | None = None) -> Column:
    """Compute the moments of the non-null values in a group, or over ``window`` if given."""
    aggs = count(value), avg(value), regr_sxx(value, value), F.min(value), F.max(value)
    return build_moments(*(agg if window is None else agg.over(window) for agg in aggs))


def merge_moments(left: Column, right: Column) -> Column:
    """Merge two moments structs. Either may be null or empty."""
    total_count = left["size"] + right["size"]
    delta = right["mean"] - left["mean"]
    right_weight = try_divide(right["size"], total_count)
    merged = build_moments(
        total_count,
        left["mean"] + delta * right_weight,
        left["scatter"]
        + right["scatter"]
        + delta * delta * left["size"] * right_weight,
        least(left["low"], right["low"]),
        greatest(left["high"], right["high"]),
    )
    return (
        when((left["size"] > 0) & (right["size"] > 0), merged)
        .when(left["size"] > 0, left)
        .otherwise(coalesce(right, left))
    )


def pool_moments(moments_array: Column) -> Column:
    """Merge a short array of moments structs, sorting first so rounding is order-independent."""
    typed_null = when(lit(False), moments_array[0])
    return reduce(sort_array(moments_array), typed_null, merge_moments)


def zscore(value: Column, moments: Column) -> Column:
    """Return the z-score using the sample stddev, or null with fewer than two distinct values."""
    stddev = sqrt(try_divide(moments["scatter"], moments["size"] - 1))
    return when(
        moments["low"] < moments["high"], try_divide(value - moments["mean"], stddev)
    )
