"""Exact ranks, medians and latest-row deduplication for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    lit,
    max_by,
    nanvl,
    percentile_approx,
    struct,
)

from swipelake.scaling.ordered import OrderedRows, SumBefore, Total

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``rows_before`` and ``group_rows``, counting each row ``weight`` times."""
    ordered = OrderedRows.of(df, keys, order_by)
    return ordered.accumulate(
        rows_before=SumBefore(weight), group_rows=Total(weight)
    ).rows


def quantile_band(num_bands: int) -> Column:
    """Return the quantile band of its group, from 1 to ``num_bands``, where a ranked row starts."""
    band_index = call_function("div", num_bands * col("rows_before"), col("group_rows"))
    return band_index.cast("int") + 1


def medians(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Compute the weighted median of the first ``order_by`` column per key.

    For an even count, the two middle values are averaged. Spark's built-in ``median`` is avoided
    because it holds all distinct values of a group in the memory of one task.
    """
    rows_before = col("rows_before")
    group_size = col("group_rows")
    spans_midpoint = (2 * rows_before <= group_size) & (
        2 * (rows_before + weight) >= group_size
    )
    middle_df = with_rank(df, keys, order_by, weight).filter(spans_midpoint)
    return middle_df.groupBy(*keys).agg(avg(order_by[0]).alias(output_col))


def flag_top_percent(
    df: DataFrame, score_col: str, percent: float, output_col: str
) -> DataFrame:
    """Flag the highest-scoring ``percent`` of rows, rounded up, breaking ties by lowest ID.

    The result is exact, but only candidate rows are shuffled and ranked: those up to an approximate
    percentile that exceeds ``percent`` by twice its error bound, including all ties.
    ``df`` is scanned several times, so it should be materialized.
    """
    negated_score = -col(score_col)
    # Match the ranking order: nulls first, NaN last.
    sort_key = coalesce(nanvl(negated_score, lit(math.inf)), lit(-math.inf))
    fraction = min(1.0, max(0.0, percent / 100) + 2 / _PERCENTILE_ACCURACY)
    total_rows, cutoff = df.agg(
        count("*"), percentile_approx(sort_key, fraction, _PERCENTILE_ACCURACY)
    ).first()
    candidates_df = df.filter(sort_key <= cutoff).withColumn(
        "_descending", negated_score
    )
    return (
        with_rank(candidates_df, [], ["_descending", "trans_id"], lit(1))
        .withColumn(output_col, col("rows_before") * 100 < total_rows * percent)
        .drop("_descending", "rows_before", "group_rows")
        .unionByName(df.filter(sort_key > cutoff).withColumn(output_col, lit(False)))
    )


def get_latest_rows(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the latest row per key by ``version_col``, deduplicating map-side before the shuffle."""
    latest_row = max_by(struct("*"), version_col).alias("_newest")
    return df.groupBy(key).agg(latest_row).select("_newest.*")
