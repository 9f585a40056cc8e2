"""Replay a stored change feed in arrival order."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from swipelake.functions.clock import epoch_micros


def split_into_batches(
    df: DataFrame, sort_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_batches`` consecutive ranges with similar row counts.

    ``sort_key`` must be numeric and non-null. Rows with the same key stay in the same batch.
    """
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    (bounds,) = df.agg(percentile_approx(sort_key, quantiles)).first()
    bound_filters = [sort_key <= bound for bound in sorted(set(bounds or []))[:-1]]
    return [
        df.filter(up_to_current & ~up_to_previous)
        for up_to_previous, up_to_current in pairwise(
            [lit(False), *bound_filters, lit(True)]
        )
    ]


def split_feed_into_batches(feed_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a change feed into consecutive batches by ``received_at``."""
    return split_into_batches(feed_df, epoch_micros(col("received_at")), num_batches)
