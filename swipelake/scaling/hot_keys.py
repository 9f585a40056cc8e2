"""Detection and range splitting of hot keys, which have too many rows for a single task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, floor, lit, min_by, struct, when, xxhash64

from swipelake.functions.hashing import uniform_hash

MIN_BLOCK_ROWS = "spark.swipelake.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 20_000

BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 24


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. Collisions are harmless: those keys just share block boundaries."""
    return xxhash64(lit(0), *keys)


def compute_block_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> dict[int, list[tuple]]:
    """Return the ``order_by`` values that split each hot key into blocks of similar size.

    The result is keyed by :func:`key_hash`. The last ``order_by`` column should be unique within a
    key; where it is null, the other columns identify the row. Boundaries come from a sample of at
    most ``SAMPLES_PER_BLOCK * MAX_BLOCKS`` rows, so there are at most about ``MAX_BLOCKS`` of them
    for any input. They only balance the load and never affect results.
    """
    conf = df.sparkSession.conf
    num_blocks = min(
        MAX_BLOCKS, BLOCKS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    )
    min_block_rows = int(conf.get(MIN_BLOCK_ROWS, None) or DEFAULT_MIN_BLOCK_ROWS)
    fraction = min(1.0, SAMPLES_PER_BLOCK / min_block_rows)
    sample = _sample(df, keys, order_by, fraction, SAMPLES_PER_BLOCK * num_blocks)
    if not sample:
        return {}

    estimated_rows = sum(row.candidates for row in sample) / fraction
    step = max(
        1, round(len(sample) * max(min_block_rows / estimated_rows, 1 / num_blocks))
    )
    positions_by_key = defaultdict(list)
    for (key, *position), _ in sample:
        positions_by_key[key].append(tuple(position))
    hot_key_positions = {
        key: positions
        for key, positions in positions_by_key.items()
        if len(positions) > step
    }
    return {
        key: sorted(positions, key=_nulls_first_sort_key)[step::step]
        for key, positions in hot_key_positions.items()
    }


def _nulls_first_sort_key(position: tuple) -> list[tuple]:
    return [(value is not None, value) for value in position]


def _sample(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fraction: float,
    max_rows: int,
) -> list[Row]:
    """Sample at most ``max_rows`` rows in a single scan, without knowing the total row count.

    A ``fraction`` of the rows are selected as candidates and hashed into ``max_rows`` buckets.
    Each bucket returns one candidate and its candidate count.
    """
    identity = (
        *keys,
        order_by[-1],
        when(col(order_by[-1]).isNull(), xxhash64(*order_by)),
    )
    position = struct(key_hash(keys), *order_by)
    # Implied by the full predicate, but can be applied before the sort columns are computed.
    prefilter = col(order_by[-1]).isNull() | (
        uniform_hash(*keys, order_by[-1]) < fraction
    )
    return (
        df.filter(prefilter & (uniform_hash(*identity) < fraction))
        .groupBy(floor(uniform_hash(*identity, seed=1) * max_rows).alias("slot"))
        .agg(min_by(position, uniform_hash(*identity)), count("*").alias("candidates"))
        .drop("slot")
        .collect()
    )
