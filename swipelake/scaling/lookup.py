"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

from swipelake.functions.hashing import row_fingerprint
from swipelake.scaling.hints import never_broadcast
from swipelake.scaling.hot_keys import compute_block_boundaries, key_hash
from swipelake.scaling.staging import Staged

SALT = "_salt"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on the shared ``keys`` columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


class KeySalter:
    """Salts each hot key of ``facts_df`` across join partitions in proportion to its row count.

    ``row_id`` identifies rows within a key; where it is null, the other columns are used. Keys that
    are not hot get a single salt, so the other side of the join grows only by the number of block
    boundaries, which is bounded.
    """

    def __init__(self, facts_df: DataFrame, keys: Sequence[str], row_id: str) -> None:
        fingerprinted_df = facts_df.withColumn(SALT, row_fingerprint(facts_df, row_id))
        salt_counts = {
            key: len(boundaries) + 1
            for key, boundaries in compute_block_boundaries(
                fingerprinted_df, keys, [SALT]
            ).items()
        }
        self._row_id = row_id
        self._salts = lit(1)
        if salt_counts:
            salt_count_map = map_from_arrays(
                lit(list(salt_counts)), lit(list(salt_counts.values()))
            )
            key = key_hash(keys)
            self._salts = when(
                key.isin(list(salt_counts)), salt_count_map[key]
            ).otherwise(1)

    def spread(self, facts_df: DataFrame) -> DataFrame:
        """Assign each fact row one of its key's salt values."""
        fingerprint = row_fingerprint(facts_df, self._row_id)
        return facts_df.withColumn(SALT, pmod(F.hash(fingerprint), self._salts))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        return lookup_df.withColumn(SALT, explode(sequence(lit(0), self._salts - 1)))


def lookup_join(
    facts_df: DataFrame,
    lookup: Staged,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str = "trans_id",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts_df`` to ``lookup``, which has one row per key, using null-safe equality.

    Broadcasts the lookup table if its measured size allows, and otherwise uses :func:`salted_join`.
    """
    if lookup.fits_broadcast:
        return join_null_safe(facts_df, broadcast(lookup.frame), keys, how)
    return salted_join(
        facts_df, never_broadcast(lookup.frame), keys, how, row_id, sample_from
    )


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str = "trans_id",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`join_null_safe` as a shuffle join, salting hot keys by ``row_id``.

    Hot keys are detected by sampling ``facts_df``. Pass ``sample_from`` to sample a DataFrame that
    has the same keys and is cheaper to scan.
    """
    salter = KeySalter(facts_df if sample_from is None else sample_from, keys, row_id)
    salted_df = salter.spread(facts_df)
    replicated_df = salter.replicate(lookup_df)
    return join_null_safe(salted_df, replicated_df, [*keys, SALT], how).drop(SALT)
