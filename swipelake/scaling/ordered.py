"""Skew-resistant running aggregates over the ordered rows of each key.

A standard window sends all rows of a key to one task. This module splits each hot key into
contiguous blocks, evaluates the window per block, and merges in the partial aggregates of the
key's other blocks. Results are exact, and only hot keys are split.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from swipelake.functions.measures import flag
from swipelake.functions.moments import merge_moments, build_moments, compute_moments
from swipelake.scaling.hints import evaluate_once
from swipelake.scaling.hot_keys import compute_block_boundaries, key_hash
from swipelake.scaling.lookup import join_null_safe
from swipelake.scaling.staging import stage

_BLOCK = "_block"
_HOT_KEY = "_hot_key"


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class Accumulator(ABC):
    """A window aggregate that can be computed per block and then merged."""

    def __init__(self, value: Column | str) -> None:
        self.value = col(value) if isinstance(value, str) else value

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Return a row's local result, computed over its own block only."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate of a whole block, with rows ordered by ``sort_key``."""

    @abstractmethod
    def across(self, summary: Column, block_window: WindowSpec) -> Column:
        """Return a block's carry-in value, computed from the block summaries of its key."""

    @abstractmethod
    def merge(self, carry: Column, local: Column) -> Column:
        """Return a row's final result. ``carry`` is null for a key that was not split."""


class SumBefore(Accumulator):
    """Running sum over the preceding rows of the key, or 0 if there are none."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(_preceding_frame(row_window))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def across(self, summary: Column, block_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_frame(block_window))

    def merge(self, carry: Column, local: Column) -> Column:
        return coalesce(carry + local, carry, local, lit(0))


class Total(Accumulator):
    """Sum over all rows of the key."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(_unbounded_frame(row_window))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def across(self, summary: Column, block_window: WindowSpec) -> Column:
        return F.sum(summary).over(_unbounded_frame(block_window))

    def merge(self, carry: Column, local: Column) -> Column:
        return coalesce(carry, local)


class MaxBefore(Accumulator):
    """Running maximum over the preceding rows of the key.

    For monotonically increasing values this equals :class:`LastBefore` but avoids a sort.
    """

    def within(self, row_window: WindowSpec) -> Column:
        return F.max(self.value).over(_preceding_frame(row_window))

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def across(self, summary: Column, block_window: WindowSpec) -> Column:
        return F.max(summary).over(_preceding_frame(block_window))

    def merge(self, carry: Column, local: Column) -> Column:
        return greatest(carry, local)


class LastBefore(Accumulator):
    """Last non-null value among the preceding rows of the key."""

    def within(self, row_window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(_preceding_frame(row_window))

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def across(self, summary: Column, block_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(_preceding_frame(block_window))

    def merge(self, carry: Column, local: Column) -> Column:
        return coalesce(local, carry)


class MomentsBefore(Accumulator):
    """Running :mod:`~swipelake.functions.moments` over the preceding rows of the key."""

    def within(self, row_window: WindowSpec) -> Column:
        return compute_moments(self.value, _preceding_frame(row_window))

    def summary(self, sort_key: Column) -> Column:
        return compute_moments(self.value)

    def across(self, summary: Column, block_window: WindowSpec) -> Column:
        preceding = _preceding_frame(block_window)
        # Centre on one of the block means to avoid catastrophic cancellation below.
        origin = first(summary["mean"], ignorenulls=True).over(
            _unbounded_frame(block_window)
        )
        offset = summary["mean"] - origin
        count = F.sum(summary["size"]).over(preceding)
        mean_offset = try_divide(F.sum(summary["size"] * offset).over(preceding), count)
        sum_squares = F.sum(summary["scatter"] + summary["size"] * offset**2).over(
            preceding
        )
        return build_moments(
            count,
            origin + mean_offset,
            sum_squares - count * mean_offset**2,
            F.min(summary["low"]).over(preceding),
            F.max(summary["high"]).over(preceding),
        )

    def merge(self, carry: Column, local: Column) -> Column:
        return merge_moments(carry, local)


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by ``keys`` and sorted by ``order``, with hot keys split into blocks.

    Example::

        ordered = OrderedRows.of(purchases, ["cc_num"], ["transaction_timestamp", "trans_id"])
        ordered.accumulate(spent_before=SumBefore("amt")).rows
    """

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot_keys: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedRows:
        """Sample ``df`` to find block boundaries and assign each row a block ID.

        Nulls sort first, and the last ``order_by`` column should be unique within a key.
        Null keys are treated like any other key; with no keys, the ordering is global. Block IDs
        are derived from the row's own values, so they are deterministic across task retries.
        """
        boundaries = compute_block_boundaries(df, keys, order_by)
        return cls(
            _with_block_id(df, keys, order_by, boundaries),
            keys,
            order_by,
            list(boundaries),
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all accumulator columns added so far."""
        return self.blocked.drop(_BLOCK)

    def stored(self) -> OrderedRows:
        """Materialize the rows if there are hot keys, as a later step would compute them twice."""
        return (
            replace(self, blocked=stage(self.blocked).frame) if self.hot_keys else self
        )

    def accumulate(self, **accumulators: Accumulator) -> OrderedRows:
        """Add one column per accumulator. Subsequent calls can reference these columns."""
        row_window = Window.partitionBy(*self.keys, _BLOCK).orderBy(*self.order)
        result_df = self.blocked.withColumns(
            {name: acc.within(row_window) for name, acc in accumulators.items()}
        )
        carry_cols = {name: f"_inherited_{name}" for name in accumulators}
        if self.hot_keys:
            # Safe to broadcast: one row per hot-key block, and the number of blocks is bounded.
            carry_df = broadcast(
                self._inheritance(accumulators).withColumnsRenamed(carry_cols)
            )
            result_df = join_null_safe(
                result_df, carry_df, [*self.keys, _BLOCK], "left"
            )
        else:
            result_df = result_df.withColumns(
                {carry_cols[name]: when(lit(False), col(name)) for name in accumulators}
            )
        merged_cols = {
            name: acc.merge(col(carry_cols[name]), col(name))
            for name, acc in accumulators.items()
        }
        return replace(
            self, blocked=result_df.withColumns(merged_cols).drop(*carry_cols.values())
        )

    def _inheritance(self, accumulators: dict[str, Accumulator]) -> DataFrame:
        sort_key = struct(*self.order)
        block_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        return (
            self.blocked.filter(key_hash(self.keys).isin(self.hot_keys))
            .groupBy(*self.keys, _BLOCK)
            .agg(
                *(
                    acc.summary(sort_key).alias(name)
                    for name, acc in accumulators.items()
                )
            )
            .withColumns(
                {
                    name: acc.across(col(name), block_window)
                    for name, acc in accumulators.items()
                }
            )
        )


def _with_block_id(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries: dict[int, list[tuple]],
) -> DataFrame:
    """Add a block ID: the number of boundaries at or before the row for hot keys, otherwise 0.

    Uses a binary search that computes one bit of the ID per projection, so that it stays
    within whole-stage codegen.
    """
    blocked_df = df.withColumn(_BLOCK, lit(0))
    if not boundaries:
        return blocked_df
    blocked_df = blocked_df.withColumn(
        _HOT_KEY, when(key_hash(keys).isin(list(boundaries)), key_hash(keys))
    )
    sort_schema = blocked_df.select(_HOT_KEY, *order_by).schema
    sorted_boundaries = [
        (key, *boundary) for key in sorted(boundaries) for boundary in boundaries[key]
    ]
    for bit in reversed(range(len(sorted_boundaries).bit_length())):
        is_at_or_after = _is_at_or_after_boundary(
            sort_schema, sorted_boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        )
        blocked_df = blocked_df.withColumn(
            _BLOCK, 2 * col(_BLOCK) + flag(is_at_or_after)
        )
    # Each projection references the previous one several times. An optimizer rule that traced the
    # block ID through them, as happens for join keys, would build an exponentially large expression.
    return evaluate_once(blocked_df.drop(_HOT_KEY), _BLOCK)


def _is_at_or_after_boundary(
    sort_schema: StructType, boundaries: Sequence[tuple]
) -> Column:
    """Return whether the row sorts at or after the boundary indexed by its partial block ID.

    Compares column by column, because Spark would box every field of a struct.
    """
    is_at_or_after = lit(True)
    for field, values in reversed(list(zip(sort_schema, zip(*boundaries)))):
        # One JSON literal is far cheaper to pass to Spark than thousands of individual literals.
        boundary_array = from_json(
            lit(json.dumps(values, default=str)), ArrayType(field.dataType)
        )
        value = col(field.name)
        boundary = get(boundary_array, _BLOCK)
        is_at_or_after = when(value.eqNullSafe(boundary), is_at_or_after).otherwise(
            boundary.isNull() | (value > boundary)
        )
    return is_at_or_after & (col(_BLOCK) < len(boundaries))
