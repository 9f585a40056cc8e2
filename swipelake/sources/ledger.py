"""A merge-on-read transaction table that supports upserts without a full rewrite.

Corrections are spread across the whole history, so updating rows in place would rewrite nearly
every file on every run. Instead, each run writes only its own rows as a *change set* alongside the
*base*, and readers take the latest row for each transaction. Change sets are periodically
compacted to keep their number small.

The base is bucketed and sorted by ``trans_id``, so joins against it shuffle only the changes, and
lookups skip the parts and row groups outside the requested ID range.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from swipelake.scaling.ranks import get_latest_rows
from swipelake.scaling.staging import broadcast_if_small, stage
from swipelake.sources.snapshots import TablePart, SnapshotStore

# ID of the last message applied to a row, or null if none has been applied.
VERSION_COLUMN = "last_message_id"

# Estimated broadcast size of one transaction ID.
_KEY_BYTES = 16


@dataclass(frozen=True)
class Ledger:
    """A base and its change sets, oldest first. The caller is responsible for committing them."""

    store: SnapshotStore
    parts: Sequence[TablePart]

    max_change_sets = 32
    # Compaction rewrites the base only once the changes reach this fraction of its row count.
    min_share_to_fold = 0.1

    @classmethod
    def starting_with(cls, store: SnapshotStore, base_df: DataFrame) -> Ledger:
        """Create a ledger with ``base_df`` as its base, using one bucket per shuffle partition."""
        num_buckets = int(base_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(store, [store.write(base_df, "trans_id", num_buckets)])

    def current(self, among: TablePart | None = None) -> DataFrame:
        """Return the latest row per transaction, optionally only for IDs in the part ``among``."""

        def filter_to_requested_ids(df: DataFrame) -> DataFrame:
            if not among:
                return df
            in_range_df = df.filter(
                col("trans_id").between(among.lowest, among.highest)
            )
            return in_range_df.join(self._ids(among), "trans_id", "left_semi")

        candidate_parts = [
            part for part in self.parts if not among or part.overlaps(among)
        ]
        if not candidate_parts:
            return self.store.read(among).limit(0)
        oldest_part, *change_sets = candidate_parts
        base_df = filter_to_requested_ids(self.store.read_for_joins(oldest_part))
        if not change_sets:
            return base_df
        unchanged_df = base_df.join(self._ids(*change_sets), "trans_id", "left_anti")
        changed_df = get_latest_rows(
            filter_to_requested_ids(self.store.read(*change_sets)),
            "trans_id",
            VERSION_COLUMN,
        )
        return unchanged_df.unionByName(changed_df, allowMissingColumns=True)

    def write_changes(self, updates_df: DataFrame) -> TablePart:
        """Write ``updates_df`` (one row per transaction), keeping only new or newer versions."""
        if not self.parts:
            return self.store.write(updates_df, "trans_id")
        with stage(updates_df, oldest=F.min(VERSION_COLUMN)) as incoming:
            incoming_keys_df = incoming.keys(
                "trans_id", VERSION_COLUMN
            ).withColumnRenamed(VERSION_COLUMN, "offered")
            # Parquet min/max statistics let this scan skip data written before these messages.
            recent_df = self.store.read(*self.parts).filter(
                col(VERSION_COLUMN) >= incoming.totals["oldest"]
            )
            stale_df = recent_df.join(incoming_keys_df, "trans_id").filter(
                col(VERSION_COLUMN) >= col("offered")
            )
            upserts_df = incoming.frame.join(
                stale_df.select("trans_id"), "trans_id", "left_anti"
            )
            return self.store.write(upserts_df, "trans_id")

    def including(self, change_set: TablePart) -> Ledger:
        """Return a ledger with ``change_set`` appended, compacted if it has too many of them."""
        if self.parts and not change_set.rows:
            return self
        updated_ledger = replace(self, parts=[*self.parts, change_set])
        base, *change_sets = updated_ledger.parts
        if len(change_sets) <= self.max_change_sets:
            return updated_ledger
        if sum(part.rows for part in change_sets) >= self.min_share_to_fold * base.rows:
            return updated_ledger.folded()
        compacted_df = get_latest_rows(
            self.store.read(*change_sets), "trans_id", VERSION_COLUMN
        )
        return replace(self, parts=[base, self.store.write(compacted_df, "trans_id")])

    def folded(self) -> Ledger:
        """Return a ledger with all change sets compacted into the base."""
        if len(self.parts) == 1:
            return self
        return self.starting_with(self.store, self.current())

    def _ids(self, *parts: TablePart) -> DataFrame:
        ids_df = self.store.read(*parts).select("trans_id")
        return broadcast_if_small(ids_df, sum(part.rows for part in parts) * _KEY_BYTES)
