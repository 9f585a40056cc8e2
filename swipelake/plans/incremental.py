"""Incremental updates to silver and the marts from the change feed.

Both targets keep a transaction :mod:`~swipelake.sources.ledger`, with voids stored as tombstones.
A message is applied only if it is newer than the ledger's row, so stale, redelivered and replayed
messages are no-ops. Write volume scales with the size of the changes, not with the full history.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swipelake.operators.changes import (
    ENVELOPE_COLUMNS,
    merge_totals,
    get_latest_messages,
    is_change_type,
    marts_from_totals,
    compute_delta_totals,
)
from swipelake.operators.features import enrich, with_bands
from swipelake.operators.marts import DIMENSIONS, unstack_marts
from swipelake.operators.quality import require_ids
from swipelake.plans.layers import read_silver
from swipelake.settings import Settings
from swipelake.sources.gold import GoldLayer
from swipelake.sources.ledger import VERSION_COLUMN, Ledger
from swipelake.sources.parquet import read_layer
from swipelake.sources.snapshots import SnapshotStore

logger = logging.getLogger(__name__)


def _initial_entries(silver: DataFrame) -> DataFrame:
    ledger_columns = {VERSION_COLUMN: lit(None).cast("bigint"), "is_void": lit(False)}
    return require_ids(silver).withColumns(ledger_columns)


def _change_entries(feed: DataFrame, settings: Settings) -> DataFrame:
    latest_messages = enrich(get_latest_messages(feed), settings.run_date)
    ledger_columns = {
        VERSION_COLUMN: col("message_id"),
        "is_void": is_change_type("void"),
    }
    return latest_messages.withColumns(ledger_columns).drop(*ENVELOPE_COLUMNS)


def _drop_tombstones(entries: DataFrame) -> DataFrame:
    return entries.filter(~col("is_void")).drop("is_void")


class FeedTarget(ABC):
    """Base class for change feed merge targets. An interrupted merge is safe to retry."""

    folder: str

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self._spark = spark
        self._settings = settings
        self._store = SnapshotStore(spark, settings.folder(self.folder))

    @abstractmethod
    def start_from(self, silver: DataFrame) -> None:
        """Initialize the target from ``silver``, discarding all previous merges."""

    @abstractmethod
    def merge(self, feed: DataFrame) -> None:
        """Apply new, corrected and voided transactions."""

    def catch_up(self) -> None:
        """Merge the ``changes`` folder, initializing from silver on the first run."""
        if not self._store.tables:
            self.start_from(read_silver(self._spark, self._settings))
        self.merge(read_layer(self._spark, self._settings.folder("changes")))
        self._report_retired_folders()

    def _ledger(self) -> Ledger:
        return Ledger(self._store, self._store.tables.get("ledger", ()))

    def _report_retired_folders(self) -> None:
        for folder in self._store.retired_folders():
            logger.info(
                "no longer in use, and safe to remove once its readers end: %s", folder
            )


class MergedSilver(FeedTarget):
    """Merge-on-read silver table. An interrupted merge leaves the previous snapshot readable."""

    folder = "merged_silver"

    def start_from(self, silver: DataFrame) -> None:
        self._store.commit(
            ledger=Ledger.starting_with(self._store, _initial_entries(silver)).parts
        )

    def merge(self, feed: DataFrame) -> None:
        ledger = self._ledger()
        changes = ledger.write_changes(_change_entries(feed, self._settings))
        self._store.commit(ledger=ledger.including(changes).parts)

    def fold(self) -> None:
        """Compact the table by rewriting it with all changes applied, so reads need no join."""
        self._store.commit(ledger=self._started_ledger().folded().parts)
        self._report_retired_folders()

    def read(self) -> DataFrame:
        """Return the current non-voided transactions, each with its ``last_message_id``."""
        return _drop_tombstones(self._started_ledger().current())

    def _started_ledger(self) -> Ledger:
        if not self._store.tables:
            raise FileNotFoundError(
                f"no merged silver in {self._settings.folder(self.folder)}"
            )
        return self._ledger()


class IncrementalGold(FeedTarget):
    """Marts derived from running totals that are updated with changed transactions only.

    The ledger stores only what is needed to retract each transaction's contribution. Ledger and
    totals are committed together, and the marts are rewritten from the totals after every run.
    """

    folder = "gold_state"

    def start_from(self, silver: DataFrame) -> None:
        ledger = Ledger.starting_with(
            self._store, self._contributions(_initial_entries(silver))
        )
        self._commit(ledger, compute_delta_totals(self._store.read(*ledger.parts)))

    def merge(self, feed: DataFrame) -> None:
        ledger = self._ledger()
        changes = ledger.write_changes(
            self._contributions(_change_entries(feed, self._settings))
        )
        upserts_df = _drop_tombstones(self._store.read(changes))
        if ledger.parts:
            delta = compute_delta_totals(
                upserts_df, removed=_drop_tombstones(ledger.current(among=changes))
            )
            totals = merge_totals(
                self._store.read(*self._store.tables["totals"]), delta
            )
        else:
            totals = compute_delta_totals(upserts_df)
        self._commit(ledger.including(changes), totals)

    def marts(self) -> DataFrame:
        """Return the last commit's stacked marts. Unlike the gold folders, they are never partial."""
        return marts_from_totals(self._store.read(*self._store.tables["totals"]))

    @staticmethod
    def _contributions(entries: DataFrame) -> DataFrame:
        banded_df = with_bands(entries)
        return banded_df.select(
            "trans_id", *DIMENSIONS, "amt", "is_fraud", VERSION_COLUMN, "is_void"
        )

    def _commit(self, ledger: Ledger, totals: DataFrame) -> None:
        self._store.commit(ledger=ledger.parts, totals=[self._store.write(totals)])
        GoldLayer(self._spark, self._settings.folder("gold")).replace(
            unstack_marts(self.marts())
        )


def upsert_silver(spark: SparkSession, settings: Settings) -> None:
    """Merge the ``changes`` folder into merged silver, which starts as a copy of silver."""
    MergedSilver(spark, settings).catch_up()


def fold_silver(spark: SparkSession, settings: Settings) -> None:
    """Compact merged silver by applying all changes. Run this before read-heavy workloads."""
    MergedSilver(spark, settings).fold()


def update_gold(spark: SparkSession, settings: Settings) -> None:
    """Apply the ``changes`` folder to the marts, initializing them from silver on the first run."""
    IncrementalGold(spark, settings).catch_up()
