"""Safely overwrite partitions of a Parquet table with data derived from those same partitions.

An overwrite deletes the old files before the new ones are complete, so a failure would lose data
permanently. Instead, the new rows are first staged next to the table, and a write-ahead log (WAL)
records the target partitions. These are then overwritten from the staged data, an idempotent step
that can be retried until it succeeds. Only one writer may run at a time, and readers may see an
empty partition while it is being replaced.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipelake.scaling.concurrent import map_concurrently
from swipelake.sources.files import LakePath, TempDirectory
from swipelake.sources.parquet import replace_layer

logger = logging.getLogger(__name__)

WHOLE_TABLE = ("",)


@dataclass(frozen=True)
class StagedWrite:
    """Staged ``rows`` not yet committed to a table. ``columns`` is the schema of the data files."""

    rows: DataFrame
    columns: StructType
    folder: TempDirectory


class TableRewriter:
    """Rewrites the table at ``root``. Call :meth:`finish_interrupted` before reading the table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = LakePath(spark, root)
        self._drafts = LakePath(spark, f"{root.rstrip('/')}.drafts")
        self._note = self._drafts / "_PENDING"

    def draft(self, rows: DataFrame, partition_by: str | None = None) -> StagedWrite:
        """Stage new rows, partitioned like the table, without modifying the table."""
        staging_dir = TempDirectory(self._spark, self._drafts.uri, "draft")
        rows.write.parquet(staging_dir.uri, mode="append", partitionBy=partition_by)
        data_schema = StructType(
            [field for field in rows.schema if field.name != partition_by]
        )
        return StagedWrite(
            self._spark.read.schema(rows.schema).parquet(staging_dir.uri),
            data_schema,
            staging_dir,
        )

    def swap_in(
        self,
        draft: StagedWrite,
        folders: Sequence[str] = WHOLE_TABLE,
        file_counts: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the partitions in ``folders`` with the staged data.

        ``file_counts`` optionally sets the number of evenly sized files per partition. A partition
        with no staged rows is emptied.
        """
        plan = {
            "draft": draft.folder.uri,
            "columns": draft.columns.jsonValue(),
            "folders": {name: (file_counts or {}).get(name) for name in folders},
        }
        draft.folder.keep()
        self._note.write_text(f"{json.dumps(plan)}\n")
        self._carry_out(plan)
        draft.folder.remove()

    def finish_interrupted(self) -> None:
        """Complete an interrupted rewrite, unless the whole table has since been overwritten."""
        wal_entry = self._note.read_text() or ""
        # A WAL entry without a trailing newline was truncated before any partition was modified.
        if not wal_entry.endswith("\n"):
            return
        plan = json.loads(wal_entry)
        if (self._root / "_SUCCESS").changed_after(self._note):
            plan["folders"] = {}
        self._carry_out(plan)
        logger.warning(
            "left by a stopped run, and now safe to remove: %s", plan["draft"]
        )

    def _carry_out(self, plan: Mapping) -> None:
        map_concurrently(
            self._spark, lambda name: self._replace(name, plan), plan["folders"]
        )
        self._note.write_text("")

    def _replace(self, name: str, plan: Mapping) -> None:
        staging_dir = LakePath(self._spark, plan["draft"])
        if not staging_dir.exists():
            raise FileNotFoundError(
                f"the rows of {self._root.uri} were last kept in {staging_dir.uri}"
            )
        source_paths = (
            [(staging_dir / name).uri] if (staging_dir / name).exists() else []
        )
        staged_df = self._spark.read.schema(
            StructType.fromJson(plan["columns"])
        ).parquet(*source_paths)
        num_files = plan["folders"][name]
        replace_layer(
            staged_df.repartition(num_files) if num_files else staged_df,
            (self._root / name).uri,
        )
