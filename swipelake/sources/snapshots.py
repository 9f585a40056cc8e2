"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a directory that it is reading, and an interrupted overwrite loses the data.
Every write therefore goes to a new directory, and a small versioned manifest lists the current
directories. Writing the next manifest commits the change. Only one writer may run at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from swipelake.schema import to_ddl, quote_identifier, quote_literal
from swipelake.sources.files import LakePath


@dataclass(frozen=True)
class TablePart:
    """Metadata for one Parquet directory of a table.

    If ``key`` is set, ``lowest`` and ``highest`` are the min and max of that column. ``buckets`` is
    the bucket count if the files are bucketed by the key.
    """

    name: str
    rows: int
    columns: dict[str, str]
    key: str | None = None
    lowest: int | None = None
    highest: int | None = None
    buckets: int | None = None

    def overlaps(self, other: TablePart) -> bool:
        """Return whether the key ranges of the two parts may overlap."""
        if self.lowest is None or other.lowest is None:
            return not (self.key and other.key)
        return self.lowest <= other.highest and other.lowest <= self.highest


class SnapshotStore:
    """Named tables under one root, as of the latest commit when the store was opened."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._data = LakePath(spark, f"{root}/data")
        self._manifests = LakePath(spark, f"{root}/manifests")
        self._hint = self._manifests / "_recent"
        self.version = self._latest_version()
        manifest = (
            json.loads(self._manifest(self.version).read_text()) if self.version else {}
        )
        self.tables: dict[str, Sequence[TablePart]] = {
            table: [TablePart(**part) for part in parts]
            for table, parts in manifest.items()
        }

    def read(self, *parts: TablePart) -> DataFrame:
        """Read one or more parts with a merged schema, filling missing columns with null."""
        columns = {
            name: dtype for part in parts for name, dtype in part.columns.items()
        }
        paths = (self._folder(part.name) for part in parts)
        return self._spark.read.schema(to_ddl(columns)).parquet(*paths)

    def read_for_joins(self, part: TablePart) -> DataFrame:
        """Read one part, preserving any bucketing so that joins on its key do not shuffle it."""
        if not part.buckets:
            return self.read(part)
        key = quote_identifier(part.key)
        with self._passing_table() as temp_table:
            self._spark.sql(
                f"CREATE TABLE {temp_table} ({to_ddl(part.columns)}) USING parquet"
                f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {part.buckets} BUCKETS"
                f" LOCATION {quote_literal((self._data / part.name).absolute())}"
            )
            return self._spark.table(temp_table)

    def write(
        self, df: DataFrame, key: str | None = None, num_buckets: int | None = None
    ) -> TablePart:
        """Write ``df`` to a new part, which is not visible to readers until it is committed."""
        name = f"{self.version + 1}-{uuid4().hex}"
        observation = Observation()
        key_stats = (
            (F.min(key).alias("lowest"), F.max(key).alias("highest")) if key else ()
        )
        output_df = df.repartition(num_buckets, key) if num_buckets else df
        writer = output_df.observe(
            observation, count("*").alias("rows"), *key_stats
        ).write
        if num_buckets:
            writer = writer.bucketBy(num_buckets, key).sortBy(key)
            with self._passing_table() as temp_table:
                writer.saveAsTable(
                    temp_table, "parquet", path=(self._data / name).absolute()
                )
        else:
            writer.parquet(self._folder(name))
        return TablePart(
            name,
            columns=dict(df.dtypes),
            key=key,
            buckets=num_buckets,
            **observation.get,
        )

    def commit(self, **tables: Sequence[TablePart]) -> None:
        """Commit ``tables`` as the next snapshot. Fails if another writer has committed first."""
        manifest = {table: list(map(asdict, parts)) for table, parts in tables.items()}
        self._manifest(self.version + 1).publish_text(json.dumps(manifest))
        self.version, self.tables = self.version + 1, tables
        self._hint.write_text(str(self.version))

    def retired_folders(self) -> list[str]:
        """List unreferenced directories left by earlier versions or interrupted runs.

        Readers of an earlier version may still need them, so cleanup is left to the owner.
        """
        active_part_names = {
            part.name for parts in self.tables.values() for part in parts
        }
        return [
            self._folder(name)
            for name in self._data.names()
            if name not in active_part_names
            and int(name.partition("-")[0]) <= self.version
        ]

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a name for a temporary external table, and drop the table on exit.

        The table is needed because Spark stores bucketing metadata only in the catalog.
        """
        temp_table = f"swipelake_part_{uuid4().hex}"
        try:
            yield temp_table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def _latest_version(self) -> int:
        """Find the latest version by probing forward from a possibly stale version hint.

        Streaming jobs produce too many manifests to list.
        """
        version = int(self._hint.read_text() or 0)
        while self._manifest(version + 1).exists():
            version += 1
        return version

    def _folder(self, name: str) -> str:
        return f"{self._data.uri}/{name}"

    def _manifest(self, version: int) -> LakePath:
        return self._manifests / f"{version:012d}"
