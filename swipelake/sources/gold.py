"""Read and write the five marts of the gold layer."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from swipelake.scaling.concurrent import map_concurrently
from swipelake.schema import MART_COLUMNS, to_ddl
from swipelake.sources.files import LakePath
from swipelake.sources.parquet import read_layer, replace_layer

_COMPLETION_MARKER = "complete"


class IncompleteGoldError(RuntimeError):
    """Raised when a mart is missing or the marts may come from different runs."""


class GoldLayer:
    """Five Parquet directories under one root, named after the marts."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = LakePath(spark, root)
        self._status = self._root / "_STATUS"

    def replace(self, marts: Mapping[str, DataFrame]) -> None:
        """Overwrite all five marts."""
        with self.replacing():
            map_concurrently(
                self._spark,
                lambda name: self.write_mart(name, marts[name]),
                MART_COLUMNS,
            )

    @contextmanager
    def replacing(self) -> Iterator[None]:
        """Mark the layer as incomplete on entry, and as complete only if the block succeeds."""
        self._status.write_text("replacing")
        yield
        self._status.write_text(_COMPLETION_MARKER)

    def write_mart(self, name: str, mart_df: DataFrame) -> None:
        """Overwrite one mart. Call this inside :meth:`replacing`."""
        replace_layer(mart_df, f"{self._root.uri}/{name}")

    def read(self) -> dict[str, DataFrame]:
        """Return the marts by name. Fails if any is missing or the last overwrite is incomplete."""
        if self._status.read_text() not in (None, _COMPLETION_MARKER):
            raise IncompleteGoldError(
                f"the marts in {self._root.uri} were only partly replaced"
            )
        missing = sorted(set(MART_COLUMNS) - set(self._root.names()))
        if missing:
            raise IncompleteGoldError(f"{self._root.uri} lacks {', '.join(missing)}")
        return {
            name: read_layer(self._spark, f"{self._root.uri}/{name}", to_ddl(columns))
            for name, columns in MART_COLUMNS.items()
        }
