"""Stage intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import math
import re
import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import wraps
from typing import Any, ParamSpec, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from swipelake.functions.hashing import row_fingerprint
from swipelake.schema import quote_identifier
from swipelake.sources.files import TempDirectory

MAX_BROADCAST_BYTES = "spark.swipelake.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# MLlib caches each partition as one block, at about 250 bytes per row for a 30-tree forest.
TRAINING_ROWS_PER_TASK = 500_000

_WORD_BYTES = 8

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_staged_folders: ContextVar[set[TempDirectory]] = ContextVar("staged_folders")


def scratch_folder(spark: SparkSession, label: str) -> TempDirectory:
    """A new folder under ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder when that is not set.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="swipelake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return TempDirectory(spark, checkpoint_dir, label)


def _fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    threshold = spark.conf.get(MAX_BROADCAST_BYTES, None)
    return size_bytes <= int(threshold or DEFAULT_MAX_BROADCAST_BYTES)


def broadcast_if_small(frame: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` fits the threshold. Use for joins without key skew."""
    return (
        broadcast(frame) if _fits_broadcast(frame.sparkSession, size_bytes) else frame
    )


@dataclass(frozen=True)
class Staged:
    """A materialised intermediate result and the metrics collected while writing it.

    When used as a context manager, the staged data is deleted on exit.
    """

    frame: DataFrame
    rows: int
    size_bytes: int
    totals: dict[str, Any]
    folder: TempDirectory

    @property
    def fits_broadcast(self) -> bool:
        """Whether the uncompressed size is within the broadcast threshold."""
        return _fits_broadcast(self.frame.sparkSession, self.size_bytes)

    def fits_broadcasts(self, num_broadcasts: int) -> bool:
        """Return whether ``num_broadcasts`` copies together fit the broadcast threshold."""
        return _fits_broadcast(
            self.frame.sparkSession, self.size_bytes * num_broadcasts
        )

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits. Use for joins without key skew."""
        return broadcast_if_small(self.frame, self.size_bytes)

    def keys(self, *columns: str) -> DataFrame:
        """Like :meth:`join_side`, but select and size only the given fixed-width columns."""
        size_bytes = self.rows * (1 + len(columns)) * _WORD_BYTES
        return broadcast_if_small(self.frame.select(*columns), size_bytes)

    def in_fixed_order(self, tasks: int, row_id: str) -> DataFrame:
        """Repartition and sort deterministically by ``row_id``, falling back to the row values.

        Uses at least ``tasks`` partitions, and more if needed to keep their mean size within
        :data:`TRAINING_ROWS_PER_TASK`. MLlib draws random numbers by row position, so a fixed order
        makes a seed produce the same model regardless of input partitioning, session config or
        recomputation of a lost partition.
        """
        fingerprint = row_fingerprint(self.frame, row_id)
        min_partitions = math.ceil(self.rows / TRAINING_ROWS_PER_TASK)
        repartitioned_df = self.frame.repartition(
            max(tasks, min_partitions), fingerprint
        )
        return repartitioned_df.sortWithinPartitions(
            fingerprint, *map(quote_identifier, self.frame.columns)
        )

    def renamed(self, **renames: str) -> Staged:
        """Return the same staged data with columns renamed, given as ``old="new"``."""
        return replace(self, frame=self.frame.withColumnsRenamed(renames))

    def discard(self) -> None:
        """Delete the staged data. No action that reads it may run afterwards."""
        self.folder.remove()

    def __enter__(self) -> Staged:
        return self

    def __exit__(self, *error: object) -> None:
        self.discard()


def stage(frame: DataFrame, **totals: Column) -> Staged:
    """Materialise ``frame`` as Parquet and truncate its lineage.

    Its size and the aggregates in ``totals`` are observed during the write, without an extra pass.
    """
    spark = frame.sparkSession
    folder = scratch_folder(spark, "staged")
    _staged_folders.get(set()).add(folder)
    row_bytes = sum(
        (
            _estimate_value_bytes(col(quote_identifier(field.name)), field.dataType)
            for field in frame.schema
        ),
        _WORD_BYTES,
    )
    observation = Observation()
    frame.observe(
        observation,
        count("*").alias("_rows"),
        F.sum(lit(row_bytes)).alias("_bytes"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    ).write.parquet(folder.uri, mode="append")
    metrics = dict(observation.get)
    return Staged(
        frame=spark.read.schema(frame.schema).parquet(folder.uri),
        rows=metrics.pop("_rows"),
        size_bytes=metrics.pop("_bytes") or 0,
        totals=metrics,
        folder=folder,
    )


def discards_intermediates(
    function: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate a function to delete the data it stages, unless returned directly or in a tuple."""

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        created_folders = set()
        token = _staged_folders.set(created_folders)
        try:
            result = function(*args, **kwargs)
        finally:
            _staged_folders.reset(token)
        results = result if isinstance(result, tuple) else (result,)
        returned_folders = created_folders & {
            item.folder for item in results if isinstance(item, Staged)
        }
        _staged_folders.get(set()).update(returned_folders)
        for folder in created_folders - returned_folders:
            folder.remove()
        return result

    return wrapper


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            _WORD_BYTES,
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return (coalesce(array_size(value), lit(0)).cast("long") + 1) * _WORD_BYTES
    if isinstance(kind, (ArrayType, MapType)):
        return _estimate_value_bytes(value.cast("string"), StringType())
    if isinstance(kind, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + _WORD_BYTES
    return _WORD_BYTES
