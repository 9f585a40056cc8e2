"""Parquet sinks for idempotent micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit
from pyspark.sql.types import StructType

from swipelake.scaling.staging import broadcast_if_small
from swipelake.sources.files import LakePath

# Estimated broadcast size of one message id.
_ID_BYTES = 16


@contextmanager
def cache_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch within the context so that multiple actions do not re-read it."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


class BatchPartitionedTable:
    """A table partitioned by micro-batch id. A retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        df.write.parquet(f"{self._root}/batch={batch_id}", mode="overwrite")

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return LakePath(self._spark, self._root).exists()

    def read(self, columns_vary: bool = False) -> DataFrame:
        """Read all rows with their ``batch`` id, merging schemas if ``columns_vary`` is set."""
        return self._spark.read.parquet(self._root, mergeSchema=columns_vary)


def _to_partition_date(time_col: str) -> Column:
    """Derive the partition date from a timestamp column, defaulting to the Unix epoch for nulls."""
    return coalesce(col(time_col).cast("date"), lit(date(1970, 1, 1)))


class DatePartitionedTable:
    """An append-only table, partitioned by date so readers list only the partitions they need."""

    def __init__(
        self, spark: SparkSession, root: str, date_col: str = "received_date"
    ) -> None:
        self._spark = spark
        self._root = LakePath(spark, root)
        self._day = date_col

    def add(self, df: DataFrame, time_col: str) -> None:
        """Append ``df``, partitioned by the date of ``time_col``.

        Rebalancing writes one file per date instead of one per date and task. Adaptive query
        execution still splits a skewed partition across multiple tasks.
        """
        dated = df.withColumn(self._day, _to_partition_date(time_col)).hint(
            "rebalance", self._day
        )
        dated.write.parquet(self._root.uri, mode="append", partitionBy=self._day)

    def read(
        self, schema: StructType, date_filter: Callable[[date], bool] = lambda day: True
    ) -> DataFrame:
        """Read partitions matching ``date_filter``. ``schema`` is needed in case none match."""
        partition_paths = [
            f"{self._root.uri}/{name}"
            for name in self._root.names()
            if date_filter(date.fromisoformat(name.partition("=")[2]))
        ]
        return self._spark.read.schema(schema).parquet(*partition_paths)


class DeduplicatedMessageTable(DatePartitionedTable):
    """A table deduplicated by message id and partitioned by received date.

    A redelivery has the same ``received_at`` as the original, so only the partitions for a batch's
    dates need to be checked for duplicates. This requires no streaming state or watermark,
    and is exact regardless of arrival order.
    """

    def append(self, messages: DataFrame) -> set[date]:
        """Append messages not yet in the table and return the partition dates of all input rows."""
        with cache_batch(messages.dropDuplicates(["message_id"])) as deduped:
            partition_date = _to_partition_date("received_at")
            days, min_id, max_id, row_count = deduped.agg(
                collect_set(partition_date),
                F.min("message_id"),
                F.max("message_id"),
                count("*"),
            ).first()
            # A partition holds far more ids than a batch, so filter them before any shuffle.
            message_ids = broadcast_if_small(
                deduped.select("message_id"), row_count * _ID_BYTES
            )
            existing_ids = (
                self.read(message_ids.schema, lambda day: day in days)
                .filter(col("message_id").between(min_id, max_id))
                .join(message_ids, "message_id", "left_semi")
            )
            self.add(
                deduped.join(existing_ids, "message_id", "left_anti"), "received_at"
            )
        return set(days)

    def first_deliveries(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Store a micro-batch and return the messages not seen in an earlier ``batch``.

        Retrying a batch after a crash returns the same result.
        """
        tagged = messages.withColumn("batch", lit(batch_id).cast("bigint"))
        days = self.append(tagged)
        return self.read(tagged.schema, lambda day: day in days).filter(
            col("batch") == batch_id
        )
