"""Base class for streaming jobs: output paths, the feed source and query startup.

The streams avoid watermarks, which would drop late-arriving data. State is stored in
date-partitioned tables instead, and each batch reads only the partitions it needs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swipelake.operators.changes import is_change_type
from swipelake.schema import FEED_COLUMNS, to_ddl
from swipelake.settings import Settings
from swipelake.streaming.sinks import DeduplicatedMessageTable


class Stream(ABC):
    """A streaming job that can be restarted at any point without data loss or duplicates."""

    name: str

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings

    @abstractmethod
    def start(self) -> list[StreamingQuery]:
        """Start the job's queries, resuming from their checkpoints."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output so far. The job must have run at least once."""

    def run(self) -> None:
        """Start the job and await termination. If one query fails, the others are stopped."""
        queries = self.start()
        try:
            active = queries
            while active:
                active = [
                    query for query in active if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def folder(self, subpath: str) -> str:
        """Return the path of one of this job's outputs or checkpoints."""
        return f"{self.settings.folder('streams')}/{self.name}/{subpath}"

    def _feed(self) -> DataFrame:
        """Read the change feed as a Parquet file stream."""
        reader = self.spark.readStream.schema(to_ddl(FEED_COLUMNS))
        if max_bytes := self.settings.streams.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.parquet(self.settings.folder("feed"))

    def _new_transactions(self) -> DataFrame:
        """Return the feed without corrections and voids. Redeliveries are not deduplicated."""
        return self._feed().filter(is_change_type("new"))

    def _inbox(self) -> DeduplicatedMessageTable:
        """Return the table of ingested messages, used to deduplicate redeliveries."""
        return DeduplicatedMessageTable(self.spark, self.folder("inbox"))

    def _start_query(
        self,
        df: DataFrame,
        output_name: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that passes micro-batches to ``write_batch``, which must be idempotent."""
        checkpoint = self.folder(f"checkpoints/{output_name}")
        writer = df.writeStream.foreachBatch(write_batch).option(
            "checkpointLocation", checkpoint
        )
        trigger_seconds = self.settings.streams.trigger_seconds
        if trigger_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
