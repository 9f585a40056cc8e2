"""Streaming jobs that incrementally update the bronze, silver and gold layers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    regexp_extract,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from swipelake.functions.measures import finite_or_null
from swipelake.operators.features import enrich
from swipelake.operators.marts import fraud_counts
from swipelake.operators.quality import validate
from swipelake.plans.incremental import IncrementalGold
from swipelake.scaling.concurrent import map_concurrently
from swipelake.schema import BRONZE_COLUMNS, to_ddl
from swipelake.settings import Settings
from swipelake.sources.csv_archive import FILE_KEYS
from swipelake.sources.csv_files import SOURCE_FILE, read_transactions
from swipelake.sources.csv_headers import escape_glob_path
from swipelake.sources.parquet import create_empty_df
from swipelake.streaming.base import Stream
from swipelake.streaming.sinks import BatchPartitionedTable, DeduplicatedMessageTable

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Spark's placeholder for an empty string in a partition directory name.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _extract_partition_value(file_uri: Column, name: str) -> Column:
    """Extract the value of the innermost ``name=value`` directory in a path, or null if absent."""

    def url_decode(encoded: Column) -> Column:
        return try_url_decode(F.replace(encoded, lit("+"), lit("%2B")))

    pattern = f"^.*/{name}=([^/]*)/"
    # The value is escaped twice: once as a directory name and again as part of a URI.
    value = url_decode(url_decode(regexp_extract(file_uri, pattern, 1)))
    return when(value == _EMPTY_PARTITION, "").when(file_uri.rlike(pattern), value)


class BronzeStream(Stream):
    """Load each CSV file into bronze exactly once as it lands.

    Rows are tagged with their ``source_file``, plus ``split`` and ``file_id`` if the path contains
    ``split=...`` and ``file_id=...`` directories. Spark's streaming CSV source assumes one column
    order for all files, so the stream only discovers files and each batch parses them by header.
    """

    name = "bronze"

    def start(self) -> list[StreamingQuery]:
        file_path = col("_metadata.file_path")
        files = (
            self.spark.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", self.settings.streams.max_files_per_batch)
            .load(self.settings.folder("csv_landing"))
            .select(
                file_path.alias(SOURCE_FILE),
                _extract_partition_value(file_path, "split").alias("split"),
                _extract_partition_value(file_path, "file_id")
                .try_cast("bigint")
                .alias("file_id"),
            )
        )
        return [self._start_query(files, "transactions", self._load)]

    def _load(self, files: DataFrame, batch_id: int) -> None:
        # Safe to collect: a batch has one row per file, capped at max_files_per_batch.
        paths = [escape_glob_path(file[SOURCE_FILE]) for file in files.collect()]
        df = read_transactions(files.sparkSession, paths, with_source=True)
        self._table().write(df.join(broadcast(files), SOURCE_FILE, "left"), batch_id)

    def _table(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.spark, self.folder("transactions"))

    def result(self) -> DataFrame:
        if not self._table().exists():
            tags = {
                SOURCE_FILE: "string",
                "split": "string",
                "file_id": "bigint",
                "batch": "int",
            }
            return create_empty_df(self.spark, to_ddl(BRONZE_COLUMNS | tags))
        return self._table().read(columns_vary=True)

    def load_log(self) -> DataFrame:
        """Return the transaction count, fraud count and total amount for each loaded file."""
        total_amount = F.sum(finite_or_null("amt")).alias("total_amount")
        return self.result().groupBy(*FILE_KEYS).agg(*fraud_counts(), total_amount)


class SilverStream(Stream):
    """Enrich valid new transactions and append them to silver; quarantine invalid ones.

    Each message is written exactly once, even if it arrives late or is redelivered.
    """

    name = "silver"

    def start(self) -> list[StreamingQuery]:
        return [self._start_query(self._new_transactions(), "transactions", self._sort)]

    def _outputs(self, messages: DataFrame) -> dict[str, DataFrame]:
        valid, rejected = validate(messages.drop("change_type"))
        return {
            "transactions": enrich(valid, self.settings.run_date),
            "quarantine": rejected,
        }

    def _sort(self, messages: DataFrame, batch_id: int) -> None:
        outputs = self._outputs(messages)

        def append_output(name: str) -> None:
            DeduplicatedMessageTable(self.spark, self.folder(name)).append(
                outputs[name]
            )

        map_concurrently(self.spark, append_output, outputs)

    def _read(self, output_name: str) -> DataFrame:
        schema = self._outputs(self._new_transactions())[output_name].schema
        return DeduplicatedMessageTable(self.spark, self.folder(output_name)).read(
            schema
        )

    def result(self) -> DataFrame:
        return self._read("transactions")

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their ``reasons``."""
        return self._read("quarantine")


class GoldStream(Stream):
    """Update the five marts from the feed, retracting corrected or voided transactions.

    A streaming aggregation cannot retract rows, so each batch is an incremental gold update.
    """

    name = "gold"

    def start(self) -> list[StreamingQuery]:
        return [self._start_query(self._feed(), "marts", self._update)]

    def _own_settings(self) -> Settings:
        folders = {"gold": "marts", "gold_state": "state"}
        return replace(self.settings, root=self.folder(""), folders=folders)

    def _update(self, messages: DataFrame, batch_id: int) -> None:
        IncrementalGold(messages.sparkSession, self._own_settings()).merge(messages)

    def result(self) -> DataFrame:
        return IncrementalGold(self.spark, self._own_settings()).marts()
