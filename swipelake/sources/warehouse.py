"""Analyst-facing warehouse tables, backed by the Spark catalog or a data source connector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from swipelake.schema import quote_identifier, quote_literal
from swipelake.settings import Settings
from swipelake.sources.files import LakePath


class Warehouse:
    """A namespace of tables, configured by :class:`~swipelake.settings.WarehouseSettings`."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self._spark = spark
        self._target = settings.warehouse
        # The catalog would resolve a relative path against its own warehouse directory.
        self._folder = LakePath(spark, settings.folder("warehouse")).absolute()
        self._namespace = ".".join(
            map(quote_identifier, self._target.namespace.split("."))
        )

    def ensure_namespace(self) -> None:
        """Create the namespace if it is missing. For connectors, it must already exist."""
        statement = f"CREATE NAMESPACE IF NOT EXISTS {self._namespace}"
        if self._target.kind == "external":
            self._spark.sql(f"{statement} LOCATION {quote_literal(self._folder)}")
        elif self._target.kind == "managed":
            self._spark.sql(statement)

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Overwrite one table's data and schema without affecting other tables."""
        self._write(name, df, "overwrite")

    def append_rows(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self._write(name, df, "append")

    def replace_partition(
        self, name: str, df: DataFrame, column: str, value: str
    ) -> None:
        """Overwrite the partition ``column=value`` with ``df``, preserving other partitions."""
        if not self.has_table(name):
            self._write(name, df.withColumn(column, lit(value)), "overwrite", column)
            return
        aligned_df = df.select(
            *map(quote_identifier, self.read_table(name).drop(column).columns)
        )
        target = f"{self._qualified(name)} PARTITION ({quote_identifier(column)} = {quote_literal(value)})"
        target = target.replace("{", "{{").replace("}", "}}")
        self._spark.sql(
            f"INSERT OVERWRITE TABLE {target} SELECT * FROM {{rows}}", rows=aligned_df
        )

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the catalog. Not supported for connectors."""
        if self._target.kind == "connector":
            raise ValueError(
                "this job needs an external or managed warehouse, not a connector"
            )
        return self._spark.catalog.tableExists(self._qualified(name))

    def read_table(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        if self._target.kind == "connector":
            reader = self._spark.read.format(self._target.format)
            return reader.options(**self._options(name)).load()
        return self._spark.table(self._qualified(name))

    def _write(
        self, name: str, df: DataFrame, mode: str, partition_by: str | None = None
    ) -> None:
        writer = df.write.format(self._target.format).options(**self._options(name))
        if self._target.kind == "connector":
            writer.save(mode=mode)
            return
        if self._target.kind == "external":
            writer = writer.option("path", f"{self._folder}/{name}")
        writer.saveAsTable(self._qualified(name), mode=mode, partitionBy=partition_by)

    def _qualified(self, name: str) -> str:
        return f"{self._namespace}.{quote_identifier(name)}"

    def _options(self, name: str) -> dict[str, str]:
        table = f"{self._target.namespace}.{name}"
        return {
            option: str(value).replace("{table}", table)
            for option, value in self._target.options.items()
        }
