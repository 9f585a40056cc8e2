"""Read and write lake layers stored as Parquet directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, inline, lit


def read_layer(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a layer, using its stored schema by default.

    An empty partitioned layer has no data files, so reading it requires an explicit ``schema``.
    """
    return spark.read.load(path, format="parquet", schema=schema)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, as a placeholder for missing files."""
    return (
        spark.range(0)
        .limit(0)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
    )


def replace_layer(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite everything at ``path`` with ``df`` and read the written data back."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RowCounter:
    """Counts rows at one point in a query plan during a write, without an extra pass."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the row count observation attached."""
        return df.observe(self._observation, count("*").alias("rows"))

    @property
    def rows(self) -> int:
        """The row count, available once the write has finished."""
        return self._observation.get["rows"]
