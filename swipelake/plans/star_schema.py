"""Load transactions into a star schema: a fact table with cardholder and merchant dimensions.

Dimensions are append-only, so their surrogate keys are stable and safe to use in other tables.
Facts are overwritten one split at a time. Loads are idempotent, even after an interrupted run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from swipelake.plans.layers import read_silver
from swipelake.scaling.concurrent import map_concurrently
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.ranks import with_rank
from swipelake.scaling.staging import Staged, stage
from swipelake.settings import Settings
from swipelake.sources.warehouse import Warehouse

FACT_TABLE = "fact_transactions"

# Source folder in the lake for each split.
SPLIT_FOLDERS = {"train": "silver", "test": "holdout"}


@dataclass(frozen=True)
class Dimension:
    """A table with one surrogate ``key`` per ``attributes`` combination (null-safe equality)."""

    table: str
    key: str
    attributes: Sequence[str]

    def read(self, warehouse: Warehouse) -> Staged:
        """Read the dimension table and stage it so that its size is known for joins."""
        return stage(warehouse.read_table(self.table))

    def extend(self, warehouse: Warehouse, transactions: DataFrame) -> Staged:
        """Append new combinations with keys above the current maximum and return the full table."""
        new_rows = transactions.select(*self.attributes).distinct()
        max_key = 0
        if warehouse.has_table(self.table):
            existing_rows = warehouse.read_table(self.table)
            new_rows = new_rows.subtract(existing_rows.select(*self.attributes))
            max_key = existing_rows.agg(F.max(self.key)).first()[0] or 0
        with stage(
            new_rows.withColumn("place", xxhash64(*self.attributes))
        ) as staged_rows:
            ranked_df = with_rank(staged_rows.frame, [], ["place"], lit(1))
            surrogate_key = (col("rows_before") + max_key + 1).alias(self.key)
            warehouse.append_rows(
                self.table, ranked_df.select(surrogate_key, *self.attributes)
            )
        return self.read(warehouse)


DIMENSIONS = (
    Dimension(
        "dim_cardholder", "cardholder_key", ("cc_num", "dob", "city", "state", "zip")
    ),
    Dimension("dim_merchant", "merchant_key", ("merchant", "category")),
)


def publish_star_schema(
    spark: SparkSession, settings: Settings, split: str = "train"
) -> None:
    """Load one split into the warehouse's fact table and its two dimensions.

    Fails without writing facts unless every transaction matches exactly one row in each dimension.
    """
    warehouse = Warehouse(spark, settings)
    warehouse.ensure_namespace()
    facts = transactions = read_silver(spark, settings, SPLIT_FOLDERS[split])
    dim_tables = map_concurrently(
        spark, lambda dim: dim.extend(warehouse, transactions), DIMENSIONS
    )
    for dimension, table in zip(DIMENSIONS, dim_tables, strict=True):
        facts = lookup_join(facts, table, dimension.attributes, "left").drop(
            *dimension.attributes
        )

    key_counts = {dimension.key: count(dimension.key) for dimension in DIMENSIONS}
    with stage(facts, **key_counts) as staged_facts:
        if {staged_facts.rows, *staged_facts.totals.values()} != {transactions.count()}:
            raise RuntimeError(
                "some transactions do not match exactly one row of each dimension"
            )
        warehouse.replace_partition(FACT_TABLE, staged_facts.frame, "split", split)
    for table in dim_tables:
        table.discard()


def read_star_schema(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the fact table and join it to its dimensions."""
    warehouse = Warehouse(spark, settings)
    joined_df = facts = warehouse.read_table(FACT_TABLE)
    for dimension in DIMENSIONS:
        joined_df = lookup_join(
            joined_df, dimension.read(warehouse), [dimension.key], sample_from=facts
        )
    return joined_df
