"""Silver partitioned by month, so late data and corrections rewrite only affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from swipelake.functions.clock import month_label
from swipelake.operators.changes import get_latest_messages, get_upserts
from swipelake.operators.features import enrich
from swipelake.operators.quality import require_ids
from swipelake.plans.layers import read_silver
from swipelake.scaling.staging import stage
from swipelake.schema import TIME
from swipelake.settings import Settings
from swipelake.sources.files import LakePath
from swipelake.sources.parquet import read_layer, replace_layer
from swipelake.sources.rewrite import TableRewriter

MONTH = "transaction_month"


def with_month(silver: DataFrame) -> DataFrame:
    """Add the month partition column."""
    return silver.withColumn(MONTH, coalesce(month_label(col(TIME)), lit("unknown")))


def build_monthly_silver(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write silver partitioned by month. Null timestamps go to the ``unknown`` partition."""
    df = with_month(read_silver(spark, settings))
    return replace_layer(df, settings.folder("monthly_silver"), partition_by=MONTH)


def backfill(spark: SparkSession, settings: Settings) -> list[str]:
    """Apply the ``changes`` folder to monthly silver, and return the months that were rewritten.

    Only partitions that contain or receive a changed transaction are rewritten. The job is
    idempotent, even after an interrupted run. It does not track message ids, so the folder must
    contain the latest message for every transaction it references.
    """
    root = settings.folder("monthly_silver")
    rewriter = TableRewriter(spark, root)
    rewriter.finish_interrupted()
    with stage(
        get_latest_messages(read_layer(spark, settings.folder("changes")))
    ) as latest_messages:
        upserts_df = with_month(
            enrich(get_upserts(latest_messages.frame), settings.run_date)
        )
        existing_df = (
            read_layer(spark, root)
            if LakePath(spark, root).names()
            else upserts_df.limit(0)
        )
        changed_ids = latest_messages.keys("trans_id")
        stale_df = require_ids(existing_df).join(changed_ids, "trans_id", "left_semi")
        affected_partitions = (
            stale_df.select(MONTH).union(upserts_df.select(MONTH)).distinct()
        )
        months = sorted(month for (month,) in affected_partitions.collect())

        unchanged_df = existing_df.filter(col(MONTH).isin(months)).join(
            changed_ids, "trans_id", "left_anti"
        )
        merged_df = unchanged_df.unionByName(upserts_df, allowMissingColumns=True)
        rewriter.swap_in(
            rewriter.draft(merged_df, MONTH), [f"{MONTH}={month}" for month in months]
        )
    return months
