"""Compaction of the small files that daily appends create in monthly silver."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, regexp_extract

from swipelake.functions.measures import (
    finite_or_null,
    sum_or_zero,
    transaction_count_aggs,
)
from swipelake.plans.backfill import MONTH
from swipelake.scaling.staging import stage
from swipelake.settings import Settings
from swipelake.sources.parquet import read_layer
from swipelake.sources.rewrite import TableRewriter


def files_by_month(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return the data file count and total bytes per month, using only file metadata."""
    root = settings.folder("monthly_silver")
    month = regexp_extract("path", f"^.*/{MONTH}=([^/]+)/", 1).alias(MONTH)
    listing = spark.read.load(root, format="binaryFile", recursiveFileLookup=True)
    return listing.groupBy(month).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact_silver(spark: SparkSession, settings: Settings) -> list[str]:
    """Compact monthly silver partitions that have more files than ``target_file_bytes`` requires.

    Each is rewritten into the required number of evenly sized files, with its data unchanged. Row
    counts are verified before old files are removed, and an interrupted run is safe to retry.
    Nothing may append to the table during compaction. Returns the months that were rewritten.
    """
    root = settings.folder("monthly_silver")
    rewriter = TableRewriter(spark, root)
    rewriter.finish_interrupted()
    target_counts = {
        month: target_count
        for month, file_count, size_bytes in files_by_month(spark, settings).collect()
        if file_count > (target_count := ceil(size_bytes / settings.target_file_bytes))
    }
    if not target_counts:
        return []

    files_per_partition = {
        f"{MONTH}={month}": count for month, count in target_counts.items()
    }
    partition_paths = (f"{root}/{name}" for name in files_per_partition)
    existing_df = spark.read.option("basePath", root).parquet(
        *partition_paths, mergeSchema=True
    )
    draft = rewriter.draft(existing_df, MONTH)
    counts_before, counts_after = (
        dict(df.groupBy(MONTH).count().collect()) for df in (existing_df, draft.rows)
    )
    if counts_before != counts_after:
        raise RuntimeError(
            f"the copy has {counts_after} rows by month instead of {counts_before}"
        )
    rewriter.swap_in(draft, list(files_per_partition), files_per_partition)
    return sorted(target_counts)


def compact_and_audit(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run :func:`compact_silver`, and report before/after file counts and data totals per month."""
    files_before = stage(
        files_by_month(spark, settings).toDF(MONTH, "files_before", "bytes_before")
    )
    compact_silver(spark, settings)
    files_after = files_by_month(spark, settings).select(
        MONTH, col("files").alias("files_after")
    )
    schema = f"cc_num bigint, amt double, is_fraud int, {MONTH} string"
    monthly_totals = (
        read_layer(spark, settings.folder("monthly_silver"), schema)
        .groupBy(MONTH)
        .agg(
            *transaction_count_aggs(),
            count_distinct("cc_num").alias("cards"),
            sum_or_zero(finite_or_null("amt")).alias("total_amount"),
        )
    )
    return files_before.frame.join(files_after, MONTH).join(monthly_totals, MONTH)
