"""Data cleaning jobs that quarantine malformed lines and invalid rows for inspection."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, struct

from swipelake.functions.measures import sum_or_zero
from swipelake.operators.csv_checks import split_valid_and_malformed
from swipelake.operators.features import enrich
from swipelake.operators.quality import (
    assign_ids,
    deduplicate,
    standardize_types,
    validate,
)
from swipelake.plans.layers import write_marts
from swipelake.scaling.concurrent import run_concurrently
from swipelake.settings import Settings
from swipelake.sources.parquet import RowCounter, read_layer, replace_layer

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Row counts by outcome for a clean refresh."""

    received: int
    kept: int
    rejected: int
    duplicates: int


def quarantine_csv(spark: SparkSession, settings: Settings) -> DataFrame:
    """Load well-formed records from the CSV archive into bronze and quarantine malformed lines."""
    valid_df, malformed_df = split_valid_and_malformed(
        read_layer(spark, settings.folder("csv_archive"))
    )
    _, quarantined_df = run_concurrently(
        spark,
        lambda: replace_layer(
            valid_df, settings.folder("bronze_splits"), partition_by="split"
        ),
        lambda: replace_layer(malformed_df, settings.folder("csv_quarantine")),
    )
    return quarantined_df


def validate_bronze(
    spark: SparkSession, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Write the valid bronze rows, and quarantine the rest unchanged with rejection reasons."""
    valid_df, rejected_df = validate(read_layer(spark, settings.folder("bronze")))
    stored_df, quarantined_df = run_concurrently(
        spark,
        lambda: replace_layer(valid_df, settings.folder("valid")),
        lambda: replace_layer(rejected_df, settings.folder("quarantine")),
    )
    return stored_df, quarantined_df


def clean_refresh(spark: SparkSession, settings: Settings) -> CleaningReport:
    """Build clean silver and the marts from typed, validated and deduplicated rows only.

    Bronze may be typed or all strings. Quarantined rows keep their raw values in ``received``,
    since casting turns unparseable values into nulls. If the row counts do not reconcile, the job
    fails before writing the marts.
    """
    return _run_clean_refresh(
        spark, settings, read_layer(spark, settings.folder("bronze")), deduplicate
    )


def refresh_without_ids(spark: SparkSession, settings: Settings) -> CleaningReport:
    """Run a clean refresh on an export without row ids, assigning an id to each transaction.

    Deduplication keeps a row with the highest fraud label. Output rows and ids are deterministic
    and independent of input order. Any existing ``trans_id`` column is ignored.
    """

    def deduplicate_and_assign_ids(valid_df: DataFrame) -> DataFrame:
        return assign_ids(deduplicate(valid_df, first_by=-col("is_fraud")))

    bronze = read_layer(spark, settings.folder("bronze")).drop("trans_id")
    return _run_clean_refresh(spark, settings, bronze, deduplicate_and_assign_ids)


def _run_clean_refresh(
    spark: SparkSession,
    settings: Settings,
    bronze: DataFrame,
    deduplicate_fn: Callable[[DataFrame], DataFrame],
) -> CleaningReport:
    valid_df, rejected_df = validate(
        standardize_types(bronze.withColumn("received", struct("*")))
    )

    rejected_counter = RowCounter()
    dedup_metrics = Observation()
    deduped_df = deduplicate_fn(valid_df.drop("received", "failed_values")).observe(
        dedup_metrics,
        count("*").alias("kept"),
        sum_or_zero(col("copies") - 1).alias("duplicates"),
    )
    silver, _, input_count = run_concurrently(
        spark,
        lambda: replace_layer(
            enrich(deduped_df, settings.run_date), settings.folder("clean_silver")
        ),
        lambda: replace_layer(
            rejected_counter.watch(rejected_df), settings.folder("quarantine")
        ),
        bronze.count,
    )

    report = CleaningReport(
        received=input_count, rejected=rejected_counter.rows, **dedup_metrics.get
    )
    logger.info("%s", report)
    if report.kept + report.rejected + report.duplicates != report.received:
        raise RuntimeError(f"the rows do not add up: {report}")
    write_marts(spark, settings, silver)
    return report
