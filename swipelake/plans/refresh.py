"""Daily refresh of all four layers in one Spark application, resumable after a failure."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import reduce
from itertools import dropwhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from swipelake.functions.measures import sum_or_zero
from swipelake.plans import layers
from swipelake.settings import Settings
from swipelake.sources.files import LakePath
from swipelake.sources.parquet import read_layer

logger = logging.getLogger(__name__)

Job = Callable[[SparkSession, Settings], object]

# Maps each layer to the job that builds it, in execution order.
STAGES: Mapping[str, Job] = {
    "bronze": layers.build_bronze,
    "silver": layers.build_silver,
    "gold": layers.build_gold,
    "warehouse": layers.publish,
}


def refresh(
    spark: SparkSession,
    settings: Settings,
    run_id: str | None = None,
    stages: Mapping[str, Job] = STAGES,
    retries: int = 1,
) -> list[str]:
    """Rebuild bronze, silver, gold and the warehouse tables, and return the layers rebuilt.

    The run aborts if a stage still fails after ``retries`` further attempts. Each completed layer
    gets a marker file containing ``run_id``, so rerunning with the same id resumes at the first
    layer whose marker does not match, even if another run happened in between.
    """
    run_id = run_id or uuid4().hex
    run_markers = {
        layer: LakePath(spark, settings.folder(layer)) / "_RUN" for layer in stages
    }
    pending = list(
        dropwhile(lambda layer: run_markers[layer].read_text() == run_id, stages)
    )
    for layer in pending:
        if run_markers[layer].read_text() == run_id:
            run_markers[layer].write_text("")
    for layer in pending:
        logger.info("run %s: building %s", run_id, layer)
        _run_with_retries(stages[layer], spark, settings, retries)
        run_markers[layer].write_text(run_id)
    return pending


def _run_with_retries(
    job: Job, spark: SparkSession, settings: Settings, retries: int
) -> None:
    for _ in range(retries):
        try:
            job(spark, settings)
            return
        except Exception as error:
            logger.warning("trying the stage again after: %s", error)
    job(spark, settings)


def audit_layers(spark: SparkSession, settings: Settings) -> DataFrame:
    """Count rows, transactions and frauds per dataset. Totals should reconcile after a refresh."""

    def audit_dataset(
        layer: str, name: str, df: DataFrame, total_col: Column, fraud_col: str
    ) -> DataFrame:
        return df.agg(
            lit(layer).alias("layer"),
            lit(name).alias("dataset"),
            count("*").alias("stored_rows"),
            sum_or_zero(total_col).alias("total_transactions"),
            sum_or_zero(fraud_col).alias("fraud_transactions"),
        )

    audits = []
    for layer in ("bronze", "silver"):
        df = read_layer(spark, settings.folder(layer))
        audits.append(audit_dataset(layer, "transactions", df, lit(1), "is_fraud"))
    for layer, reader in (
        ("gold", layers.read_gold),
        ("warehouse", layers.read_warehouse_tables),
    ):
        audits += [
            audit_dataset(
                layer, name, mart, col("total_transactions"), "fraud_transactions"
            )
            for name, mart in reader(spark, settings).items()
        ]
    return reduce(DataFrame.union, audits)
