"""Erasure of cardholder transactions from the four layers of the daily refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit, when

from swipelake.plans import layers
from swipelake.plans.refresh import audit_layers
from swipelake.scaling.concurrent import map_concurrently
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.staging import Staged, stage
from swipelake.settings import Settings
from swipelake.sources.parquet import read_layer
from swipelake.sources.rewrite import TableRewriter

_ROW_LAYERS = ("bronze", "silver")


def erase_cards(spark: SparkSession, settings: Settings) -> None:
    """Erase all transactions for the cards (``cc_num``) listed in the ``erasure_requests`` folder.

    Bronze and silver are rewritten if they contain matching rows, physically deleting them. Marts
    and warehouse tables are rebuilt from the remaining data. An interrupted run is safe to retry.
    The CSV exports and other derived tables are not modified.
    """
    requests = read_layer(spark, settings.folder("erasure_requests"))
    cards = (
        requests.select("cc_num").dropna().distinct().withColumn("_erased", lit(True))
    )
    with stage(cards) as cards_to_erase:
        folders = map(settings.folder, _ROW_LAYERS)
        map_concurrently(
            spark,
            lambda folder: _erase_from_folder(spark, folder, cards_to_erase),
            folders,
        )
    layers.build_gold(spark, settings)
    layers.publish(spark, settings)


def erase_and_audit(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run :func:`erase_cards`, and report remaining totals and erased transactions per dataset."""
    audit_before = stage(audit_layers(spark, settings)).frame.select(
        "layer", "dataset", col("total_transactions").alias("before")
    )
    erase_cards(spark, settings)
    card_count = lit(None).cast("bigint")
    for layer in _ROW_LAYERS:
        count_df = read_layer(spark, settings.folder(layer)).agg(
            count_distinct("cc_num")
        )
        card_count = when(col("layer") == layer, count_df.scalar()).otherwise(
            card_count
        )
    metrics = {
        "cards": card_count,
        "erased_transactions": expr("before - total_transactions"),
    }
    audit_after = audit_layers(spark, settings).join(audit_before, ["layer", "dataset"])
    return audit_after.withColumns(metrics).drop("before")


def _erase_from_folder(spark: SparkSession, folder: str, cards: Staged) -> None:
    rewriter = TableRewriter(spark, folder)
    rewriter.finish_interrupted()
    df = read_layer(spark, folder)
    if (
        not df.select("cc_num")
        .distinct()
        .join(cards.keys("cc_num"), "cc_num")
        .isEmpty()
    ):
        retained_df = (
            lookup_join(df, cards, ["cc_num"], "left")
            .filter("_erased IS NULL")
            .drop("_erased")
        )
        rewriter.swap_in(rewriter.draft(retained_df))
