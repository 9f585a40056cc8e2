"""Jobs that each write one table derived from silver."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from swipelake.models.baseline import build_feature_vectors
from swipelake.operators.cards import build_address_history
from swipelake.operators.drilldowns import fraud_cube
from swipelake.operators.history import AS_OF, mart_history
from swipelake.operators.privacy import mask
from swipelake.operators.quality import require_ids
from swipelake.operators.sketches import card_sketches, weighted_sample
from swipelake.plans.layers import read_silver
from swipelake.scaling.staging import discards_intermediates
from swipelake.settings import Settings
from swipelake.sources.parquet import RowCounter, read_layer, replace_layer

logger = logging.getLogger(__name__)


def build_feature_table(spark: SparkSession, settings: Settings) -> int:
    """Write feature vectors and labels for training, and return the number of dropped rows."""
    silver = read_silver(spark, settings)
    output_counter = RowCounter()
    replace_layer(
        output_counter.watch(build_feature_vectors(silver)), settings.folder("features")
    )
    dropped_count = silver.count() - output_counter.rows
    logger.info(
        "stored %d rows and left out %d without features or label",
        output_counter.rows,
        dropped_count,
    )
    return dropped_count


@discards_intermediates
def build_cardholder_history(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write each card's address history with validity periods."""
    history = build_address_history(read_silver(spark, settings))
    return replace_layer(history, settings.folder("cardholder_history"))


def build_cube(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write the fraud measures for every combination of the mart dimensions."""
    return replace_layer(
        fraud_cube(read_silver(spark, settings)), settings.folder("cube")
    )


@discards_intermediates
def build_mart_history(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write end-of-day mart snapshots for each day of the feed, partitioned by date."""
    silver = require_ids(read_silver(spark, settings))
    history = mart_history(
        silver, read_layer(spark, settings.folder("feed")), settings.run_date
    )
    return replace_layer(
        history.repartition(AS_OF), settings.folder("mart_history"), AS_OF
    )


def build_card_sketches(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write mergeable sketches of distinct card counts per state and month."""
    sketches = card_sketches(read_silver(spark, settings))
    return replace_layer(sketches, settings.folder("card_sketches"))


def build_sample(spark: SparkSession, settings: Settings) -> DataFrame:
    """Write a weighted sample of silver that includes all fraudulent transactions."""
    return replace_layer(
        weighted_sample(read_silver(spark, settings)), settings.folder("sample")
    )


def build_masked_export(
    spark: SparkSession, settings: Settings, secret: str
) -> DataFrame:
    """Write a masked copy of silver without card numbers, birth dates or home addresses."""
    masked_df = mask(read_silver(spark, settings), secret)
    return replace_layer(masked_df, settings.folder("masked_export"))
