"""Queries for the full silver table and for each of its derived columns."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipelake.operators.features import MODEL_FEATURES, with_bands
from swipelake.plans import extracts, layers
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import silver, create_temp_lake
from swipelake.schema import DISTANCE, TIME
from swipelake.sources.parquet import read_layer


def silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return silver: every bronze row enriched with the five feature columns."""
    return layers.build_silver(
        spark, create_temp_lake(spark, data_dir, bronze="card_transactions")
    )


SILVER_ENRICH_SQL = f"SELECT * FROM {sql.with_features('card_transactions')}"


def transaction_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's wall-clock timestamp, or null if it cannot be parsed."""
    return silver(spark, data_dir).select("trans_id", TIME)


TRANSACTION_TIMESTAMP_SQL = f"SELECT trans_id, transaction_timestamp FROM {sql.SILVER}"


def transaction_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day for each transaction."""
    return silver(spark, data_dir).select("trans_id", "transaction_hour")


TRANSACTION_HOUR_SQL = f"SELECT trans_id, transaction_hour FROM {sql.SILVER}"


def customer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardholder's age at the end of the run year for each transaction."""
    return silver(spark, data_dir).select("trans_id", "customer_age")


CUSTOMER_AGE_SQL = f"SELECT trans_id, customer_age FROM {sql.SILVER}"


def is_night_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions that occurred between 22:00 and 05:59."""
    return silver(spark, data_dir).select("trans_id", "is_night_transaction")


IS_NIGHT_TRANSACTION_SQL = f"SELECT trans_id, is_night_transaction FROM {sql.SILVER}"


def distance_customer_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance in km from the cardholder's home to the merchant for each transaction."""
    return silver(spark, data_dir).select("trans_id", DISTANCE)


DISTANCE_CUSTOMER_MERCHANT_SQL = (
    f"SELECT trans_id, distance_customer_merchant FROM {sql.SILVER}"
)


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's age group, as used by the age mart."""
    return with_bands(silver(spark, data_dir)).select("trans_id", "age_group")


AGE_GROUP_SQL = f"SELECT trans_id, age_group FROM {sql.SILVER}"


def distance_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's distance bucket, as used by the distance mart."""
    return with_bands(silver(spark, data_dir)).select("trans_id", "distance_bucket")


DISTANCE_BUCKET_SQL = f"SELECT trans_id, distance_bucket FROM {sql.SILVER}"


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table and return it with the feature vector expanded into scalar columns."""
    settings = create_temp_lake(spark, data_dir, silver="card_transactions")
    extracts.build_feature_table(spark, settings)
    features_df = read_layer(spark, settings.folder("features"))
    return features_df.withColumn("entries", vector_to_array(col("features"))).select(
        "trans_id",
        "cc_num",
        *(
            col("entries")[index].alias(name)
            for index, name in enumerate(MODEL_FEATURES)
        ),
        "label",
    )


FEATURE_TABLE_SQL = f"SELECT * FROM {sql.TRAINING_ROWS}"
