"""Segment cards by purchase amount, time of day and distance from home."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, ln, log1p, struct

from swipelake.functions.measures import is_finite, transaction_count_aggs
from swipelake.scaling.concurrent import map_concurrently
from swipelake.scaling.hints import evaluate_once
from swipelake.scaling.staging import stage
from swipelake.schema import DISTANCE

SPENDING_FEATURES = ("log_amount", "night_share", "log_distance")


def build_spending_features(silver: DataFrame) -> DataFrame:
    """Compute per-card :data:`SPENDING_FEATURES` from purchases with amount, hour and distance."""
    purchases = silver.filter(
        col("cc_num").isNotNull() & is_finite("amt") & (col("amt") > 0)
    )
    return (
        evaluate_once(purchases, "transaction_hour", DISTANCE)
        .filter(col("transaction_hour").isNotNull() & is_finite(DISTANCE))
        .groupBy("cc_num")
        .agg(
            *transaction_count_aggs(),
            avg(ln("amt")).alias("log_amount"),
            avg("is_night_transaction").alias("night_share"),
            avg(log1p(DISTANCE)).alias("log_distance"),
        )
    )


def segment_cards(
    silver: DataFrame,
    segments: int = 5,
    restarts: int = 5,
    seed: int = 0,
    tasks: int = 8,
) -> DataFrame:
    """Cluster cards by k-means on standardised spending features and add each segment's fraud rate.

    K-means can converge to a poor local optimum, so the lowest-cost restart is kept. Labels are
    not used for clustering. Random initialisation depends on both the seed and the partition
    count, which is ``tasks``, or more if the number of cards requires it.
    """
    features = struct(*SPENDING_FEATURES)
    cards = stage(
        build_spending_features(silver), differ=F.min(features) < F.max(features)
    )
    if cards.totals["differ"]:
        ordered_cards = cards.in_fixed_order(tasks, "cc_num")
        assignments = _assign_clusters(
            ordered_cards, segments, range(seed, seed + restarts)
        )
    else:
        assignments = cards.frame.withColumn("segment", lit(0))
    # One row per segment, so it is small enough to broadcast.
    segment_rates = assignments.groupBy("segment").agg(
        (F.sum("frauds") / F.sum("transactions")).alias("segment_fraud_rate")
    )
    joined = assignments.join(broadcast(segment_rates), "segment")
    return joined.select(*assignments.columns, "segment_fraud_rate")


def _assign_clusters(cards: DataFrame, segments: int, seeds: range) -> DataFrame:
    vectors = VectorAssembler(
        inputCols=list(SPENDING_FEATURES), outputCol="habits"
    ).transform(cards)
    scaler = StandardScaler(inputCol="habits", outputCol="features", withMean=True)
    scaled_df = scaler.fit(vectors).transform(vectors)

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments, seed=seed, tol=0.01, maxIter=50, predictionCol="segment"
        )
        return kmeans.fit(scaled_df)

    models = map_concurrently(cards.sparkSession, fit, seeds)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).drop("habits", "features")
