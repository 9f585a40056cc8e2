"""Per-card spending profiles, address history and fraud episodes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from swipelake.functions.clock import epoch_micros, to_micros
from swipelake.functions.measures import (
    finite_or_null,
    flag,
    fraud_amount,
    is_finite,
    is_fraud,
    is_legitimate,
    is_labelled,
    sum_columns,
    transaction_count_aggs,
)
from swipelake.operators.features import filter_timestamped
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.ordered import LastBefore, OrderedRows, SumBefore
from swipelake.scaling.ranks import medians
from swipelake.scaling.staging import stage
from swipelake.schema import TIME

_ADDRESS_COLUMNS = ("city", "state", "zip")
_PROFILE_COLUMNS = (
    "trans_id",
    "cc_num",
    TIME,
    "is_night_transaction",
    "merchant",
    "category",
    "amt",
    "is_fraud",
)


def card_profiles(silver: DataFrame) -> DataFrame:
    """Summarise each card's volume, active period, night share, spend, merchants and top category."""
    transactions = stage(
        silver.filter(col("cc_num").isNotNull()).select(*_PROFILE_COLUMNS)
    ).frame
    category_sort_key = when(
        col("category").isNotNull(), struct(-col("transactions"), "category")
    )
    card_stats = (
        transactions.groupBy("cc_num", "category")
        .agg(
            *transaction_count_aggs(),
            F.min(TIME).alias("first_seen"),
            F.max(TIME).alias("last_seen"),
            F.sum("is_night_transaction").alias("nights"),
            F.sum(finite_or_null("amt")).alias("total_amount"),
        )
        .groupBy("cc_num")
        .agg(
            *sum_columns("transactions", "frauds"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            (F.sum("nights") / F.sum("transactions")).alias("night_share"),
            *sum_columns("total_amount"),
            F.min(category_sort_key).alias("favourite"),
        )
    )
    amounts = transactions.filter(is_finite("amt")).select("cc_num", "amt", "trans_id")
    median_amounts = medians(
        amounts, ["cc_num"], ["amt", "trans_id"], lit(1), "median_amount"
    )
    merchant_counts = transactions.groupBy("cc_num").agg(
        count_distinct("merchant").alias("merchants")
    )
    return (
        card_stats.join(median_amounts, "cc_num", "left")
        .join(merchant_counts, "cc_num")
        .withColumn("top_category", col("favourite.category"))
        .drop("favourite")
    )


def build_address_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per card and continuous period at an address.

    Each period is valid until the next begins, and returning to an earlier address starts a new
    one. Rows without a card, timestamp or complete address are excluded.
    """
    address_events = filter_timestamped(silver, "cc_num", *_ADDRESS_COLUMNS).select(
        "cc_num", TIME, "trans_id", struct(*_ADDRESS_COLUMNS).alias("address")
    )
    address_changed = ~col("address").eqNullSafe(col("last_address"))
    numbered_events = (
        OrderedRows.of(stage(address_events).frame, ["cc_num"], [TIME, "trans_id"])
        .accumulate(last_address=LastBefore("address"))
        .stored()
        .accumulate(moves=SumBefore(flag(address_changed)))
        .rows.withColumn("own_no", col("moves") + flag(address_changed))
    )
    # The first row at a new address also closes the previous period, avoiding a second window.
    is_own_period = col("address_no") == col("own_no")
    periods = (
        numbered_events.withColumn("address_no", explode(sequence("moves", "own_no")))
        .filter(col("address_no") > 0)
        .groupBy(
            "cc_num",
            "address_no",
            when(is_own_period, col("address"))
            .otherwise(col("last_address"))
            .alias("place"),
        )
        .agg(
            F.min(TIME).alias("valid_from"),
            F.min(when(~is_own_period, col(TIME))).alias("valid_to"),
            count_if(is_own_period).alias("transactions"),
        )
    )
    return periods.select(
        "cc_num",
        col("address_no").cast("int"),
        "place.*",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        "transactions",
    )


def fraud_episodes(
    silver: DataFrame, max_gap: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Sessionise each card's frauds into episodes and count the legitimate purchases during each.

    A gap longer than ``max_gap`` starts a new episode. Timestamps are bucketed by that interval, so
    all frauds in a bucket belong to one episode, and every bucket an episode spans contains one of
    its frauds. Only the buckets therefore need sorting per card, and transactions are matched to
    episodes with an equi-join.
    """
    event_micros = epoch_micros(col(TIME))
    transactions = (
        filter_timestamped(silver.filter(is_labelled()), "cc_num")
        .select("trans_id", "cc_num", TIME, "merchant", "amt", "is_fraud")
        .withColumn("slot", event_micros - pmod(event_micros, lit(to_micros(max_gap))))
    )
    card_window = Window.partitionBy("cc_num").orderBy("slot")
    episode_window = Window.partitionBy("cc_num", "episode_no")
    is_same_episode = col("first") - lag("last").over(card_window) <= lit(max_gap)
    fraud_buckets = (
        transactions.filter(is_fraud())
        .groupBy("cc_num", "slot")
        .agg(F.min(TIME).alias("first"), F.max(TIME).alias("last"))
        .withColumn(
            "episode_no", F.sum(1 - flag(is_same_episode)).over(card_window).cast("int")
        )
        .select(
            "cc_num",
            "slot",
            "episode_no",
            F.min("first").over(episode_window).alias("started_at"),
            F.max("last").over(episode_window).alias("ended_at"),
        )
    )
    return (
        lookup_join(transactions, stage(fraud_buckets), ["cc_num", "slot"])
        .filter(col(TIME).between(col("started_at"), col("ended_at")))
        .groupBy("cc_num", "episode_no", "started_at", "ended_at")
        .agg(
            count_if(is_fraud()).alias("frauds"),
            fraud_amount(),
            count_distinct(when(is_fraud(), col("merchant"))).alias("merchants"),
            count_if(is_legitimate()).alias("honest_transactions"),
        )
    )
