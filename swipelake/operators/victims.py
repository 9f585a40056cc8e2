"""Time to first fraud per card, and estimated savings from blocking compromised cards."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
    log1p,
    try_divide,
    when,
)

from swipelake.functions.clock import SECONDS_PER_HOUR, seconds_between
from swipelake.functions.measures import (
    finite_or_null,
    is_fraud,
    is_legitimate,
    is_labelled,
    sum_or_zero,
)
from swipelake.operators.features import filter_timestamped
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.ordered import OrderedRows, SumBefore, Total
from swipelake.scaling.staging import stage
from swipelake.schema import TIME


def with_first_fraud_time(df: DataFrame) -> DataFrame:
    """Add each card's ``first_fraud`` time, if any. Expects non-null card numbers and timestamps."""
    first_frauds = stage(
        df.filter(is_fraud()).groupBy("cc_num").agg(F.min(TIME).alias("first_fraud"))
    )
    return lookup_join(df, first_frauds, ["cc_num"], "left")


def blocking_savings(
    silver: DataFrame,
    reaction_hours: Sequence[int] = (0, 1, 6, 24, 72),
    blocked_for: timedelta = timedelta(days=7),
) -> DataFrame:
    """Estimate the savings from blocking each card after its first fraud, per reaction time.

    The block starts ``reaction_hours`` after that fraud and lasts ``blocked_for``. It declines all
    transactions in that interval (start exclusive, end inclusive), including legitimate ones.
    ``prevented_share`` is relative to the total amount of frauds with a card number and timestamp.
    """
    labelled_df = filter_timestamped(silver.filter(is_labelled()), "cc_num")
    seconds_since_fraud = seconds_between(col("first_fraud"), col(TIME))
    seconds_since_block = seconds_since_fraud - col("reaction_hours") * SECONDS_PER_HOUR
    is_declined = (seconds_since_block > 0) & (
        seconds_since_block <= blocked_for.total_seconds()
    )
    is_prevented = is_declined & is_fraud()
    is_false_decline = is_declined & is_legitimate()

    def sum_amount_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, finite_or_null("amt")))

    return (
        with_first_fraud_time(
            labelled_df.select("trans_id", "cc_num", TIME, "amt", "is_fraud")
        )
        .filter(col("first_fraud").isNotNull())
        .withColumn("reaction_hours", explode(lit(list(reaction_hours))))
        .groupBy("reaction_hours")
        .agg(
            count_if(is_prevented).alias("prevented_frauds"),
            sum_amount_if(is_prevented).alias("prevented_amount"),
            try_divide(sum_amount_if(is_prevented), sum_amount_if(is_fraud())).alias(
                "prevented_share"
            ),
            count_if(is_false_decline).alias("declined_honest"),
            sum_amount_if(is_false_decline).alias("declined_honest_amount"),
        )
    )


def time_to_first_fraud(silver: DataFrame) -> DataFrame:
    """The share of cards defrauded by each week after their first purchase (Kaplan and Meier).

    A card is at risk until its first fraud or its last purchase, so cards that were seen only
    briefly do not dilute the later weeks. Weeks count from 0; one that no card leaves has no row.
    """
    seconds_at_risk = seconds_between(
        col("first_seen"), coalesce("first_fraud", "last_seen")
    )
    week = (
        floor(seconds_at_risk / timedelta(weeks=1).total_seconds())
        .cast("int")
        .alias("week")
    )
    weekly_counts = stage(
        filter_timestamped(silver, "cc_num")
        .groupBy("cc_num")
        .agg(
            F.min(TIME).alias("first_seen"),
            F.max(TIME).alias("last_seen"),
            F.min(when(is_fraud(), col(TIME))).alias("first_fraud"),
        )
        .groupBy(week)
        .agg(count("*").alias("leaving"), count("first_fraud").alias("cards_hit"))
    )
    at_risk = col("cards") - col("left_earlier")
    hazard = col("cards_hit") / at_risk
    survival_curve = (
        OrderedRows.of(weekly_counts.frame, [], ["week"])
        .accumulate(cards=Total("leaving"), left_earlier=SumBefore("leaving"))
        .accumulate(log_spared=SumBefore(log1p(-hazard)))
    )
    return survival_curve.rows.select(
        "week",
        at_risk.alias("cards_at_risk"),
        "cards_hit",
        hazard.alias("weekly_risk"),
        (1 - exp("log_spared") * (1 - hazard)).alias("share_hit"),
    )
