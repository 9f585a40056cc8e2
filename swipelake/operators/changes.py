"""Apply the change data capture (CDC) feed to transactions and marts.

For each transaction, the message with the highest ``message_id`` takes precedence regardless of
arrival order. A void deletes the transaction; any other message is a full-row upsert.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, try_divide, when

from swipelake.functions.measures import flag, sum_columns
from swipelake.functions.money import amount_from_parts, split_amount
from swipelake.operators.marts import (
    AMOUNT_MART,
    MART_KEYS,
    explode_by_mart,
    with_fraud_rate,
)
from swipelake.scaling.ranks import get_latest_rows
from swipelake.scaling.staging import stage

ENVELOPE_COLUMNS = ("message_id", "received_at", "change_type")


def is_change_type(change_type: str) -> Column:
    """Check whether a message has the given change type: ``new``, ``correction`` or ``void``."""
    return col("change_type") == change_type


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each transaction."""
    return get_latest_rows(feed, "trans_id", "message_id")


def get_upserts(latest_messages: DataFrame) -> DataFrame:
    """Return the transactions to upsert, dropping voids and envelope columns."""
    return latest_messages.filter(~is_change_type("void")).drop(*ENVELOPE_COLUMNS)


def apply_changes(transactions: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the transactions after applying all upserts and deletes in the feed."""
    latest_messages = stage(get_latest_messages(feed))
    unchanged = transactions.join(
        latest_messages.keys("trans_id"), "trans_id", "left_anti"
    )
    return unchanged.unionByName(
        get_upserts(latest_messages.frame), allowMissingColumns=True
    )


def _contributions() -> dict[str, Column]:
    """Return a transaction's contribution to the running totals of each of its five mart groups.

    NaN and infinite amounts cannot be retracted from a sum, so they are counted instead.
    NaN counts as both positive and negative infinity, since their sum is NaN.
    """
    amount = col("amt")
    return {
        "transactions": lit(1),
        "labels": flag(col("is_fraud").isNotNull()),
        "label_sum": coalesce(col("is_fraud").cast("bigint"), lit(0)),
        "amounts": flag(amount.isNotNull()),
        "unbounded_above": flag(amount >= math.inf),
        "unbounded_below": flag((amount == -math.inf) | isnan(amount)),
        **split_amount("amt"),
    }


def compute_delta_totals(
    added: DataFrame, removed: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the change in additive totals per mart group: ``added`` minus ``removed``."""
    signed = added.withColumn("sign", lit(1))
    if removed is not None:
        signed = signed.unionByName(removed.withColumn("sign", lit(-1)))
    deltas = {name: col("sign") * expr for name, expr in _contributions().items()}
    exploded = explode_by_mart(signed.withColumns(deltas), *by, *deltas)
    return exploded.groupBy(*by, *MART_KEYS).agg(*sum_columns(*deltas))


def merge_totals(totals: DataFrame, delta_totals: DataFrame) -> DataFrame:
    """Add deltas to the running totals, dropping groups with no remaining transactions."""
    measure_columns = totals.drop(*MART_KEYS).columns
    merged = (
        totals.unionByName(delta_totals)
        .groupBy(*MART_KEYS)
        .agg(*sum_columns(*measure_columns))
    )
    return merged.filter(col("transactions") > 0)


def marts_from_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build stacked marts from running totals, matching a full recompute from the transactions."""
    has_pos_inf = col("unbounded_above") > 0
    has_neg_inf = col("unbounded_below") > 0
    mean_amount = (
        when(has_pos_inf & has_neg_inf, math.nan)
        .when(has_pos_inf, math.inf)
        .when(has_neg_inf, -math.inf)
        .otherwise(try_divide(amount_from_parts(), "amounts"))
    )
    return with_fraud_rate(
        totals.select(
            *by,
            *MART_KEYS,
            col("transactions").alias("total_transactions"),
            when(col("labels") > 0, col("label_sum")).alias("fraud_transactions"),
            when(col("mart") == AMOUNT_MART, mean_amount).alias("avg_amount"),
        )
    )
