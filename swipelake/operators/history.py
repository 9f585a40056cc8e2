"""End-of-day snapshots of the five marts, rebuilt from the change feed.

Snapshots are running sums of daily deltas, which avoids recomputing each day. Each transaction
version is added on the day it takes effect and subtracted on the day it is superseded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lead,
    lit,
    max_by,
    sort_array,
    struct,
)

from swipelake.operators.changes import (
    is_change_type,
    marts_from_totals,
    compute_delta_totals,
)
from swipelake.operators.features import enrich, with_bands
from swipelake.operators.marts import DIMENSIONS, MART_KEYS
from swipelake.scaling.staging import broadcast_if_small, stage

AS_OF = "as_of_date"

_MART_INPUT_COLUMNS = (*DIMENSIONS, "amt", "is_fraud")
# Estimated broadcast size of one (transaction ID, date) row.
_KEY_BYTES = 24


def mart_history(
    silver: DataFrame, feed: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Build the stacked marts for each ``as_of_date`` on which the feed received a message.

    Each snapshot reflects ``silver`` after applying all messages received by the end of that date.
    Among those, the highest ``message_id`` per transaction takes precedence, so later messages
    never change an earlier snapshot.
    """
    received_date = col("received_at").cast("date").alias("day")
    version = struct(
        "message_id", is_change_type("void").alias("is_void"), *_MART_INPUT_COLUMNS
    )
    daily_latest = stage(
        with_bands(enrich(feed, run_date))
        .groupBy("trans_id", received_date)
        .agg(max_by(version, "message_id").alias("newest"))
        .select("trans_id", "day", "newest.*"),
        days=sort_array(collect_set("day")),
    )
    snapshot_dates = lit(daily_latest.totals["days"]).cast("array<date>")

    # Each transaction has at most one row per day here, regardless of its message count.
    transaction_window = Window.partitionBy("trans_id").orderBy("day")
    versions = (
        daily_latest.frame.withColumn(
            "deciding_id", F.max("message_id").over(transaction_window)
        )
        .filter("message_id = deciding_id")
        .withColumn("until", lead("day").over(transaction_window))
        .filter("NOT is_void")
    )
    first_changes = daily_latest.frame.groupBy("trans_id").agg(
        F.min("day").alias("until")
    )
    first_changes = broadcast_if_small(first_changes, daily_latest.rows * _KEY_BYTES)
    initial_snapshot = with_bands(silver).withColumn("day", get(snapshot_dates, 0))

    def union_with_versions(date_column: str, base_df: DataFrame) -> DataFrame:
        columns = col(date_column).alias("day"), *_MART_INPUT_COLUMNS
        return (
            base_df.select(*columns)
            .union(versions.select(*columns))
            .filter("day IS NOT NULL")
        )

    superseded = initial_snapshot.join(first_changes, "trans_id")
    deltas = compute_delta_totals(
        union_with_versions("day", initial_snapshot),
        removed=union_with_versions("until", superseded),
        by=["day"],
    )
    group_window = Window.partitionBy(*MART_KEYS).orderBy("day")
    measure_columns = deltas.drop("day", *MART_KEYS).columns
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(group_window) for name in measure_columns}
    )
    last_day = coalesce(lead("day").over(group_window) - 1, array_max(snapshot_dates))
    effective_dates = F.filter(
        snapshot_dates, lambda as_of: as_of.between(col("day"), col("last_day"))
    )
    totals = (
        running_totals.withColumn("last_day", last_day)
        .filter("transactions > 0")
        .withColumn(AS_OF, explode(effective_dates))
    )
    return marts_from_totals(totals, by=[AS_OF])
