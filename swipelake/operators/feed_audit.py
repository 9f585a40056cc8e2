"""Change feed monitoring: message volume, corrections and label latency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from swipelake.functions.clock import seconds_between
from swipelake.functions.measures import finite_or_null, is_fraud, sum_or_zero
from swipelake.functions.parsing import parse_timestamp
from swipelake.operators.changes import is_change_type
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.ordered import LastBefore, OrderedRows
from swipelake.scaling.ranks import with_rank
from swipelake.scaling.staging import stage
from swipelake.schema import BRONZE_COLUMNS, TIME

# Maximum difference between event time and receipt time, in either direction, to count as on time.
MAX_ARRIVAL_DELAY = timedelta(hours=24)

CORRECTABLE_COLUMNS = tuple(name for name in BRONZE_COLUMNS if name != "trans_id")


def is_on_time() -> Column:
    """Check whether the event time is within :data:`MAX_ARRIVAL_DELAY` of receipt. Never null."""
    return (F.abs(col(TIME) - col("received_at")) <= lit(MAX_ARRIVAL_DELAY)).eqNullSafe(
        True
    )


def feed_health(feed: DataFrame) -> DataFrame:
    """Report message counts by change type, redeliveries and ingestion lag per received date.

    ``untimely`` counts the new transactions that the event-time streams exclude. Lag is measured
    from event time to receipt, and covers only new transactions that are on time.
    """
    messages = (
        feed.withColumn(TIME, parse_timestamp(col("trans_date_trans_time")))
        .groupBy("message_id", "received_at", "change_type", TIME)
        .agg(count("*").alias("deliveries"))
    )
    is_new = is_change_type("new")
    lag_seconds = when(
        is_new & is_on_time(), seconds_between(col(TIME), col("received_at"))
    )
    return messages.groupBy(col("received_at").cast("date").alias("received_date")).agg(
        count("*").alias("messages"),
        F.sum(col("deliveries") - 1).alias("redeliveries"),
        count_if(is_new).alias("new_transactions"),
        count_if(is_change_type("correction")).alias("corrections"),
        count_if(is_change_type("void")).alias("voids"),
        count_if(is_new & ~is_on_time()).alias("untimely"),
        avg(lag_seconds).alias("mean_lag_seconds"),
        F.max(lag_seconds).alias("max_lag_seconds"),
    )


def label_maturity(feed: DataFrame) -> DataFrame:
    """Count frauds by the number of days between receipt and their first fraud label.

    Day 0 covers frauds that arrived already labelled. ``known_share`` is the cumulative fraction
    labelled by each day, which shows how much the marts understate recent fraud. Includes only
    transactions that were created through the feed and whose latest message is labelled as fraud.
    """
    has_fraud_label = is_fraud() & ~is_change_type("void")
    received_at = col("received_at")
    delay_seconds = greatest(
        seconds_between(col("entered_at"), col("labelled_at")), lit(0.0)
    )
    delay_days = ceil(delay_seconds / timedelta(days=1).total_seconds()).cast("int")
    per_day = stage(
        feed.groupBy("trans_id")
        .agg(
            F.min(when(is_change_type("new"), received_at)).alias("entered_at"),
            F.min(when(has_fraud_label, received_at)).alias("labelled_at"),
            max_by(has_fraud_label, "message_id").alias("stays_fraud"),
            max_by(finite_or_null("amt"), "message_id").alias("amount"),
        )
        .filter(col("stays_fraud") & col("entered_at").isNotNull())
        .groupBy(delay_days.alias("days_after_receipt"))
        .agg(count("*").alias("frauds"), sum_or_zero("amount").alias("fraud_amount"))
    ).frame
    known_share = (col("rows_before") + col("frauds")) / col("group_rows")
    ranked = with_rank(per_day, [], ["days_after_receipt"], col("frauds"))
    return ranked.select(*per_day.columns, known_share.alias("known_share"))


def correction_audit(transactions: DataFrame, feed: DataFrame) -> DataFrame:
    """Count corrections that changed, nulled or filled each column, to find unreliable columns.

    Each correction is compared with the version it replaces: the transaction's previous non-void
    message, falling back to its stored row. Corrections with neither are excluded.
    """
    ordered = OrderedRows.of(
        _versions(transactions, feed), ["trans_id"], ["is_sent", "message_id"]
    )
    version_pairs = ordered.accumulate(old=LastBefore("new")).rows
    old, new = col("old"), col("new")
    column_diffs = [
        struct(
            lit(name).alias("column_name"),
            (~old[name].eqNullSafe(new[name])).alias("changed"),
            (old[name].isNotNull() & new[name].isNull()).alias("blanked"),
            (old[name].isNull() & new[name].isNotNull()).alias("filled"),
        )
        for name in CORRECTABLE_COLUMNS
    ]
    return (
        version_pairs.filter(is_change_type("correction") & old.isNotNull())
        .select(inline(array(*column_diffs)))
        .groupBy("column_name")
        .agg(
            count("*").alias("corrections"),
            *(
                count_if(metric).alias(metric)
                for metric in ("changed", "blanked", "filled")
            ),
        )
        .withColumn("changed_share", col("changed") / col("corrections"))
    )


def _versions(transactions: DataFrame, feed: DataFrame) -> DataFrame:
    """Return deduplicated versions of corrected transactions, with values in a ``new`` struct."""
    version_keys = ["trans_id", "is_sent", "message_id"]
    stored_versions = transactions.withColumns(
        {"is_sent": lit(False), "message_id": lit(0)}
    )
    feed_versions = feed.filter(~is_change_type("void")).withColumn(
        "is_sent", lit(True)
    )
    versions = feed_versions.unionByName(
        stored_versions, allowMissingColumns=True
    ).select(*version_keys, "change_type", struct(*CORRECTABLE_COLUMNS).alias("new"))
    with stage(
        feed.filter(is_change_type("correction")).select("trans_id").distinct()
    ) as corrected_ids:
        matched_versions = lookup_join(
            versions, corrected_ids, ["trans_id"], row_id="message_id"
        )
        return stage(matched_versions.dropDuplicates(version_keys)).frame
