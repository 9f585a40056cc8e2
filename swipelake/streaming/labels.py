"""Measure the delay between a transaction and its fraud label."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, when
from pyspark.sql.streaming import StreamingQuery

from swipelake.functions.clock import seconds_between
from swipelake.functions.measures import is_fraud
from swipelake.operators.changes import is_change_type
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.staging import stage
from swipelake.streaming.base import Stream
from swipelake.streaming.sinks import BatchPartitionedTable

_PASSTHROUGH_COLUMNS = ("message_id", "received_at", "category", "amt")


class LabelDelayStream(Stream):
    """Join each fraud report to the transaction it relabels, regardless of arrival order.

    Both sides are partitioned by received date. Each deduplicated batch is joined to partitions
    within ``horizon`` of its dates, so a pair is emitted once, when its second message arrives.
    """

    name = "label_delays"
    horizon = timedelta(days=14)

    def start(self) -> list[StreamingQuery]:
        is_original = is_change_type("new") & ~is_fraud().eqNullSafe(True)
        is_report = is_change_type("correction") & is_fraud()
        messages = (
            self._feed()
            .filter(is_original | is_report)
            .withColumn("is_report", is_report)
        )
        projected = messages.select("trans_id", "is_report", *_PASSTHROUGH_COLUMNS)
        return [self._start_query(projected, "matches", self._match)]

    def _match(self, messages: DataFrame, batch_id: int) -> None:
        deduped = self._inbox().first_deliveries(messages, batch_id)
        other_side = (~col("is_report")).alias("is_report")
        lookup = deduped.select(
            "trans_id", other_side, struct(*_PASSTHROUGH_COLUMNS).alias("seeker")
        )
        days = collect_set(col("seeker.received_at").cast("date"))
        with stage(lookup, days=days) as staged:

            def is_within_horizon(day: date) -> bool:
                max_gap = self.horizon + timedelta(days=1)
                return any(
                    abs(day - batch_day) < max_gap
                    for batch_day in staged.totals["days"]
                )

            # Match pairs within this batch from the report side only, to avoid duplicates.
            candidates = self._inbox().read(deduped.schema, is_within_horizon)
            candidates = candidates.filter(
                (col("batch") < batch_id) | ~col("is_report")
            )
            pairs = lookup_join(
                candidates, staged, ["trans_id", "is_report"], row_id="message_id"
            )
            self._matches().write(self._delays(pairs), batch_id)

    def _delays(self, pairs: DataFrame) -> DataFrame:
        stored = struct(*_PASSTHROUGH_COLUMNS)
        incoming = col("seeker")
        original = when(col("is_report"), incoming).otherwise(stored)
        report = when(col("is_report"), stored).otherwise(incoming)
        delay = seconds_between(original["received_at"], report["received_at"])
        return pairs.filter(F.abs(delay) <= self.horizon.total_seconds()).select(
            original["message_id"].alias("original_message_id"),
            report["message_id"].alias("report_message_id"),
            "trans_id",
            original["category"].alias("category"),
            original["amt"].alias("amt"),
            delay.alias("delay_seconds"),
        )

    def _matches(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.spark, self.folder("matches"))

    def result(self) -> DataFrame:
        return self._matches().read().drop("batch")
