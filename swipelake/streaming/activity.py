"""Event-time aggregations: sliding windows per category and sessions per card."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    lit,
    max_by,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from swipelake.functions.measures import (
    finite_or_null,
    sum_or_zero,
    sum_columns,
    transaction_count_aggs,
)
from swipelake.functions.parsing import parse_timestamp
from swipelake.operators.feed_audit import is_on_time
from swipelake.scaling.concurrent import run_concurrently
from swipelake.scaling.hints import evaluate_once
from swipelake.scaling.staging import stage
from swipelake.schema import TIME
from swipelake.streaming.base import Stream
from swipelake.streaming.sinks import DatePartitionedTable, DeduplicatedMessageTable


class OnTimeAggregationStream(Stream):
    """Aggregate new transactions that are on time and route the rest to a side output.

    Lateness is determined from each message alone, so the result is independent of batch boundaries
    and arrival order. Each batch appends a new version of the aggregates it updated.
    """

    key: str
    columns: str

    def start(self) -> list[StreamingQuery]:
        return [self._start_query(self._timed(), "versions", self._take)]

    def set_aside(self) -> DataFrame:
        """Return messages whose event time is unparseable or too far from ``received_at``."""
        return self._side_output().read(self._timed().schema)

    @abstractmethod
    def _update(self, messages: DataFrame, batch_id: int) -> None:
        """Write the aggregates updated by ``messages``, which are on time and deduplicated."""

    def _timed(self) -> DataFrame:
        event_time = parse_timestamp(col("trans_date_trans_time"))
        return evaluate_once(
            self._new_transactions().withColumn(TIME, event_time), TIME
        )

    def _take(self, messages: DataFrame, batch_id: int) -> None:
        on_time = messages.filter(is_on_time()).select(
            "message_id", "received_at", TIME, self.key, "amt", "is_fraud"
        )
        run_concurrently(
            self.spark,
            lambda: self._update(
                self._inbox().first_deliveries(on_time, batch_id), batch_id
            ),
            lambda: self._side_output().append(messages.filter(~is_on_time())),
        )

    def _side_output(self) -> DeduplicatedMessageTable:
        return DeduplicatedMessageTable(self.spark, self.folder("set_aside"))

    def _output(self) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, self.folder("versions"), "end_date")

    def _store(self, updated: DataFrame, end_col: str, batch_id: int) -> None:
        self._output().add(
            updated.withColumn("batch", lit(batch_id).cast("bigint")), end_col
        )

    def _versions(
        self, date_filter: Callable[[date], bool] = lambda day: True
    ) -> DataFrame:
        return self._output().read(
            StructType.fromDDL(f"{self.columns}, batch bigint"), date_filter
        )


class FraudWindowStream(OnTimeAggregationStream):
    """Compute volume and fraud rate per category over 1-hour windows sliding every 15 minutes."""

    name = "fraud_windows"
    length = "1 hour"
    slide = "15 minutes"

    key = "category"
    columns = (
        "window_start timestamp_ntz, window_end timestamp_ntz, category string,"
        " transactions bigint, frauds bigint, amount double"
    )
    _WINDOW = ("window_start", "window_end", "category")
    _TOTALS = ("transactions", "frauds", "amount")

    def _update(self, messages: DataFrame, batch_id: int) -> None:
        batch_totals = (
            messages.groupBy(window(TIME, self.length, self.slide), "category")
            .agg(
                *transaction_count_aggs(),
                sum_or_zero(finite_or_null("amt")).alias("amount"),
            )
            .select("window.*", "category", *self._TOTALS)
            .toDF(*self._WINDOW, *self._TOTALS)
        )
        with stage(
            batch_totals, days=collect_set(col("window_end").cast("date"))
        ) as staged:
            stored = self._versions(lambda day: day in staged.totals["days"])
            previous = self._latest(stored.filter(col("batch") < batch_id))
            updated = (
                previous.unionByName(staged.frame.withColumn("is_new", lit(True)), True)
                .groupBy(*self._WINDOW)
                .agg(*sum_columns(*self._TOTALS), F.max("is_new").alias("is_new"))
                .filter("is_new")
            )
            self._store(updated.drop("is_new"), "window_end", batch_id)

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_totals = (max_by(name, "batch").alias(name) for name in self._TOTALS)
        return versions.groupBy(*self._WINDOW).agg(*latest_totals)

    def result(self) -> DataFrame:
        metrics = {
            "fraud_rate": col("frauds") / col("transactions"),
            "total_amount": F.round("amount", 2),
        }
        return self._latest(self._versions()).withColumns(metrics).drop("amount")


class CardSessionStream(OnTimeAggregationStream):
    """Sessionize each card's transactions, splitting on inactivity longer than ``gap``.

    Each batch is pre-aggregated per card into time buckets of length ``gap``, which cannot span two
    sessions. Even for a hot key, a single task sorts only the card's buckets and stored sessions.
    """

    name = "card_sessions"
    gap = timedelta(minutes=30)

    key = "cc_num"
    columns = (
        "cc_num bigint, started_at timestamp_ntz, ended_at timestamp_ntz, transactions bigint,"
        " frauds bigint, min_amount double, max_amount double"
    )

    def _update(self, messages: DataFrame, batch_id: int) -> None:
        buckets = (
            messages.filter(col("cc_num").isNotNull())
            .groupBy("cc_num", window(TIME, f"{self.gap.total_seconds()} seconds"))
            .agg(
                F.min(TIME).alias("started_at"),
                F.max(TIME).alias("ended_at"),
                *transaction_count_aggs(),
                F.min(finite_or_null("amt")).alias("min_amount"),
                F.max(finite_or_null("amt")).alias("max_amount"),
            )
            .drop("window")
        )
        first_day = F.min((col("started_at") - lit(self.gap)).cast("date"))
        with stage(buckets, first_day=first_day) as staged:
            if not staged.rows:
                return
            stored = self._versions(lambda day: day >= staged.totals["first_day"])
            card_sessions = stored.join(staged.keys("cc_num"), "cc_num", "left_semi")
            previous = self._latest(card_sessions.filter(col("batch") < batch_id))
            intervals = previous.unionByName(
                staged.frame.withColumn("is_new", lit(True)), True
            )
            self._store(
                self._joined(intervals).filter("is_new").drop("is_new"),
                "ended_at",
                batch_id,
            )

    def _joined(self, intervals: DataFrame) -> DataFrame:
        session_no = count_if("opens").over(
            Window.partitionBy("cc_num").orderBy("started_at")
        )
        return (
            self._mark_openings(intervals)
            .withColumn("session_no", session_no)
            .groupBy("cc_num", "session_no")
            .agg(
                *(F.min(name).alias(name) for name in ("started_at", "min_amount")),
                *(
                    F.max(name).alias(name)
                    for name in ("ended_at", "max_amount", "is_new")
                ),
                *sum_columns("transactions", "frauds"),
            )
            .drop("session_no")
        )

    def _mark_openings(self, intervals: DataFrame) -> DataFrame:
        """Flag session starts in ``opens``, breaking ties by descending transaction count."""
        card_window = Window.partitionBy("cc_num").orderBy(
            "started_at", desc("transactions")
        )
        prev_end = F.max("ended_at").over(
            card_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_time = col("started_at") - prev_end
        return intervals.withColumn(
            "opens", coalesce(idle_time > lit(self.gap), lit(True))
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        """Keep the latest sessions. Superseded versions lie within them, so never set ``opens``."""
        return self._mark_openings(versions).filter("opens").drop("opens", "batch")

    def result(self) -> DataFrame:
        return self._latest(self._versions())
