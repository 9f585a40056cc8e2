"""Streaming anomaly detection and fraud scoring for incoming transactions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from swipelake.functions.measures import finite_or_null
from swipelake.functions.moments import merge_moments, compute_moments, pool_moments
from swipelake.models.baseline import score_baseline
from swipelake.operators.features import enrich
from swipelake.operators.signals import score_amounts
from swipelake.plans.layers import read_silver
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.ordered import MomentsBefore, OrderedRows
from swipelake.scaling.staging import Staged, stage
from swipelake.sources.parquet import replace_layer
from swipelake.streaming.base import Stream
from swipelake.streaming.sinks import BatchPartitionedTable, DeduplicatedMessageTable


class CardAmountStatsStore:
    """Store the moments of each card's finite amounts as a base table plus per-batch increments.

    Every ``fold_every`` batches, the increments are compacted into a new base. Directories are
    reused in rotation, and a batch never overwrites the state it starts from, so it can be safely
    retried after a crash.
    """

    fold_every = 32

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def start_from(self, transactions: DataFrame) -> None:
        """Seed the base table from historical ``transactions`` before the first batch."""
        replace_layer(self._summarise(transactions), self._base(0))

    def before(self, batch_id: int, cards: DataFrame) -> DataFrame:
        """Return the amount moments of ``cards`` before a batch, in the ``past`` column."""
        partial_stats = self._parts(batch_id - batch_id % self.fold_every, batch_id)
        return self._pool(partial_stats.join(cards, "cc_num", "left_semi"))

    def add(self, batch_id: int, transactions: DataFrame) -> DataFrame:
        """Write and return a batch's amount moments, with one row per card."""
        increment = replace_layer(
            self._summarise(transactions), self._increment(batch_id)
        )
        next_batch_id = batch_id + 1
        if next_batch_id % self.fold_every == 0:
            partial_stats = self._parts(next_batch_id - self.fold_every, next_batch_id)
            replace_layer(self._pool(partial_stats), self._base(next_batch_id))
        return increment

    def _parts(self, start_batch: int, end_batch: int) -> DataFrame:
        increment_paths = map(self._increment, range(start_batch, end_batch))
        return self._spark.read.parquet(self._base(start_batch), *increment_paths)

    def _base(self, batch_id: int) -> str:
        return f"{self._root}/base-{batch_id // self.fold_every % 2}"

    def _increment(self, batch_id: int) -> str:
        return f"{self._root}/increment-{batch_id % self.fold_every}"

    @staticmethod
    def _summarise(transactions: DataFrame) -> DataFrame:
        by_card = transactions.filter(col("cc_num").isNotNull()).groupBy("cc_num")
        return by_card.agg(compute_moments(finite_or_null("amt")).alias("past"))

    @staticmethod
    def _pool(stats: DataFrame) -> DataFrame:
        """Merge moments per card. A card has at most one row in the base and one per increment."""
        return stats.groupBy("cc_num").agg(
            pool_moments(collect_list("past")).alias("past")
        )


class AmountAnomalyStream(Stream):
    """Score each new transaction against its card's amount history from silver and the feed.

    Keyed streaming state would route all messages for a hot key through one task. Instead, each
    batch is scored with a blockwise window, seeded from :class:`CardAmountStatsStore`. Every message
    is scored exactly once; a late message is scored against everything that arrived before it.
    """

    name = "unusual_amounts"

    def start(self) -> list[StreamingQuery]:
        messages = self._new_transactions().select(
            "message_id", "received_at", "trans_id", "cc_num", "amt"
        )
        return [self._start_query(messages, "verdicts", self._judge)]

    def _judge(self, messages: DataFrame, batch_id: int) -> None:
        stats_store = CardAmountStatsStore(self.spark, self.folder("history"))
        if batch_id == 0:
            stats_store.start_from(read_silver(self.spark, self.settings))

        with stage(
            self._inbox().first_deliveries(messages, batch_id).drop("batch")
        ) as staged:
            cards = stats_store.add(batch_id, staged.frame)
            with stage(stats_store.before(batch_id, cards)) as prior_stats:
                self._verdicts().write(
                    _score_against_history(staged.frame, prior_stats), batch_id
                )

    def _verdicts(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.spark, self.folder("verdicts"))

    def result(self) -> DataFrame:
        return self._verdicts().read().drop("batch")


def _score_against_history(messages: DataFrame, prior_stats: Staged) -> DataFrame:
    """Score each message against its card's ``past`` moments and earlier messages in the batch."""
    amount = when(col("cc_num").isNotNull(), finite_or_null("amt"))
    ordered = OrderedRows.of(messages, ["cc_num"], ["received_at", "message_id"])
    df = ordered.accumulate(in_batch=MomentsBefore(amount)).rows
    df = lookup_join(
        df, prior_stats, ["cc_num"], "left", "message_id", sample_from=messages
    )
    df = df.withColumn("history", merge_moments(col("past"), col("in_batch")))
    return score_amounts(df.drop("received_at", "past", "in_batch"))


class FraudScoringStream(Stream):
    """Score each new transaction once with the saved baseline model loaded at startup."""

    name = "fraud_scores"

    _COLUMNS = "message_id bigint, received_at timestamp_ntz, trans_id bigint, fraud_score double"

    def start(self) -> list[StreamingQuery]:
        model = PipelineModel.load(self.settings.folder("baseline_model"))
        scored = score_baseline(
            model, enrich(self._new_transactions(), self.settings.run_date)
        )
        scores = scored.select(StructType.fromDDL(self._COLUMNS).names)
        return [
            self._start_query(
                scores, "scores", lambda batch, _: self._scores().append(batch)
            )
        ]

    def _scores(self) -> DeduplicatedMessageTable:
        return DeduplicatedMessageTable(self.spark, self.folder("scores"))

    def result(self) -> DataFrame:
        return self._scores().read(StructType.fromDDL(self._COLUMNS))
