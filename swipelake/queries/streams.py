"""Streaming queries replayed over the archived input.

The input is written in batches, and the stream restarts from its checkpoint for each batch.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipelake.plans.scoring import save_baseline
from swipelake.queries import sql_parts as sql
from swipelake.queries.dataset import table, table_path, create_temp_lake
from swipelake.sources.csv_archive import restore_files
from swipelake.sources.feed import split_feed_into_batches, split_into_batches
from swipelake.sources.files import LakePath
from swipelake.streaming.activity import CardSessionStream, FraudWindowStream
from swipelake.streaming.alerts import FraudScoringStream, AmountAnomalyStream
from swipelake.streaming.base import Stream
from swipelake.streaming.labels import LabelDelayStream
from swipelake.streaming.layers import BronzeStream, GoldStream, SilverStream

NUM_FEED_BATCHES = 2


def _replay_feed(stream: Stream, data_dir: str) -> DataFrame:
    """Replay the feed in arrival order, in batches of at most half the micro-batch size limit."""
    feed_bytes = LakePath(
        stream.spark, table_path(data_dir, "transaction_feed")
    ).size_bytes()
    num_batches = max(
        NUM_FEED_BATCHES,
        ceil(2 * feed_bytes / stream.settings.streams.max_bytes_per_batch),
    )
    for batch_df in split_feed_into_batches(
        table(stream.spark, data_dir, "transaction_feed"), num_batches
    ):
        batch_df.write.parquet(stream.settings.folder("feed"), mode="append")
        stream.run()
    return stream.result()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files into bronze incrementally and return the per-file load log."""
    stream = BronzeStream(spark, create_temp_lake(spark, data_dir))
    lines_df = table(spark, data_dir, "transaction_csv_lines")
    for batch_df in split_into_batches(lines_df, col("file_id"), NUM_FEED_BATCHES):
        restore_files(batch_df, stream.settings.folder("csv_landing"))
        stream.run()
    return stream.load_log()


STREAM_BRONZE_INGEST_SQL = f"""
    SELECT split, file_id, {sql.MART_COUNTS}, sum(amt) FILTER (isfinite(amt)) AS total_amount
    FROM {sql.CSV_TRANSACTIONS} GROUP BY split, file_id"""


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's valid new transactions as appended to silver by the stream."""
    return _replay_feed(
        SilverStream(spark, create_temp_lake(spark, data_dir)), data_dir
    )


STREAM_SILVER_CLEAN_SQL = f"""
    SELECT * EXCLUDE (change_type, reasons) FROM {sql.with_features(sql.with_failure_reasons(sql.NEW_MESSAGES))}
    WHERE reasons = ''"""


def stream_gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the five streaming marts built from the feed."""
    return _replay_feed(GoldStream(spark, create_temp_lake(spark, data_dir)), data_dir)


STREAM_GOLD_MARTS_SQL = sql.stacked_marts(
    f"(SELECT * FROM {sql.LATEST_MESSAGES} WHERE change_type <> 'void')"
)

_ON_TIME_MESSAGES = f"""(
    SELECT * FROM {sql.with_features_and_bands(sql.NEW_MESSAGES)}
    WHERE ts BETWEEN received_at - INTERVAL 24 HOURS AND received_at + INTERVAL 24 HOURS)"""


def stream_fraud_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's volume and fraud rate over a one-hour sliding window."""
    return _replay_feed(
        FraudWindowStream(spark, create_temp_lake(spark, data_dir)), data_dir
    )


STREAM_FRAUD_WINDOWS_SQL = f"""
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, category, {sql.TRANSACTION_AND_FRAUD_COUNTS},
        frauds / transactions AS fraud_rate,
        round(coalesce(sum(amt) FILTER (isfinite(amt)), 0), 2) AS total_amount
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
        FROM {_ON_TIME_MESSAGES})
    GROUP BY window_start, category"""


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's activity sessions, including those still open."""
    return _replay_feed(
        CardSessionStream(spark, create_temp_lake(spark, data_dir)), data_dir
    )


STREAM_CARD_SESSIONS_SQL = f"""
    WITH gaps AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY cc_num ORDER BY ts) + INTERVAL 30 MINUTES AS opens
        FROM {_ON_TIME_MESSAGES} WHERE cc_num IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cc_num ORDER BY ts) AS session_no
        FROM gaps)
    SELECT cc_num, min(ts) AS started_at, max(ts) AS ended_at, {sql.TRANSACTION_AND_FRAUD_COUNTS},
        min(amt) FILTER (isfinite(amt)) AS min_amount, max(amt) FILTER (isfinite(amt)) AS max_amount
    FROM numbered GROUP BY cc_num, session_no"""


def stream_unusual_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new amount for anomalies against the training export and earlier feed messages."""
    settings = create_temp_lake(spark, data_dir, silver="card_transactions")
    return _replay_feed(AmountAnomalyStream(spark, settings), data_dir)


STREAM_UNUSUAL_AMOUNT_SQL = f"""
    SELECT message_id, trans_id, cc_num, amt, {sql.AMOUNT_SCORE_COLUMNS}
    FROM (
        SELECT *, if(isfinite(amt) AND cc_num IS NOT NULL, amt, NULL) AS counted
        FROM (FROM card_transactions UNION ALL BY NAME FROM {sql.NEW_MESSAGES}))
    WINDOW history AS (
        PARTITION BY cc_num ORDER BY received_at NULLS FIRST, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY message_id IS NOT NULL"""


def stream_label_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fraud report to the transaction it relabels and compute the label delay."""
    return _replay_feed(
        LabelDelayStream(spark, create_temp_lake(spark, data_dir)), data_dir
    )


STREAM_LABEL_DELAY_SQL = f"""
    SELECT DISTINCT original.message_id AS original_message_id,
        report.message_id AS report_message_id, trans_id, original.category, original.amt,
        (epoch_us(report.received_at) - epoch_us(original.received_at)) / 1e6 AS delay_seconds
    FROM {sql.NEW_MESSAGES} original JOIN transaction_feed report USING (trans_id)
    WHERE original.is_fraud IS DISTINCT FROM 1
        AND report.change_type = 'correction' AND report.is_fraud = 1
        AND abs(delay_seconds) <= 14 * 86400"""


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new transaction with the saved baseline model."""
    settings = create_temp_lake(spark, data_dir, silver="card_transactions")
    save_baseline(spark, settings)
    return _replay_feed(FraudScoringStream(spark, settings), data_dir).drop(
        "received_at"
    )
