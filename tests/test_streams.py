"""Streaming tests for time boundaries, out-of-order data and recovery from injected failures."""

from __future__ import annotations

import random
import statistics
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from swipelake.queries import streams
from swipelake.settings import StreamSettings
from swipelake.sources.gold import GoldLayer
from swipelake.sources.parquet import replace_layer
from swipelake.streaming.activity import CardSessionStream, FraudWindowStream
from swipelake.streaming.alerts import CardAmountStatsStore, AmountAnomalyStream
from swipelake.streaming.labels import LabelDelayStream
from swipelake.streaming.layers import BronzeStream, GoldStream, SilverStream
from swipelake.streaming.sinks import (
    BatchPartitionedTable,
    DatePartitionedTable,
    DeduplicatedMessageTable,
)
from tests import awkward_tables
from tests.builders import (
    NOON,
    at,
    inject_failure,
    feed,
    make_message,
    session_options,
    silver,
    values,
    write_csv,
)
from tests.comparison import assert_matches_sql, physical_plan


def append_to_feed(stream, *messages):
    messages_df = feed(stream.spark, *messages).coalesce(1)
    messages_df.write.parquet(stream.settings.folder("feed"), mode="append")


def append_and_run(stream, *messages):
    append_to_feed(stream, *messages)
    stream.run()


def on_time_fields(**offset):
    """Return the timestamp fields of a transaction whose receipt time equals its event time."""
    return {**at(**offset), "received_at": NOON + timedelta(**offset)}


def test_bronze_ingests_each_file_exactly_once(spark, lake):
    stream = BronzeStream(
        spark, replace(lake, streams=StreamSettings(max_files_per_batch=1))
    )
    landing_dir = lake.folder("csv_landing")
    write_csv(f"{landing_dir}/split=train/file_id=1/a.csv", {}, {"is_fraud": 1})
    with inject_failure(BatchPartitionedTable, "write", afterwards=True):
        stream.run()
    write_csv(f"{landing_dir}/loose.csv", {"amt": None})
    stream.run()
    stream.run()
    log = stream.load_log().orderBy("file_id").collect()
    assert list(map(tuple, log)) == [(None, None, 1, 0, None), ("train", 1, 2, 1, 20.0)]


def test_silver_deduplicates_out_of_order_messages(spark, lake):
    stream = SilverStream(spark, lake)
    recent = make_message(9, 1, **on_time_fields(days=200))
    invalid = make_message(8, 2, amt=-1.0, is_fraud=None)
    with inject_failure(DeduplicatedMessageTable, "append", afterwards=True):
        append_and_run(
            stream, recent, recent, invalid, make_message(7, 1, "correction")
        )
    append_and_run(stream, make_message(1, 1), recent, invalid)
    assert values(stream.result(), "message_id", by="message_id") == [1, 9]
    assert values(stream.quarantine(), "message_id", "reasons") == [(8, "amount,label")]


def test_deduplicates_messages_with_null_received_at(spark, tmp_path):
    table = DeduplicatedMessageTable(spark, str(tmp_path))
    messages_df = feed(spark, make_message(1, 1, received_at=None))
    assert [
        table.first_deliveries(messages_df, batch_id).count() for batch_id in (0, 0, 1)
    ] == [1, 1, 0]


def test_batch_writes_one_file_per_small_partition_and_splits_large_ones(
    spark, tmp_path
):
    day_expr = "date_add(DATE '2024-05-01', IF(id % 1000 = 0, 1, 0)) AS day"
    with session_options(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        df = spark.range(0, 100_000, numPartitions=8).selectExpr("id", day_expr)
        DatePartitionedTable(spark, str(tmp_path)).add(df, "day")
    large_day_files, small_day_files = (
        len(list(day_dir.glob("*.parquet")))
        for day_dir in sorted(tmp_path.glob("received*"))
    )
    assert large_day_files > 1 and small_day_files == 1


def test_micro_batches_use_adaptive_execution_to_rebalance_partitions(
    spark, lake, monkeypatch
):
    def capture_plan(stream, messages_df, batch_id):
        plans.append(physical_plan(messages_df.hint("rebalance", "received_at")))

    plans = []
    monkeypatch.setattr(SilverStream, "_sort", capture_plan)
    append_and_run(SilverStream(spark, lake), make_message(1, 1))
    assert "AdaptiveSparkPlan" in plans[0] and "REBALANCE_PARTITIONS_BY_COL" in plans[0]


def test_marts_update_while_stream_runs(spark, lake):
    def get_states():
        by_state_df = stream.result().filter("mart = 'fraud_by_state'")
        return values(by_state_df, "dimension_value", by="mart")

    stream = GoldStream(spark, replace(lake, streams=StreamSettings(trigger_seconds=0)))
    append_to_feed(stream, make_message(5, 1, "correction", state="NY"))
    (query,) = stream.start()
    try:
        query.processAllAvailable()
        assert get_states() == ["NY"]
        append_to_feed(
            stream,
            make_message(1, 1),
            make_message(6, 1, "void"),
            make_message(7, 2, state="VT"),
        )
        query.processAllAvailable()
        assert get_states() == ["VT"]
    finally:
        query.stop()


def test_live_marts_remain_readable_during_rewrite(spark, lake):
    stream = GoldStream(spark, lake)
    with inject_failure(GoldLayer, "write_mart"):
        append_and_run(stream, make_message(1, 1), make_message(2, 2))
    assert values(stream.result(), "total_transactions", by="mart") == [2] * 5


def test_windows_accept_messages_up_to_one_day_early_or_late(spark, lake):
    stream = FraudWindowStream(spark, lake)
    early = make_message(1, 1, **at(hours=24))
    append_and_run(stream, early, make_message(2, 2, trans_date_trans_time="n/a"))
    with inject_failure(FraudWindowStream, "_update", afterwards=True):
        append_and_run(stream, early, make_message(3, 3, **at(hours=24), is_fraud=1))
    append_and_run(
        stream,
        make_message(4, 4, **at(hours=-24)),
        make_message(5, 5, **at(hours=-24, seconds=-1)),
    )

    actual = values(stream.result(), "transactions", "frauds", by="window_start")
    assert actual == [(1, 0)] * 4 + [(2, 1)] * 4
    assert values(stream.set_aside(), "message_id") == [2, 5]


def test_messages_with_unix_epoch_timestamp_are_not_dropped(spark, lake):
    epoch = datetime(1970, 1, 1)
    stream = CardSessionStream(spark, lake)
    append_and_run(
        stream, make_message(1, 1, received_at=epoch, trans_date_trans_time=str(epoch))
    )
    append_and_run(stream, make_message(2, 2))
    assert values(stream.result(), "started_at", by="started_at") == [epoch, NOON]


def test_late_message_merges_two_sessions(spark, lake):
    stream = CardSessionStream(spark, lake)
    append_and_run(stream, make_message(1, 1), make_message(2, 2, **at(minutes=60)))
    assert stream.result().count() == 2
    within_gap = at(minutes=30)
    beyond_gap = at(minutes=90, microseconds=1)
    append_and_run(
        stream, make_message(3, 3, **within_gap), make_message(4, 4, **beyond_gap)
    )
    append_and_run(stream, make_message(5, 5, **on_time_fields(days=10)))
    with inject_failure(CardSessionStream, "_update", afterwards=True):
        append_and_run(
            stream,
            make_message(1, 1),
            make_message(6, 6, **on_time_fields(days=10, minutes=1)),
        )
    stream.run()
    assert values(stream.result(), "transactions", by="started_at") == [3, 1, 2]


def test_card_stats_recover_after_crash(spark, lake):
    amounts = [10.0, 11.0, 12.0, 13.0]
    replace_layer(
        silver(spark, *({"amt": amount} for amount in amounts)), lake.folder("silver")
    )
    stream = AmountAnomalyStream(spark, lake)
    append_and_run(stream, make_message(1, 1, amt=30.0))
    with inject_failure(AmountAnomalyStream, "_judge", afterwards=True):
        append_and_run(
            stream, make_message(1, 1, amt=30.0), make_message(2, 2, amt=90.0)
        )
    append_and_run(stream, make_message(3, 3, amt=5.0))

    actual = values(stream.result(), "earlier_amounts", "is_unusual_amount")
    assert actual == [(4, 0), (5, 1), (6, 0)]
    amounts += [30.0, 90.0]
    zscore = (5.0 - statistics.mean(amounts)) / statistics.stdev(amounts)
    assert values(stream.result(), "amount_zscore")[-1] == pytest.approx(zscore)


def test_card_stats_are_unaffected_by_compaction_and_batch_replay(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(CardAmountStatsStore, "fold_every", 2)
    store = CardAmountStatsStore(spark, str(tmp_path))
    store.start_from(silver(spark, {"amt": 0.0}))
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        cards = store.add(batch_id, silver(spark, {"amt": batch_id + 1.0}))
        stats = store.before(batch_id, cards).first().past
        assert (stats.size, stats.mean, stats.high) == (
            batch_id + 1,
            batch_id / 2,
            batch_id,
        )


def test_fraud_reports_match_within_fourteen_days_before_or_after(spark, lake):
    def make_report(message_id, **offset):
        return make_message(
            message_id, 1, "correction", is_fraud=1, **on_time_fields(**offset)
        )

    stream = LabelDelayStream(spark, lake)
    append_and_run(
        stream, make_report(2, days=-14), make_report(3, days=-14, microseconds=-1)
    )
    with inject_failure(BatchPartitionedTable, "write", afterwards=True):
        append_and_run(stream, make_message(1, 1), make_report(2, days=-14))
    append_and_run(
        stream,
        make_message(1, 1),
        make_report(4, days=14),
        make_report(5, days=14, microseconds=1),
    )
    actual = values(
        stream.result(), "report_message_id", "delay_seconds", by="report_message_id"
    )
    assert actual == [(2, -14 * 86400), (4, 14 * 86400)]


@pytest.fixture
def disorderly():
    """Return five batches of shuffled messages spanning several weeks, including duplicates.
    The first message is timestamped a year ahead to simulate clock skew."""
    rng = random.Random(1)
    messages = [
        make_message(
            message_id,
            rng.randrange(25),
            rng.choice(("new", "new", "correction")),
            cc_num=rng.randrange(2),
            amt=float(rng.randrange(100)),
            is_fraud=rng.randrange(2),
            **on_time_fields(
                days=rng.choice((0, 9, 20)), hours=10, minutes=5 * rng.randrange(60)
            ),
        )
        for message_id in range(1, 120)
    ]
    messages += rng.sample(messages, 30)
    rng.shuffle(messages)
    return [
        [make_message(0, 99, **on_time_fields(days=365))],
        *(messages[i::4] for i in range(4)),
    ]


def run_stream_with_crash(stream_cls, spark, lake, batches):
    """Run a stream with one micro-batch per file, crashing in the third and then restarting."""
    stream = stream_cls(
        spark, replace(lake, streams=StreamSettings(max_bytes_per_batch=1))
    )
    for batch_index, messages in enumerate(batches):
        append_to_feed(stream, *messages)
        if batch_index == 1:
            stream.run()
    with inject_failure(DeduplicatedMessageTable, "first_deliveries", afterwards=True):
        stream.run()
    stream.run()
    return stream.result()


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (FraudWindowStream, streams.STREAM_FRAUD_WINDOWS_SQL),
        (CardSessionStream, streams.STREAM_CARD_SESSIONS_SQL),
        (LabelDelayStream, streams.STREAM_LABEL_DELAY_SQL),
    ],
    ids=["windows", "sessions", "delays"],
)
def test_out_of_order_micro_batches_match_batch_sql(
    spark, lake, tmp_path, disorderly, kind, sql
):
    input_dir = awkward_tables.write(
        tmp_path, {"transaction_feed": sum(disorderly, [])}
    )
    assert (
        assert_matches_sql(
            run_stream_with_crash(kind, spark, lake, disorderly), sql, input_dir
        )
        > 10
    )


def test_out_of_order_transactions_are_scored_exactly_once(spark, lake, disorderly):
    replace_layer(silver(spark, {}), lake.folder("silver"))
    new_ids = {
        msg["message_id"] for msg in sum(disorderly, []) if msg["change_type"] == "new"
    }
    scored_df = run_stream_with_crash(AmountAnomalyStream, spark, lake, disorderly)
    assert values(scored_df, "message_id", by="message_id") == sorted(new_ids)
