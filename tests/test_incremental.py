"""Test merging the change feed into stored tables, including recovery from injected failures."""

from __future__ import annotations

import math
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from swipelake.plans.backfill import MONTH, backfill, build_monthly_silver
from swipelake.plans.incremental import IncrementalGold, MergedSilver, fold_silver
from swipelake.plans.layers import read_gold
from swipelake.sources.files import LakePath
from swipelake.sources.gold import GoldLayer
from swipelake.sources.ledger import Ledger
from swipelake.sources.parquet import read_layer, replace_layer
from swipelake.sources.snapshots import SnapshotStore
from tests.builders import (
    at,
    inject_failure,
    feed,
    make_message,
    session_options,
    silver,
    inject_failure_during_swap,
    values,
)
from tests.comparison import physical_plan


def read_category_mart(spark, lake):
    return [tuple(row) for row in read_gold(spark, lake)["fraud_by_category"].collect()]


def get_ledger_parts(spark, lake):
    return SnapshotStore(spark, lake.folder("merged_silver")).tables["ledger"]


def test_stale_messages_do_not_overwrite_updates_or_undo_deletes(spark, lake):
    MergedSilver(spark, lake).start_from(silver(spark, {}, {}, {}))
    newer_df = feed(
        spark,
        make_message(11, 1, amt=11.0),
        make_message(12, 2, "void"),
        make_message(14, 4, "void"),
    )
    older_df = feed(
        spark,
        make_message(1, 1, amt=1.0),
        make_message(2, 2),
        make_message(4, 4),
        make_message(5, 5, amt=None),
    )
    for changes_df in (newer_df, older_df, newer_df):
        MergedSilver(spark, lake).merge(changes_df)
    actual = values(
        MergedSilver(spark, lake).read(), "trans_id", "amt", "last_message_id"
    )
    assert actual == [(1, 11.0, 11), (3, 10.0, None), (5, None, 5)]


def test_merge_writes_only_changed_rows(spark, lake):
    table = MergedSilver(spark, lake)
    table.start_from(silver(spark, *[{}] * 40))
    (base_before,) = get_ledger_parts(spark, lake)
    for _ in range(2):
        table.merge(feed(spark, make_message(1, 7, amt=1.0)))
    base_after, change_set = get_ledger_parts(spark, lake)
    assert (base_after, change_set.rows, table.read().count()) == (base_before, 1, 40)


def test_compaction_merges_change_sets_before_rewriting_base(spark, lake, monkeypatch):
    monkeypatch.setattr(Ledger, "max_change_sets", 1)
    table = MergedSilver(spark, lake)
    table.start_from(silver(spark, *[{}] * 30))
    changes = (
        make_message(5, 1, amt=5.0),
        make_message(6, 1, amt=6.0),
        make_message(7, 2, "void"),
        make_message(8, 3),
    )
    part_sizes = []
    for change in changes:
        table.merge(feed(spark, change))
        part_sizes.append([part.rows for part in get_ledger_parts(spark, lake)])
    assert part_sizes == [[30, 1], [30, 1], [30, 2], [30]]

    table.merge(feed(spark, make_message(1, 1), make_message(2, 2)))
    assert values(table.read(), "amt") == [6.0] + [10.0] * 28
    store = SnapshotStore(spark, lake.folder("merged_silver"))
    assert len(store.retired_folders()) == 8


def test_compacted_silver_is_read_without_join(spark, lake):
    table = MergedSilver(spark, lake)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.start_from(silver(spark, {}, {}).withColumn("terminal", lit("T1")))
    table.merge(feed(spark, make_message(1, 2, amt=2.0)))
    fold_silver(spark, lake)
    compacted_df = MergedSilver(spark, lake).read()
    assert values(compacted_df, "amt", "terminal") == [(10.0, "T1"), (2.0, None)]
    assert "Join" not in physical_plan(compacted_df)


def test_failed_merge_preserves_previous_snapshot(spark, lake):
    MergedSilver(spark, lake).start_from(silver(spark, {}))
    changes_df = feed(spark, make_message(1, 1, amt=99.0))
    with inject_failure(SnapshotStore, "commit"):
        MergedSilver(spark, lake).merge(changes_df)
    assert values(MergedSilver(spark, lake).read(), "amt") == [10.0]
    MergedSilver(spark, lake).merge(changes_df)
    assert values(MergedSilver(spark, lake).read(), "amt") == [99.0]


def test_stale_writer_cannot_commit(spark, tmp_path):
    stale_writer = SnapshotStore(spark, str(tmp_path))
    other_writer = SnapshotStore(spark, str(tmp_path))
    other_writer.commit(rows=[other_writer.write(spark.range(1))])
    with pytest.raises(FileExistsError):
        stale_writer.commit(rows=[stale_writer.write(spark.range(2))])


def test_latest_snapshot_is_recovered_after_post_commit_crash(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.commit(rows=[store.write(spark.range(1))])
    with inject_failure(LakePath, "publish_text", afterwards=True):
        store.commit(rows=[store.write(spark.range(2))])
    reopened = SnapshotStore(spark, str(tmp_path))
    assert reopened.read(*reopened.tables["rows"]).count() == 2


@pytest.mark.parametrize(
    ("owner", "step"), [(SnapshotStore, "commit"), (GoldLayer, "write_mart")]
)
def test_retried_gold_update_does_not_double_count(spark, lake, owner, step):
    IncrementalGold(spark, lake).start_from(silver(spark, {}))
    changes_df = feed(spark, make_message(1, 2, amt=30.0, is_fraud=1))
    with inject_failure(owner, step):
        IncrementalGold(spark, lake).merge(changes_df)
    IncrementalGold(spark, lake).merge(changes_df)
    assert read_category_mart(spark, lake) == [("grocery", 2, 1, 20.0, 0.5)]


def test_voided_transactions_are_fully_retracted_from_aggregates(spark, lake):
    extreme_rows = [
        {"amt": amount} for amount in (math.nan, math.inf, -math.inf, 1e300, 1e200)
    ]
    gold = IncrementalGold(spark, lake)
    gold.start_from(
        silver(
            spark, {"amt": 0.1, "is_fraud": None}, {"category": "fuel"}, *extreme_rows
        )
    )
    gold.merge(feed(spark, *(make_message(i, i, "void") for i in range(2, 8))))
    assert read_category_mart(spark, lake) == [("grocery", 1, None, 0.1, None)]


def test_correction_retracts_all_rows_with_matching_id(spark, lake):
    gold = IncrementalGold(spark, lake)
    gold.start_from(silver(spark, {}, {"trans_id": 1}, {"trans_id": None}))
    for message_id, amount in enumerate((50.0, 30.0)):
        gold.merge(feed(spark, make_message(message_id, 1, "correction", amt=amount)))
    assert read_category_mart(spark, lake) == [("grocery", 2, 0, 20.0, 0.0)]


def test_backfill_rewrites_only_affected_partitions(spark, lake):
    def list_partition_files(month):
        return set(Path(lake.folder("monthly_silver"), f"{MONTH}={month}").iterdir())

    replace_layer(
        silver(spark, at(days=-30), {}, {}, at(days=31)), lake.folder("silver")
    )
    build_monthly_silver(spark, lake)
    april_files = list_partition_files("2024-04")
    changes_df = feed(
        spark,
        make_message(1, 2, "void"),
        make_message(2, 4, trans_date_trans_time=None),
    )
    replace_layer(changes_df, lake.folder("changes"))

    for expected_months in (["2024-05", "2024-06", "unknown"], ["unknown"]):
        assert backfill(spark, lake) == expected_months
        stored_df = read_layer(spark, lake.folder("monthly_silver"))
        assert values(stored_df, "trans_id", MONTH) == [
            (1, "2024-04"),
            (3, "2024-05"),
            (4, "unknown"),
        ]
    assert list_partition_files("2024-04") == april_files


def test_backfill_recovers_from_failed_swap_without_data_loss(spark, lake):
    replace_layer(
        silver(spark, at(days=-30), at(days=-30), {}, {}), lake.folder("silver")
    )
    build_monthly_silver(spark, lake)
    replace_layer(feed(spark, make_message(1, 1, amt=1.0)), lake.folder("changes"))
    with inject_failure_during_swap():
        backfill(spark, lake)
    assert not list(Path(lake.folder("monthly_silver")).rglob("*.parquet"))

    backfill(spark, lake)
    actual = values(read_layer(spark, lake.folder("monthly_silver")), "amt", MONTH)
    assert actual == [(1, "2024-05"), (10, "2024-04"), (10, "2024-05"), (10, "2024-05")]


def test_merge_on_read_does_not_shuffle_base(spark, lake, as_if_huge):
    table = MergedSilver(spark, lake)
    table.start_from(silver(spark, *[{}] * 20).withColumn("only_in_base", lit(1)))
    table.merge(feed(spark, make_message(1, 7, amt=1.0)))
    with session_options(spark, {"spark.sql.shuffle.partitions": "50"}):
        plan = physical_plan(table.read())
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert "SortMergeJoin LeftAnti" in plan and shuffle_inputs
    assert not any("only_in_base" in columns for columns in shuffle_inputs)
    assert values(table.read(), "amt") == [10] * 6 + [1] + [10] * 13


def test_lookup_of_new_ids_skips_base_scan(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    ledger = Ledger.starting_with(store, spark.range(100).toDF("trans_id"))
    new_ids, existing_ids = (
        store.write(spark.range(n, n + 2).toDF("trans_id"), "trans_id")
        for n in (100, 50)
    )
    assert "Scan parquet" not in physical_plan(ledger.current(among=new_ids))
    assert "LessThanOrEqual(trans_id,51)" in physical_plan(
        ledger.current(among=existing_ids)
    )
    assert values(ledger.current(among=existing_ids), "trans_id") == [50, 51]
