"""Test handling of exports without transaction IDs."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from swipelake.operators.quality import assign_ids, deduplicate
from swipelake.operators.sketches import weighted_sample
from swipelake.plans import cleaning, incremental, layers
from swipelake.queries import quality
from swipelake.scaling.lookup import SALT, KeySalter
from swipelake.scaling.ordered import OrderedRows, SumBefore
from swipelake.scaling.staging import stage
from swipelake.schema import TIME
from swipelake.sources.files import LakePath
from swipelake.sources.parquet import read_layer, replace_layer
from tests.builders import (
    at,
    bronze,
    feed,
    make_message,
    silver,
    make_df,
    values,
    write_csv,
)
from tests.comparison import assert_matches_sql

NO_ID = {"trans_id": None}


@pytest.fixture
def busy_card(spark):
    """Return 120,000 legitimate transactions for a single card, all with null IDs."""
    return spark.range(120_000).selectExpr(
        "bigint(NULL) AS trans_id", "1 AS cc_num", "id AS at", "0 AS is_fraud"
    )


def test_clean_refresh_builds_marts_without_ids(spark, lake):
    write_csv(
        lake.input("train") + "/a.csv",
        NO_ID,
        NO_ID,
        {**NO_ID, "amt": 30, "is_fraud": 1},
    )
    layers.build_bronze(spark, lake)
    assert cleaning.clean_refresh(spark, lake) == cleaning.CleaningReport(3, 2, 0, 1)
    (mart_row,) = layers.read_gold(spark, lake)["fraud_by_category"].collect()
    assert tuple(mart_row) == ("grocery", 2, 1, 20.0, 0.5)


def test_deduplicate_prefers_row_with_id(spark):
    df = bronze(spark, {**NO_ID, "memo": "a"}, {"memo": "b"})
    assert values(deduplicate(df), "trans_id", "memo", "copies") == [(2, "b", 2)]
    assert values(deduplicate(df.drop("trans_id")), "memo", by="memo") == ["a"]


def test_weighted_sample_keeps_ten_percent_without_ids(busy_card):
    for df in (busy_card, busy_card.drop("trans_id")):
        assert weighted_sample(df).count() == pytest.approx(12_000, rel=0.05)


def test_hot_key_is_split_across_partitions_without_ids(busy_card):
    ordered = OrderedRows.of(busy_card, ["cc_num"], ["at", "trans_id"])
    assert ordered.blocked.select("_block").distinct().count() >= 4
    assert (
        ordered.accumulate(before=SumBefore("cc_num"))
        .rows.filter("before != at")
        .isEmpty()
    )
    salted_df = KeySalter(busy_card, ["cc_num"], "trans_id").spread(busy_card)
    assert salted_df.select(SALT).distinct().count() >= 4
    train_df = stage(busy_card).in_fixed_order(4, "trans_id")
    assert train_df.select(spark_partition_id()).distinct().count() == 4


@pytest.mark.parametrize("job", [incremental.upsert_silver, incremental.update_gold])
def test_jobs_requiring_ids_fail_before_writing(spark, lake, job):
    replace_layer(silver(spark, NO_ID), lake.folder("silver"))
    replace_layer(feed(spark, make_message(1, 1)), lake.folder("changes"))
    with pytest.raises(ValueError, match="trans_id"):
        job(spark, lake)
    for folder in ("merged_silver", "gold_state", "gold"):
        assert not LakePath(spark, lake.folder(folder)).exists()


def test_generated_ids_are_independent_of_row_order_and_other_rows(spark, lake):
    def refresh_and_collect(*rows):
        replace_layer(bronze(spark, *rows).drop("trans_id"), lake.folder("bronze"))
        cleaning.refresh_without_ids(spark, lake)
        stored_df = read_layer(spark, lake.folder("clean_silver"))
        return values(stored_df, "trans_id", "state", "is_fraud", "copies", by="amt")

    duplicates = [
        {"amt": 0.0, "state": "AL"},
        {
            "amt": -0.0,
            "state": "NY",
            "is_fraud": 1,
            "trans_date_trans_time": "2024-05-01T12:00",
        },
        {"amt": 0.0, "state": "VT", "is_fraud": 1},
    ]
    (deduplicated_row,) = refresh_and_collect(*duplicates, {"amt": -1.0})
    assert deduplicated_row[1:] == ("NY", 1, 3)
    assert values(
        read_layer(spark, lake.folder("quarantine")), "reasons", by="amt"
    ) == ["amount"]
    assert refresh_and_collect(at(days=1), *reversed(duplicates))[0] == deduplicated_row


def test_assign_ids_resolves_hash_collisions(spark):
    df = make_df(spark, [(None, 7), (7, None)], one="bigint", other="bigint")
    low_id, high_id = values(assign_ids(df, ["one", "other"]), "trans_id")
    assert high_id == low_id + 1


def test_every_valid_transaction_gets_unique_id(spark, data_dir):
    result_df = quality.refresh_without_ids(spark, data_dir)
    actual_df = result_df.select(
        "cc_num", TIME, "merchant", "amt", "is_fraud", "copies"
    )
    row_count = assert_matches_sql(
        actual_df, quality.DISTINCT_VALID_TRANSACTIONS_SQL, data_dir
    )
    assert result_df.agg(count_distinct("trans_id")).first()[0] == row_count > 0
