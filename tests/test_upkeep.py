"""Tests for erasure, compaction, the star schema and mart history, using simulated crashes."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from math import ceil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, struct

from swipelake.operators.history import mart_history
from swipelake.plans.backfill import MONTH, with_month
from swipelake.plans.compaction import compact_and_audit, compact_silver
from swipelake.plans.erasure import erase_and_audit, erase_cards
from swipelake.plans.refresh import refresh
from swipelake.plans.star_schema import (
    DIMENSIONS,
    publish_star_schema,
    read_star_schema,
)
from swipelake.queries import marts
from swipelake.sources.parquet import read_layer, replace_layer
from swipelake.sources.rewrite import TableRewriter
from swipelake.sources.warehouse import Warehouse
from tests.builders import (
    NOON,
    RUN_DATE,
    at,
    feed,
    make_message,
    silver,
    inject_failure_during_swap,
    make_df,
    values,
    write_csv,
)
from tests.comparison import assert_matches_sql, assert_same_rows

MERCHANT_COLUMNS = {
    "merchant_key": "bigint",
    "merchant": "string",
    "category": "string",
}


def test_interrupted_erasure_recovers_and_removes_all_copies(spark, lake):
    write_csv(
        lake.input("train") + "/a.csv", *({"cc_num": card} for card in (1, 1, 2, None))
    )
    refresh(spark, lake)
    requests_df = make_df(spark, [(1,), (1,), (None,), (9,)], cc_num="bigint")
    replace_layer(requests_df, lake.folder("erasure_requests"))
    with inject_failure_during_swap():
        erase_cards(spark, lake)
    erase_cards(spark, lake)

    for layer in ("bronze", "silver"):
        assert values(read_layer(spark, lake.folder(layer)), "trans_id") == [3, 4]
        all_files_df = spark.read.parquet(
            f"{lake.root}/{layer}", recursiveFileLookup=True
        )
        assert all_files_df.filter("cc_num = 1").isEmpty()
    audit_df = erase_and_audit(spark, lake)
    assert (
        values(audit_df, "total_transactions", "erased_transactions", by="layer")
        == [(2, 0)] * 12
    )


def test_interrupted_rewrite_does_not_overwrite_later_rebuild(spark, tmp_path):
    root = str(tmp_path / "table")
    rewriter = TableRewriter(spark, root)
    with inject_failure_during_swap():
        rewriter.swap_in(rewriter.draft(replace_layer(spark.range(3), root)))
    replace_layer(spark.range(7), root)
    TableRewriter(spark, root).finish_interrupted()
    assert read_layer(spark, root).count() == 7


@pytest.fixture
def small_files(spark, lake):
    """Write a month-partitioned silver table with six files for May and one for April."""
    root = lake.folder("monthly_silver")
    may_df = silver(
        spark, *({"amt": float(n), "cc_num": n % 2} for n in range(12))
    ).repartition(6)
    for df in (may_df, silver(spark, {"trans_id": 99, "is_fraud": 1, **at(days=-1)})):
        with_month(df).write.parquet(root, mode="append", partitionBy=MONTH)
    return root


def test_compaction_rewrites_only_partitions_with_too_many_files(
    spark, lake, small_files
):
    def list_files(month):
        return set(Path(small_files, f"{MONTH}={month}").glob("*.parquet"))

    april_files = list_files("2024-04")
    may_files = list_files("2024-05")
    may_bytes = sum(file.stat().st_size for file in may_files)
    audit_df = compact_and_audit(
        spark, replace(lake, target_file_bytes=ceil(may_bytes / 2))
    )
    assert len(may_files) > 2 and list_files("2024-04") == april_files
    assert values(audit_df, *audit_df.columns, by=MONTH) == [
        ("2024-04", 1, april_files.pop().stat().st_size, 1, 1, 1, 1, 10.0),
        ("2024-05", len(may_files), may_bytes, 2, 12, 0, 2, 66.0),
    ]


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, lake, small_files
):
    before_df = read_layer(spark, small_files)
    expected = before_df.collect()
    with inject_failure_during_swap():
        compact_silver(spark, lake)
    compact_silver(spark, lake)
    after_df = read_layer(spark, small_files)
    assert (after_df.dtypes, len(after_df.inputFiles())) == (before_df.dtypes, 2)
    assert_same_rows(after_df.collect(), expected)


def test_surrogate_keys_are_stable_across_loads(spark, lake):
    def load_split(split):
        publish_star_schema(spark, lake, split)
        return values(read_star_schema(spark, lake), "trans_id", "cardholder_key")

    replace_layer(silver(spark, {}, {"city": None}), lake.folder("silver"))
    holdout_rows = {"trans_id": 3, "city": None}, {"trans_id": 4, "city": ""}
    replace_layer(silver(spark, *holdout_rows), lake.folder("holdout"))
    train_keys = load_split("train")
    all_keys = load_split("test")
    assert (
        all_keys == [*train_keys, (3, train_keys[1][1]), (4, 3)] == load_split("train")
    )

    warehouse = Warehouse(spark, lake)
    duplicate_df = make_df(
        spark, [(2, "Alder and Birch", "grocery")], **MERCHANT_COLUMNS
    )
    warehouse.append_rows("dim_merchant", duplicate_df)
    with pytest.raises(RuntimeError, match="exactly one row"):
        publish_star_schema(spark, lake, "test")
    assert warehouse.read_table("fact_transactions").count() == 4


def test_star_schema_matches_denormalized_rows(spark, data_dir):
    result_df = marts.warehouse_star_schema(spark, data_dir)
    assert_matches_sql(
        result_df.drop("cardholder_key", "merchant_key"), marts.FLAT_FACTS_SQL, data_dir
    )
    for dimension in DIMENSIONS:
        column_sets = (
            [dimension.key],
            dimension.attributes,
            [dimension.key, *dimension.attributes],
        )
        assert (
            len(
                set(
                    result_df.agg(
                        *(count_distinct(struct(*cols)) for cols in column_sets)
                    ).first()
                )
            )
            == 1
        )


def test_mart_history_uses_only_messages_received_as_of_each_date(spark):
    def received_on(day):
        return {"received_at": NOON + timedelta(days=day)}

    messages_df = feed(
        spark,
        make_message(5, 1, "correction", state="NY", **received_on(0)),
        make_message(2, 1, "correction", state="VT", **received_on(1)),
        make_message(6, 2, "void", **received_on(1)),
        make_message(7, 2, "correction", is_fraud=1, **received_on(3)),
    )
    history_df = mart_history(silver(spark, {}, {}), messages_df, RUN_DATE)
    result_df = history_df.filter("mart = 'fraud_by_state'").select(
        F.day("as_of_date"),
        "dimension_value",
        "total_transactions",
        "fraud_transactions",
    )
    expected = [
        (1, "MA", 1, 0),
        (1, "NY", 1, 0),
        (2, "NY", 1, 0),
        (4, "MA", 1, 1),
        (4, "NY", 1, 0),
    ]
    assert_same_rows(result_df.collect(), expected)
