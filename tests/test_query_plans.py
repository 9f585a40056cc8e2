"""Test physical plan properties that matter on a large cluster."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from swipelake.operators import (
    audits,
    cards,
    marts,
    merchants,
    privacy,
    quality,
    signals,
    trends,
)
from swipelake.plans.reports import build_report
from swipelake.queries import dataset
from swipelake.scaling.hints import evaluate_once
from swipelake.scaling.hot_keys import compute_block_boundaries
from swipelake.scaling.staging import MAX_BROADCAST_BYTES
from swipelake.sources.parquet import replace_layer
from tests.builders import at, session_options, silver, values
from tests.comparison import physical_plan


def count_plan_nodes(df, name):
    """Count the physical plan nodes with the given name."""
    return len(re.findall(rf"^\(\d+\) {name}\b", physical_plan(df), re.MULTILINE))


def get_scanned_columns(df):
    (schema,) = set(re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df)))
    return set(re.findall(r"(\w+):", schema))


@pytest.fixture(scope="module")
def stored_silver(spark, sample_dir, tmp_path_factory):
    return replace_layer(
        dataset.silver(spark, sample_dir), str(tmp_path_factory.mktemp("silver"))
    )


def test_silver_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = physical_plan(dataset.silver(spark, sample_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_marts_prune_unused_columns(spark, sample_dir):
    df = dataset.silver(spark, sample_dir)
    assert get_scanned_columns(marts.by_hour(df)) == {
        "trans_date_trans_time",
        "is_fraud",
    }
    assert get_scanned_columns(marts.by_age_group(df)) == {"dob", "is_fraud"}
    assert get_scanned_columns(marts.by_category(df)) == {"category", "amt", "is_fraud"}


def test_stacked_marts_use_one_scan_and_one_shuffle(stored_silver):
    stacked_df = marts.build_stacked_marts(stored_silver)
    assert (
        count_plan_nodes(stacked_df, "Scan"),
        count_plan_nodes(stacked_df, "Exchange"),
    ) == (1, 1)
    assert len(get_scanned_columns(stacked_df)) == 7


def test_timestamp_filter_does_not_repeat_parsing(spark, sample_dir):
    plan = physical_plan(trends.daily_trend(dataset.silver(spark, sample_dir)))
    assert plan.count("regexp_extract") == 1


def test_deduplicate_uses_partial_aggregation_before_shuffle(stored_silver):
    deduplicated_df = quality.deduplicate(stored_silver)
    assert count_plan_nodes(
        deduplicated_df, "Exchange"
    ) == 1 and "partial_min" in physical_plan(deduplicated_df)


@pytest.mark.parametrize("operator", [audits.split_purchases, audits.turnover_surges])
def test_audit_uses_one_scan_with_filter_pushdown_and_partial_aggregation(
    stored_silver, operator
):
    audit_df = operator(stored_silver)
    assert (
        count_plan_nodes(audit_df, "Scan") == 1
        and len(get_scanned_columns(audit_df)) <= 5
    )
    assert "GreaterThan(amt,0.0)" in physical_plan(
        audit_df
    ) and "partial_sum" in physical_plan(audit_df)


def test_build_report_cleans_up_staging_tables(spark, lake):
    replace_layer(silver(spark, {}, at(minutes=1)), lake.folder("silver"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("staged-*"))
    report_df = build_report(spark, lake, "card_velocity")
    assert set(checkpoint_dir.glob("staged-*")) == staged_before and values(
        report_df, "count_1h"
    ) == [0, 1]


def test_ranking_applies_window_group_limit_before_shuffle(stored_silver):
    assert (
        count_plan_nodes(
            merchants.riskiest_merchants(stored_silver), "WindowGroupLimit"
        )
        == 2
    )


def test_merchant_records_over_size_limit_are_not_broadcast_despite_small_files(spark):
    df = silver(spark, {"is_fraud": 1}, at(days=1), at(days=2))
    with session_options(spark, {MAX_BROADCAST_BYTES: "100"}):
        risk_df = merchants.merchant_prior_risk(df)
    assert (
        count_plan_nodes(risk_df, "BroadcastExchange"),
        count_plan_nodes(risk_df, "SortMergeJoin"),
    ) == (0, 1)
    actual = values(risk_df, "prior_transactions", "prior_frauds", "is_first_visit")
    assert actual == [(0, 0, True), (1, 1, False), (2, 1, False)]


def test_blockwise_window_prunes_unused_columns(stored_silver, as_if_huge):
    flags_df = signals.flag_unusual_amounts(stored_silver).select(
        "trans_id", "is_unusual_amount"
    )
    plan = physical_plan(flags_df)
    assert (
        "memo" not in plan and "SortMergeJoin" not in plan and "NestedLoop" not in plan
    )
    assert re.search(r"hashpartitioning\(cc_num#\w+, _block#", plan)


@pytest.mark.parametrize("operator", [cards.build_address_history, cards.card_profiles])
def test_silver_is_scanned_once_when_hot_keys_are_split(
    spark, stored_silver, as_if_huge, operator
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    operator(stored_silver.mapInArrow(count_rows, stored_silver.schema)).collect()
    assert rows_scanned.value == stored_silver.count()


def test_hot_key_detection_evaluates_sort_key_only_for_sampled_rows(spark):
    rows_evaluated = spark.sparkContext.accumulator(0)

    @arrow_udf("long")
    def count_evaluations(ids: pa.Array) -> pa.Array:
        rows_evaluated.add(len(ids))
        return ids

    df = spark.range(200_000).withColumns(
        {"key": col("id") % 2, "at": count_evaluations("id")}
    )
    boundaries = compute_block_boundaries(
        evaluate_once(df, "at"), ["key"], ["at", "id"]
    )
    assert len(boundaries) == 2 and rows_evaluated.value < 1000


def test_masked_export_plan_does_not_leak_secret(stored_silver, capsys):
    # The secret is a dummy test value.
    masked_df = privacy.mask(stored_silver, "not a real secret").select(
        F.max("card_token")
    )
    masked_df.collect()
    for mode in ("extended", "formatted", "codegen"):
        masked_df.explain(mode)
    plans = capsys.readouterr().out
    assert "sha2" in plans and not re.search(
        "real secret|3636363636|5C5C5C5C5C", plans, re.I
    )
