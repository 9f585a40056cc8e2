"""Tests comparing sketches, samples and iterative fits with exact or brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from swipelake.operators import risk_walk
from swipelake.operators.adjusted_rates import compute_adjusted_rates
from swipelake.operators.risk_walk import propagate_risk
from swipelake.operators.sketches import (
    card_sketches,
    estimate_distinct_cards,
    find_frequent_merchants,
    weighted_sample,
)
from swipelake.operators.statistics import bootstrap_fraud_rates
from swipelake.queries import dataset, networks, sketches, statistics
from swipelake.queries import sql_parts as sql
from swipelake.scaling.staging import MAX_BROADCAST_BYTES, stage
from swipelake.schema import TIME
from tests import brute_force
from tests.builders import bronze, session_options, silver, values
from tests.comparison import assert_same_rows, assert_same_table, connect, physical_plan


def group_rows_by(pdf, column):
    """Group a pandas DataFrame into a dict keyed by column value, using None for nulls."""
    return {
        None if pd.isna(key) else key: group
        for key, group in pdf.groupby(column, dropna=False)
    }


def test_distinct_card_estimates_are_within_five_percent(spark, data_dir):
    with connect(data_dir) as connection:
        exact_counts = connection.sql(
            f"""SELECT ['state_month', 'state', 'month', 'all'][grouping(state, month) + 1],
                state, month, count(DISTINCT cc_num), count(DISTINCT cc_num) FILTER (is_fraud = 1)
            FROM (SELECT *, strftime(ts, '%Y-%m') AS month FROM {sql.TIMESTAMPED_CARD_TRANSACTIONS})
            GROUP BY CUBE (state, month)"""
        ).fetchall()
    estimates = {
        row[:3]: row[3:]
        for row in sketches.approx_distinct_cards(spark, data_dir).collect()
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.05) for row in exact_counts
    }


def test_merged_sketches_do_not_double_count_cards(spark):
    df = spark.range(600_000).select(
        (col("id") % 200_000).alias("cc_num"),
        (col("id") % 7).cast("string").alias("state"),
        lit("2024-05-01").cast("timestamp_ntz").alias(TIME),
        lit(0).alias("is_fraud"),
    )
    grand_total = (
        estimate_distinct_cards(card_sketches(df)).where("group_level = 'all'").first()
    )
    assert (grand_total.cards, grand_total.cards_hit) == (
        pytest.approx(200_000, rel=0.05),
        0,
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    pdf = brute_force.load(data_dir).query("labelled")
    sorted_amounts = {
        (category, label): np.sort(group.amt)
        for category, category_pdf in group_rows_by(
            pdf[np.isfinite(pdf.amt)], "category"
        ).items()
        for label, group in group_rows_by(category_pdf, "is_fraud").items()
    }
    actual = sketches.approx_amount_quantiles(spark, data_dir).collect()
    group_sizes = {key: len(amounts) for key, amounts in sorted_amounts.items()}
    assert {row[:2]: row.transactions for row in actual} == group_sizes
    for row in actual:
        for probability, amount in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(sorted_amounts[row[:2]] == amount) + 1
            assert (
                min(abs(ranks - probability * row.transactions))
                <= 0.001 * row.transactions + 1
            )


def test_finds_heavy_hitter_merchant_in_long_tailed_data(spark):
    row_id = col("id")
    borderline_merchant = when(row_id < 500, "just heavy").when(
        row_id < 999, "just light"
    )
    merchant = borderline_merchant.otherwise(F.hex(row_id))
    df = spark.range(100_000).select(
        merchant.alias("merchant"), lit(0).alias("is_fraud")
    )
    for partitioned_df in (df, df.coalesce(1), df.repartition(20)):
        assert_same_rows(
            find_frequent_merchants(partitioned_df).collect(),
            [("all", "just heavy", 500, 100_000)],
        )


def test_sampled_preview_has_exact_fraud_counts_and_approximate_totals(spark, data_dir):
    actual = {
        row.category: row
        for row in sketches.sampled_mart_preview(spark, data_dir).collect()
    }
    for category, pdf in group_rows_by(brute_force.load(data_dir), "category").items():
        _, sample_size, fraud_count, estimated_total, _ = actual.pop(category, [0] * 5)
        assert (
            fraud_count == pdf.fraud.sum()
            and estimated_total == fraud_count + 10 * (sample_size - fraud_count)
        )
        assert (
            abs(estimated_total - len(pdf))
            <= 15 * math.sqrt(len(pdf) - fraud_count) + 20
        )
    assert not actual


def test_sampling_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    df = dataset.table(spark, awkward_dir)
    for sample_fn in (weighted_sample, bootstrap_fraud_rates):
        assert_same_table(sample_fn(df.repartition(7), seed=1), sample_fn(df, seed=1))
        assert sample_fn(df, seed=1).exceptAll(sample_fn(df, seed=2)).count() > 0


def test_confidence_intervals_match_card_level_bootstrap(spark, data_dir):
    rng = np.random.default_rng(0)
    intervals_df = statistics.fraud_rate_bootstrap(spark, data_dir)
    actual = {row.category: row for row in intervals_df.collect()}
    category_groups = group_rows_by(
        brute_force.load(data_dir).dropna(subset="cc_num"), "category"
    )
    assert actual.keys() == category_groups.keys()
    for category, pdf in category_groups.items():
        row, card_counts = actual[category], pdf.groupby("cc_num").fraud.agg(
            ["sum", "size"]
        )
        assert (row.transactions, row.frauds) == (len(pdf), pdf.fraud.sum())
        fraud_counts, totals = (
            rng.poisson(1, (20_000, len(card_counts))) @ card_counts.to_numpy()
        ).T
        bounds = np.quantile(
            fraud_counts[totals > 0] / totals[totals > 0], [0.0025, 0.08, 0.92, 0.9975]
        )
        assert (
            bounds[0] <= row.rate_low <= bounds[1]
            and bounds[2] <= row.rate_high <= bounds[3]
        )


def test_adjusted_rates_reproduce_marginal_fraud_counts(spark, data_dir):
    pdf = brute_force.load(data_dir)
    pdf["is_night_transaction"] = pdf.is_night_transaction.astype(int).astype(str)
    actual = {
        row[:2]: row
        for row in statistics.adjusted_fraud_rates(spark, data_dir).collect()
    }
    group_indices = {
        (dimension, value): group.index
        for dimension in (
            "category",
            "is_night_transaction",
            "age_group",
            "distance_bucket",
        )
        for value, group in group_rows_by(pdf, dimension).items()
    }
    assert actual.keys() == group_indices.keys()

    (base_rate,) = {row.base_rate for row in actual.values()}
    factors = pd.DataFrame(index=pdf.index)
    for (dimension, value), index in group_indices.items():
        factors.loc[index, dimension] = actual[dimension, value].risk_factor
    assert list(factors.mean()) == pytest.approx([1] * 4)
    fitted_rates = base_rate * factors.prod(axis=1)
    for key, index in group_indices.items():
        assert (actual[key].transactions, actual[key].frauds) == (
            len(index),
            pdf.fraud[index].sum(),
        )
        assert fitted_rates[index].sum() == pytest.approx(actual[key].frauds, rel=0.01)
        assert (actual[key].risk_factor == 0) == (actual[key].frauds == 0)


def test_dimension_value_without_fraud_has_zero_risk_factor(spark):
    df = silver(spark, {"is_fraud": 1}, {}, {"category": "fuel", "dob": "2004-01-01"})
    actual = {row.dimension_value: row for row in compute_adjusted_rates(df).collect()}
    assert actual["fuel"].risk_factor == actual["18-24"].risk_factor == 0
    fitted_rate = (
        actual["grocery"].base_rate
        * actual["grocery"].risk_factor
        * actual["25-34"].risk_factor
    )
    assert fitted_rate == pytest.approx(0.5)


def test_all_factors_and_risks_are_zero_without_fraud(spark):
    df = silver(spark, {}, {"category": "fuel"})
    assert {row[-2:] for row in compute_adjusted_rates(df).collect()} == {(0, 0)}
    assert values(propagate_risk(df), "risk", by="node") == [0, 0]


def test_risk_scores_match_reference_pagerank(spark, data_dir):
    pagerank = brute_force.compute_pagerank(brute_force.load(data_dir))
    expected = [(*node, *metrics) for node, metrics in pagerank.items()]
    assert_same_rows(networks.risk_propagation(spark, data_dir).collect(), expected)


def test_nodes_unreachable_from_fraud_sources_have_zero_risk(spark):
    fraud_row = {"cc_num": 1, "merchant": "2", "is_fraud": 1}
    df = bronze(spark, fraud_row, {"cc_num": 2, "merchant": "1"})
    risks = {
        (row.node_type, row.node): row.risk for row in propagate_risk(df).collect()
    }
    assert risks.pop(("card", "2")) == risks.pop(("merchant", "1")) == 0
    assert risks == pytest.approx(
        {("card", "1"): 1 / 1.85, ("merchant", "2"): 0.85 / 1.85}
    )


@pytest.mark.parametrize("limit", [1000, 10])
def test_risk_propagation_does_not_broadcast_nodes_in_each_iteration(
    spark, monkeypatch, limit
):
    plans = []

    def record_plan_and_stage(df, **metrics):
        plans.append(physical_plan(df))
        return stage(df, **metrics)

    monkeypatch.setattr(risk_walk, "stage", record_plan_and_stage)
    bronze_df = bronze(spark, {"cc_num": 1, "is_fraud": 1}, {"cc_num": 2})
    with session_options(spark, {MAX_BROADCAST_BYTES: str(limit)}):
        risks = values(propagate_risk(bronze_df), "risk", by="node")
    assert plans and not any("Broadcast" in plan for plan in plans)
    merchant_risk = 0.85 / 1.85
    assert risks == pytest.approx(
        [0.15 + 0.85 * merchant_risk / 2, 0.85 * merchant_risk / 2, merchant_risk]
    )
