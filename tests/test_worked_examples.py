"""Edge-case tests for queries, using small inputs and hand-computed expected results.

By default, each row is a legitimate grocery purchase of 10 on the same card, at noon on 1 May.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from swipelake.queries import (
    audits,
    cards,
    changes,
    drilldowns,
    ingestion,
    marts,
    merchants,
    networks,
    privacy,
    quality,
    signals,
    statistics,
)
from tests import awkward_tables
from tests.builders import NOON, DEFAULT_TRANSACTION, at, make_message
from tests.comparison import assert_same_rows

FRAUD = {"is_fraud": 1}
DISTANT_MERCHANT = {"merch_lat": 45.0}
INVALID_TIMESTAMP = {"trans_date_trans_time": "n/a"}
# Five amounts with mean 10 and standard deviation 1.
BASELINE_AMOUNTS = [{"amt": amount} for amount in (9.0, 9.0, 10.0, 11.0, 11.0)]
KM_PER_DEGREE = 6371 * math.pi / 180


def noon_plus(**offset):
    return NOON + timedelta(**offset)


def received(**offset):
    return {"received_at": noon_plus(**offset)}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given transactions, assigning IDs from 1."""

    def make_transactions(rows):
        return [
            {**DEFAULT_TRANSACTION, "trans_id": trans_id, **row}
            for trans_id, row in enumerate(rows, 1)
        ]

    def run_query(query, *train, test=(), **extra_tables):
        tables = {
            "card_transactions": make_transactions(train),
            "holdout_transactions": make_transactions(test),
        }
        return query(spark, awkward_tables.write(tmp_path, tables | extra_tables))

    return run_query


def assert_selected_rows(df, columns, *expected_rows):
    assert_same_rows(df.select(*columns.split()).collect(), expected_rows)


def test_unusual_amount_requires_zscore_above_three_and_five_prior_amounts(run):
    histories = (
        [*BASELINE_AMOUNTS, {"amt": 13.0}],
        [*BASELINE_AMOUNTS, {"amt": 13.5}],
        [*BASELINE_AMOUNTS[2:], {"amt": 99.0}],
    )
    rows = [
        {**row, "cc_num": card}
        for card, history in enumerate(histories, 1)
        for row in history
    ]
    result_df = run(
        signals.unusual_amount, *rows, {"cc_num": 1, "amt": 50.0, **INVALID_TIMESTAMP}
    )
    assert_selected_rows(
        result_df.filter("amt > 12"),
        "amt earlier_amounts amount_zscore is_unusual_amount",
        (13.0, 5, 3.0, 0),
        (13.5, 5, 3.5, 1),
        (99.0, 3, (99 - 32 / 3) * math.sqrt(3), 0),
        (50.0, 0, None, 0),
    )


def test_suspicious_patterns_groups_by_signal_combination(run):
    all_signals = {"amt": 99.0, **DISTANT_MERCHANT, **FRAUD, **at(hours=10)}
    unlabelled = {**DISTANT_MERCHANT, "is_fraud": None, **at(hours=18)}
    assert_selected_rows(
        run(
            signals.suspicious_patterns,
            *BASELINE_AMOUNTS,
            all_signals,
            unlabelled,
            {"merch_lat": math.nan},
        ),
        "is_night_transaction is_unusual_amount is_far total_transactions fraud_rate",
        (0, 0, 0, 6, 0.0),
        (1, 1, 1, 1, 1.0),
        (0, 0, 1, 1, None),
    )


def test_riskiest_states_exclude_nulls_and_break_ties_by_name(run):
    frauds = ({"state": state, **FRAUD} for state in ("ma", "NY", "", None, "MA"))
    other_rows = {}, {"state": "VT"}, {"state": "WY"}, {"state": "AK", "is_fraud": None}
    assert_selected_rows(
        run(marts.mart_sql, *frauds, *other_rows),
        "rate_rank state fraud_rate",
        *[(1, "", 1.0), (2, "NY", 1.0), (3, "ma", 1.0), (4, "MA", 0.5), (5, "VT", 0.0)],
    )


def test_backtest_reports_rules_with_and_without_alerts(run):
    rows = (
        {**DISTANT_MERCHANT, **FRAUD, **at(hours=10)},
        DISTANT_MERCHANT,
        FRAUD,
        {**DISTANT_MERCHANT, "is_fraud": 2},
    )
    assert_selected_rows(
        run(signals.rule_backtest, *rows),
        "rule_name true_alerts false_alerts alert_precision recall caught_amount",
        *((rule, 1, 0, 1.0, 0.5, 10.0) for rule in ("night", "two_or_more")),
        *((rule, 1, 1, 0.5, 0.5, 10.0) for rule in ("far", "any")),
        *((rule, 0, 0, None, 0.0, 0.0) for rule in ("unusual_amount", "all")),
    )


def test_threshold_curve_groups_tied_amounts(run):
    rows = (
        {"amt": -0.0},
        {"amt": 0.0, **FRAUD},
        {},
        FRAUD,
        {"amt": 20.0, **FRAUD},
        {"amt": None},
    )
    assert_selected_rows(
        run(signals.amount_threshold_curve, *rows),
        "threshold alerts true_alerts recall false_alarm_rate",
        *[(0.0, 5, 3, 1.0, 1.0), (10.0, 3, 2, 2 / 3, 0.5), (20.0, 1, 1, 1 / 3, 0.0)],
    )


def test_outliers_use_median_absolute_deviation(run):
    varied_amounts = (
        {"category": None, "amt": amount}
        for amount in (-90.0, 1.0, 2.0, 4.0, 7.0, 93.0)
    )
    assert_selected_rows(
        run(signals.category_amount_outliers, *varied_amounts, {}, {}, {"amt": 999.0}),
        "trans_id category median_amount mad robust_zscore",
        (6, None, 3.0, 3.0, 0.6745 * 30),
    )


def test_velocity_includes_window_start_and_excludes_current_timestamp(run):
    rows = (
        {},
        {"merchant": "B"},
        at(hours=1),
        at(hours=24),
        at(hours=24, microseconds=1),
    )
    assert_selected_rows(
        run(cards.card_velocity, *rows, INVALID_TIMESTAMP),
        "trans_id count_1h count_24h amount_24h merchants_24h seconds_since_previous",
        (1, 0, 0, 0.0, 0, None),
        (2, 0, 0, 0.0, 0, None),
        (3, 2, 2, 20.0, 2, 3600.0),
        (4, 0, 3, 30.0, 2, 23 * 3600.0),
        (5, 1, 2, 20.0, 1, 1e-6),
    )


def test_card_profiles_handle_ties_and_nulls(run):
    null_row = {
        "cc_num": 2,
        "amt": None,
        "merchant": None,
        "category": None,
        **INVALID_TIMESTAMP,
    }
    tied_row = {"category": "Zoo", "amt": 30.0, **FRAUD, **at(hours=10)}
    assert_selected_rows(
        run(cards.card_profiles, {}, tied_row, null_row, {"cc_num": None}),
        "transactions frauds last_seen night_share median_amount merchants top_category",
        (2, 1, noon_plus(hours=10), 0.5, 20.0, 1, "Zoo"),
        (1, 0, None, 0.0, None, 0, None),
    )


def test_returning_to_previous_address_starts_new_period(run):
    rows = (
        {},
        at(days=1),
        {"city": "Away", **at(days=2)},
        at(days=2),
        {"zip": None, **at(days=3)},
    )
    assert_selected_rows(
        run(cards.cardholder_history, *rows),
        "address_no city valid_from valid_to is_current transactions",
        (1, "Larkfield", NOON, noon_plus(days=2), False, 2),
        (2, "Away", noon_plus(days=2), noon_plus(days=2), False, 1),
        (3, "Larkfield", noon_plus(days=2), None, True, 1),
    )


def test_impossible_travel_must_exceed_distance_and_speed_thresholds(run):
    stops = [(0.0, 0), (1.0, 0), (3.0, 0), (99.0, 0), (12.0, 1), (20.0, 2)]
    assert_selected_rows(
        run(
            cards.impossible_travel,
            *({"merch_lat": lat, **at(hours=h)} for lat, h in stops),
        ),
        "trans_id previous_trans_id distance_km speed_kmh",
        (3, 2, 2 * KM_PER_DEGREE, None),
        (5, 3, 9 * KM_PER_DEGREE, 9 * KM_PER_DEGREE),
    )


def test_fraud_episode_ends_when_gap_exceeds_two_days(run):
    frauds = ({**FRAUD, **time} for time in ({}, at(hours=48), at(hours=96, seconds=1)))
    assert_selected_rows(
        run(cards.fraud_episodes, *frauds, at(hours=48), at(hours=49)),
        "episode_no ended_at frauds fraud_amount honest_transactions",
        (1, noon_plus(hours=48), 2, 20.0, 1),
        (2, noon_plus(hours=96, seconds=1), 1, 10.0, 0),
    )


def test_idle_time_on_boundary_falls_in_upper_bucket(run):
    rows = {}, at(seconds=59), {**FRAUD, **at(seconds=119)}, at(days=30, seconds=119)
    assert_selected_rows(
        run(cards.fraud_by_idle_time, *rows),
        "idle_time total_transactions fraud_transactions",
        *[("first purchase", 1, 0), ("<1min", 1, 0), ("1min-1h", 1, 1), ("30d+", 1, 0)],
    )


def test_card_block_starts_after_reaction_time_and_has_inclusive_end(run):
    rows = FRAUD, {"amt": 30.0, **FRAUD, **at(hours=1)}, at(days=7, hours=1)
    assert_selected_rows(
        run(cards.blocking_savings, *rows).filter("reaction_hours < 6"),
        "reaction_hours prevented_frauds prevented_share declined_honest",
        *[(0, 1, 0.75, 0), (1, 0, 0.0, 1)],
    )


def test_time_to_first_fraud_censors_inactive_cards(run):
    last_rows = [FRAUD, at(days=6), {**FRAUD, **at(days=7)}, at(days=21)]
    rows = (
        {**row, "cc_num": card}
        for card, last in enumerate(last_rows)
        for row in ({}, last)
    )
    assert_selected_rows(
        run(cards.time_to_first_fraud, *rows),
        "week cards_at_risk cards_hit share_hit",
        *[(0, 4, 1, 0.25), (1, 2, 1, 0.625), (3, 1, 0, 0.625)],
    )


def test_merchant_prior_risk_excludes_current_day(run):
    rows = FRAUD, at(hours=11), {"cc_num": None, **at(hours=12)}, {"merchant": None}
    assert_selected_rows(
        run(merchants.merchant_prior_risk, *rows),
        "trans_id prior_transactions prior_fraud_rate is_first_visit",
        *[(1, 0, None, True), (2, 0, None, False), (3, 2, 0.5, None)],
    )


def test_common_purchase_points_look_back_thirty_days_from_first_fraud(run):
    visits = [at(days=-30), at(seconds=-1), {}, at(days=-30, seconds=-1)]
    rows = (
        {**row, "cc_num": card}
        for card, visit in enumerate(visits)
        for row in (visit, FRAUD)
    )
    assert_selected_rows(
        run(merchants.common_purchase_points, *rows),
        "victim_cards visiting_cards victim_share first_suspect_at last_suspect_at",
        (2, 4, 0.5, noon_plus(days=-30), noon_plus(seconds=-1)),
    )


def test_merchant_aliases_normalize_case_whitespace_and_unicode_but_keep_accents(run):
    aliases = ["A Größe", "A GRÖSSE", " a  Größe"]
    rows = [{"merchant": name} for name in (*aliases, "A Große")]
    assert_selected_rows(
        run(merchants.merchant_aliases, *rows, {"merchant": "A Größe", **FRAUD}),
        "merchant canonical_merchant spellings pooled_rate",
        *((name, "A Größe", 3, 0.25) for name in aliases),
    )


def test_chi_square_counts_empty_cells(run):
    rows = {"state": None, "category": "x", **FRAUD}, {"state": None, **FRAUD}, {}, {}
    assert_selected_rows(
        run(statistics.dimension_association, *rows, {"is_fraud": 2}).filter(
            "chi_square > 0"
        ),
        "mart labelled_rows chi_square degrees_of_freedom cramers_v",
        ("fraud_by_state", 4, 4.0, 1, 1.0),
        ("fraud_by_category", 4, 4 / 3, 1, math.sqrt(1 / 3)),
    )


def test_correlations_average_tied_ranks_and_are_null_for_constants(run):
    rows = {"amt": 1.0}, {"amt": 2.0}, {"amt": 9.0, **FRAUD}
    result_df = run(statistics.feature_correlations, *rows)
    assert result_df.count() == 15
    assert_selected_rows(
        result_df.filter("pearson IS NOT NULL OR spearman IS NOT NULL"),
        "variable_a variable_b pearson spearman",
        ("amt", "label", 5 / math.sqrt(38 * 2 / 3), math.sqrt(3) / 2),
    )


def test_rule_mining_keeps_only_minimal_rule_at_lift_threshold(run):
    frauds = [{"category": "x", "state": "NY", **FRAUD}] * 5
    legitimate = [{"category": "x"}] * 5 + [{"state": "NY"}] * 5
    assert_selected_rows(
        run(statistics.fraud_rule_mining, *frauds, *legitimate),
        "category state transaction_hour age_group distance_bucket frauds lift",
        ("x", "NY", None, None, None, 5, 3.0),
    )


def test_fraud_rings_link_cards_transitively_by_merchant_and_date(run):
    events = [(3, "A", 0), (2, "A", 11), (2, "B", 12), (1, "B", 35), (4, "A", 12)]
    rows = (
        {"cc_num": card, "merchant": m, **FRAUD, **at(hours=h)} for card, m, h in events
    )
    assert_selected_rows(
        run(networks.fraud_rings, *rows, {"cc_num": 5, "merchant": "A"}),
        "cc_num ring_id ring_cards ring_frauds first_date",
        *((card, 1, 3, 4, date(2024, 5, 1)) for card in (1, 2, 3)),
        (4, 4, 1, 1, date(2024, 5, 2)),
    )


def test_hotspots_merge_diagonal_cells_at_exactly_twice_overall_fraud_rate(run):
    frauds = [
        {"merch_lat": coord, "merch_long": coord, **FRAUD} for coord in (-0.1, 0.0, 0.5)
    ]
    assert_selected_rows(
        run(networks.fraud_hotspots, *frauds * 2, *[{}] * 6),
        "cell_y cell_x hotspot_y hotspot_x hotspot_cells hotspot_frauds",
        *[(-1, -1, -1, -1, 2, 4), (0, 0, -1, -1, 2, 4), (2, 2, 2, 2, 1, 2)],
    )


def test_cube_distinguishes_null_values_from_rolled_up_dimensions(run):
    result_df = run(drilldowns.fraud_cube, FRAUD, {"category": None, "is_fraud": None})
    assert result_df.count() == 16 * 2 + 16
    assert_selected_rows(
        result_df.filter("rolled_up IN (15, 31)"),
        "rolled_up category total_transactions fraud_rate",
        *[(15, "grocery", 1, 1.0), (15, None, 1, None), (31, None, 2, 0.5)],
    )


def test_location_rollup_counts_relocated_card_once_in_grand_total(run):
    result_df = run(
        drilldowns.fraud_location_rollup, FRAUD, {"state": None}, {"cc_num": None}
    )
    assert_selected_rows(
        result_df.filter("area_level IN ('city', 'all')"),
        "area_level state city transactions fraud_amount cards cards_hit",
        ("city", "MA", "Larkfield", 2, 10.0, 1, 1),
        ("city", None, "Larkfield", 1, 0.0, 1, 0),
        ("all", None, None, 3, 10.0, 1, 1),
    )


def test_age_at_purchase_increments_on_birthday(run):
    birth_dates = "1999-05-01", "1999-05-02", "2006-05-02", "2024-05-02", None
    assert_selected_rows(
        run(
            drilldowns.fraud_by_age_at_purchase, *({"dob": dob} for dob in birth_dates)
        ),
        "age_group purchase_age_group",
        *[("25-34", "25-34"), ("25-34", "18-24"), ("18-24", "under 18")],
        *[("18-24", "unknown"), ("50+", "unknown")],
    )


def test_equal_amounts_share_a_decile(run):
    rows = {"amt": -1.0}, {}, FRAUD, {"amt": 20.0}, {"amt": math.inf}
    assert_selected_rows(
        run(drilldowns.fraud_by_amount_decile, *rows),
        "decile min_amount transactions fraud_rate",
        *[(1, -1.0, 1, 0.0), (3, 10.0, 2, 0.5), (8, 20.0, 1, 0.0)],
    )


def test_rolling_fraud_rate_spans_seven_calendar_days(run):
    assert_selected_rows(
        run(drilldowns.daily_fraud_trend, FRAUD, at(days=6), at(days=7), at(days=14)),
        "transaction_date rate_7d previous_rate_7d",
        (date(2024, 5, 1), 1.0, None),
        (date(2024, 5, 7), 0.5, None),
        (date(2024, 5, 8), 0.0, 1.0),
        (date(2024, 5, 15), 0.0, 0.0),
    )


def test_fraud_spike_must_exceed_three_times_28_day_baseline(run):
    histories = {
        "A": [at(days=-28)],
        "B": [at(days=-29)],
        "C": [at(days=-1), at(days=-1), {**FRAUD, **at(days=-1)}],
    }
    rows = (
        {**row, "state": state}
        for state, history in histories.items()
        for row in history + [FRAUD] * 3
    )
    assert_selected_rows(
        run(drilldowns.fraud_spikes, *rows),
        "state frauds baseline_transactions expected_frauds",
        ("A", 3, 1, 0.0),
    )


def test_column_profile_counts_nans_and_signed_zeros_as_one_value_each(run):
    amounts = (
        {"amt": amount, "memo": "😀é"}
        for amount in (0.0, -0.0, math.nan, math.nan, None)
    )
    assert_selected_rows(
        run(quality.column_profile, *amounts, test=[{}]).filter(
            "column_name IN ('amt', 'memo')"
        ),
        "split column_name null_count distinct_count top_count max_value max_length",
        ("train", "amt", 1, 2, 2, 0.0, None),
        ("train", "memo", 0, 1, 5, None, 2),
        ("test", "amt", 0, 1, 1, 10.0, None),
        ("test", "memo", 1, 0, 0, None, None),
    )


def test_drift_is_finite_for_group_missing_from_one_split(run):
    assert_selected_rows(
        run(quality.split_drift, {}, test=[{"state": None}]).filter("psi > 0"),
        "dimension_value train_share test_share psi",
        *[("MA", 0.75, 0.25, math.log(3)), (None, 0.25, 0.75, math.log(3))],
    )


def test_rate_change_decomposes_into_mix_and_rate_effects(run):
    holdout_rows = [FRAUD, {}, {"state": "NY", **FRAUD}, {"state": "NY", **FRAUD}]
    assert_selected_rows(
        run(quality.rate_change_attribution, {}, test=holdout_rows).filter(
            "mart = 'fraud_by_state'"
        ),
        "dimension_value mix_effect rate_effect",
        *[("MA", -0.125, 0.375), ("NY", 0.5, 0.0)],
    )


def test_scorecard_distinguishes_single_rule_from_multi_rule_violations(run):
    rows = (
        {"amt": 0.0},
        {"amt": -1.0, **FRAUD},
        {"amt": None, "lat": 90.5},
        {},
        INVALID_TIMESTAMP,
    )
    assert_selected_rows(
        run(quality.quality_scorecard, *rows).filter("breaches > 0"),
        "transaction_month rule_name breach_rate sole_breaches frauds_affected",
        ("2024-05", "amount", 0.5, 1, 1),
        ("2024-05", "coordinates", 0.25, 0, 0),
        ("unknown", "time", 1.0, 1, 0),
    )


def test_group_of_five_satisfies_k_anonymity(run):
    rows = [{"cc_num": card} for card in (1, 1, 2, 3, 4, 5)]
    result_df = run(
        privacy.reidentification_risk, *rows, {"cc_num": 1, "zip": "9"}, {"zip": None}
    )
    assert_selected_rows(
        result_df.filter("known_columns = 'zip,dob'"),
        "profiles smallest_crowd unique_profiles exposed_profiles guess_success",
        (6, 1, 1, 1, 1 / 3),
    )


def test_feed_health_counts_lag_of_exactly_one_day_as_on_time(run):
    on_time = make_message(1, 1, **at(hours=-24))
    messages = [
        on_time,
        on_time,
        make_message(2, 2),
        make_message(3, 3, **at(hours=-24, seconds=-1)),
    ]
    assert_selected_rows(
        run(
            changes.feed_health,
            transaction_feed=[*messages, make_message(4, 1, "void")],
        ),
        "messages redeliveries new_transactions voids untimely mean_lag_seconds",
        (4, 1, 3, 1, 1, 43_200.0),
    )


def test_label_maturity_rounds_days_up_and_excludes_retracted_labels(run):
    messages = [
        *(make_message(i, i, is_fraud=int(i in (1, 4))) for i in (1, 2, 3, 4)),
        make_message(5, 2, "correction", **FRAUD, **received(days=1)),
        make_message(6, 3, "correction", **FRAUD, **received(days=1, seconds=1)),
        make_message(7, 4, "correction"),
        make_message(8, 9, "correction", **FRAUD),
    ]
    assert_selected_rows(
        run(changes.label_maturity, transaction_feed=messages),
        "days_after_receipt frauds known_share",
        *[(0, 1, 1 / 3), (1, 1, 2 / 3), (2, 1, 1.0)],
    )


def test_correction_is_compared_with_version_before_void(run):
    null_amount = make_message(1, 1, "correction", amt=None)
    messages = [
        null_amount,
        null_amount,
        make_message(2, 1, "void"),
        make_message(3, 1, "correction", memo="x"),
    ]
    result_df = run(changes.correction_audit, {}, transaction_feed=messages)
    assert_selected_rows(
        result_df.filter("changed > 0"),
        "column_name corrections changed blanked filled",
        *[("amt", 2, 2, 1, 1), ("memo", 2, 1, 0, 1)],
    )


def test_schema_inference_picks_first_type_matching_all_values(run):
    lines = [
        ",a,b,c,d,e",
        "01,2147483648,1,2024-02-29,1,",
        " -7 ,1,1e3,2024-03-01 10:00,true,",
    ]
    csv_rows = [
        {"file_id": 1, "split": "train", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]
    assert_selected_rows(
        run(ingestion.csv_schema_inference, transaction_csv_lines=csv_rows),
        "column_name inferred_type filled_values",
        *[("_c0", "int", 2), ("a", "bigint", 2), ("b", "double", 2)],
        *[("c", "timestamp", 2), ("d", "string", 2), ("e", "string", 0)],
    )


def test_split_purchase_is_flagged_when_smaller_same_day_charges_reach_limit(run):
    cases = [
        [(33.33, 0), (33.33, 1), (33.34, 11.9), (100.0, 2), (-5.0, 3)],
        [(50.0, 0), (49.99, 1)],
        [(60.0, 0), (60.0, 12)],
        [(60.0, 0), (60.0, 0)],
    ]
    rows = [
        {"cc_num": card, "amt": amount, **at(hours=hours)}
        for card, charges in [*enumerate(cases), (None, cases[0])]
        for amount, hours in charges
    ]
    result_df = run(audits.split_purchases, *rows)
    assert_selected_rows(
        result_df,
        "cc_num transactions total_amount last_at",
        (0, 3, 100.0, noon_plus(hours=11.9)),
    )


def test_leading_digits_are_compared_with_category_distribution(run):
    ones = {"merchant": "ones", "amt": 1.0}
    nines = {"merchant": "nines", "amt": 9.9e7}
    edge_cases = (
        {**nines, "amt": 0.99},
        {**nines, "amt": math.inf},
        {**nines, "category": None},
    )
    assert_selected_rows(
        run(audits.leading_digit_audit, *[ones] * 50, *[nines] * 30, *edge_cases),
        "merchant transactions misplaced_share chi_square is_suspicious",
        ("ones", 50, 3 / 8, 30.0, 1),
        ("nines", 30, 5 / 8, 50.0, 0),
        ("nines", 1, 0.0, 0.0, 0),
    )


def test_turnover_surge_requires_five_times_mean_of_up_to_eight_prior_weeks(run):
    prior_sales = {
        "old": [(999.0, 9), (48.0, 8)],
        "young": [(6.0, 2)],
        "steady": [(6.01, 1)],
        "returning": [(1.0, 9)],
    }
    rows = [
        {"merchant": merchant, "amt": amount, **at(weeks=-weeks_ago)}
        for merchant, sales in prior_sales.items()
        for amount, weeks_ago in sales + [(10.0, 0)] * 3
    ]
    assert_selected_rows(
        run(audits.turnover_surges, *rows),
        "merchant week_start usual_turnover surge",
        ("old", date(2024, 4, 29), 6.0, 5.0),
        ("young", date(2024, 4, 29), 3.0, 10.0),
    )
