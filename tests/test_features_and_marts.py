"""Tests comparing silver-layer features and the five marts with hand-computed values."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit

from swipelake.functions.bands import Bands
from swipelake.operators import marts
from swipelake.operators.features import enrich, with_bands
from swipelake.operators.quality import standardize_types
from swipelake.queries import dataset
from swipelake.schema import BRONZE_COLUMNS, DISTANCE, TIME
from tests.builders import RUN_DATE, at, bronze, silver, values
from tests.comparison import assert_same_rows, assert_same_table

FEATURES = [TIME, "transaction_hour", "customer_age", "is_night_transaction", DISTANCE]


def test_derives_transaction_hour_and_night_flag(spark):
    cases = {
        "2024-01-01 00:00:00": (0, 1),
        "2024-01-01 05:59:59": (5, 1),
        "2024-01-01 06:00:00": (6, 0),
        "2024-01-01 21:59:59": (21, 0),
        "2024-01-01 22:00:00": (22, 1),
        "2024-01-01T22:00:00-05:00": (22, 1),
        "2024-03-10 02:30:00": (2, 1),
        "not a time": (None, 0),
        None: (None, 0),
    }
    df = silver(spark, *({"trans_date_trans_time": timestamp} for timestamp in cases))
    assert values(df, "transaction_hour", "is_night_transaction") == list(
        cases.values()
    )


@pytest.mark.parametrize("run_date", [date(2024, 1, 1), date(2024, 12, 31)])
def test_age_uses_birth_year_only(spark, run_date):
    cases = {
        "2030-01-01": -6,
        "2000-01-01": 24,
        "1999-12-31": 25,
        "not a date": None,
        None: None,
    }
    df = enrich(bronze(spark, *({"dob": dob} for dob in cases)), run_date)
    assert values(df, "customer_age") == list(cases.values())


def test_run_date_defaults_to_today(spark):
    assert values(enrich(bronze(spark, {})), "customer_age") == [
        date.today().year - 1990
    ]


def test_computes_great_circle_distance(spark):
    cases = {
        (0, 0, 0, 0): 0.0,
        (0, 0, 0.09, 0): 10.007543,
        (0, 179.5, 0, -179.5): 111.194927,
        (89.5, 0, 89.5, 180): 111.194927,
        (0.08, 0, -0.08, 180): 20015.086796,
        (None, 0, math.nan, 0): None,
        (0, 0, math.nan, 0): math.nan,
        (0, math.inf, 0, 0): math.nan,
    }
    coordinate_columns = ("lat", "long", "merch_lat", "merch_long")
    df = silver(
        spark, *(dict(zip(coordinate_columns, coordinates)) for coordinates in cases)
    )
    assert values(df, DISTANCE) == pytest.approx(
        list(cases.values()), abs=1e-6, nan_ok=True
    )


def test_night_hours_and_earth_radius_are_configurable(spark):
    points_90_degrees_apart = {"lat": 0, "long": 0, "merch_lat": 0, "merch_long": 90}
    df = bronze(
        spark,
        *(
            {**points_90_degrees_apart, **at(hours=hours)}
            for hours in (-12, -11, -9, -8)
        ),
    )
    enriched_df = enrich(df, night_hours=(1, 3), earth_radius_km=2)
    assert values(enriched_df, "is_night_transaction") == [0, 1, 1, 0]
    assert values(enriched_df, DISTANCE) == pytest.approx([math.pi] * 4)


def test_unknown_columns_pass_through(spark):
    df = bronze(spark, {}).withColumn("till.no", lit("T1"))
    assert enrich(df).columns == [*BRONZE_COLUMNS, "till.no", *FEATURES]


def test_typed_and_string_inputs_produce_same_features(spark, awkward_dir):
    raw_df = dataset.table(spark, awkward_dir)
    enriched_raw_df, enriched_typed_df = (
        enrich(df, RUN_DATE) for df in (raw_df, standardize_types(raw_df))
    )
    assert_same_table(
        enriched_typed_df.select("trans_id", *FEATURES),
        enriched_raw_df.select("trans_id", *FEATURES),
    )


def test_null_labels_count_only_as_transactions(spark):
    cases = [("a", 10, 1), ("a", 20, 0), ("a", None, 0), ("a", 30, None)]
    cases += [("b", 5, 2), ("c", None, None), (None, 7, 1)]
    df = bronze(
        spark, *(dict(zip(("category", "amt", "is_fraud"), case)) for case in cases)
    )
    assert_same_rows(
        marts.by_category(df).collect(),
        [
            ("a", 4, 1, 20.0, 0.25),
            ("b", 1, 2, 5.0, 2.0),
            ("c", 1, None, None, None),
            (None, 1, 1, 7.0, 1.0),
        ],
    )


def test_single_pass_aggregation_matches_individual_marts(spark, awkward_dir):
    df = dataset.silver(spark, awkward_dir)
    mart_builders = (
        marts.by_category,
        marts.by_state,
        marts.by_hour,
        marts.by_age_group,
        marts.by_distance,
    )
    single_pass_marts = marts.unstack_marts(marts.build_stacked_marts(df))
    for mart_df, build_mart in zip(
        single_pass_marts.values(), mart_builders, strict=True
    ):
        assert_same_table(mart_df, build_mart(df))


def test_marts_support_custom_bands(spark):
    df = silver(spark, {"dob": "2010-01-01"}, {"dob": None}, {}, {})
    banded_df = with_bands(
        df, ages=Bands((18,), ("minor", "adult"), null_label="unknown")
    )
    actual = values(
        marts.by_age_group(banded_df), "age_group", "total_transactions", by="age_group"
    )
    assert actual == [("adult", 2), ("minor", 1), ("unknown", 1)]


def test_reconciliation_reports_every_change_type(spark):
    unlabelled_row = {"state": None, "is_fraud": None}
    before_df = silver(spark, {"state": "gone"}, {"state": "moved"}, unlabelled_row)
    after_df = silver(
        spark, {"state": "new"}, {"state": "moved", "is_fraud": 1}, unlabelled_row
    )
    audit_df = marts.reconcile_marts(
        marts.build_stacked_marts(before_df), marts.build_stacked_marts(after_df)
    )
    assert_same_rows(
        audit_df.filter("mart = 'fraud_by_state'")
        .select("dimension_value", "status", "rate_change")
        .collect(),
        [
            ("gone", "removed", None),
            ("new", "added", None),
            ("moved", "changed", 1.0),
            (None, "same", None),
        ],
    )
