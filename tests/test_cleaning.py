"""Tests for casting, validation, masking and features. Invalid values and secrets are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from swipelake.operators.privacy import mask
from swipelake.operators.quality import deduplicate, standardize_types
from swipelake.plans import cleaning, extracts
from swipelake.queries import dataset
from swipelake.queries import sql_parts as sql
from swipelake.schema import BRONZE_COLUMNS
from swipelake.sources.parquet import read_layer, replace_layer
from tests.builders import bronze, silver, values
from tests.comparison import assert_matches_sql, assert_same_table


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(ValueError, match="merch_lat, dob"):
        standardize_types(bronze(spark, {}).drop("dob", "merch_lat"))


def test_allows_missing_optional_columns_and_preserves_unknown_columns(spark):
    export_df = (
        bronze(spark, {}).drop("unix_time", "cc_num").withColumn("till.no", lit("7"))
    )
    typed_df = standardize_types(export_df)
    assert typed_df.columns == [*export_df.columns, "failed_values"]
    assert values(typed_df, "`till.no`", "failed_values") == [("7", 0)]


def test_every_row_is_either_valid_or_quarantined_unchanged(spark, lake, awkward_dir):
    lake = replace(
        lake, folders={"bronze": dataset.table_path(awkward_dir, "card_transactions")}
    )
    valid_df, rejected_df = cleaning.validate_bronze(spark, lake)
    assert valid_df.count() > 0 and rejected_df.count() > 0
    assert_same_table(
        valid_df.union(rejected_df.drop("reasons")), dataset.table(spark, awkward_dir)
    )


def test_deduplication_is_idempotent(spark, awkward_dir):
    deduplicated_df = deduplicate(dataset.table(spark, awkward_dir)).drop("copies")
    assert_same_table(
        deduplicate(deduplicated_df),
        deduplicated_df.withColumn("copies", lit(1).cast("bigint")),
    )


def test_clean_refresh_accounts_for_every_row(spark, lake):
    iso_timestamp_row = {"trans_date_trans_time": "2024-05-01T12:00Z"}
    bronze_df = bronze(
        spark, {"dob": "unknown"}, {}, iso_timestamp_row, {}, {"amt": 3.0}
    )
    string_df = bronze_df.select([col(name).cast("string") for name in BRONZE_COLUMNS])
    replace_layer(string_df, lake.folder("bronze"))
    report = cleaning.clean_refresh(spark, lake)
    assert report == cleaning.CleaningReport(
        received=5, kept=2, rejected=1, duplicates=2
    )
    assert values(read_layer(spark, lake.folder("clean_silver")), "trans_id") == [2, 5]
    quarantine_df = read_layer(spark, lake.folder("quarantine"))
    assert values(quarantine_df, "received.dob", "reasons") == [("unknown", "dob")]


def test_build_feature_table_returns_dropped_row_count(spark, lake):
    silver_df = silver(
        spark, {"amt": -3.0}, {"dob": None}, {"is_fraud": 2}, {"amt": float("nan")}
    )
    replace_layer(silver_df, lake.folder("silver"))
    assert extracts.build_feature_table(spark, lake) == 3
    (feature_row,) = read_layer(spark, lake.folder("features")).collect()
    assert list(feature_row.features)[:4] == [-3.0, 12.0, 34.0, 0.0]


def test_masked_export_tokenizes_card_numbers_deterministically(
    spark, lake, awkward_dir
):
    lake = replace(
        lake, folders={"silver": dataset.table_path(awkward_dir, "card_transactions")}
    )
    export_df = extracts.build_masked_export(spark, lake, "first secret")
    assert_matches_sql(
        export_df.drop("card_token"),
        f"""SELECT trans_id, right(cc_num::VARCHAR, 4) AS card_last4, transaction_timestamp,
                merchant, category, amt, state, age_group, distance_bucket, is_fraud
            FROM {sql.SILVER}""",
        awkward_dir,
    )

    silver_df = dataset.silver(spark, awkward_dir)
    cards = values(silver_df, "cc_num")
    tokens = values(export_df, "card_token")
    assert len(set(zip(cards, tokens))) == len(set(cards)) == len(set(tokens))
    for card, token in zip(cards, tokens):
        assert token is None if card is None else str(card) not in token
    assert values(mask(silver_df, "first secret"), "card_token") == tokens
    assert set(values(mask(silver_df, "second secret"), "card_token")) & set(
        tokens
    ) == {None}


def test_masking_requires_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        mask(silver(spark, {}), "")
