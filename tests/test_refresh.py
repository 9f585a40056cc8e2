"""Test the refresh from CSV to warehouse tables, including recovery from injected failures."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from swipelake.operators.features import enrich
from swipelake.operators.marts import by_state, stack_marts, build_stacked_marts
from swipelake.plans import layers
from swipelake.plans.refresh import STAGES, audit_layers, refresh
from swipelake.settings import WarehouseSettings
from swipelake.sources.gold import GoldLayer, IncompleteGoldError
from swipelake.sources.parquet import read_layer
from swipelake.sources.warehouse import Warehouse
from tests.builders import silver, write_csv
from tests.comparison import assert_same_rows, assert_same_table

FRAUD = {"is_fraud": 1}


def export(lake, *transactions):
    write_csv(lake.input("train") + "/export.csv", *transactions)


def totals(spark, lake):
    audit_rows = audit_layers(spark, lake).collect()
    assert len(audit_rows) == 12
    return {(row.total_transactions, row.fraud_transactions) for row in audit_rows}


def make_flaky_stage(num_failures, delegate=lambda spark, settings: None):
    """Return a stage that counts its calls and fails on the first ``num_failures`` of them."""

    def run_stage(spark, settings):
        run_stage.calls += 1
        if run_stage.calls <= num_failures:
            raise OSError("storage is away")
        delegate(spark, settings)

    run_stage.calls = 0
    return run_stage


def test_failed_run_publishes_nothing_and_resumes_from_failed_stage(
    spark, lake, monkeypatch
):
    export(lake, {"state": "old"})
    refresh(spark, lake, "monday")
    export(lake, FRAUD, {}, {})

    original_write_mart = GoldLayer.write_mart

    def fail_on_hourly_mart(gold, name, mart):
        if name == "fraud_by_hour":
            raise OSError("storage is away")
        original_write_mart(gold, name, mart)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(GoldLayer, "write_mart", fail_on_hourly_mart)
        refresh(spark, lake, "tuesday")
    with pytest.raises(IncompleteGoldError, match="partly"):
        layers.publish(spark, lake)
    assert (
        layers.read_warehouse_tables(spark, lake)["fraud_by_state"].first().state
        == "old"
    )

    assert refresh(spark, lake, "tuesday") == ["gold", "warehouse"]
    assert totals(spark, lake) == {(3, 1)}
    assert refresh(spark, lake, "tuesday") == []


def test_failed_stage_is_retried_once(spark, lake):
    stages = {
        "bronze": make_flaky_stage(1),
        "silver": make_flaky_stage(2),
        "gold": make_flaky_stage(0),
    }
    with pytest.raises(OSError):
        refresh(spark, lake, stages=stages)
    assert [stage.calls for stage in stages.values()] == [2, 2, 0]


def test_run_restarts_after_intervening_run(spark, lake):
    passing_stages = {layer: make_flaky_stage(0) for layer in STAGES}
    refresh(spark, lake, "first", passing_stages)
    for run_id, failing_layer in (("second", "silver"), ("first", "gold")):
        with pytest.raises(OSError):
            refresh(
                spark,
                lake,
                run_id,
                {**passing_stages, failing_layer: make_flaky_stage(2)},
            )
    assert passing_stages["bronze"].calls == 3
    assert refresh(spark, lake, "first", passing_stages) == ["gold", "warehouse"]


def test_empty_export_produces_five_empty_tables(spark, lake):
    export(lake)
    refresh(spark, lake)
    count_fields = "total_transactions:bigint,fraud_transactions:bigint"
    tables = layers.read_warehouse_tables(spark, lake)
    assert {name: table.schema.simpleString() for name, table in tables.items()} == {
        "fraud_by_category": (
            f"struct<category:string,{count_fields},avg_amount:double,fraud_rate:double>"
        ),
        "fraud_by_state": f"struct<state:string,{count_fields},fraud_rate:double>",
        "fraud_by_hour": f"struct<transaction_hour:int,{count_fields},fraud_rate:double>",
        "fraud_by_age_group": f"struct<age_group:string,{count_fields},fraud_rate:double>",
        "fraud_by_distance": f"struct<distance_bucket:string,{count_fields},fraud_rate:double>",
    }
    assert totals(spark, lake) == {(0, 0)}


def test_inferred_schema_produces_same_marts(spark, lake):
    export(
        lake,
        FRAUD,
        {"trans_date_trans_time": "2024-01-01 23:30:00", "dob": "2001-02-03"},
    )
    expected = build_stacked_marts(
        enrich(layers.build_bronze(spark, lake), lake.run_date)
    ).collect()
    refresh(spark, replace(lake, infer_types=True))
    assert dict(read_layer(spark, lake.folder("bronze")).dtypes)["dob"] == "date"
    assert_same_rows(
        stack_marts(layers.read_warehouse_tables(spark, lake)).collect(), expected
    )


@pytest.mark.parametrize("kind", ["external", "managed", "connector"])
def test_publish_replaces_only_mart_tables(spark, lake, tmp_path, kind):
    options = {"path": f"{tmp_path}/elsewhere/{{table}}"} if kind == "connector" else {}
    warehouse_settings = WarehouseSettings(
        lake.warehouse.namespace, kind, "orc", options
    )
    lake = replace(lake, warehouse=warehouse_settings)
    warehouse = Warehouse(spark, lake)
    warehouse.ensure_namespace()
    for name in ("fraud_by_state", "notes"):
        warehouse.replace_table(name, spark.range(7))

    layers.write_marts(spark, lake, silver(spark, FRAUD, {"state": None}))
    layers.publish(spark, lake)
    published = layers.read_warehouse_tables(spark, lake)
    gold = layers.read_gold(spark, lake)
    assert_same_table(stack_marts(published), stack_marts(gold))
    assert warehouse.read_table("notes").count() == 7


def test_publish_writes_tables_under_relative_lake_root(spark, lake):
    relative_lake = replace(lake, root=os.path.relpath(lake.root))
    layers.write_marts(spark, relative_lake, silver(spark, {}))
    layers.publish(spark, relative_lake)
    assert read_layer(spark, lake.folder("warehouse") + "/fraud_by_state").count() == 1


def test_publish_fails_if_mart_is_missing(spark, lake):
    GoldLayer(spark, lake.folder("gold")).write_mart(
        "fraud_by_state", by_state(silver(spark, {}))
    )
    with pytest.raises(IncompleteGoldError, match="fraud_by_hour"):
        layers.publish(spark, lake)
    assert not spark.catalog.databaseExists(lake.warehouse.namespace)
