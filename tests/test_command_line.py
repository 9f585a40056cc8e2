"""Tests for settings files and CLI commands."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from swipelake import cli
from swipelake.plans.incremental import MergedSilver
from swipelake.plans.reports import build_report
from swipelake.settings import Settings, WarehouseSettings
from swipelake.sources.parquet import read_layer, replace_layer
from swipelake.streaming.layers import SilverStream
from tests.builders import feed, make_message, silver, values, write_csv

CONFIG_BY_FORMAT = {
    "toml": 'root = "/lake"\nrun_date = 2024-05-01\n[warehouse]\nnamespace = "risk"',
    "json": '{"root": "/lake", "run_date": "2024-05-01", "warehouse": {"namespace": "risk"}}',
    "yaml": "root: /lake\nrun_date: 2024-05-01\nwarehouse:\n  namespace: risk",
}


@pytest.mark.parametrize("suffix", CONFIG_BY_FORMAT)
def test_loads_settings_from_each_format(tmp_path, suffix):
    if suffix == "yaml":
        pytest.importorskip("yaml")
    path = tmp_path / f"settings.{suffix}"
    path.write_text(CONFIG_BY_FORMAT[suffix])
    expected = Settings(
        "/lake", run_date=date(2024, 5, 1), warehouse=WarehouseSettings("risk")
    )
    assert Settings.load(str(path)) == expected


def test_loads_example_settings():
    settings = Settings.load(str(Path(__file__).parents[1] / "settings.example.toml"))
    assert settings.input("train") == "/data/fraud-lake/exports/train"


def test_relative_paths_resolve_against_root():
    settings = Settings(
        "s3a://lake/", folders={"silver": "mine", "gold": "hdfs://other/gold"}
    )
    paths = [settings.folder(name) for name in ("bronze", "silver", "gold")]
    assert paths == [
        "s3a://lake/bronze/transactions",
        "s3a://lake/mine",
        "hdfs://other/gold",
    ]


def test_invalid_settings_raise_descriptive_errors():
    with pytest.raises(ValueError, match="sliver"):
        Settings("/lake", folders={"sliver": "x"})
    with pytest.raises(ValueError, match="train"):
        Settings("/lake").input("train")
    with pytest.raises(ValueError, match="internal"):
        WarehouseSettings(kind="internal")


@pytest.fixture
def run(spark, lake, tmp_path, capsys):
    """Provide a function that runs a CLI command against the test lake and returns its stdout."""
    path = tmp_path / "settings.json"
    warehouse = {"namespace": lake.warehouse.namespace}
    path.write_text(
        json.dumps({"root": lake.root, "inputs": lake.inputs, "warehouse": warehouse})
    )

    def run_command(command, *args):
        cli.main([command, str(path), *args, "--run-date", "2020-01-01"])
        return capsys.readouterr().out

    return run_command


def test_daily_workflow_end_to_end(spark, lake, run, monkeypatch):
    write_csv(lake.input("train") + "/export.csv", {"is_fraud": 1}, {}, {}, {})
    run("refresh")
    assert "|25-34    |0.25 " in run(
        "sql", "SELECT age_group, fraud_rate FROM fraud_by_age_group"
    )
    assert run("audit").count("|warehouse|") == 5

    run("report", "repeat_charges")
    assert read_layer(spark, lake.folder("reports") + "/repeat_charges").count() == 3

    # Dummy secret used only in this test.
    monkeypatch.setenv(cli.SECRET_ENV_VAR, "not a real secret")
    run("mask")
    assert (
        values(read_layer(spark, lake.folder("masked_export")), "card_last4")
        == ["0001"] * 4
    )

    for folder in ("changes", "feed"):
        replace_layer(feed(spark, make_message(1, 9, is_fraud=1)), lake.folder(folder))
    run("upsert-silver")
    assert values(MergedSilver(spark, lake).read(), "customer_age") == [30] * 5
    run("update-gold")
    assert "|0.4 " in run("sql", "SELECT fraud_rate FROM fraud_by_state")
    run("stream", "silver")
    assert values(SilverStream(spark, lake).result(), "trans_id") == [9]


def test_model_training_scoring_and_reporting_end_to_end(spark, lake, run):
    for split in ("train", "test"):
        write_csv(
            lake.input(split) + "/export.csv", {"is_fraud": 1, "amt": 900}, {}, {}, {}
        )
    for job in ("bronze", "silver", "splits", "train-baseline", "score-baseline"):
        run(job)

    def run_report(name):
        run("report", name)
        return read_layer(spark, f"{lake.folder('reports')}/{name}")

    assert values(run_report("model_evaluation"), "roc_auc", by="test_period") == [1, 1]
    assert (
        values(run_report("alert_disparity"), "recall", "false_alerts", by="mart")
        == [(1, 0)] * 5
    )


def test_report_uses_options_from_settings(spark, lake):
    fraud_rows = ({"merchant": name, "is_fraud": 1} for name in "abc")
    replace_layer(silver(spark, *fraud_rows), lake.folder("silver"))
    settings = replace(lake, reports={"riskiest_merchants": {"top": 2}})
    ranking_df = build_report(spark, settings, "riskiest_merchants")
    assert values(ranking_df, "merchant", by="risk_rank") == ["a", "b"]
