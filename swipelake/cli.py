"""Run a job, report, stream or SQL query against the data lake configured in a settings file."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from swipelake.operators.marts import query_marts
from swipelake.plans import (
    backfill,
    cleaning,
    compaction,
    erasure,
    extracts,
    incremental,
    layers,
    scoring,
    star_schema,
)
from swipelake.plans.refresh import Job, audit_layers, refresh
from swipelake.plans.reports import REPORTS, build_report
from swipelake.settings import Settings
from swipelake.streaming.activity import CardSessionStream, FraudWindowStream
from swipelake.streaming.alerts import FraudScoringStream, AmountAnomalyStream
from swipelake.streaming.labels import LabelDelayStream
from swipelake.streaming.layers import BronzeStream, GoldStream, SilverStream

SECRET_ENV_VAR = "SWIPELAKE_MASKING_SECRET"

JOBS: Mapping[str, Job] = {
    "bronze": layers.build_bronze,
    "silver": layers.build_silver,
    "gold": layers.build_gold,
    "publish": layers.publish,
    "splits": layers.build_bronze_splits,
    "csv-quarantine": cleaning.quarantine_csv,
    "validate": cleaning.validate_bronze,
    "clean-refresh": cleaning.clean_refresh,
    "refresh-without-ids": cleaning.refresh_without_ids,
    "upsert-silver": incremental.upsert_silver,
    "fold-silver": incremental.fold_silver,
    "update-gold": incremental.update_gold,
    "monthly-silver": backfill.build_monthly_silver,
    "backfill": backfill.backfill,
    "compact": compaction.compact_silver,
    "erase": erasure.erase_cards,
    "mart-history": extracts.build_mart_history,
    "features": extracts.build_feature_table,
    "cardholder-history": extracts.build_cardholder_history,
    "cube": extracts.build_cube,
    "card-sketches": extracts.build_card_sketches,
    "sample": extracts.build_sample,
    "train-baseline": scoring.save_baseline,
    "train-classifier": scoring.save_classifier,
    "score-baseline": scoring.build_baseline_scores,
    "score-classifier": scoring.build_classifier_scores,
}

STREAMS = {
    stream.name: stream
    for stream in (
        BronzeStream,
        SilverStream,
        GoldStream,
        FraudWindowStream,
        CardSessionStream,
        AmountAnomalyStream,
        LabelDelayStream,
        FraudScoringStream,
    )
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="swipelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, doc: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("settings", help="a TOML, JSON or YAML file")
        subparser.add_argument(
            "--run-date", type=date.fromisoformat, help="overrides the settings"
        )
        return subparser

    add_command("refresh", inspect.getdoc(refresh)).add_argument(
        "--run-id", help="repeat the id of a stopped run to resume it"
    )
    for name, job in JOBS.items():
        add_command(name, inspect.getdoc(job))
    add_command(
        "mask", f"Store the masked export, with the secret in ${SECRET_ENV_VAR}."
    )
    add_command(
        "star-schema", inspect.getdoc(star_schema.publish_star_schema)
    ).add_argument("split", choices=star_schema.SPLIT_FOLDERS)
    add_command("audit", inspect.getdoc(audit_layers))
    add_command("report", "Compute and store an analysis.").add_argument(
        "name", choices=REPORTS
    )
    add_command("stream", "Run a streaming job.").add_argument("name", choices=STREAMS)
    sql_parser = add_command("sql", "Answer SQL from the five marts.")
    sql_parser.add_argument("text")
    sql_parser.add_argument(
        "--rows", type=int, default=100, help="how many rows to print"
    )
    return parser


def _run_command(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    match args.command:
        case "refresh":
            refresh(spark, settings, args.run_id)
        case "mask":
            extracts.build_masked_export(
                spark, settings, os.environ.get(SECRET_ENV_VAR, "")
            )
        case "star-schema":
            star_schema.publish_star_schema(spark, settings, args.split)
        case "audit":
            audit_layers(spark, settings).show(truncate=False)
        case "report":
            build_report(spark, settings, args.name)
        case "stream":
            STREAMS[args.name](spark, settings).run()
        case "sql":
            result_df = query_marts(spark, layers.read_gold(spark, settings), args.text)
            result_df.show(args.rows, truncate=False)
        case job_name:
            JOBS[job_name](spark, settings)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, or in the one configured by spark-submit."""
    args = _build_parser().parse_args(argv)
    settings = Settings.load(args.settings)
    if args.run_date:
        settings = replace(settings, run_date=args.run_date)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("swipelake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"swipelake {args.command}").getOrCreate()
    _run_command(spark, settings, args)
