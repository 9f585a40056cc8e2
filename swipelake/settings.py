"""Configuration for the lake's storage locations and jobs."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

# Default path of each dataset, relative to the lake root.
DEFAULT_FOLDERS = {
    "csv_archive": "landing/csv_lines",
    "csv_landing": "landing/csv",
    "feed": "landing/feed",
    "changes": "landing/changes",
    "erasure_requests": "landing/erasure_requests",
    "bronze": "bronze/transactions",
    "bronze_splits": "bronze/splits",
    "holdout": "bronze/splits/split=test",
    "csv_quarantine": "quarantine/csv_lines",
    "quarantine": "quarantine/transactions",
    "silver": "silver/transactions",
    "valid": "silver/valid",
    "clean_silver": "silver/clean",
    "merged_silver": "silver/merged",
    "monthly_silver": "silver/monthly",
    "cardholder_history": "silver/cardholder_history",
    "features": "silver/features",
    "masked_export": "extracts/masked",
    "sample": "extracts/sample",
    "gold": "gold/marts",
    "gold_state": "gold/state",
    "mart_history": "gold/history",
    "cube": "gold/cube",
    "card_sketches": "gold/card_sketches",
    "reports": "gold/reports",
    "warehouse": "warehouse",
    "baseline_model": "models/baseline",
    "classifier_model": "models/classifier",
    "baseline_scores": "scores/baseline",
    "classifier_scores": "scores/classifier",
    "streams": "streams",
}

TABLE_KINDS = ("external", "managed", "connector")


@dataclass(frozen=True)
class WarehouseSettings:
    """Settings for publishing the marts.

    ``external`` tables are registered in the Spark catalog and stored in the lake's warehouse
    directory. ``managed`` tables are stored in a location chosen by the catalog. ``connector``
    bypasses the catalog and writes to another system using ``format``; in that mode, ``{table}``
    in any ``options`` value is replaced with ``namespace.name``.
    """

    namespace: str = "fraud_detection_analytics"
    kind: str = "external"
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.kind not in TABLE_KINDS:
            raise ValueError(
                f"warehouse kind must be one of {TABLE_KINDS}, got {self.kind!r}"
            )


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and rate limit settings for streaming queries.

    Without ``trigger_seconds``, a query processes the available data and stops. Each micro-batch
    reads at most ``max_bytes_per_batch`` from the feed (unlimited if None) and at most
    ``max_files_per_batch`` CSV files. A larger backlog is processed over several batches.
    """

    trigger_seconds: int | None = None
    max_bytes_per_batch: int | None = 4 * 1024**3
    max_files_per_batch: int = 1000


@dataclass(frozen=True)
class Settings:
    """Settings shared by all jobs.

    ``inputs`` maps each split to its CSV exports, and ``folders`` overrides entries of
    :data:`DEFAULT_FOLDERS`. Relative paths resolve against ``root``, which can be on any file
    system that Spark can access. Ages are calculated as of the year of ``run_date``. With
    ``infer_types``, the bronze jobs infer the schema from the files. ``target_file_bytes`` is the
    target file size for compaction. ``training_tasks`` is the minimum parallelism for training the
    classifier; larger datasets use more tasks. ``reports`` maps each report name to keyword
    arguments for its operator.
    """

    root: str
    inputs: Mapping[str, str] = field(default_factory=dict)
    folders: Mapping[str, str] = field(default_factory=dict)
    run_date: date = field(default_factory=date.today)
    infer_types: bool = False
    target_file_bytes: int = 128 * 1024**2
    training_tasks: int = 8
    warehouse: WarehouseSettings = field(default_factory=WarehouseSettings)
    streams: StreamSettings = field(default_factory=StreamSettings)
    reports: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = sorted(set(self.folders) - set(DEFAULT_FOLDERS))
        if unknown:
            raise ValueError(f"unknown folders: {', '.join(unknown)}")

    def folder(self, name: str) -> str:
        """Return the resolved path of a dataset."""
        return self._resolve(self.folders.get(name, DEFAULT_FOLDERS[name]))

    def input(self, split: str) -> str:
        """Return the CSV file, directory or glob pattern for a split."""
        if split not in self.inputs:
            raise ValueError(f"the settings name no input {split!r}")
        return self._resolve(self.inputs[split])

    def _resolve(self, path: str) -> str:
        is_absolute = path.startswith("/") or urlparse(path).scheme
        return path if is_absolute else f"{self.root.rstrip('/')}/{path}"

    @classmethod
    def load(cls, path: str) -> Settings:
        """Read settings from a local TOML, JSON or YAML file."""
        config = _parse_config_file(Path(path))
        if "run_date" in config:
            config["run_date"] = date.fromisoformat(str(config["run_date"]))
        config["warehouse"] = WarehouseSettings(**config.get("warehouse", {}))
        config["streams"] = StreamSettings(**config.get("streams", {}))
        return cls(**config)


def _parse_config_file(path: Path) -> dict[str, Any]:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text)
    if path.suffix not in (".yaml", ".yml"):
        return tomllib.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "YAML settings need PyYAML; TOML and JSON need nothing"
        ) from error
    return yaml.safe_load(text)
