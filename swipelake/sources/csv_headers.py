"""Group CSV files by header, reading only the first line of each file."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    md5,
    monotonically_increasing_id,
    struct,
    when,
)

from swipelake.functions.csv_text import is_blank

# Force one task per file: files are neither split nor packed into a shared partition.
_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    # AQE would optimise away an empty scan, along with its observation.
    "spark.sql.adaptive.enabled": "false",
}
_IDS_PER_TASK = 2**33


@dataclass(frozen=True)
class CsvHeaderGroup:
    """Files at ``paths`` that share the first line ``header``, parsed into column ``names``."""

    header: str
    names: Sequence[str]
    has_header: bool
    paths: str | Sequence[str]


def group_files_by_header(
    spark: SparkSession,
    paths: str | Sequence[str],
    header_parser: Callable[[Column], Column],
) -> list[CsvHeaderGroup]:
    """Group the files under ``paths`` by first line, getting column names from ``header_parser``.

    Individual file paths are collected only if the headers differ.
    """
    header = col("value")
    file_path = col("_metadata.file_path")
    lines_df = _clone_session_with_task_per_file(spark).read.text(
        paths, recursiveFileLookup=True
    )
    lines_df = lines_df.filter(col("_metadata.file_block_start") == 0).select(
        header, file_path
    )
    header_hash = md5(header)
    distinct_headers = _collect_first_line_values(
        lines_df, header_hash, header, header_parser(header), ~is_blank(header)
    )
    if len(distinct_headers) < 2:
        return [
            CsvHeaderGroup(*header_info, paths) for _, *header_info in distinct_headers
        ]

    paths_by_hash = defaultdict(list)
    for key, file_uri in _collect_first_line_values(
        lines_df, header_hash, col("file_path")
    ):
        paths_by_hash[key].append(escape_glob_path(file_uri))
    return [
        CsvHeaderGroup(*header_info, paths_by_hash[key])
        for key, *header_info in sorted(distinct_headers, key=lambda row: row[1])
    ]


def escape_glob_path(file_uri: str) -> str:
    """Decode a file URI from Spark and escape glob characters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_uri))


def _collect_first_line_values(lines_df: DataFrame, *exprs: Column) -> list[tuple]:
    """Collect the distinct values of ``exprs`` for the first line of each partition.

    ``limit(1)`` stops every task after one line but returns only one row overall, so the values
    are captured by an observation upstream of the limit.
    """
    is_first = monotonically_increasing_id() % _IDS_PER_TASK == 0
    observation = Observation()
    first_line_values = collect_set(when(col("is_first"), struct(*exprs)))
    observed_df = lines_df.withColumn("is_first", is_first).observe(
        observation, first_line_values.alias("seen")
    )
    observed_df.limit(1).write.save(format="noop", mode="append")
    return sorted(map(tuple, observation.get["seen"]))


def _clone_session_with_task_per_file(spark: SparkSession) -> SparkSession:
    """Apply the task-per-file config to a cloned session so that concurrent jobs are unaffected."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for option, value in _TASK_PER_FILE_CONF.items():
        session.conf.set(option, value)
    return session
