"""Restore CSV files from an archive that stores one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct

FILE_KEYS = ("split", "file_id")

LINES_PER_PART = 500_000


def restore_files(
    lines_df: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Append the archived files to ``output_dir``, under ``split=<split>/file_id=<file_id>``.

    Large files are split into parts, each starting with the header, so that no single task has to
    write an entire export.
    """
    partition_cols = (*FILE_KEYS, "part")
    chunked_df = lines_df.select(
        *FILE_KEYS,
        floor(col("line_no") / lines_per_part).alias("part"),
        "line_no",
        "line_text",
    )
    header_copies_df = (
        chunked_df.groupBy(*partition_cols)
        .agg(F.min(struct("line_no", "line_text")).alias("first_line"))
        .withColumn("header", F.min("first_line").over(Window.partitionBy(*FILE_KEYS)))
        .filter(col("header.line_no") < col("first_line.line_no"))
        .select(*partition_cols, "header.*")
    )
    (
        chunked_df.unionByName(header_copies_df)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
        .mode("append")
        .text(output_dir)
    )
