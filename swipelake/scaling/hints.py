"""Optimizer barriers and hints for plans where Catalyst repeats work or misestimates sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, struct


def evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent Catalyst from inlining the expensive expressions that define ``columns``.

    Catalyst duplicates them when pushing a filter below a projection or tracing a join key to its
    source. It cannot optimize through a generator, so a single-element explode acts as a barrier.
    """
    return (
        df.withColumn("_evaluated", explode(array(struct(*columns))))
        .withColumns({name: col("_evaluated")[name] for name in columns})
        .drop("_evaluated")
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint that the next join of ``df`` should be a sort-merge join, which can spill to disk.

    Spark would otherwise broadcast a side that is small on disk, whatever its uncompressed size.
    """
    return df.hint("merge")
