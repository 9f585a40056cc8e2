"""Mix data sources to target weights by Poisson resampling.

A source's sampling rate is its target text size divided by its actual size. Each document's copy
count is drawn from a Poisson distribution with that mean, by inverse transform sampling on a hash
of the document. The mix is therefore deterministic across runs and task retries, and no source is
ever collected into a single partition. The only wide shuffle is the final sort.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import ceil, floor, isfinite, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    when,
    xxhash64,
)

from swipelake.functions.hashing import uniform_hash
from swipelake.llm.rows import pack_row, unpack_row
from swipelake.llm.tasks import Columns, map_partitions, get_shuffle_partitions
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.staging import stage

_COPIES_PER_ROW = 64
# The tail probability beyond this many standard deviations is below a 64-bit hash's resolution.
_TAIL_DEVIATIONS = 12


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the text ``size`` in bytes, ``target_share`` and sampling ``rate`` per ``source``.

    Shares are ``weights`` normalised over the sources present; a source without a weight gets a
    zero share. The default weight is ``size ** (1 / temperature)``, which flattens the source
    distribution. The target size of the mix is ``epochs`` times the input size. Null is treated as
    its own source, and null or empty text counts as one byte.
    """
    if min(temperature, epochs) <= 0:
        raise ValueError("temperature and epochs must be positive")
    size = F.sum(greatest(octet_length("text"), lit(1))).alias("size")
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources = stage(
        docs.groupBy("source").agg(size).withColumn("weight", weight),
        size=F.sum("size"),
        weight=F.sum("weight"),
    )
    share = col("weight") / (sources.totals["weight"] or 1.0)
    rate = share * (epochs * (sources.totals["size"] or 0)) / col("size")
    return sources.frame.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Upsample or downsample rows according to :func:`compute_sampling_rates`, then shuffle them.

    All input columns are preserved. ``annotate`` adds or overwrites ``copy`` (zero-based),
    ``n_copies`` and ``shuffle_key``, the result's sort key. Sampling depends on the seed, ID and
    text, so rows of a source with the same ID and text get the same copy count. The ID and text may
    be null. Empty input returns an empty DataFrame.
    """
    rates_df = compute_sampling_rates(docs, weights, temperature, epochs).filter(
        "rate > 0"
    )
    source = col("source").cast("string").alias("source")
    schema = "source string, fewest long, cumulative array<double>"
    cdfs = stage(
        map_partitions(rates_df.select(source, "rate"), _build_poisson_cdfs, schema),
        most=F.max(col("fewest") + F.size("cumulative")),
    )

    packed_df = pack_row(
        docs, source, xxhash64(lit(seed), "doc_id", "text").alias("identity")
    )
    packed_df = packed_df.withColumn("draw", uniform_hash("identity", seed=seed + 1))
    cdf_index = F.size(
        F.filter("cumulative", lambda probability: probability <= col("draw"))
    )
    copy_counts_df = lookup_join(packed_df, cdfs, ["source"], row_id="identity").select(
        "row", "identity", (col("fewest") + cdf_index).alias("n_copies")
    )
    copies_df = _replicate(
        copy_counts_df, spread=(cdfs.totals["most"] or 0) > _COPIES_PER_ROW
    )
    shuffled_df = copies_df.withColumn(
        "shuffle_key", xxhash64("identity", "copy")
    ).sort("shuffle_key")
    annotation_cols = ("copy", "n_copies", "shuffle_key") if annotate else ()
    return unpack_row(shuffled_df, **{name: col(name) for name in annotation_cols})


def poisson_cdf(mean: float) -> tuple[int, np.ndarray]:
    """Return the minimum count of a truncated Poisson distribution and the CDF starting there."""
    half_width = _TAIL_DEVIATIONS * (sqrt(mean) + 1)
    min_count = max(0, floor(mean - half_width))
    log_ratios = np.log(mean / np.arange(min_count + 1, ceil(mean + half_width)))
    log_pmf = np.concatenate([[0.0], np.cumsum(log_ratios)])
    cdf = np.cumsum(np.exp(log_pmf - log_pmf.max()))
    return min_count, cdf / cdf[-1]


def _build_poisson_cdfs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        min_counts, cdfs = zip(
            *map(poisson_cdf, batch["rate"].to_pylist()), strict=True
        )
        yield {
            "source": batch["source"],
            "fewest": list(min_counts),
            "cumulative": list(cdfs),
        }


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    if not all(isfinite(weight) and weight >= 0 for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    weight = when(col("source").isNull(), float(weights.get(None, 0)))
    for source, value in weights.items():
        weight = weight.when(col("source") == source, float(value))
    return weight.otherwise(0.0)


def _replicate(df: DataFrame, spread: bool) -> DataFrame:
    """Explode to one row per ``copy``. ``spread`` distributes a document's copies across tasks."""
    last_copy = col("n_copies") - 1
    chunk_starts = when(
        last_copy >= 0, sequence(lit(0), last_copy, lit(_COPIES_PER_ROW))
    )
    chunks_df = df.withColumn("first", explode(chunk_starts))
    if spread:
        chunks_df = chunks_df.repartition(
            get_shuffle_partitions(df.sparkSession), "identity", "first"
        )
    copy_indices = sequence(
        "first", least(last_copy, col("first") + _COPIES_PER_ROW - 1)
    )
    return chunks_df.withColumn("copy", explode(copy_indices))
