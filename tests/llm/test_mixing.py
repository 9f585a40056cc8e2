"""Tests for source mixing by Poisson resampling."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from swipelake.llm import queries
from swipelake.llm.mixing import mix_sources, poisson_cdf, compute_sampling_rates
from tests.builders import values
from tests.llm.builders import add_conflicting_columns, rows

COLUMNS = "doc_id long, text string, source string"


@pytest.fixture
def lopsided(spark):
    """Return a skewed corpus of equal-length documents: 18,000 in ``big``, 2,000 in ``small``."""
    source = when(col("id") % 10 == 0, "small").otherwise("big").alias("source")
    return spark.range(20_000).select(
        col("id").alias("doc_id"), lit("x").alias("text"), source
    )


@pytest.mark.parametrize("mean", [1e-9, 0.3, 7.0, 1e6])
def test_poisson_cdf_has_expected_mean_and_variance(mean):
    min_count, cdf = poisson_cdf(mean)
    counts = min_count + np.arange(len(cdf))
    pmf = np.diff(cdf, prepend=0)
    assert (pmf @ counts, pmf @ (counts - mean) ** 2) == pytest.approx(
        (mean, mean), rel=1e-6
    )


def test_sampling_rates_from_temperature_and_explicit_weights(lopsided):
    rates = values(compute_sampling_rates(lopsided), "rate", by="source")
    assert rates == pytest.approx([0.75 / 0.9, 0.25 / 0.1])
    weighted_rates = compute_sampling_rates(
        lopsided, {"small": 3, "absent": 5}, epochs=0.5
    )
    assert values(weighted_rates, "rate", by="source") == pytest.approx([0, 5])


def test_copy_counts_are_poisson_and_match_target_weights(lopsided, as_if_huge):
    mixed = mix_sources(lopsided, {"big": 0.7, "small": 0.3}).collect()
    source_counts = Counter(row.source for row in mixed)
    assert (source_counts["big"], source_counts["small"]) == pytest.approx(
        (14_000, 6_000), rel=0.04
    )
    copy_counts = Counter(row.doc_id for row in mixed if row.source == "small")
    for count in range(1, 6):
        expected = 2000 * math.exp(-3) * 3**count / math.factorial(count)
        assert list(copy_counts.values()).count(count) == pytest.approx(
            expected, abs=4 * expected**0.5
        )
    assert len(
        {(row.doc_id, row.copy) for row in mixed if row.copy < row.n_copies}
    ) == len(mixed)


def test_order_is_shuffled_and_depends_only_on_seed(lopsided):
    def collect_mixed_ids(docs, seed):
        return [
            row.doc_id for row in mix_sources(docs, seed=seed, annotate=False).collect()
        ]

    ids = collect_mixed_ids(lopsided, 1)
    assert (
        ids
        == collect_mixed_ids(lopsided.repartition(3), 1)
        != collect_mixed_ids(lopsided, 2)
    )
    assert abs(np.corrcoef(ids[:-1], ids[1:])[0, 1]) < 0.03


def test_single_document_can_be_heavily_upsampled(spark):
    docs = rows(spark, COLUMNS, [(1, "x", "tiny"), (2, "x" * 99_999, "long")])
    copy_indices = values(mix_sources(docs, {"tiny": 1}), "copy", by="copy")
    assert copy_indices == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(100_000, rel=0.02)


def test_preserves_edge_case_row_values(spark):
    edge_cases = [(1, None, None), (1, None, None), (None, "", "a"), (2, "b", "a")]
    docs = add_conflicting_columns(rows(spark, COLUMNS, edge_cases))
    mixed = mix_sources(docs, {None: 1, "a": 1}, epochs=20, annotate=False)
    assert mixed.dtypes == docs.dtypes and set(mixed.collect()) == set(docs.collect())
    assert dict(mix_sources(docs).dtypes)["copy"] == "bigint"


def test_empty_input_and_empty_or_negative_weights(spark, lopsided):
    assert mix_sources(rows(spark, COLUMNS, [])).count() == 0
    assert mix_sources(lopsided, {}).count() == 0
    with pytest.raises(ValueError, match="weights"):
        mix_sources(lopsided, {"big": -1})


def test_sample_yields_about_one_epoch(spark, sample_dir):
    assert queries.source_mix(spark, sample_dir).count() == pytest.approx(
        1000, rel=0.15
    )
