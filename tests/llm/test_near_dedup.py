"""Tests for near-duplicate clustering, using all-pairs comparison as the reference."""

from __future__ import annotations

import random

import numpy as np
import pytest

from swipelake.llm import near_dedup, queries
from swipelake.llm.arrays import mix64
from swipelake.llm.minhash import CirculantMinHash
from swipelake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    assert_agrees_with_sql,
    add_conflicting_columns,
    documents,
    make_documents_with_ids,
    words,
)


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        (edited[index],) = words(rng, 1)
    return edited


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.near_dedup(spark, sample_dir)
    docs = queries.table(spark, sample_dir)
    assert_agrees_with_sql(result, queries.NEAR_DUPLICATES_SQL, docs)


def test_edit_chains_large_clusters_and_boilerplate_match_reference_sql(
    spark, as_if_huge
):
    rng = random.Random(2)
    variants = [words(rng, 80)]
    for _ in range(250):
        variants.append(apply_random_edits(rng, rng.choice(variants), rng.randrange(4)))
    template = words(rng, 60)
    templated = [template + words(rng, rng.randrange(5, 40)) for _ in range(150)]
    templated_variants = [
        apply_random_edits(rng, text, 1) for text in rng.sample(templated, 30)
    ]
    texts = [
        " ".join(text) for text in [*variants[20:], *templated, *templated_variants]
    ]
    docs = documents(spark, rng.sample(texts, len(texts)))
    assert_agrees_with_sql(
        find_near_duplicates(docs), queries.NEAR_DUPLICATES_SQL, docs
    )


def test_large_buckets_need_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(3)
    original = words(rng, 150)
    template = words(rng, 100)
    variants = [
        apply_random_edits(rng, original, rng.randrange(6)) for _ in range(1000)
    ]
    templated = [template + words(rng, 40) for _ in range(1000)]
    original_compare = near_dedup.JaccardVerifier.compare
    pair_counts = []

    def compare_spy(verifier, pairs, texts):
        pair_counts.append(pairs.rows)
        return original_compare(verifier, pairs, texts)

    monkeypatch.setattr(near_dedup.JaccardVerifier, "compare", compare_spy)
    result = find_near_duplicates(documents(spark, map(" ".join, variants + templated)))
    assert result.filter("doc_id >= 1000 AND kept").count() == 1000
    assert sum(pair_counts) < 10 * 2000


def test_similarity_threshold_is_inclusive(spark):
    tokens = words(random.Random(4), 404)
    lengths = [404, 304, 228]
    result = find_near_duplicates(
        documents(spark, (" ".join(tokens[:n]) for n in lengths))
    )
    assert values(result, "n_shingles", by="doc_id") == [400, 300, 224]
    assert values(result, "component_id", by="doc_id") == [0, 0, 2]


def test_short_empty_and_very_long_texts(spark):
    tokens = words(random.Random(5), 200_000)
    texts = ["a B", "A\n b ", "b a", "É", "é", "", None, " \t", "", "x " * 9, "X " * 5]
    texts += [" ".join(tokens), " ".join(tokens[9000:]), " ".join(tokens[:100_000])]
    result = find_near_duplicates(add_conflicting_columns(documents(spark, texts)))
    shingle_counts = [1, 1, 1, 1, 1, 0, 0, 0, 0, 1, 1, 199_996, 190_996, 99_996]
    component_ids = [0, 0, 2, 3, 4, 5, 6, 7, 8, 9, 9, 11, 11, 13]
    assert values(result, "n_shingles", "component_id", by="doc_id") == list(
        zip(shingle_counts, component_ids)
    )


def test_duplicate_rows_duplicate_ids_and_null_ids(spark):
    retained_rows = [(1, "a"), (1, "a"), (None, "a"), (None, "a"), (-7, "c"), (9, None)]
    docs = make_documents_with_ids(
        spark, [*retained_rows, (2, "a"), (2, "b"), (3, "b"), (2**63 - 1, "c")]
    )
    deduplicated_df = drop_near_duplicates(add_conflicting_columns(docs))
    expected_df = add_conflicting_columns(make_documents_with_ids(spark, retained_rows))
    assert deduplicated_df.dtypes == expected_df.dtypes
    assert_same_rows(deduplicated_df.collect(), expected_df.collect())


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash, estimates = CirculantMinHash(), []
    for hashes in mix64(np.arange(100 * 400, dtype=np.uint64)).reshape(100, 400):
        estimates.append(
            np.mean(minhash.signature(hashes[:350]) == minhash.signature(hashes[50:]))
        )
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) == pytest.approx(np.sqrt(0.75 * 0.25 / 240), rel=0.25)
