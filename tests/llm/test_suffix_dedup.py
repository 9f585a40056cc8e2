"""Tests for repeated passage removal, using a brute-force sliding window as the reference."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from swipelake.llm import queries
from swipelake.llm.suffix_dedup import SparseSuffixMatcher, remove_repeated_passages
from tests.builders import session_options, values
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    add_conflicting_columns,
    documents,
    make_documents_with_ids,
    words,
)


def assert_equals_brute_force(actual, docs, min_words):
    tokens_by_doc = {row.doc_id: row.text.encode().split() for row in docs.collect()}
    doc_ids_by_window = defaultdict(set)
    for doc_id, tokens in tokens_by_doc.items():
        for start in range(len(tokens) - min_words + 1):
            doc_ids_by_window[hash(tuple(tokens[start : start + min_words]))].add(
                doc_id
            )

    results = actual.collect()
    assert len(results) == len(tokens_by_doc) and any(
        row.removed_words for row in results
    )
    for row in results:
        tokens, repeated, removed = tokens_by_doc[row.doc_id], set(), set()
        for start in range(len(tokens) - min_words + 1):
            matching_doc_ids = doc_ids_by_window[
                hash(tuple(tokens[start : start + min_words]))
            ]
            if len(matching_doc_ids) > 1:
                repeated.update(range(start, start + min_words))
            if min(matching_doc_ids) < row.doc_id:
                removed.update(range(start, start + min_words))
        assert [i for span in row.repeated_spans for i in range(*span)] == sorted(
            repeated
        )
        assert [i for span in row.removed_spans for i in range(*span)] == sorted(
            removed
        )
        assert (row.repeated_words, row.removed_words) == (len(repeated), len(removed))
        assert row.text.encode().split() == [
            token for i, token in enumerate(tokens) if i not in removed
        ]


def test_sample_matches_brute_force(spark, sample_dir):
    result = queries.repeated_passages(spark, sample_dir)
    assert_equals_brute_force(result, queries.table(spark, sample_dir), 50)


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_overlapping_repeats_across_arrow_batches(spark, as_if_huge, batch_rows):
    rng = random.Random(1)
    shared_suffix = words(rng, 15, vocabulary=2)
    texts = [
        words(rng, rng.randrange(40), 2) + shared_suffix * (i % 3 == 0)
        for i in range(150)
    ]
    docs = documents(spark, map(" ".join, texts))
    with session_options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        result = remove_repeated_passages(
            docs, SparseSuffixMatcher(min_words=13, seed_words=3)
        )
        assert_equals_brute_force(result, docs, 13)


def test_minimum_passage_length_is_fifty_words(spark):
    rng = random.Random(2)
    passage = words(rng, 50)
    long_prefix = words(rng, 300_000)
    texts = [
        " ".join(long_prefix + passage),
        "Größe\n" + "\t ".join(passage) + "\n\nend",
        " ".join(["x", *passage[1:], "y"]),
        " ".join(words(rng, 60) * 2),
    ]
    result = remove_repeated_passages(documents(spark, texts))
    assert values(result, "text", by="doc_id") == [texts[0], "Größe\nend", *texts[2:]]
    assert values(result, "repeated_words", by="doc_id") == [50, 50, 0, 0]


def test_nulls_duplicate_rows_and_conflicting_columns(spark):
    text, other_text = "la " * 60, "lo " * 60
    edge_cases = [(1, text), (5, other_text)] * 2 + [
        (2, text),
        (None, text),
        (3, None),
        (4, ""),
    ]
    docs = add_conflicting_columns(
        make_documents_with_ids(spark, edge_cases)
    ).withColumnRenamed("draw", "removed_words")
    result = remove_repeated_passages(docs)
    assert result.columns[: len(docs.columns)] == docs.columns
    expected = [
        (doc_id, "" if doc_id == 2 else text, 60 * (doc_id == 2), "extra")
        for doc_id, text in edge_cases
    ]
    assert_same_rows(
        result.select("doc_id", "text", "removed_words", "row").collect(), expected
    )


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
