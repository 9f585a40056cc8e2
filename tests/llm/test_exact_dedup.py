"""Tests for block-based exact deduplication."""

from __future__ import annotations

import hashlib
import random

from swipelake.llm import queries
from swipelake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    assert_agrees_with_sql,
    add_conflicting_columns,
    documents,
    make_documents_with_ids,
)


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.exact_dedup(spark, sample_dir)
    docs = queries.table(spark, sample_dir)
    assert_agrees_with_sql(result, queries.EXACT_DUPLICATES_SQL, docs)


def test_distinguishes_texts_sharing_high_frequency_blocks(spark, as_if_huge):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aé \n", k=rng.randrange(9))) for _ in range(900)]
    docs = documents(
        spark, [*texts, *["one same text"] * 450, None, "", "\x00", "a\x00"]
    )
    result = find_exact_duplicates(docs, block_bytes=3)
    assert_agrees_with_sql(result, queries.EXACT_DUPLICATES_SQL, docs)


def test_normalises_only_ascii_whitespace_runs(spark):
    texts = ["a b", "a \t\r\n\x0b\x0cb", "a\nb", " a b", "a\u00a0b", "A b", None, ""]
    result = find_exact_duplicates(add_conflicting_columns(documents(spark, texts)))
    assert values(result, "keep_id", by="doc_id") == [0, 0, 0, 3, 4, 5, 6, 6]
    assert (
        values(result, "text_sha256", by="doc_id")[1]
        == hashlib.sha256(b"a b").hexdigest()
    )


def test_compares_very_long_texts_in_full(spark):
    prefix = "0123456789" * 100_000
    docs = documents(spark, [prefix + "a", prefix + "b", prefix + "a", prefix])
    result = find_exact_duplicates(docs, block_bytes=250_000)
    assert values(result, "keep_id", by="doc_id") == [0, 1, 0, 3]


def test_duplicate_rows_duplicate_ids_and_null_ids(spark):
    docs = make_documents_with_ids(
        spark, [(5, "a"), (5, "a"), (5, "b"), (2, "b"), (None, "a"), (None, "c")]
    )
    expected = [
        (5, 5, 3, True),
        (5, 5, 3, True),
        (None, 5, 3, False),
        (5, 2, 2, False),
        (2, 2, 2, True),
        (None, None, 1, True),
    ]
    assert_same_rows(
        find_exact_duplicates(docs).drop("text_sha256").collect(), expected
    )

    deduplicated_df = drop_exact_duplicates(add_conflicting_columns(docs))
    expected_df = add_conflicting_columns(
        make_documents_with_ids(spark, [(5, "a"), (2, "b"), (None, "c")])
    )
    assert deduplicated_df.dtypes == expected_df.dtypes
    assert_same_rows(deduplicated_df.collect(), expected_df.collect())


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
