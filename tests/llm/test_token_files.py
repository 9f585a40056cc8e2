"""Tests for the rANS entropy coder and token files. Some files are deliberately corrupted."""

from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swipelake.llm import queries, rans
from swipelake.llm.token_files import read_token_files, write_token_files
from swipelake.llm.tokenizing import TextTokenizer
from tests.builders import session_options, values
from tests.llm.builders import (
    add_conflicting_columns,
    documents,
    make_documents_with_ids,
)

FRAGMENTS = st.sampled_from(
    [*" \t\n\x0b\x1c\x85\xa0\u0301Σİe'1A.,", "'s", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def tokenizer():
    return TextTokenizer.from_file(
        queries.vocabulary_path(queries.WORD_VOCABULARY), by_word=True
    )


@pytest.fixture(scope="module")
def library_ids(tokenizer):
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def skewed_ids(count):
    return np.random.default_rng(count).zipf(1.3, count) % 70_000


@pytest.mark.parametrize(
    "count", [1, 31, 32, 33, rans.BLOCK_TOKENS, 3 * rans.BLOCK_TOKENS + 1]
)
def test_rans_round_trip(count):
    for ids in (skewed_ids(count), np.full(count, 7), np.arange(count)):
        assert rans.decode(rans.encode(ids)).tolist() == ids.tolist()


def test_rans_output_size_is_near_entropy_bound():
    ids = skewed_ids(500_000)
    counts = np.unique_counts(ids).counts
    assert 8 * rans.encode(ids).words.nbytes < 1.02 * -(
        counts @ np.log2(counts / len(ids))
    )


def test_corrupt_block_is_detected_and_other_blocks_still_decode():
    ids = skewed_ids(3 * rans.BLOCK_TOKENS)
    encoded = rans.encode(ids)
    words = encoded.words.copy()
    words[encoded.checkpoints["first_word"][1] + 5] ^= 1
    corrupted = replace(encoded, words=words)
    with pytest.raises(rans.CorruptTokensError, match="block 1"):
        rans.decode(corrupted)
    for start, end in ((10, 20), (2 * rans.BLOCK_TOKENS + 3, len(ids))):
        assert rans.decode(corrupted, start, end).tolist() == ids[start:end].tolist()


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1))
def test_by_word_and_full_text_encoding_match_reference(tokenizer, library_ids, texts):
    for variant in (tokenizer, replace(tokenizer, by_word=False)):
        assert variant.encode(pa.array(texts)).to_pylist() == list(
            map(library_ids, texts)
        )


@pytest.mark.parametrize(
    "initial", ["H\u0331", "J\u030c", "T\u0308", "W\u030a", "Y\u030a"]
)
def test_matches_reference_when_combining_mark_composes_only_in_lowercase(
    tokenizer, library_ids, initial
):
    # The words are made up for the test.
    texts = [
        f"{initial}adera",
        f"In {initial}ermuk, {initial.lower()}ermuk.",
        *initial,
        "",
        "A",
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_by_word_rejects_tokenizer_that_preserves_case_or_whitespace():
    with pytest.raises(ValueError, match="word by word"):
        TextTokenizer.from_file(
            queries.vocabulary_path("byte_bpe_50k.json"), by_word=True
        )


def test_sample_round_trips_in_order(spark, sample_dir, library_ids):
    expected, start = [], 0
    for doc_id, text in values(
        queries.table(spark, sample_dir), "doc_id", "text", by="doc_id"
    ):
        ids = np.array([*library_ids(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = queries.token_file_round_trip(spark, sample_dir)
    assert values(result, *result.columns, by="doc_id") == expected


def test_edge_case_rows_round_trip_across_segments(
    spark, tmp_path, tokenizer, library_ids
):
    sorted_rows = [
        (-5, "first"),
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, "so long " * 10**5),
    ]
    sorted_rows += [
        *((doc_id, f"text {doc_id} " * 9) for doc_id in range(5, 40)),
        (None, "last"),
    ]
    output_dir = str(tmp_path / "100% tokens")
    docs = add_conflicting_columns(
        make_documents_with_ids(spark, reversed(sorted_rows))
    )
    write_token_files(docs, output_dir, tokenizer, end_id=9, segment_tokens=200)
    ids = [[*library_ids(text), 9] for _, text in sorted_rows]
    result = values(
        read_token_files(spark, output_dir), "doc_id", "ids", "start", by="start"
    )
    assert result == [
        (doc_id, ids[i], sum(map(len, ids[:i])))
        for i, (doc_id, _) in enumerate(sorted_rows)
    ]


def test_ignores_orphan_files_and_raises_on_overwrite_or_corruption(
    spark, tmp_path, tokenizer
):
    docs = documents(spark, ["some words " * 500])
    write_token_files(docs, str(tmp_path), tokenizer, end_id=1)
    (token_file,) = tmp_path.glob("*.rans")
    (tmp_path / "part-000000-lost.rans").write_bytes(token_file.read_bytes())
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer, end_id=1)
    token_file.write_bytes(token_file.read_bytes()[:-30])
    with pytest.raises(Exception, match="CorruptTokensError"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path, tokenizer):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer, end_id=1)
    assert read_token_files(spark, str(tmp_path)).count() == 0
