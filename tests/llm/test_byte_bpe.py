"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import hashlib
import random
from base64 import b64decode

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from swipelake.llm import queries
from swipelake.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.builders import (
    add_conflicting_columns,
    documents,
    rows,
    make_documents_with_ids,
)

ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"])
TRICKY_CHARACTERS = st.sampled_from(" \t\n\r\x00\x1c\x85\xa0\u2028\u3000'stdaé1²")


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(queries.vocabulary_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    lines = queries.vocabulary_path(queries.BYTE_VOCABULARY).read_bytes().splitlines()
    return make_tiktoken_encoding(
        {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_sample_digests_match_tiktoken(spark, sample_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in queries.table(spark, sample_dir).collect():
        ids = library.encode_ordinary(row.text)
        expected.append(
            (
                row.doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(row.text),
            )
        )
    result = queries.byte_bpe_round_trip(spark, sample_dir)
    assert "Exchange" not in physical_plan(result)
    assert_same_rows(result.collect(), expected)


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(
    st.lists(st.text(ASSIGNED_CHARACTERS | TRICKY_CHARACTERS, max_size=60), max_size=20)
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(texts)
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_matches_tiktoken_across_piece_lengths(codec, library):
    rng = random.Random(1)
    lengths = [*range(1, 70), 2047, 2048, 2049, 20_000]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("a", "thein", " ")
    ]
    assert codec.encode(texts).to_pylist() == list(map(library.encode_ordinary, texts))


def test_ties_merge_leftmost_and_in_vocabulary_pieces_skip_merging():
    tokens = [*(bytes([byte]) for byte in range(256)), b"aa", b"xyz", b"baa"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["aaa", "xyz", "xyzx", "baaa"]
    expected = [[256, 97], [257], [120, 121, 122, 120], [258, 97]]
    assert BytePairCodec(ranks).encode(texts).to_pylist() == expected
    assert list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts)) == expected


def test_edge_case_rows_round_trip(spark, codec):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "é 😀"),
        (3, "é 😀"),
        (None, "<|endoftext|>"),
        (4, "so " * 10**6),
    ]
    encoded = encode_documents(
        add_conflicting_columns(make_documents_with_ids(spark, edge_cases)), codec
    )
    decoded = [
        (doc_id, bytes(data))
        for doc_id, data in decode_documents(encoded, codec).collect()
    ]
    assert_same_rows(
        decoded, [(doc_id, (text or "").encode()) for doc_id, text in edge_cases]
    )


def test_empty_input_and_null_token_ids(spark, codec):
    assert encode_documents(documents(spark, []), codec).count() == 0
    null_ids_df = rows(spark, "doc_id long, ids array<int>", [(1, None)])
    assert decode_documents(null_ids_df, codec).first().decoded == b""
