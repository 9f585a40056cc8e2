"""Byte-level byte-pair encoding (BPE) and decoding, with merges vectorised in NumPy.

Each batch of texts is pre-tokenised into pieces with a regex. The distinct pieces are bucketed by
length into padded matrices, one piece per row. In each iteration, every row merges its leftmost
lowest-rank pair and shifts the remaining tokens left; rows with no mergeable pair are finalised.
No shuffle is needed, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from swipelake.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    get_bytes_and_offsets,
    concatenate_lists,
    sizes_to_offsets,
)
from swipelake.llm.rows import doc_id, sanitised_text
from swipelake.llm.tasks import Columns, map_partitions, map_texts

# Pre-tokenisation pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BUCKET_WIDTHS = (0, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024, 2048)
_NO_MERGE = np.iinfo(np.int32).max


class PairTable:
    """An open-addressing hash table mapping a pair of token ids to the merged token's id."""

    def __init__(self, merges: Mapping[tuple[int, int], int]) -> None:
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys = np.array([left << 32 | right for left, right in merges], np.int64)
        for key, slot, rank in zip(
            keys, self._slots(keys).tolist(), merges.values(), strict=True
        ):
            while self._keys[slot] >= 0:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._bits).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum int32 value if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        stored_keys = self._keys[slots]
        unresolved = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(unresolved):
            slots[unresolved] = (slots[unresolved] + 1) % len(self._keys)
            stored_keys = self._keys[slots[unresolved]]
            unresolved = unresolved[
                (stored_keys != keys[unresolved]) & (stored_keys >= 0)
            ]
        return self._ranks[slots].reshape(left.shape)


class BytePairCodec:
    """A BPE codec whose token ids are also merge ranks. The vocabulary must cover all 256 bytes."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(
            {
                (ranks[token[:split]], ranks[token[split:]]): rank
                for token, rank in ranks.items()
                for split in range(1, len(token))
                if token[:split] in ranks and token[split:] in ranks
            }
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({b64decode(token): int(rank) for token, rank in entries}, pattern)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces = pa.array(
            [self._pattern.findall(text) for text in texts], pa.list_(pa.binary())
        )
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return concatenate_lists(ids, pieces.offsets.to_numpy())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. A null list decodes to empty bytes."""
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            to_list_array(offsets, self._tokens.take(ids.flatten())), b""
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece by applying merges in place, starting from one token per byte."""
        data, offsets = get_bytes_and_offsets(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        token_ids = self._byte_ids[data]

        piece_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_token = piece_ids >= 0
        token_ids[np.repeat(is_token, lengths)] = _NO_MERGE
        token_ids[starts[is_token]] = piece_ids[is_token]

        for prev_width, width in pairwise(_BUCKET_WIDTHS):
            in_bucket = ~is_token & (lengths > prev_width) & (lengths <= width)
            valid_mask = np.arange(width) < lengths[in_bucket, None]
            positions = (starts[in_bucket, None] + np.arange(width))[valid_mask]
            matrix = np.full(valid_mask.shape, _NO_MERGE, np.int32)
            matrix[valid_mask] = token_ids[positions]
            token_ids[positions] = self._merge_rows(matrix)[valid_mask]
        for row in np.flatnonzero(~is_token & (lengths > _BUCKET_WIDTHS[-1])):
            self._merge_long_piece(token_ids[offsets[row] : offsets[row + 1]])

        is_used = token_ids != _NO_MERGE
        return to_list_array(sizes_to_offsets(is_used)[offsets], token_ids[is_used])

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply merges to every row until none remain. Output rows are right-padded."""
        result = np.full_like(matrix, _NO_MERGE)
        row_ids = np.arange(len(matrix))
        tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_MERGE)
        ranks = self._pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        while len(row_ids):
            pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(pos)), pos]
            can_merge = merged_ids != _NO_MERGE
            if not can_merge.all():
                result[row_ids[~can_merge], : tokens.shape[1] - 2] = tokens[
                    ~can_merge, 1:-1
                ]
                row_ids = row_ids[can_merge]
                tokens = tokens[can_merge]
                ranks = ranks[can_merge]
                pos = pos[can_merge]
                merged_ids = merged_ids[can_merge]

            prefix_mask = np.arange(ranks.shape[1]) < pos[:, None]
            tokens = np.where(prefix_mask, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(pos))
            tokens[rows, pos] = merged_ids
            ranks[rows, pos - 1] = self._pairs.ranks(tokens[rows, pos - 1], merged_ids)
            ranks[rows, pos] = self._pairs.ranks(merged_ids, tokens[rows, pos + 1])
        return result

    def _merge_long_piece(self, token_ids: np.ndarray) -> None:
        """Merge a long piece in place with a heap, avoiding the matrix method's quadratic cost."""
        tokens = np.pad(token_ids, 1, constant_values=_NO_MERGE)
        ranks = self._pairs.ranks(tokens[:-1], tokens[1:]).tolist()
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            left, right = prev_pos[pos], next_pos[removed_pos]
            tokens[pos], tokens[removed_pos], ranks[removed_pos] = (
                rank,
                _NO_MERGE,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[right] = right, pos
            trigram = tokens[[left, pos, right]]
            ranks[left], ranks[pos] = self._pairs.ranks(
                trigram[:-1], trigram[1:]
            ).tolist()
            for updated_pos in (left, pos):
                if ranks[updated_pos] != _NO_MERGE:
                    heapq.heappush(heap, (ranks[updated_pos], updated_pos))
        token_ids[:] = tokens[1:-1]


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, decode: bool = False
) -> DataFrame:
    """Tokenise each document's full text, returning ``doc_id`` and ``ids`` with no special tokens.

    If ``decode`` is set, a ``decoded`` column holds the bytes decoded from the token ids. A null
    or empty text has no token ids. Null and duplicate document ids pass through, other columns
    are ignored, and empty input gives empty output.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = broadcast_codec.value.encode(batch["text"].to_pylist())
        decoded = {"decoded": broadcast_codec.value.decode(ids)} if decode else {}
        return {"doc_id": batch["doc_id"], "ids": ids, **decoded}

    schema = "doc_id long, ids array<int>" + (", decoded binary" if decode else "")
    return map_texts(docs.select(doc_id(), sanitised_text()), encode_batch, schema)


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and the bytes ``decoded`` from ``ids``. Null ``ids`` give empty bytes."""
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "decoded": broadcast_codec.value.decode(batch["ids"]),
        }

    ids_df = encoded_df.select(doc_id(), "ids")
    return map_partitions(
        ids_df,
        lambda batches: map(decode_batch, batches),
        "doc_id long, decoded binary",
    )
