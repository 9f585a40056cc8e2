"""Tokenise a batch of texts on ASCII whitespace and hash the words, using NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipelake.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    expand_runs,
    mix64,
    sizes_to_offsets,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words in ``texts``, indexed consecutively across the batch. Texts must not be null.

    Text ``i`` contains the words ``offsets[i]:offsets[i + 1]``. Word ``j`` is the bytes
    ``data[starts[j]:ends[j]]``, and text ``i`` begins at byte ``text_starts[i]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        delimited_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b" "
        )
        self.data, self.text_starts = get_bytes_and_offsets(delimited_texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        lengths = self.ends - self.starts
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (lengths + 7) // 8
        word_idx, chunk_idx = expand_runs(chunk_counts)
        chunks = uint64_windows[self.starts[word_idx] + 8 * chunk_idx]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * chunk_idx, 8)]
        chunks = mix64(chunks + GOLDEN_GAMMA * (chunk_idx + 1).astype(np.uint64))
        return mix64(
            np.add.reduceat(chunks, sizes_to_offsets(chunk_counts)[:-1])
            + lengths.astype(np.uint64)
        )

    def gram_starts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each n-gram. N-grams never span texts."""
        text_idx, position = expand_runs(np.maximum(np.diff(self.offsets) - n + 1, 0))
        return text_idx, self.offsets[text_idx] + position


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive ``hashes``. The result is indexed by start position."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)
