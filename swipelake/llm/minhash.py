"""Circulant MinHash signatures of word shingles (Li and Li, 2022).

Classic MinHash needs one permutation per signature coordinate. Circulant MinHash needs only two:
the first maps shingles to slots, and the second ranks the slots, circularly shifted by one for each
coordinate. A shingle's ranks for all coordinates are thus one contiguous row of a lookup table.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from swipelake.llm.arrays import to_list_array, hash_rows, mix64, sorted_distinct
from swipelake.llm.tasks import Columns
from swipelake.llm.words import Words, hash_ngrams

SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of length ``bands * rows`` over ``2 ** slot_bits`` hash slots.

    With the defaults, two texts with Jaccard similarity 0.75 share no LSH band with a probability
    of about 2e-6.
    """

    shingle_words: int = 5
    bands: int = 48
    rows: int = 5
    slot_bits: int = 21
    seed: int = 0

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct word shingles, with ASCII letters lowercased.

        A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = text.lower().split()
        shifted = (words[n:] for n in range(min(self.shingle_words, len(words))))
        return set(map(b" ".join, zip(*shifted, strict=False)))

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum rank of the 64-bit shingle ``hashes`` at each circular shift."""
        slot_perm, rank_table = _build_permutations(
            self.slot_bits, self.bands * self.rows, self.seed
        )
        slots = slot_perm[(hashes >> 64 - self.slot_bits).view(np.int64)]
        min_ranks = np.full(rank_table.shape[1], len(slot_perm), np.uint32)
        for start in range(0, len(slots), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_ranks,
                rank_table[slots[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_ranks,
            )
        return min_ranks

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        """Compute each text's shingle count, normalised-text digest and LSH bucket per band."""
        texts = pc.ascii_lower(batch["text"]).cast(pa.binary())
        words = Words(texts)
        word_hashes = words.hashes()
        ngrams = hash_ngrams(word_hashes, self.shingle_words)
        shingle_counts, signatures = [], []
        for start, end in zip(
            words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True
        ):
            if 0 < end - start < self.shingle_words:
                shingles = hash_ngrams(word_hashes[start:end], end - start)
            else:
                shingles = sorted_distinct(
                    ngrams[start : max(start, end - self.shingle_words + 1)]
                )
            shingle_counts.append(len(shingles))
            signatures.append(self.signature(shingles))

        band_hashes = hash_rows(
            np.reshape(signatures, (len(batch), self.bands, self.rows))
        )
        buckets = mix64(band_hashes + np.arange(self.bands, dtype=np.uint64)).view(
            np.int64
        )
        normalised_texts = (b" ".join(text.split()) for text in texts.to_pylist())
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_counts,
            "fingerprint": [hashlib.sha256(text).digest() for text in normalised_texts],
            "buckets": to_list_array(
                np.arange(len(batch) + 1) * self.bands, buckets.ravel()
            ),
        }


@lru_cache(maxsize=1)
def _build_permutations(
    slot_bits: int, coordinates: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view of the second with column ``k`` rotated by ``k``."""
    rng = np.random.RandomState(seed)
    slot_perm, rank_perm = (
        rng.permutation(1 << slot_bits).astype(np.uint32) for _ in range(2)
    )
    wrapped_ranks = np.resize(rank_perm, len(rank_perm) + coordinates - 1)
    return slot_perm, sliding_window_view(wrapped_ranks, coordinates)
