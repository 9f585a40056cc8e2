"""A static range asymmetric numeral system (rANS; Duda, 2013), vectorised over blocks and lanes.

Token ids are split into blocks that share one frequency table. Within a block, tokens are assigned
round-robin to ``LANES`` 63-bit coder states, which emit 32-bit words into one interleaved stream
(Giesen, 2014). Each block's checkpoint stores its final states, stream offset and a checksum of its
ids, so blocks can be decoded and verified independently and in parallel.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

from swipelake.llm.arrays import sizes_to_offsets

LANES = 32
BLOCK_TOKENS = 1 << 15
SCALE_BITS = 20

CHECKPOINT_DTYPE = np.dtype(
    [("first_word", "<i8"), ("crc32", "<u4"), ("states", "<u8", LANES)]
)

_STATE_LOWER_BOUND = 1 << 31


class CorruptTokensError(ValueError):
    """Stored tokens do not match their checksum."""


@dataclass(frozen=True)
class EncodedTokens:
    """``count`` encoded token ids: the frequency table, per-block checkpoints and word stream."""

    count: int
    alphabet: np.ndarray
    frequencies: np.ndarray
    checkpoints: np.ndarray
    words: np.ndarray


def encode(ids: np.ndarray) -> EncodedTokens:
    """Encode a non-empty array of unsigned ids, using a frequency table built from all of them."""
    ids = ids.astype("<u4", copy=False)
    counts = np.bincount(ids)
    alphabet = np.flatnonzero(counts)
    frequencies = _normalise_frequencies(counts[alphabet])

    # Pad the last block with an id of probability 1, which leaves the coder state unchanged.
    pad_id = len(counts)
    frequency_by_id, first_slot_by_id = np.zeros((2, pad_id + 1), np.uint64)
    frequency_by_id[alphabet], first_slot_by_id[alphabet] = (
        frequencies,
        sizes_to_offsets(frequencies)[:-1],
    )
    frequency_by_id[pad_id] = 1 << SCALE_BITS
    num_blocks, num_steps = _block_shape(len(ids))
    padded_ids = np.full((num_blocks, num_steps, LANES), pad_id, np.uint32)
    padded_ids.reshape(-1)[: len(ids)] = ids

    states = np.full((num_blocks, LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(padded_ids.shape, "<u4")
    emit_mask = np.empty(padded_ids.shape, bool)
    for step in reversed(range(num_steps)):
        tokens = padded_ids[:, step].astype(np.intp)
        frequency = frequency_by_id[tokens]
        needs_renorm = states >= frequency << 63 - SCALE_BITS
        words[:, step], emit_mask[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            states >> needs_renorm * np.uint64(32), frequency
        )
        states = (quotient << SCALE_BITS) + remainder + first_slot_by_id[tokens]

    checkpoints = np.empty(num_blocks, CHECKPOINT_DTYPE)
    checkpoints["first_word"] = sizes_to_offsets(
        np.count_nonzero(emit_mask, axis=(1, 2))
    )[:-1]
    checkpoints["crc32"] = _block_checksums(ids)
    checkpoints["states"] = states
    return EncodedTokens(
        len(ids),
        alphabet.astype("<u4"),
        frequencies.astype("<u4"),
        checkpoints,
        words[emit_mask],
    )


def decode(
    encoded: EncodedTokens, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return the ids in ``[start, end)``, decoding and verifying only the overlapping blocks."""
    end = encoded.count if end is None else end
    first_block = start // BLOCK_TOKENS
    checkpoints = encoded.checkpoints[first_block : -(-end // BLOCK_TOKENS)]
    frequencies = encoded.frequencies.astype(np.uint64)
    first_slots = sizes_to_offsets(encoded.frequencies).astype(np.uint64)
    symbols = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
    symbol_by_slot = np.repeat(symbols, encoded.frequencies)
    words = np.append(encoded.words, np.uint32(0))

    _, num_steps = _block_shape(encoded.count)
    padded_ids = np.empty((len(checkpoints), num_steps, LANES), "<u4")
    states = checkpoints["states"]
    last_offset = checkpoints["first_word"][:, None] - 1
    for step in range(num_steps):
        slots = states & (1 << SCALE_BITS) - 1
        symbol = symbol_by_slot[slots.view(np.int64)].astype(np.intp)
        padded_ids[:, step] = encoded.alphabet[symbol]
        states = (
            frequencies[symbol] * (states >> SCALE_BITS) + slots - first_slots[symbol]
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        offsets = last_offset + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm, states << 32 | words.take(offsets, mode="clip"), states
        )
        last_offset = offsets[:, -1:]

    token_offset = first_block * BLOCK_TOKENS
    ids = padded_ids.reshape(-1)[: encoded.count - token_offset]
    corrupt_blocks = np.flatnonzero(checkpoints["crc32"] != _block_checksums(ids))
    if len(corrupt_blocks):
        raise CorruptTokensError(
            f"block {first_block + corrupt_blocks[0]} does not match its checksum"
        )
    return ids[start - token_offset : end - token_offset]


def _block_shape(count: int) -> tuple[int, int]:
    """Return the number of blocks and the number of tokens per lane in each block."""
    return -(-count // BLOCK_TOKENS), -(-min(count, BLOCK_TOKENS) // LANES)


def _block_checksums(ids: np.ndarray) -> list[int]:
    return [
        zlib.crc32(ids[i : i + BLOCK_TOKENS]) for i in range(0, len(ids), BLOCK_TOKENS)
    ]


def _normalise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to positive integer frequencies that sum to ``2 ** SCALE_BITS``."""
    free_slots = (1 << SCALE_BITS) - len(counts)
    if free_slots < 0:
        raise ValueError(f"a table holds at most {1 << SCALE_BITS} distinct ids")
    frequencies = 1 + counts * free_slots // counts.sum()
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies
