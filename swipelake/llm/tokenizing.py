"""Tokenization with the ``tokenizers`` library, using a per-word cache where possible."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from swipelake.llm.arrays import (
    to_list_array,
    get_bytes_and_offsets,
    concatenate_lists,
    sizes_to_offsets,
)

_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 512
_PROBE_TEXT = "The cat,  a Dog.\nIt's 42... Größe\te.g. END"


@dataclass(frozen=True)
class TextTokenizer:
    """A serialisable wrapper around a tokenizer's JSON ``definition``, for use on executors.

    ``by_word`` enables per-word caching. It requires a tokenizer that ignores case, drops
    whitespace and splits punctuation from letters, so that words can be encoded independently.
    Each worker then encodes a common word only once, which is several times faster.
    """

    definition: str
    by_word: bool = False

    def __post_init__(self) -> None:
        probe = pa.array([_PROBE_TEXT])
        if self.by_word and self.encode(probe) != TextTokenizer(self.definition).encode(
            probe
        ):
            raise ValueError("this tokenizer cannot be applied word by word")

    @classmethod
    def from_file(cls, path: str | Path, by_word: bool = False) -> TextTokenizer:
        """Load the definition from a file, which does not need to exist on the executors."""
        return cls(Path(path).read_text(encoding="utf-8"), by_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as unsigned 32-bit token ids, without adding special tokens."""
        tokenizer, cache = _load_tokenizer(self.definition)
        if not self.by_word:
            token_ids = [
                tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            ]
            return pa.array(token_ids, pa.list_(pa.uint32()))

        words = pc.ascii_split_whitespace(_normalise_texts(texts))
        indexed_words = words.flatten().dictionary_encode()
        packed_ids = pa.array(
            map(cache.get, np.asarray(indexed_words.dictionary)), pa.binary()
        )
        cache_misses = indexed_words.dictionary.filter(packed_ids.is_null())
        new_ids = _encode_words(tokenizer, np.asarray(cache_misses).tolist())
        packed_ids = pc.replace_with_mask(packed_ids, packed_ids.is_null(), new_ids)

        is_cacheable = pc.less_equal(
            pc.binary_length(cache_misses), _MAX_CACHED_WORD_LENGTH
        )
        indices_to_cache = pc.indices_nonzero(is_cacheable)[
            : _WORD_CACHE_SIZE - len(cache)
        ]
        cache.update(
            zip(
                np.asarray(cache_misses.take(indices_to_cache)),
                np.asarray(new_ids.take(indices_to_cache)),
            )
        )

        data, offsets = get_bytes_and_offsets(packed_ids.take(indexed_words.indices))
        ids_per_word = to_list_array(offsets // 4, data.view("<u4"))
        return concatenate_lists(
            ids_per_word, sizes_to_offsets(words.value_lengths().to_numpy())
        )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, dict[str, bytes]]:
    """Return the tokenizer and its word cache, both reused across a worker's tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial A-Z and insert a space between a-z and a following full stop or comma.

    A capital followed by a non-ASCII character is left unchanged, because some combining marks
    compose only with the lowercase letter.
    """
    data, offsets = get_bytes_and_offsets(texts)
    prev_bytes = np.append(np.uint8(ord(" ")), data)[:-1]
    is_initial = (prev_bytes <= ord(" ")) & (data >= ord("A")) & (data <= ord("Z"))
    is_initial[:-1] &= data[1:] <= 0x7F
    follows_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    punct_indices = np.flatnonzero(
        follows_letter & ((data == ord(".")) | (data == ord(",")))
    )
    normalised = np.insert(data | is_initial * np.uint8(0x20), punct_indices, ord(" "))
    new_offsets = (offsets + np.searchsorted(punct_indices, offsets)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(normalised)
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    """Return each word's token ids, packed into bytes."""
    token_ids = []
    token_counts = np.zeros(len(words), np.int64)
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        token_ids += encoding.ids
        word_indices = np.array(encoding.word_ids, np.int64)
        token_counts[start : start + len(batch)] = np.bincount(
            word_indices, minlength=len(batch)
        )
    buffers = sizes_to_offsets(4 * token_counts).astype(np.int32), np.array(
        token_ids, "<u4"
    )
    return pa.Array.from_buffers(
        pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
    )
