"""Term extraction and matching for batches of texts.

A term is a lower-cased run of letters and digits. A stem, such as ``idiot*``, matches all longer
terms with that prefix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipelake.llm.arrays import get_bytes_and_offsets, sorted_distinct

STEM_MARK = "*"

_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]+"
_ASCII_SEPARATORS_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)


class DocumentTermMatrix:
    """A sparse binary matrix: text ``rows[n]`` contains the term ``vocabulary[columns[n]]``."""

    def __init__(self, texts: pa.Array) -> None:
        lowercased = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
        )
        data, offsets = get_bytes_and_offsets(lowercased)
        buffers = offsets.astype(np.int32), _ASCII_SEPARATORS_TO_SPACE.take(data)
        normalised = pa.StringArray.from_buffers(
            len(texts), *map(pa.py_buffer, buffers)
        )
        terms = pc.ascii_split_whitespace(normalised)
        flat_terms = terms.flatten()
        rows = terms.value_parent_indices().to_numpy()
        encoded_terms = flat_terms.dictionary_encode()
        packed_coords = rows.astype(np.int64) << 32 | encoded_terms.indices.to_numpy()
        packed_coords = sorted_distinct(
            packed_coords[pc.binary_length(flat_terms).to_numpy() > 0]
        )
        self.texts = len(texts)
        self.vocabulary = encoded_terms.dictionary
        self.rows = packed_coords >> 32
        self.columns = packed_coords & 0xFFFFFFFF

    def matches(self, query_terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and ``query_terms`` indices of all matches, sorted by text.

        A stem is reported once for each distinct term it matches in a text.
        """
        packed_coords = []
        for query_indices in self._places(query_terms):
            match_indices = query_indices[self.columns]
            packed_coords.append(
                self.rows[match_indices >= 0] << 32 | match_indices[match_indices >= 0]
            )
        sorted_coords = np.sort(np.concatenate(packed_coords))
        return sorted_coords >> 32, sorted_coords & 0xFFFFFFFF

    def counts(self, query_terms: Sequence[str]) -> np.ndarray:
        """Count the distinct terms in each text that match a term or stem in ``query_terms``."""
        is_match = np.any(
            [indices >= 0 for indices in self._places(query_terms)], axis=0
        )
        return np.bincount(self.rows[is_match[self.columns]], minlength=self.texts)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """For each term, sum the ``weights`` of the texts that contain it."""
        return np.bincount(self.columns, weights[self.rows], len(self.vocabulary))

    def _places(self, query_terms: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield arrays mapping each vocabulary term to its index in ``query_terms``, or -1.

        The first array holds exact matches. It is followed by one array per stem length.
        """
        stem_lengths = {
            len(term) - 1 for term in query_terms if term.endswith(STEM_MARK)
        }
        for lookup_keys in (self.vocabulary, *map(self._stems, stem_lengths)):
            yield pc.index_in(
                lookup_keys, pa.array(query_terms, pa.string())
            ).fill_null(-1).to_numpy()

    def _stems(self, length: int) -> pa.Array:
        """Return each term's stem of the given length, or null unless the term is longer."""
        prefixes = pc.utf8_slice_codeunits(self.vocabulary, 0, length)
        is_longer = pc.greater(pc.utf8_length(self.vocabulary), length)
        return pc.if_else(
            is_longer, pc.binary_join_element_wise(prefixes, STEM_MARK, ""), None
        )
