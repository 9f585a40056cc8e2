"""Cross-document passage deduplication using a sparse suffix array.

For each window of ``min_words`` words, only the suffix at its minimiser is retained: the position
whose next ``seed_words`` words have the lowest hash. Identical windows select the same position, so
every occurrence of a repeated passage retains a suffix, even though about 95% are discarded.

Suffixes whose seed occurs in only one document are dropped first to avoid shuffling unique text.
The rest are globally sorted and compared with adjacent suffixes, and matches are then extended in
both directions. The sort is range-partitioned, so a passage shared by millions of documents is
spread over many tasks; the few matches that cross partition boundaries are resolved afterwards.
Words are compared by 32-bit hash codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from swipelake.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    hash_rows,
    mix64,
    run_offsets,
)
from swipelake.llm.rows import doc_id, pack_row, unpack_row, variant, sanitised_text
from swipelake.llm.tasks import Columns, map_partitions, map_texts, slice_text_batches
from swipelake.llm.words import Words, hash_ngrams
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.staging import Staged, stage

_ROW_KEY = ["doc_id", "variant"]
_SUFFIXES_PER_BATCH = 8192
_SEED_SCHEMA = "doc_id long, variant long, position int, seed long"
_SUFFIX_SCHEMA = (
    "doc_id long, variant long, position int, least_left int, most_left int,"
    " suffix binary, before binary"
)
_MATCH_SCHEMA = (
    "doc_id long, variant long, start int, end int, is_copy boolean, unsettled long"
)
_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, end: int>>)"


@dataclass(frozen=True)
class _Minimisers:
    """Retained suffixes, whose windows start ``least_left`` to ``most_left`` words earlier."""

    text: np.ndarray
    word: np.ndarray
    least_left: np.ndarray
    most_left: np.ndarray
    seed: np.ndarray


@dataclass(frozen=True)
class SparseSuffixMatcher:
    """Executor-side logic for matching repeated passages of at least ``min_words`` words."""

    min_words: int = 50
    seed_words: int = 12

    def __post_init__(self) -> None:
        if not 0 < self.seed_words < self.min_words:
            raise ValueError("seed_words must be positive and less than min_words")

    @property
    def _slack(self) -> int:
        return self.min_words - self.seed_words

    def _minimisers(self, words: Words, hashes: np.ndarray) -> _Minimisers:
        seeds = hash_ngrams(hashes, self.seed_words)
        minima = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
        covered = 0
        while covered < self._slack:
            shift = min(covered + 1, self._slack - covered)
            minima = np.minimum(minima[:-shift], minima[shift:])
            covered = covered + shift
        text_idx, start = words.gram_starts(self.min_words)
        min_idx = (minima[start] & 0xFFFFFFFF).view(np.int64)
        runs = run_offsets(min_idx)
        first = runs[:-1]
        last = runs[1:] - 1
        word_idx = min_idx[runs[:-1]]
        return _Minimisers(
            text_idx[first],
            word_idx,
            word_idx - start[last],
            word_idx - start[first],
            seeds[word_idx],
        )

    def seeds(self, batch: pa.RecordBatch) -> Columns:
        """Return the position and seed hash of each retained suffix."""
        words = Words(batch["text"])
        minimisers = self._minimisers(words, words.hashes())
        position = minimisers.word - words.offsets[minimisers.text]
        return {
            **_keys(batch, minimisers.text),
            "position": position,
            "seed": minimisers.seed.view(np.int64),
        }

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the suffixes at ``positions`` and their left context, clipped to their windows."""
        for batch in slice_text_batches(batches):
            words = Words(batch["text"])
            positions = batch["positions"]
            hashes = words.hashes()
            minimisers = self._minimisers(words, hashes)
            codes = hashes.astype(np.uint32)
            text_offsets = np.repeat(
                words.offsets[:-1], positions.value_lengths().to_numpy()
            )
            shared_idx = np.searchsorted(
                minimisers.word, text_offsets + positions.flatten().to_numpy()
            )
            for start in range(0, len(shared_idx), _SUFFIXES_PER_BATCH):
                rows = shared_idx[start : start + _SUFFIXES_PER_BATCH]
                word_idx = minimisers.word[rows]
                min_left = minimisers.least_left[rows]
                max_left = minimisers.most_left[rows]
                yield {
                    **_keys(batch, minimisers.text[rows]),
                    "position": word_idx - words.offsets[minimisers.text[rows]],
                    "least_left": min_left,
                    "most_left": max_left,
                    "suffix": _read(
                        codes, word_idx, 1, self.min_words - min_left, self.min_words
                    ),
                    "before": _read(codes, word_idx - 1, -1, max_left, self._slack),
                }

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the repeated spans around the suffixes in each sorted batch."""
        for batch in batches:
            yield from self._extend(batch)

    def _extend(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Extend matches by sliding the window left one word at a time.

        Suffixes with a common prefix of ``right`` words form a contiguous run. Those in a run that
        also share the preceding ``left`` words match on a full window, even if not adjacent.
        A run at a batch boundary may continue in another batch, so the first document for each of
        its windows is also emitted with the window hash in ``unsettled``.
        """
        doc_ids, position, min_left, max_left = (
            batch[name].to_numpy()
            for name in ("doc_id", "position", "least_left", "most_left")
        )
        suffix = _to_matrix(batch["suffix"])
        left_context = _to_matrix(batch["before"])
        previous_lcp = np.append(0, _common_prefix_length(suffix[1:], suffix[:-1]))
        boundary_lcp = np.maximum(
            *(_common_prefix_length(suffix, suffix[i]) for i in (0, -1))
        )
        left_hash = np.zeros(len(doc_ids), np.uint64)
        min_shifts, max_shifts = np.full((2, 2, len(doc_ids)), -1)

        def build_spans(
            rows, min_shift, max_shift, is_copy, window_hash=None
        ) -> Columns:
            return {
                **_keys(batch, rows),
                "start": position[rows] - max_shift,
                "end": position[rows] - min_shift + self.min_words,
                "is_copy": np.full(len(rows), is_copy),
                "unsettled": (
                    pa.nulls(len(rows)) if window_hash is None else window_hash
                ),
            }

        for left in range(self._slack + 1):
            right = self.min_words - left
            if left:
                left_hash = mix64(left_hash + left_context[:, left - 1] + GOLDEN_GAMMA)
            run_ids = np.cumsum(previous_lcp < right)
            rows = np.flatnonzero((min_left <= left) & (left <= max_left))
            rows = rows[np.lexsort((doc_ids[rows], left_hash[rows], run_ids[rows]))]
            group_offsets = run_offsets(run_ids[rows], left_hash[rows])
            first_doc = np.repeat(
                doc_ids[rows[group_offsets[:-1]]], np.diff(group_offsets)
            )
            last_doc = np.repeat(
                doc_ids[rows[group_offsets[1:] - 1]], np.diff(group_offsets)
            )
            is_copy = doc_ids[rows] != first_doc
            for kind, hits in enumerate((rows[first_doc != last_doc], rows[is_copy])):
                min_shifts[kind, hits[min_shifts[kind, hits] < 0]] = left
                max_shifts[kind, hits] = left

            boundary_rows = rows[~is_copy & (boundary_lcp[rows] >= right)]
            if len(boundary_rows):
                window_hash = left_hash[boundary_rows] + hash_rows(
                    suffix[boundary_rows, :right]
                )
                yield build_spans(
                    boundary_rows, left, left, False, window_hash.view(np.int64)
                )

        for is_copy, min_shift, max_shift in zip(
            (False, True), min_shifts, max_shifts, strict=True
        ):
            rows = np.flatnonzero(min_shift >= 0)
            yield build_spans(rows, min_shift[rows], max_shift[rows], is_copy)


def repeated_spans(
    docs: DataFrame, matcher: SparseSuffixMatcher = SparseSuffixMatcher()
) -> DataFrame:
    """Find the spans of each text covered by windows that also occur in another document.

    Returns ``doc_id``, ``variant``, and the word offsets ``start`` and ``end`` (exclusive).
    Rows with ``is_copy`` false cover all such windows; rows with ``is_copy`` true cover those that
    also occur in a document with a smaller id. Matching is case- and punctuation-sensitive.
    """
    texts = docs.select(doc_id(), variant(), sanitised_text()).filter(
        "doc_id IS NOT NULL"
    )
    with _find_shared_seeds(texts, matcher) as positions:
        candidates_df = texts.join(positions.join_side(), _ROW_KEY)
        suffixes_df = map_partitions(candidates_df, matcher.suffixes, _SUFFIX_SCHEMA)
        sorted_df = suffixes_df.orderBy("suffix", "doc_id", "position")
        matches_df = stage(
            map_partitions(sorted_df, matcher.matches, _MATCH_SCHEMA)
        ).frame
    resolved_df = matches_df.filter("unsettled IS NULL")
    return _merge_overlaps(
        resolved_df.unionByName(
            _match_boundary_windows(matches_df.filter("unsettled IS NOT NULL"))
        )
    )


def remove_repeated_passages(
    docs: DataFrame, matcher: SparseSuffixMatcher = SparseSuffixMatcher()
) -> DataFrame:
    """Deduplicate passages, keeping each only in the lowest-id document that contains it.

    All input rows and columns are preserved. Adds or overwrites ``repeated_spans`` and
    ``removed_spans`` (see :func:`repeated_spans`), and their word counts ``repeated_words`` and
    ``removed_words``.

    Null, empty and short texts are unchanged, as are rows with a null id. Repeats within a document
    are ignored, and rows that share an id count as one document. Empty input returns no rows.
    """

    def collect_spans(is_copy: bool) -> Column:
        span = when(col("is_copy") == is_copy, struct("start", "end"))
        return sort_array(collect_list(span))

    def count_words(spans: Column) -> Column:
        return aggregate(
            spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
        )

    doc_spans = stage(
        repeated_spans(docs, matcher)
        .groupBy(*_ROW_KEY)
        .agg(
            collect_spans(False).alias("repeated"), collect_spans(True).alias("removed")
        )
    )
    joined_df = pack_row(docs, doc_id(), variant(), "text").join(
        doc_spans.join_side(), _ROW_KEY, "left"
    )
    repeated, removed = (
        coalesce(name, expr(_EMPTY_SPANS_SQL)) for name in ("repeated", "removed")
    )
    deduped_text = arrow_udf(_remove_spans, "string")(
        when(size(removed) > 0, sanitised_text()), removed
    )
    return unpack_row(
        joined_df,
        text=coalesce(deduped_text, "text"),
        repeated_words=count_words(repeated),
        removed_words=count_words(removed),
        repeated_spans=repeated,
        removed_spans=removed,
    )


def _find_shared_seeds(texts: DataFrame, matcher: SparseSuffixMatcher) -> Staged:
    """Return each text's ``positions`` of retained suffixes whose seed is in multiple documents."""
    with stage(map_texts(texts, matcher.seeds, _SEED_SCHEMA)) as seeds:
        is_shared = (F.min("doc_id") != F.max("doc_id")).alias("several")
        flagged_df = seeds.frame.groupBy("seed").agg(is_shared)
        with stage(flagged_df.filter("several").select("seed")) as shared_seeds:
            matched_df = lookup_join(
                seeds.frame, shared_seeds, ["seed"], row_id="doc_id"
            )
            return stage(
                matched_df.groupBy(*_ROW_KEY).agg(
                    collect_set("position").alias("positions")
                )
            )


def _match_boundary_windows(windows: DataFrame) -> DataFrame:
    """Resolve matches across suffix array batch boundaries by joining on the window hash."""
    shared_windows = stage(
        windows.groupBy("unsettled")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id != last_id")
    )
    copy_flags = when(col("doc_id") == col("first_id"), lit([False]))
    return (
        lookup_join(windows, shared_windows, ["unsettled"], row_id="doc_id")
        .withColumn("is_copy", explode(copy_flags.otherwise(lit([False, True]))))
        .select(*windows.columns)
    )


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    keys = [*_ROW_KEY, "is_copy"]
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy(*keys, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's spans and their trailing whitespace. Rows without spans return null."""
    results = []
    for batch in slice_text_batches([pa.record_batch({"text": texts, "spans": spans})]):
        words = Words(batch["text"].fill_null(""))
        for row, row_spans in enumerate(batch["spans"].to_pylist()):
            end = words.text_starts[row + 1] - 1
            byte_offsets = np.append(
                words.starts[words.offsets[row] : words.offsets[row + 1]], end
            )
            span_bounds = (
                byte_offsets[span[key]]
                for span in row_spans
                for key in ("start", "end")
            )
            bounds = [words.text_starts[row], *span_bounds, end]
            segments = (
                words.data[low:high]
                for low, high in zip(bounds[::2], bounds[1::2], strict=True)
            )
            results.append(b"".join(segments) if row_spans else None)
    return pa.array(results, pa.string())


def _keys(batch: pa.RecordBatch, rows: np.ndarray) -> Columns:
    return {name: batch[name].take(rows) for name in _ROW_KEY}


def _read(
    codes: np.ndarray,
    starts: np.ndarray,
    direction: int,
    counts: np.ndarray,
    width: int,
) -> pa.Array:
    """Read ``counts`` codes from each of ``starts`` as binary, zero-padded to ``width`` codes."""
    steps = np.arange(width)
    matrix = codes.take(starts[:, None] + direction * steps, mode="clip") * (
        steps < counts[:, None]
    )
    return pa.Array.from_buffers(
        pa.binary(4 * width), len(starts), [None, pa.py_buffer(matrix)]
    )


def _to_matrix(column: pa.Array) -> np.ndarray:
    return get_bytes_and_offsets(column)[0].view(np.uint32).reshape(len(column), -1)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.logical_and.accumulate(left == right, axis=1).sum(axis=1)
