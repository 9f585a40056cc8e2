"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts, pre-aggregating by language and hash bucket
within each partition. The model is a single matrix of log-probabilities, bounded in size by the
number of buckets and languages. It is broadcast and multiplied by each batch's sparse n-gram counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from swipelake.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets
from swipelake.llm.rows import doc_id, sanitised_text
from swipelake.llm.tasks import Columns, map_partitions, map_texts, slice_text_batches

UNDETERMINED = "und"

_WINDOW_CHARACTERS = 1 << 17


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercase character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    @property
    def buckets(self) -> int:
        """Number of buckets, and the sentinel index for n-grams that cross a text boundary."""
        return 1 << self.bits

    def sparse_rows(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Hash the n-grams of ``texts`` into CSR format, one bounded window at a time.

        Yields the slice of texts in the window, each text's start offset, and the bucket indices.
        """
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        offsets = sizes_to_offsets([len(text) for text in padded])
        joined = "".join(padded) + " " * self.longest
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        for low in range(0, offsets[-1], _WINDOW_CHARACTERS):
            high = min(low + _WINDOW_CHARACTERS, offsets[-1])
            first_row, last_row = (
                np.searchsorted(offsets, [low, high - 1], side="right") - 1
            )
            starts = np.maximum(offsets[first_row : last_row + 1] - low, 0)
            ends = offsets[first_row + 1 : last_row + 2] - low
            hashes = np.zeros(high - low, np.uint64)
            bucket_ids = np.empty((high - low, self.longest), np.intp)
            for shift in range(self.longest):
                hashes += code_points[low + shift : high + shift]
                hashes *= GOLDEN_GAMMA
                bucket_ids[:, shift] = hashes >> 64 - self.bits
            for remaining in range(1, self.longest):
                near_end = (
                    ends[(ends >= remaining) & (ends - remaining < high - low)]
                    - remaining
                )
                bucket_ids[near_end, remaining:] = self.buckets
            yield slice(
                first_row, last_row + 1
            ), starts * self.longest, bucket_ids.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """Log-priors by language, and log-probabilities by language and bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    grams: CharNgramHasher

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        log_joint = np.tile(self.log_priors, (len(texts), 1))
        for rows, starts, buckets in self.grams.sparse_rows(texts):
            for lang_id, weights in enumerate(self.log_probabilities):
                log_joint[rows, lang_id] += np.add.reduceat(
                    weights.take(buckets), starts, dtype=float
                )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def train_language_model(
    labelled: DataFrame,
    grams: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on the full ``text`` of every row whose ``lang`` is not null.

    Null text is treated as empty, and duplicate rows are counted separately. With no labelled rows,
    the model has no languages. To bound the broadcast size, raises ``ValueError`` if there are more
    than ``max_languages`` languages.
    """
    train_df = labelled.select(col("lang").cast("string"), sanitised_text()).filter(
        "lang IS NOT NULL"
    )
    doc_counts = dict(
        train_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than max_languages={max_languages} values")
    languages = tuple(sorted(doc_counts))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(grams.buckets + 1, np.int64))
        for batch in slice_text_batches(batches):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for _, _, buckets in grams.sparse_rows(texts):
                    totals[lang.as_py()] += np.bincount(
                        buckets, minlength=grams.buckets + 1
                    )
        for lang, bucket_counts in totals.items():
            nonzero = np.flatnonzero(bucket_counts[:-1])
            lang_ids = np.full(len(nonzero), languages.index(lang))
            yield {
                "language": lang_ids,
                "bucket": nonzero,
                "grams": bucket_counts[nonzero],
            }

    partial_df = map_partitions(
        train_df, count_ngrams, "language int, bucket int, grams long"
    )
    count_table = (
        partial_df.groupBy("language", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    counts = np.zeros((len(languages), grams.buckets + 1))
    counts[count_table["language"].to_numpy(), count_table["bucket"].to_numpy()] = (
        count_table["grams"].to_numpy()
    )

    # Ignore n-grams unseen in training: smoothing them would favour the language with least data.
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, is_seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    class_sizes = np.array([doc_counts[lang] for lang in languages], float)
    return LanguageModel(
        languages, np.log(class_sizes / class_sizes.sum()), log_probabilities, grams
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``.

    Predictions use the full text and no other column. The result is ``und`` with score 0 if the
    text is null or has no letters, or if the model has no languages. Ties go to the first language
    in sorted order. Null and duplicate IDs pass through, and empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        languages, scores = broadcast_model.value.predict(batch["text"])
        return {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

    texts_df = docs.select(doc_id(), sanitised_text())
    return map_texts(
        texts_df, predict_batch, "doc_id long, lang_pred string, score double"
    )
