"""Tests for language identification."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from swipelake.llm import language_id, queries
from swipelake.llm.language_id import (
    CharNgramHasher,
    identify_languages,
    train_language_model,
)
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    add_conflicting_columns,
    documents,
    rows,
    make_documents_with_ids,
)

EXAMPLES = [
    ("en", "The cat sat"),
    ("en", "that"),
    ("de", "Die Größe"),
    ("de", None),
    (None, "tat"),
]


def train_model(spark, examples, **options):
    labelled_df = add_conflicting_columns(
        rows(spark, "lang string, text string", examples)
    )
    return train_language_model(labelled_df, **options)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(queries.table(spark, sample_dir).select("doc_id", "lang").collect())
    predictions = queries.language_id(spark, sample_dir).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


@pytest.mark.parametrize("window", [2, 1000])
def test_scores_match_naive_bayes_on_unhashed_ngrams(spark, monkeypatch, window):
    def extract_ngrams(text):
        padded = f" {(text or '').lower()} "
        return [
            padded[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(padded) - size + 1)
        ]

    counts = {
        lang: Counter(
            ngram
            for label, text in EXAMPLES
            if label == lang
            for ngram in extract_ngrams(text)
        )
        for lang in ("de", "en")
    }
    vocabulary = set(counts["de"] + counts["en"])

    def compute_likelihood(lang, text):
        total = counts[lang].total() + len(vocabulary)
        return math.prod(
            (counts[lang][ngram] + 1) / total
            for ngram in extract_ngrams(text)
            if ngram in vocabulary
        )

    model = train_model(
        spark, EXAMPLES, grams=CharNgramHasher(longest=3), smoothing=1.0
    )
    monkeypatch.setattr(language_id, "_WINDOW_CHARACTERS", window)
    texts = ["hat", "e", "GRÖN", "zz t"]
    for text, lang, score in zip(texts, *model.predict(pa.array(texts)), strict=True):
        likelihoods = {
            candidate: compute_likelihood(candidate, text) for candidate in counts
        }
        assert lang == max(likelihoods, key=likelihoods.get)
        assert score == pytest.approx(
            likelihoods[lang] / sum(likelihoods.values()), rel=1e-4
        )


def test_edge_case_rows(spark):
    long_text = "the cat " * 1000 + "die größe " * 200_000
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "cat"),
        (4, "cat"),
        (None, "größe"),
        (5, long_text),
    ]
    result = identify_languages(
        add_conflicting_columns(make_documents_with_ids(spark, edge_cases)),
        train_model(spark, EXAMPLES),
    )
    expected = zip(
        (doc_id for doc_id, _ in edge_cases),
        ["und", "und", "und", "en", "en", "de", "de"],
    )
    assert_same_rows(result.select("doc_id", "lang_pred").collect(), expected)


def test_breaks_language_ties_alphabetically(spark):
    model = train_model(spark, [("b", "same"), ("a", "same")])
    assert tuple(identify_languages(documents(spark, ["same"]), model).first()) == (
        0,
        "a",
        0.5,
    )


def test_empty_input_and_empty_training_set(spark):
    model = train_model(spark, [])
    assert identify_languages(documents(spark, []), model).count() == 0
    result = identify_languages(documents(spark, ["text"]), model)
    assert values(result, "lang_pred", "score", by="doc_id") == [("und", 0)]


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        train_model(spark, EXAMPLES, max_languages=1)
