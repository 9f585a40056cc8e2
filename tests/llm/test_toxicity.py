"""Tests for weakly supervised toxicity classification. Toxic texts and insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from swipelake.llm import queries
from swipelake.llm.label_model import fit_label_model
from swipelake.llm.rows import is_held_out
from swipelake.llm.terms import DocumentTermMatrix
from swipelake.llm.toxicity import (
    TrainingLimits,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    add_conflicting_columns,
    documents,
    rows,
    make_documents_with_ids,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def corpus():
    """Return texts where every tenth has a seed lexicon insult and the next has an invented one."""
    rng = random.Random(1)
    insults = {0: ["idiot"], 1: ["zorblat"]}
    return [" ".join(words(rng, 30, 200) + insults.get(n % 10, [])) for n in range(400)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    texts = corpus + ["zorblat heliotrope"] * 100 + [None, ""]
    labels = [(n, int(n % 10 < 2 or n >= 400)) for n in range(0, 500, 3)]
    edge_case_labels = [(0, 1), (0, 0), (5, None), (6, 7), (None, 1), (10**6, 1)]
    docs_df = add_conflicting_columns(documents(spark, texts))
    labels_df = rows(spark, LABELS_SCHEMA, labels + edge_case_labels)
    return train_toxicity_model(
        docs_df, labels_df, limits=TrainingLimits(documents=300)
    )


def test_label_model_recovers_accuracies_and_downweights_correlated_votes():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.03, 0.1], [0.7, 0.6, 0.5, 0.3]])
    votes = rng.random((len(true_labels), 4)) < rates[true_labels.astype(int)]
    correlated_votes = votes[:, 3] ^ (rng.random(len(true_labels)) < 0.01)
    patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]) * 1, axis=0, return_counts=True
    )
    initial_guess = patterns[:, :3].any(axis=1) * 1.0
    label_model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), initial_guess
    )

    assert label_model.firing_rates[:, :4] == pytest.approx(rates, abs=0.03)
    assert label_model.accuracies[0] == pytest.approx(
        true_labels[votes[:, 0]].mean(), abs=0.03
    )
    assert (
        label_model.correlations[3, 4] > 0.9 > 0.1 > abs(label_model.correlations[0, 1])
    )
    only_correlated_fired = ~votes[:, :3].any(axis=1) & votes[:, 3] & correlated_votes
    (posterior,) = label_model.posterior(np.array([[0, 0, 0, 1, 1]]))
    assert posterior == pytest.approx(
        true_labels[only_correlated_fired].mean(), abs=0.02
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir)
    held_out_df = scores_df.filter("held_out").join(
        queries.table(spark, sample_dir, "labels"), "doc_id"
    )
    outcomes = values(held_out_df, "predicted", "toxic", by="doc_id")
    assert outcomes.count((1, 0)) <= 1
    assert outcomes.count((1, 1)) > outcomes.count((0, 1))


def test_held_out_labels_do_not_leak_into_scores(spark, corpus, tmp_path):
    labels_df = rows(spark, LABELS_SCHEMA, [(n, int(n % 10 < 2)) for n in range(400)])
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    scores = []
    for name, variant_df in (
        ("true", labels_df),
        ("flipped", labels_df.withColumn("toxic", flipped_label)),
    ):
        documents(spark, corpus).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        variant_df.write.parquet(str(tmp_path / name / "labels.parquet"))
        scores.append(queries.toxicity_scores(spark, str(tmp_path / name)).collect())
    assert_same_rows(*scores)


def test_learns_insults_but_not_benign_terms_from_duplicates(spark, model):
    assert model.voters.lexicons["mined_1"] == ["zorblat"]
    texts = [
        "w1 “ZORBLAT”, w2",
        "w5 " * 10**6 + "Idiot!",
        "w1 w2",
        "heliotrope",
        "",
        None,
    ]
    scores = values(
        score_toxicity(documents(spark, texts), model), "score", by="doc_id"
    )
    assert [score >= 0.5 for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert all(0 <= score <= 1 for score in scores)


def test_duplicates_do_not_bias_term_mining(spark, corpus):
    seed_terms = ["clown", "jerk", "loser", "scum"]
    toxic_texts = ["moron quibnark lantern"] * 300 + [
        f"{term} quibnark lantern" for term in seed_terms
    ]
    clean_texts = [f"lantern w{n}" for n in range(20)] + corpus[2::10]
    labels_df = rows(
        spark, LABELS_SCHEMA, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    )
    terms = train_toxicity_model(
        documents(spark, toxic_texts + clean_texts), labels_df
    ).voters.terms
    assert "quibnark" in terms and "lantern" not in terms


@pytest.mark.parametrize("ending", ["", " edition{}"], ids=["copies", "near copies"])
def test_long_duplicated_text_does_not_displace_insults_from_vocabulary(
    spark, corpus, ending
):
    benign_terms = [f"{n}x" for n in range(2_500)]
    duplicates = [
        " ".join(["moron", *benign_terms]) + ending.format(n) for n in range(60)
    ]
    labels_df = rows(
        spark, LABELS_SCHEMA, [(n, int(n % 10 < 2 or n >= 400)) for n in range(460)]
    )
    unlabelled_texts = [f"{term} quibnark" for term in ("idiot", "moron", "zorblat")]
    model = train_toxicity_model(
        documents(spark, corpus + duplicates + unlabelled_texts), labels_df
    )
    assert "zorblat" in model.voters.terms and "quibnark" in model.terms
    assert set(benign_terms).isdisjoint(model.terms)
    scores = model.score(
        pa.array(["w1 zorblat", duplicates[0], " ".join(benign_terms)])
    )
    assert (scores >= 0.5).tolist() == [True, True, False]


def test_candidate_batch_size_does_not_change_model(spark, corpus):
    stems = ["snarfel", "grumbit"]
    insults = ["zorblat", "quibnark", "vexmog"]
    toxic_texts = [
        f"w1 {stem}{suffix}" for stem in stems for suffix in ("a", "o", "en", "ig")
    ]
    toxic_texts += [
        f"w{n} {insult}"
        for index, insult in enumerate(insults)
        for n in range(3 + index)
    ]
    docs_df = documents(spark, toxic_texts + corpus[2::10])
    labels_df = rows(
        spark,
        LABELS_SCHEMA,
        enumerate([1] * len(toxic_texts) + [0] * len(corpus[2::10])),
    )
    default_model = train_toxicity_model(docs_df, labels_df)
    batched_model = train_toxicity_model(
        docs_df, labels_df, limits=TrainingLimits(terms=2)
    )
    assert {*insults, "snarfel*", "grumbit*"} <= set(batched_model.voters.terms)
    assert (
        batched_model.voters == default_model.voters
        and batched_model.terms == default_model.terms
    )


def test_stem_matches_each_distinct_longer_term():
    matrix = DocumentTermMatrix(
        pa.array(["Grüfa, grüfo grüfa!", "grüf", "ungrüfa w1", "w1 grüfo", ""])
    )
    query_terms = ["w1", "grüf*", "grüfa", "unknown*"]
    assert list(zip(*matrix.matches(query_terms))) == [
        (0, 1),
        (0, 1),
        (0, 2),
        (2, 0),
        (3, 0),
        (3, 1),
    ]
    assert matrix.counts(query_terms).tolist() == [2, 0, 1, 2, 0]
    assert DocumentTermMatrix(pa.array([""])).counts(query_terms).tolist() == [0]


def test_flags_unseen_insult_variants_but_not_similar_benign_terms(spark, corpus):
    suffixes = ["a", "o", "en", "ig", "ung", "er"]
    toxic_texts = [f"w1 snarfel{suffix}" for suffix in suffixes] + ["w2 zorblat"] * 60
    clean_texts = ["snarfel", *(f"zorb{suffix}" for suffix in suffixes), *corpus[2::10]]
    labels_df = rows(
        spark, LABELS_SCHEMA, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    )
    model = train_toxicity_model(documents(spark, toxic_texts + clean_texts), labels_df)
    assert model.voters.lexicons["mined_stems"] == ["snarfel*"]
    scores = model.score(pa.array(["Snarfelheit", "zorblat", "snarfel", "zorbheit"]))
    assert (scores >= 0.5).tolist() == [True, True, False, False]


def test_broadcast_and_shuffle_label_joins_produce_same_model(spark, corpus, request):
    docs_df = documents(spark, corpus)
    labels_df = rows(
        spark, LABELS_SCHEMA, [(n, int(n % 10 < 2)) for n in range(0, 400, 3)]
    )
    broadcast_model = train_toxicity_model(docs_df, labels_df)
    request.getfixturevalue("as_if_huge")
    shuffle_model = train_toxicity_model(docs_df, labels_df)
    assert (
        "zorblat" in shuffle_model.terms
        and shuffle_model.terms == broadcast_model.terms
    )
    assert shuffle_model.weights == pytest.approx(broadcast_model.weights)


def test_flags_seed_terms_absent_from_training_corpus(spark, model):
    assert drop_toxic(documents(spark, ["w1 moron", "w1 vermin"]), model).isEmpty()


def test_drop_toxic_preserves_clean_edge_case_rows(spark, model):
    clean_rows = [(1, "w1"), (1, "w1"), (None, "w2"), (2, None), (3, "")]
    docs_df = add_conflicting_columns(
        make_documents_with_ids(spark, [*clean_rows, (1, "idiot"), (None, "zorblat")])
    )
    assert_same_rows(
        drop_toxic(docs_df, model).collect(),
        add_conflicting_columns(make_documents_with_ids(spark, clean_rows)).collect(),
    )


def test_trains_from_seed_lexicons_without_labels(spark, corpus):
    docs_df = documents(spark, corpus)
    retained_ids = values(
        drop_toxic(docs_df, train_toxicity_model(docs_df)), "doc_id", by="doc_id"
    )
    assert retained_ids == [n for n in range(400) if n % 10]


def test_handles_empty_input(spark):
    empty_model = train_toxicity_model(
        documents(spark, []), rows(spark, LABELS_SCHEMA, [])
    )
    assert score_toxicity(documents(spark, []), empty_model).count() == 0
    assert drop_toxic(documents(spark, ["text"]), empty_model).count() == 1
