"""Toxicity scoring with a model trained by weak supervision.

1. Cheap labelling functions (voters) are applied to each text: lexicons, regex patterns, and term
   and stem lexicons mined from any available labels to cover languages the supplied ones miss.
2. A label model is fitted to the votes of the whole corpus. It estimates the voters' accuracies
   and correlations, and converts each text's votes to a probability.
3. A logistic regression over terms is trained on those soft labels and produces the scores.

Counts and votes are shuffled, and the labelled and sampled texts are shuffled for deduplication.
All texts are shuffled once if the labels are too large to broadcast. Every candidate term is
evaluated. The driver collects the vote patterns, the batches and sample bounded by
:class:`TrainingLimits`, and all selected terms, whose number is not capped.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    least,
    left,
    length,
    lit,
    xxhash64,
)

from swipelake.functions.hashing import uniform_hash
from swipelake.llm.arrays import to_list_array
from swipelake.llm.label_model import LabelModel, fit_label_model
from swipelake.llm.lexicons import LEXICONS, PATTERNS
from swipelake.llm.rows import doc_id, sanitised_text
from swipelake.llm.tasks import Columns, map_texts, ship_package, slice_text_batches
from swipelake.llm.terms import STEM_MARK, DocumentTermMatrix
from swipelake.scaling.staging import Staged, discards_intermediates, stage

MAX_VOTERS = 18

_MINED_LEXICONS = 5
_MIN_MINED_DOCUMENTS = 3
_MIN_LEADING_PRECISION = 0.9
_MIN_MINED_PRECISION = 0.75
_MIN_NEWLY_EXPLAINED, _MIN_APART = 2, 3
_STEM_LENGTHS, _MIN_TOXIC_FORMS = range(4, 9), 4
_MIN_INDEPENDENT_EXAMPLES = 3
_MIN_FEATURE_DOCUMENTS = 1.5
_MIN_FEATURE_PRECISION = 0.6
_MAX_TERM_LENGTH = 64
_L1_PENALTY, _L2_PENALTY = 0.3, 0.01
_MAX_INTERCEPT = -1.0
_MAX_ITERATIONS = 40


@dataclass(frozen=True)
class TrainingLimits:
    """Caps on the sample size (``documents``) and the candidates fetched per batch (``terms``)."""

    documents: int = 50_000
    terms: int = 2_000


@dataclass(frozen=True)
class LabellingFunctions:
    """Named lexicons of terms or stems, and named RE2 patterns. Each fires if a text matches it.

    A final voter fires when a text contains multiple distinct lexicon terms, which is rarely
    coincidental.
    """

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self) -> None:
        if not 0 < len(self.names) <= MAX_VOTERS:
            raise ValueError(
                f"there must be 1 to {MAX_VOTERS} voters, mined ones included"
            )

    @property
    def names(self) -> list[str]:
        """The voter names, in the column order of the vote matrix."""
        return [*self.lexicons, *self.patterns, "several_terms"]

    @property
    def terms(self) -> list[str]:
        """The sorted, distinct terms and stems of all lexicons."""
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a binary vote matrix with one row per text and one column per voter."""
        term_matrix = DocumentTermMatrix(texts)
        votes = np.zeros((len(texts), len(self.names)), np.int64)
        for voter_index, lexicon in enumerate(self.lexicons.values()):
            votes[:, voter_index] = term_matrix.counts(lexicon) > 0
        for voter_index, pattern in enumerate(
            self.patterns.values(), len(self.lexicons)
        ):
            votes[:, voter_index] = np.asarray(pc.match_substring_regex(texts, pattern))
        votes[:, -1] = term_matrix.counts(self.terms) > 1
        return votes


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression over terms, with the voters and label model used to train it."""

    terms: Sequence[str]
    weights: np.ndarray
    intercept: float
    voters: LabellingFunctions
    label_model: LabelModel

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, term_indices = DocumentTermMatrix(texts).matches(self.terms)
        return _sigmoid(
            self.intercept + np.bincount(rows, self.weights[term_indices], len(texts))
        )


@discards_intermediates
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: LabellingFunctions = LabellingFunctions(),
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Train a model on the full texts of ``docs`` and optional ``labels`` (``doc_id``, ``toxic``).

    Null texts are treated as empty. Labels other than 0 and 1 are ignored, as are labels with no
    matching document, and conflicting labels resolve to 1. Votes are counted for every row, but
    duplicate texts count once when terms are ranked and weighted. With empty input, the model
    contains only the terms of the supplied lexicons.
    """
    texts = docs.select(doc_id(), sanitised_text())
    known = _stage_valid_labels(docs.sparkSession, labels)
    mined_lexicons = _mine_lexicons(texts, known, voters, limits) if known.rows else {}
    voters = replace(voters, lexicons={**voters.lexicons, **mined_lexicons})
    label_model, total_rows = _fit_to_votes(texts, known, voters)

    def assign_soft_labels(batch: pa.RecordBatch) -> Columns:
        posterior = pa.array(label_model.posterior(voters.vote(batch["text"])))
        return {"text": batch["text"], "toxic": pc.coalesce(batch["toxic"], posterior)}

    sample = _sample_rows(texts, total_rows, limits).join(
        known.join_side(), "doc_id", "left"
    )
    examples = stage(
        _deduplicate_texts(
            map_texts(sample, assign_soft_labels, "text string, toxic double")
        )
    ).frame
    candidates = _find_predictive_terms(
        _count_terms(examples), _MIN_FEATURE_DOCUMENTS, _MIN_FEATURE_PRECISION
    )
    independent_terms = _select_independent_terms(
        examples,
        candidates,
        voters.terms,
        _MIN_FEATURE_DOCUMENTS,
        _MIN_FEATURE_PRECISION,
    )
    terms = list(dict.fromkeys([*voters.terms, *independent_terms]))
    postings, targets = _build_posting_lists(examples, terms, limits)

    # Add synthetic single-term examples so lexicon terms that never occur alone aren't underweighted.
    synthetic_texts = pa.array(
        [term.replace(STEM_MARK, "s") for term in voters.terms], pa.string()
    )
    synthetic_targets = label_model.posterior(voters.vote(synthetic_texts))
    for term_index, target in enumerate(synthetic_targets):
        postings[term_index] = np.append(
            postings[term_index], len(targets) + np.arange(_MIN_INDEPENDENT_EXAMPLES)
        )
        targets = np.append(targets, np.full(_MIN_INDEPENDENT_EXAMPLES, target))
    return ToxicityModel(terms, *_fit_logistic(postings, targets), voters, label_model)


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return a column scoring each row's full ``text`` from 0 to 1, treating null as empty."""
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [[], *(broadcast_model.value.score(s["text"]) for s in slices)]
            )
        )

    return score(sanitised_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and :func:`toxicity_score` for every row, including null or duplicate ids."""
    return docs.select(
        doc_id(), toxicity_score(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving their columns unchanged."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)


def _stage_valid_labels(spark: SparkSession, labels: DataFrame | None) -> Staged:
    if labels is None:
        labels = spark.range(0).selectExpr("id AS doc_id", "0 AS toxic")
    valid_labels = labels.select(doc_id(), col("toxic").cast("double")).filter(
        "toxic IN (0, 1)"
    )
    return stage(valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))


def _sample_rows(df: DataFrame, total_rows: int, limits: TrainingLimits) -> DataFrame:
    """Take a deterministic hash-based sample of about ``limits.documents`` rows."""
    return df.filter(uniform_hash("doc_id", "text") * total_rows < limits.documents)


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    """Deduplicate by ``text``, keeping the label mean (``toxic``) and sum (``toxic_rows``)."""
    return df.groupBy("text").agg(
        avg("toxic").alias("toxic"), F.sum("toxic").alias("toxic_rows")
    )


@discards_intermediates
def _mine_lexicons(
    texts: DataFrame, known: Staged, voters: LabellingFunctions, limits: TrainingLimits
) -> dict[str, list[str]]:
    """Mine labelled texts for toxic stems and terms that the supplied lexicons miss.

    Returns a stem lexicon followed by term lexicons in rank order, omitting any that are empty.
    """
    labelled_texts = stage(
        _deduplicate_texts(texts.join(known.join_side(), "doc_id"))
    ).frame
    term_counts = stage(_count_terms(labelled_texts)).frame
    candidates = _find_predictive_terms(
        term_counts, _MIN_MINED_DOCUMENTS, _MIN_MINED_PRECISION
    )
    uncovered = _drop_matching_examples(
        labelled_texts.filter("toxic > 0"), voters.terms
    )

    stems = _select_stems(uncovered, _find_predictive_stems(term_counts), limits)
    covering_terms = _select_covering_terms(uncovered, candidates, limits)
    seed_terms = [*voters.terms, *covering_terms]
    independent_terms = _select_independent_terms(
        labelled_texts, candidates, seed_terms, _MIN_APART, _MIN_MINED_PRECISION
    )
    tiers = np.array_split(
        np.array([*covering_terms, *independent_terms], object), _MINED_LEXICONS
    )
    lexicons = {"mined_stems": stems} | {
        f"mined_{n}": list(tier) for n, tier in enumerate(tiers, 1)
    }
    return {name: lexicon for name, lexicon in lexicons.items() if lexicon}


def _drop_matching_examples(examples: DataFrame, terms: Sequence[str]) -> Staged:
    """Drop the examples that match any term or stem in ``terms`` and stage the result."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        unmatched = batch.filter(
            pa.array(DocumentTermMatrix(batch["text"]).counts(terms) == 0)
        )
        return dict(zip(unmatched.column_names, unmatched.columns, strict=True))

    return stage(
        map_texts(
            examples, filter_batch, "text string, toxic double, toxic_rows double"
        )
    )


def _select_stems(
    toxic_examples: Staged, stems: Iterator[str], limits: TrainingLimits
) -> list[str]:
    """Select ``stems`` that cover additional toxic texts and don't overlap an already selected one."""
    selected = []
    is_uncovered = np.ones(min(toxic_examples.rows, limits.documents), bool)
    while batch := list(islice(stems, limits.terms)):
        postings, _ = _build_posting_lists(toxic_examples.frame, batch, limits)
        for stem, posting_list in zip(batch, postings, strict=True):
            overlaps = any(
                stem.startswith(other[:-1]) or other.startswith(stem[:-1])
                for other in selected
            )
            if (
                not overlaps
                and is_uncovered[posting_list].sum() >= _MIN_NEWLY_EXPLAINED
            ):
                selected.append(stem)
                is_uncovered[posting_list] = False
    return selected


def _select_covering_terms(
    toxic_examples: Staged, candidates: Staged, limits: TrainingLimits
) -> list[str]:
    """Select high-precision terms by greedy set cover over the toxic texts.

    All candidates are ranked in Spark and the top batch is collected. Once an uncollected candidate
    could outperform that batch, all candidates are re-ranked on the texts that remain uncovered.
    """
    precise_terms = candidates.frame.filter(
        col("toxic") / col("texts") >= _MIN_LEADING_PRECISION
    )
    precise_terms = precise_terms.select("term", col("toxic").alias("overall"))
    selected, uncovered = [], toxic_examples
    while True:
        term_counts = _count_terms(uncovered.frame).filter(
            col("toxic_rows") >= _MIN_NEWLY_EXPLAINED
        )
        ranked = term_counts.join(precise_terms, "term").orderBy(
            desc("texts"), desc("overall"), "term"
        )
        top_rows = ranked.limit(limits.terms + 1).collect()
        if not top_rows:
            return selected
        batch, lookahead = top_rows[: limits.terms], top_rows[limits.terms :]
        terms = [
            row.term for row in sorted(batch, key=lambda row: (-row.overall, row.term))
        ]
        weighted_examples = uncovered.frame.withColumn("toxic", col("toxic_rows"))
        postings, toxic_rows = _build_posting_lists(weighted_examples, terms, limits)

        uncovered_counts = toxic_rows.copy()
        best_index = terms.index(top_rows[0].term)
        gain_threshold = lookahead[0].texts if lookahead else 0
        while True:
            selected.append(terms[best_index])
            uncovered_counts[postings[best_index]] = 0
            counts_per_term = (
                uncovered_counts[posting_list] for posting_list in postings
            )
            gains = [
                np.count_nonzero(counts) * (counts.sum() >= _MIN_NEWLY_EXPLAINED)
                for counts in counts_per_term
            ]
            best_index = np.argmax(gains)
            if gains[best_index] <= gain_threshold:
                break
        if not lookahead and uncovered.rows <= limits.documents:
            return selected
        previous = uncovered
        uncovered = _drop_matching_examples(uncovered.frame, selected)
        if previous is not toxic_examples:
            previous.discard()


def _select_independent_terms(
    examples: DataFrame,
    candidates: Staged,
    seed_terms: Sequence[str],
    min_toxic: float,
    min_precision: float,
) -> list[str]:
    """Select the ``candidates`` that are predictive on their own, by descending toxic count.

    Each candidate is evaluated without the toxic texts it shares with its most frequently
    co-occurring seed term. This rejects rare benign words from a toxic text, however many
    duplicates or near-duplicates it has, since they always co-occur with the same abusive word.
    """

    def extract_cooccurrences(batch: pa.RecordBatch) -> Columns:
        term_matrix = DocumentTermMatrix(batch["text"])
        row_bounds = np.arange(len(batch) + 1)
        rows, seed_indices = term_matrix.matches(seed_terms)
        doc_terms = to_list_array(
            np.searchsorted(term_matrix.rows, row_bounds),
            term_matrix.vocabulary.take(term_matrix.columns),
        )
        doc_seeds = to_list_array(np.searchsorted(rows, row_bounds), seed_indices)
        columns = {"toxic": batch["toxic"], "terms": doc_terms, "beside": doc_seeds}
        return {name: column.take(np.unique(rows)) for name, column in columns.items()}

    schema = "toxic double, terms array<string>, beside array<int>"
    max_cooccurrences = (
        map_texts(examples.filter("toxic > 0"), extract_cooccurrences, schema)
        .select("toxic", "beside", explode("terms").alias("term"))
        .join(candidates.join_side(), "term", "semi")
        .select("toxic", "term", explode(array_distinct("beside")).alias("companion"))
        .groupBy("term", "companion")
        .agg(F.sum("toxic").alias("together"))
        .groupBy("term")
        .agg(F.max("together").alias("together"))
    )
    residual_toxic = F.round(col("toxic") - coalesce("together", lit(0.0)), 6)
    benign_count = col("texts") - col("toxic")
    is_predictive = (residual_toxic >= min_toxic) & (
        residual_toxic >= (residual_toxic + benign_count) * min_precision
    )
    selected = (
        candidates.frame.join(max_cooccurrences, "term", "left")
        .filter(is_predictive)
        .select("term", "toxic")
    )
    sorted_terms = selected.toArrow().sort_by(
        [("toxic", "descending"), ("term", "ascending")]
    )
    return sorted_terms["term"].to_pylist()


def _fit_to_votes(
    texts: DataFrame, known: Staged, voters: LabellingFunctions
) -> tuple[LabelModel, int]:
    """Fit the label model to the votes on all rows and return it with the row count."""
    bit_positions = np.arange(len(voters.names))

    def encode_votes(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "votes": voters.vote(batch["text"]) @ (1 << bit_positions),
        }

    vote_masks = map_texts(texts, encode_votes, "doc_id long, votes long")
    votes_with_labels = vote_masks.join(known.join_side(), "doc_id", "left")
    patterns = votes_with_labels.groupBy("votes", "toxic").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    votes = patterns["votes"].to_numpy()[:, None] >> bit_positions & 1
    counts = patterns["count"].to_numpy()
    labels = patterns["toxic"].to_numpy()
    has_lexicon_match = votes[:, : len(voters.lexicons)].any(axis=1).astype(float)
    return fit_label_model(votes, counts, labels, first_guess=has_lexicon_match), int(
        counts.sum()
    )


def _count_terms(examples: DataFrame) -> DataFrame:
    """Compute each term's document frequency (``texts``) and sums of ``toxic`` and ``toxic_rows``."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        term_matrix = DocumentTermMatrix(batch["text"])
        totals = {
            name: term_matrix.totals(batch[name].to_numpy())
            for name in ("toxic", "toxic_rows")
        }
        return {
            "term": term_matrix.vocabulary,
            "texts": term_matrix.totals(np.ones(len(batch))),
            **totals,
        }

    schema = "term string, texts double, toxic double, toxic_rows double"
    partial_counts = map_texts(examples, count_batch, schema, max_bytes=4 << 20)
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )


def _find_predictive_terms(
    term_counts: DataFrame, min_rows: float, min_precision: float
) -> Staged:
    """Stage the counts of terms that meet the toxic row count, precision and length thresholds."""
    rounded = term_counts.withColumns(
        {name: F.round(name, 6) for name in ("toxic", "toxic_rows")}
    )
    is_predictive = (col("toxic_rows") >= min_rows) & (
        col("toxic") >= col("texts") * min_precision
    )
    return stage(rounded.filter(is_predictive & (length("term") <= _MAX_TERM_LENGTH)))


def _find_predictive_stems(term_counts: DataFrame) -> Iterator[str]:
    """Find stems shared by several mostly toxic terms. These also match unlabelled word forms.

    Each form counts once, so neither one common insult nor duplicate texts can qualify a stem.
    Stems are ranked by toxic forms minus benign forms, then by length, both descending.
    """
    stem = concat(left("term", "length"), lit(STEM_MARK)).alias("stem")
    stem_stats = (
        term_counts.withColumn("length", explode(lit(list(_STEM_LENGTHS))))
        .filter(length("term") > col("length"))
        .groupBy(stem)
        .agg(
            count("*").alias("forms"),
            F.round(F.sum(col("toxic") / col("texts")), 6).alias("toxic_forms"),
            (F.sum("toxic") / F.sum("texts")).alias("precision"),
        )
    )
    forms = col("forms")
    toxic_forms = col("toxic_forms")
    is_precise = least(toxic_forms / forms, "precision") >= _MIN_MINED_PRECISION
    predictive_stems = stem_stats.filter(is_precise & (toxic_forms >= _MIN_TOXIC_FORMS))
    ranked = predictive_stems.orderBy(forms - 2 * toxic_forms, -length("stem"), "stem")
    return (row.stem for row in ranked.toLocalIterator())


def _build_posting_lists(
    examples: DataFrame, terms: Sequence[str], limits: TrainingLimits
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return a posting list of example indices for each term, and the label of each example."""

    def match_terms(batch: pa.RecordBatch) -> Columns:
        rows, term_indices = DocumentTermMatrix(batch["text"]).matches(terms)
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        return {
            "order": batch["order"],
            "toxic": batch["toxic"],
            "found": to_list_array(offsets, term_indices),
        }

    texts = examples.select("text", "toxic", xxhash64("text").alias("order"))
    features = map_texts(
        texts, match_terms, "order long, toxic double, found array<int>"
    )
    table = features.orderBy("order", "toxic").limit(limits.documents).toArrow()
    matches = table["found"].combine_chunks()
    columns = matches.flatten().to_numpy()
    rows = matches.value_parent_indices().to_numpy()
    end_offsets = np.cumsum(np.bincount(columns, minlength=len(terms)))
    return (
        np.split(rows[np.argsort(columns, kind="stable")], end_offsets)[:-1],
        table["toxic"].to_numpy(),
    )


def _fit_logistic(
    postings: list[np.ndarray], targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic weights and an intercept to soft ``targets`` by coordinate descent.

    An example's feature value is the number of times it appears in that term's posting list.
    Weights are non-negative, so padding an abusive text with benign words cannot lower its score.
    The intercept is always negative, so a text with no matching terms is not classified as toxic.
    """
    weights, intercept, margins = np.zeros(len(postings)), 0.0, np.zeros(len(targets))

    def compute_newton_step(
        rows: np.ndarray, counts: np.ndarray, penalty_gradient: float
    ) -> float:
        predicted = _sigmoid(intercept + margins[rows])
        gradient = (predicted - targets[rows]) @ counts + penalty_gradient
        hessian = (predicted * (1 - predicted)) @ counts**2 + _L2_PENALTY
        return min(max(-gradient / hessian, -1.0), 1.0)

    bias_feature, *features = map(
        np.unique_counts, [np.arange(len(targets)), *postings]
    )
    for _ in range(_MAX_ITERATIONS):
        intercept = min(
            intercept + compute_newton_step(*bias_feature, _L2_PENALTY * intercept),
            _MAX_INTERCEPT,
        )
        for term_index, (rows, counts) in enumerate(features):
            penalty_gradient = _L1_PENALTY + _L2_PENALTY * weights[term_index]
            delta = max(
                compute_newton_step(rows, counts, penalty_gradient),
                -weights[term_index],
            )
            weights[term_index] += delta
            margins[rows] += delta * counts
    return weights, float(intercept)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))
