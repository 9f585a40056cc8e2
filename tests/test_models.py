"""Test the models against brute-force reference implementations and check holdout accuracy."""

from __future__ import annotations

import math
from itertools import permutations
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, spark_partition_id

from swipelake.models import (
    baseline,
    classifier,
    evaluation,
    reasons,
    segments,
    selection,
)
from swipelake.queries import dataset, models, streams
from swipelake.queries import sql_parts as sql
from swipelake.scaling import staging
from tests import brute_force
from tests.builders import at, frame, session_options, silver, values
from tests.comparison import assert_same_rows, assert_same_table

HOLDOUT = "holdout_transactions"


def to_indexed_pandas(df, by="trans_id"):
    pdf = pd.DataFrame(df.collect(), columns=df.columns)
    return pdf.set_index(by, verify_integrity=True).sort_index()


def assert_close(actual, expected):
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(actual.astype(float), expected, rtol=1e-4, atol=1e-7)


def test_logistic_scores_match_regularised_optimum(spark, data_dir):
    train = brute_force.load(data_dir)
    test = brute_force.load(data_dir, HOLDOUT)
    expected = brute_force.logistic_scores(train, test)
    assert_close(
        to_indexed_pandas(models.fraud_logistic_scores(spark, data_dir)).fraud_score,
        expected,
    )


def test_streaming_scores_match_batch_scores(spark, awkward_dir):
    messages = brute_force.load(awkward_dir, sql.NEW_MESSAGES, by="message_id")
    expected = brute_force.logistic_scores(brute_force.load(awkward_dir), messages)
    actual = to_indexed_pandas(
        streams.stream_fraud_scoring(spark, awkward_dir), by="message_id"
    )
    assert_close(actual.fraud_score, expected)


def test_baseline_predicts_base_rate_for_constant_features(spark):
    model = baseline.train_baseline(silver(spark, {"is_fraud": 1}, {}, {}, {}))
    scored_df = baseline.score_baseline(
        model, silver(spark, {"amt": 1e6}, {"amt": math.inf})
    )
    assert values(scored_df, "fraud_score") == pytest.approx([0.25, None])


def test_models_handle_training_data_without_fraud(spark):
    df = silver(spark, {}, {"amt": 5.0})
    regression = baseline.train_baseline(df)
    assert values(baseline.score_baseline(regression, df), "fraud_score") == [None] * 2
    forest = classifier.train_classifier(df, trees=2)
    assert values(classifier.score_classifier(forest, df), "fraud_score") == [0, 0]


def test_baseline_metrics_match_reference(spark, sample_dir):
    pdf = brute_force.load(sample_dir, HOLDOUT)
    pdf["score"] = brute_force.logistic_scores(brute_force.load(sample_dir), pdf)
    pdf = pdf[pdf.complete & pdf.labelled]
    actual = to_indexed_pandas(
        models.model_evaluation(spark, sample_dir), by="test_period"
    )
    periods = {**dict(list(pdf.groupby("month"))), "all": pdf}
    assert list(actual.index) == list(periods)
    for name, period in periods.items():
        expected = [
            len(period),
            period.fraud.sum(),
            period.score.mean(),
            brute_force.roc_auc(period.score, period),
            brute_force.average_precision(period.score, period),
            ((period.score - period.fraud) ** 2).mean(),
        ]
        assert list(actual.loc[name]) == pytest.approx(expected, rel=1e-4)


def test_evaluation_gives_ties_half_credit_and_requires_both_classes(spark, as_if_huge):
    may_rows = [
        {"amt": score, "is_fraud": label}
        for score, label in ((0.5, 1), (0.5, 0), (0.0, 0))
    ]
    invalid_rows = [{"amt": None}, {"amt": 1.0, "is_fraud": 2}]
    df = silver(
        spark, *may_rows, *invalid_rows, {**at(days=31), "amt": 1.0, "is_fraud": 1}
    )
    assert_same_rows(
        evaluation.evaluate_scores(
            df.withColumnRenamed("amt", "fraud_score")
        ).collect(),
        [
            ("2024-05", 3, 1, 1 / 3, 0.75, 0.5, 1 / 6),
            ("2024-06", 1, 1, 1.0, None, None, 0.0),
            ("all", 4, 2, 0.5, 0.875, 5 / 6, 0.125),
        ],
    )


def test_calibration_bands_are_score_deciles(spark, data_dir):
    pdf = brute_force.load(data_dir, HOLDOUT)
    pdf["score"] = brute_force.logistic_scores(brute_force.load(data_dir), pdf)
    pdf = pdf[pdf.complete & pdf.labelled]
    decile = 10 * (pdf.score.rank(method="min") - 1) // len(pdf) + 1
    expected = pdf.groupby(decile).agg(
        min_score=("score", "min"),
        max_score=("score", "max"),
        transactions=("fraud", "size"),
        frauds=("fraud", "sum"),
        mean_score=("score", "mean"),
        fraud_rate=("fraud", "mean"),
    )
    assert_close(
        to_indexed_pandas(models.score_calibration(spark, data_dir), by="score_band"),
        expected,
    )


def test_investigation_queue_contains_top_expected_losses_per_day(spark, data_dir):
    pdf = brute_force.load(data_dir, HOLDOUT)
    pdf["loss"] = brute_force.logistic_scores(brute_force.load(data_dir), pdf) * pdf.amt
    pdf = pdf[pdf.complete & (pdf.amt > 0)].sort_values(
        "loss", ascending=False, kind="stable"
    )
    pdf["position"] = pdf.groupby(pdf.ts.dt.date).cumcount() + 1
    expected = pdf[pdf.position <= 10].sort_index()
    assert len(expected) < len(pdf)
    actual = to_indexed_pandas(models.investigation_queue(spark, data_dir))
    assert_close(
        actual[["expected_loss", "queue_position"]], expected[["loss", "position"]]
    )


def test_false_positive_rate_and_recall_by_age_group(spark, data_dir):
    pdf = brute_force.load(data_dir, HOLDOUT)
    pdf["score"] = brute_force.logistic_scores(brute_force.load(data_dir), pdf)
    pdf = pdf[pdf.complete & pdf.labelled].sort_values(
        "score", ascending=False, kind="stable"
    )
    pdf["alert"] = np.arange(len(pdf)) < len(pdf) / 20
    legitimate = pdf[~pdf.fraud]
    fraudulent = pdf[pdf.fraud]

    result_df = models.alert_disparity(spark, data_dir).where(
        "mart = 'fraud_by_age_group'"
    )
    actual = to_indexed_pandas(result_df, by="dimension_value")
    false_positive_rates = legitimate.groupby("age_group").alert.mean()
    assert_close(actual.false_alarm_rate, false_positive_rates)
    assert_close(
        actual.false_alarm_ratio, false_positive_rates / legitimate.alert.mean()
    )
    assert_close(actual.recall.dropna(), fraudulent.groupby("age_group").alert.mean())


def test_selection_trains_only_on_earlier_months(spark, awkward_dir):
    pdf = brute_force.load(awkward_dir).query("complete and labelled")
    actual = to_indexed_pandas(
        models.model_selection(spark, awkward_dir), by=["validation_month", "penalty"]
    )
    assert (
        list(actual.index.levels[0]) == sorted(set(pdf.month))[-3:] and len(actual) == 9
    )
    for (month, penalty), trial in actual.iterrows():
        train = pdf[pdf.month < month]
        validation = pdf[pdf.month == month]
        errors = (
            brute_force.logistic_scores(train, validation, penalty) - validation.fraud
        )
        assert (trial.training_rows, trial.validation_rows) == (
            len(train),
            len(validation),
        )
        assert trial.brier_score == pytest.approx((errors**2).mean(), rel=1e-5)
    best_penalty = actual.brier_score.groupby("penalty").mean().idxmin()
    assert [penalty for _, penalty in actual[actual.is_best].index] == [
        best_penalty
    ] * 3


def test_selection_breaks_ties_with_larger_penalty(spark):
    df = silver(spark, {"is_fraud": 1}, {}, at(days=31))
    assert_same_rows(
        selection.select_penalty(df, penalties=(0.1, 0.2)).collect(),
        [
            ("2024-05", 0.1, 0, 2, None, False),
            ("2024-05", 0.2, 0, 2, None, True),
            ("2024-06", 0.1, 2, 1, 0.25, False),
            ("2024-06", 0.2, 2, 1, 0.25, True),
        ],
    )


def test_classifier_scores_all_rows_and_matches_or_beats_ranking_by_amount(
    spark, data_dir
):
    train = brute_force.load(data_dir)
    test = brute_force.load(data_dir, HOLDOUT)
    scores = to_indexed_pandas(
        models.fraud_classifier_scores(spark, data_dir)
    ).fraud_score
    assert list(scores.index) == list(test.index) and scores.between(0, 1).all()
    assert brute_force.roc_auc(scores, test) >= brute_force.roc_auc(
        test.amt.fillna(-np.inf), test
    )
    assert 0.5 < scores[test.labelled].mean() / train.fraud[train.labelled].mean() < 2


def test_seeded_models_are_independent_of_input_partitioning(spark, awkward_dir):
    df = dataset.silver(spark, awkward_dir)

    def train_and_score(train_df):
        model = classifier.train_classifier(train_df, trees=3)
        return classifier.score_classifier(model, df).select("trans_id", "fraud_score")

    def assign_segments(train_df):
        return segments.segment_cards(train_df, restarts=1).select("cc_num", "segment")

    for fit_predict in (train_and_score, assign_segments):
        assert_same_table(fit_predict(df.repartition(7)), fit_predict(df))


def test_feature_contributions_sum_to_difference_from_reference_score(
    spark, sample_dir
):
    actual = to_indexed_pandas(
        models.fraud_score_reasons(spark, sample_dir), by=["trans_id", "reason_rank"]
    )
    assert len(actual) == 5 * math.ceil(
        len(brute_force.load(sample_dir, HOLDOUT)) / 100
    )
    for _, alert in actual.groupby("trans_id"):
        assert alert.contribution.is_monotonic_decreasing
        score_diff = alert.fraud_score.iloc[0] - alert.typical_score.iloc[0]
        assert score_diff > 0 and alert.contribution.sum() == pytest.approx(score_diff)


def test_explanations_are_deterministic_when_training_partitions_scale_up(
    spark, monkeypatch
):
    original_fit, fit_calls = Pipeline.fit, []

    def fit_and_record(pipeline, train_df):
        fit_calls.append((train_df.rdd.getNumPartitions(), train_df.count()))
        return original_fit(pipeline, train_df)

    def train_and_explain(train_df):
        model = classifier.train_classifier(train_df, trees=5)
        return reasons.explain_top_scores(
            model, reasons.compute_reference_inputs(df), df
        )

    monkeypatch.setattr(Pipeline, "fit", fit_and_record)
    monkeypatch.setattr(staging, "TRAINING_ROWS_PER_TASK", 10)
    df = silver(spark, *[{}] * 70, *[{"amt": 900.0, "is_fraud": 1}] * 30)
    result_df = train_and_explain(df)
    rerun_df = train_and_explain(df.repartition(3))
    assert fit_calls == [(10, 100)] * 2
    assert_same_table(result_df, rerun_df)
    top_reason = result_df.where("reason_rank = 1").first()
    assert top_reason.input_name == "amt" and top_reason.contribution > 0
    assert top_reason.contribution == pytest.approx(
        top_reason.fraud_score - top_reason.typical_score
    )


def test_feature_coalitions_for_many_alerts_are_scored_across_partitions(spark):
    model = PipelineModel(
        [SQLTransformer(statement="SELECT *, amt AS fraud_score FROM __THIS__")]
    )
    reference_df = silver(spark, {})
    overrides = {"trans_id": col("id"), "amt": col("id").cast("double")}
    df = spark.range(16_000).crossJoin(reference_df).withColumns(overrides)
    with mock.patch.object(model, "transform", wraps=model.transform) as transform_spy:
        result_df = reasons.explain_top_scores(
            model, reasons.compute_reference_inputs(reference_df), df, 75
        )
    coalitions_df = transform_spy.call_args.args[0].select(
        spark_partition_id().alias("task")
    )
    partition_sizes = values(coalitions_df.groupBy("task").count(), "count", by="task")
    assert sum(partition_sizes) == 12_000 * 32 and max(partition_sizes) <= 5_000 * 32
    assert values(result_df.where("reason_rank = 1"), "trans_id") == list(
        range(4_000, 16_000)
    )


def test_feature_contributions_match_brute_force_shapley_values(spark, awkward_dir):
    df = dataset.silver(spark, awkward_dir)
    model = classifier.train_classifier(df, trees=5)
    reference_inputs = reasons.compute_reference_inputs(df)
    actual = reasons.explain_top_scores(
        model, reference_inputs, df, percent=0.01
    ).collect()
    explained_row = df.where(df.trans_id == actual[0].trans_id).first()

    feature_orders = list(permutations(reasons.EXPLAINED_INPUTS))
    coalitions = [
        {**reference_inputs, **{name: explained_row[name] for name in order[:size]}}
        for order in feature_orders
        for size in range(6)
    ]
    for i, coalition in enumerate(coalitions):
        coalition["trans_id"] = i
        coalition["is_night_transaction"] = int(
            coalition["transaction_hour"] in (22, 23, 0, 1, 2, 3, 4, 5)
        )
    column_types = dict(df.select("trans_id", *classifier.CLASSIFIER_INPUTS).dtypes)
    scores = values(
        classifier.score_classifier(model, frame(spark, coalitions, column_types)),
        "fraud_score",
    )
    marginal_gains = pd.Series(
        np.diff(np.reshape(scores, (-1, 6))).ravel(), np.ravel(feature_orders)
    )

    expected = marginal_gains.groupby(level=0).mean().to_dict()
    assert {row.input_name: row.contribution for row in actual} == pytest.approx(
        expected
    )
    max_score = max(values(classifier.score_classifier(model, df), "fraud_score"))
    assert actual[0].fraud_score == max_score


def test_anomaly_scores_flag_top_one_percent_and_correlate_with_fraud(spark, data_dir):
    pdf = brute_force.load(data_dir, HOLDOUT).query("complete")
    actual = to_indexed_pandas(models.anomaly_scores(spark, data_dir))
    scores = actual.anomaly_score
    assert list(actual.index) == list(pdf.index) and np.isfinite(scores).all()
    top_ids = (-scores).sort_values(kind="stable").index[: math.ceil(len(pdf) / 100)]
    assert set(actual.index[actual.is_anomaly]) == set(top_ids)
    assert (
        scores.groupby([pdf[name] for name in brute_force.FEATURES]).nunique().max()
        == 1
    )
    assert brute_force.roc_auc(scores, pdf) >= brute_force.roc_auc(pdf.amt, pdf) - 0.1


def test_segments_have_near_optimal_inertia(spark, data_dir):
    pdf = brute_force.load(data_dir).dropna(subset=["cc_num", "transaction_hour"])
    pdf = pdf[(pdf.amt > 0) & np.isfinite(pdf.amt + pdf.distance_customer_merchant)]
    features = pd.DataFrame(
        {
            "log_amount": np.log(pdf.amt),
            "night_share": pdf.is_night_transaction,
            "log_distance": np.log1p(pdf.distance_customer_merchant),
        }
    )
    card_features = features.groupby(pdf.cc_num).mean()
    actual = to_indexed_pandas(models.card_segments(spark, data_dir), by="cc_num")
    assert_close(actual[list(card_features)], card_features)

    points = ((card_features - card_features.mean()) / card_features.std()).to_numpy()
    labels = actual.segment.to_numpy()
    distances = brute_force.squared_distances(points, labels)
    assert (
        set(labels) == set(range(5))
        and (distances.argmin(axis=1) == labels).mean() >= 0.95
    )
    inertia = distances[range(len(labels)), labels].sum()
    assert inertia <= 1.25 * brute_force.best_kmeans_inertia(points, 5)
    totals = actual.groupby("segment")[["frauds", "transactions"]].transform("sum")
    assert_close(actual.segment_fraud_rate, totals.frauds / totals.transactions)


@pytest.mark.parametrize("cards", [1, 3])
def test_fewer_cards_than_segments(spark, cards):
    df = silver(spark, *({"cc_num": card, "amt": 10.0**card} for card in range(cards)))
    labels = values(segments.segment_cards(df, restarts=1), "segment", by="cc_num")
    assert len(set(labels)) == cards


def test_seeded_scores_are_independent_of_shuffle_partitions(spark, awkward_dir):
    def train_and_score(num_partitions):
        with session_options(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            model = classifier.train_classifier(df, trees=3, tasks=3)
        return values(classifier.score_classifier(model, df), "fraud_score")

    df = dataset.silver(spark, awkward_dir)
    assert train_and_score("1") == train_and_score("4")


@pytest.mark.parametrize(("rows", "tasks"), [(1000, 2), (1_000_000, 2), (1_500_001, 4)])
def test_training_partitions_scale_with_row_count(spark, rows, tasks):
    with staging.stage(spark.range(rows)) as staged:
        partition_ids_df = staged.in_fixed_order(2, "id").select(
            spark_partition_id().alias("task")
        )
        partition_sizes = values(
            partition_ids_df.groupBy("task").count(), "count", by="task"
        )
    assert (len(partition_sizes), sum(partition_sizes)) == (tasks, rows) and max(
        partition_sizes
    ) < 505_000


def test_each_category_gets_distinct_risk_encoding(spark):
    fraud_counts = {"WEB_RETAIL": 1, "DIGITAL_GOODS": 2, "missing": 3, None: 4}
    rows = (
        {"category": c, "is_fraud": int(n < fraud_counts[c])}
        for c in fraud_counts
        for n in range(5)
    )
    model = classifier.train_classifier(silver(spark, *rows), trees=1)
    scored_df = model.transform(
        silver(spark, *({"category": c} for c in (*fraud_counts, "unseen")))
    )
    assert len(set(values(scored_df, "category_risk"))) == 5
    assert None not in values(scored_df, "fraud_score")
