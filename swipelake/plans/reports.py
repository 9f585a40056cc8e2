"""Registry of named reports that run against a lake and are written under ``gold/reports``.

A report consists of an operator and its inputs. Additional operator options come from the settings.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from swipelake.models import (
    anomaly,
    baseline,
    evaluation,
    reasons,
    segments,
    selection,
    triage,
)
from swipelake.operators import (
    adjusted_rates,
    audits,
    cards,
    changes,
    clusters,
    csv_checks,
    drilldowns,
    feed_audit,
    marts,
    merchants,
    privacy,
    profiling,
    quality,
    risk_walk,
    rule_mining,
    sequences,
    signals,
    sketches,
    statistics,
    trends,
    velocity,
    victims,
)
from swipelake.operators.features import enrich
from swipelake.plans.layers import read_gold, read_silver
from swipelake.scaling.staging import discards_intermediates
from swipelake.settings import Settings
from swipelake.sources.parquet import read_layer, replace_layer

InputLoader = Callable[[SparkSession, Settings], object]


class Report:
    """An operator and the loaders that read its inputs from a lake."""

    def __init__(
        self, operator: Callable[..., DataFrame], *inputs: InputLoader
    ) -> None:
        self._operator = operator
        self._inputs = inputs

    def compute(
        self, spark: SparkSession, settings: Settings, **options: object
    ) -> DataFrame:
        """Load the inputs and apply the operator, with ``options`` as its keyword arguments."""
        return self._operator(
            *(loader(spark, settings) for loader in self._inputs), **options
        )


def _folder(name: str) -> InputLoader:
    return lambda spark, settings: read_layer(spark, settings.folder(name))


def _with_id_check(loader: InputLoader) -> InputLoader:
    """Wrap a loader to require transaction IDs, as reports keyed by ID would merge null-ID rows."""
    return lambda spark, settings: quality.require_ids(loader(spark, settings))


def _model_loader(name: str) -> InputLoader:
    return lambda _, settings: PipelineModel.load(settings.folder(name))


def _load_holdout(spark: SparkSession, settings: Settings) -> DataFrame:
    return read_silver(spark, settings, "holdout")


def _load_exports(spark: SparkSession, settings: Settings) -> dict[str, DataFrame]:
    """Load the bronze and holdout transactions, keyed by split, with ``trans_id`` dropped."""
    return {
        split: read_layer(spark, settings.folder(folder)).drop("trans_id")
        for split, folder in (("train", "bronze"), ("test", "holdout"))
    }


def _load_published_marts(spark: SparkSession, settings: Settings) -> DataFrame:
    return marts.stack_marts(read_gold(spark, settings))


def _compute_current_marts(spark: SparkSession, settings: Settings) -> DataFrame:
    """Recompute the marts from bronze with the feed in the ``changes`` folder applied."""
    bronze, feed = (
        read_layer(spark, settings.folder(name)) for name in ("bronze", "changes")
    )
    current_df = changes.apply_changes(quality.require_ids(bronze), feed)
    return marts.build_stacked_marts(enrich(current_df, settings.run_date))


def _score_holdout(spark: SparkSession, settings: Settings) -> DataFrame:
    model = PipelineModel.load(settings.folder("baseline_model"))
    return baseline.score_baseline(model, _load_holdout(spark, settings))


def _compute_typical_inputs(
    spark: SparkSession, settings: Settings
) -> Mapping[str, object]:
    return reasons.compute_reference_inputs(read_silver(spark, settings))


REPORTS: Mapping[str, Report] = {
    "csv_schema_inference": Report(csv_checks.infer_schemas, _folder("csv_archive")),
    "standardize_types": Report(quality.standardize_types, _folder("bronze")),
    "dedupe_transactions": Report(quality.deduplicate, _folder("bronze")),
    "quality_scorecard": Report(quality.build_quality_scorecard, read_silver),
    "column_profile": Report(profiling.profile_columns, _load_exports),
    "split_drift": Report(profiling.split_drift, read_silver, _load_holdout),
    "rate_change_attribution": Report(
        profiling.rate_change_attribution, read_silver, _load_holdout
    ),
    "mart_reconciliation": Report(
        marts.reconcile_marts, _load_published_marts, _compute_current_marts
    ),
    "feed_health": Report(feed_audit.feed_health, _folder("feed")),
    "label_maturity": Report(feed_audit.label_maturity, _folder("feed")),
    "correction_audit": Report(
        feed_audit.correction_audit, _with_id_check(_folder("bronze")), _folder("feed")
    ),
    "fraud_location_rollup": Report(drilldowns.location_rollup, read_silver),
    "fraud_by_age_at_purchase": Report(drilldowns.by_age_at_purchase, read_silver),
    "fraud_by_amount_decile": Report(drilldowns.by_amount_decile, read_silver),
    "daily_fraud_trend": Report(trends.daily_trend, read_silver),
    "fraud_spikes": Report(trends.fraud_spikes, read_silver),
    "unusual_amount": Report(signals.flag_unusual_amounts, read_silver),
    "suspicious_patterns": Report(signals.suspicious_patterns, read_silver),
    "rule_backtest": Report(signals.backtest_rules, read_silver),
    "amount_threshold_curve": Report(signals.amount_threshold_curve, read_silver),
    "category_amount_outliers": Report(signals.category_amount_outliers, read_silver),
    "card_profiles": Report(cards.card_profiles, read_silver),
    "card_velocity": Report(velocity.card_velocity, read_silver),
    "impossible_travel": Report(sequences.impossible_travel, read_silver),
    "repeat_charges": Report(sequences.repeat_charges, read_silver),
    "fraud_episodes": Report(cards.fraud_episodes, read_silver),
    "fraud_by_idle_time": Report(sequences.aggregate_by_idle_time, read_silver),
    "blocking_savings": Report(victims.blocking_savings, read_silver),
    "time_to_first_fraud": Report(victims.time_to_first_fraud, read_silver),
    "reidentification_risk": Report(privacy.reidentification_risk, read_silver),
    "merchant_aliases": Report(merchants.merchant_aliases, read_silver),
    "riskiest_merchants": Report(merchants.riskiest_merchants, read_silver),
    "merchant_prior_risk": Report(merchants.merchant_prior_risk, read_silver),
    "common_purchase_points": Report(merchants.common_purchase_points, read_silver),
    "split_purchases": Report(audits.split_purchases, read_silver),
    "leading_digit_audit": Report(audits.leading_digit_audit, read_silver),
    "turnover_surges": Report(audits.turnover_surges, read_silver),
    "dimension_association": Report(statistics.dimension_association, read_silver),
    "feature_correlations": Report(statistics.feature_correlations, read_silver),
    "fraud_rule_mining": Report(rule_mining.mine_rules, read_silver),
    "fraud_rate_bootstrap": Report(statistics.bootstrap_fraud_rates, read_silver),
    "adjusted_fraud_rates": Report(adjusted_rates.compute_adjusted_rates, read_silver),
    "approx_distinct_cards": Report(
        sketches.estimate_distinct_cards, _folder("card_sketches")
    ),
    "approx_amount_quantiles": Report(sketches.amount_quantiles, read_silver),
    "approx_heavy_merchants": Report(sketches.find_frequent_merchants, read_silver),
    "sampled_mart_preview": Report(sketches.preview_category_mart, _folder("sample")),
    "fraud_rings": Report(clusters.fraud_rings, read_silver),
    "fraud_hotspots": Report(clusters.fraud_hotspots, read_silver),
    "risk_propagation": Report(risk_walk.propagate_risk, read_silver),
    "model_selection": Report(selection.select_penalty, read_silver),
    "model_evaluation": Report(evaluation.evaluate_scores, _folder("baseline_scores")),
    "score_calibration": Report(
        evaluation.compute_calibration, _folder("baseline_scores")
    ),
    "investigation_queue": Report(
        triage.investigation_queue, _folder("baseline_scores")
    ),
    "alert_disparity": Report(triage.alert_disparity, _score_holdout),
    "fraud_score_reasons": Report(
        reasons.explain_top_scores,
        _model_loader("classifier_model"),
        _compute_typical_inputs,
        _with_id_check(_load_holdout),
    ),
    "anomaly_scores": Report(anomaly.anomaly_scores, read_silver, _load_holdout),
    "card_segments": Report(segments.segment_cards, read_silver),
}


@discards_intermediates
def build_report(spark: SparkSession, settings: Settings, name: str) -> DataFrame:
    """Compute one of the :data:`REPORTS` and overwrite its output folder."""
    result = REPORTS[name].compute(spark, settings, **settings.reports.get(name, {}))
    return replace_layer(result, f"{settings.folder('reports')}/{name}")
