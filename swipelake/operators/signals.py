"""Transaction-level risk flags and backtesting of alert rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from swipelake.functions.clock import epoch_micros, month_label
from swipelake.functions.measures import (
    finite_or_null,
    flag,
    fraud_amount,
    is_finite,
    is_fraud,
    is_legitimate,
    is_labelled,
    sum_or_zero,
)
from swipelake.functions.moments import zscore
from swipelake.operators.marts import fraud_summary
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.ordered import MomentsBefore, OrderedRows, SumBefore, Total
from swipelake.scaling.ranks import medians
from swipelake.scaling.staging import stage
from swipelake.schema import DISTANCE, TIME

RISK_FLAGS = ("is_night_transaction", "is_unusual_amount", "is_far")

UNUSUAL_ZSCORE = 3.0
MIN_PRIOR_AMOUNTS = 5
FAR_KM = 200.0

# Makes scores based on the median absolute deviation match z-scores for normally distributed data.
_MAD_TO_ZSCORE = 0.6745

# Floating-point tolerance: a score exactly on the threshold can be computed this much above it.
_ROUNDING_ERROR = 1e-12

_NULL_TIME_SENTINEL = -(2**63)


def score_amounts(
    df: DataFrame,
    threshold: float = UNUSUAL_ZSCORE,
    min_history: int = MIN_PRIOR_AMOUNTS,
) -> DataFrame:
    """Compute each amount's z-score and outlier flag from the ``history`` moments, then drop them."""
    history = col("history")
    scored = df.withColumns(
        {
            "earlier_amounts": history["size"],
            "amount_zscore": zscore(finite_or_null("amt"), history),
        }
    )
    exceeds_threshold = col("amount_zscore") > threshold + _ROUNDING_ERROR
    is_unusual = exceeds_threshold & (col("earlier_amounts") >= min_history)
    return scored.withColumn("is_unusual_amount", flag(is_unusual)).drop("history")


def flag_unusual_amounts(
    silver: DataFrame,
    threshold: float = UNUSUAL_ZSCORE,
    min_history: int = MIN_PRIOR_AMOUNTS,
) -> DataFrame:
    """Score each amount against all earlier finite amounts on the same card.

    Appends ``earlier_amounts``, ``amount_zscore`` and ``is_unusual_amount``. A row with a null card
    or timestamp has no history and is excluded from the history of other rows.
    """
    # Null timestamps sort first, before any amount has been accumulated.
    with_sort_key = silver.withColumn(
        "_at", coalesce(epoch_micros(col(TIME)), lit(_NULL_TIME_SENTINEL))
    )
    has_card_and_time = col("cc_num").isNotNull() & (col("_at") != _NULL_TIME_SENTINEL)
    ordered = OrderedRows.of(with_sort_key, ["cc_num"], ["_at", "trans_id"])
    with_history = ordered.accumulate(
        history=MomentsBefore(when(has_card_and_time, finite_or_null("amt")))
    ).rows
    return score_amounts(with_history.drop("_at"), threshold, min_history)


def with_risk_flags(silver: DataFrame, far_km: float = FAR_KM) -> DataFrame:
    """Return the rows with all three :data:`RISK_FLAGS` columns, each 0 or 1."""
    return flag_unusual_amounts(
        silver.withColumn("is_far", flag(finite_or_null(DISTANCE) >= far_km))
    )


def suspicious_patterns(silver: DataFrame) -> DataFrame:
    """Aggregate the mart measures for each observed combination of risk flags."""
    return fraud_summary(with_risk_flags(silver), *RISK_FLAGS)


def _alert_rules() -> dict[str, Column]:
    night, unusual, far = map(col, RISK_FLAGS)
    flag_count = night + unusual + far
    return {
        "night": night == 1,
        "unusual_amount": unusual == 1,
        "far": far == 1,
        "any": flag_count >= 1,
        "two_or_more": flag_count >= 2,
        "all": flag_count == 3,
    }


def backtest_rules(silver: DataFrame) -> DataFrame:
    """Count true positives, false positives and false negatives per alert rule and month.

    Unlabelled rows are not evaluated, but still count towards their card's spending history.
    """
    pattern_counts = (
        with_risk_flags(silver)
        .filter(is_labelled() & col(TIME).isNotNull())
        .groupBy(month_label(col(TIME)).alias("transaction_month"), *RISK_FLAGS)
        .agg(
            count_if(is_fraud()).alias("frauds"),
            count_if(is_legitimate()).alias("honest"),
            fraud_amount(),
        )
    )
    rules = _alert_rules()
    rule_results = pattern_counts.withColumns(rules).unpivot(
        ["transaction_month", "frauds", "honest", "fraud_amount"],
        list(rules),
        "rule_name",
        "fires",
    )

    def sum_where(name: str, triggered: bool) -> Column:
        return sum_or_zero(when(col("fires") == triggered, col(name)))

    tp = sum_where("frauds", True)
    fp = sum_where("honest", True)
    fn = sum_where("frauds", False)
    return rule_results.groupBy("transaction_month", "rule_name").agg(
        tp.alias("true_alerts"),
        fp.alias("false_alerts"),
        fn.alias("missed_frauds"),
        try_divide(tp, tp + fp).alias("alert_precision"),
        try_divide(tp, tp + fn).alias("recall"),
        sum_where("fraud_amount", True).alias("caught_amount"),
    )


def amount_threshold_curve(transactions: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate of alerting at or above each amount."""
    amount_counts = stage(
        transactions.filter(is_finite("amt") & is_labelled())
        .groupBy(col("amt").alias("threshold"))
        .agg(
            count_if(is_fraud()).alias("frauds"),
            count_if(is_legitimate()).alias("honest"),
        )
    )
    cumulative_counts = OrderedRows.of(
        amount_counts.frame, [], ["threshold"]
    ).accumulate(
        frauds_below=SumBefore("frauds"),
        honest_below=SumBefore("honest"),
        all_frauds=Total("frauds"),
        all_honest=Total("honest"),
    )
    tp = col("all_frauds") - col("frauds_below")
    fp = col("all_honest") - col("honest_below")
    return cumulative_counts.rows.select(
        "threshold",
        (tp + fp).alias("alerts"),
        tp.alias("true_alerts"),
        try_divide(tp, tp + fp).alias("alert_precision"),
        try_divide(tp, "all_frauds").alias("recall"),
        try_divide(fp, "all_honest").alias("false_alarm_rate"),
    )


def category_amount_outliers(
    transactions: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Find transactions whose amount is a high outlier for their category.

    The score uses the exact median and median absolute deviation (``mad``), which are robust to
    outliers. It needs no card history. A category whose ``mad`` is 0 returns no rows.
    """
    amounts = transactions.filter(is_finite("amt")).select(
        "trans_id", "category", "amt", "is_fraud"
    )
    counts = stage(amounts.groupBy("category", "amt").count()).frame
    weight = col("count")
    deviation = col("amt") - col("median_amount")

    category_medians = stage(
        medians(counts, ["category"], ["amt"], weight, "median_amount")
    )
    abs_deviations = lookup_join(
        counts, category_medians, ["category"], row_id="amt"
    ).withColumn("gap", F.abs(deviation))
    category_mads = stage(
        medians(
            abs_deviations, ["category", "median_amount"], ["gap", "amt"], weight, "mad"
        )
    )

    score = try_divide(_MAD_TO_ZSCORE * deviation, "mad").alias("robust_zscore")
    return (
        lookup_join(amounts, category_mads, ["category"])
        .select(
            "trans_id", "category", "amt", "median_amount", "mad", score, "is_fraud"
        )
        .filter(col("robust_zscore") > threshold)
    )
