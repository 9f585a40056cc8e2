"""Unsupervised audits that detect merchant fraud from patterns in transaction amounts.

Each audit aggregates the transactions in one scan, so partial aggregation reduces skew from
high-volume cards and merchants before the shuffle. ``frauds`` is reported only to show how much
of a finding is already labelled as fraud.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    least,
    lit,
    substring,
    trunc,
    try_divide,
    unix_date,
    zeroifnull,
)

from swipelake.functions.measures import flag, is_finite, transaction_count_aggs
from swipelake.operators.features import filter_timestamped
from swipelake.scaling.lookup import lookup_join
from swipelake.scaling.staging import stage
from swipelake.schema import TIME

_DIGITS = "123456789"

# Chi-square critical value for 8 degrees of freedom at p = 0.001.
_CHI_SQUARE_CRITICAL_VALUE = 26.12


def _filter_valid_sales(transactions: DataFrame) -> DataFrame:
    """Return rows with a non-null merchant and a finite, positive amount."""
    return transactions.filter(
        col("merchant").isNotNull() & is_finite("amt") & (col("amt") > 0)
    )


def split_purchases(silver: DataFrame, limit: float = 100.0) -> DataFrame:
    """Detect purchases that appear to be split to stay under the ``limit`` that triggers checks.

    Returns one row per card, merchant and day whose charges below the limit sum to at least the
    limit. Groups whose charges all share one timestamp are treated as duplicates and dropped.
    Refunds and rows without a card or timestamp are excluded.
    """
    total_cents = F.sum(floor(col("amt") * 100 + 0.5))
    return (
        filter_timestamped(
            _filter_valid_sales(silver).filter(col("amt") < limit), "cc_num"
        )
        .groupBy("cc_num", "merchant", col(TIME).cast("date").alias("purchase_date"))
        .agg(
            *transaction_count_aggs(),
            (total_cents / 100).alias("total_amount"),
            F.min(TIME).alias("first_at"),
            F.max(TIME).alias("last_at"),
        )
        .filter((col("total_amount") >= limit) & (col("first_at") < col("last_at")))
    )


def leading_digit_audit(
    transactions: DataFrame, min_transactions: int = 50
) -> DataFrame:
    """Compare each merchant's leading-digit distribution with that of its category.

    Fabricated amounts rarely follow the distribution of real prices. Returns one row per category
    and merchant, using amounts of at least 1; a null category is its own group. ``misplaced_share``
    is the fraction of amounts whose leading digit would have to change for the distributions to
    match. Merchants below ``min_transactions`` are never flagged, because ``chi_square`` is
    unreliable on small samples.
    """
    digit_counts = {
        f"digit_{digit}": count_if(col("digit") == digit) for digit in _DIGITS
    }
    merchant_counts = stage(
        _filter_valid_sales(transactions)
        .filter(col("amt") >= 1)
        .withColumn("digit", substring(col("amt").cast("string"), 1, 1))
        .groupBy("category", "merchant")
        .agg(
            *transaction_count_aggs(),
            *(expr.alias(name) for name, expr in digit_counts.items()),
        )
    ).frame
    total_aggs = (
        F.sum(name).alias(f"all_{name}") for name in ("transactions", *digit_counts)
    )
    category_counts = stage(merchant_counts.groupBy("category").agg(*total_aggs))

    sample_size = col("transactions")
    expected = {
        name: sample_size * (col(f"all_{name}") / col("all_transactions"))
        for name in digit_counts
    }
    residuals = {name: col(name) - expected[name] for name in digit_counts}
    chi_square = sum(
        zeroifnull(try_divide(residuals[name] ** 2, expected[name]))
        for name in residuals
    )
    return lookup_join(
        merchant_counts, category_counts, ["category"], row_id="merchant"
    ).select(
        "category",
        "merchant",
        "transactions",
        "frauds",
        (sum(map(F.abs, residuals.values())) / (2 * sample_size)).alias(
            "misplaced_share"
        ),
        chi_square.alias("chi_square"),
        flag(
            (sample_size >= min_transactions)
            & (chi_square > _CHI_SQUARE_CRITICAL_VALUE)
        ).alias("is_suspicious"),
    )


def turnover_surges(
    silver: DataFrame,
    factor: float = 5.0,
    history_weeks: int = 8,
    min_transactions: int = 3,
) -> DataFrame:
    """Return the weeks in which a merchant's turnover was at least ``factor`` times its baseline.

    Such surges are typical of bust-out fraud. Weeks start on Monday. The baseline is the mean of
    the preceding ``history_weeks``, including weeks without sales but excluding those before the
    merchant's first sale. A merchant with no sales in that window has no baseline. Refunds and
    rows without a timestamp are excluded.
    """
    weekly_sales = (
        filter_timestamped(_filter_valid_sales(silver))
        .groupBy("merchant", trunc(col(TIME).cast("date"), "week").alias("week_start"))
        .agg(*transaction_count_aggs(), F.sum("amt").alias("turnover"))
    )
    epoch_day = unix_date("week_start")
    merchant_window = Window.partitionBy("merchant").orderBy(epoch_day)
    baseline_weeks = least(
        (epoch_day - F.min(epoch_day).over(merchant_window)) / 7, lit(history_weeks)
    )
    prior_turnover = F.sum("turnover").over(
        merchant_window.rangeBetween(-7 * history_weeks, -1)
    )
    return (
        weekly_sales.withColumn(
            "usual_turnover", try_divide(prior_turnover, baseline_weeks)
        )
        .withColumn("surge", try_divide("turnover", "usual_turnover"))
        .filter(
            (F.round("surge", 9) >= factor) & (col("transactions") >= min_transactions)
        )
    )
