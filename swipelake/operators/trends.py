"""Daily fraud trends. Windows run over daily aggregates, so the date range bounds their size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from swipelake.functions.measures import (
    compare_fraud_rate,
    fraud_amount,
    transaction_count_aggs,
)
from swipelake.operators.features import filter_timestamped
from swipelake.schema import TIME


def _daily_totals(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    day = col(TIME).cast("date").alias("transaction_date")
    return df.groupBy(key, day).agg(*transaction_count_aggs(), *extra_aggs)


def _day_range_window(key: str, start_offset: int, end_offset: int) -> WindowSpec:
    """Return a range window in calendar days from the row's date, counting days with no rows."""
    window = Window.partitionBy(key).orderBy(unix_date("transaction_date"))
    return window.rangeBetween(start_offset, end_offset)


def daily_trend(silver: DataFrame) -> DataFrame:
    """Compute daily totals per category, with the current and previous rolling 7-day fraud rates."""

    def rolling_rate(start_offset: int, end_offset: int) -> Column:
        window = _day_range_window("category", start_offset, end_offset)
        return F.sum("frauds").over(window) / F.sum("transactions").over(window)

    return _daily_totals(
        filter_timestamped(silver), "category", fraud_amount()
    ).withColumns(
        {"rate_7d": rolling_rate(-6, 0), "previous_rate_7d": rolling_rate(-13, -7)}
    )


def fraud_spikes(
    silver: DataFrame, baseline_days: int = 28, factor: float = 3, min_frauds: int = 3
) -> DataFrame:
    """Find days on which a state's fraud rate exceeded ``factor`` times its trailing baseline."""
    baseline_window = _day_range_window("state", -baseline_days, -1)
    daily_df = _daily_totals(filter_timestamped(silver, "state"), "state").withColumns(
        {
            f"baseline_{name}": F.sum(name).over(baseline_window)
            for name in ("transactions", "frauds")
        }
    )
    frauds = col("frauds")
    total = col("transactions")
    baseline_frauds = col("baseline_frauds")
    baseline_total = col("baseline_transactions")
    exceeds_threshold = compare_fraud_rate(factor, baseline_frauds, baseline_total) > 0
    return daily_df.filter((frauds >= min_frauds) & exceeds_threshold).withColumn(
        "expected_frauds", total.cast("double") * baseline_frauds / baseline_total
    )
