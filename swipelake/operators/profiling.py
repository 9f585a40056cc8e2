"""Column profiling of the exports and drift analysis between periods."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    ln,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
)

from swipelake.functions.inference import STORAGE_TYPES
from swipelake.functions.measures import finite_or_null, is_fraud, sum_or_zero
from swipelake.operators.marts import MART_KEYS, mart_total, explode_by_mart
from swipelake.schema import quote_identifier

# Values are grouped in one column per type, so that longs and doubles keep full precision.
_VALUE_COLUMN_TYPES = {"whole": "bigint", "real": "double", "text": "string"}


def _get_value_column(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return "whole"
    return "real" if isinstance(field.dataType, (DoubleType, FloatType)) else "text"


def _value_counts(df: DataFrame) -> DataFrame:
    """Count each value per column, adding a zero-count row so that every column is listed."""
    value_structs = [
        struct(
            lit(field.name).alias("column_name"),
            *(
                (
                    col(quote_identifier(field.name))
                    if value_column == _get_value_column(field)
                    else lit(None)
                )
                .cast(data_type)
                .alias(value_column)
                for value_column, data_type in _VALUE_COLUMN_TYPES.items()
            ),
        )
        for field in df.schema
    ]
    counts = (
        df.select(inline(array(*value_structs)))
        .groupBy("column_name", *_VALUE_COLUMN_TYPES)
        .count()
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("count")
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def profile_columns(
    splits: Mapping[str, DataFrame], identifiers: Collection[str] = ("cc_num",)
) -> DataFrame:
    """Compute null count, exact distinct count, top frequency, range and max length per column.

    Each table is scanned once. Min and max are omitted for numeric ``identifiers``, as they would
    expose two real values.
    """
    counts = reduce(
        DataFrame.unionByName,
        (
            _value_counts(df).withColumn("split", lit(name))
            for name, df in splits.items()
        ),
    )
    is_null = col("whole").isNull() & col("real").isNull() & col("text").isNull()
    numeric_value = when(
        ~col("column_name").isin(*identifiers),
        coalesce(finite_or_null("real"), "whole"),
    )
    return counts.groupBy("split", "column_name").agg(
        F.sum("count").alias("row_count"),
        sum_or_zero(when(is_null, col("count"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(when(is_null, 0).otherwise(col("count"))).alias("top_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.max(length("text")).alias("max_length"),
    )


def profile_splits(bronze: DataFrame) -> DataFrame:
    """Report each column's type, counts and numeric range per ``split``, for any schema."""
    type_names = {storage_type: name for name, storage_type in STORAGE_TYPES.items()}
    value_structs = []
    for field in bronze.drop("split").schema:
        value = col(quote_identifier(field.name))
        data_type = field.dataType.simpleString()
        numeric_value = value if isinstance(field.dataType, NumericType) else lit(None)
        value_structs.append(
            struct(
                lit(field.name).alias("column_name"),
                lit(type_names.get(data_type, data_type)).alias("stored_type"),
                # Adding zero normalizes -0.0 to 0.0.
                (value + 0.0 if data_type == "double" else value)
                .cast("string")
                .alias("text"),
                numeric_value.cast("double").alias("number"),
            )
        )
    return (
        bronze.select("split", inline(array(*value_structs)))
        .groupBy("split", "column_name", "stored_type")
        .agg(
            count("*").alias("row_count"),
            count("text").alias("filled_values"),
            count_distinct("text").alias("distinct_values"),
            F.min(finite_or_null("number")).alias("min_value"),
            F.max(finite_or_null("number")).alias("max_value"),
        )
    )


def _join_period_counts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count rows and frauds per mart group for the train and test periods."""
    is_test = col("is_test")
    return (
        explode_by_mart(train, "is_fraud")
        .withColumn("is_test", lit(False))
        .unionByName(explode_by_mart(test, "is_fraud").withColumn("is_test", lit(True)))
        .groupBy(*MART_KEYS)
        .agg(
            count_if(~is_test).alias("train_rows"),
            count_if(is_test).alias("test_rows"),
            count_if(~is_test & is_fraud()).alias("train_frauds"),
            count_if(is_test & is_fraud()).alias("test_frauds"),
        )
    )


def _smoothed_shares(smoothing: float) -> dict[str, Column]:
    """Return each group's share of its mart per period, with additive ``smoothing``."""
    smoothed_counts = {
        period: col(f"{period}_rows") + smoothing for period in ("train", "test")
    }
    return {
        f"{period}_share": try_divide(row_count, mart_total(row_count))
        for period, row_count in smoothed_counts.items()
    }


def split_drift(train: DataFrame, test: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Compute each mart group's share in both periods and each mart's population stability index.

    ``smoothing`` is added to every row count to keep ``psi`` finite if a period lacks a group.
    """
    train_share = col("train_share")
    test_share = col("test_share")
    return (
        _join_period_counts(train, test)
        .drop("train_frauds", "test_frauds")
        .withColumns(_smoothed_shares(smoothing))
        .withColumn(
            "psi", mart_total((test_share - train_share) * ln(test_share / train_share))
        )
    )


def rate_change_attribution(train: DataFrame, test: DataFrame) -> DataFrame:
    """Decompose the change in overall fraud rate between two periods (Kitagawa, 1955).

    A group's ``mix_effect`` comes from the change in its share of transactions, and its
    ``rate_effect`` from the change in its own fraud rate. Within each mart the effects sum to the
    overall change. A group present in only one period is attributed entirely to mix.
    """
    rates = {
        f"{period}_rate": try_divide(f"{period}_frauds", f"{period}_rows")
        for period in ("train", "test")
    }
    train_share = col("train_share")
    test_share = col("test_share")
    train_rate = coalesce(*rates)
    test_rate = coalesce(*reversed(rates))
    return (
        _join_period_counts(train, test)
        .withColumns(_smoothed_shares(smoothing=0) | rates)
        .select(
            *MART_KEYS,
            train_share,
            test_share,
            *rates,
            ((test_share - train_share) * (train_rate + test_rate) / 2).alias(
                "mix_effect"
            ),
            ((test_rate - train_rate) * (train_share + test_share) / 2).alias(
                "rate_effect"
            ),
        )
    )
