"""Transaction type casting, validation and deduplication. Only the scorecard needs features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from swipelake.functions.clock import month_label
from swipelake.functions.geo import home_position, is_on_globe, purchase_position
from swipelake.functions.measures import (
    is_finite,
    is_labelled,
    sum_or_zero,
    transaction_count_aggs,
)
from swipelake.functions.parsing import column_as
from swipelake.scaling.hints import evaluate_once
from swipelake.schema import REQUIRED_COLUMNS, TIME, TYPED_COLUMNS

# Rows that match on these columns are duplicates of the same transaction.
TRANSACTION_NATURAL_KEY = ("cc_num", "trans_date_trans_time", "merchant", "amt")

_COLLISION_BITS = 8


def standardize_types(export: DataFrame) -> DataFrame:
    """Cast known columns to their declared types; all others pass through.

    Values that fail to cast become null and are counted per row in ``failed_values``.
    Raises ValueError if a column required by the features or marts is missing.
    """
    input_columns = set(export.columns)
    missing = [name for name in REQUIRED_COLUMNS if name not in input_columns]
    if missing:
        raise ValueError(f"the export lacks required columns: {', '.join(missing)}")
    cast_columns = {
        name: column_as(export, name, data_type)
        for name, data_type in TYPED_COLUMNS.items()
        if name in input_columns
    }
    non_null_count = sum(col(name).isNotNull().cast("int") for name in cast_columns)
    typed = export.withColumns({"failed_values": non_null_count, **cast_columns})
    return evaluate_once(typed, *cast_columns).withColumn(
        "failed_values", col("failed_values") - non_null_count
    )


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid transaction must meet, keyed by failure reason."""
    time, birth_date = col("_time"), col("_born")
    return {
        "time": time.isNotNull(),
        "amount": is_finite("amt") & (col("amt") >= 0),
        "label": is_labelled(),
        "coordinates": is_on_globe(home_position()) & is_on_globe(purchase_position()),
        "dob": birth_date <= coalesce(time.cast("date"), birth_date),
    }


def with_failure_reasons(transactions: DataFrame) -> DataFrame:
    """Append ``reasons``: the names of all failed rules, comma-separated; empty for a valid row."""
    parsed = transactions.withColumns(
        {
            "_time": column_as(transactions, "trans_date_trans_time", "timestamp_ntz"),
            "_born": column_as(transactions, "dob", "date"),
        }
    )
    failed_rules = [
        when(~condition.eqNullSafe(True), name)
        for name, condition in _validation_rules().items()
    ]
    return parsed.withColumn("reasons", concat_ws(",", *failed_rules)).drop(
        "_time", "_born"
    )


def validate(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split transactions into valid rows and rejected rows with their ``reasons``."""
    validated = evaluate_once(with_failure_reasons(transactions), "reasons")
    is_valid = col("reasons") == ""
    return validated.filter(is_valid).drop("reasons"), validated.filter(~is_valid)


def build_quality_scorecard(silver: DataFrame) -> DataFrame:
    """Count failures per month and validation rule to reveal declining data quality.

    ``sole_breaches`` counts the rows that fail only this rule, and ``frauds_affected`` counts
    the frauds among all rows that fail it. Rows with a null timestamp are reported under the month
    ``unknown``.
    """
    month = coalesce(month_label(col(TIME)), lit("unknown")).alias("transaction_month")
    rule = col("rule_name")
    total = col("transactions")
    fails_rule = array_contains(split("reasons", ","), rule)
    failure_count = sum_or_zero(when(fails_rule, total))
    return (
        with_failure_reasons(silver)
        .groupBy(month, "reasons")
        .agg(*transaction_count_aggs())
        .withColumn("rule_name", explode(lit(list(_validation_rules()))))
        .groupBy("transaction_month", rule)
        .agg(
            F.sum(total).alias("transactions"),
            failure_count.alias("breaches"),
            (failure_count / F.sum(total)).alias("breach_rate"),
            sum_or_zero(when(col("reasons") == rule, total)).alias("sole_breaches"),
            sum_or_zero(when(fails_rule, col("frauds"))).alias("frauds_affected"),
        )
    )


def deduplicate(
    transactions: DataFrame,
    keys: Sequence[str] = TRANSACTION_NATURAL_KEY,
    first_by: Column | str = "trans_id",
) -> DataFrame:
    """Keep the first row of each group of duplicates, and append the group size as ``copies``.

    Keys are compared null-safely. Rows sort by ``first_by`` with nulls last, and ties go to the
    lowest values, so the result never depends on input order. Unlike a ranking window, partial
    aggregation merges duplicates before the shuffle, so a heavily duplicated transaction does not
    cause skew.
    """
    if isinstance(first_by, str):
        first_by = col(first_by) if first_by in transactions.columns else lit(0)
    sort_key = struct(first_by.isNull(), first_by, struct("*").alias("row"))
    # Whole rows use sort-based aggregation; a leading hash key avoids most string comparisons.
    return (
        transactions.groupBy(xxhash64(*keys), *keys)
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .select("first.row.*", "copies")
    )


def assign_ids(
    transactions: DataFrame, keys: Sequence[str] = TRANSACTION_NATURAL_KEY
) -> DataFrame:
    """Assign a new, unique surrogate ``trans_id``. The input must already be unique on ``keys``.

    The ID is a hash of the keys, so it is stable across exports. Its lowest bits hold a sequence
    number that resolves rare hash collisions.
    """
    hash_prefix = shiftleft(
        shiftrightunsigned(xxhash64(*keys), _COLLISION_BITS + 1), _COLLISION_BITS
    )
    collision_index = (
        row_number().over(Window.partitionBy(hash_prefix).orderBy(*keys)) - 1
    )
    return transactions.drop("trans_id").select(
        (hash_prefix + collision_index).alias("trans_id"), "*"
    )


def require_ids(transactions: DataFrame) -> DataFrame:
    """Return the input, or raise ValueError if it comes from an export without ``trans_id``."""
    if "trans_id" in transactions.columns:
        if (
            not transactions.filter("trans_id IS NOT NULL").isEmpty()
            or transactions.isEmpty()
        ):
            return transactions
    raise ValueError(
        "this job needs trans_id; the job refresh-without-ids gives rows one"
    )
