"""Bronze-to-silver feature engineering, and filters based on the derived columns."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, year

from swipelake.functions.bands import AGE_GROUPS, DISTANCE_BUCKETS, Bands
from swipelake.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    home_position,
    purchase_position,
)
from swipelake.functions.measures import flag, is_finite, is_labelled
from swipelake.functions.parsing import column_as
from swipelake.scaling.hints import evaluate_once
from swipelake.schema import DISTANCE, TIME

# Start and end hours of the night period, both inclusive.
NIGHT_HOURS = (22, 5)

MODEL_FEATURES = (
    "amt",
    "transaction_hour",
    "customer_age",
    "is_night_transaction",
    DISTANCE,
)


def enrich(
    bronze: DataFrame,
    run_date: date | None = None,
    night_hours: tuple[int, int] = NIGHT_HOURS,
    earth_radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Add timestamp, hour, age, night flag and distance from home, with no filtering or shuffle.

    Age is the year of ``run_date`` (default: today) minus the birth year, ignoring birthdays.
    Unparseable timestamps and birth dates yield nulls; a null timestamp gets a night flag of 0.
    """
    run_year = (run_date or date.today()).year
    hour = F.hour(TIME)
    with_timestamp = bronze.withColumn(
        TIME, column_as(bronze, "trans_date_trans_time", "timestamp_ntz")
    )
    return with_timestamp.withColumns(
        {
            "transaction_hour": hour,
            "customer_age": run_year - year(column_as(bronze, "dob", "date")),
            "is_night_transaction": night_flag(hour, night_hours),
            DISTANCE: great_circle_km(
                home_position(), purchase_position(), earth_radius_km
            ),
        }
    )


def night_flag(hour: Column, night_hours: tuple[int, int] = NIGHT_HOURS) -> Column:
    """Return 1 if ``hour`` falls within ``night_hours`` (inclusive), otherwise 0."""
    start_hour, end_hour = night_hours
    return flag(pmod(hour - start_hour, lit(24)) <= (end_hour - start_hour) % 24)


def with_bands(
    silver: DataFrame, ages: Bands = AGE_GROUPS, distances: Bands = DISTANCE_BUCKETS
) -> DataFrame:
    """Add the ``age_group`` and ``distance_bucket`` columns unless they already exist.

    Calling this first with custom bands overrides the bands of every downstream mart.
    """
    bands = {
        "age_group": ages.label(col("customer_age")),
        "distance_bucket": distances.label(col(DISTANCE)),
    }
    existing_columns = silver.columns
    return silver.withColumns(
        {name: band for name, band in bands.items() if name not in existing_columns}
    )


def filter_timestamped(silver: DataFrame, *required_columns: str) -> DataFrame:
    """Return rows where the timestamp and all ``required_columns`` are non-null."""
    df = evaluate_once(silver, TIME)
    for name in (TIME, *required_columns):
        df = df.filter(col(name).isNotNull())
    return df


def has_model_features() -> Column:
    """Check whether all :data:`MODEL_FEATURES` are non-null and finite."""
    return reduce(operator.and_, map(is_finite, MODEL_FEATURES))


def filter_complete_rows(silver: DataFrame) -> DataFrame:
    """Return rows whose model features are all finite, casting those features to double."""
    complete = evaluate_once(silver, *MODEL_FEATURES).filter(has_model_features())
    return complete.withColumns(
        {name: col(name).cast("double") for name in MODEL_FEATURES}
    )


def training_rows(silver: DataFrame) -> DataFrame:
    """Return complete rows labelled 0 or 1, with a ``label`` column. No values are imputed."""
    labelled = silver.filter(is_labelled())
    return filter_complete_rows(labelled).withColumn(
        "label", col("is_fraud").cast("double")
    )
