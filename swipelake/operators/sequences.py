"""Patterns across consecutive purchases on the same card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when

from swipelake.functions.bands import Bands
from swipelake.functions.clock import SECONDS_PER_HOUR, seconds_between
from swipelake.functions.geo import great_circle_km, is_on_globe, purchase_position
from swipelake.functions.measures import is_finite
from swipelake.operators.features import filter_timestamped
from swipelake.operators.marts import fraud_summary
from swipelake.scaling.hints import evaluate_once
from swipelake.scaling.ordered import LastBefore, MaxBefore, OrderedRows, SumBefore
from swipelake.schema import TIME

# Bands for the time since a card's previous purchase, in seconds.
IDLE_TIME_BANDS = Bands(
    edges=(60, 3600, 86_400, 7 * 86_400, 30 * 86_400),
    labels=("<1min", "1min-1h", "1h-1d", "1d-7d", "7d-30d", "30d+"),
    null_label="first purchase",
)


def impossible_travel(
    silver: DataFrame, min_distance_km: float = 200.0, max_speed_kmh: float = 900.0
) -> DataFrame:
    """Find purchases that imply an impossible travel speed from the card's previous purchase.

    Distant purchases with the same timestamp also qualify, and have a null speed.
    """
    geolocated = filter_timestamped(
        silver.filter(is_on_globe(purchase_position())), "cc_num"
    )
    purchase_columns = ("trans_id", TIME, "merch_lat", "merch_long")
    ordered = OrderedRows.of(
        geolocated.select("cc_num", *purchase_columns), ["cc_num"], [TIME, "trans_id"]
    )
    previous = col("previous")
    origin = previous["merch_lat"], previous["merch_long"]
    purchase_pairs = ordered.accumulate(
        previous=LastBefore(struct(*purchase_columns))
    ).rows.select(
        "trans_id",
        previous["trans_id"].alias("previous_trans_id"),
        "cc_num",
        great_circle_km(origin, purchase_position()).alias("distance_km"),
        seconds_between(previous[TIME], col(TIME)).alias("elapsed_seconds"),
    )
    elapsed_hours = col("elapsed_seconds") / SECONDS_PER_HOUR
    return (
        evaluate_once(purchase_pairs, "distance_km")
        .filter(col("distance_km") >= min_distance_km)
        .withColumn("speed_kmh", try_divide("distance_km", elapsed_hours))
        .filter((elapsed_hours == 0) | (col("speed_kmh") > max_speed_kmh))
    )


def repeat_charges(silver: DataFrame, max_gap_seconds: float = 300.0) -> DataFrame:
    """Find likely duplicate charges: same card, merchant and positive amount in quick succession.

    Charges belong to one sequence while each is within ``max_gap_seconds`` of the previous one.
    Every repeat is returned with the ID of the first charge in its sequence.
    """
    charge_keys = ("cc_num", "merchant", "amt")
    charges = filter_timestamped(
        silver.filter(is_finite("amt") & (col("amt") > 0)), "cc_num", "merchant"
    )
    gap = seconds_between(col("last_time"), col(TIME))
    is_repeat = coalesce(gap <= max_gap_seconds, lit(False))
    sequences = (
        OrderedRows.of(
            charges.select(*charge_keys, TIME, "trans_id"),
            charge_keys,
            [TIME, "trans_id"],
        )
        .accumulate(last_time=MaxBefore(TIME), position=SumBefore(lit(1)))
        .stored()
        .accumulate(first=LastBefore(when(~is_repeat, struct("trans_id", "position"))))
    )
    return sequences.rows.filter(is_repeat).select(
        "trans_id",
        col("first.trans_id").alias("first_trans_id"),
        (col("position") - col("first.position")).cast("int").alias("repeat_no"),
        gap.alias("gap_seconds"),
        *charge_keys,
    )


def aggregate_by_idle_time(
    silver: DataFrame, bands: Bands = IDLE_TIME_BANDS
) -> DataFrame:
    """Aggregate the mart measures by the time since the card's previous purchase."""
    purchases = filter_timestamped(silver, "cc_num").select(
        "cc_num", TIME, "trans_id", "is_fraud"
    )
    ordered = OrderedRows.of(purchases, ["cc_num"], [TIME, "trans_id"])
    with_last_time = ordered.accumulate(last_time=MaxBefore(TIME)).rows
    with_idle_time = with_last_time.withColumn(
        "idle", seconds_between(col("last_time"), col(TIME))
    )
    return fraud_summary(with_idle_time, bands.label(col("idle")).alias("idle_time"))
