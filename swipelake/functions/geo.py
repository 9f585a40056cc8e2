"""Geospatial expressions for latitude and longitude coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, greatest, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0

Position = tuple[Column, Column]


def great_circle_km(
    start: Position, end: Position, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Return the haversine distance in km between two (latitude, longitude) positions.

    The result is null if any coordinate is null, and NaN if any is not finite.
    """
    hav_lat, hav_lon = (_haversine(dest - origin) for origin, dest in zip(start, end))
    hav_angle = hav_lat + cos(radians(start[0])) * cos(radians(end[0])) * hav_lon
    # Floating-point error can push the value just outside 0..1, most often at antipodes.
    complement = greatest(1 - hav_angle, lit(0.0))
    return 2 * radius_km * atan2(sqrt(F.abs(hav_angle)), sqrt(complement))


def _haversine(degrees: Column) -> Column:
    return sin(radians(degrees) / 2) ** 2


def is_on_globe(position: Position) -> Column:
    """Check that both coordinates are in range. NaN gives false and a missing value gives null."""
    latitude, longitude = position
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def home_position() -> Position:
    """Return the cardholder's home coordinates for a transaction."""
    return col("lat"), col("long")


def purchase_position() -> Position:
    """Return the merchant's coordinates for a transaction."""
    return col("merch_lat"), col("merch_long")
