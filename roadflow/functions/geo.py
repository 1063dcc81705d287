"""Geospatial expressions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.columns import ColumnOrName, column

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are within their valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def distance_m(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(column(lat_b) - column(lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(column(lon_b) - column(lon_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_ecef() -> dict[str, Column]:
    """Return ECEF ``x``, ``y`` and ``z`` in metres, which are continuous across the poles and the antimeridian."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": EARTH_RADIUS_M * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_M * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_M * F.sin(latitude),
    }
