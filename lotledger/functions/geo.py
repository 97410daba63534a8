"""Geospatial functions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def to_ecef(lat: Column, lon: Column) -> list[Column]:
    """Convert a position to ECEF `x`, `y` and `z` in metres, which are continuous at the poles and the antimeridian."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return [
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat_rad)).alias("z"),
    ]


def great_circle_m(here: Column, there: Column) -> Column:
    """Return the haversine distance in metres between two structs with `lat` and `lon` in degrees."""
    sin_half_dlat, sin_half_dlon = (
        F.sin(F.radians(there[axis] - here[axis]) / 2) for axis in ("lat", "lon")
    )
    cos_lat_product = F.cos(F.radians(here["lat"])) * F.cos(F.radians(there["lat"]))
    haversine = sin_half_dlat * sin_half_dlat + cos_lat_product * (
        sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0))))
