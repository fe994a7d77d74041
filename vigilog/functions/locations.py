"""Parsing of reported ``City, State`` locations, and spherical geometry helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_SEPARATOR = ", "


def city_token(location: Column) -> Column:
    """Return the untrimmed text before the first ``", "``, or the whole string if there is none."""
    return F.substring_index(location, _SEPARATOR, 1)


def has_two_pieces(location: Column) -> Column:
    """Check whether the location contains exactly one ``", "`` separator."""
    return location.contains(_SEPARATOR) & (
        F.substring_index(location, _SEPARATOR, 2) == location
    )


def split_location(location: Column) -> tuple[Column, Column]:
    """Split a location into city and state. Both are null unless it has exactly two parts."""
    is_valid = has_two_pieces(location)
    state = F.substring_index(location, _SEPARATOR, -1)
    return F.when(is_valid, city_token(location)), F.when(is_valid, state)


def normalize_region_code(code: Column) -> Column:
    """Remove float formatting (``07.0`` becomes ``07``) and replace null with an empty string."""
    return F.replace(F.coalesce(code, F.lit("")), F.lit(".0"), F.lit(""))


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km between points in degrees; null if any input is null."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # Floating-point error can push the value slightly above 1 for antipodal points.
    clamped = F.when(haversine > 1, 1.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Cartesian (x, y, z) coordinates on the unit sphere."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
