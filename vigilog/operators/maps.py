"""Build the tables for the attack maps, which show the source and destination of each record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.encoding import map_values
from vigilog.functions.locations import great_circle_km
from vigilog.operators.geocode import geocode
from vigilog.operators.geoip import RangeIndex, locate_roles, role_column_names
from vigilog.relational.columns import explode_variants
from vigilog.relational.lookup import LookupTable

ENDPOINT_ROLES = ("source", "destination")

# Marker styles by attack type.
MARKER_COLORS = {"Malware": "red", "DDoS": "green", "Intrusion": "blue"}
MARKER_SYMBOLS = {
    "Malware": "triangle-down",
    "DDoS": "diamond-dot",
    "Intrusion": "circle-dot",
}
DEFAULT_COLOR = "white"


def locate_endpoints(log: DataFrame, index: RangeIndex) -> DataFrame:
    """Build the location table with each record's endpoint locations, addresses and attack type."""
    return locate_roles(log, index, ENDPOINT_ROLES).select(
        "row_id",
        *role_column_names("source"),
        *role_column_names("destination"),
        "source_ip",
        "destination_ip",
        "attack_type",
    )


def _unpivot_endpoints(locations: DataFrame) -> DataFrame:
    """Unpivot to one row per record and endpoint, dropping records with a null attack type."""
    endpoints = explode_variants(
        {"ip_role": role, "lat": F.col(f"{role}_lat"), "lon": F.col(f"{role}_lon")}
        for role in ENDPOINT_ROLES
    )
    return locations.dropna(subset="attack_type").select(
        "row_id", "attack_type", endpoints
    )


def _has_coordinates() -> Column:
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()


def _marker_columns() -> list[Column]:
    attack_type = F.col("attack_type")
    return [
        map_values(attack_type, MARKER_COLORS, DEFAULT_COLOR).alias("color"),
        map_values(attack_type, MARKER_SYMBOLS).alias("symbol"),
    ]


def map_points(locations: DataFrame) -> DataFrame:
    """Return one marker per record and endpoint that has both coordinates."""
    points = _unpivot_endpoints(locations).where(_has_coordinates())
    return points.select(
        "row_id", "ip_role", "attack_type", "lat", "lon", *_marker_columns()
    )


def map_layers(locations: DataFrame) -> DataFrame:
    """Return the marker style, counts and bounding box per endpoint role and attack type."""
    bounds = (
        agg_func(F.when(_has_coordinates(), F.col(axis))).alias(f"{name}_{axis}")
        for axis in ("lat", "lon")
        for name, agg_func in (("min", F.min), ("max", F.max))
    )
    return (
        _unpivot_endpoints(locations)
        .groupBy("ip_role", "attack_type")
        .agg(
            *_marker_columns(),
            F.count("*").alias("n_records"),
            F.count_if(_has_coordinates()).alias("n_points"),
            *bounds,
        )
    )


def build_density_grid(
    log: DataFrame, index: RangeIndex, cell_degrees: float = 1.0
) -> DataFrame:
    """Count records and distinct addresses per endpoint role, attack type and grid cell.

    A cell's index is the coordinates of its south-west corner divided by ``cell_degrees``.
    """
    cells = (
        F.floor(F.col(axis) / cell_degrees).cast("int").alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    )
    endpoints = explode_variants(
        {"ip_role": role, "address": F.col(f"{role}_ip")} for role in ENDPOINT_ROLES
    )
    addresses = log.select("attack_type", endpoints).dropna()
    counts = addresses.groupBy("ip_role", "attack_type", "address").count()
    return (
        index.locate(counts, "address", ["lat", "lon"])
        .where(_has_coordinates())
        .groupBy("ip_role", "attack_type", *cells)
        .agg(F.sum("count").alias("n"), F.count("*").alias("n_addresses"))
    )


def compute_claimed_location_distance(
    log: DataFrame, names: LookupTable, index: RangeIndex
) -> DataFrame:
    """Compute the distance between each record's claimed city and its source IP location."""
    located = locate_roles(
        geocode(log, names), index, ["source"], ["lat", "lon", "country"]
    )
    coordinates = ["geo_lat", "geo_lon", "source_lat", "source_lon"]
    return located.select(
        "row_id",
        *coordinates,
        "source_country",
        great_circle_km(*map(F.col, coordinates)).alias("distance_km"),
        F.col("proxy_ip").isNotNull().alias("via_proxy"),
    )
