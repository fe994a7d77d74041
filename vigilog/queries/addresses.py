"""Geolocation and graph queries over the IP addresses in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilog.operators import (
    components,
    geoip,
    hotspots,
    maps,
    nearest,
    networks,
    releases,
    spread,
)
from vigilog.plans import ingest, updates
from vigilog.queries.lookups import cities, place_names, range_index
from vigilog.schemas import ADDRESS_ROLES, LOCATION_FIELDS
from vigilog.sources.files import join_path
from vigilog.sources.tables import load
from vigilog.sources.versioned import SnapshotTable
from vigilog.workspace import new_scratch_path


def geolocate_ip_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each record's source, destination and proxy address."""
    located = geoip.locate_roles(
        load(spark, data_dir, "attack_log"), range_index(spark, data_dir)
    )
    fields = ["ip", *LOCATION_FIELDS]
    return located.select(
        "row_id",
        *(c for role in ADDRESS_ROLES for c in geoip.role_column_names(role, fields)),
    )


def address_city_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every address with its country, city and record count per role."""
    log = load(spark, data_dir, "attack_log")
    return geoip.build_address_directory(log, range_index(spark, data_dir))


def ip_location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report geolocation coverage per role, with the reasons for failed lookups."""
    log = load(spark, data_dir, "attack_log")
    return geoip.compute_location_coverage(log, range_index(spark, data_dir))


def geolocate_dual_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest-prefix CIDR match for every IPv4 and IPv6 address in the log."""
    addresses = geoip.distinct_addresses(load(spark, data_dir, "attack_log"))
    return networks.locate_in_networks(addresses, load(spark, data_dir, "ip_blocks"))


def ip_blocks_to_ranges(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Convert the CIDR release into disjoint IPv4 ranges and save them as a validated table."""
    folder = tables or new_scratch_path(spark, "ranges")
    return ingest.convert_cidr_blocks(
        load(spark, data_dir, "ip_blocks"), join_path(folder, "ip_ranges")
    )


def refresh_address_locations(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Save the address locations, refresh them from the newer release and flag the changes."""
    folder = tables or new_scratch_path(spark, "address-locations")
    addresses = SnapshotTable(spark, join_path(folder, "addresses"))
    if not addresses.steps():
        log = load(spark, data_dir, "attack_log")
        updates.save_address_locations(addresses, log, range_index(spark, data_dir))
    return updates.refresh_address_locations(
        addresses, load(spark, data_dir, "ip_blocks")
    )


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each record's addresses using the database release in effect at its event time."""
    table_names = ("ip_releases", releases.ARCHIVE, releases.RANGES, releases.BLOCKS)
    history = releases.ReleaseHistory(
        *(load(spark, data_dir, name) for name in table_names)
    )
    return releases.locate_as_of(load(spark, data_dir, "attack_log"), history)


def reverse_geocode_sources(
    spark: SparkSession, data_dir: str, max_km: float = nearest.MAX_DISTANCE_KM
) -> DataFrame:
    """Find the gazetteer place nearest to each source address, ignoring claimed locations."""
    log = load(spark, data_dir, "attack_log")
    index = range_index(spark, data_dir)
    return nearest.reverse_geocode_sources(log, index, cities(spark, data_dir), max_km)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map marker for every geolocated source and destination, styled by attack type."""
    log = load(spark, data_dir, "attack_log")
    return maps.map_points(maps.locate_endpoints(log, range_index(spark, data_dir)))


def map_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks per one-degree grid cell, so that a log of any size can be plotted."""
    return maps.build_density_grid(
        load(spark, data_dir, "attack_log"), range_index(spark, data_dir)
    )


def claimed_location_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each record's claimed city and its source IP location."""
    log = load(spark, data_dir, "attack_log")
    return maps.compute_claimed_location_distance(
        log, place_names(spark, data_dir), range_index(spark, data_dir)
    )


def source_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the locations of attack sources into ten hotspots."""
    log = load(spark, data_dir, "attack_log")
    points = hotspots.aggregate_source_points(log, range_index(spark, data_dir))
    return hotspots.find_hotspots(points)


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the address graph to separate unrelated campaigns."""
    return components.find_address_components(load(spark, data_dir, "attack_log"))


def attack_spread(
    spark: SparkSession, data_dir: str, compromised: str = spread.COMPROMISED_PREDICATE
) -> DataFrame:
    """Find addresses reachable from compromised sources, with earliest arrival and minimum hops."""
    return spread.trace_spread(load(spark, data_dir, "attack_log"), compromised)


def attack_routes(
    spark: SparkSession, data_dir: str, compromised: str = spread.COMPROMISED_PREDICATE
) -> DataFrame:
    """Trace the earliest route to each address: its source, previous hop and downstream count."""
    return spread.trace_routes(load(spark, data_dir, "attack_log"), compromised)
