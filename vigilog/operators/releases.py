"""Point-in-time IP geolocation using the database release in effect at each event's time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vigilog.functions.times import parse_timestamp
from vigilog.operators import networks
from vigilog.operators.geoip import (
    RangeIndex,
    unpivot_addresses,
    locate_roles,
    pivot_by_role,
    role_column_names,
)
from vigilog.relational.columns import compute_once, union_by_name
from vigilog.relational.lookup import LookupTable
from vigilog.relational.ranking import deduplicate_by_key
from vigilog.schemas import ADDRESS_COLUMNS, ADDRESS_ROLES, IP_RANGES, LOCATION_FIELDS
from vigilog.workspace import materialize

# The tables in which a release can be stored.
ARCHIVE = "ip_range_archive"
RANGES = "ip_ranges"
BLOCKS = "ip_blocks"
# Release dates are inlined in the query plan. This limit covers over ten years of daily releases.
MAX_RELEASES = 4096

_VERSION_COLUMNS = ["stored_in", "archived_as"]


@dataclass(frozen=True)
class ReleaseHistory:
    """The effective date of each release, and the three tables that store release data."""

    calendar: DataFrame
    archive: DataFrame
    ranges: DataFrame
    blocks: DataFrame


def locate_as_of(log: DataFrame, releases: ReleaseHistory) -> DataFrame:
    """Return each record's ``event_time``, effective ``release_id`` and geolocated addresses.

    If releases share a start time, the highest ID is used. The location is null if the timestamp
    or release is missing, or the release lacks the address; there is no fallback to other releases.
    """
    with_event_time = compute_once(log, event_time=parse_timestamp(F.col("ts")))
    with_release = compute_once(
        with_event_time,
        release=_release_as_of(_collect_effective_releases(releases.calendar)),
    ).select("row_id", "event_time", "release.*", *ADDRESS_COLUMNS)
    # Only the archive table stores multiple releases.
    archived_as = F.when(F.col("stored_in") == ARCHIVE, F.col("release_id")).otherwise(
        0
    )
    located = locate_roles(
        with_release.withColumn("archived_as", archived_as), _build_ipv4_index(releases)
    )

    location_columns = [
        name for role in ADDRESS_ROLES for name in role_column_names(role)
    ]
    ipv6_locations = _locate_ipv6(
        with_release.where(F.col("stored_in") == BLOCKS), releases.blocks
    )
    return (
        LookupTable.stored(
            ipv6_locations.select("row_id", F.struct(*location_columns).alias("ipv6"))
        )
        .attach(located, ["row_id"])
        .withColumns(
            {name: F.coalesce(name, f"ipv6.{name}") for name in location_columns}
        )
        .drop("ipv6", *_VERSION_COLUMNS)
    )


def _collect_effective_releases(calendar: DataFrame) -> list[Row]:
    """Collect the effective release for each start time, in chronological order.

    ``start`` is a string to avoid conversion to Python's local time zone.
    """
    deduplicated = deduplicate_by_key(
        calendar.dropna(), ["valid_from"], [F.desc("release_id")]
    )
    ordered = deduplicated.orderBy("valid_from").withColumn(
        "start", F.col("valid_from").cast("string")
    )
    effective_releases = ordered.head(MAX_RELEASES + 1)
    if len(effective_releases) > MAX_RELEASES:
        raise ValueError(
            f"more than {MAX_RELEASES} releases; locate the log period by period"
        )
    return effective_releases


def _release_as_of(releases: Sequence[Row]) -> Column:
    """Look up ``release_id`` and ``stored_in`` at ``event_time`` by binary search, with no join."""
    if not releases:
        return F.lit(None).cast("struct<release_id: long, stored_in: string>")
    mid = len(releases) // 2
    mid_release = releases[mid]
    has_started = F.col("event_time") >= F.lit(mid_release.start).cast("timestamp_ntz")
    if mid:
        earlier = _release_as_of(releases[:mid])
        later = _release_as_of(releases[mid:])
        return F.when(has_started, later).otherwise(earlier)
    release_id = F.lit(mid_release.release_id).cast("long").alias("release_id")
    return F.when(
        has_started,
        F.struct(release_id, F.lit(mid_release.stored_in).alias("stored_in")),
    )


def _build_ipv4_index(releases: ReleaseHistory) -> RangeIndex:
    """Build a single range index over all releases, flattening CIDR blocks to ranges."""
    sources = (
        (ARCHIVE, releases.archive, F.col("release_id")),
        (RANGES, releases.ranges, F.lit(0)),
        (BLOCKS, materialize(networks.blocks_to_ranges(releases.blocks)), F.lit(0)),
    )
    ranges = union_by_name(
        table.select(
            F.lit(name).alias("stored_in"), key.alias("archived_as"), *IP_RANGES.names
        )
        for name, table, key in sources
    )
    return RangeIndex(ranges, _VERSION_COLUMNS)


def _locate_ipv6(log: DataFrame, blocks: DataFrame) -> DataFrame:
    """Geolocate records with possible IPv6 addresses; their other addresses get null locations."""
    addresses = materialize(
        unpivot_addresses(log, ADDRESS_ROLES).where(F.col("address").contains(":"))
    )
    locations = networks.locate_in_networks(
        addresses.select("address").distinct(),
        blocks.where(F.col("network").contains(":")),
    )
    lookup = LookupTable.stored(locations.select("address", *LOCATION_FIELDS))
    located = lookup.attach(addresses, ["address"], spread_by=["row_id"])
    return pivot_by_role(located, ADDRESS_ROLES, LOCATION_FIELDS)
