"""Tests for dense IP range lookups, point-in-time GeoIP lookups and nearest-place search."""

import ipaddress
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    make_df,
    run_sql,
    settings,
    read_table_rows,
    to_sorted_tuples,
)
from vigilog import schemas
from vigilog.operators.geoip import MAX_STARTS_PER_BUCKET, RangeIndex
from vigilog.operators.nearest import find_nearest_places
from vigilog.queries import addresses
from vigilog.queries._shared_sql import TIMED_LOG
from vigilog.relational.lookup import BROADCAST_BYTES_CONF


def test_bucket_size_is_bounded_with_mixed_narrow_and_wide_ranges(spark):
    narrow_ranges = [(2 * n + 5, 2 * n + 5 + n % 2) for n in range(30_000)]
    wide_ranges = [(n << 24, ((n + 1) << 24) - 1) for n in range(1, 200)]
    bounds = [*narrow_ranges, (60_010, (1 << 24) - 9), *wide_ranges]
    rows = [
        {"ip_start": start, "ip_end": end, "city": str(start)} for start, end in bounds
    ]
    index = RangeIndex(make_df(spark, schemas.IP_RANGES, rows))
    bucket_stats = (
        index.copies.groupBy("bucket")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert bucket_stats[0] <= MAX_STARTS_PER_BUCKET + 1 and bucket_stats[1] < 5 * len(
        bounds
    )

    rng = random.Random(0)
    ip_numbers = [
        *range(59_990, 60_020),
        *(rng.getrandbits(rng.randint(1, 32)) for _ in range(300)),
    ]
    ips_df = make_df(
        spark,
        "n long, ip string",
        [(n, str(ipaddress.ip_address(n))) for n in ip_numbers],
    )
    expected = [
        (n, next((str(a) for a, b in bounds if a <= n <= b), None)) for n in ip_numbers
    ]
    assert_same_rows(index.locate(ips_df, "ip", ["city"]).drop("ip"), expected)


def test_broadcast_size_counts_only_selected_fields(spark):
    rows = [
        {"ip_start": n, "ip_end": n, "country": "A", "city": "x" * 1000}
        for n in range(100)
    ]
    index = RangeIndex(make_df(spark, schemas.IP_RANGES, rows))
    with settings(spark, {BROADCAST_BYTES_CONF: 20_000}):
        assert index.fits_broadcast(["country"]) and not index.fits_broadcast()


def _entries_by_release(data_dir):
    """Map each release id to its (IP version, start, end, location) entries, narrowest first."""

    def to_entry(row):
        network = ipaddress.ip_network(row["network"]) if "network" in row else None
        bounds = (
            (network[0], network[-1]) if network else (row["ip_start"], row["ip_end"])
        )
        location = [row[field] for field in schemas.LOCATION_FIELDS]
        return network.version if network else 4, *map(int, bounds), location

    by_release = {}
    for release in read_table_rows(data_dir, "ip_releases"):
        release_id, rows = release["release_id"], read_table_rows(
            data_dir, release["stored_in"]
        )
        entries = [
            to_entry(row)
            for row in rows
            if row.get("release_id", release_id) == release_id
        ]
        by_release[release_id] = sorted(entries, key=lambda entry: entry[2] - entry[1])
    return by_release


def _lookup_location(ip, entries):
    try:
        address = ipaddress.ip_address(ip)
    except ValueError:
        return [None] * 4
    is_supported = address.version == 4 or not set(ip) & set(".%")
    matches = (
        location
        for version, start, end, location in entries
        if is_supported and version == address.version and start <= int(address) <= end
    )
    return next(matches, [None] * 4)


@pytest.mark.parametrize(
    ("folder", "shuffled"),
    [
        ("tiny_dir", False),
        ("awkward_dir", False),
        ("awkward_dir", True),
        ("empty_dir", False),
    ],
)
def test_address_lookup_uses_release_valid_at_event_time(
    spark, request, folder, shuffled
):
    data_dir = request.getfixturevalue(folder)
    if shuffled:
        request.getfixturevalue("without_broadcasts")
    entries = _entries_by_release(data_dir)
    expected = []
    release_starts = [
        (r["valid_from"], r["release_id"])
        for r in read_table_rows(data_dir, "ip_releases")
    ]
    records_sql = f"SELECT row_id, event_time, source_ip, destination_ip, proxy_ip FROM ({TIMED_LOG})"
    for row_id, event_time, *ips in run_sql(records_sql, data_dir)[1]:
        candidates = [
            start
            for start in release_starts
            if event_time and start[0] and start[0] <= event_time
        ]
        release_id = max(candidates)[1] if candidates else None
        ip_locations = [
            [ip, *_lookup_location(ip, entries.get(release_id, []))] for ip in ips
        ]
        expected.append(sum(ip_locations, [row_id, event_time, release_id]))
    assert_same_rows(addresses.address_history(spark, data_dir), expected)


def _distance_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


@pytest.mark.parametrize("max_km", [0, 50, 30_000])
def test_finds_nearest_place_near_pole_and_antimeridian(spark, max_km):
    rng = random.Random(1)

    def generate_points(n):
        prime_meridian = [
            (rng.uniform(-3, 3), rng.uniform(177, 183) % 360 - 180) for _ in range(n)
        ]
        antimeridian = [(lat, (lon + 360) % 360 - 180) for lat, lon in prime_meridian]
        return [
            *prime_meridian,
            *antimeridian,
            *((rng.uniform(87, 90), rng.uniform(-180, 180)) for _ in range(n)),
        ]

    place_coords = [
        (20.0, 10.25),
        (20.0, 9.75),
        (5.0, 5.0),
        (5.0, 5.0),
        *generate_points(80),
    ]
    points = [
        (20.0, 10.0),
        (5.0, 5.0),
        (90.0, 0.0),
        (0.0, 180.0),
        (-60.0, 1.0),
        *generate_points(150),
    ]
    places_df = make_df(
        spark,
        "geonameid long, name string, state string, lat double, lon double",
        [(n, "place", None, *coords) for n, coords in enumerate(place_coords)],
    )
    result_df = find_nearest_places(
        make_df(spark, "lat double, lon double", points), places_df, max_km
    )

    nearest = {
        point: min(
            (round(_distance_km(point, coords), 9), n)
            for n, coords in enumerate(place_coords)
        )
        for point in points
    }
    expected = [(*point, n) for point, (km, n) in nearest.items() if km <= max_km]
    assert sorted(to_sorted_tuples(result_df, "lat", "lon", "geonameid")) == sorted(
        expected
    )
