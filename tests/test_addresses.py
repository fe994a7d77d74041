"""Test network matching, connected components and hotspots against pure Python references."""

import ipaddress
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import (
    assert_same_rows,
    make_df,
    make_attack_log,
    run_sql,
    get_shuffle_row_counts,
    read_table_rows,
    to_sorted_tuples,
)
from vigilog import schemas
from vigilog.operators import components, hotspots, networks
from vigilog.operators.geoip import RangeIndex, locate_roles
from vigilog.plans import updates
from vigilog.queries import addresses, addresses_sql
from vigilog.sources.tables import load
from vigilog.sources.versioned import SnapshotTable


def _parse_address(text):
    if text is None or "%" in text or (":" in text and "." in text):
        return None
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def _get_address_strings(record):
    return [record[f"{role}_ip"] for role in schemas.ADDRESS_ROLES]


def _longest_prefix_matches(data_dir):
    blocks = [
        (ipaddress.ip_network(row["network"]), *row.values())
        for row in read_table_rows(data_dir, "ip_blocks")
    ]
    blocks.sort(key=lambda block: -block[0].prefixlen)
    address_strings = {
        text
        for record in read_table_rows(data_dir, "attack_log")
        for text in _get_address_strings(record)
    }
    for text in address_strings - {None}:
        address = _parse_address(text)
        matches = (
            fields
            for network, *fields in blocks
            if address is not None and address in network
        )
        yield text, getattr(address, "version", None), *next(matches, [None] * 5)


def test_geolocation_uses_longest_prefix_match(spark, any_dir, either_join):
    assert_same_rows(
        addresses.geolocate_dual_stack(spark, any_dir), _longest_prefix_matches(any_dir)
    )


def test_refresh_classifies_location_changes(spark, any_dir):
    _, location_rows = run_sql(addresses_sql.ADDRESS_CITY_COUNTRY, any_dir)
    old_locations = {
        address: (country, city) for address, country, city, *_ in location_rows
    }
    expected, null_location = [], (None, None)
    for address, *_, country, city in _longest_prefix_matches(any_dir):
        old, new = old_locations[address], (country, city)
        change_kind = (
            "same"
            if old == new
            else {old: "found", new: "lost"}.get(null_location, "moved")
        )
        expected.append((address, *old, *new, change_kind))
    assert_same_rows(addresses.refresh_address_locations(spark, any_dir), expected)


def test_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    log_df, ranges_df, blocks_df = (
        load(spark, awkward_dir, name)
        for name in ("attack_log", "ip_ranges", "ip_blocks")
    )
    table = SnapshotTable(spark, str(tmp_path))
    updates.save_address_locations(table, log_df, RangeIndex(ranges_df))
    first_df, second_df = (
        updates.refresh_address_locations(table, blocks_df) for _ in range(2)
    )
    assert to_sorted_tuples(
        second_df, "address", "country", "city"
    ) == to_sorted_tuples(first_df, "address", "country", "city")
    assert set(to_sorted_tuples(second_df, "change_kind")) == {("same",)}


def test_range_lookup_includes_bounds_and_excludes_gaps(spark, either_join):
    ranges = [
        {"ip_start": 256, "ip_end": 70_000, "city": "A"},
        {"ip_start": 70_002, "ip_end": 2**32 - 1, "city": "B"},
    ]
    city_by_ip = {
        255: None,
        256: "A",
        70_000: "A",
        70_001: None,
        70_002: "B",
        2**32 - 1: "B",
    }
    log_df = make_attack_log(
        spark,
        [{"source_ip": str(ipaddress.ip_address(ip_int))} for ip_int in city_by_ip],
    )
    located_df = locate_roles(
        log_df, RangeIndex(make_df(spark, schemas.IP_RANGES, ranges))
    )
    assert to_sorted_tuples(located_df, "row_id", "source_city") == list(
        enumerate(city_by_ip.values(), 1)
    )


def test_finds_overlapping_ranges_across_buckets(spark):
    ranges_df = make_df(
        spark,
        "ip_start long, ip_end long",
        [(0, 9), (10, 2**20), (2**20, 2**21), (2**22, 2**23)],
    )
    assert to_sorted_tuples(
        networks.find_overlapping_ranges(ranges_df), "ip_start"
    ) == [(10,)]


def _connected_components(groups):
    """Compute connected components from groups of linked nodes using union-find."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for group in groups:
        roots = [find_root(node) for node in group]
        parent.update(dict.fromkeys(roots, min(roots, default=None)))
    sizes = Counter(map(find_root, list(parent)))
    return [(node, find_root(node), sizes[find_root(node)]) for node in list(parent)]


def test_address_components_match_union_find(spark, any_dir):
    groups = (
        [
            address
            for address in map(_parse_address, _get_address_strings(record))
            if address and address.version == 4
        ]
        for record in read_table_rows(any_dir, "attack_log")
    )
    expected = [
        (str(node), str(root), size)
        for node, root, size in _connected_components(groups)
    ]
    assert_same_rows(addresses.address_components(spark, any_dir), expected)


def test_connected_components_handles_long_chains_and_hubs(spark, either_join):
    edges = [(node, node + 1) for node in range(300)]
    edges += [(5000, leaf) for leaf in range(1000, 3000)] + [(9000, 9000), (9002, 9001)]
    components_df = components.connected_components(
        make_df(spark, "a long, b long", edges)
    )
    assert_same_rows(components_df, _connected_components(edges))


def _to_cartesian(coordinates):
    lat, lon = np.radians(np.array(coordinates, dtype=float).reshape(-1, 2)).T
    return 6371 * np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


def _assert_valid_hotspots(rows):
    clusters = defaultdict(list)
    for row in rows:
        clusters[row.hotspot, row.center_lat, row.center_lon].append(row)
    assert [key[0] for key in sorted(clusters)] == list(range(min(10, len(rows))))
    for (_, *center), members in clusters.items():
        weighted_sum = np.array([row.n for row in members]) @ _to_cartesian(
            [row[:2] for row in members]
        )
        assert (
            math.dist(
                6371 * weighted_sum / np.linalg.norm(weighted_sum),
                _to_cartesian(center)[0],
            )
            <= 25
        )

    def distances(row, centers):
        return np.linalg.norm(_to_cartesian(centers) - _to_cartesian(row[:2]), axis=1)

    centers = [key[1:] for key in sorted(clusters)]
    baseline_centers = [
        row[:2] for row in sorted(rows, key=lambda row: (-row.n, row.lat, row.lon))[:10]
    ]
    assert all(
        distances(r, centers)[r.hotspot] <= distances(r, centers).min() + 1e-6
        for r in rows
    )
    cost, baseline_cost = (
        sum(r.n * distances(r, c).min() ** 2 for r in rows)
        for c in (centers, baseline_centers)
    )
    assert cost <= baseline_cost + 1e-6


def test_hotspots_converge_and_cover_all_source_points(spark, any_dir):
    rows = addresses.source_hotspots(spark, any_dir).collect()
    _, expected_points = run_sql(
        f"""SELECT source_lat, source_lon, count(*) FROM ({addresses_sql.GEOLOCATE_IP_ROLES})
        WHERE source_lat + source_lon IS NOT NULL GROUP BY ALL""",
        any_dir,
    )
    assert_same_rows([row[:3] for row in rows], expected_points)
    _assert_valid_hotspots(rows)


@pytest.mark.parametrize(
    "coordinates",
    [
        [(0.0, 180.0), (0.0, -180.0), (5.0, 5.0)],
        [(90.0, float(lon)) for lon in range(12)],
        [
            (lat / 2, sign * (179 + lat / 100))
            for lat in range(-60, 60)
            for sign in (-1, 1)
        ],
    ],
    ids=["fewer_than_ten", "all_at_the_pole", "across_the_date_line"],
)
def test_hotspots_handle_degenerate_points(spark, coordinates):
    rng = random.Random(1)
    points_df = make_df(
        spark,
        "lat double, lon double, n long",
        [(*c, rng.randint(1, 9)) for c in coordinates],
    )
    _assert_valid_hotspots(hotspots.find_hotspots(points_df).collect())


def test_addresses_are_not_shuffled_once_per_prefix_length(spark, without_broadcasts):
    subnets = [
        ipaddress.ip_network(f"{length}.0.0.0/{length}") for length in range(9, 31)
    ]
    subnets.append(ipaddress.ip_network("30.0.0.0/8"))
    blocks_df = make_df(
        spark, schemas.TABLES["ip_blocks"], [{"network": str(n)} for n in subnets]
    )
    address_strings = [
        f"{first}.0.0.{last}" for first in range(5, 35) for last in range(0, 200, 10)
    ]
    addresses_df = make_df(
        spark, "address string", [(text,) for text in [*address_strings, "::1", "none"]]
    )
    located_df = networks.locate_in_networks(addresses_df, blocks_df).select(
        "address", "network"
    )

    expected = {"::1": None, "none": None}
    for text in address_strings:
        matches = (
            str(network) for network in subnets if ipaddress.ip_address(text) in network
        )
        expected[text] = next(matches, None)
    assert_same_rows(located_df, expected.items())
    assert max(get_shuffle_row_counts(located_df)) < 2.5 * len(address_strings)
