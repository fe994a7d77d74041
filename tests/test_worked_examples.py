"""Tests that compare query results on six synthetic records with hand-computed rows."""

import math

import pytest

from tests.helpers import assert_same_rows, write_tables
from vigilog.queries import (
    addresses,
    ingestion,
    packets,
    places,
    profiling,
    timeline,
    traffic,
)

IN_ARA = "0.0.0.10"
ALSO_ARA = "0.0.0.19"
IN_BOR = "0.0.0.20"
UNLISTED = "0.0.0.99"
SAMPLE_HASH = "0123456789abcdef" * 2
LOG_COLUMN_VALUES = {
    "ts": [
        "2023-01-02 00:10:00",
        "2023-01-09 00:59:59",
        "2023-01-08 23:00:00",
        "2023-01-04 12:00:00",
        "2023-02-30 00:00:00",
        None,
    ],
    "attack_type": ["DDoS", "DDoS", "DDoS", "Malware", "Malware", "ddos"],
    "protocol": ["TCP", "TCP", "UDP", "UDP", "UDP", "tcp"],
    "severity": ["High", "Low", "High", "High", "Low", "Low"],
    "source_ip": [IN_ARA, ALSO_ARA, IN_BOR, IN_ARA, UNLISTED, "::1"],
    "destination_ip": [IN_BOR] * 6,
    "proxy_ip": [IN_BOR, IN_BOR, IN_ARA, None, IN_ARA, None],
    "geo_location": [
        "Avor, North",
        "Avor, South",
        "Old, North",
        "Belm",
        "Nowhere, North",
        None,
    ],
    "packet_length": [0, 49, 50, -1, 50, None],
    "anomaly_score": [100.0, 99.9, None, None, None, None],
    "payload": [
        "Rosa, rosa x",
        "rosa1zz A.io.",
        f"a.io 1.2.3.4 {SAMPLE_HASH} a.io",
        "",
        "AQUA",
        None,
    ],
    "device_info": ["A/1 (x)"] * 5 + ["odd"],
    "malware_indicators": [None, "IoC Detected", None, None, None, None],
}
TABLES = {
    "attack_log": [
        {"row_id": n + 1, **{k: v[n] for k, v in LOG_COLUMN_VALUES.items()}}
        for n in range(6)
    ],
    "admin_regions": [("IN.07", "North", "North", 1), ("US.08", "Abroad", "Abroad", 2)],
    "places": [
        (1, "Avor", 1.0, 1.0, "07.0", 500),
        (2, "Avor", 2.0, 2.0, "07", 500),
        (3, "Belm", -0.5, 7.0, "08", 90),
        (4, "Void", 4.0, 4.0, "07", 0),
        (5, "Lost", 5.0, 5.0, "7", 0),
        (6, "Land", 6.0, 6.0, None, 30_000_001),
        (7, "Mist", 7.0, 7.0, "07", None),
    ],
    "alternate_names": [(1, "Old", "1"), (6, "Nowhere", None)],
    "ip_ranges": [
        (10, 19, -0.5, 7.0, "Ara", "Port"),
        (20, 29, 3.0, None, "Bor", "Hill"),
    ],
    "ip_blocks": [
        ("0.0.0.0/28", 1.0, 1.0, "Ara", None),
        ("0.0.0.4/30", 2.0, 2.0, "Bor", None),
        ("0.0.0.4/31", 3.0, 3.0, "Bor", None),
        ("0.0.0.6/31", 3.0, 3.0, "Bor", None),
        ("::/64", 4.0, 4.0, "Six", None),
    ],
    "lexicon": [("rosa",), ("aqua",)],
}

EXPECTED = {
    ingestion.validate_log: [
        (4, "geo_location", "invalid", "Belm"),
        (5, "ts", "invalid", "2023-02-30 00:00:00"),
        (6, "ts", "missing", None),
        (6, "geo_location", "missing", None),
        (6, "payload", "missing", None),
        (6, "packet_length", "missing", None),
        (6, "device_info", "invalid", "odd"),
        (6, "protocol", "invalid", "tcp"),
        (6, "attack_type", "invalid", "ddos"),
    ],
    profiling.numeric_histograms: [
        ("packet_length", -1, -50.0, 0.0, 1),
        ("packet_length", 0, 0.0, 50.0, 2),
        ("packet_length", 1, 50.0, 100.0, 2),
        ("anomaly_score", 19, 95.0, 100.0, 1),
        ("anomaly_score", 20, 100.0, 105.0, 1),
    ],
    places.top_places: [
        ("with_state", 1, 1, "Avor", "North", 500),
        ("with_state", 2, 2, "Avor", "North", 500),
        ("with_state", 3, 4, "Void", "North", 0),
        ("without_state", 1, 6, "Land", None, 30_000_001),
        ("without_state", 2, 3, "Belm", None, 90),
        ("without_state", 3, 5, "Lost", None, 0),
        ("overall", 1, 6, "Land", None, 30_000_001),
        ("overall", 2, 1, "Avor", "North", 500),
        ("overall", 3, 2, "Avor", "North", 500),
        ("overall", 4, 3, "Belm", None, 90),
    ],
    places.gazetteer_cleaning_audit: [
        ("zero_without_state", 1),
        ("zero_with_state", 1),
        ("above_cap", 1),
        ("null_population", 1),
        ("duplicate", 1),
        ("kept", 2),
    ],
    places.geocode_coverage: [
        ("city_state", 6, 5, 500 / 6, 4, 1),
        ("city", 6, 3, 50.0, 2, 2),
        ("city_and_alias", 6, 2, 200 / 6, 1, 3),
    ],
    places.top_unresolved: [
        ("city_before_aliases", 1, "Nowhere", 1),
        ("city_before_aliases", 2, "Old", 1),
        ("city", 1, "Nowhere", 1),
        ("location", 1, "Nowhere, North", 1),
    ],
    places.attacks_by_state: [
        ("North", "DDoS", 3, 1, 2, 1, 1.0),
        (None, "Malware", 1, 1, 1, 0, 1.0),
    ],
    addresses.ip_location_coverage: [
        ("source", "located", 3, 2, 50.0),
        ("source", "partial", 1, 1, 100 / 6),
        ("source", "unlisted", 1, 1, 100 / 6),
        ("source", "not_ipv4", 1, 1, 100 / 6),
        ("destination", "partial", 6, 1, 100.0),
        ("proxy", "located", 2, 1, 200 / 6),
        ("proxy", "partial", 2, 1, 200 / 6),
        ("proxy", "missing", 2, 0, 200 / 6),
    ],
    addresses.ip_blocks_to_ranges: [
        (0, 3, "0.0.0.0/28", 1.0, 1.0, "Ara", None),
        (4, 5, "0.0.0.4/31", 3.0, 3.0, "Bor", None),
        (6, 7, "0.0.0.6/31", 3.0, 3.0, "Bor", None),
        (8, 15, "0.0.0.0/28", 1.0, 1.0, "Ara", None),
    ],
    addresses.map_density_grid: [
        ("source", "DDoS", -1, 7, 2, 2),
        ("source", "Malware", -1, 7, 1, 1),
    ],
    addresses.reverse_geocode_sources: [
        (IN_ARA, -0.5, 7.0, 2, 3, "Belm", None, 0.0),
        (ALSO_ARA, -0.5, 7.0, 1, 3, "Belm", None, 0.0),
    ],
    traffic.country_flow_nodes: [
        (0, "SIP", "Ara", "SIP Ara"),
        (1, "SIP", "Bor", "SIP Bor"),
        (2, "SIP", "other", "SIP other"),
        (3, "DIP", "Bor", "DIP Bor"),
        (4, "DIP", "other", "DIP other"),
        (5, "PIP", "Ara", "PIP Ara"),
        (6, "PIP", "Bor", "PIP Bor"),
        (7, "PIP", "other", "PIP other"),
    ],
    traffic.country_flow_links: [
        (0, 6, "SIP Ara", "PIP Bor", 2),
        (1, 5, "SIP Bor", "PIP Ara", 1),
        (6, 3, "PIP Bor", "DIP Bor", 2),
        (5, 3, "PIP Ara", "DIP Bor", 1),
    ],
    packets.payload_language: [
        (1, 3, 2, "latin"),
        (2, 4, 1, "not_latin"),
        (3, 6, 0, "not_latin"),
        (4, 0, 0, "not_latin"),
        (5, 1, 1, "latin"),
        (6, 0, 0, "not_latin"),
    ],
    timeline.weekday_hour_profile: [
        ("DDoS", 1, 0, 2, 200 / 3),
        ("DDoS", 7, 23, 1, 100 / 3),
        ("Malware", 3, 12, 1, 100.0),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, worked_dir, query):
    assert_same_rows(query(spark, worked_dir), EXPECTED[query])


def test_distinct_counts(spark, worked_dir):
    actual = {
        name: stats
        for name, *stats in profiling.distinct_counts(spark, worked_dir).collect()
    }
    assert len(actual) == 25
    assert actual["protocol"] == [3, ["TCP", "UDP", "tcp"]]
    assert (actual["packet_length"], actual["alerts"], actual["payload"][0]) == (
        [4, None],
        [0, []],
        5,
    )


def test_attribute_class_association(spark, worked_dir):
    rows = traffic.attribute_class_association(spark, worked_dir).collect()
    actual = {name: stats for name, *stats in rows}
    # Contingency table: TCP has 2 DDoS and 0 Malware records; UDP has 1 DDoS and 2 Malware.
    chi_square = 5 * (2 * 2 - 0 * 1) ** 2 / (2 * 3 * 3 * 2)
    assert actual["protocol"] == pytest.approx(
        [5, 2, chi_square, math.sqrt(chi_square / 5)]
    )
    assert actual["source_country"] == pytest.approx([4, 2, 4 / 9, 1 / 3])
    assert actual["destination_country"] == [5, 1, None, None]
    assert actual["traffic_type"] == [0, 0, None, None]


def test_payload_indicators(spark, worked_dir):
    rows = packets.payload_indicators(spark, worked_dir).collect()
    assert sorted(
        (*row[:5], row.first_seen.day, row.last_seen.day) for row in rows
    ) == [
        ("domain", "a.io", 2, 1, 2, 8, 9),
        ("hash", SAMPLE_HASH, 1, 0, 1, 8, 8),
        ("ipv4", "1.2.3.4", 1, 0, 1, 8, 8),
    ]
