"""Test column expressions on edge cases with hand-computed results. All inputs are synthetic."""

import ipaddress
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward_data import INVALID_TIMESTAMPS
from tests.helpers import evaluate_expression
from vigilog import schemas
from vigilog.functions import (
    addresses,
    devices,
    encoding,
    locations,
    packets,
    text,
    times,
)
from vigilog.functions.entropy import character_entropy
from vigilog.functions.parsing import parse_as


def test_parse_timestamp_requires_exact_format_and_valid_datetime(spark):
    parsed = evaluate_expression(
        spark, times.parse_timestamp, ["2024-02-29 23:59:59", *INVALID_TIMESTAMPS]
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59)] + [None] * len(
        INVALID_TIMESTAMPS
    )


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    def extract_time_parts(value):
        timestamp = times.parse_timestamp(times.parse_timestamp(value))
        truncated = (
            times.truncate_timestamp(timestamp, unit) for unit in times.TIME_UNITS
        )
        return F.struct(
            times.format_time_of_day(timestamp),
            times.epoch_seconds(timestamp),
            *truncated
        )

    assert evaluate_expression(spark, extract_time_parts, ["2023-03-12 02:30:05"]) == [
        (
            "02:30:05",
            1678588205,
            datetime(2023, 3, 12, 2),
            datetime(2023, 3, 12),
            datetime(2023, 3, 6),
            datetime(2023, 3, 1),
        )
    ]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            schemas.INT,
            {
                "80": 80,
                "-1": -1,
                "007": 7,
                "80x": None,
                "8.0": None,
                "2147483648": None,
            },
        ),
        (schemas.LONG, {"2147483648": 2**31, "9223372036854775808": None, "": None}),
        (
            schemas.DOUBLE,
            {"1.5": 1.5, "-.5": -0.5, "1e2": 100.0, "7": 7.0, "1,5": None},
        ),
        (schemas.DOUBLE, dict.fromkeys(["NaN", "Infinity", "1e999", "1d", "0x1p3"])),
    ],
)
def test_numeric_parsing_is_strict(spark, data_type, cases):
    assert evaluate_expression(
        spark, lambda value: parse_as(value, data_type), cases
    ) == list(cases.values())


def test_ephemeral_ports_start_above_the_registered_range(spark):
    assert evaluate_expression(
        spark, encoding.ephemeral_flag, [49151, 49152, None], "int"
    ) == [0, 1, 0]


def test_one_hot_encodes_unknown_categories_as_zeros(spark):
    flags = F.array(*encoding.one_hot_encode("value", {"UDP": "udp", "TCP": "tcp"}))
    encoded = evaluate_expression(spark, lambda _: flags, ["UDP", "TCP", "ICMP", None])
    assert encoded == [[1, 0], [0, 1], [0, 0], [0, 0]]


def test_encode_marker_returns_null_for_unknown_values(spark):
    codes = evaluate_expression(
        spark, lambda value: encoding.encode_marker(value, "on"), [None, "on", "ON"]
    )
    assert codes == [0, 1, None]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.ip_addresses(), min_size=30, max_size=60))
def test_address_digits_are_independent_of_notation(spark, ips):
    supported_ips = [
        address for address in ips if "." not in str(address) or address.version == 4
    ]
    notations = [
        notation
        for ip in supported_ips
        for notation in (str(ip), ip.exploded, str(ip).upper())
    ]
    expected = [
        ipaddress.ip_address(s).packed.hex().upper().ljust(32, "0") for s in notations
    ]
    assert evaluate_expression(spark, addresses.address_digits, notations) == expected


def test_ipv4_integer_conversion_round_trips(spark):
    ips = ["0.0.0.0", "10.0.200.7", "255.255.255.255"]
    assert evaluate_expression(spark, addresses.ipv4_number, ips) == [
        0,
        167823367,
        2**32 - 1,
    ]
    assert (
        evaluate_expression(
            spark, lambda ip: addresses.format_ipv4(addresses.ipv4_number(ip)), ips
        )
        == ips
    )


def test_split_location_requires_exactly_two_parts(spark):
    texts = ["A, B", "A", "A, B, C", "A,B", ", ", None]
    parts = evaluate_expression(
        spark, lambda value: F.array(*locations.split_location(value)), texts
    )
    assert parts == [
        ["A", "B"],
        [None, None],
        [None, None],
        [None, None],
        ["", ""],
        [None, None],
    ]
    assert evaluate_expression(spark, locations.city_token, texts) == [
        "A",
        "A",
        "A",
        "A,B",
        "",
        None,
    ]


def test_great_circle_distances(spark):
    pairs = [
        [10.0, 20.0, 10.0, 20.0],
        [0.0, 179.5, 0.0, -179.5],
        [8.0, 0.0, -8.0, 180.0],
        [None] * 4,
    ]
    distances = evaluate_expression(
        spark,
        lambda p: locations.great_circle_km(p[0], p[1], p[2], p[3]),
        pairs,
        "array<double>",
    )
    antipodal_km = math.pi * locations.EARTH_RADIUS_KM
    assert distances == [
        0.0,
        pytest.approx(antipodal_km / 180),
        pytest.approx(antipodal_km),
        None,
    ]


def test_parse_user_agent_extracts_fields(spark):
    cases = {
        "Viewer/5.0 (X11; Linux) Core/2 Shell/3": (
            "Viewer",
            "5.0",
            ["X11", "Linux"],
            ["Core/2", "Shell/3"],
        ),
        "Viewer/5.0 (compatible; ; x)": ("Viewer", "5.0", ["compatible", "", "x"], []),
        "Viewer/5.0 (Mac) Kit (a, b)": ("Viewer", "5.0", ["Mac"], ["Kit", "(a,", "b)"]),
        "Other/9.1.(X11; Linux) Swift/2.9": (None, None, None, None),
        "Other/1/2 (X11)": (None, None, None, None),
    }
    parsed = evaluate_expression(
        spark, lambda ua: F.struct(*devices.parse_user_agent(ua).values()), cases
    )
    assert parsed == list(cases.values())


@pytest.mark.parametrize(
    ("protocol", "faults"),
    [
        (
            "TCP",
            {
                157: "too_short",
                158: None,
                198: None,
                199: "too_long",
                None: "unknown_length",
            },
        ),
        ("UDP", {145: "too_short", 146: None, 147: "too_long"}),
        ("ICMP", {145: "too_short", 146: None, 147: "too_long"}),
        (None, {137: "too_short", 138: None, 139: "too_long", -(2**31): "too_short"}),
    ],
)
def test_header_length_bounds_are_inclusive(spark, protocol, faults):
    def get_error_reason(packet_length):
        diff = packets.header_diff(packet_length, F.lit("a😀" * 50))
        return packets.header_error_reason(diff, F.lit(protocol))

    assert evaluate_expression(spark, get_error_reason, faults, "int") == list(
        faults.values()
    )


def test_payload_headroom(spark):
    def compute_headroom(protocol):
        return F.array(*packets.payload_headroom(F.lit("x" * 100), protocol))

    expected = [[1302, 1342], [1354, 1354], [-100, -100]]
    assert (
        evaluate_expression(spark, compute_headroom, ["TCP", "UDP", "tcp"]) == expected
    )


def test_is_filler_requires_three_distinct_markers(spark):
    texts = ["Lorem ipsum", "DOLORE magna", "lorem lorem lorem", None]
    assert evaluate_expression(spark, text.is_filler, texts) == [
        False,
        True,
        False,
        False,
    ]


def test_words_are_split_on_non_letters(spark):
    assert evaluate_expression(spark, text.words, ["Rosa42ÀQUA_мир e\u0301x"]) == [
        ["rosa", "àqua", "мир", "e", "x"]
    ]


def test_entropy_counts_code_points(spark):
    actual = evaluate_expression(
        spark, character_entropy, ["", "aaaa", "ab", "aab😀", "\0a", None]
    )
    assert actual == [(0, 0.0), (1, 0.0), (2, 1.0), (3, 1.5), (2, 1.0), (None, None)]
    assert math.copysign(1, actual[1].entropy) == 1
