"""Generate a small dataset of edge cases for tests. All values are synthetic."""

import csv
import io
import ipaddress
import random
from datetime import datetime, timedelta

from tests.helpers import write_tables
from vigilog.schemas import LOG_HEADERS

INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "2023-02-29 10:00:00",
    "2023-03-01 24:00:00",
    "2023-03-01 10:00:60",
    "2023-3-1 10:00:00",
    "2023-03-01T10:00:00",
    "2023-03-01 10:00:00\n",
    " 2023-03-01 10:00:00",
    "2023-03-01 10:00:00.5",
    "2023-03-01",
    "２０２３-03-01 10:00:00",
]
# The first timestamp falls in the spring-forward DST gap in America/New_York.
EDGE_CASE_TIMESTAMPS = [
    "2023-03-12 02:30:00",
    "2023-03-12 00:00:00",
    "2023-03-12 23:59:59",
]
EDGE_CASE_ADDRESSES = [
    None,
    "",
    "0.0.0.0",
    "255.255.255.255",
    "10.0.0.256",
    "010.0.0.1",
    "10.0.0",
    "10.0.0.1.",
    "10.0.0.1\n",
    " 10.0.0.1",
    "10.0.0.1:80",
    "１0.0.0.1",
    "99999999999999999999.1.1.1",
    "::",
    "::1",
    "1::",
    "2001:db8::7",
    "2001:DB8:0:0:0:0:0:7",
    "2001:0db8:8000::",
    "2001:db8:1:2:3:4:5::",
    "::2:3:4:5:6:7:8",
    "1:2:3:4::5:6:7:8",
    "1::2::3",
    ":::",
    "::ffff:10.0.0.1",
    "fe80::1%eth0",
    "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff",
    "a00:1::",
]
PAYLOADS = [
    None,
    "",
    " ",
    "a",
    "aabc",
    "a😀é",
    "e\u0301 rosa",
    "DOLORE magna",
    "lorem lorem lorem",
    "Lorem ipsum",
    "Rosa aqua terra xyz",
    "rosa42aqua_zzz yyy",
    'say "hi",\r\nthen\nleave\\',
    "NA",
    "".join(map(chr, range(40, 120))),
    "ab" * 9000,
    "GET http://..Bad-Host.example./a?b=bad-host.EXAMPLE 10.0.0.1. 10.0.0.01 1.2.3.4.5",
    "a_b.example -a.example a-.example a..example a.e a.e1 1.ex é.example \u212a.example x.yz",
    f"{'0aF' * 10}00 {'ab' * 16} .{'123f' * 10}. {'123f' * 16} {'123f' * 9} {'123g' * 8}",
    "a." * 9000 + "example",
]
USER_AGENTS = [
    None,
    "",
    "Viewer/5.0 (X11; Linux) Core/2010 Shell/3.8",
    "Viewer/5.0 (compatible; Thing 8.0)",
    "Viewer/5.0 (Mac; Intel) Kit/5 (HTML, like Core) Shine/1",
    "Other/9.1.(X11; Linux i686) Swift/2.9",
    "/ ()",
    "a (b)/1 (; x; )\t y\x0bz\u00a0w\n",
    "a/1\n2 (p\nq) r",
    "a/1 (unclosed",
    "a/1/2 (x)",
]
CITIES = [
    "Avor",
    "Belm",
    "Cindra",
    "Dōvel",
    "NA",
    "North",
    "Esk, Old",
    "avor",
    "😀town",
    "",
    "Z",
]
STATES = ["North", "South", "Avor", "Eāst"]
ALIASES = ["Old Avor", "Belm", "Fort", "400001", "ア", None, ""]
CATEGORIES = {
    "protocol": ["TCP", "UDP", "ICMP"],
    "packet_type": ["Control", "Data"],
    "traffic_type": ["DNS", "HTTP", "FTP"],
    "malware_indicators": ["IoC Detected", None],
    "alerts": ["Alert Triggered", None],
    "attack_type": ["Malware", "Intrusion", "DDoS"],
    "attack_signature": ["Known Pattern A", "Known Pattern B"],
    "action_taken": ["Logged", "Blocked", "Ignored"],
    "severity": ["Low", "Medium", "High"],
    "network_segment": ["Segment A", "Segment B", "Segment C"],
    "firewall_logs": ["Log Data", None],
    "log_source": ["Firewall", "Server"],
}
# The last two values sort differently by code point than by UTF-16 code unit.
UNEXPECTED_CATEGORY_VALUES = [
    None,
    "",
    " ",
    "other",
    "01",
    "a/b=c",
    "Known Pattern A",
    "\uffee",
    "😀",
]
NETWORKS = [
    "0.0.0.0/1",
    "10.0.0.0/8",
    "10.0.0.0/22",
    "10.0.0.0/23",
    "10.0.2.0/23",
    "10.0.5.128/25",
    "10.0.9.7/32",
    "10.255.255.0/24",
    "255.255.255.255/32",
    "::/1",
    "::1/128",
    "2001:db8::/32",
    "2001:db8:8000::/33",
    "2001:db8::4/126",
]
RELEASES = [
    (3, datetime(2023, 2, 5), "ip_range_archive"),
    (0, datetime(2023, 2, 20, 1, 0, 0, 500), "ip_range_archive"),
    (2, datetime(2023, 2, 5), "ip_range_archive"),
    (4, None, "ip_range_archive"),
    (5, datetime(2023, 3, 12, 2, 30), "ip_ranges"),
    (6, datetime(2023, 3, 25), "ip_blocks"),
    (7, datetime(2023, 4, 20), "ip_range_archive"),
    (8, datetime(2023, 4, 25), "ip_blocks"),
]


def _maybe_edge_case(rng, default, edge_cases, probability=0.12):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_address(rng):
    valid_address = f"10.0.{rng.randrange(20)}.{rng.choice([0, 1, 7, 199, 200, 255])}"
    return _maybe_edge_case(rng, valid_address, EDGE_CASE_ADDRESSES)


def _random_record(rng):
    timestamp = datetime(2023, 1, 30) + timedelta(
        days=rng.randrange(100), seconds=rng.randrange(9000)
    )
    city = rng.choice(CITIES + ALIASES[:4] + ["Avr", "Nowhere"])
    state = rng.choice(STATES)
    malformed_locations = [
        None,
        "",
        ", ",
        city,
        f"{state}, {city}",
        f"{city},{state}",
        f"{city}, a, b",
    ]
    payload = rng.choice(PAYLOADS)
    packet_length = len(payload or "") + 38 + rng.choice([0, 7, 8, 19, 20, 60, 61])
    record = {
        "ts": _maybe_edge_case(
            rng, str(timestamp), INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS
        ),
        "source_ip": "10.0.3.7" if rng.random() < 0.35 else _random_address(rng),
        "destination_ip": _random_address(rng),
        "proxy_ip": _maybe_edge_case(rng, _random_address(rng), [None], 0.4),
        "source_port": rng.choice([80, 49151, 49152, -1, 2**31 - 1, None]),
        "destination_port": None,
        "packet_length": _maybe_edge_case(
            rng, packet_length, [None, -1, -50, -(2**31), 2**31 - 1]
        ),
        "payload": payload,
        "anomaly_score": _maybe_edge_case(
            rng, rng.randrange(10001) / 100, [None, 0.0, -0.0, -0.01, 100.0]
        ),
        "user_info": f"secret_user_{rng.randrange(30)}",
        "device_info": rng.choice(USER_AGENTS),
        "geo_location": _maybe_edge_case(
            rng, f"{city}, {state}", malformed_locations, 0.3
        ),
        "ids_alerts": None,
    }
    for column, valid_values in CATEGORIES.items():
        record[column] = _maybe_edge_case(
            rng,
            rng.choice(valid_values),
            [*UNEXPECTED_CATEGORY_VALUES, valid_values[0].lower()],
            0.04,
        )
    return record


def _random_location(rng, index):
    lat = rng.choice([-90.0, -0.5, 0.0, 12.25, 90.0])
    lon = rng.choice([-180.0, -7.5, 179.9, 180.0])
    fields = (lat, lon, f"Land {'ÅZab'[index % 4]}{index % 7}", f"Town {index}")
    return [_maybe_edge_case(rng, field, [None], 0.1) for field in fields]


def _random_ip_ranges(rng):
    base = int(ipaddress.ip_address("10.0.0.0"))
    ip_ranges = [
        (base + 256 * i, base + 256 * i + rng.choice([0, 199, 255, 255]))
        for i in range(18)
    ]
    ip_ranges += [(0, base - 1), (2**31, 2**32 - 1)]
    return [
        (*bounds, *_random_location(rng, index))
        for index, bounds in enumerate(ip_ranges)
    ]


def _random_csv_content(rng, n_records):
    columns = rng.sample(list(LOG_HEADERS), rng.choice([25, 25, 22]))
    extra_columns = rng.choice([[], ["Note, free"]])
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerow([LOG_HEADERS[column] for column in columns] + extra_columns)
    dirty_values = [
        "NA",
        "n/a",
        "None",
        "null",
        "Null",
        "1,5",
        "80x",
        "1e999",
        "2147483648",
        '"',
        " 7",
    ]
    for _ in range(n_records):
        record = _random_record(rng)
        fields = [
            _maybe_edge_case(rng, record[column], dirty_values, 0.05)
            for column in columns
        ] + extra_columns
        writer.writerow(
            _maybe_edge_case(rng, fields, [fields[:-1], fields[:2], [*fields, ""], []])
        )
    content = _maybe_edge_case(
        rng, buffer.getvalue(), [buffer.getvalue().removesuffix(line_ending)], 0.4
    )
    return rng.choice(["", "\ufeff"]) + content


def _random_log_files(rng):
    log_files = [
        (f"collector {i}.csv", _random_csv_content(rng, n))
        for i, n in enumerate([0, 1, 30, 12, 20, 25, 9])
    ]
    log_files += [
        log_files[2],
        log_files[6],
        ("renamed.csv", log_files[2][1]),
        (log_files[3][0], log_files[4][1]),
    ]
    return [(3 * index - 4, *file) for index, file in enumerate(log_files)]


def _random_dump_lines(rng, places):
    edge_case_numbers = [
        "",
        "?",
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
        "7.0",
        "-3",
        "9" * 20,
    ]
    lines = []
    for _ in range(120):
        geonameid, name, lat, lon, admin_code, population = rng.choice(places)
        fields = [""] * 19
        values = (
            geonameid + rng.choice([0, 0, 500]),
            name,
            lat,
            lon,
            admin_code or "",
            population or "",
        )
        for position, value in zip((0, 1, 4, 5, 10, 14), values):
            fields[position] = _maybe_edge_case(
                rng, str(value), [*edge_case_numbers, '"a\\', " null "], 0.08
            )
        lines.append(("places", fields))
        alias_fields = [
            "1",
            _maybe_edge_case(rng, str(geonameid), edge_case_numbers),
            "",
            name,
            "",
            "",
            "",
            "1",
            "",
            "",
        ]
        lines.append(("aliases", alias_fields))
        lines.append(
            (
                "regions",
                [rng.choice(["IN.07", ""]), name, "NA", rng.choice(edge_case_numbers)],
            )
        )
    return [
        (
            line_number,
            dump_name,
            "\t".join(_maybe_edge_case(rng, fields, [[], fields[:-1], [*fields, ""]])),
        )
        for line_number, (dump_name, fields) in enumerate(lines)
    ]


def write_edge_case_tables(output_dir, seed=11, n_records=1500):
    """Write all tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    admin_codes = ["07", "07.0", "7", "7.0", "08", "09", "10", "1.00", None, "", "99"]
    populations = [None, 0, 0, -5, 1, 500, 500, 900, 30_000_000, 30_000_001]
    places = [
        (
            i,
            rng.choice(CITIES),
            i / 4,
            -i / 2,
            rng.choice(admin_codes),
            rng.choice(populations),
        )
        for i in range(70)
    ]
    regions = [(f"IN.{7 + i:02}", state, state, i) for i, state in enumerate(STATES)]
    regions += [("US.07", "Abroad", None, 90), ("XIN.99", "Far", "Far", 91)]
    labels = ["latin", "not_latin", None, "Latin"]
    return write_tables(
        output_dir,
        attack_log=[
            {"row_id": 7 * i - 20, **_random_record(rng)} for i in range(n_records)
        ][::-1],
        log_files=_random_log_files(rng),
        places=places,
        admin_regions=regions,
        alternate_names=[
            (rng.randrange(90), rng.choice(ALIASES), rng.choice(["1", "0", None]))
            for _ in range(60)
        ],
        dump_lines=_random_dump_lines(rng, places),
        ip_ranges=_random_ip_ranges(rng),
        ip_blocks=[
            (network, *_random_location(rng, i)) for i, network in enumerate(NETWORKS)
        ],
        lexicon=[("rosa",), ("aqua",), ("lorem",), ("e",)],
        language_samples=[
            (i, rng.choice(PAYLOADS), rng.choice(labels)) for i in range(-5, 60)
        ],
        glossary=[
            (1, "rosa", "la", "rose"),
            (2, "aqua", "la", None),
            (3, "say", "en", "say"),
        ],
        ip_releases=RELEASES,
        ip_range_archive=[
            (1000 * release + index, release, *row)
            for release in (0, 2, 3, 4, 5)
            for index, row in enumerate(_random_ip_ranges(rng))
            if rng.random() < 0.7
        ],
    )
