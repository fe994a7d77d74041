"""Input table schemas, plus the attack log's field definitions and categorical values."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()

ATTACK_TYPES = ("Malware", "Intrusion", "DDoS")
PROTOCOLS = ("TCP", "UDP", "ICMP")
SEVERITY_CODES = {"Low": -1, "Medium": 0, "High": 1}

# Each record has one IP address column per role.
ADDRESS_ROLES = ("source", "destination", "proxy")
ADDRESS_COLUMNS = tuple(f"{role}_ip" for role in ADDRESS_ROLES)
LOCATION_FIELDS = ("lat", "lon", "country", "city")

# Log record fields as (header in the collectors' CSV files, column name, data type).
LOG_FIELDS = (
    ("Timestamp", "ts", TIMESTAMP_NTZ),
    ("Source IP Address", "source_ip", STRING),
    ("Destination IP Address", "destination_ip", STRING),
    ("Source Port", "source_port", INT),
    ("Destination Port", "destination_port", INT),
    ("Protocol", "protocol", STRING),
    ("Packet Length", "packet_length", INT),
    ("Packet Type", "packet_type", STRING),
    ("Traffic Type", "traffic_type", STRING),
    ("Payload Data", "payload", STRING),
    ("Malware Indicators", "malware_indicators", STRING),
    ("Anomaly Scores", "anomaly_score", DOUBLE),
    ("Alerts/Warnings", "alerts", STRING),
    ("Attack Type", "attack_type", STRING),
    ("Attack Signature", "attack_signature", STRING),
    ("Action Taken", "action_taken", STRING),
    ("Severity Level", "severity", STRING),
    ("User Information", "user_info", STRING),
    ("Device Information", "device_info", STRING),
    ("Network Segment", "network_segment", STRING),
    ("Geo-location Data", "geo_location", STRING),
    ("Proxy Information", "proxy_ip", STRING),
    ("Firewall Logs", "firewall_logs", STRING),
    ("IDS/IPS Alerts", "ids_alerts", STRING),
    ("Log Source", "log_source", STRING),
)
LOG_COLUMN_TYPES = {column: data_type for _, column, data_type in LOG_FIELDS}
LOG_HEADERS = {column: header for header, column, _ in LOG_FIELDS}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The log has two storage schemas: ``ts`` is either the raw string or parsed by CSV ingestion.
ATTACK_LOG = _build_schema(row_id=LONG, **{**LOG_COLUMN_TYPES, "ts": STRING})
INGESTED_LOG = _build_schema(row_id=LONG, file_path=STRING, **LOG_COLUMN_TYPES)

LOG_FILES = _build_schema(file_id=LONG, file_name=STRING, content=STRING)
PLACES = _build_schema(
    geonameid=LONG,
    name=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    admin1_code=STRING,
    population=LONG,
)
ADMIN_REGIONS = _build_schema(
    code=STRING, state=STRING, state_ascii=STRING, geonameid=LONG
)
ALTERNATE_NAMES = _build_schema(geonameid=LONG, alt_name=STRING, is_historic=STRING)
DUMP_LINES = _build_schema(line_id=LONG, dump=STRING, line=STRING)
IP_RANGES = _build_schema(
    ip_start=LONG, ip_end=LONG, lat=DOUBLE, lon=DOUBLE, country=STRING, city=STRING
)
IP_BLOCKS = _build_schema(
    network=STRING, lat=DOUBLE, lon=DOUBLE, country=STRING, city=STRING
)
LEXICON = _build_schema(word=STRING)
LANGUAGE_SAMPLES = _build_schema(sample_id=LONG, text=STRING, label=STRING)
GLOSSARY = _build_schema(entry_id=LONG, word=STRING, language=STRING, english=STRING)
IP_RELEASES = _build_schema(release_id=LONG, valid_from=TIMESTAMP_NTZ, stored_in=STRING)
IP_RANGE_ARCHIVE = StructType(
    [*_build_schema(range_id=LONG, release_id=LONG), *IP_RANGES]
)
SIGNATURE_RULES = _build_schema(
    rule_name=STRING, patterns=ArrayType(STRING), n_required=INT
)
# Optional columns of a rules table.
RULE_CONDITIONS = _build_schema(
    all_of=ArrayType(STRING), none_of=ArrayType(STRING), regex=STRING
)

TABLES = {
    "attack_log": ATTACK_LOG,
    "log_files": LOG_FILES,
    "places": PLACES,
    "admin_regions": ADMIN_REGIONS,
    "alternate_names": ALTERNATE_NAMES,
    "dump_lines": DUMP_LINES,
    "ip_ranges": IP_RANGES,
    "ip_blocks": IP_BLOCKS,
    "lexicon": LEXICON,
    "language_samples": LANGUAGE_SAMPLES,
    "glossary": GLOSSARY,
    "ip_releases": IP_RELEASES,
    "ip_range_archive": IP_RANGE_ARCHIVE,
}
