"""Feature encoding of the log for reports and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.encoding import (
    ephemeral_flag,
    equals_flag,
    map_values,
    encode_marker,
    one_hot_encode,
)
from vigilog.functions.locations import split_location
from vigilog.functions.times import (
    to_calendar_date,
    format_time_of_day,
    parse_timestamp,
)
from vigilog.operators.geoip import RangeIndex, locate_roles, role_column_names
from vigilog.relational.columns import replace_columns
from vigilog.schemas import ADDRESS_ROLES, LOCATION_FIELDS, SEVERITY_CODES
from vigilog.workspace import materialize

ALERT_MARKER = "Alert Triggered"
SIGNATURE_A = "Known Pattern A"

# Columns replaced by a binary flag: column -> (flag name, value encoded as 1).
FLAGS = {
    "packet_type": ("packet_type_control", "Control"),
    "malware_indicators": ("malware_indicators", "IoC Detected"),
    "alert_trigger": ("alert_trigger", ALERT_MARKER),
    "attack_signature": ("attack_signature_a", SIGNATURE_A),
    "firewall_logs": ("firewall_logs", "Log Data"),
    "ids_alerts": ("ids_alerts", "Alert Data"),
    "log_source": ("log_source_firewall", "Firewall"),
}
# Columns to one-hot encode: column -> {value: flag suffix}. The original column is retained.
ONE_HOT = {
    "protocol": {"UDP": "udp", "TCP": "tcp"},
    "traffic_type": {"DNS": "dns", "HTTP": "http"},
    "action_taken": {"Logged": "logged", "Blocked": "blocked"},
    "network_segment": {"Segment A": "a", "Segment B": "b"},
}

# Chart labels for the values of each encoded column.
CODE_LABELS = {
    "source_port_ephemeral": {"1": "Ephemeral", "0": "Not ephemeral"},
    "destination_port_ephemeral": {"1": "Ephemeral", "0": "Not ephemeral"},
    "severity": {str(code): level for level, code in SEVERITY_CODES.items()},
    **{name: {"1": value, "0": f"Not {value}"} for name, value in FLAGS.values()},
}


def anonymize(log: DataFrame) -> DataFrame:
    """Drop account names, parse ``ts`` as ``event_time`` and rename ``alerts`` to ``alert_trigger``."""
    return replace_columns(
        log,
        {
            "ts": [parse_timestamp(F.col("ts")).alias("event_time")],
            "alerts": [F.col("alerts").alias("alert_trigger")],
            "user_info": [],
        },
    )


def split_datetime(log: DataFrame) -> DataFrame:
    """Parse ``ts`` and append its date and time of day as ``event_day`` and ``event_clock``."""
    timestamp = F.col("ts")
    return log.withColumn("ts", parse_timestamp(timestamp)).withColumns(
        {
            "event_day": to_calendar_date(timestamp),
            "event_clock": format_time_of_day(timestamp),
        }
    )


def _encode_severity() -> Column:
    return map_values(F.col("severity"), SEVERITY_CODES).alias("severity")


def encode(log: DataFrame) -> DataFrame:
    """Anonymize the log, encode its categorical columns and split its reported location."""
    city, state = split_location(F.col("geo_location"))
    replacements = {
        "severity": [_encode_severity()],
        "geo_location": [
            "geo_location",
            city.alias("geo_city"),
            state.alias("geo_state"),
        ],
    }
    for port in ("source_port", "destination_port"):
        replacements[port] = [ephemeral_flag(F.col(port)).alias(f"{port}_ephemeral")]
    for column, (name, value) in FLAGS.items():
        replacements[column] = [equals_flag(F.col(column), value).alias(name)]
    for column, suffixes in ONE_HOT.items():
        replacements[column] = [column, *one_hot_encode(column, suffixes)]
    return replace_columns(anonymize(log), replacements)


def build_feature_table(log: DataFrame, index: RangeIndex) -> DataFrame:
    """Encode the log and geolocate its three IP address columns."""
    return locate_roles(encode(log), index)


def build_feature_subset(
    log: DataFrame, index: RangeIndex, columns: Sequence[str]
) -> DataFrame:
    """Build selected columns of :func:`build_feature_table` for reports that read them repeatedly.

    Only the addresses required by ``columns`` are looked up. The result is materialized if the
    lookups shuffle; otherwise rescanning the log is cheaper.
    """
    roles = [
        role for role in ADDRESS_ROLES if set(role_column_names(role)) & set(columns)
    ]
    fields = [
        f for f in LOCATION_FIELDS if any(f"{role}_{f}" in columns for role in roles)
    ]
    # Encode first because numeric codes are smaller to shuffle than the original strings.
    located = locate_roles(encode(log), index, roles, fields)
    unknown_columns = sorted(set(columns) - set(located.columns))
    if unknown_columns:
        raise ValueError(
            f"the feature table has no columns {', '.join(unknown_columns)}"
        )
    selected = located.select(*dict.fromkeys(columns))
    return (
        materialize(selected)
        if roles and not index.fits_broadcast(fields)
        else selected
    )


def recode(log: DataFrame) -> DataFrame:
    """Encode alerts, signature and severity as numbers. An unknown alert is null, unlike "no alert"."""
    return log.select(
        "row_id",
        encode_marker(F.col("alerts"), ALERT_MARKER).alias("alert_trigger"),
        "attack_type",
        equals_flag(F.col("attack_signature"), SIGNATURE_A).alias("attack_signature"),
        _encode_severity(),
    )
