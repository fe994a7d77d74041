"""Header and payload size calculations for IPv4 packets in Ethernet frames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilog.functions.encoding import map_values

Limits = Mapping[str, tuple[int, int]]

# Sizes in bytes for a 1,500-byte frame. Limits are (lower, upper); other protocols get (0, 0).
ETHERNET_BYTES = 18
IP_HEADER_BYTES = 20
HEADER_LIMITS: Limits = {"TCP": (20, 60), "UDP": (8, 8), "ICMP": (8, 8)}
PAYLOAD_LIMITS: Limits = {
    "TCP": (1402, 1442),
    "UDP": (1454, 1454),
    "ICMP": (1454, 1454),
}


def _get_protocol_limits(protocol: Column, limits: Limits) -> tuple[Column, Column]:
    lower = map_values(protocol, {name: low for name, (low, _) in limits.items()}, 0)
    upper = map_values(protocol, {name: high for name, (_, high) in limits.items()}, 0)
    return lower, upper


def header_diff(packet_length: Column, payload: Column) -> Column:
    """Return the implied transport header size, measuring payload length in code points."""
    return (
        packet_length.cast("long")
        - F.length(payload)
        - (ETHERNET_BYTES + IP_HEADER_BYTES)
    )


def header_error_reason(
    header_size: Column, protocol: Column, limits: Limits = HEADER_LIMITS
) -> Column:
    """Return the reason ``header_size`` is invalid for ``protocol``, or null if it is valid."""
    lower, upper = _get_protocol_limits(protocol, limits)
    return (
        F.when(header_size.isNull(), "unknown_length")
        .when(header_size < lower, "too_short")
        .when(header_size > upper, "too_long")
    )


def payload_headroom(
    payload: Column, protocol: Column, limits: Limits = PAYLOAD_LIMITS
) -> tuple[Column, Column]:
    """Return the protocol's lower and upper payload limits, each minus the payload length."""
    lower, upper = _get_protocol_limits(protocol, limits)
    length = F.length(payload)
    return lower - length, upper - length
