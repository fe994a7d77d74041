"""IPv4 and IPv6 address validation and numeric conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

_HEXTET = "[0-9a-fA-F]{1,4}"
_HEXTETS = f"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"
_IPV6_FULL = rf"\A{_HEXTET}(?::{_HEXTET}){{7}}\z"
_IPV6_ABBREVIATED = rf"\A{_HEXTETS}::{_HEXTETS}\z"


def is_ipv4(address: Column) -> Column:
    """Check for a dotted-quad IPv4 address with no leading zeros or surrounding characters."""
    return address.rlike(_IPV4)


def is_ipv6(address: Column) -> Column:
    """Check for eight IPv6 hextets, where a single ``::`` may replace one or more zero hextets."""
    has_omitted_hextets = F.regexp_count(address, F.lit(_HEXTET)) < 8
    return address.rlike(_IPV6_FULL) | (
        address.rlike(_IPV6_ABBREVIATED) & has_omitted_hextets
    )


def ip_version(address: Column) -> Column:
    """Return the IP version (4 or 6), or null for an invalid address."""
    return F.when(is_ipv4(address), 4).when(is_ipv6(address), 6)


def ipv4_number(address: Column) -> Column:
    """Convert an IPv4 address to an integer below 2^32, or null if it is not valid IPv4."""
    ip_number = F.substring_index(address, ".", 1).cast("long")
    for position in (2, 3, 4):
        octet = F.substring_index(F.substring_index(address, ".", position), ".", -1)
        ip_number = ip_number * 256 + octet.cast("long")
    return F.when(is_ipv4(address), ip_number)


def format_ipv4(ip_number: Column) -> Column:
    """Format an IPv4 integer in dotted-quad notation."""
    return F.concat_ws(
        ".", *(F.shiftright(ip_number, bits) % 256 for bits in (24, 16, 8, 0))
    )


def ipv4_to_padded_hex(ip_number: Column) -> Column:
    """Format an IPv4 integer as hex, right-padded with zeros to the IPv6 width of 32 digits."""
    return F.rpad(F.lpad(F.hex(ip_number), 8, "0"), 32, "0")


def address_digits(address: Column) -> Column:
    """Normalize an IPv4 or IPv6 address to 32 hex digits, network part first; null if malformed."""

    def pad_hextets(hextets: Column) -> Column:
        return F.array_join(
            F.transform(F.split(hextets, ":"), lambda x: F.lpad(x, 4, "0")), ""
        )

    # Without "::", head and tail are both the full address. An empty side pads to one zero hextet.
    head = pad_hextets(F.substring_index(address, "::", 1))
    tail = pad_hextets(F.substring_index(address, "::", -1))
    ipv6_hex = F.upper(F.concat(F.rpad(head, 32 - F.length(tail), "0"), tail))
    return F.coalesce(
        ipv4_to_padded_hex(ipv4_number(address)), F.when(is_ipv6(address), ipv6_hex)
    )


def network_prefix(hex_digits: Column, prefix_length: Column) -> Column:
    """Build a join key that matches exactly when the first ``prefix_length`` bits are equal."""
    n_full_digits = F.shiftright(prefix_length, 2)
    next_digit = F.instr(
        F.lit("123456789ABCDEF"), F.substring(hex_digits, n_full_digits + 1, 1)
    )
    leading_bits = F.call_function("shiftright", next_digit, 4 - prefix_length % 4)
    return F.concat(F.left(hex_digits, n_full_digits), leading_bits.cast("string"))
