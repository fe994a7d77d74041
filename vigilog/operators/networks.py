"""IP geolocation against databases of CIDR networks, which may be nested."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilog.functions.addresses import (
    address_digits,
    ip_version,
    ipv4_to_padded_hex,
    ipv4_number,
    network_prefix,
)
from vigilog.functions.encoding import map_values
from vigilog.relational.lookup import LookupTable
from vigilog.relational.ranking import deduplicate_by_key
from vigilog.schemas import LOCATION_FIELDS

_NETWORK_FIELDS = ("network", *LOCATION_FIELDS)


def _base_address() -> Column:
    return F.substring_index("network", "/", 1)


def _prefix_length() -> Column:
    return F.substring_index("network", "/", -1).cast("int")


def _match_longest_prefix(
    addresses: DataFrame, key: str, blocks: DataFrame
) -> DataFrame:
    """Join the most specific network to ``addresses``, which need ``ip_version`` and ``digits``.

    Each address probes one join key per prefix length in use, and each probe matches at most one
    network. Most probes have no match and are filtered out before the shuffle.
    """
    networks = LookupTable.stored(
        blocks.select(
            ip_version(_base_address()).alias("ip_version"),
            _prefix_length().alias("length"),
            address_digits(_base_address()).alias("digits"),
            *_NETWORK_FIELDS,
        )
        .withColumn("prefix", network_prefix(F.col("digits"), F.col("length")))
        .drop("digits")
    )
    # Safe to collect: there are at most 33 prefix lengths for IPv4 and 129 for IPv6.
    length_rows = (
        networks.table.groupBy("ip_version").agg(F.collect_set("length")).collect()
    )
    lengths_by_version = {
        version: F.lit(prefix_lengths) for version, prefix_lengths in length_rows
    }
    lengths = map_values(F.col("ip_version"), lengths_by_version).cast("array<int>")

    probes = addresses.withColumn("length", F.explode_outer(lengths))
    probes = probes.withColumn(
        "prefix", network_prefix(F.col("digits"), F.col("length"))
    )
    # Always keep the first probe of each address, so that unmatched addresses stay in the output.
    is_first = F.col("length").eqNullSafe(F.get(lengths, 0))
    join_keys = ["ip_version", "length", "prefix"]
    matches = networks.attach(
        networks.drop_misses(probes, join_keys, is_first), join_keys, spread_by=[key]
    )
    matches = matches.where(F.col("network").isNotNull() | is_first)
    longest_matches = deduplicate_by_key(
        matches, [key], [F.col("network").isNull(), F.desc("length")]
    )
    return longest_matches.drop("digits", "length", "prefix")


def locate_in_networks(addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``ip_version``, the most specific ``network`` and its location to unique addresses.

    Null fields of the matched network stay null; they are not inherited from a parent network.
    """
    address = F.col("address")
    parsed_addresses = addresses.withColumns(
        {"ip_version": ip_version(address), "digits": address_digits(address)}
    )
    return _match_longest_prefix(parsed_addresses, "address", blocks)


def _with_next_start(df: DataFrame) -> DataFrame:
    """Add ``next_start``, the next ``ip_start`` in ascending order.

    To avoid a global sort, rows are only sorted within their /16 bucket. The last row of each
    bucket looks up the first start of the next non-empty bucket in a table of at most 65,536 rows.
    """
    df = df.withColumn("_bucket", F.shiftright("ip_start", 16))
    next_bucket_starts = (
        df.groupBy("_bucket")
        .agg(F.min("ip_start").alias("first"))
        .select(
            "_bucket",
            F.lead("first").over(Window.orderBy("_bucket")).alias("_following"),
        )
    )
    next_in_bucket = F.lead("ip_start").over(
        Window.partitionBy("_bucket").orderBy("ip_start")
    )
    return (
        df.join(F.broadcast(next_bucket_starts), "_bucket")
        .withColumn("next_start", F.coalesce(next_in_bucket, "_following"))
        .drop("_bucket", "_following")
    )


def blocks_to_ranges(blocks: DataFrame) -> DataFrame:
    """Flatten the IPv4 networks into disjoint ranges, splitting networks around their subnets.

    The most specific network changes exactly where some network starts or ends, so each interval
    between two consecutive boundaries is one maximal range.
    """
    ipv4 = blocks.where(~F.col("network").contains(":"))
    start = ipv4_number(_base_address())
    block_size = F.pow(F.lit(2), 32 - _prefix_length()).cast("long")
    boundaries = ipv4.select(
        F.explode(F.array(start, start + block_size)).alias("ip_start")
    ).distinct()
    intervals = _with_next_start(boundaries).withColumns(
        {"ip_version": F.lit(4), "digits": ipv4_to_padded_hex(F.col("ip_start"))}
    )
    return (
        _match_longest_prefix(intervals.dropna(subset="next_start"), "ip_start", ipv4)
        .dropna(subset="network")
        .select("ip_start", (F.col("next_start") - 1).alias("ip_end"), *_NETWORK_FIELDS)
    )


def find_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Return the ranges that overlap the next range; empty if and only if all are disjoint."""
    return _with_next_start(ranges).where(F.col("next_start") <= F.col("ip_end"))
