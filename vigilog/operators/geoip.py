"""Geolocate IPv4 addresses using a database of disjoint address ranges."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.addresses import ipv4_number, is_ipv4
from vigilog.relational.columns import (
    compute_once,
    explode_variants,
    replace_columns,
    total,
)
from vigilog.relational.lookup import ROW_OVERHEAD_BYTES, LookupTable, field_bytes
from vigilog.relational.ranking import share_of_group
from vigilog.schemas import ADDRESS_ROLES, LOCATION_FIELDS

# A bucket with more range starts than this is split into 2**_SPLIT_BITS sub-buckets.
MAX_STARTS_PER_BUCKET = 16

_SPLIT_BITS = 4
_BUCKET_BITS = range(0, 33, 2)
# Before any split, the index may hold this many rows per range, plus a small fixed allowance.
_MAX_REPLICATION_FACTOR = 3
_REPLICATION_ALLOWANCE = 20_000
# Split buckets are inlined in the query plan. Beyond this limit, only the fullest are split.
_MAX_SPLITS = 2**17


class RangeIndex:
    """A bucketed range table that turns range joins into equi-joins.

    A join on ``between`` alone compares every address with every range. Instead, the address space
    is partitioned into buckets, each range is replicated to the buckets it overlaps, and an address
    is compared only with the ranges in its bucket. Buckets start as narrow as the replication limit
    allows, and oversized ones are split recursively, so an address has at most 17 candidate ranges.
    If a table needs more than ``_MAX_SPLITS`` splits, the least oversized buckets are left unsplit
    and may exceed that bound.

    The table may hold several databases, identified by the ``by`` columns. The rows to geolocate
    must then have those columns too.
    """

    def __init__(self, ranges: DataFrame, by: Sequence[str] = ()) -> None:
        self.by = tuple(by)
        sizes = _estimate_sizes_by_bucket_width(ranges)
        self._bits = min(sizes, default=0)
        self._field_bytes = sizes.get(self._bits) or dict.fromkeys(ranges.columns, 0)
        self._crowded = _find_oversized_buckets(ranges, self.by, self._bits)
        self.copies = self._copy_into_buckets(ranges)
        if self._crowded:
            size_aggs = (
                total(field_bytes(field)).alias(field.name) for field in ranges.schema
            )
            self._field_bytes = self.copies.agg(*size_aggs).first().asDict()

    def fits_broadcast(self, fields: Sequence[str] = LOCATION_FIELDS) -> bool:
        """Return whether the lookup for ``fields`` is small enough to broadcast."""
        return self._lookup(fields).fits_broadcast

    def locate(
        self,
        df: DataFrame,
        address_col: str,
        fields: Sequence[str] = LOCATION_FIELDS,
        *,
        prefix: str = "",
        spread_by: Sequence[str] = (),
        how: str = "left",
    ) -> DataFrame:
        """Append ``fields`` of the range containing each address, or nulls if unlisted or malformed.

        If addresses repeat, pass columns that distinguish the rows in ``spread_by`` to reduce skew.
        With ``how`` set to ``inner``, unmatched rows are dropped.
        """
        ip_int = F.col("_number")
        parsed = ipv4_number(F.col(address_col))
        # Only inner joins make Spark infer a filter on the parsed address, which would parse it twice.
        if how == "inner":
            df = compute_once(df, _number=parsed)
        else:
            df = df.withColumn("_number", parsed)
        located = self._lookup(fields, prefix).attach(
            df,
            {
                **{name: F.col(name) for name in self.by},
                "bucket": self._bucket_of("_number"),
            },
            how,
            where=ip_int.between(F.col("_first"), F.col("_last")),
            spread_by=spread_by or [address_col],
        )
        return located.drop("_number", "_first", "_last")

    def _lookup(self, fields: Sequence[str], prefix: str = "") -> LookupTable:
        n_rows = self._field_bytes["ip_start"] // 8
        used_columns = (*self.by, "ip_start", "ip_end", *fields)
        n_bytes = n_rows * (ROW_OVERHEAD_BYTES + 8) + sum(
            map(self._field_bytes.get, used_columns)
        )
        return LookupTable(self.copies, n_bytes).select(
            *self.by,
            "bucket",
            F.col("ip_start").alias("_first"),
            F.col("ip_end").alias("_last"),
            *(F.col(field).alias(prefix + field) for field in fields),
        )

    def _is_crowded(self, ip_int_col: str, bits: int) -> Column:
        return F.expr(
            f"shiftright({ip_int_col}, {bits}) IN ({str(self._crowded[bits])[1:-1]})"
        )

    def _bucket_of(self, ip_int_col: str) -> Column:
        """Return the start address of the bucket containing the address in ``ip_int_col``."""
        bucket = _clear_low_bits(F.col(ip_int_col), self._bits)
        for bits in self._crowded:
            sub_bucket = _clear_low_bits(F.col(ip_int_col), bits - _SPLIT_BITS)
            bucket = F.when(self._is_crowded(ip_int_col, bits), sub_bucket).otherwise(
                bucket
            )
        return bucket

    def _copy_into_buckets(self, ranges: DataFrame) -> DataFrame:
        def list_buckets(start: Column, end: Column, bits: int) -> Column:
            return F.sequence(_clear_low_bits(start, bits), end, F.lit(2**bits))

        start = F.col("ip_start")
        end = F.col("ip_end")
        bucket = F.col("bucket")
        replicated = ranges.withColumn(
            "bucket", F.explode(list_buckets(start, end, self._bits))
        )
        for bits in self._crowded:
            overlap = F.greatest(start, bucket), F.least(end, bucket + (2**bits - 1))
            sub_buckets = F.when(
                self._is_crowded("bucket", bits),
                list_buckets(*overlap, bits - _SPLIT_BITS),
            )
            replicated = replicated.withColumn(
                "bucket", F.explode(sub_buckets.otherwise(F.array(bucket)))
            )
        return replicated


def _clear_low_bits(number: Column, bits: int) -> Column:
    return number.bitwiseAND(-(2**bits))


def _estimate_sizes_by_bucket_width(ranges: DataFrame) -> dict[int, dict[str, int]]:
    """Estimate bytes per index column for each bucket width (in bits) within the replication limit."""
    n_replicas = F.expr("shiftright(ip_end, bits) - shiftright(ip_start, bits) + 1")
    size_aggs = (
        F.sum(n_replicas * field_bytes(field)).alias(field.name)
        for field in ranges.schema
    )
    candidates = (
        ranges.withColumn("bits", F.explode(F.lit(list(_BUCKET_BITS))))
        .groupBy("bits")
        .agg(F.struct(*size_aggs), F.sum(n_replicas - _MAX_REPLICATION_FACTOR))
        .collect()
    )
    return {
        bits: size.asDict()
        for bits, size, excess in candidates
        if excess <= _REPLICATION_ALLOWANCE
    }


def _find_oversized_buckets(
    ranges: DataFrame, by: Sequence[str], max_bits: int
) -> dict[int, list[int]]:
    """Return the IDs of the buckets to split, keyed by width in bits, widest first."""
    widths = list(range(max_bits, _SPLIT_BITS, -_SPLIT_BITS))
    if not widths:
        return {}
    oversized = (
        ranges.withColumn("bits", F.explode(F.lit(widths)))
        .groupBy(*by, "bits", F.expr("shiftright(ip_start, bits) AS number"))
        .count()
        .where(F.col("count") > MAX_STARTS_PER_BUCKET)
        .orderBy(F.desc("count"), F.desc("bits"), "number")
    )
    buckets_by_width = defaultdict(set)
    for row in oversized.head(_MAX_SPLITS):
        buckets_by_width[row.bits].add(row.number)
    return {
        bits: sorted(buckets_by_width[bits])
        for bits in sorted(buckets_by_width, reverse=True)
    }


def locate_roles(
    log: DataFrame,
    index: RangeIndex,
    roles: Sequence[str] = ADDRESS_ROLES,
    fields: Sequence[str] = LOCATION_FIELDS,
) -> DataFrame:
    """Insert the location columns ``<role>_<field>`` after each role's address column.

    If the index is too large to broadcast, only the addresses are shuffled for the lookup, in one
    join for all roles. The full records are shuffled once, on their unique ID, to join the result.
    """
    located = log
    if len(roles) <= 1 or index.fits_broadcast(fields):
        for role in roles:
            located = index.locate(
                located, f"{role}_ip", fields, prefix=f"{role}_", spread_by=["row_id"]
            )
    else:
        addresses = unpivot_addresses(log, roles, index.by)
        matched = index.locate(
            addresses, "address", fields, spread_by=["row_id"], how="inner"
        )
        located = log.join(
            pivot_by_role(matched, roles, fields).hint("merge"), "row_id", "left"
        )
    replacements = {
        f"{role}_ip": role_column_names(role, ["ip", *fields]) for role in roles
    }
    return replace_columns(located, replacements)


def unpivot_addresses(
    log: DataFrame, roles: Sequence[str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the log to one row of ``row_id``, ``role`` and ``address`` per non-null address."""
    addresses = explode_variants(
        {"role": role, "address": F.col(f"{role}_ip")} for role in roles
    )
    return log.select("row_id", *extra_columns, addresses).dropna(subset="address")


def pivot_by_role(
    addresses: DataFrame, roles: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Pivot geolocated :func:`unpivot_addresses` rows to ``<role>_<field>`` columns per ``row_id``."""
    return addresses.groupBy("row_id").agg(
        *(
            F.first(F.when(F.col("role") == role, F.col(field)), True).alias(
                f"{role}_{field}"
            )
            for role in roles
            for field in fields
        )
    )


def role_column_names(role: str, fields: Sequence[str] = LOCATION_FIELDS) -> list[str]:
    """Return the column names that :func:`locate_roles` uses for a role's ``fields``."""
    return [f"{role}_{field}" for field in fields]


def count_addresses(log: DataFrame) -> DataFrame:
    """Count records per role as ``n_<role>`` for each distinct ``address``, including null."""
    addresses = explode_variants(
        {"role": role, "address": F.col(f"{role}_ip")} for role in ADDRESS_ROLES
    )
    counts = (
        F.count_if(F.col("role") == role).alias(f"n_{role}") for role in ADDRESS_ROLES
    )
    return log.select(addresses).groupBy("address").agg(*counts)


def distinct_addresses(log: DataFrame) -> DataFrame:
    """Return the distinct non-null ``address`` strings across all roles."""
    return count_addresses(log).select("address").dropna()


def build_address_directory(log: DataFrame, index: RangeIndex) -> DataFrame:
    """Return each distinct address with its country, city and record count per role."""
    located = index.locate(
        count_addresses(log).dropna(), "address", ["country", "city"]
    )
    return replace_columns(located, {"address": ["address", "country", "city"]})


def compute_location_coverage(log: DataFrame, index: RangeIndex) -> DataFrame:
    """Compute the percentage of geolocated records per role, with failures broken down by reason."""
    address = F.col("address")
    n_non_null = sum(F.col(field).isNotNull().cast("int") for field in LOCATION_FIELDS)
    outcome = (
        F.when(address.isNull(), "missing")
        .when(~is_ipv4(address), "not_ipv4")
        .when(F.col("ip_start").isNull(), "unlisted")
        .when(n_non_null < len(LOCATION_FIELDS), "partial")
        .otherwise("located")
    )
    role_counts = explode_variants(
        {"ip_role": role, "n": F.col(f"n_{role}")} for role in ADDRESS_ROLES
    )
    return (
        index.locate(count_addresses(log), "address", ["ip_start", *LOCATION_FIELDS])
        .withColumn("outcome", outcome)
        .select(role_counts, "outcome", address)
        .where(F.col("n") > 0)
        .groupBy("ip_role", "outcome")
        .agg(total("n").alias("n"), F.count(address).alias("n_addresses"))
        .withColumn("pct", 100 * share_of_group("n", "ip_role"))
    )
