"""Joins from a large, skewed table to a lookup table of unknown size.

The lookup table's size is measured once. If it fits under ``spark.vigilog.broadcastBytes`` it is
broadcast, and the large side is never shuffled. Otherwise both sides are shuffled, and hot keys are
salted so that no single task receives all rows for such a key. Measuring up front matters: adaptive
query execution only switches to a broadcast join after it has begun to shuffle both sides.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, StringType, StructField

from vigilog.workspace import materialize

BROADCAST_BYTES_CONF = "spark.vigilog.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 32

_NUM_HASH_BUCKETS = 2**16
# A table inlined in an expression is copied per task, not per executor, so its budget is smaller.
_INLINE_BUDGET_FRACTION = 1 / 16
# Keys get only part of the broadcast budget, to leave room for their looked-up values.
_KEY_BUDGET_FRACTION = 1 / 4
_MAX_LINEAR_SEARCH_ENTRIES = 64
# The Bloom filter has a 64-bit word for every few lookup rows. A key sets three bits in one word.
_BYTES_PER_FILTER_WORD = 1024
_MAX_FILTER_WORDS = 2**21


def field_bytes(field: StructField) -> Column:
    """Estimate the size in bytes of one ``field`` value in a hash table."""
    size = F.lit(8).cast("long")
    if isinstance(field.dataType, StringType | BinaryType) or not isinstance(
        field.dataType, AtomicType
    ):
        size += F.coalesce(
            F.octet_length(F.col(field.name).cast("string")) + 8, F.lit(0)
        )
    return size


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of one row of ``df`` in a hash table."""
    return sum(map(field_bytes, df.schema), F.lit(ROW_OVERHEAD_BYTES))


@dataclass(frozen=True)
class LookupTable:
    """The lookup side of a join, with its measured size in bytes."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def measured(cls, df: DataFrame) -> LookupTable:
        """Create a lookup table by measuring ``df``, which should be cheap to rescan."""
        return cls(df, df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0)

    @classmethod
    def stored(cls, df: DataFrame) -> LookupTable:
        """Materialize a derived DataFrame so it is computed only once, then measure it."""
        return cls.measured(materialize(df))

    @classmethod
    def most_frequent(
        cls, counts_df: DataFrame, count_col: str
    ) -> tuple[LookupTable, DataFrame]:
        """Split materialized key counts into the most frequent keys and the remainder.

        Returns a broadcastable lookup table of the keys with the highest ``count_col``, and the
        rows of ``counts_df`` for all other keys.
        """
        keys_df = counts_df.drop(count_col)
        freq_level = _log_scale_level(F.col(count_col))
        bytes_by_level = dict(
            counts_df.groupBy(freq_level)
            .agg(F.sum(estimate_row_bytes(keys_df)))
            .collect()
        )
        full_lookup = cls(keys_df, sum(bytes_by_level.values()))
        top_levels = _select_top_levels(
            bytes_by_level, _KEY_BUDGET_FRACTION * full_lookup._broadcast_bytes
        )
        frequent_df = materialize(
            counts_df.where(freq_level.isin(top_levels)).drop(count_col)
        )
        return cls(
            frequent_df, sum(map(bytes_by_level.get, top_levels))
        ), counts_df.where(~freq_level.isin(top_levels))

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.n_bytes <= self._broadcast_bytes

    @property
    def _broadcast_bytes(self) -> int:
        conf = self.table.sparkSession.conf
        return int(conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))

    @property
    def _fits_partitions(self) -> bool:
        """Whether the average size per shuffle partition is within the broadcast threshold."""
        n_partitions = int(
            self.table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return self.n_bytes <= n_partitions * self._broadcast_bytes

    def select(self, *columns: Column | str) -> LookupTable:
        """Select or rename columns. The measured size remains an upper bound."""
        return replace(self, table=self.table.select(*columns))

    def attach(
        self,
        rows: DataFrame,
        on: Sequence[str] | Mapping[str, Column],
        how: str = "left",
        *,
        where: Column | None = None,
        spread_by: Sequence[str] = (),
        traffic: DataFrame | None = None,
        avoid_sort: bool = False,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table and add its non-key columns.

        Args:
            on: The table's join key columns, or a mapping from them to expressions over ``rows``.
            how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
            where: An additional join condition.
            spread_by: Columns that vary among rows with the same key. Their hash is the salt,
                which keeps salting deterministic across task retries. Omit if keys are unique.
            traffic: A cheaper DataFrame with the same keys as ``rows``, used to detect hot keys.
            avoid_sort: Use a shuffle hash join if each partition of the table fits in memory, so
                that ``rows`` are not sorted and spilled. Intended for unique keys.
        """
        key_exprs = (
            on if isinstance(on, Mapping) else {name: F.col(name) for name in on}
        )
        schema = self.table.schema
        join_keys = {
            f"_key_{name}": expr.cast(schema[name].dataType)
            for name, expr in key_exprs.items()
        }
        lookup_df = self.table.withColumnsRenamed(dict(zip(key_exprs, join_keys)))

        use_broadcast = self.fits_broadcast
        if spread_by and not use_broadcast:
            bucket = _hash_bucket(*join_keys.values())
            salt_counts = _compute_salt_counts(
                rows if traffic is None else traffic, bucket
            )
            salt_values = F.sequence(
                F.lit(0), _get_salt_count(salt_counts, _hash_bucket(*join_keys)) - 1
            )
            lookup_df = lookup_df.withColumn("_salt", F.explode(salt_values))
            join_keys["_salt"] = F.pmod(
                F.xxhash64(*spread_by), _get_salt_count(salt_counts, bucket)
            ).cast("int")
        # Always hint the join strategy, so the measured size overrides Spark's own estimate.
        strategy = "shuffle_hash" if avoid_sort and self._fits_partitions else "merge"
        lookup_df = (
            F.broadcast(lookup_df) if use_broadcast else lookup_df.hint(strategy)
        )

        conditions = [F.col(name) == expr for name, expr in join_keys.items()]
        if where is not None:
            conditions.append(where)
        return rows.join(lookup_df, conditions, how).drop(*join_keys)

    def attach_to_wide(
        self, rows: DataFrame, on: str, key_expr: Column, spread_by: Sequence[str]
    ) -> DataFrame:
        """Run a left :meth:`attach` on materialized ``rows`` that cost more to shuffle than rescan.

        A table too large to broadcast is pruned to the entries that ``key_expr`` references. If it
        is still too large, the most frequently referenced entries are broadcast, and only rows that
        do not match them are shuffle-joined to the rest. The key column ``on`` should be unique.
        """
        join_keys = {on: key_expr}
        typed_key = key_expr.cast(self.table.schema[on].dataType)
        if self.fits_broadcast:
            return self.attach(rows, join_keys)
        freq_level = F.col("_level")
        is_matched = F.col("_found").isNotNull()
        key_levels_df = rows.groupBy(typed_key.alias(on)).agg(
            _log_scale_level(F.count("*")).alias("_level")
        )
        joined_keys_df = self.select("*", F.lit(True).alias("_found")).attach(
            key_levels_df, [on]
        )
        # Keep unmatched keys only if they repeat, because they may be hot keys.
        referenced_df = materialize(joined_keys_df.where(is_matched | (freq_level > 0)))
        level_sizes_df = referenced_df.groupBy(is_matched, freq_level).agg(
            F.sum(estimate_row_bytes(self.table))
        )
        level_sizes = {True: {}, False: {}}
        for matched, level, n_bytes in level_sizes_df.collect():
            level_sizes[matched][level] = n_bytes

        def build_lookup(levels: Sequence[int], matched: bool = True) -> LookupTable:
            subset_df = referenced_df.where(
                freq_level.isin(levels) & (is_matched == matched)
            ).drop("_level", "_found")
            return LookupTable(
                subset_df, sum(level_sizes[matched][level] for level in levels)
            )

        levels = sorted(level_sizes[True], reverse=True)
        n_broadcast_levels = len(
            _select_top_levels(level_sizes[True], self._broadcast_bytes)
        )
        if n_broadcast_levels in (0, len(levels)):
            return build_lookup(levels).attach(
                rows, join_keys, spread_by=spread_by, avoid_sort=True
            )
        frequent_lookup = build_lookup(levels[:n_broadcast_levels])
        rare_lookup = build_lookup(levels[n_broadcast_levels:])
        unmatched_lookup = build_lookup(
            _select_top_levels(
                level_sizes[False], _KEY_BUDGET_FRACTION * self._broadcast_bytes
            ),
            matched=False,
        )
        remaining_df = frequent_lookup.attach(rows, join_keys, "left_anti")
        # Only null and unmatched keys can still be hot. They match nothing, so their rows can go to
        # any partition, and salting them needs no extra counting pass.
        flagged_df = unmatched_lookup.select(on, F.lit(True).alias("_unknown")).attach(
            remaining_df, join_keys
        )
        is_null_or_unmatched = typed_key.isNull() | F.col("_unknown")
        salt = F.when(is_null_or_unmatched, F.hash(typed_key, *spread_by)).otherwise(
            F.hash(typed_key)
        )
        remaining_joined_df = rare_lookup.select(
            "*", F.hash(on).alias("_scatter")
        ).attach(flagged_df, {**join_keys, "_scatter": salt}, avoid_sort=True)
        return frequent_lookup.attach(rows, join_keys, "inner").unionByName(
            remaining_joined_df.drop("_unknown")
        )

    def drop_misses(
        self, rows: DataFrame, on: Sequence[str], keep_condition: Column
    ) -> DataFrame:
        """Filter out ``rows`` whose join keys are not in the table, ahead of a shuffle join.

        Uses a bounded-size Bloom filter, so every matching row is kept along with a few false
        positives. Rows satisfying ``keep_condition`` are always kept, and nothing is filtered if
        the table can be broadcast.
        """
        if self.fits_broadcast:
            return rows
        join_keys = [F.col(name).cast(self.table.schema[name].dataType) for name in on]
        n_words = min(1 + self.n_bytes // _BYTES_PER_FILTER_WORD, _MAX_FILTER_WORDS)
        hash_cols = {"_hash": F.xxhash64(*join_keys)}
        word_index = F.pmod(F.shiftright("_hash", 18), F.lit(n_words))
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (0, 6, 12)
            )
        )
        bloom_filter = self.table.withColumns(hash_cols).groupBy(
            word_index.alias("_word")
        )
        bloom_filter = materialize(bloom_filter.agg(F.bit_or(bitmask).alias("_bits")))
        return (
            rows.withColumns(hash_cols)
            .join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
            .where(keep_condition | (F.col("_bits").bitwiseAND(bitmask) == bitmask))
            .drop("_hash", "_word", "_bits")
        )

    def attach_each(
        self, rows: DataFrame, on: str, key_array: Column, output_col: str, row_key: str
    ) -> DataFrame:
        """Add ``output_col``, an array of the lookup row (or null) for each key in ``key_array``.

        ``on`` must be unique in the table, and ``row_key`` in ``rows``. A small table is inlined in
        the expression as a hash table, which avoids a shuffle. For a larger table the keys are
        exploded, joined and collected back into an array.
        """
        if replace(self, n_bytes=self.n_bytes / _INLINE_BUDGET_FRACTION).fits_broadcast:
            return rows.withColumn(
                output_col, F.transform(key_array, self._inlined(on))
            )
        entry_lookup = replace(
            self, table=self.table.select(on, F.struct("*").alias("entry"))
        )
        exploded_df = rows.select(row_key, F.posexplode(key_array).alias("place", on))
        indexed_entries = F.collect_list(F.struct("place", "entry"))
        sorted_entries = F.array_sort(
            indexed_entries, lambda a, b: a["place"] - b["place"]
        )["entry"]
        entries_df = entry_lookup.attach(exploded_df, [on], spread_by=[row_key])
        joined_df = rows.join(
            entries_df.groupBy(row_key).agg(sorted_entries.alias(output_col)),
            row_key,
            "left",
        )
        default_value = F.when(key_array.isNotNull(), F.array())
        return joined_df.select(
            *rows.columns, F.coalesce(output_col, default_value).alias(output_col)
        )

    def _inlined(self, on: str) -> Callable[[Column], Column]:
        """Return a function that looks up a key's row in an inlined hash table.

        Spark's built-in map type is avoided because its lookups are linear scans.
        """
        n_buckets = 1 + self.n_bytes // (2 * ROW_OVERHEAD_BYTES)

        def get_bucket_id(key: Column) -> Column:
            return F.pmod(F.hash(key), F.lit(n_buckets))

        grouped = self.table.groupBy(get_bucket_id(F.col(on)))
        json_by_bucket = dict(
            grouped.agg(F.to_json(F.collect_list(F.struct("*")))).collect()
        )
        buckets_json = ",".join(
            json_by_bucket.get(bucket_id, "[]") for bucket_id in range(n_buckets)
        )
        buckets = F.from_json(
            F.lit(f"[{buckets_json}]"), ArrayType(ArrayType(self.table.schema))
        )

        def find_row(key: Column) -> Column:
            return F.get(
                F.filter(
                    F.get(buckets, get_bucket_id(key)), lambda row: row[on] == key
                ),
                0,
            )

        return find_row


def _log_scale_level(count: Column) -> Column:
    """Bin a count on a log scale. Four levels per doubling gives at most 256 for any row count."""
    return F.floor(4 * F.log2(count))


def _select_top_levels(
    bytes_by_level: Mapping[int, int], max_bytes: float
) -> list[int]:
    """Return the highest levels whose cumulative size is at most ``max_bytes``."""
    levels = sorted(bytes_by_level, reverse=True)
    return levels[
        : bisect(list(accumulate(map(bytes_by_level.get, levels))), max_bytes)
    ]


def _hash_bucket(*keys: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS)).cast("int")


def _compute_salt_counts(rows: DataFrame, bucket: Column) -> dict[int, int]:
    """Return the number of salt values needed for each skewed hash bucket.

    Counting by hash bucket rather than by key keeps this aggregation small.
    """
    # Use several splits per partition to balance the load when splits hash to the same partition.
    n_splits = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = rows.select(bucket.alias("slot")).rollup("slot").count()
    # Fewer than n_splits buckets can exceed the split size, so only the largest are collected.
    top_counts = dict(counts_df.orderBy(F.desc("count"), "slot").head(n_splits + 1))
    split_size = top_counts.pop(None, 0) / n_splits
    return {
        bucket_id: math.ceil(n / split_size)
        for bucket_id, n in top_counts.items()
        if n > split_size
    }


def _get_salt_count(salt_counts: Mapping[int, int], bucket: Column) -> Column:
    if not salt_counts:
        return F.lit(1)
    if len(salt_counts) > _MAX_LINEAR_SEARCH_ENTRIES:
        dense_counts = [
            salt_counts.get(bucket_id, 1) for bucket_id in range(_NUM_HASH_BUCKETS)
        ]
        return F.get(F.from_json(F.lit(str(dense_counts)), "array<int>"), bucket)
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.coalesce(F.try_element_at(salt_count_map, bucket), F.lit(1))
