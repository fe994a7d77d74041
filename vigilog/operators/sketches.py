"""Approximate profiles, computed in a single pass using fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.functions.times import parse_timestamp
from vigilog.relational.columns import compute_once, explode_variants
from vigilog.relational.statistics import unpivot_numeric

PERCENTILES = (25, 50, 75, 99)
HIGH_CARDINALITY_COLUMNS = (
    "source_ip",
    "destination_ip",
    "proxy_ip",
    "geo_location",
    "device_info",
)


def approx_percentiles(
    df: DataFrame,
    group_column: str,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per non-null group and column, with rank error up to ``n / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("value", fractions, accuracy)
    return (
        unpivot_numeric(df, columns, keep=[group_column])
        .dropna()
        .groupBy(group_column, "column_name")
        .agg(F.count("*").alias("n"), estimates.alias("estimate"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select(
            group_column, "column_name", "n", F.inline(F.arrays_zip("pct", "estimate"))
        )
        .select(group_column, "column_name", "pct", "n", "estimate")
    )


def monthly_source_sketches(log: DataFrame, log2_entries: int = 13) -> DataFrame:
    """Return the record count and a mergeable sketch of source IPs per attack type and month.

    A theta sketch keeps the smallest hashes of a set. Unlike a HyperLogLog estimate, its estimate
    does not depend on record order. The default size gives a relative error of about 1.1%.
    """
    month = F.substring(parse_timestamp(F.col("ts")).cast("string"), 1, 7)
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketch = F.theta_sketch_agg(F.xxhash64("source_ip"), log2_entries)
    return (
        compute_once(log, period=month)
        .dropna(subset=["attack_type", "period", "source_ip"])
        .groupBy("attack_type", "period")
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
    )


def estimate_distinct_sources(sketches: DataFrame, log2_entries: int = 13) -> DataFrame:
    """Estimate distinct sources per attack type from sketches, by month and for the period ``all``.

    Sketches for the same month, such as those from separate loads, are merged.
    """
    merged_sketch = F.theta_union_agg("sketch", log2_entries)
    return (
        sketches.withColumn("period", F.explode(F.array("period", F.lit("all"))))
        .groupBy("attack_type", "period")
        .agg(
            F.sum("n").alias("n"),
            F.theta_sketch_estimate(merged_sketch).alias("n_sources"),
        )
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str] = HIGH_CARDINALITY_COLUMNS,
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Estimate counts for all values that make up at least ``min_share`` of their string column.

    No value with a share below ``min_share - max_error`` is returned. The error of each estimate
    is at most ``max_error`` times the column's non-null row count.
    """
    # A frequent-items sketch with k counters has an error bound of 3.5 / k. It gets half the error
    # budget, leaving room for a threshold that separates required values from excluded ones.
    threshold = min_share - max_error / 2
    n_counters = math.ceil(7 / max_error)
    n_candidates = math.ceil(1 / (min_share - max_error))
    top_k = F.call_function(
        "approx_top_k", F.col("item"), F.lit(n_candidates), F.lit(n_counters)
    )
    return (
        df.select(
            explode_variants(
                {"column_name": name, "item": F.col(name)} for name in columns
            )
        )
        .dropna()
        .groupBy("column_name")
        .agg(top_k.alias("top"), F.count("*").alias("n_total"))
        .select("column_name", F.inline("top").alias("item", "n_estimate"), "n_total")
        .where(F.col("n_estimate") >= F.col("n_total") * threshold)
    )
