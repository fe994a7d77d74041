"""Data profiling queries: exact and approximate statistics, frequencies and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilog.operators import features, profile, sketches
from vigilog.relational import statistics
from vigilog.schemas import LOG_COLUMN_TYPES
from vigilog.sources.files import join_path
from vigilog.sources.tables import load, save
from vigilog.workspace import new_scratch_path


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for ports, packet length and anomaly score."""
    return statistics.describe_columns(
        load(spark, data_dir, "attack_log"), profile.NUMERIC_COLUMNS
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values per column."""
    return profile.null_profile(load(spark, data_dir, "attack_log"))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative frequency of each categorical value, for use in pie charts."""
    return profile.category_shares(load(spark, data_dir, "attack_log"))


def device_and_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full, ranked frequency tables for user agents and reported locations."""
    log = load(spark, data_dir, "attack_log")
    return profile.value_counts(log, ["device_info", "geo_location"]).drop("share")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts per column and list the values of low-cardinality columns."""
    return profile.count_distinct_values(
        load(spark, data_dir, "attack_log"), list(LOG_COLUMN_TYPES)
    )


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range covered by the log."""
    return profile.time_range(load(spark, data_dir, "attack_log"))


def time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per hour, day, week and month."""
    return profile.time_histogram(load(spark, data_dir, "attack_log"))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of packet length and anomaly score with fixed-width bins."""
    return profile.numeric_histograms(load(spark, data_dir, "attack_log"))


def recode_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode alerts, signature and severity as numbers; unknown and absent alerts stay distinct."""
    return features.recode(load(spark, data_dir, "attack_log"))


def preview_rows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the first ``k`` records of the log."""
    return profile.preview(load(spark, data_dir, "attack_log"), k)


def sample_device(
    spark: SparkSession, data_dir: str, k: int = 1, seed: int = 42
) -> DataFrame:
    """Return the user agents from a reproducible sample of ``k`` records."""
    log = load(spark, data_dir, "attack_log")
    return profile.sample_rows(log.select("row_id", "device_info"), k, seed)


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate numeric quartiles and tail percentiles per attack type in constant memory."""
    log = load(spark, data_dir, "attack_log")
    return sketches.approx_percentiles(log, "attack_type", profile.NUMERIC_COLUMNS)


def approx_distinct_sources(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Save source IP sketches per attack type and month, then estimate distinct source counts."""
    monthly_sketches = sketches.monthly_source_sketches(
        load(spark, data_dir, "attack_log")
    )
    output_dir = tables or new_scratch_path(spark, "sketches")
    return sketches.estimate_distinct_sources(
        save(monthly_sketches, join_path(output_dir, "source_sketches"))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among IPs, locations and user agents without a counter for every value."""
    return sketches.find_heavy_hitters(load(spark, data_dir, "attack_log"))
