"""End-to-end entry points for the enrichment, exploration and profiling jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.operators import payloads
from vigilog.operators.correlogram import MAX_LAG
from vigilog.operators.flows import TOP_COUNTRIES
from vigilog.plans import ingest, reports
from vigilog.plans.enrichment import EnrichmentPaths, run_enrichment
from vigilog.sources import archive
from vigilog.sources.files import join_path
from vigilog.sources.tables import load, table_path
from vigilog.streaming.replay import split_into_batches
from vigilog.workspace import new_scratch_path


def enrich_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the log, split its timestamp and audit its payloads, saving every stage."""
    paths = EnrichmentPaths.in_folder(data_dir)
    return run_enrichment(spark, paths, new_scratch_path(spark, "enrich")).table


def enrich_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and enrich the archived CSV files, returning the main enrichment and audit columns."""
    scratch_dir = new_scratch_path(spark, "enrich-files")
    archive.restore_log_files(
        load(spark, data_dir, "log_files"), join_path(scratch_dir, "files")
    )
    ingest.ingest_log(
        spark, join_path(scratch_dir, "files"), join_path(scratch_dir, "log")
    )
    accepted_path = ingest.get_outcome_path(join_path(scratch_dir, "log"), "accepted")
    paths = replace(EnrichmentPaths.in_folder(data_dir), log=accepted_path)
    enriched = run_enrichment(spark, paths, join_path(scratch_dir, "enriched")).table

    output_columns = [
        "ts",
        "source_ip",
        "destination_ip",
        "attack_type",
        "geo_lat",
        "geo_lon",
        "geo_location",
        "event_day",
        "event_clock",
    ]
    return payloads.build_audit_table(
        enriched, keep=["file_path", *output_columns]
    ).select(
        archive.extract_file_id(F.col("file_path")).alias("file_id"),
        *output_columns,
        "header_diff",
        "valid_headers",
        "is_filler",
    )


def attack_exploration_report(
    spark: SparkSession, data_dir: str, k: int = TOP_COUNTRIES, max_lag: int = MAX_LAG
) -> DataFrame:
    """Save all exploration reports and return their row counts and control totals."""
    log_path = table_path(data_dir, "attack_log")
    ranges_path = table_path(data_dir, "ip_ranges")
    return reports.run_exploration_report(
        spark,
        log_path,
        ranges_path,
        new_scratch_path(spark, "exploration"),
        top_countries=k,
        max_lag=max_lag,
    )


def explore_log_files(
    spark: SparkSession,
    data_dir: str,
    rows: str = "source_country",
    columns: str = "severity",
    k: int = 15,
    max_lag: int = 120,
) -> DataFrame:
    """Run the reports after each of two batches of archived CSV files and return the final reports.

    Both batches are restored into the same landing directory. Files with an odd ID are gzipped.
    """
    scratch_dir = new_scratch_path(spark, "explore-files")
    ranges_path = table_path(data_dir, "ip_ranges")
    landing_dir = join_path(scratch_dir, "files")
    is_odd = F.pmod("file_id", F.lit(2)) == 1
    options = {"rows": rows, "columns": columns, "top_countries": k, "max_lag": max_lag}
    for batch_id, batch in enumerate(
        split_into_batches(load(spark, data_dir, "log_files"), 2, "file_id")
    ):
        archive.restore_log_files(
            batch.where(~is_odd), join_path(landing_dir, f"{batch_id}-plain")
        )
        archive.restore_log_files(
            batch.where(is_odd), join_path(landing_dir, f"{batch_id}-gzip"), "gzip"
        )
        report = reports.run_custom_report(
            spark, landing_dir, ranges_path, join_path(scratch_dir, "out"), **options
        )
    return report.side_by_side()


def profile_and_map_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the log's profiles, recoded values and map points, and return a map layer summary."""
    log_path = table_path(data_dir, "attack_log")
    ranges_path = table_path(data_dir, "ip_ranges")
    return reports.run_profile_report(
        spark, log_path, ranges_path, new_scratch_path(spark, "profile")
    )


def ip_location_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the location cache and query it again; ``reused`` indicates a cache hit."""
    log = load(spark, data_dir, "attack_log")
    ranges = load(spark, data_dir, "ip_ranges")
    cache_dir = new_scratch_path(spark, "location-cache")
    reports.get_or_compute_locations(log, ranges, cache_dir)
    locations, cache_hit = reports.get_or_compute_locations(log, ranges, cache_dir)
    return locations.withColumn("reused", F.lit(cache_hit))
