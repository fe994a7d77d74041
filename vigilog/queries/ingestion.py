"""Queries that ingest and validate incoming files and merge them into saved tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.operators import validation
from vigilog.plans import ingest, updates
from vigilog.schemas import LOG_COLUMN_TYPES
from vigilog.sources import archive
from vigilog.sources.files import join_path
from vigilog.sources.tables import load
from vigilog.sources.versioned import SnapshotTable
from vigilog.streaming.replay import split_into_batches
from vigilog.workspace import new_scratch_path


def ingest_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV files and read them by header name into one typed table."""
    folder = new_scratch_path(spark, "ingest-log")
    archive.restore_log_files(
        load(spark, data_dir, "log_files"), join_path(folder, "files")
    )
    accepted = ingest.ingest_log(
        spark, join_path(folder, "files"), join_path(folder, "log")
    ).accepted
    file_id = archive.extract_file_id(F.col("file_path"))
    return accepted.select(file_id.alias("file_id"), *LOG_COLUMN_TYPES)


def _ingest_dump(spark: SparkSession, data_dir: str, dump: str) -> DataFrame:
    folder = new_scratch_path(spark, f"ingest-{dump}")
    archive.restore_dump(
        load(spark, data_dir, "dump_lines"), dump, join_path(folder, "files")
    )
    return ingest.ingest_dump(
        spark, join_path(folder, "files"), join_path(folder, dump), dump
    ).accepted


def ingest_places_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived places dump and read the six fields that geocoding needs."""
    return _ingest_dump(spark, data_dir, "places")


def ingest_regions_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived dump of first-level regions and read it into a typed table."""
    return _ingest_dump(spark, data_dir, "regions")


def ingest_aliases_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived alias dump and read the place ID, alias and historic flag."""
    return _ingest_dump(spark, data_dir, "aliases")


def log_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation errors for each file sent by a collector, and flag duplicate files."""
    return validation.validate_files(load(spark, data_dir, "log_files"))


def validate_log(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """List the missing or invalid values that enrichment and encoding skip, for manual review."""
    folder = tables or new_scratch_path(spark, "validation")
    return ingest.validate_log(
        load(spark, data_dir, "attack_log"), join_path(folder, "findings")
    )


def export_log_by_class(
    spark: SparkSession,
    data_dir: str,
    attack_type: str = "Malware",
    tables: str | None = None,
) -> DataFrame:
    """Export the log without account names, partitioned by attack type, and read one type back."""
    folder = tables or new_scratch_path(spark, "export")
    export = ingest.export_by_class(
        load(spark, data_dir, "attack_log"), join_path(folder, "by_class")
    )
    return ingest.read_class_partition(export, attack_type)


def merge_place_updates(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Upsert the archived places dump into a snapshot of the places table."""
    folder = tables or new_scratch_path(spark, "place-updates")
    places = SnapshotTable(spark, join_path(folder, "places"))
    places.write(load(spark, data_dir, "places"), 0)
    lines = load(spark, data_dir, "dump_lines").where(F.col("dump") == "places")
    return updates.merge_place_updates(places, lines, join_path(folder, "quarantine"))


def merge_daily_counts(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Merge incoming files into the log's daily counts, submitting the last batch twice."""
    store = updates.DailyCountStore(
        spark, tables or new_scratch_path(spark, "daily-counts")
    )
    store.start(load(spark, data_dir, "attack_log"))
    batches = split_into_batches(load(spark, data_dir, "log_files"), 2, key="file_id")
    for batch in [*batches, batches[-1]]:
        store.add(batch)
    return store.counts.read()
