"""The streaming jobs, each backfilled with the stored log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilog.queries.lookups import place_names, range_index
from vigilog.sources.tables import load
from vigilog.streaming.bursts import BurstStream
from vigilog.streaming.counts import (
    CountryPathStream,
    DailyCountStream,
    PacketAuditStream,
)
from vigilog.streaming.enrich import EnrichStream
from vigilog.streaming.job import StreamJob
from vigilog.streaming.replay import replay
from vigilog.workspace import new_scratch_path


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(load(job.spark, data_dir, "attack_log"), job)


def stream_enrich_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming records with geocoding and IP geolocation, appending each exactly once."""
    name_lookup = place_names(spark, data_dir)
    ip_index = range_index(spark, data_dir)
    return _backfill(
        EnrichStream(
            spark, new_scratch_path(spark, "enrich-stream"), name_lookup, ip_index
        ),
        data_dir,
    )


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts per day and attack type, including arbitrarily late records."""
    return _backfill(
        DailyCountStream(spark, new_scratch_path(spark, "count-stream")), data_dir
    )


def stream_packet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid packets and track their rate per segment over one-day sliding windows."""
    return _backfill(
        PacketAuditStream(spark, new_scratch_path(spark, "audit-stream")), data_dir
    )


def stream_country_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the count and the first-seen and last-seen timestamps of each country path."""
    job = CountryPathStream(
        spark, new_scratch_path(spark, "path-stream"), range_index(spark, data_dir)
    )
    return _backfill(job, data_dir)


def stream_source_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's records into bursts using a 30-minute inactivity gap."""
    job = BurstStream(spark, new_scratch_path(spark, "burst-stream"))
    _backfill(job, data_dir)
    return job.publish()
