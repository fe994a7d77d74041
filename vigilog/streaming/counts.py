"""Streaming counts: attacks per day, invalid packets per sliding window, and country paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vigilog.functions.times import parse_timestamp
from vigilog.operators import payloads
from vigilog.operators.flows import COUNTRY_PATH
from vigilog.operators.geoip import RangeIndex, locate_roles
from vigilog.operators.series import select_classified_events
from vigilog.relational.columns import compute_once
from vigilog.schemas import ADDRESS_COLUMNS
from vigilog.sources.files import join_path
from vigilog.sources.versioned import SnapshotTable
from vigilog.streaming.job import StreamJob
from vigilog.workspace import cached


def _upsert_into(
    table: SnapshotTable, aggregated_df: DataFrame, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's updated aggregate rows into ``table``."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df):
            # Spark commits state only after a batch is fully consumed, even on a retry.
            updates_df.count()
            table.upsert(updates_df, keys, batch_id)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


class DailyCountStream(StreamJob):
    """Maintains ``daily_counts`` per day and attack type. Late records update their event day."""

    state_partitions = 4

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.counts = SnapshotTable(spark, join_path(output, "daily_counts"))

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        keys = ["event_day", "attack_type"]
        n_high = F.count_if(F.col("severity") == "High")
        counts_df = (
            select_classified_events(stream_df)
            .groupBy(*keys)
            .agg(F.count("*").alias("n"), n_high.alias("n_high"))
        )
        return {"daily_counts": _upsert_into(self.counts, counts_df, keys)}

    def result(self) -> DataFrame:
        return self.counts.read()


class PacketAuditStream(StreamJob):
    """Appends invalid packets to ``quarantine`` and tracks their rate by segment in ``windows``."""

    state_partitions = 4

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(spark, output)
        self._window, self._slide = window, slide
        self.windows = SnapshotTable(spark, join_path(output, "windows"))
        self.quarantine_path = join_path(output, "quarantine")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        _, invalid_df = payloads.split_packets(stream_df)
        rates_df = (
            payloads.validate_packets(stream_df)
            .transform(compute_once, event_time=parse_timestamp(F.col("ts")))
            .groupBy(
                F.window("event_time", self._window, self._slide), "network_segment"
            )
            .agg(
                F.count("*").alias("n"),
                F.count_if(~F.col("valid_headers")).alias("n_invalid"),
            )
            .select(
                F.col("window.start").alias("window_start"),
                "network_segment",
                "n",
                "n_invalid",
                (F.col("n_invalid") / F.col("n")).alias("invalid_share"),
            )
        )
        quarantine_writer = invalid_df.writeStream.format("parquet").option(
            "path", self.quarantine_path
        )
        windows_writer = _upsert_into(
            self.windows, rates_df, ["window_start", "network_segment"]
        )
        return {"quarantine": quarantine_writer, "windows": windows_writer}

    def result(self) -> DataFrame:
        return self.windows.read()


class CountryPathStream(StreamJob):
    """Maintains the count and first/last seen times of each complete path in ``country_paths``.

    Each micro-batch is geolocated and aggregated as a batch job, then merged into the stored totals.
    Unlike a stream-static join, a batch join can split skewed IP address keys.
    """

    def __init__(
        self, spark: SparkSession, output: str, geoip_index: RangeIndex
    ) -> None:
        super().__init__(spark, output)
        self._index = geoip_index
        self.paths = SnapshotTable(spark, join_path(output, "country_paths"))

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        proxied_df = stream_df.select("row_id", "ts", *ADDRESS_COLUMNS).dropna(
            subset="proxy_ip"
        )
        return {"country_paths": proxied_df.writeStream.foreachBatch(self.process)}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the totals, unless it is already committed."""
        event_time = parse_timestamp(F.col("ts"))
        path_events_df = (
            locate_roles(batch_df, self._index, fields=["country"])
            .dropna(subset=list(COUNTRY_PATH))
            .select(
                *COUNTRY_PATH,
                F.lit(1).alias("n"),
                event_time.alias("first_seen"),
                event_time.alias("last_seen"),
            )
        )
        agg_exprs = [
            F.sum("n").alias("n"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        ]
        self.paths.accumulate(path_events_df, COUNTRY_PATH, agg_exprs, batch_id)

    def result(self) -> DataFrame:
        return self.paths.read()
