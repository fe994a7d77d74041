"""Sessionization of each source's records into bursts, split by an inactivity gap.

Records are pre-aggregated into time slots as long as the gap. All records in a slot belong to the
same burst, so bursts are found by comparing adjacent slots. Window functions only process slots,
whose number is bounded by the time range regardless of a source's record volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilog.functions.times import epoch_seconds, parse_timestamp
from vigilog.relational.columns import compute_once
from vigilog.relational.lookup import LookupTable
from vigilog.workspace import materialize

GAP_SECONDS = 30 * 60

_BURST_KEY = ["source_ip", "first_seen", "last_seen"]


def time_slot(timestamp: Column, gap_seconds: int = GAP_SECONDS) -> Column:
    """Return the index of the time slot containing ``timestamp``."""
    return F.floor(epoch_seconds(timestamp) / gap_seconds)


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def aggregate_slot_activity(
    log: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Compute the time range and count of timestamped records per source, slot and destination."""
    timestamp = F.col("moment")
    return (
        compute_once(log, moment=parse_timestamp(F.col("ts")))
        .dropna(subset=["source_ip", "moment"])
        .groupBy(
            "source_ip",
            time_slot(timestamp, gap_seconds).alias("slot"),
            "destination_ip",
        )
        .agg(
            F.min(timestamp).alias("first_seen"),
            F.max(timestamp).alias("last_seen"),
            F.count("*").alias("n"),
        )
        .drop("slot")
    )


def burst_targets(activity: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Merge ``activity`` into one row per burst and destination, with the burst's full time range.

    The input may mix :func:`aggregate_slot_activity` rows with earlier results of this function.
    """
    activity = activity.withColumn("slot", time_slot(F.col("first_seen"), gap_seconds))
    source_window = Window.partitionBy("source_ip").orderBy("slot")
    prev_end = F.max("last_seen").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = epoch_seconds(F.col("first_seen")) - epoch_seconds(F.col("reached"))
    burst_window = Window.partitionBy("source_ip", "burst")
    slots = (
        activity.groupBy("source_ip", "slot")
        .agg(*_time_range_aggregates())
        .withColumn("reached", prev_end)
        .withColumn("burst", F.count_if(idle_seconds > gap_seconds).over(source_window))
        .select(
            "source_ip",
            "slot",
            F.min("first_seen").over(burst_window).alias("first_seen"),
            F.max("last_seen").over(burst_window).alias("last_seen"),
        )
    )
    counts = activity.drop("first_seen", "last_seen")
    return (
        LookupTable.stored(slots)
        .attach(counts, ["source_ip", "slot"], spread_by=["destination_ip"])
        .groupBy(*_BURST_KEY, "destination_ip")
        .agg(F.sum("n").alias("n"))
    )


def summarize_bursts(targets: DataFrame) -> DataFrame:
    """Count records and distinct targets per burst from :func:`burst_targets` output."""
    return targets.groupBy(_BURST_KEY).agg(
        F.sum("n").alias("n"), F.count("destination_ip").alias("n_targets")
    )


def find_source_bursts(log: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Find all bursts in the log. A gap of exactly ``gap_seconds`` does not start a new burst."""
    activity = materialize(aggregate_slot_activity(log, gap_seconds))
    return summarize_bursts(burst_targets(activity, gap_seconds))
