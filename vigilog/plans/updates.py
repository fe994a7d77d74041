"""Jobs that update saved tables atomically: an interrupted run leaves the old or new version."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog import schemas
from vigilog.operators.geoip import RangeIndex, distinct_addresses
from vigilog.operators.networks import locate_in_networks
from vigilog.operators.series import select_classified_events
from vigilog.operators.validation import file_fingerprint
from vigilog.relational.lookup import LookupTable
from vigilog.relational.ranking import deduplicate_by_key
from vigilog.sources import dumps, log_csv
from vigilog.sources.files import join_path
from vigilog.sources.tables import save
from vigilog.sources.versioned import AppendTable, SnapshotTable
from vigilog.workspace import repartition_for_parallelism

logger = logging.getLogger(__name__)


def merge_place_updates(
    places: SnapshotTable, lines: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert the ``lines`` of a places dump, keeping the highest ``line_id`` for each place.

    Lines that are malformed or lack a name or coordinates are saved to ``quarantine_path``. Returns
    the new version, where ``change_kind`` marks each place as inserted, updated or unchanged.
    """
    key, *fields = schemas.PLACES.names
    is_incomplete = (
        F.col("name").isNull() | F.col("lat").isNull() | F.col("lon").isNull()
    )
    parsed = dumps.parse_lines(lines, dumps.LAYOUTS["places"]).withColumn(
        "reason", F.coalesce("reason", F.when(is_incomplete, "no_name_or_position"))
    )
    save(
        parsed.dropna(subset="reason").select("line_id", "reason", "line"),
        quarantine_path,
    )

    updates = deduplicate_by_key(
        parsed.where(F.col("reason").isNull()), [key], [F.desc("line_id")]
    )
    existing = places.read().select(key, F.struct(*fields).alias("old"))
    incoming = updates.select(key, F.struct(*fields).alias("new"))
    old = F.col("old")
    merged = F.coalesce("new", "old")
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(merged != old, "updated")
        .otherwise("unchanged")
    )
    result = existing.join(incoming, key, "full").select(
        key,
        *(merged[field].alias(field) for field in fields),
        change_kind.alias("change_kind"),
    )
    places.write(result, places.next_step())
    return places.read()


def save_address_locations(
    addresses: SnapshotTable, log: DataFrame, index: RangeIndex
) -> None:
    """Save the country and city of every address in the log as a new version of ``addresses``."""
    located = index.locate(distinct_addresses(log), "address", ["country", "city"])
    addresses.write(located, addresses.next_step())


def refresh_address_locations(addresses: SnapshotTable, blocks: DataFrame) -> DataFrame:
    """Geolocate saved addresses with a newer CIDR release and flag changes in a new version."""

    def is_location_null(prefix: str) -> Column:
        return F.coalesce(f"{prefix}country", f"{prefix}city").isNull()

    is_unchanged = F.col("old_country").eqNullSafe(F.col("country")) & F.col(
        "old_city"
    ).eqNullSafe(F.col("city"))
    change_kind = (
        F.when(is_unchanged, "same")
        .when(is_location_null("old_"), "found")
        .when(is_location_null(""), "lost")
        .otherwise("moved")
    )
    existing = (
        addresses.read()
        .select("address", "country", "city")
        .toDF("address", "old_country", "old_city")
    )
    refreshed = locate_in_networks(existing, blocks).select(
        *existing.columns, "country", "city", change_kind.alias("change_kind")
    )
    addresses.write(refreshed, addresses.next_step())
    return addresses.read()


class DailyCountStore:
    """Incremental counts per day and attack type, with each log file counted exactly once.

    Each batch first records its new files in ``loaded_files`` and then writes the next version of
    ``counts`` under the same step number. The file list only takes effect once that version is
    committed, so the two stay consistent after an interrupted run.
    """

    _KEYS = ("event_day", "attack_type")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.counts = SnapshotTable(spark, join_path(folder, "counts"))
        self.loaded_files = AppendTable(spark, join_path(folder, "loaded_files"))

    def start(self, log: DataFrame) -> None:
        """Initialize the counts from the historical log, unless they are already initialized."""
        self.counts.write(self._count(log, n_before=F.count("*"), n_added=F.lit(0)), 0)

    def add(self, batch: DataFrame) -> int:
        """Merge a batch of log files into the counts and return the number of new files."""
        step = self.counts.next_step()
        if step == 0:
            raise ValueError("start the counts before adding deliveries")
        new_files = save(self._unseen(batch, step), self.loaded_files.folder(step))
        n_files = new_files.count()
        logger.info("delivery holds %d new files", n_files)
        if n_files == 0:
            return 0

        new_ids = LookupTable.measured(new_files.select("file_id"))
        contents = new_ids.attach(
            repartition_for_parallelism(batch, "file_id"), ["file_id"], "left_semi"
        )
        records = log_csv.parse_records(log_csv.split_into_records(contents))
        accepted = records.where(log_csv.is_accepted())
        batch_counts = self._count(accepted, n_before=F.lit(0), n_added=F.count("*"))
        sums = [F.sum(name).alias(name) for name in ("n_before", "n_added", "n")]
        self.counts.accumulate(batch_counts, self._KEYS, sums, step)
        return n_files

    def _unseen(self, batch: DataFrame, step: int) -> DataFrame:
        """Deduplicate files, keeping the first copy, and exclude those loaded before ``step``."""
        files = batch.groupBy(file_fingerprint().alias("fingerprint"), "file_name").agg(
            F.min("file_id").alias("file_id")
        )
        if step == 1:
            return files
        return files.join(
            self.loaded_files.read(through=step - 1), "fingerprint", "left_anti"
        )

    def _count(self, log: DataFrame, **subtotals: Column) -> DataFrame:
        """Aggregate by day and attack type into the named ``subtotals``, then the count ``n``."""
        agg_exprs = (expr.cast("long").alias(name) for name, expr in subtotals.items())
        return (
            select_classified_events(log)
            .groupBy(*self._KEYS)
            .agg(*agg_exprs, F.count("*").alias("n"))
        )
