"""Incremental sessionization of out-of-order attack records into bursts per source.

Spark's session windows would need a watermark, which drops late records, and would keep all the
targets of a burst in one state row. This job instead maintains a table with one row per burst and
target, partitioned by time and by a hash of the source. Each batch reads and overwrites only the
partitions that could hold a burst near one of its records, and extends those bursts from their
stored aggregates.

Time is bucketed into cells at several levels, each four times coarser than the last. A burst is
assigned to the finest level whose cell width is at least its duration, in the cell containing its
end time. A record therefore scans at most three cells per level, regardless of its lateness or the
duration of its burst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vigilog.functions.times import epoch_seconds
from vigilog.operators.bursts import (
    GAP_SECONDS,
    burst_targets,
    aggregate_slot_activity,
    summarize_bursts,
)
from vigilog.relational.columns import union_by_name
from vigilog.sources.files import join_path
from vigilog.sources.versioned import PartitionedTable, SnapshotTable
from vigilog.streaming.job import StreamJob
from vigilog.workspace import materialize

CELL_DAYS = 7
SOURCE_SHARDS = 4

_LEVEL_GROWTH_FACTOR = 4
_SECONDS_PER_DAY = 86_400
_MAX_TIME_RANGE_SECONDS = 10_000 * 366 * _SECONDS_PER_DAY


class BurstStream(StreamJob):
    """Groups each source's records into bursts. A late record may extend or merge existing bursts.

    ``cell_days`` and ``source_shards`` control partition size, and thus how much data a batch reads
    per late record. Like ``gap_seconds``, they must not change for the lifetime of ``output``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        gap_seconds: int = GAP_SECONDS,
        cell_days: int = CELL_DAYS,
        source_shards: int = SOURCE_SHARDS,
    ) -> None:
        super().__init__(spark, output)
        self._gap = gap_seconds
        self._n_shards = source_shards
        self._widths = [cell_days * _SECONDS_PER_DAY]
        while self._widths[-1] < _MAX_TIME_RANGE_SECONDS:
            self._widths.append(self._widths[-1] * _LEVEL_GROWTH_FACTOR)
        self.targets = PartitionedTable(spark, join_path(output, "burst_targets"))

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        projected_df = stream_df.select("ts", "source_ip", "destination_ip")
        return {"bursts": projected_df.writeStream.foreachBatch(self.process)}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the stored bursts. Idempotent, even after a partial failure."""
        if self.targets.has(batch_id):
            return
        activity_df = materialize(aggregate_slot_activity(batch_df, self._gap))

        def merge_bursts(existing_dfs: list[DataFrame]) -> DataFrame:
            merged_df = burst_targets(
                union_by_name([activity_df, *existing_dfs]), self._gap
            )
            return merged_df.withColumn("part", self._part_of_burst())

        self.targets.update(self._parts_near(activity_df), merge_bursts, batch_id)

    def result(self) -> DataFrame:
        return summarize_bursts(self.targets.read())

    def publish(self) -> DataFrame:
        """Write a snapshot of the current bursts to the ``bursts`` table for downstream readers."""
        table = SnapshotTable(self.spark, join_path(self.output, "bursts"))
        last_batch_id = self.targets.last_step()
        table.write(summarize_bursts(self.targets.read(last_batch_id)), last_batch_id)
        return table.read()

    def _part(self, shard: Column, width: Column, cell: Column) -> Column:
        return F.concat_ws("_", F.lit("s"), shard, width, cell)

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("source_ip"), F.lit(self._n_shards))

    def _part_of_burst(self) -> Column:
        start = epoch_seconds(F.col("first_seen"))
        end = epoch_seconds(F.col("last_seen"))
        width = F.array_min(
            F.filter(F.lit(self._widths), lambda width: width >= end - start)
        )
        return self._part(self._shard(), width, F.floor(end / width))

    def _parts_near(self, activity_df: DataFrame) -> DataFrame:
        """Return partitions that may hold bursts within the gap before or after ``activity_df``."""
        min_width, width = self._widths[0], F.col("width")
        start = (
            F.floor((epoch_seconds(F.col("first_seen")) - self._gap) / min_width)
            * min_width
        )
        end = (
            F.floor((epoch_seconds(F.col("last_seen")) + self._gap) / min_width)
            * min_width
        )
        cells = F.sequence(
            F.floor(F.col("first") / width), F.floor(F.col("last") / width) + 1
        )
        return (
            activity_df.select(
                self._shard().alias("shard"), start.alias("first"), end.alias("last")
            )
            .distinct()
            .withColumn("width", F.explode(F.lit(self._widths)))
            .withColumn("cell", F.explode(cells))
            .select(self._part(F.col("shard"), width, F.col("cell")).alias("part"))
        )
