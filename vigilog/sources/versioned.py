"""Versioned Parquet tables, where each version is identified by a step number.

Each step writes to its own directory and is committed only when that write completes. An
interrupted job therefore leaves the previous version readable, and retrying a committed step is a
no-op. Each table must have a single writer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.sources import files
from vigilog.sources.tables import SUCCESS_MARKER, InputError, is_complete, save


@dataclass(frozen=True)
class _VersionedTable:
    spark: SparkSession
    path: str

    def steps(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        markers = files.glob_paths(
            self.spark, files.join_path(self.path, "step=*", SUCCESS_MARKER)
        )
        return sorted(
            int(marker.split("/")[-2].removeprefix("step=")) for marker in markers
        )

    def has(self, step: int) -> bool:
        """Return whether ``step`` is committed."""
        return is_complete(self.spark, self.folder(step))

    def folder(self, step: int) -> str:
        """Return the directory for ``step``, which holds a plain Parquet table."""
        return files.join_path(self.path, f"step={step}")

    def write(self, df: DataFrame, step: int) -> None:
        """Write ``df`` as ``step``, unless that step is already committed."""
        if not self.has(step):
            save(df, self.folder(step))

    def _folders(self, through: int | None) -> list[str]:
        steps = [step for step in self.steps() if through is None or step <= through]
        if not steps:
            raise InputError(f"nothing has been written to {self.path}")
        return [self.folder(step) for step in steps]


class AppendTable(_VersionedTable):
    """An append-only table where each step adds rows."""

    def read(self, through: int | None = None) -> DataFrame:
        """Read all committed steps, optionally up to and including ``through``."""
        return self.spark.read.parquet(*self._folders(through))


class SnapshotTable(_VersionedTable):
    """A keyed table where each step stores a full snapshot."""

    def read(self, through: int | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally as of step ``through``."""
        if through is not None and self.has(through):
            return self.spark.read.parquet(self.folder(through))
        return self.spark.read.parquet(self._folders(through)[-1])

    def next_step(self) -> int:
        """Return the latest committed step plus one, or 0 for a new table."""
        return max(self.steps(), default=-1) + 1

    def before(self, step: int) -> DataFrame | None:
        """Read the last snapshot before ``step``, if any. Lists steps only if there is a gap."""
        if self.has(step - 1) or any(committed < step for committed in self.steps()):
            return self.read(through=step - 1)
        return None

    def upsert(self, updates_df: DataFrame, keys: Sequence[str], step: int) -> None:
        """Upsert ``updates_df``, which must be unique on ``keys``. Key matching is null-safe."""
        if (existing_df := self.before(step)) is not None:
            join_condition = [
                F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys
            ]
            unchanged_df = existing_df.alias("old").join(
                updates_df.alias("new"), join_condition, "left_anti"
            )
            updates_df = updates_df.unionByName(unchanged_df)
        self.write(updates_df, step)

    def accumulate(
        self,
        totals_df: DataFrame,
        keys: Sequence[str],
        agg_exprs: Sequence[Column],
        step: int,
    ) -> None:
        """Merge the partial aggregates in ``totals_df`` into the table using ``agg_exprs``."""
        if (existing_df := self.before(step)) is not None:
            totals_df = totals_df.unionByName(existing_df)
        self.write(totals_df.groupBy(*keys).agg(*agg_exprs), step)


class PartitionedTable:
    """A partitioned table where each step overwrites only selected partitions.

    A manifest maps each partition to the step that last wrote it. It is written after the data and
    commits the step. Each partition is read from one directory, regardless of the number of steps.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._rows = _VersionedTable(spark, files.join_path(path, "rows"))
        self._manifest = SnapshotTable(spark, files.join_path(path, "manifest"))
        self._no_rows = files.join_path(path, "schema")

    def has(self, step: int) -> bool:
        """Return whether ``step`` is committed."""
        return self._manifest.has(step)

    def last_step(self) -> int:
        """Return the latest committed step, or -1 for a new table."""
        return self._manifest.next_step() - 1

    def read(self, through: int | None = None) -> DataFrame:
        """Read the latest committed version of the table, optionally as of step ``through``."""
        return self._spark.read.parquet(
            self._no_rows, *self._folders(self._manifest.read(through))
        )

    def update(
        self,
        partitions_df: DataFrame,
        merge_fn: Callable[[list[DataFrame]], DataFrame],
        step: int,
    ) -> None:
        """Atomically overwrite the partitions listed in the ``part`` column of ``partitions_df``.

        ``merge_fn`` receives a list with one DataFrame of their existing rows, or an empty list if
        there are none. It returns the new rows, each naming one of those partitions in the string
        column ``part``.
        """
        manifest_df = self._manifest.before(step)
        paths = (
            []
            if manifest_df is None
            else self._folders(manifest_df.join(partitions_df, "part", "semi"))
        )
        merged_df = merge_fn([self._spark.read.parquet(*paths)] if paths else [])
        if manifest_df is None:
            save(merged_df.drop("part").limit(0), self._no_rows)

        saved_df = save(
            merged_df.hint("rebalance", "part"), self._rows.folder(step), ["part"]
        )
        entries_df = saved_df.select(
            "part", F.lit(step).cast("long").alias("step")
        ).distinct()
        if manifest_df is not None:
            entries_df = entries_df.unionByName(
                manifest_df.join(partitions_df, "part", "anti")
            )
        self._manifest.write(entries_df, step)

    def _folders(self, manifest_df: DataFrame) -> list[str]:
        return [
            files.join_path(self._rows.folder(step), f"part={part}")
            for part, step in manifest_df.collect()
        ]
