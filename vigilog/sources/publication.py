"""Replace several tables in a directory together, so a failed run leaves the old set intact.

New tables are written to a hidden staging directory, which is marked as ready once all writes have
finished. Only then are they moved into place. A run killed during the moves cannot roll back, but
the staging directory still holds the remaining tables, so the publish can be resumed later. Only
one writer per output directory is supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from vigilog.sources import files
from vigilog.sources.files import join_path

REPLACED_DIR = "_replaced"

_STAGING_PREFIX = "_draft-"
# Manifest directory with one empty file per table, atomically renamed to _READY once complete.
_LISTED, _READY = "_LISTED", "_READY"


def publish(
    spark: SparkSession,
    output_dir: str,
    write_tables: Callable[[str], Mapping[str, DataFrame]],
) -> dict[str, DataFrame]:
    """Call ``write_tables`` on a hidden staging directory, then move the tables to ``output_dir``.

    ``write_tables`` returns the tables keyed by relative path. The result has the same keys, with
    each table read from its final location. If writing fails, ``output_dir`` is unchanged; if a move
    fails, earlier moves are rolled back. The old tables are backed up in ``_replaced/<time>`` for
    comparison or rollback. Any interrupted publish is completed first.
    """
    recover_interrupted_publish(spark, output_dir)
    prefix = f"{_STAGING_PREFIX}{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}"
    with files.temporary_folder(
        spark, output_dir, prefix
    ) as staging_dir, ExitStack() as rollback:
        tables = write_tables(staging_dir)
        for name in {path.split("/")[0] for path in tables}:
            files.touch(spark, join_path(staging_dir, _LISTED, name))
        manifest_moves = (
            [(join_path(staging_dir, _LISTED), join_path(staging_dir, _READY))]
            if tables
            else []
        )
        for moves in (
            manifest_moves,
            _iter_pending_moves(spark, staging_dir, output_dir),
        ):
            for source, target in moves:
                files.move(spark, source, target)
                rollback.callback(files.move, spark, target, source)
        rollback.pop_all()
    return {
        path: spark.read.schema(df.schema).parquet(join_path(output_dir, path))
        for path, df in tables.items()
    }


def recover_interrupted_publish(spark: SparkSession, output_dir: str) -> list[str]:
    """Publish the remaining staged tables of an interrupted run and return their names.

    Recovery does not compute or delete anything and is safe to retry if interrupted. Staging
    directories not marked as ready are ignored, since their runs had not modified ``output_dir``.
    """
    recovered = []
    for manifest_dir in sorted(
        files.glob_paths(spark, join_path(output_dir, f"{_STAGING_PREFIX}*", _READY))
    ):
        staging_dir = manifest_dir.rpartition("/")[0]
        for source, target in _iter_pending_moves(spark, staging_dir, output_dir):
            files.move(spark, source, target)
            recovered.append(_basename(target))
    return sorted(set(recovered))


def _iter_pending_moves(
    spark: SparkSession, staging_dir: str, output_dir: str
) -> Iterator[tuple[str, str]]:
    """Yield the remaining ``(source, target)`` moves for the tables in the staging manifest."""
    backup_dir = join_path(
        output_dir, REPLACED_DIR, _basename(staging_dir).removeprefix(_STAGING_PREFIX)
    )
    for name in sorted(
        map(_basename, files.glob_paths(spark, join_path(staging_dir, _READY, "*")))
    ):
        if files.exists(spark, join_path(staging_dir, name)):
            if files.exists(spark, join_path(output_dir, name)):
                yield join_path(output_dir, name), join_path(backup_dir, name)
            yield join_path(staging_dir, name), join_path(output_dir, name)


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
