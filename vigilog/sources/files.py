"""Path utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def join_path(base_dir: str, *names: str) -> str:
    """Join ``names`` onto ``base_dir``, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_statuses(spark: SparkSession, pattern: str):
    """Return the matches as a Java array. Each element access is a Py4J call, so read sparingly."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    return len(_glob_statuses(spark, pattern)) > 0


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of ``path`` in epoch milliseconds, or None if it is missing."""
    return max(
        (status.getModificationTime() for status in _glob_statuses(spark, path)),
        default=None,
    )


def read_leading_bytes(spark: SparkSession, pattern: str, n: int) -> bytes | None:
    """Read up to ``n`` bytes of the first file Spark would read at or under ``pattern``, if any."""
    file_system, _ = _resolve_hadoop_path(spark, pattern)

    def iter_data_files(statuses, include_hidden: bool) -> Iterator:
        for status in statuses:
            if include_hidden or not status.getPath().getName().startswith(("_", ".")):
                if status.isDirectory():
                    yield from iter_data_files(
                        file_system.listStatus(status.getPath()), False
                    )
                else:
                    yield status.getPath()

    for path in iter_data_files(_glob_statuses(spark, pattern), "*" not in pattern):
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readNBytes(n))
    return None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not exist, creating parent directories."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, True).close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a temporary directory under ``parent``. Only that directory is deleted on exit."""
    temp_dir = join_path(parent, f"{purpose}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    if file_system.exists(hadoop_path) or not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {temp_dir}")
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)
