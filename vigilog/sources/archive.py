"""Restore raw input files from archive tables so they can be re-ingested."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.relational.columns import total

# File creation dominates the cost of writing small files, so limit both files and bytes per task.
FILES_PER_WRITER = 64
BYTES_PER_WRITER = 64 * 2**20
# Spark switches to parallel file listing at the first level with more than 32 directories.
MIN_GROUPS = 48


def restore_log_files(
    log_files: DataFrame, output_dir: str, compression: str | None = None
) -> None:
    """Write each archived CSV file to ``group=<n>/file_id=<id>`` under a new ``output_dir``.

    Partitioning by ``group`` lets a reader list many files in one task. Otherwise, listing would
    need one task per file, each sending its own result to the driver.
    """
    n_writers = _get_num_writers(log_files)
    contents_df = log_files.select("file_id", "content").repartition(
        n_writers, "file_id"
    )
    # Use a multiple of the writer count so each task writes a few groups and none are shared.
    n_groups = n_writers * math.ceil(MIN_GROUPS / n_writers)
    grouped_df = contents_df.withColumn(
        "group", F.pmod(F.hash("file_id"), F.lit(n_groups))
    )
    grouped_df.write.partitionBy("group", "file_id").text(output_dir, compression)


def _get_num_writers(log_files: DataFrame) -> int:
    n_files, n_bytes = log_files.agg(
        F.count("*"), total(F.octet_length("content"))
    ).first()
    n_cores = log_files.sparkSession.sparkContext.defaultParallelism
    return max(
        n_cores, 1 + n_files // FILES_PER_WRITER, 1 + n_bytes // BYTES_PER_WRITER
    )


def extract_file_id(file_path: Column) -> Column:
    """Extract the archive ``file_id`` from a path written by :func:`restore_log_files`."""
    return F.regexp_extract(file_path, r"/file_id=(-?\d+)/[^/]*\z", 1).cast("long")


def restore_dump(dump_lines: DataFrame, dump: str, output_dir: str) -> None:
    """Write the archived lines of one dump as tab-separated files to a new ``output_dir``."""
    dump_lines.where(F.col("dump") == dump).select("line").write.text(output_dir)
