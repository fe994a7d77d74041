"""Fingerprints of a job's inputs, used to detect stale saved results."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fingerprint_tables(*tables: DataFrame) -> str:
    """Hash the tables' schemas and data, scanning each once and shuffling one row per task.

    Two hashes of each row are summed, so the result is independent of row order, partitioning and
    file layout, but sensitive to duplicate rows and swapped values.
    """
    summaries = [(df.schema.simpleString(), *_sum_row_hashes(df)) for df in tables]
    return hashlib.sha256(repr(summaries).encode()).hexdigest()[:32]


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Hash the paths, sizes and modification times of the data files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return fingerprint_tables(*(reader.load(path).drop("content") for path in paths))


def _sum_row_hashes(df: DataFrame) -> list[int]:
    names = [f"column_{index}" for index in range(len(df.columns))]
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [expr for name in names for expr in (F.isnull(name), F.col(name))]
    hashes = (
        F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)") for seed in range(2)
    )
    totals = df.toDF(*names).agg(F.count("*"), *map(F.sum, hashes)).first()
    return [int(total or 0) for total in totals]
