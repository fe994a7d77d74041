"""Parquet table I/O with schema validation on read and success markers on write."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigilog import schemas
from vigilog.sources import files

SUCCESS_MARKER = "_SUCCESS"
FINGERPRINT_MARKER_PREFIX = "_INPUTS-"


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def require_path(spark: SparkSession, path: str) -> None:
    """Raise :class:`InputError` if ``path`` does not exist."""
    if not files.exists(spark, path):
        raise InputError(f"input not found: {path}")


def read_table(
    spark: SparkSession, path: str, *accepted_schemas: StructType
) -> DataFrame:
    """Read Parquet with the first of ``accepted_schemas`` that the files satisfy.

    Spark would fill missing columns with nulls, so the stored schema is validated first.
    """
    require_path(spark, path)
    stored_types = {
        field.name: field.dataType for field in spark.read.parquet(path).schema
    }
    missing_per_schema = []
    for schema in accepted_schemas:
        missing_fields = [
            f.simpleString() for f in schema if stored_types.get(f.name) != f.dataType
        ]
        if not missing_fields:
            return spark.read.schema(schema).parquet(path)
        missing_per_schema.append(missing_fields)
    raise InputError(
        f"{path} lacks the columns {', '.join(min(missing_per_schema, key=len))}"
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an attack log stored with either the raw or the ingested schema."""
    return read_table(spark, path, schemas.ATTACK_LOG, schemas.INGESTED_LOG)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return files.join_path(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the declared tables from ``data_dir``."""
    path = table_path(data_dir, name)
    if name == "attack_log":
        return read_log(spark, path)
    return read_table(spark, path, schemas.TABLES[name])


def save(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path, partitionBy=list(partition_by) or None, compression=compression)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_completion_time(spark: SparkSession, path: str) -> int | None:
    """Return the time of the table's success marker in epoch milliseconds, or None if missing."""
    return files.get_modification_time(spark, files.join_path(path, SUCCESS_MARKER))


def is_complete(spark: SparkSession, path: str, since: int = 0) -> bool:
    """Return whether a write to ``path`` completed at or after ``since`` (epoch milliseconds)."""
    completed_at = get_completion_time(spark, path)
    return completed_at is not None and completed_at >= since


def load_or_compute(
    spark: SparkSession,
    path: str,
    compute: Callable[[], DataFrame],
    fingerprint: str | None = None,
) -> tuple[DataFrame, bool]:
    """Return the table at ``path`` and whether it was reused, computing it if missing or incomplete.

    If an input ``fingerprint`` is given, a table with a different or missing fingerprint is also
    recomputed. The fingerprint marker is written last, so an interrupted write is never reused.
    """
    marker = files.join_path(path, f"{FINGERPRINT_MARKER_PREFIX}{fingerprint}")
    if is_complete(spark, path) and (
        fingerprint is None or files.exists(spark, marker)
    ):
        return spark.read.parquet(path), True
    saved_df = save(compute(), path)
    if fingerprint is not None:
        files.touch(spark, marker)
    return saved_df, False
