"""Jobs that ingest raw files into typed tables, and validate or export those tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilog.operators import features, networks, validation
from vigilog.schemas import LOG_COLUMN_TYPES
from vigilog.sources import dumps, files, log_csv
from vigilog.sources.files import join_path
from vigilog.sources.tables import SUCCESS_MARKER, is_complete, require_path, save
from vigilog.workspace import materialize

logger = logging.getLogger(__name__)

REDACTED = "redacted"
_OUTCOME_TABLES = ("accepted", "quarantine")
_QUARANTINE_COLUMNS = ("reason", "record", "line")


class DataCheckError(RuntimeError):
    """Raised when a job's output fails a data quality check before it is returned."""


@dataclass(frozen=True)
class IngestionResult:
    """An ingestion's accepted and quarantined rows. See :func:`get_outcome_path` for the paths."""

    accepted: DataFrame
    quarantine: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, output_dir: str, schema: StructType | None = None
    ) -> IngestionResult:
        """Read the ingested tables from ``output_dir``."""
        reader = spark.read.schema(schema) if schema else spark.read
        accepted_df, quarantine_df = (
            reader.parquet(get_outcome_path(output_dir, name))
            for name in _OUTCOME_TABLES
        )
        columns = [
            name
            for name in ("file_path", *_QUARANTINE_COLUMNS)
            if name in quarantine_df.columns
        ]
        return cls(
            accepted_df.drop(*_QUARANTINE_COLUMNS), quarantine_df.select(columns)
        )


def get_outcome_path(output_dir: str, outcome: str) -> str:
    """Return the path of an ingestion's ``accepted`` or ``quarantine`` Parquet partition."""
    return join_path(output_dir, "records", f"outcome={outcome}")


def is_ingested(spark: SparkSession, output_dir: str, since: int) -> bool:
    """Return whether an ingestion into ``output_dir`` completed at or after ``since``."""
    return is_complete(spark, output_dir, since) and is_complete(
        spark, join_path(output_dir, "records"), since
    )


def _save_accepted_and_quarantined(df: DataFrame, output_dir: str) -> IngestionResult:
    """Write rows partitioned by outcome in one pass, quarantining those with a ``reason``."""
    spark = df.sparkSession
    outcome = F.when(F.col("reason").isNull(), "accepted")
    with_outcome = df.withColumn("outcome", outcome.otherwise("quarantine"))
    save(with_outcome, join_path(output_dir, "records"), partition_by=["outcome"])
    for partition_path in (
        get_outcome_path(output_dir, name) for name in _OUTCOME_TABLES
    ):
        if not files.exists(spark, partition_path):
            save(df.limit(0), partition_path)
    files.touch(spark, join_path(output_dir, SUCCESS_MARKER))
    return IngestionResult.read(spark, output_dir, df.schema)


def _null_unless(condition: Column, *columns: str) -> list[Column]:
    return [F.when(condition, F.col(name)).alias(name) for name in columns]


def ingest_log(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    anonymous: bool = False,
    max_record_bytes: int = log_csv.MAX_RECORD_BYTES,
) -> IngestionResult:
    """Ingest plain or compressed CSV logs from ``source_path``, quarantining malformed records.

    The files have no primary key, so each record gets a surrogate ``row_id`` unique to this load.
    If ``anonymous`` is set, account names are redacted and the raw text of malformed records is
    discarded. A multiline record exceeding ``max_record_bytes`` is quarantined line by line.
    """
    require_path(spark, source_path)
    records = log_csv.read_records(
        spark, source_path, max_record_bytes=max_record_bytes
    )
    records = log_csv.parse_records(records).dropna(subset="record")
    if anonymous:
        records = records.withColumn(
            "user_info", F.when(F.col("user_info").isNotNull(), REDACTED)
        )
    is_accepted = log_csv.is_accepted()
    output_df = records.select(
        F.monotonically_increasing_id().alias("row_id"),
        "file_path",
        *_null_unless(is_accepted, *LOG_COLUMN_TYPES),
        "reason",
        *_null_unless(~is_accepted & F.lit(not anonymous), "record"),
    )
    return _save_accepted_and_quarantined(output_df, output_dir)


def ingest_dump(
    spark: SparkSession, source_path: str, output_dir: str, kind: str
) -> IngestionResult:
    """Ingest a ``places``, ``regions`` or ``aliases`` dump, quarantining invalid lines."""
    require_path(spark, source_path)
    layout = dumps.LAYOUTS[kind]
    lines = dumps.parse_lines(dumps.read_lines(spark, source_path), layout)
    rejected_line = _null_unless(F.col("reason").isNotNull(), "line")
    return _save_accepted_and_quarantined(
        lines.select(*layout.schema.names, "reason", *rejected_line), output_dir
    )


def validate_log(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Save a report of missing and invalid values, and log counts by column and problem."""
    violations = save(validation.validate_values(log_df), output_dir)
    for column, problem, n in sorted(
        violations.groupBy("column_name", "problem").count().collect()
    ):
        logger.info("%s: %d %s", column, n, problem)
    return violations


def convert_cidr_blocks(blocks: DataFrame, output_dir: str) -> DataFrame:
    """Save CIDR blocks as an IP range table. Fails without overwriting if any ranges overlap."""
    ranges = materialize(networks.blocks_to_ranges(blocks))
    if not networks.find_overlapping_ranges(ranges).isEmpty():
        raise DataCheckError("the converted address ranges overlap")
    return save(ranges, output_dir)


def _encode_partition_value(attack_type: Column) -> Column:
    """Encode each distinct attack type string as its own filesystem-safe partition value.

    Partitioning by the raw value would conflate empty strings with nulls and fail on long values.
    """
    prefix = F.regexp_extract(attack_type, "[A-Za-z]{1,32}", 0)
    return F.coalesce(
        F.concat(prefix, F.lit("_"), F.hex(F.xxhash64(attack_type))), F.lit("none")
    )


def export_by_class(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Save the log without account names, partitioned by attack type, and return the saved table.

    Rows are not repartitioned by type first, as that would limit the write to a few tasks.
    """
    export_df = features.anonymize(log_df).withColumn(
        "type_folder", _encode_partition_value(F.col("attack_type"))
    )
    saved_df = save(export_df, output_dir, partition_by=["type_folder"])
    n_read, n_saved = log_df.count(), saved_df.count()
    if n_read != n_saved:
        raise DataCheckError(
            f"read {n_read} records but saved {n_saved} in {output_dir}"
        )
    logger.info("exported %d records", n_saved)
    return saved_df


def read_class_partition(export_df: DataFrame, attack_type: str | None) -> DataFrame:
    """Return the records of one attack type from a saved export, using partition pruning."""
    target_type = F.lit(attack_type).cast("string")
    partition_df = export_df.where(
        F.col("type_folder") == _encode_partition_value(target_type)
    )
    return partition_df.where(F.col("attack_type").eqNullSafe(target_type)).drop(
        "type_folder"
    )
