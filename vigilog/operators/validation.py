"""Data quality checks for values and files that downstream jobs cannot parse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.devices import is_user_agent
from vigilog.functions.locations import has_two_pieces
from vigilog.functions.times import parse_timestamp
from vigilog.relational.columns import explode_variants
from vigilog.relational.lookup import LookupTable
from vigilog.schemas import ATTACK_TYPES, LOG_HEADERS, PROTOCOLS, SEVERITY_CODES
from vigilog.sources import log_csv
from vigilog.workspace import materialize, repartition_for_parallelism

# Predicates that non-null values must satisfy, keyed by column name.
VALUE_RULES = {
    "ts": lambda value: parse_timestamp(value).isNotNull(),
    "geo_location": has_two_pieces,
    "device_info": is_user_agent,
    "protocol": lambda value: value.isin(*PROTOCOLS),
    "severity": lambda value: value.isin(*SEVERITY_CODES),
    "attack_type": lambda value: value.isin(*ATTACK_TYPES),
    "payload": F.isnotnull,
    "packet_length": F.isnotnull,
}


def validate_values(log_df: DataFrame) -> DataFrame:
    """Return one row per record and validated column whose value is ``missing`` or ``invalid``."""

    def check_column(name: str) -> dict[str, object]:
        value = F.col(name)
        problem = F.when(value.isNull(), "missing").when(
            ~VALUE_RULES[name](value), "invalid"
        )
        return {
            "column_name": name,
            "problem": problem,
            "raw_value": value.cast("string"),
        }

    return log_df.select(
        "row_id", explode_variants(map(check_column, VALUE_RULES))
    ).dropna(subset="problem")


def file_fingerprint() -> Column:
    """Return a hash of ``file_name`` and ``content`` for detecting duplicate files."""
    return F.sha2(F.concat(F.sha2("content", 256), "file_name"), 256)


def validate_files(log_files: DataFrame) -> DataFrame:
    """Count header problems, malformed records and bad values per file, and flag duplicates."""
    fingerprinted = repartition_for_parallelism(log_files, "file_id").withColumn(
        "fingerprint", file_fingerprint()
    )
    is_accepted = log_csv.is_accepted()
    reason = F.col("reason")
    n_known_headers = F.size(F.array_remove("positions", -1)).alias("n_known")
    file_stats = materialize(
        log_csv.parse_records(log_csv.split_into_records(fingerprinted))
        .groupBy("file_id", "file_name", "fingerprint", "n_fields", n_known_headers)
        .agg(
            F.count("record").alias("n_records"),
            F.count_if(is_accepted).alias("n_accepted"),
            F.count_if(reason == "too_few_fields").alias("n_short"),
            F.count_if(reason == "too_many_fields").alias("n_long"),
            F.sum(F.when(is_accepted, F.col("n_bad_values")).otherwise(0)).alias(
                "n_bad_values"
            ),
        )
        .withColumn("n_missing_headers", len(LOG_HEADERS) - F.col("n_known"))
        .withColumn("n_unknown_headers", F.col("n_fields") - F.col("n_known"))
    )
    first_file_lookup = LookupTable.stored(
        file_stats.groupBy("fingerprint").agg(F.min("file_id").alias("first_id"))
    )
    return (
        first_file_lookup.attach(file_stats, ["fingerprint"], spread_by=["file_id"])
        .withColumn("is_resent", F.col("first_id") < F.col("file_id"))
        .drop("fingerprint", "n_fields", "n_known", "first_id")
    )
