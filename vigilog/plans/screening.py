"""Job that scans payloads against signature rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigilog.operators import decoding, signatures
from vigilog.plans.inputs import JobInputs
from vigilog.schemas import RULE_CONDITIONS, SIGNATURE_RULES
from vigilog.sources.files import join_path
from vigilog.sources.tables import read_table, save
from vigilog.workspace import materialize, repartition_for_parallelism

_MATCHES_TABLE = "signature_matches"


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read and type-check a Parquet table of rules, including any optional condition columns."""
    stored_columns = spark.read.parquet(path).columns
    condition_fields = [
        field for field in RULE_CONDITIONS if field.name in stored_columns
    ]
    return read_table(spark, path, StructType([*SIGNATURE_RULES, *condition_fields]))


def save_signature_matches(
    log: DataFrame, rules: DataFrame, output: str, decode: bool = False
) -> DataFrame:
    """Overwrite ``signature_matches`` with the rules that match each record.

    With ``decode``, payloads that decode to text are scanned in their decoded form.
    """
    payloads = log.select("row_id", "payload")
    if decode:
        payloads = materialize(
            decoding.with_decoded_payloads(
                repartition_for_parallelism(payloads, "row_id")
            )
        )
    return save(
        signatures.scan_payloads(payloads, rules), join_path(output, _MATCHES_TABLE)
    )


def run_signature_scan(
    spark: SparkSession,
    log_path: str,
    rules_path: str,
    output: str,
    decode: bool = False,
) -> DataFrame:
    """Scan a stored or raw log, save the matches, and save and return the ``rule_summary``."""
    paths = {"log": log_path, "rules": rules_path}
    inputs = JobInputs(
        spark, paths, join_path(output, "ingested"), ["payload"], anonymous=True
    )
    rules = read_rules(spark, rules_path)
    matches = save_signature_matches(inputs.table("log"), rules, output, decode)
    return save(
        signatures.rule_summary(matches, rules), join_path(output, "rule_summary")
    )
