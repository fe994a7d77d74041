"""Queries for packet size audits, payload analysis and user-agent parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilog.operators import decoding, devices, indicators, payloads, translation
from vigilog.plans import enrichment
from vigilog.queries.lookups import range_index
from vigilog.schemas import GLOSSARY
from vigilog.sources.files import join_path
from vigilog.sources.tables import load, read_table, save, table_path
from vigilog.workspace import new_scratch_path, repartition_for_parallelism


def payload_audit(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Validate packet lengths against payload and protocol, flag filler and save the audit."""
    output_dir = tables or new_scratch_path(spark, "payload-audit")
    return enrichment.save_payload_audit(
        load(spark, data_dir, "attack_log"), output_dir
    ).table


def invalid_packets(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Save valid and invalid packets separately; return the invalid ones with a failure reason."""
    log = load(spark, data_dir, "attack_log")
    return enrichment.save_packet_split(
        log, tables or new_scratch_path(spark, "packets")
    ).table


def payload_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and filler packets per protocol and overall."""
    return payloads.summarize_audit(
        payloads.build_audit_table(load(spark, data_dir, "attack_log"))
    )


def payload_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the character entropy of each payload; high values suggest obfuscation."""
    return payloads.compute_payload_entropy(load(spark, data_dir, "attack_log"))


def obfuscated_payload_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source IPs of high-entropy payloads, with their country and invalid packet count."""
    log = load(spark, data_dir, "attack_log")
    return payloads.find_obfuscated_sources(log, range_index(spark, data_dir))


def payload_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each payload as Latin or not by the fraction of its words found in the lexicon."""
    log = load(spark, data_dir, "attack_log")
    return payloads.payload_language(log, load(spark, data_dir, "lexicon"))


def payload_translation(
    spark: SparkSession,
    data_dir: str,
    glossary: str | None = None,
    tables: str | None = None,
) -> DataFrame:
    """Save the audit table with each payload's language and glossary-based English translation."""
    glossary_entries = read_table(
        spark, glossary or table_path(data_dir, "glossary"), GLOSSARY
    )
    audited = payloads.build_audit_table(
        repartition_for_parallelism(load(spark, data_dir, "attack_log"), "row_id")
    )
    output_dir = tables or new_scratch_path(spark, "translation")
    return save(
        translation.translate_payloads(audited, glossary_entries),
        join_path(output_dir, "translated_audit"),
    )


def payload_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize domains, IPs and hashes in payloads, with source counts and first/last seen."""
    return indicators.summarize_payload_indicators(load(spark, data_dir, "attack_log"))


def payload_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode hex, base64 and percent-encoded payloads and extract their indicators."""
    return decoding.decode_payloads(
        repartition_for_parallelism(load(spark, data_dir, "attack_log"), "row_id")
    )


def obfuscation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, source IPs and payloads with obfuscated indicators per encoding chain."""
    return decoding.summarize_obfuscation_chains(
        repartition_for_parallelism(load(spark, data_dir, "attack_log"), "row_id")
    )


def device_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's user agent into fields."""
    return devices.extract_device_fields(load(spark, data_dir, "attack_log"))


def device_platforms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by client, platform and attack type."""
    return devices.count_platforms_by_class(load(spark, data_dir, "attack_log"))
