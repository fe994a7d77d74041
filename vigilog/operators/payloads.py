"""Audits of packet sizes and payload text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.entropy import character_entropy
from vigilog.functions.packets import header_diff, header_error_reason, payload_headroom
from vigilog.functions.text import is_filler, words
from vigilog.operators.geoip import RangeIndex
from vigilog.relational.columns import (
    create_values_df,
    explode_variants,
    replace_columns,
    union_by_name,
    total,
)
from vigilog.relational.lookup import LookupTable

OBFUSCATION_ENTROPY_BITS = 4.8
LATIN, NOT_LATIN = "latin", "not_latin"


def validate_packets(log: DataFrame) -> DataFrame:
    """Append ``header_diff``, ``valid_headers`` and, for an invalid packet, the ``reason``."""
    return (
        log.withColumn(
            "header_diff", header_diff(F.col("packet_length"), F.col("payload"))
        )
        .withColumn(
            "reason", header_error_reason(F.col("header_diff"), F.col("protocol"))
        )
        .withColumn("valid_headers", F.col("reason").isNull())
    )


def build_audit_table(log: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Build the audit table with each record's ``keep`` columns, size checks and filler flag."""
    payload = F.col("payload")
    lower_margin, upper_margin = payload_headroom(payload, F.col("protocol"))
    return validate_packets(log).select(
        *keep,
        F.length(payload).alias("payload_length"),
        "header_diff",
        "valid_headers",
        lower_margin.alias("payload_min_diff"),
        upper_margin.alias("payload_max_diff"),
        "payload",
        "packet_length",
        "packet_type",
        "protocol",
        is_filler(payload).alias("is_filler"),
    )


def split_packets(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid packets and invalid ones with a reason. Each record is in exactly one."""
    validated = validate_packets(log)
    is_valid = F.col("valid_headers")
    columns = ["row_id", "protocol", "packet_length", "header_diff"]
    return validated.where(is_valid).select(*columns), validated.where(
        ~is_valid
    ).select(*columns, "reason")


def audit_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that summarize an audit table, keyed by output name."""
    valid = F.col("valid_headers")
    filler = F.col("is_filler")
    return {
        "n": F.count("*"),
        "n_valid": F.count_if(valid),
        "n_invalid": F.count_if(~valid),
        "n_filler": F.count_if(filler),
        "n_not_filler": F.count_if(~filler),
    }


def summarize_audit(audit_table: DataFrame) -> DataFrame:
    """Compute :func:`audit_aggregates` per protocol, plus a grand total with scope ``all``."""
    aggregates = audit_aggregates()
    by_protocol = audit_table.groupBy("protocol").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    scopes = explode_variants(
        [
            {"scope": "protocol", "protocol": F.col("protocol")},
            {"scope": "all", "protocol": None},
        ]
    )
    default_total_row = create_values_df(audit_table.sparkSession, "scope", ["all"])
    return (
        union_by_name([by_protocol.select(scopes, *aggregates), default_total_row])
        .groupBy("scope", "protocol")
        .agg(*(total(name).alias(name) for name in aggregates))
    )


def compute_payload_entropy(log: DataFrame) -> DataFrame:
    """Compute the length, distinct character count and entropy of each payload."""
    with_entropy = log.withColumn("measures", character_entropy(F.col("payload")))
    return with_entropy.select(
        "row_id", F.length("payload").alias("payload_length"), "measures.*"
    )


def find_obfuscated_sources(
    log: DataFrame, index: RangeIndex, min_bits: float = OBFUSCATION_ENTROPY_BITS
) -> DataFrame:
    """Return the source addresses that sent any payload with an entropy above ``min_bits``."""
    sources = (
        validate_packets(log.where(F.col("source_ip").isNotNull()))
        .withColumn("entropy", character_entropy(F.col("payload"))["entropy"])
        .groupBy("source_ip")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("entropy") > min_bits).alias("n_obfuscated"),
            F.count_if(~F.col("valid_headers")).alias("n_invalid"),
            F.max("entropy").alias("max_entropy"),
        )
        .where(F.col("n_obfuscated") > 0)
    )
    located = index.locate(sources, "source_ip", ["country"])
    return replace_columns(located, {"source_ip": ["source_ip", "country"]})


def payload_language(
    log: DataFrame, lexicon: DataFrame, min_share: float = 0.5
) -> DataFrame:
    """Label a payload ``latin`` if at least ``min_share`` of its words are in the lexicon.

    With a small lexicon this runs as a projection; see :meth:`LookupTable.attach_each`.
    """
    lexicon_lookup = LookupTable.measured(lexicon.select("word").distinct())
    entries = F.col("entries")
    payload_words = words(F.coalesce("payload", F.lit("")))
    n_words = F.size(entries)
    n_known = F.size(F.array_compact(entries))
    is_latin = F.try_divide(n_known, n_words) >= min_share
    return lexicon_lookup.attach_each(
        log, "word", payload_words, "entries", "row_id"
    ).select(
        "row_id",
        n_words.alias("n_words"),
        n_known.alias("n_known"),
        F.when(is_latin, LATIN).otherwise(NOT_LATIN).alias("label"),
    )
