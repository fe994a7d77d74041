"""Decoding of obfuscated payloads and extraction of the indicators they contain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.layers import try_decode_utf8, unwrap
from vigilog.operators.indicators import extract_candidate_tokens, classify_indicator
from vigilog.relational.columns import compute_once


def decode_payloads(log: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Decode each payload without a shuffle, returning the ``keep`` columns and those below.

    - ``layers``: the encodings removed, outermost first.
    - ``n_bytes`` and ``sha256`` of the decoded bytes, which identify content across encodings.
    - ``decoded_text``: the decoded bytes as text, or null if they are not valid UTF-8.
    - ``indicators``: the sorted domains, addresses and hashes in that text.

    All five columns are null for a null payload.
    """
    data = F.col("_unwrapped.data")
    text = F.col("decoded_text")
    indicators = F.when(
        data.isNotNull(), _extract_indicators(F.coalesce(text, F.lit("")))
    )
    return (
        compute_once(log, _unwrapped=unwrap(F.col("payload")))
        .withColumn("decoded_text", try_decode_utf8(data))
        .select(
            *keep,
            "_unwrapped.layers",
            F.octet_length(data).cast("long").alias("n_bytes"),
            F.sha2(data, 256).alias("sha256"),
            text,
            indicators.alias("indicators"),
        )
    )


def with_decoded_payloads(log: DataFrame) -> DataFrame:
    """Replace each payload with its decoded text, keeping the original if that is not UTF-8."""
    decoded_text = try_decode_utf8(unwrap(F.col("payload"))["data"])
    decoded_df = compute_once(log, _decoded=F.coalesce(decoded_text, "payload"))
    return decoded_df.withColumn("payload", F.col("_decoded")).drop("_decoded")


def summarize_obfuscation_chains(log: DataFrame) -> DataFrame:
    """Count records, distinct sources and distinct decoded contents per encoding ``chain``.

    ``n_readable`` counts records that decode to text. ``n_revealing`` counts records whose decoded
    text contains an indicator not found in the raw payload.
    """
    decoded_df = decode_payloads(log, keep=["source_ip", "payload"]).where(
        F.size("layers") > 0
    )
    obfuscated_indicators = F.array_except(
        "indicators", _extract_indicators(F.col("payload"))
    )
    return decoded_df.groupBy(F.array_join("layers", " ").alias("chain")).agg(
        F.count("*").alias("n"),
        F.count_distinct("source_ip").alias("n_sources"),
        F.count_distinct("sha256").alias("n_contents"),
        F.count("decoded_text").alias("n_readable"),
        F.count_if(F.size(obfuscated_indicators) > 0).alias("n_revealing"),
    )


def _extract_indicators(text: Column) -> Column:
    return F.sort_array(
        F.filter(
            extract_candidate_tokens(text), lambda t: classify_indicator(t).isNotNull()
        )
    )
