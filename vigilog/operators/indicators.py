"""Extract indicators of compromise from payloads: domains, IPv4 addresses and file hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.addresses import is_ipv4
from vigilog.functions.times import parse_timestamp
from vigilog.operators.features import FLAGS

# Hex digest lengths of MD5, SHA-1 and SHA-256. The distinct-digit minimum filters out padding.
HASH_LENGTHS = (32, 40, 64)
MIN_DISTINCT_DIGITS = 3

_TOKEN_PATTERN = r"[\p{L}0-9._-]++"
_DOMAIN_PATTERN = r"\A(?:(?!-)[a-z0-9-]++(?<!-)\.)++[a-z]{2,}+\z"


def extract_candidate_tokens(text: Column) -> Column:
    """Return the distinct candidate tokens, lowercased and trimmed of leading and trailing dots."""
    matches = F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
    tokens = F.transform(matches, lambda match: F.btrim(match, F.lit(".")))

    def is_candidate(token: Column) -> Column:
        is_ascii = F.length(token) == F.octet_length(token)
        return (
            token.contains(".") | F.octet_length(token).isin(*HASH_LENGTHS)
        ) & is_ascii

    return F.array_distinct(
        F.transform(F.filter(tokens, is_candidate), lambda t: F.lower(t))
    )


def classify_indicator(token: Column) -> Column:
    """Classify a token as ``ipv4``, ``hash`` or ``domain``, or return null if none applies."""
    is_hex = F.length(token).isin(*HASH_LENGTHS) & token.rlike(r"\A[0-9a-f]++\z")
    has_varied_digits = (
        F.size(F.array_distinct(F.split(token, ""))) >= MIN_DISTINCT_DIGITS
    )
    return (
        F.when(is_ipv4(token), "ipv4")
        .when(is_hex & has_varied_digits, "hash")
        .when(token.rlike(_DOMAIN_PATTERN), "domain")
    )


def summarize_payload_indicators(log: DataFrame) -> DataFrame:
    """Return record, flagged and distinct source counts and first/last seen times per indicator.

    Payloads are not decoded. Repeated mentions of an indicator within a record count once.
    """
    _, flagged_value = FLAGS["malware_indicators"]
    event_time = parse_timestamp(F.col("ts"))
    return (
        log.withColumn(
            "indicator", F.explode(extract_candidate_tokens(F.col("payload")))
        )
        .withColumn("kind", classify_indicator(F.col("indicator")))
        .dropna(subset="kind")
        .groupBy("kind", "indicator")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("malware_indicators") == flagged_value).alias("n_flagged"),
            F.count_distinct("source_ip").alias("n_sources"),
            F.min(event_time).alias("first_seen"),
            F.max(event_time).alias("last_seen"),
        )
    )
