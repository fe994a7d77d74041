"""Multi-pattern payload matching against rules that each require a minimum number of patterns.

Payloads are not cross joined with rules. A pattern's first few bytes are its *anchor*, and a small
index maps each anchor to its pattern lengths. The anchors at every payload position are looked up,
and substrings of those lengths are equi-joined to the patterns. The cost per byte therefore depends
on the number of distinct lengths, not the number of patterns, even if they all share a prefix.

A payload's matches are many times larger than its text, so the payloads are shuffled instead, into
partitions small enough for each task to aggregate its matches in memory.

A rule's additional conditions are evaluated only on records that match enough of its patterns.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.relational.columns import compute_once, union_by_name, total
from vigilog.relational.lookup import LookupTable
from vigilog.schemas import RULE_CONDITIONS
from vigilog.sources.tables import InputError
from vigilog.workspace import materialize

# Target number of payload bytes scanned per task.
TASK_BYTES = 2 * 2**20

_RULE = ["rule_name", "n_required"]
_ANCHOR_WIDTHS = (4, 2, 1)
# Number of anchor hash buckets. Keeps the index small when the patterns are too many to broadcast.
_ANCHOR_SLOTS = 2**18


def scan_payloads(log: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per ``row_id`` and matching rule, with the sorted patterns in ``matched``.

    A rule has a ``rule_name``, an array of literal ``patterns`` and ``n_required``, the number a
    payload must contain (all if null, and always at least one). Patterns match case-insensitively
    anywhere in the payload, and repeated occurrences count once. Null and empty patterns are
    ignored. Rows of ``rules`` with the same ``rule_name`` and ``n_required`` form a single rule.

    ``rules`` may include these optional columns, where null means no constraint:

    - ``all_of``: literals that the payload must also contain. They are not listed in ``matched``.
    - ``none_of``: literals that suppress the match, such as the banner of a known scanner.
    - ``regex``: a case-sensitive Java regular expression to search for in the payload. It can
      constrain order, distance or position. A malformed one raises ``InputError`` before the scan.

    The conditions from all rows of a rule must hold. A rule without patterns never matches.
    """
    rules = _normalize_rules(rules)
    if not set(RULE_CONDITIONS.names) & set(rules.columns):
        return _match_patterns(_repartition_payloads(log), rules)
    conditions = _build_conditions_lookup(rules)
    payloads = _repartition_payloads(log)
    matches = _match_patterns(payloads, rules)
    if not conditions.fits_broadcast:
        # Materialize because a non-broadcast lookup reads its input twice.
        matches = materialize(matches)
    candidates = conditions.attach(
        matches, {"rule": F.struct(*_RULE)}, spread_by=["row_id"]
    )

    # Matches are co-partitioned with their payloads, so this join needs no shuffle.
    payload_texts = payloads.toDF("_row_id", "payload").transform(
        compute_once, lowered=F.lower("payload")
    )
    has_conditions = F.col("regexes").isNotNull()
    join_condition = has_conditions & (F.col("row_id") == F.col("_row_id"))
    joined = candidates.join(payload_texts.hint("shuffle_hash"), join_condition, "left")
    return joined.where(~has_conditions | _conditions_hold()).select(matches.columns)


def _repartition_payloads(log: DataFrame) -> DataFrame:
    """Repartition non-empty payloads by ``row_id`` into partitions of about ``TASK_BYTES``."""
    payloads = log.select("row_id", "payload").where(F.col("payload") != "")
    n_bytes = payloads.agg(total(F.octet_length("payload"))).first()[0]
    n_cores = log.sparkSession.sparkContext.defaultParallelism
    return payloads.repartition(max(n_cores, 1 + n_bytes // TASK_BYTES), "row_id")


def _match_patterns(payloads: DataFrame, rules: DataFrame) -> DataFrame:
    patterns = LookupTable.stored(_explode_patterns(rules))
    pattern = F.col("pattern")
    length = F.octet_length("pattern")
    anchor_width = F.coalesce(*(F.when(length >= n, n) for n in _ANCHOR_WIDTHS))
    anchor_widths, max_length = patterns.table.agg(
        F.collect_set(anchor_width), F.max(length)
    ).first()
    anchor_index = LookupTable.stored(
        patterns.table.groupBy(
            _anchor_slot(F.substring(pattern, 1, anchor_width)).alias("slot")
        ).agg(F.collect_set(length).alias("lengths"))
    )

    positions = _explode_positions(
        payloads, sorted(anchor_widths) or [1], max_length or 1
    )
    candidates = (
        anchor_index.attach(positions, ["slot"], "inner", spread_by=["row_id"])
        .select("row_id", "onward", F.explode("lengths").alias("length"))
        .select("row_id", F.substring("onward", 1, F.col("length")).alias("pattern"))
    )
    # Deduplicate before the rule join fans out. This also co-locates each record's matches.
    distinct_patterns = replace(
        patterns, table=patterns.table.select("pattern").distinct()
    )
    pattern_matches = (
        distinct_patterns.attach(
            candidates, ["pattern"], "left_semi", spread_by=["row_id"]
        )
        .groupBy("row_id")
        .agg(F.explode(F.collect_set("pattern")).alias("pattern"))
    )
    return (
        patterns.attach(pattern_matches, ["pattern"], "inner", spread_by=["row_id"])
        .groupBy("row_id", *_RULE)
        .agg(F.sort_array(F.collect_set(pattern.cast("string"))).alias("matched"))
        .where(F.size("matched") >= F.col("n_required"))
    )


def rule_summary(matches: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the match count and maximum patterns matched per ``rule_name``, or 0 if unmatched.

    Rules that never match, or that match everything, should be reviewed.
    """
    match_sizes = matches.select("rule_name", F.size("matched").alias("n_matched"))
    return (
        union_by_name([match_sizes, rules.select("rule_name")])
        .groupBy("rule_name")
        .agg(
            F.count("n_matched").alias("n_records"),
            F.coalesce(F.max("n_matched"), F.lit(0)).alias("most_matched"),
        )
    )


def _normalize_literals(literals: Column) -> Column:
    lowercased = F.transform(
        F.filter(literals, lambda text: text != ""), lambda text: F.lower(text)
    )
    return F.array_distinct(lowercased)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.withColumn("patterns", _normalize_literals(F.col("patterns")))
    return normalized.withColumn(
        "n_required", F.coalesce("n_required", F.size("patterns"))
    )


def _explode_patterns(rules: DataFrame) -> DataFrame:
    pattern = F.explode(F.col("patterns").cast("array<binary>"))
    return rules.select(*_RULE, pattern.alias("pattern")).distinct()


def _build_conditions_lookup(rules: DataFrame) -> LookupTable:
    """Build a lookup of ``all_of``, ``none_of`` and ``regexes`` per ``rule`` with conditions."""
    missing_fields = [
        field for field in RULE_CONDITIONS if field.name not in rules.columns
    ]
    rules = rules.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )
    try:
        rules.agg(F.sum(F.regexp_count(F.lit(""), "regex"))).first()
    except SparkRuntimeException as error:
        raise InputError(f"a rule has a malformed regex: {error}") from error
    merged = rules.groupBy(F.struct(*_RULE).alias("rule")).agg(
        *(
            _normalize_literals(F.flatten(F.collect_set(name))).alias(name)
            for name in ("all_of", "none_of")
        ),
        F.collect_set("regex").alias("regexes"),
    )
    return LookupTable.stored(
        merged.where(F.size(F.concat("all_of", "none_of", "regexes")) > 0)
    )


def _conditions_hold() -> Column:
    return (
        F.forall("all_of", lambda literal: F.contains("lowered", literal))
        & ~F.exists("none_of", lambda literal: F.contains("lowered", literal))
        & F.forall("regexes", lambda regex: F.regexp_like("payload", regex))
    )


def _anchor_slot(anchor: Column) -> Column:
    return F.pmod(F.hash(anchor), F.lit(_ANCHOR_SLOTS))


def _explode_positions(
    payloads: DataFrame, anchor_widths: list[int], max_length: int
) -> DataFrame:
    """Return the anchor ``slot`` and substring ``onward`` for each byte offset and anchor width.

    Bytes, unlike characters, can be sliced at any offset in constant time. In UTF-8, byte-level
    and character-level substring matching are equivalent.
    """
    start = F.col("start")
    slots = F.array(
        *(_anchor_slot(F.substring("data", start, width)) for width in anchor_widths)
    )
    return (
        compute_once(payloads, data=F.lower("payload").cast("binary"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.octet_length("data"))))
        .withColumn("slot", F.explode(slots))
        .select(
            "row_id", "slot", F.substring("data", start, max_length).alias("onward")
        )
    )
