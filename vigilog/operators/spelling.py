"""Fuzzy matching of misspelled cities to the closest known name, without a cross join.

Two lossless blocking strategies generate candidates, which are then verified on the full strings:

* Strings within two edits of each other become equal when at most two characters are deleted from
  each (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007).
* A long string has too many deletion variants, so it is split into a fixed number of segments:
  two edits affect at most two segments, and the rest match at nearly the same offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.locations import city_token
from vigilog.operators.gazetteer import population_desc_order
from vigilog.relational.columns import compute_once
from vigilog.relational.lookup import LookupTable
from vigilog.relational.ranking import deduplicate_by_key
from vigilog.workspace import materialize, repartition_for_parallelism

MAX_EDITS = 2
LONG_TEXT_THRESHOLD = 64
_N_SEGMENTS = 16


def suggest_names(
    log: DataFrame, names: LookupTable, length_threshold: int = LONG_TEXT_THRESHOLD
) -> DataFrame:
    """Return each unresolved city with its count and best case-insensitive match within two edits.

    Cities longer than ``length_threshold`` use segment blocking; the value never affects results.
    """
    city = city_token(F.col("geo_location")).alias("city")
    city_counts = log.groupBy(city).agg(F.count("*").alias("n"))
    unmatched = names.select("name").attach(
        city_counts.dropna(), {"name": F.col("city")}, "left_anti"
    )
    unmatched = materialize(unmatched)

    queries = repartition_for_parallelism(unmatched, "city").select(
        "city", F.lower("city").alias("asked")
    )
    known_names = repartition_for_parallelism(names.table, "name").select(
        "name", "geonameid", "population", F.lower("name").alias("known")
    )
    short_candidates = _join_on_deletion_variants(
        queries.where(F.length("asked") <= length_threshold),
        known_names.where(F.length("known") <= length_threshold + MAX_EDITS),
    )
    long_candidates = _join_on_segment_hashes(
        queries.where(F.length("asked") > length_threshold),
        known_names.where(F.length("known") > length_threshold - MAX_EDITS),
    )

    scored = compute_once(
        short_candidates.unionByName(long_candidates),
        distance=F.levenshtein("asked", "known", MAX_EDITS),
    )
    best_matches = deduplicate_by_key(
        scored.where(F.col("distance") >= 0),
        ["city"],
        ["distance", *_suggestion_order()],
    )
    suggestions = best_matches.select(
        "city", F.col("name").alias("suggestion"), "geonameid", "distance"
    )
    return unmatched.join(suggestions, "city", "left")


def _suggestion_order() -> list[Column | str]:
    return [*population_desc_order(), "name"]


def _explode_range(low: Column | int, high: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(low), F.lit(high)))


def _prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Prevent a broadcast join, as Spark estimates an exploded table to be as small as its input."""
    return rows.hint("merge")


def _delete_char_at(text: Column, position: Column) -> Column:
    """Delete the character at a one-based ``position`` in ``text``; position 0 deletes nothing."""
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))


def _explode_deletions(rows: DataFrame, text_column: str) -> DataFrame:
    """Return one row per combination of up to two deletion positions, ``early`` and ``late``."""
    with_second_pos = rows.withColumn("late", _explode_range(0, F.length(text_column)))
    first_pos = _explode_range(0, F.greatest(F.col("late") - 1, F.lit(0)))
    return with_second_pos.withColumn("early", first_pos)


def _apply_deletions(text_column: str) -> Column:
    return _delete_char_at(
        _delete_char_at(F.col(text_column), F.col("late")), F.col("early")
    )


def _join_on_deletion_variants(queries: DataFrame, known_names: DataFrame) -> DataFrame:
    lengths = queries.select(
        _explode_candidate_lengths("asked")
    ).distinct()  # one row per short-string length
    known_names = known_names.join(
        F.broadcast(lengths), F.length("known") == F.col("size"), "left_semi"
    )

    # Few deletion variants occur on both sides, and a semi join on hashes finds them most cheaply.
    probes = _explode_deletions(queries, "asked").select(
        "city", "asked", _apply_deletions("asked").alias("key")
    )
    shared_variants = (
        _explode_deletions(known_names, "known")
        .withColumn("hash", F.xxhash64(_apply_deletions("known")))
        .join(
            _prevent_broadcast(probes.select(F.xxhash64("key").alias("hash"))),
            "hash",
            "left_semi",
        )
        .withColumn("key", _apply_deletions("known"))
    )
    # Names that differ only at the deleted positions are reached by the same edits, so keep only
    # the top-ranked one. This bounds join fan-out by key length rather than the number of names.
    candidates = deduplicate_by_key(
        shared_variants, ["key", "early", "late"], _suggestion_order()
    )
    candidates = candidates.select("key", *known_names.columns).distinct()
    return probes.join(_prevent_broadcast(candidates), "key").drop("key")


def _explode_candidate_lengths(text_column: str) -> Column:
    return _explode_range(
        F.length(text_column) - MAX_EDITS, F.length(text_column) + MAX_EDITS
    ).alias("size")


def _explode_segment_pairs(rows: DataFrame) -> DataFrame:
    """Return one row per pair of segments, ``early`` and ``late``, that may contain the edits."""
    with_second_segment = rows.withColumn("late", _explode_range(1, _N_SEGMENTS - 1))
    return with_second_segment.withColumn("early", _explode_range(0, F.col("late") - 1))


def _hash_unedited_segments(text_column: str, shift: Column | int = 0) -> Column:
    """Hash the parts of ``text_column`` outside the ``early`` and ``late`` segments.

    Segment boundaries are computed for a name of length ``size``. ``shift`` is the net number of
    characters that the edits added to the ``early`` segment.
    """
    size = F.col("size")
    first_start, first_end, second_start, second_end = (
        F.floor((F.col(segment) + offset) * (size / _N_SEGMENTS)).cast("int")
        for segment in ("early", "late")
        for offset in (0, 1)
    )
    prefix = F.left(text_column, first_start)
    suffix = F.right(text_column, size - second_end)
    middle = F.substring(text_column, first_end + shift + 1, second_start - first_end)
    return F.xxhash64(size, "early", "late", prefix, middle, suffix).alias("key")


def _join_on_segment_hashes(queries: DataFrame, known_names: DataFrame) -> DataFrame:
    with_length = known_names.withColumn("size", F.length("known"))
    name_hashes = _explode_segment_pairs(with_length).select(
        _hash_unedited_segments("known"), *known_names.columns
    )

    shift = F.col("shift")
    second_shift = F.length("asked") - F.col("size") - shift
    probes = (
        queries.select("*", _explode_candidate_lengths("asked"))
        .join(with_length.select("size").distinct(), "size", "left_semi")
        .withColumn("shift", _explode_range(-MAX_EDITS, MAX_EDITS))
        .where(F.abs(shift) + F.abs(second_shift) <= MAX_EDITS)
        .transform(_explode_segment_pairs)
        .select(_hash_unedited_segments("asked", shift), *queries.columns)
    )
    return probes.join(_prevent_broadcast(name_hashes), "key").drop("key")
