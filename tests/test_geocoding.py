"""Tests for geocoding match precedence, and for spelling suggestions against brute force."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    make_df,
    make_attack_log,
    get_physical_plan,
    run_sql,
    settings,
    get_shuffle_row_counts,
    read_table_rows,
    to_sorted_tuples,
    write_tables,
)
from vigilog.operators import spelling
from vigilog.queries import places, places_sql
from vigilog.relational.lookup import BROADCAST_BYTES_CONF, LookupTable

# (location, place id matched by city or alias, cascade strategy, cascade place id)
GEOCODING_CASES = [
    ("Xan, West", 2, "city_state", 1),
    ("West, Xan", None, "swapped", 1),
    ("Xan, Elsewhere", 2, "city", 2),
    ("Xan, West, Far", 2, "city", 2),
    ("Yor", 3, "city", 3),
    ("Little Xan, East", 1, "alias", 1),
    ("Port, East", 4, "alias", 3),
    ("Old Zed, East", 4, "historic", 4),
    ("Ghost, West", None, "unresolved", None),
    ("xan, West", None, "unresolved", None),
    (None, None, "unresolved", None),
]


@pytest.fixture(scope="module")
def towns(tmp_path_factory):
    """Write a small gazetteer and attack log. Each place's latitude equals its id."""
    rows = [
        (1, "Xan", "01", 10),
        (2, "Xan", "02", 20),
        (3, "Yor", "01", 10),
        (4, "Zed", "02", 1000),
    ]
    rows += [(5, "Xan", "02.0", 20), (6, "Empty", "01", 0)]
    return write_tables(
        tmp_path_factory.mktemp("towns"),
        places=[
            (i, name, float(i), 0.0, code, population)
            for i, name, code, population in rows
        ],
        admin_regions=[("IN.01", "West", "West", 91), ("IN.02", "East", "East", 92)],
        alternate_names=[
            (4, "Yor", None),
            (1, "Little Xan", None),
            (4, "Port", "1"),
            (3, "Port", "0"),
            (4, "Old Zed", "1"),
            (5, "Ghost", None),
            (6, "Ghost", None),
        ],
        attack_log=[
            {"row_id": i, "geo_location": case[0]}
            for i, case in enumerate(GEOCODING_CASES)
        ],
    )


def test_prefers_primary_name_and_ignores_aliases_of_dropped_places(spark, towns):
    actual = dict(
        to_sorted_tuples(places.geocode_log(spark, towns), "geo_location", "geo_lat")
    )
    assert actual == {
        location: place_id for location, place_id, _, _ in GEOCODING_CASES
    }


def test_cascade_uses_first_matching_strategy(spark, towns):
    result_df = places.geocode_cascade(spark, towns).select(
        "row_id", "matched_by", "geonameid"
    )
    assert_same_rows(
        result_df, [(i, *case[2:]) for i, case in enumerate(GEOCODING_CASES)]
    )


# The broadcast limit fits about 40 locations, but not the lookup tables for 300 filler places.
LOW_BROADCAST_LIMIT_CONF = {**LARGE_DATA_CONF, BROADCAST_BYTES_CONF: 10_000}
FILLER_PLACE_NAMES = [f"Hamlet {i}" for i in range(300)]


def _write_tables_with_filler_places(output_dir, towns, locations):
    """Write the ``towns`` gazetteer plus filler places, and a log that uses each row id twice."""
    filler_places = [
        (100 + i, name, 100.0 + i, 0.0, "01", 5)
        for i, name in enumerate(FILLER_PLACE_NAMES)
    ]
    return write_tables(
        output_dir,
        places=read_table_rows(towns, "places")
        + filler_places
        + [(7, None, 7.0, 0.0, "01", 5)],
        admin_regions=read_table_rows(towns, "admin_regions"),
        alternate_names=read_table_rows(towns, "alternate_names") * 2
        + [(1, None, None)],
        attack_log=[
            {"row_id": i // 2, "geo_location": text} for i, text in enumerate(locations)
        ],
    )


def test_cascade_shuffles_only_records_with_rare_locations(spark, towns, tmp_path):
    rare_locations = [f"{name}, West" for name in FILLER_PLACE_NAMES] * 3
    data_dir = _write_tables_with_filler_places(
        tmp_path, towns, [case[0] for case in GEOCODING_CASES] * 500 + rare_locations
    )
    with settings(spark, LOW_BROADCAST_LIMIT_CONF):
        result_df = places.geocode_cascade(spark, data_dir)
        assert len(result_df.collect()) == 500 * len(GEOCODING_CASES) + len(
            rare_locations
        )
    assert max(get_shuffle_row_counts(result_df)) == len(rare_locations)
    assert "Sort" not in get_physical_plan(result_df)


def test_low_cardinality_log_joins_large_gazetteer_without_shuffle(
    spark, towns, tmp_path
):
    data_dir = _write_tables_with_filler_places(
        tmp_path, towns, [case[0] for case in GEOCODING_CASES]
    )
    with settings(spark, LOW_BROADCAST_LIMIT_CONF):
        result_df = places.geocode_cascade(spark, data_dir).select(
            "row_id", "matched_by", "geonameid"
        )
        assert_same_rows(
            result_df, [(i // 2, *case[2:]) for i, case in enumerate(GEOCODING_CASES)]
        )
    assert get_shuffle_row_counts(result_df) == []


@pytest.mark.parametrize("kind", ["frequent", "rare", "even", "only nulls", "empty"])
def test_cascade_result_is_independent_of_location_frequency(
    spark, towns, tmp_path, kind
):
    edge_cases = GEOCODING_CASES + [
        (text, None, "unresolved", None) for text in ("", ", ", ", West")
    ]
    filler_cases = [
        (f"West, {name}", None, "swapped", 100 + i)
        for i, name in enumerate(FILLER_PLACE_NAMES)
    ]
    cases = {
        "frequent": edge_cases * 20 + filler_cases,
        "rare": edge_cases + filler_cases + filler_cases[:5] * 20,
        "even": edge_cases + filler_cases,
        "only nulls": [(None, None, "unresolved", None)] * 3,
        "empty": [],
    }[kind]
    data_dir = _write_tables_with_filler_places(
        tmp_path, towns, [case[0] for case in cases]
    )
    with settings(spark, LOW_BROADCAST_LIMIT_CONF):
        result_df = places.geocode_cascade(spark, data_dir).select(
            "row_id", "matched_by", "geonameid"
        )
        assert_same_rows(
            result_df, [(i // 2, *case[2:]) for i, case in enumerate(cases)]
        )


def test_city_shared_by_many_rare_locations_does_not_skew_partitions(
    spark, towns, tmp_path
):
    streets = [f"Xan, Street {i}" for i in range(4000)]
    data_dir = _write_tables_with_filler_places(tmp_path, towns, streets + ["Yor"] * 50)
    with settings(spark, LOW_BROADCAST_LIMIT_CONF):
        result_df = places.geocode_cascade(spark, data_dir)
        partition_sizes = (
            result_df.groupBy(F.spark_partition_id())
            .agg(F.count("geonameid"))
            .collect()
        )
    assert (
        sum(n for _, n in partition_sizes) == 4050
        and max(n for _, n in partition_sizes) < 4050 / 3
    )


def test_cascade_detects_hot_keys_without_join(spark, towns, without_broadcasts):
    with executed_plans(spark) as plans:
        result_df = places.geocode_cascade(spark, towns)
    assert not any("attack_log.parquet" in plan and "Join" in plan for plan in plans)
    assert_matches_sql(result_df, places_sql.GEOCODE_CASCADE, towns)


def _is_within_edit_distance(a, b, max_edits):
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``."""
    if max_edits < abs(len(a) - len(b)):
        return False
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b:
        return True
    return any(
        _is_within_edit_distance(x, y, max_edits - 1)
        for x, y in ((a[1:], b[1:]), (a[1:], b), (a, b[1:]))
    )


def _expected_suggestions(cities, name_rows):
    known_names = {name for name, _, _ in name_rows}
    for city, n in Counter(city for city in cities if city not in known_names).items():
        candidates = [
            (edits, -population, geonameid, name)
            for name, geonameid, population in name_rows
            for edits in range(3)
            if _is_within_edit_distance(city.lower(), name.lower(), edits)
        ]
        distance, _, geonameid, name = min(candidates, default=[None] * 4)
        yield city, n, name, geonameid, distance


def test_suggestions_match_brute_force(spark, any_dir):
    _, name_rows = run_sql(
        f"SELECT name, geonameid, population FROM ({places_sql.NAME_LOOKUP})", any_dir
    )
    locations = [
        record["geo_location"] for record in read_table_rows(any_dir, "attack_log")
    ]
    cities = [location.split(", ")[0] for location in locations if location is not None]
    assert_same_rows(
        places.suggest_place_names(spark, any_dir),
        _expected_suggestions(cities, name_rows),
    )


@pytest.mark.parametrize("long_text", [1, spelling.LONG_TEXT_THRESHOLD])
def test_suggestions_match_brute_force_for_any_name_length(
    spark, either_join, long_text
):
    rng = random.Random(long_text)
    alphabet = "abAāア😀"

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = [
        *range(9),
        *range(spelling.LONG_TEXT_THRESHOLD - 2, spelling.LONG_TEXT_THRESHOLD + 4),
        300,
    ] * 5
    base_names = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    known_names = sorted({apply_random_edits(name) for name in base_names * 3})
    name_rows = [(name, rng.randrange(4), rng.randrange(3)) for name in known_names]
    cities = [apply_random_edits(name) for name in base_names * 4]

    lookup = LookupTable.measured(
        make_df(spark, "name string, geonameid long, population long", name_rows)
    )
    log_df = make_attack_log(spark, [{"geo_location": city} for city in cities])
    assert_same_rows(
        spelling.suggest_names(log_df, lookup, long_text),
        _expected_suggestions(cities, name_rows),
    )
