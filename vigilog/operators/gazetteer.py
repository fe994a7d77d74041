"""Clean raw places into a gazetteer of cities and build lookups of their names and aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.locations import normalize_region_code
from vigilog.relational.columns import union_by_name, total
from vigilog.relational.lookup import LookupTable, estimate_row_bytes
from vigilog.relational.ranking import deduplicate_by_key, top_k_per_group
from vigilog.relational.statistics import describe_groups

HOME_PREFIX = "IN."
# Entries above this population are whole regions, not cities.
MAX_CITY_POPULATION = 30_000_000
_PLACE_FIELDS = ("lat", "lon", "population", "state")


def population_desc_order() -> list[Column]:
    """Return the sort order for places: population descending, with ties broken by lowest ID."""
    return [F.desc("population"), F.asc("geonameid")]


def is_historic() -> Column:
    """Return whether an alias is flagged as a historic name."""
    return F.col("is_historic").eqNullSafe("1")


def attach_state(
    places: DataFrame, regions: DataFrame, prefix: str = HOME_PREFIX
) -> DataFrame:
    """Normalize region codes and look up each place's ``state`` in the country given by ``prefix``."""
    country_regions = regions.where(F.col("code").startswith(prefix))
    state_lookup = LookupTable.measured(country_regions.select("code", "state"))
    normalized = places.withColumn(
        "admin1_code", normalize_region_code(F.col("admin1_code"))
    )
    full_code = F.concat(F.lit(prefix), "admin1_code")
    return state_lookup.attach(normalized, {"code": full_code}, spread_by=["geonameid"])


def _is_city(max_population: int) -> Column:
    return (F.col("population") != 0) & (F.col("population") <= max_population)


def clean_places(
    places: DataFrame, max_population: int = MAX_CITY_POPULATION
) -> DataFrame:
    """Build a gazetteer of populated, city-sized places, keeping the largest per name and state.

    Here and below, ``places`` must be the output of :func:`attach_state`.
    """
    return deduplicate_by_key(
        places.where(_is_city(max_population)),
        ["name", "state"],
        population_desc_order(),
    )


def audit_place_cleaning(
    places: DataFrame,
    max_population: int = MAX_CITY_POPULATION,
    n_cities: int | None = None,
) -> DataFrame:
    """Count the places dropped by each rule of :func:`clean_places`, and those retained.

    Pass the gazetteer's row count as ``n_cities``, if known, to avoid a distinct-count shuffle.
    """
    population = F.col("population")
    has_state = F.col("state").isNotNull()
    is_city = _is_city(max_population)
    if n_cities is None:
        n_kept = F.count_distinct(F.when(is_city, F.struct("name", "state")))
    else:
        n_kept = F.lit(n_cities).cast("long")
    counts = places.agg(
        F.count_if((population == 0) & ~has_state).alias("zero_without_state"),
        F.count_if((population == 0) & has_state).alias("zero_with_state"),
        F.count_if(population > max_population).alias("above_cap"),
        F.count_if(population.isNull()).alias("null_population"),
        (F.count_if(is_city) - n_kept).alias("duplicate"),
        n_kept.alias("kept"),
    )
    return counts.unpivot([], counts.columns, "outcome", "n")


def summarize_population_by_state_presence(places: DataFrame) -> DataFrame:
    """Compute population statistics for places with and without a state."""
    populations = places.select(
        F.col("state").isNotNull().alias("has_state"),
        F.col("population").alias("value"),
    )
    stats = describe_groups(populations, "has_state", [True, False])
    return stats.withColumnRenamed("n_rows", "n_places")


def find_top_places(
    places: DataFrame, k_per_group: int = 20, k_overall: int = 10
) -> DataFrame:
    """Return the most populous places with a state, without one and overall, before cleaning."""
    state_group = F.when(F.col("state").isNull(), "without_state").otherwise(
        "with_state"
    )
    list_names = F.array_compact(
        F.array(state_group, F.when(F.col("population") != 0, "overall"))
    )
    entries = places.dropna(subset="population").withColumn(
        "list_name", F.explode(list_names)
    )
    ranked = top_k_per_group(
        entries,
        ["list_name"],
        population_desc_order(),
        max(k_per_group, k_overall),
        "place_rank",
    )
    max_rank = F.when(F.col("list_name") == "overall", k_overall).otherwise(k_per_group)
    return ranked.where(F.col("place_rank") <= max_rank).select(
        "list_name", "place_rank", "geonameid", "name", "state", "population"
    )


def find_population_outliers(
    places: DataFrame, max_population: int = MAX_CITY_POPULATION
) -> DataFrame:
    """Return the places that are too populous to be cities."""
    outliers = places.where(F.col("population") > max_population)
    return outliers.select("geonameid", "name", "state", "population")


def count_historic_names(aliases: DataFrame) -> DataFrame:
    """Count all aliases and those flagged as historic."""
    n_historic = F.count_if(is_historic())
    return aliases.agg(F.count("*").alias("n_aliases"), n_historic.alias("n_historic"))


def join_aliases_to_gazetteer(
    aliases: DataFrame, gazetteer: DataFrame, *fields: str, n_bytes: int | None = None
) -> DataFrame:
    """Inner join aliases to the gazetteer on ``geonameid``, adding the given place ``fields``.

    Estimating the size of the IDs and these fields takes an extra scan, unless ``n_bytes`` is given.
    """
    table = gazetteer.select("geonameid", *fields)
    place_lookup = (
        LookupTable.measured(table) if n_bytes is None else LookupTable(table, n_bytes)
    )
    return place_lookup.attach(aliases, ["geonameid"], "inner", spread_by=["alt_name"])


def build_primary_names(gazetteer: DataFrame) -> DataFrame:
    """Return the most populous place for each primary name."""
    return deduplicate_by_key(gazetteer, ["name"], population_desc_order())


def place_bytes(gazetteer: DataFrame) -> Column:
    """Return an aggregate estimating the gazetteer bytes that :func:`build_all_names` joins to aliases."""
    return total(estimate_row_bytes(gazetteer.select("geonameid", *_PLACE_FIELDS)))


def build_all_names(
    gazetteer: DataFrame, aliases: DataFrame, n_bytes: int | None = None
) -> DataFrame:
    """Union all primary names and aliases, each with its ``origin`` and ``historic`` flag.

    Here and below, ``n_bytes`` is the gazetteer's precomputed :func:`place_bytes`, if available.
    """
    primary_names = gazetteer.withColumns(
        {"origin": F.lit("primary"), "historic": F.lit(False)}
    )
    valid_aliases = aliases.dropna(subset="alt_name")
    alias_names = join_aliases_to_gazetteer(
        valid_aliases, gazetteer, *_PLACE_FIELDS, n_bytes=n_bytes
    ).withColumns(
        {"name": F.col("alt_name"), "origin": F.lit("alias"), "historic": is_historic()}
    )
    return union_by_name([primary_names, alias_names]).select(
        "name", "origin", "historic", "geonameid", *_PLACE_FIELDS
    )


def build_name_lookup(
    gazetteer: DataFrame, aliases: DataFrame, n_bytes: int | None = None
) -> DataFrame:
    """Return one place per name, preferring primary names over aliases regardless of population."""
    order = [F.col("origin") != "primary", *population_desc_order()]
    return deduplicate_by_key(
        build_all_names(gazetteer, aliases, n_bytes).drop("historic"), ["name"], order
    )
