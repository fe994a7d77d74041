"""Queries for building the gazetteer and geocoding the locations reported in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.functions.locations import city_token
from vigilog.operators import gazetteer, geocode, spelling
from vigilog.plans import enrichment
from vigilog.queries.lookups import cities, place_names, load_places_with_state
from vigilog.relational.lookup import LookupTable
from vigilog.sources.tables import load
from vigilog.workspace import new_scratch_path


def places_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw places with normalized region codes and their state names."""
    return load_places_with_state(spark, data_dir)


def population_by_state_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize population by state presence to check if places without a state are negligible."""
    return gazetteer.summarize_population_by_state_presence(
        load_places_with_state(spark, data_dir)
    )


def top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most populous raw places, to review what the cleaning rules would drop."""
    return gazetteer.find_top_places(load_places_with_state(spark, data_dir))


def population_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places above the population cap, which cleaning treats as regions and drops."""
    return gazetteer.find_population_outliers(load_places_with_state(spark, data_dir))


def gazetteer_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw places dropped by each cleaning rule and those retained."""
    return gazetteer.audit_place_cleaning(load_places_with_state(spark, data_dir))


def build_gazetteer(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Clean the raw places, deduplicate on name and state, and save the gazetteer."""
    places = load(spark, data_dir, "places")
    regions = load(spark, data_dir, "admin_regions")
    output_dir = tables or new_scratch_path(spark, "gazetteer")
    return enrichment.save_gazetteer(places, regions, output_dir).table


def alias_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join aliases to the gazetteer to add coordinates and population."""
    aliases = load(spark, data_dir, "alternate_names")
    return gazetteer.join_aliases_to_gazetteer(
        aliases, cities(spark, data_dir), "lat", "lon", "population"
    )


def name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each primary name or alias to a single place."""
    return gazetteer.build_name_lookup(
        cities(spark, data_dir), load(spark, data_dir, "alternate_names")
    )


def historic_name_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historic names in the worldwide alias table."""
    return gazetteer.count_historic_names(load(spark, data_dir, "alternate_names"))


def geocode_log(
    spark: SparkSession, data_dir: str, tables: str | None = None
) -> DataFrame:
    """Geocode by name or alias; save all results plus a separate table of unresolved records."""
    geocoded = geocode.geocode(
        load(spark, data_dir, "attack_log"), place_names(spark, data_dir)
    )
    return enrichment.save_geocoded(
        geocoded, tables or new_scratch_path(spark, "geocode")
    ).table


def unresolved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose reported city matches no primary name or alias."""
    geocoded = geocode.geocode(
        load(spark, data_dir, "attack_log"), place_names(spark, data_dir)
    )
    return geocode.unresolved(geocoded).select("row_id", "geo_location")


def geocode_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each record by primary city name only."""
    lookup = LookupTable.stored(
        gazetteer.build_primary_names(
            gazetteer.clean_places(load_places_with_state(spark, data_dir))
        )
    )
    geocoded = geocode.geocode(load(spark, data_dir, "attack_log"), lookup, "geonameid")
    city = city_token(F.col("geo_location")).alias("city")
    return geocoded.select("row_id", city, "geonameid", "geo_lat", "geo_lon")


def geocode_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each record by city and state together, in either order."""
    log = load(spark, data_dir, "attack_log")
    geocoded = geocode.geocode_city_state(
        log, gazetteer.clean_places(load_places_with_state(spark, data_dir))
    )
    return geocoded.select("row_id", "matched_by", "geonameid", "geo_lat", "geo_lon")


def geocode_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each record with the most precise matching strategy and report which was used."""
    log = load(spark, data_dir, "attack_log")
    aliases = load(spark, data_dir, "alternate_names")
    geocoded = geocode.geocode_cascade(log, cities(spark, data_dir), aliases)
    return geocoded.select(
        "row_id", "matched_by", "geonameid", "state", "geo_lat", "geo_lon"
    )


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare geocoding strategies by their unresolved record counts."""
    cleaned_places = cities(spark, data_dir)
    lookup = LookupTable.stored(
        gazetteer.build_name_lookup(
            cleaned_places, load(spark, data_dir, "alternate_names")
        )
    )
    return geocode.coverage(load(spark, data_dir, "attack_log"), cleaned_places, lookup)


def top_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent unresolved cities and locations."""
    return geocode.find_top_unresolved(
        load(spark, data_dir, "attack_log"), place_names(spark, data_dir)
    )


def suggest_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely spelling correction for each unresolved city."""
    return spelling.suggest_names(
        load(spark, data_dir, "attack_log"), place_names(spark, data_dir)
    )


def attacks_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks and reported-state mismatches per matched state and attack type."""
    log = load(spark, data_dir, "attack_log")
    return geocode.count_attacks_by_state(log, place_names(spark, data_dir))
