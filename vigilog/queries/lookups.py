"""Shared lookup tables built from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilog.operators import gazetteer
from vigilog.operators.geoip import RangeIndex
from vigilog.relational.lookup import LookupTable
from vigilog.sources.tables import load
from vigilog.workspace import materialize


def load_places_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw places and join their state names."""
    return gazetteer.attach_state(
        load(spark, data_dir, "places"), load(spark, data_dir, "admin_regions")
    )


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gazetteer and materialize it for reuse."""
    return materialize(gazetteer.clean_places(load_places_with_state(spark, data_dir)))


def place_names(spark: SparkSession, data_dir: str) -> LookupTable:
    """Build the lookup table that maps primary names and aliases to places."""
    aliases = load(spark, data_dir, "alternate_names")
    return LookupTable.stored(
        gazetteer.build_name_lookup(cities(spark, data_dir), aliases)
    )


def range_index(spark: SparkSession, data_dir: str) -> RangeIndex:
    """Build the range index for IPv4 geolocation."""
    return RangeIndex(load(spark, data_dir, "ip_ranges"))
