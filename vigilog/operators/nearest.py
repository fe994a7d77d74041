"""Reverse geocoding: find the nearest place to each point on the globe.

Points are indexed as unit vectors in a 3D grid, which avoids discontinuities at the date line and
the poles. Cells are twice as wide as the search radius, so only eight need to be probed per point.
The search starts with a small radius and expands only for unmatched points, so a point in a dense
region is compared with a few nearby places instead of all those within the maximum distance.
"""

from __future__ import annotations

import math
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.locations import EARTH_RADIUS_KM, great_circle_km, unit_vector
from vigilog.operators.geoip import RangeIndex
from vigilog.relational.columns import union_by_name
from vigilog.relational.lookup import LookupTable
from vigilog.relational.ranking import deduplicate_by_key
from vigilog.workspace import materialize

MAX_DISTANCE_KM = 50.0

_RADIUS_FRACTIONS = (1 / 16, 1 / 4, 1)
# Compare distances at micrometre precision; smaller differences are floating-point error.
_KM_DECIMALS = 9
_COORDINATE_COLUMNS = ["lat", "lon"]


def find_nearest_places(
    points: DataFrame, places: DataFrame, max_km: float
) -> DataFrame:
    """Find the nearest place within ``max_km`` of each distinct ``lat`` and ``lon`` pair.

    Adds the place's ``geonameid``, ``name``, ``state`` and ``distance_km``. Ties go to the smallest
    id. Unmatched points are dropped.
    """
    if max_km < 0:
        raise ValueError("the distance must not be negative")
    site = F.struct("geonameid", "name", "state", *_COORDINATE_COLUMNS).alias("site")
    sites = LookupTable.stored(
        deduplicate_by_key(places, _COORDINATE_COLUMNS, ["geonameid"]).select(site)
    )
    site_lat = F.col("site.lat")
    site_lon = F.col("site.lon")
    distance = great_circle_km(F.col("lat"), F.col("lon"), site_lat, site_lon)
    candidate = F.struct(
        F.rint(distance * 10**_KM_DECIMALS).alias("rank"),
        *(f"site.{name}" for name in ("geonameid", "name", "state")),
        distance.alias("distance_km"),
    )

    matches = []
    for radius_km in (fraction * max_km for fraction in _RADIUS_FRACTIONS):
        chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
        width = 2 * chord + 1e-9
        site_cell = _grid_cell_key(site_lat, site_lon, width, (0, 0, 0))
        corners = product((-0.5, 0.5), repeat=3)
        probe_cells = F.array(
            *(
                _grid_cell_key(F.col("lat"), F.col("lon"), width, shift)
                for shift in corners
            )
        )
        search_results = materialize(
            replace(sites, table=sites.table.withColumn("cube", site_cell))
            .attach(
                points.withColumn("cube", F.explode(probe_cells)),
                ["cube"],
                spread_by=_COORDINATE_COLUMNS,
            )
            .groupBy(_COORDINATE_COLUMNS)
            .agg(F.min(F.when(distance <= radius_km, candidate)).alias("best"))
        )
        matches.append(search_results.dropna(subset="best"))
        points = search_results.where(F.col("best").isNull()).select(
            _COORDINATE_COLUMNS
        )
    return union_by_name(matches).select(*_COORDINATE_COLUMNS, "best.*").drop("rank")


def _grid_cell_key(
    lat: Column, lon: Column, width: float, shift: tuple[float, ...]
) -> Column:
    """Hash the grid cell that contains a point after offsetting it by ``shift`` cell widths."""
    return F.xxhash64(
        *(
            F.floor(x / width + offset)
            for x, offset in zip(unit_vector(lat, lon), shift)
        )
    )


def reverse_geocode_sources(
    log: DataFrame,
    index: RangeIndex,
    places: DataFrame,
    max_km: float = MAX_DISTANCE_KM,
) -> DataFrame:
    """Return each geolocated source IP with its record count and nearest place in range, if any."""
    sources = log.groupBy("source_ip").agg(F.count("*").alias("n"))
    located = index.locate(sources, "source_ip", _COORDINATE_COLUMNS).dropna(
        subset=_COORDINATE_COLUMNS
    )
    located = materialize(located.select("source_ip", *_COORDINATE_COLUMNS, "n"))
    nearest = find_nearest_places(
        located.select(_COORDINATE_COLUMNS).distinct(), places, max_km
    )
    return LookupTable.measured(nearest).attach(
        located, _COORDINATE_COLUMNS, spread_by=["source_ip"]
    )
