"""Geographic hotspots of attack sources: weighted k-means on the sphere.

Records are first aggregated to distinct coordinates. Each iteration is then one aggregation over
those points, and only the k centroids are collected. Initializing with the highest-weight points
makes the result deterministic, and never worse than using those points as the centroids.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.functions.locations import EARTH_RADIUS_KM, unit_vector
from vigilog.operators.geoip import RangeIndex
from vigilog.workspace import cached, materialize

_AXES = ("x", "y", "z")


class _Centroid(NamedTuple):
    lat: float
    lon: float
    x: float
    y: float
    z: float


def aggregate_source_points(log: DataFrame, index: RangeIndex) -> DataFrame:
    """Return the distinct coordinates of source addresses, each with its record count ``n``."""
    located = index.locate(
        log.groupBy("source_ip").count(), "source_ip", ["lat", "lon"]
    )
    return located.groupBy("lat", "lon").agg(F.sum("count").alias("n")).dropna()


def find_hotspots(
    points: DataFrame, k: int = 10, tolerance_km: float = 20.0
) -> DataFrame:
    """Cluster ``points`` into ``k`` non-empty hotspots, or one per point if there are fewer.

    Every point is assigned to its nearest centroid, and every centroid lies within ``tolerance_km``
    of the weighted mean of its points.
    """
    vectors = dict(zip(_AXES, unit_vector(F.col("lat"), F.col("lon"))))
    with cached(materialize(points.withColumns(vectors))) as points:
        seed_points = (
            points.orderBy(F.desc("n"), "lat", "lon").select(*_Centroid._fields).head(k)
        )
        centroids, previous = [_Centroid(*point) for point in seed_points], []
        # Each update lowers the cost or fills an empty cluster, so the loop terminates.
        while centroids != previous:
            centroids, previous = (
                _update_centroids(points, centroids, tolerance_km),
                centroids,
            )
    return _assign_clusters(points, centroids).select(
        "lat",
        "lon",
        "n",
        "hotspot",
        F.col("center.lat").alias("center_lat"),
        F.col("center.lon").alias("center_lon"),
    )


def _assign_clusters(points: DataFrame, centroids: list[_Centroid]) -> DataFrame:
    """Add each point's ``hotspot``, its ``center`` and the squared ``distance`` to it."""
    # Pass the centroids as one constant-folded literal so Spark reuses generated code across iterations.
    fields = ", ".join(f"{name}: double" for name in _Centroid._fields)
    centroids_json = json.dumps([centroid._asdict() for centroid in centroids])
    centroid_array = F.from_json(F.lit(centroids_json), f"array<struct<{fields}>>")
    # An exact lat/lon match takes priority, even if other coordinates represent the same location.
    distances = F.expr("""transform(centers, c -> IF(
               c.lat = lat AND c.lon = lon,
               -1.0D,
               pow(x - c.x, 2) + pow(y - c.y, 2) + pow(z - c.z, 2)))""")
    return (
        points.withColumn("centers", centroid_array)
        .withColumn("distances", distances)
        .withColumn("distance", F.array_min("distances"))
        .withColumn(
            "hotspot", F.array_position("distances", F.col("distance")).cast("int") - 1
        )
        .withColumn("center", F.get("centers", "hotspot"))
    )


def _update_centroids(
    points: DataFrame, centroids: list[_Centroid], tolerance_km: float
) -> list[_Centroid]:
    """Reseed an empty cluster at the highest-cost point, or else update out-of-tolerance centroids."""
    assigned = _assign_clusters(points, centroids)
    weighted_sums = (F.sum(F.col(axis) * F.col("n")) for axis in _AXES)
    totals = assigned.groupBy("hotspot").agg(*weighted_sums).collect()  # k rows
    sums = {hotspot: vector for hotspot, *vector in totals}

    updated = list(centroids)
    empty_clusters = [
        hotspot for hotspot in range(len(centroids)) if hotspot not in sums
    ]
    if empty_clusters:
        points_by_cost = assigned.orderBy(
            (F.col("distance") * F.col("n")).desc(), "lat", "lon"
        )
        updated[empty_clusters[0]] = _Centroid(
            *points_by_cost.select(*_Centroid._fields).first()
        )
        return updated

    for hotspot, vector in sums.items():
        norm = math.hypot(*vector)
        if norm == 0:
            continue
        x, y, z = (component / norm for component in vector)
        if (
            math.dist((x, y, z), centroids[hotspot][2:]) * EARTH_RADIUS_KM
            > tolerance_km
        ):
            lat = math.atan2(z, math.hypot(x, y))
            lon = math.atan2(y, x)
            updated[hotspot] = _Centroid(math.degrees(lat), math.degrees(lon), x, y, z)
    return updated
