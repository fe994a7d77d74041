"""Detection of near-duplicate cliques without pairwise comparison.

Two sets that lack ``m1`` and ``m2`` shingles of a centroid ``C``, and have ``e1`` and ``e2`` extra,
have an intersection of at least ``|C| - m1 - m2`` and a union of at most ``|C| + e1 + e2``. Sets
that each use at most half of the slack allowed by the Jaccard threshold are therefore pairwise
linked and form a clique. This holds for any centroid, so the choice of centroids affects only
performance, never the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.llm.blocks import flat_map_rows
from vigilog.relational.lookup import LookupTable
from vigilog.workspace import materialize

_CENTROIDS_SCHEMA = "clique long, n_splits long, shingles array<long>, centre binary"


def compute_centroids(samples: DataFrame) -> DataFrame:
    """Compute each ``family``'s centroid by majority vote over a bounded sample of its sets."""
    grouped = samples.groupBy("family", "n_splits").agg(
        F.collect_list("shared").alias("sets")
    )
    return materialize(
        flat_map_rows(grouped, _compute_majority_centroid, _CENTROIDS_SCHEMA)
    )


def assign_candidate_cliques(centroids: DataFrame) -> DataFrame:
    """Map each ``family`` to the ``clique`` of the largest cluster whose centroid has its shingle.

    This reassigns a near-duplicate to its cluster when an edit changed its family's key shingle.
    """
    return (
        centroids.withColumn("family", F.explode("shingles"))
        .groupBy("family")
        .agg(F.max(F.struct("n_splits", "clique"))["clique"].alias("clique"))
    )


def select_clique_members(
    candidates: DataFrame, centroids: DataFrame, min_percent: int
) -> DataFrame:
    """Return ``set_id`` and ``clique`` for candidates close enough to their clique's centroid."""
    with_centroids = LookupTable.measured(centroids.select("clique", "centre")).attach(
        candidates.select("row", "clique", "n_shingles", "shared"),
        ["clique"],
        spread_by=["row"],
    )
    return flat_map_rows(
        with_centroids,
        partial(_emit_if_near_centroid, min_percent),
        "set_id long, clique long",
    )


def build_clique_links(sets: DataFrame) -> DataFrame:
    """Return each member's ``set_id``, clique ``root`` and ``n_links`` to the clique's other sets."""
    members = sets.dropna(subset="clique")
    totals = members.groupBy("clique").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("n_documents")
    )
    return (
        LookupTable.stored(totals)
        .attach(members, ["clique"], spread_by=["set_id"])
        .select(
            "set_id", "root", (F.col("n_documents") - F.col("copies")).alias("n_links")
        )
    )


def _compute_majority_centroid(
    family: int, n_splits: int, sets: list[bytes]
) -> Iterator[dict]:
    shingles, counts = np.unique(
        np.frombuffer(b"".join(sets), np.int64), return_counts=True
    )
    centroid = shingles[2 * counts > len(sets)]
    yield {
        "clique": family,
        "n_splits": n_splits,
        "shingles": centroid,
        "centre": centroid.tobytes(),
    }


def _emit_if_near_centroid(
    min_percent: int,
    row: int,
    clique: int,
    n_shingles: int,
    shared: bytes,
    centre: bytes,
) -> Iterator[dict]:
    shingles = np.frombuffer(shared, np.int64)
    centroid = np.frombuffer(centre, np.int64)
    n_common = len(np.intersect1d(shingles, centroid, assume_unique=True))
    slack_used = 100 * (len(centroid) - n_common) + min_percent * (
        n_shingles - n_common
    )
    if 2 * slack_used <= (100 - min_percent) * len(centroid):
        yield {"set_id": row, "clique": clique}
