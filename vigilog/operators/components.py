"""Connected components of the graph of addresses linked by log records.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020): every node merges into the neighbour with the smallest hash, until no
edges remain. This takes a logarithmic number of iterations even for long chains, each iteration
runs on a smaller graph than the last, and no node's adjacency list is ever collected.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.functions.addresses import ipv4_number, format_ipv4
from vigilog.relational.lookup import LookupTable
from vigilog.schemas import ADDRESS_ROLES
from vigilog.workspace import materialize

# With a fixed seed a star contracts in two steps; reseeding helps chains that contract slowly.
_STEPS_PER_HASH = 4


def find_address_components(log: DataFrame) -> DataFrame:
    """Return each IPv4 address in the log with its component's smallest address and size."""
    ips_df = log.select(
        *(ipv4_number(F.col(f"{role}_ip")).alias(role) for role in ADDRESS_ROLES)
    )
    # Link every address in a record to the first one; the self-loop preserves isolated addresses.
    edges = ips_df.select(
        F.coalesce(*ADDRESS_ROLES).alias("a"),
        F.explode(F.array(*ADDRESS_ROLES)).alias("b"),
    )
    return connected_components(edges.dropna(subset="b")).select(
        format_ipv4(F.col("node")).alias("address"),
        format_ipv4(F.col("component")).alias("component"),
        "component_size",
    )


def connected_components(all_edges: DataFrame) -> DataFrame:
    """Label nodes of undirected edges ``(a, b)`` with their component's smallest node and size."""
    all_edges = materialize(_deduplicate_edges(all_edges))
    edges = all_edges.where(F.col("a") != F.col("b"))
    merges: list[LookupTable] = []
    while not edges.isEmpty():
        merges.append(
            LookupTable.stored(
                _choose_leaders(edges, seed=len(merges) // _STEPS_PER_HASH)
            )
        )
        edges = materialize(_contract_edges(edges, merges[-1]))

    nodes = all_edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    members = materialize(
        _resolve_leaders(nodes.withColumn("leader", F.col("node")), merges)
    )
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return (
        LookupTable.stored(components)
        .attach(members, ["leader"], spread_by=["node"])
        .drop("leader")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's ``leader`` by smallest hash among the node and its neighbours."""
    hash_a, hash_b, candidate_hash = (
        F.xxhash64(F.lit(seed), node) for node in ("a", "b", "offer")
    )
    candidates = edges.select(
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("offer"),
        F.explode(F.array("a", "b")).alias("node"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", candidate_hash).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: LookupTable) -> DataFrame:
    """Replace each edge's endpoints with their leaders, then drop self-loops and duplicates."""
    joined = edges
    for endpoint, other in (("a", "b"), ("b", "a")):
        lookup = leaders.select("node", F.col("leader").alias(f"leader_{endpoint}"))
        joined = lookup.attach(
            joined, {"node": F.col(endpoint)}, spread_by=[other], traffic=edges
        )
    remaining_edges = joined.where(F.col("leader_a") != F.col("leader_b"))
    return _deduplicate_edges(
        remaining_edges.select("leader_a", "leader_b").toDF("a", "b")
    )


def _resolve_leaders(members: DataFrame, merges: list[LookupTable]) -> DataFrame:
    """Resolve each ``leader`` through all ``merges``, joining the later, smaller tables first."""
    if not merges:
        return members
    first, *rest = merges
    final_leaders = replace(
        first, table=_resolve_leaders(first.table, rest).toDF("merged", "final")
    )
    joined = final_leaders.attach(
        members, {"merged": F.col("leader")}, spread_by=["node"]
    )
    return joined.select("node", F.coalesce("final", "leader").alias("leader"))
