"""Temporal reachability: the addresses an attack could have reached from compromised sources.

Iteration ``k`` computes each address's earliest arrival within ``k`` hops. The frontier holds only
addresses whose arrival just improved, and expands only along the hops made newly eligible, so each
hop is traversed at most once. Hops that can no longer improve their target are pruned periodically.
To avoid skew on high-degree addresses, the frontier is broadcast or the join key is salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.addresses import ipv4_number, format_ipv4
from vigilog.functions.times import parse_timestamp
from vigilog.relational.columns import compute_once, explode_variants, union_by_name
from vigilog.relational.forest import compute_tree_metrics
from vigilog.relational.lookup import LookupTable
from vigilog.schemas import ADDRESS_ROLES
from vigilog.workspace import materialize, materialize_summary

COMPROMISED_PREDICATE = "malware_indicators = 'IoC Detected' AND severity = 'High'"

# Sentinel origin for the initial hop of every path; not a valid address.
_OUTSIDE = -1
_FIRST_PRUNING_ITERATION = 3


def trace_spread(
    log_df: DataFrame, is_compromised: Column | str = COMPROMISED_PREDICATE
) -> DataFrame:
    """Return one row per IPv4 ``address`` reachable from a compromised source.

    Each record defines hops from source to proxy to destination at its event time, skipping
    non-IPv4 values. Records without a timestamp are ignored. A record matching ``is_compromised``
    (a Column or SQL predicate) starts a path at its source. A path can be extended by any hop that
    leaves its last address at or after the arrival time, with no length limit.

    - ``first_reached``: the earliest arrival time at the address.
    - ``via_row_id``: the lowest ``row_id`` among the arrivals at that time.
    - ``min_hops``: the minimum hop count over all paths to the address, regardless of arrival time.
    """
    return _compute_earliest_arrivals(log_df, is_compromised).select(
        format_ipv4(F.col("address")).alias("address"),
        F.col("time").alias("first_reached"),
        F.col("row_id").alias("via_row_id"),
        "min_hops",
    )


def trace_routes(
    log_df: DataFrame, is_compromised: Column | str = COMPROMISED_PREDICATE
) -> DataFrame:
    """Return an earliest-arrival route for each ``address`` from :func:`trace_spread`.

    Each address keeps the last hop of one path arriving at ``first_reached``, with ties broken by
    fewest hops and then by that hop's lowest ``row_id``. These hops form a tree rooted at each
    source, with non-decreasing timestamps, even if records with the same timestamp form a cycle.

    - ``came_from`` and ``hop_row_id``: the last hop's origin (null at a source) and ``row_id``.
    - ``compromised_source`` and ``n_hops``: the root of the tree and the address's depth in it.
    - ``n_downstream``: the number of other addresses routed through this one. A high count marks
      a relay to investigate first, although alternative or later paths may still bypass it.
    """
    hops = _compute_earliest_arrivals(log_df, is_compromised).select(
        F.col("address").alias("node"), "last_hop.*"
    )
    hops = hops.withColumn("parent", F.nullif("origin", F.lit(_OUTSIDE)))
    parent_address = F.when(F.isnotnull("parent"), format_ipv4(F.col("parent")))
    return hops.join(compute_tree_metrics(hops).hint("merge"), "node").select(
        format_ipv4(F.col("node")).alias("address"),
        F.col("time").alias("first_reached"),
        parent_address.alias("came_from"),
        F.col("row_id").alias("hop_row_id"),
        format_ipv4(F.col("root")).alias("compromised_source"),
        F.col("depth").alias("n_hops"),
        (F.col("size") - 1).alias("n_downstream"),
    )


def _compute_earliest_arrivals(
    log_df: DataFrame, is_compromised: Column | str
) -> DataFrame:
    """Compute the earliest ``time``, its ``row_id``, ``min_hops`` and ``last_hop`` per address."""
    condition = (
        F.expr(is_compromised) if isinstance(is_compromised, str) else is_compromised
    )
    hops = materialize(_hops(log_df, condition))
    seeds = _to_candidate_arrivals(hops.where(F.col("origin") == _OUTSIDE), 0)
    arrivals = _merge_earliest_arrivals(
        seeds.withColumn("known_since", F.lit(None).cast("timestamp_ntz"))
    )

    time = F.col("time")
    n_hops = 0
    next_pruning = _FIRST_PRUNING_ITERATION
    is_newly_eligible = (time >= F.col("since")) & F.coalesce(
        time < F.col("until"), F.lit(True)
    )
    while (frontier := _build_frontier(arrivals)).n_bytes:
        if n_hops == next_pruning:
            hops = _prune_hops(hops, arrivals)
            next_pruning = 2 * next_pruning
        n_hops += 1
        traversed = frontier.attach(
            hops, ["origin"], "inner", where=is_newly_eligible, spread_by=["row_id"]
        )
        candidates = _to_candidate_arrivals(traversed, n_hops)
        arrivals = _merge_earliest_arrivals(
            union_by_name([arrivals.withColumn("known_since", time), candidates])
        )
    return arrivals


def _to_candidate_arrivals(hops: DataFrame, n_hops: int) -> DataFrame:
    """Convert hops to arrivals with path length ``n_hops``, ranked by ascending ``last_hop``."""
    candidates = hops.withColumn("min_hops", F.lit(n_hops))
    return candidates.withColumn(
        "last_hop", F.struct("time", "min_hops", "row_id", "origin")
    )


def _hops(log_df: DataFrame, is_compromised: Column) -> DataFrame:
    """Extract hops, deduplicated on ``(origin, address, time)`` keeping the lowest ``row_id``."""
    ip_columns = {role: ipv4_number(F.col(f"{role}_ip")) for role in ADDRESS_ROLES}
    source, proxy, destination = map(F.col, ("source", "proxy", "destination"))
    endpoints = [
        {"origin": F.when(is_compromised, _OUTSIDE).cast("long"), "address": source},
        {"origin": source, "address": F.coalesce(proxy, destination)},
        {"origin": proxy, "address": destination},
    ]
    return (
        compute_once(log_df, time=parse_timestamp(F.col("ts")), **ip_columns)
        .select("row_id", "time", explode_variants(endpoints))
        .where(F.col("time").isNotNull() & (F.col("origin") != F.col("address")))
        .groupBy("origin", "address", "time")
        .agg(F.min("row_id").alias("row_id"))
    )


def _merge_earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("time", "row_id"))
    merged = arrivals.groupBy("address").agg(
        earliest["time"].alias("time"),
        earliest["row_id"].alias("row_id"),
        F.min("min_hops").alias("min_hops"),
        F.min("known_since").alias("known_since"),
        F.min("last_hop").alias("last_hop"),
    )
    return materialize_summary(merged)


def _build_frontier(arrivals: DataFrame) -> LookupTable:
    """Map each improved ``origin`` to its window ``[since, until)`` of newly eligible hops."""
    improved = arrivals.where(~F.col("time").eqNullSafe(F.col("known_since")))
    intervals = improved.select("address", "time", "known_since")
    return LookupTable.measured(intervals.toDF("origin", "since", "until"))


def _prune_hops(hops: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Keep hops that reach a new address or improve an address's best ``(time, row_id)``."""
    candidate = F.struct("time", "row_id")
    best = F.col("best")
    arrival_lookup = LookupTable.measured(
        arrivals.select("address", candidate.alias("best"))
    )
    joined = arrival_lookup.attach(hops, ["address"], spread_by=["row_id"])
    return materialize(joined.where(best.isNull() | (candidate < best)).drop("best"))
