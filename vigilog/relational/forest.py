"""Roots, depths and subtree sizes of a forest stored as a parent-child table.

Uses pointer jumping (Wyllie, "The complexity of parallel computations", 1979): every node points to
an ancestor, and each iteration doubles the pointer's distance. A tree of depth ``d`` takes
``log d`` iterations with one row per node, and no path or subtree is ever enumerated. To handle
skew, lookups of hot ancestors are salted and subtree sizes are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.relational.columns import union_by_name
from vigilog.relational.lookup import LookupTable
from vigilog.workspace import materialize_summary

_POINTER_COLUMNS = ("jump", "root", "depth")


def compute_tree_metrics(parents_df: DataFrame) -> DataFrame:
    """Compute the ``root``, ``depth`` and subtree ``size`` of each ``node``.

    ``parents_df`` has one row per ``node``, whose ``parent`` references another node or is null for
    a root. Subtree size includes the node itself. Raises ``ValueError`` if there is a cycle.
    """
    nodes_df = materialize_summary(
        parents_df.select(
            "node",
            F.col("parent").alias("jump"),
            F.col("node").alias("root"),
            F.isnotnull("parent").cast("long").alias("depth"),
            F.lit(1).cast("long").alias("size"),
        )
    )
    jump_distance = 1
    while True:
        n_nodes, n_active = nodes_df.agg(F.count("*"), F.count("jump")).first()
        if not n_active:
            return nodes_df.drop("jump")
        if jump_distance >= n_nodes:
            raise ValueError("the parents form a cycle")
        nodes_df = materialize_summary(_jump_pointers(nodes_df))
        jump_distance = 2 * jump_distance


def _jump_pointers(nodes_df: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration.

    Each active node adds its current ``size`` to the ancestor it points to, then advances its
    ``jump`` to that ancestor's ``jump``.
    """
    ancestor_lookup = LookupTable.measured(
        nodes_df.select("node", F.struct(*_POINTER_COLUMNS)).toDF("jump", "target")
    )
    active_df = nodes_df.where(F.isnotnull("jump"))
    advanced_df = ancestor_lookup.attach(
        active_df, ["jump"], spread_by=["node"]
    ).select(
        "node",
        "target.jump",
        "target.root",
        (F.col("depth") + F.col("target.depth")).alias("depth"),
        "size",
    )
    size_increments_df = active_df.select(F.col("jump").alias("node"), "size")
    return (
        union_by_name(
            [advanced_df, nodes_df.where(F.isnull("jump")), size_increments_df]
        )
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in _POINTER_COLUMNS),
            F.sum("size").alias("size"),
        )
    )
