"""Prefix trie over conversation turns, used to measure the savings from prefix caching.

Each conversation prefix is identified by a digest, so the texts are never shuffled. Prefixes are
sharded by subtree. Each shard maps its distinct digests to slots with a minimal perfect hash,
scatters their counts into flat arrays, and aggregates subtree totals bottom-up through an array of
parent slots.

A node with an oversized subtree, such as the root or a common system prompt, is *split*: its child
subtrees go to different shards, each shard computes partial counts for the node, and the partial
counts are summed. Very long conversations are likewise divided into *segments* that overlap by one
prefix. This keeps shard size bounded under key skew.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilog.llm.arrays import RaggedArray, ragged_from_strings, changes, iter_runs
from vigilog.llm.blocks import MAX_ID, Columns, apply_per_group
from vigilog.llm.perfect_hash import NOT_FOUND, PerfectHash
from vigilog.relational.columns import union_by_name
from vigilog.relational.lookup import LookupTable
from vigilog.relational.ranking import add_running_total
from vigilog.workspace import materialize

SHARD_TURNS = 2**16

_WORD = r"[^\x20\x09-\x0D]+"
_IDS_PER_RUN = 2**14
_DIGESTS_PER_BATCH = 2**12
_DESCRIPTION = ("parent", "conv_id", "depth", "parent_conv_id", "n_words")
_SUBTREE_TOTALS = ("n_leaves", "saved_tokens")
_COUNTS = ("n_convs", "n_children", *_SUBTREE_TOTALS)
_PARTS = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_words long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, is_split boolean"
)


@dataclass(frozen=True)
class PrefixTrie:
    """Trie with one node per distinct prefix. A node's members are the conversations sharing it.

    Attributes:
        nodes: One row per node, with the ``node`` and ``parent`` digests, the smallest member
            ``conv_id``, ``depth`` in turns, ``parent_conv_id``, ``n_words`` in the last turn,
            ``n_convs`` and ``n_children``. ``n_leaves`` and ``saved_tokens`` (words saved by prefix
            sharing) are totals over the subtree, including the node itself. The root has depth 0
            and no parent.
        endings: Maps each ``conv_id`` to the ``node`` that represents the full conversation.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a checksum of the conversations ending at each.

        The checksum covers their decimal ids, sorted ascending and comma-separated. Id ranges are
        serialized in parallel and streamed into the hash, so a large group of duplicates never has
        to fit in memory.
        """
        ids_csv = F.concat_ws(
            ",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")
        )
        digests = (
            self.endings.groupBy(
                "node", _int_div(F.col("conv_id"), _IDS_PER_RUN).alias("run")
            )
            .agg(ids_csv.cast("binary").alias("ids"))
            .repartition("node")
            .sortWithinPartitions("node", "run")
            .mapInArrow(_hash_runs, "node binary, ends_sha256 string")
        )
        joined = self.nodes.join(digests.hint("merge"), "node", "left")
        return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build a trie from ``turns``, which has columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn`` (nulls first), with ties broken by role and then by text digest. A
    null role or text is treated as empty, texts are compared in full, and a duplicate row counts as
    an extra turn. Rows with a null ``conv_id`` and any other columns are ignored. ``conversations``
    may list additional ids with no turns, which end at the root. With no ids, the trie is empty.

    Prefixes are compared by 96-bit hashes. ``shard_turns`` is the approximate number of turns per
    task and does not affect the result.
    """
    if shard_turns < 1:
        raise ValueError("shard_turns must be positive")
    prefixes = materialize(
        _hash_prefixes(materialize(_build_turn_steps(turns, conversations)))
    )
    n_cores = turns.sparkSession.sparkContext.defaultParallelism
    n_shards = max(n_cores, math.ceil(prefixes.count() / shard_turns))
    sharded = _deal(_assign_segments(prefixes, shard_turns), shard_turns, n_shards)
    shard_nodes = materialize(
        apply_per_group("shard", _build_node_table, _PARTS, sharded)
    )

    split_nodes = shard_nodes.where("is_split")
    merged_nodes = (
        union_by_name(
            [split_nodes, _propagate_to_ancestors(split_nodes, prefixes, shard_turns)]
        )
        .groupBy("node")
        .agg(
            *(F.max(c).alias(c) for c in _DESCRIPTION),
            *(F.sum(c).alias(c) for c in _COUNTS),
        )
    )
    nodes = (
        shard_nodes.where(~F.col("is_split")).drop("is_split").unionByName(merged_nodes)
    )
    endings = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return PrefixTrie(nodes, endings)


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _build_turn_steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each turn's ``content`` digest and ``n_words``, plus a root step per conversation."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    conv_id = F.col("conv_id").cast("long")
    turn_steps = turns.select(
        conv_id,
        F.lit(1).alias("n_turns"),
        "turn",
        role.alias("role"),
        F.unhex(F.md5(F.concat(F.md5(role), text))).alias("content"),
        F.regexp_count(text, F.lit(_WORD)).alias("n_words"),
    )
    ids = union_by_name(
        df.select(conv_id) for df in (turns, conversations) if df is not None
    )
    root_steps = ids.distinct().withColumns({"n_turns": F.lit(0), "n_words": F.lit(0)})
    return union_by_name([turn_steps, root_steps]).dropna(subset="conv_id")


def _hash_prefixes(steps: DataFrame) -> DataFrame:
    """Compute the prefix digest ``node`` for each ``conv_id`` and ``depth``.

    The digest is derived from a running sum of turn hashes, each salted with its depth. Unlike a
    hash chain, the sum can be computed in parallel over slices of a single conversation.
    """
    order_by = [F.col(name) for name in ("n_turns", "turn", "role", "content")]
    numbered = add_running_total(steps, ["conv_id"], order_by, F.col("n_turns"))
    high, low = (F.xxhash64(F.lit(seed), "running", "content") for seed in range(2))
    turn_hash = high.cast("decimal(19,0)") * 2**32 + F.shiftrightunsigned(low, 32)
    hashed = numbered.select(
        "conv_id", F.col("running").alias("depth"), "n_words", turn_hash.alias("t")
    )
    node = F.unhex(F.md5(F.concat_ws(" ", "depth", "running"))).alias("node")
    prefix_sums = add_running_total(hashed, ["conv_id"], [F.col("depth")], F.col("t"))
    return prefix_sums.select("conv_id", "depth", "n_words", node)


def _assign_segments(prefixes: DataFrame, segment_length: int) -> DataFrame:
    """Add ``segment``, duplicating a full segment's last prefix into the next with ``is_copy``."""
    depth = F.col("depth")
    primary = _int_div(F.greatest(depth - 1, F.lit(0)), segment_length)
    overlap = _int_div(depth, segment_length)
    segments = prefixes.withColumn("segment", F.explode(F.sequence(primary, overlap)))
    return segments.withColumn("is_copy", F.col("segment") != primary)


def _deal(segments: DataFrame, shard_turns: int, n_shards: int) -> DataFrame:
    """Assign each segment a ``shard``, and add ``first_member`` and ``is_leaf`` to split nodes.

    Segments are partitioned by their first unsplit node, so that node's subtree is co-located.
    """
    segment_window = Window.partitionBy("conv_id", "segment")
    depth = F.col("depth")
    end = F.col("end")
    is_full = end == (F.col("segment") + 1) * shard_turns
    node_stats = (
        segments.withColumn("end", F.max(depth).over(segment_window))
        .groupBy("node")
        .agg(
            F.min("conv_id").alias("first_member"),
            (F.max(end - depth) == 0).alias("is_leaf"),
            ((F.sum(end - depth + 1) > shard_turns) | F.bool_or(is_full)).alias(
                "is_split"
            ),
        )
    )
    annotated = LookupTable.stored(
        node_stats.where("is_split").drop("is_split")
    ).attach(segments, ["node"], spread_by=["conv_id"])
    subtree_root = F.min_by("node", F.when(F.col("first_member").isNull(), depth)).over(
        segment_window
    )
    shard_key = F.when(subtree_root.isNotNull(), F.xxhash64(subtree_root)).otherwise(
        F.xxhash64("conv_id", "segment")
    )
    return annotated.withColumn("shard", F.pmod(shard_key, F.lit(n_shards)))


def _build_node_table(rows: pa.Table) -> Columns:
    """Build one shard's ``_PARTS`` rows: complete unsplit nodes and partial split nodes."""
    rows = rows.sort_by(
        [(name, "ascending") for name in ("conv_id", "segment", "depth")]
    )
    digests = ragged_from_strings(rows["node"]).data.view("<u8").reshape(-1, 2)
    hash_table = PerfectHash(digests)
    slots = hash_table.slots_of(digests)
    n_slots = len(hash_table)

    def scatter_to_slots(column: pa.ChunkedArray) -> np.ndarray:
        values = column.to_numpy()
        scattered = np.empty(n_slots, values.dtype)
        scattered[slots] = values
        return scattered

    conv_ids = rows["conv_id"].to_numpy()
    is_member = ~rows["is_copy"].to_numpy()
    child_rows = np.flatnonzero(
        ~changes(conv_ids) & ~changes(rows["segment"].to_numpy())
    )
    parents = np.full(n_slots, NOT_FOUND)
    parents[slots[child_rows]] = slots[child_rows - 1]
    has_parent = parents != NOT_FOUND
    min_conv_ids = np.full(n_slots, MAX_ID)
    np.minimum.at(
        min_conv_ids,
        slots,
        pc.coalesce(rows["first_member"], rows["conv_id"]).to_numpy(),
    )

    # Only the shard with a node's smallest member counts it as a child, a leaf and stored text.
    is_owned = (
        np.bincount(
            slots[is_member & (conv_ids == min_conv_ids[slots])], minlength=n_slots
        )
        > 0
    )
    is_split = scatter_to_slots(rows["is_leaf"].is_valid())
    depths = scatter_to_slots(rows["depth"])
    n_words = scatter_to_slots(rows["n_words"]).astype(np.int64)
    n_convs = np.bincount(slots[is_member], minlength=n_slots)
    n_children = np.bincount(parents[is_owned & has_parent], minlength=n_slots)
    is_leaf = np.where(
        is_split, scatter_to_slots(rows["is_leaf"].fill_null(False)), n_children == 0
    )
    n_leaves = (is_owned & is_leaf).astype(np.int64)
    saved_tokens = (n_convs - is_owned) * n_words

    deepest_first = np.flatnonzero(has_parent)[np.argsort(-depths[has_parent])]
    for _, level in iter_runs(depths[deepest_first]):
        children = deepest_first[level]
        for totals in (n_leaves, saved_tokens):
            np.add.at(totals, parents[children], totals[children])

    nodes = RaggedArray(
        hash_table.digests.view(np.uint8).ravel(), 16 * np.arange(n_slots + 1)
    ).to_binary()
    parent_slots = pa.array(parents, mask=~has_parent)
    return {
        "node": nodes,
        "parent": nodes.take(parent_slots),
        "conv_id": min_conv_ids,
        "depth": depths,
        "parent_conv_id": pa.array(min_conv_ids).take(parent_slots),
        "n_words": n_words,
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": n_leaves,
        "saved_tokens": saved_tokens,
        "is_split": is_split,
    }


def _propagate_to_ancestors(
    split_nodes: DataFrame, prefixes: DataFrame, segment_length: int
) -> DataFrame:
    """Propagate subtree totals from later segments to ancestors whose shards did not see them."""
    segment_roots = split_nodes.where(F.col("parent").isNull() & (F.col("depth") > 0))
    segment = _int_div(F.col("depth"), segment_length)
    descendant_totals = (
        segment_roots.withColumn("above", F.explode(F.sequence(F.lit(0), segment - 1)))
        .groupBy("conv_id", "above")
        .agg(*(F.sum(name).alias(name) for name in _SUBTREE_TOTALS))
    )
    join_keys = {"conv_id": F.col("conv_id"), "above": segment}
    return (
        LookupTable.stored(descendant_totals)
        .attach(prefixes, join_keys, "inner")
        .select("node", *_SUBTREE_TOTALS)
    )


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        runs = (run for batch in batches for run in batch.to_pylist())
        for node, node_runs in groupby(runs, itemgetter("node")):
            digest = hashlib.sha256(next(node_runs)["ids"])
            for run in node_runs:
                digest.update(b"," + run["ids"])
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    digests = iter_digests()
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)
