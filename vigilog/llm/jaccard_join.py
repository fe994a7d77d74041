"""Exact self-join of documents by the Jaccard similarity of their word shingles.

The join is driven by a token-group matrix (Li, Yu and Koudas, "LES3", 2021):

1. Count every shingle across the corpus. Prune documents with too many unique shingles to match
   anything, and deduplicate matching documents that differ only in unique shingles into one set.
2. Partition similar sets into groups of bounded size, each storing the union of its shingles.
   Near-duplicates that span many groups are first proven to form a clique, so those groups need
   not be compared with each other.
3. Generate candidate group pairs by prefix filtering: self-join the token-group matrix on each
   set's rarest shingles, at least one of which two similar sets must share (Xiao et al.,
   "Efficient similarity joins for near duplicate detection", 2008).
4. Verify the candidates. A query set's overlap with a group's union is an upper bound on its
   overlap with any member. Exact overlaps are computed by matrix multiplication, only for queries
   whose bound reaches the threshold.
5. Emit link counts and a spanning forest from each task instead of the matching pairs, then merge
   the forests into connected components.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.llm import cliques
from vigilog.llm.arrays import (
    lengths_to_bounds,
    changes,
    bounds_to_parent_indices,
    find_component_roots,
)
from vigilog.llm.blocks import MAX_ID, Block, Columns, Corpus, flat_map_rows
from vigilog.llm.exchange import with_corpus_counts
from vigilog.llm.packets import pack_integers, unpack
from vigilog.llm.tiles import salted_join
from vigilog.llm.words import TokenizedWords, shingle_hashes
from vigilog.operators.components import connected_components
from vigilog.relational.lookup import LookupTable
from vigilog.workspace import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80
GROUP_SETS = 1024

# Sets with more shingles than this count proportionally more towards the group size limit.
_USUAL_SHINGLES = 1024
_MATRIX_CELLS = 2**21
_PROFILES = "block long, row long, doc_id long, n_shingles long, digest binary, family long, shared binary"
_GROUPS = (
    "group long, clique long, probes array<long>, indexed array<long>, "
    "content struct<tokens: binary, columns: binary, n_shared: array<long>, "
    "set_ids: array<long>, sizes: array<long>, copies: array<long>>"
)
_LINKS = "set_id long, root long, n_links long"


def link_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    group_sets: int = GROUP_SETS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null, empty or blank text has no shingles and
    matches nothing, not even its duplicates. Adds these columns:

    - ``n_shingles``: the number of distinct shingles in the document.
    - ``component_id``: the smallest ``doc_id`` in its connected component, including its own.
    - ``n_links``: the number of other documents it is directly linked to.
    - ``is_first``: true only for the earliest row of each component, even with duplicate IDs.

    ``group_sets`` limits memory use per task and does not affect the result. The package's
    conventions for edge-case rows and columns apply.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    corpus = Corpus.save(docs)
    shingle_fn = partial(_build_shingle_sets, shingle_words)
    profile_fn = partial(_build_profiles, min_percent)
    profiles = materialize(
        with_corpus_counts(corpus, shingle_fn, profile_fn, _PROFILES, 1.5)
    )
    sets = _distinct_sets(profiles)
    oversized_families = _find_oversized_families(sets, group_sets)
    if oversized_families.n_bytes:
        sets = _form_cliques(profiles, sets, oversized_families, min_percent)
        oversized_families = _find_oversized_families(sets, group_sets)
    groups = materialize(_build_groups(profiles, sets, oversized_families, min_percent))
    verified_links = flat_map_rows(
        _build_candidate_group_pairs(groups),
        partial(_verify_group_pair, min_percent),
        _LINKS,
    )
    links = materialize(verified_links.unionByName(cliques.build_clique_links(sets)))

    component_lookup = LookupTable.stored(_summarize_components(sets, links))
    results = component_lookup.attach(profiles, ["digest"], spread_by=["row"]).select(
        "block",
        "row",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.coalesce("first_row", "row") == F.col("row")).alias("is_first"),
    )
    return corpus.attach(results)


class _ShingleSets(NamedTuple):
    """The distinct shingle hashes of each document in a block, in ascending order."""

    keys: np.ndarray
    bounds: np.ndarray


def _build_shingle_sets(shingle_words: int, block: Block) -> _ShingleSets:
    words = TokenizedWords.of(block.texts)
    remaining = words.remaining()
    doc_indices = bounds_to_parent_indices(words.bounds)
    is_shingle_start = (remaining >= shingle_words) | changes(doc_indices)
    keys = shingle_hashes(words.hashes(), remaining, shingle_words)[is_shingle_start]
    doc_indices = doc_indices[is_shingle_start]
    doc_range = np.arange(len(words.bounds))
    for start, end in pairwise(np.searchsorted(doc_indices, doc_range).tolist()):
        keys[start:end].sort()
    is_distinct = changes(keys) | changes(doc_indices)
    return _ShingleSets(
        keys[is_distinct], np.searchsorted(doc_indices[is_distinct], doc_range)
    )


def _build_profiles(
    min_percent: int, block: Block, sets: _ShingleSets, counts: np.ndarray
) -> Columns:
    """Compute each document's set size and, if it could match, its shared shingles, rarest first.

    ``family`` is a blocking key: the smallest shingle hash in the same frequency bucket as the
    document's median shingle. Near-duplicates share it despite rare edits or common boilerplate.

    Documents with the same size and shared shingles have the same overlap with any other document.
    They get the same ``digest`` if those shingles are also enough to match them to each other, as
    is typical of documents generated from one template.
    """
    sizes = np.diff(sets.bounds)
    n_shared = np.diff(lengths_to_bounds(counts > 1)[sets.bounds])
    freq_buckets = np.frexp(counts)[1].astype(np.int8)
    digests, families, shared_shingles = ([None] * len(sizes) for _ in range(3))
    for i in np.flatnonzero((sizes > 0) & (100 * n_shared >= min_percent * sizes)):
        doc_slice = slice(*sets.bounds[i : i + 2])
        order = np.argsort(freq_buckets[doc_slice], kind="stable")[-n_shared[i] :]
        keys = sets.keys[doc_slice][order].view(np.int64)
        doc_buckets = freq_buckets[doc_slice][order]
        can_deduplicate = (100 + min_percent) * n_shared[i] >= 2 * min_percent * sizes[
            i
        ]
        digest_keys = keys if can_deduplicate else sets.keys[doc_slice]
        digests[i] = xxhash.xxh3_128_digest(sizes[i].tobytes() + digest_keys.tobytes())
        families[i] = keys[np.searchsorted(doc_buckets, doc_buckets[len(order) // 2])]
        shared_shingles[i] = keys.tobytes()
    return {
        **{name: block.rows[name] for name in ("block", "row", "doc_id")},
        "n_shingles": sizes,
        "digest": digests,
        "family": families,
        "shared": shared_shingles,
    }


def _distinct_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate the sets that could match, using the earliest duplicate's row as ``set_id``."""
    sort_key = F.struct(F.coalesce("doc_id", F.lit(MAX_ID)).alias("doc_id"), "row")
    sets = (
        profiles.dropna(subset="digest")
        .groupBy("digest", "family", "n_shingles")
        .agg(
            F.min(sort_key).alias("age"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
        )
    )
    null_clique = F.lit(None).cast("long")
    return materialize(
        sets.withColumns({"set_id": F.col("age.row"), "clique": null_clique})
    )


def _find_oversized_families(sets: DataFrame, group_sets: int) -> LookupTable:
    """Return each ``family`` that exceeds the group size limit, with its required ``n_splits``."""
    weight = F.greatest(F.col("n_shingles") / _USUAL_SHINGLES, F.lit(1.0))
    split_counts = sets.groupBy("family").agg(
        F.ceil(F.sum(weight) / group_sets).alias("n_splits")
    )
    return LookupTable.stored(split_counts.where(F.col("n_splits") > 1))


def _split_families(sets: DataFrame, oversized_families: LookupTable) -> DataFrame:
    """Add a ``split`` column with each set's hash bucket within its family."""
    split = F.pmod(F.xxhash64("digest"), F.coalesce("n_splits", F.lit(1)))
    return oversized_families.attach(sets, ["family"], spread_by=["set_id"]).withColumn(
        "split", split
    )


def _join_profiles(chosen: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner-join each row of ``chosen`` to the profile for its ``set_id``."""
    candidate_profiles = profiles.dropna(subset="digest")
    return LookupTable.measured(chosen).attach(
        candidate_profiles, {"set_id": F.col("row")}, "inner"
    )


def _form_cliques(
    profiles: DataFrame,
    sets: DataFrame,
    oversized_families: LookupTable,
    min_percent: int,
) -> DataFrame:
    """Populate ``clique`` for clique members and assign each clique its own family."""
    sampled_sets = _split_families(sets, oversized_families).where(
        "n_splits > 1 AND split = 0"
    )
    centroids = cliques.compute_centroids(
        _join_profiles(sampled_sets.select("set_id", "n_splits"), profiles)
    )
    candidates = LookupTable.stored(cliques.assign_candidate_cliques(centroids)).attach(
        sets.select("set_id", "family"), ["family"], "inner", spread_by=["set_id"]
    )
    members = cliques.select_clique_members(
        _join_profiles(candidates.drop("family"), profiles), centroids, min_percent
    )
    family = F.when(F.col("clique").isNull(), F.col("family")).otherwise(
        F.xxhash64("clique")
    )
    sets_with_cliques = sets.drop("clique").join(
        members.hint("merge"), "set_id", "left"
    )
    return materialize(sets_with_cliques.withColumn("family", family))


def _build_groups(
    profiles: DataFrame,
    sets: DataFrame,
    oversized_families: LookupTable,
    min_percent: int,
) -> DataFrame:
    """Hash-partition each family into groups of bounded size and return ``_GROUPS`` rows."""
    assignments = _split_families(sets, oversized_families).select(
        "set_id", "copies", "clique", F.xxhash64("family", "split").alias("group")
    )
    members = (
        _join_profiles(assignments, profiles)
        .groupBy("group", "clique")
        .agg(
            F.collect_list(F.struct("row", "n_shingles", "copies", "shared")).alias(
                "members"
            )
        )
    )
    return flat_map_rows(members, partial(_index_group, min_percent), _GROUPS)


def _index_group(
    min_percent: int, group: int, clique: int | None, members: list[dict]
) -> Iterator[dict]:
    """Build a group's shingle union, its members' column indices into it, and their prefixes.

    A prefix holds a set's rarest shingles. If two sets match, the larger set's probe prefix
    (``probes``) intersects the smaller set's index prefix (``indexed``).
    """
    shared_shingles = [np.frombuffer(member["shared"], np.int64) for member in members]
    tokens, columns = np.unique(np.concatenate(shared_shingles), return_inverse=True)

    def collect_prefix_tokens(numerator: int, denominator: int) -> list[int]:
        prefix_tokens: set[int] = set()
        for member, keys in zip(members, shared_shingles):
            min_overlap = -(-member["n_shingles"] * numerator // denominator)
            prefix_tokens.update(keys[: max(0, len(keys) - min_overlap + 1)].tolist())
        return list(prefix_tokens)

    yield {
        "group": group,
        "clique": clique,
        "probes": collect_prefix_tokens(min_percent, 100),
        "indexed": collect_prefix_tokens(2 * min_percent, 100 + min_percent),
        "content": {
            "tokens": tokens.tobytes(),
            "columns": pack_integers(np.diff(columns, prepend=0)),
            "n_shared": [len(keys) for keys in shared_shingles],
            "set_ids": [member["row"] for member in members],
            "sizes": [member["n_shingles"] for member in members],
            "copies": [member["copies"] for member in members],
        },
    }


def _candidate_pairs(groups: DataFrame) -> DataFrame:
    """Return the group pairs ``a < b`` that share a prefix shingle but are not in the same clique.

    Probes are joined to the cliques that index their shingle before being expanded to groups, so
    groups in the same clique are never paired. Salted joins handle skew from shingles that many
    groups index.
    """
    probes = groups.select("group", "clique", F.explode("probes")).toDF(
        "a", "own_clique", "token"
    )
    token_index = groups.select("group", "clique", F.explode("indexed")).toDF(
        "b", "clique", "token"
    )
    non_clique_index = token_index.where("clique IS NULL")
    clique_index = token_index.where("clique IS NOT NULL")
    clique_matches = salted_join(
        clique_index.select("token", "clique").distinct(), probes, ["token"], "clique"
    )
    cross_clique_matches = clique_matches.where(
        ~F.col("own_clique").eqNullSafe(F.col("clique"))
    )
    return materialize(
        salted_join(non_clique_index, probes, ["token"], "b")
        .unionByName(
            salted_join(clique_index, cross_clique_matches, ["token", "clique"], "b")
        )
        .where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _build_candidate_group_pairs(groups: DataFrame) -> DataFrame:
    """Return the ``target`` and ``queries`` group contents for each pair to verify.

    ``queries`` is null for within-group comparisons. Salting spreads the pairs of a group with
    many candidates across several tasks.
    """
    contents = groups.select("group", "content")
    pairs_with_queries = salted_join(
        _candidate_pairs(groups), contents.toDF("a", "queries"), ["a"], "b"
    )
    cross_group = salted_join(
        pairs_with_queries, contents.toDF("b", "target"), ["b"], "a"
    )
    needs_self_join = F.col("clique").isNull() & (F.size("content.set_ids") > 1)
    within_group = groups.where(needs_self_join).select(
        F.col("content").alias("target")
    )
    return cross_group.select("target", "queries").unionByName(
        within_group, allowMissingColumns=True
    )


class _GroupMatrix(NamedTuple):
    """A group as a sparse COO matrix: member ``owners[i]`` has shingle ``tokens[columns[i]]``."""

    tokens: np.ndarray
    owners: np.ndarray
    columns: np.ndarray
    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, content: dict) -> _GroupMatrix:
        return cls(
            np.frombuffer(content["tokens"], np.int64),
            bounds_to_parent_indices(lengths_to_bounds(content["n_shared"])),
            np.cumsum(unpack(content["columns"])),
            *(np.array(content[name]) for name in ("set_ids", "sizes", "copies")),
        )


def _verify_group_pair(
    min_percent: int, target: dict, queries: dict | None
) -> Iterator[dict]:
    """Yield ``_LINKS`` rows for the sets that match across two groups or within a single group."""
    target_matrix = _GroupMatrix.of(target)
    query_matrix = _GroupMatrix.of(queries) if queries else target_matrix
    link_matrix = _compute_link_matrix(query_matrix, target_matrix, min_percent)
    row_roots, column_roots = find_component_roots(link_matrix)
    n_links = link_matrix @ target_matrix.copies
    yield from _emit_link_rows(
        query_matrix, query_matrix.set_ids[row_roots], row_roots >= 0, n_links
    )
    # Avoid double counting: within a single group, every set was already counted as a query.
    n_links = (
        query_matrix.copies @ link_matrix
        if queries
        else np.zeros_like(target_matrix.copies)
    )
    yield from _emit_link_rows(
        target_matrix, query_matrix.set_ids[column_roots], column_roots >= 0, n_links
    )


def _emit_link_rows(
    group: _GroupMatrix, roots: np.ndarray, is_linked: np.ndarray, n_links: np.ndarray
) -> Iterator[dict]:
    for i in np.flatnonzero(is_linked):
        yield {"set_id": group.set_ids[i], "root": roots[i], "n_links": n_links[i]}


def _compute_link_matrix(
    queries: _GroupMatrix, target: _GroupMatrix, min_percent: int
) -> np.ndarray:
    """Return a boolean matrix of matches between query and target sets, excluding self-matches."""
    target_columns = np.searchsorted(target.tokens, queries.tokens).clip(
        max=len(target.tokens) - 1
    )
    in_union = (target.tokens[target_columns] == queries.tokens)[queries.columns]
    max_overlap = np.bincount(queries.owners[in_union], minlength=len(queries.sizes))
    is_candidate = 100 * max_overlap >= min_percent * np.maximum(
        queries.sizes, target.sizes.min()
    )

    overlap = np.zeros((len(queries.sizes), len(target.sizes)), np.int64)
    if is_candidate.any():
        mask = in_union & is_candidate[queries.owners]
        aligned_queries = queries._replace(
            owners=queries.owners[mask], columns=target_columns[queries.columns[mask]]
        )
        width = min(len(target.tokens), _MATRIX_CELLS // max(overlap.shape))
        for start in range(0, len(target.tokens), width):
            product = (
                _to_dense(aligned_queries, start, width)
                @ _to_dense(target, start, width).T
            )
            overlap += product.astype(np.int64)
    size_sums = queries.sizes[:, None] + target.sizes
    is_different_set = queries.set_ids[:, None] != target.set_ids
    return is_different_set & ((100 + min_percent) * overlap >= min_percent * size_sums)


def _to_dense(group: _GroupMatrix, start: int, width: int) -> np.ndarray:
    matrix = np.zeros((len(group.sizes), width), np.float32)
    mask = (group.columns >= start) & (group.columns < start + width)
    matrix[group.owners[mask], group.columns[mask] - start] = 1
    return matrix


def _summarize_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each digest's ``n_links`` and its component's ``component_id`` and ``first_row``."""
    components = connected_components(links.select("set_id", "root").toDF("a", "b"))
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    sets_with_components = materialize(
        sets.join(link_counts.hint("merge"), "set_id", "left")
        .join(components.hint("merge"), F.col("set_id") == F.col("node"), "left")
        .select(
            "digest",
            "doc_id",
            "age",
            F.coalesce("component", "set_id").alias("component"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    representatives = sets_with_components.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min("age")["row"].alias("first_row")
    )
    joined = LookupTable.stored(representatives).attach(
        sets_with_components, ["component"], spread_by=["digest"]
    )
    return joined.select("digest", "n_links", "component_id", "first_row")
