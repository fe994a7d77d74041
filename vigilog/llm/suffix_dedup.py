"""Exact substring deduplication: remove long byte strings that occur earlier in the corpus.

Suffixes are partitioned so that any two with the same first ``min_bytes`` bytes, their *window*,
land in the same shard. Each shard sorts its suffixes with the difference-cover algorithm and
compares the windows of adjacent suffixes.

The partition key is an *anchor*: a shorter, content-defined substring. Every window contains at
least one and is partitioned by its rarest. If that anchor is unique in the corpus, so is the
window, and it can skip the shuffle. Consecutive windows with the same anchor are shuffled together
as one *fragment* of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vigilog.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    ragged_from_strings,
    changes,
    iter_chunk_slices,
    hash_byte_strings,
    ragged_from_lists,
    merge_ranges,
    bounds_to_parent_indices,
    iter_runs,
    mix64,
    iter_byte_ranges,
    sliding_min,
    spread,
)
from vigilog.llm.blocks import Block, Columns, Corpus
from vigilog.llm.exchange import (
    REQUEST_SCHEMA,
    Exchange,
    keep_earliest,
    int64_fields,
    with_corpus_counts,
)
from vigilog.llm.packets import unpack_tables
from vigilog.llm.removal import REMOVAL_RESULT_SCHEMA, remove_ranges
from vigilog.llm.suffix_array import build_suffix_array

MIN_BYTES = 100

_WORD_BYTES = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SUFFIX_ARRAY_BYTES = 2**17
_FRAGMENT_FIELDS = [
    pa.field("key", pa.binary()),
    *int64_fields("doc_id", "block", "start", "n_windows", "route"),
]
# The location of a fragment's first occurrence, and the runs of duplicate windows within it.
_MATCH_FIELDS = [
    *int64_fields("block", "start"),
    *(pa.field(name, pa.list_(pa.int64())) for name in ("offsets", "lengths")),
]
_REPEATS_SCHEMA = pa.schema(int64_fields("start", "n_windows"))


def remove_repeated_strings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset; rows with equal ids are taken in
    read order. Matches may overlap, never span documents, and are computed on the original input.
    Adds these columns:

    - ``removed_spans``: the maximal removed spans, as half-open ranges of UTF-8 bytes.
    - ``kept_bytes``: the remaining bytes; empty for a null text.
    - ``kept_text``: the remaining text without partially removed characters; null for a null text.

    Empty and short texts are unchanged. The package's rules for edge-case rows and columns apply.
    """
    if min_bytes < _WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {_WORD_BYTES}")
    corpus = Corpus.save(docs)
    # Hot-key threshold: up to this frequency, an anchor's fragments fill a fraction of a block.
    hot_count = max(2, corpus.block_bytes // (8 * min_bytes))
    exchange = Exchange.over(corpus, 1, _FRAGMENT_FIELDS, _MATCH_FIELDS, keep_earliest)
    partition_fragments = partial(_partition_fragments, min_bytes, hot_count, exchange)
    fragments = with_corpus_counts(
        corpus,
        partial(_find_anchors, min_bytes),
        partition_fragments,
        REQUEST_SCHEMA,
        blocks_per_shard=3,
    )
    find_repeats = partial(_find_repeats_in_shard, min_bytes)
    repeats = exchange.answer(
        exchange.deliver(fragments), find_repeats, summary=_resolve_repeated_windows
    )
    return corpus.annotate(
        partial(_remove_repeats, min_bytes), REMOVAL_RESULT_SCHEMA, repeats
    )


class _Anchors(NamedTuple):
    length: int
    starts: np.ndarray
    keys: np.ndarray


class _Fragments(NamedTuple):
    """Runs of consecutive windows in a block, each with its partitioning hash."""

    starts: np.ndarray
    n_windows: np.ndarray
    routes: np.ndarray

    def take(self, selection: np.ndarray | slice) -> _Fragments:
        return _Fragments(*(column[selection] for column in self))

    def plus(self, other: _Fragments) -> _Fragments:
        return _Fragments(*map(np.concatenate, zip(self, other)))

    def texts(self, data: bytes, min_bytes: int) -> Iterator[bytes]:
        return iter_byte_ranges(
            data, self.starts, self.starts + self.n_windows + min_bytes - 1
        )


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(max(0, len(data) - _WORD_BYTES + 1), "<u8", data, strides=1)


def _find_anchors(min_bytes: int, block: Block) -> _Anchors:
    """Find the substrings whose minimum 8-byte hash is at their first or last position.

    These are closed syncmers (Edgar, 2021). Any text of twice the anchor length contains one.
    """
    length = max(1, min_bytes * 2 // 5 // _WORD_BYTES) * _WORD_BYTES
    words = _sliding_uint64(block.texts.data)
    hashes = np.empty(len(words), np.uint16)
    for chunk in iter_chunk_slices(len(words)):
        hashes[chunk] = words[chunk] * _GOLDEN_RATIO >> 48
    min_hashes = sliding_min(hashes, length - _WORD_BYTES + 1)
    is_syncmer = (hashes[: len(min_hashes)] == min_hashes) | (
        hashes[length - _WORD_BYTES :] == min_hashes
    )

    starts = np.flatnonzero(is_syncmer)
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, _WORD_BYTES):
        keys = mix64(keys + words[starts + offset])
    return _Anchors(length, starts, keys)


def _extract_candidate_fragments(
    min_bytes: int, block: Block, anchors: _Anchors, counts: np.ndarray
) -> tuple[_Fragments, np.ndarray]:
    """Return the fragments whose rarest anchor is not unique, and that anchor's corpus count."""
    data, bounds = block.texts
    by_rarity = np.lexsort((anchors.keys * (counts > 1), counts))
    ranks = np.full(max(0, len(data) - anchors.length + 1), len(counts), np.int32)
    ranks[anchors.starts[by_rarity]] = np.where(
        counts[by_rarity] > 1, np.arange(len(counts)), -1
    )
    min_ranks = sliding_min(ranks, min_bytes - anchors.length + 1)
    for end in bounds[1:-1].tolist():
        min_ranks[max(0, end - min_bytes + 1) : end] = -1

    starts = np.flatnonzero(changes(min_ranks))
    n_windows = np.diff(starts, append=len(min_ranks))
    is_candidate = min_ranks[starts] >= 0
    anchor_idx = by_rarity[min_ranks[starts[is_candidate]]]
    return (
        _Fragments(
            starts[is_candidate], n_windows[is_candidate], anchors.keys[anchor_idx]
        ),
        counts[anchor_idx],
    )


def _is_first_occurrence(
    fragments: _Fragments, data: bytes, min_bytes: int
) -> np.ndarray:
    first_index: dict[bytes, int] = {}
    indexed_texts = enumerate(fragments.texts(data, min_bytes))
    return np.fromiter(
        (first_index.setdefault(text, i) == i for i, text in indexed_texts), bool
    )


def _partition_fragments(
    min_bytes: int,
    hot_count: int,
    exchange: Exchange,
    block: Block,
    anchors: _Anchors,
    counts: np.ndarray,
) -> Columns:
    """Build shard requests for a block's fragments. Duplicates within the block omit their text."""
    data = block.texts.data.tobytes()
    fragments, counts = _extract_candidate_fragments(min_bytes, block, anchors, counts)
    is_first = _is_first_occurrence(fragments, data, min_bytes)

    # A hot anchor would cause skew, so partition each of its windows by the window's own hash.
    hot_fragments = fragments.take(is_first & (counts > hot_count))
    starts = spread(hot_fragments.starts, hot_fragments.n_windows)
    routes = hash_byte_strings(iter_byte_ranges(data, starts, starts + min_bytes))
    hot_windows = _Fragments(starts, np.ones_like(starts), routes)
    is_first_window = _is_first_occurrence(hot_windows, data, min_bytes)

    duplicates = fragments.take(~is_first).plus(hot_windows.take(~is_first_window))
    outgoing = fragments.take(is_first & (counts <= hot_count)).plus(
        hot_windows.take(is_first_window)
    )
    outgoing = outgoing.take(
        np.argsort(outgoing.routes % exchange.n_shards, kind="stable")
    )
    shards = (outgoing.routes % exchange.n_shards).astype(np.int64)

    starts, ends = merge_ranges(
        duplicates.starts, duplicates.starts + duplicates.n_windows
    )
    duplicates_shard = shards[len(data) % len(shards)] if len(shards) else 0
    insert_at = np.searchsorted(shards, duplicates_shard)
    texts = list(outgoing.texts(data, min_bytes))
    texts[insert_at:insert_at] = [b""] * len(starts)
    all_starts = np.insert(outgoing.starts, insert_at, starts)
    return exchange.ask(
        block,
        np.insert(shards, insert_at, np.full(len(starts), duplicates_shard)),
        key=texts,
        doc_id=block.ids_at(all_starts),
        block=np.full(len(texts), block.number),
        start=all_starts,
        n_windows=np.insert(outgoing.n_windows, insert_at, ends - starts),
        route=np.insert(outgoing.routes >> 48, insert_at, np.zeros_like(starts)),
    )


def _find_repeats_in_shard(min_bytes: int, fragments: pa.Table) -> Columns:
    """Return each distinct fragment's runs of previously seen windows, as ``_MATCH_FIELDS``."""
    doc_ids, blocks, starts, _, routes = (
        column.to_numpy() for column in fragments.columns[1:]
    )
    texts = fragments["key"].combine_chunks()
    corpus_order = np.lexsort((starts, blocks, doc_ids))
    corpus_order = corpus_order[pc.binary_length(texts).to_numpy()[corpus_order] > 0]

    # Equal windows have equal routes, so the shard can be sorted in buckets that fit a CPU cache.
    buckets = routes % (1 + len(corpus_order) * min_bytes // _SUFFIX_ARRAY_BYTES)
    by_bucket = corpus_order[np.argsort(buckets[corpus_order], kind="stable")]
    runs = [np.empty((3, 0), np.int64)]
    for _, bucket in iter_runs(buckets[by_bucket]):
        text_idx, offsets, lengths = _find_repeated_runs(
            ragged_from_strings(texts.take(by_bucket[bucket])), min_bytes
        )
        runs.append(np.stack([by_bucket[bucket][text_idx], offsets, lengths]))

    fragment_idx, offsets, lengths = np.hstack(runs)
    order = np.argsort(fragment_idx)
    bounds = lengths_to_bounds(np.bincount(fragment_idx, minlength=len(texts)))
    return {
        "block": blocks,
        "start": starts,
        "offsets": RaggedArray(offsets[order], bounds).to_lists(),
        "lengths": RaggedArray(lengths[order], bounds).to_lists(),
    }


def _resolve_repeated_windows(fragments: pa.Table, verdicts: pa.Table) -> pa.Table:
    """Return one block's duplicate window ranges as a ``_REPEATS_SCHEMA`` table.

    Duplicate fragments are included in full; first occurrences contribute only their repeated runs.
    """
    _, blocks, starts, n_windows, _ = (
        column.to_numpy() for column in fragments.columns[1:]
    )
    is_duplicate = (verdicts["block"].to_numpy() != blocks) | (
        verdicts["start"].to_numpy() != starts
    )
    is_duplicate |= pc.binary_length(fragments["key"]).to_numpy() == 0
    offsets, lengths = (
        ragged_from_lists(column.combine_chunks()) for column in verdicts.columns[2:]
    )
    run_starts = np.concatenate(
        [
            starts[is_duplicate],
            starts[bounds_to_parent_indices(offsets.bounds)] + offsets.data,
        ]
    )
    run_starts, run_ends = merge_ranges(
        run_starts, run_starts + np.append(n_windows[is_duplicate], lengths.data)
    )
    return pa.table([run_starts, run_ends - run_starts], schema=_REPEATS_SCHEMA)


def _find_repeated_runs(
    texts: RaggedArray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, offset and length of each run of windows that also occur earlier."""
    data, bounds = texts
    is_window = np.zeros(len(data), bool)
    is_window[spread(bounds[:-1], np.diff(bounds) - min_bytes + 1)] = True
    suffixes = build_suffix_array(data)
    windows = suffixes[is_window[suffixes]]

    words = _sliding_uint64(data)
    matching = np.arange(1, len(windows))
    for offset in (
        min_bytes - _WORD_BYTES,
        *range(0, min_bytes - _WORD_BYTES, _WORD_BYTES),
    ):
        is_equal = (
            words[windows[matching] + offset] == words[windows[matching - 1] + offset]
        )
        matching = matching[is_equal]
    group_starts = np.delete(np.arange(len(windows)), matching)
    is_window[np.minimum.reduceat(windows, group_starts)] = False

    repeated = np.flatnonzero(is_window)
    starts, ends = merge_ranges(repeated, repeated + 1)
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    return text_idx, starts - bounds[text_idx], ends - starts


def _remove_repeats(min_bytes: int, block: Block, repeats: pa.Table) -> Columns:
    starts, n_windows = (
        column.to_numpy()
        for column in unpack_tables(repeats["answers"], _REPEATS_SCHEMA)
    )
    return remove_ranges(block, starts, starts + n_windows + min_bytes - 1)
