"""Block ID assignment that packs many of a task's blocks into each output file.

A task writes one file per bucket that its blocks hash to. Consecutive IDs would produce one file
per block, too many to list for a large corpus. IDs only need to increase, so those that would open
another file are skipped. This affects only the file count, never the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

# Blocks are assigned round-robin to this many files, so a small corpus still fills many buckets.
MAX_OPEN_FILES = 4
BLOCKS_PER_FILE = 16


def generate_block_ids(start_id: int, n_buckets: int) -> Iterator[int]:
    """Yield increasing IDs from ``start_id`` indefinitely, ``BLOCKS_PER_FILE`` per file."""
    block_id = start_id
    while True:
        buckets = compute_bucket_ids(
            np.arange(block_id, block_id + MAX_OPEN_FILES), n_buckets
        )
        for bucket in np.tile(buckets, BLOCKS_PER_FILE):
            block_id = _next_id_in_bucket(bucket, block_id, n_buckets)
            yield block_id
            block_id += 1


def compute_bucket_ids(block_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Compute Spark SQL's ``pmod(hash(id), n_buckets)``, using 32-bit MurmurHash3 with seed 42."""
    state = np.full(len(block_ids), 42, np.uint32)
    for word in block_ids.astype("<i8").view("<u4").reshape(-1, 2).T:
        state = (
            _rotate_left(state ^ _rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13)
            * 5
            + 0xE6546B64
        )
    state ^= 8
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return (state ^ state >> 16).view(np.int32) % n_buckets


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> (32 - bits)


def _next_id_in_bucket(bucket: int, start_id: int, n_buckets: int) -> int:
    id_ranges = (
        np.arange(start, start + n_buckets) for start in count(start_id, n_buckets)
    )
    return next(
        int(n)
        for ids in id_ranges
        for n in ids[compute_bucket_ids(ids, n_buckets) == bucket]
    )
