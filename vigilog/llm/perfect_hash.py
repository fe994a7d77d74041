"""A minimal perfect hash of 128-bit digests (Limasset, Rizk, Chikhi and Peterlongo, 2017).

The digests are hashed into a bit array. Those without a collision set their bit, and the rest are
rehashed into a smaller array at the next level. A digest's slot is the rank of its bit (the number
of set bits before it), so ``n`` digests map to exactly the slots from 0 to ``n - 1``.
"""

from __future__ import annotations

import numpy as np

from vigilog.llm.arrays import lengths_to_bounds, changes, mix64

NOT_FOUND = -1

_BITS_PER_DIGEST = 2


class PerfectHash:
    """Maps each distinct digest, a row of two unsigned 64-bit integers, to a unique slot.

    Attributes:
        digests: The digest in each slot, used to verify lookups.
    """

    def __init__(self, digests: np.ndarray) -> None:
        digests = digests[np.lexsort(digests.T)]
        distinct = pending = digests[changes(digests[:, 0]) | changes(digests[:, 1])]
        levels = []
        while len(pending):
            n_bits = 64 * (1 + _BITS_PER_DIGEST * len(pending) // 64)
            positions = _compute_bit_positions(pending, len(levels), n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            pending = pending[~levels[-1][positions]]
        self._row_bounds = lengths_to_bounds([len(level) for level in levels]).tolist()
        bits = np.concatenate([np.empty(0, bool), *levels])
        self._words = np.packbits(bits, bitorder="little").view("<u8")
        self._ranks = lengths_to_bounds(np.bitwise_count(self._words))

        slots = self._candidates(distinct)
        if not np.array_equal(np.sort(slots), np.arange(len(distinct))):
            raise RuntimeError("two digests were given the same slot")
        self.digests = np.empty_like(distinct)
        self.digests[slots] = distinct

    def __len__(self) -> int:
        return len(self.digests)

    def slots_of(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot of each digest, or ``NOT_FOUND`` if it is not in the table."""
        slots = self._candidates(digests)
        hits = np.flatnonzero(slots != NOT_FOUND)
        slots[hits[(self.digests[slots[hits]] != digests[hits]).any(axis=1)]] = (
            NOT_FOUND
        )
        return slots

    def _candidates(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), NOT_FOUND)
        pending = np.arange(len(digests))
        for level, (start, end) in enumerate(
            zip(self._row_bounds, self._row_bounds[1:])
        ):
            word_indices, bit_offsets = np.divmod(
                start + _compute_bit_positions(digests[pending], level, end - start), 64
            )
            words = self._words[word_indices]
            masks = np.uint64(1) << bit_offsets.astype(np.uint64)
            is_set = (words & masks) != 0
            ranks = self._ranks[word_indices] + np.bitwise_count(words & (masks - 1))
            slots[pending[is_set]], pending = ranks[is_set], pending[~is_set]
        return slots


def _compute_bit_positions(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = mix64(mix64(digests[:, 0] + np.uint64(level)) ^ digests[:, 1])
    return (hashes % np.uint64(n_bits)).astype(np.int64)
