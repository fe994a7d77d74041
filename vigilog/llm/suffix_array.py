"""Suffix array construction with the DC3 algorithm (difference cover {1, 2} modulo 3).

Follows Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction",
2006, with every step implemented as a vectorized sort or search.
"""

from __future__ import annotations

import numpy as np

from vigilog.llm.arrays import changes


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start offsets of the non-negative ``symbols``, in lexicographic order."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.zeros(n + 3, np.int64)
    text[:n] = symbols
    text[:n] += 1
    base = int(text.max()) + 1
    pairs = text[:-1] * base + text[1:]
    if base * base * max(base, n + 1) >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    sample = _sort_sample_suffixes(text, pairs, base)
    ranks = np.zeros(n + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    # Advancing a non-sample and a sample suffix by one or two symbols puts both in the sample, so
    # they can be compared by those symbols followed by their sample ranks.
    mod1_keys = text[:n] * (n + 1) + ranks[1:-2]
    mod2_keys = pairs[:n] * (n + 1) + ranks[2:-1]
    non_sample = 3 * np.argsort(mod1_keys[::3])
    is_mod1 = sample % 3 == 1
    positions = np.arange(len(non_sample))
    positions += np.searchsorted(mod1_keys[sample[is_mod1]], mod1_keys[non_sample])
    positions += np.searchsorted(mod2_keys[sample[~is_mod1]], mod2_keys[non_sample])

    merged = np.full(n, -1)
    merged[positions] = non_sample
    merged[merged < 0] = sample
    return merged


def _sort_sample_suffixes(text: np.ndarray, pairs: np.ndarray, base: int) -> np.ndarray:
    """Return the offsets of the suffixes starting at 1 or 2 modulo 3, in lexicographic order."""
    n = len(text) - 3
    # The first half always ends in a padded triple, so no comparison crosses into the second half.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triples = pairs[sample] * base + text[sample + 2]
    order = np.argsort(triples)
    is_new = changes(triples[order])
    if not is_new.all():
        triples[order] = np.cumsum(is_new)
        order = build_suffix_array(triples)
    sorted_sample = sample[order]
    return sorted_sample[sorted_sample < n]
