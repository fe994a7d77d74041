"""Hashed character n-gram and word features for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vigilog.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    ragged_from_strings,
    decode_code_points,
)

# Code point ranges treated as word separators: punctuation, digits, symbols and whitespace.
_SEPARATOR_RANGES = ((0x00, 0x60), (0x7B, 0xBF), (0x2000, 0x2BFF), (0x3000, 0x3003))
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class FeatureGrid(NamedTuple):
    """One row of ``features`` per code point: the features starting there, or zero if absent."""

    features: np.ndarray
    points: np.ndarray
    bounds: np.ndarray


def build_feature_grid(
    texts: pa.Array,
    ngram_sizes: Sequence[int],
    hash_bits: int,
    with_words: bool = False,
) -> FeatureGrid:
    """Hash texts into feature indices from 1 to ``2**hash_bits - 1``.

    Features are the character n-grams of each lowercased word, padded with a space on both sides.
    If ``with_words`` is set, word unigrams and bigrams are also included.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    code_points = decode_code_points(ragged_from_strings(padded).data)
    bounds = lengths_to_bounds(pc.utf8_length(padded).to_numpy())
    is_separator = np.logical_or.reduce(
        [(code_points >= lo) & (code_points <= hi) for lo, hi in _SEPARATOR_RANGES]
    )
    normalized = RaggedArray(
        np.where(is_separator, np.uint32(_SPACE), code_points), bounds
    )
    hashes = [
        *_subword_hashes(normalized.data, ngram_sizes),
        *(_word_hashes(normalized) if with_words else ()),
    ]
    return FeatureGrid(
        np.stack(hashes, axis=1) >> (32 - hash_bits), code_points, bounds
    )


def iter_hashed_features(
    texts: pa.Array,
    ngram_sizes: Sequence[int],
    hash_bits: int,
    with_words: bool = False,
) -> Iterator[np.ndarray]:
    """Yield each text's nonzero features from :func:`build_feature_grid`, ordered by position."""
    features, _, bounds = build_feature_grid(texts, ngram_sizes, hash_bits, with_words)
    for start, end in pairwise(bounds.tolist()):
        text_features = features[start:end].ravel()
        yield text_features[text_features != 0]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 15)) * _HASH_MULTIPLIER


def _subword_hashes(
    code_points: np.ndarray, ngram_sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """For each size, yield the n-gram hash at every position, or 0 if it crosses a word boundary."""
    padded = np.concatenate([code_points, np.full(max(ngram_sizes), _SPACE, np.uint32)])
    shifted = [
        padded[offset : offset + len(code_points)] for offset in range(max(ngram_sizes))
    ]
    is_letter = [column != _SPACE for column in shifted]
    hashes = np.zeros_like(code_points)
    for size, column in enumerate(shifted, 1):
        hashes = _mix_hash(hashes + column)
        if size in ngram_sizes:
            in_word = (
                np.all(is_letter[1 : size - 1], 0)
                if size > 2
                else np.any(is_letter[:size], 0)
            )
            yield hashes * in_word


def _word_hashes(texts: RaggedArray) -> np.ndarray:
    """Hash each word and its bigram with the previous word, storing both at its first letter."""
    code_points, bounds = texts
    is_letter = code_points != _SPACE
    starts = np.flatnonzero(is_letter[1:] > is_letter[:-1]) + 1
    lengths = np.diff(starts, prepend=0, append=len(code_points))
    char_offsets = np.arange(len(code_points)) - np.repeat(
        np.append(0, starts), lengths
    )
    char_hashes = (
        _mix_hash(
            _mix_hash(code_points) + char_offsets.astype(np.uint32) * _HASH_MULTIPLIER
        )
        * is_letter
    )
    unigrams = _mix_hash(np.add.reduceat(char_hashes, starts, dtype=np.uint32))

    hashes = np.zeros((2, len(code_points)), np.uint32)
    same_text = np.diff(np.searchsorted(bounds, starts)) == 0
    hashes[0, starts], hashes[1, starts[1:]] = (
        unigrams,
        _mix_hash(_mix_hash(unigrams[:-1]) + unigrams[1:]) * same_text,
    )
    return hashes
