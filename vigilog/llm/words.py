"""Vectorized word tokenization and shingle hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vigilog.llm.arrays import RaggedArray, lengths_to_bounds, hash_byte_strings, mix64


class TokenizedWords(NamedTuple):
    """Words split on ASCII whitespace. The words of text ``n`` start at index ``bounds[n]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    lower_case: pa.Array

    @classmethod
    def of(cls, texts: RaggedArray) -> TokenizedWords:
        """Tokenize ``texts`` into words and lowercase their ASCII letters."""
        data, bounds = texts
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[bounds] = False
        starts = np.flatnonzero(in_word > continues[:-1])
        ends = np.flatnonzero(in_word > continues[1:]) + 1

        chars = data[in_word]
        chars |= ((chars >= ord("A")) & (chars <= ord("Z"))).view(np.uint8) << 5
        lower_case = RaggedArray(chars, lengths_to_bounds(ends - starts)).to_binary()
        return cls(starts, ends, np.searchsorted(starts, bounds), lower_case)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.lower_case.dictionary_encode()
        return hash_byte_strings(encoded.dictionary.to_numpy(False))[
            encoded.indices.to_numpy()
        ]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )


def shingle_hashes(
    word_hashes: np.ndarray, remaining: np.ndarray, size: int
) -> np.ndarray:
    """Hash the ``size``-word shingle starting at each word, truncated to ``remaining`` words."""
    padded = np.concatenate([word_hashes, np.zeros(size, np.uint64)])
    shingles = word_hashes
    for offset in range(1, size):
        shingles = mix64(shingles) + padded[offset : offset - size] * (
            remaining > offset
        )
    return shingles
