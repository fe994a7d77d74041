"""Pre-tokenization: split texts into the units that byte-level BPE encodes independently."""

from __future__ import annotations

import os
import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import tiktoken

from vigilog.llm.arrays import RaggedArray, changes, decode_code_points

# :class:`Pretokenizer` is a vectorized implementation of this pattern over a batch of texts.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
OTHER, LETTER, NUMBER, SPACE = range(4)


def get_vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


class ClassifiedChars(NamedTuple):
    """Code points and their character classes. ``is_lead`` marks UTF-8 lead bytes in ``data``."""

    points: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    is_lead: np.ndarray

    def pieces(self, is_start: np.ndarray) -> RaggedArray:
        """Split the bytes before each character flagged in ``is_start``."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[:-1][self.is_lead], is_boundary[-1] = is_start, True
        return RaggedArray(self.data, np.flatnonzero(is_boundary))


class Pretokenizer(NamedTuple):
    """Pre-tokenizer backed by a run-length encoded table of each code point's character class."""

    kinds: np.ndarray
    run_lengths: np.ndarray

    def characters(self, texts: RaggedArray) -> ClassifiedChars:
        """Decode UTF-8 texts and classify their characters."""
        code_points = decode_code_points(texts.data)
        is_lead = (texts.data & 0xC0) != 0x80
        bounds = texts.bounds - np.searchsorted(np.flatnonzero(~is_lead), texts.bounds)
        char_classes = np.repeat(self.kinds, self.run_lengths)[code_points]
        return ClassifiedChars(code_points, char_classes, bounds, texts.data, is_lead)

    def split(self, texts: RaggedArray) -> RaggedArray:
        """Split the texts into a single flat sequence of pre-tokens."""
        chars = self.characters(texts)
        return chars.pieces(find_pretoken_starts(chars, chars.bounds))


@cache
def load_splitter() -> Pretokenizer:
    """Build the pre-tokenizer with tiktoken's regex engine so both use the same Unicode version."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        encoding = tiktoken.Encoding(
            "kinds", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[
            decode_code_points(np.array(encoding.encode_ordinary(all_chars), np.uint8))
        ] = char_class
    run_starts = np.flatnonzero(changes(char_classes))
    return Pretokenizer(
        char_classes[run_starts], np.diff(run_starts, append=len(char_classes))
    )


def find_pretoken_starts(chars: ClassifiedChars, bounds: np.ndarray) -> np.ndarray:
    """Flag characters that start a ``PRETOKEN_PATTERN`` match. Matches never cross ``bounds``."""
    n = len(chars.points)
    padding = max(map(len, CONTRACTIONS))
    is_boundary = np.zeros(n + padding, bool)
    is_boundary[bounds] = True
    is_start = is_boundary.copy()
    is_start[:n] |= changes(chars.kinds)

    # Split off the last whitespace character before a word; a plain space attaches to the word.
    is_space = chars.kinds == SPACE
    before_word = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:n]
    is_start[: len(before_word)] |= before_word
    is_start[1:n] &= ~(before_word & (chars.points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:n] & (chars.points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[chars.points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start[:n]
