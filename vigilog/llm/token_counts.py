"""Exact BPE token counts for every prefix of a text.

A token sequence is the BPE encoding of its text if and only if every adjacent pair, encoded on its
own, yields the same two tokens. So exactly one of the tokens ending at a given byte is compatible
with the last token of the preceding prefix, and the count at that byte is that prefix's count plus
one. This dynamic program runs once per distinct pre-token in a task. The cumulative sum of its
deltas gives the count of every prefix, so truncation and token budgets need no re-encoding.
"""

from __future__ import annotations

import json
import re
from array import array
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    ragged_from_strings,
    iter_runs,
    spread,
)
from vigilog.llm.documents import annotate
from vigilog.llm.pretokens import (
    LETTER,
    SPACE,
    ClassifiedChars,
    Pretokenizer,
    load_splitter,
    find_pretoken_starts,
)

_MAX_CACHED_CHARACTERS = 2**22
_MAX_CACHED_PAIRS = 2**19
_RECOUNT_BATCH_SIZE = 2**20
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class Vocabulary:
    """The ordered merges (one character per byte) and special tokens of a byte-level BPE."""

    merges: list[tuple[str, str]]
    specials: list[str]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, rejecting anything but a plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pretokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        if (
            (model["type"], pretokenizer.get("type"), spec["normalizer"])
            != ("BPE", "ByteLevel", None)
            or pretokenizer["add_prefix_space"]
            or not pretokenizer.get("use_regex", True)
            or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        # The file encodes the space and non-printable bytes as code points starting at 256.
        escaped_bytes = [
            value for value in range(256) if value == 32 or not chr(value).isprintable()
        ]
        to_bytes = dict(enumerate(escaped_bytes, 256))
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (left.translate(to_bytes), right.translate(to_bytes))
            for left, right in pairs
        ]
        return cls(merges, [token["content"] for token in added_tokens])


def count_prefix_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``prefix_tokens``, whose element ``k`` is the token count of the first ``k`` characters.

    Each prefix is counted as a standalone text, so the counts are not monotonic. Special tokens
    count as one token each. A null or empty text yields ``[0]``. The package's rules for edge-case
    rows and columns apply.
    """
    counter_factory = partial(_PrefixCounter, vocabulary, load_splitter())
    return annotate(docs, "prefix_tokens array<int>", counter_factory)


def total_tokens(prefix_tokens: Column) -> Column:
    """Return the token count of the whole text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to at most ``n_chars`` characters."""
    return F.get(
        prefix_tokens, F.least(F.lit(n_chars), F.size(prefix_tokens) - 1)
    ).cast("long")


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    within_budget = F.transform(prefix_tokens, lambda count: count <= budget)
    return F.size(prefix_tokens) - F.nullif(
        F.array_position(F.reverse(within_budget), True), F.lit(0)
    )


class _StablePairChecker(dict):
    """Memoized check that a token pair re-encodes to itself. The first token may be empty."""

    def __init__(self, merges: list[tuple[str, str]]) -> None:
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}

    def __missing__(self, pair: tuple[str, str]) -> bool:
        parts = list(pair[0] + pair[1])
        no_merge_rank = len(self.ranks)
        while ranks := [
            self.ranks.get(bigram, no_merge_rank) for bigram in pairwise(parts)
        ]:
            if (min_rank := min(ranks)) == no_merge_rank:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = is_stable = parts == list(filter(None, pair))
        return is_stable


class _TokenCountDeltas(dict):
    """Cache mapping each pre-token to its per-character token count deltas, packed as int16."""

    def __init__(self, merges: list[tuple[str, str]]) -> None:
        self.stable = _StablePairChecker(merges)
        self.tokens = ahocorasick.Automaton()
        self.n_cached = 0
        for token in (*map(chr, range(256)), *map("".join, merges)):
            self.tokens.add_word(token, token)
        self.tokens.make_automaton()

    def __missing__(self, word: bytes) -> bytes:
        stable, last_tokens, counts = self.stable, [""], [0]
        for end_index, token in self.tokens.iter(word.decode("latin-1")):
            if end_index + 1 == len(counts) and stable[last_tokens[-len(token)], token]:
                counts.append(counts[-len(token)] + 1)
                last_tokens.append(token)
        if not word.isascii():
            counts = [
                count for count, byte in zip(counts, word + b" ") if byte & 0xC0 != 0x80
            ]
        self.n_cached += len(word)
        if self.n_cached > _MAX_CACHED_CHARACTERS:
            self.clear()
            self.n_cached = len(word)
        self[word] = deltas = array("h", map(int.__sub__, counts[1:], counts)).tobytes()
        return deltas


class _PrefixCounter:
    def __init__(self, vocabulary: Vocabulary, splitter: Pretokenizer) -> None:
        self.splitter = splitter
        self.steps = _TokenCountDeltas(vocabulary.merges)
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self.specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        text = self.splitter.characters(ragged_from_strings(texts))
        cumulative, is_start, in_special = self._running_counts(text)

        # Some prefixes pre-tokenize differently than they do within the full text. Recount their
        # last two pre-tokens in isolation.
        ends = np.flatnonzero(_find_unstable_cuts(text, is_start, in_special)) + 1
        pretoken_starts = np.flatnonzero(is_start)
        text_starts = text.bounds[np.searchsorted(text.bounds, ends) - 1]
        starts = np.maximum(
            pretoken_starts[(np.searchsorted(pretoken_starts, ends) - 2).clip(0)],
            text_starts,
        )
        cumulative[ends] = cumulative[starts] + self._count_ranges(text, starts, ends)

        n_prefixes = np.diff(text.bounds) + 1
        base_counts = cumulative[text.bounds[:-1]]
        counts = np.insert(cumulative[1:], text.bounds[:-1], base_counts) - np.repeat(
            base_counts, n_prefixes
        )
        return [RaggedArray(counts, lengths_to_bounds(n_prefixes)).to_lists()]

    def _running_counts(
        self, text: ClassifiedChars
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return cumulative token counts, the pre-token start mask and the special token mask.

        The count at index ``i`` sums the deltas of the characters before ``i``.
        """
        decoded = str(text.data, "utf-8")
        spans = [
            match.span()
            for start, end in pairwise(text.bounds.tolist())
            for match in self.specials.finditer(decoded, start, end)
        ]
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        in_special = np.zeros(len(text.points), bool)
        in_special[spread(starts, ends - starts)] = True
        is_start = (
            find_pretoken_starts(text, np.concatenate([text.bounds, starts, ends]))
            & ~in_special
        )
        is_start[starts] = True

        words = text.pieces(is_start).to_binary().dictionary_encode()
        word_deltas = [self.steps[word] for word in words.dictionary.to_numpy(False)]
        deltas = ragged_from_strings(
            pa.array(word_deltas, pa.binary()).take(words.indices)
        ).data.view(np.int16)
        deltas = deltas * ~in_special
        deltas[ends - 1] = 1
        cumulative = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, out=cumulative[1:], dtype=np.int32)
        return cumulative, is_start, in_special

    def _count_ranges(
        self, text: ClassifiedChars, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        decoded = str(text.data, "utf-8")
        counts = np.zeros(len(starts), np.int32)
        for _, batch in iter_runs(np.cumsum(ends - starts) // _RECOUNT_BATCH_SIZE):
            substrings = pa.array(
                [decoded[start:end] for start, end in zip(starts[batch], ends[batch])]
            )
            chars = self.splitter.characters(ragged_from_strings(substrings))
            counts[batch] = np.diff(self._running_counts(chars)[0][chars.bounds])
        return counts


def _find_unstable_cuts(
    text: ClassifiedChars, is_start: np.ndarray, in_special: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters after which truncation changes the pre-tokenization.

    Trailing whitespace stays in its run instead of attaching to the next word, a partial
    contraction is split up, and a partial special token is treated as ordinary text.
    """
    is_end = np.append(is_start[1:], True)[: len(is_start)]
    is_space = text.kinds == SPACE
    is_unstable = in_special & ~is_end
    is_unstable[1:] |= is_start[1:] & is_space[1:] & is_space[:-1]
    is_unstable[1:] |= (
        (text.points[:-1] == ord("'")) & (text.kinds[1:] == LETTER) & ~is_start[1:]
    )
    return is_unstable
