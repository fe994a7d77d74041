"""BPE encoding with a priority queue of merges, and decoding by concatenation, without a shuffle.

The symbols of a word form a doubly linked list. Every adjacent pair that the tokenizer can merge is
pushed onto a heap, ordered by merge rank and then by position. A merge invalidates the pairs on
either side of it. Their entries are deleted lazily, by skipping stale ones when they are popped, so
a word of ``n`` bytes takes ``O(n log n)`` time.

Each task encodes a distinct word once and stores the result in a size-bounded cache.
"""

from __future__ import annotations

import json
import re
from array import array
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    ragged_from_strings,
    iter_runs,
    iter_byte_ranges,
    spread,
)
from vigilog.llm.documents import Kernel, annotate
from vigilog.llm.pretokens import Pretokenizer, load_splitter
from vigilog.llm.token_counts import Vocabulary

_CACHE_BYTES = 96 * 2**20
_CACHE_ENTRY_BYTES = 128
_TOKENS_AT_ONCE = 2**19
_NO_SYMBOL = -1


@dataclass(frozen=True)
class MergeTable:
    """A byte-level BPE tokenizer.

    Attributes:
        strings: The bytes of each token, indexed by token id.
        byte_ids: The token id of each single byte, indexed by byte value.
        merges: Rows of left, right and merged token ids, indexed by merge rank.
        added: The ids of added tokens, strings that encode to one token wherever they occur.
    """

    strings: pa.Array
    byte_ids: list[int]
    merges: np.ndarray
    added: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> MergeTable:
        """Load a byte-level BPE tokenizer from a ``tokenizers`` JSON file; reject other types."""
        pairs = Vocabulary.read(path).merges
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        # The file encodes the space and non-printable bytes as code points starting at 256.
        escaped_bytes = [
            value for value in range(256) if value == 32 or not chr(value).isprintable()
        ]
        code_point_to_byte = dict(enumerate(escaped_bytes, 256))
        ids = {
            token.translate(code_point_to_byte): token_id
            for token, token_id in spec["model"]["vocab"].items()
        }
        if not all(chr(value) in ids for value in range(256)):
            raise ValueError(f"{path} does not have a token for every byte")

        added_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        strings = {
            token_id: token.encode("latin-1", "ignore")
            for token, token_id in ids.items()
        }
        strings |= {token_id: string for string, token_id in added_tokens.items()}
        return cls(
            pa.array(
                [strings.get(token_id, b"") for token_id in range(max(strings) + 1)],
                pa.large_binary(),
            ),
            [ids[chr(value)] for value in range(256)],
            np.array(
                [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
            ).reshape(-1, 3),
            added_tokens,
        )


def encode_texts(docs: DataFrame, table: MergeTable) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library when it adds no special tokens.

    An added token's string within a text encodes to that token. Among equal pairs, the leftmost is
    merged first. Nothing is truncated or padded, and null and empty texts have no ids. The
    package's rules for unusual rows and columns apply.
    """
    return annotate(
        docs, "token_ids array<int>", partial(_Encoder, table, load_splitter())
    )


def encode_and_decode_texts(docs: DataFrame, table: MergeTable) -> DataFrame:
    """Apply :func:`encode_texts` and :func:`decode_ids` (as ``decoded_text``) in the same tasks."""
    kernel_factory = partial(_make_round_trip_kernel, table, load_splitter())
    return annotate(docs, "token_ids array<int>, decoded_text string", kernel_factory)


def decode_ids(token_ids: Column, table: MergeTable) -> Column:
    """Decode an array of token ids to text, including special tokens. A null array gives null.

    Null and unknown ids are skipped. Invalid UTF-8, such as a truncated multi-byte character, is
    replaced with U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(
            id_lists.is_valid(), _concat_token_strings(table.strings, id_lists), None
        )

    return F.arrow_udf(decode, "string")(token_ids)


class _Encoder:
    """A per-task encoding kernel that caches the token ids of each word."""

    def __init__(self, table: MergeTable, splitter: Pretokenizer) -> None:
        self.table = table
        self.splitter = splitter
        self.merges = table.merges.tolist()
        self.ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self.merges)
        }
        longest_first = sorted(table.added, key=len, reverse=True)
        self.added_strings = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self.cache: dict[bytes, bytes] = {}
        self.cached_bytes = 0

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        texts = ragged_from_strings(texts)
        words = self.split(texts)
        dict_encoded = words.to_binary().dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(False)
        packed = [self.cache.get(word) or self.learn(word) for word in distinct_words]
        ids, bounds = ragged_from_strings(
            pa.array(packed, pa.large_binary()).take(dict_encoded.indices)
        )
        text_bounds = bounds[np.searchsorted(words.bounds, texts.bounds)] // 4
        return [RaggedArray(ids.view(np.int32), text_bounds).to_lists()]

    def split(self, texts: RaggedArray) -> RaggedArray:
        """Split texts into added tokens and the pre-tokens of the segments between them."""
        data = texts.data.tobytes()
        matches_by_text = (
            self.added_strings.finditer(data, *text_range)
            for text_range in pairwise(texts.bounds)
        )
        spans = [match.span() for matches in matches_by_text for match in matches]
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        segment_bounds = np.unique(np.concatenate([texts.bounds, starts, ends]))
        bounds = self.splitter.split(RaggedArray(texts.data, segment_bounds)).bounds
        inner_starts = np.searchsorted(bounds, starts) + 1
        inner_ends = np.searchsorted(bounds, ends)
        return RaggedArray(
            texts.data,
            np.delete(bounds, spread(inner_starts, inner_ends - inner_starts)),
        )

    def learn(self, word: bytes) -> bytes:
        """Cache and return a word's packed ids. A full cache is reset; frequent words refill it."""
        if self.cached_bytes > _CACHE_BYTES:
            self.cache.clear()
            self.cached_bytes = 0
        added_tokens = self.table.added
        ids = [added_tokens[word]] if word in added_tokens else self.merge(word)
        packed = self.cache[word] = array("i", ids).tobytes()
        self.cached_bytes += len(word) + len(packed) + _CACHE_ENTRY_BYTES
        return packed

    def merge(self, word: bytes) -> list[int]:
        """Repeatedly merge the lowest-ranked pair until no mergeable pair remains."""
        get_rank = self.ranks.get
        merges = self.merges
        byte_ids = self.table.byte_ids
        symbols = [byte_ids[value] for value in word]
        pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
        queue = [(rank, position) for position, rank in pair_ranks if rank is not None]
        heapify(queue)
        # One sentinel terminates both ends of the list, since index -1 is the last element.
        symbols.append(_NO_SYMBOL)
        prev_links = list(range(-1, len(word)))
        next_links = list(range(1, len(word) + 1))

        while queue:
            rank, left = heappop(queue)
            left_id, right_id, merged_id = merges[rank]
            right = next_links[left]
            is_stale = symbols[left] != left_id or symbols[right] != right_id
            if is_stale:
                continue
            prev_index = prev_links[left]
            next_index = next_links[right]
            symbols[left], symbols[right] = merged_id, _NO_SYMBOL
            next_links[left], prev_links[next_index] = next_index, left
            if (rank := get_rank((symbols[prev_index], merged_id))) is not None:
                heappush(queue, (rank, prev_index))
            if (rank := get_rank((merged_id, symbols[next_index]))) is not None:
                heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def _make_round_trip_kernel(table: MergeTable, splitter: Pretokenizer) -> Kernel:
    encode = _Encoder(table, splitter)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        (ids,) = encode(texts)
        return [ids, _concat_token_strings(table.strings, ids)]

    return round_trip


def _concat_token_strings(strings: pa.Array, id_lists: pa.Array) -> pa.Array:
    n_tokens = id_lists.value_lengths().fill_null(0).to_numpy()
    texts = []
    for _, chunk in iter_runs(np.cumsum(n_tokens) // _TOKENS_AT_ONCE):
        ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
        data, bounds = ragged_from_strings(
            strings.take(pa.array(ids, mask=(ids < 0) | (ids >= len(strings))))
        )
        text_bounds = bounds[lengths_to_bounds(n_tokens[chunk])]
        raw_texts = iter_byte_ranges(data.tobytes(), text_bounds[:-1], text_bounds[1:])
        texts += [text.decode(errors="replace") for text in raw_texts]
    return pa.array(texts, pa.string())
