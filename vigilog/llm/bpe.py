"""Byte-level BPE encoding and decoding of a corpus, with each distinct word encoded only once.

Each block is split into pre-tokens and dictionary-encoded. The distinct words are hash-partitioned,
so the same word from every block is routed to a single shard, which encodes it. The token IDs are
then joined back to the blocks and reassembled by position.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    hash_byte_strings,
    ragged_from_lists,
    iter_runs,
)
from vigilog.llm.blocks import Block, Columns, Corpus
from vigilog.llm.exchange import REQUEST_SCHEMA, Exchange
from vigilog.llm.pretokens import Pretokenizer, load_splitter

Ranks = dict[bytes, int]

_WORD_FIELDS = [pa.field("key", pa.binary())]
_ENCODED_FIELDS = [pa.field("ids", pa.list_(pa.int32()))]
_TOKENS_PER_CHUNK = 2**19


def read_ranks(path: str) -> Ranks:
    """Read a token-to-ID mapping from a file with one base64 token and its rank per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``token_ids``, matching tiktoken for ``ranks`` and ``pretokens.PRETOKEN_PATTERN``.

    No special tokens are used. Null and empty texts produce no IDs. See :mod:`vigilog.llm` for
    row and column edge cases.
    """
    return _encode_corpus(
        docs, ranks, "token_ids array<int>", lambda ids: {"token_ids": ids.to_lists()}
    )


def encode_and_decode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in the same tasks, for round-trip verification.

    Adds ``token_ids``, ``packed_ids`` (the same IDs as little-endian uint32) and ``decoded``.
    """
    token_table = _build_token_table(ranks)

    def build_results(ids: RaggedArray) -> Columns:
        packed = RaggedArray(
            ids.data.astype("<i4", copy=False).view(np.uint8), 4 * ids.bounds
        )
        id_lists = ids.to_lists()
        decoded = _concat_token_bytes(token_table, id_lists)
        return {
            "token_ids": id_lists,
            "packed_ids": packed.to_binary(),
            "decoded": decoded,
        }

    return _encode_corpus(
        docs,
        ranks,
        "token_ids array<int>, packed_ids binary, decoded binary",
        build_results,
    )


def decode(token_ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token IDs to bytes, or to null if it is null or contains an unknown ID.

    The lookup table is only vocabulary-sized, so it is sent to every task for a map-side join.
    This preserves token order and avoids a shuffle.
    """
    token_table = _build_token_table(ranks)

    def join_bytes(id_lists: pa.Array) -> pa.Array:
        return _concat_token_bytes(token_table, id_lists)

    return F.arrow_udf(join_bytes, "binary")(token_ids)


def _encode_corpus(
    docs: DataFrame,
    ranks: Ranks,
    schema: str,
    build_results: Callable[[RaggedArray], Columns],
) -> DataFrame:
    corpus = Corpus.save(docs)
    exchange = Exchange.over(corpus, 4, _WORD_FIELDS, _ENCODED_FIELDS)
    split_block = partial(_split_block_into_words, load_splitter(), exchange.n_shards)

    def build_requests(block: Block) -> Columns:
        block_words = split_block(block)
        return exchange.ask(block, block_words.shards, key=block_words.words)

    def assemble_block(block: Block, responses: pa.Table) -> Columns:
        return build_results(
            _reassemble_documents(
                split_block(block), exchange.received(responses)["ids"]
            )
        )

    requests = exchange.deliver(corpus.per_block(build_requests, REQUEST_SCHEMA))
    return corpus.annotate(
        assemble_block, schema, exchange.answer(requests, partial(_encode_shard, ranks))
    )


def _build_token_table(ranks: Ranks) -> pa.Table:
    return pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)})


def _concat_token_bytes(token_table: pa.Table, id_lists: pa.Array) -> pa.Array:
    """Look up each ID's bytes in ``token_table`` and concatenate them per list."""
    n_tokens = id_lists.value_lengths().fill_null(0).to_numpy()
    decoded_chunks = []
    for _, chunk in iter_runs(np.cumsum(n_tokens) // _TOKENS_PER_CHUNK):
        ids = id_lists[chunk]
        bounds = lengths_to_bounds(n_tokens[chunk]).astype(np.int32)
        token_bytes = (
            token_table["bytes"]
            .take(pc.index_in(ids.flatten(), token_table["id"]))
            .combine_chunks()
        )
        tokens_per_text = pa.ListArray.from_arrays(
            bounds, token_bytes, mask=ids.is_null()
        )
        decoded_chunks.append(pc.binary_join(tokens_per_text, b""))
    return pa.concat_arrays(decoded_chunks)


class _BlockWords(NamedTuple):
    """A block's distinct ``words``, sorted by shard, and each text as indices into them."""

    words: pa.Array
    shards: np.ndarray
    positions: RaggedArray


def _split_block_into_words(
    splitter: Pretokenizer, n_shards: int, block: Block
) -> _BlockWords:
    pretokens = splitter.split(block.texts)
    dict_encoded = pretokens.to_binary().dictionary_encode()
    shards = hash_byte_strings(dict_encoded.dictionary.to_numpy(False)) % n_shards
    # Sort words within each shard so the packets compress well.
    order = pc.sort_indices(
        pa.table({"shard": shards, "word": dict_encoded.dictionary}),
        [("shard", "ascending"), ("word", "ascending")],
    ).to_numpy()
    word_indices = np.argsort(order).astype(np.int32)[dict_encoded.indices.to_numpy()]
    positions = RaggedArray(
        word_indices, np.searchsorted(pretokens.bounds, block.texts.bounds)
    )
    return _BlockWords(dict_encoded.dictionary.take(order), shards[order], positions)


def _encode_shard(ranks: Ranks, words: pa.Table) -> Columns:
    encoder = tiktoken.Encoding(
        "words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    word_strings = words["key"].cast(pa.string()).to_numpy()
    return {
        "ids": pa.array(
            map(encoder.encode_ordinary, word_strings), pa.list_(pa.int32())
        )
    }


def _reassemble_documents(
    block_words: _BlockWords, ids_per_word: pa.ChunkedArray
) -> RaggedArray:
    ordered_ids = ragged_from_lists(
        ids_per_word.combine_chunks().take(block_words.positions.data)
    )
    return RaggedArray(
        ordered_ids.data, ordered_ids.bounds[block_words.positions.bounds]
    )
