"""Joins between blocks and hash shards that shuffle one row per packet instead of one per key.

A corpus has roughly one shingle or word per six bytes, so shuffling a row for each would move many
times the corpus size. Instead, each block sends its *distinct* keys as compressed request packets
(``questions``) and receives the responses (``answers``) in the same order.

The numbers of blocks and shards both grow with the corpus, so all-to-all routing does not scale.
When either exceeds ``spark.vigilog.fanOut``, packets pass through layers of relays, as in a
butterfly network. Each relay serves one bucket of senders and one range of shards. It merges
duplicate keys, forwards them to narrower ranges, and later routes the responses back. Each node's
fan-in and fan-out are roughly bounded by that setting, so the packet count grows linearly with the
corpus, and a hot key present in every block reaches its shard only once per relay.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigilog.llm.arrays import lengths_to_bounds, changes, iter_runs, mix64
from vigilog.llm.blocks import Block, Columns, Corpus, apply_per_group
from vigilog.llm.packets import pack_integers, pack_table, unpack_all, unpack_tables

FAN_OUT_SETTING = "spark.vigilog.fanOut"
DEFAULT_FAN_OUT = 256

# With multiple hops, "block" (the requester) and "shard" (the recipient) may hold relay IDs.
REQUEST_SCHEMA = (
    "block long, shard long, n long, final_shards binary, questions array<binary>"
)
RESPONSE_SCHEMA = "block long, answered_by long, answers array<binary>"

# Returns a table with one row per ``key``, and each input row's index in that table.
MergeFunction = Callable[[pa.Table], tuple[pa.Table, np.ndarray]]
# Builds the payload returned to a block from its requests and their responses.
SummaryFunction = Callable[[pa.Table, pa.Table], pa.Table]


class HasKeys(Protocol):
    keys: np.ndarray


Found = TypeVar("Found", bound=HasKeys)


def int64_fields(*names: str) -> list[pa.Field]:
    """Build int64 fields for request and response schemas."""
    return [pa.field(name, pa.int64()) for name in names]


def add_up(questions: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Aggregate rows by key, summing the other columns."""
    keys, inverse = _dictionary_encode(questions["key"])
    sums = (
        np.bincount(inverse, col.to_numpy()).astype(np.int64)
        for col in questions.columns[1:]
    )
    return pa.table([keys, *sums], schema=questions.schema), inverse


def keep_earliest(questions: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Deduplicate rows by key, keeping the lowest ``doc_id`` and breaking ties by ``block``."""
    _, inverse = _dictionary_encode(questions["key"])
    order = np.lexsort(
        (questions["block"].to_numpy(), questions["doc_id"].to_numpy(), inverse)
    )
    return questions.take(order[changes(inverse[order])]), inverse


@dataclass(frozen=True)
class Exchange:
    """Routes requests from blocks to ``n_shards`` shards, and responses back to the blocks.

    The first column of the request schema must be ``key``.
    """

    questions: pa.Schema
    answers: pa.Schema
    merge: MergeFunction
    n_blocks: int
    n_shards: int
    n_hops: int

    @classmethod
    def over(
        cls,
        corpus: Corpus,
        blocks_per_shard: float,
        questions: Sequence[pa.Field],
        answers: Sequence[pa.Field],
        merge: MergeFunction = add_up,
    ) -> Exchange:
        """Create an exchange sized for about ``blocks_per_shard`` blocks of requests per shard."""
        fan_out = int(
            corpus.rows.sparkSession.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT))
        )
        if fan_out < 2:
            raise ValueError(f"{FAN_OUT_SETTING} must be at least 2")
        n_blocks = max(1, corpus.n_blocks)
        n_shards = corpus.n_shards(blocks_per_shard)
        n_hops = next(n for n in count(1) if fan_out**n >= max(n_blocks, n_shards))
        return cls(
            pa.schema(questions), pa.schema(answers), merge, n_blocks, n_shards, n_hops
        )

    def ask(self, block: Block, shards: np.ndarray, /, **columns: Any) -> Columns:
        """Pack a block's requests as ``REQUEST_SCHEMA`` rows. They must be sorted by ``shards``."""
        requests = pa.table(columns, schema=self.questions)
        routing_key = int(mix64(np.array([block.number], np.uint64))[0])
        return self._packets(
            1, block.number, routing_key, shards.astype(np.int64), requests
        )

    def deliver(self, packets: DataFrame) -> list[DataFrame]:
        """Route request packets from blocks to shards, returning one DataFrame per hop."""
        hops = [packets]
        for hop in range(2, self.n_hops + 1):
            hops.append(
                apply_per_group(
                    "shard", partial(self._pass_on, hop), REQUEST_SCHEMA, hops[-1]
                )
            )
        return hops

    def merged(self, hops: list[DataFrame], schema: str) -> DataFrame:
        """Return one row per distinct key in the corpus, with its ``shard`` and merged request."""

        def merge_requests(packets: pa.Table) -> Columns:
            merged, _ = self.merge(unpack_tables(packets["questions"], self.questions))
            shard = np.full(len(merged), packets["shard"][0].as_py())
            return {"shard": shard, **dict(zip(merged.column_names, merged.columns))}

        return apply_per_group("shard", merge_requests, schema, hops[-1])

    def answer(
        self,
        hops: list[DataFrame],
        handler: Callable[..., dict[str, Any]],
        side_input: DataFrame | None = None,
        summary: SummaryFunction | None = None,
    ) -> DataFrame:
        """Process each shard's requests and return ``RESPONSE_SCHEMA`` rows for the blocks.

        ``handler`` receives a shard's merged requests and, if provided, its rows of ``side_input``.
        It returns the response columns.
        """
        summaries = [summary, *[None] * (self.n_hops - 1)]
        shard_fn = partial(self._respond, handler, summaries[-1])
        responses = apply_per_group(
            "shard", shard_fn, RESPONSE_SCHEMA, hops[-1], side_input
        )
        for packets, hop_summary in reversed(list(zip(hops[:-1], summaries))):
            relay_responses = responses.withColumnRenamed("block", "shard")
            relay_fn = partial(self._hand_back, hop_summary)
            responses = apply_per_group(
                "shard", relay_fn, RESPONSE_SCHEMA, packets, relay_responses
            )
        return responses

    def received(self, response_packets: pa.Table) -> pa.Table:
        """Unpack one sender's responses in request order."""
        return unpack_tables(
            response_packets.sort_by("answered_by")["answers"], self.answers
        )

    def _packets(
        self,
        hop: int,
        sender: int,
        routing_key: int,
        shards: np.ndarray,
        questions: pa.Table,
    ) -> Columns:
        range_width, n_buckets = (
            math.ceil(n ** (1 / self.n_hops)) ** (self.n_hops - hop)
            for n in (self.n_shards, self.n_blocks)
        )
        return [
            {
                "block": sender,
                "shard": shard_range * n_buckets + routing_key % n_buckets,
                "n": row_slice.stop - row_slice.start,
                "final_shards": (
                    pack_integers(shards[row_slice]) if hop < self.n_hops else None
                ),
                "questions": pack_table(questions[row_slice]),
            }
            for shard_range, row_slice in iter_runs(shards // range_width)
        ]

    def _relayed(
        self, packets: pa.Table
    ) -> tuple[pa.Table, np.ndarray, pa.Table, np.ndarray]:
        """Merge a relay's incoming requests and sort them by destination shard.

        Returns the incoming requests, their indices in the merged table, the merged table, and
        the destination shard of each merged row.
        """
        requests = unpack_tables(packets["questions"], self.questions)
        merged, inverse = self.merge(requests)
        shards = np.empty(len(merged), np.int64)
        shards[inverse] = unpack_all(packets["final_shards"])
        order = np.argsort(shards, kind="stable")
        return requests, np.argsort(order)[inverse], merged.take(order), shards[order]

    def _pass_on(self, hop: int, packets: pa.Table) -> Columns:
        _, _, merged, shards = self._relayed(packets.sort_by("block"))
        relay_id = packets["shard"][0].as_py()
        return self._packets(hop, relay_id, relay_id, shards, merged)

    def _hand_back(
        self,
        summary: SummaryFunction | None,
        packets: pa.Table,
        response_packets: pa.Table,
    ) -> Columns:
        packets = packets.sort_by("block")
        requests, inverse, _, _ = self._relayed(packets)
        return _build_responses(
            packets, requests, self.received(response_packets), inverse, summary
        )

    def _respond(
        self,
        handler: Callable,
        summary: SummaryFunction | None,
        packets: pa.Table,
        *side_inputs: pa.Table,
    ) -> Columns:
        requests = unpack_tables(packets["questions"], self.questions)
        merged, inverse = self.merge(requests)
        responses = pa.table(handler(merged, *side_inputs), schema=self.answers)
        return _build_responses(packets, requests, responses, inverse, summary)


def with_corpus_counts(
    corpus: Corpus,
    extract_keys: Callable[[Block], Found],
    build_rows: Callable[[Block, Found, np.ndarray], Columns],
    schema: str,
    blocks_per_shard: float,
) -> DataFrame:
    """Apply ``build_rows`` to each block, passing the corpus-wide counts of its hashed keys.

    Keys within a shard are distinguished by 32 bits, so collisions inflate about one count in a
    few thousand. Keys are never undercounted, and a key has the same count in every block.
    """
    exchange = Exchange.over(
        corpus, blocks_per_shard, int64_fields("key", "count"), int64_fields("count")
    )

    def get_hash_slots(extracted: HasKeys) -> np.ndarray:
        return (extracted.keys % np.uint64(exchange.n_shards << 32)).view(np.int64)

    def request_counts(block: Block) -> Columns:
        slots, counts = np.unique(
            get_hash_slots(extract_keys(block)), return_counts=True
        )
        return exchange.ask(block, slots >> 32, key=slots, count=counts)

    def apply_counts(block: Block, response_packets: pa.Table) -> Columns:
        extracted = extract_keys(block)
        _, inverse = np.unique(get_hash_slots(extracted), return_inverse=True)
        return build_rows(
            block,
            extracted,
            exchange.received(response_packets)["count"].to_numpy()[inverse],
        )

    hops = exchange.deliver(corpus.per_block(request_counts, REQUEST_SCHEMA))
    responses = exchange.answer(hops, lambda merged: {"count": merged["count"]})
    return corpus.per_block(apply_counts, schema, responses)


def _dictionary_encode(keys: pa.ChunkedArray) -> tuple[Any, np.ndarray]:
    if pa.types.is_integer(keys.type):
        return np.unique(keys.to_numpy(), return_inverse=True)
    encoded = keys.combine_chunks().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _build_responses(
    packets: pa.Table,
    requests: pa.Table,
    responses: pa.Table,
    inverse: np.ndarray,
    summary: SummaryFunction | None,
) -> Columns:
    addresses = packets.select(["block", "shard"]).rename_columns(
        ["block", "answered_by"]
    )
    bounds = lengths_to_bounds(packets["n"].to_numpy())
    rows = addresses.to_pylist()
    for row, start, end in zip(rows, bounds, bounds[1:]):
        packet_responses = responses.take(inverse[start:end])
        row["answers"] = pack_table(
            summary(requests[start:end], packet_responses)
            if summary
            else packet_responses
        )
    return rows
