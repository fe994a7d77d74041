"""Tests for the block-to-shard exchange: packet counts and correctness of relayed results."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tests.helpers import settings, to_sorted_tuples
from tests.llm import test_jaccard_join, test_suffix_dedup
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
)
from vigilog.llm import bpe, queries
from vigilog.llm.blocks import BLOCK_BYTES_SETTING, Corpus
from vigilog.llm.exchange import FAN_OUT_SETTING, REQUEST_SCHEMA, Exchange, int64_fields
from vigilog.llm.jaccard_join import link_similar_documents
from vigilog.llm.packets import pack_table, unpack_tables
from vigilog.llm.pretokens import get_vocabulary_path
from vigilog.llm.suffix_dedup import remove_repeated_strings

TEXTS = [
    f"{replace_random_words(generate_text(n % 9, 150), n, n % 5)} {generate_text(0, 30, 'qac')}"
    for n in range(60)
]


def test_pack_unpack_round_trip():
    table = pa.table(
        {"key": [2**63 - 1, -5], "text": [b"", b"\xff"], "ids": [[1, 2], []]}
    )
    packets = pa.chunked_array(
        [[pack_table(part) for part in (table[:1], table[:0], table[1:])]]
    )
    assert unpack_tables(packets, table.schema).equals(table)
    assert len(unpack_tables(packets[:0], table.schema)) == 0


def test_packet_count_is_linear_in_blocks_with_bounded_fan_in(spark):
    def count_packets_per_group(n_blocks):
        with settings(spark, {BLOCK_BYTES_SETTING: "100", FAN_OUT_SETTING: "4"}):
            corpus = Corpus.save(documents(spark, ["x" * 68] * n_blocks))
            exchange = Exchange.over(corpus, 1, int64_fields("key", "count"), [])
        keys = np.arange(exchange.n_shards)
        requests = corpus.per_block(
            lambda b: exchange.ask(b, keys, key=keys, count=keys), REQUEST_SCHEMA
        )
        hops = exchange.deliver(requests)
        totals = to_sorted_tuples(
            exchange.merged(hops, "shard long, key long, count long")
        )
        assert sorted(totals) == [(key, key, key * n_blocks) for key in range(n_blocks)]
        return [[n for _, n in hop.groupBy("shard").count().collect()] for hop in hops]

    for n_blocks in (16, 64):
        packet_counts = count_packets_per_group(n_blocks)
        assert (
            max(map(sum, packet_counts)) == 4 * n_blocks
            and max(map(max, packet_counts)) <= 12
        )


def test_bpe_with_relays_matches_reference_tokenizer(spark, relays):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.TOKENIZER_FILE))
    ranks = bpe.read_ranks(get_vocabulary_path(queries.RANK_FILE))
    encoded = bpe.encode(documents(spark, TEXTS), ranks)
    assert all(
        row.token_ids == tokenizer.encode(row.text).ids for row in encoded.collect()
    )


def test_suffix_dedup_with_relays_matches_brute_force(spark, relays):
    actual = collect_by_doc_id(remove_repeated_strings(documents(spark, TEXTS)))
    expected = test_suffix_dedup.brute_force_dedup(dict(enumerate(TEXTS)), 100)
    assert {n: row.kept_bytes for n, row in actual.items()} == {
        n: kept_bytes for n, _, kept_bytes in expected
    }


def test_jaccard_join_with_relays_matches_brute_force(spark, relays):
    actual = collect_by_doc_id(link_similar_documents(documents(spark, TEXTS)))
    expected = test_jaccard_join.brute_force_jaccard_join(TEXTS, 5, 80)
    assert [actual[n][2:5] for n in range(len(TEXTS))] == list(expected)
