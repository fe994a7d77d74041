"""Tests for merge-queue BPE against the tokenizers library. All texts are synthetic."""

import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import evaluate_expression, get_physical_plan, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from vigilog.llm import merge_queue, queries
from vigilog.llm.merge_queue import MergeTable, decode_ids, encode_texts
from vigilog.llm.pretokens import load_splitter, get_vocabulary_path

END = "<|endoftext|>"
TEXT_FRAGMENTS = [
    END,
    "<|",
    "endoftext",
    "|>",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "a",
    "aa",
    "é",
    "日",
    "0",
    "!",
]


@pytest.fixture(scope="module")
def path():
    return get_vocabulary_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def table(path):
    return MergeTable.read(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(table):
    return merge_queue._Encoder(table, load_splitter())


def test_token_ids_match_reference_tokenizer_and_round_trip(spark, table, library):
    texts = [
        *EDGE_CASE_TEXTS,
        END,
        f"a {END}{END} b  {END}'s",
        "<|endof",
        "text|>",
        "ab" * 40_000,
    ]
    texts += [
        generate_text(n, 300, language)
        for n, language in enumerate(("qaa", "qab", "qac"))
    ]
    encoded = encode_texts(documents(spark, texts), table)
    actual = collect_by_doc_id(
        encoded.withColumn("decoded", decode_ids(encoded.token_ids, table))
    )
    for n, text in enumerate(texts):
        assert (
            actual[n].token_ids
            == library.encode(text or "", add_special_tokens=False).ids
        )
        assert actual[n].decoded == (text or "")


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=5,
    )
)
def test_encoding_arbitrary_batches_matches_reference_tokenizer(
    encoder, library, texts
):
    (ids,) = encoder(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]


def test_merge_queue_matches_brute_force(table, encoder):
    def brute_force_merge(word):
        symbols = [table.byte_ids[value] for value in word]
        while True:
            pairs = enumerate(zip(symbols, symbols[1:]))
            ranked = [
                (encoder.ranks[pair], n) for n, pair in pairs if pair in encoder.ranks
            ]
            if not ranked:
                return symbols
            rank, n = min(ranked)
            symbols[n : n + 2] = [table.merges[rank, 2]]

    rng = random.Random(0)
    for alphabet in (b"a", b"-=", b"the", b"etaoinshr"):
        for length in range(1, 70):
            word = bytes(rng.choices(alphabet, k=length))
            assert encoder.merge(word) == brute_force_merge(word)


def test_full_cache_does_not_change_token_ids(table, library, monkeypatch):
    monkeypatch.setattr(merge_queue, "_CACHE_BYTES", 1000)
    small_cache_encoder = merge_queue._Encoder(table, load_splitter())
    text = f"{generate_text(1, 500)}{END}"
    for _ in range(2):
        assert small_cache_encoder(pa.array([text]))[0].to_pylist() == [
            library.encode(text).ids
        ]
    assert len(small_cache_encoder.cache) < 10


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, table, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices(range(upper_bound), k=12)
        for upper_bound in (256, 50_257, 60_000)
        for _ in range(40)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    id_lists += [[], None, [None, 50_256, -1]]
    decoded = evaluate_expression(
        spark, lambda ids: decode_ids(ids, table), id_lists, "array<int>"
    )
    assert decoded == [*expected, "", None, END]


@pytest.mark.parametrize("added", [[], ["<a>", "<a><b>", "日本"]])
def test_added_tokens_use_longest_match(path, tmp_path, added):
    spec = json.loads(Path(path).read_text(encoding="utf-8")) | {"added_tokens": []}
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    tokenizer.add_special_tokens(added)
    tokenizer.save(str(tmp_path / "own.json"))
    table = MergeTable.read(str(tmp_path / "own.json"))
    text = f"x <a><b><a> 日本語{END}"
    ids, decoded = merge_queue._make_round_trip_kernel(table, load_splitter())(
        pa.array([text])
    )
    assert (ids.to_pylist(), decoded.to_pylist()) == (
        [tokenizer.encode(text).ids],
        [text],
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        MergeTable.read(get_vocabulary_path("word_bpe_49k.json"))


def test_query_matches_reference_tokenizer_without_shuffle(spark, data_dir, library):
    result = queries.merge_queue_round_trip(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result)
    actual = collect_by_doc_id(result)
    for row in read_table_rows(data_dir, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        hash_inputs = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]
        assert actual[row["doc_id"]][1:] == (len(ids), *digests)
