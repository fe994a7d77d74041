"""Test pre-tokenization, BPE token IDs and prefix token counts against reference libraries."""

import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import evaluate_expression, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from vigilog.llm import bpe, queries, token_counts
from vigilog.llm.arrays import ragged_from_strings
from vigilog.llm.pretokens import PRETOKEN_PATTERN, load_splitter, get_vocabulary_path

TEXT_FRAGMENTS = [
    *"'' \n\tsrevlldtmS1.<|é日\u00a0\x1c",
    "  ",
    "'re",
    " the",
    "<|endoftext|>",
    "👍",
    "²",
]


def generate_edge_case_texts(n):
    rng = random.Random(0)
    return ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_vocabulary_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.Vocabulary.read(get_vocabulary_path(queries.TOKENIZER_FILE))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_pretokenization_matches_regex(texts):
    split = load_splitter().split(ragged_from_strings(pa.array(texts, pa.string())))
    pretokens = split.to_binary().cast(pa.string())
    assert pretokens.to_pylist() == [
        pretoken for text in texts for pretoken in regex.findall(PRETOKEN_PATTERN, text)
    ]


@pytest.mark.parametrize(
    "rank_file", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, small_blocks, rank_file):
    ranks = bpe.read_ranks(get_vocabulary_path(rank_file))
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(300),
        generate_text(1, 30_000, "qab"),
        *[generate_text(2, 50)] * 40,
    ]
    encoded_df = bpe.encode_and_decode(documents(spark, texts), ranks)
    actual = collect_by_doc_id(
        encoded_df.withColumn("decoded_later", bpe.decode(F.col("token_ids"), ranks))
    )

    reference = tiktoken.Encoding(
        "test", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].token_ids == reference.encode_ordinary(text or "")
        assert (
            np.frombuffer(actual[doc_id].packed_ids, "<u4").tolist()
            == actual[doc_id].token_ids
        )
        assert (
            actual[doc_id].decoded
            == actual[doc_id].decoded_later
            == (text or "").encode()
        )


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[1, 0], [], None, [0, 7], [-1], [0, None]]
    decoded = evaluate_expression(
        spark, lambda ids: bpe.decode(ids, {b"a": 0, b"bc": 1}), id_lists, "array<int>"
    )
    assert decoded == [b"bca", b"", None, None, None, None]


def test_prefix_token_counts_match_encoding_each_prefix(spark, library, vocabulary):
    texts = [
        *(text and text[:400] for text in EDGE_CASE_TEXTS),
        *generate_edge_case_texts(800),
        generate_text(1, 90, "qac"),
    ]
    counts = F.col("prefix_tokens")
    actual = collect_by_doc_id(
        token_counts.count_prefix_tokens(
            documents(spark, texts), vocabulary
        ).withColumns(
            {
                "total": token_counts.total_tokens(counts),
                "at_nine": token_counts.tokens_in_prefix(counts, 9),
                "within_six": token_counts.longest_prefix_within(counts, 6),
            }
        )
    )
    for doc_id, text in enumerate(texts):
        prefixes = [(text or "")[:end] for end in range(len(text or "") + 1)]
        expected = [
            len(library.encode(prefix, add_special_tokens=False)) for prefix in prefixes
        ]
        assert actual[doc_id].prefix_tokens == expected, text
        assert (actual[doc_id].total, actual[doc_id].at_nine) == (
            expected[-1],
            expected[:10][-1],
        )
        assert actual[doc_id].within_six == max(
            end for end, count in enumerate(expected) if count <= 6
        )


def test_token_counts_match_reference_for_long_texts_and_words(
    spark, library, vocabulary
):
    texts = [
        generate_text(1, 200_000),
        "-" * 50_000,
        generate_text(2, 9_000).replace(" ", ""),
    ]
    counts_df = token_counts.count_prefix_tokens(documents(spark, texts), vocabulary)
    actual = collect_by_doc_id(
        counts_df.select("doc_id", token_counts.total_tokens(F.col("prefix_tokens")))
    )
    assert [actual[doc_id][1] for doc_id in range(3)] == [
        len(library.encode(text)) for text in texts
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        token_counts.Vocabulary.read(get_vocabulary_path("word_bpe_49k.json"))


def test_token_counting_does_not_shuffle(spark, tiny_dir):
    assert "Exchange" not in get_physical_plan(
        queries.document_token_counts(spark, tiny_dir)
    )
