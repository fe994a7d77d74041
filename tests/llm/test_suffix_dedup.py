"""Tests for suffix array construction and exact substring deduplication against brute force."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
)
from vigilog.llm.suffix_array import build_suffix_array
from vigilog.llm.suffix_dedup import remove_repeated_strings


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=90), st.sampled_from([1, 2**29]))
def test_suffixes_are_sorted(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


def brute_force_dedup(texts, min_bytes):
    seen = set()
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes


def assert_matches_brute_force(spark, texts, min_bytes):
    actual = collect_by_doc_id(
        remove_repeated_strings(documents(spark, texts), min_bytes)
    )
    assert len(actual) == len(texts)
    for doc_id, spans, kept_bytes in brute_force_dedup(texts, min_bytes):
        assert [tuple(span) for span in actual[doc_id].removed_spans] == spans, doc_id
        assert actual[doc_id].kept_bytes == kept_bytes


def test_removal_of_duplicates_shared_passages_and_self_repeats_matches_brute_force(
    spark, small_blocks
):
    original = generate_text(1, 300)
    passage = generate_text(2, 40, "qac")
    line = generate_text(3, 11)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[original] * 30,
        *(replace_random_words(original, seed, 4) for seed in range(30)),
        *(
            f"{generate_text(seed, 20)} {passage} {generate_text(-seed, 9)}"
            for seed in range(100, 160)
        ),
        *(
            f"{generate_text(seed, 20)} {line} {generate_text(seed + 99, 20)}"
            for seed in range(200, 260)
        ),
        generate_text(4, 30_000) + original + generate_text(4, 500),
    ]
    ids = random.Random(0).sample(range(-(2**40), 2**40), len(texts))
    assert_matches_brute_force(spark, dict(zip(ids, texts)), 100)


@pytest.mark.parametrize("min_bytes", [8, 21, 47])
def test_custom_min_bytes_on_binary_alphabet(spark, small_blocks, min_bytes):
    rng = random.Random(min_bytes)
    texts = [
        "".join(rng.choices("ab", [6, 1], k=rng.randrange(400))) for _ in range(120)
    ]
    assert_matches_brute_force(spark, dict(enumerate(texts)), min_bytes)


def test_min_bytes_is_exact_and_matches_do_not_span_documents(spark):
    text = generate_text(5, 80)
    texts = [text, f"#{text[:99]}#", f"%{text[100:200]}%", text[200:260], text[260:320]]
    actual = collect_by_doc_id(
        remove_repeated_strings(documents(spark, texts, n_partitions=1))
    )
    assert [actual[n].kept_text for n in range(5)] == [*texts[:2], "%%", *texts[3:]]


def test_partial_utf8_character_is_dropped_from_text_but_kept_in_bytes(spark):
    shared = generate_text(6, 40)
    second_doc = collect_by_doc_id(
        remove_repeated_strings(documents(spark, [shared + "é", shared + "è!"]))
    )[1]
    assert (second_doc.kept_bytes, second_doc.kept_text) == (b"\xa8!", "!")
