"""Tests for winnowing against a pure Python rolling hash and sliding window."""

import random

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from tests.helpers import evaluate_expression, make_df, get_physical_plan
from tests.llm.corpora import collect_by_doc_id, documents, generate_text
from vigilog.llm.fingerprints import (
    fingerprint_neighbours,
    fingerprint_similarity,
    format_fingerprint,
    winnow,
)

SPARK_HASH_SEED = 42


def rotate_left(value, bits):
    return (value << bits | value >> (64 - bits)) % 2**64


def brute_force_fingerprint(text, k, window):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    hashes = [xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED) for word in words]
    rolling_hash, kgram_hashes = 0, []
    for n, word_hash in enumerate(hashes + [0] * (k - len(hashes)) if hashes else []):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word_hash
            ^ (rotate_left(hashes[n - k], k) if n >= k else 0)
        )
        if n >= k - 1:
            kgram_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    positions = range(len(kgram_hashes))
    windows = [
        positions[n : n + window]
        for n in positions[: max(1, len(kgram_hashes) - window + 1)]
    ]
    selected = {
        min(candidates, key=lambda pos: (kgram_hashes[pos] >> 31, -pos))
        for candidates in windows
    }
    return [(pos, kgram_hashes[pos]) for pos in sorted(selected)]


@pytest.mark.parametrize("k, window", [(5, 8), (2, 5), (1, 1)])
def test_fingerprints_match_brute_force(spark, k, window):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "?!",
        "a " * 40,
        generate_text(1, 20_000, "qac"),
        *(generate_text(n, n) for n in range(30)),
    ]
    texts += [" ".join(rng.choices("aB", k=60)) for _ in range(20)]
    actual = evaluate_expression(spark, lambda text: winnow(text, k, window), texts)
    assert [[*map(tuple, fp)] for fp in actual] == [
        brute_force_fingerprint(t, k, window) for t in texts
    ]


def test_twelve_word_overlap_guarantees_shared_hash_at_aligned_position(spark):
    shared = generate_text(1, 12, "qab")
    texts = [
        f"{generate_text(n, n)} {shared} {generate_text(n + 50, 20)}" for n in range(40)
    ]
    fingerprints = evaluate_expression(spark, winnow, texts)
    aligned = [
        {(entry.position - n, entry.hash) for entry in fp}
        for n, fp in enumerate(fingerprints)
    ]
    assert set.intersection(*aligned)


def test_fingerprint_similarity_and_formatting(spark):
    text = generate_text(1, 400)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E40)))
    pairs = [
        (text, text.upper()),
        (None, ""),
        (text, generate_text(2, 400)),
        (text, None),
    ]
    pairs += [(text, generate_text(1, 200)), (cjk_text, cjk_text[:36])]
    df = make_df(spark, "a string, b string", pairs).coalesce(1)
    scores = [
        value
        for (value,) in df.select(
            fingerprint_similarity(winnow(df.a), winnow(df.b))
        ).collect()
    ]
    assert scores[:4] == [1, 1, 0, 0] and all(0.3 < value < 0.7 for value in scores[4:])
    empty, formatted = evaluate_expression(
        spark, lambda col: format_fingerprint(winnow(col)), ["", "word"]
    )
    assert (
        empty == ""
        and formatted == f"0:{brute_force_fingerprint('word', 5, 8)[0][1] % 2**64:X}"
    )


@pytest.mark.parametrize("n_documents", [1, 2, 700])
def test_pairs_each_document_with_next_smaller_id(spark, n_documents):
    rng = random.Random(0)
    ids = sorted(rng.getrandbits(64) - 2**63 for _ in range(n_documents))
    result = fingerprint_neighbours(
        documents(spark, {doc_id: f"{doc_id} x" for doc_id in ids})
    )
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "SinglePartition")
    )
    actual = collect_by_doc_id(
        result.withColumn("copies", F.expr("count(*) OVER (PARTITION BY doc_id)"))
    )
    for n, doc_id in enumerate(ids):
        row = actual[doc_id]
        neighbour = actual[ids[n - 1]]
        assert (row.copies, row.next_text, row.next_marks) == (
            1,
            neighbour.text,
            neighbour.marks,
        )
