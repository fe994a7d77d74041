"""Tests for Kneser-Ney smoothing against the textbook recursion, and the quality filter using it."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, read_table_rows, to_sorted_tuples
from tests.llm.corpora import collect_by_doc_id, generate_text
from vigilog.llm import quality, queries
from vigilog.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    with_smoothed_probabilities,
)
from vigilog.llm.quality import END, HOLDOUT_MODULUS, START, classify_quality


def extract_ngrams(text, order):
    padded = bytes([START] * (order - 1)) + text.encode() + bytes([END])
    return [padded[n : n + order] for n in range(len(padded) - order + 1)]


def find_loop_byte_offsets(text):
    matches = list(re.finditer(rb"\S+", text.encode().lower()))
    words = [word[0] for word in matches]
    for n in range(len(words)):
        periods = range(1, min(32, n // 2) + 1)
        if any(words[n - 2 * p : n - p + 1] == words[n - p : n + 1] for p in periods):
            yield from range(matches[n - 1].end(), matches[n].end())


def build_reference_model(counts):
    """Return a function mapping an n-gram to the conditional probability of its last byte."""
    if b"" in counts:
        return lambda ngram: 1 / 256
    lower_order_model = build_reference_model(Counter(ngram[1:] for ngram in counts))
    counts_of_counts = Counter(counts.values())
    discounts = (0, *estimate_discounts([counts_of_counts[n] for n in (1, 2, 3, 4)]))
    counts_by_context = defaultdict(list)
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def compute_probability(ngram):
        context_counts = counts_by_context[ngram[:-1]]
        if not context_counts:
            return lower_order_model(ngram[1:])
        backoff_mass = sum(discounts[min(count, 3)] for count in context_counts)
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        return (discounted_count + backoff_mass * lower_order_model(ngram[1:])) / sum(
            context_counts
        )

    return compute_probability


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 30, 20]) == pytest.approx((0.5, 1.1, 5 / 3))
    assert estimate_discounts([5, 0, 1, 1]) == FALLBACK_DISCOUNTS
    assert estimate_discounts([9, 1, 9, 1]) == FALLBACK_DISCOUNTS


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark):
    counts = Counter(extract_ngrams(generate_text(1, 200), 3))
    for context in (b"ta", b"?a", b"??"):
        counts.update({context + bytes([n]): 0 for n in range(256)})
    rows = [(int.from_bytes(ngram, "big"), count) for ngram, count in counts.items()]
    smoothed = with_smoothed_probabilities(
        make_df(spark, "gram long, count long", rows), 3
    )
    sums = smoothed.groupBy(F.shiftright("gram", 8)).agg(
        F.count("*"), F.sum("probability")
    )
    assert [total for _, n, total in sums.collect() if n == 256] == pytest.approx(
        [1, 1, 1]
    )


def test_perplexity_scores_and_classification(spark, relays, either_join):
    rows = [
        (generate_text(n, 60, lang), lang, True)
        for n in range(60)
        for lang in ("qaa", "qac")
    ]
    # The low-quality samples are synthetic.
    unlabelled_cases = {
        (generate_text(100, 80), "qaa"): True,
        (generate_text(101, 20_000), "qaa"): True,
        (generate_text(102, 80, "qac"), None): True,
        (generate_text(103, 80, "qab"), "qab"): False,
        (generate_text(106, 80), "QAA"): True,
        (generate_text(107, 80).upper(), "unseen"): False,
        (generate_text(104, 80).upper(), "qaa"): False,
        (generate_text(105, 80).replace(" ", "### "), None): False,
        (None, "qaa"): False,
        ("", "qaa"): False,
        ("tari " * 50, "qaa"): False,
        ("ta ri " * 300, "qaa"): False,
        (f"{generate_text(108, 11)} " * 9, "qaa"): False,
        (f"{generate_text(109, 11)} " * 2, "qaa"): True,
    }
    rows += [(text, lang, None) for text, lang in unlabelled_cases]
    docs = make_df(
        spark,
        "doc_id long, text string, lang string, good boolean",
        [(n, *row) for n, row in enumerate(rows)],
    ).withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(HOLDOUT_MODULUS)))
    actual = classify_quality(docs, F.col("good"), F.col("lang"), order=4).collect()
    assert {
        (row.text, row.lang): row.keep for row in actual if not row.good
    } == unlabelled_cases
    assert all(row.keep for row in actual if row.good)
    assert len({row.max_perplexity for row in actual if row.good}) == 2

    held_out = [row for row in actual if row.good and row.fold == 0]
    for row in actual:
        same_language = [other for other in held_out if other.lang == row.lang]
        p95_log_perplexity = np.quantile(
            [math.log(other.perplexity) for other in same_language or held_out], 0.95
        )
        assert row.max_perplexity == pytest.approx(
            1.5 * math.exp(p95_log_perplexity), rel=1e-3
        )
        assert row.judged_by == ("language" if same_language else "all")

    training_texts = [row.text for row in actual if row.good and row.fold != 0]
    model = build_reference_model(
        Counter(ngram for text in training_texts for ngram in extract_ngrams(text, 4))
    )
    for row in actual:
        if row.text:
            log_probs = [
                math.log(model(ngram)) for ngram in extract_ngrams(row.text, 4)
            ]
            for offset in find_loop_byte_offsets(row.text):
                log_probs[offset] = -math.log(256)
            assert row.perplexity == pytest.approx(
                math.exp(-sum(log_probs) / len(log_probs)), rel=2e-3
            )


def test_predictions_agree_with_held_out_labels(spark, large_dir):
    training_labels = queries.load(spark, large_dir, "labels").where("doc_id % 2 = 0")
    classified = queries.classify_quality_from_labels(
        queries.load(spark, large_dir, "documents"), training_labels
    )
    predictions = collect_by_doc_id(classified.select("doc_id", "keep"))
    held_out = [
        row for row in read_table_rows(large_dir, "labels") if row["doc_id"] % 2
    ]
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]].keep) for row in held_out
    )
    assert confusion_matrix[1, True] > 49 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]


def test_threshold_is_inclusive_and_missing_threshold_keeps_all_rows(spark):
    rows = [
        (0, row, "qaa", surprisal) for row, surprisal in enumerate([2.0, 2.0, 2.001])
    ]
    scores = make_df(
        spark, "block long, row long, language string, surprisal double", rows
    )
    with_threshold = quality._apply_thresholds(scores, scores.where("row = 0"), 0.95, 1)
    assert to_sorted_tuples(with_threshold, "row", "keep") == [
        (0, True),
        (1, True),
        (2, False),
    ]
    without_threshold = quality._apply_thresholds(scores, scores.limit(0), 0.95, 1)
    assert (
        to_sorted_tuples(without_threshold, "judged_by", "keep")
        == [("nothing", True)] * 3
    )
