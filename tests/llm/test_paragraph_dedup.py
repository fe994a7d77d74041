"""Tests for removing near-duplicate paragraphs and duplicate passages embedded in other text."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from vigilog.llm import paragraph_dedup
from vigilog.llm.arrays import RaggedArray
from vigilog.llm.paragraph_dedup import ParagraphRules, remove_repeated_paragraphs


@pytest.mark.parametrize("percent, recall", [(80, 0.999), (50, 0.99), (95, 0.9999)])
def test_lsh_banding_meets_recall_within_signature_length(percent, recall):
    rules = ParagraphRules(min_percent=percent, recall=recall)
    n_bands, n_rows = rules.banding()
    assert n_bands * n_rows <= rules.max_hashes
    assert 1 - (1 - (percent / 100) ** n_rows) ** n_bands >= recall


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        ParagraphRules(max_hashes=2).banding()


def test_keeps_only_first_paragraph_per_connected_component(spark, small_blocks):
    # Every variant has a unique word in each 40-word window, so exact passage matching never applies.
    def make_variant(cluster_id, seed):
        words = generate_text(cluster_id, 100).split()
        for pos in (25, 50, 75):
            words[pos] = f"new{seed}"
        return replace_random_words(
            " ".join(words), seed, seed % 3 // 2 * (1 + seed % 4)
        )

    paragraphs = [make_variant(seed % 3, seed) for seed in range(120)]
    texts = [
        f"heading {n}\n{paragraph}\nfooter {n}"
        for n, paragraph in enumerate(paragraphs)
    ]
    rules = ParagraphRules(min_percent=65, recall=0.99999, tile_size=8)
    actual = collect_by_doc_id(
        remove_repeated_paragraphs(documents(spark, texts), rules)
    )

    is_first = [
        component_id == n
        for n, (_, component_id, _) in enumerate(
            brute_force_jaccard_join(paragraphs, 5, 65)
        )
    ]
    assert 10 < sum(is_first) < 60
    for n, text in enumerate(texts):
        assert actual[n].kept_text == (
            text if is_first[n] else f"heading {n}\n\nfooter {n}"
        )


def test_large_near_duplicate_cluster_avoids_pairwise_tile_comparison(
    spark, results_of
):
    texts = [
        replace_random_words(generate_text(1, 120), seed, 1) for seed in range(400)
    ]
    tile_pairs = results_of(paragraph_dedup, "_tiles_still_apart")
    actual = collect_by_doc_id(
        remove_repeated_paragraphs(documents(spark, texts), ParagraphRules(tile_size=8))
    )
    assert [actual[n].kept_text for n in range(400)] == [texts[0]] + [""] * 399
    assert tile_pairs[0].isEmpty()


def test_tile_pairs_cover_all_cross_component_pairs(spark):
    nodes = [0] * 200 + [1] * 9 + [2, 3, 4]
    rows = [(7, digest, node, 2048) for digest, node in enumerate(nodes)]
    members = make_df(spark, "band long, digest long, node long, weight int", rows)
    tile_pairs = defaultdict(set)
    for row in paragraph_dedup._tiles_still_apart(
        members, ParagraphRules(tile_size=4)
    ).collect():
        tile_pairs[row.digest].add(frozenset((row.own, row.other)))

    unlinked_pairs = [
        (a, b) for a, b in combinations(range(len(nodes)), 2) if nodes[a] != nodes[b]
    ]
    assert all(tile_pairs[a] & tile_pairs[b] for a, b in unlinked_pairs)
    assert {len(tile_pairs[digest]) for digest in range(200)} == {3}


def test_removes_duplicate_passages_and_keeps_short_repeats(
    spark, small_blocks, either_join
):
    rng = random.Random(0)
    short_passage = generate_text(1, 39)
    passages = [generate_text(seed, 50, "qab") for seed in range(20)]

    def surround_with_text(seed, passage):
        before = generate_text(seed, rng.randint(1, 80))
        after = generate_text(seed + 500, 60)
        return f"{before} a{seed} {passage} z{seed} {after}"

    passage_texts = [surround_with_text(100 + n, passages[n % 20]) for n in range(60)]
    clean_texts = [
        surround_with_text(200 + n, short_passage) for n in range(20)
    ] + EDGE_CASE_TEXTS[:-2] * 2
    long_text = generate_text(2, 20_000)
    texts = [*passage_texts, *clean_texts, long_text, long_text.upper()]
    actual = collect_by_doc_id(remove_repeated_paragraphs(documents(spark, texts)))

    for n in (*range(20), *range(60, len(texts) - 1)):
        assert (actual[n].kept_text, actual[n].removed_spans) == (texts[n], [])
    for n in range(20, 60):
        (span,) = actual[n].removed_spans
        removed = texts[n].encode()[span.start : span.end].decode()
        assert removed in passages[n % 20] and len(removed.split()) >= 40
    assert actual[len(texts) - 1].kept_text == ""


def test_removes_duplicate_passages_in_full(spark, small_blocks):
    # Each passage first appears trimmed at both ends, so its first occurrence is not its longest.
    passages = [generate_text(seed, 50 + seed, "qab") for seed in range(20)]
    trimmed = [" ".join(passage.split()[5:-5]) for passage in passages]
    inserted = [*trimmed, *passages, *passages]
    texts = [
        f"{generate_text(n, 70)} a{n} {text} z{n} {generate_text(n + 99, 70)}"
        for n, text in enumerate(inserted)
    ]
    actual = collect_by_doc_id(remove_repeated_paragraphs(documents(spark, texts)))

    for n, duplicate in enumerate([""] * 20 + trimmed + passages):
        assert actual[n].kept_text == texts[n].replace(duplicate, "")


def test_removes_short_duplicate_documents_and_optionally_boilerplate(spark):
    line = generate_text(1, 30)
    boilerplate = generate_text(2, 6)
    words = generate_text(3, 39).split()
    multiline_text = "\n".join(" ".join(words[n : n + 3]) for n in range(0, 39, 3))
    cases = [
        (f"title\n{line}", f"title\n{line}"),
        (f"title {line}", ""),
        (f"{boilerplate}\n{line} more", f"{boilerplate}\n"),
        (f"{generate_text(4, 60)}\n{boilerplate}", f"{generate_text(4, 60)}\n"),
        (multiline_text, multiline_text),
        (multiline_text, ""),
        (" ".join(words), ""),
    ]
    docs = documents(spark, [text for text, _ in cases])
    actual = collect_by_doc_id(
        remove_repeated_paragraphs(docs, ParagraphRules(min_paragraph_words=6))
    )
    assert [(actual[n].text, actual[n].kept_text) for n in range(len(cases))] == cases


def brute_force_dedup(texts):
    """Return each text deduplicated under the default rules, using an all-pairs comparison."""
    words_by_doc = [list(re.finditer(r"[^ \t-\r]+", text)) for text in texts]
    removal_masks = [np.zeros(len(text), bool) for text in texts]

    def get_span(matches):
        return slice(matches[0].start(), matches[-1].end())

    def join_words(matches):
        return " ".join(word[0] for word in matches)

    lines = defaultdict(list)
    for n, words in enumerate(words_by_doc):
        for word in words:
            lines[n, texts[n].count("\n", 0, word.start())].append(word)
    paragraphs = [(n, line) for (n, _), line in lines.items() if len(line) >= 30]
    components = brute_force_jaccard_join(
        [join_words(line) for _, line in paragraphs], 5, 80
    )
    for paragraph_id, ((n, line), (_, component_id, _)) in enumerate(
        zip(paragraphs, components)
    ):
        removal_masks[n][get_span(line)] |= component_id != paragraph_id
    for n, words in enumerate(words_by_doc):
        if 6 <= len(words) < 40:
            removal_masks[n][get_span(words)] |= join_words(words) in map(
                join_words, words_by_doc[:n]
            )

    seen_passages = set()
    for words, mask in zip(words_by_doc, removal_masks):
        paragraph_mask = mask.copy()
        for window in (words[start : start + 40] for start in range(len(words) - 39)):
            mask[get_span(window)] |= join_words(window) in seen_passages
            if not paragraph_mask[get_span(window)].any():
                seen_passages.add(join_words(window))
    return [
        "".join(c for c, removed in zip(text, mask) if not removed)
        for text, mask in zip(texts, removal_masks)
    ]


def test_default_rules_match_brute_force_and_keep_one_copy(spark, relays):
    long_text = generate_text(1, 500)
    passage = generate_text(2, 45, "qab")
    rng = random.Random(0)
    text_with_passage = f"{generate_text(3, 60)} {passage} {generate_text(4, 60)}"
    texts = [long_text, f"{long_text} {passage}", text_with_passage, passage]
    fragments = [
        generate_text(seed, rng.choice([4, 12, 35, 50, 130]), "qac")
        for seed in range(16)
    ]
    for seed in range(70):
        parts = [
            replace_random_words(text, seed, rng.choice([0, 0, 1]))
            for text in rng.sample(fragments, seed % 4)
        ]
        texts.append("".join(part + rng.choice(" \n\n") for part in parts).strip())
    actual = collect_by_doc_id(remove_repeated_paragraphs(documents(spark, texts)))

    kept_texts = [actual[n].kept_text for n in range(len(texts))]
    assert kept_texts == brute_force_dedup(texts)
    assert [passage in text for text in kept_texts[:4]] == [False, False, True, False]


def test_nearly_all_pairs_at_threshold_share_an_lsh_bucket():
    shingles = np.random.default_rng(0).integers(
        2**64, size=(5000, 100), dtype=np.uint64
    )
    band_keys = [
        paragraph_dedup._compute_band_keys(
            RaggedArray(subset.ravel(), 90 * np.arange(5001)), ParagraphRules()
        )
        for subset in (shingles[:, :90], shingles[:, 10:])
    ]
    assert np.equal(*band_keys).any(axis=1).mean() >= 0.997
