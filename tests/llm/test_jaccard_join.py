"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
)
from vigilog.llm import jaccard_join, tiles
from vigilog.llm.jaccard_join import link_similar_documents


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(1, len(words) - size + 1))
        if words
    }


def brute_force_jaccard_join(texts, shingle_size, min_percent):
    sets = [shingles(text, shingle_size) for text in texts]
    components, n_links = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= min_percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            n_links[a] += 1
            n_links[b] += 1
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [*zip(map(len, sets), components, n_links)]


def assert_matches_brute_force(spark, texts, shingle_size, min_percent, group_sets):
    actual = collect_by_doc_id(
        link_similar_documents(
            documents(spark, texts), shingle_size, min_percent, group_sets
        )
    )
    rows = [actual[n] for n in range(len(texts))]
    assert [
        (r.n_shingles, r.component_id, r.n_links) for r in rows
    ] == brute_force_jaccard_join(texts, shingle_size, min_percent)
    assert all(row.is_first == (row.component_id == row.doc_id) for row in rows)


def test_clusters_chains_and_exact_threshold_match_brute_force(
    spark, small_blocks, either_join
):
    original = generate_text(1, 200)
    words = generate_text(2, 400).split()
    line = generate_text(3, 13)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[original, original.upper()] * 10,
        *(replace_random_words(original, seed, 1 + seed % 5) for seed in range(90)),
        *(" ".join(words[start : start + 104]) for start in range(0, 280, 9)),
        *(f"{line} {generate_text(seed, seed % 4)}" for seed in range(100, 140)),
        *(generate_text(4, n_words) for n_words in (104, 84, 67)),
        *(generate_text(seed, 60) for seed in range(200, 220)),
        generate_text(5, 20_000),
        replace_random_words(generate_text(5, 20_000), 0, 300),
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, texts, 5, 80, group_sets=16)


def test_large_near_duplicate_cluster_avoids_pairwise_group_comparison(
    spark, results_of
):
    original, n_groups = generate_text(1, 220), 50
    cluster = [replace_random_words(original, seed, 2) for seed in range(8 * n_groups)]
    pairs = results_of(jaccard_join, "_candidate_pairs")
    assert_matches_brute_force(
        spark,
        [*cluster, *cluster[:9], replace_random_words(original, 999, 4)],
        5,
        80,
        8,
    )
    assert pairs[0].count() <= n_groups


def test_links_are_unchanged_when_every_shared_key_is_salted(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 1)
    original = generate_text(1, 220)
    texts = [replace_random_words(original, seed, 1 + seed % 6) for seed in range(120)]
    assert_matches_brute_force(spark, texts, 5, 80, group_sets=8)


def test_salted_join_spreads_skewed_key_across_tasks_without_losing_rows(
    spark, without_broadcasts
):
    left = [(0, n) for n in range(20 * tiles.TILE_ROWS)] + [
        (1, 7),
        (1, 7),
        (2, 8),
        (None, 9),
    ]
    right = [(0, "a"), (0, "b"), (1, "c"), (3, "d"), (None, "e")]
    sides = make_df(spark, "key long, n long", left), make_df(
        spark, "key long, name string", right
    )
    joined = tiles.salted_join(*sides, ["key"], "n")
    actual = to_sorted_tuples(joined, "key", "n", "name", F.spark_partition_id())
    expected = [
        (key, n, name)
        for key, n in left[:-1]
        for right_key, name in right
        if key == right_key
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    partition_ids = [row[3] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_templated_documents_collapse_to_one_set_only_if_threshold_is_met(
    spark, results_of
):
    # The substituted word makes five shingles unique, giving a Jaccard similarity of 40/50 or 39/49.
    templates = [
        f"{generate_text(n_words, 24)} {{}} {generate_text(n_words + 50, n_words)}"
        for n_words in (24, 23)
    ]
    texts = [template.format(f"number{n}") for template in templates for n in range(30)]
    sets = results_of(jaccard_join, "_distinct_sets")
    assert_matches_brute_force(spark, texts, 5, 80, 64)
    assert sorted(row.copies for row in sets[0].collect()) == [1] * 30 + [30]


@pytest.mark.parametrize("size, percent", [(1, 60), (2, 100)])
def test_custom_shingle_sizes_and_thresholds_on_small_vocabulary(spark, size, percent):
    rng = random.Random(percent)
    texts = [
        " ".join(rng.choices("abcdefghijkl", k=rng.randrange(9))) for _ in range(150)
    ]
    assert_matches_brute_force(spark, texts, size, percent, group_sets=8)
