"""Tests for the conversation trie against a dict of prefixes. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    make_df,
    simulate_executor_loss,
    to_sorted_tuples,
)
from vigilog.llm import prefix_trie
from vigilog.llm.perfect_hash import NOT_FOUND, PerfectHash
from vigilog.llm.prefix_trie import build_prefix_trie
from vigilog.llm.queries import TABLES

COMPARED_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def brute_force_trie(conversations):
    """Yield ``COMPARED_COLUMNS`` rows for a mapping of conversation ID to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(path[:-1] for path in ids_by_prefix if path)
    n_leaves = Counter()
    saved_tokens = Counter()
    for path, ids in ids_by_prefix.items():
        for depth in range(len(path) + 1):
            n_leaves[path[:depth]] += not n_children[path]
            saved_tokens[path[:depth]] += (
                (len(ids) - 1) * len(path[-1][1].encode().split()) if path else 0
            )
    for path, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(n) for n in ids if len(conversations[n]) == len(path)
        )
        parent = ids_by_prefix[path[:-1]][0] if path else None
        digest = hashlib.sha256(terminal_ids.encode())
        counts = (len(ids), n_children[path], n_leaves[path], saved_tokens[path])
        yield ids[0], len(path), parent, *counts, digest.hexdigest()


def make_trie(spark, conversations, **options):
    rows = [
        (n, 3 * pos, *turn)
        for n, conversation in conversations.items()
        for pos, turn in enumerate(conversation)
    ]
    random.Random(0).shuffle(rows)
    ids = make_df(spark, "conv_id long", [(n,) for n in conversations])
    turns = make_df(spark, TABLES["conversations"], rows).repartition(3)
    return build_prefix_trie(turns, ids, **options)


@pytest.mark.parametrize("n", [0, 1, 2, 63, 5000])
def test_perfect_hash_is_minimal_and_detects_unknown_keys(n):
    digests = np.random.default_rng(n).integers(2**64, size=(n, 2), dtype=np.uint64)
    digests[: n // 2, 0] = 7
    table = PerfectHash(np.concatenate([digests, digests[::3]]))
    slots = table.slots_of(digests)
    assert sorted(slots) == list(range(n)) and np.array_equal(
        table.digests[slots], digests
    )
    assert (table.slots_of(digests ^ np.array([0, 1], np.uint64)) == NOT_FOUND).all()


@pytest.mark.parametrize("shard_turns", [1, 4, 30, prefix_trie.SHARD_TURNS])
def test_trie_matches_brute_force_for_any_shard_size(spark, request, shard_turns):
    if shard_turns == 4:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(shard_turns)
    turns = [
        ("user", "hi there"),
        ("bot", "hi there"),
        ("user", ""),
        ("", "user"),
        ("bot", "a\tb"),
    ]
    conversations = {
        rng.randrange(-(10**6), 10**6): rng.choices(
            turns, [9, 3, 1, 1, 1], k=rng.randrange(14)
        )
        for _ in range(250)
    }
    conversations |= {2**63 - 1: turns * 15, 0: turns * 12, 1: [*turns * 13, turns[2]]}
    nodes = make_trie(
        spark, conversations, shard_turns=shard_turns
    ).with_ending_digests()
    assert_same_rows(nodes.select(COMPARED_COLUMNS), brute_force_trie(conversations))


def test_shared_prefixes_duplicates_and_long_conversations_do_not_skew_shards(
    spark, results_of
):
    prompt = ("system", "be brief")
    conversations = {n: [prompt, ("user", f"question {n}")] for n in range(300)}
    conversations |= {n: [("user", "ping"), ("bot", "pong")] for n in range(300, 600)}
    conversations[600] = [prompt, *(("user", f"line {n}") for n in range(400))]
    shard_assignments = results_of(prefix_trie, "_deal")
    trie = make_trie(spark, conversations, shard_turns=40)
    assert (
        max(n for _, n in shard_assignments[0].groupBy("shard").count().collect())
        < 5 * 40
    )

    simulate_executor_loss(spark)
    assert_same_rows(
        trie.with_ending_digests().select(COMPARED_COLUMNS),
        brute_force_trie(conversations),
    )
    depths = trie.endings.join(trie.nodes.select("node", "depth"), "node")
    assert dict(to_sorted_tuples(depths, "conv_id", "depth")) == {
        n: len(c) for n, c in conversations.items()
    }


def test_handles_nulls_ties_duplicate_turns_and_long_texts(spark):
    long_text = "word " * 200_000
    rows = [
        *[(1, 5, "user", "again")] * 2,
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", "again"),
        (2, 1, "bot", "tie"),
        (3, 0, "user", long_text),
        (4, 0, "user", long_text),
        (5, 0, "user", f"{long_text}!"),
        (None, 0, "user", "nobody's"),
    ]
    extra_columns = {
        name: F.lit("own") for name in ("node", "depth", "running", "shard", "a.b")
    }
    trie = build_prefix_trie(
        make_df(spark, TABLES["conversations"], rows).withColumns(extra_columns)
    )
    expected = {
        1: [("", ""), ("user", "again"), ("user", "again")],
        2: [("", ""), ("bot", "tie"), ("user", "again")],
        **{conv_id: [(role, text)] for conv_id, _, role, text in rows[6:9]},
    }
    assert_same_rows(
        trie.with_ending_digests().select(COMPARED_COLUMNS), brute_force_trie(expected)
    )


def test_empty_input_produces_empty_trie(spark):
    trie = make_trie(spark, {})
    assert trie.with_ending_digests().isEmpty() and trie.endings.isEmpty()
