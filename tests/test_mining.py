"""Tests for frequent patterns, change points and attack spread against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from tests.helpers import (
    assert_same_rows,
    make_df,
    make_attack_log,
    simulate_executor_loss,
    to_sorted_tuples,
)
from vigilog.operators import levels, patterns, spread
from vigilog.operators.series import DailySeries
from vigilog.relational import forest
from vigilog.schemas import ATTACK_TYPES

START_TIME = datetime(2023, 3, 12, 1, 30)


def brute_force_patterns(records, min_count):
    labeled_records = [record for record in records if record[-1] in ATTACK_TYPES]
    type_totals = Counter(record[-1] for record in labeled_records)
    pattern_counts = defaultdict(Counter)
    for *values, attack_type in labeled_records:
        non_null_indices = [i for i, value in enumerate(values) if value is not None]
        for size in range(1, len(non_null_indices) + 1):
            for subset in combinations(non_null_indices, size):
                pattern = (
                    value if i in subset else None for i, value in enumerate(values)
                )
                pattern_counts[(*pattern, size)][attack_type] += 1
    for pattern, type_counts in pattern_counts.items():
        n = type_counts.total()
        top_type = min(
            type_counts,
            key=lambda attack_type: (-type_counts[attack_type], attack_type),
        )
        if n >= min_count:
            lift = (
                type_counts[top_type]
                / n
                / (type_totals[top_type] / len(labeled_records))
            )
            yield *pattern, n, *(
                type_counts[attack_type] for attack_type in ATTACK_TYPES
            ), top_type, type_counts[top_type] / n, lift


@pytest.mark.parametrize("min_support, min_count", [(0.07, 21), (0, 1)])
def test_frequent_patterns_match_brute_force(spark, request, min_support, min_count):
    if not min_support:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(0)
    choices = [["a", "a", "A", None], [0, 1], ["", "x"], [1, 1, 1, -1, None]]
    attack_types = [*rng.choices(ATTACK_TYPES, k=300), *[None, "ddos"] * 40]
    records = [(*map(rng.choice, choices), attack_type) for attack_type in attack_types]
    df = make_df(spark, "w string, x int, y string, z int, attack_type string", records)
    result_df = patterns.mine_frequent_patterns(
        df.repartition(3), list("wxyz"), min_support
    )
    assert_same_rows(result_df, brute_force_patterns(records, min_count))


def brute_force_productive_patterns(records, min_count, min_improvement):
    def compute_confidence(attack_type, itemset):
        matched_types = [
            row[-1] for row in records if all(row[i] == value for i, value in itemset)
        ]
        return matched_types.count(attack_type) / len(matched_types)

    for pattern_row in brute_force_patterns(records, min_count):
        *_, top_type, confidence, _ = pattern_row
        items = [
            (i, value) for i, value in enumerate(pattern_row[:4]) if value is not None
        ]
        subsets = (
            subset for size in range(len(items)) for subset in combinations(items, size)
        )
        improvement = confidence - max(
            compute_confidence(top_type, subset) for subset in subsets
        )
        if improvement >= min_improvement:
            yield *pattern_row, improvement


def test_confidence_improvement_matches_brute_force(spark, without_broadcasts):
    rng = random.Random(3)
    choices = [["a", "b", None], [0, 1], ["", "x"], [1, 1, -1], ATTACK_TYPES]
    records = [tuple(map(rng.choice, choices)) for _ in range(200)]
    df = make_df(spark, "w string, x int, y string, z int, attack_type string", records)
    result_df = patterns.mine_discriminative_patterns(
        df, list("wxyz"), 0.02, min_improvement=-1
    )
    assert_same_rows(result_df, brute_force_productive_patterns(records, 4, -1))


def test_keeps_feature_interactions_and_drops_irrelevant_features(spark):
    feature_values = product((0, 1), repeat=3)
    records = [
        (x, y, noise, "DDoS" if x == y else "Malware") for x, y, noise in feature_values
    ]
    df = make_df(spark, "x int, y int, idle int, attack_type string", records)
    result_df = patterns.mine_discriminative_patterns(df, ["x", "y", "idle"])
    assert to_sorted_tuples(result_df, "x", "y", "idle", "top_type", "improvement") == [
        (x, y, None, "DDoS" if x == y else "Malware", 0.5)
        for x, y in product((0, 1), repeat=2)
    ]


def test_prunes_candidates_with_infrequent_subset(spark):
    pairs_df = make_df(
        spark, "items array<int>", [([0, 1],), ([0, 2],), ([0, 3],), ([1, 2],)]
    )
    item_index = patterns._ItemIndex([0, 1, 2, 2], list("abcd"))
    assert to_sorted_tuples(patterns._generate_candidates(pairs_df, 2, item_index)) == [
        ([0, 1, 2],)
    ]


def segmentation_cost(counts, boundaries, penalty):
    segments = [
        (sum(counts[start:end]), end - start) for start, end in pairwise(boundaries)
    ]
    return sum(penalty - 2 * n * math.log(max(n, 1) / n_days) for n, n_days in segments)


def test_segmentation_cost_matches_brute_force_minimum():
    rng = random.Random(0)
    for n_days in [*range(1, 12)] * 8:
        counts = np.array(rng.choices([0, 0, 0, 1, 3, 9, 30], k=n_days))
        days, penalty = np.flatnonzero(counts), rng.uniform(0.5, 9)
        segments = levels._find_optimal_segments(days, counts[days], penalty, n_days)
        candidates = (
            change_points
            for size in range(n_days)
            for change_points in combinations(range(1, n_days), size)
        )
        min_cost = min(
            segmentation_cost(counts, [0, *change_points, n_days], penalty)
            for change_points in candidates
        )
        actual_cost = segmentation_cost(
            counts, [0, *(end for _, end, _ in segments)], penalty
        )
        assert actual_cost == pytest.approx(min_cost, abs=1e-3)


def test_detects_injected_level_shifts_and_ignores_bursty_noise(spark):
    rng = np.random.default_rng(0)
    counts_by_name = {
        "shifting": rng.poisson(np.repeat([20, 60, 0, 30], [100, 50, 30, 120])),
        "bursty": 10 * rng.poisson(4, 300),
        "silent": np.zeros(300, int),
    }
    rows = [
        (name, t, int(n))
        for name, counts in counts_by_name.items()
        for t, n in enumerate(counts)
        if n or t == 0
    ]
    series = DailySeries(
        make_df(spark, "name string, t int, n long", rows), ("name",), 0, 300
    )
    segments = levels.detect_level_shifts(series).orderBy("name", "period").collect()
    assert [(row.name, row.n_days) for row in segments] == [
        ("bursty", 300),
        *(("shifting", n_days) for n_days in (100, 50, 30, 120)),
        ("silent", 300),
    ]
    assert [row.change for row in segments[2:5]] == pytest.approx([40, -60, 30], abs=3)


def test_long_gap_from_outlier_date_becomes_single_segment(spark):
    rows = [("a", 2_000_000 + t, 50) for t in range(200)]
    series = DailySeries(
        make_df(spark, "name string, t int, n long", rows), ("name",), 0, 2_000_200
    )
    assert to_sorted_tuples(
        levels.detect_level_shifts(series), "period", "n_days", "n"
    ) == [
        (1, 2_000_000, 0),
        (2, 200, 10_000),
    ]


def record(minute, source, proxy, destination, compromised=False):
    ips = (
        f"10.0.0.{host}" if isinstance(host, int) else host
        for host in (source, proxy, destination)
    )
    return {
        "ts": (
            str(START_TIME + timedelta(minutes=minute))
            if minute is not None
            else "never"
        ),
        **dict(zip(("source_ip", "proxy_ip", "destination_ip"), ips)),
        "malware_indicators": "IoC Detected",
        "severity": "High" if compromised else None,
    }


def brute_force_paths(log):
    """Compute the expected spread by breadth-first search over (address, arrival time) states."""
    hops, frontier = [], set()
    for row_id, event in enumerate(log, 1):
        ips = (event["source_ip"], event["proxy_ip"], event["destination_ip"])
        route = [
            ip for ip in ips if ip and ip.startswith("10.") and event["ts"] != "never"
        ]
        hops += [(src, (dst, event["ts"], row_id)) for src, dst in pairwise(route)]
        if event["severity"] and route[:1] == [event["source_ip"]]:
            frontier.add((route[0], event["ts"], row_id))
    visited, n_hops = {}, 0
    while frontier:
        visited |= dict.fromkeys(frontier, n_hops)
        successors = {
            arrival
            for src, arrival in hops
            for ip, time, _ in frontier
            if src == ip and arrival[1] >= time
        }
        frontier, n_hops = successors - set(visited), n_hops + 1
    for address in {arrival[0] for arrival in visited}:
        arrivals = {
            arrival: n for arrival, n in visited.items() if arrival[0] == address
        }
        yield address, datetime.fromisoformat(min(arrivals)[1]), min(arrivals)[2], min(
            arrivals.values()
        )


def test_spread_matches_brute_force(spark, either_join):
    rng = random.Random(0)
    addresses = [*range(90), *[7] * 45, None, "::1", "010.0.0.1"]
    log = [
        record(
            rng.choice([*range(60), None]), *rng.choices(addresses, k=3), n % 40 == 0
        )
        for n in range(160)
    ]
    result_df = spread.trace_spread(make_attack_log(spark, log + log[:20]))
    simulate_executor_loss(spark)
    assert_same_rows(result_df, brute_force_paths(log))


def test_paths_are_time_ordered_and_shortest_may_not_be_earliest(spark):
    chain = [record(5, n, n + 1, n + 2) for n in range(1, 9, 2)]
    log = [
        record(5, 1, None, 1, True),
        *chain,
        record(50, 1, None, 9),
        record(4, 9, None, 99),
    ]
    actual = {
        row.address: row[1:]
        for row in spread.trace_spread(make_attack_log(spark, log)).collect()
    }
    arrival_time = START_TIME + timedelta(minutes=5)
    assert set(actual) == {f"10.0.0.{n}" for n in range(1, 10)}
    arrivals = [actual[f"10.0.0.{n}"] for n in (1, 8, 9)]
    assert arrivals == [
        (arrival_time, 1, 0),
        (arrival_time, 5, 7),
        (arrival_time, 5, 1),
    ]
    assert spread.trace_spread(
        make_attack_log(spark, log), "severity = 'Low'"
    ).isEmpty()


def test_routes_are_time_ordered_paths_from_compromised_source(spark):
    rng = random.Random(1)
    addresses = [*range(70), *[7] * 35, None]
    log = [
        record(rng.randrange(4), *rng.choices(addresses, k=3), n % 30 == 0)
        for n in range(110)
    ]
    result_df = spread.trace_routes(make_attack_log(spark, log + log[:20]))
    simulate_executor_loss(spark)
    routes = {row.address: row for row in result_df.collect()}
    downstream_counts = Counter()
    assert {row[:2] for row in routes.values()} == {
        row[:2] for row in brute_force_paths(log)
    }
    for target in routes.values():
        node, n_hops = target, 0
        while node.came_from:
            event = log[node.hop_row_id - 1]
            parent = routes[node.came_from]
            ips = filter(
                None, (event["source_ip"], event["proxy_ip"], event["destination_ip"])
            )
            assert (parent.address, node.address) in pairwise(ips)
            assert (
                parent.first_reached
                <= node.first_reached
                == datetime.fromisoformat(event["ts"])
            )
            node, n_hops = parent, n_hops + 1
            downstream_counts[node.address] += 1
        assert log[node.hop_row_id - 1]["severity"] == "High"
        assert (target.compromised_source, target.n_hops) == (node.address, n_hops)
    assert all(
        row.n_downstream == downstream_counts[address]
        for address, row in routes.items()
    )


def test_routes_exclude_same_timestamp_cycles(spark):
    log = [record(5, 3, None, 2), record(5, 2, None, 3), record(5, 1, None, 2, True)]
    result_df = spread.trace_routes(make_attack_log(spark, log))
    assert to_sorted_tuples(
        result_df, "address", "came_from", "hop_row_id", "n_hops", "n_downstream"
    ) == [
        ("10.0.0.1", None, 3, 0, 2),
        ("10.0.0.2", "10.0.0.1", 3, 1, 1),
        ("10.0.0.3", "10.0.0.2", 2, 2, 0),
    ]


def test_tree_metrics_match_traversal_for_long_chain_with_hub(
    spark, without_broadcasts
):
    rng = random.Random(0)
    parents = {0: None, 1: None, 2: None} | {n: n - 1 for n in range(3, 60)}
    parents |= {n: rng.choice([40, 1, rng.randrange(1, n)]) for n in range(60, 600)}
    root_paths = {}
    for node, parent in parents.items():
        root_paths[node] = [*root_paths.get(parent, []), node]
    subtree_sizes = Counter(node for path in root_paths.values() for node in path)
    result_df = forest.compute_tree_metrics(
        make_df(spark, "node long, parent long", parents.items())
    )
    assert_same_rows(
        result_df,
        [
            (n, path[0], len(path) - 1, subtree_sizes[n])
            for n, path in root_paths.items()
        ],
    )


def test_tree_metrics_raise_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        forest.compute_tree_metrics(
            make_df(spark, "node long, parent long", [(1, 2), (2, 1), (3, None)])
        )
