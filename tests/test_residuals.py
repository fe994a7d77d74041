"""Tests comparing sparse crosstab residuals with a dense contingency table."""

import random

import numpy as np

from tests.helpers import assert_same_rows, make_df, to_sorted_tuples
from vigilog.operators.crosstab import compute_cell_residuals


def test_nonzero_cells_match_dense_contingency_table(spark, either_join):
    rng = random.Random(0)
    pairs = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(30)) for _ in range(600)
    ]
    pairs += [(7, 9)] * 25
    observed = np.zeros((40, 30))
    np.add.at(observed, tuple(zip(*pairs)), 1)
    row_totals = observed.sum(axis=1, keepdims=True)
    col_totals = observed.sum(axis=0)
    expected = row_totals * col_totals / len(pairs)
    variance = expected * (1 - row_totals / len(pairs)) * (1 - col_totals / len(pairs))
    dense_stats = (
        100 * observed / row_totals,
        100 * observed / col_totals,
        expected,
        (observed - expected) / variance**0.5,
    )

    df = make_df(spark, "n int, row_value int", [*pairs, (None, 1), (1, None)])
    actual_cells = compute_cell_residuals(df, "n", "row_value").collect()
    reference_cells = [
        (*map(str, idx), int(observed[idx]), *(stat[idx] for stat in dense_stats))
        for idx in set(pairs)
    ]
    assert_same_rows(actual_cells, reference_cells)
    assert max(actual_cells, key=lambda cell: cell.residual)[:2] == ("7", "9")


def test_single_row_crosstab_has_null_residuals(spark):
    df = make_df(spark, "a string, b string", [("x", "p"), ("x", "q")])
    assert (
        to_sorted_tuples(compute_cell_residuals(df, "a", "b"), "expected", "residual")
        == [(1.0, None)] * 2
    )
