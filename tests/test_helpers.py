"""Tests that ``assert_same_rows``, which most other tests rely on, detects mismatched rows."""

import pytest

from tests.helpers import assert_same_rows

ROWS = [("a", 1, 0.5), ("a", 1, 0.5), ("b", None, 2.0)]


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows(ROWS, [("b", None, 2.0 + 1e-12), *ROWS[:2]])


@pytest.mark.parametrize(
    "other",
    [
        ROWS[1:],
        ROWS[:2],
        [*ROWS[:2], ("b", 0, 2.0)],
        [*ROWS[:2], ("b", None, 2.00001)],
        [*ROWS[:2], ("b", None, 2)],
        [*ROWS[:2], ("b", None, float("nan"))],
        [*ROWS[:2], ("b", None)],
    ],
)
def test_raises_on_mismatched_rows(other):
    with pytest.raises(AssertionError):
        assert_same_rows(ROWS, other)
