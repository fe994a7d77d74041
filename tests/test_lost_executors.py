"""Tests that query results can be recomputed after all executor state is lost."""

import pytest

from tests.helpers import assert_same_rows, simulate_executor_loss
from vigilog.queries import addresses, profiling, timeline, traffic


@pytest.mark.parametrize(
    "query",
    [
        profiling.device_and_location_counts,
        traffic.feature_table,
        addresses.address_components,
        timeline.source_bursts,
    ],
)
def test_recovers_result_from_shared_storage_after_executor_loss(
    spark, tiny_dir, without_broadcasts, query
):
    result_df = query(spark, tiny_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
