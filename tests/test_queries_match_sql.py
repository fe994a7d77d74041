"""Check that every query with reference SQL returns the same rows as DuckDB on the same tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import LARGE_DATA_CONF, assert_matches_sql, settings
from vigilog.queries.catalog import get_all_queries

QUERIES = get_all_queries()
SCENARIOS = {
    "ordinary": ("data_dir", {}),
    "awkward": ("awkward_dir", {}),
    "awkward_without_broadcasts": ("awkward_dir", LARGE_DATA_CONF),
    "empty": ("empty_dir", {}),
}


def _get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Return a future per selected comparison. They run concurrently, as each uses few cores."""
    fixture_name, conf_overrides = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    items = [item for item in request.session.items if item.module is request.module]
    selected_queries = dict.fromkeys(item.callspec.params["name"] for item in items)

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), _get_reference_sql(name), data_dir
        )

    with settings(spark, conf_overrides), ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(compare, name) for name in selected_queries}


@pytest.mark.parametrize("name", [name for name in QUERIES if _get_reference_sql(name)])
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()
