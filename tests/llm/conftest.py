"""Fixtures for simulating large corpora on small data and capturing intermediate results."""

import pytest

from tests.helpers import settings
from vigilog.llm.blocks import BLOCK_BYTES_SETTING
from vigilog.llm.exchange import FAN_OUT_SETTING


@pytest.fixture
def small_blocks(spark):
    """Reduce the block size to force many blocks and shards and a low hot-anchor threshold."""
    with settings(spark, {BLOCK_BYTES_SETTING: "8000"}):
        yield


@pytest.fixture
def relays(spark, small_blocks):
    """Lower the fan-out limit so there are too many blocks and shards for a direct exchange."""
    with settings(spark, {FAN_OUT_SETTING: "5"}):
        yield


@pytest.fixture
def results_of(monkeypatch):
    """Return a helper that spies on a module's function and collects its return values in a list."""

    def spy(module, function_name):
        original_func = getattr(module, function_name)
        results = []

        def wrapper(*args):
            results.append(original_func(*args))
            return results[-1]

        monkeypatch.setattr(module, function_name, wrapper)
        return results

    return spy
