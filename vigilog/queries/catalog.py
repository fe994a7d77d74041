"""Catalog for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vigilog.queries import (
    addresses,
    ingestion,
    jobs,
    packets,
    places,
    predictions,
    profiling,
    streams,
    timeline,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    jobs,
    ingestion,
    profiling,
    places,
    addresses,
    traffic,
    packets,
    timeline,
    predictions,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def get_query_options(query: Query) -> dict[str, object]:
    """Return the optional parameters of a query and their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default != param.empty
    }
