"""Encoders that map categorical values to numbers or labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST_REGISTERED_PORT = 49151


def equals_flag(column: Column, value: object) -> Column:
    """Return 1 if ``column`` equals ``value`` and 0 otherwise, using null-safe equality."""
    return column.eqNullSafe(value).cast("int")


def ephemeral_flag(port: Column, last_registered: int = LAST_REGISTERED_PORT) -> Column:
    """Return 1 for a port above the registered range and 0 otherwise, including for null."""
    return F.when(port > last_registered, 1).otherwise(0)


def one_hot_encode(col_name: str, suffixes: Mapping[str, str]) -> list[Column]:
    """Return a ``<col_name>_<suffix>`` indicator column for each category in ``suffixes``.

    Unknown categories and nulls are encoded as all zeros.
    """
    column = F.col(col_name)
    return [
        equals_flag(column, value).alias(f"{col_name}_{suffix}")
        for value, suffix in suffixes.items()
    ]


def encode_marker(column: Column, marker: str) -> Column:
    """Encode null as 0 and ``marker`` as 1. Other values become null to flag them as unknown."""
    return F.when(column.isNull(), 0).when(column == marker, 1)


def map_values(column: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up ``column`` in a small ``mapping``, using ``default`` for unmapped or null values."""
    case_expr = F.when(F.lit(False), default)
    for value, mapped_value in mapping.items():
        case_expr = case_expr.when(column == value, mapped_value)
    return case_expr.otherwise(default)
