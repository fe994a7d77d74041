"""Strict conversion of text fields to their declared types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from vigilog.functions.times import parse_timestamp
from vigilog.schemas import DOUBLE, INT, LONG, TIMESTAMP_NTZ, STRING

# A plain cast would also accept "1d", "0x1p3", "NaN" and "Infinity".
_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if malformed, out of range or non-finite."""
    if data_type == STRING:
        return text
    if data_type == TIMESTAMP_NTZ:
        return parse_timestamp(text)
    if data_type in (INT, LONG):
        return F.when(text.rlike(_INTEGER), text.try_cast(data_type))
    if data_type == DOUBLE:
        number = text.try_cast(data_type)
        return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)
    raise TypeError(f"no rule to read text as {data_type.simpleString()}")
