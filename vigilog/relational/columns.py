"""Helpers for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_columns(
    rows: DataFrame, replacements: Mapping[str, Sequence[Column | str]]
) -> DataFrame:
    """Replace each named column with a list of columns in a single projection.

    Supports renaming, recoding, dropping (an empty list) and inserting (a list that includes the
    original name). An existing column referenced by name in a list is moved to that position.
    """
    missing_cols = sorted(set(replacements) - set(rows.columns))
    if missing_cols:
        raise ValueError(f"no such columns: {', '.join(missing_cols)}")
    moved_cols = {
        item
        for items in replacements.values()
        for item in items
        if isinstance(item, str)
    }
    projection = (
        replacements.get(name, [] if name in moved_cols else [name])
        for name in rows.columns
    )
    return rows.select(*(column for columns in projection for column in columns))


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that explodes each row into one row per variant.

    Each variant maps output column names to values.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Append expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown copies a projected expression into the filter once per reference. Spark
    cannot push the filter below a generator, so these columns are produced by one.
    """
    return rows.select("*", explode_variants([columns]))


def create_values_df(
    spark: SparkSession, col_name: str, values: Iterable[object]
) -> DataFrame:
    """Create a small single-column DataFrame, used to include empty groups in a report."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(col_name)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
