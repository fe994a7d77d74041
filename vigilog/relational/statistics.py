"""Exact summary statistics of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.relational.columns import create_values_df, union_by_name
from vigilog.relational.ranking import add_running_total

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, casting the values to double."""
    double_cols = [F.col(name).cast("double").alias(name) for name in columns]
    return df.unpivot(list(keep), double_cols, "column_name", "value")


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the :func:`describe_groups` statistics for each of ``columns`` in a single scan."""
    return describe_groups(unpivot_numeric(df, columns), "column_name", columns).drop(
        "n_rows"
    )


def describe_groups(
    df: DataFrame, group_col: str, levels: Sequence[object]
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles of ``value``.

    Returns one row per group in ``levels``; ``n_rows`` counts its rows and ``n`` its non-null values.
    Spark's exact ``percentile`` would hold a group's values in one task. To avoid that, this
    computes value counts first and locates the quartiles with a distributed running total.
    """
    counts_df = df.groupBy(
        group_col, F.col("value").cast("double").alias("value")
    ).count()
    return describe_value_counts(counts_df, group_col, levels)


def describe_value_counts(
    counts_df: DataFrame, group_col: str, levels: Sequence[object]
) -> DataFrame:
    """Compute the :func:`describe_groups` statistics from a ``count`` per group and ``value``."""
    value, weight = F.col("value"), F.col("weight")
    zero_counts_df = create_values_df(
        counts_df.sparkSession, group_col, levels
    ).withColumn("count", F.lit(0))
    weighted_df = union_by_name(
        [counts_df.where(F.col(group_col).isin(*levels)), zero_counts_df]
    ).withColumn("weight", F.when(value.isNull(), 0).otherwise(F.col("count")))
    cumulative_df = add_running_total(weighted_df, [group_col], [value], weight)

    # Clamp the mean to [min, max] so a constant column has an exact mean and a stddev of 0.
    mean = F.try_divide(F.sum(value * weight), F.sum(weight))
    means_df = cumulative_df.groupBy(group_col).agg(
        F.least(F.greatest(mean, F.min(value)), F.max(value)).alias("mean"),
        F.sum(weight).alias("total"),
    )
    variance = F.try_divide(
        F.sum(weight * (value - F.col("mean")) ** 2), F.sum(weight) - 1
    )
    return (
        cumulative_df.join(
            F.broadcast(means_df), group_col, "left"
        )  # Safe to broadcast: one row per level.
        .groupBy(group_col)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(weight).alias("n"),
            F.max("mean").alias("mean"),
            F.sqrt(variance).alias("stddev"),
            F.min(value).alias("min_value"),
            *(
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def _interpolate_quantile(quantile: float) -> Column:
    position = (F.col("total") - 1) * quantile
    lower = F.min(F.when(F.col("running") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("running") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position % 1)
