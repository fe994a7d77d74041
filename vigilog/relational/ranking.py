"""Per-group ranking and running totals that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilog.workspace import materialize_summary


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Null keys form one group."""
    return top_k_per_group(df, key_cols, order_by, 1, "_rank").drop("_rank")


def add_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight`` per group, including the current row.

    Rows are range-partitioned into roughly equal partitions regardless of group size. They are
    checkpointed because the range boundaries are sampled and must be identical on every read.
    Each partition is summed independently, offset by the group's total in preceding partitions. At
    most one group carries over into a partition, so there are fewer offsets to broadcast than
    shuffle partitions. Group keys must not be null.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned_df = materialize_summary(partitioned_df)
    key_cols = [*group_cols, "_slice"]
    subtotal = F.col("subtotal")
    preceding_total = (
        F.sum(subtotal).over(Window.partitionBy(*group_cols).orderBy("_slice"))
        - subtotal
    )
    offsets_df = (
        partitioned_df.groupBy(*key_cols)
        .agg(F.sum(weight).alias("subtotal"))
        .select(*key_cols, preceding_total.alias("_offset"))
        .where(F.col("_offset") != 0)
    )
    running_window = (
        Window.partitionBy(*key_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(F.broadcast(offsets_df), key_cols, "left")
        .withColumn(
            "running",
            F.coalesce("_offset", F.lit(0)) + F.sum(weight).over(running_window),
        )
        .drop("_offset", "_slice")
    )


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Return ``count_col`` as a fraction of its group total.

    Intended for aggregated DataFrames with only a few rows per group.
    """
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))
