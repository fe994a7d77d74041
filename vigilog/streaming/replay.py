"""Backfill a streaming job by replaying a stored log in arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.schemas import ATTACK_LOG
from vigilog.sources import files
from vigilog.sources.files import join_path
from vigilog.sources.tables import save
from vigilog.streaming.job import StreamJob
from vigilog.workspace import run_concurrently, new_scratch_path


def split_into_batches(
    log_df: DataFrame, n_batches: int, key: str = "row_id"
) -> list[DataFrame]:
    """Split ``log_df`` into roughly equal batches covering consecutive ranges of ``key``."""
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    boundaries = log_df.agg(F.percentile_approx(key, quantiles, 100)).first()[0] or []
    batches, remaining_df = [], log_df
    for boundary in boundaries[:-1]:
        batches.append(remaining_df.where(F.col(key) <= boundary))
        remaining_df = log_df.where(F.col(key) > boundary)
    return [*batches, remaining_df]


def replay(log_df: DataFrame, job: StreamJob, n_batches: int = 3) -> DataFrame:
    """Replay ``log_df`` in batches through a new landing directory and return the job's result.

    The job runs once per batch, stopping and resuming from its checkpoints between batches.
    """
    spark = job.spark
    staging_dir = new_scratch_path(job.spark, "replay")
    raw_df = log_df.withColumn("ts", F.col("ts").cast("string")).select(
        *ATTACK_LOG.names
    )
    write_actions = {
        f"part-{i}": partial(save, batch_df, join_path(staging_dir, f"part-{i}"))
        for i, batch_df in enumerate(split_into_batches(raw_df, n_batches))
    }
    for name in run_concurrently(spark, write_actions):
        files.move(
            spark, join_path(staging_dir, name), join_path(staging_dir, "landing", name)
        )
        job.run(join_path(staging_dir, "landing"))
    return job.result()
