"""Shared storage for intermediate results, and concurrent execution of independent Spark actions.

Intermediate results are stored under ``spark.checkpoint.dir``, which every executor can access, so
they survive executor loss.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vigilog.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_MAX_CONCURRENT_ACTIONS = 6
_folder_lock = threading.Lock()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary directory, which is deleted when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="vigilog-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return files.join_path(
        _scratch_scope.get() or get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, clean up the scratch tables that this thread created inside the block.

    Results that depend on those tables must be saved or collected before the block exits.
    """
    with files.temporary_folder(spark, get_shared_dir(spark), "scope") as scope_dir:
        token = _scratch_scope.set(scope_dir)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, for reuse or to truncate a long lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_summary(rows: DataFrame) -> DataFrame:
    """:func:`materialize` an aggregate shared by several reports.

    If adaptive execution produced a single partition, ``coalesce(1)`` exposes that to the planner.
    This avoids further shuffles, each of which would cost more than processing so few rows.
    """
    materialized_df = materialize(rows)
    return (
        materialized_df.coalesce(1)
        if get_num_partitions(materialized_df) == 1
        else materialized_df
    )


def get_num_partitions(materialized_df: DataFrame) -> int:
    """Return the partition count of a materialized DataFrame without triggering a job."""
    return materialized_df.rdd.getNumPartitions()


def repartition_for_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition materialized ``rows`` by ``key`` if at least half the cores would sit idle."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, key)
        if 2 * get_num_partitions(rows) <= n_cores
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent actions concurrently so that their short final stages overlap."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
