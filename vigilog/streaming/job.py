"""Base class for streaming jobs: source setup, checkpoint locations and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vigilog.schemas import ATTACK_LOG
from vigilog.session import derive_session
from vigilog.sources.files import join_path
from vigilog.sources.tables import require_path

MAX_BYTES_PER_BATCH = 256 * 2**30


class StreamJob(ABC):
    """A streaming job that incrementally updates the tables under ``output``.

    It resumes from checkpoints in ``<output>/progress``. Its tables are versioned by the batch IDs
    recorded there, so checkpoints and tables must be retained or deleted together.
    """

    # Override for jobs with little state. Each state partition writes files in every batch, and a
    # cluster's default shuffle partition count can be in the thousands.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers for ``stream_df``, keyed by name.

        Select the needed columns before ``foreachBatch``; Spark cannot prune them from inside it.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def start(
        self, landing_path: str, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start reading ``landing_path`` every ``interval``, or with ``availableNow`` if unset."""
        spark = self.spark
        require_path(spark, landing_path)
        if self.state_partitions is not None:
            spark = derive_session(
                spark, {"spark.sql.shuffle.partitions": self.state_partitions}
            )
        stream_df = (
            spark.readStream.schema(ATTACK_LOG)
            .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
            .parquet(landing_path, recursiveFileLookup=True)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=join_path(self.output, "progress", name)
            )
            for name, writer in self.writers(stream_df).items()
        ]

    def run(self, landing_path: str, interval: str | None = None) -> None:
        """:meth:`start` the job and await termination. If any query fails, all are stopped."""
        active_queries = self.start(landing_path, interval)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=5)
                ]
        finally:
            for query in active_queries:
                query.stop()
