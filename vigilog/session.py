"""SparkSession creation and configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Codegen runs for many small stages, so share one class loader and enlarge the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` threads if given, else on spark-submit's master.

    Results do not depend on this configuration, so the library also works with your own session.
    """
    builder = SparkSession.builder.appName("vigilog").config(map=_DEFAULT_SPARK_CONF)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(
                "spark.sql.sources.parallelPartitionDiscovery.parallelism", local_cores
            )
            .config("spark.sql.files.openCostInBytes", "1m")
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def derive_session(
    spark: SparkSession, overrides: Mapping[str, object]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if defaults.get(key) != value:
            session.conf.set(key, value)
    return session
