"""Main enrichment pipeline: geocode the log, split its timestamps and audit its payloads.

Each of the three stages writes the log and any stage-specific tables to the output directory:

1. ``log_stage_1``, ``gazetteer``, ``geocoded``, ``unresolved``
2. ``log_stage_2``
3. ``log_stage_3``, ``payload_audit``
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigilog.operators import features, gazetteer, geocode, payloads
from vigilog.plans.inputs import JobInputs
from vigilog.relational.lookup import LookupTable
from vigilog.sources import files
from vigilog.sources.files import join_path
from vigilog.sources.tables import get_completion_time, is_complete, save, table_path
from vigilog.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

STAGE_TABLES = {
    1: ("log_stage_1", "gazetteer", "geocoded", "unresolved"),
    2: ("log_stage_2",),
    3: ("log_stage_3", "payload_audit"),
}
_START_MARKER = "_RUN_STARTED"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_REQUIRED_COLUMNS = (
    "ts",
    "geo_location",
    "payload",
    "packet_length",
    "packet_type",
    "protocol",
)


@dataclass(frozen=True)
class EnrichmentPaths:
    """Input paths. Each is a Parquet table or a raw text file, directory or glob pattern."""

    log: str
    places: str
    regions: str
    aliases: str

    @classmethod
    def in_folder(cls, data_dir: str) -> EnrichmentPaths:
        """Return the standard table paths under ``data_dir``."""
        names = ("attack_log", "places", "admin_regions", "alternate_names")
        return cls(*(table_path(data_dir, name) for name in names))


@dataclass(frozen=True)
class SavedTable:
    """A table read back from storage, with its logged metrics."""

    table: DataFrame
    figures: dict[str, float | None]


@dataclass(frozen=True)
class SavedGazetteer(SavedTable):
    """The gazetteer, with its checkpointed ``cities`` and their size (``gazetteer.place_bytes``)."""

    cities: DataFrame
    n_bytes: int


@dataclass(frozen=True)
class EnrichmentRun(SavedTable):
    """The final enriched log, with the stage numbers computed in this run."""

    computed: tuple[int, ...]


def save_gazetteer(
    places: DataFrame,
    regions: DataFrame,
    output_dir: str,
    prefix: str = gazetteer.HOME_PREFIX,
    max_population: int = gazetteer.MAX_CITY_POPULATION,
) -> SavedGazetteer:
    """Save the cleaned places by descending population and log how many each rule dropped.

    Cleaning, counting and size estimation share one pass. The result is materialized because
    sorting scans its input twice.
    """
    places_with_state = gazetteer.attach_state(places, regions, prefix)
    cleaned = gazetteer.clean_places(places_with_state, max_population)
    observation = Observation()
    metric_exprs = F.count("*").alias("n_cities"), gazetteer.place_bytes(cleaned).alias(
        "n_bytes"
    )
    cities = materialize(cleaned.observe(observation, *metric_exprs))
    sorted_cities = cities.orderBy(*gazetteer.population_desc_order())
    audit = gazetteer.audit_place_cleaning(
        places_with_state, max_population, observation.get["n_cities"]
    )
    actions = {
        "table": lambda: _save_compressed(
            sorted_cities, join_path(output_dir, "gazetteer")
        ),
        "figures": lambda: dict(audit.collect()),
    }
    results = run_concurrently(places.sparkSession, actions)
    saved = SavedGazetteer(**results, cities=cities, n_bytes=observation.get["n_bytes"])
    logger.info("places by outcome: %s", saved.figures)
    return saved


def _save_compressed(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` with Zstandard compression unless the session configures a codec.

    The job writes every payload four times, and Spark's default codec makes a log nearly 50%
    larger.
    """
    return save(df, path, compression=df.sparkSession.conf.get(_CODEC_SETTING, "zstd"))


def _save_with_metrics(
    df: DataFrame, path: str, metrics: Mapping[str, Column]
) -> SavedTable:
    """Save ``df`` and collect the aggregates in ``metrics`` during the write."""
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in metrics.items())
    return SavedTable(
        _save_compressed(df.observe(observation, *metric_exprs), path), observation.get
    )


def save_geocoded(geocoded_df: DataFrame, output_dir: str) -> SavedTable:
    """Save a geocoded log's coordinates and unresolved records, and log coverage metrics."""
    coordinates = geocoded_df.select(
        "row_id",
        "geo_lat",
        "geo_lon",
        "geo_location",
        F.col("geo_location").alias("city_state"),
    )
    n_records = F.count("*")
    n_missing = F.count_if(F.col("geo_lat").isNull())
    coverage = {
        "n_records": n_records,
        "n_missing": n_missing,
        "pct_missing": F.try_divide(100 * n_missing, n_records),
    }
    saved = _save_with_metrics(coordinates, join_path(output_dir, "geocoded"), coverage)
    _save_compressed(
        geocode.unresolved(saved.table), join_path(output_dir, "unresolved")
    )
    logger.info("geocoding coverage: %s", saved.figures)
    return saved


def save_payload_audit(log_df: DataFrame, output_dir: str) -> SavedTable:
    """Save the audit table and log its valid, invalid and filler counts."""
    path = join_path(output_dir, "payload_audit")
    saved = _save_with_metrics(
        payloads.build_audit_table(log_df), path, payloads.audit_aggregates()
    )
    logger.info("payload audit: %s", saved.figures)
    return saved


def save_packet_split(log_df: DataFrame, output_dir: str) -> SavedTable:
    """Save ``valid_packets`` and ``invalid_packets``, log their counts and return the latter."""
    valid_df, invalid_df = payloads.split_packets(log_df)
    writes = {
        "n_valid": lambda: save(valid_df, join_path(output_dir, "valid_packets")),
        "n_invalid": lambda: save(invalid_df, join_path(output_dir, "invalid_packets")),
    }
    saved = run_concurrently(log_df.sparkSession, writes)
    metrics = {name: packets.count() for name, packets in saved.items()}
    logger.info("packets: %s", metrics)
    return SavedTable(saved["n_invalid"], metrics)


def run_enrichment(
    spark: SparkSession,
    paths: EnrichmentPaths,
    output_dir: str,
    *,
    resume: bool = False,
    skip: Collection[int] = (),
    prefix: str = gazetteer.HOME_PREFIX,
    max_population: int = gazetteer.MAX_CITY_POPULATION,
) -> EnrichmentRun:
    """Run the three stages. Nothing is written unless all inputs are present and well-formed.

    Args:
        resume: Resume the last run in ``output_dir``, reusing completed stages that are up to
            date with their input. If false, every stage is recomputed.
        skip: Stages to skip. Their saved output is reused if it is complete; otherwise their
            input is passed through unchanged.
        prefix: Region code prefix of the home country.
        max_population: Maximum population for a place to count as a city.
    """
    if not set(skip) <= set(STAGE_TABLES):
        raise ValueError(f"stages to skip must be among {list(STAGE_TABLES)}")
    inputs = JobInputs(
        spark, asdict(paths), join_path(output_dir, "ingested"), _REQUIRED_COLUMNS
    )
    start_time = _get_run_start_time(spark, output_dir, resume)
    reuse_since = start_time if resume else None

    def run_geocode_stage(log_df: DataFrame) -> SavedTable:
        places, regions, aliases = (
            inputs.table(kind, reuse_since) for kind in ("places", "regions", "aliases")
        )
        saved_gazetteer = save_gazetteer(
            places, regions, output_dir, prefix, max_population
        )
        geocoded = _save_with_coordinates(log_df, saved_gazetteer, aliases, output_dir)
        return SavedTable(geocoded.table, saved_gazetteer.figures | geocoded.figures)

    stage_runners = {
        1: run_geocode_stage,
        2: lambda df: _save_with_split_time(df, output_dir),
        3: lambda df: _save_with_audit(df, output_dir),
    }

    log_df, computed_stages, metrics, input_time = None, [], {}, reuse_since
    for stage, tables in STAGE_TABLES.items():
        # Output older than its input is stale. Skipped stages accept output of any age.
        since, stage_log_path = 0 if stage in skip else input_time, join_path(
            output_dir, f"log_stage_{stage}"
        )
        if since is not None and all(
            is_complete(spark, join_path(output_dir, t), since) for t in tables
        ):
            logger.info("stage %d: reusing the saved output", stage)
            log_df = spark.read.parquet(stage_log_path)
            input_time = (
                max(start_time, get_completion_time(spark, stage_log_path))
                if resume
                else None
            )
            continue
        if log_df is None:
            log_df = inputs.table("log", reuse_since)
        if stage in skip:
            logger.info("stage %d: skipped", stage)
            continue

        logger.info("stage %d: computing", stage)
        result = stage_runners[stage](log_df)
        log_df, input_time = result.table, None
        metrics.update(result.figures)
        computed_stages.append(stage)
    return EnrichmentRun(log_df, metrics, tuple(computed_stages))


def _get_run_start_time(spark: SparkSession, output_dir: str, resume: bool) -> int:
    """Return the run's start time, reset unless resuming. Older tables are from a previous run."""
    marker_path = join_path(output_dir, _START_MARKER)
    if not resume:
        files.touch(spark, marker_path)
    return files.get_modification_time(spark, marker_path) or 0


def _save_with_coordinates(
    log_df: DataFrame,
    saved_gazetteer: SavedGazetteer,
    aliases: DataFrame,
    output_dir: str,
) -> SavedTable:
    name_lookup = LookupTable.stored(
        gazetteer.build_name_lookup(
            saved_gazetteer.cities, aliases, saved_gazetteer.n_bytes
        )
    )
    geocoded_df = _save_compressed(
        geocode.geocode(log_df, name_lookup), join_path(output_dir, "log_stage_1")
    )
    return SavedTable(geocoded_df, save_geocoded(geocoded_df, output_dir).figures)


def _save_with_split_time(log_df: DataFrame, output_dir: str) -> SavedTable:
    return SavedTable(
        _save_compressed(
            features.split_datetime(log_df), join_path(output_dir, "log_stage_2")
        ),
        {},
    )


def _save_with_audit(log_df: DataFrame, output_dir: str) -> SavedTable:
    writes = {
        "table": lambda: _save_compressed(log_df, join_path(output_dir, "log_stage_3")),
        "figures": lambda: save_payload_audit(log_df, output_dir).figures,
    }
    return SavedTable(**run_concurrently(log_df.sparkSession, writes))
