"""Load job inputs from Parquet tables or raw text files."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from vigilog import schemas
from vigilog.plans.ingest import IngestionResult, ingest_dump, ingest_log, is_ingested
from vigilog.sources import dumps, files, log_csv
from vigilog.sources.files import join_path
from vigilog.sources.tables import InputError, read_table, require_path

logger = logging.getLogger(__name__)

_PARQUET_MAGIC = b"PAR1"
_SCHEMAS = {
    "log": [schemas.ATTACK_LOG, schemas.INGESTED_LOG],
    "ranges": [schemas.IP_RANGES],
    "rules": [schemas.SIGNATURE_RULES],
    **{kind: [layout.schema] for kind, layout in dumps.LAYOUTS.items()},
}


def is_raw_text(spark: SparkSession, path: str) -> bool:
    """Return whether a file, directory or glob holds plain or compressed text, not Parquet."""
    require_path(spark, path)
    return files.read_leading_bytes(spark, path, len(_PARQUET_MAGIC)) != _PARQUET_MAGIC


class JobInputs:
    """A job's inputs by kind: ``log``, ``places``, ``regions``, ``aliases``, ``ranges``, ``rules``.

    The constructor validates all inputs without writing anything. Raw files are ingested into
    ``<staging_dir>/<kind>`` on first access, with account names redacted if ``anonymous`` is set.
    After ingestion, ``n_malformed`` holds the number of quarantined records for each kind.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        staging_dir: str,
        log_columns: Collection[str] = tuple(schemas.LOG_HEADERS),
        anonymous: bool = False,
    ) -> None:
        self._spark = spark
        self._paths = paths
        self._staging = staging_dir
        self._anonymous = anonymous
        self._tables: dict[str, DataFrame] = {}
        self.n_malformed = dict.fromkeys(paths, 0)
        for kind, path in paths.items():
            if not is_raw_text(spark, path):
                self._tables[kind] = read_table(spark, path, *_SCHEMAS[kind])
            elif kind == "log":
                _require_headers(spark, path, log_columns)
            elif kind not in dumps.LAYOUTS:
                raise InputError(f"{path} is not a Parquet table")

    def table(self, kind: str, reuse_since: int | None = None) -> DataFrame:
        """Return an input table, reusing any ingestion completed at or after ``reuse_since``."""
        if kind not in self._tables:
            ingested = self._ingest(kind, reuse_since)
            self._tables[kind] = ingested.accepted
            self.n_malformed[kind] = ingested.quarantine.count()
            logger.info(
                "%s: %d malformed records set aside", kind, self.n_malformed[kind]
            )
        return self._tables[kind]

    def _ingest(self, kind: str, reuse_since: int | None) -> IngestionResult:
        spark = self._spark
        source_path = self._paths[kind]
        output_dir = join_path(self._staging, kind)
        if reuse_since is not None and is_ingested(spark, output_dir, reuse_since):
            return IngestionResult.read(spark, output_dir)
        if kind == "log":
            return ingest_log(spark, source_path, output_dir, self._anonymous)
        return ingest_dump(spark, source_path, output_dir, kind)


def _require_headers(spark: SparkSession, path: str, columns: Collection[str]) -> None:
    """Raise if a required column is missing from every file.

    Individual collectors may omit a column, but one missing from all files would be entirely null.
    """
    missing_headers = log_csv.find_missing_headers(
        spark, path, [schemas.LOG_HEADERS[name] for name in columns]
    )
    if missing_headers:
        raise InputError(
            f"no file in {path} has the columns {', '.join(sorted(missing_headers))}"
        )
