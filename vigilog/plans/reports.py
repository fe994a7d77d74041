"""Report jobs. Each job writes one Parquet table per report to its output folder.

A job publishes its reports together once all are written, so a failed run changes none of them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.operators import (
    correlogram,
    crosstab,
    features,
    flows,
    maps,
    profile,
    series,
)
from vigilog.operators.geoip import RangeIndex
from vigilog.plans.inputs import JobInputs
from vigilog.relational.columns import create_values_df, union_by_name, total
from vigilog.schemas import LOG_HEADERS
from vigilog.sources import fingerprints
from vigilog.sources.files import join_path
from vigilog.sources.publication import publish
from vigilog.sources.tables import load_or_compute, save
from vigilog.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

# Ways to validate cached address locations against the inputs before reusing them.
CACHE_VALIDATION_MODES = ("none", "files", "content")

_LOCATIONS_TABLE = "ip_locations"
_LOCATION_INPUT_COLUMNS = ("row_id", "source_ip", "destination_ip", "attack_type")
_WIDE_CROSSTAB_TABLE = "crosstab_wide"
_SHEETS_PER_BATCH = 64

# A section computes a group of related reports, keyed by name.
ReportSection = Callable[[], Mapping[str, DataFrame]]

# The control total column of each exploration report, used to reconcile copies of the report.
CONTROL_COLUMNS = {
    "describe_numeric": "n",
    "null_profile": "n_null",
    "category_shares": "n",
    "time_histogram": "n",
    "numeric_histograms": "n",
    "map_points": "lat",
    "crosstab_percent": "n",
    "country_flow_links": "n",
    "attribute_flow_links": "n",
    "daily_counts": "malware",
    "daily_acf": "acf",
    "daily_pacf": "pacf",
}


def _run_sections(
    spark: SparkSession, sections: Sequence[ReportSection]
) -> dict[str, DataFrame]:
    results = run_concurrently(spark, dict(enumerate(sections)))
    return {
        name: report for reports in results.values() for name, report in reports.items()
    }


def _save_sections(
    spark: SparkSession, sections: Sequence[ReportSection], output: str
) -> dict[str, DataFrame]:
    def save_section(section: ReportSection) -> dict[str, DataFrame]:
        reports = section().items()
        writes = {
            name: partial(save, report, join_path(output, name))
            for name, report in reports
        }
        return run_concurrently(spark, writes)

    return _run_sections(
        spark, [partial(save_section, section) for section in sections]
    )


def _open_inputs(
    spark: SparkSession,
    log_path: str,
    ranges_path: str,
    output: str,
    log_columns: Sequence[str] = tuple(LOG_HEADERS),
) -> JobInputs:
    """Open the job inputs without staging account names from raw files; no report needs them."""
    paths = {"log": log_path, "ranges": ranges_path}
    return JobInputs(
        spark, paths, join_path(output, "ingested"), log_columns, anonymous=True
    )


def _build_country_flow_reports(
    located: DataFrame, top_countries: int
) -> dict[str, DataFrame]:
    flow = flows.CountryFlow(located, top_countries)
    return {"country_flow_nodes": flow.nodes(), "country_flow_links": flow.links()}


def _build_attribute_flow_reports(
    located: DataFrame, attributes: Sequence[str], top_countries: int
) -> dict[str, DataFrame]:
    flow = flows.AttributeFlow(located, attributes, top_countries)
    return {"attribute_flow_nodes": flow.nodes(), "attribute_flow_links": flow.links()}


def _build_daily_reports(
    daily: series.DailySeries, max_lag: int
) -> dict[str, DataFrame]:
    correlations = materialize(
        correlogram.compute_correlogram(daily.for_types(), max_lag)
    )
    return {
        "daily_counts": series.daily_counts(daily),
        "daily_acf": correlogram.select_acf(correlations),
        "daily_pacf": correlogram.select_pacf(correlations),
    }


def get_or_compute_locations(
    log: DataFrame, ranges: DataFrame, output: str, fingerprint: str | None = None
) -> tuple[DataFrame, bool]:
    """Return the location table in ``output`` and whether it was reused from an earlier run.

    Without a ``fingerprint`` of the inputs, any complete table is reused, even if it is stale.
    """
    locations, cache_hit = load_or_compute(
        log.sparkSession,
        join_path(output, _LOCATIONS_TABLE),
        lambda: maps.locate_endpoints(log, RangeIndex(ranges)),
        fingerprint,
    )
    logger.info("address locations %s", "reused" if cache_hit else "computed")
    return locations, cache_hit


def compute_location_fingerprint(log: DataFrame, ranges: DataFrame) -> str:
    """Return a digest of only the values that :func:`get_or_compute_locations` depends on."""
    return fingerprints.fingerprint_tables(log.select(*_LOCATION_INPUT_COLUMNS), ranges)


def run_profile_report(
    spark: SparkSession,
    log_path: str,
    ranges_path: str,
    output: str,
    check: str = "none",
) -> DataFrame:
    """Profile and recode the log, build maps from the location cache and return the map layers.

    The profiles always reflect the current log; only the maps use the cache. ``check`` controls
    cache invalidation: ``files`` invalidates it when an input file's name, size or timestamp
    changes, and ``content`` when a value it depends on changes, which requires scanning those
    columns.
    """
    if check not in CACHE_VALIDATION_MODES:
        raise ValueError(
            f"check must be one of {CACHE_VALIDATION_MODES}, not {check!r}"
        )
    # Fingerprint the files before opening them, so a file arriving in between counts as a change.
    files_digest = (
        fingerprints.fingerprint_files(spark, log_path, ranges_path)
        if check == "files"
        else None
    )
    inputs = _open_inputs(spark, log_path, ranges_path, output)
    log = inputs.table("log")
    ranges = inputs.table("ranges")

    def build_map_reports() -> dict[str, DataFrame]:
        fingerprint = (
            compute_location_fingerprint(log, ranges)
            if check == "content"
            else files_digest
        )
        locations, cache_hit = get_or_compute_locations(
            log, ranges, output, fingerprint
        )
        if cache_hit and not fingerprint and locations.count() != log.count():
            logger.warning(
                "the maps show an earlier log; check the cache to renew them"
            )
        return {
            "map_points": maps.map_points(locations),
            "map_layers": maps.map_layers(locations),
        }

    sections = [
        build_map_reports,
        lambda: profile.build_value_profiles(log),
        lambda: profile.build_time_profiles(profile.summarize_hourly(log)),
        lambda: {"recode_log": features.recode(log)},
    ]
    return publish(spark, output, partial(_save_sections, spark, sections))[
        "map_layers"
    ]


def run_exploration_report(
    spark: SparkSession,
    log_path: str,
    ranges_path: str,
    output: str,
    *,
    attributes: Sequence[str] = flows.FLOW_ATTRIBUTES,
    top_countries: int = flows.TOP_COUNTRIES,
    max_lag: int = correlogram.MAX_LAG,
) -> DataFrame:
    """Save profiles, map points, crosstabs, both flows, the daily series and its correlograms.

    The log is scanned three times: for value counts, for hourly counts, and to geolocate its
    addresses into the ``features`` table. No output contains account names.
    Returns the row count and control total of each saved report in ``CONTROL_COLUMNS``.
    """
    flows.validate_attributes(attributes)
    inputs = _open_inputs(spark, log_path, ranges_path, output)
    log = inputs.table("log")

    def save_feature_reports(staging_dir: str) -> dict[str, DataFrame]:
        located = features.build_feature_table(log, RangeIndex(inputs.table("ranges")))
        located = save(
            located.drop("payload", "device_info"), join_path(output, "features")
        )
        sections = [
            lambda: _build_attribute_flow_reports(located, attributes, top_countries),
            lambda: _build_country_flow_reports(located, top_countries),
            lambda: {"map_points": maps.map_points(located)},
            lambda: {"crosstab_percent": crosstab.build_percent_crosstabs(located)},
        ]
        return _save_sections(spark, sections, staging_dir)

    def save_time_reports(staging_dir: str) -> dict[str, DataFrame]:
        hourly_summary = profile.summarize_hourly(log)
        sections = [
            lambda: _build_daily_reports(
                series.DailySeries.of_hours(hourly_summary), max_lag
            ),
            lambda: profile.build_time_profiles(hourly_summary),
        ]
        return _save_sections(spark, sections, staging_dir)

    def save_value_reports(staging_dir: str) -> dict[str, DataFrame]:
        return _save_sections(
            spark, [lambda: profile.build_value_profiles(log)], staging_dir
        )

    def save_reports(staging_dir: str) -> dict[str, DataFrame]:
        writers = (save_feature_reports, save_time_reports, save_value_reports)
        return _run_sections(
            spark, [partial(writer, staging_dir) for writer in writers]
        )

    saved = publish(spark, output, save_reports)
    control_values = (
        saved[name]
        .select(F.lit(name), F.lit(1), F.abs(column))
        .toDF("report", "row", "value")
        for name, column in CONTROL_COLUMNS.items()
    )
    empty_report_placeholders = create_values_df(spark, "report", CONTROL_COLUMNS)
    return (
        union_by_name([*control_values, empty_report_placeholders])
        .groupBy("report")
        .agg(F.count("row").alias("n_rows"), total("value").alias("control_total"))
    )


@dataclass(frozen=True)
class CustomReport:
    """The saved reports by name, and the number of malformed records rejected from raw files."""

    tables: dict[str, DataFrame]
    n_malformed: int

    def side_by_side(self) -> DataFrame:
        """Union the crosstab, the flow links and both correlograms into one long-format table."""
        lag = F.col("lag_days").cast("string")
        null_measure = F.lit(None).cast("double")
        projections = {
            "crosstab": ("crosstab", "row_value", "col_value", "n", "pct"),
            "flow": (
                "country_flow_links",
                "source_label",
                "target_label",
                "n",
                null_measure,
            ),
            "acf": ("daily_acf", "attack_type", lag, "n_days", "acf"),
            "pacf": ("daily_pacf", "attack_type", lag, "n_days", "pacf"),
        }
        output_columns = ("report", "row_value", "col_value", "n", "measure")
        return union_by_name(
            self.tables[table].select(F.lit(report), *columns).toDF(*output_columns)
            for report, (table, *columns) in projections.items()
        )


def run_custom_report(
    spark: SparkSession,
    log_path: str,
    ranges_path: str,
    output: str,
    *,
    rows: str,
    columns: str,
    top_countries: int = flows.TOP_COUNTRIES,
    max_lag: int = correlogram.MAX_LAG,
    sheet_columns: int = crosstab.SHEET_COLUMNS,
) -> CustomReport:
    """Save a crosstab of any two feature columns, the country flow and the daily reports.

    The log is a table, a plain or compressed CSV file, or a folder of such files. Every run reads
    the full log and overwrites every report. The crosstab is saved in long format and, as
    ``crosstab_wide``, pivoted on ``columns``. With more than ``sheet_columns`` values, the wide
    format is a folder of tables ``sheet-00001``, ``sheet-00002`` and so on. No output contains
    account names. The input folder may be empty, or contain only files with a missing column.
    """
    inputs = _open_inputs(spark, log_path, ranges_path, output, log_columns=())
    log = inputs.table("log")
    index = RangeIndex(inputs.table("ranges"))
    located = features.build_feature_subset(
        log, index, [rows, columns, *flows.COUNTRY_PATH]
    )

    sections = [
        lambda: _build_country_flow_reports(located, top_countries),
        lambda: _build_daily_reports(series.DailySeries.of(log), max_lag),
    ]

    def save_reports(staging_dir: str) -> dict[str, DataFrame]:
        save_crosstab = partial(
            _save_crosstab, located, rows, columns, sheet_columns, staging_dir
        )
        return _run_sections(
            spark,
            [save_crosstab, partial(_save_sections, spark, sections, staging_dir)],
        )

    return CustomReport(publish(spark, output, save_reports), inputs.n_malformed["log"])


def _save_crosstab(
    located: DataFrame, rows: str, columns: str, sheet_columns: int, folder: str
) -> dict[str, DataFrame]:
    """Save the crosstab in long and wide formats. Return the long table and first wide sheet."""
    cells = materialize(
        crosstab.build_percent_crosstabs(located, {"chosen": (rows, columns)})
    )
    cells = save(
        cells.drop("crosstab").orderBy("col_value"), join_path(folder, "crosstab")
    )

    def save_sheet(name: str, headers: list[str]) -> DataFrame:
        return save(crosstab.as_matrix(cells, headers), join_path(folder, name))

    numbered_sheets = enumerate(crosstab.iter_column_pages(cells, sheet_columns), 1)
    first_sheet = {}
    while sheets := dict(islice(numbered_sheets, _SHEETS_PER_BATCH)):
        names = (
            [_WIDE_CROSSTAB_TABLE]
            if list(sheets) == [1]
            else [f"{_WIDE_CROSSTAB_TABLE}/sheet-{n:05}" for n in sheets]
        )
        writes = {
            name: partial(save_sheet, name, headers)
            for name, headers in zip(names, sheets.values())
        }
        saved = run_concurrently(located.sparkSession, writes)
        first_sheet = first_sheet or {names[0]: saved[names[0]]}
    return {"crosstab": cells, **first_sheet}
