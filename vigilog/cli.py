"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from vigilog.operators import correlogram, crosstab, flows, gazetteer
from vigilog.plans import ingest, reports, screening
from vigilog.plans.enrichment import STAGE_TABLES, EnrichmentPaths, run_enrichment
from vigilog.queries.catalog import Query, get_all_queries, get_query_options
from vigilog.queries.lookups import place_names, range_index
from vigilog.session import build_session
from vigilog.sources import files, log_csv, publication
from vigilog.sources.dumps import LAYOUTS
from vigilog.sources.tables import InputError, require_path, save
from vigilog.streaming.bursts import BurstStream
from vigilog.streaming.counts import (
    CountryPathStream,
    DailyCountStream,
    PacketAuditStream,
)
from vigilog.streaming.enrich import EnrichStream

Command = Callable[[SparkSession, argparse.Namespace], None]

# Maps each stream name to its job class and the lookups it loads from the data directory.
_STREAMS = {
    "enrich": (EnrichStream, [place_names, range_index]),
    "daily-counts": (DailyCountStream, []),
    "packet-audit": (PacketAuditStream, []),
    "country-paths": (CountryPathStream, [range_index]),
    "bursts": (BurstStream, []),
}


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Geocode the log, split its timestamp and audit its payloads."""
    run_enrichment(
        spark,
        EnrichmentPaths(args.log, args.places, args.regions, args.aliases),
        args.output,
        resume=args.resume,
        skip=args.skip,
        prefix=f"{args.country}.",
        max_population=args.max_population,
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save profiles, map points, crosstabs, flows, daily series and correlograms."""
    controls_df = reports.run_exploration_report(
        spark,
        args.log,
        args.ranges,
        args.output,
        attributes=args.attributes,
        top_countries=args.top_countries,
        max_lag=args.max_lag,
    )
    controls_df.show(truncate=False)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a crosstab of your choice, the country flow, the daily series and its correlograms."""
    report = reports.run_custom_report(
        spark,
        args.log,
        args.ranges,
        args.output,
        rows=args.crosstab[0],
        columns=args.crosstab[1],
        top_countries=args.top_countries,
        max_lag=args.max_lag,
        sheet_columns=args.sheet_columns,
    )
    report.tables.get("crosstab_wide", report.tables["crosstab"]).show(truncate=False)
    print(f"{report.n_malformed} malformed records were set aside")


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile and recode the log, and build map layers using the location cache."""
    layers_df = reports.run_profile_report(
        spark, args.log, args.ranges, args.output, args.check_cache
    )
    layers_df.show(truncate=False)


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish publishing reports after an interrupted publish."""
    require_path(spark, args.output)
    published = publication.recover_interrupted_publish(spark, args.output)
    print(
        f"published {', '.join(published)}"
        if published
        else "nothing was left half published"
    )


def _scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Scan the payloads against a table of signature rules."""
    summary_df = screening.run_signature_scan(
        spark, args.log, args.rules, args.output, args.decode
    )
    summary_df.orderBy("n_records", ascending=False).show(truncate=False)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest CSV log files or a gazetteer dump into a typed table."""
    if args.kind == "log":
        max_bytes = args.max_record_bytes
        result = ingest.ingest_log(
            spark, args.source, args.output, max_record_bytes=max_bytes
        )
    else:
        result = ingest.ingest_dump(spark, args.source, args.output, args.kind)
    print(
        f"accepted {result.accepted.count()}, quarantined {result.quarantine.count()}"
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from Parquet files arriving in a landing directory."""
    job_class, lookups = _STREAMS[args.job]
    if lookups and args.data is None:
        raise InputError(f"the {args.job} stream needs --data for its lookup tables")
    job = job_class(
        spark, args.output, *(lookup(spark, args.data) for lookup in lookups)
    )
    job.run(args.landing, args.interval)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query against a data directory."""
    if args.output is not None and files.exists(spark, args.output):
        raise InputError(f"{args.output} already exists")
    query = get_all_queries()[args.name]
    settings = args.set + [f"tables={args.tables}"] * (args.tables is not None)
    result_df = query(
        spark,
        args.data,
        **dict(_parse_query_option(query, setting) for setting in settings),
    )
    if args.output is None:
        result_df.show(truncate=60)
    else:
        save(result_df, args.output)


def _parse_query_option(query: Query, setting: str) -> tuple[str, object]:
    """Parse a ``name=value`` query option, inferring its type from the parameter's default."""
    name, _, value = setting.partition("=")
    defaults = get_query_options(query)
    if name not in defaults:
        flag = "--tables" if name == "tables" else name
        raise InputError(f"{query.__name__} does not take {flag}")
    converters = {int: int, float: float, tuple: lambda text: text.split(",")}
    try:
        return name, converters.get(type(defaults[name]), str)(value)
    except ValueError as error:
        raise InputError(f"{name} must be a number, not {value!r}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vigilog", description="Analyse attack logs on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    enrich_parser = add_command(
        "enrich", _enrich, "log", "places", "regions", "aliases", "output"
    )
    enrich_parser.add_argument(
        "--resume", action="store_true", help="continue a stopped run"
    )
    enrich_parser.add_argument(
        "--skip", type=int, nargs="+", choices=STAGE_TABLES, default=[]
    )
    enrich_parser.add_argument("--country", default=gazetteer.HOME_PREFIX.rstrip("."))
    enrich_parser.add_argument(
        "--max-population", type=int, default=gazetteer.MAX_CITY_POPULATION
    )

    explore_parser = add_command("explore", _explore, "log", "ranges", "output")
    report_parser = add_command("report", _report, "log", "ranges", "output")
    report_parser.add_argument(
        "--crosstab", nargs=2, required=True, metavar=("ROWS", "COLUMNS")
    )
    report_parser.add_argument(
        "--sheet-columns", type=int, default=crosstab.SHEET_COLUMNS
    )
    for subparser in (explore_parser, report_parser):
        subparser.add_argument("--top-countries", type=int, default=flows.TOP_COUNTRIES)
        subparser.add_argument("--max-lag", type=int, default=correlogram.MAX_LAG)
    explore_parser.add_argument(
        "--attributes",
        nargs="+",
        choices=flows.FLOW_ATTRIBUTES,
        default=flows.FLOW_ATTRIBUTES,
        metavar="NAME",
        help="stages of the attribute flow, from: %(choices)s",
    )

    profile_parser = add_command("profile", _profile, "log", "ranges", "output")
    profile_parser.add_argument(
        "--check-cache", choices=reports.CACHE_VALIDATION_MODES, default="none"
    )
    add_command("recover", _recover, "output")

    scan_parser = add_command("scan", _scan, "log", "rules", "output")
    scan_parser.add_argument(
        "--decode", action="store_true", help="unwrap encoded payloads first"
    )

    ingest_parser = add_command("ingest", _ingest, "source", "output")
    ingest_parser.add_argument("kind", choices=["log", *LAYOUTS])
    ingest_parser.add_argument(
        "--max-record-bytes", type=int, default=log_csv.MAX_RECORD_BYTES
    )

    stream_parser = add_command("stream", _stream, "landing", "output")
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--data", metavar="PATH", help="data folder with the lookup tables"
    )
    stream_parser.add_argument(
        "--interval", help='keep running, such as every "5 minutes"'
    )

    query_parser = add_command("query", _query, "data")
    query_parser.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--output", metavar="PATH", help="a new path at which to save the result"
    )
    query_parser.add_argument(
        "--tables", metavar="PATH", help="where the query keeps what it saves"
    )
    query_parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="options, as `list` shows them",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
            if get_query_options(query):
                print(f"{'':32}options: {', '.join(get_query_options(query))}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vigilog").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.local)
    try:
        args.run(spark, args)
    except (InputError, ingest.DataCheckError) as error:
        print(f"vigilog: {error}", file=sys.stderr)
        return 1
    return 0
