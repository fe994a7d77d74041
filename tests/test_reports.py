"""Tests for the output written by the report jobs and the CLI."""

import gzip

import pytest

from tests.helpers import assert_matches_sql, get_file_mtimes, to_sorted_tuples
from vigilog import cli
from vigilog.plans import reports
from vigilog.queries import (
    addresses_sql,
    profiling_sql,
    streams_sql,
    timeline_sql,
    traffic_sql,
)
from vigilog.schemas import LOG_HEADERS
from vigilog.sources.tables import InputError, load, table_path


def _get_input_paths(data_dir):
    return table_path(data_dir, "attack_log"), table_path(data_dir, "ip_ranges")


def _assert_saved_reports_match_sql(spark, output_dir, report_names, data_dir):
    modules = (profiling_sql, addresses_sql, traffic_sql, timeline_sql)
    sql_by_name = {
        name: value for module in modules for name, value in vars(module).items()
    }
    for name in report_names:
        assert_matches_sql(
            spark.read.parquet(str(output_dir / name)),
            sql_by_name[name.upper()],
            data_dir,
        )


def test_exploration_saves_all_reports_without_usernames(spark, awkward_dir, tmp_path):
    reports.run_exploration_report(spark, *_get_input_paths(awkward_dir), str(tmp_path))
    report_names = [
        *reports.CONTROL_COLUMNS,
        "country_flow_nodes",
        "attribute_flow_nodes",
    ]
    _assert_saved_reports_match_sql(spark, tmp_path, report_names, awkward_dir)
    for table_dir in tmp_path.iterdir():
        assert "secret_user" not in repr(spark.read.parquet(str(table_dir)).collect())


def test_profile_rerun_reuses_cached_locations(spark, tiny_dir, tmp_path):
    first_result = to_sorted_tuples(
        reports.run_profile_report(spark, *_get_input_paths(tiny_dir), str(tmp_path))
    )
    mtimes_before = get_file_mtimes(tmp_path / "ip_locations")
    assert (
        to_sorted_tuples(
            reports.run_profile_report(
                spark, *_get_input_paths(tiny_dir), str(tmp_path)
            )
        )
        == first_result
    )
    assert get_file_mtimes(tmp_path / "ip_locations") == mtimes_before

    report_names = """describe_numeric null_profile time_range time_histogram numeric_histograms map_points
        category_shares recode_log"""
    _assert_saved_reports_match_sql(spark, tmp_path, report_names.split(), tiny_dir)


def _write_csv_log(path, days):
    """Write a synthetic CSV log with one record for each of ``days`` and one malformed line."""
    defaults = dict(
        user_info="secret_user", attack_type="DDoS", protocol="TCP", severity="Low"
    )
    records = [{**defaults, "ts": f"2023-01-{day:02} 12:00:00"} for day in days]
    lines = [
        ",".join(record.get(name, "") for name in LOG_HEADERS) for record in records
    ]
    content = "\n".join(
        [",".join(LOG_HEADERS.values()), *lines, "secret_user,cut"]
    ).encode()
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def test_profile_rerun_ingests_new_files_and_reuses_cached_locations(
    spark, tiny_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    args = (spark, str(landing_dir), table_path(tiny_dir, "ip_ranges"), str(output_dir))
    _write_csv_log(landing_dir / "first.csv", range(1, 4))
    reports.run_profile_report(*args)
    mtimes_before = get_file_mtimes(output_dir / "ip_locations")
    _write_csv_log(landing_dir / "second.csv.gz", range(4, 9))
    reports.run_profile_report(*args)

    assert get_file_mtimes(output_dir / "ip_locations") == mtimes_before
    assert spark.read.parquet(str(output_dir / "time_range")).first().n_timed == 8
    assert spark.read.parquet(str(output_dir / "recode_log")).count() == 8
    staged = repr(
        spark.read.parquet(str(output_dir / "ingested" / "log" / "records")).collect()
    )
    assert "secret_user" not in staged
    assert "user_info" not in repr(
        spark.read.parquet(str(output_dir / "null_profile")).collect()
    )


def test_cli_report_reads_compressed_file(spark, tiny_dir, tmp_path, capsys):
    _write_csv_log(tmp_path / "log.csv.gz", [1, 2, 2, *range(3, 20)])
    input_args = [
        "--log",
        str(tmp_path / "log.csv.gz"),
        "--ranges",
        table_path(tiny_dir, "ip_ranges"),
    ]
    options = "--crosstab protocol severity --top-countries 2 --max-lag 3".split()
    assert (
        cli.main(["report", *input_args, "--output", str(tmp_path / "out"), *options])
        == 0
    )
    assert "1 malformed records" in capsys.readouterr().out
    wide_df = spark.read.parquet(str(tmp_path / "out" / "crosstab_wide"))
    assert wide_df.first().asDict() == {"row_value": "TCP", "-1": 100.0}
    lags = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out" / "daily_pacf")), "lag_days"
    )
    assert set(lags) == {(0,), (1,), (2,), (3,)}


@pytest.mark.parametrize(
    ("command", "n_rows"),
    [
        ("country_flow_nodes k=2", 9),
        ("attribute_flow_nodes k=2 attributes=source_country", None),
        ("daily_acf max_lag=4", 15),
        ("feature_crosstab rows=protocol_tcp columns=severity", 6),
    ],
)
def test_cli_passes_options_to_queries(spark, tiny_dir, tmp_path, command, n_rows):
    (name, *options), output_dir = command.split(), str(tmp_path / "out")
    assert (
        cli.main(
            [
                "query",
                name,
                "--data",
                tiny_dir,
                "--output",
                output_dir,
                "--set",
                *options,
            ]
        )
        == 0
    )
    result_df = spark.read.parquet(output_dir)
    assert (
        result_df.count() == n_rows
        or result_df.where("stage <> 'attack_type'").count() == 3
    )
    assert cli.main(["query", name, "--data", tiny_dir, "--set", "k=many"]) == 1


def test_partially_written_location_table_is_recomputed(spark, tiny_dir, tmp_path):
    log_df = load(spark, tiny_dir, "attack_log")
    ranges_df = load(spark, tiny_dir, "ip_ranges")
    reports.get_or_compute_locations(log_df.limit(3), ranges_df, str(tmp_path))
    (tmp_path / "ip_locations" / "_SUCCESS").unlink()
    locations_df, reused = reports.get_or_compute_locations(
        log_df, ranges_df, str(tmp_path)
    )
    assert not reused and locations_df.count() == log_df.count()


@pytest.mark.parametrize(
    "job", [reports.run_exploration_report, reports.run_profile_report]
)
def test_report_fails_on_missing_column(spark, tiny_dir, tmp_path, job):
    load(spark, tiny_dir, "attack_log").drop("severity").write.parquet(
        str(tmp_path / "log")
    )
    with pytest.raises(InputError, match="severity"):
        job(
            spark,
            str(tmp_path / "log"),
            table_path(tiny_dir, "ip_ranges"),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_cli_lists_queries_and_saves_results(spark, tiny_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "null_profile" in capsys.readouterr().out
    output_dir = str(tmp_path / "null_profile")
    assert (
        cli.main(["query", "null_profile", "--data", tiny_dir, "--output", output_dir])
        == 0
    )
    assert (
        cli.main(["query", "time_range", "--data", tiny_dir, "--output", output_dir])
        == 1
    )
    _assert_saved_reports_match_sql(spark, tmp_path, ["null_profile"], tiny_dir)


def test_cli_resumes_merge_from_existing_tables(spark, tiny_dir, tmp_path, capsys):
    dir_args = ["--data", tiny_dir, "--tables", str(tmp_path)]
    for _ in range(2):
        assert cli.main(["query", "refresh_address_locations", *dir_args]) == 0
    latest_df = spark.read.parquet(str(tmp_path / "addresses" / "step=2"))
    assert set(to_sorted_tuples(latest_df, "change_kind")) == {("same",)}

    assert cli.main(["query", "time_range", *dir_args]) == 1
    assert "does not take --tables" in capsys.readouterr().err


def test_cli_stream_processes_available_files(spark, tiny_dir, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    load(spark, tiny_dir, "attack_log").write.parquet(landing_dir)
    assert (
        cli.main(
            ["stream", "daily-counts", "--landing", landing_dir, "--output", output_dir]
        )
        == 0
    )
    counts_df = spark.read.parquet(f"{output_dir}/daily_counts/step=0")
    assert_matches_sql(counts_df, streams_sql.STREAM_DAILY_COUNTS, tiny_dir)


def test_cli_prints_error_for_missing_input(spark, tmp_path, capsys):
    args = ["--source", str(tmp_path / "absent.csv"), "--output", str(tmp_path / "out")]
    assert cli.main(["ingest", "log", *args]) == 1
    assert "input not found" in capsys.readouterr().err
