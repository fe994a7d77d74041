"""Test the enrichment job's outputs, input validation, stage skipping and resume logic."""

import csv
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_matches_sql,
    executed_plans,
    get_file_mtimes,
    make_df,
    run_sql,
    settings,
    to_sorted_tuples,
)
from vigilog import schemas
from vigilog.plans import enrichment
from vigilog.plans.enrichment import EnrichmentPaths, run_enrichment
from vigilog.plans.ingest import IngestionResult
from vigilog.queries import jobs_sql, packets_sql, places_sql
from vigilog.queries.lookups import place_names
from vigilog.relational.lookup import BROADCAST_BYTES_CONF, LookupTable
from vigilog.sources.tables import InputError, load


@pytest.fixture
def paths(tiny_dir):
    return EnrichmentPaths.in_folder(tiny_dir)


def test_rerun_overwrites_all_outputs_and_reports_metrics(
    spark, tiny_dir, paths, tmp_path
):
    run_enrichment(spark, paths, str(tmp_path), max_population=10)
    run = run_enrichment(spark, paths, str(tmp_path))

    reference_queries = {
        "gazetteer": places_sql.BUILD_GAZETTEER,
        "geocoded": places_sql.GEOCODE_LOG,
        "unresolved": f"FROM ({places_sql.GEOCODE_LOG}) WHERE geo_lat IS NULL",
        "log_stage_2": jobs_sql.ENRICH_LOG,
        "log_stage_3": jobs_sql.ENRICH_LOG,
        "payload_audit": packets_sql.PAYLOAD_AUDIT,
    }
    outputs = {
        name: spark.read.parquet(str(tmp_path / name)) for name in reference_queries
    }
    for name, query in reference_queries.items():
        assert_matches_sql(outputs[name], query, tiny_dir)

    _, populations = run_sql(
        f"SELECT population FROM '{tmp_path}/gazetteer/*.parquet'", tiny_dir
    )
    assert populations == sorted(populations, reverse=True)
    assert run.computed == (1, 2, 3)
    assert run.figures["kept"] == outputs["gazetteer"].count()
    assert (
        run.figures["pct_missing"]
        == 100 * outputs["unresolved"].count() / outputs["geocoded"].count()
    )
    assert (
        run.figures["n_invalid"]
        == outputs["payload_audit"].where("NOT valid_headers").count()
    )
    assert (
        run.figures["n_filler"] == outputs["payload_audit"].where("is_filler").count()
    )


def test_resume_runs_only_incomplete_stages(spark, tiny_dir, paths, tmp_path):
    run_enrichment(spark, paths, str(tmp_path), skip=[3])
    (tmp_path / "log_stage_2" / "_SUCCESS").unlink()
    stage_1_mtimes = get_file_mtimes(tmp_path / "log_stage_1")

    resumed_run = run_enrichment(spark, paths, str(tmp_path), resume=True)
    assert resumed_run.computed == (2, 3)
    assert get_file_mtimes(tmp_path / "log_stage_1") == stage_1_mtimes
    assert_matches_sql(resumed_run.table, jobs_sql.ENRICH_LOG, tiny_dir)

    final_mtimes = get_file_mtimes(tmp_path)
    assert run_enrichment(spark, paths, str(tmp_path), resume=True).computed == ()
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_resume_ignores_stale_outputs_from_earlier_run(
    spark, paths, tmp_path, monkeypatch
):
    def raise_interrupt(log_df):
        raise KeyboardInterrupt

    run_enrichment(spark, paths, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(enrichment.features, "split_datetime", raise_interrupt)
        run_enrichment(spark, paths, str(tmp_path), max_population=0)

    resumed_run = run_enrichment(spark, paths, str(tmp_path), resume=True)
    assert resumed_run.computed == (2, 3)
    assert resumed_run.table.dropna(subset="geo_lat").isEmpty()


@pytest.mark.parametrize("skipped_meanwhile", [None, [2, 3]])
def test_downstream_stages_are_recomputed_after_skipped_stage_runs(
    spark, tiny_dir, paths, tmp_path, skipped_meanwhile
):
    run_enrichment(spark, paths, str(tmp_path), skip=[1])
    if skipped_meanwhile:
        run_enrichment(spark, paths, str(tmp_path), resume=True, skip=skipped_meanwhile)
    resumed_run = run_enrichment(spark, paths, str(tmp_path), resume=True)
    assert resumed_run.computed == ((2, 3) if skipped_meanwhile else (1, 2, 3))
    assert_matches_sql(resumed_run.table, jobs_sql.ENRICH_LOG, tiny_dir)


def test_skipped_stage_passes_input_through_unless_output_exists(
    spark, tiny_dir, paths, tmp_path
):
    noop_run = run_enrichment(spark, paths, str(tmp_path), skip=[1, 2, 3])
    assert noop_run.computed == ()
    assert noop_run.table.schema == load(spark, tiny_dir, "attack_log").schema

    datetime_run = run_enrichment(spark, paths, str(tmp_path), skip=[1, 3])
    assert datetime_run.computed == (2,) and "geo_lat" not in datetime_run.table.columns

    audit_run = run_enrichment(spark, paths, str(tmp_path), skip=[1, 2])
    assert audit_run.computed == (3,) and "event_clock" in audit_run.table.columns


def test_invalid_inputs_fail_before_any_write(spark, tiny_dir, paths, tmp_path):
    load(spark, tiny_dir, "attack_log").drop("payload").write.parquet(
        str(tmp_path / "narrow")
    )
    (tmp_path / "narrow.csv").write_text("Timestamp,Protocol\nPayload Data,TCP\n")
    for overrides, message in (
        ({"aliases": str(tmp_path / "absent.txt")}, "not found"),
        ({"log": str(tmp_path / "narrow")}, "payload"),
        ({"log": str(tmp_path / "narrow.csv")}, "Payload Data"),
        ({"places": paths.regions}, "population"),
    ):
        with pytest.raises(InputError, match=message):
            run_enrichment(spark, replace(paths, **overrides), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_job_runs_from_raw_files(spark, tmp_path):
    place_fields = [
        "7",
        "NA",
        "",
        "",
        "19.5",
        "72.25",
        *[""] * 4,
        "07",
        *[""] * 3,
        "900",
        *[""] * 4,
    ]
    (tmp_path / "places.txt").write_text("\t".join(place_fields) + "\nbroken line\n")
    (tmp_path / "regions.txt").write_text("IN.07\tWest\tWest\t1\n")
    (tmp_path / "aliases.txt").write_text('1\t7\ten\t"Old\t\t\t\t1\t\t\n')
    with open(tmp_path / "log.csv", "w", newline="") as log_file:
        csv.writer(log_file).writerows(
            [
                [
                    "Geo-location Data",
                    "Timestamp",
                    "Payload Data",
                    "Packet Length",
                    "Packet Type",
                    "Protocol",
                ],
                ['"Old, West', "2023-05-06 07:08:09", "a\r\nb", "50", "Data", "UDP"],
            ]
        )
    filenames = ("log.csv", "places.txt", "regions.txt", "aliases.txt")
    paths = EnrichmentPaths(*(str(tmp_path / name) for name in filenames))
    output_dir = tmp_path / "out"

    run = run_enrichment(spark, paths, str(output_dir))
    assert to_sorted_tuples(run.table, "geo_lat", "geo_lon", "event_clock") == [
        (19.5, 72.25, "07:08:09")
    ]
    assert run.figures["n_valid"] == 1
    assert to_sorted_tuples(
        spark.read.parquet(str(output_dir / "gazetteer")), "name", "state"
    ) == [("NA", "West")]
    quarantine_df = IngestionResult.read(
        spark, str(output_dir / "ingested" / "places")
    ).quarantine
    assert to_sorted_tuples(quarantine_df) == [("too_few_fields", "broken line")]

    (output_dir / "geocoded" / "_SUCCESS").unlink()
    ingested_mtimes = get_file_mtimes(output_dir / "ingested")
    assert run_enrichment(spark, paths, str(output_dir), resume=True).computed == (
        1,
        2,
        3,
    )
    assert get_file_mtimes(output_dir / "ingested") == ingested_mtimes


def test_every_packet_is_saved_as_valid_or_invalid(spark, awkward_dir, tmp_path):
    log_df = load(spark, awkward_dir, "attack_log")
    result = enrichment.save_packet_split(log_df, str(tmp_path))
    valid_ids = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "valid_packets")), "row_id"
    )
    invalid_ids = to_sorted_tuples(result.table, "row_id")
    assert sorted(valid_ids + invalid_ids) == sorted(to_sorted_tuples(log_df, "row_id"))
    assert result.figures == {"n_valid": len(valid_ids), "n_invalid": len(invalid_ids)}


def test_resume_with_large_name_lookup_does_not_shuffle_payloads(
    spark, tiny_dir, paths, tmp_path
):
    low_broadcast_conf = {
        BROADCAST_BYTES_CONF: place_names(spark, tiny_dir).n_bytes - 1
    }
    with settings(spark, low_broadcast_conf), executed_plans(spark) as plans:
        run_enrichment(spark, paths, str(tmp_path), skip=[2, 3])
        resumed_run = run_enrichment(spark, paths, str(tmp_path), resume=True)
    plan_nodes = [node for plan in plans for node in plan.split("\n\n")]
    shuffles = [node for node in plan_nodes if ") Exchange\n" in node]
    assert shuffles and not any("payload#" in node for node in shuffles)
    assert resumed_run.computed == (2, 3)
    assert_matches_sql(resumed_run.table, jobs_sql.ENRICH_LOG, tiny_dir)


def test_log_cities_are_aggregated_once_regardless_of_cardinality(
    spark, tiny_dir, paths, tmp_path
):
    with settings(spark, {BROADCAST_BYTES_CONF: 1000}), executed_plans(spark) as plans:
        run = run_enrichment(spark, paths, str(tmp_path))
    log_scan_plans = [plan for plan in plans if "attack_log.parquet" in plan]
    assert ["Aggregate" in plan for plan in log_scan_plans] == [True, False]
    assert "Union" in log_scan_plans[-1]
    assert_matches_sql(run.table, jobs_sql.ENRICH_LOG, tiny_dir)


def test_places_are_cleaned_once_and_not_rescanned_for_size(spark, paths, tmp_path):
    with executed_plans(spark) as plans:
        run_enrichment(spark, paths, str(tmp_path), skip=[2, 3])
        run_enrichment(spark, paths, str(tmp_path), resume=True)
    places_scan_plans = [plan for plan in plans if "places.parquet" in plan]
    assert sum("hashpartitioning" in plan for plan in places_scan_plans) == 1
    assert not any("rangepartitioning" in plan for plan in places_scan_plans)
    assert sum(str(tmp_path / "gazetteer") in plan for plan in plans) == 1


def test_gazetteer_metrics_match_separately_computed_values(spark, any_dir, tmp_path):
    places_df = load(spark, any_dir, "places")
    regions_df = load(spark, any_dir, "admin_regions")
    result = enrichment.save_gazetteer(places_df, regions_df, str(tmp_path))
    assert result.figures == dict(
        run_sql(places_sql.GAZETTEER_CLEANING_AUDIT, any_dir)[1]
    )
    assert (
        result.n_bytes
        == LookupTable.measured(result.table.drop("name", "admin1_code")).n_bytes
    )


@pytest.mark.parametrize(
    ("cap", "kept", "duplicate", "above_cap"), [(9, 2, 2, 0), (0, 0, 0, 4)]
)
def test_gazetteer_metrics_count_duplicate_and_unnamed_places(
    spark, tmp_path, cap, kept, duplicate, above_cap
):
    rows = [
        (1, "Xan", "01", 5),
        (1, "Xan", "01", 5),
        (2, None, None, 7),
        (3, None, None, 6),
    ]
    rows += [(4, "Yor", "01", None), (5, "Yor", "01", 0), (6, None, None, 0)]
    places_df = make_df(
        spark, schemas.PLACES, [(i, name, 0.0, 0.0, *rest) for i, name, *rest in rows]
    )
    regions_df = make_df(spark, schemas.ADMIN_REGIONS, [("IN.01", "West", "West", 91)])
    result = enrichment.save_gazetteer(
        places_df, regions_df, str(tmp_path), max_population=cap
    )
    assert to_sorted_tuples(result.table, "geonameid") == [(1,), (2,)][:kept]
    assert result.figures == {
        "zero_without_state": 1,
        "zero_with_state": 1,
        "above_cap": above_cap,
        "null_population": 1,
        "duplicate": duplicate,
        "kept": kept,
    }


def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tiny_dir, paths, tmp_path
):
    def get_codecs(stage):
        tables = enrichment.STAGE_TABLES[stage]
        footers = [
            pq.read_metadata(p)
            for t in tables
            for p in (tmp_path / t).glob("*.parquet")
        ]
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    run_enrichment(spark, paths, str(tmp_path))
    assert get_codecs(1) == get_codecs(2) == get_codecs(3) == {"ZSTD"}

    (tmp_path / "log_stage_2" / "_SUCCESS").unlink()
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        resumed_run = run_enrichment(spark, paths, str(tmp_path), resume=True)
    assert get_codecs(1) == {"ZSTD"} and get_codecs(2) == get_codecs(3) == {"SNAPPY"}
    assert_matches_sql(resumed_run.table, jobs_sql.ENRICH_LOG, tiny_dir)
