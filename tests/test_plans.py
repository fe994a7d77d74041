"""Tests for scans, shuffles and Python UDF execution in the physical plans."""

import re

import pytest

from tests.helpers import executed_plans, get_physical_plan
from vigilog.queries import addresses, jobs, packets, places, profiling, traffic


def _get_final_plan(df):
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        traffic.feature_table,
        addresses.claimed_location_distance,
        addresses.map_points,
        places.geocode_cascade,
        packets.device_fields,
        packets.payload_language,
    ],
)
def test_enrichment_avoids_shuffles_and_python_udfs(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert not re.search(r"\bExchange |NestedLoop|Cartesian|Python", plan)


def test_large_range_table_is_scanned_once_and_uses_equi_join(
    spark, tiny_dir, without_broadcasts
):
    plan = get_physical_plan(addresses.geolocate_ip_roles(spark, tiny_dir))
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
    assert len(re.findall("FileScan.*ip_ranges", plan)) == 1


def test_ip_role_joins_reuse_one_broadcast(spark, tiny_dir):
    assert (
        _get_final_plan(addresses.geolocate_ip_roles(spark, tiny_dir)).count(
            "ReusedExchange"
        )
        == 2
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (addresses.map_density_grid, ["source_ip", "destination_ip", "attack_type"]),
        (places.geocode_coverage, ["geo_location"]),
        (profiling.time_histogram, ["ts"]),
        (packets.payload_audit_summary, ["protocol", "packet_length", "payload"]),
    ],
)
def test_reports_scan_log_once_with_column_pruning(spark, tiny_dir, query, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\].*attack_log",
        _get_final_plan(query(spark, tiny_dir)),
    )
    assert [re.findall(r"(\w+)#", scan) for scan in scans] == [columns]


@pytest.mark.parametrize(
    "query", [profiling.distinct_counts, traffic.attribute_class_association]
)
def test_reused_aggregate_is_computed_once(spark, tiny_dir, query):
    assert (
        len(re.findall("FileScan.*attack_log", _get_final_plan(query(spark, tiny_dir))))
        == 1
    )


def test_entropy_udf_is_evaluated_once_per_payload(spark, tiny_dir):
    assert (
        get_physical_plan(packets.payload_entropy(spark, tiny_dir)).count(
            "_entropy_of_batch"
        )
        == 1
    )


def test_payloads_are_shuffled_once_for_a_large_range_table(
    spark, tiny_dir, without_broadcasts
):
    plan = get_physical_plan(traffic.feature_table(spark, tiny_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\].*attack_log", plan)
    assert ["payload" in scan for scan in scans] == [True, False]
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


@pytest.mark.parametrize(
    ("query", "n_passes"),
    [
        (jobs.enrich_log, 1),
        (traffic.attribute_flow_links, 1),
        (jobs.attack_exploration_report, 3),
        (jobs.profile_and_map_report, 4),
    ],
)
def test_jobs_avoid_redundant_log_scans(spark, tiny_dir, query, n_passes):
    with executed_plans(spark) as plans:
        query(spark, tiny_dir).collect()
    assert sum("attack_log.parquet" in plan for plan in plans) == n_passes
