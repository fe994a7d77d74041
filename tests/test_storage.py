"""Tests for versioned tables, partitioned exports, place merges and the shared directory."""

from types import SimpleNamespace

import pytest

from tests.helpers import make_df, make_attack_log, get_physical_plan, to_sorted_tuples
from vigilog import workspace
from vigilog.plans import ingest, updates
from vigilog.sources.tables import InputError, load
from vigilog.sources.versioned import AppendTable, SnapshotTable


def _make_key_count_df(spark, *rows):
    return make_df(spark, "key string, n long", rows)


def test_uncommitted_steps_are_ignored_and_committed_steps_are_immutable(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(InputError):
        table.read()
    table.write(_make_key_count_df(spark, ("a", 1)), 9)
    table.write(_make_key_count_df(spark, ("lost", 2)), 10)
    (tmp_path / "step=10" / "_SUCCESS").unlink()
    assert to_sorted_tuples(table.read()) == [("a", 1)]

    table.write(_make_key_count_df(spark, ("b", 2)), 10)
    table.write(_make_key_count_df(spark, ("repeated", 3)), 10)
    assert table.steps() == [9, 10]
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_upsert_matches_null_keys_and_retains_old_versions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.upsert(_make_key_count_df(spark, ("a", 1), (None, 1)), ["key"], 0)
    table.upsert(_make_key_count_df(spark, ("b", 2), (None, 2)), ["key"], 1)
    assert to_sorted_tuples(table.read()) == [(None, 2), ("a", 1), ("b", 2)]
    assert to_sorted_tuples(table.read(through=0)) == [(None, 1), ("a", 1)]


def test_place_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    original_df = load(spark, awkward_dir, "places")
    lines_df = load(spark, awkward_dir, "dump_lines").where("dump = 'places'")
    table = SnapshotTable(spark, str(tmp_path / "places"))
    quarantine_path = str(tmp_path / "quarantine")
    table.write(original_df, 0)
    merged_rows = to_sorted_tuples(
        updates.merge_place_updates(table, lines_df, quarantine_path)
    )

    (tmp_path / "places" / "step=1" / "_SUCCESS").unlink()
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(original_df)
    assert (
        to_sorted_tuples(updates.merge_place_updates(table, lines_df, quarantine_path))
        == merged_rows
    )

    rerun_rows = to_sorted_tuples(
        updates.merge_place_updates(table, lines_df, quarantine_path)
    )
    assert rerun_rows == [(*row[:-1], "unchanged") for row in merged_rows]
    reasons = {
        reason
        for (reason,) in to_sorted_tuples(spark.read.parquet(quarantine_path), "reason")
    }
    assert reasons == {
        "too_few_fields",
        "too_many_fields",
        "no_geonameid",
        "no_name_or_position",
    }


def test_export_writes_one_partition_per_distinct_attack_type(spark, tmp_path):
    attack_types = [
        "Malware",
        "malware",
        "Malware ",
        "",
        None,
        "01",
        "1",
        "a/b=c",
        "ア" * 400,
        "none",
    ]
    log_df = make_attack_log(
        spark, [{"attack_type": name, "user_info": "someone"} for name in attack_types]
    )
    ingest.export_by_class(
        make_attack_log(spark, [{"attack_type": "Gone"}]), str(tmp_path)
    )
    export_df = ingest.export_by_class(log_df, str(tmp_path))

    assert len({path.name.lower() for path in tmp_path.glob("type_folder=*")}) == len(
        attack_types
    )
    assert "user_info" not in export_df.columns
    for row_id, name in enumerate(attack_types, 1):
        assert to_sorted_tuples(
            ingest.read_class_partition(export_df, name), "row_id", "attack_type"
        ) == [(row_id, name)]
    assert (
        "= Malware_"
        in get_physical_plan(ingest.read_class_partition(export_df, "Malware")).split(
            "PartitionFilters"
        )[1]
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (workspace.new_scratch_path(spark, "trial") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
