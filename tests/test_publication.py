"""Tests for all-or-nothing report publication, wide crosstabs and cache invalidation."""

import shutil

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    get_file_mtimes,
    make_df,
    settings,
    to_sorted_tuples,
    write_tables,
)
from vigilog import cli
from vigilog.operators import crosstab
from vigilog.plans import reports
from vigilog.sources import files, fingerprints
from vigilog.sources.publication import (
    REPLACED_DIR,
    recover_interrupted_publish,
    publish,
)
from vigilog.sources.tables import load_or_compute, save, table_path
from vigilog.workspace import new_scratch_path, scratch_scope


def publish_run(spark, output_dir, run_id, after_write=lambda: None):
    def write(staging_dir):
        tables = {
            name: save(spark.range(run_id, run_id + 1), f"{staging_dir}/{name}")
            for name in ("a", "b/c")
        }
        after_write()
        return tables

    return publish(spark, str(output_dir), write)


def write_inputs(input_dir, log_records):
    ranges = [
        (0, 2**25 - 1, 1.0, 2.0, "Low", None),
        (2**25, 2**32 - 1, 3.0, 4.0, "High", None),
    ]
    data_dir = write_tables(input_dir, attack_log=log_records, ip_ranges=ranges)
    return table_path(data_dir, "attack_log"), table_path(data_dir, "ip_ranges")


def test_failed_write_or_move_preserves_published_tables(spark, tmp_path, monkeypatch):
    publish_run(spark, tmp_path, 1)
    mtimes_before = get_file_mtimes(tmp_path)
    original_move = files.move

    def fail(*_):
        raise OSError("disk full")

    def fail_on_last_move(spark, source, target):
        (fail if "_draft" in source and source.endswith("/b") else original_move)(
            spark, source, target
        )

    with pytest.raises(OSError):
        publish_run(spark, tmp_path, 2, fail)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(files, "move", fail_on_last_move)
        publish_run(spark, tmp_path, 3)
    assert get_file_mtimes(tmp_path) == mtimes_before

    assert [
        to_sorted_tuples(df) for df in publish_run(spark, tmp_path, 4).values()
    ] == [[(4,)]] * 2
    (backup_path,) = (tmp_path / REPLACED_DIR).glob("*/a")
    assert pq.read_table(backup_path).to_pylist() == [{"id": 1}]


def test_publish_interrupted_at_any_move_recovers_to_consistent_state(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    snapshots = []
    original_move = files.move

    def read_run_ids(snapshot):
        return [
            pq.read_table(snapshot / name)["id"][0].as_py() for name in ("a", "b/c")
        ]

    def snapshot_and_move(*args):
        snapshots.append(
            shutil.copytree(output_dir, tmp_path / f"killed {len(snapshots)}")
        )
        original_move(*args)

    publish_run(spark, output_dir, 1)
    with monkeypatch.context() as patched:
        patched.setattr(files, "move", snapshot_and_move)
        publish_run(spark, output_dir, 2)

    *api_snapshots, cli_snapshot, next_run_snapshot = snapshots
    recovered = [
        recover_interrupted_publish(spark, str(snapshot)) for snapshot in api_snapshots
    ]
    assert recovered == [[], ["a", "b"], ["a", "b"]]
    assert cli.main(["recover", "--output", str(cli_snapshot)]) == 0
    with pytest.raises(ZeroDivisionError):
        publish_run(spark, next_run_snapshot, 3, lambda: 1 / 0)
    assert [*map(read_run_ids, snapshots)] == [[1, 1], *[[2, 2]] * 4]
    for snapshot in snapshots[1:]:
        assert [*map(read_run_ids, (snapshot / REPLACED_DIR).iterdir())] == [[1, 1]]
        assert recover_interrupted_publish(spark, str(snapshot)) == []


def test_crosstab_exceeding_pivot_limit_is_split_into_sheets(
    spark, tmp_path, monkeypatch
):
    values = [
        "",
        "A",
        "a",
        "row_value",
        "x.y `z`",
        "日本",
        *(f"10.0.0.{n}" for n in range(40)),
    ]
    log_records = [
        {"row_id": n, "source_ip": value, "protocol": ["TCP", "UDP"][n % 2]}
        for n, value in enumerate(values)
    ]
    args = (spark, *write_inputs(tmp_path / "data", log_records), str(tmp_path / "out"))
    options = {"rows": "protocol", "columns": "source_ip", "sheet_columns": 20}
    with settings(spark, {"spark.sql.pivotMaxValues": 5}):
        reports.run_custom_report(*args, **options)

    sheets = [
        *map(pq.read_table, sorted((tmp_path / "out" / "crosstab_wide").iterdir()))
    ]
    assert [sheet.shape for sheet in sheets] == [(2, 21), (2, 21), (2, 7)]
    tcp_row = {
        k: v
        for sheet in sheets
        for k, v in sheet.sort_by("row_value").to_pylist()[0].items()
    }
    column_names = ["_", "A", "a_", "row_value_", *values[4:]]
    expected_pcts = {
        name: 100 / len(log_records) * (n % 2 == 0)
        for n, name in enumerate(column_names)
    }
    assert tcp_row == {"row_value": "TCP", **expected_pcts}

    mtimes_before = get_file_mtimes(tmp_path / "out")
    monkeypatch.setattr(crosstab, "as_matrix", None)
    with pytest.raises(TypeError):
        reports.run_custom_report(*args, **options)
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_large_sparse_crosstab_returns_only_nonzero_cells(spark):
    pairs_df = spark.range(100_000).selectExpr("id % 99998 AS a", "-(id % 99998) AS b")

    def build_cells(min_count):
        return crosstab.build_percent_crosstabs(
            pairs_df, {"pairs": ("a", "b")}, min_count
        ).drop("crosstab")

    assert build_cells(1).selectExpr("count(*)", "round(sum(pct), 6)").first() == (
        99_998,
        100,
    )
    assert to_sorted_tuples(build_cells(2)) == [
        ("0", "0", 2, 0.002),
        ("1", "-1", 2, 0.002),
    ]


def test_fingerprint_ignores_row_order_and_detects_content_changes(spark):
    def compute_digest(*rows):
        return fingerprints.fingerprint_tables(
            make_df(spark, "a string, `b.c` string", rows)
        )

    rows = [("x", None), ("y", "z")]
    variants = [rows, [], rows * 2, [(None, "x"), rows[1]], [("x", "z"), ("y", None)]]
    digests = [compute_digest(*variant) for variant in variants]
    assert (
        len(set(digests)) == len(variants)
        and compute_digest(*reversed(rows)) == digests[0]
    )


def test_cached_table_is_invalidated_when_fingerprint_changes(spark, tmp_path):
    def is_cache_hit(fingerprint):
        return load_or_compute(
            spark, str(tmp_path / "table"), lambda: spark.range(1), fingerprint
        )[1]

    input_fingerprints = [None, "a", "a", None, "b", "a"]
    assert [*map(is_cache_hit, input_fingerprints)] == [
        False,
        False,
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("check", ["files", "content"])
def test_same_size_log_change_recomputes_maps(spark, tmp_path, check):
    def run_and_get_mtimes(paths):
        reports.run_profile_report(spark, *paths, str(tmp_path / "out"), check)
        return get_file_mtimes(tmp_path / "out" / "ip_locations")

    record = {"row_id": 1, "source_ip": "1.0.0.1", "attack_type": "DDoS"}
    paths = write_inputs(tmp_path / "data", [record])
    assert run_and_get_mtimes(paths) == run_and_get_mtimes(paths)
    run_and_get_mtimes(
        write_inputs(tmp_path / "data", [record | {"source_ip": "9.0.0.1"}])
    )
    assert pq.read_table(tmp_path / "out" / "map_points")["lat"].to_pylist() == [3.0]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_table():
        path = new_scratch_path(spark, "test")
        save(spark.range(1), path)
        return path

    outer_path = write_scratch_table()
    with scratch_scope(spark):
        scoped_path = write_scratch_table()
    assert [
        files.exists(spark, path)
        for path in (outer_path, scoped_path, write_scratch_table())
    ] == [True, False, True]
