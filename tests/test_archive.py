"""Test restoring archived log files. All file contents are synthetic."""

from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df
from vigilog.schemas import LOG_FILES
from vigilog.sources import archive, log_csv


def make_log_files_df(spark, n_files):
    rows = [(n, f"{n}.csv", f"Source Port\n{n:04}") for n in range(n_files)]
    return make_df(spark, LOG_FILES, rows)


@contextmanager
def counted_tasks(spark):
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id)):
        task_counts += [
            tracker.getStageInfo(stage_id).numTasks for stage_id in job.stageIds
        ]


@pytest.mark.parametrize(
    ("bound", "value"), [("FILES_PER_WRITER", 2), ("BYTES_PER_WRITER", 32)]
)
def test_restore_parallelism_scales_with_archive_size(
    spark, tmp_path, monkeypatch, bound, value
):
    monkeypatch.setattr(archive, bound, value, raising=False)
    archive.restore_log_files(make_log_files_df(spark, 40), str(tmp_path / "files"))
    part_files = list(tmp_path.rglob("part-*"))
    partition_ids = {path.name.split("-")[1] for path in part_files}
    assert len(partition_ids) > spark.sparkContext.defaultParallelism
    contents = {path.parent.name: path.read_text() for path in part_files}
    assert contents == {f"file_id={n}": f"Source Port\n{n:04}\n" for n in range(40)}


def test_restored_files_are_listed_once_in_batches(spark, tmp_path):
    restore_dir = str(tmp_path / "files")
    archive.restore_log_files(make_log_files_df(spark, 200), restore_dir)
    with counted_tasks(spark) as task_counts:
        assert log_csv.find_missing_headers(spark, restore_dir, []) == set()
        records_df = log_csv.read_records(spark, restore_dir)
    assert len(task_counts) == 1 and task_counts[0] <= 50
    actual = records_df.select(
        archive.extract_file_id(F.col("file_path")), "record"
    ).collect()
    assert sorted(map(tuple, actual)) == [(n, f"{n:04}") for n in range(200)]
