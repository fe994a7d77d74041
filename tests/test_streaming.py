"""Tests for streaming jobs with replayed batches, late records and varying batch boundaries."""

import random
from datetime import datetime, timedelta

import pytest

from tests.helpers import assert_matches_sql, make_attack_log, to_sorted_tuples
from vigilog.operators.bursts import burst_targets, find_source_bursts
from vigilog.queries import packets_sql, streams_sql
from vigilog.queries.lookups import place_names, range_index
from vigilog.sources.tables import load
from vigilog.streaming.bursts import BurstStream
from vigilog.streaming.counts import (
    CountryPathStream,
    DailyCountStream,
    PacketAuditStream,
)
from vigilog.streaming.enrich import EnrichStream
from vigilog.streaming.replay import split_into_batches


def _run_with_batch_replay(job, log_df, tmp_path):
    """Run the job, deleting each batch's commit file so that Spark replays the batch.

    This simulates a failure just before the commit.
    """
    landing_dir = str(tmp_path / "landing")
    for batch_id, batch_df in enumerate(split_into_batches(log_df, 2)):
        batch_df.write.mode("append").parquet(landing_dir)
        job.run(landing_dir)
        commit_files = [
            path
            for path in tmp_path.glob("progress/*/commits/*")
            if str(batch_id) in path.name
        ]
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        job.run(landing_dir)


@pytest.mark.parametrize(
    ("job_class", "lookups", "statement"),
    [
        (DailyCountStream, [], streams_sql.STREAM_DAILY_COUNTS),
        (CountryPathStream, [range_index], streams_sql.STREAM_COUNTRY_PATHS),
        (BurstStream, [], streams_sql.STREAM_SOURCE_BURSTS),
    ],
    ids=["daily_counts", "country_paths", "bursts"],
)
def test_replayed_batch_is_counted_once(
    spark, tiny_dir, tmp_path, job_class, lookups, statement
):
    job = job_class(
        spark, str(tmp_path), *(lookup(spark, tiny_dir) for lookup in lookups)
    )
    _run_with_batch_replay(job, load(spark, tiny_dir, "attack_log"), tmp_path)
    assert_matches_sql(job.result(), statement, tiny_dir)


def test_replayed_batch_is_appended_once(spark, tiny_dir, tmp_path):
    job = EnrichStream(
        spark, str(tmp_path), place_names(spark, tiny_dir), range_index(spark, tiny_dir)
    )
    _run_with_batch_replay(job, load(spark, tiny_dir, "attack_log"), tmp_path)
    assert_matches_sql(job.result(), streams_sql.STREAM_ENRICH_LOG, tiny_dir)
    unresolved_sql = f"""SELECT e.*, geo_location FROM ({streams_sql.STREAM_ENRICH_LOG}) e
        JOIN attack_log USING (row_id) WHERE geo_lat IS NULL"""
    assert_matches_sql(job.unresolved.read(), unresolved_sql, tiny_dir)


def test_replayed_batch_is_quarantined_once(spark, awkward_dir, tmp_path):
    job = PacketAuditStream(spark, str(tmp_path))
    _run_with_batch_replay(job, load(spark, awkward_dir, "attack_log"), tmp_path)
    assert_matches_sql(job.result(), streams_sql.STREAM_PACKET_AUDIT, awkward_dir)
    assert_matches_sql(
        spark.read.parquet(job.quarantine_path),
        packets_sql.INVALID_PACKETS,
        awkward_dir,
    )


def test_late_records_extend_and_merge_bursts(spark, tmp_path):
    job = BurstStream(spark, str(tmp_path))

    def process_batch(batch_id, *events):
        records = [
            {"source_ip": "s", "ts": f"2023-01-01 {time}", "destination_ip": ip}
            for time, ip in events
        ]
        job.process(make_attack_log(spark, records), batch_id)
        bursts = sorted(
            to_sorted_tuples(job.result(), "first_seen", "last_seen", "n", "n_targets")
        )
        return [
            (str(start.time()), str(end.time()), *counts)
            for start, end, *counts in bursts
        ]

    evening_burst = ("20:00:00", "20:00:00", 1, 0)
    initial_bursts = process_batch(
        0, ("10:00:00", "a"), ("10:30:00", "b"), ("11:00:01", "a"), ("20:00:00", None)
    )
    assert initial_bursts == [
        ("10:00:00", "10:30:00", 2, 2),
        ("11:00:01", "11:00:01", 1, 1),
        evening_burst,
    ]
    assert process_batch(1, ("10:45:00", "b")) == [
        ("10:00:00", "11:00:01", 4, 2),
        evening_burst,
    ]
    assert process_batch(2) == [("10:00:00", "11:00:01", 4, 2), evening_burst]
    final_bursts = process_batch(3, ("09:30:00", "c"), ("11:30:02", "a"))
    assert final_bursts == [
        ("09:30:00", "11:00:01", 5, 3),
        ("11:30:02", "11:30:02", 1, 1),
        evening_burst,
    ]


def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    def make_five_day_batch(start_day):
        """Build records for one continuously active source, 30 sporadic ones and a late event."""
        midnight = datetime(2023, 1, 1) + timedelta(days=start_day)
        events = [
            ("tireless", midnight + timedelta(minutes=20 * n)) for n in range(5 * 72)
        ]
        events += [
            (f"passing {n}", midnight + timedelta(hours=4 * n)) for n in range(30)
        ]
        events.append(
            (
                "passing 1",
                datetime(2023, 1, 1, 4, 20) + timedelta(days=start_day // 25 * 5),
            )
        )
        return [
            {
                "source_ip": source,
                "ts": str(event_time),
                "destination_ip": f"target {n % 3}",
            }
            for n, (source, event_time) in enumerate(events)
        ]

    def burst_targets_spy(activity_df, gap_seconds):
        rows_read.append(activity_df.count())
        return burst_targets(activity_df, gap_seconds)

    rows_read, records = [], []
    monkeypatch.setattr("vigilog.streaming.bursts.burst_targets", burst_targets_spy)
    job = BurstStream(spark, str(tmp_path), cell_days=1, source_shards=1)
    for batch_id in range(20):
        records += make_five_day_batch(5 * batch_id)
        job.process(make_attack_log(spark, make_five_day_batch(5 * batch_id)), batch_id)

    assert max(rows_read[10:]) <= max(rows_read[:10]) < rows_read[0] + 30
    assert to_sorted_tuples(job.result()) == to_sorted_tuples(
        find_source_bursts(make_attack_log(spark, records))
    )
    last_step_df = spark.read.parquet(
        str(tmp_path / "burst_targets" / "rows" / "step=19")
    )
    assert last_step_df.count() < job.targets.read().count() / 10


def test_bursts_are_independent_of_arrival_order(spark, tmp_path):
    rng = random.Random(8)
    start = datetime(1969, 12, 31)
    records = [
        {
            "source_ip": rng.choice("st"),
            "destination_ip": rng.choice([None, *"abcdef"]),
            "ts": str(
                start
                + timedelta(minutes=10 * rng.randrange(300), seconds=rng.randrange(2))
            ),
        }
        for _ in range(300)
    ]
    job = BurstStream(spark, str(tmp_path))
    for batch_id, batch in enumerate([records[:150], records[150:297], records[297:]]):
        job.process(make_attack_log(spark, batch), batch_id)
    assert to_sorted_tuples(job.publish()) == to_sorted_tuples(
        find_source_bursts(make_attack_log(spark, records))
    )
