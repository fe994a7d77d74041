"""Tests for exact statistics, sampling and sketch error bounds."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, run_sql, read_table_rows, to_sorted_tuples
from vigilog.operators import profile, sketches
from vigilog.queries import profiling, timeline_sql
from vigilog.relational import statistics
from vigilog.sources.tables import load


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def sketch_dir(request):
    """Return a dataset directory. Includes the largest, since sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def test_quartiles_are_interpolated(spark):
    rows = [
        (1, 0.1, 5, None),
        (2, 0.1, None, None),
        (3, 0.1, None, None),
        (10, None, None, None),
    ]
    df = make_df(spark, "spread int, constant double, single int, absent int", rows)
    stats_by_column = {
        name: stats
        for name, *stats in to_sorted_tuples(
            statistics.describe_columns(df, df.columns)
        )
    }
    assert stats_by_column == {
        "spread": [4, 4.0, pytest.approx(4.082483), 1.0, 1.75, 2.5, 4.75, 10.0],
        "constant": [3, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1],
        "single": [1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0],
        "absent": [0, *[None] * 7],
    }


def test_sampled_device_exists_in_input(spark, any_dir):
    rows = {
        (record["row_id"], record["device_info"])
        for record in read_table_rows(any_dir, "attack_log")
    }
    sample = to_sorted_tuples(profiling.sample_device(spark, any_dir))
    assert len(sample) == min(1, len(rows)) and set(sample) <= rows


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(10_000).toDF("row_id")
    sample = to_sorted_tuples(profile.sample_rows(df, 1000))
    assert sample == to_sorted_tuples(
        profile.sample_rows(df.orderBy(F.desc("row_id")).repartition(3), 1000)
    )
    assert sample != to_sorted_tuples(profile.sample_rows(df, 1000, seed=43))
    assert all(
        65 < n < 135
        for n in Counter(row_id // 1000 for (row_id,) in set(sample)).values()
    )


def test_approximate_percentiles_are_input_values_within_rank_error(spark, sketch_dir):
    groups = defaultdict(list)
    for record in read_table_rows(sketch_dir, "attack_log"):
        for column in profile.NUMERIC_COLUMNS:
            if record["attack_type"] is not None and record[column] is not None:
                groups[record["attack_type"], column].append(record[column])

    rows = to_sorted_tuples(profiling.approx_numeric_quartiles(spark, sketch_dir))
    assert Counter(row[:2] for row in rows) == dict.fromkeys(groups, 4)
    for attack_type, column, pct, n, estimate in rows:
        values = sorted(groups[attack_type, column])
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        tolerance = 0.001 * n + 1
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= n * pct / 100 <= max_rank + tolerance


def test_distinct_source_estimates_are_within_tolerance(spark, sketch_dir):
    _, exact_rows = run_sql(
        f"""SELECT attack_type, period, count(*), count(DISTINCT source_ip)
        FROM (SELECT *, unnest([ts[:7], 'all']) AS period FROM ({timeline_sql.CLASSIFIED_EVENTS}))
        WHERE source_ip IS NOT NULL GROUP BY ALL""",
        sketch_dir,
    )
    estimates = {
        row[:3]: row[3]
        for row in to_sorted_tuples(
            profiling.approx_distinct_sources(spark, sketch_dir)
        )
    }
    assert set(estimates) == {row[:3] for row in exact_rows}
    assert all(abs(estimates[row[:3]] - row[3]) <= 0.05 * row[3] for row in exact_rows)


def test_estimates_are_unchanged_by_duplicates_or_incremental_loads(spark, large_dir):
    def collect_estimates(sketches_df):
        return to_sorted_tuples(
            sketches.estimate_distinct_sources(sketches_df).drop("n")
        )

    log_df = load(spark, large_dir, "attack_log")
    build_sketches = sketches.monthly_source_sketches
    batch_sketches = [
        build_sketches(log_df.where(F.col("row_id") % 2 == batch)) for batch in (0, 1)
    ]
    expected = collect_estimates(build_sketches(log_df))
    assert (
        collect_estimates(build_sketches(log_df.union(log_df).repartition(5)))
        == expected
    )
    assert collect_estimates(batch_sketches[0].union(batch_sketches[1])) == expected


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(
    spark, sketch_dir
):
    records = read_table_rows(sketch_dir, "attack_log")
    rows = profiling.approx_frequent_values(spark, sketch_dir).collect()
    for column in sketches.HIGH_CARDINALITY_COLUMNS:
        counts = Counter(
            record[column] for record in records if record[column] is not None
        )
        n_total, reported = counts.total(), [
            row for row in rows if row.column_name == column
        ]
        assert {item for item, n in counts.items() if n >= 0.005 * n_total} <= {
            r.item for r in reported
        }
        for row in reported:
            assert row.n_total == n_total and counts[row.item] >= 0.004 * n_total
            assert abs(row.n_estimate - counts[row.item]) <= 0.001 * n_total
