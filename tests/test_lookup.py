"""Tests for size-aware lookup joins and distributed ranking."""

import itertools
import random

from pyspark.sql import functions as F

from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    make_df,
    get_physical_plan,
    settings,
    get_shuffle_row_counts,
    to_sorted_tuples,
)
from vigilog.relational.lookup import BROADCAST_BYTES_CONF, LookupTable
from vigilog.relational.ranking import deduplicate_by_key, add_running_total


def _make_skewed_df(spark):
    """Build a DataFrame where a third of the rows have hot key 7 and a third have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id % 1000)
    return spark.range(30_000).select("id", key.cast("int").alias("key"))


def _make_lookup_df(spark):
    return spark.range(800).select(F.col("id").alias("key"), F.hex("id").alias("value"))


def test_broadcasts_lookup_only_within_size_limit(spark):
    lookup = LookupTable.measured(_make_lookup_df(spark))
    for limit, expect_broadcast in (
        (lookup.n_bytes, True),
        (lookup.n_bytes - 1, False),
    ):
        with settings(spark, {BROADCAST_BYTES_CONF: limit}):
            plan = get_physical_plan(lookup.attach(_make_skewed_df(spark), ["key"]))
        assert ("BroadcastHashJoin" in plan) == expect_broadcast


def test_size_estimate_includes_string_bytes(spark):
    lookup_df = make_df(spark, "key int, value string", [(1, "é" * 50_000), (2, None)])
    assert LookupTable.measured(lookup_df).n_bytes > 100_000


def test_lookup_matches_plain_join(spark, either_join):
    df = _make_skewed_df(spark)
    lookup_df = _make_lookup_df(spark)
    for how in ("left", "inner", "left_semi", "left_anti"):
        joined_df = LookupTable.measured(lookup_df).attach(
            df, ["key"], how, spread_by=["id"]
        )
        assert_same_rows(
            joined_df, df.join(lookup_df, "key", how).select(*joined_df.columns)
        )


def test_hot_and_null_keys_do_not_skew_partitions(spark, without_broadcasts):
    joined_df = LookupTable.measured(_make_lookup_df(spark)).attach(
        _make_skewed_df(spark), ["key"], spread_by=["id"]
    )
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("value"))
        .collect()
    )
    assert max(n for _, n, _ in partition_sizes) < 30_000 / 4


def test_salts_all_hot_keys_regardless_of_count(spark, without_broadcasts):
    df = spark.range(60_000).select("id", (F.col("id") % 200).alias("key"))
    lookup_df = _make_lookup_df(spark).where("key < 200")
    with settings(spark, {"spark.sql.shuffle.partitions": 100}):
        joined_df = LookupTable.measured(lookup_df).attach(
            df, ["key"], "inner", spread_by=["id"]
        )
        key_partition_counts = (
            joined_df.groupBy("value", F.spark_partition_id()).count().collect()
        )
    assert (
        sum(n for _, _, n in key_partition_counts) == 60_000
        and len(key_partition_counts) > 380
    )


def test_attach_to_wide_shuffles_only_rows_with_rare_keys(spark):
    df = _make_skewed_df(spark)
    lookup_df = _make_lookup_df(spark)
    with settings(spark, {BROADCAST_BYTES_CONF: 1000}):
        joined_df = LookupTable.measured(lookup_df).attach_to_wide(
            df, "key", F.col("key"), ["id"]
        )
        assert_same_rows(
            joined_df, df.join(lookup_df, "key", "left").select(*joined_df.columns)
        )
    assert (
        sorted(get_shuffle_row_counts(joined_df))[-1]
        == df.where("key IS DISTINCT FROM 7").count()
    )


def test_attach_to_wide_sorts_only_when_lookup_partition_is_too_large(spark):
    df = _make_skewed_df(spark)
    lookup_df = _make_lookup_df(spark)
    for wide_df, limit, expect_sort in (
        (df, 10_000, False),
        (df.where("id % 3 != 0"), 10_000, False),
        (df, 1000, True),
    ):
        with settings(spark, {BROADCAST_BYTES_CONF: limit}):
            joined_df = LookupTable.measured(lookup_df).attach_to_wide(
                wide_df, "key", F.col("key"), ["id"]
            )
            assert_same_rows(
                joined_df,
                wide_df.join(lookup_df, "key", "left").select(*joined_df.columns),
            )
        assert (
            get_shuffle_row_counts(joined_df)
            and ("Sort" in get_physical_plan(joined_df)) == expect_sort
        )


def test_attach_to_wide_avoids_skew_on_null_and_unmatched_hot_keys(spark):
    """Ids are duplicated, hot key 7 has no match, and key 1 is frequent enough to be broadcast."""
    df = (
        _make_skewed_df(spark)
        .withColumn("id", F.floor(F.col("id") / 2))
        .replace(2, 1, "key")
    )
    lookup_df = _make_lookup_df(spark).where("key != 7")
    with settings(spark, {**LARGE_DATA_CONF, BROADCAST_BYTES_CONF: 10_000}):
        joined_df = LookupTable.measured(lookup_df).attach_to_wide(
            df, "key", F.col("key"), ["id"]
        )
        assert_same_rows(
            joined_df, df.join(lookup_df, "key", "left").select(*joined_df.columns)
        )
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("value"))
            .collect()
        )
    assert (
        "Union" in get_physical_plan(joined_df)
        and max(n for _, n, _ in partition_sizes) < 30_000 / 4
    )


def test_attach_to_wide_handles_empty_and_unmatched_input(spark):
    lookup_df = _make_lookup_df(spark)
    for condition in ("false", "key IS NULL", "key >= 800"):
        df = _make_skewed_df(spark).where(condition)
        with settings(spark, {BROADCAST_BYTES_CONF: 1000}):
            joined_df = LookupTable.measured(lookup_df).attach_to_wide(
                df, "key", F.col("key"), ["id"]
            )
            assert_same_rows(
                joined_df, df.join(lookup_df, "key", "left").select(*joined_df.columns)
            )


def test_unreferenced_lookup_rows_do_not_force_shuffle_of_wide_rows(spark):
    df = _make_skewed_df(spark).where("key IS NULL OR key < 10")
    lookup_df = _make_lookup_df(spark)
    with settings(spark, {BROADCAST_BYTES_CONF: 1000}):
        joined_df = LookupTable.measured(lookup_df).attach_to_wide(
            df, "key", F.col("key"), ["id"]
        )
        assert_same_rows(
            joined_df, df.join(lookup_df, "key", "left").select(*joined_df.columns)
        )
    assert get_shuffle_row_counts(joined_df) == []


def test_attach_each_looks_up_every_array_element(spark, either_join):
    df = make_df(
        spark,
        "id int, keys array<long>",
        [(1, [11, 900, None, 11]), (2, []), (3, None)],
    )
    joined_df = LookupTable.measured(_make_lookup_df(spark)).attach_each(
        df, "key", F.col("keys"), "found", "id"
    )
    values_by_id = dict(joined_df.select("id", "found.value").collect())
    assert values_by_id == {1: ["B", None, None, "B"], 2: [], 3: None}


def test_running_total_accumulates_across_partitions(spark, without_broadcasts):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaab"), position, rng.randrange(5)) for position in range(2000)
    ]
    df = make_df(
        spark, "name string, position int, weight int", rng.sample(rows, len(rows))
    )
    result_df = add_running_total(df, ["name"], [F.desc("position")], F.col("weight"))

    expected = []
    for name in "ab":
        group = [row for row in reversed(rows) if row[0] == name]
        running_totals = itertools.accumulate(weight for _, _, weight in group)
        expected += [(*row, total) for row, total in zip(group, running_totals)]
    assert_same_rows(result_df, expected)


def test_deduplicate_by_key_limits_each_group_before_shuffle(spark):
    df = make_df(
        spark, "name string, score int", [("a", 1), ("a", 2), (None, 3), (None, 4)]
    )
    deduplicated_df = deduplicate_by_key(df.repartition(2), ["name"], [F.desc("score")])
    assert to_sorted_tuples(deduplicated_df) == [(None, 4), ("a", 2)]
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)
