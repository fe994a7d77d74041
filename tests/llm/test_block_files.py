"""Tests for packing multiple blocks into a file while processing each block separately."""

from itertools import islice

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import (
    evaluate_expression,
    get_physical_plan,
    settings,
    to_sorted_tuples,
)
from tests.llm.corpora import documents
from vigilog.llm.block_files import (
    BLOCKS_PER_FILE,
    MAX_OPEN_FILES,
    generate_block_ids,
    compute_bucket_ids,
)
from vigilog.llm.blocks import BLOCK_BYTES_SETTING, Corpus


def test_bucket_ids_match_spark_hash_bucketing(spark):
    block_ids = [*range(50), 2**31, 2**33, 7 * 2**33 + 5, 2**63 - 1]
    expected = evaluate_expression(
        spark, lambda block_id: F.pmod(F.hash(block_id), F.lit(997)), block_ids, "long"
    )
    assert compute_bucket_ids(np.array(block_ids), 997).tolist() == expected


def test_block_ids_are_increasing_and_initially_consecutive():
    for n_buckets in (1, 8, 100_000):
        block_ids = list(islice(generate_block_ids(2**33, n_buckets), 100))
        assert block_ids == sorted(set(block_ids)) and block_ids[-1] < 2**34
        assert block_ids[:MAX_OPEN_FILES] == [2**33 + n for n in range(MAX_OPEN_FILES)]


def test_large_partition_writes_few_files_and_reads_blocks_without_shuffle(spark):
    with settings(
        spark, {BLOCK_BYTES_SETTING: "200", "spark.sql.shuffle.partitions": "64"}
    ):
        corpus = Corpus.save(documents(spark, ["x" * 68] * 256).coalesce(1))
        block_sizes_df = corpus.per_block(
            lambda block: {"n": [len(block.rows)]}, "n long"
        )
        assert (
            corpus.n_blocks == 128 and to_sorted_tuples(block_sizes_df) == [(2,)] * 128
        )
        assert len(corpus.rows.inputFiles()) <= 128 // BLOCKS_PER_FILE
        assert "Exchange" not in get_physical_plan(block_sizes_df)
