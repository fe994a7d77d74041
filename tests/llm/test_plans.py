"""Tests for corpus operator plans: shuffles, Python execution and recovery from executor loss."""

import re

import pytest

from tests.helpers import executed_plans, simulate_executor_loss, get_physical_plan
from tests.llm.corpora import collect_by_doc_id
from vigilog.llm import queries
from vigilog.llm.fingerprints import fingerprint_neighbours


@pytest.mark.parametrize(
    "query",
    [
        queries.paragraph_dedup,
        queries.jaccard_components,
        queries.repeated_strings,
        queries.bpe_round_trip,
        queries.document_quality,
    ],
)
def test_query_reads_bucketed_blocks_without_shuffle_and_survives_executor_loss(
    spark, tiny_dir, query
):
    with executed_plans(spark) as plans:
        result = query(spark, tiny_dir)
        before_loss = collect_by_doc_id(result)
    assert not re.search("Cartesian|NestedLoop", "".join(plans))
    final_plan = get_physical_plan(result)
    assert (
        "Bucketed: true" in final_plan
        and "Exchange" not in final_plan[: final_plan.index("FileScan")]
    )

    simulate_executor_loss(spark)
    assert collect_by_doc_id(result) == before_loss


def test_decontamination_and_fingerprints_run_entirely_in_jvm(spark, tiny_dir):
    with executed_plans(spark) as plans:
        queries.benchmark_leaks(spark, tiny_dir).collect()
        fingerprint_neighbours(queries.load(spark, tiny_dir, "documents")).collect()
    assert plans and not re.search("EvalPython|InArrow|InPandas", "".join(plans))
