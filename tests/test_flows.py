"""Test crosstabs and flow diagrams on small example datasets."""

from collections import Counter

import pytest

from tests.helpers import assert_same_rows, make_df, to_sorted_tuples
from vigilog.operators import crosstab, flows
from vigilog.queries import traffic


def test_percent_crosstabs_fill_empty_cells_and_skip_null_keys(spark):
    df = make_df(
        spark, "a string, b string", [("x", "p"), ("x", "q"), ("y", "p"), (None, "r")]
    )
    cells = [("x", "p", 1), ("x", "q", 1), ("y", "p", 1), ("y", "q", 0)]
    expected = [("t", a, b, n, 100 * n / 3) for a, b, n in cells]
    crosstab_df = crosstab.build_percent_crosstabs(df, {"t": ("a", "b")})
    assert_same_rows(crosstab_df, expected)
    matrix_df = crosstab.as_matrix(crosstab_df, "t").select("row_value", "p", "q")
    assert_same_rows(matrix_df, [("x", 100 / 3, 100 / 3), ("y", 100 / 3, 0.0)])


def test_bucket_rare_values_breaks_ties_alphabetically(spark):
    df = make_df(
        spark, "position int, value string", enumerate(["a", "a", "c", "b", None])
    )
    bucketed_df = flows.bucket_rare_values(df, ["value"], k=2)
    assert [value for _, value in to_sorted_tuples(bucketed_df)] == [
        "a",
        "a",
        "other",
        "b",
        None,
    ]


@pytest.mark.parametrize(
    "attributes",
    [
        ["protocol"],
        ["severity", "proxy_country", "source_country"],
        flows.FLOW_ATTRIBUTES,
    ],
)
def test_flow_is_conserved_for_any_choice_of_attributes(spark, tiny_dir, attributes):
    flow = flows.AttributeFlow(
        traffic.feature_table(spark, tiny_dir), attributes, k=100
    )
    nodes = {node.node_id: (node.stage, node.value) for node in flow.nodes().collect()}
    inflow = Counter()
    outflow = Counter()
    hop_totals = Counter()
    for link in flow.links().collect():
        assert nodes[link.source_node] == (link.source_stage, link.source_value)
        assert nodes[link.target_node] == (link.target_stage, link.target_value)
        outflow[link.source_node] += link.n
        inflow[link.target_node] += link.n
        hop_totals[link.hop] += link.n

    assert sorted(nodes) == list(range(len(nodes)))
    assert len(hop_totals) == len(attributes) and len(set(hop_totals.values())) == 1
    assert all(
        inflow[i] == outflow[i]
        for i, (stage, _) in nodes.items()
        if stage in attributes[1:]
    )
    country_attributes = {name for name in attributes if name.endswith("_country")}
    assert {
        stage for stage, value in nodes.values() if value == "other"
    } == country_attributes


@pytest.mark.parametrize(
    "query", [traffic.attribute_flow_links, traffic.attribute_crosstab]
)
def test_rejects_empty_attribute_list(spark, tiny_dir, query):
    with pytest.raises(ValueError, match="at least one attribute"):
        query(spark, tiny_dir, [])
