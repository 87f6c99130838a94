"""Tests that connected component labels are computed and applied on the executors."""

from shoalkit.operators.neighbours import components
from shoalkit.runtime import ScratchSpace
from tests.helpers import task_totals


def test_edges_and_labels_are_not_collected_to_driver(spark):
    num_edges = 150_000
    edges_df = spark.range(num_edges).selectExpr(
        "int(id % 3) AS run", "xxhash64(id, 1) AS a", "xxhash64(id, 2) AS b"
    )
    with task_totals(spark) as metrics, ScratchSpace() as scratch:
        mapping_df = components.connected_components(edges_df, scratch)
        remapped_df = components.remap_nodes(
            edges_df.selectExpr("*", "a AS end"), "end", mapping_df, "b"
        )
        assert remapped_df.filter("end = least(a, b)").count() == num_edges
    assert metrics["returned"] < 8 * num_edges
