"""Compute connected components of multiple graphs at once and relabel points by component.

Each graph is identified by a ``run`` number. Point DataFrames hold one label per run in an array column.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from shoalkit.functions.arrays import union_sets, positions
from shoalkit.functions.blocks import (
    Block,
    fetch,
    map_groups,
    sort_by,
    split_by,
    take,
    apply_arrow_udf,
)
from shoalkit.operators.joins import lookup_join
from shoalkit.runtime import ScratchSpace, task_count

# Maximum edge count for solving each graph in a single task, and maximum size of a mapping shipped to the tasks.
SMALL_GRAPH = 500_000
_MAPPING_SCHEMA = "run int, node bigint, label bigint"


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (``a``, ``b``) in both directions."""
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return edges.select(*edges.drop("a", "b").columns, inline(directions))


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and order each edge's endpoints so that ``a < b``."""
    return edges.filter("a != b").withColumns(
        {"a": least("a", "b"), "b": greatest("a", "b")}
    )


def remap_nodes(
    df: DataFrame, column: str, mapping: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the nodes in ``column`` with their label in ``mapping`` (``run``, ``node``, ``label``), if any.

    The mapping should be materialized, because it is counted to choose the join strategy. Relying on file size
    alone, Spark would broadcast millions of rows.
    """
    labels = mapping.withColumnRenamed("node", column)
    joined = lookup_join(
        df, labels, ["run", column], spread_by, "left", lookup_rows=mapping.count()
    )
    return joined.withColumn(column, coalesce("label", column)).select(df.columns)


def contract_graph(
    edges: DataFrame, mapping: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Merge nodes according to ``mapping`` and return the edges between the merged nodes."""
    source_remapped = scratch.table(remap_nodes(edges, "a", mapping, spread_by="b"))
    return canonicalize_edges(remap_nodes(source_remapped, "b", mapping, spread_by="a"))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""

    def hash_priority(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node")
        )

    leader = F.min(least(hash_priority("a"), hash_priority("b")))["node"]
    return (
        symmetrize_edges(edges)
        .groupBy("run", col("a").alias("node"))
        .agg(leader.alias("label"))
    )


def _find_local_components(_: int, edges: Block) -> Iterator[Block]:
    for run, graph in split_by(edges, "run"):
        nodes, endpoints = np.unique([graph["a"], graph["b"]], return_inverse=True)
        labels = nodes[union_sets(np.arange(len(nodes)), *endpoints)]
        yield take({"node": nodes, "label": labels}, nodes != labels) | {"run": run}


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` in ``edges`` (``run``, ``a``, ``b``) to the smallest node of its component as ``label``.

    Nodes that are their own label are omitted. While the graph is large, each node is contracted into a leader
    in its neighbourhood, which shrinks even a long chain by a constant factor per iteration.
    """
    edges = canonicalize_edges(edges)
    contractions = []
    for level in itertools.count():
        edges = scratch.table(edges.distinct())
        if (n_edges := edges.count()) <= SMALL_GRAPH:
            break
        contractions.append(scratch.table(_select_leaders(edges, seed=level)))
        edges = contract_graph(edges, contractions[-1], scratch)

    n_tasks = task_count(edges.sparkSession, n_edges)
    task_edges = edges.withColumn("task", pmod("run", n_tasks).cast("int"))
    mapping = scratch.table(
        map_groups(task_edges, "task", n_tasks, _find_local_components, _MAPPING_SCHEMA)
    )
    if not contractions:
        return mapping
    for leaders in reversed(contractions):
        propagated = remap_nodes(
            leaders.toDF("run", "member", "leader"),
            "leader",
            mapping,
            spread_by="member",
        )
        mapping = scratch.table(propagated.toDF("run", "node", "label"))
    min_nodes = mapping.groupBy("run", "label").agg(F.min("node").alias("smallest"))
    labelled = lookup_join(mapping, min_nodes, ["run", "label"], "node").filter(
        "node != smallest"
    )
    return scratch.table(labelled.select("run", "node", col("smallest").alias("label")))


def relabel(points: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap each entry of ``labels`` using the ``mapping`` for its run; ``id`` must be unique."""
    local_mapping = fetch(mapping, SMALL_GRAPH)
    if local_mapping is None:
        entries = points.select("id", posexplode("labels").alias("run", "entry"))
        ordered_labels = sort_array(collect_list(struct("run", "entry")))["entry"]
        remapped = (
            remap_nodes(entries, "entry", mapping, "id")
            .groupBy("id")
            .agg(ordered_labels.alias("labels"))
        )
        return points.drop("labels").join(remapped, "id").select(points.columns)
    if not len(local_mapping["run"]):
        return points
    local_mapping = sort_by(local_mapping, "node")
    lookups = {
        run: take(local_mapping, local_mapping["run"] == run)
        for run in np.unique(local_mapping["run"])
    }

    def remap_labels(labels: np.ndarray) -> np.ndarray:
        labels = labels.copy()
        for run, lookup in lookups.items():
            index, found = positions(lookup["node"], labels[:, run])
            labels[found, run] = lookup["label"][index[found]]
        return labels

    return points.withColumn(
        "labels", apply_arrow_udf(remap_labels, "array<bigint>", "labels")
    )
