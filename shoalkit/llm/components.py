"""Connected components of a document graph. Edges and labels are never collected to the driver."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, lit, stack

from shoalkit.functions.arrays import union_sets
from shoalkit.functions.blocks import Block, map_blocks, take
from shoalkit.operators.joins import lookup_join
from shoalkit.runtime import ScratchSpace

TASK_LINKS = 1 << 18


def _to_star_edges(links: Block) -> Iterator[Block]:
    """Rewrite a block's edges so each document points directly to the smallest id in its component."""
    ids, endpoints = np.unique(
        [links["doc_id"], links["component_id"]], return_inverse=True
    )
    root_ids = ids[union_sets(np.arange(len(ids)), *endpoints)]
    yield take({"doc_id": ids, "component_id": root_ids}, ids != root_ids)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every document that is the source of an edge appears in no other edge."""
    nodes = links.select(
        stack(lit(2), "doc_id", lit(True), "component_id", lit(False)).alias(
            "id", "points"
        )
    )
    is_non_leaf_source = bool_or("points") & (count("*") > 1)
    return (
        nodes.groupBy("id")
        .agg(is_non_leaf_source.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def components(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each non-root ``doc_id`` in ``links`` (two id columns) with its component's minimum id, ``component_id``.

    Each task first contracts its local edges. Then, until the graph is a star forest, each document's edge to its
    parent (its smallest neighbour) is shortcut to its grandparent, and its other neighbours are linked to its parent.
    """
    links = links.toDF("doc_id", "component_id")
    while True:
        links = scratch.table(links)
        num_tasks = max(1, math.ceil(links.count() / TASK_LINKS))
        # Range partitioning co-locates the edges to a document, but splits them if there are too many for one task.
        partitioned = (
            links.repartitionByRange(num_tasks, "component_id", "doc_id")
            if num_tasks > 1
            else links.coalesce(1)
        )
        links = scratch.table(
            map_blocks(
                partitioned,
                _to_star_edges,
                "doc_id bigint, component_id bigint",
                2 * TASK_LINKS,
            )
        )
        if num_tasks == 1 or _is_star_forest(links):
            return links
        parents = links.groupBy("doc_id").agg(F.min("component_id").alias("parent"))
        grandparents = parents.toDF("parent", "grandparent")
        shortcuts = lookup_join(parents, grandparents, ["parent"], "doc_id", "left")
        relinked = lookup_join(links, parents, ["doc_id"], "component_id").filter(
            "component_id != parent"
        )
        links = shortcuts.select(
            "doc_id", coalesce("grandparent", "parent").alias("component_id")
        )
        links = links.union(relinked.select("component_id", "parent"))
