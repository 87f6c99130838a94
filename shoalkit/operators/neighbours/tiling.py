"""Spatially partition points into tiles of bounded size, turning a distance join into a shuffle by tile."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shoalkit.functions.arrays import concat_ranges, uniform_from_ids
from shoalkit.functions.blocks import (
    Block,
    map_blocks,
    map_groups,
    to_block,
    apply_arrow_udf,
)
from shoalkit.operators.joins import GroupKernel, map_salted_groups
from shoalkit.operators.neighbours.kdtree import (
    KdTree,
    PairPredicate,
    compute_median_splits,
)
from shoalkit.operators.neighbours.metrics import EUCLIDEAN, Metric
from shoalkit.operators.points import (
    SEED,
    collect_sample,
    require_finite,
    sample_by_hash,
)
from shoalkit.runtime import cores

# Tiles target TILE_ROWS rows, but shrink to use more cores or grow to avoid splitting beyond MAX_DEPTH.
MIN_TILE_ROWS = 512
TILE_ROWS = 32_768
MAX_TILE_ROWS = 262_144
# Caps the k-d tree that is sent to the tasks at 32 MB.
MAX_DEPTH = 20
# Maximum number of tree levels built in one process, and the number of rows sampled per cell to build them.
LEVELS_AT_ONCE = 10
SAMPLE_ROWS_PER_CELL = 64
# A tile is replicated to one more task for each batch of this many queries from another table.
QUERIES_PER_TASK = 500_000
# Adjacent tiles totalling up to this many rows share a task (a *host*), provided there are still two hosts per core.
INDEXED_ROWS_PER_TASK = 524_288

# Maps stored vectors to search coordinates. Each row must be transformed independently of the others.
CoordinateTransform = Callable[[np.ndarray], np.ndarray]


def _target_tile_count(spark: SparkSession, count: int, stretch: int) -> int:
    default_tiles = max(
        min(math.ceil(count / TILE_ROWS), 2**MAX_DEPTH),
        min(cores(spark), count // MIN_TILE_ROWS),
    )
    return max(1, default_tiles // stretch, math.ceil(count / MAX_TILE_ROWS))


def _deepen_tree(
    tree: KdTree, sample: DataFrame, levels: int
) -> tuple[KdTree, np.ndarray]:
    """Split each cell further in its own task. Return the deeper tree and the sample count of each new cell."""
    subtree_cells = 2**levels

    def split_cell(cell: int, rows: Block) -> Iterator[Block]:
        axis, threshold, _ = compute_median_splits(rows["x"], levels)
        sample_counts = np.bincount(
            KdTree(axis, threshold).locate(rows["x"]), rows["count"], subtree_cells
        )
        yield {
            "cell": cell,
            "axis": axis[None],
            "cut": threshold[None],
            "sampled": sample_counts[None],
        }

    distinct_df = (
        sample.groupBy("x")
        .count()
        .withColumn("cell", apply_arrow_udf(tree.locate, "int", "x"))
    )
    schema = "cell int, axis array<int>, cut array<double>, sampled array<double>"
    splits = to_block(
        map_groups(distinct_df, "cell", tree.cells, split_cell, schema).toArrow()
    )
    axis, threshold, sample_counts = subtrees = np.zeros((3, tree.cells, subtree_cells))
    subtrees[:, splits["cell"]] = splits["axis"], splits["cut"], splits["sampled"]

    def append_levels(top_nodes: np.ndarray, subtree_nodes: np.ndarray) -> np.ndarray:
        by_level = (
            subtree_nodes[:, num_nodes : 2 * num_nodes].ravel()
            for num_nodes in 2 ** np.arange(levels)
        )
        return np.concatenate([top_nodes, *by_level]).astype(top_nodes.dtype)

    return (
        KdTree(append_levels(tree.axis, axis), append_levels(tree.cut, threshold)),
        sample_counts.ravel(),
    )


class Tiling:
    """A k-d tree partitioner fitted to a sample of ``points``, which has ``count`` rows.

    Cells hold about the same number of points, so dense regions get more cells. An oversized cell that cannot be
    split, such as one full of duplicates, is sharded by id across several tiles. ``stretch`` multiplies the default
    tile size, up to ``MAX_TILE_ROWS``.
    """

    def __init__(self, points: DataFrame, count: int, stretch: int = 1):
        target_tiles = _target_tile_count(points.sparkSession, count, stretch)
        depth = min(math.ceil(math.log2(target_tiles)), MAX_DEPTH)
        driver_depth = min(depth, LEVELS_AT_ONCE)
        sample = collect_sample(
            points.select("id", "x"),
            count,
            SAMPLE_ROWS_PER_CELL * 2 ** max(driver_depth, 5),
        )["x"]
        axis, threshold, _ = compute_median_splits(sample, driver_depth)
        self.tree = KdTree(axis, threshold)
        self.dims = sample.shape[1]
        sample_counts = np.bincount(self.tree.locate(sample), minlength=self.tree.cells)
        if depth > driver_depth:
            larger_sample = sample_by_hash(
                points, count, SAMPLE_ROWS_PER_CELL * 2**depth
            )
            self.tree, sample_counts = _deepen_tree(
                self.tree, larger_sample, depth - driver_depth
            )
        # A cell may reach 1.5 times the target tile size before it is sharded.
        load = target_tiles * sample_counts / max(sample_counts.sum(), 1)
        self.shards = np.maximum(np.ceil(load / 1.5), 1).astype(np.int64)
        self.first_tile = np.cumsum(self.shards) - self.shards
        self.size = int(self.shards.sum())
        min_hosts = max(
            2 * cores(points.sparkSession), math.ceil(count / INDEXED_ROWS_PER_TASK)
        )
        self.tiles_per_host = 2 ** int(math.log2(max(self.size // min_hosts, 1)))
        self.hosts = math.ceil(self.size / self.tiles_per_host)

    def place(
        self, points: DataFrame, view: CoordinateTransform = np.asarray
    ) -> DataFrame:
        """Add each point's ``tile``."""

        def assign_tiles(block: Block) -> Iterator[Block]:
            require_finite(x := view(block["x"]))
            cell = self.tree.locate(x)
            shard = (uniform_from_ids(block["id"], SEED) * self.shards[cell]).astype(
                np.int64
            )
            yield block | {"tile": self.first_tile[cell] + shard}

        return map_blocks(
            points, assign_tiles, f"tile int, {points.schema.toNullable().toDDL()}"
        )

    def with_host(self, points: DataFrame) -> DataFrame:
        """Add the ``host`` of each row's ``tile``."""
        return points.withColumn("host", expr(f"int(tile div {self.tiles_per_host})"))

    def cell_of(self, tiles: np.ndarray) -> np.ndarray:
        """Return the cell that contains each tile."""
        return self.first_tile.searchsorted(tiles, "right") - 1

    def with_cell(self, points: DataFrame) -> DataFrame:
        """Add the ``cell`` of each row's ``tile``. Unlike the tile count, the cell count is bounded."""
        if self.size == self.tree.cells:
            return points.withColumn("cell", col("tile"))
        return points.withColumn("cell", apply_arrow_udf(self.cell_of, "int", "tile"))

    def touched(
        self,
        x: np.ndarray,
        reach: np.ndarray,
        metric: Metric = EUCLIDEAN,
        predicate: PairPredicate | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, tile) pairs where the tile may hold a point within the row's search radius, ``reach``."""
        rows, cells = self.tree.touched(x, reach, metric, predicate)
        return np.repeat(rows, self.shards[cells]), concat_ranges(
            self.first_tile[cells], self.shards[cells]
        )

    def host(
        self, points: DataFrame, queries_df: DataFrame, kernel: GroupKernel, schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each tile of ``points`` and its queries (``tile``, ``id``, ...) from another table.

        Queries may far outnumber the points and be arbitrarily skewed, so they are counted per tile first and hot
        tiles are replicated across as many tasks as needed.
        """
        hot_tiles = to_block(
            queries_df.groupBy("tile")
            .count()
            .filter(col("count") > QUERIES_PER_TASK)
            .toArrow()
        )
        query_counts = np.bincount(hot_tiles["tile"], hot_tiles["count"], self.size)
        return map_salted_groups(
            self.place(points),
            "tile",
            np.ceil(query_counts / QUERIES_PER_TASK),
            kernel,
            schema,
            queries_df,
        )
