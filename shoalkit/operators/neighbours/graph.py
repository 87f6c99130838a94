"""Nearest-neighbour graph, partitioned into tiles for message-passing algorithms."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline

from shoalkit.functions.arrays import chunk_slices, find_run_starts
from shoalkit.functions.blocks import (
    ARRAY_VALUES,
    MAX_PARTITIONS,
    Block,
    concat_blocks,
    flatten,
    map_blocks,
    map_groups,
    merge_results,
    pack,
    pack_by_key,
    place,
    sort_by,
    take,
    unpack_blocks,
    cogroup_blocks,
)
from shoalkit.operators.neighbours.kdtree import QUERY_ROWS, BlockIndex
from shoalkit.operators.neighbours.search import Neighbourhoods
from shoalkit.runtime import ScratchSpace

EdgeValueFn = Callable[[Block], np.ndarray]
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Number of steps between ExecutorState checkpoints. Limits recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 24

_SUBGRAPH_SCHEMA = (
    "tile int, part int, ids array<bigint>, homes array<int>, parcel binary"
)
_NODE_ARRAYS = ("ids", "homes")


@dataclass
class Subgraph:
    """One tile's partition of the graph, containing every edge with at least one endpoint in the tile.

    Nodes are indexed by their position in ``ids``, and ``homes`` holds the tile that owns each node. Local nodes
    come first, followed by the *halo* (nodes owned by other tiles). Every edge satisfies ``left < right``.
    """

    tile: int
    ids: np.ndarray
    homes: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @cached_property
    def own(self) -> int:
        """The number of local nodes, excluding the halo."""
        return int(np.count_nonzero(self.homes == self.tile))

    def to_parts(self) -> Iterator[Block]:
        """Serialize the subgraph into rows of bounded size, each holding a chunk of every array."""
        num_parts = math.ceil(max(len(self.ids), len(self.value)) / ARRAY_VALUES)
        nodes = {
            name: np.array_split(getattr(self, name)[None], num_parts, axis=1)
            for name in _NODE_ARRAYS
        }
        edges = {
            "left": self.left.astype(np.int32),
            "right": self.right.astype(np.int32),
            "value": self.value,
        }
        for part, chunk in enumerate(
            chunk_slices(num_parts * ARRAY_VALUES, ARRAY_VALUES)
        ):
            arrays = {name: nodes[name][part] for name in _NODE_ARRAYS}
            yield {
                "tile": self.tile,
                "part": part,
                "parcel": pack(take(edges, chunk)),
                **arrays,
            }

    @classmethod
    def from_parts(cls, rows: Block) -> Subgraph:
        """Deserialize a subgraph from the rows produced by ``to_parts``, given in any order."""
        sorted_rows = [
            take(rows, slice(row, row + 1)) for row in np.argsort(rows["part"])
        ]
        arrays = {
            name: np.concatenate([flatten(row[name]) for row in sorted_rows])
            for name in _NODE_ARRAYS
        }
        return cls(
            tile=int(rows["tile"][0]),
            **arrays,
            **concat_blocks(unpack_blocks(sorted_rows)),
        )

    def publish(self, state: Block) -> Block:
        """Return each local node's ``state`` as rows for this tile and every tile whose halo contains the node."""
        is_cross_tile = self.right >= self.own
        remote_tiles = self.homes[self.right[is_cross_tile]].astype(np.int64)
        tiles, rows = np.divmod(
            np.unique(remote_tiles * self.own + self.left[is_cross_tile]), self.own
        )
        tiles = np.append(np.full(self.own, self.tile), tiles)
        rows = np.append(np.arange(self.own), rows)
        return take(state, rows) | {
            "tile": tiles,
            "id": self.ids[rows],
            "is_own": tiles == self.tile,
        }


def _outgoing_edges(sites: Block, values: np.ndarray) -> Block:
    """Return each site's outgoing edges, excluding self-loops and edges with non-finite values."""
    is_valid = np.isfinite(values) & (sites["neighbours"] != sites["id"][:, None])
    rows = np.nonzero(is_valid)[0]
    return {
        "tile": sites["tile"][rows],
        "inside": sites["id"][rows],
        "outside": sites["neighbours"][is_valid],
        "outside_tile": sites["tiles"][is_valid],
        "value": values[is_valid],
    }


def _reverse_cross_tile_edges(edges: Block) -> Block:
    """Return the cross-tile edges reversed, so that they are keyed by their destination tile."""
    edges = take(edges, edges["tile"] != edges["outside_tile"])
    swapped = {
        "tile": "outside_tile",
        "outside_tile": "tile",
        "inside": "outside",
        "outside": "inside",
    }
    return edges | {name: edges[other] for name, other in swapped.items()}


def _build_subgraph(
    tile: int, ids: np.ndarray, edges: Block, combine: CombineFn
) -> Subgraph:
    """Build a tile's subgraph from its sorted local ``ids``, merging mutual edges with ``combine``."""
    is_remote = edges["outside_tile"] != tile
    halo, first_index, halo_index = np.unique(
        edges["outside"][is_remote], return_index=True, return_inverse=True
    )
    src = np.searchsorted(ids, edges["inside"])
    dst = np.searchsorted(ids, edges["outside"])
    dst[is_remote] = len(ids) + halo_index
    num_nodes = len(ids) + len(halo)
    keys = np.minimum(src, dst) * num_nodes + np.maximum(src, dst)
    order = np.argsort(keys)
    keys, values = keys[order], edges["value"][order]
    mutual = np.flatnonzero(keys[1:] == keys[:-1])
    values[mutual] = combine(values[mutual], values[mutual + 1])
    starts = find_run_starts(keys)
    left, right = np.divmod(keys[starts], num_nodes)
    owner_tiles = np.append(
        np.full(len(ids), tile), edges["outside_tile"][is_remote][first_index]
    )
    return Subgraph(
        tile, np.append(ids, halo), owner_tiles, left, right, values[starts]
    )


def build_local_graph(
    x: np.ndarray, k: int, edge_value_fn: EdgeValueFn, combine: CombineFn
) -> Subgraph:
    """Build the ``k``-nearest-neighbour graph of a small set of distinct points as a single in-memory subgraph."""
    ids = np.arange(len(x))
    neighbours, distances = BlockIndex(x, min(k, len(x))).nearest(x)
    sites = {"id": ids, "neighbours": neighbours, "distances": distances}
    sites |= {
        "tile": np.zeros_like(ids),
        "tiles": np.zeros_like(neighbours),
        "weights": np.ones_like(neighbours),
    }
    return _build_subgraph(
        0, ids, _outgoing_edges(sites, edge_value_fn(sites)), combine
    )


class TiledGraph(ScratchSpace):
    """An undirected graph over the sites in ``neighbourhoods``, cached for the duration of a ``with`` block.

    ``edge_value_fn`` maps a block of sites to one value per neighbour (NaN for no edge), and
    ``combine`` merges the two values of a mutual edge.

    A *state* is a DataFrame of values keyed by ``tile`` and node ``id``. Each tile has its local rows, marked
    ``is_own``, plus replicas for its halo. A step shuffles only the state, never the edges.
    """

    def __init__(
        self,
        neighbourhoods: Neighbourhoods,
        edge_value_fn: EdgeValueFn,
        combine: CombineFn,
    ):
        super().__init__()
        self.tiles = neighbourhoods.tiling.size

        def emit_edges(sites: Block) -> Iterator[Block]:
            outgoing = _outgoing_edges(sites, edge_value_fn(sites))
            for edges in (outgoing, _reverse_cross_tile_edges(outgoing)):
                yield from pack_by_key(edges, "tile")

        def build(
            tile: int, sites: Block, packed_edges: Iterator[Block]
        ) -> Iterator[Block]:
            empty = dict.fromkeys(
                ("inside", "outside", "outside_tile"), sites["id"][:0]
            ) | {"value": np.zeros(0)}
            edges = concat_blocks([empty, *unpack_blocks(packed_edges)])
            return _build_subgraph(
                tile, np.sort(sites["id"]), edges, combine
            ).to_parts()

        edges_df = map_blocks(
            neighbourhoods.lists.drop("x"),
            emit_edges,
            "tile int, parcel binary",
            QUERY_ROWS,
        )
        subgraphs_df = map_groups(
            neighbourhoods.lists.select("tile", "id"),
            "tile",
            self.tiles,
            build,
            _SUBGRAPH_SCHEMA,
            edges_df,
        )
        self._pieces = self.cache(place(subgraphs_df, "tile", self.tiles))

    def share(self, values: DataFrame) -> DataFrame:
        """Build the initial state, including halo replicas, from ``values`` with one row per site ``id``."""
        nodes_df = self._pieces.select(
            "tile", inline(arrays_zip("ids", "homes")).alias("id", "home")
        )
        return nodes_df.select(
            "tile", "id", (col("home") == col("tile")).alias("is_own")
        ).join(values, "id")

    def hold(self, state: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Materialize a state and cache it co-partitioned with the subgraphs, so repeated scans avoid a shuffle."""
        return scratch.cache(place(scratch.table(state), "tile", self.tiles))

    def step(
        self, state: DataFrame, kernel: Callable[[Subgraph, Block], Block], schema: str
    ) -> DataFrame:
        """Compute the next state. ``kernel`` takes a subgraph's local and halo values and returns the local ones."""
        return self.scan(
            state,
            lambda subgraph, values: [subgraph.publish(kernel(subgraph, values))],
            f"tile int, id bigint, is_own boolean, {schema}",
        )

    def scan(
        self,
        state: DataFrame,
        kernel: Callable[[Subgraph, Block], Iterable[Block]],
        schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to each subgraph and its node values, and return the resulting rows."""

        def apply_kernel(parts: Block, values: Block) -> Iterable[Block]:
            node_order = np.lexsort((values["id"], ~values["is_own"]))
            return kernel(Subgraph.from_parts(parts), take(values, node_order))

        partitioned_state = (
            state if state.is_cached else place(state, "tile", self.tiles)
        )
        return cogroup_blocks(
            self._pieces, partitioned_state, "tile", apply_kernel, schema
        )


def _wrap_tile_kernel(
    kernel: Callable[[Subgraph, Block], object],
) -> Callable[[tuple], object]:
    """Adapt ``kernel`` to RDD tiles, which store subgraphs as plain tuples because executors may lack the class."""
    return lambda tile: kernel(Subgraph(*tile[0]), tile[1])


class ExecutorState(ScratchSpace):
    """Node state cached on the executors with the subgraphs of ``graph`` for the duration of a ``with`` block.

    Suited to wide state updated over many steps, as each step shuffles only the halo values of a single column.
    Tiles are stored in a pair RDD because a DataFrame loses its partitioning when mapped by a Python function.
    """

    def __init__(
        self, graph: TiledGraph, state: DataFrame, start: Callable[[Block], Block]
    ):
        """Initialize each subgraph's node values by applying ``start`` to its rows in ``state``."""
        super().__init__()
        self._spark = state.sparkSession
        self._partitions = min(graph.tiles, MAX_PARTITIONS)
        self._cached, self._steps = [], 0

        def serialize_tile(subgraph: Subgraph, values: Block) -> Iterator[Block]:
            yield {
                "whole": np.array(
                    [pickle.dumps((subgraph.tile, (astuple(subgraph), values)))],
                    dtype=object,
                )
            }

        tiles = self._placed(graph.scan(state, serialize_tile, "whole binary"))
        self._tiles = self._keep(
            tiles.mapValues(lambda tile: (tile[0], start(tile[1])))
        )

    def _placed(self, tiles: DataFrame) -> RDD:
        return tiles.rdd.map(lambda row: pickle.loads(row.whole)).partitionBy(
            self._partitions
        )

    def _keep(self, tiles: RDD) -> RDD:
        """Persist ``tiles`` and unpersist older RDDs, except the previous one that it is computed from."""
        self._cached.append(tiles.persist(StorageLevel.MEMORY_AND_DISK))
        self.callback(tiles.unpersist)
        if len(self._cached) > 2:
            self._cached.pop(0).unpersist()
        return tiles

    def step(self, kernel: Callable[[Subgraph, Block], Block], shared: str) -> None:
        """Update each subgraph's node values. For the ``shared`` column, ``kernel`` must return only local values."""

        def send_messages(
            subgraph: Subgraph, values: Block
        ) -> Iterator[tuple[int, Block]]:
            rows = subgraph.publish({shared: values[shared]})
            return (
                (message["tile"], message)
                for message in pack_by_key(take(rows, ~rows.pop("is_own")), "tile")
            )

        def receive_messages(items: Iterable[tuple]) -> Iterator[tuple]:
            tile_states, messages = {}, {}
            for tile, item in items:
                if isinstance(item, tuple):
                    tile_states[tile] = item
                else:
                    messages.setdefault(tile, []).append(item)
            for tile, (subgraph, values) in tile_states.items():
                halo = (
                    [
                        sort_by(concat_blocks(unpack_blocks(messages[tile])), "id")[
                            shared
                        ]
                    ]
                    if tile in messages
                    else []
                )
                yield tile, (
                    subgraph,
                    values | {shared: np.concatenate([values[shared], *halo])},
                )

        self._steps += 1
        if self._steps % CHECKPOINT_INTERVAL == 0:
            checkpoint_df = self._spark.createDataFrame(
                self._tiles.map(lambda tile: (pickle.dumps(tile),)), "whole binary"
            )
            self._tiles = self._placed(self.table(checkpoint_df))
        updated_rdd = self._keep(
            self._tiles.mapValues(
                lambda tile: (tile[0], _wrap_tile_kernel(kernel)(tile))
            )
        )
        messages_rdd = (
            updated_rdd.values()
            .flatMap(_wrap_tile_kernel(send_messages))
            .partitionBy(self._partitions)
        )
        # The two RDDs are already co-partitioned, so their union needs no shuffle.
        combined_rdd = updated_rdd.union(messages_rdd).partitionBy(self._partitions)
        self._tiles = combined_rdd.mapPartitions(
            receive_messages, preservesPartitioning=True
        )

    def fold(
        self,
        summarize: Callable[[Subgraph, Block], Block],
        merge: Callable[[Block, Block], Block],
    ) -> Block | None:
        """Summarize each subgraph and merge the results, which must be small enough to fit on the driver."""
        return merge_results(
            self._tiles.values().map(_wrap_tile_kernel(summarize)), merge
        )

    def rows(
        self, kernel: Callable[[Subgraph, Block], Block], schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each subgraph and its node values, and return the numeric rows as a DataFrame."""
        packed_blocks = (
            self._tiles.values()
            .map(_wrap_tile_kernel(kernel))
            .map(lambda rows: tuple(pack(rows)))
        )
        packed_blocks = self._spark.createDataFrame(packed_blocks, "parcel binary")
        return map_blocks(
            packed_blocks, lambda block: unpack_blocks([block]), schema, rows=1
        )
