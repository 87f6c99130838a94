"""Nearest-neighbour and radius joins.

Each point first finds its neighbours in its home tile. The distance to the farthest one bounds the search radius,
so only tiles within that radius are queried, and their candidates are merged back in the home tile.

In a large table, several adjacent tiles share a task, their *host*. A query point (a *visitor*) is shuffled once to
each remote host that it queries. Queries within its own host need no shuffle.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    count_if,
    get,
    posexplode,
    size,
    when,
    zeroifnull,
)

from shoalkit.functions.arrays import chunk_slices, find_run_starts
from shoalkit.functions.blocks import (
    BLOCK_ROWS,
    PACKED_BLOCK_ROWS,
    Block,
    concat_blocks,
    coalesce_blocks,
    map_blocks,
    map_groups,
    pack,
    pack_by_key,
    sort_by,
    split_by,
    take,
    unpack,
    unpack_blocks,
    apply_arrow_udf,
)
from shoalkit.operators.joins import lookup_join
from shoalkit.operators.neighbours.kdtree import QUERY_ROWS, BlockIndex
from shoalkit.operators.neighbours.metrics import EUCLIDEAN, Metric
from shoalkit.operators.neighbours.tiling import Tiling, CoordinateTransform
from shoalkit.operators.points import to_points
from shoalkit.operators.ranking import top_n_per_group
from shoalkit.runtime import ScratchSpace, materialize, release_shuffles

# Parallel array columns that describe a point's neighbours, nearest first.
NEIGHBOUR_LIST_COLUMNS = ("neighbours", "distances", "weights", "tiles")
# A query carries up to MARKS of its neighbour distances, quantized to _MARK_STEPS levels relative to the largest.
MARKS, _MARK_STEPS = 8, 254
# Approximate number of candidates merged into a tile's neighbour lists per batch.
MERGE_ENTRIES = 1 << 21
# Neighbour lists with more total entries than this are written out instead of cached, freeing their shuffle files.
CACHED_ENTRIES = 1 << 28
# Pairs alternate with their reverses in chunks of this size, close enough for compression to store a distance once.
MIRRORED_PAIRS = 64

_NEIGHBOUR_LIST_SCHEMA = (
    "tile int, id bigint, neighbours array<bigint>, distances array<double>, weights array<bigint>, tiles array<int>, "
    "x array<double>, weight bigint"
)


def _build_neighbour_entries(
    points: Block, indices: np.ndarray, distance: np.ndarray
) -> Block:
    """Build the ``NEIGHBOUR_LIST_COLUMNS`` for the points at ``indices``."""
    return dict(
        zip(
            NEIGHBOUR_LIST_COLUMNS,
            (
                points["id"][indices],
                distance,
                points["weight"][indices],
                points["tile"][indices],
            ),
        )
    )


def _merge_neighbour_lists(knn_lists: Block, candidates: Block) -> None:
    """Merge closer ``candidates`` into ``knn_lists`` in place. The lists must be sorted by id."""
    query_rows = np.searchsorted(knn_lists["id"], candidates["id"])
    k = knn_lists["distances"].shape[1]
    rows = np.unique(query_rows)
    entry_rows = np.concatenate([np.repeat(rows, k), query_rows])
    entries = {
        name: np.concatenate([knn_lists[name][rows].ravel(), candidates[name]])
        for name in NEIGHBOUR_LIST_COLUMNS
    }
    # Complex numbers act as a composite (row, distance) sort key, and the stable sort exploits presorted runs.
    keys = np.column_stack([entry_rows, entries["distances"]]).view(np.complex128)[:, 0]
    order = np.argsort(keys, kind="stable")
    equals_next = keys[order[1:]] == keys[order[:-1]]
    tied = np.flatnonzero(np.append(equals_next, False) | np.append(False, equals_next))
    order[tied] = order[tied][
        np.lexsort((entries["neighbours"][order[tied]], keys[order[tied]]))
    ]
    top_k = order[find_run_starts(entry_rows[order])[:, None] + np.arange(k)]
    for name in NEIGHBOUR_LIST_COLUMNS:
        knn_lists[name][rows] = entries[name][top_k]


def _build_queries(knn_lists: Block) -> Block:
    """Build one query per point, with its ``home`` tile, search radius (``reach``) and pruning bounds (``marks``).

    The radius is the farthest neighbour's distance. The bounds are quantized neighbour distances, farthest first.
    """
    distances = knn_lists["distances"]
    sampled = distances[:, :: -math.ceil(distances.shape[1] / MARKS)]
    radii = distances[:, -1:].copy()
    ratios = np.divide(sampled, radii, out=np.ones_like(sampled), where=sampled < radii)
    quantized = (ratios * _MARK_STEPS + 1.5).astype(np.uint8)
    return {
        "home": knn_lists["tile"],
        "id": knn_lists["id"],
        "x": knn_lists["x"],
        "reach": radii[:, 0],
        "marks": quantized,
    }


def _dictionary_encode(visitors: Block) -> Block:
    """Dictionary-encode ``x`` as indices into its distinct ``values`` if its cardinality is low."""
    values, codes = np.unique(visitors["x"].T, return_inverse=True)
    return (
        visitors | {"x": codes, "values": values}
        if 2 * len(values) < codes.size
        else visitors
    )


def _dictionary_decode(visitors: Block) -> Block:
    if "values" in visitors:
        visitors["x"] = visitors.pop("values").take(visitors["x"].T)
    return visitors


class _TileSearcher:
    """Nearest-neighbour search over the tiles of one host."""

    def __init__(
        self,
        host_points: Block,
        tiling: Tiling,
        k: int,
        effort: float,
        metric: Metric,
        view: CoordinateTransform,
    ):
        self.tiles = dict(split_by(sort_by(host_points, "id"), "tile"))
        self._indexes = {
            tile: BlockIndex(view(points["x"]), k, metric)
            for tile, points in self.tiles.items()
        }
        self._tiling = tiling
        self._k = k
        self._effort = effort
        self._metric = metric
        self._view = view

    def home_lists(self, tile: int) -> Block:
        """Return a tile's points, sorted by id, with their nearest neighbours within that tile."""
        points = self.tiles[tile]
        index = self._indexes[tile]
        return points | _build_neighbour_entries(
            points, *index.nearest(index.points, effort=self._effort)
        )

    def visits(self, visitors: Block, here: bool) -> Block:
        """Pair each query ``row`` with every ``tile`` within its search radius, excluding its home tile.

        Only this host's tiles are included if ``here`` is true, and only remote tiles otherwise.
        """
        routes = []
        for chunk in chunk_slices(len(visitors["id"]), QUERY_ROWS):
            batch = take(visitors, chunk)
            rows, tiles = self._tiling.touched(
                self._view(batch["x"]), self._effort * batch["reach"], self._metric
            )
            is_target = (tiles != batch["home"][rows]) & (
                np.isin(tiles, list(self.tiles)) == here
            )
            routes.append(take({"row": rows + chunk.start, "tile": tiles}, is_target))
        return concat_blocks(routes)

    def answers(self, visitors: Block) -> Iterator[Block]:
        """Yield candidate neighbours for each query, keyed by the query's home ``tile`` and ``id``."""
        for tile, routes in split_by(self.visits(visitors, here=True), "tile"):
            queries = take(visitors, routes["row"])
            indices, distance = self._indexes[tile].nearest(
                self._view(queries["x"]), queries["reach"], self._effort
            )
            # Keep a tile's n-th candidate only if it could displace the n-th entry from the end of the list.
            bounds = queries["reach"][:, None] * np.minimum(
                queries["marks"] / _MARK_STEPS, 1
            )
            is_candidate = (
                distance <= bounds[:, np.arange(self._k) // math.ceil(self._k / MARKS)]
            ) & np.isfinite(distance)
            query_keys = take(
                {"tile": queries["home"], "id": queries["id"]},
                np.nonzero(is_candidate)[0],
            )
            yield query_keys | _build_neighbour_entries(
                self.tiles[tile], indices[is_candidate], distance[is_candidate]
            )


def build_knn_lists(
    points: DataFrame,
    tiling: Tiling,
    k: int,
    effort: float,
    metric: Metric = EUCLIDEAN,
    view: CoordinateTransform = np.asarray,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each of ``points`` (``id``, ``x``, ``weight``).

    Adds ``tile`` and the ``NEIGHBOUR_LIST_COLUMNS``, sorted by distance and then by id. The lists are many times
    larger than the points, so they are never shuffled. Instead, each tile runs its local search twice: once to
    route its queries, and again to merge the resulting candidates.
    """
    tiles_per_host = tiling.tiles_per_host

    def route_queries(_: int, host_points: Block) -> Iterator[Block]:
        searcher = _TileSearcher(host_points, tiling, k, effort, metric, view)
        for queries in (
            _build_queries(searcher.home_lists(tile)) for tile in searcher.tiles
        ):
            routes = searcher.visits(queries, here=False)
            for target_host, host_routes in split_by(
                routes | {"host": routes["tile"] // tiles_per_host}, "host"
            ):
                rows = np.unique(host_routes["row"])
                for chunk in chunk_slices(len(rows), PACKED_BLOCK_ROWS):
                    yield {
                        "host": target_host,
                        "parcel": pack(_dictionary_encode(take(queries, rows[chunk]))),
                    }

    def find_candidates(
        _: int, host_points: Block, packed_queries: Iterator[Block]
    ) -> Iterator[Block]:
        searcher = _TileSearcher(host_points, tiling, k, effort, metric, view)
        for queries in coalesce_blocks(
            map(_dictionary_decode, unpack_blocks(packed_queries)), BLOCK_ROWS
        ):
            for entries in coalesce_blocks(searcher.answers(queries), MERGE_ENTRIES):
                yield from (
                    row | {"host": row["tile"] // tiles_per_host}
                    for row in pack_by_key(entries, "tile")
                )

    def merge_candidates(
        _: int, host_points: Block, packed_candidates: Iterator[Block] = ()
    ) -> Iterator[Block]:
        searcher = _TileSearcher(host_points, tiling, k, effort, metric, view)
        by_tile = itemgetter(0)
        incoming = (
            pair
            for block in packed_candidates
            for pair in zip(block["tile"], block["parcel"])
        )
        tile_payloads = heapq.merge(
            ((tile, None) for tile in searcher.tiles), incoming, key=by_tile
        )
        for tile, group in itertools.groupby(tile_payloads, by_tile):
            knn_lists, remote_entries = searcher.home_lists(tile), (
                unpack(payload) for _, payload in group if payload
            )
            local_entries = (
                {name: batch[name] for name in ("id", *NEIGHBOUR_LIST_COLUMNS)}
                for batch in searcher.answers(_build_queries(knn_lists))
            )
            for entries in coalesce_blocks(
                itertools.chain(local_entries, remote_entries), MERGE_ENTRIES
            ):
                _merge_neighbour_lists(knn_lists, entries)
            yield knn_lists

    tiled_df = tiling.with_host(tiling.place(points, view))
    num_hosts = tiling.hosts
    if num_hosts == 1:
        return map_groups(
            tiled_df, "host", num_hosts, merge_candidates, _NEIGHBOUR_LIST_SCHEMA
        )
    queries_df = map_groups(
        tiled_df, "host", num_hosts, route_queries, "host int, parcel binary"
    )
    candidates_df = map_groups(
        tiled_df,
        "host",
        num_hosts,
        find_candidates,
        "host int, tile int, parcel binary",
        queries_df,
        block_rows=1,
    )
    return map_groups(
        tiled_df,
        "host",
        num_hosts,
        merge_candidates,
        _NEIGHBOUR_LIST_SCHEMA,
        candidates_df,
        order=["tile"],
        block_rows=1,
    )


def knn_join(
    df: DataFrame,
    id_column: str,
    columns: Sequence[str],
    k: int,
    effort: float = 1.0,
    metric: Metric = EUCLIDEAN,
    view: CoordinateTransform | None = None,
) -> DataFrame:
    """Return each row's ``k`` nearest neighbours: the id column, ``place`` (rank), ``neighbour_id`` and ``distance``.

    A row is its own first neighbour; ties go to the smaller id. The result is exact at ``effort`` 1. Below that,
    neighbours are approximate: reported distances are still accurate, and none exceeds the exact result at the
    same rank by more than a factor of 1 / ``effort``.

    If ``view`` is given, distances are computed on the transformed coordinates. It is applied inside the tasks,
    because raw measurements have few significant digits and take far less shuffle space than their projections.
    """
    points = to_points(df, id_column, columns)
    with ScratchSpace() as scratch:
        # Only the first k of a group of duplicate points can be another point's neighbour.
        ranked_df = top_n_per_group(points, ["x"], ["id"], k, "copy")
        candidates_df = scratch.table(
            ranked_df.select("id", "x", col("copy").cast("bigint").alias("weight"))
        )
        count, capped_group_count = candidates_df.agg(
            F.count("*"), count_if(col("weight") == k)
        ).first()
        transformed_df = (
            candidates_df.withColumn("x", apply_arrow_udf(view, "array<double>", "x"))
            if view
            else candidates_df
        )
        tiling = Tiling(transformed_df, count)
        effective_k = max(1, min(k, count))
        knn_df = build_knn_lists(
            candidates_df, tiling, effective_k, effort, metric, view or np.asarray
        )
        join_key = when(col("weight") == k, col("x")).alias("x")
        knn_df = materialize(
            knn_df.select("id", join_key, "weight", "neighbours", "distances")
        )
    if capped_group_count:
        # Duplicates beyond the k-th reuse the k-th duplicate's neighbours.
        kth_duplicates_df = knn_df.filter(col("weight") == k).withColumnRenamed(
            "id", "last_candidate"
        )
        extra_duplicates_df = lookup_join(
            points, kth_duplicates_df, ["x"], "id", lookup_rows=capped_group_count
        ).filter("id > last_candidate")
        knn_df = knn_df.unionByName(extra_duplicates_df.drop("last_candidate"))
    # Moving a row to the front of its list only reorders its duplicates, so the distances stay aligned.
    self_first = F.slice(
        concat(array("id"), array_remove("neighbours", col("id"))),
        1,
        size("neighbours"),
    )
    return knn_df.select(
        "id", "distances", posexplode(self_first).alias("position", "neighbour_id")
    ).select(
        col("id").alias(id_column),
        (col("position") + 1).alias("place"),
        "neighbour_id",
        get("distances", "position").alias("distance"),
    )


def _symmetrize_pairs(pairs: Block) -> Block:
    """Return each pair in both directions."""
    reversed_pairs = pairs | {"id": pairs["neighbour_id"], "neighbour_id": pairs["id"]}
    chunk_ids = np.arange(len(pairs["id"])) // MIRRORED_PAIRS
    return take(
        concat_blocks([pairs, reversed_pairs]),
        np.argsort(np.tile(chunk_ids, 2), kind="stable"),
    )


def radius_join(
    df: DataFrame, id_column: str, columns: Sequence[str], radius: float
) -> DataFrame:
    """Find all ordered pairs of rows at most ``radius`` apart, including self-pairs.

    Returns the id column, ``neighbour_id`` and ``distance``. The cost scales with the output size. The result is
    symmetric, so each pair of tiles is searched in one direction only and its matches are emitted in both.
    """
    points = to_points(df, id_column, columns)
    tiling = Tiling(points, points.count())

    def route_queries(block: Block) -> Iterator[Block]:
        query_rows, tiles = tiling.touched(block["x"], np.full(len(block["x"]), radius))
        home_tiles = block["tile"][query_rows]
        should_send = np.where(
            (home_tiles + tiles) % 2, home_tiles < tiles, home_tiles > tiles
        )
        yield take(block, query_rows[should_send]) | {"tile": tiles[should_send]}

    def join_tile(
        _: int, tile_points: Block, queries: Iterator[Block]
    ) -> Iterator[Block]:
        index = BlockIndex(tile_points["x"])

        def find_pairs(block: Block) -> Iterator[Block]:
            for i, j, distance in index.within(block["x"], radius):
                pairs = {
                    "id": block["id"][i],
                    "neighbour_id": tile_points["id"][j],
                    "distance": distance,
                }
                yield take(pairs, i < j) if block is tile_points else pairs

        if radius >= 0:
            yield {
                "id": tile_points["id"],
                "neighbour_id": tile_points["id"],
                "distance": 0.0,
            }
        pairs = itertools.chain.from_iterable(
            map(find_pairs, itertools.chain([tile_points], queries))
        )
        yield from map(_symmetrize_pairs, coalesce_blocks(pairs, BLOCK_ROWS))

    tiled_df = tiling.place(points)
    queries_df = map_blocks(
        tiled_df, route_queries, "tile int, id bigint, x array<double>", QUERY_ROWS
    )
    schema = "id bigint, neighbour_id bigint, distance double"
    return map_groups(
        tiled_df, "tile", tiling.size, join_tile, schema, queries_df
    ).withColumnRenamed("id", id_column)


def kth_neighbour_distance(knn_lists: Block, rank: int) -> np.ndarray:
    """Return each site's distance to its ``rank``-th nearest row, counting itself, or infinity if there are too few."""
    rank_reached = np.cumsum(knn_lists["weights"], axis=1) >= rank
    return np.where(rank_reached, knn_lists["distances"], np.inf).min(axis=1)


class Neighbourhoods(ScratchSpace):
    """Context manager that holds a table's distinct points and their ``k`` nearest neighbours.

    Rows with equal coordinates are deduplicated into one *site*, with their minimum id and their count as its
    ``weight``, so any number of duplicates costs as much as one point. ``sites`` has ``id``, ``x`` and ``weight``.
    ``lists`` adds ``tile`` and the ``NEIGHBOUR_LIST_COLUMNS``; every site is its own first neighbour.
    """

    def __init__(
        self,
        df: DataFrame,
        id_column: str,
        columns: Sequence[str],
        k: int,
        effort: float = 1.0,
        metric: Metric = EUCLIDEAN,
    ):
        super().__init__()
        self.id_column = id_column
        self.dims = len(columns)
        self.k = k
        self.metric = metric
        self.rows = to_points(df, id_column, columns)
        self.sites = self.table(
            self.rows.groupBy("x").agg(
                F.min("id").alias("id"), F.count("*").alias("weight")
            )
        )
        count_exprs = (
            F.count("*"),
            zeroifnull(F.sum("weight")),
            count_if(col("weight") > 1),
        )
        self.site_count, self.row_count, self._pile_count = self.sites.agg(
            *count_exprs
        ).first()
        self.tiling = Tiling(self.sites, self.site_count)
        effective_k = max(1, min(k, self.site_count))
        knn_df = build_knn_lists(self.sites, self.tiling, effective_k, effort, metric)
        if self.site_count * effective_k <= CACHED_ENTRIES:
            self.lists = self.cache(knn_df)
        else:
            self.lists = self.table(knn_df)
            release_shuffles(df.sparkSession)

    def to_rows(self, results: DataFrame, results_per_site: int = 1) -> DataFrame:
        """Join per-site ``results`` back to the input rows on ``x``, returning ``id``, ``x`` and the result columns."""
        return lookup_join(
            self.rows,
            results.drop("id"),
            ["x"],
            "id",
            lookup_rows=self.site_count * results_per_site,
        )

    def to_row_ids(self, results: DataFrame) -> DataFrame:
        """Expand per-site ``results`` to the input rows, returning ``id`` and the result columns.

        ``results`` must have one row per site, with its ``id`` and ``weight``, and is scanned twice. A single-row
        site already has that row's id, so only sites with duplicates are joined on their coordinates.
        """
        singletons_df = results.filter("weight = 1").drop("weight")
        if not self._pile_count:
            return singletons_df
        duplicate_sites_df = results.filter("weight > 1").join(
            self.sites.filter("weight > 1").select("id", "x"), "id"
        )
        duplicates_df = lookup_join(
            self.rows,
            duplicate_sites_df.drop("id", "weight"),
            ["x"],
            "id",
            lookup_rows=self._pile_count,
        )
        return singletons_df.unionByName(duplicates_df.drop("x"))
