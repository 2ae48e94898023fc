"""Minimax path height from a source to each grid cell, over paths of any length.

Contracting a node's minimum-weight edge preserves the minimax heights between other nodes. Each
task therefore contracts its tile's interior nodes along those edges, as in Boruvka's algorithm,
until only boundary nodes and the source remain. The remaining graphs of 16 tiles are contracted
together in the same way, recursively. Each cell gets a representative node (``via``) and the
maximum height on the path to it (``crest``). The grid is shuffled once, and the number of levels
is logarithmic in its width.

Each level's origin is shifted back by one tile of the previous level. Otherwise the grid's axes
would be tile boundaries at every level, and the cells along them would never be contracted.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, when

from shorecount.operators.spatial.tiles import TILE_KEYS, assign_overlapping_tiles
from shorecount.operators.tables.joins import choose_join_hint, join_parent
from shorecount.session import checkpoint, stored

# Node IDs are grid coordinates packed into 64 bits. The source uses the minimum as a sentinel.
_SOURCE = -(2**63)
_STEP_BITS = 2
_LINK_SCHEMA = (
    "tile_x int, tile_y int, is_link boolean, node bigint, via bigint, crest double"
)


def with_minimax_height(
    cells: DataFrame, tile_bits: int = 8, links_per_task: int = 500_000
) -> DataFrame:
    """Add ``crest``: the lowest maximum height over all paths of adjacent cells from a source.

    Expects ``grid_x``, ``grid_y``, ``height`` and a boolean ``source`` column. Cells without a
    height are impassable, and unreachable cells get null.
    """
    schema = f"{_LINK_SCHEMA}, {cells.schema.toNullable().toDDL()}"
    tiles = assign_overlapping_tiles(cells, tile_bits).groupBy(*TILE_KEYS)
    merged = stored(
        tiles.applyInArrow(lambda tile: _contract_cells(tile, tile_bits), schema),
        "tiles",
    )
    return _resolve(merged, tile_bits, 0, links_per_task).select(
        *cells.columns, "crest"
    )


def _resolve(
    merged: DataFrame, bits: int | None, origin: int, links_per_task: int
) -> DataFrame:
    """Recursively resolve each contracted node's minimax height from the source."""
    nodes = merged.filter("NOT is_link")
    from_source = col("via") == _SOURCE
    if bits is None:
        return nodes.withColumn("crest", when(from_source, col("crest")))

    edges = merged.filter("is_link").select(*TILE_KEYS, "node", "via", "crest")
    is_last_level = bits + _STEP_BITS >= 31 or edges.count() <= links_per_task
    origin -= 2**bits
    bits = None if is_last_level else bits + _STEP_BITS
    parent_tile_keys = {
        axis: lit(0) if is_last_level else expr(f"({axis} + 1) >> {_STEP_BITS}")
        for axis in TILE_KEYS
    }
    tiles = edges.withColumns(parent_tile_keys).groupBy(*TILE_KEYS)
    boundaries = tiles.applyInArrow(
        lambda tile: _contract_edges(tile, bits, origin), _LINK_SCHEMA
    )
    boundaries = _resolve(checkpoint(boundaries), bits, origin, links_per_task)
    boundary_heights = boundaries.selectExpr("node AS via", "crest AS beyond")

    path_height = when(col("beyond").isNotNull(), greatest("crest", "beyond"))
    # Deduplicate boundary nodes, which are emitted by every tile that shares them.
    boundary_heights = checkpoint(boundary_heights.dropna().distinct())
    boundary_heights = boundary_heights.hint(
        choose_join_hint(boundary_heights, otherwise="shuffle_hash")
    )
    # Nodes contracted into the source within their tile are already resolved and skip the shuffle.
    joined = join_parent(nodes.filter(~from_source), boundary_heights, ["via"])
    return nodes.filter(from_source).unionByName(
        joined.withColumn("crest", path_height).drop("beyond")
    )


def _contract_cells(tile: pa.Table, bits: int) -> pa.Table:
    """Contract a tile, returning its own cells with ``via`` and ``crest``, and the remaining edges."""
    x, y = (tile[axis].to_numpy().astype(np.int64) for axis in ("grid_x", "grid_y"))
    nodes = x << 32 | y & 0xFFFFFFFF
    heights = tile["height"].to_numpy()
    passable = np.flatnonzero(~np.isnan(heights))
    corner_x, corner_y = (tile[axis][0].as_py() << bits for axis in TILE_KEYS)
    grid = np.full((2**bits + 1,) * 2, -1)
    grid[x[passable] - corner_x, y[passable] - corner_y] = passable

    src = np.concatenate([grid[:-1].ravel(), grid[:, :-1].ravel()])
    dst = np.concatenate([grid[1:].ravel(), grid[:, 1:].ravel()])
    is_valid_edge = (src >= 0) & (dst >= 0)
    source_cells = passable[tile["source"].to_numpy()[passable]]
    src = np.concatenate([src[is_valid_edge], source_cells])
    dst = np.concatenate([dst[is_valid_edge], np.full(len(source_cells), len(nodes))])
    nodes = np.append(nodes, _SOURCE)
    heights = np.append(heights, -np.inf)

    merged, edges = _contract_interior_nodes(
        nodes, src, dst, np.maximum(heights[src], heights[dst]), bits
    )
    cells = tile.drop_columns([*TILE_KEYS, "lent"])
    merged = pa.table(
        merged[:-1].columns + cells.columns, merged.column_names + cells.column_names
    )
    return _concat_nodes_and_edges(tile, merged.filter(~tile["lent"].to_numpy()), edges)


def _contract_edges(tile: pa.Table, bits: int | None, origin: int) -> pa.Table:
    endpoints = np.stack([tile["node"].to_numpy(), tile["via"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    return _concat_nodes_and_edges(
        tile,
        *_contract_interior_nodes(
            nodes, src, dst, tile["crest"].to_numpy(), bits, origin
        ),
    )


def _contract_interior_nodes(
    nodes: np.ndarray,
    one: np.ndarray,
    other: np.ndarray,
    heights: np.ndarray,
    bits: int | None,
    origin: int = 0,
) -> tuple[pa.Table, pa.Table]:
    """Contract all nodes except the source and the boundary nodes of tiles of side ``2 ** bits``."""
    is_fixed = nodes == _SOURCE
    if bits is not None:
        is_fixed |= ((nodes - origin) % 2**bits == 0) | (
            ((nodes >> 32) - origin) % 2**bits == 0
        )
    order = np.argsort(heights)
    one = one[order]
    other = other[order]
    heights = heights[order]
    node_indices = np.arange(len(nodes))
    via = node_indices
    crest = np.full(len(nodes), -np.inf)
    while True:
        min_edge = np.full(len(nodes), len(heights))
        for endpoints in (one, other):
            np.minimum.at(min_edge, endpoints, np.arange(len(heights)))
        active = np.flatnonzero(~is_fixed & (min_edge < len(heights)))
        if not len(active):
            break
        parent = node_indices.copy()
        edge_height = np.full(len(nodes), -np.inf)
        edge = min_edge[active]
        parent[active], edge_height[active] = (
            one[edge] + other[edge] - active,
            heights[edge],
        )
        # Break two-node cycles by making the lower index the root.
        parent = np.where(
            parent[parent] == node_indices, np.minimum(parent, node_indices), parent
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        via, crest = parent[via], np.maximum(crest, edge_height[via])
        roots_differ = parent[one] != parent[other]
        one = parent[one[roots_differ]]
        other = parent[other[roots_differ]]
        heights = heights[roots_differ]

    edge_keys = np.minimum(one, other) * len(nodes) + np.maximum(one, other)
    unique_indices = np.unique(edge_keys, return_index=True)[1]
    as_table = partial(pa.table, names=["node", "via", "crest"])
    edges = as_table(
        [
            nodes[one[unique_indices]],
            nodes[other[unique_indices]],
            heights[unique_indices],
        ]
    )
    return as_table([nodes, nodes[via], crest]), edges


def _concat_nodes_and_edges(
    tile: pa.Table, merged: pa.Table, edges: pa.Table
) -> pa.Table:
    rows = pa.concat_tables([merged, edges], promote_options="default")
    for axis in TILE_KEYS:
        rows = rows.append_column(axis, pa.repeat(tile[axis][0], len(rows)))
    return rows.append_column("is_link", pa.array(np.arange(len(rows)) >= len(merged)))
