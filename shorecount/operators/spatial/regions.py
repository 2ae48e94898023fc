"""Connected-component labelling of 4-connected grid regions of any size.

Each square tile is labelled independently, producing local components (``piece``). Merging these
into regions requires only the cells on tile borders, so the grid is shuffled once.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from shorecount.operators.spatial.graph import (
    connected_components,
    find_component_roots,
)
from shorecount.operators.tables.joins import join_parent
from shorecount.operators.tables.reshape import to_long
from shorecount.session import checkpoint

# Region label shared by all components that contain an anchor cell. It is the lowest possible label.
ANCHORED = -(2**63)

# A label uses 24 bits each for the tile's column and row, and 16 for the component. A tile has at
# most 2**15 components per layer, which leaves room for two layers.
_TILE_BITS = 8
_TILE_SIZE = 1 << _TILE_BITS
_MAX_LAYERS = 2

_AXES = ("grid_x", "grid_y")


def summarise_regions(
    cells: DataFrame,
    layers: Sequence[str],
    keys: Sequence[str],
    sums: Sequence[Column],
    anchor: str | None = None,
) -> DataFrame:
    """Compute partial ``sums`` by region and ``keys``. The caller does the final aggregation.

    Each of ``layers`` names a boolean column that marks passable cells. In the result, that column
    holds the region label, or null for impassable cells. If ``anchor`` names a boolean column,
    every region containing a cell where it is true is labelled ``ANCHORED``.
    """
    if len(layers) > _MAX_LAYERS:
        raise ValueError(f"at most {_MAX_LAYERS} layers can be labelled at once")
    tile_id = (
        f"(bigint(grid_x >> {_TILE_BITS}) << 24) + (grid_y >> {_TILE_BITS}) + {2**23}"
    )
    tiled = cells.withColumn("tile", expr(tile_id))
    labelled = tiled.groupBy("tile").applyInArrow(
        lambda tile: _label_tile(tile, layers, anchor),
        cells.withColumns({layer: lit(None).cast("bigint") for layer in layers}).schema,
    )
    on_border = f"{_on_tile_border_sql('grid_x')} OR {_on_tile_border_sql('grid_y')}"
    border_coords = [expr(f"if({on_border}, {axis}, NULL) AS {axis}") for axis in _AXES]
    components = checkpoint(labelled.groupBy(*layers, *keys, *border_coords).agg(*sums))

    roots = connected_components(_build_cross_tile_edges(components, layers))
    for layer in layers:
        components = join_parent(
            components, roots.withColumnRenamed("node", layer), [layer]
        )
        components = components.withColumn(layer, coalesce("root", layer)).drop("root")
    return components.drop(*_AXES)


def _on_tile_border_sql(axis: str) -> str:
    return f"({axis} & {_TILE_SIZE - 1}) IN (0, {_TILE_SIZE - 1})"


def _build_cross_tile_edges(components: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Pair adjacent components across tiles, keying each shared side by the cell that follows it."""
    border_cells = to_long(
        components.filter("grid_x IS NOT NULL"),
        _AXES,
        {"layer": layers},
        piece="{layer}",
    )
    # A tile's first column is even and its last is odd, so only the last is incremented. Same for rows.
    sides = border_cells.filter("piece IS NOT NULL").selectExpr(
        "layer",
        "piece",
        f"""stack(2, 'x', {_on_tile_border_sql("grid_x")}, bigint(grid_x) + (grid_x & 1), bigint(grid_y),
                     'y', {_on_tile_border_sql("grid_y")}, bigint(grid_x), bigint(grid_y) + (grid_y & 1))
            AS (axis, shared, x, y)""",
    )
    return (
        sides.filter("shared")
        .groupBy("layer", "axis", "x", "y")
        .agg(F.min("piece").alias("low"), F.max("piece").alias("high"))
        .select("low", "high")
    )


def _label_tile(tile: pa.Table, layers: Sequence[str], anchor: str | None) -> pa.Table:
    """Replace each layer's flags with component labels, which sort by tile position."""
    x, y = (tile[axis].to_numpy() % _TILE_SIZE for axis in _AXES)
    next_label = (tile["tile"][0].as_py() << 16) + 1
    for layer in layers:
        passable = tile[layer].to_numpy()
        component_ids = _label_components(x[passable], y[passable])
        global_ids = next_label + component_ids
        next_label += int(component_ids.max(initial=-1)) + 1
        if anchor is not None:
            global_ids[
                np.isin(component_ids, component_ids[tile[anchor].to_numpy()[passable]])
            ] = ANCHORED
        labels = np.zeros(len(passable), np.int64)
        labels[passable] = global_ids
        column_index = tile.schema.get_field_index(layer)
        tile = tile.set_column(column_index, layer, pa.array(labels, mask=~passable))
    return tile.drop_columns("tile")


def _label_components(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Label a tile's connected components by merging runs that overlap in adjacent rows."""
    occupied = np.zeros((_TILE_SIZE, _TILE_SIZE), bool)
    occupied[y, x] = True
    run_starts = occupied.copy()
    run_starts[:, 1:] &= ~occupied[:, :-1]
    run_ids = np.cumsum(run_starts).reshape(occupied.shape) - 1
    overlaps = occupied[:-1] & occupied[1:] & (run_starts[:-1] | run_starts[1:])
    return find_component_roots(
        run_starts.sum(), run_ids[:-1][overlaps], run_ids[1:][overlaps]
    )[run_ids[y, x]]
