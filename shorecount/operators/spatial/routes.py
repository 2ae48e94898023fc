"""Compute each grid cell's shortest-path length to a goal, across any number of tiles.

Each tile runs Dijkstra's algorithm from its goals and the known lengths on its boundary ring, then
sends its neighbours candidate lengths for their boundaries. A tile is solved again only if it
receives a shorter length than it found itself. The lengths are exact once no tile does.

The grid is shuffled twice: to build each tile's bitmaps, at two bits per cell, and to produce the
per-cell result. The iterations in between use only bitmaps and boundaries. The iteration count
scales with the number of tiles the longest path crosses; the halo prevents a path that winds along
a tile border from adding iterations.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, expr, lit, struct

from shorecount.operators.spatial.halos import TILE_CELL_SCHEMA, Tiling
from shorecount.operators.spatial.tiles import TILE_KEYS
from shorecount.operators.tables.arrow import repartition_across_tasks
from shorecount.session import stored

_TILE_LAYER_KEYS = [*TILE_KEYS, "layer"]
_MAP_SCHEMA = (
    "tile_x bigint, tile_y bigint, layer string, passable binary, goals binary"
)
_CANDIDATE_SCHEMA = f"{TILE_CELL_SCHEMA}, length double, own boolean, layer string"


@dataclass(frozen=True)
class StepCosts:
    """Integer costs of orthogonal and diagonal steps between cells."""

    straight: int = 100
    diagonal: int = 141

    def __post_init__(self) -> None:
        if not 0 < self.straight <= self.diagonal:
            raise ValueError(
                "steps must be positive, and a diagonal one no shorter than the other"
            )


def with_route_lengths(
    cells: DataFrame,
    layers: Sequence[str],
    goal_col: str,
    step_costs: StepCosts = StepCosts(),
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Replace each boolean column in ``layers`` with the shortest-path length to a ``goal_col`` cell.

    A layer marks the passable cells, including goals. A diagonal step also requires at least one of
    the two cells beside it to be passable. The length is null where no goal is reachable.
    """
    solver = _Solver(layers, goal_col, step_costs, tiling)
    tiled = tiling.spread(stored(cells, "cells"))
    flags_by_tile = tiled.select(*TILE_KEYS, "spot", goal_col, *layers).groupBy(
        *TILE_KEYS
    )
    bitmaps = flags_by_tile.applyInArrow(lambda tile: solver.maps(tile), _MAP_SCHEMA)
    boundaries = _converge_boundary_lengths(stored(bitmaps, "maps"), solver)
    schema = cells.withColumns(
        {layer: lit(None).cast("bigint") for layer in layers}
    ).schema
    cogrouped = tiled.groupBy(*TILE_KEYS).cogroup(boundaries.groupBy(*TILE_KEYS))
    return cogrouped.applyInArrow(
        lambda tile, boundary: solver.own_cells(tile, boundary), schema
    )


def _converge_boundary_lengths(bitmaps: DataFrame, solver: "_Solver") -> DataFrame:
    """Iterate to convergence and return the ``length`` of every reachable boundary cell."""

    def solve_tiles(tiles: DataFrame) -> DataFrame:
        return repartition_across_tasks(tiles).mapInArrow(
            solver.offers, _CANDIDATE_SCHEMA
        )

    empty_boundary = array().cast("array<struct<spot bigint, length double>>")
    candidates = solve_tiles(bitmaps.withColumn("ring", empty_boundary))
    is_shorter = expr("NOT min(length) <=> min(length) FILTER (WHERE own) AS shorter")
    while True:
        boundaries = candidates.groupBy(*_TILE_LAYER_KEYS, "spot").agg(
            F.min("length").alias("length"), is_shorter
        )
        boundaries = stored(boundaries, "rings")
        active_tiles = boundaries.filter("shorter").select(*_TILE_LAYER_KEYS)
        if active_tiles.isEmpty():
            return boundaries
        seeds = boundaries.join(active_tiles.distinct(), _TILE_LAYER_KEYS).groupBy(
            *_TILE_LAYER_KEYS
        )
        seeds = seeds.agg(collect_list(struct("spot", "length")).alias("ring"))
        previous_lengths = boundaries.drop("shorter").withColumn("own", lit(True))
        candidates = solve_tiles(bitmaps.join(seeds, _TILE_LAYER_KEYS)).unionByName(
            previous_lengths
        )


@dataclass(frozen=True)
class _Solver:
    """Per-tile shortest-path operations that run on executors."""

    layers: Sequence[str]
    goal: str
    steps: StepCosts
    tiling: Tiling

    def maps(self, tile: pa.Table) -> pa.Table:
        tile_key = {axis: tile[axis][0].as_py() for axis in TILE_KEYS}
        bitmaps = {
            name: np.packbits(self._flags(tile, name)).tobytes() for name in self.layers
        }
        goals = np.packbits(self._flags(tile, self.goal)).tobytes()
        return pa.Table.from_pylist(
            [
                {**tile_key, "layer": name, "passable": bitmaps[name], "goals": goals}
                for name in bitmaps
            ]
        )

    def offers(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidate lengths for each tile's ``own`` boundary and those of its neighbours."""
        boundary_indices = self.tiling.ring()
        for tile_row in (row for batch in batches for row in batch.to_struct_array()):
            passable, goals = (
                np.unpackbits(np.frombuffer(tile_row[name].as_py(), np.uint8)).view(
                    bool
                )
                for name in ("passable", "goals")
            )
            boundary = pa.RecordBatch.from_struct_array(tile_row["ring"].values)
            lengths = self._lengths(passable, goals, boundary)
            tile_key = tuple(tile_row[axis].as_py() for axis in TILE_KEYS)
            outgoing = self.tiling.handed_over(tile_key, lengths, "length")
            reachable = boundary_indices[np.isfinite(lengths[boundary_indices])]
            local_columns = [
                *(np.full(len(reachable), coord) for coord in tile_key),
                reachable,
                lengths[reachable],
            ]
            for is_local, rows in (
                (False, outgoing),
                (True, pa.table(local_columns, outgoing.column_names)),
            ):
                rows = rows.append_column("own", pa.repeat(is_local, len(rows)))
                rows = rows.append_column(
                    "layer", pa.repeat(tile_row["layer"], len(rows))
                )
                yield from rows.to_batches()

    def own_cells(self, tile: pa.Table, boundaries: pa.Table) -> pa.Table:
        goals = self._flags(tile, self.goal)
        cells = tile.filter(
            self.tiling.depth(tile["spot"].to_numpy()) >= self.tiling.halo
        )
        for layer in self.layers:
            boundary = boundaries.filter(pc.equal(boundaries["layer"], layer))
            lengths = self._lengths(self._flags(tile, layer), goals, boundary)[
                cells["spot"].to_numpy()
            ]
            column = pa.array(lengths, mask=np.isinf(lengths)).cast(pa.int64())
            cells = cells.set_column(cells.schema.get_field_index(layer), layer, column)
        return cells.drop_columns([*TILE_KEYS, "spot"])

    def _flags(self, tile: pa.Table, column_name: str) -> np.ndarray:
        flags = np.zeros(self.tiling.width**2, bool)
        flags[tile["spot"].to_numpy()] = tile[column_name].fill_null(False).to_numpy()
        return flags

    def _lengths(
        self,
        passable: np.ndarray,
        goals: np.ndarray,
        boundary: pa.Table | pa.RecordBatch,
    ) -> np.ndarray:
        width = self.tiling.width
        initial_lengths = np.where(passable & goals, 0, np.inf)
        initial_lengths[boundary["spot"].to_numpy()] = boundary["length"].to_numpy()
        grids = (
            values[: width**2].reshape(width, width)
            for values in (passable, initial_lengths)
        )
        return _dijkstra(*grids, self.steps).ravel()


def _dijkstra(
    passable: np.ndarray, initial_lengths: np.ndarray, step_costs: StepCosts
) -> np.ndarray:
    """Compute shortest paths over a square grid's passable cells from the finite ``initial_lengths``.

    Frontier cells within one step of the minimum cannot improve each other, so they settle together.
    """
    stride = len(initial_lengths) + 2
    passable = np.pad(passable, 1).ravel()
    lengths = np.pad(initial_lengths, 1, constant_values=np.inf).ravel()
    row_offsets, col_offsets = np.array(
        [step for step in product((-1, 0, 1), repeat=2) if any(step)]
    ).T
    costs = np.where(
        row_offsets * col_offsets, step_costs.diagonal, step_costs.straight
    )
    row_offsets = row_offsets * stride
    frontier = np.flatnonzero(np.isfinite(lengths))
    while len(frontier):
        settled = lengths[frontier] < lengths[frontier].min() + step_costs.straight
        sources = frontier[settled, None]
        targets = sources + row_offsets + col_offsets
        candidate_lengths = lengths[sources] + costs
        allowed = passable[targets] & (
            passable[sources + row_offsets] | passable[sources + col_offsets]
        )
        is_shorter = allowed & (candidate_lengths < lengths[targets])
        np.minimum.at(lengths, targets[is_shorter], candidate_lengths[is_shorter])
        frontier = np.union1d(frontier[~settled], targets[is_shorter])
    return lengths.reshape(stride, stride)[1:-1, 1:-1]
