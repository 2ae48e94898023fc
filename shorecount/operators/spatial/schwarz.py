"""Solve gaps too large for one task by decomposing them into tiles that exchange boundary values.

This exchange (the Schwarz method) propagates the gap's boundary conditions by one tile per
iteration. A coarse-grid correction propagates them across the whole gap at once: each tile's
boundary ring is split into *patches* (four sides and four corners), and a small linear system gives
the remaining correction for each patch. Each iteration starts from the optimal combination of
previous iterates (Anderson acceleration). Iteration stops when the remaining change guarantees that
the error is within tolerance.

The gap's cells are shuffled twice: to pack each tile into one compressed row, and to produce the
per-cell result. The iterations in between use only the packed rows and boundary values.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    concat_ws,
    expr,
    shiftright,
    struct,
)

from shorecount.errors import ConvergenceError
from shorecount.functions.templates import for_each, literal, sum_from_template
from shorecount.operators.spatial.halos import TILE_CELL_SCHEMA, Tiling
from shorecount.operators.spatial.laplacian import Laplacian, find_neighbour_indices
from shorecount.operators.spatial.tiles import TILE_KEYS
from shorecount.operators.tables.arrow import repartition_across_tasks
from shorecount.session import stored

FILLED_SCHEMA = "grid_x int, grid_y int, filled double"

_PACKED_SCHEMA = "tile_x bigint, tile_y bigint, terms binary, sensitivity double"
_TILE_CELL_KEYS = [*TILE_KEYS, "spot"]

# Per-tile solver tolerance, as a fraction of the outer iteration's convergence threshold.
_TILE_TOLERANCE = 0.1

_RESPONSE_TOLERANCE = 1e-6
_MIXING_HISTORY_SIZE = 40


@dataclass(frozen=True)
class SolverConfig:
    """Size limit for single-task gaps, with tiling and convergence settings for larger ones.

    Neighbouring tiles share patches so that at most ``most_regions`` sets remain. This limits the
    coarse system, which is solved on the Spark driver, to eight equations per region.
    """

    cells_per_task: int = 500_000
    tiling: Tiling = Tiling(side=256, halo=48)
    tolerance: float = 1e-4
    most_rounds: int = 1000
    most_regions: int = 300

    def __post_init__(self) -> None:
        if self.most_regions < 4:
            raise ValueError("the tiles around the origin need four regions")


def solve_in_tiles(equations: DataFrame, config: SolverConfig) -> DataFrame:
    """Solve for the ``filled`` value of each cell ``(grid_x, grid_y, neighbours, load, mean)``."""
    tiling = config.tiling

    def pack_tile(tile: pa.Table) -> pa.Table:
        terms = _build_equation_terms(tile, tiling)
        sensitivity = _TileSystem(terms, tiling).equations.sensitivity()
        row = tile.select(TILE_KEYS)[:1].append_column(
            "terms", [[zlib.compress(terms.tobytes(), 1)]]
        )
        return row.append_column("sensitivity", [[sensitivity]])[
            : len(_drop_halo(tile, tiling))
        ]

    def fill_tile(tile: pa.Table, boundary: pa.Table) -> pa.Table:
        system = _TileSystem(_build_equation_terms(tile, tiling), tiling)
        core_cells = _drop_halo(tile, tiling)
        residual = _TILE_TOLERANCE * max_change / system.equations.sensitivity()
        values = system.solve(
            boundary["spot"].to_numpy(), boundary["value"].to_numpy(), residual, True
        )
        filled = core_cells["mean"].to_numpy() + values[core_cells["spot"].to_numpy()]
        return core_cells.select(["grid_x", "grid_y"]).append_column(
            "filled", pa.array(filled)
        )

    tiles = tiling.spread(equations).groupBy(*TILE_KEYS)
    packed_tiles = stored(tiles.applyInArrow(pack_tile, _PACKED_SCHEMA), "tiles")
    coarse_system = _CoarseSystem(packed_tiles, config)
    # Error propagates between tile boundaries until it reaches the gap's border. Adding 1 per iteration
    # counts those hops, which bounds the remaining error per unit of an iteration's largest change.
    hop_counts = _converge_boundary_values(
        packed_tiles, coarse_system, config, counting=True, change=0.5
    )
    max_change = config.tolerance / (
        3 * hop_counts.agg(expr("nvl(max(value), 1)")).first()[0]
    )
    boundaries = _converge_boundary_values(
        packed_tiles, coarse_system, config, counting=False, change=max_change
    )
    return tiles.cogroup(boundaries.groupBy(*TILE_KEYS)).applyInArrow(
        fill_tile, FILLED_SCHEMA
    )


class _TileSystem:
    """Linear system for the gap cells inside a tile's boundary ring."""

    def __init__(self, terms: np.ndarray, tiling: Tiling) -> None:
        neighbour_counts, self._load = terms
        indices = np.flatnonzero(neighbour_counts)
        (x, y), is_interior = (
            np.divmod(indices, tiling.width),
            tiling.depth(indices) > 0,
        )
        self._spots = indices
        self._inner = indices[is_interior]
        self._beside = find_neighbour_indices(x, y)[:, is_interior]
        self.ring = indices[~is_interior]
        self.equations = Laplacian(
            x[is_interior], y[is_interior], neighbour_counts[self._inner]
        )

    def solve(
        self,
        boundary_indices: np.ndarray,
        boundary_values: np.ndarray,
        residual: float,
        include_load: bool,
    ) -> np.ndarray:
        """Return the solution by cell index, with NaN outside the gap.

        Boundary values default to 0. The terrain around the gap is 0 unless ``include_load`` is set.
        """
        values = np.full(len(self._load), np.nan)
        values[self._spots] = 0
        values[boundary_indices] = boundary_values
        rhs = values[self._spots[self._beside]].sum(axis=0, where=self._beside >= 0)
        rhs += include_load * self._load[self._inner]
        values[self._inner] = self.equations.solve(rhs, residual)
        return values


class _CoarseSystem:
    """Coarse-grid model of how a change in one patch propagates to the others in one iteration."""

    def __init__(self, packed_tiles: DataFrame, config: SolverConfig) -> None:
        tiling = config.tiling
        self._spark = packed_tiles.sparkSession
        for shift in count():
            region_keys = [shiftright(axis, shift) for axis in TILE_KEYS]
            if (
                packed_tiles.select(region_keys).distinct().count()
                <= config.most_regions
            ):
                break
        bin_edges = [tiling.halo, tiling.halo + tiling.side]
        local_coords = [f"spot {op} {tiling.width}" for op in ("DIV", "%")]
        bin_cols = for_each(
            f"int({{at}} >= {bin_edges[0]}) + int({{at}} >= {bin_edges[1]})",
            at=local_coords,
        )
        self.name = concat_ws(" ", *region_keys, *bin_cols).alias("patch")

        def compute_responses(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile_key, system, row in _unpack_tiles(batches, tiling):
                residual = _RESPONSE_TOLERANCE / row["sensitivity"].as_py()
                patch_bins = np.digitize(
                    np.divmod(system.ring, tiling.width), bin_edges
                ).T
                for patch_bin in np.unique(patch_bins, axis=0):
                    patch_cells = system.ring[(patch_bins == patch_bin).all(axis=1)]
                    values = system.solve(
                        patch_cells, np.ones(len(patch_cells)), residual, False
                    )
                    rows = tiling.handed_over(tile_key, values, "passed")
                    source = " ".join(
                        map(str, [*(coord >> shift for coord in tile_key), *patch_bin])
                    )
                    rows = rows.append_column("source", pa.repeat(source, len(rows)))
                    yield from rows.to_batches()

        schema = f"{TILE_CELL_SCHEMA}, passed double, source string"
        responses = repartition_across_tasks(packed_tiles).mapInArrow(
            compute_responses, schema
        )
        self._passed = responses.groupBy(self.name, "source").sum("passed").collect()

    def lifts(self, patch_stats: pa.Table) -> DataFrame:
        """Estimate the correction (``lift``) later iterations would add, from patch ``size`` and ``change``."""
        patch_index = {
            patch: i for i, patch in enumerate(patch_stats["patch"].to_pylist())
        }
        sizes = patch_stats["size"].to_numpy()
        changes = patch_stats["change"].to_numpy()
        matrix = np.diag(sizes.astype(float))
        for patch, source, response in self._passed:
            matrix[patch_index[patch], patch_index[source]] -= response
        corrections = np.linalg.solve(matrix, changes) - changes / sizes
        return self._spark.createDataFrame(
            pa.table({"patch": patch_stats["patch"], "lift": corrections})
        )


def _converge_boundary_values(
    packed_tiles: DataFrame,
    coarse_system: _CoarseSystem,
    config: SolverConfig,
    counting: bool,
    change: float,
) -> DataFrame:
    """Iterate until no boundary ``value`` moves by more than ``change``, and return those values."""

    def solve_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_key, system, row in _unpack_tiles(batches, config.tiling):
            boundary = (column.to_numpy() for column in row["ring"].values.flatten())
            residual = _TILE_TOLERANCE * change / row["sensitivity"].as_py()
            values = system.solve(*boundary, residual, not counting) + counting
            yield from config.tiling.handed_over(
                tile_key, values, "result"
            ).to_batches()

    history_schema = f"{TILE_CELL_SCHEMA}, results array<double>, changes array<double>, value double"
    boundaries = packed_tiles.sparkSession.createDataFrame([], history_schema).filter(
        "false"
    )
    patch_aggs = [
        "count(*) AS size",
        "sum(change) AS change",
        "max(abs(change)) AS largest",
    ]
    prepend_template = (
        "slice(array_prepend(nvl({name}s, array()), {name} + lift), 1, {most}) {name}s"
    )
    history_cols = for_each(
        prepend_template, name=["result", "change"], most=[_MIXING_HISTORY_SIZE] * 2
    )
    gram_matrix = np.empty((0, 0))
    for _ in range(config.most_rounds):
        boundaries_by_tile = boundaries.groupBy(*TILE_KEYS).agg(
            collect_list(struct("spot", "value")).alias("ring")
        )
        tiles = packed_tiles.join(boundaries_by_tile, [*TILE_KEYS], "left").withColumn(
            "ring", expr("nvl(ring, array())")
        )
        updates = repartition_across_tasks(tiles).mapInArrow(
            solve_tiles, f"{TILE_CELL_SCHEMA}, result double"
        )
        change_col = expr("result - nvl(value, 0) AS change")
        boundaries = stored(
            updates.join(boundaries, _TILE_CELL_KEYS, "left").select(
                "*", change_col, coarse_system.name
            ),
            "rings",
        )
        patch_stats = (
            boundaries.groupBy("patch")
            .agg(*map(expr, patch_aggs))
            .toArrow()
            .sort_by("patch")
        )
        if patch_stats["largest"].to_numpy().max(initial=0) <= change:
            return boundaries.selectExpr(*_TILE_CELL_KEYS, "result AS value")

        boundaries = boundaries.join(
            broadcast(coarse_system.lifts(patch_stats)), "patch"
        ).select(*_TILE_CELL_KEYS, *history_cols)
        lags = range(min(len(gram_matrix) + 1, _MIXING_HISTORY_SIZE))
        inner_products = boundaries.agg(
            *for_each("sum(changes[0] * changes[{n}])", n=lags)
        ).first()
        gram_matrix = np.pad(gram_matrix, (1, 0))[: len(lags), : len(lags)]
        gram_matrix[0] = gram_matrix[:, 0] = list(inner_products)
        weighted_sum = sum_from_template(
            "{share} * results[{n}]",
            n=lags,
            share=map(literal, _compute_mixing_weights(gram_matrix)),
        )
        boundaries = boundaries.withColumn("value", expr(weighted_sum))
    raise ConvergenceError(f"a gap has not settled in {config.most_rounds} rounds")


def _compute_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimise the norm of the vectors' weighted sum."""
    scale = 1 / np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    weights = scale * np.linalg.solve(cosines, scale)
    return (weights / weights.sum()).tolist()


def _drop_halo(tile: pa.Table, tiling: Tiling) -> pa.Table:
    return tile.filter(tiling.depth(tile["spot"].to_numpy()) >= tiling.halo)


def _build_equation_terms(tile: pa.Table, tiling: Tiling) -> np.ndarray:
    """Return dense ``neighbours`` and ``load`` arrays by cell index, with 0 outside the gap."""
    terms = np.zeros((2, tiling.width**2))
    terms[:, tile["spot"].to_numpy()] = [
        tile[name].to_numpy() for name in ("neighbours", "load")
    ]
    return terms


def _unpack_tiles(
    batches: Iterable[pa.RecordBatch], tiling: Tiling
) -> Iterator[tuple[tuple[int, int], _TileSystem, pa.StructScalar]]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        terms = np.frombuffer(zlib.decompress(row["terms"].as_py())).reshape(2, -1)
        yield tuple(row[axis].as_py() for axis in TILE_KEYS), _TileSystem(
            terms, tiling
        ), row
