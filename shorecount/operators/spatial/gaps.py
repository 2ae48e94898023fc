"""Fill grid gaps by Laplace interpolation, so each filled cell is the mean of its neighbours.

The grid is scanned to find the gaps and their boundaries; later steps process only gap cells. Gaps
are independent, so those that fit in one task are solved whole, in batches. Larger gaps are solved
tile by tile using ``schwarz``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nanvl, pmod, xxhash64

from shorecount.functions.templates import for_each
from shorecount.operators.spatial.laplacian import Laplacian
from shorecount.operators.spatial.regions import summarise_regions
from shorecount.operators.spatial.schwarz import (
    FILLED_SCHEMA,
    SolverConfig,
    solve_in_tiles,
)
from shorecount.operators.tables.joins import attach_group_totals, choose_join_hint
from shorecount.session import stored

_POSITION = ["grid_x", "grid_y"]

_SINGLE_TASK_TOLERANCE = 1e-9

# Round filled values to remove solver noise, so that a true mean of 0.5 comes out as exactly 0.5.
_DECIMALS = 7


def fill_gaps(
    cells: DataFrame, value_col: str, config: SolverConfig = SolverConfig()
) -> DataFrame:
    """Return cells where ``value_col`` is null or NaN, with the interpolated value in ``filled``.

    Cells are 4-connected, and positions absent from the grid are ignored. A gap with no adjacent
    known value stays null.
    """
    known_value = nanvl(value_col, lit(None))
    gaps = stored(cells.filter(known_value.isNull()), "gaps")
    grid = cells.select(*_POSITION, known_value.alias("known"))
    join_hint = choose_join_hint(gaps, most=50_000)
    equations = stored(
        _label_and_centre_gaps(_build_gap_equations(gaps.hint(join_hint), grid)),
        "equations",
    )

    is_large = col("gap_cells") > config.cells_per_task
    cell_counts = dict(equations.groupBy(is_large).count().collect())
    num_batches = 4 * cell_counts.get(False, 0) // config.cells_per_task + 1
    small_gaps = equations.filter(~is_large).withColumn(
        "batch", pmod(xxhash64("gap"), lit(num_batches))
    )
    filled = small_gaps.groupBy("batch").applyInArrow(_solve_single_gap, FILLED_SCHEMA)
    if True in cell_counts:
        large_gaps = equations.filter(is_large).select(
            *_POSITION, "neighbours", "load", "mean"
        )
        filled = filled.union(solve_in_tiles(large_gaps, config))
    rounded = filled.withColumn("filled", F.round("filled", _DECIMALS))
    return gaps.join(rounded.hint(join_hint), _POSITION, "left").select(
        *cells.columns, "filled"
    )


def _build_gap_equations(gaps: DataFrame, grid: DataFrame) -> DataFrame:
    """Count each gap cell's ``neighbours`` and ``known`` neighbours, and sum their values as ``load``."""
    # Include the cell itself in the stencil so that isolated cells survive the inner join.
    stencil = gaps.selectExpr(
        "grid_x AS x",
        "grid_y AS y",
        """stack(5, grid_x + 0L, grid_y + 0L, grid_x - 1L, grid_y + 0L, grid_x + 1L, grid_y + 0L,
                    grid_x + 0L, grid_y - 1L, grid_x + 0L, grid_y + 1L) AS (grid_x, grid_y)""",
    )
    return (
        grid.join(stencil, _POSITION)
        .groupBy("x", "y")
        .agg(
            expr("count(*) - 1 AS neighbours"),
            expr("count(known) AS known"),
            expr("nvl(sum(known), 0) AS load"),
        )
    )


def _label_and_centre_gaps(equations: DataFrame) -> DataFrame:
    """Label gaps and add the ``mean`` of their known boundary values, dropping gaps with none.

    The right-hand side (``load``) is centred on that mean to keep the unknowns small.
    """
    cells = summarise_regions(
        equations.selectExpr("*", "x AS grid_x", "y AS grid_y", "true AS gap"),
        layers=["gap"],
        keys=["x", "y"],
        sums=for_each("sum({name}) AS {name}", name=["neighbours", "known", "load"]),
    )
    aggregates = expr("count(*) AS gap_cells"), expr(
        "try_divide(sum(load), sum(known)) AS mean"
    )
    return (
        attach_group_totals(cells, ["gap"], *aggregates)
        .filter("mean IS NOT NULL")
        .withColumn("load", expr("load - known * mean"))
        .withColumnsRenamed({"x": "grid_x", "y": "grid_y"})
    )


def _solve_single_gap(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by([(axis, "ascending") for axis in _POSITION])
    x, y = (cells[axis].to_numpy().astype(np.int64) for axis in _POSITION)
    laplacian = Laplacian(x, y, cells["neighbours"].to_numpy())
    values = laplacian.solve(
        cells["load"].to_numpy(), _SINGLE_TASK_TOLERANCE / laplacian.sensitivity()
    )
    filled = pa.array(cells["mean"].to_numpy() + values)
    return cells.select(_POSITION).append_column("filled", filled)
