"""Chebyshev distance from each grid cell to the nearest marked cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shorecount.functions.templates import for_each

# Marked cells are packed into one 64-bit mask per row segment of 2**5 columns. The remaining
# bits duplicate the cells on either side of the segment.
_SEGMENT_BITS = 5
_SEGMENT_SIZE = 1 << _SEGMENT_BITS
MAX_REACH = (64 - _SEGMENT_SIZE) // 2


def with_distance(cells: DataFrame, marked_cells: DataFrame, radius: int) -> DataFrame:
    """Add the Chebyshev ``distance`` to the nearest marked cell, capped at ``radius + 1``.

    To avoid a pairwise join, marked cells are encoded as bitmasks and each mask is ORed with those
    of nearby rows. Each cell then joins to a single row of masks to compute its distance.
    """
    if not 0 <= radius <= MAX_REACH:
        raise ValueError(f"reach must lie between 0 and {MAX_REACH} cells")
    bit_index_sql = f"int(grid_x - stretch * {_SEGMENT_SIZE} + {radius})"
    segments_sql = (
        f"sequence({_segment_index_sql(-radius)}, {_segment_index_sql(radius)})"
    )
    row_masks = (
        marked_cells.selectExpr(
            "grid_x", "grid_y", f"explode({segments_sql}) AS stretch"
        )
        .groupBy("grid_y", "stretch")
        .agg(expr(f"bit_or(shiftleft(1L, {bit_index_sql})) AS word"))
    )
    distances = range(radius + 1)
    neighbourhood_masks = (
        row_masks.selectExpr("*", f"explode(sequence({-radius}L, {radius}L)) AS dy")
        .groupBy(_segment_key("grid_y + dy"))
        .agg(
            *for_each(
                "bit_or(if(abs(dy) <= {d}, word, 0)) AS rows_within_{d}", d=distances
            )
        )
    )
    # The distance is at most d if any row within d has a bit set in the surrounding 2d + 1 columns.
    when_clauses = " ".join(
        f"WHEN shiftright(rows_within_{d}, {bit_index_sql} - {d}) & {2 ** (2 * d + 1) - 1} != 0 THEN {d}"
        for d in distances
    )
    return (
        cells.withColumn("stretch", expr(_segment_index_sql(0)))
        .select("*", _segment_key("grid_y"))
        .join(neighbourhood_masks, "place", "left")
        .selectExpr(
            *cells.columns, f"CASE {when_clauses} ELSE {radius + 1} END AS distance"
        )
    )


def _segment_index_sql(offset: int) -> str:
    return f"shiftright(bigint(grid_x) + {offset}, {_SEGMENT_BITS})"


def _segment_key(row_sql: str) -> Column:
    """Pack the row and segment into one join key, which Spark sorts much faster than two columns."""
    return expr(
        f"shiftleft(bigint({row_sql}), {33 - _SEGMENT_BITS}) + stretch AS place"
    )
