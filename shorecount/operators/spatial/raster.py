"""Rasterize outlines to grid cells by sampling each cell's centre.

Each grid row is bit-packed into 64-cell words. Overlaps and flooding are computed with bitwise
operations on whole words, and only words with land are unpacked, so open water is very cheap.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, expr, zeroifnull

from shorecount.domain import CELL_M, WATER_LEVELS_FT
from shorecount.functions.templates import expand_template, sum_from_template
from shorecount.operators.spatial.polygons import (
    scanline_runs,
    land_and_water,
    polygon_edges,
)


def rasterize(outlines: DataFrame, cell_m: float = CELL_M) -> DataFrame:
    """Return each block group cell with its first flood level and its number of flooded levels.

    Cells in overlapping block groups are assigned to the smallest geoid.
    """
    runs = scanline_runs(polygon_edges(land_and_water(outlines)), cell_m, cell_m / 2)
    # Water has a null geoid and sorts first, so the rows preceding a block group contain all the
    # water for that word, plus the block groups that take precedence over it.
    preceding_window = (
        Window.partitionBy("line", "word")
        .orderBy(asc_nulls_first("geoid"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    water_conditions = {
        f"water_{level}": f"level_ft = {level}" for level in WATER_LEVELS_FT
    }
    coverage_masks = {
        name: zeroifnull(
            expr(f"bit_or(if({condition}, bits, 0))").over(preceding_window)
        )
        for name, condition in {
            **water_conditions,
            "taken": "geoid IS NOT NULL",
        }.items()
    }
    cells = (
        _words(runs)
        .withColumns(coverage_masks)
        .filter("geoid IS NOT NULL")
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .filter("getbit(bits & ~taken, bit) = 1")
    )
    first_level_cases = expand_template(
        "WHEN getbit(water_{level}, bit) = 1 THEN {level}", level=WATER_LEVELS_FT
    )
    return cells.selectExpr(
        "int(word * 64 + bit) AS grid_x",
        "int(line) AS grid_y",
        "geoid",
        f"CASE {' '.join(first_level_cases)} END AS first_level_ft",
        sum_from_template("int(getbit(water_{level}, bit))", level=WATER_LEVELS_FT)
        + " AS flooded_levels",
    )


def _words(runs: DataFrame) -> DataFrame:
    """Pack runs into a ``bits`` mask per scanline ``word`` for each block group and water level."""
    start_mask = "-1L << int(greatest(start - word * 64, 0))"
    stop_mask = "-1L >>> int(greatest(word * 64 + 64 - stop, 0))"
    return (
        runs.withColumn("word", expr("explode(sequence(start >> 6, (stop - 1) >> 6))"))
        .groupBy("line", "word", "geoid", "level_ft")
        .agg(expr(f"bit_or(({start_mask}) & ({stop_mask})) AS bits"))
    )
