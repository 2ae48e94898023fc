"""Compute the dry area of block groups from land and flood polygons.

Spark clips every polygon to a grid of square tiles and closes the clipped boundaries, so each tile
can be measured independently. This avoids pairwise polygon joins and distributes large polygons
across many tasks.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import concat, count, explode, expr, lead, row_number

from shorecount.domain import WATER_LEVELS_FT
from shorecount.functions.codes import parent_key
from shorecount.functions.templates import (
    array_from_template,
    for_each,
    expand_template,
    literal,
)
from shorecount.operators.spatial.polygons import (
    orient_edges,
    axis_intersection_sql,
    scanline_runs,
    land_and_water,
    next_grid_line_sql,
    polygon_edges,
)
from shorecount.operators.spatial.trapezoids import AREA_SCHEMA, measure_tile
from shorecount.operators.tables.joins import broadcast_if_few, join_parent
from shorecount.operators.tables.reshape import union_all
from shorecount.session import checkpoint, stored

TILE_M = 4096.0
EDGES_PER_TASK = 20_000

_POLYGON_KEYS = ("outline_id", "geoid", "level_ft")
_TILE_KEYS = ("tile_x", "tile_y")
_PARTITION_KEYS = (*_TILE_KEYS, "part")

# A half with more than this fraction of its parent's edges is a hotspot and is not split again.
_MAX_SPLIT_RATIO = 0.9


def overlay(
    outlines: DataFrame, tile_m: float = TILE_M, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each block group's ``total_area`` and an array of ``dry_area`` by water level.

    Areas are exact for any ``tile_m``. Tiles are bisected until each partition has at most
    ``edges_per_task`` edges, unless that many pass through a single point. Partitions without land
    are dropped before areas are computed.
    """
    polygons = land_and_water(outlines)
    partitions = tiled_edges(polygons, tile_m, edges_per_task)
    all_geoids = polygons.filter("geoid IS NOT NULL").select("geoid")
    return (
        union_all(partitions.applyInArrow(measure_tile, AREA_SCHEMA), all_geoids)
        .groupBy("geoid")
        .agg(
            expr("nvl(sum(total), 0) AS total_area"),
            array_from_template(
                "nvl(sum(dry_{level}), 0)", level=WATER_LEVELS_FT
            ).alias("dry_area"),
        )
        .withColumn("fips", parent_key("geoid"))
    )


def tiled_edges(polygons: DataFrame, tile_m: float, edges_per_task: int) -> GroupedData:
    """Clip and close polygons in the ``land_and_water`` schema, grouping edges by tile partition."""
    edges = _clip_to_tiles(polygon_edges(polygons), tile_m)
    return _partition_edges(edges, edges_per_task).groupBy(*_PARTITION_KEYS)


def _clip_to_tiles(edges: DataFrame, tile_m: float) -> DataFrame:
    """Clip polygons to tiles and return their non-horizontal edges.

    Clipped polygons are closed by vertical edges that run along a tile's side to its top. One starts
    wherever an edge crosses that side, and one at the bottom corner if it is inside the polygon.
    Under the even-odd rule they cancel in pairs, leaving only the segments inside the polygon.
    """
    tile_size = literal(tile_m)
    tile_top = f"(tile_y + 1) * {tile_size}"
    row_segments = _split_edges(edges, "y", tile_size, "tile_y")
    segments = _split_edges(
        orient_edges(row_segments, "x"), "x", tile_size, "tile_x"
    ).selectExpr(
        *_POLYGON_KEYS,
        *_TILE_KEYS,
        f"""stack(3, true, x0, y0, x1, y1,
                     enters, x0, y0, x0, {tile_top},
                     leaves, x1, y1, x1, {tile_top}) AS (wanted, x0, y0, x1, y1)""",
    )
    corner_edges = (
        scanline_runs(edges, tile_m)
        .selectExpr(
            *_POLYGON_KEYS,
            "line AS tile_y",
            "explode(sequence(start, stop - 1)) AS corner",
        )
        .selectExpr(
            *_POLYGON_KEYS,
            "explode(array(corner - 1, corner)) AS tile_x",
            "tile_y",
            f"corner * {tile_size} AS x0",
            f"tile_y * {tile_size} AS y0",
            f"corner * {tile_size} AS x1",
            f"{tile_top} AS y1",
        )
    )
    oriented_edges = orient_edges(
        segments.filter("wanted AND y0 != y1").drop("wanted"), "y"
    )
    return union_all(oriented_edges, corner_edges)


def _partition_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Partition the edges of tiles with land, encoding the bisection path in the ``part`` string."""
    columns, completed = [*edges.columns, "part"], []
    edges = checkpoint(
        edges.selectExpr("*", "'' AS part", "bigint(NULL) AS edges_before")
    )
    is_oversized = f"count(*) > {edges_per_task}"
    has_shrunk = f"nvl(count(*) < {_MAX_SPLIT_RATIO} * max(edges_before), true)"
    while True:
        partition_stats = checkpoint(
            edges.groupBy(*_PARTITION_KEYS)
            .agg(
                expr(f"{is_oversized} AND {has_shrunk} AS crowded"),
                count("geoid").alias("land"),
            )
            .filter("land > 0")
        )
        edges_with_stats = join_parent(
            edges, broadcast_if_few(partition_stats), _PARTITION_KEYS, "inner"
        )
        completed.append(edges_with_stats.filter("NOT crowded").select(columns))
        if partition_stats.filter("crowded").isEmpty():
            return union_all(*completed)
        # A checkpoint would retain Spark's size estimate, which every join multiplies.
        edges = stored(
            _split_at_median(edges_with_stats.filter("crowded").select(columns)),
            "halves",
        )


def _split_at_median(edges: DataFrame) -> DataFrame:
    """Split each partition at its median edge, on the axis that minimises the larger half."""
    medians = edges.groupBy(*_PARTITION_KEYS).agg(
        *for_each(
            "percentile_approx(({a}0 + {a}1) / 2, 0.5, 1000) AS median_{a}", a="xy"
        )
    )
    larger_half_count = """
        greatest(count_if(least({a}0, {a}1) <= median_{a}),
                 count_if(greatest({a}0, {a}1) > median_{a}))
    """
    is_vertical = expr(" < ".join(expand_template(larger_half_count, a="xy"))).alias(
        "upright"
    )
    splits = (
        join_parent(edges, broadcast_if_few(checkpoint(medians)), _PARTITION_KEYS)
        .groupBy(*medians.columns)
        .agg(count("*").alias("edges_before"), is_vertical)
        .withColumn("cut", expr("if(upright, median_x, median_y)"))
    )
    passthrough_cols = [
        *_POLYGON_KEYS,
        *_PARTITION_KEYS,
        "edges_before",
        "upright",
        "cut",
    ]
    split_point = f"""
        CASE WHEN upright AND least(x0, x1) < cut AND cut < greatest(x0, x1)
                 THEN array(cut, least(greatest({axis_intersection_sql("x", "cut")}, y0), y1))
             WHEN NOT upright AND y0 < cut AND cut < y1 THEN array({axis_intersection_sql("y", "cut")}, cut)
             ELSE array(x1, y1) END
    """
    segments = (
        join_parent(edges, broadcast_if_few(checkpoint(splits)), _PARTITION_KEYS)
        .withColumn("m", expr(split_point))
        .selectExpr(
            *passthrough_cols,
            "stack(2, x0, y0, m[0], m[1], m[0], m[1], x1, y1) (x0, y0, x1, y1)",
        )
        .filter("y0 != y1")
        .withColumn("half", expr("int(if(upright, greatest(x0, x1), y1) > cut)"))
    )
    # A vertical split line is inside a polygon wherever an odd number of its edges lie to the left.
    # Add a closing edge to both halves along those intervals.
    y_window = Window.partitionBy(*_PARTITION_KEYS, "outline_id").orderBy("y0")
    closing_edges = (
        segments.filter("upright AND half = 0")
        .selectExpr(*passthrough_cols, "explode(array(y0, y1)) AS y0")
        .groupBy(*passthrough_cols, "y0")
        .count()
        .filter("count % 2 = 1")
        .withColumns(
            {"y1": lead("y0").over(y_window), "turn": row_number().over(y_window)}
        )
        .filter("turn % 2 = 1")
        .selectExpr(
            *passthrough_cols,
            "cut AS x0",
            "y0",
            "cut AS x1",
            "y1",
            "explode(array(0, 1)) AS half",
        )
    )
    halves = union_all(segments, closing_edges).withColumn(
        "part", concat("part", "half")
    )
    return halves.drop("upright", "cut", "half")


def _split_edges(edges: DataFrame, axis: str, size: str, index_col: str) -> DataFrame:
    """Split edges that ascend along ``axis`` at multiples of ``size``, indexed by ``index_col``.

    ``enters`` and ``leaves`` flag whether a segment's start and end, respectively, are split points.
    """
    other_axis = "x" if axis == "y" else "y"
    lower = f"{index_col} * {size}"
    upper = f"({index_col} + 1) * {size}"
    indices = f"sequence({next_grid_line_sql(f'{axis}0', size)} - 1, {next_grid_line_sql(f'{axis}1', size)} - 1)"
    endpoints = {
        f"{axis}0": f"if(enters, {lower}, {axis}0)",
        f"{other_axis}0": f"if(enters, {axis_intersection_sql(axis, lower)}, {other_axis}0)",
        f"{axis}1": f"if(leaves, {upper}, {axis}1)",
        f"{other_axis}1": f"if(leaves, {axis_intersection_sql(axis, upper)}, {other_axis}1)",
    }
    return (
        edges.withColumn(index_col, explode(expr(indices)))
        .withColumns(
            {
                "enters": expr(f"{axis}0 <= {lower}"),
                "leaves": expr(f"{axis}1 > {upper}"),
            }
        )
        .withColumns({name: expr(sql) for name, sql in endpoints.items()})
    )
